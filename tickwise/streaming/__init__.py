"""Structured Streaming jobs that keep bars and returns current as files land."""
