"""Readers and writers: table folders, landed quote files, CSV, JDBC, stores."""
