"""DataFrame-in, DataFrame-out operators over panels of daily series."""
