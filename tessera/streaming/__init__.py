"""Structured Streaming jobs over growing directories of log files."""
