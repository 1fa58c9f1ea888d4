"""Structured Streaming jobs over migration logs and copy progress."""
