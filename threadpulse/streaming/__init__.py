"""Structured Streaming jobs over arriving log rows and incoming log files."""
