"""Structured Streaming jobs over arriving feed files and table files."""
