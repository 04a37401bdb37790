"""Structured Streaming jobs over arriving table files."""
