"""Structured Streaming jobs for continuously delivered records."""
