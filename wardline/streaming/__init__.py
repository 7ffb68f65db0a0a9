"""Structured Streaming jobs over chart rows as they arrive."""
