"""Structured Streaming jobs over arriving listing runs."""
