"""Structured Streaming jobs over landed indicator records."""
