"""Structured Streaming jobs over export files as they land."""
