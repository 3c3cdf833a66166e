"""Structured Streaming jobs over the page and record feeds."""
