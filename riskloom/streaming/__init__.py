"""Structured Streaming jobs over the landed sources."""
