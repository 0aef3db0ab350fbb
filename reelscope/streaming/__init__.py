"""Structured Streaming jobs over the JSON feed."""
