"""Structured Streaming jobs over the raw trade feed."""
