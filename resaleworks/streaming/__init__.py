"""Structured Streaming jobs. Each processes the available input and can be restarted safely."""
