"""Structured Streaming jobs over the review table and the request log."""
