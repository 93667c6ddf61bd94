"""Structured Streaming jobs over the request queue and the response log."""
