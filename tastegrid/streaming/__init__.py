"""Structured Streaming jobs that update stored tables as ratings and predictions arrive."""
