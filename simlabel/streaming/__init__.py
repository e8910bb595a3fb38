"""Structured Streaming jobs over the incoming report feed."""
