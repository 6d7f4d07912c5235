"""Structured Streaming jobs that incrementally update a target's tables as statements arrive."""
