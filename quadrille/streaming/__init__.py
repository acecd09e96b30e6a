"""Structured Streaming jobs that incrementally update spatial results."""
