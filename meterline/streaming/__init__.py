"""Structured Streaming jobs that incrementally update the tables as logs arrive."""
