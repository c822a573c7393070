"""Structured Streaming jobs that incrementally update output tables as ratings and requests arrive."""
