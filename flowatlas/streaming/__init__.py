"""Structured Streaming jobs that incrementally update results as files and requests arrive."""
