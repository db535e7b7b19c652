"""Structured Streaming jobs that incrementally update stored results from dump files and feed messages."""
