"""Structured Streaming jobs that incrementally update tables from feeds and incoming files."""
