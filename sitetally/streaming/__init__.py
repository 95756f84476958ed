"""Structured Streaming jobs that incrementally update tables from a folder of incoming files."""
