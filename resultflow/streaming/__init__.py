"""Structured Streaming versions of the folder jobs: arriving files are processed as they land."""
