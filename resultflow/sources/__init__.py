"""Readers: the result-folder listing, the files' text lines, and the stored tables."""
