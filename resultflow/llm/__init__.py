"""Preparing text corpora for language-model training: search, clean-up, deduplication, mixing, packing."""
