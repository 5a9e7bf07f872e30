"""Corpus preparation for language-model training: deduplication, classification, mixing, search and packing."""
