"""Preparation of text corpora: mixing, filtering, deduplication, privacy and packing."""
