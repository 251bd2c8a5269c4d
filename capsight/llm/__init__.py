"""Operators for preparing large text corpora: deduplication, filtering, mixing, packing and extraction."""
