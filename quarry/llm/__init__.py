"""Preparation of language-model training data: deduplication, filtering, packing, tokenising and extraction."""
