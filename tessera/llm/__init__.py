"""Preparation of language-model training data: deduplication, filters, tokens and packing."""
