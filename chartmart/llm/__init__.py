"""Corpus operators for preparing training data: deduplication, search, tokens, packing, archives."""
