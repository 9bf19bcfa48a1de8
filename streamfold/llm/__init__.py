"""Operators for preparing text corpora: classifiers, deduplication, mixing, tokens, search."""
