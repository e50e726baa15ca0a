"""Operators that prepare a text corpus: duplicates, filters, scores, tokens and packing."""
