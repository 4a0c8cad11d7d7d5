"""Corpus preparation for LLM training: filtering, deduplication, redaction, mixing and packing.

Nothing else in the library depends on this package.
"""
