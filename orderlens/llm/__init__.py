"""Preparation of text corpora for language-model training: extraction, filters, deduplication, tokens."""
