"""Preparation of large text corpora for language-model training: deduplication, filters, mixing."""
