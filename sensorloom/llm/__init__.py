"""Operators that prepare a text corpus for training: extraction, filtering, deduplication, mixing and tokenization."""
