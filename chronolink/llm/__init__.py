"""Operators that turn a raw text corpus into training data: duplicate removal,
filters, personal-data surrogates, tokenizing, packing and vector search."""
