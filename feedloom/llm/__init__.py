"""Operators that clean, deduplicate, classify and tokenize text corpora."""
