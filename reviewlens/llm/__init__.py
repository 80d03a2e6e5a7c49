"""Operators that prepare a corpus of documents for language-model training."""
