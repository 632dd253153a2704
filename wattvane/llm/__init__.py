"""Operators that turn raw text, pages, conversations and embeddings into training data.

Nothing else in the library depends on this package. See ``README.md`` in this directory for usage.
"""
