"""Operators that turn raw pages, documents, messages and embeddings into training data for language models.

Nothing else in the library imports this package. See README.md in this folder.
"""
