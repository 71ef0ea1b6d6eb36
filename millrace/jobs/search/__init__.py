"""Embeddings, nearest-neighbour search and context retrieval for an assistant."""
