"""Utilities for embedding vectors."""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import expr

HASHED_DIMENSION = 32
# Translation table that lowercases ASCII letters, keeps digits and maps every other byte to a space.
_WORD_BYTES = bytes(
    byte if bytes([byte]).isalnum() else ord(" ") for byte in range(256)
).lower()


def vector_validation_error(vector: str, dimension: int) -> Column:
    """Return the reason a vector is invalid for similarity search, or null if it is valid."""
    return expr(
        f"""CASE WHEN {vector} IS NULL THEN 'missing'
                 WHEN size({vector}) <> {dimension} THEN 'wrong_dimension'
                 WHEN exists({vector}, x -> x IS NULL OR isnan(x - x)) THEN 'not_finite'
                 WHEN array_min({vector}) = 0 AND array_max({vector}) = 0 THEN 'all_zero' END"""
    )


def to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert Arrow vectors to a NumPy matrix with one row per vector. The input must not be empty."""
    return (
        pc.list_flatten(vectors)
        .to_numpy()
        .astype(np.float64, copy=False)
        .reshape(len(vectors), -1)
    )


def from_matrix(matrix: np.ndarray) -> pa.Array:
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def normalize_rows(matrix: np.ndarray) -> np.ndarray:
    """L2-normalize each row, leaving all-zero rows unchanged."""
    norms = np.linalg.norm(matrix, axis=1, keepdims=True)
    return matrix / np.where(norms > 0, norms, 1)


def hashed_embedding(texts: pa.Array) -> np.ndarray:
    """Compute hash-based embeddings as a stand-in for a text embedding model.

    Each token contributes the 32 hex digits of its MD5, centred on zero, to the sum for its text. Tokens are
    lowercased runs of ASCII letters and digits. Texts that share tokens get similar vectors.
    """
    validity, offsets, data = texts.buffers()
    normalized_data = pa.py_buffer(bytes(data or b"").translate(_WORD_BYTES))
    token_lists = pc.ascii_split_whitespace(
        pa.Array.from_buffers(
            texts.type,
            len(texts),
            [validity, offsets, normalized_data],
            offset=texts.offset,
        )
    )
    tokens = pc.list_flatten(token_lists).dictionary_encode()
    digests = b"".join(
        hashlib.md5(token.encode(), usedforsecurity=False).digest()
        for token in tokens.dictionary.to_pylist()
    )
    octets = np.frombuffer(digests, np.uint8)
    # Scale the centred digits by 2 so they are small integers, which are much faster to gather and sum.
    scaled_vectors = (
        np.stack([octets >> 4, octets & 15], axis=1)
        .reshape(-1, HASHED_DIMENSION)
        .astype(np.int8)
        * 2
        - 15
    )
    scaled_vectors[pc.equal(tokens.dictionary, "").to_numpy(False)] = 0
    token_counts = pc.list_value_length(token_lists).fill_null(0).to_numpy()
    ids_per_text = np.split(tokens.indices.to_numpy(), token_counts.cumsum()[:-1])
    return (
        np.array(
            [
                scaled_vectors.take(token_ids, axis=0).sum(axis=0)
                for token_ids in ids_per_text
            ]
        )
        / 2
    )
