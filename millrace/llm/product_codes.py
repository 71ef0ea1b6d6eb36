"""Product quantization of integer vectors to one byte per subvector.

Each subspace has a codebook trained with Lloyd's algorithm (k-means). An iteration is one scan: tasks assign
subvectors to centroids using cached grid cells and emit only per-centroid sums and counts. All arithmetic is in
integers, so the result does not depend on partitioning, and no vectors are shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, asc_nulls_last, col, lit, size, when

from millrace.llm.batches import strings_to_buffers, to_list_array, buffers_to_strings
from millrace.llm.grid_cells import CellCache
from millrace.llm.vectors import (
    most_common_length,
    restore_null_rows,
    is_bounded_vector,
    vectors_to_matrix,
)

_CACHE_BYTES = 64 << 20
_MAX_BATCH_VALUES = 1 << 20


@dataclass(frozen=True)
class Codebooks:
    """Product quantization centroids for vectors with `length` dimensions.

    `entries` is indexed by (subspace, centroid, dimension). Vectors are zero-padded to split into equal subvectors.
    """

    entries: np.ndarray
    length: int

    def cut(self, vectors: np.ndarray) -> np.ndarray:
        """Split vectors into subvectors, indexed by (subspace, row, dimension)."""
        return _split_subvectors(vectors, len(self.entries))


def fit_codebooks(
    df: DataFrame,
    vector_col: str,
    order_col: str,
    parts: int = 16,
    entries: int = 64,
    rounds: int = 2,
) -> Codebooks:
    """Fit codebooks on all valid vectors, initializing from the first `entries` of them by `order_col`.

    Each iteration replaces a centroid with the floored mean of its assigned subvectors; a centroid with none is
    unchanged. A vector is valid if it has the most common length, no nulls, and no element large enough to overflow
    distances (about 126 million for 64 dimensions). Duplicate rows all count. Nulls in `order_col` sort last, and
    ties are broken by vector. With fewer than `entries` valid vectors there are fewer centroids, and none for empty
    input. Other columns are ignored.
    """
    if not 0 < entries <= 256 or parts < 1:
        raise ValueError("there must be at least one part, and from 1 to 256 entries")
    length = most_common_length(df, vector_col)
    points = df.where(_is_usable(vector_col, length))
    points = points.select(
        col(order_col).alias("rank"), col(vector_col).cast("array<long>").alias("point")
    )
    seeds = (
        points.orderBy(asc_nulls_last("rank"), "point")
        .limit(entries)
        .toArrow()["point"]
        .combine_chunks()
    )
    codebooks = Codebooks(
        _split_subvectors(vectors_to_matrix(seeds, length), parts), length
    )
    for _ in range(rounds if len(seeds) else 0):
        codebooks = _update_codebooks(points.select("point"), codebooks)
    return codebooks


def encode_vectors(df: DataFrame, codebooks: Codebooks, vector_col: str) -> DataFrame:
    """Add or replace `code` (one byte per subvector) and `error` (the squared reconstruction error).

    Ties between centroids go to the lowest index. Both columns are null for an invalid vector.
    """
    num_subspaces, num_centroids, _ = codebooks.entries.shape

    @arrow_udf("code binary, error long")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        assigner = _Assigner(codebooks) if num_centroids else None
        for vectors in batches:
            subvectors = codebooks.cut(vectors_to_matrix(vectors, codebooks.length))
            indexes, distances = (
                assigner(subvectors)
                if assigner
                else np.zeros((2, num_subspaces, 0), np.int64)
            )
            codes = buffers_to_strings(
                indexes.T.astype(np.uint8).ravel(),
                np.arange(subvectors.shape[1] + 1) * num_subspaces,
            )
            encoded = pa.record_batch({"code": codes, "error": distances.sum(axis=0)})
            yield restore_null_rows(vectors, encoded.to_struct_array())

    valid_vector = when(
        _is_usable(vector_col, codebooks.length) & lit(num_centroids > 0),
        col(vector_col).cast("array<long>"),
    )
    encoded = encode(valid_vector)
    return df.withColumns({"code": encoded["code"], "error": encoded["error"]})


def decode_vectors(code: Column | str, codebooks: Codebooks) -> Column:
    """Reconstruct an integer vector from its code. A null code decodes to null."""
    num_subspaces, _, width = codebooks.entries.shape

    @arrow_udf("array<long>")
    def decode(codes: pa.Array) -> pa.Array:
        indexes = strings_to_buffers(codes.drop_null())[0].reshape(-1, num_subspaces)
        vectors = codebooks.entries[np.arange(num_subspaces), indexes].reshape(
            len(indexes), num_subspaces * width
        )
        offsets = np.arange(len(indexes) + 1) * codebooks.length
        return restore_null_rows(
            codes, to_list_array(vectors[:, : codebooks.length].ravel(), offsets)
        )

    return decode(code)


class _Assigner:
    """Assigns subvectors to their nearest centroids, using per-task caches with a fixed total memory budget."""

    def __init__(self, codebooks: Codebooks):
        num_subspaces, num_centroids, width = codebooks.entries.shape
        cache_slots = max(1, _CACHE_BYTES // (num_subspaces * (8 * width + 32)))
        self._caches = [
            CellCache(codebook, cache_slots) for codebook in codebooks.entries
        ]
        self._rows_at_once = max(1, _MAX_BATCH_VALUES // (num_centroids * width))

    def __call__(self, subvectors: np.ndarray) -> np.ndarray:
        """Return the nearest centroid indexes and squared distances, each indexed by (subspace, row)."""
        assignments = np.zeros((2, *subvectors.shape[:2]), np.int64)
        for subspace, cache in enumerate(self._caches):
            for start in range(0, subvectors.shape[1], self._rows_at_once):
                rows = slice(start, start + self._rows_at_once)
                assignments[:, subspace, rows] = cache.nearest(
                    subvectors[subspace, rows]
                )
        return assignments


def _is_usable(vector_col: str, length: int) -> Column:
    """Check that a vector has the expected length and is bounded so that squared distances cannot overflow.

    In each dimension, a corner of a point's grid cell is less than three times the bound away from a centroid.
    """
    return (size(vector_col) == length) & is_bounded_vector(
        col(vector_col), math.isqrt((2**63 - 1) // max(length, 1)) // 3
    )


def _split_subvectors(vectors: np.ndarray, parts: int) -> np.ndarray:
    width = -(-vectors.shape[1] // parts)
    padded = np.pad(vectors, [(0, 0), (0, parts * width - vectors.shape[1])])
    return np.ascontiguousarray(
        padded.reshape(len(vectors), parts, width).swapaxes(0, 1)
    )


def _update_codebooks(points: DataFrame, codebooks: Codebooks) -> Codebooks:
    """Run one Lloyd iteration. Each centroid's count is stored as an extra element after its per-dimension sums."""
    num_subspaces, num_centroids, width = codebooks.entries.shape

    def aggregate_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        assigner = _Assigner(codebooks)
        sums = np.zeros((width + 1, num_subspaces * num_centroids), np.int64)
        for batch in batches:
            subvectors = codebooks.cut(
                vectors_to_matrix(batch["point"], codebooks.length)
            )
            centroid_indexes = (
                assigner(subvectors)[0]
                + num_centroids * np.arange(num_subspaces)[:, None]
            ).ravel()
            for totals, values in zip(sums, [*subvectors.reshape(-1, width).T, 1]):
                np.add.at(totals, centroid_indexes, values)
        yield pa.record_batch(
            {"cell": np.flatnonzero(sums.T), "total": sums.T[sums.T != 0]}
        )

    partial_sums = points.mapInArrow(aggregate_partition, "cell long, total long")
    merged_sums = (
        partial_sums.groupBy("cell")
        .agg(F.sum(col("total").cast("decimal(28,0)")))
        .toArrow()
    )
    sums = np.zeros((num_subspaces, num_centroids, width + 1), object)
    sums.flat[merged_sums[0].to_numpy()] = list(map(int, merged_sums[1].to_pylist()))
    counts = sums[..., -1:]
    means = np.where(
        counts > 0, sums[..., :-1] // np.maximum(counts, 1), codebooks.entries
    )
    return Codebooks(means.astype(np.int64), codebooks.length)
