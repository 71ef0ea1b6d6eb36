"""Helpers for validating vector columns and converting them to NumPy matrices within a task."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    arrays_overlap,
    floor,
    lit,
    size,
    struct,
    transform,
    when,
)

from millrace.functions.columns import as_column


def is_finite_vector(vector_col: Column | str) -> Column:
    """Check that the vector is non-null and contains no null, NaN or infinite elements. Never returns null."""
    non_finite = lit([float("nan"), float("inf"), float("-inf")])
    # With no common element, arrays_overlap returns null if and only if the vector is null or contains a null.
    return arrays_overlap(
        as_column(vector_col).cast("array<double>"), non_finite
    ).eqNullSafe(False)


def is_bounded_vector(vector_col: Column, bound: float) -> Column:
    """Check that the vector is non-empty, finite and within `[-bound, bound]`. Never returns null."""
    in_range = (array_min(vector_col) >= -bound) & (array_max(vector_col) <= bound)
    return is_finite_vector(vector_col) & in_range.eqNullSafe(True)


def quantize_vector(vector_col: Column | str, scale: int, shift: int = 0) -> Column:
    """Quantize each element x to `floor(scale * x) + shift`, or null if it is not finite or risks 64-bit overflow."""

    def quantize_element(element: Column) -> Column:
        scaled = element.cast("double") * scale
        return when(F.abs(scaled) < 2.0**62, floor(scaled) + shift)

    return transform(vector_col, quantize_element)


def most_common_length(df: DataFrame, vector_col: Column | str) -> int:
    """Return the most common length of finite, non-empty vectors (the larger on ties), or 0 if there are none."""
    length_counts = (
        df.where(is_finite_vector(vector_col))
        .groupBy(size(vector_col).alias("length"))
        .count()
    )
    return (
        length_counts.where("length > 0")
        .agg(F.max(struct("count", "length"))["length"])
        .first()[0]
        or 0
    )


def vectors_to_matrix(vectors: pa.Array, dim: int) -> np.ndarray:
    """Convert an Arrow list array to a matrix with one row per non-null vector."""
    return vectors.flatten().to_numpy().reshape(len(vectors) - vectors.null_count, dim)


def restore_null_rows(vectors: pa.Array, results: pa.Array) -> pa.Array:
    """Align results computed on `vectors_to_matrix` rows with `vectors`, inserting a null for each null vector."""
    is_null = vectors.is_null().to_numpy(zero_copy_only=False)
    return results.take(pa.array(np.cumsum(~is_null) - 1, mask=is_null))
