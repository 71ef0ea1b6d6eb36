"""Exact quantiles without collecting a group's values into a single task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, floor, isnotnull, when

from millrace.operators.timeline import Timeline


def exact_quantiles(
    df: DataFrame, keys: Sequence[str], value_col: str, **probabilities: float
) -> DataFrame:
    """Compute `value_count` and each named quantile (as a double) of the non-null values per key.

    Quantile p is interpolated linearly at zero-based position p(n - 1) of the sorted values. Spark's
    `percentile` merges every distinct value of a group into one task's memory; this ranks them in parallel.
    """
    frequencies_df = df.where(isnotnull(value_col)).groupBy(*keys, value_col).count()
    ranked = (
        Timeline.of(frequencies_df, keys, [value_col])
        .overall(value_count=F.sum("count"))
        .running_sum(_through="count")
    )

    def interpolate_quantile(probability: float) -> Column:
        position = (col("value_count") - 1) * float(probability)
        lower, upper = (
            F.min(when(col("_through") > round_fn(position), col(value_col))).cast(
                "double"
            )
            for round_fn in (floor, ceil)
        )
        return lower + (upper - lower) * (position - floor(position))

    quantiles = [
        interpolate_quantile(probability).alias(name)
        for name, probability in probabilities.items()
    ]
    return ranked.rows.groupBy(*keys, "value_count").agg(*quantiles)
