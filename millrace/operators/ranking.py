"""Select the earliest, latest or top N rows per key. All of these reduce on the map side before shuffling."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, max_by, md5, min_by, row_number, struct

# Spark prunes a ranked window before the shuffle only up to this many rows per key.
_MAX_PRUNING_RANK = 1000


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    return _deduplicate_by_key(df, keys, order, max_by)


def earliest_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    return _deduplicate_by_key(df, keys, order, min_by)


def _deduplicate_by_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], agg_fn: Callable
) -> DataFrame:
    payload = struct(*[name for name in df.columns if name not in keys])
    deduplicated_df = df.groupBy(*keys).agg(
        agg_fn(payload, struct(*order)).alias("_row")
    )
    return deduplicated_df.select(*keys, "_row.*").select(df.columns)


def top_n(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the first `n` rows per key, with a 1-based `rank`. `order` should break all ties."""
    if not 1 <= n <= _MAX_PRUNING_RANK:
        raise ValueError(
            f"n must be from 1 to {_MAX_PRUNING_RANK}; number a Timeline for more"
        )
    ranked_df = df.withColumn(
        "rank", row_number().over(Window.partitionBy(*keys).orderBy(*order))
    )
    return ranked_df.where(f"rank <= {n}").withColumn(
        "rank", col("rank").cast("bigint")
    )


def stable_sample(df: DataFrame, id_column: str, size: int) -> DataFrame:
    """Return the `size` rows with the lowest ID hashes, deterministic regardless of row order or file layout."""
    return df.orderBy(md5(col(id_column).cast("string"))).limit(size)
