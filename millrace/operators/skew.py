"""Hot key detection and skew-resistant joins.

Samples and size estimates affect only how work is partitioned, never the results.
"""

from __future__ import annotations

from collections.abc import Sequence
from contextlib import nullcontext
from dataclasses import dataclass
from functools import reduce
from operator import and_

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    bit_get,
    bit_or,
    broadcast,
    call_function,
    ceil,
    coalesce,
    col,
    explode,
    lit,
    pmod,
    rand,
    sequence,
    shiftright,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from millrace.functions.columns import quoted
from millrace.session import cached

MIN_BLOCK_ROWS = "spark.millrace.minBlockRows"
_DEFAULT_MIN_BLOCK_ROWS = 50_000
_BLOCKS_PER_SHUFFLE_PARTITION = 8
_HOT_KEY_THRESHOLD_BLOCKS = 3
_SAMPLES_PER_BLOCK = 16
# Caps the sample collected to the driver, which also caps the number of blocks at 12,500.
_MOST_SAMPLES = 200_000
# Assumed minimum compressed row size, used to decide whether an input is too small to need sampling.
_MIN_BYTES_PER_ROW = 8
_SMALL_SPLIT_BYTES = 8 * 2**20
# Maximum number of 64-bit words in the prefilter bitmap. The false positive rate is about 10% at three million keys.
_SIEVE_WORDS = 1 << 19


@dataclass(frozen=True)
class HotKeys:
    """Hot keys to split into blocks of about `block_rows` rows, with at most `most_blocks` blocks per key.

    `table` is bounded in size and has one row per key: its `_key_hash`, its number of `_blocks`, and `_cuts`,
    the sorted values of `place` at which each block after the first begins.
    """

    keys: tuple[str, ...]
    place: Column
    table: DataFrame
    block_rows: int
    most_blocks: int

    def attach(self, rows: DataFrame, column: str, how: str) -> DataFrame:
        """Broadcast join one column of `table` to `rows`. A hash collision harmlessly splits a non-hot key too."""
        hot_keys_df = broadcast(self.table.select("_key_hash", column))
        return rows.join(
            hot_keys_df, xxhash64(*self.keys) == col("_key_hash"), how
        ).drop("_key_hash")


def estimated_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate without running a job. It tends to overestimate joins and filters."""
    return int(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def get_min_block_rows(spark: SparkSession) -> int:
    return int(spark.conf.get(MIN_BLOCK_ROWS, str(_DEFAULT_MIN_BLOCK_ROWS)))


def find_hot_keys(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str] = (),
    *,
    has_copies: bool = True,
) -> HotKeys | None:
    """Return the keys that would fill a large share of an average shuffle partition, or None if there are none."""
    spark = rows.sparkSession
    min_block_rows = get_min_block_rows(spark)
    if (
        estimated_bytes(rows)
        < _HOT_KEY_THRESHOLD_BLOCKS * min_block_rows * _MIN_BYTES_PER_ROW
    ):
        return None

    min_step = min(_SAMPLES_PER_BLOCK, min_block_rows)
    sort_key = struct(*order) if order else lit(0)
    sample, fraction = _sorted_sample(
        rows, keys, sort_key, min_step / min_block_rows, has_copies
    )
    target_blocks = _BLOCKS_PER_SHUFFLE_PARTITION * int(
        spark.conf.get("spark.sql.shuffle.partitions")
    )
    step = max(min_step, len(sample) // target_blocks)
    hashes, starts, counts = np.unique(
        sample["hash"].to_numpy(), return_index=True, return_counts=True
    )
    is_hot = counts >= _HOT_KEY_THRESHOLD_BLOCKS * step
    if not is_hot.any():
        return None

    indices = [
        np.arange(start + step, start + count, step)
        for start, count in zip(starts[is_hot], counts[is_hot])
    ]
    bounds = sample["place"].take(np.concatenate(indices)).combine_chunks()
    if order and len(bounds.field(0).drop_null().unique()) == len(bounds):
        # The first sort column, usually a timestamp, is unique across boundaries and much cheaper to compare.
        sort_key = col(order[0])
        bounds = bounds.field(0)
    offsets = np.cumsum([0, *map(len, indices)], dtype=np.int32)
    num_blocks = np.diff(offsets) + 1
    columns = {
        "_key_hash": hashes[is_hot],
        "_blocks": num_blocks,
        "_cuts": pa.ListArray.from_arrays(offsets, bounds),
    }
    schema = f"_key_hash bigint, _blocks int, _cuts array<{rows.select(sort_key).dtypes[0][1]}>"
    hot_keys_df = spark.createDataFrame(pa.table(columns), schema)
    return HotKeys(
        tuple(keys),
        sort_key,
        hot_keys_df,
        round(step / fraction),
        int(num_blocks.max()),
    )


def _sorted_sample(
    rows: DataFrame,
    keys: Sequence[str],
    place: Column,
    fraction: float,
    has_copies: bool,
) -> tuple[pa.Table, float]:
    """Return a sorted sample of key `hash` and `place`, and the fraction used, lowered to fit the sample size cap.

    Inputs without duplicates are sampled by hash, since Spark can push that filter down through aggregates.
    """
    draw = (
        rand(0)
        if has_copies
        else shiftrightunsigned(xxhash64(*keys, place), 11) / 2**53
    )
    projected_df = rows.select(
        xxhash64(*keys).alias("hash"), place.alias("place"), draw.alias("lot")
    )
    sampled_df = projected_df.where(col("lot") < fraction)
    # Cache a sample that may need downsampling so the source is evaluated only once.
    may_be_large = estimated_bytes(rows) > _MOST_SAMPLES / fraction * _MIN_BYTES_PER_ROW
    with cached(sampled_df) if may_be_large else nullcontext():
        while (
            len(
                sample := sampled_df.limit(_MOST_SAMPLES + 1)
                .orderBy("hash", "place")
                .toArrow()
            )
            > _MOST_SAMPLES
        ):
            fraction *= 0.9 * _MOST_SAMPLES / sampled_df.count()
            sampled_df = sampled_df.where(col("lot") < fraction)
    return sample, fraction


def join_on_keys(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on identically named columns using null-safe equality."""
    aliases = {key: f"_other_{key}" for key in keys}
    condition = reduce(
        and_, [col(key).eqNullSafe(col(alias)) for key, alias in aliases.items()]
    )
    return left.join(right.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )


def lookup_join(
    fact_df: DataFrame, dim_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a possibly skewed fact table with a dimension table that has few rows per key.

    A dimension under Spark's broadcast threshold uses a plain join. Otherwise each hot key is salted to
    spread its fact rows over several tasks, and its dimension rows are replicated for every salt value.
    Key comparison is null-safe.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError("a lookup cannot keep unmatched dimension rows")
    threshold = (
        fact_df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    if (
        fact_df.isStreaming
        or estimated_bytes(dim_df) <= threshold
        or not (hot := find_hot_keys(fact_df, keys))
    ):
        return join_on_keys(fact_df, dim_df, keys, how)
    num_salts = coalesce("_blocks", lit(1))
    salted_df = hot.attach(fact_df, "_blocks", "left").withColumn(
        "_salt", pmod(row_hash(fact_df), num_salts)
    )
    cast_df = dim_df.withColumns(
        {key: col(key).cast(dict(fact_df.dtypes)[key]) for key in keys}
    )
    replicated_df = hot.attach(cast_df, "_blocks", "left").withColumn(
        "_salt", explode(sequence(lit(0), num_salts - 1))
    )
    return join_on_keys(
        salted_df.drop("_blocks"), replicated_df.drop("_blocks"), [*keys, "_salt"], how
    ).drop("_salt")


def prefilter_by_join_keys(
    rows: DataFrame, keys_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Drop most `rows` that have no match in `keys_df` ahead of a join, without shuffling them.

    The join keys are broadcast as a bounded bitmap of their hashes (a single-hash Bloom filter). Matching rows always
    pass, and the false positive rate grows as the bitmap fills. Key comparison is null-safe.
    """
    key_hash = xxhash64(*[col(key).try_cast(dict(keys_df.dtypes)[key]) for key in keys])
    word_idx = pmod(shiftright(key_hash, 6), lit(_SIEVE_WORDS))
    bit_idx = key_hash.bitwiseAND(63).cast("int")
    bits = bit_or(call_function("shiftleft", lit(1).cast("bigint"), bit_idx))
    bitmap_df = broadcast(
        keys_df.groupBy(word_idx.alias("_word")).agg(bits.alias("_bits"))
    )
    return rows.join(
        bitmap_df,
        (word_idx == col("_word")) & (bit_get("_bits", bit_idx) == 1),
        "left_semi",
    )


def grid_size(left_count: str, right_count: str, tile_rows: int) -> list[Column]:
    """Return the grid dimensions `_across` and `_down` for tiles of at most `tile_rows` rows per join side."""
    return [
        ceil(col(left_count) / tile_rows).alias("_across"),
        ceil(col(right_count) / tile_rows).alias("_down"),
    ]


def assign_tiles(left: DataFrame, right: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Replace each row's `grid_size` columns (null means one tile) with its tile coordinates `_x` and `_y`.

    Left rows are replicated along a grid column and right rows along a grid row, so each pair shares exactly one tile.
    """

    def salt_and_replicate(
        rows: DataFrame, salted: tuple[str, str], replicated: tuple[str, str]
    ) -> DataFrame:
        (salt_axis, salt_size), (replica_axis, replica_size) = salted, replicated
        return (
            rows.withColumn(
                salt_axis, pmod(row_hash(rows), coalesce(salt_size, lit(1)))
            )
            .withColumn(
                replica_axis,
                explode(sequence(lit(0), coalesce(replica_size, lit(1)) - 1)),
            )
            .drop(salt_size, replica_size)
        )

    x, y = ("_x", "_across"), ("_y", "_down")
    return salt_and_replicate(left, x, y), salt_and_replicate(right, y, x)


def row_hash(rows: DataFrame) -> Column:
    """Hash all columns that contain no maps or variants. Unlike a random salt, this is stable across task retries."""
    return xxhash64(
        *[
            quoted(name)
            for name, dtype in rows.dtypes
            if "map<" not in dtype and "variant" not in dtype
        ]
    )


def repartition_if_small(rows: DataFrame, like: DataFrame | None = None) -> DataFrame:
    """Repartition an input that is too small to give every core a split. Use before expensive per-row work.

    A stream has no size estimate, so pass a comparable table as `like`.
    """
    cores = rows.sparkSession.sparkContext.defaultParallelism
    is_small = (
        estimated_bytes(rows if like is None else like) < cores * _SMALL_SPLIT_BYTES
    )
    return rows.repartition(cores) if is_small else rows


def broadcast_if_small(rows: DataFrame, max_rows: int = 100_000) -> DataFrame:
    """Count `rows` and add a broadcast hint if within `max_rows`; larger tables are left to a shuffle join."""
    return broadcast(rows) if rows.count() <= max_rows else rows
