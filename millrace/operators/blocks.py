"""Block nested loop join that pairs all blocks of two tables without shuffling a copy for each pair."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame

from millrace.session import materialize

_MIN_PARALLELISM = 4


def block_nested_loop_join(
    outer_df: DataFrame,
    inner_df: DataFrame,
    join_blocks: Callable[[pa.Table, Iterator[pa.Table]], pa.Table],
    schema: str,
) -> DataFrame:
    """Join each block of `outer_df` with all blocks of `inner_df` using `join_blocks`.

    A block is one partition and should be at most a few megabytes. Both sides are materialized once. The inner blocks
    are coalesced into a few splits, and each task iterates over one split for one outer block. `join_blocks` therefore
    produces only a few partial results per outer block, regardless of the number of inner blocks.
    """
    outer_df = _serialize_partitions(outer_df, "held")
    inner_df = _serialize_partitions(inner_df, "passing")
    num_cores = outer_df.sparkSession.sparkContext.defaultParallelism
    num_splits = max(
        _MIN_PARALLELISM, math.ceil(num_cores / max(1, outer_df.rdd.getNumPartitions()))
    )

    def join_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = (
            pair for batch in batches for pair in zip(batch["held"], batch["passing"])
        )
        for outer, group in groupby(pairs, lambda pair: pair[0].as_py()):
            yield from join_blocks(
                _deserialize_partition(outer),
                (_deserialize_partition(inner.as_py()) for _, inner in group),
            ).to_batches()

    return (
        inner_df.coalesce(num_splits)
        .crossJoin(outer_df.hint("shuffle_replicate_nl"))
        .mapInArrow(join_partition, schema)
    )


def _serialize_partitions(df: DataFrame, name: str) -> DataFrame:
    """Serialize each non-empty partition to a single binary value in Arrow IPC format."""

    def serialize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if block := list(batches):
            sink = pa.BufferOutputStream()
            with pa.ipc.new_stream(sink, block[0].schema) as writer:
                writer.write_table(pa.Table.from_batches(block).combine_chunks())
            yield pa.record_batch({name: [sink.getvalue().to_pybytes()]})

    return materialize(df.mapInArrow(serialize, f"{name} binary"))


def _deserialize_partition(payload: bytes) -> pa.Table:
    return pa.ipc.open_stream(payload).read_all()
