"""Read a streaming aggregation's checkpointed state, or bootstrap an aggregation with initial state."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from millrace.sources.inputs import stream_files
from millrace.sources.table import Table


def read_aggregation_state(
    spark: SparkSession, checkpoint: str, buffer_names: Sequence[str | None]
) -> DataFrame:
    """Read the keys and aggregation buffers from a stopped or running query's checkpoint without modifying it.

    `buffer_names` lists the buffers in aggregate order; use None to skip one. `count`, `min`, `max` and
    an integer `sum` have one buffer each; a decimal `sum` has two: the sum and an is-empty flag.
    """
    state_df = spark.read.format("statestore").load(checkpoint)
    keys = state_df.schema["key"].dataType.names
    aliases = [name or f"_unused_{index}" for index, name in enumerate(buffer_names)]
    return (
        state_df.select("key.*", "value.*")
        .toDF(*keys, *aliases)
        .select(*keys, *filter(None, buffer_names))
    )


def write_once(seed: Table, build_df: Callable[[], DataFrame]) -> DataFrame:
    """Return the rows of `seed`, first building and writing them if no earlier run has done so."""
    if seed.commit() is None:
        seed.overwrite(build_df())
    return seed.read()


def with_initial_state(seed: Table, stream: DataFrame) -> DataFrame:
    """Return `stream` with the rows of `seed` added to its first micro-batch.

    An aggregation over the result starts with the seed as its initial state. The query's checkpoint
    records the seed files as processed, so a restart does not apply them again.
    """
    seed_stream = stream_files(
        seed.spark, f"{seed.path}/{seed.commit().written}", seed.read().schema
    )
    return seed_stream.unionByName(stream, allowMissingColumns=True)
