"""Combine multiple streams into one query, and fan out a micro-batch to multiple outputs."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import isnotnull, struct

from millrace.session import cached, run_concurrently
from millrace.sources.sinks import ParquetFolder
from millrace.sources.table import Table

View = Callable[[DataFrame], DataFrame]


def union_all(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def connect(**streams: DataFrame) -> DataFrame:
    """Union streams with different schemas, nesting each in a struct under its name. Use `side` to extract one."""
    return union_all(
        *[stream.select(struct("*").alias(name)) for name, stream in streams.items()]
    )


def side(connected: DataFrame, name: str) -> DataFrame:
    return connected.where(isnotnull(name)).select(f"{name}.*")


def fan_out(
    df: DataFrame, version: int, outputs: Mapping[Table | ParquetFolder, View]
) -> None:
    """Cache `df`, then apply each output's transform and write the results concurrently."""
    with cached(df):
        writes = [
            partial(
                (
                    table.upsert
                    if isinstance(table, Table) and table.keys
                    else table.append
                ),
                transform(df),
                version,
            )
            for table, transform in outputs.items()
        ]
        run_concurrently(*writes)
