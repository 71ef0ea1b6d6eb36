"""Run a keyed process on a table: one shuffle, a Spark sort, and one pass that holds one key's state at a time."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from datetime import datetime
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, isnotnull, isnull, lit, struct, when

from millrace.functions.columns import quoted
from millrace.functions.times import timestamp_literal
from millrace.functions.tuples import arrow_schema, tuples_to_batches, batches_to_tuples
from millrace.keyed.agenda import PagedPriorityQueue
from millrace.keyed.process import (
    KeyedProcess,
    RowLayout,
    KeyRunner,
    before,
    inclusive_upper_bound,
)
from millrace.operators.timeline import Timeline

_SEGMENT_COLUMN = "_stretch"


def process_table(
    df: DataFrame, process: KeyedProcess, resets: Column | None = None
) -> DataFrame:
    """Return the results of `process`, firing all remaining timers at the end. Rows with a null event time are dropped.

    A key's rows are handled by a single task, because each may depend on all earlier ones. If certain rows, such as
    a checkout, leave the process with no state or timers, pass a condition matching them as `resets`. The segments
    between them are then processed in parallel, even for a hot key.
    """

    def process_segment(runner: KeyRunner, results: Iterator[tuple]) -> Iterator[tuple]:
        yield from results
        yield from runner.advance(inclusive_upper_bound(datetime.max))

    return _map_segments(
        _assign_segments(df, process, resets), process, process_segment, process.returns
    )


def compute_state_at(
    history_df: DataFrame,
    process: KeyedProcess,
    as_of: datetime,
    resets: Column | None = None,
) -> DataFrame:
    """Compute the state of `process` just before `as_of`, to bootstrap a stream starting at that time.

    Returns one row per key with any state or timer: the key columns, one column per state, `timers` and `as_of`.
    Entries with a TTL are treated as written at `as_of`. With `resets`, only each key's last segment is processed.
    """

    def snapshot_state(runner: KeyRunner, results: Iterator[tuple]) -> Iterator[tuple]:
        for stage in (results, runner.advance(before(as_of))):
            for _ in stage:
                continue
        context = runner.context
        if context.timers or any(map(len, context.states.values())):
            yield *context.key, *[
                state.export() for state in context.states.values()
            ], context.timers, as_of

    state_fields = [
        f"{quoted(name)} {descriptor.type}"
        for name, descriptor in process.state.items()
    ]
    key_schema = history_df.select(*process.keys).schema.toNullable().toDDL()
    schema = ", ".join(
        [
            key_schema,
            *state_fields,
            "timers map<string, timestamp_ntz>, as_of timestamp_ntz",
        ]
    )
    segmented_df = _assign_segments(
        history_df.where(col(process.order[0]) < timestamp_literal(as_of)),
        process,
        resets,
    )
    return _map_segments(
        segmented_df.where(isnull(_SEGMENT_COLUMN)), process, snapshot_state, schema
    )


def _assign_segments(
    df: DataFrame, process: KeyedProcess, resets: Column | None
) -> DataFrame:
    """Add a segment ID: the sort key of the reset row that ends the segment, or null for a key's last segment."""
    df = df.where(isnotnull(process.order[0]))
    if resets is None:
        return df.withColumn(_SEGMENT_COLUMN, lit(None).cast("int"))
    reset_sort_key = when(resets, struct(*process.order))
    timeline = Timeline.of(df, process.keys, process.order, distinct=True).next_known(
        **{_SEGMENT_COLUMN: reset_sort_key}
    )
    return timeline.rows.select(
        *map(quoted, df.columns),
        coalesce(reset_sort_key, _SEGMENT_COLUMN).alias(_SEGMENT_COLUMN),
    )


def _map_segments(
    df: DataFrame,
    process: KeyedProcess,
    segment_fn: Callable[[KeyRunner, Iterator[tuple]], Iterator[tuple]],
    output_schema: str,
) -> DataFrame:
    columns = df.columns[:-1]
    schema = arrow_schema(output_schema)

    def process_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
        layout = RowLayout(process, columns)

        def process_rows(
            runner: KeyRunner, segment: Iterable[tuple]
        ) -> Iterator[tuple]:
            for row in segment:
                runner.agenda.push(sort_key := layout.place(row), row[:-1])
                yield from runner.advance(sort_key)

        for (key, _), segment in groupby(
            batches_to_tuples(batches), lambda row: (layout.key(row), row[-1])
        ):
            runner = KeyRunner(
                process, layout, key, PagedPriorityQueue(), stores={}, sizes={}
            )
            yield from segment_fn(runner, process_rows(runner, segment))

    sorted_df = df.repartition(*process.keys, _SEGMENT_COLUMN).sortWithinPartitions(
        *process.keys, _SEGMENT_COLUMN, *process.order
    )
    return sorted_df.mapInArrow(
        lambda batches: tuples_to_batches(process_partition(batches), schema),
        output_schema,
    )
