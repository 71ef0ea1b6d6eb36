"""User-defined streaming aggregation in panes that fire and purge on a count or processing-time trigger.

Rows are pre-aggregated map-side, so a hot key is spread across all tasks and only accumulators are shuffled or
stored. An accumulator cannot be split, but a pane must close at an exact row count. Each task therefore splits rows
that do not fill a pane into chunks of 1, 2, 4, ... rows, so that a subset exactly fills a pane's remaining capacity.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterable, Iterator, Sequence
from datetime import timedelta
from functools import reduce
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from millrace.functions.tuples import arrow_schema, tuples_to_batches, batches_to_tuples
from millrace.keyed.on_streams import Writer, process_by_wall_clock
from millrace.keyed.process import Context, KeyedProcess
from millrace.keyed.state import ValueStateDescriptor
from millrace.operators.custom import ACCUMULATOR, Aggregator, frames_by_key
from millrace.streaming.run import Run


def aggregate_in_panes(
    run: Run,
    stream: DataFrame,
    keys: Sequence[str],
    aggregator: Aggregator,
    write_batch: Writer,
    *,
    most_rows: int,
    longest: timedelta,
) -> None:
    """Emit and clear a key's pane when it reaches `most_rows` rows, has been open for `longest`, or a final run ends.

    Each output row has the key columns, `row_count`, `opened_at`, the aggregate's `result` and its `accumulator`.
    Use `merge_accumulators` to compute the result over any set of panes. Every input row is in exactly one pane.
    """
    if most_rows < 1:
        raise ValueError("a pane must hold at least one row")
    key_schema = stream.select(*keys).schema.toNullable().toDDL()
    partial_schema = (
        f"{key_schema}, pieces array<struct<size: bigint, accumulator: binary>>"
    )
    schema = arrow_schema(partial_schema)

    def pre_aggregate(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            group_keys, group_pdfs = frames_by_key(batch, keys)
            for key, pdf in zip(batches_to_tuples(group_keys.to_batches()), group_pdfs):
                sizes = compute_chunk_sizes(len(pdf), most_rows)
                chunks = [
                    pdf.iloc[end - size : end]
                    for size, end in zip(sizes, np.cumsum(sizes))
                ]
                yield *key, [
                    (len(chunk), pickle.dumps(aggregator.summarize(chunk)))
                    for chunk in chunks
                ]

    partials_df = stream.mapInArrow(
        lambda batches: tuples_to_batches(pre_aggregate(batches), schema),
        partial_schema,
    )
    process_by_wall_clock(
        run,
        partials_df,
        _PaneProcess(keys, key_schema, aggregator, most_rows, longest),
        write_batch,
    )


def compute_chunk_sizes(row_count: int, pane_size: int) -> list[int]:
    """Split `row_count` into full panes, followed by the remainder in chunks of descending size.

    Greedily taking each chunk that fits reaches any total up to the remainder exactly.
    """
    full_panes, remainder = divmod(row_count, pane_size)
    powers_of_two = [1 << bit for bit in range((remainder + 1).bit_length() - 1)]
    return [pane_size] * full_panes + sorted(
        filter(None, [*powers_of_two, remainder - sum(powers_of_two)]), reverse=True
    )


class _PaneProcess(KeyedProcess):
    order = ()
    state = {
        "pane": ValueStateDescriptor(
            "struct<size: bigint, opened_at: timestamp_ntz, accumulator: binary>"
        )
    }

    def __init__(
        self,
        keys: Sequence[str],
        key_schema: str,
        aggregator: Aggregator,
        most_rows: int,
        longest: timedelta,
    ):
        self.keys = list(keys)
        self._aggregator = aggregator
        self._most_rows = most_rows
        self._longest = longest
        self.returns = f"""{key_schema}, row_count bigint, opened_at timestamp_ntz, {ACCUMULATOR} binary,
            result {aggregator.returns}"""

    def on_row(self, row: Any, context: Context) -> Iterator[tuple]:
        for size, accumulator in row.pieces:
            if size == self._most_rows:
                yield self._written(context, (size, context.now, accumulator))
        chunks = [chunk for chunk in row.pieces if chunk[0] < self._most_rows]
        while chunks:
            size, opened_at, *accumulators = context["pane"].get((0, context.now))
            remaining_chunks = []
            for chunk in chunks:
                if size + chunk[0] <= self._most_rows:
                    size += chunk[0]
                    accumulators.append(chunk[1])
                else:
                    remaining_chunks.append(chunk)
            merged = reduce(self._aggregator.merge, map(pickle.loads, accumulators))
            context["pane"].set((size, opened_at, pickle.dumps(merged)))
            context.timers["flush"], chunks = (
                opened_at + self._longest,
                remaining_chunks,
            )
            if size == self._most_rows:
                yield from self.on_timer("flush", context)

    def on_timer(self, name: str, context: Context) -> Iterator[tuple]:
        yield self._written(context, context["pane"].get())
        context["pane"].clear()
        context.timers.clear()

    def _written(self, context: Context, pane: tuple) -> tuple:
        return *context.key, *pane, self._aggregator.finish(pickle.loads(pane[-1]))
