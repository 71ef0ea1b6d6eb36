"""Aggregate matches of non-contiguous patterns whose unbounded quantifiers can match any subset of rows.

There can be 2^n matches, so they are never enumerated. Partial matches with the same possible continuations share one
`MatchStats`, which is extended as a unit during a sweep over the rows before a closing row. Closing rows whose windows
start at the same row share a sweep, and the sweeps for a single key are distributed across all tasks.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from datetime import timedelta
from decimal import Decimal
from itertools import groupby
from typing import Literal

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    collect_set,
    expr,
    lit,
    sort_array,
    struct,
    when,
)

from millrace.functions.times import MICROSECOND
from millrace.functions.tuples import arrow_schema, tuples_to_batches, batches_to_tuples
from millrace.operators.joins import as_of_join
from millrace.operators.skew import lookup_join
from millrace.operators.timeline import Timeline
from millrace.session import materialize

# (match count, max length in rows, max total) for a set of partial matches, or None if there are no matches.
MatchStats = tuple[int, int, int] | None

_EMPTY_MATCH = (1, 0, 0)
_COUNT_OVERFLOW = 10**38
_PAGE_ROWS = 128


@dataclass(frozen=True)
class Step:
    """A pattern step that matches rows satisfying `condition` anywhere after the previous step's rows.

    `takes` is the quantifier: exactly "one" such row, "each" one within some range, or "any" non-empty subset.
    With `rising`, a row matches only if its value exceeds that of the last row the step matched.
    """

    condition: Column
    takes: Literal["one", "each", "any"] = "one"
    rising: bool = False


def aggregate_matches(
    timeline: Timeline,
    steps: Sequence[Step],
    is_closing: Column,
    value: Column,
    within: timedelta,
) -> DataFrame:
    """Return each `is_closing` row preceded by a match of `steps`, with statistics over those matches.

    The lookback window is `within` (inclusive), measured on the timeline's first ordering column.

    Adds `candidates`, the number of window rows that satisfy any step; `match_count`, exact or null beyond 38 digits;
    `longest`, the maximum match length in rows; and `greatest_total`, the maximum sum of `value` over a match. Length
    and total exclude the closing row. `value` must be an integer, and null is treated as zero.

    A sweep takes O(k log v) time for k candidates with a value range of v, and stores one `MatchStats` per value.
    """
    if not 0 < len(steps) < 64 or any(
        step.takes not in ("one", "each", "any") for step in steps
    ):
        raise ValueError(
            "a pattern needs 1 to 63 steps, each of which takes 'one', 'each' or 'any'"
        )
    time_col = timeline.order[0]
    input_cols = timeline.rows.columns
    step_mask = sum(
        when(step.condition, 1 << bit).otherwise(0).cast("long")
        for bit, step in enumerate(steps)
    )
    timeline = timeline.assign(
        _fits=step_mask, _value=coalesce(value.cast("long"), lit(0)), _closes=is_closing
    )
    timeline = timeline.where("_fits > 0 OR _closes").running_sum(
        _number=expr("int(_fits > 0)")
    )
    candidate_value = expr("if(_fits > 0, _value, NULL)")
    df = timeline.overall(
        _low=F.min(candidate_value), _high=F.max(candidate_value)
    ).rows
    df = materialize(
        df.withColumn(
            "_key",
            struct(lit(0), *[name for name in timeline.keys if name in input_cols]),
        )
    )

    candidates_df = df.where("_fits > 0")
    closing_df = df.where("_closes").withColumn(
        "_too_old", col(time_col) - within - MICROSECOND
    )
    join_options = {
        "time": "_too_old",
        "version_time": time_col,
        "tiebreak": "_number",
        "deleted": None,
    }
    closing_df = as_of_join(
        closing_df,
        candidates_df.withColumn("_skipped", col("_number")),
        ["_key"],
        ["_skipped"],
        **join_options,
    )
    bounds = {
        "_first": expr("coalesce(_skipped, 0) + 1"),
        "_last": expr("_number - int(_fits > 0)"),
    }
    closing_df = materialize(closing_df.withColumns(bounds).where("_first <= _last"))
    stats_df = _sweep(
        closing_df, candidates_df, [(step.takes, step.rising) for step in steps]
    )
    joined_df = lookup_join(closing_df, stats_df, ["_key", "_first", "_last"])
    return joined_df.select(
        *input_cols,
        expr("_last - _first + 1 AS candidates"),
        "match_count",
        "longest",
        "greatest_total",
    )


class PartialMatchState:
    """Tracks partial matches over the rows processed so far. Row values must be between `low` and `high`."""

    def __init__(self, steps: Sequence[tuple[str, bool]], low: int, high: int):
        self._loops = [
            _new_loop(quantifier, rising, low, high) for quantifier, rising in steps
        ]
        self._finished: list[MatchStats] = [_EMPTY_MATCH] + [None] * len(steps)

    def take(self, step_mask: int, value: int) -> None:
        """Extend partial matches with one row. Steps are processed in reverse so that no match uses the row twice."""
        for step, loop in reversed(list(enumerate(self._loops))):
            if step_mask >> step & 1 and (
                prefix_stats := _merge_stats(
                    self._finished[step], loop and loop.taking(value)
                )
            ):
                count, max_length, max_total = prefix_stats
                extended_stats = count, max_length + 1, max_total + value
                self._finished[step + 1] = _merge_stats(
                    self._finished[step + 1], extended_stats
                )
                if loop:
                    loop.add(value, extended_stats)

    @property
    def matches(self) -> MatchStats:
        return self._finished[-1]


def _merge_stats(left: MatchStats, right: MatchStats) -> MatchStats:
    if not (left and right):
        return left or right
    return (
        min(left[0] + right[0], _COUNT_OVERFLOW),
        max(left[1], right[1]),
        max(left[2], right[2]),
    )


class _SubsetLoop:
    """Partial matches that may consume or skip a row. If `rising`, a sparse Fenwick tree indexes them by last value."""

    def __init__(self, rising: bool, low: int, high: int):
        self._rising = rising
        self._low = low
        self._size = high - low + 1 if rising else 1
        self._nodes: dict[int, MatchStats] = {}

    def taking(self, value: int) -> MatchStats:
        stats = None
        node = value - self._low if self._rising else 1
        while node:
            stats = _merge_stats(stats, self._nodes.get(node))
            node = node & node - 1
        return stats

    def add(self, value: int, stats: MatchStats) -> None:
        node = value - self._low + 1 if self._rising else 1
        while node <= self._size:
            self._nodes[node] = _merge_stats(self._nodes.get(node), stats)
            node += node & -node


class _RelaxedLoop:
    """Partial matches that must consume every matching row, stored in a min-heap by last value."""

    def __init__(self, rising: bool):
        self._rising = rising
        self._open: list[tuple[int, MatchStats]] = []

    def taking(self, value: int) -> MatchStats:
        stats = None
        while self._open and (not self._rising or self._open[0][0] < value):
            stats = _merge_stats(stats, heapq.heappop(self._open)[1])
        return stats

    def add(self, value: int, stats: MatchStats) -> None:
        heapq.heappush(self._open, (value, stats))


def _new_loop(
    quantifier: str, rising: bool, low: int, high: int
) -> _SubsetLoop | _RelaxedLoop | None:
    return {"any": _SubsetLoop(rising, low, high), "each": _RelaxedLoop(rising)}.get(
        quantifier
    )


def _sweep(
    closing_df: DataFrame, candidates_df: DataFrame, steps: Sequence[tuple[str, bool]]
) -> DataFrame:
    """Compute match statistics per window. Each sweep scans its candidates page by page and emits at window ends."""
    sweep_keys = ["_key", "_first"]
    entry = struct("_number", "_fits", "_value")
    pages = candidates_df.groupBy(
        "_key", expr(f"_number div {_PAGE_ROWS}").alias("_page"), "_low", "_high"
    )
    pages = pages.agg(sort_array(collect_list(entry)).alias("_rows"))
    ends_by_page = closing_df.groupBy(
        *sweep_keys, expr(f"_last div {_PAGE_ROWS}").alias("_page")
    )
    ends_by_page = ends_by_page.agg(collect_set("_last").alias("_stops"))
    bounds_df = closing_df.groupBy(*sweep_keys).agg(F.max("_last").alias("_reach"))
    required_pages_df = bounds_df.withColumn(
        "_page",
        expr(f"explode(sequence(_first div {_PAGE_ROWS}, _reach div {_PAGE_ROWS}))"),
    )
    input_df = lookup_join(
        required_pages_df.join(ends_by_page, [*sweep_keys, "_page"], "left"),
        pages,
        ["_key", "_page"],
    )
    input_df = input_df.withColumn(
        "_rows", expr("filter(_rows, one -> one._number BETWEEN _first AND _reach)")
    )
    input_df = input_df.repartition(*sweep_keys).sortWithinPartitions(
        *sweep_keys, "_page"
    )

    stats_ddl = "_last bigint, match_count decimal(38,0), longest bigint, greatest_total decimal(38,0)"
    output_ddl = (
        f"{closing_df.select(sweep_keys).schema.toNullable().toDDL()}, {stats_ddl}"
    )
    schema = arrow_schema(output_ddl)

    def compute_stats(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
        for (key, first, low, high), sweep_pages in groupby(
            batches_to_tuples(batches), lambda page: page[:4]
        ):
            state = PartialMatchState(steps, low, high)
            for *_, rows, window_ends in sweep_pages:
                for row_number, step_mask, value in rows:
                    state.take(step_mask, value)
                    if window_ends and row_number in window_ends and state.matches:
                        count, max_length, max_total = state.matches
                        yield key, first, row_number, (
                            Decimal(count) if count < _COUNT_OVERFLOW else None
                        ), max_length, Decimal(max_total)

    projected_df = input_df.select(*sweep_keys, "_low", "_high", "_rows", "_stops")
    return projected_df.mapInArrow(
        lambda batches: tuples_to_batches(compute_stats(batches), schema), output_ddl
    )
