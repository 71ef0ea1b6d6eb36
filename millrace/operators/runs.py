"""Operators on runs of consecutive rows (the "one or more" quantifier), with linear cost regardless of run length."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, lit, struct, when

from millrace.functions.columns import as_column
from millrace.operators.timeline import Timeline, Value


def measure_preceding_run(
    timeline: Timeline,
    is_member: Column,
    is_anchor: Column,
    columns: Sequence[str],
    *,
    within: timedelta,
    time: str = "event_time",
    anchor_time: str | None = None,
) -> DataFrame:
    """Measure the run of `is_member` rows immediately preceding each `is_anchor` row.

    Only members at most `within` older than the anchor's `anchor_time` (which defaults to `time`) are counted.
    Returns one row per anchor with such members: its keys and `columns`, which must uniquely identify it,
    the member count as `run_length`, and the earliest member time as `run_start`.
    """
    is_member = coalesce(is_member, lit(False))
    terminator = struct(
        is_anchor.alias("_is_anchor"), col(anchor_time or time).alias("_at"), *columns
    )
    return (
        timeline.next_known(_ending=when(~is_member, terminator))
        .rows.where(
            is_member
            & col("_ending._is_anchor")
            & (col("_ending._at") <= col(time) + within)
        )
        .groupBy(
            *timeline.keys, *[col("_ending")[name].alias(name) for name in columns]
        )
        .agg(count("*").alias("run_length"), F.min(time).alias("run_start"))
    )


def segment_sum(timeline: Timeline, is_start: Column, **values: Value) -> Timeline:
    """Compute running sums of non-null values, resetting at each row where `is_start` is true."""
    inputs = {f"_own_{name}": as_column(value) for name, value in values.items()}
    timeline = timeline.assign(_opens_segment=is_start, **inputs).running_sum(
        **{name: f"_own_{name}" for name in values}
    )
    prior_totals = struct(
        *[expr(f"{name} - _own_{name}").alias(name) for name in values]
    )
    return (
        timeline.last_known(_base=when(col("_opens_segment"), prior_totals))
        .assign(
            **{name: expr(f"{name} - coalesce(_base.{name}, 0)") for name in values}
        )
        .drop("_base", "_opens_segment", *inputs)
    )


def collapse_runs(
    timeline: Timeline, label_col: str, columns: Sequence[str]
) -> Timeline:
    """Collapse each maximal run of equal `label_col` values to its last row, adding `run_length` and `first_row`.

    `first_row` is a struct of `columns`. A bounded pattern over the result is equivalent to a pattern with unbounded
    greedy quantifiers over the original rows.
    """
    label_struct = struct(col(label_col).alias("label"))
    timeline = (
        timeline.number("_turn")
        .previous(_earlier=label_struct)
        .following(_later=label_struct)
    )
    run_start = when(
        ~label_struct.eqNullSafe(col("_earlier")), struct("_turn", *columns)
    )
    return (
        timeline.last_known(first_row=run_start)
        .where(~label_struct.eqNullSafe(col("_later")))
        .assign(
            run_length=expr("_turn - first_row._turn + 1"),
            first_row=col("first_row").dropFields("_turn"),
        )
        .drop("_turn", "_earlier", "_later")
    )
