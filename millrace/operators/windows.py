"""Time window aggregations. Bounds are returned as `window_start` (inclusive) and `window_end` (exclusive)."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    call_function,
    coalesce,
    col,
    count,
    count_if,
    equal_null,
    explode,
    isnull,
    lead,
    lit,
    sequence,
    struct,
    timestamp_add,
    when,
)
from pyspark.sql.types import TimestampType

from millrace.functions.columns import named, not_null
from millrace.functions.times import (
    ZERO_DURATION,
    floor_time,
    from_zoned,
    duration_to_micros,
)
from millrace.operators.timeline import Timeline


def hop(
    rows: DataFrame,
    time: str,
    size: timedelta,
    slide: timedelta,
    keys: Sequence[str] = (),
    offset: timedelta = ZERO_DURATION,
    **aggregates: Column,
) -> DataFrame:
    """Aggregate a table or stream over hopping windows of `size` that start every `slide`. Null times are dropped."""
    window = F.window(
        time,
        *[
            f"{duration_to_micros(duration)} microseconds"
            for duration in (size, slide, offset)
        ],
    )
    to_bound = (
        from_zoned if isinstance(rows.schema[time].dataType, TimestampType) else col
    )
    bounds = {
        "window_start": to_bound("window.start"),
        "window_end": to_bound("window.end"),
    }
    return (
        rows.groupBy(*keys, window)
        .agg(*named(aggregates))
        .select(*keys, *named(bounds), *aggregates)
    )


def tumble(
    rows: DataFrame,
    time: str,
    size: timedelta,
    keys: Sequence[str] = (),
    offset: timedelta = ZERO_DURATION,
    **aggregates: Column,
) -> DataFrame:
    """Aggregate a table or stream over tumbling windows of `size`."""
    return hop(rows, time, size, size, keys, offset, **aggregates)


def _cumulative_step_sums(
    rows: DataFrame,
    time: str,
    step: timedelta,
    size: timedelta,
    keys: Sequence[str],
    offset: timedelta,
    sums: Mapping[str, Column],
) -> DataFrame:
    """Return running sums since `window_start` for each non-empty step, with the next one's end as `_next_end`."""
    if rows.isStreaming:
        raise ValueError(
            "on a stream, use GrowingWindows from millrace.streaming.growing_windows"
        )
    if size % step:
        raise ValueError("size must be a multiple of step")
    step_sums = tumble(
        rows,
        time,
        step,
        keys,
        offset % step,
        **{name: F.sum(value) for name, value in sums.items()},
    )
    # A partition has at most size / step rows.
    window_spec = Window.partitionBy(*keys, "window_start").orderBy("window_end")
    return (
        step_sums.withColumn("window_start", floor_time("window_start", size, offset))
        .withColumns({name: F.sum(name).over(window_spec) for name in sums})
        .withColumn("_next_end", lead("window_end").over(window_spec))
    )


def cumulate(
    rows: DataFrame,
    time: str,
    step: timedelta,
    size: timedelta,
    keys: Sequence[str] = (),
    offset: timedelta = ZERO_DURATION,
    **sums: Column,
) -> DataFrame:
    """Sum over cumulative windows that share a start and grow by `step` until they reach `size`, then reset.

    Rows are pre-aggregated per step, so only the partial sums are exploded across the window ends.
    """
    last_end = coalesce(col("_next_end") - step, col("window_start") + size)
    repeat_count = call_function("div", last_end - col("window_end"), lit(step))
    return (
        _cumulative_step_sums(rows, time, step, size, keys, offset, sums)
        .withColumn("_repeat", explode(sequence(lit(0), repeat_count)))
        .withColumn(
            "window_end",
            timestamp_add(
                "MICROSECOND", col("_repeat") * duration_to_micros(step), "window_end"
            ),
        )
        .drop("_next_end", "_repeat")
    )


def early_firings(
    rows: DataFrame,
    time: str,
    size: timedelta,
    trigger_interval: timedelta,
    keys: Sequence[str] = (),
    offset: timedelta = ZERO_DURATION,
    **sums: Column,
) -> DataFrame:
    """Return tumbling window sums at each `fire_time`: after every non-empty trigger interval and at window close."""
    close_time = col("window_start") + size
    fire_times = when(isnull("_next_end"), array("window_end", close_time)).otherwise(
        array("window_end")
    )
    return (
        _cumulative_step_sums(rows, time, trigger_interval, size, keys, offset, sums)
        .withColumn("fire_time", explode(array_distinct(fire_times)))
        .select(
            *keys,
            "window_start",
            "fire_time",
            (col("fire_time") == close_time).alias("is_final"),
            *sums,
        )
    )


def session_fragments(
    rows: DataFrame,
    time: str,
    keys: Sequence[str],
    min_gap: timedelta,
    gap: Column | None = None,
) -> DataFrame:
    """Pre-aggregate events into one session fragment per key and time bucket of `min_gap`.

    Each event extends its session by its own `gap`, which defaults to `min_gap` and must not be shorter, so
    events in the same bucket always share a session.
    """
    event_end = col(time) + (min_gap if gap is None else gap)
    return (
        rows.where(not_null(time))
        .groupBy(*keys, floor_time(time, min_gap).alias("_slot"))
        .agg(
            F.min(time).alias("session_start"),
            F.max(event_end).alias("session_end"),
            count("*").alias("event_count"),
        )
        .drop("_slot")
    )


def merge_sessions(fragments: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge overlapping or adjacent session fragments or complete sessions.

    The number of fragments per key is bounded by the time range, regardless of the number of events.
    """
    window_spec = Window.partitionBy(*keys).orderBy("session_start", "session_end")
    max_previous_end = F.max("session_end").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        fragments.withColumn("_opens", col("session_start") > max_previous_end)
        .withColumn("_session", count_if("_opens").over(window_spec))
        .groupBy(*keys, "_session")
        .agg(
            F.min("session_start").alias("session_start"),
            F.max("session_end").alias("session_end"),
            F.sum("event_count").alias("event_count"),
        )
        .drop("_session")
    )


def sessions(
    rows: DataFrame,
    time: str,
    keys: Sequence[str],
    min_gap: timedelta,
    gap: Column | None = None,
) -> DataFrame:
    """Sessionize events by key, returning `session_start`, `session_end` and `event_count`."""
    return merge_sessions(session_fragments(rows, time, keys, min_gap, gap), keys)


def with_window_tail(
    timeline: Timeline, time: str, size: timedelta, columns: Sequence[str]
) -> Timeline:
    """Annotate each row with the last row of its tumbling window, so that a filter can evict rows.

    Adds `window_start`, `rows_after` (the number of later rows in the window) and `last_row`, a struct of
    the last row's `columns`.
    """
    timeline = (
        timeline.assign(window_start=floor_time(time, size))
        .number("_turn")
        .following(_next_window="window_start")
    )
    row_if_last = when(
        ~equal_null("window_start", "_next_window"), struct("_turn", *columns)
    )
    last_row = coalesce(row_if_last, col("last_row"))
    return (
        timeline.next_known(last_row=row_if_last)
        .assign(
            rows_after=last_row["_turn"] - col("_turn"),
            last_row=last_row.dropFields("_turn"),
        )
        .drop("_turn", "_next_window")
    )
