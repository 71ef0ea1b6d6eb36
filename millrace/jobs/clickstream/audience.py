"""Cumulative daily active user counts, published incrementally throughout the day."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, greatest, zeroifnull

from millrace.functions.columns import not_null
from millrace.functions.times import (
    DAY,
    MINUTE,
    SECOND,
    compute_watermark,
    floor_time,
    timestamp_literal,
)
from millrace.operators.timeline import Timeline
from millrace.session import materialize
from millrace.sources.table import Table
from millrace.streaming.arrivals import ArrivalBatch, process_in_arrival_order
from millrace.streaming.event_order import EventTimeBatch
from millrace.streaming.growing_windows import CumulativeWindows
from millrace.streaming.merging import lookup_stored_rows
from millrace.streaming.routing import union_all
from millrace.streaming.run import Run, RunOptions

_VISITOR_KEY = ["day", "user_id"]


def live_active_users(
    spark: SparkSession,
    input_dir: str,
    options: RunOptions | None = None,
    *,
    step: timedelta = MINUTE,
    delay: timedelta = 20 * SECOND,
) -> DataFrame:
    """Publish cumulative daily action and distinct user counts at every `step`, then the day's final result.

    A step fires when the maximum event time is `delay` past it, or when the input ends. A late row is counted from
    the first step of its day that had not fired when it arrived.
    """
    run = Run(spark, input_dir, options)
    results = run.output("active_users")
    visitors = run.state("visitors")
    windows = CumulativeWindows(run.state("steps"), step, DAY)

    def process_batch(batch: ArrivalBatch) -> None:
        prev_watermark, watermark = (
            compute_watermark(max_times.get("event_time"), delay)
            for max_times in (batch.earlier, batch.latest)
        )
        first_step = floor_time(
            greatest("event_time", col("high_water") - delay), step
        ).alias("step")
        bucketed = batch.with_high_water("event_id").select(
            "user_id", expr("date(event_time) AS day"), first_step
        )
        counts = (
            bucketed.where("date(step) = day")
            .groupBy(*_VISITOR_KEY, "step")
            .agg(count("*").alias("actions"))
        )
        counts = materialize(counts)
        deltas = union_all(
            counts, _count_new_visitors(counts, visitors, batch.version, prev_watermark)
        )
        delta_batch = EventTimeBatch(
            batch.version, deltas, prev_watermark, batch.until and watermark
        )
        due = windows.cumulate(
            delta_batch,
            "step",
            action_count=col("actions"),
            active_users=zeroifnull("users"),
        )
        fired = _with_firing_times(due, batch.rows, step, delay).select(
            "window_start",
            "window_end",
            (col("window_end") == col("window_start") + DAY).alias("is_final"),
            "fired_at",
            "action_count",
            "active_users",
        )
        results.append(fired, batch.version)

    actions = run.stream("user_actions").where(not_null("event_time"))
    actions = actions.select("event_id", "user_id", "event_time", "arrival_time")
    process_in_arrival_order(
        run,
        actions,
        process_batch,
        ["event_id"],
        clocks=["event_time"],
        ends_for_good=True,
        is_live=True,
    )
    return results.read()


def _count_new_visitors(
    counts: DataFrame, visitors: Table, version: int, watermark: datetime
) -> DataFrame:
    """Return `users` deltas by `step`. If a user's first visit moves earlier, retract it from the later step."""
    first_visits = (
        counts.where(not_null("user_id"))
        .groupBy(*_VISITOR_KEY)
        .agg(F.min("step").alias("step"))
    )
    stored = lookup_stored_rows(visitors, first_visits, version, _VISITOR_KEY)
    existing = (
        (first_visits.limit(0) if stored is None else stored)
        .groupBy(*_VISITOR_KEY)
        .agg(F.min("step").alias("replaced"))
    )
    updates = first_visits.join(existing, _VISITOR_KEY, "left").where(
        "replaced IS NULL OR step < replaced"
    )
    visitors.append(
        updates, version, forget=col("day") < timestamp_literal(watermark).cast("date")
    )
    deltas = visitors.written(version).selectExpr(
        "stack(2, step, 1L, replaced, -1L) AS (step, users)"
    )
    return deltas.where(not_null("step"))


def _with_firing_times(
    windows: DataFrame, actions: DataFrame, step: timedelta, delay: timedelta
) -> DataFrame:
    """Add `fired_at`: the earliest arrival time at which the watermark reached or passed the window's end."""
    watermark_step = floor_time(col("event_time") - delay, step).alias("window_end")
    watermark_advances = actions.groupBy(watermark_step).agg(
        F.min("arrival_time").alias("fired_at")
    )
    merged = union_all(windows, watermark_advances).withColumn(
        "_age", timestamp_literal(datetime.max) - col("window_end")
    )
    latest_first = Timeline.of(materialize(merged), [], ["_age", "window_start"])
    return latest_first.running_min(fired_at="fired_at").rows.where(
        not_null("window_start")
    )
