"""User activity jobs: sessionization, inactivity alerts and request rates."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, current_timestamp, when

from millrace.functions.columns import not_null
from millrace.functions.text import md5_prefix_to_int
from millrace.functions.times import HOUR, MINUTE, epoch_micros, duration_to_micros
from millrace.operators.greedy import select_non_overlapping
from millrace.operators.joins import as_of_join
from millrace.operators.timeline import Timeline
from millrace.operators.windows import (
    merge_sessions,
    session_fragments,
    sessions,
    tumble,
)
from millrace.sources.inputs import read_input
from millrace.streaming.event_order import EventTimeBatch, process_in_event_order
from millrace.streaming.run import EVENT_CLOCK, Run, RunOptions


def dynamic_gap_sessions(
    spark: SparkSession,
    input_dir: str,
    *,
    gap: timedelta = 30 * MINUTE,
    vip_gap: timedelta = HOUR,
) -> DataFrame:
    """Sessionize user events, using `vip_gap` as the session gap when the user was a VIP at event time."""
    actions = read_input(spark, input_dir, "user_actions").where(
        not_null("user_id", "event_time")
    )
    profiles = read_input(spark, input_dir, "profile_versions")
    events = as_of_join(
        actions.select("event_id", "user_id", "event_time"),
        profiles,
        ["user_id"],
        ["segment"],
    )
    dynamic_gap = when(col("segment") == "vip", vip_gap).otherwise(gap)
    return sessions(events, "event_time", ["user_id"], min(gap, vip_gap), dynamic_gap)


def inactivity_alerts(
    spark: SparkSession,
    input_dir: str,
    options: RunOptions | None = None,
    *,
    timeout: timedelta = 30 * MINUTE,
) -> DataFrame:
    """Emit one alert each time a user has been inactive for `timeout`."""
    run = Run(spark, input_dir, options)
    alerts_sink = run.output("alerts")
    open_sessions = run.state("pending_alerts")

    def emit_alerts(batch: EventTimeBatch) -> None:
        fragments = session_fragments(batch.rows, "event_time", ["user_id"], timeout)
        user_sessions = merge_sessions(
            batch.resume(open_sessions, fragments), ["user_id"]
        )
        alerts = user_sessions.where(batch.covers("session_end")).select(
            "user_id",
            (col("session_end") - timeout).alias("last_event_time"),
            col("session_end").alias("alert_time"),
        )
        alerts_sink.append(alerts, batch.version)
        batch.carry(open_sessions, user_sessions.where(batch.is_pending("session_end")))

    process_in_event_order(
        run,
        run.stream("user_actions")
        .where(not_null("user_id"))
        .select("user_id", "event_time"),
        emit_alerts,
    )
    return alerts_sink.read()


def periodic_user_counts(
    spark: SparkSession,
    input_dir: str,
    options: RunOptions | None = None,
    *,
    period: timedelta = 5 * MINUTE,
) -> DataFrame:
    """Count each user's events in fixed-length windows that start at an event, so idle users produce no output."""
    run = Run(spark, input_dir, options)
    counts_sink = run.output("period_counts")
    open_periods = run.state("open_periods")
    event_micros = epoch_micros("event_time")

    def emit_counts(batch: EventTimeBatch) -> None:
        counts_by_time = batch.rows.groupBy("user_id", "event_time").agg(
            count("*").alias("event_count")
        )
        timeline = Timeline.of(
            batch.resume(open_periods, counts_by_time), ["user_id"], ["event_time"]
        )
        periods = (
            select_non_overlapping(
                timeline, event_micros, event_micros + duration_to_micros(period)
            )
            .last_known(period_start=when(col("picked"), col("event_time")))
            .rows.groupBy(
                "user_id",
                "period_start",
                (col("period_start") + period).alias("emit_time"),
            )
            .agg(F.sum("event_count").alias("event_count"))
        )
        counts_sink.append(periods.where(batch.covers("emit_time")), batch.version)
        pending = periods.where(batch.is_pending("emit_time"))
        batch.carry(
            open_periods,
            pending.selectExpr("user_id", "period_start AS event_time", "event_count"),
        )

    process_in_event_order(
        run,
        run.stream("user_actions")
        .where(not_null("user_id"))
        .select("user_id", "event_time"),
        emit_counts,
    )
    return counts_sink.read()


def ip_bucket_rate_limit(
    spark: SparkSession,
    input_dir: str,
    options: RunOptions | None = None,
    *,
    buckets: int = 1_000_000,
    limit: int = 10,
) -> DataFrame:
    """Report IP hash buckets that exceed `limit` requests per minute. Hashing bounds the number of counters."""
    run = Run(spark, input_dir, options)
    requests = run.watermarked(run.stream("user_actions").where(not_null("ip")))
    bucketed = requests.withColumn("bucket", md5_prefix_to_int(col("ip")) % buckets)
    per_minute = tumble(
        bucketed, EVENT_CLOCK, MINUTE, ["bucket"], request_count=count("*")
    ).drop("window_end")
    return run.maintain(
        "noisy_buckets",
        per_minute.where(col("request_count") > limit),
        ["bucket", "window_start"],
    )


def wall_clock_windows(
    spark: SparkSession,
    input_dir: str,
    options: RunOptions | None = None,
    *,
    size: timedelta = MINUTE,
) -> DataFrame:
    """Count events per type in processing-time windows. A replay assigns events to different windows."""
    run = Run(spark, input_dir, options)
    events = run.stream("user_actions").select(
        "event_type", current_timestamp().alias("processed_at")
    )
    # The watermark evicts state for old windows; its delay tolerates the system clock moving backwards.
    counts = tumble(
        events.withWatermark("processed_at", "1 hour"),
        "processed_at",
        size,
        ["event_type"],
        event_count=count("*"),
    )
    return run.maintain("event_counts", counts, ["event_type", "window_start"])
