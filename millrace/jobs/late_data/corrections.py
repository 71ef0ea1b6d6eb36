"""Reconcile and correct previously published counts."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from millrace.functions.columns import not_null
from millrace.functions.json_fields import json_fields, with_json_object
from millrace.functions.times import HOUR, MINUTE, SECOND, parse_iso_utc
from millrace.operators.lateness import TOO_LATE, with_high_water, with_timeliness
from millrace.operators.ranking import earliest_per_key
from millrace.operators.windows import tumble
from millrace.streaming.run import Run, RunOptions

CORRECTION_FIELDS = {
    "correction_id": "bigint",
    "delta": "bigint",
    "window_start": "string",
}


def nightly_reconciliation(
    spark: SparkSession,
    input_dir: str,
    options: RunOptions | None = None,
    *,
    delay: timedelta = 5 * SECOND,
    allowed_lateness: timedelta = 10 * MINUTE,
) -> DataFrame:
    """Publish the per-user, per-minute counts a streaming job would produce and their deltas to a batch recount."""
    run = Run(spark, input_dir, options)
    keys = ["window_start", "user_id"]
    actions = run.read("user_actions").where(not_null("event_time"))
    arrival_counts = actions.groupBy("arrival_time", "event_time", "user_id").count()
    classified = with_timeliness(
        with_high_water(arrival_counts), MINUTE, delay, allowed_lateness
    )
    accepted = classified.where(not_null("user_id") & (col("timeliness") != TOO_LATE))
    live_counts = run.publish(
        "live_counts", accepted.groupBy(*keys).agg(F.sum("count").alias("live_count"))
    )

    batch_counts = tumble(
        actions.where(not_null("user_id")),
        "event_time",
        MINUTE,
        ["user_id"],
        batch_count=count("*"),
    )
    compared = live_counts.join(batch_counts.drop("window_end"), keys, "full").fillna(
        0, ["live_count", "batch_count"]
    )
    return run.publish(
        "corrections",
        compared.selectExpr("*", "batch_count - live_count AS delta").where(
            "delta <> 0"
        ),
    )


def apply_window_corrections(
    spark: SparkSession, input_dir: str, options: RunOptions | None = None
) -> DataFrame:
    """Apply deduplicated, signed corrections to hourly action counts and publish both base and corrected counts."""
    run = Run(spark, input_dir, options)
    base_counts = run.publish(
        "base_counts",
        tumble(run.read("user_actions"), "event_time", HOUR, base_count=count("*")),
    )
    messages = (
        with_json_object(
            run.read("topic_records").where("topic = 'corrections'"), "body", "message"
        )
        .select("record_time", "record_id", *json_fields("message", CORRECTION_FIELDS))
        .withColumn(
            "applies_at", parse_iso_utc(col("window_start"), allow_fraction=False)
        )
        .where(not_null("correction_id", "delta", "applies_at"))
    )
    deduplicated = earliest_per_key(
        messages, ["correction_id"], ["record_time", "record_id"]
    )
    hourly_corrections = tumble(
        deduplicated,
        "applies_at",
        HOUR,
        correction_count=count("*"),
        delta=F.sum("delta"),
    )
    combined = (
        base_counts.join(hourly_corrections, ["window_start", "window_end"], "full")
        .drop("window_end")
        .fillna(0)
    )
    return run.publish(
        "corrected_counts",
        combined.selectExpr("*", "base_count + delta AS corrected_count"),
    )
