"""Approximate distinct counts, frequencies and quantiles in constant space."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    hll_union_agg,
    percentile_approx,
)

from millrace.functions.columns import not_null
from millrace.operators.sketches import CountMinSketch
from millrace.operators.timeline import Timeline
from millrace.sources.inputs import read_input
from millrace.streaming.run import Run, RunOptions


def approx_daily_users(
    spark: SparkSession,
    input_dir: str,
    options: RunOptions | None = None,
    *,
    register_bits: int = 14,
) -> DataFrame:
    """Estimate daily and cumulative distinct users from one stored HyperLogLog sketch per day.

    The standard error is about 1.04 / sqrt(2 ** register_bits), which is 0.8% by default.
    """
    run = Run(spark, input_dir, options)
    actions = run.read("user_actions").where(not_null("user_id", "event_time"))
    per_day = actions.groupBy(col("event_time").cast("date").alias("event_date"))
    sketches = run.publish(
        "daily_sketches",
        per_day.agg(hll_sketch_agg("user_id", register_bits).alias("users")),
    )
    cumulative = Timeline.of(sketches, [], ["event_date"]).running(
        hll_union_agg, hll_union, to_date="users"
    )
    return cumulative.rows.select(
        "event_date",
        hll_sketch_estimate("users").alias("daily_users"),
        hll_sketch_estimate("to_date").alias("users_to_date"),
    )


def approx_product_frequency(
    spark: SparkSession,
    input_dir: str,
    *,
    relative_error: float = 1e-4,
    confidence: float = 0.997,
) -> DataFrame:
    """Estimate each product's frequency in the clickstream using a count-min sketch."""
    product_events = read_input(spark, input_dir, "user_actions").where(
        not_null("product_id")
    )
    count_min = CountMinSketch.sized_for(relative_error, confidence)
    return count_min.estimate(
        count_min.build(product_events, "product_id"), product_events, "product_id"
    )


def approx_amount_percentiles(
    spark: SparkSession, input_dir: str, *, accuracy: int = 10_000
) -> DataFrame:
    """Estimate p50, p95 and p99 payment amounts per currency, with a relative rank error of at most 1 / `accuracy`."""
    payments = read_input(spark, input_dir, "payments").where(
        not_null("currency", "amount")
    )
    summaries = payments.groupBy("currency").agg(
        count("*").alias("payment_count"),
        percentile_approx("amount", [0.5, 0.95, 0.99], accuracy).alias("found"),
    )
    return summaries.selectExpr(
        "currency",
        "payment_count",
        "found[0] AS p50_amount",
        "found[1] AS p95_amount",
        "found[2] AS p99_amount",
    )
