"""Windowed payment statistics."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import replace
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, exp, expr, lit, stddev_samp

from millrace.functions.columns import not_null
from millrace.functions.money import to_money, money_or_zero
from millrace.functions.times import HOUR, MINUTE, SECOND, floor_time
from millrace.jobs.fraud.spending import PAYMENT_ORDER, select_user_spending
from millrace.operators.custom import Aggregator, aggregate_with
from millrace.operators.quantiles import exact_quantiles
from millrace.operators.timeline import Timeline
from millrace.operators.windows import early_firings
from millrace.sources.inputs import read_input
from millrace.streaming.event_order import EventTimeBatch, process_in_event_order
from millrace.streaming.growing_windows import CumulativeWindows
from millrace.streaming.run import Run, RunOptions


def hourly_amount_stats(
    spark: SparkSession,
    input_dir: str,
    *,
    decay: float = 0.1,
    custom: Mapping[str, Aggregator] | None = None,
) -> DataFrame:
    """Compute hourly payment statistics per user, including exact quantiles and an exponentially weighted mean.

    The weighted mean favours earlier payments.
    Each entry of `custom` adds a column, computed by that aggregator from the window's rows.
    """
    keys = ["user_id", "window_start"]
    payments = select_user_spending(read_input(spark, input_dir, "payments")).distinct()
    payments = payments.withColumn("window_start", floor_time("event_time", HOUR))
    weight = exp((1 - col("position")) * decay)
    moments = (
        Timeline.of(payments, keys, PAYMENT_ORDER)
        .number("position")
        .rows.groupBy(*keys)
        .agg(
            count("*").alias("payment_count"),
            F.sum("amount").alias("spent"),
            stddev_samp("amount").alias("std_amount"),
            (F.sum(weight * col("amount")) / F.sum(weight)).alias("decayed_mean"),
        )
    )
    hourly_stats = moments.join(
        exact_quantiles(payments, keys, "amount", median_amount=0.5, p99_amount=0.99),
        keys,
    )
    for name, aggregator in (custom or {}).items():
        hourly_stats = hourly_stats.join(
            aggregate_with(payments, keys, aggregator, name), keys
        )
    # Each user has at most one row per hour here, so window partitions stay small regardless of payment volume.
    running_window = Window.partitionBy("user_id").orderBy("window_start")
    return hourly_stats.select(
        *keys,
        "payment_count",
        expr("double(spent) / payment_count AS mean_amount"),
        "std_amount",
        "median_amount",
        "p99_amount",
        "decayed_mean",
        to_money(F.sum("spent").over(running_window)).alias("running_total"),
        *(custom or {}),
    )


def early_window_firings(
    spark: SparkSession,
    input_dir: str,
    *,
    size: timedelta = 5 * MINUTE,
    every: timedelta = 30 * SECOND,
) -> DataFrame:
    """Compute each merchant's window totals with early firings: partial results followed by the final result."""
    payments = read_input(spark, input_dir, "payments").where(not_null("merchant_id"))
    deduped = payments.select(
        "payment_id", "merchant_id", "event_time", "amount"
    ).distinct()
    firings = early_firings(
        deduped,
        "event_time",
        size,
        every,
        ["merchant_id"],
        payment_count=lit(1),
        total_amount=col("amount"),
    )
    return firings.withColumn("total_amount", money_or_zero("total_amount"))


def live_window_firings(
    spark: SparkSession,
    input_dir: str,
    options: RunOptions | None = None,
    *,
    size: timedelta = 5 * MINUTE,
    every: timedelta = 30 * SECOND,
) -> DataFrame:
    """Stream the results of `early_window_firings`, appending each row once event time passes its firing time."""
    run = Run(spark, input_dir, options)
    firings = run.output("firings")
    windows = CumulativeWindows(run.state("slices"), every, size, ["merchant_id"])

    def emit_firings(batch: EventTimeBatch) -> None:
        deduped = replace(batch, rows=batch.rows.distinct())
        due_firings = windows.early_firings(
            deduped, "event_time", payment_count=lit(1), total_amount=col("amount")
        )
        firings.append(
            due_firings.withColumn("total_amount", money_or_zero("total_amount")),
            batch.version,
        )

    payments = run.stream("payments").where(not_null("merchant_id"))
    process_in_event_order(
        run,
        payments.select("payment_id", "merchant_id", "event_time", "amount"),
        emit_firings,
    )
    return firings.read()
