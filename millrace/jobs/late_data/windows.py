"""Windowed aggregations that accept rows within the allowed lateness and route later rows to a side output."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, isnotnull, when

from millrace.functions.columns import not_null
from millrace.functions.money import to_money, sum_money_or_zero
from millrace.functions.times import MINUTE, SECOND
from millrace.operators.lateness import LATE, TOO_LATE, with_timeliness
from millrace.operators.windows import tumble
from millrace.session import cached, run_concurrently
from millrace.streaming.arrivals import ArrivalBatch, process_in_arrival_order
from millrace.streaming.merging import (
    WINDOW_DATE,
    merge_sums_into,
    update_running_sums,
    with_window_date,
)
from millrace.streaming.run import Run, RunOptions


def user_order_windows(
    spark: SparkSession,
    input_dir: str,
    options: RunOptions | None = None,
    *,
    size: timedelta = 5 * MINUTE,
    delay: timedelta = 2 * MINUTE,
    allowed_lateness: timedelta = 15 * MINUTE,
) -> DataFrame:
    """Count orders per user and window. Late orders update the count; those past `allowed_lateness` are archived."""
    run = Run(spark, input_dir, options)
    counts = run.output(
        "order_counts", [WINDOW_DATE, "window_start", "window_end", "user_id"]
    )
    archive = run.output("late_archive")
    is_too_late = col("timeliness") == TOO_LATE

    def process_batch(arrivals: ArrivalBatch) -> None:
        classified = with_timeliness(
            arrivals.with_high_water("order_id"), size, delay, allowed_lateness
        )
        with cached(classified.where(not_null("user_id"))) as orders:
            metrics = orders.agg(
                count_if(~is_too_late).alias("accepted"),
                count_if(is_too_late).alias("archived"),
            ).first()
            accepted = with_window_date(orders.where(~is_too_late)).selectExpr(
                *counts.keys, "1L AS order_count"
            )
            run_concurrently(
                lambda: merge_sums_into(counts, accepted, arrivals.version),
                lambda: archive.append(orders.where(is_too_late), arrivals.version),
            )
        run.report("orders", metrics.asDict())

    order_stream = run.stream("order_stream").where(not_null("event_time"))
    order_stream = order_stream.select(
        "order_id", "user_id", "amount", "event_time", "arrival_time"
    )
    process_in_arrival_order(
        run, order_stream, process_batch, ["order_id"], clocks=["event_time"]
    )
    return counts.read().select("user_id", "window_start", "window_end", "order_count")


def late_window_firings(
    spark: SparkSession,
    input_dir: str,
    options: RunOptions | None = None,
    *,
    size: timedelta = 5 * MINUTE,
    delay: timedelta = 30 * SECOND,
    allowed_lateness: timedelta = 10 * MINUTE,
) -> DataFrame:
    """Emit numbered firings for each user's payment windows: one for all on-time rows and one per late row.

    A second table holds each window's latest result. Payments past `allowed_lateness` go to a side output
    instead and are counted by arrival minute.
    """
    run = Run(spark, input_dir, options)
    window_keys = ["user_id", "window_start"]
    firings = run.output("firings", [*window_keys, "firing"])
    latest_results = run.output(
        "latest_results", [WINDOW_DATE, "window_start", "user_id"]
    )
    dropped = run.output("dropped")
    drop_counts = run.output("dropped_per_minute", ["window_start", "window_end"])
    is_too_late = col("timeliness") == TOO_LATE

    def emit_firings(accepted: DataFrame, version: int) -> None:
        late_id = when(col("timeliness") == LATE, col("payment_id")).alias(
            "late_payment_id"
        )
        increments = accepted.groupBy(*window_keys, late_id).agg(
            F.min("arrival_time").alias("arrival_time"),
            F.min("payment_id").alias("payment_id"),
            count("*").alias("payments"),
            sum_money_or_zero("amount").alias("amount"),
        )
        running_totals = update_running_sums(
            latest_results,
            with_window_date(increments),
            version,
            ["arrival_time", "payment_id"],
            payment_count=col("payments"),
            late_count=isnotnull("late_payment_id").cast("bigint"),
            total_amount=col("amount"),
        )
        firing_number = expr("late_count + int(payment_count > late_count)").alias(
            "firing"
        )
        results = running_totals.select(
            *window_keys,
            firing_number,
            "late_payment_id",
            "payment_count",
            to_money("total_amount").alias("total_amount"),
        )
        firings.upsert(results, version)

    def process_batch(arrivals: ArrivalBatch) -> None:
        classified = with_timeliness(
            arrivals.with_high_water("payment_id"), size, delay, allowed_lateness
        )
        with cached(classified.where(not_null("user_id"))) as payments:
            dropped_payments = payments.where(is_too_late)
            dropped_per_minute = tumble(
                dropped_payments, "arrival_time", MINUTE, dropped_count=count("*")
            )
            run_concurrently(
                lambda: emit_firings(payments.where(~is_too_late), arrivals.version),
                lambda: dropped.append(dropped_payments, arrivals.version),
                lambda: merge_sums_into(
                    drop_counts, dropped_per_minute, arrivals.version
                ),
            )

    payment_stream = run.stream("payments").where(not_null("event_time"))
    payment_stream = payment_stream.select(
        "payment_id", "user_id", "amount", "event_time", "arrival_time"
    )
    process_in_arrival_order(
        run, payment_stream, process_batch, ["payment_id"], clocks=["event_time"]
    )
    return firings.read()
