"""Routing, ingestion metrics and running totals for the payment stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, expr, lit, max_by, struct, when

from millrace.functions.columns import histogram, named, not_null
from millrace.functions.money import to_money, money_or_zero
from millrace.functions.times import HOUR
from millrace.operators.changelog import retract_rows
from millrace.operators.windows import tumble
from millrace.session import materialize
from millrace.streaming.arrivals import ArrivalBatch, process_in_arrival_order
from millrace.streaming.keyed_state import KeyedState
from millrace.streaming.merging import update_running_sums
from millrace.streaming.routing import fan_out, union_all
from millrace.streaming.run import EVENT_CLOCK, Run, RunOptions

# Columns required by the downstream consumers of each priority.
ROUTE_COLUMNS = {
    "high": ["payment_id", "amount", "user_id", "merchant_id"],
    "medium": ["payment_id", "amount", "user_id"],
    "low": ["payment_id", "amount"],
}


def priority_routing(
    spark: SparkSession,
    input_dir: str,
    options: RunOptions | None = None,
    *,
    high_above: int = 5000,
    medium_above: int = 1000,
) -> DataFrame:
    """Route payments by amount to three outputs, each with its own schema, from a single read."""
    run = Run(spark, input_dir, options)
    tables = {route: run.output(route) for route in ROUTE_COLUMNS}
    outputs = {
        tables[route]: lambda df, route=route: df.where(col("route") == route).select(
            ROUTE_COLUMNS[route]
        )
        for route in ROUTE_COLUMNS
    }
    amount = col("amount")
    priority = (
        when(amount > high_above, "high")
        .when(amount > medium_above, "medium")
        .otherwise("low")
    )
    routed = run.stream("payments").select(
        priority.alias("route"), *ROUTE_COLUMNS["high"]
    )
    run.consume(routed, lambda batch, batch_id: fan_out(batch, batch_id, outputs))
    return union_all(
        *[
            table.read().select(lit(route).alias("route"), "*")
            for route, table in tables.items()
        ]
    )


def spend_retract_stream(
    spark: SparkSession, input_dir: str, options: RunOptions | None = None
) -> DataFrame:
    """Emit each user's running payment count and total as a changelog that retracts superseded results."""
    run = Run(spark, input_dir, options)
    totals = KeyedState(run, "totals", ["user_id"])
    changelog = run.output("changelog")
    new_row = struct("payment_count", to_money("total").alias("total"))
    previous_totals = struct(
        expr("payment_count - 1 AS payment_count"),
        to_money(expr("total - amount")).alias("total"),
    )
    old_row = when(col("payment_count") > 1, previous_totals)

    def emit_changes(batch: ArrivalBatch) -> None:
        version = batch.version
        order_by = ["arrival_time", "payment_id"]
        payments = materialize(batch.rows.distinct())
        running_totals = update_running_sums(
            totals,
            payments,
            version,
            order_by,
            payment_count=expr("1L"),
            total=col("amount"),
        )
        changes = running_totals.select(
            "payment_id", "user_id", retract_rows(old_row, new_row)
        )
        changelog.append(
            changes.select(
                "payment_id", "row_kind", "user_id", "payment_count", "total"
            ),
            version,
        )

    payments = run.stream("payments").where(not_null("user_id"))
    payments = payments.select(
        "user_id", "payment_id", "arrival_time", money_or_zero("amount").alias("amount")
    )
    with totals:
        process_in_arrival_order(run, payments, emit_changes, ["payment_id"])
    return changelog.read()


def ingestion_time_metrics(
    spark: SparkSession, input_dir: str, options: RunOptions | None = None
) -> DataFrame:
    """Compute hourly payment metrics by ingestion time: two counters, a rate, a gauge and a histogram of amounts.

    The counters are also reported for every micro-batch while the stream runs.
    """
    run = Run(spark, input_dir, options)
    counters = {
        "row_count": count("*"),
        "error_count": count_if(col("status") == "error"),
    }
    payments = run.stream("payments").select(
        "payment_id", "amount", "status", "arrival_time"
    )
    hourly_metrics = tumble(
        run.watermarked(payments.observe("payments", *named(counters)), "arrival_time"),
        EVENT_CLOCK,
        HOUR,
        row_count=counters["row_count"],
        rows_per_second=counters["row_count"] / HOUR.total_seconds(),
        error_count=counters["error_count"],
        last_amount=max_by("amount", struct("arrival_time", "payment_id")),
        amount_histogram=histogram("amount", (10, 100, 1000)),
    )
    return run.maintain(
        "hourly_metrics", hourly_metrics.drop("window_end"), ["window_start"]
    )
