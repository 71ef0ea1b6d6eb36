"""Order volume and revenue over event-time windows."""

from __future__ import annotations

from contextlib import nullcontext
from dataclasses import replace
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    desc,
    expr,
    isnull,
    lit,
    row_number,
)

from millrace.functions.columns import not_null
from millrace.functions.money import to_money, money_or_zero, total
from millrace.functions.times import (
    DAY,
    HOUR,
    MILLISECOND,
    MINUTE,
    MONDAY_OFFSET,
    ZERO_DURATION,
    WEEK,
    floor_time,
)
from millrace.operators.windows import cumulate, hop, tumble
from millrace.session import cached
from millrace.sources.inputs import read_input
from millrace.streaming.event_order import EventTimeBatch, process_in_event_order
from millrace.streaming.growing_windows import CumulativeWindows
from millrace.streaming.merging import WINDOW_DATE, lookup_stored_rows, with_window_date
from millrace.streaming.routing import fan_out, union_all
from millrace.streaming.run import EVENT_CLOCK, Run, RunOptions

# (step, length, offset from the epoch) for each cumulative revenue period.
PERIODS = {"day": (MINUTE, DAY, ZERO_DURATION), "week": (HOUR, WEEK, MONDAY_OFFSET)}


def _read_deduplicated_stream(
    run: Run, table: str, id_column: str, *columns: str
) -> DataFrame:
    """Read the table as a watermarked, deduplicated stream, dropping rows with a null event time."""
    events = (
        run.stream(table)
        .where(not_null("event_time"))
        .select(id_column, "event_time", *columns)
    )
    return run.watermarked(events).dropDuplicates([id_column, EVENT_CLOCK])


def top_products_dashboard(
    spark: SparkSession,
    input_dir: str,
    options: RunOptions | None = None,
    *,
    size: timedelta = 5 * MINUTE,
    top_k: int = 3,
) -> DataFrame:
    """Maintain a dashboard table of each window's top products by GMV, along with its total orders and GMV.

    Each micro-batch re-ranks the windows it affects, using one aggregated row per product.
    """
    run = Run(spark, input_dir, options)
    sales = run.output("product_sales", [WINDOW_DATE, "window_start", "product_id"])
    dashboard = run.output("dashboard", ["window_start", "rank"])
    rank_window = Window.partitionBy("window_start").orderBy(
        isnull("product_id"), desc("gmv"), "product_id"
    )
    unbounded_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )

    def rank_changed_windows(orders: DataFrame, batch_id: int) -> None:
        with cached(orders) if batch_id else nullcontext():
            stored = lookup_stored_rows(
                sales, orders, batch_id, [WINDOW_DATE, "window_start"]
            )
            by_product = (
                orders if stored is None else union_all(orders, stored)
            ).groupBy(*sales.keys)
            sums = [
                F.sum("order_count").alias("order_count"),
                total("gmv").alias("gmv"),
            ]
            merged = by_product.agg(*sums, F.max("is_new").alias("is_new"))
            fan_out(
                merged,
                batch_id,
                {
                    sales: lambda df: df.where("is_new").drop("is_new"),
                    dashboard: get_top_products,
                },
            )

    def get_top_products(product_sales: DataFrame) -> DataFrame:
        ranked = product_sales.select(
            "window_start",
            row_number().over(rank_window).cast("bigint").alias("rank"),
            "product_id",
            "order_count",
            "gmv",
            F.sum("order_count").over(unbounded_window).alias("window_orders"),
            to_money(F.sum("gmv").over(unbounded_window)).alias("window_gmv"),
        )
        return ranked.where(not_null("product_id") & (col("rank") <= top_k))

    deduplicated = _read_deduplicated_stream(
        run, "order_stream", "order_id", "product_id", "amount"
    )
    windowed = with_window_date(
        deduplicated.withColumn("window_start", floor_time("event_time", size))
    )
    increments = windowed.select(
        *sales.keys, expr("1L AS order_count"), money_or_zero("amount").alias("gmv")
    )
    run.consume(increments.withColumn("is_new", lit(True)), rank_changed_windows)
    return dashboard.read()


def sliding_revenue(
    spark: SparkSession,
    input_dir: str,
    options: RunOptions | None = None,
    *,
    size: timedelta = 15 * MINUTE,
    slide: timedelta = 5 * MINUTE,
) -> DataFrame:
    """Maintain order count and revenue over sliding windows, which give a smoother trend than tumbling windows."""
    run = Run(spark, input_dir, options)
    orders = _read_deduplicated_stream(run, "order_stream", "order_id", "amount")
    windows = hop(
        orders,
        EVENT_CLOCK,
        size,
        slide,
        order_count=count("*"),
        revenue=total("amount"),
    )
    window_time = (col("window_end") - MILLISECOND).alias("window_time")
    report = windows.select(
        "window_start", "window_end", window_time, "order_count", "revenue"
    )
    return run.maintain("sliding_revenue", report, ["window_start"])


def cumulative_revenue(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report cumulative order count and revenue: day-to-date by minute and week-to-date by hour."""
    orders = (
        read_input(spark, input_dir, "order_stream")
        .select("order_id", "event_time", "amount")
        .distinct()
    )
    per_minute = tumble(
        orders, "event_time", MINUTE, order_count=count("*"), revenue=F.sum("amount")
    )
    sums = {"order_count": col("order_count"), "revenue": col("revenue")}
    reports = [
        cumulate(
            per_minute, "window_start", step, length, offset=offset, **sums
        ).select(lit(period).alias("period"), "*")
        for period, (step, length, offset) in PERIODS.items()
    ]
    return union_all(*reports).withColumn("revenue", money_or_zero("revenue"))


def live_cumulative_revenue(
    spark: SparkSession, input_dir: str, options: RunOptions | None = None
) -> DataFrame:
    """Append each row of `cumulative_revenue` as soon as event time has passed the end of its window."""
    run = Run(spark, input_dir, options)
    revenue = run.output("cumulative_revenue")
    periods = {
        period: CumulativeWindows(
            run.state(f"{period}_steps"), step, length, offset=offset
        )
        for period, (step, length, offset) in PERIODS.items()
    }

    def append_closed_windows(batch: EventTimeBatch) -> None:
        orders = replace(batch, rows=batch.rows.distinct())
        sums = {"order_count": lit(1), "revenue": col("amount")}
        reports = [
            windows.cumulate(orders, "event_time", **sums).select(
                lit(period).alias("period"), "*"
            )
            for period, windows in periods.items()
        ]
        revenue.append(
            union_all(*reports).withColumn("revenue", money_or_zero("revenue")),
            batch.version,
        )

    process_in_event_order(
        run,
        run.stream("order_stream").select("order_id", "event_time", "amount"),
        append_closed_windows,
    )
    return revenue.read()


def order_anomaly_alerts(
    spark: SparkSession,
    input_dir: str,
    options: RunOptions | None = None,
    *,
    max_error_percent: int = 1,
) -> DataFrame:
    """Alert when a minute has under half the previous minute's orders or its payment error rate is too high.

    Late data can create, update or retract an alert, so the output is keyed by minute and alert type.
    """
    run = Run(spark, input_dir, options)
    counts = run.output("minute_counts", ["minute_start"])
    alerts = run.output("alerts", ["minute_start", "alert_type"])

    def refresh_alerts(updates: DataFrame, batch_id: int) -> None:
        counts.upsert(updates, batch_id)
        # The counts table has one row per minute, so a full rescan is cheap regardless of input volume.
        alerts.overwrite(
            _detect_anomalies(counts.read(batch_id), max_error_percent), batch_id
        )

    orders = _read_deduplicated_stream(run, "order_stream", "order_id")
    payments = _read_deduplicated_stream(run, "payments", "payment_id", "status")
    per_minute = tumble(
        union_all(orders, payments),
        EVENT_CLOCK,
        MINUTE,
        orders=count("order_id"),
        payments=count("payment_id"),
        errors=count_if(col("status") == "error"),
    )
    run.consume(
        per_minute.withColumnRenamed("window_start", "minute_start").drop("window_end"),
        refresh_alerts,
        mode="update",
    )
    return alerts.read()


def _detect_anomalies(counts: DataFrame, max_error_percent: int) -> DataFrame:
    active_minutes = counts.where("orders > 0")
    baselines = active_minutes.select(
        (col("minute_start") + MINUTE).alias("minute_start"),
        col("orders").alias("baseline"),
    )
    order_drop_alerts = (
        baselines.where(
            col("minute_start") <= active_minutes.agg(F.max("minute_start")).scalar()
        )
        .join(counts, "minute_start", "left")
        .selectExpr(
            "minute_start",
            "'order_drop' AS alert_type",
            "coalesce(orders, 0) AS observed",
            "baseline",
        )
        .where("2 * observed < baseline")
    )
    error_rate_alerts = counts.where(
        col("errors") * 100 > col("payments") * max_error_percent
    ).selectExpr(
        "minute_start",
        "'error_rate' AS alert_type",
        "errors AS observed",
        "payments AS baseline",
    )
    return order_drop_alerts.unionByName(error_rate_alerts)
