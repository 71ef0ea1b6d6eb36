"""Indicators computed over each symbol's recent ticks."""

from __future__ import annotations

from datetime import timedelta
from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    avg,
    col,
    count,
    explode,
    expr,
    stddev_samp,
    when,
)

from millrace.functions.columns import not_null
from millrace.functions.times import MINUTE
from millrace.jobs.market.price_shapes import TICK_ORDER
from millrace.operators.timeline import Timeline
from millrace.operators.windows import with_window_tail
from millrace.sources.inputs import read_input
from millrace.streaming.run import Run, RunOptions


def momentum_signals(
    spark: SparkSession, input_dir: str, options: RunOptions | None = None
) -> DataFrame:
    """Score each tick by its relative deviation from the 20-tick moving average, weighted by tanh(volume z-score)."""
    run = Run(spark, input_dir, options)
    ticks = run.read("stock_ticks").where(not_null("price", "volume"))

    def rolling_price_aggregates(window_spec: WindowSpec) -> dict[str, Column]:
        frame = window_spec.rowsBetween(-19, 0)
        return {
            "cents_sum": F.sum("cents").over(frame),
            "tick_count": count("*").over(frame),
        }

    # Use integer cents so that comparing a price with its average is exact.
    timeline = Timeline.of(ticks, ["symbol"], TICK_ORDER, distinct=True).assign(
        cents=expr("bigint(price * 100)")
    )
    signals = (
        timeline.overall(mean=avg("volume"), deviation=stddev_samp("volume"))
        .nearby(19, 0, rolling_price_aggregates)
        .rows.withColumn("volume_z", expr("try_divide(volume - mean, deviation)"))
        .selectExpr(
            "tick_id",
            "symbol",
            "event_time",
            "cents_sum / (100 * tick_count) AS sma_20",
            "volume_z",
            "try_divide(cents * tick_count - cents_sum, cents_sum) * tanh(volume_z) + 0D AS signal",
        )
    )
    return run.publish("signals", signals)


def evicted_window_stats(
    spark: SparkSession,
    input_dir: str,
    *,
    size: timedelta = 5 * MINUTE,
    last_ticks: int = 3,
    last_period: timedelta = MINUTE,
    delta_threshold: Decimal = Decimal("0.10"),
) -> DataFrame:
    """Compute each window's mean price under count, time and delta eviction policies.

    The policies retain, respectively, the last `last_ticks` ticks, the ticks within `last_period` of the final
    tick, and the ticks that differ from the closing price by more than `delta_threshold`.
    """
    ticks = (
        read_input(spark, input_dir, "stock_ticks")
        .where(not_null("price"))
        .drop("volume")
    )
    timeline = Timeline.of(ticks, ["symbol"], TICK_ORDER, distinct=True)
    windowed = with_window_tail(timeline, "event_time", size, ["event_time", "price"])
    retain_conditions = {
        "count": col("rows_after") < last_ticks,
        "time": col("event_time") + last_period > col("last_row.event_time"),
        "delta": F.abs(col("price") - col("last_row.price")) > delta_threshold,
    }
    evictors = array_compact(
        array(*[when(condition, name) for name, condition in retain_conditions.items()])
    )
    return (
        windowed.rows.withColumn("evictor", explode(evictors))
        .groupBy("symbol", "window_start", "evictor")
        .agg(
            count("*").alias("kept_count"),
            (F.sum("price").cast("double") / count("*")).alias("mean_price"),
        )
    )
