"""Detect trading bursts from cumulative volume."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, max_by, min_by

from millrace.functions.columns import not_null
from millrace.functions.times import MINUTE
from millrace.operators.crossings import match_until_total
from millrace.operators.timeline import Timeline
from millrace.sources.inputs import read_input


def volume_bursts(
    spark: SparkSession,
    input_dir: str,
    *,
    threshold: int = 1000,
    within: timedelta = 10 * MINUTE,
) -> DataFrame:
    """Return an OHLC bar for each run of two or more trades whose total volume reaches `threshold` in the time window.

    Runs do not overlap: the earliest is selected and matching resumes after its closing tick.
    """
    ticks = read_input(spark, input_dir, "stock_ticks").where(
        not_null("price", "volume", "event_time")
    )
    timeline = Timeline.of(ticks, ["symbol"], ["event_time", "tick_id"], distinct=True)
    volume = col("volume")
    runs = (
        match_until_total(
            timeline, volume, threshold, opens=volume < threshold, within=within
        )
        .disjoint()
        .rows
    )
    bars = runs.groupBy("symbol", "match_start").agg(
        min_by("tick_id", "position").alias("first_tick_id"),
        max_by("tick_id", "position").alias("closing_tick_id"),
        count("*").alias("tick_count"),
        F.sum(volume.cast("decimal(20,0)")).try_cast("long").alias("total_volume"),
        min_by("price", "position").alias("open_price"),
        F.max("price").alias("high_price"),
        F.min("price").alias("low_price"),
        max_by("price", "position").alias("close_price"),
    )
    return bars.select("first_tick_id", "closing_tick_id", "symbol", *bars.columns[4:])
