"""Exact classification of late data based on arrival order.

Spark's watermark advances only between micro-batches, so which rows it drops depends on batching. Here each
row has its own watermark: the maximum event time that arrived strictly before it, minus a delay.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from millrace.functions.columns import not_null
from millrace.functions.times import ZERO_DURATION, floor_time
from millrace.operators.timeline import Timeline

ON_TIME = "on_time"
LATE = "late"
TOO_LATE = "too_late"


def with_high_water(
    df: DataFrame,
    time: str = "event_time",
    arrival_time: str = "arrival_time",
    distinct_by: str | None = None,
) -> DataFrame:
    """Add `high_water`: the maximum event time across the current row and all rows that arrived strictly earlier.

    Rows with the same `distinct_by` ID are duplicates and are counted once.
    """
    # Sort simultaneous arrivals by ascending event time, so they cannot raise each other's high-water mark.
    order = [arrival_time, time, distinct_by] if distinct_by else [arrival_time, time]
    return (
        Timeline.of(df, [], order, distinct=bool(distinct_by))
        .running_max(high_water=time)
        .rows
    )


def with_timeliness(
    df: DataFrame,
    window_size: timedelta,
    delay: timedelta,
    allowed_lateness: timedelta,
    time: str = "event_time",
) -> DataFrame:
    """Add the tumbling window bounds and `timeliness` to rows that have a `high_water` column.

    A row is on time while the watermark is before its window's end, late until `allowed_lateness`
    after that, and too late from then on. Rows with a null event time have no window and are dropped.
    """
    if delay < ZERO_DURATION or allowed_lateness < ZERO_DURATION:
        raise ValueError("delay and allowed lateness cannot be negative")
    watermark = col("high_water") - delay
    window_end = col("window_end")
    timeliness = when(watermark < window_end, ON_TIME).when(
        watermark <= window_end + allowed_lateness, LATE
    )
    return (
        df.where(not_null(time))
        .withColumn("window_start", floor_time(time, window_size))
        .withColumn("window_end", col("window_start") + window_size)
        .withColumn("timeliness", timeliness.otherwise(TOO_LATE))
        .drop("high_water")
    )
