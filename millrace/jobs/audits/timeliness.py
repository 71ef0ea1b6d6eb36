"""Audits of event lateness, watermark progress and table freshness."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnull, lit, when

from millrace.functions.times import (
    HOUR,
    MINUTE,
    SECOND,
    timestamp_literal,
    micros_between,
)
from millrace.operators.quantiles import exact_quantiles
from millrace.session import materialize
from millrace.sources.inputs import read_input
from millrace.streaming.routing import union_all

EVENT_STREAMS = ("user_actions", "login_events", "order_stream", "payments")

# Maps each table to its timestamp column and freshness target.
FRESHNESS_TARGETS = {
    "user_actions": ("event_time", 10 * SECOND),
    "order_stream": ("event_time", 30 * SECOND),
    "stock_ticks": ("event_time", MINUTE),
    "product_versions": ("update_time", 5 * MINUTE),
    "currency_rates": ("update_time", HOUR),
}


def lateness_profile(
    spark: SparkSession, input_dir: str, *, safety_factor: float = 1.5
) -> DataFrame:
    """Compute exact arrival delay percentiles per stream and suggest a watermark delay based on p99."""
    delay = micros_between("event_time", "arrival_time").alias("delay")
    delays = {
        stream: read_input(spark, input_dir, stream).select(delay)
        for stream in EVENT_STREAMS
    }

    def union_streams(dfs_by_stream: dict[str, DataFrame]) -> DataFrame:
        return union_all(
            *[
                df.withColumn("stream", lit(stream))
                for stream, df in dfs_by_stream.items()
            ]
        )

    agg_exprs = [count("delay").alias("row_count"), F.max("delay").alias("longest")]
    stats = union_streams({stream: df.agg(*agg_exprs) for stream, df in delays.items()})
    quantiles = exact_quantiles(
        union_streams(delays), ["stream"], "delay", p99=0.99, p999=0.999
    )
    return stats.join(quantiles, "stream", "left").selectExpr(
        "stream",
        "row_count",
        "p99 / 1000 AS p99_ms",
        "p999 / 1000 AS p999_ms",
        "longest / 1000 AS max_ms",
        f"p99 / 1000 * {safety_factor} AS suggested_bound_ms",
    )


def source_progress_report(
    spark: SparkSession,
    input_dir: str,
    *,
    delay: timedelta = 30 * SECOND,
    idle_after: timedelta = MINUTE,
    max_drift: timedelta = 2 * MINUTE,
) -> DataFrame:
    """Report each source partition's watermark and state: idle, aligned, or ahead of the slowest active partition."""
    per_partition = read_input(spark, input_dir, "user_actions").groupBy(
        "source_partition"
    )
    progress = materialize(
        per_partition.agg(
            F.max("arrival_time").alias("last_arrival"),
            (F.max("event_time") - delay).alias("watermark"),
        )
    )
    is_idle = isnull("watermark") | (
        col("last_arrival") + idle_after < progress.agg(F.max("last_arrival")).scalar()
    )
    combined_watermark = progress.where(~is_idle).agg(F.min("watermark")).scalar()
    is_ahead = col("watermark") > col("combined_watermark") + max_drift
    state = when(is_idle, "idle").when(is_ahead, "ahead").otherwise("aligned")
    return progress.withColumn("combined_watermark", combined_watermark).withColumn(
        "state", state
    )


def freshness_audit(
    spark: SparkSession, input_dir: str, *, audit_time: datetime = datetime(2026, 3, 12)
) -> DataFrame:
    """Flag tables as stale when their latest row lags `audit_time` by more than twice their freshness target."""
    last_updates = [
        read_input(spark, input_dir, table).selectExpr(
            f"'{table}' AS table_name",
            f"{target // SECOND}L AS target_seconds",
            f"max({time_col}) AS last_update",
        )
        for table, (time_col, target) in FRESHNESS_TARGETS.items()
    ]
    lags = union_all(*last_updates).withColumn(
        "lag_seconds",
        micros_between("last_update", timestamp_literal(audit_time)) / 1e6,
    )
    return lags.selectExpr(
        "*", "coalesce(lag_seconds > 2 * target_seconds, true) AS is_stale"
    )
