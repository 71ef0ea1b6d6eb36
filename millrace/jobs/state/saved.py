"""Inspection, bootstrapping and migration of the keyed state of streaming aggregations."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit

from millrace.functions.columns import not_null
from millrace.functions.money import money_or_zero
from millrace.functions.times import timestamp_literal
from millrace.streaming.run import Run, RunOptions
from millrace.streaming.saved_state import (
    read_aggregation_state,
    with_initial_state,
    write_once,
)


def _build_state_checkpoint(
    run: Run, aggregation: DataFrame, name: str, partitions: int | None = None
) -> str:
    """Run a streaming aggregation against the noop sink and return its checkpoint path."""
    run.wait(
        run.start(
            aggregation.writeStream.outputMode("update").format("noop"),
            name,
            partitions,
        )
    )
    return run.query_checkpoint(name)


def state_inspection(
    spark: SparkSession, input_dir: str, options: RunOptions | None = None
) -> DataFrame:
    """Aggregate streaming payments per user, then read the checkpointed state as a DataFrame."""
    run = Run(spark, input_dir, options)
    payments = run.stream("payments").where(not_null("user_id"))
    user_totals = payments.groupBy("user_id").agg(
        count("*"), F.sum("amount"), F.max("event_time")
    )
    checkpoint = _build_state_checkpoint(run, user_totals, "user_totals")
    state = read_aggregation_state(
        spark, checkpoint, ["total_transactions", "total_amount", None, "last_seen_at"]
    )
    return state.withColumn("total_amount", money_or_zero("total_amount"))


def state_bootstrap(
    spark: SparkSession,
    input_dir: str,
    options: RunOptions | None = None,
    *,
    cutover: datetime = datetime(2026, 3, 9),
) -> DataFrame:
    """Bootstrap streaming per-user payment counts from a snapshot of arrivals before `cutover`, with no warm-up."""
    run = Run(spark, input_dir, options)
    is_history = col("arrival_time") < timestamp_literal(cutover)
    snapshot = run.snapshot("history_dump")
    history = (
        run.read("payments").where(not_null("user_id") & is_history).groupBy("user_id")
    )
    write_once(
        snapshot,
        lambda: history.agg(
            count("*").alias("transactions"), F.max("event_time").alias("event_time")
        ),
    )

    live = (
        run.stream("payments")
        .where(not_null("user_id") & ~is_history)
        .select("user_id", "event_time")
    )
    user_totals = (
        with_initial_state(snapshot, live)
        .groupBy("user_id")
        .agg(
            F.sum(coalesce("transactions", lit(0))).alias("history_transactions"),
            F.sum(coalesce("transactions", lit(1))).alias("total_transactions"),
            F.max("event_time").alias("last_seen_at"),
        )
    )
    return run.maintain("user_totals", user_totals, ["user_id"])


def state_migration(
    spark: SparkSession,
    input_dir: str,
    options: RunOptions | None = None,
    *,
    cutover: datetime = datetime(2026, 3, 7),
    old_partitions: int | None = None,
    new_partitions: int | None = None,
) -> DataFrame:
    """Migrate a job's per-user counters to a new state schema that adds a last-updated timestamp.

    The old job counts events that arrived before `cutover`. Its state is converted and written to a new location.
    The new job resumes from that state without reprocessing old input, by default with twice as many partitions.
    """
    run = Run(spark, input_dir, options)
    keys = ["user_id", "event_type"]
    old_partitions = old_partitions or max(
        1, spark.sparkContext.defaultParallelism // 2
    )
    actions = run.stream("user_actions").where(not_null(*keys))
    is_before_cutover = col("arrival_time") < timestamp_literal(cutover)

    def migrate_state() -> DataFrame:
        old_checkpoint = _build_state_checkpoint(
            run.bounded(),
            actions.where(is_before_cutover).groupBy(*keys).count(),
            "counts_v1",
            old_partitions,
        )
        return read_aggregation_state(
            spark, old_checkpoint, ["event_count"]
        ).withColumn("last_updated", timestamp_literal(cutover))

    migrated = run.snapshot("migrated_state")
    write_once(migrated, migrate_state)
    increments = actions.where(~is_before_cutover).selectExpr(
        *keys, "1L AS event_count", "arrival_time AS last_updated"
    )
    counters = (
        with_initial_state(migrated, increments)
        .groupBy(*keys)
        .agg(F.sum("event_count"), F.max("last_updated"))
    )
    new_checkpoint = _build_state_checkpoint(
        run, counters, "counts_v2", new_partitions or 2 * old_partitions
    )
    return read_aggregation_state(
        spark, new_checkpoint, ["event_count", "last_updated"]
    )


def backfill_then_stream(
    history: DataFrame, live: DataFrame, options: RunOptions | None = None
) -> DataFrame:
    """Backfill per-user event counts from the `history` table, then update the same state from the `live` stream.

    The inputs may overlap: only live events after the latest historical event time are counted. The history is
    aggregated once and never reread, even after a restart.
    """
    run = Run(history.sparkSession, options=options)
    is_valid = not_null("user_id", "event_time")

    def to_counts(events: DataFrame, is_live: bool) -> DataFrame:
        return events.where(is_valid).selectExpr(
            "user_id",
            "1L AS event_count",
            f"{int(is_live)}L AS live_count",
            "event_time AS first_time",
            "event_time AS last_time",
        )

    def aggregate(counts: DataFrame) -> DataFrame:
        return counts.groupBy("user_id").agg(
            F.sum("event_count").alias("event_count"),
            F.sum("live_count").alias("live_count"),
            F.min("first_time").alias("first_time"),
            F.max("last_time").alias("last_time"),
        )

    summary = run.state("history_summary")
    cutover = (
        write_once(summary, lambda: aggregate(to_counts(history, False)))
        .agg(F.max("last_time"))
        .first()[0]
    )
    if cutover is not None:
        live = live.where(col("event_time") > timestamp_literal(cutover))
    return run.maintain(
        "user_counts",
        aggregate(with_initial_state(summary, to_counts(live, True))),
        ["user_id"],
    )
