"""Aggregate user activity by product category and between consecutive checkouts."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, when

from millrace.functions.columns import not_null
from millrace.functions.times import DAY
from millrace.jobs.clickstream.carts import ACTION_ORDER
from millrace.operators.joins import as_of_join
from millrace.operators.timeline import Timeline
from millrace.operators.windows import sessions
from millrace.session import materialize
from millrace.sources.inputs import read_input
from millrace.streaming.keyed_state import KeyedState
from millrace.streaming.merging import merge_sums_into
from millrace.streaming.run import Run, RunOptions


def user_category_counts(
    spark: SparkSession, input_dir: str, options: RunOptions | None = None
) -> DataFrame:
    """Maintain action counts per user and product category, using the product's category as of the event time.

    The join runs inside each micro-batch, where a hot product key can be distributed across many tasks.
    """
    run = Run(spark, input_dir, options)
    output = run.output("category_counts", ["user_id", "category"])
    counters = KeyedState(run, "counters", output.keys, output)

    def update_counts(batch: DataFrame, batch_id: int) -> None:
        categorised = as_of_join(
            batch,
            run.read("product_versions"),
            ["product_id"],
            ["category"],
            how="inner",
        )
        counts = categorised.groupBy(*counters.keys).agg(
            count("*").alias("action_count")
        )
        merge_sums_into(counters, materialize(counts), batch_id)

    actions = run.stream("user_actions").where(not_null("user_id", "product_id"))
    with counters:
        run.consume(
            actions.select("user_id", "product_id", "event_time"), update_counts
        )
    return output.read()


def actions_until_checkout(spark: SparkSession, input_dir: str) -> DataFrame:
    """Aggregate each user's actions since their previous checkout, with each checkout closing a window."""
    actions = read_input(spark, input_dir, "user_actions").where(
        not_null("user_id", "event_time")
    )
    timeline = Timeline.of(
        actions.select("user_id", *ACTION_ORDER, "event_type"),
        ["user_id"],
        ACTION_ORDER,
        distinct=True,
    )
    checkout_event_id = when(col("event_type") == "checkout", col("event_id"))
    return (
        timeline.next_known(next_checkout=checkout_event_id)
        .rows.withColumn("checkout_id", coalesce(checkout_event_id, "next_checkout"))
        .where(not_null("checkout_id"))
        .groupBy("user_id", "checkout_id")
        .agg(
            F.min("event_time").alias("first_time"),
            F.max("event_time").alias("checkout_time"),
            count("*").alias("action_count"),
            count_if(col("event_type") == "add_to_cart").alias("addition_count"),
        )
    )


def expiring_user_counters(
    spark: SparkSession, input_dir: str, *, ttl: timedelta = DAY
) -> DataFrame:
    """Count each user's actions with a counter that expires `ttl` after its last write, and return active counters.

    A counter is active if it has not expired as of the latest event time across all users.
    """
    actions = read_input(spark, input_dir, "user_actions").where(not_null("user_id"))
    user_sessions = sessions(actions, "event_time", ["user_id"], ttl)
    active = user_sessions.where(
        col("session_end") >= actions.agg(F.max("event_time")).scalar()
    )
    return active.selectExpr(
        "user_id",
        "event_count",
        "session_start AS created_at",
        "session_end AS expires_at",
    )
