"""Detect cart abandonment and browse-cart-idle patterns."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, expr, isnull, lit, struct

from millrace.functions.columns import not_null
from millrace.functions.times import HOUR, MINUTE
from millrace.operators.sequences import Stage, followed_by
from millrace.operators.timeline import Timeline
from millrace.sources.inputs import read_input
from millrace.streaming.event_order import EventTimeBatch, process_in_event_order
from millrace.streaming.routing import fan_out
from millrace.streaming.run import Run, RunOptions

ACTION_ORDER = ["event_time", "event_id"]


def cart_abandonment(
    spark: SparkSession,
    input_dir: str,
    options: RunOptions | None = None,
    *,
    timeout: timedelta = 30 * MINUTE,
) -> DataFrame:
    """Report add-to-cart events with no checkout within `timeout`. The rest go to the `completed` output."""
    run = Run(spark, input_dir, options)
    abandoned = run.output("abandoned")
    completed = run.output("completed")
    open_carts = run.state("open_carts")
    stages = [
        Stage("addition", col("event_type") == "add_to_cart"),
        Stage("checkout", col("event_type") == "checkout", timeout),
    ]
    deadline = col("event_time") + timeout
    cart_columns = [
        "event_id",
        "user_id",
        "product_id",
        col("event_time").alias("cart_time"),
    ]

    def process_batch(batch: EventTimeBatch) -> None:
        events = batch.resume(open_carts, batch.rows)
        carts = followed_by(
            Timeline.of(events, ["user_id"], ACTION_ORDER, distinct=True),
            stages,
            ["event_id"],
        ).rows
        is_unmatched = isnull("checkout")
        outputs = {
            abandoned: lambda df: df.where(
                is_unmatched & batch.covers(deadline)
            ).select(*cart_columns, deadline.alias("timeout_time")),
            completed: lambda df: df.where(~is_unmatched).select(
                *cart_columns, "checkout"
            ),
        }
        fan_out(carts, batch.version, outputs)
        batch.carry(
            open_carts,
            carts.where(is_unmatched & batch.is_pending(deadline)).select(
                events.columns
            ),
        )

    actions = run.stream("user_actions").where(
        not_null("user_id") & col("event_type").isin("add_to_cart", "checkout")
    )
    process_in_event_order(
        run,
        actions.select("user_id", *ACTION_ORDER, "event_type", "product_id"),
        process_batch,
    )
    return abandoned.read()


def browse_cart_idle(
    spark: SparkSession,
    input_dir: str,
    *,
    idle_above_seconds: int = 60,
    within: timedelta = HOUR,
) -> DataFrame:
    """Find sessions in which a user views products, adds one to the cart and then goes idle."""
    role = expr(
        f"""CASE WHEN event_type = 'view' THEN 'view' WHEN event_type = 'add_to_cart' THEN 'cart'
                 WHEN event_type = 'idle' AND idle_seconds > {idle_above_seconds} THEN 'idle' ELSE 'other' END"""
    )
    actions = read_input(spark, input_dir, "user_actions").where(
        not_null("session_id", "event_time")
    )
    timeline = Timeline.of(
        actions.select("session_id", *ACTION_ORDER, role.alias("role")),
        ["session_id"],
        ACTION_ORDER,
        distinct=True,
    )

    # A view qualifies if its run of consecutive views is followed by a cart row and an idle row within the time limit.
    with_lookahead = timeline.following(next=struct("role", "event_time")).next_known(
        ending=expr("if(role = 'view', NULL, struct(role, next))")
    )
    leads_to_match = expr(
        "role = 'view' AND ending.role = 'cart' AND ending.next.role = 'idle'"
    )
    is_qualifying = leads_to_match & (
        col("ending.next.event_time") <= col("event_time") + within
    )

    # The earliest qualifying view starts the match. Forward-fill it to the cart and idle rows that follow.
    with_lookback = (
        with_lookahead.assign(counted=coalesce(is_qualifying, lit(False)))
        .previous(after_counted="counted")
        .last_known(
            opening=expr(
                "if(counted AND after_counted IS NOT TRUE, struct(event_time, event_id), NULL)"
            ),
            in_tail=expr(
                "if(role = 'idle', NULL, role = 'cart' AND after_counted IS TRUE)"
            ),
        )
    )
    is_matched = expr("counted OR in_tail") & (
        col("event_time") <= col("opening.event_time") + within
    )
    measures = [
        "max(event_id) FILTER (WHERE role = 'cart') AS cart_event_id",
        "min(event_time) AS browse_start",
        "max(event_time) FILTER (WHERE role = 'cart') AS cart_time",
        "max(event_time) AS last_idle_time",
        "count_if(role = 'view') AS view_count",
        "count_if(role = 'idle') AS idle_count",
    ]
    matches = (
        with_lookback.rows.where(is_matched)
        .groupBy("session_id", "opening.event_id")
        .agg(*map(expr, measures))
    )
    return matches.select(
        "cart_event_id",
        "session_id",
        "browse_start",
        "cart_time",
        "last_idle_time",
        "view_count",
        "idle_count",
    )
