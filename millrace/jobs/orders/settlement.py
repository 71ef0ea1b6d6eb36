"""Matching orders with their payments."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from millrace.functions.columns import not_null
from millrace.functions.money import total
from millrace.functions.times import HOUR, MINUTE
from millrace.operators.changelog import left_join_changelog
from millrace.operators.joins import pair_with_timeout
from millrace.operators.skew import lookup_join
from millrace.operators.timeline import Timeline
from millrace.operators.windows import tumble
from millrace.sources.inputs import read_input
from millrace.streaming.event_order import EventTimeBatch, process_in_event_order
from millrace.streaming.routing import fan_out, union_all
from millrace.streaming.run import Run, RunOptions


def payments_within_hour(
    spark: SparkSession,
    input_dir: str,
    options: RunOptions | None = None,
    *,
    within: timedelta = HOUR,
) -> DataFrame:
    """Interval-join the order and payment streams, matching payments made at most `within` after their order.

    Rows are evicted from the buffer once the watermark is `within` past them, as they can no longer match.
    """
    run = Run(spark, input_dir, options)
    prompt_payments = run.output("prompt_payments")

    def join_batch(batch: EventTimeBatch) -> None:
        orders = batch.rows.where("payment_id IS NULL").selectExpr(
            "order_id", "order_amount", "event_time AS order_time"
        )
        payments = batch.rows.where(
            not_null("payment_id") & batch.covers("event_time")
        ).selectExpr("payment_id", "order_id", "status", "event_time AS payment_time")
        in_interval = col("payment_time").between(
            col("order_time"), col("order_time") + within
        )
        joined = lookup_join(
            payments.distinct(), orders.distinct(), ["order_id"]
        ).where(in_interval)
        columns = [
            "payment_id",
            "order_id",
            "order_amount",
            "status",
            "order_time",
            "payment_time",
        ]
        prompt_payments.append(joined.select(columns), batch.version)

    event_stream = union_all(
        run.stream("order_stream").selectExpr(
            "order_id", "event_time", "amount AS order_amount"
        ),
        run.stream("payments")
        .where(not_null("order_id"))
        .select("order_id", "event_time", "payment_id", "status"),
    )
    process_in_event_order(run, event_stream, join_batch, lookback=within)
    return prompt_payments.read()


def order_payment_pairing(
    spark: SparkSession,
    input_dir: str,
    options: RunOptions | None = None,
    *,
    timeout: timedelta = HOUR,
) -> DataFrame:
    """Match each order with one earlier or later payment, and report events still unmatched after `timeout`."""
    run = Run(spark, input_dir, options)
    matches = run.output("matches")
    unmatched = run.output("unmatched")
    pending_state = run.state("waiting")
    routes = {
        matches: lambda df: df.where("outcome = 'matched'"),
        unmatched: lambda df: df.where("outcome <> 'matched'"),
    }

    def match_events(batch: EventTimeBatch) -> None:
        events = batch.resume(pending_state, batch.rows)
        # Orders have a null payment_id, so they sort before payments with the same timestamp.
        timeline = Timeline.of(
            events, ["order_id"], ["event_time", "payment_id"], distinct=True
        )
        match_results = pair_with_timeout(timeline, "kind", "event_time", timeout)
        is_pending = (col("fate") == "timeout") & batch.is_pending(
            col("event_time") + timeout
        )
        resolved = match_results.where(~is_pending).selectExpr(
            "order_id",
            "coalesce(payment_id, partner.payment_id) AS payment_id",
            "if(fate = 'matched', fate, concat(kind, '_', fate)) AS outcome",
            "if(kind = 'order', event_time, partner.event_time) AS order_time",
            "if(kind = 'payment', event_time, partner.event_time) AS payment_time",
        )
        fan_out(resolved, batch.version, routes)
        batch.carry(
            pending_state, match_results.where(is_pending).select(events.columns)
        )

    event_stream = union_all(
        run.stream("order_stream").selectExpr(
            "order_id", "event_time", "'order' AS kind"
        ),
        run.stream("payments").selectExpr(
            "order_id", "event_time", "'payment' AS kind", "payment_id"
        ),
    )
    process_in_event_order(run, event_stream.where(not_null("order_id")), match_events)
    return matches.read().unionByName(unmatched.read())


def order_payment_window_join(
    spark: SparkSession, input_dir: str, *, size: timedelta = 5 * MINUTE
) -> DataFrame:
    """Inner-join each user's order totals and payment totals per tumbling window."""

    def sum_by_window(table: str, id_column: str, output_column: str) -> DataFrame:
        df = (
            read_input(spark, input_dir, table)
            .select(id_column, "user_id", "event_time", "amount")
            .distinct()
        )
        return tumble(
            df, "event_time", size, ["user_id"], **{output_column: total("amount")}
        )

    order_totals = sum_by_window("order_stream", "order_id", "total_orders")
    payment_totals = sum_by_window("payments", "payment_id", "total_payments")
    return order_totals.join(payment_totals, ["user_id", "window_start", "window_end"])


def order_payment_changelog(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the changelog of orders left-joined to payments. An unpaid order is updated when its payment arrives."""
    orders = read_input(spark, input_dir, "order_stream").selectExpr(
        "order_id", "amount AS order_amount", "arrival_time"
    )
    payments = read_input(spark, input_dir, "payments").select(
        "order_id", "payment_id", "status", "arrival_time"
    )
    changes = left_join_changelog(
        orders.distinct(), payments.distinct(), ["order_id"], "arrival_time"
    )
    return changes.select(
        "order_id", "payment_id", "row_kind", "order_amount", "status", "change_time"
    )
