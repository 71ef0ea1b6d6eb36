"""Per-user spending velocity alerts."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, lit

from millrace.functions.columns import histogram, not_null
from millrace.functions.money import to_money
from millrace.functions.times import MINUTE
from millrace.operators.greedy import apply_cooldown
from millrace.operators.ranking import latest_per_key
from millrace.operators.runs import segment_sum
from millrace.operators.skew import lookup_join
from millrace.operators.timeline import Timeline
from millrace.operators.trailing import trailing_sum
from millrace.sources.inputs import read_input
from millrace.streaming.event_order import EventTimeBatch, process_in_event_order
from millrace.streaming.run import Run, RunOptions

PAYMENT_ORDER = ["event_time", "payment_id"]
AMOUNT_BINS = (10, 100, 1000)


def select_user_spending(payments: DataFrame) -> DataFrame:
    """Select the spending columns, dropping payments with a null user, event time or amount."""
    valid_payments = payments.where(not_null("user_id", "event_time", "amount"))
    return valid_payments.select("payment_id", "user_id", "event_time", "amount")


def velocity_alerts(
    spark: SparkSession,
    input_dir: str,
    options: RunOptions | None = None,
    *,
    limit: int = 1000,
    span: timedelta = 5 * MINUTE,
    cooldown: timedelta = MINUTE,
) -> DataFrame:
    """Alert when a user spends more than `limit` in the trailing `span`, then suppress their alerts for `cooldown`.

    Reports a histogram of input amounts and an alert count as metrics.
    """
    run = Run(spark, input_dir, options)
    alerts = run.output("alerts")
    cooldown_state = run.state("paused_users")

    def process_batch(batch: EventTimeBatch) -> None:
        totals = trailing_sum(
            batch.rows, ["user_id"], PAYMENT_ORDER, "amount", span, "total_5min"
        )
        over_limit = totals.where(
            batch.covers("event_time") & (col("total_5min") > limit)
        )
        if (previous_alerts := cooldown_state.before(batch.version)) is not None:
            last_alert = previous_alerts.groupBy("user_id").agg(
                F.max("event_time").alias("last_alert")
            )
            outside_cooldown = isnull("last_alert") | (
                col("event_time") > col("last_alert") + cooldown
            )
            over_limit = over_limit.apply(
                lambda df: lookup_join(df, last_alert, ["user_id"], "left").where(
                    outside_cooldown
                )
            )
        new_alerts = apply_cooldown(over_limit, "event_time", cooldown).rows.select(
            "payment_id",
            "user_id",
            "event_time",
            to_money("total_5min").alias("total_5min"),
            lit("HIGH_VELOCITY").alias("alert_type"),
        )
        alerts.append(new_alerts, batch.version)
        new_alerts = alerts.written(batch.version).select("user_id", "event_time")
        batch.carry(
            cooldown_state,
            batch.resume(cooldown_state, new_alerts).where(
                batch.is_pending(col("event_time") + cooldown)
            ),
        )
        run.report("alerts", {"alert_count": new_alerts.count()})

    payments = select_user_spending(run.stream("payments"))
    observed_payments = payments.observe(
        "amounts", histogram("amount", AMOUNT_BINS).alias("histogram")
    )
    process_in_event_order(run, observed_payments, process_batch, lookback=span)
    return alerts.read()


def rapid_spending_alerts(
    spark: SparkSession,
    input_dir: str,
    options: RunOptions | None = None,
    *,
    limit: int = 10_000,
    gap: timedelta = 10 * MINUTE,
) -> DataFrame:
    """Alert on every payment at which the running total of the user's session exceeds `limit`.

    A session ends after more than `gap` of inactivity. Only open sessions are kept in state.
    """
    run = Run(spark, input_dir, options)
    alerts = run.output("alerts")
    session_state = run.state("open_sprees")

    def process_batch(batch: EventTimeBatch) -> None:
        timeline = Timeline.of(
            batch.resume(session_state, batch.rows),
            ["user_id"],
            PAYMENT_ORDER,
            distinct=True,
        )
        is_session_start = col("event_time") > col("previous_time") + gap
        with_totals = segment_sum(
            timeline.previous(previous_time="event_time"),
            is_session_start,
            running_total="amount",
        )
        totals = with_totals.rows.select(
            "payment_id",
            "user_id",
            "event_time",
            to_money("running_total").alias("running_total"),
        )
        alerts.append(
            totals.where(batch.covers("event_time") & (col("running_total") > limit)),
            batch.version,
        )
        recent_totals = totals.where(batch.is_pending(col("event_time") + gap))
        # Store each open session as a single payment with the session total and its latest event time.
        open_sessions = latest_per_key(
            recent_totals, ["user_id"], PAYMENT_ORDER
        ).withColumnRenamed("running_total", "amount")
        batch.carry(session_state, open_sessions)

    process_in_event_order(
        run, select_user_spending(run.stream("payments")), process_batch
    )
    return alerts.read()


def amount_jump_alerts(
    spark: SparkSession, input_dir: str, *, factor: int = 10
) -> DataFrame:
    """Flag each payment that is more than `factor` times the same user's previous one."""
    payments = select_user_spending(read_input(spark, input_dir, "payments"))
    timeline = Timeline.of(
        payments, ["user_id"], PAYMENT_ORDER, distinct=True
    ).previous(previous_amount="amount")
    return timeline.rows.where(col("amount") > col("previous_amount") * factor)
