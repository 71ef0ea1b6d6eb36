"""Order fraud scoring based on each user's order history."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, expr, lit, when

from millrace.functions.columns import not_null
from millrace.functions.money import to_money, money_or_zero
from millrace.functions.times import DAY, SECOND
from millrace.operators.joins import as_of_join
from millrace.operators.ranking import latest_per_key
from millrace.operators.runs import segment_sum
from millrace.operators.timeline import Timeline
from millrace.streaming.event_order import EventTimeBatch, process_in_event_order
from millrace.streaming.merging import union_with_stored
from millrace.streaming.routing import fan_out
from millrace.streaming.run import Run, RunOptions

ORDER_SORT_COLUMNS = ["event_time", "order_id"]

# Signal weights and the threshold above which an order raises an alert, in tenths of the score.
RAPID_ORDER_POINTS = 3
LARGE_ORDER_POINTS = 4
FOREIGN_ORDER_POINTS = 2
ALERT_THRESHOLD = 7

# Thresholds for rapid orders, large orders and velocity anomalies.
RAPID_ORDER_WINDOW = 5 * SECOND
LARGE_ORDER_FACTOR = 10
ANOMALY_WINDOW = SECOND


def user_risk_scores(
    spark: SparkSession,
    input_dir: str,
    options: RunOptions | None = None,
    *,
    forget_after: timedelta = 90 * DAY,
) -> DataFrame:
    """Maintain running order totals per user, and score each order on velocity, amount and foreign shipping.

    Fraud alerts and velocity anomalies are also written to separate outputs.
    """
    run = Run(spark, input_dir, options)
    scored_orders = run.output("scored_orders")
    totals = run.state("user_totals", ["user_id"])
    state_columns = ["user_id", *ORDER_SORT_COLUMNS, "total_orders", "total_gmv"]
    derived_tables = {
        run.output("fraud_alerts"): lambda df: df.where("fraud_alert"),
        run.output("velocity_anomalies"): lambda df: df.where("velocity_anomaly"),
        totals: lambda df: latest_per_key(
            df.select(state_columns), ["user_id"], ORDER_SORT_COLUMNS
        ),
    }

    def score_orders(batch: EventTimeBatch) -> None:
        orders = batch.rows.withColumns(
            {"total_orders": expr("1L"), "total_gmv": col("amount")}
        )
        timeline = Timeline.of(
            union_with_stored(totals, orders, batch.version),
            ["user_id"],
            ORDER_SORT_COLUMNS,
            distinct=True,
        )
        timeline = timeline.previous(previous_time="event_time").assign(
            pause=expr("event_time - previous_time")
        )
        timeline = segment_sum(
            timeline,
            col("pause") > forget_after,
            total_orders="total_orders",
            total_gmv="total_gmv",
        )
        orders_with_history = timeline.rows.where(batch.covers("event_time"))
        enriched_orders = as_of_join(
            orders_with_history,
            run.read("profile_versions"),
            ["user_id"],
            ["home_country"],
        )
        scored_orders.append(_compute_risk_scores(enriched_orders), batch.version)
        fan_out(scored_orders.written(batch.version), batch.version, derived_tables)

    order_stream = run.stream("order_stream").where(not_null("user_id"))
    amount = money_or_zero("amount").alias("amount")
    process_in_event_order(
        run,
        order_stream.select("user_id", *ORDER_SORT_COLUMNS, amount, "shipping_country"),
        score_orders,
    )
    return scored_orders.read()


def _compute_risk_scores(orders: DataFrame) -> DataFrame:
    signals = [
        (RAPID_ORDER_POINTS, col("pause") < RAPID_ORDER_WINDOW),
        # Cross-multiply to compare with the mean of previous orders without dividing; a first order never matches.
        (
            LARGE_ORDER_POINTS,
            expr(
                f"amount * (total_orders - 1) > {LARGE_ORDER_FACTOR} * (total_gmv - amount)"
            ),
        ),
        (
            FOREIGN_ORDER_POINTS,
            expr(
                "shipping_country IS NOT NULL AND NOT shipping_country <=> home_country"
            ),
        ),
    ]
    score_tenths = sum(when(signal, points).otherwise(0) for points, signal in signals)
    return orders.withColumn("score_tenths", score_tenths).select(
        "order_id",
        "user_id",
        "event_time",
        "total_orders",
        to_money("total_gmv").alias("total_gmv"),
        "score_tenths",
        (col("score_tenths") > ALERT_THRESHOLD).alias("fraud_alert"),
        coalesce(col("pause") < ANOMALY_WINDOW, lit(False)).alias("velocity_anomaly"),
    )
