"""Buyer metrics computed from the full order history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, datediff, expr

from millrace.functions.columns import not_null
from millrace.functions.money import to_money, sum_money_or_zero
from millrace.operators.joins import as_of_join
from millrace.operators.skew import lookup_join
from millrace.session import materialize
from millrace.sources.inputs import read_input
from millrace.streaming.run import Run, RunOptions


def buyer_cohort_retention(spark: SparkSession, input_dir: str) -> DataFrame:
    """Group buyers into cohorts by first order date and report each cohort's daily retention and revenue.

    Orders are pre-aggregated to one row per buyer and day, so the number of days bounds the partition size of
    both window functions.
    """
    orders = read_input(spark, input_dir, "order_stream").where(
        not_null("user_id", "event_time")
    )
    dated = orders.select(
        "order_id", "user_id", col("event_time").cast("date").alias("day"), "amount"
    ).distinct()
    daily_totals = dated.groupBy("user_id", "day").agg(
        count("*").alias("orders"), F.sum("amount").alias("amount")
    )
    cohorts = (
        daily_totals.withColumn(
            "cohort_date", F.min("day").over(Window.partitionBy("user_id"))
        )
        .groupBy(
            "cohort_date",
            datediff("day", "cohort_date").cast("bigint").alias("day_offset"),
        )
        .agg(
            count("*").alias("active_buyers"),
            F.sum("orders").alias("order_count"),
            sum_money_or_zero("amount").alias("revenue"),
        )
        .withColumn(
            "cohort_size",
            F.max("active_buyers").over(Window.partitionBy("cohort_date")),
        )
    )
    retention = "active_buyers / cohort_size AS retention"
    return cohorts.selectExpr(
        "cohort_date",
        "day_offset",
        "cohort_size",
        "active_buyers",
        retention,
        "order_count",
        "revenue",
    )


def offline_feature_sync(
    spark: SparkSession, input_dir: str, options: RunOptions | None = None
) -> DataFrame:
    """Overwrite every buyer's stored lifetime value and product affinities. Intended to run daily.

    Amounts are converted to USD at the exchange rate as of the order's event time. Orders with no rate add
    nothing to lifetime value.
    """
    run = Run(spark, input_dir, options)
    orders = run.read("order_stream").where(
        not_null("user_id", "product_id", "event_time")
    )
    orders = orders.select(
        "order_id", "user_id", "product_id", "amount", "currency", "event_time"
    ).distinct()
    with_rates = as_of_join(
        orders,
        run.read("currency_rates"),
        ["currency"],
        ["rate"],
        tiebreak=None,
        deleted=None,
    )
    usd_sum = F.sum(to_money(expr("amount * rate"))).alias("dollars")
    purchases = materialize(
        with_rates.groupBy("user_id", "product_id").agg(
            count("*").alias("order_count"), usd_sum
        )
    )
    totals = [
        F.sum("order_count").alias("user_orders"),
        sum_money_or_zero("dollars").alias("lifetime_value"),
    ]
    lifetime_values = run.publish(
        "lifetime_values", purchases.groupBy("user_id").agg(*totals)
    )
    affinities = lookup_join(purchases, lifetime_values, ["user_id"]).selectExpr(
        "user_id", "product_id", "order_count", "order_count / user_orders AS affinity"
    )
    return lookup_join(
        run.publish("affinities", affinities),
        lifetime_values.drop("user_orders"),
        ["user_id"],
    )
