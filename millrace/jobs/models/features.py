"""User behaviour features."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    flatten,
    isnull,
    lit,
    sort_array,
    when,
)

from millrace.functions.columns import named, not_null
from millrace.functions.times import MINUTE, timestamp_literal
from millrace.operators.quantiles import exact_quantiles
from millrace.operators.skew import join_on_keys
from millrace.operators.windows import tumble
from millrace.session import materialize
from millrace.sources.inputs import read_input
from millrace.streaming.merging import WINDOW_DATE, lookup_stored_rows, with_window_date
from millrace.streaming.run import EVENT_CLOCK, Run, RunOptions

FEATURE_WINDOW = 5 * MINUTE


def behaviour_aggregates() -> dict[str, Column]:
    """Return the aggregate expressions over user actions, keyed by feature name."""
    return {
        "views": count_if(col("event_type") == "view"),
        "unique_products": count_distinct("product_id"),
        "click_share": count_if(col("event_type") == "click") / count("*"),
    }


def user_realtime_features(
    spark: SparkSession, input_dir: str, options: RunOptions | None = None
) -> DataFrame:
    """Maintain a feature table of user activity in five-minute tumbling windows.

    State is a few counters per user, window and product, which spreads a hot key such as a bot across many tasks.
    Each user's product list is only built when writing the output.
    """
    run = Run(spark, input_dir, options)
    window_keys = [WINDOW_DATE, "window_start", "user_id"]
    counters = run.state("product_counters", [*window_keys, "product_id"])
    features = run.output("user_features", ["user_id", "window_start"])
    repeated_product_ids = when(
        not_null("product_id"), array_repeat("product_id", col("actions").cast("int"))
    )

    def upsert_features(updates: DataFrame, batch_id: int) -> None:
        counters.upsert(updates, batch_id)
        current = counters.written(batch_id).select(updates.columns)
        if (
            stored := lookup_stored_rows(counters, current, batch_id, window_keys)
        ) is not None:
            current = current.unionByName(
                join_on_keys(stored, current, counters.keys, "left_anti")
            )
        feature_rows = current.groupBy(*features.keys).agg(
            F.sum("views").alias("views_5min"),
            count("product_id").alias("unique_products_5min"),
            (F.sum("clicks") / F.sum("actions")).alias("ctr_5min"),
            F.max("last_seen").alias("last_seen"),
            flatten(sort_array(collect_list(repeated_product_ids))).alias(
                "recent_products"
            ),
        )
        features.upsert(feature_rows, batch_id)

    per_product = tumble(
        run.watermarked(run.stream("user_actions").where(not_null("user_id"))),
        EVENT_CLOCK,
        FEATURE_WINDOW,
        ["user_id", "product_id"],
        actions=count("*"),
        views=behaviour_aggregates()["views"],
        clicks=count_if(col("event_type") == "click"),
        last_seen=F.max("event_time"),
    )
    run.consume(
        with_window_date(per_product.drop("window_end")), upsert_features, mode="update"
    )
    return features.read()


def cold_start_features(
    spark: SparkSession, input_dir: str, *, cutoff: datetime = datetime(2026, 3, 9)
) -> DataFrame:
    """Compute pre-cutoff features for users active since `cutoff`, imputing medians for users with no history."""
    actions = read_input(spark, input_dir, "user_actions").where(not_null("user_id"))
    is_history = col("event_time") < timestamp_literal(cutoff)
    feature_names = list(behaviour_aggregates())
    history = materialize(
        actions.where(is_history).groupBy("user_id").agg(*named(behaviour_aggregates()))
    )
    quantiles = exact_quantiles(
        history.unpivot([], feature_names, "feature", "value"),
        ["feature"],
        "value",
        median=0.5,
    )
    medians = {row.feature: row.median for row in quantiles.collect()}
    imputed = {
        name: coalesce(col(name).cast("double"), lit(medians.get(name)))
        for name in feature_names
    }
    active_users = actions.where(~is_history).select("user_id").distinct()
    return active_users.join(history, "user_id", "left").select(
        "user_id", isnull("views").alias("cold_start"), *named(imputed)
    )
