"""Generate recommender training labels from product views and clicks."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull

from millrace.functions.times import HOUR, ZERO_DURATION
from millrace.streaming.joins import JoinSide, join_streams
from millrace.streaming.run import Run, RunOptions


def view_click_labels(
    spark: SparkSession,
    input_dir: str,
    options: RunOptions | None = None,
    *,
    within: timedelta = HOUR,
    salts: int = 1,
) -> DataFrame:
    """Join each product view to subsequent clicks in its session, or label it unclicked once `within` has elapsed.

    `salts` is the number of tasks over which the views for one product, session and hour are distributed.
    """
    run = Run(spark, input_dir, options)
    join_keys = ["session_id", "product_id"]

    def build_join_side(event_type: str, *extra_columns: str) -> JoinSide:
        events = run.stream("user_actions").where(col("event_type") == event_type)
        projected = events.selectExpr(
            f"event_id AS {event_type}_event_id",
            *extra_columns,
            *join_keys,
            f"event_time AS {event_type}_time",
        )
        return JoinSide(projected, f"{event_type}_time", [f"{event_type}_event_id"])

    labels = join_streams(
        run,
        build_join_side("view", "user_id"),
        build_join_side("click"),
        join_keys,
        lower=ZERO_DURATION,
        upper=within,
        salts=salts,
        extra={"clicked": isnotnull("click_time")},
        output="labels",
    )
    return labels.select(
        "view_event_id",
        "click_event_id",
        "user_id",
        *join_keys,
        "view_time",
        "click_time",
        "clicked",
    )
