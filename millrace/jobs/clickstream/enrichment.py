"""Prepare raw events for reporting: join dimensions, flatten fields, explode tags and build timelines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    call_function,
    col,
    concat,
    count,
    count_distinct,
    explode,
    get,
    lit,
    regexp_extract,
    try_element_at,
    upper,
)

from millrace.functions.columns import not_null
from millrace.functions.times import format_date, format_hour, micros_between
from millrace.operators.table_functions import RowExpander, expand_rows
from millrace.operators.joins import as_of_join
from millrace.operators.skew import lookup_join
from millrace.operators.timeline import Timeline
from millrace.operators.versions import current_rows
from millrace.sources.inputs import read_input
from millrace.streaming.routing import union_all
from millrace.streaming.run import Run, RunOptions

# Maps each timeline entry type to its source table, id column and detail columns.
TIMELINE_STREAMS = {
    "action": ("user_actions", "event_id", ["event_type", "amount"]),
    "login": ("login_events", "login_id", ["event_type"]),
    "order": ("order_stream", "order_id", ["amount"]),
    "payment": ("payments", "payment_id", ["amount"]),
}


def enriched_actions(
    spark: SparkSession, input_dir: str, options: RunOptions | None = None
) -> DataFrame:
    """Enrich each action with the current user profile, the catalog name and the product as of its event time.

    The dimensions are reloaded for each micro-batch, so changes are picked up without a restart.
    """
    run = Run(spark, input_dir, options)
    output = run.output("enriched_actions")
    columns = ["event_id", "user_id", "product_id", "event_time"]

    def enrich_batch(actions: DataFrame, batch_id: int) -> None:
        profiles = current_rows(
            run.read("profile_versions"), ["user_id"], ["segment", "home_country"]
        )
        catalog = run.read("product_vectors").select("product_id", "product_name")
        joined = lookup_join(
            lookup_join(actions, profiles, ["user_id"], "left"),
            catalog,
            ["product_id"],
            "left",
        )
        enriched = as_of_join(
            joined, run.read("product_versions"), ["product_id"], ["category", "price"]
        )
        output.append(
            enriched.select(
                *columns, "segment", "home_country", "category", "price", "product_name"
            ),
            batch_id,
        )

    run.consume(run.stream("user_actions").select(columns), enrich_batch)
    return output.read()


def action_attributes(spark: SparkSession, input_dir: str) -> DataFrame:
    """Flatten each raw action into report columns derived from its string, map, array and timestamp fields."""
    return read_input(spark, input_dir, "user_actions").select(
        "event_id",
        upper("event_type").alias("event_type_upper"),
        regexp_extract("user_agent", "Chrome|Firefox|Safari", 0).alias("browser"),
        try_element_at("props", lit("region")).alias("region"),
        get("tags", 0).alias("first_tag"),
        (col("amount") > 1000).alias("is_large"),
        concat(format_date("event_time"), lit("-"), format_hour("event_time")).alias(
            "hour_label"
        ),
        call_function(
            "div", micros_between("event_time", "arrival_time"), lit(1000)
        ).alias("delay_ms"),
    )


def tag_counts(
    spark: SparkSession, input_dir: str, *, expand: RowExpander | None = None
) -> DataFrame:
    """Count occurrences and distinct users per tag. `expand` optionally maps each tag array to other tags first."""
    actions = read_input(spark, input_dir, "user_actions").select("user_id", "tags")
    exploded = (
        actions.withColumn("tag", explode("tags"))
        if expand is None
        else expand_rows(actions, ["tags"], expand, "tag string")
    )
    return (
        exploded.where(not_null("tag"))
        .groupBy("tag")
        .agg(
            count("*").alias("use_count"), count_distinct("user_id").alias("user_count")
        )
    )


def user_timeline_export(
    spark: SparkSession, input_dir: str, options: RunOptions | None = None
) -> DataFrame:
    """Union actions, logins, orders and payments into one numbered timeline per user, written in sequence order."""
    run = Run(spark, input_dir, options)
    entries = [
        run.read(table)
        .where(not_null("user_id", "event_time"))
        .select(
            lit(stream).alias("stream"),
            col(id_column).alias("source_id"),
            "user_id",
            "event_time",
            *details,
        )
        for stream, (table, id_column, details) in TIMELINE_STREAMS.items()
    ]
    timeline = Timeline.of(
        union_all(*entries),
        ["user_id"],
        ["event_time", "stream", "source_id"],
        distinct=True,
    )
    columns = [
        "stream",
        "source_id",
        "user_id",
        "seq",
        "event_time",
        "event_type",
        "amount",
    ]
    return run.publish("timelines", timeline.numbered_for_export("seq").select(columns))
