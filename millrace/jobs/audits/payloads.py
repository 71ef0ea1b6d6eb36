"""Schema drift detection for JSON payloads."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    col,
    collect_list,
    count,
    expr,
    inline,
    lit,
    struct,
)

from millrace.functions.json_fields import field_types, with_json_object
from millrace.operators.skew import lookup_join
from millrace.session import materialize
from millrace.sources.inputs import read_input


def payload_schema_drift(
    spark: SparkSession,
    input_dir: str,
    *,
    topics: Sequence[str] = ("events-json", "order-commands", "corrections"),
) -> DataFrame:
    """Profile JSON fields and types per topic and day to detect added fields, missing fields and type changes.

    Payloads that are not JSON objects are skipped. Parsing takes a single scan, and only counts are shuffled.
    """
    records = read_input(spark, input_dir, "topic_records").where(
        col("topic").isin(*topics)
    )
    parsed = with_json_object(records, "body", "parsed").where("parsed IS NOT NULL")
    # Append a null entry to each record so the same aggregation also yields the total record count.
    entries = inline(array_append(field_types("parsed"), lit(None)))
    exploded = parsed.select(
        "topic", col("record_time").cast("date").alias("record_date"), entries
    )
    counts = materialize(
        exploded.groupBy(exploded.columns).agg(count("*").alias("record_count"))
    )

    field_counts = counts.where("field IS NOT NULL")
    daily_totals = counts.where("field IS NULL").selectExpr(
        "topic",
        "record_date",
        "record_count AS records",
        "min(record_date) OVER (PARTITION BY topic) AS first_date",
    )
    keys = ["topic", "record_date", "field"]
    types = field_counts.groupBy(keys).agg(
        collect_list(struct("json_type", "record_count")).alias("types"),
        F.sum("record_count").alias("with_field"),
    )
    grid = lookup_join(
        field_counts.select("topic", "field").distinct(), daily_totals, ["topic"]
    ).join(types, keys, "left")
    missing_sql = "struct('missing' AS json_type, records - coalesce(with_field, 0) AS record_count)"
    profile = grid.selectExpr(
        "*", f"inline(array_append(coalesce(types, array()), {missing_sql}))"
    )
    first_seen = F.min("record_date").over(
        Window.partitionBy("topic", "field", "json_type")
    )
    return profile.where("record_count > 0").select(
        *keys,
        "json_type",
        "record_count",
        expr("record_count / records AS share"),
        ((col("record_date") == first_seen) & expr("record_date > first_date")).alias(
            "is_new"
        ),
    )
