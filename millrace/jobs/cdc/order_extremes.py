"""Minimum and maximum open order amounts per customer, from CDC events on the order shards."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, when

from millrace.functions.json_fields import json_field, with_json_object
from millrace.jobs.cdc.order_views import ACTIVE_STATUSES
from millrace.keyed.extremes import stream_min_max_changes
from millrace.operators.cdc import is_delete, filter_valid_changes
from millrace.operators.ranking import latest_per_key
from millrace.streaming.run import Run, RunOptions


def customer_order_extremes(
    spark: SparkSession,
    input_dir: str,
    options: RunOptions | None = None,
    *,
    shards: int = 256,
) -> DataFrame:
    """Publish a changelog of each customer's min and max open order amount, retracting updated and deleted values.

    The `extremes` table holds the current values for customers with an open order. Orders are partitioned into
    `shards` shards. The shard count caps parallelism and is fixed when the job first starts.
    """
    run = Run(spark, input_dir, options)
    changes_sink = run.output("changes")
    extremes_sink = run.output("extremes", ["customer_id"])

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        changes_sink.append(
            batch.toDF(
                "arrival_time", "lsn", "customer_id", "min_amount", "max_amount"
            ),
            batch_id,
        )
        latest = latest_per_key(
            changes_sink.written(batch_id), ["customer_id"], ["arrival_time", "lsn"]
        )
        extremes_sink.upsert(
            latest.drop("arrival_time", "lsn"),
            batch_id,
            delete_where=isnull("min_amount"),
        )

    changes = filter_valid_changes(
        run.stream("db_changes").where(col("source_table").startswith("public.orders"))
    )
    is_open = ~is_delete() & json_field("image", "status", "string").isin(
        *ACTIVE_STATUSES
    )
    amounts = with_json_object(changes, "after_row", "image").select(
        col("row_id").alias("id"),
        col("lsn").alias("sequence"),
        col("arrival_time").alias("arrival"),
        json_field("image", "customer_id", "bigint").alias("group"),
        when(is_open, json_field("image", "amount", "bigint")).alias("value"),
    )
    stream_min_max_changes(run, amounts, write_batch, shards)
    return changes_sink.read().drop("arrival_time")
