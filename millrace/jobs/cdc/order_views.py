"""Materialized views derived from CDC events on the order shards."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, isnotnull, lit, when

from millrace.functions.columns import not_null
from millrace.functions.json_fields import json_field, json_fields, with_json_object
from millrace.functions.money import cents_to_dollars
from millrace.operators.cdc import is_delete, filter_valid_changes
from millrace.operators.changelog import DELETE, INSERT, signed_sums
from millrace.operators.ranking import latest_per_key
from millrace.streaming.keyed_state import KeyedState
from millrace.streaming.merging import merge_sums_into, lookup_stored_rows
from millrace.streaming.run import Run, RunOptions

ACTIVE_STATUSES = ("PENDING", "PROCESSING")


def _read_order_changes(run: Run) -> DataFrame:
    """Read the stream of valid order changes. `image` is null for deletes."""
    changes = filter_valid_changes(
        run.stream("db_changes").where(col("source_table").startswith("public.orders"))
    )
    return changes.select(
        "row_id",
        "lsn",
        "commit_time",
        when(~is_delete(), col("after_row")).alias("image"),
    )


def cdc_soft_delete_orders(
    spark: SparkSession,
    input_dir: str,
    options: RunOptions | None = None,
    *,
    large_above_cents: int = 100_000,
) -> DataFrame:
    """Replicate non-cancelled orders with a positive amount, applying source deletes as soft deletes."""
    run = Run(spark, input_dir, options)
    orders_sink = run.output("orders", ["row_id"])

    def upsert_batch(updates: DataFrame, batch_id: int) -> None:
        changed_orders = updates.select("row_id", "write.image", "change.deleted_at")
        fields = json_fields(
            "parsed", {"amount": "bigint", "status": "string", "metadata": "string"}
        )
        decoded = with_json_object(changed_orders, "image", "parsed").select(
            "row_id", "deleted_at", *fields
        )
        rows = with_json_object(decoded, "metadata", "details").select(
            "row_id",
            "status",
            "amount",
            cents_to_dollars("amount").alias("amount_dollars"),
            when(col("amount") > large_above_cents, "large")
            .otherwise("normal")
            .alias("category"),
            json_field("details", "source", "string").alias("source_channel"),
            "deleted_at",
        )
        orders_sink.upsert(
            rows,
            batch_id,
            delete_where=expr("(amount > 0 AND status <> 'CANCELLED') IS NOT TRUE"),
        )

    versioned = _read_order_changes(run).selectExpr(
        "row_id",
        "if(image IS NULL, NULL, struct(lsn, image)) AS write",
        "struct(lsn, if(image IS NULL, commit_time, NULL) AS deleted_at) AS change",
    )
    latest = versioned.groupBy("row_id").agg(
        F.max("write").alias("write"), F.max("change").alias("change")
    )
    run.consume(latest, upsert_batch, mode="update")
    return orders_sink.read().drop("amount")


def active_orders_per_customer(
    spark: SparkSession, input_dir: str, options: RunOptions | None = None
) -> DataFrame:
    """Maintain each customer's open order count and total as orders are updated, reassigned or deleted.

    Each batch retracts the stored version of every changed order and adds the new one, so a customer's
    other orders are never re-aggregated.
    """
    run = Run(spark, input_dir, options)
    sink = run.output("active_orders", ["customer_id"])
    order_state = KeyedState(run, "orders", ["row_id"])
    customer_state = KeyedState(run, "customers", sink.keys, sink)
    measures = {
        "active_count": lit(1),
        "priced_count": isnotnull("amount").cast("int"),
        "total_active": coalesce("amount", lit(0)),
    }

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        previous = lookup_stored_rows(order_state, batch, batch_id)
        versions = batch if previous is None else batch.unionByName(previous)
        order_state.upsert(latest_per_key(versions, ["row_id"], ["lsn"]), batch_id)
        changelog = order_state.written(batch_id).select(
            *batch.columns, lit(INSERT).alias("row_kind")
        )
        if previous is not None:
            changelog = changelog.unionByName(
                previous.withColumn("row_kind", lit(DELETE))
            )
        active = changelog.where(
            not_null("customer_id") & col("status").isin(*ACTIVE_STATUSES)
        )
        deltas = signed_sums(active, ["customer_id"], measures)
        merge_sums_into(
            customer_state, deltas, batch_id, delete_where=col("active_count") == 0
        )

    fields = json_fields(
        "parsed", {"customer_id": "bigint", "amount": "bigint", "status": "string"}
    )
    with order_state, customer_state:
        run.consume(
            with_json_object(_read_order_changes(run), "image", "parsed").select(
                "row_id", "lsn", *fields
            ),
            process_batch,
        )
    return sink.read().selectExpr(
        "customer_id",
        "active_count",
        "if(priced_count > 0, total_active, NULL) AS total_active",
    )
