"""Denormalized search documents built from four CDC source tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    expr,
    first,
    isnull,
    lit,
    max_by,
    sort_array,
    struct,
    when,
)

from millrace.functions.columns import not_null
from millrace.functions.json_fields import json_fields, with_json_object
from millrace.operators.cdc import is_delete, filter_valid_changes
from millrace.operators.skew import lookup_join
from millrace.session import run_concurrently, materialize
from millrace.sources.sinks import DELETED
from millrace.streaming.keyed_index import KeyedIndex
from millrace.streaming.keyed_state import KeyedState
from millrace.streaming.merging import union_with_stored
from millrace.streaming.routing import union_all
from millrace.streaming.run import Run, RunOptions

ORDERS = "public.orders"
ITEMS = "public.order_items"
CUSTOMERS = "public.customers"
PRODUCTS = "public.products"
# The SQL expression for each document field, by source table. Orders and items are members of the document keyed by
# `order_id`. `named_source` and `named_id` form a foreign key to the customer or product that supplies their name.
DOCUMENT_FIELD_SOURCES = {
    "order_id": {ORDERS: "row_id", ITEMS: "order_id"},
    "status": {ORDERS: "status"},
    "quantity": {ITEMS: "quantity"},
    "named_source": {ORDERS: f"'{CUSTOMERS}'", ITEMS: f"'{PRODUCTS}'"},
    "named_id": {ORDERS: "customer_id", ITEMS: "product_id"},
    "name": {CUSTOMERS: "name", PRODUCTS: "name"},
}
FIELDS = dict.fromkeys(["status", "name"], "string")
FIELDS |= dict.fromkeys(["customer_id", "order_id", "product_id", "quantity"], "bigint")
_ROW = ["source", "row_id"]
_NAMED = ["named_source", "named_id"]


def order_search_documents(
    spark: SparkSession, input_dir: str, options: RunOptions | None = None
) -> DataFrame:
    """Incrementally maintain one document per order with its customer, items and products.

    Each batch rebuilds only the documents affected by a change to a document field, so updates to other columns,
    such as a product's stock count, trigger no rebuilds. Documents and their members are looked up by key in Spark's
    state store, without a scan. The number of rebuilt documents is reported as the `rebuilt` metric.
    """
    run = Run(spark, input_dir, options)
    documents_sink = run.output("documents", ["order_id"])
    source_state = KeyedState(run, "sources", _ROW)
    member_state = KeyedState(run, "contents", ["order_id"])
    reverse_index = KeyedIndex(run, "mentions", _NAMED, "order_id")

    def refresh_documents(changes: DataFrame, batch_id: int) -> None:
        rows = _before_and_after(changes, source_state, batch_id)
        _, affected = run_concurrently(
            lambda: source_state.upsert(
                rows.where("is_updated").select(*_ROW, "lsn", "shown"), batch_id
            ),
            lambda: materialize(
                _find_affected_orders(rows.where("is_changed"), reverse_index, batch_id)
            ),
        )
        members = _resolve_document_members(
            rows, member_state.look_up(affected, batch_id)
        )
        member_state.upsert(
            affected.join(members, "order_id", "left"),
            batch_id,
            delete_where=isnull("members"),
        )
        documents_sink.upsert(
            _build_documents(member_state.written(batch_id)), batch_id
        )
        run.report("rebuilt", {"batch_id": batch_id, "documents": affected.count()})

    source = when(col("source_table").startswith(ORDERS), ORDERS).otherwise(
        col("source_table")
    )
    raw_changes = run.stream("db_changes").withColumn("source", source)
    changes = filter_valid_changes(
        raw_changes.where(col("source").isin(ORDERS, ITEMS, CUSTOMERS, PRODUCTS))
    )
    images = with_json_object(changes, "after_row", "image")
    decoded = images.select(
        *_ROW, "lsn", is_delete().alias("removed"), *json_fields("image", FIELDS)
    )
    with source_state, member_state, reverse_index:
        run.consume(
            decoded.select(*_ROW, "lsn", _document_fields().alias("shown")),
            refresh_documents,
        )
    return documents_sink.read()


def _document_fields() -> Column:
    """Build a struct of a source row's document fields.

    All fields are null for a deleted row, so it belongs to no document and supplies no name.
    """

    def build_field(by_source: dict[str, str]) -> Column:
        cases = " ".join(
            f"WHEN source = '{source}' THEN {value}"
            for source, value in by_source.items()
        )
        return expr(f"CASE WHEN removed THEN NULL {cases} END")

    return struct(
        *[
            build_field(by_source).alias(name)
            for name, by_source in DOCUMENT_FIELD_SOURCES.items()
        ]
    )


def _before_and_after(
    changes: DataFrame, source_state: KeyedState, batch_id: int
) -> DataFrame:
    """Return the document fields before (`was`) and after (`shown`) the batch for each updated or referenced row."""
    latest_aggs = [F.max("lsn").alias("lsn"), max_by("shown", "lsn").alias("shown")]
    updates = materialize(
        changes.groupBy(*_ROW).agg(*latest_aggs, lit(True).alias("is_updated"))
    )
    referenced_keys = (
        updates.select("shown.*").select(*_NAMED).where(not_null(*_NAMED)).toDF(*_ROW)
    )
    before_image = first(when(isnull("is_updated"), col("shown")), ignorenulls=True)
    by_row = union_with_stored(
        source_state, union_all(updates, referenced_keys), batch_id
    ).groupBy(*_ROW)
    rows = by_row.agg(
        *latest_aggs, before_image.alias("was"), F.max("is_updated").alias("is_updated")
    )
    return materialize(
        rows.where(not_null("lsn")).withColumn("is_changed", expr("NOT shown <=> was"))
    )


def _find_affected_orders(
    changed: DataFrame, reverse_index: KeyedIndex, batch_id: int
) -> DataFrame:
    """Add new references to `reverse_index` and return the IDs of the orders to rebuild.

    These are each changed row's current and previous order, plus any order that has ever referenced a renamed row.
    """
    relinked = changed.where(
        "NOT (shown.order_id <=> was.order_id AND shown.named_id <=> was.named_id)"
    )
    index_entries = (
        relinked.select("shown.*")
        .where(not_null("named_id"))
        .select(*_NAMED, "order_id")
        .distinct()
    )
    renamed_keys = (
        changed.where("NOT shown.name <=> was.name").select(*_ROW).toDF(*_NAMED)
    )
    parent_orders = changed.selectExpr(
        "explode(array(shown.order_id, was.order_id)) AS order_id"
    )
    orders = parent_orders.union(
        reverse_index.exchange(index_entries, renamed_keys, batch_id).select("order_id")
    )
    return orders.where(not_null("order_id")).distinct()


def _resolve_document_members(rows: DataFrame, stored: DataFrame | None) -> DataFrame:
    """Merge the batch's `rows` with the `stored` members to get each document's order and items with current names."""
    changed = rows.where("is_changed")
    members = changed.select(*_ROW, "shown.*").where(not_null("order_id"))
    if stored is not None:
        stored_members = stored.selectExpr("order_id", "inline(members)")
        members = members.unionByName(
            stored_members.join(changed.select(*_ROW), _ROW, "left_anti")
        )
    name_lookup = rows.where(col("source").isin(CUSTOMERS, PRODUCTS)).select(
        *_ROW, struct("shown.name")
    )
    enriched = lookup_join(members, name_lookup.toDF(*_NAMED, "latest"), _NAMED, "left")
    enriched = enriched.withColumn(
        "name", expr("if(latest IS NULL, name, latest.name)")
    )
    member = struct(*members.drop("order_id").columns)
    return enriched.groupBy("order_id").agg(
        sort_array(collect_list(member)).alias("members")
    )


def _build_documents(members: DataFrame) -> DataFrame:
    """Build search documents from their members. Documents without an order row are marked for deletion."""
    header_sql, items_sql = (
        f"filter(members, member -> member.source = '{source}')"
        for source in (ORDERS, ITEMS)
    )
    return members.selectExpr(
        "order_id", f"get({header_sql}, 0) AS header", f"{items_sql} AS items"
    ).selectExpr(
        "order_id",
        "header.status",
        "header.named_id AS customer_id",
        "header.name AS customer_name",
        "items.row_id AS item_ids",
        "items.quantity AS quantities",
        "items.name AS product_names",
        f"header IS NULL AS {DELETED}",
    )
