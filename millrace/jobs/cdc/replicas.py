"""CDC replication of the back-office tables to the data lake and warehouse."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from millrace.functions.columns import named, quoted, sql_text
from millrace.functions.json_fields import json_field, with_json_object
from millrace.functions.times import from_epoch_millis
from millrace.operators.cdc import decode_changelog, is_delete, filter_valid_changes
from millrace.operators.changelog import to_append_form, to_upsert_form
from millrace.operators.ranking import latest_per_key
from millrace.plans.replication import IMAGE, LSN, ROW_ID, Route, replicate
from millrace.plans.schema_evolution import EvolvedSchema, collect_schema_changes
from millrace.session import cached, run_concurrently
from millrace.streaming.routing import union_all
from millrace.streaming.run import Run, RunOptions

log = logging.getLogger(__name__)

ORDER_SHARDS = r"public\.orders.*"
ORDER_FIELDS = {
    "customer_id": "bigint",
    "amount": "bigint",
    "status": "string",
    "currency": "string",
}
CUSTOMER_FIELDS = {"name": "string", "email": "string"}
CREATED_AT = {"created_at": "bigint"}

LAKE_ROUTES = (
    Route(
        ORDER_SHARDS,
        "orders",
        {**ORDER_FIELDS, **CREATED_AT},
        defaults={"currency": "USD"},
    ),
    Route(r"public\.customers", "customers", {**CUSTOMER_FIELDS, **CREATED_AT}),
)

# Converts `created_at` (epoch milliseconds) to a UTC date, or null outside the years 1 to 9999.
_CREATED_ON = """CASE WHEN created_at BETWEEN -62135596800000 AND 253402300799999
    THEN date_from_unix_date(int(floor(created_at / 86400000))) END"""


def warehouse_routes(as_of: date) -> tuple[Route, ...]:
    """Return the routes for the warehouse fact and dimension tables, with account ages computed at `as_of`."""
    before_anniversary = f"month({_CREATED_ON}) * 100 + day({_CREATED_ON}) > {as_of.month * 100 + as_of.day}"
    return (
        Route(
            ORDER_SHARDS,
            "fact_orders",
            {"amount": "bigint", **CREATED_AT},
            derived={
                "amount_dollars": "try_cast(amount * 0.01 AS decimal(18,2))",
                "order_date": _CREATED_ON,
                "order_size": """CASE WHEN amount > 100000 THEN 'large'
                    WHEN amount > 10000 THEN 'medium' ELSE 'small' END""",
            },
        ),
        Route(r"public\.order_items", "fact_order_items"),
        Route(
            r"public\.customers",
            "dim_customers",
            {"email": "string", "deleted_at": "bigint", **CREATED_AT},
            derived={
                "email_normalized": "upper(email)",
                "account_age_years": f"bigint({as_of.year} - year({_CREATED_ON}) - int({before_anniversary}))",
            },
            keep="deleted_at IS NULL",
        ),
        Route(
            r"public\.products",
            "dim_products",
            {"inventory_count": "bigint"},
            derived={
                "stock_status": """CASE WHEN inventory_count = 0 THEN 'out_of_stock'
                    WHEN inventory_count < 10 THEN 'low_stock' ELSE 'available' END"""
            },
        ),
    )


def _identity(sink: str) -> list[Column]:
    return [
        lit(sink).alias("sink_table"),
        col(ROW_ID).alias("row_id"),
        col(LSN).alias("lsn"),
    ]


def cdc_replicate_tables(
    spark: SparkSession,
    input_dir: str,
    options: RunOptions | None = None,
    *,
    routes: Sequence[Route] = LAKE_ROUTES,
    schema_policy: str = "lenient",
) -> DataFrame:
    """Replicate orders and customers into one keyed lake table each, from a snapshot followed by incremental changes.

    Returns the main fields of all tables, unioned under a common schema.
    """
    run = Run(spark, input_dir, options)
    tables = replicate(run, run.stream("db_changes"), routes, schema_policy)

    def select_common_fields(route: Route) -> DataFrame:
        fields = {
            name: (
                col(name)
                if name in route.columns
                else json_field("_parsed", name, data_type)
            )
            for name, data_type in {
                **ORDER_FIELDS,
                **CUSTOMER_FIELDS,
                **CREATED_AT,
            }.items()
        }
        return with_json_object(tables[route.sink].read(), IMAGE, "_parsed").select(
            *_identity(route.sink), *named(fields)
        )

    return union_all(*map(select_common_fields, routes)).withColumn(
        "created_at", from_epoch_millis("created_at")
    )


def cdc_warehouse_load(
    spark: SparkSession,
    input_dir: str,
    options: RunOptions | None = None,
    *,
    routes: Sequence[Route] = (),
    as_of: date = date(2026, 3, 12),
) -> DataFrame:
    """Load the CDC source tables into warehouse fact and dimension tables, using `warehouse_routes` by default.

    Returns the sink table, row ID, LSN and derived columns of each stored row.
    """
    run = Run(spark, input_dir, options)
    routes = routes or warehouse_routes(as_of)
    tables = replicate(run, run.stream("db_changes"), routes, "try_evolve")
    return union_all(
        *[
            tables[route.sink].read().select(*_identity(route.sink), *route.derived)
            for route in routes
        ]
    )


def cdc_schema_evolution(
    spark: SparkSession,
    input_dir: str,
    options: RunOptions | None = None,
    *,
    source_table: str = "public.customers",
    policies: Sequence[str] = ("evolve", "lenient", "ignore"),
) -> DataFrame:
    """Publish one replica of a table per schema evolution policy and return them unpivoted for comparison."""
    run = Run(spark, input_dir, options)
    changes = run.read("db_changes").where(col("source_table") == source_table)
    schema_changes = collect_schema_changes(changes, "source_table").get(
        source_table, []
    )
    schemas = [EvolvedSchema.replay(schema_changes, policy) for policy in policies]
    latest = latest_per_key(
        filter_valid_changes(changes).select("row_id", "lsn", "op", "after_row"),
        ["row_id"],
        ["lsn"],
    )

    def publish_replica(images: DataFrame, schema: EvolvedSchema) -> DataFrame:
        for lsn, change_text in schema.applied:
            log.info(
                "policy %s applied the schema change at %s: %s",
                schema.policy,
                lsn,
                change_text,
            )
        since_creation = with_json_object(
            images.where(col("lsn") > lit(schema.created_at)), "after_row", "image"
        )
        rows = since_creation.select(
            col("row_id").alias(ROW_ID), *named(schema.project("image", "lsn"))
        )
        return _cells(run.publish(schema.policy, rows), schema)

    with cached(latest.where(~is_delete())) as images:
        return union_all(
            *run_concurrently(
                *[partial(publish_replica, images, schema) for schema in schemas]
            )
        )


def _cells(table: DataFrame, schema: EvolvedSchema) -> DataFrame:
    structs_sql = ", ".join(
        f"named_struct('name', {sql_text(name)}, 'type', '{data_type}', 'value', string({quoted(stored_name)}))"
        for name, (stored_name, data_type) in zip(
            schema.columns, table.drop(ROW_ID).dtypes
        )
    )
    return table.selectExpr(
        f"'{schema.policy}' AS policy",
        f"{ROW_ID} AS row_id",
        f"inline(cast(array({structs_sql}) AS array<struct<column_name string, column_type string, value_text string>>))",
    )


def cdc_retract_changelog(
    spark: SparkSession,
    input_dir: str,
    options: RunOptions | None = None,
    *,
    append_only_copy: bool = False,
) -> DataFrame:
    """Decode CDC events into a changelog for downstream aggregations and publish it in retract and upsert form.

    Setting `append_only_copy` fails unless the changelog contains only inserts.
    """
    run = Run(spark, input_dir, options)
    decoded = decode_changelog(run.read("db_changes")).select(
        "lsn", "row_kind", "source_table", "row_id", "image"
    )
    changelog = run.publish("retract_form", decoded)
    run.publish("upsert_form", to_upsert_form(changelog))
    if append_only_copy:
        run.publish("append_form", to_append_form(changelog))
    return changelog
