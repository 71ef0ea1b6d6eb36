"""Reconciliation of the old and new versions of an output before a blue-green cutover."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from millrace.functions.json_fields import json_fields, with_json_object
from millrace.jobs.cdc.replicas import CREATED_AT, ORDER_FIELDS
from millrace.operators.cdc import is_delete, filter_valid_changes
from millrace.operators.comparison import compare_tables, summarise_comparison
from millrace.operators.ranking import latest_per_key
from millrace.session import run_concurrently, materialize
from millrace.streaming.run import Run, RunOptions

REPLICA_FIELDS = {**ORDER_FIELDS, **CREATED_AT, "metadata": "string"}
# The order in which each replica applies changes.
CHANGE_ORDERS = {"blue": ["arrival_time", "lsn"], "green": ["lsn"]}


def audit_cutover(
    blue: DataFrame,
    green: DataFrame,
    keys: Sequence[str],
    run: Run | None = None,
    ignored_columns: Sequence[str] = (),
    strict: bool = False,
) -> DataFrame:
    """Compare two tables, publish the `findings` and report a summary. If `strict`, raise on failure."""
    run = run or Run(blue.sparkSession)
    findings = run.publish(
        "findings", compare_tables(blue, green, keys, ignored_columns)
    )
    run.report("drift", summary := summarise_comparison(findings))
    if strict and not summary["can_switch"]:
        raise RuntimeError(f"the tables differ: {summary}")
    return findings


def replica_drift_audit(
    spark: SparkSession,
    input_dir: str,
    options: RunOptions | None = None,
    *,
    strict: bool = False,
) -> DataFrame:
    """Compare an orders replica built in arrival order (blue) with one built in LSN order (green)."""
    run = Run(spark, input_dir, options)
    changes = filter_valid_changes(
        run.read("db_changes").where(col("source_table").startswith("public.orders"))
    )
    changes = materialize(
        changes.select("row_id", "lsn", "arrival_time", "op", "after_row")
    )

    def publish_replica(name: str) -> DataFrame:
        current_rows = latest_per_key(changes, ["row_id"], CHANGE_ORDERS[name]).where(
            ~is_delete()
        )
        parsed = with_json_object(current_rows, "after_row", "image")
        return run.publish(
            name, parsed.select("row_id", "lsn", *json_fields("image", REPLICA_FIELDS))
        )

    blue, green = run_concurrently(
        *[partial(publish_replica, name) for name in CHANGE_ORDERS]
    )
    findings = audit_cutover(blue, green, ["row_id"], run, ["lsn"], strict)
    return findings.selectExpr(
        "row_id",
        "finding",
        "changed_columns",
        "blue.lsn AS blue_lsn",
        "green.lsn AS green_lsn",
    )
