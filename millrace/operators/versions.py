"""Operators for versioned tables: one row per version, with `update_time`, `version_id` and `is_deleted`."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    equal_null,
    expr,
    isnotnull,
    isnull,
    struct,
    when,
)

from millrace.functions.times import timestamp_literal
from millrace.operators.ranking import latest_per_key
from millrace.operators.timeline import Timeline

VERSION_ORDER = ["update_time", "version_id"]


def latest_versions(
    versions: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Return the latest version of each key, including deletes, with the keys, `is_deleted` and `columns`."""
    projected_df = versions.select(*keys, *VERSION_ORDER, "is_deleted", *columns)
    return latest_per_key(projected_df, keys, VERSION_ORDER).drop(*VERSION_ORDER)


def current_rows(
    versions: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    return (
        latest_versions(versions, keys, columns)
        .where("NOT is_deleted")
        .drop("is_deleted")
    )


def validity_intervals(
    versions: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Return SCD Type 2 rows, valid from `valid_from` (inclusive) to `valid_to` (exclusive, null if current)."""
    deduplicated_df = versions.select(
        *keys, *VERSION_ORDER, "is_deleted", *columns
    ).distinct()
    return (
        Timeline.of(deduplicated_df, keys, VERSION_ORDER)
        .following(valid_to="update_time")
        .rows.where("NOT is_deleted AND valid_to IS DISTINCT FROM update_time")
        .select(
            "version_id",
            *keys,
            *columns,
            col("update_time").alias("valid_from"),
            "valid_to",
        )
    )


def is_valid_at(time: Column) -> Column:
    return (col("valid_from") <= time) & (isnull("valid_to") | (time < col("valid_to")))


def rows_as_of(intervals: DataFrame, time: datetime) -> DataFrame:
    """Return a snapshot of the table as of `time`."""
    return intervals.where(is_valid_at(timestamp_literal(time)))


def tag_fields_with_version(
    versions: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Treat versions as partial updates: tag each non-null field, and each delete, with its version.

    Merge the tagged rows by taking the maximum of every column per key, which is order-independent and idempotent.
    """
    version = struct(*VERSION_ORDER)
    is_deleted = col("is_deleted")
    fields = [
        when(
            isnotnull(name), struct(version.alias("stamp"), col(name).alias("value"))
        ).alias(name)
        for name in columns
    ]
    return versions.select(
        *keys,
        *fields,
        version.alias("last_change"),
        when(is_deleted, version).alias("last_delete"),
    )


def resolve_merged_fields(
    merged_df: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Resolve merged `tag_fields_with_version` output to the latest values set since each key's last delete."""

    def is_after_last_delete(version_col: str) -> Column:
        return expr(f"last_delete IS NULL OR {version_col} > last_delete")

    fields = [
        when(is_after_last_delete(f"{name}.stamp"), col(f"{name}.value")).alias(name)
        for name in columns
    ]
    return merged_df.where(is_after_last_delete("last_change")).select(
        *keys, *fields, "last_change.update_time"
    )


def row_changes(
    upserts: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    order_col: str,
    deleted_col: str,
) -> DataFrame:
    """Derive a changelog from `upserts`, with `order_col`, `change_type`, the keys and `columns`.

    Inserts and updates carry the new row, and deletes carry the removed row. No-op writes (rewriting an
    unchanged row or deleting a missing key) are dropped.
    """
    new_row = when(~col(deleted_col), struct(*columns))
    transitions_df = (
        Timeline.of(
            upserts.select(*keys, order_col, new_row.alias("new")), keys, [order_col]
        )
        .previous(old="new")
        .rows
    )
    change_type = (
        when(isnull("old"), "insert").when(isnull("new"), "delete").otherwise("update")
    )
    changes_df = transitions_df.where(~equal_null("old", "new")).withColumn(
        "shown", coalesce("new", "old")
    )
    return changes_df.select(
        order_col, change_type.alias("change_type"), *keys, "shown.*"
    )
