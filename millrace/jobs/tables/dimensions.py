"""Product and profile dimension tables built from their change histories."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    date_add,
    datediff,
    greatest,
    lit,
    md5,
    nullif,
)

from millrace.functions.text import extract_phone_number
from millrace.operators.ranking import latest_per_key
from millrace.operators.versions import (
    VERSION_ORDER,
    row_changes,
    rows_as_of,
    tag_fields_with_version,
    resolve_merged_fields,
    validity_intervals,
)
from millrace.session import cached
from millrace.sources.inputs import read_input
from millrace.streaming.routing import union_all
from millrace.streaming.run import Run, RunOptions

PROFILE_FIELDS = ["user_name", "email", "segment", "home_country", "city"]


def product_history(
    spark: SparkSession,
    input_dir: str,
    options: RunOptions | None = None,
    *,
    as_of: datetime | None = None,
) -> DataFrame:
    """Store product versions with validity intervals (SCD Type 2); return all, or only those valid at `as_of`."""
    run = Run(spark, input_dir, options)
    intervals = validity_intervals(
        run.read("product_versions"),
        ["product_id"],
        ["product_name", "category", "price"],
    )
    history = run.publish("product_history", intervals)
    return history if as_of is None else rows_as_of(history, as_of)


def snapshot_incremental_read(
    spark: SparkSession,
    input_dir: str,
    options: RunOptions | None = None,
    *,
    first_day: date = date(2026, 3, 2),
    keep_snapshots: int | None = None,
) -> DataFrame:
    """Commit product changes as daily snapshots, then incrementally read the changes in each snapshot.

    Version 0 holds everything before `first_day`, and version n holds day n, with `first_day` as day 1. Days
    committed by an earlier run are skipped. If `keep_snapshots` is set, older snapshots are expired.
    """
    run = Run(spark, input_dir, options)
    products = run.output("products", ["product_id"], fold_at=32, retain=None)
    day = greatest(
        datediff(col("update_time").cast("date"), lit(first_day)) + 1, lit(0)
    )
    versions = run.read("product_versions").select(
        "product_id", *VERSION_ORDER, "price", "is_deleted", day.alias("day")
    )
    last_loaded_day = max(products.versions(), default=-1)
    latest_per_day = latest_per_key(
        versions.where(col("day") > last_loaded_day),
        ["day", "product_id"],
        VERSION_ORDER,
    )
    with cached(
        latest_per_day.repartitionByRange("day", "product_id")
    ) as daily_updates:
        days = {row.day for row in daily_updates.select("day").distinct().collect()}
        for version in sorted(days if last_loaded_day >= 0 else days | {0}):
            updates = daily_updates.where(col("day") == version).drop("day")
            products.upsert(updates, version, delete_where=col("is_deleted"))
    if keep_snapshots:
        run.report("expiry", {"unreferenced_folders": products.expire(keep_snapshots)})
    snapshot_date = date_add(lit(first_day), col("version").cast("int") - 1).alias(
        "snapshot_date"
    )
    oldest, *later_versions = products.versions()
    commits = {oldest: products.read(oldest)} | {
        version: products.written(version) for version in later_versions
    }
    history = union_all(
        *[df.withColumn("version", lit(version)) for version, df in commits.items()]
    )
    changes = row_changes(
        history, ["product_id"], ["version_id", "price"], "version", "is_deleted"
    )
    changes = changes.where(col("version") > oldest)
    return changes.select(
        snapshot_date, "product_id", "change_type", "version_id", "price"
    )


def profile_partial_merge(
    spark: SparkSession, input_dir: str, options: RunOptions | None = None
) -> DataFrame:
    """Merge partial profile updates into one row per user. Nulls never overwrite existing values."""
    run = Run(spark, input_dir, options)
    updates = tag_fields_with_version(
        run.stream("profile_versions").select("*", "address.city"),
        ["user_id"],
        PROFILE_FIELDS,
    )
    latest = updates.groupBy("user_id").agg(
        *[F.max(name).alias(name) for name in updates.drop("user_id").columns]
    )
    return resolve_merged_fields(
        run.maintain("profiles", latest, ["user_id"]), ["user_id"], PROFILE_FIELDS
    )


def profile_contact_fields(
    spark: SparkSession, input_dir: str, *, name_function: str = "upper"
) -> DataFrame:
    """Prepare profiles for sharing: hash email addresses, normalize names and extract phone numbers from notes.

    `name_function` can be the name of any SQL function, including one added by `register_function`.
    """
    profiles = read_input(spark, input_dir, "profile_versions").where("NOT is_deleted")
    return profiles.select(
        "version_id",
        "user_id",
        md5("email").alias("email_hash"),
        lit(None).cast("string").alias("email_masked"),
        nullif(call_function(name_function, "user_name"), lit("")).alias("name_upper"),
        extract_phone_number(col("notes")).alias("phone"),
    ).distinct()
