"""Exact deduplication by most-significant-digit radix partitioning.

All documents start in one bucket. Each pass splits the unresolved buckets by the next bytes of their texts. A
bucket is resolved once it holds a single document or all its texts are fully consumed. Texts are compared byte
for byte, so there is no risk of hash collisions. Each digit spans many bytes and grows with every pass: the
first pass resolves most of a corpus, and a megabyte of identical text takes four passes.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    first,
    length,
    lit,
    monotonically_increasing_id,
    struct,
    substr,
    substring,
    when,
)

from millrace.functions.columns import named
from millrace.llm.tables import (
    ScratchTables,
    filter_by_address,
    join_groups,
    row_address,
    union_all,
)
from millrace.session import materialize

_DIGIT_GROWTH_FACTOR = 16
_MAX_DIGIT_BYTES = 16 << 20


def group_exact_duplicates(
    docs: DataFrame,
    extra_columns: Mapping[str, Column] | None = None,
    first_digit_bytes: int = 256,
) -> DataFrame:
    """Return doc_id, keep_id, group_size, kept and the `extra_columns` expressions for each row of `docs`.

    `keep_id` is the largest doc_id among rows with identical text, and `group_size` is the number of those rows.
    Null text is treated as empty, and a null doc_id sorts lowest. Rows with the same id and text are all counted
    and get the same result. Other input columns are ignored, regardless of their names. Empty input produces no
    rows.
    """
    row = struct("doc_id", *named(extra_columns or {})).alias("row")
    text = coalesce("text", lit("")).cast("binary")
    unresolved_df = docs.select(
        row, lit(0).cast("long").alias("bucket"), text.alias("rest")
    )
    resolved_dfs = []
    width = first_digit_bytes
    has_unresolved = True
    with ScratchTables(docs.sparkSession) as scratch:
        while has_unresolved:
            bucketed_df, has_unresolved = _split_buckets(unresolved_df, width, scratch)
            resolved_dfs.append(
                bucketed_df.where("bucket IS NULL").select(
                    "row", "keep_id", "group_size"
                )
            )
            unresolved_df = bucketed_df.where("bucket IS NOT NULL")
            width = min(width * _DIGIT_GROWTH_FACTOR, _MAX_DIGIT_BYTES)
        is_kept = col("row.doc_id").eqNullSafe(col("keep_id")).alias("kept")
        passthrough_columns = [
            col("row")[name].alias(name) for name in extra_columns or {}
        ]
        return materialize(
            union_all(resolved_dfs).select(
                "row.doc_id", "keep_id", "group_size", is_kept, *passthrough_columns
            )
        )


def _split_buckets(
    df: DataFrame, width: int, scratch: ScratchTables
) -> tuple[DataFrame, bool]:
    """Return the rows rebucketed by their next digit (null bucket if resolved) and whether any are unresolved."""
    digit = substring("rest", 1, width)
    suffix = substr(col("rest"), lit(width + 1))
    split_df = df.select("row", "bucket", digit.alias("digit"), suffix.alias("rest"))
    child_buckets_df = split_df.groupBy("bucket", "digit").agg(
        count("*").alias("size"),
        F.max("row.doc_id").alias("keep_id"),
        F.max(length("rest") > 0).alias("is_open"),
    )
    # Bucket IDs only need to be unique, and are materialized before anything depends on them.
    bucket_ids_df = child_buckets_df.where("size > 1").withColumn(
        "child", when(col("is_open"), monotonically_increasing_id())
    )
    groups_df, has_unresolved = scratch.save_and_test(bucket_ids_df, "is_open")
    bucketed_df = join_groups(
        split_df, groups_df, ["bucket", "digit"], "row", "left"
    ).select(
        "row",
        coalesce("keep_id", "row.doc_id").alias("keep_id"),
        coalesce("size", lit(1)).alias("group_size"),
        col("child").alias("bucket"),
        when(col("is_open"), col("rest")).alias("rest"),
    )
    return scratch.save(bucketed_df), has_unresolved


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Deduplicate `docs` by text, keeping the row with the largest doc_id and breaking ties arbitrarily.

    Null text is treated as empty, and a null doc_id sorts lowest. All columns are returned unchanged.
    """
    duplicates_df = group_exact_duplicates(docs, {"address": row_address()}).where(
        "group_size > 1"
    )
    tied_df = (
        duplicates_df.where("kept")
        .groupBy("address")
        .count()
        .where("count > 1")
        .select("address")
    )
    dropped_df = duplicates_df.where("NOT kept").select("address").distinct()
    if tied_df.isEmpty():
        return filter_by_address(docs, dropped_df, "left_anti")
    deduped_ties_df = (
        filter_by_address(docs, tied_df, "left_semi")
        .groupBy(row_address())
        .agg(first(struct("*")).alias("row"))
    )
    return filter_by_address(docs, dropped_df.union(tied_df), "left_anti").union(
        deduped_ties_df.select("row.*")
    )
