"""Operators for changelogs, in which `row_kind` marks each row as an addition or a retraction.

In retract form, an update is two rows: a retraction of the old row and an addition of the new one. Upsert form
omits the old row and therefore requires a key.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_compact, col, inline, struct, when

from millrace.functions.columns import not_null
from millrace.operators.ranking import latest_per_key
from millrace.operators.skew import lookup_join
from millrace.operators.timeline import Timeline

INSERT = "+I"
UPDATE_BEFORE = "-U"
UPDATE_AFTER = "+U"
DELETE = "-D"


def adds_row() -> Column:
    return col("row_kind").isin(INSERT, UPDATE_AFTER)


def retract_rows(old: Column, new: Column) -> Column:
    """Return a generator expression for the changes from struct `old` to struct `new`. A null struct means no row."""
    retracted = old.withField(
        "row_kind", when(new.isNull(), DELETE).otherwise(UPDATE_BEFORE)
    )
    added = new.withField(
        "row_kind", when(old.isNull(), INSERT).otherwise(UPDATE_AFTER)
    )
    return inline(array_compact(array(retracted, added)))


def to_upsert_form(changelog_df: DataFrame) -> DataFrame:
    return changelog_df.where(col("row_kind") != UPDATE_BEFORE)


def to_retract_form(
    upserts_df: DataFrame, keys: Sequence[str], sequence_col: str
) -> DataFrame:
    """Rebuild the before image of each update and delete from the previous change for the same key."""
    value_cols = [
        name
        for name in upserts_df.columns
        if name not in (*keys, sequence_col, "row_kind")
    ]
    new_row = when(adds_row(), struct(*value_cols))
    lagged_df = (
        Timeline.of(upserts_df, keys, [sequence_col]).previous(_old=new_row).rows
    )
    return lagged_df.select(
        *keys, sequence_col, retract_rows(col("_old"), new_row)
    ).select(upserts_df.columns)


def to_append_form(changelog_df: DataFrame) -> DataFrame:
    """Return the inserted rows for an append-only sink. Raise `ValueError` on any other row kind."""
    invalid_row = (
        changelog_df.where(col("row_kind") != INSERT).select("row_kind").first()
    )
    if invalid_row:
        raise ValueError(
            f"an append-only destination cannot take {invalid_row.row_kind} rows"
        )
    return changelog_df.drop("row_kind")


def to_table(
    changelog_df: DataFrame, keys: Sequence[str], sequence_col: str
) -> DataFrame:
    """Return the final table state after applying a retract or upsert changelog."""
    return (
        latest_per_key(to_upsert_form(changelog_df), keys, [sequence_col])
        .where(adds_row())
        .drop("row_kind")
    )


def signed_sums(
    changelog_df: DataFrame, keys: Sequence[str], sums: Mapping[str, Column]
) -> DataFrame:
    """Compute net sums per group from a retract changelog, subtracting retracted rows."""
    sign = when(adds_row(), 1).otherwise(-1)
    return changelog_df.groupBy(*keys).agg(
        *[F.sum(value * sign).alias(name) for name, value in sums.items()]
    )


def left_join_changelog(
    left_df: DataFrame, right_df: DataFrame, keys: Sequence[str], arrival_col: str
) -> DataFrame:
    """Return the changelog that an unbounded left join emits as rows arrive, with a `change_time` per change.

    A left row that arrives before any match is emitted null-padded, then retracted when the first match arrives.
    A join key may have any number of right rows, but should have few left rows.
    """
    keys = list(keys)
    left_df = left_df.withColumnRenamed(arrival_col, "_left_at")
    right_df = right_df.withColumnRenamed(arrival_col, "_right_at")

    def change_sql(row_kind: str, time_expr: str) -> str:
        return f"struct('{row_kind}' AS row_kind, {time_expr} AS change_time)"

    matched_df = lookup_join(right_df, left_df.where(not_null(*keys)), keys).selectExpr(
        "*", f"inline(array({change_sql(INSERT, 'greatest(_left_at, _right_at)')}))"
    )
    null_padded_df = (
        left_df.join(
            right_df.groupBy(*keys).agg(F.min("_right_at").alias("_right_at")),
            keys,
            "left",
        )
        .where("_right_at IS NULL OR _right_at > _left_at")
        .selectExpr(
            "*",
            f"inline(array({change_sql(INSERT, '_left_at')}, {change_sql(DELETE, '_right_at')}))",
        )
        .where("change_time IS NOT NULL")
    )
    return matched_df.unionByName(null_padded_df, allowMissingColumns=True).drop(
        "_left_at", "_right_at"
    )
