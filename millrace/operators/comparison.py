"""Compare two versions of a keyed table row by row."""

from __future__ import annotations

from collections.abc import Sequence
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_sort,
    coalesce,
    col,
    count,
    count_if,
    equal_null,
    expr,
    first,
    greatest,
    isnull,
    lit,
    map_entries,
    size,
    struct,
    when,
)

from millrace.functions.columns import quoted

SAME, CHANGED, ONLY_BLUE, ONLY_GREEN, REPEATED_KEY = FINDINGS = (
    "same changed only_blue only_green repeated_key".split()
)


def compare_tables(
    blue_df: DataFrame,
    green_df: DataFrame,
    keys: Sequence[str],
    ignored_cols: Sequence[str] = (),
) -> DataFrame:
    """Diff two tables, returning one row for each key present in either.

    Each row has the `finding`, the `changed_columns` in alphabetical order, and each side's row count (`blue_rows`,
    `green_rows`) and a sample row (`blue`, `green`).

    Keys and values use null-safe equality. The tables must have the same columns, except for `ignored_cols`.
    """
    if mismatched_cols := (set(blue_df.columns) ^ set(green_df.columns)) - set(
        ignored_cols
    ):
        raise ValueError(
            f"only one of the tables has the columns {sorted(mismatched_cols)}"
        )
    sides = [
        df.select(*keys, struct("*").alias(side))
        for side, df in (("blue", blue_df), ("green", green_df))
    ]
    paired_df = (
        sides[0]
        .unionByName(sides[1], allowMissingColumns=True)
        .groupBy(*keys)
        .agg(
            *[count(side).alias(f"{side}_rows") for side in ("blue", "green")],
            *[first(side, ignorenulls=True).alias(side) for side in ("blue", "green")],
        )
    )
    differences = []
    for name, data_type in sorted(blue_df.drop(*keys, *ignored_cols).dtypes):
        values = [col(f"{side}.{quoted(name)}") for side in ("blue", "green")]
        if data_type.startswith("map<"):
            values = [array_sort(map_entries(value)) for value in values]
        differences.append(
            when(expr("blue_rows = 1 AND green_rows = 1") & ~equal_null(*values), name)
        )
    finding = (
        when(greatest("blue_rows", "green_rows") > 1, REPEATED_KEY)
        .when(isnull("green"), ONLY_BLUE)
        .when(isnull("blue"), ONLY_GREEN)
        .when(size("changed_columns") > 0, CHANGED)
        .otherwise(SAME)
    )
    changed_cols = array_compact(array(*differences).cast("array<string>"))
    return paired_df.withColumn("changed_columns", changed_cols).withColumn(
        "finding", finding
    )


def summarise_comparison(comparison_df: DataFrame) -> dict[str, Any]:
    """Return row counts per side, key counts per finding, and whether cutover is safe for readers (`can_switch`)."""
    counts_df = comparison_df.agg(
        *[
            coalesce(F.sum(count_col), lit(0)).alias(count_col)
            for count_col in ("blue_rows", "green_rows")
        ],
        *[count_if(col("finding") == finding).alias(finding) for finding in FINDINGS],
        (count_if(col("finding") != SAME) == 0).alias("can_switch"),
    )
    return counts_df.first().asDict()
