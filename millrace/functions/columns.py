"""Column helpers for aliasing, SQL quoting, null checks and histograms."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import pairwise

from pyspark.sql import Column
from pyspark.sql.functions import array, col, expr


def as_column(value: Column | str) -> Column:
    return col(value) if isinstance(value, str) else value


def named(columns: Mapping[str, Column]) -> list[Column]:
    return [column.alias(name) for name, column in columns.items()]


def quoted(name: str) -> str:
    """Quote and escape `name` as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def sql_text(value: str) -> str:
    """Quote and escape `value` as a SQL string literal."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def not_null(*names: str) -> Column:
    """Check that all the given columns are non-null. Unlike `dropna`, this predicate is pushed down to Parquet."""
    return expr(" AND ".join(f"{name} IS NOT NULL" for name in names))


def histogram(value: str, edges: Sequence[float]) -> Column:
    """Aggregate `value` into an array of bin counts: underflow, each [low, high) interval, overflow and null."""
    inner_bins = [
        f"{value} >= {low} AND {value} < {high}" for low, high in pairwise(edges)
    ]
    bins = [
        f"{value} < {edges[0]}",
        *inner_bins,
        f"{value} >= {edges[-1]}",
        f"{value} IS NULL",
    ]
    return array(*[expr(f"count_if({condition})") for condition in bins])
