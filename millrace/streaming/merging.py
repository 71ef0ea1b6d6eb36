"""Incremental aggregation across micro-batches using keyed state.

State keyed by time can use a `Table`, from which a batch reads only the most recent days. Use `KeyedState`
for anything else. Each function reads the state from before the batch, so replays are idempotent.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, lit

from millrace.operators.skew import broadcast_if_small, join_on_keys
from millrace.operators.timeline import Timeline
from millrace.session import materialize
from millrace.sources.table import Table
from millrace.streaming.keyed_state import KeyedState

State = Table | KeyedState

WINDOW_DATE = "window_date"


def with_window_date(df: DataFrame) -> DataFrame:
    """Add the date of `window_start`. As a table's leading key, it lets a batch skip files for other dates."""
    return df.withColumn(WINDOW_DATE, col("window_start").cast("date"))


def lookup_stored_rows(
    state: State, df: DataFrame, batch_id: int, keys: Sequence[str] | None = None
) -> DataFrame | None:
    """Return the stored rows that match `df` on `keys` (default: `state.keys`), or None if there is no earlier batch.

    A range filter on the leading key is pushed down to the scan, so a table keyed by date reads only recent files.
    A `KeyedState` is not scanned, and is always looked up by its full key.
    """
    if isinstance(state, KeyedState):
        return state.look_up(df, batch_id)
    keys = keys or state.keys
    if (stored_df := state.before(batch_id)) is None:
        return None
    batch_keys_df = broadcast_if_small(materialize(df.select(*keys).distinct()))
    leading_key = col(keys[0])
    # Parquet readers cannot skip files based on a timestamp_ntz column.
    if dict(batch_keys_df.dtypes)[keys[0]] != "timestamp_ntz":
        min_key, max_key = batch_keys_df.agg(
            F.min(leading_key), F.max(leading_key)
        ).first()
        stored_df = stored_df.where(
            leading_key.isNull() | leading_key.between(lit(min_key), lit(max_key))
        )
    return join_on_keys(stored_df, batch_keys_df, keys, "left_semi")


def union_with_stored(state: State, df: DataFrame, batch_id: int) -> DataFrame:
    """Union `df` with the stored rows for its keys. Columns missing from either side are filled with nulls."""
    stored_df = lookup_stored_rows(state, df, batch_id)
    return (
        df if stored_df is None else df.unionByName(stored_df, allowMissingColumns=True)
    )


def merge_into(
    state: State,
    df: DataFrame,
    batch_id: int,
    aggregates: Mapping[str, Column],
    *,
    notes: Mapping | None = None,
    delete_where: Column | None = None,
) -> None:
    """Merge `df` with the stored rows for its keys, using one aggregate per column, and upsert the result.

    Every column keeps its type from `df`, so the schema is stable across batches.
    """
    merged_df = (
        union_with_stored(state, df, batch_id)
        .groupBy(*state.keys)
        .agg(*_cast_to_source_types(df, aggregates))
    )
    state.upsert(merged_df, batch_id, notes, delete_where=delete_where)


def merge_sums_into(
    state: State, df: DataFrame, batch_id: int, *, delete_where: Column | None = None
) -> None:
    """Add every non-key column of `df` to the stored sums."""
    sums = {name: F.sum(name) for name in df.columns if name not in state.keys}
    merge_into(state, df, batch_id, sums, delete_where=delete_where)


def update_running_sums(
    totals: State,
    df: DataFrame,
    batch_id: int,
    order_by: Sequence[str],
    **values: Column,
) -> DataFrame:
    """Add per-key running sums that continue from the stored `totals`, and update those totals.

    The `order_by` columns must not be null: stored totals have nulls in these columns, which makes them sort first.
    """
    df = df.withColumns(values)
    combined_df = union_with_stored(totals, df, batch_id)
    sums = _cast_to_source_types(df, {name: F.sum(name) for name in values})
    totals.upsert(combined_df.groupBy(*totals.keys).agg(*sums), batch_id)
    timeline = Timeline.of(combined_df, totals.keys, order_by)
    return timeline.running_sum(**{name: name for name in values}).rows.where(
        isnotnull(order_by[-1])
    )


def _cast_to_source_types(
    df: DataFrame, aggregates: Mapping[str, Column]
) -> list[Column]:
    return [
        expr.cast(df.schema[name].dataType.simpleString()).alias(name)
        for name, expr in aggregates.items()
    ]
