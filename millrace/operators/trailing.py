"""Rolling sums over a trailing time window ending at each row."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, lit, when

from millrace.operators.timeline import Timeline


def trailing_sum(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    value_col: str,
    duration: timedelta,
    name: str,
) -> Timeline:
    """Add column `name` with the sum of `value_col` over the current row and preceding rows at most `duration` older.

    `order` must start with the time column, and rows with equal `keys` and `order` are deduplicated. Each value is
    added when it enters the window and subtracted `duration` later, so a running sum gives the result. A sliding
    frame would recompute the whole sum for every row.
    """
    time_col, *tiebreakers = order
    is_expiry = col("_leaves")
    events_df = df.withColumn("_leaves", explode(lit([False, True]))).withColumn(
        "_at", when(is_expiry, col(time_col) + duration).otherwise(col(time_col))
    )
    delta = when(is_expiry, -col(value_col)).otherwise(col(value_col))
    timeline = Timeline.of(
        events_df, keys, ["_at", "_leaves", *tiebreakers], distinct=True
    )
    return timeline.running_sum(**{name: delta}).where(~is_expiry)
