"""Event sequence matching with relaxed contiguity: other rows may occur between the matched events."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from datetime import timedelta
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    desc,
    expr,
    row_number,
    sort_array,
    struct,
    when,
)

from millrace.functions.times import ZERO_DURATION
from millrace.operators.joins import as_of_join, band_join
from millrace.operators.skew import join_on_keys
from millrace.operators.timeline import BLOCK, Timeline, join_summary
from millrace.session import materialize


@dataclass(frozen=True)
class Stage:
    """A sequence step that matches a row satisfying `condition`, at most `within` after the previous stage's row."""

    name: str
    condition: Column
    within: timedelta | None = None


def followed_by(
    timeline: Timeline,
    stages: Sequence[Stage],
    columns: Sequence[str],
    time: str = "event_time",
) -> Timeline:
    """Return each row matching the first stage, with the next matching row for each subsequent stage.

    Each subsequent stage adds a struct of `time` and `columns` under its name. The structs are null from the stage
    that timed out onward, which distinguishes complete matches from timed-out ones. Sequences may share rows.
    Stages are resolved in reverse order, with one pass per stage.
    """
    resolved_stages: list[str] = []
    for stage in reversed(stages[1:]):
        timeline = timeline.next_known(
            _found=when(
                stage.condition,
                struct(struct(time, *columns).alias(stage.name), *resolved_stages),
            )
        )
        next_match = col("_found")
        if stage.within is not None:
            next_match = when(
                next_match[stage.name][time] <= col(time) + stage.within, next_match
            )
        resolved_stages.insert(0, stage.name)
        timeline = timeline.assign(
            **{name: next_match[name] for name in resolved_stages}
        ).drop("_found")
    return timeline.where(stages[0].condition)


def followed_by_any(
    df: DataFrame,
    keys: Sequence[str],
    order_cols: Sequence[str],
    stages: Sequence[Stage],
    within: timedelta,
) -> DataFrame:
    """Return every combination of one row per stage that follows `order_cols` and spans at most `within`.

    The first ordering column must be the time. The result has the keys and, under each stage's name, a struct of
    its row. A band join only pairs rows that are close in time, so the cost scales with the number of matches.
    """
    time_col = order_cols[0]
    row = struct(*[name for name in df.columns if name not in keys])

    def select_stage_rows(stage: Stage) -> DataFrame:
        return df.where(stage.condition).select(*keys, row.alias(stage.name))

    def build_sort_key(stage: Stage) -> Column:
        return struct(*[col(stage.name)[name].alias(name) for name in order_cols])

    matches_df = select_stage_rows(stages[0])
    for previous, stage in pairwise(stages):
        matches_df = band_join(
            matches_df,
            select_stage_rows(stage),
            keys,
            left_time=f"{stages[0].name}.{time_col}",
            right_time=f"{stage.name}.{time_col}",
            lower=ZERO_DURATION,
            upper=within,
        ).where(build_sort_key(stage) > build_sort_key(previous))
        if stage.within is not None:
            matches_df = matches_df.where(
                col(stage.name)[time_col] <= col(previous.name)[time_col] + stage.within
            )
    return matches_df


def next_greater(
    timeline: Timeline, value: Column, columns: Sequence[str]
) -> DataFrame:
    """Pair each row with the next row that has a strictly greater integer `value`, dropping rows that have none.

    Adds `position` (1-based per key) and `greater`, a struct of the greater row's `position` and `columns`.
    """
    timeline = timeline.assign(_value=value.cast("bigint")).number("position")
    indexed_df = _with_next_greater_position(timeline.light, timeline.keys)
    if timeline.heavy is not None:
        per_block_df = materialize(
            _with_next_greater_position(timeline.heavy, [*timeline.keys, BLOCK])
        )
        indexed_df = indexed_df.unionByName(
            _resolve_cross_block_targets(per_block_df, timeline.keys)
        )
    indexed_df = materialize(indexed_df.drop("_value"))
    targets_df = indexed_df.select(
        *timeline.keys,
        col("position").alias("_target"),
        struct("position", *columns).alias("greater"),
    )
    return join_on_keys(
        indexed_df.where("_target > 0"), targets_df, [*timeline.keys, "_target"]
    ).drop("_target")


def _with_next_greater_position(df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Add `_target`, the position of the next greater row in the same group (0 if none)."""
    is_last = (
        row_number().over(Window.partitionBy(*group_cols).orderBy(desc("position")))
        == 1
    )
    df = df.withColumns({"_closes": is_last, "_target": expr("0L")})
    reversed_df = df.sortWithinPartitions(*group_cols, desc("position"))
    return reversed_df.mapInArrow(_find_targets, df.schema).drop("_closes")


def _find_targets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Populate `_target` for rows sorted by descending position within each group.

    A group that spans batches carries over a monotonic stack: the rows whose value exceeds that of every nearer row.
    """
    stack = np.zeros((2, 0), np.int64)
    for batch in batches:
        is_last, values, positions = (
            batch[name].to_numpy(False) for name in ("_closes", "_value", "position")
        )
        group_start = np.maximum.accumulate(
            np.where(is_last, np.arange(len(values)), -1)
        )
        nearest = _previous_greater(values)
        targets = np.where(nearest >= np.maximum(group_start, 0), positions[nearest], 0)
        needs_lookup = (nearest < 0) & (group_start < 0)
        targets[needs_lookup] = np.append(stack[1], 0)[
            np.searchsorted(stack[0], values[needs_lookup], "right")
        ]

        last_group = np.stack([values, positions])[:, max(group_start[-1], 0) :][
            :, ::-1
        ]
        stack = np.hstack([last_group, stack]) if group_start[-1] < 0 else last_group
        stack = stack[
            :, np.append(True, stack[0, 1:] > np.maximum.accumulate(stack[0])[:-1])
        ]
        field_index = batch.schema.get_field_index("_target")
        yield batch.set_column(
            field_index, batch.schema.field(field_index), pa.array(targets, pa.int64())
        )


def _previous_greater(values: np.ndarray) -> np.ndarray:
    """Return the index of each value's previous greater element (-1 if none), by binary lifting over range maxima."""
    maxima = [values]
    while (length := 1 << len(maxima) - 1) < len(values):
        maxima.append(
            np.append(
                maxima[-1][:length],
                np.maximum(maxima[-1][length:], maxima[-1][:-length]),
            )
        )
    indices = np.arange(len(values)) - 1
    for level, range_max in reversed(list(enumerate(maxima))):
        in_bounds = indices + 1 >= 1 << level
        indices = np.where(
            in_bounds & (range_max[indices] <= values), indices - (1 << level), indices
        )
    return indices


def _resolve_cross_block_targets(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Resolve each row that has no target yet against the first later block containing a greater value.

    The target is the row that sets the smallest running maximum in that block above the unresolved row's value.
    """
    block_keys = [*keys, BLOCK]
    maxima_df = df.groupBy(*block_keys).agg(F.max("_value").alias("high"))
    maxima_df = maxima_df.groupBy(*keys).agg(
        sort_array(collect_list(struct(BLOCK, "high"))).alias("_highs")
    )
    next_block = expr(
        f"get(filter(_highs, h -> h.{BLOCK} > {BLOCK} AND h.high > _value), 0).{BLOCK}"
    )
    unresolved_df = df.where("_target = 0").drop("_target")
    probes_df = join_summary(
        unresolved_df.select(*block_keys, "_value").distinct(), maxima_df, keys
    ).select(
        struct(*block_keys, "_value").alias("_asker"),
        struct(*keys, next_block.alias(BLOCK)).alias("_in"),
        expr("-_value - 1").alias("_depth"),
    )
    preceding_window = (
        Window.partitionBy(*block_keys)
        .orderBy("position")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    running_max_df = (
        df.withColumn("_beaten", F.max("_value").over(preceding_window))
        .where("_beaten IS NULL OR _value > _beaten")
        .select(
            struct(*block_keys).alias("_in"),
            expr("-_value").alias("_depth"),
            col("position").alias("_target"),
        )
    )
    targets_df = as_of_join(
        probes_df,
        running_max_df,
        ["_in"],
        ["_target"],
        time="_depth",
        version_time="_depth",
        tiebreak=None,
        deleted=None,
    )
    resolved_df = join_on_keys(
        unresolved_df, targets_df.select("_asker.*", "_target"), [*block_keys, "_value"]
    )
    return df.where("_target > 0").unionByName(resolved_df).drop(BLOCK)
