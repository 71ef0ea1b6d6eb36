"""Greedy row selection: each selected row suppresses subsequent rows for a cooldown period.

Cooldowns, event-triggered windows, deduplication with a TTL and non-overlapping pattern matches
all reduce to this problem. Whether a row is selected depends on earlier selections, which no window
function can express, so it is computed in one vectorised pass over Arrow batches.

Hot keys are still processed block by block. Each block computes its outgoing cooldown for every
possible incoming cooldown. These transitions form a much smaller instance of the same problem, whose
solution gives each block its actual incoming cooldown.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import replace
from datetime import timedelta

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit, ntile, row_number, struct

from millrace.functions.times import epoch_micros, duration_to_micros
from millrace.operators.skew import join_on_keys
from millrace.operators.timeline import BLOCK, Timeline, join_summary
from millrace.session import materialize

_NO_COOLDOWN = -(2**63)
_BLOCKS_MERGED_PER_LEVEL = 32
_MOST_BLOCK_ROWS = 1_000_000


def select_non_overlapping(
    timeline: Timeline, start: Column, until: Column
) -> Timeline:
    """Select each key's first row, then each row whose `start` exceeds the last selected row's `until`.

    Both must be non-null integers; `start` must not decrease along the timeline or exceed `until`.
    Adds the boolean column `picked`.
    """
    timeline = timeline.assign(_start=start.cast("bigint"), _until=until.cast("bigint"))
    light_df = _propagate_cooldown(
        timeline.light.withColumn("_held", lit(_NO_COOLDOWN)),
        timeline.keys,
        timeline.order,
    )
    heavy_df = timeline.heavy
    if heavy_df is not None:
        heavy_df = _propagate_hot_key_cooldown(timeline)
    with_cooldown = replace(timeline, light=light_df, heavy=heavy_df)
    return with_cooldown.assign(picked=expr("_start > _held")).drop(
        "_start", "_until", "_held"
    )


def apply_cooldown(timeline: Timeline, time: str, pause: timedelta) -> Timeline:
    """Keep a row only if more than `pause` has passed since the last row that was kept."""
    time_micros = epoch_micros(time)
    return (
        select_non_overlapping(
            timeline, time_micros, time_micros + duration_to_micros(pause)
        )
        .where("picked")
        .drop("picked")
    )


def _propagate_cooldown(
    rows: DataFrame, group_cols: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Replace the group's incoming cooldown in `_held` with the cooldown in effect before each row."""
    is_group_start = (
        row_number().over(Window.partitionBy(*group_cols).orderBy(*order)) == 1
    )
    rows = rows.withColumn("_opens", is_group_start).sortWithinPartitions(
        *group_cols, *order
    )
    return rows.mapInArrow(_compute_row_cooldowns, rows.schema).drop("_opens")


def _compute_row_cooldowns(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Compute per-row cooldowns by linking each row to the next eligible row and applying pointer doubling."""
    carryover = _NO_COOLDOWN
    for batch in batches:
        is_group_start, incoming, start, until = (
            batch[name].to_numpy(False)
            for name in ("_opens", "_held", "_start", "_until")
        )
        indices = np.arange(len(start))
        group_starts = np.flatnonzero(is_group_start | (indices == 0))
        group_ids = np.searchsorted(group_starts, indices, "right") - 1
        incoming = np.where(
            is_group_start[group_starts], incoming[group_starts], carryover
        )
        group_ends = np.append(group_starts[1:], len(indices))
        selected = np.zeros(len(indices) + 1, bool)
        selected[find_first_above(start, incoming, group_starts, group_ends)] = True
        successors = np.append(
            find_first_above(start, until, indices + 1, group_ends[group_ids]),
            len(indices),
        )
        while not selected[reached := successors[selected]].all():
            selected[reached], successors = True, successors[successors]
        last_selected = np.maximum.accumulate(np.where(selected[:-1], indices, -1))
        outgoing = np.where(
            last_selected >= group_starts[group_ids],
            until[last_selected],
            incoming[group_ids],
        )
        row_cooldowns = np.roll(outgoing, 1)
        carryover = outgoing[-1]
        row_cooldowns[group_starts] = incoming
        field_index = batch.schema.get_field_index("_held")
        yield batch.set_column(
            field_index,
            batch.schema.field(field_index),
            pa.array(row_cooldowns, pa.int64()),
        )


def find_first_above(
    values: np.ndarray, thresholds: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Binary search each sorted range for the first value above its threshold; return its index or `len(values)`."""
    for bit in reversed(range(int((ends - starts).max()).bit_length())):
        candidates = starts + (1 << bit)
        starts = np.where(
            (candidates <= ends)
            & (values.take(candidates - 1, mode="clip") <= thresholds),
            candidates,
            starts,
        )
    return np.where(starts < ends, starts, len(values))


def _propagate_hot_key_cooldown(timeline: Timeline) -> DataFrame:
    """Propagate cooldowns for hot keys. Blocks grow with the input, so split those too large for a Python worker."""
    # Block boundaries come from a sample, so a block may be a few times its target size.
    num_splits = -(-4 * timeline.block_rows // _MOST_BLOCK_ROWS)
    if num_splits <= 1:
        return _propagate_block_cooldown(
            timeline.heavy, timeline.keys, timeline.order, timeline.blocks, join_summary
        )
    split_index = (
        ntile(num_splits).over(
            Window.partitionBy(*timeline.keys, BLOCK).orderBy(*timeline.order)
        )
        - 1
    )
    split_df = timeline.heavy.withColumn(BLOCK, col(BLOCK) * num_splits + split_index)
    # There may be too many sub-blocks to broadcast, but each is small, so a regular join on them is not skewed.
    cooldown_df = _propagate_block_cooldown(
        split_df,
        timeline.keys,
        timeline.order,
        timeline.blocks * num_splits,
        join_on_keys,
    )
    return cooldown_df.withColumn(BLOCK, expr(f"int({BLOCK} div {num_splits})"))


def _propagate_block_cooldown(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    blocks: int,
    join_fn: Callable,
) -> DataFrame:
    if blocks == 1:
        return _propagate_cooldown(
            rows.withColumn("_held", lit(_NO_COOLDOWN)), keys, order
        )
    rows = materialize(rows)
    block_keys = [*keys, BLOCK]
    intervals_df = rows.select(
        *block_keys, "_start", "_until", struct(*order).alias("_place")
    )
    intervals_df = join_fn(intervals_df, _cooldown_bounds(rows, keys), block_keys)
    transitions_df = intervals_df.groupBy(*block_keys).applyInArrow(
        _block_transitions, intervals_df.schema
    )
    merged_df = transitions_df.select(
        *keys,
        "_start",
        "_until",
        col(BLOCK).alias("_part"),
        expr(f"int({BLOCK} div {_BLOCKS_MERGED_PER_LEVEL})").alias(BLOCK),
    )
    num_merged_blocks = -(-blocks // _BLOCKS_MERGED_PER_LEVEL)
    resolved_df = _propagate_block_cooldown(
        merged_df, keys, ["_part", "_start"], num_merged_blocks, join_fn
    )
    incoming_cooldown_df = resolved_df.groupBy(*keys, col("_part").alias(BLOCK)).agg(
        F.min("_held").alias("_held")
    )
    return _propagate_cooldown(
        join_fn(rows, incoming_cooldown_df, block_keys), block_keys, order
    )


def _cooldown_bounds(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return each block's minimum and maximum possible incoming cooldown, and its key's last start."""
    key_window = Window.partitionBy(*keys)
    preceding_window = key_window.orderBy(BLOCK).rowsBetween(
        Window.unboundedPreceding, -1
    )
    block_stats_df = rows.groupBy(*keys, BLOCK).agg(
        F.min("_until").alias("_least"),
        F.max("_until").alias("_greatest"),
        F.max("_start").alias("_last"),
    )
    bounds = {
        "_least": coalesce(F.min("_least").over(preceding_window), lit(_NO_COOLDOWN)),
        "_greatest": coalesce(
            F.max("_greatest").over(preceding_window), lit(_NO_COOLDOWN)
        ),
        "_last": F.max("_last").over(key_window),
    }
    return block_stats_df.withColumns(bounds)


def _block_transitions(block: pa.Table) -> pa.Table:
    """Return the candidates for a block's first selection, each with the `_until` of the resulting last selection.

    Consecutive candidates with the same outgoing cooldown are collapsed into the last one. The block's last
    start is always included, so that a fully suppressed block still receives its incoming cooldown.
    """
    block = block.sort_by("_place", null_placement="at_start")
    start = block["_start"].to_numpy()
    until = block["_until"].to_numpy()
    min_cooldown, max_cooldown, last_start = (
        block[name][0].as_py() for name in ("_least", "_greatest", "_last")
    )

    successors = np.searchsorted(start, until, side="right")
    last_selected = np.where(successors < len(start), successors, np.arange(len(start)))
    while not np.array_equal(reached := last_selected[last_selected], last_selected):
        last_selected = reached
    # All cooldowns that extend past the key's last row are equivalent.
    outgoing = np.minimum(until[last_selected], last_start)

    run_starts = np.flatnonzero(np.append(True, start[1:] != start[:-1]))
    low, high = np.searchsorted(
        start[run_starts], [min_cooldown, max_cooldown], side="right"
    )
    candidates = np.union1d(run_starts[low : high + 1], run_starts[-1:])
    candidates = candidates[
        np.append(outgoing[candidates][1:] != outgoing[candidates][:-1], True)
    ]
    field_index = block.schema.get_field_index("_until")
    return block.take(candidates).set_column(
        field_index, block.schema.field(field_index), pa.array(outgoing[candidates])
    )
