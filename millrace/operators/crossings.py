"""Unbounded quantifiers with a running-sum condition: match consecutive rows until their total reaches a threshold.

The sum from any start row is the difference of two prefix sums, so each start searches for the first subsequent prefix
sum that reaches its own target. Amounts may be negative, so prefix sums are not sorted and the search uses range maxima.
"""

from __future__ import annotations

from datetime import timedelta
from decimal import Decimal

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, expr, isnotnull, lit, when
from pyspark.sql.types import IntegralType

from millrace.operators.spans import KEY, PAGE, Pages, Spans, map_pages
from millrace.operators.timeline import Timeline
from millrace.session import materialize


def match_until_total(
    timeline: Timeline,
    amount: Column,
    threshold: Column | int | Decimal,
    *,
    opens: Column | None = None,
    within: timedelta | None = None,
) -> Spans:
    """Match from each row satisfying `opens` (default: all rows) until the sum of `amount` reaches `threshold`.

    The first row to reach the threshold ends the match, even if the total later drops. There is no match if that row is
    more than `within` after the start, measured on the timeline's first ordering column. Null amounts are treated as
    zero. The threshold may be a column, evaluated at the start row. Integer and decimal sums are exact.
    """
    if isinstance(timeline.light.select(amount).schema[0].dataType, IntegralType):
        amount = amount.cast("decimal(20,0)")
    amount = coalesce(amount, lit(0))
    pages = Pages.of(timeline.running_sum(_total=amount))
    target_total = when(
        lit(True) if opens is None else opens, col("_total") - amount + threshold
    )
    coerced = array("_total", target_total)
    totals_df = pages.rows.select(
        KEY,
        PAGE,
        "position",
        col(pages.time).alias("_at"),
        coerced[0].alias("_total"),
        coerced[1].alias("_bar"),
    )
    added_fields = "_end bigint, _end_at timestamp_ntz, _target int"
    crossings_df = materialize(
        map_pages(
            _with_later_page_maxima(totals_df), _find_threshold_crossings, added_fields
        )
    )
    matches_df = crossings_df.where("_end IS NOT NULL AND _target IS NULL").select(
        KEY, "position", "_at", "_end", "_end_at"
    )
    in_window = lit(True) if within is None else col("_end_at") <= col("_at") + within
    if not (
        cross_page_df := crossings_df.where(isnotnull("_target") & in_window)
    ).isEmpty():
        matches_df = matches_df.union(
            _resolve_cross_page_ends(cross_page_df, totals_df)
        )
    spans_df = matches_df.where(in_window).select(
        KEY, "position", col("_end").alias("match_end")
    )
    return Spans(Pages(pages.rows.drop("_total"), pages.time), spans_df)


def _with_later_page_maxima(totals_df: DataFrame) -> DataFrame:
    """Append to each page one summary row per later page, with that page's maximum total and earliest timestamp."""
    maxima = totals_df.where(col(PAGE) > 0).groupBy(KEY, col(PAGE).alias("_stands_for"))
    maxima = maxima.agg(
        F.min("position").alias("position"),
        F.min("_at").alias("_at"),
        F.max("_total").alias("_total"),
    )
    return totals_df.unionByName(
        maxima.withColumn(PAGE, expr("explode(sequence(0, _stands_for - 1))")), True
    )


def _find_threshold_crossings(
    pages: pa.RecordBatch, offsets: np.ndarray
) -> pa.RecordBatch:
    """Find each start row's first threshold crossing by binary lifting over a sparse table of range maxima.

    Ranges whose maximum is below the target are skipped. Dense ranks are compared in place of decimal values.
    """
    ranks = pc.rank(
        pa.concat_arrays([pages["_total"], pages["_bar"]]), tiebreaker="dense"
    ).to_numpy()
    total_ranks, target_ranks = np.split(ranks, 2)
    page_sizes = np.diff(offsets)
    sparse_table = [total_ranks]
    while (length := 1 << len(sparse_table) - 1) * 2 <= page_sizes.max():
        sparse_table.append(
            np.maximum(sparse_table[-1][:-length], sparse_table[-1][length:])
        )
    indices = np.arange(len(pages))
    page_ends = np.repeat(offsets[1:], page_sizes)
    for level, maxima in reversed(list(enumerate(sparse_table))):
        next_indices = indices + (1 << level)
        indices = np.where(
            (next_indices <= page_ends)
            & (maxima.take(indices, mode="clip") < target_ranks),
            next_indices,
            indices,
        )
    crossings = pages.select(["position", "_at", "_stands_for"]).take(
        pa.array(indices, mask=indices == page_ends)
    )
    return crossings.rename_columns(["_end", "_end_at", "_target"])


def _resolve_cross_page_ends(starts_df: DataFrame, totals_df: DataFrame) -> DataFrame:
    """Find the end row of each match that ends on a later page.

    Each start is sorted into that page as a probe at its target total, in descending order of total. All rows that
    reach the target then precede the probe, and the one with the lowest position ends the match.
    """
    probes_df = starts_df.selectExpr(
        KEY, f"_target AS {PAGE}", "-_bar AS _depth", "true AS _asks", "position", "_at"
    )
    candidates_df = totals_df.join(
        probes_df.select(KEY, PAGE).distinct(), [KEY, PAGE], "left_semi"
    )
    candidates_df = candidates_df.selectExpr(
        KEY, PAGE, "-_total AS _depth", "false AS _asks", "position", "_at"
    )
    timeline = Timeline.of(
        probes_df.union(candidates_df), [KEY, PAGE], ["_depth", "_asks", "position"]
    )
    resolved_df = timeline.running_min(
        _first=expr("if(_asks, NULL, struct(position, _at))")
    ).rows.where("_asks")
    return materialize(
        resolved_df.selectExpr(
            KEY, "position", "_at", "_first.position AS _end", "_first._at AS _end_at"
        )
    )
