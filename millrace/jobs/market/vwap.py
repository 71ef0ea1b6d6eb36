"""Volume-weighted average price (VWAP) as a mergeable aggregate that is flushed in panes."""

from __future__ import annotations

import math
from datetime import timedelta
from operator import add
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from millrace.functions.times import SECOND
from millrace.keyed.panes import aggregate_in_panes
from millrace.operators.custom import Aggregator, merge_accumulators
from millrace.operators.skew import join_on_keys
from millrace.streaming.run import Run, RunOptions

# (tick count, sum(volume), sum(volume * cents), sum(volume * cents**2)). Integer sums merge exactly in any order.
Moments = tuple[int, int, int, int]


def _add_tick(moments: Moments, tick: Any) -> Moments:
    cents = int(tick.price * 100)
    volume = int(tick.volume)
    return _merge(moments, (1, volume, volume * cents, volume * cents**2))


def _merge(one: Moments, other: Moments) -> Moments:
    return tuple(map(add, one, other))


def _read(moments: Moments) -> tuple:
    tick_count, volume, first_moment, second_moment = moments
    stddev = math.sqrt((second_moment * volume - first_moment**2) / (100 * volume) ** 2)
    return (
        tick_count,
        volume if volume < 2**63 else None,
        first_moment / (100 * volume),
        stddev,
    )


VWAP_AGGREGATOR = Aggregator.row_by_row(
    create=lambda: (0, 0, 0, 0),
    add=_add_tick,
    merge=_merge,
    finish=_read,
    returns="struct<tick_count: bigint, total_volume: bigint, vwap: double, price_std: double>",
)


def symbol_vwap_flushes(
    spark: SparkSession,
    input_dir: str,
    options: RunOptions | None = None,
    *,
    pane_ticks: int = 1000,
    pane_time: timedelta = 5 * SECOND,
    aggregator: Aggregator = VWAP_AGGREGATOR,
) -> DataFrame:
    """Maintain each symbol's VWAP, flushing and resetting partial aggregates on a count or processing-time trigger.

    Returns the stored `panes` merged per symbol. A custom `aggregator` receives `price` and `volume` and must
    return a struct.
    """
    run = Run(spark, input_dir, options)
    panes = run.output("panes")
    ticks = (
        run.stream("stock_ticks")
        .where("price IS NOT NULL AND volume > 0")
        .select("symbol", "price", "volume")
    )
    aggregate_in_panes(
        run,
        ticks,
        ["symbol"],
        aggregator,
        panes.append,
        most_rows=pane_ticks,
        longest=pane_time,
    )
    totals = merge_accumulators(panes.read(), ["symbol"], aggregator, "total").select(
        "symbol", "total.*"
    )
    pane_stats = count("*").alias("pane_count"), F.max("row_count").alias(
        "largest_pane"
    )
    return join_on_keys(
        totals, panes.read().groupBy("symbol").agg(*pane_stats), ["symbol"]
    )
