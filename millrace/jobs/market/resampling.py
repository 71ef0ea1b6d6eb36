"""Resample irregular trades into a regular price series using UDTFs."""

from __future__ import annotations

from collections.abc import Iterator
from datetime import datetime, timedelta
from decimal import Decimal
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from millrace.functions.times import EPOCH, MICROSECOND, MINUTE, floor_time
from millrace.operators.ranking import latest_per_key
from millrace.operators.table_functions import (
    register_partition_function,
    register_row_function,
)
from millrace.sources.inputs import read_input

_TICK_SCHEMA = "symbol string, tick_id bigint, price decimal(10,2)"
_VALIDITY_SCHEMA = "valid_from timestamp_ntz, valid_through timestamp_ntz"
RESAMPLE_SQL = """
    SELECT symbol, grid_time, tick_id, price, is_stale
    FROM grid_times(TABLE(
        SELECT * FROM price_intervals(TABLE({ticks}) PARTITION BY (symbol, tick_date) ORDER BY (event_time, tick_id))
    ))"""


class PriceIntervals:
    """UDTF that emits validity intervals: each ends just before the next tick, and the last covers a single instant."""

    def __init__(self):
        self._last: tuple | None = None

    def eval(
        self, symbol: str, tick_id: int, price: Decimal, time: datetime
    ) -> Iterator[tuple]:
        if self._last:
            yield *self._last, time - MICROSECOND
        self._last = symbol, tick_id, price, time

    def terminate(self) -> Iterator[tuple]:
        yield *self._last, self._last[-1]


def grid_times(
    step: timedelta, valid_from: datetime, valid_through: datetime
) -> Iterator[tuple]:
    """Yield each multiple of `step` in the interval and whether it is stale (at least one step after `valid_from`)."""
    for step_index in range(
        -((EPOCH - valid_from) // step), (valid_through - EPOCH) // step + 1
    ):
        grid_time = EPOCH + step_index * step
        yield grid_time, grid_time - valid_from >= step


def price_grid_resample(
    spark: SparkSession, input_dir: str, *, step: timedelta = 5 * MINUTE
) -> DataFrame:
    """Resample each symbol's trades at every `step` of the trading day, forward-filling the last price.

    Only the latest tick at or before each grid time can appear in the output, so the rest are dropped before the
    shuffle. This caps the rows sent to Python per symbol, regardless of how heavily it trades.
    """
    input_schema = f"{_TICK_SCHEMA}, event_time timestamp_ntz"
    grid_schema = "grid_time timestamp_ntz, is_stale boolean"
    register_partition_function(
        spark,
        "price_intervals",
        PriceIntervals,
        input_schema,
        returns=f"{_TICK_SCHEMA}, {_VALIDITY_SCHEMA}",
    )
    register_row_function(
        spark,
        "grid_times",
        partial(grid_times, step),
        _VALIDITY_SCHEMA,
        returns=grid_schema,
        carries=_TICK_SCHEMA,
    )
    bucket_cols = {
        "tick_date": col("event_time").cast("date"),
        "cell": floor_time(col("event_time") - MICROSECOND, step),
    }
    ticks = read_input(spark, input_dir, "stock_ticks").where(
        "price IS NOT NULL AND event_time IS NOT NULL"
    )
    latest_ticks = latest_per_key(
        ticks.drop("volume").withColumns(bucket_cols),
        ["symbol", *bucket_cols],
        ["event_time", "tick_id"],
    )
    return spark.sql(RESAMPLE_SQL, ticks=latest_ticks)
