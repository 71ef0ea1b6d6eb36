"""Windows that emit partial results while still open, for streams processed in event-time order.

The only state is one row of partial sums for each step of the open windows.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from millrace.functions.columns import named
from millrace.functions.times import MICROSECOND, ZERO_DURATION, floor_time
from millrace.operators.windows import cumulate, early_firings
from millrace.session import materialize
from millrace.sources.table import Table
from millrace.streaming.event_order import EventTimeBatch


@dataclass(frozen=True)
class CumulativeWindows:
    """Sums per `keys` over windows that grow by `step` up to `size`. Call only one method, once per batch."""

    state: Table
    step: timedelta
    size: timedelta
    keys: Sequence[str] = ()
    offset: timedelta = ZERO_DURATION

    def cumulate(self, batch: EventTimeBatch, time: str, **sums: Column) -> DataFrame:
        """Return the `cumulate` results that become final in this batch."""
        step_sums_df = self._steps(batch, time, sums)
        totals = {name: col(name) for name in sums}
        windows_df = cumulate(
            step_sums_df, time, self.step, self.size, self.keys, self.offset, **totals
        )
        return windows_df.where(batch.covers(col("window_end") - MICROSECOND))

    def early_firings(
        self, batch: EventTimeBatch, time: str, **sums: Column
    ) -> DataFrame:
        """Return the `early_firings` results that become final in this batch."""
        step_sums_df = self._steps(batch, time, sums)
        totals = {name: col(name) for name in sums}
        firings_df = early_firings(
            step_sums_df, time, self.size, self.step, self.keys, self.offset, **totals
        )
        return firings_df.where(batch.covers(col("fire_time") - MICROSECOND))

    def _steps(
        self, batch: EventTimeBatch, time: str, sums: Mapping[str, Column]
    ) -> DataFrame:
        bucketed_df = batch.rows.select(
            *self.keys,
            floor_time(time, self.step, self.offset).alias(time),
            *named(sums),
        )
        by_step = batch.resume(self.state, bucketed_df).groupBy(*self.keys, time)
        step_sums_df = materialize(
            by_step.agg(*[F.sum(name).alias(name) for name in sums])
        )
        window_max_time = floor_time(time, self.size, self.offset) + (
            self.size - MICROSECOND
        )
        batch.carry(self.state, step_sums_df.where(batch.is_pending(window_max_time)))
        return step_sums_df
