"""An event-time clock that applies `RunOptions` semantics to Spark's stateful operators.

Timers and outer joins need a watermark, which Spark starts at 1970 and does not advance at the end of the input. This
clock moves the epoch to one full `datetime` range before year 1, and uses that range as the watermark delay for runs
without a `max_delay`. A final run drains its input, then restarts to read a sentinel row that advances the watermark.
"""

from __future__ import annotations

import json
from collections.abc import Callable
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    isnotnull,
    isnull,
    raise_error,
    timestamp_micros,
    timestamp_millis,
    when,
)

from millrace.functions.columns import as_column
from millrace.functions.times import (
    DAY,
    EPOCH,
    MILLISECOND,
    epoch_micros,
    from_epoch_micros,
    duration_to_micros,
)
from millrace.sources.inputs import stream_files
from millrace.sources.storage import Folder
from millrace.streaming.run import EVENT_CLOCK, SKIP_NO_DATA_BATCHES, Run

Handler = Callable[[DataFrame, int], None]

_CALENDAR_SPAN = datetime.max.toordinal() * DAY + DAY
_CLOCK_OFFSET = EPOCH - datetime.min + _CALENDAR_SPAN
_MAX_TIMER_MILLIS = 3 * _CALENDAR_SPAN // MILLISECOND
_CLOSED = "_closed"
_ENABLE_NO_DATA_BATCHES = dict.fromkeys(SKIP_NO_DATA_BATCHES, "true")


class EventClock:
    """The event-time clock for a run's query. `default_delay` is used if the run has no `max_delay`."""

    def __init__(self, run: Run, default_delay: timedelta | None = None):
        self._run = run
        delay = next(
            bound
            for bound in (run.options.max_delay, default_delay, _CALENDAR_SPAN)
            if bound is not None
        )
        # Spark treats a row exactly at the watermark as late, so add 1 ms to accept rows exactly `max_delay` behind.
        self._delay_millis = delay // MILLISECOND + 1
        self._closing = Folder(run.spark, f"{run.checkpoint_dir}/closing_rows")
        self._closing.touch("_exists")

    def attach(
        self, stream: DataFrame, time: str, name: str = EVENT_CLOCK
    ) -> DataFrame:
        """Drop rows with a null `time` and add this clock's shifted timestamp as the watermarked column `name`.

        Filter before this call: Spark would push a later filter below the watermark and apply it to the sentinel row.
        """
        if self._closing.exists(_CLOSED):
            error_message = "new rows arrived after a final run had settled all results; start the job afresh"
            stream = stream.where(
                when(isnotnull(time), raise_error(error_message)).isNull()
            )
        shifted_time = timestamp_micros(
            epoch_micros(time) + duration_to_micros(_CLOCK_OFFSET)
        )
        sentinel_df = stream_files(
            self._run.spark, self._closing.path, "_closes_at long"
        )
        df = stream.where(isnotnull(time)).withColumn(name, shifted_time)
        df = df.unionByName(
            sentinel_df.withColumn(name, timestamp_millis("_closes_at")),
            allowMissingColumns=True,
        )
        df = df.withWatermark(name, f"{self._delay_millis} milliseconds")
        # Referencing the clock column prevents Spark from pushing this filter below the watermark.
        return df.where(isnull("_closes_at") | isnull(name)).drop("_closes_at")

    def consume(
        self, stream: DataFrame, handler: Handler, stops_at_newest: bool = False
    ) -> None:
        """Run the query. A final run then advances the watermark and closes the clock permanently.

        The watermark moves past all possible event times, or only to the latest one seen if `stops_at_newest` is set.
        """
        if not self._run.options.is_final or self._closing.exists(_CLOSED):
            return self._run.consume(stream, handler)
        self._run.consume(stream, handler, settings=SKIP_NO_DATA_BATCHES)
        if not self._closing.exists("_SUCCESS"):
            self._move_to(
                self._watermark() + self._delay_millis
                if stops_at_newest
                else _MAX_TIMER_MILLIS
            )
        self._run.consume(stream, handler, settings=_ENABLE_NO_DATA_BATCHES)
        self._closing.touch(_CLOSED)

    def catch_up(
        self,
        stream: DataFrame,
        handler: Handler,
        get_target_time: Callable[[], datetime | None],
    ) -> None:
        """Run the query. A final run then advances the watermark to `get_target_time()`; later runs can resume there."""
        if not self._run.options.is_final:
            return self._run.consume(stream, handler)
        self._run.consume(stream, handler, settings=SKIP_NO_DATA_BATCHES)
        if target_time := get_target_time():
            self._move_to(datetime_to_timer_millis(target_time))
            self._run.consume(stream, handler, settings=_ENABLE_NO_DATA_BATCHES)

    def _move_to(self, millis: int) -> None:
        sentinel_df = self._run.spark.range(1, numPartitions=1).selectExpr(
            f"{millis + self._delay_millis}L AS _closes_at"
        )
        sentinel_df.write.mode("append").parquet(self._closing.path)

    def _watermark(self) -> int:
        """Read the watermark from the query's last commit, which also covers earlier runs and non-replayable sources."""
        commits = Folder(self._run.spark, f"{self._run.query_checkpoint()}/commits")
        if (
            last_batch_id := max(
                map(int, filter(str.isdigit, commits.names())), default=None
            )
        ) is None:
            return 0
        return json.loads(commits.read(str(last_batch_id)).splitlines()[1])[
            "nextBatchWatermarkMs"
        ]


def from_timer_millis(millis: Column | str) -> Column:
    """Convert timer milliseconds to a UTC timestamp."""
    return from_epoch_micros(
        as_column(millis) * 1000 - duration_to_micros(_CLOCK_OFFSET)
    )


def datetime_to_timer_millis(time: datetime) -> int:
    """Convert `time` to timer milliseconds, rounding up."""
    return -((EPOCH - time - _CLOCK_OFFSET) // MILLISECOND)


def timer_millis_to_datetime(millis: int) -> datetime | None:
    """Convert timer milliseconds to a datetime capped at `datetime.max`, or None if before `datetime.min`."""
    elapsed = millis * MILLISECOND - _CALENDAR_SPAN
    return (
        None
        if elapsed.days < 0
        else datetime.min + min(elapsed, datetime.max - datetime.min)
    )
