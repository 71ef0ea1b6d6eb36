"""Stream processing in arrival-time order, independent of file and micro-batch boundaries."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, greatest, isnotnull, lit, when

from millrace.functions.times import (
    HOUR,
    MICROSECOND,
    ZERO_DURATION,
    compute_watermark,
    timestamp_literal,
)
from millrace.operators.lateness import with_high_water
from millrace.streaming.event_order import EventTimeBatch
from millrace.streaming.run import Run

# Parquet readers can skip files on a date predicate, but not on a timestamp without a time zone.
_ARRIVAL_DATE = "_arrival_date"
# How long emitted rows are retained for duplicate detection, measured in arrival time.
_LOOKBACK = HOUR


@dataclass(frozen=True)
class ArrivalBatch(EventTimeBatch):
    """The rows in one arrival-time interval. Duplicates share an arrival time, so they fall in the same batch.

    `earlier` holds the high-water mark of each tracked time column before the interval, and `latest` holds it at
    the end. `reached` is the end of the interval, and is set even for the final batch.
    """

    earlier: Mapping[str, datetime]
    latest: Mapping[str, datetime]
    reached: datetime

    def with_high_water(
        self, id_column: str, time_column: str = "event_time"
    ) -> DataFrame:
        """Return the deduplicated rows with a non-null `time_column`, each with its stream-wide `high_water` mark."""
        high_water_df = with_high_water(
            self.rows.where(isnotnull(time_column)), time_column, distinct_by=id_column
        )
        return high_water_df.withColumn(
            "high_water",
            greatest(
                "high_water",
                timestamp_literal(self.earlier.get(time_column, datetime.min)),
            ),
        )


def process_in_arrival_order(
    run: Run,
    stream: DataFrame,
    step: Callable[[ArrivalBatch], None],
    dedup_keys: Sequence[str],
    *,
    arrival: str = "arrival_time",
    clocks: Sequence[str] = (),
    ends_for_good: bool = False,
    is_live: bool = False,
    longest_stretch: timedelta | None = None,
) -> None:
    """Call `step` for each interval of `arrival` time as it becomes complete.

    A bounded run without `max_delay` orders its whole backlog at once, unless `is_live` is set. Other runs emit
    rows after each micro-batch, but buffer those at the latest timestamp or within `max_delay` of it. A final run
    flushes the buffer; if `step` then finalizes pending results (`ends_for_good`), further rows are rejected. A
    backlog is emitted in intervals of at most `longest_stretch`, and emitted rows are evicted from the buffer.

    A row behind the watermark raises an error, unless its `dedup_keys` match a row emitted in the hour before the
    watermark. With `max_delay`, all rows behind the watermark go to the `late_rows` output instead.

    `clocks` lists the time columns whose high-water marks `step` needs. If there are several, each belongs to a
    separate source, and rows are buffered until every source has advanced past them.
    """
    _ArrivalBuffer(
        run, step, list(dedup_keys), arrival, clocks, ends_for_good, longest_stretch
    ).consume(stream, is_live)


class _ArrivalBuffer:
    """A buffer that logs each interval before `step` and marks it done after, so a restart replays it unchanged."""

    def __init__(
        self,
        run: Run,
        step: Callable,
        dedup_keys: list[str],
        arrival: str,
        clocks: Sequence[str],
        ends_for_good: bool,
        longest_stretch: timedelta | None,
    ):
        self._run = run
        self._step = step
        self._identity = dedup_keys
        self._clocks = clocks
        self._arrival = col(arrival)
        self._ends_for_good = ends_for_good
        self._delay = run.options.max_delay
        self._longest_stretch = longest_stretch
        self._rows = run.state("arrivals")
        self._late_rows = run.output("late_rows")

    def consume(self, stream: DataFrame, is_live: bool) -> None:
        options = self._run.options

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            self._admit(batch_df, batch_id)
            if is_live or options.follow or self._delay is not None:
                self._release(everything=False)

        self._run_noted_step()
        self._run.consume(stream, process_batch)
        if self._rows.commit():
            self._release(everything=options.is_final)

    def _notes(self) -> dict:
        return commit.notes if (commit := self._rows.commit()) else {}

    def _from(self, start_time: datetime | None) -> Column:
        if start_time is None:
            return lit(True)
        return (col(_ARRIVAL_DATE) >= timestamp_literal(start_time).cast("date")) & (
            self._arrival >= timestamp_literal(start_time)
        )

    def _admit(self, batch_df: DataFrame, batch_id: int) -> None:
        metadata = self._notes()
        if metadata.get("batch_id") == batch_id:
            return
        if metadata.get("ended") and self._ends_for_good:
            raise RuntimeError(
                "new rows arrived after a final run had settled all results; start the job afresh"
            )
        batch_df = batch_df.withColumn(_ARRIVAL_DATE, self._arrival.cast("date"))
        watermark = _time(metadata.get("until"))
        late_df = batch_df.where(~self._from(watermark))
        if watermark and (min_arrival := late_df.agg(F.min(self._arrival)).first()[0]):
            if self._delay is not None:
                self._late_rows.append(late_df.drop(_ARRIVAL_DATE), batch_id)
            elif not late_df.join(
                self._rows.read().where(self._from(min_arrival)),
                self._identity,
                "left_anti",
            ).isEmpty():
                raise RuntimeError(
                    f"new rows arrived before {watermark}, up to which results are out; "
                    "start the job afresh, or give it a max_delay to have such rows set aside"
                )
        eviction_filter = None if self._delay is None else ~self._from(watermark)
        self._rows.append(
            batch_df.where(self._from(watermark)),
            notes=metadata | {"batch_id": batch_id},
            forget=eviction_filter,
        )

    def _release(self, everything: bool) -> None:
        previous_watermark = self._notes().get("until")
        while self._release_stretch(everything):
            continue
        metadata = self._notes()
        # With max_delay the buffer is large, so rows are evicted during compaction instead of by a full rewrite.
        if self._delay is None and metadata["until"] != previous_watermark:
            retained_df = self._rows.read().where(
                self._from(compute_watermark(_time(metadata["until"]), _LOOKBACK))
            )
            self._rows.overwrite(retained_df, notes=metadata)
            self._rows.expire(keep=1)

    def _release_stretch(self, everything: bool) -> bool:
        """Emit the next complete interval, if any, and return whether another is ready."""
        metadata = self._notes()
        start_time = _time(metadata.get("until"))
        pending_df = self._rows.read().where(self._from(start_time))
        source_arrivals = (
            []
            if everything
            else [
                when(isnotnull(time_column), self._arrival)
                for time_column in self._clocks
            ]
        )
        max_time_aggs = [F.max(time_column) for time_column in self._clocks]
        arrival_range_aggs = [
            F.min(self._arrival),
            array(*map(F.max, source_arrivals or [self._arrival])),
        ]
        min_arrival, max_arrivals, *max_times = pending_df.agg(
            *arrival_range_aggs, *max_time_aggs
        ).first()
        end_time = start_time or datetime.min
        if None not in max_arrivals:
            end_time = max(
                end_time,
                min(max_arrivals)
                + (MICROSECOND if everything else -(self._delay or ZERO_DURATION)),
            )
        if end_time == start_time and not (
            everything and self._ends_for_good and not metadata["ended"]
        ):
            return False
        if has_more := bool(
            self._longest_stretch
            and min_arrival
            and end_time - min_arrival > self._longest_stretch
        ):
            end_time = min_arrival + self._longest_stretch
            everything = False
        if self._clocks and not everything:
            max_times = (
                pending_df.where(self._arrival < timestamp_literal(end_time))
                .agg(*max_time_aggs)
                .first()
            )
        previous_high_water = metadata.get("latest", {})
        high_water = dict(previous_high_water)
        for time_column, max_time in zip(self._clocks, max_times):
            if max_time:
                high_water[time_column] = max(
                    max_time.isoformat(), previous_high_water.get(time_column, "")
                )
        interval = {
            "since": metadata.get("until"),
            "until": end_time.isoformat(),
            "ended": everything,
        }
        self._rows.annotate(
            metadata
            | interval
            | {"earlier": previous_high_water, "latest": high_water, "is_due": True}
        )
        self._run_noted_step()
        return has_more

    def _run_noted_step(self) -> None:
        commit = self._rows.commit()
        if not commit or not commit.notes.get("is_due"):
            return
        metadata = commit.notes
        start_time = _time(metadata["since"])
        end_time = _time(metadata["until"])
        interval_df = (
            self._rows.read()
            .where(
                self._from(start_time) & (self._arrival < timestamp_literal(end_time))
            )
            .drop(_ARRIVAL_DATE)
        )
        previous_high_water, high_water = (
            {
                time_column: _time(iso_time)
                for time_column, iso_time in metadata[key].items()
            }
            for key in ("earlier", "latest")
        )
        self._step(
            ArrivalBatch(
                commit.version,
                interval_df,
                start_time,
                None if metadata["ended"] else end_time,
                previous_high_water,
                high_water,
                end_time,
            )
        )
        self._rows.annotate(metadata | {"is_due": False})


def _time(iso_time: str | None) -> datetime | None:
    return datetime.fromisoformat(iso_time) if iso_time else None
