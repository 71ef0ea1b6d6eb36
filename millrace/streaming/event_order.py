"""Process a stream in event-time order using batch DataFrame operators.

Rows are buffered in a state table until the watermark passes them, then passed to the job's step
function as a DataFrame. Unlike per-key stateful functions, a step can split a hot key across many tasks.
"""

from __future__ import annotations

from collections.abc import Callable
from contextlib import nullcontext
from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, lit

from millrace.functions.columns import as_column
from millrace.functions.times import ZERO_DURATION, timestamp_literal
from millrace.session import cached
from millrace.sources.table import Table
from millrace.streaming.run import Run


@dataclass(frozen=True)
class EventTimeBatch:
    """A completed event-time interval from `since` (inclusive) to `until` (exclusive).

    `since` is None for the first interval and `until` is None for the last. `rows` contains the rows in the
    interval and in the preceding lookback period. Write outputs and state under `version`.
    """

    version: int
    rows: DataFrame
    since: datetime | None
    until: datetime | None

    def is_pending(self, time: Column | str) -> Column:
        """Return whether rows with event time `time` may still arrive."""
        return (
            lit(False)
            if self.until is None
            else as_column(time) >= timestamp_literal(self.until)
        )

    def covers(self, time: Column | str) -> Column:
        """Return whether `time` is in this interval. Emit a result only in the batch covering its finalization time."""
        is_complete = ~self.is_pending(time)
        return (
            is_complete
            if self.since is None
            else is_complete & (as_column(time) >= timestamp_literal(self.since))
        )

    def resume(self, state: Table, df: DataFrame) -> DataFrame:
        """Union `df` with the rows that the previous step saved in `state`."""
        previous_df = state.before(self.version)
        return (
            df
            if previous_df is None
            else df.unionByName(previous_df, allowMissingColumns=True)
        )

    def carry(self, state: Table, df: DataFrame) -> None:
        """Overwrite `state` with `df` for the next step, evicting all other rows. No-op for the final batch."""
        if self.until is not None:
            state.overwrite(df, self.version)


def process_in_event_order(
    run: Run,
    stream: DataFrame,
    step: Callable[[EventTimeBatch], None],
    *,
    time: str = "event_time",
    lookback: timedelta = ZERO_DURATION,
) -> None:
    """Call `step` for each event-time interval as it completes. Rows with a null `time` are dropped.

    If the run has a `max_delay`, `step` runs in every micro-batch, and rows that exceed the delay are written
    to the `late_rows` output. A final run flushes the remaining buffered rows when its input ends.
    """
    max_delay = run.options.max_delay
    if max_delay is None and not run.options.is_final:
        raise ValueError(
            "a run that does not reach the end of its input needs a max_delay to release rows"
        )
    buffer = run.state("buffer")
    late_rows = run.output("late_rows")

    def is_before(cutoff: datetime | None) -> Column:
        return lit(False) if cutoff is None else col(time) < timestamp_literal(cutoff)

    def is_expired(since: datetime | None) -> Column:
        return is_before(since and since - lookback)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if (latest_commit := buffer.commit()) and latest_commit.notes.get("closed"):
            raise RuntimeError(
                "new rows arrived after a final run had settled all results; start the job afresh"
            )
        since = until = _watermark(buffer.notes_before(batch_id))
        with nullcontext() if since is None and max_delay is None else cached(batch_df):
            if max_delay is not None and (
                max_event_time := batch_df.agg(F.max(time)).first()[0]
            ):
                until = max(max_event_time - max_delay, since or datetime.min)
            if since is not None:
                late_rows.append(batch_df.where(is_before(since)), batch_id)
            notes = {"watermark": until.isoformat()} if until else {}
            buffer.append(
                batch_df.where(~is_before(since)),
                batch_id,
                notes,
                forget=is_expired(since),
            )
        if until is not None:
            step(
                EventTimeBatch(
                    batch_id,
                    buffer.read(batch_id).where(~is_expired(since) & is_before(until)),
                    since,
                    until,
                )
            )

    run.consume(stream.where(isnotnull(time)), process_batch)

    if run.options.is_final and (last_commit := buffer.commit()):
        # Mark the buffer as closed first, so an interrupted final step is simply rerun.
        if not last_commit.notes.get("closed"):
            buffer.annotate({**last_commit.notes, "closed": True})
        since = _watermark(last_commit.notes)
        step(
            EventTimeBatch(
                buffer.commit().version,
                buffer.read().where(~is_expired(since)),
                since,
                None,
            )
        )


def _watermark(notes: dict) -> datetime | None:
    return datetime.fromisoformat(notes["watermark"]) if "watermark" in notes else None
