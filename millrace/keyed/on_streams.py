"""Run keyed processes on a stream using Spark's state store and timers (`transformWithState`).

Spark delivers a key's rows in arbitrary order, so they are buffered in a per-key `PagedPriorityQueue` until the
watermark passes them. Each key has one Spark timer, set for its next pending event. Rows are serialized into per-key
envelopes before the shuffle and results are emitted in bounded envelopes, so memory use does not grow with key size.
A hot key is still handled by a single task: filter and pre-aggregate its rows first, as `panes` and `extremes` do.
"""

from __future__ import annotations

import json
import pickle
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Sequence
from datetime import datetime

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming.stateful_processor import (
    ExpiredTimerInfo,
    StatefulProcessor,
    StatefulProcessorHandle,
    TimerValues,
)
from pyspark.sql.types import StructType

from millrace.functions.times import EPOCH, MILLISECOND, ZERO_DURATION
from millrace.functions.tuples import (
    arrow_schema,
    tuples_to_batches,
    iter_chunks,
    batches_to_tuples,
)
from millrace.keyed.agenda import PagedPriorityQueue
from millrace.keyed.process import (
    KeyedProcess,
    RowLayout,
    KeyRunner,
    inclusive_upper_bound,
)
from millrace.session import cached
from millrace.sources.inputs import stream_files
from millrace.sources.storage import Folder
from millrace.streaming.run import EVENT_CLOCK, SKIP_NO_DATA_BATCHES, Run
from millrace.streaming.timers import (
    EventClock,
    datetime_to_timer_millis,
    timer_millis_to_datetime,
)

Writer = Callable[[DataFrame, int], None]

_ENVELOPE_SCHEMA = "key string, kind int, content binary"
_ROWS, _LATE_ROWS, _END_OF_INPUT = range(3)
_PROGRESS_STATE_NAME = "progress"


def process_stream(
    run: Run,
    stream: DataFrame,
    processes: KeyedProcess | Sequence[KeyedProcess],
    write_batch: Writer,
    *,
    initial_state: DataFrame | None = None,
    arrives_in_order: bool = False,
) -> None:
    """Run `processes` in event time and pass each micro-batch of results to `write_batch`.

    Rows with a null event time are dropped. Multiple processes are chained, each consuming the previous one's output.
    Results are emitted as the watermark passes them, and late rows go to the `late_rows` output. Without a
    `max_delay`, everything is buffered until the end of a final run, when all timers fire.

    Set `arrives_in_order` if the event time is an ingestion time. A final run then advances the clock only to the
    latest row, so the job can resume later, and other runs by default buffer only rows with the latest timestamp.

    `initial_state`, as returned by `compute_state_at`, is applied to the first process on the job's first start only.
    """
    chain = [processes] if isinstance(processes, KeyedProcess) else list(processes)
    default_to_zero_delay = arrives_in_order and not run.options.is_final
    clock = EventClock(run, ZERO_DURATION if default_to_zero_delay else None)
    late_output = run.output("late_rows")
    envelopes = _pack_envelopes(
        clock.attach(stream, chain[0].order[0]).drop(EVENT_CLOCK), chain[0]
    )
    grouped_state = (
        None
        if initial_state is None
        else _pack_envelopes(
            _align_initial_state(initial_state, chain[0]), chain[0]
        ).groupBy("key")
    )
    columns = stream.columns
    for process, next_process in zip(chain, [*chain[1:], None]):
        processor = _Processor(process, columns, next_process, wall_clock=False)
        envelopes = envelopes.groupBy("key").transformWithStateInPandas(
            processor, _ENVELOPE_SCHEMA, "append", "EventTime", grouped_state
        )
        columns = processor.result_columns
        grouped_state = None

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            write_batch(_unpack_envelopes(batch_df, _ROWS, chain[-1].returns), batch_id)
            if batch_df.where(col("kind") == _LATE_ROWS).count():
                late_output.append(
                    _unpack_envelopes(batch_df, _LATE_ROWS, stream.schema.toNullable()),
                    batch_id,
                )
                run.report(
                    "set_aside_as_late",
                    {
                        "batch_id": batch_id,
                        "rows": late_output.written(batch_id).count(),
                    },
                )

    def get_max_event_time() -> datetime | None:
        return (
            read_state(run, _PROGRESS_STATE_NAME, len(chain) - 1)
            .agg(F.max("newest_row"))
            .first()[0]
            if _has_committed_batches(run)
            else None
        )

    if arrives_in_order:
        clock.catch_up(envelopes, process_batch, get_max_event_time)
    else:
        clock.consume(envelopes, process_batch)


def process_by_wall_clock(
    run: Run, stream: DataFrame, process: KeyedProcess, write_batch: Writer
) -> None:
    """Run `process` in processing time and pass each micro-batch of results to `write_batch`.

    The current time is the batch start time. Rows are processed immediately, and entries expire through the state
    store's native TTL. In follow mode, timers fire and expired entries are evicted even when no data arrives.
    A final run fires all pending timers at the end of its input; the job can still resume later.
    """
    end_markers_dir = Folder(run.spark, f"{run.checkpoint_dir}/endings")
    end_markers_dir.touch("_exists")
    envelopes = _pack_envelopes(stream, process).union(
        stream_files(run.spark, end_markers_dir.path, _ENVELOPE_SCHEMA)
    )
    processor = _Processor(process, stream.columns, None, wall_clock=True)
    results = envelopes.groupBy("key").transformWithStateInPandas(
        processor, _ENVELOPE_SCHEMA, "append", "ProcessingTime"
    )
    results = _unpack_envelopes(results, _ROWS, process.returns)
    if run.options.follow:
        return run.consume(results, write_batch)
    # Processing time always advances, so the query would never terminate with no-data batches enabled.
    run.consume(results, write_batch, settings=SKIP_NO_DATA_BATCHES)
    has_timers = type(process).on_timer is not KeyedProcess.on_timer
    if run.options.is_final and has_timers and _has_committed_batches(run):
        end_markers_df = read_state(run, _PROGRESS_STATE_NAME).select(
            "key", lit(_END_OF_INPUT).alias("kind")
        )
        end_markers_df.write.mode("append").parquet(end_markers_dir.path)
        run.consume(results, write_batch, settings=SKIP_NO_DATA_BATCHES)


def read_state(run: Run, name: str, operator_id: int = 0) -> DataFrame:
    """Read a state variable from the checkpoint: `key` as JSON, `entry` for maps, `value` and `expires_at`.

    The `progress` variable lists keys with timers or buffered rows and, in event-time mode, keys with any state.
    In a chain, `operator_id` counts backwards from the last process, which is 0.
    """
    reader = run.spark.read.format("statestore").options(
        stateVarName=name, operatorId=operator_id
    )
    state_df = reader.load(run.query_checkpoint())
    return state_df.select(
        *[f"{column}.*" for column in state_df.columns if column != "partition_id"]
    )


def _has_committed_batches(run: Run) -> bool:
    return bool(Folder(run.spark, run.query_checkpoint()).names("commits"))


class _Processor(StatefulProcessor):
    """Restores a `KeyRunner` from the state store, advances it to the current time, then saves or clears its state."""

    def __init__(
        self,
        process: KeyedProcess,
        columns: list[str],
        next_process: KeyedProcess | None,
        wall_clock: bool,
    ):
        self._process = process
        self._columns = columns
        self._following = next_process
        self._wall_clock = wall_clock
        self.result_columns = StructType.fromDDL(process.returns).names

    def init(self, handle: StatefulProcessorHandle) -> None:
        self._handle, self._layout = handle, RowLayout(self._process, self._columns)
        self._pack = self._following and _make_row_packer(
            self._following, self.result_columns, is_in_time=True
        )
        self._progress = handle.getValueState(
            _PROGRESS_STATE_NAME, "saved binary, newest_row timestamp_ntz"
        )
        self._pages = handle.getMapState("agenda", "page bigint", "items binary")
        self._stores = {
            name: descriptor.in_store(handle, name, self._wall_clock)
            for name, descriptor in self._process.state.items()
        }

    def handleInitialState(
        self, key: tuple, initialState: pd.DataFrame, timerValues: TimerValues
    ) -> None:
        for content in initialState.get("content", ()):
            key_values, _, state_rows = pickle.loads(content)
            runner, timer_ms = self._open(key_values)
            context = runner.context
            for state_row in state_rows:
                *states, timers, as_of = state_row[len(key_values) :]
                context.now = as_of or context.now
                context.timers.update(timers or {})
                for state, exported in zip(context.states.values(), states):
                    if exported is not None:
                        state.restore(exported)
            self._save(runner, timer_ms)

    def handleInputRows(
        self, key: tuple, rows: Iterator[pd.DataFrame], timerValues: TimerValues
    ) -> Iterator[pd.DataFrame]:
        limit = current_time = self._present(timerValues)
        runner = timer_ms = None
        for pdf in rows:
            for kind, content in zip(pdf.get("kind", ()), pdf.get("content", ())):
                if kind == _LATE_ROWS:
                    yield _envelopes_to_pandas([(key[0], kind, content)])
                    continue
                key_values, is_in_time, input_rows = (
                    pickle.loads(content) if kind == _ROWS else ((), True, [])
                )
                if runner is None:
                    runner, timer_ms = self._open(key_values)
                runner.context.key = runner.context.key or key_values
                if late_rows := self._admit(
                    runner.agenda, input_rows, current_time, is_in_time
                ):
                    yield _envelopes_to_pandas(
                        [(key[0], _LATE_ROWS, pickle.dumps(late_rows))]
                    )
                if kind == _END_OF_INPUT:
                    limit = datetime.max
        if runner:
            yield from self._advance(runner, limit)
            self._save(runner, timer_ms)

    def handleExpiredTimer(
        self, key: tuple, timerValues: TimerValues, expiredTimerInfo: ExpiredTimerInfo
    ) -> Iterator[pd.DataFrame]:
        runner, _ = self._open(())
        yield from self._advance(runner, self._present(timerValues))
        self._save(runner, None)

    def _present(self, timer_values: TimerValues) -> datetime | None:
        if self._wall_clock:
            return EPOCH + timer_values.getCurrentProcessingTimeInMs() * MILLISECOND
        return timer_millis_to_datetime(timer_values.getCurrentWatermarkInMs())

    def _open(self, key_values: tuple) -> tuple[KeyRunner, int | None]:
        """Restore or create the key's runner, and return it with the expiry time of its Spark timer, if any."""
        saved = self._progress.get()
        self._was_saved, self._newest_row = bool(saved), saved and saved[1]
        key_values, timers, sizes, queue_state, timer_ms = (
            pickle.loads(saved[0]) if saved else (key_values, {}, {}, None, None)
        )
        sizes = None if self._wall_clock else sizes
        runner = KeyRunner(
            self._process,
            self._layout,
            key_values,
            PagedPriorityQueue(self._pages, queue_state),
            self._stores,
            sizes,
        )
        runner.context.timers = timers
        return runner, timer_ms

    def _admit(
        self,
        queue: PagedPriorityQueue,
        rows: list[tuple],
        current_time: datetime | None,
        is_in_time: bool,
    ) -> list[tuple]:
        """Enqueue on-time rows and return the late ones."""
        late_rows = []
        for row in rows:
            sort_key = self._layout.place(
                row, current_time if self._wall_clock else None
            )
            if (
                self._wall_clock
                or is_in_time
                or current_time is None
                or sort_key[0] > current_time
            ):
                queue.push(sort_key, row)
                self._newest_row = max(sort_key[0], self._newest_row or sort_key[0])
            else:
                late_rows.append(row)
        queue.spill_if_full()
        return late_rows

    def _advance(
        self, runner: KeyRunner, limit: datetime | None
    ) -> Iterator[pd.DataFrame]:
        for results in iter_chunks(
            runner.advance(inclusive_upper_bound(limit)) if limit else ()
        ):
            yield _envelopes_to_pandas(
                self._pack(results)
                if self._pack
                else [("", _ROWS, pickle.dumps(results))]
            )

    def _save(self, runner: KeyRunner, previous_timer_ms: int | None) -> None:
        context, timer_ms = runner.context, None
        for state in context.states.values():
            state.save()
        if next_event := runner.next_place():
            timer_ms = (
                -((EPOCH - next_event[0]) // MILLISECOND)
                if self._wall_clock
                else datetime_to_timer_millis(next_event[0])
            )
        if timer_ms != previous_timer_ms and previous_timer_ms is not None:
            self._handle.deleteTimer(previous_timer_ms)
        if timer_ms != previous_timer_ms and timer_ms is not None:
            self._handle.registerTimer(timer_ms)
        sizes = (
            {}
            if self._wall_clock
            else {
                name: len(state) for name, state in context.states.items() if len(state)
            }
        )
        if next_event or sizes:
            saved = pickle.dumps(
                (context.key, context.timers, sizes, runner.agenda.save(), timer_ms)
            )
            self._progress.update((saved, self._newest_row))
        elif self._was_saved:
            self._progress.clear()


def _envelopes_to_pandas(envelopes: list[tuple]) -> pd.DataFrame:
    return pd.DataFrame(envelopes, dtype=object)


def _make_row_packer(
    process: KeyedProcess, columns: list[str], is_in_time: bool = False
) -> Callable[[Iterable], list[tuple]]:
    """Return a function that groups rows by key and serializes each group into an envelope."""
    key_indices = list(map(columns.index, process.keys))

    def pack(rows: Iterable[tuple]) -> list[tuple]:
        rows_by_key = defaultdict(list)
        for row in rows:
            rows_by_key[tuple(row[index] for index in key_indices)].append(row)
        return [
            (
                json.dumps(dict(zip(process.keys, key)), default=str),
                _ROWS,
                pickle.dumps((key, is_in_time, key_rows)),
            )
            for key, key_rows in rows_by_key.items()
        ]

    return pack


def _pack_envelopes(df: DataFrame, process: KeyedProcess) -> DataFrame:
    columns = df.columns
    schema = arrow_schema(_ENVELOPE_SCHEMA)

    def pack_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pack = _make_row_packer(process, columns)
        for batch in batches:
            yield from tuples_to_batches(pack(batches_to_tuples([batch])), schema)

    return df.mapInArrow(pack_batches, _ENVELOPE_SCHEMA)


def _unpack_envelopes(
    envelopes: DataFrame, kind: int, output_schema: StructType | str
) -> DataFrame:
    schema = arrow_schema(output_schema)

    def unpack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return tuples_to_batches(
            (
                row
                for (content,) in batches_to_tuples(batches)
                for row in pickle.loads(content)
            ),
            schema,
        )

    return (
        envelopes.where(col("kind") == kind)
        .select("content")
        .mapInArrow(unpack, output_schema)
    )


def _align_initial_state(state_df: DataFrame, process: KeyedProcess) -> DataFrame:
    """Select the initial state columns in order, filling missing state, `timers` and `as_of` columns with nulls."""
    expected_columns = [*process.state, "timers", "as_of"]
    missing_columns = {
        name: lit(None).cast("int")
        for name in expected_columns
        if name not in state_df.columns
    }
    return state_df.withColumns(missing_columns).select(
        *process.keys, *expected_columns
    )
