"""Execution context for a job run: inputs, outputs, checkpoints and streaming triggers."""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field, replace
from datetime import timedelta
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.streaming.listener import StreamingQueryProgress

from millrace.functions.times import MILLISECOND, SECOND, to_zoned
from millrace.session import (
    allow_duplicate_json_keys,
    is_local,
    scoped_settings,
    new_work_dir,
)
from millrace.sources.inputs import (
    conform_to_schema,
    input_path,
    read_input,
    stream_files,
)
from millrace.sources.schemas import SCHEMAS
from millrace.sources.sinks import ParquetFolder, Sink
from millrace.sources.storage import Folder
from millrace.sources.table import Table

log = logging.getLogger(__name__)

EVENT_CLOCK = "event_clock"

# Applied to a streaming query only if not already set in the session.
STREAM_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
# On a local disk, Spark's default checkpoint file manager spawns several shell commands for every rename.
_LOCAL_DISK_DEFAULTS = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"
    )
}
_SHUFFLE_PARTITIONS_CONF = "spark.sql.shuffle.partitions"
# Defers timers and state eviction until the next batch that has input.
SKIP_NO_DATA_BATCHES = {"spark.sql.streaming.noDataMicroBatches.enabled": "false"}


@dataclass(frozen=True)
class RunOptions:
    """Options for running a job. By default, the job processes all available input and then stops.

    output_dir: directory for the job's tables; defaults to a new directory in shared storage.
    checkpoint_dir: directory for offsets and state; defaults to `_restart` inside `output_dir`.
        Rerunning with the same two directories resumes the job.
    follow: keep waiting for new input, with `freshness` as the micro-batch trigger interval.
    max_delay: how far a row may lag behind the maximum event time. If set, results are emitted and state
        is evicted as the watermark advances. If unset, no row is considered late.
    final: no input will arrive after this run, so jobs that wait on event time finalize all results when it
        ends, and reject later input. Defaults to true only if there is no `max_delay`.
    files_per_batch: maximum number of input files per micro-batch.
    state_partitions: number of state store partitions, which cannot change after the first start. Defaults to
        `spark.sql.shuffle.partitions`, or the number of cores in a local session that leaves it unset.
    inputs: streaming or batch DataFrames that override the job's inputs, keyed by input name.
    sinks: catalog tables or topics that receive an output's writes, keyed by output name.
    after_batch: called with the batch id after its outputs are written, before Spark commits the batch.
    on_metrics: called with a name and values whenever the job reports metrics, which are also logged.
    """

    output_dir: str | None = None
    checkpoint_dir: str | None = None
    follow: bool = False
    freshness: timedelta = 10 * SECOND
    max_delay: timedelta | None = None
    final: bool | None = None
    files_per_batch: int | None = None
    state_partitions: int | None = None
    inputs: Mapping[str, DataFrame] = field(default_factory=dict)
    sinks: Mapping[str, Sink] = field(default_factory=dict)
    after_batch: Callable[[int], None] | None = None
    on_metrics: Callable[[str, dict[str, Any]], None] | None = None

    @property
    def is_final(self) -> bool:
        return not self.follow and (
            self.max_delay is None if self.final is None else self.final
        )


class Run:
    """The inputs, outputs and streaming queries of one job."""

    def __init__(
        self,
        spark: SparkSession,
        input_dir: str | None = None,
        options: RunOptions | None = None,
    ):
        self.spark = spark
        self.input_dir = input_dir
        self.options = options or RunOptions()
        self.output_dir = self.options.output_dir or new_work_dir(spark)
        self.checkpoint_dir = (
            self.options.checkpoint_dir or f"{self.output_dir}/_restart"
        )
        self._upstream: list[StreamingQuery] = []
        allow_duplicate_json_keys(spark)

    def bounded(self) -> Run:
        """Return a copy of this run with `follow` disabled, for a step that must terminate."""
        return Run(
            self.spark,
            self.input_dir,
            replace(self.options, output_dir=self.output_dir, follow=False),
        )

    def read(self, name: str) -> DataFrame:
        """Read the current contents of an input as a batch DataFrame."""
        if name in self.options.inputs and not self.options.inputs[name].isStreaming:
            return conform_to_schema(self.options.inputs[name], name)
        return read_input(self.spark, self.input_dir, name)

    def stream(self, name: str) -> DataFrame:
        if name in self.options.inputs:
            return conform_to_schema(self.options.inputs[name], name)
        path = input_path(self.input_dir, name)
        return stream_files(
            self.spark, path, SCHEMAS[name], self.options.files_per_batch
        )

    def watermarked(self, stream: DataFrame, time: str = "event_time") -> DataFrame:
        """Add the `event_clock` column for windowing and deduplication, with this run's watermark, if any."""
        stream = stream.withColumn(EVENT_CLOCK, to_zoned(time))
        if self.options.max_delay is None:
            return stream
        return stream.withWatermark(
            EVENT_CLOCK, f"{self.options.max_delay // MILLISECOND} milliseconds"
        )

    def path(self, name: str) -> str:
        return f"{self.output_dir}/{name}"

    def output(
        self, name: str, keys: Sequence[str] = (), **table_options
    ) -> Table | ParquetFolder:
        """Return an output table that upserts on `keys`, or an append-only Parquet folder if there are no keys."""
        if not keys:
            return ParquetFolder(
                self.spark, self.path(name), self.options.sinks.get(name)
            )
        return Table(
            self.spark,
            self.path(name),
            keys,
            sink=self.options.sinks.get(name),
            **table_options,
        )

    def snapshot(self, name: str) -> Table:
        """Return an output table that is overwritten in full."""
        return Table(self.spark, self.path(name), sink=self.options.sinks.get(name))

    def state(self, name: str, keys: Sequence[str] = (), **table_options) -> Table:
        """Return an internal state table, stored in the job's checkpoint directory."""
        return Table(
            self.spark,
            f"{self.checkpoint_dir}/tables/{name}",
            keys,
            retain=3,
            **table_options,
        )

    def publish(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite an output with `df` and return the stored rows."""
        table = self.snapshot(name)
        table.overwrite(df)
        return table.read()

    def report(self, name: str, metrics: dict[str, Any]) -> None:
        log.info("%s: %s", name, metrics)
        if self.options.on_metrics:
            self.options.on_metrics(name, metrics)

    def query_checkpoint(self, name: str = "main") -> str:
        return f"{self.checkpoint_dir}/{name}"

    def consume(
        self,
        stream: DataFrame,
        handler: Callable[[DataFrame, int], None],
        *,
        mode: str = "append",
        name: str = "main",
        state_partitions: int | None = None,
        settings: Mapping[str, str] | None = None,
    ) -> None:
        """Pass each micro-batch and its id to `handler`, until the input ends or the query is stopped."""

        def handle_and_notify(batch_df: DataFrame, batch_id: int) -> None:
            handler(batch_df, batch_id)
            if self.options.after_batch:
                self.options.after_batch(batch_id)

        writer = stream.writeStream.outputMode(mode).foreachBatch(handle_and_notify)
        with scoped_settings(self.spark, settings or {}):
            query = self.start(writer, name, state_partitions)
        self.wait(query)

    def maintain(
        self, name: str, aggregate_df: DataFrame, keys: Sequence[str]
    ) -> DataFrame:
        """Upsert a streaming aggregate into an output table, and return the table's rows."""
        table = self.output(name, keys)
        self.consume(aggregate_df, table.upsert, mode="update")
        return table.read_or_empty(aggregate_df.schema)

    def start(
        self,
        writer: DataStreamWriter,
        name: str = "main",
        state_partitions: int | None = None,
    ) -> StreamingQuery:
        """Start a query from its checkpoint, setting the trigger from the run options."""
        if self.options.follow:
            writer = writer.trigger(
                processingTime=f"{self.options.freshness // MILLISECOND} milliseconds"
            )
        else:
            writer = writer.trigger(availableNow=True)
        return self.launch(writer, name, state_partitions)

    def drain(self, writer: DataStreamWriter, name: str = "main") -> None:
        """Run a query whose source cannot report its end offset up front, as the `availableNow` trigger requires."""
        if self.options.follow:
            return self.wait(self.start(writer, name))
        query = self.launch(writer, name)
        try:
            query.processAllAvailable()
        finally:
            query.stop()

    @contextmanager
    def upstream(self, **writers: DataStreamWriter) -> Iterator[None]:
        """Run upstream queries to completion before the `with` block, or concurrently with it in `follow` mode."""
        queries = [self.start(writer, name) for name, writer in writers.items()]
        try:
            for query in queries:
                while not query.awaitTermination(1) and not (
                    self.options.follow and query.lastProgress
                ):
                    continue
            self._upstream = queries
            yield
        finally:
            self._upstream = []
            for query in queries:
                query.stop()

    def launch(
        self, writer: DataStreamWriter, name: str, state_partitions: int | None = None
    ) -> StreamingQuery:
        """Start a query from its checkpoint, using the trigger already set on `writer`."""
        defaults = dict(STREAM_DEFAULTS)
        if is_local(self.spark):
            defaults[_SHUFFLE_PARTITIONS_CONF] = str(
                self.spark.sparkContext.defaultParallelism
            )
            if Folder(self.spark, self.checkpoint_dir).uri().startswith("file:"):
                defaults |= _LOCAL_DISK_DEFAULTS
        settings = {
            key: value
            for key, value in defaults.items()
            if self.spark.conf.get(key, None) is None
        }
        if state_partitions := state_partitions or self.options.state_partitions:
            settings[_SHUFFLE_PARTITIONS_CONF] = str(state_partitions)
        checkpoint = self.query_checkpoint(name)
        start_markers = Folder(self.spark, self.path("_started"))
        if start_markers.exists(name) and not Folder(self.spark, checkpoint).exists():
            # Batch ids would restart at 0, and the outputs would treat the new batches as replays.
            raise RuntimeError(
                f"{self.output_dir} was written from a checkpoint that is not at {checkpoint}"
            )
        with scoped_settings(self.spark, settings):
            query = writer.option("checkpointLocation", checkpoint).start()
        start_markers.touch(name)
        return query

    def wait(self, query: StreamingQuery) -> None:
        """Block until the query terminates, reporting its observed metrics as batches complete."""
        last_reported_id, terminated = -1, False
        try:
            while not terminated:
                terminated = query.awaitTermination(1)
                for error in filter(
                    None,
                    (upstream_query.exception() for upstream_query in self._upstream),
                ):
                    raise error
                for progress in query.recentProgress:
                    if (
                        progress.batchId > last_reported_id
                        and "addBatch" in progress.durationMs
                    ):
                        last_reported_id = progress.batchId
                        self._report_progress(progress)
        finally:
            query.stop()

    def _report_progress(self, progress: StreamingQueryProgress) -> None:
        for name, metrics in progress.observedMetrics.items():
            self.report(name, {"batch_id": progress.batchId, **metrics.asDict()})
        if dropped_count := sum(
            operator.numRowsDroppedByWatermark for operator in progress.stateOperators
        ):
            self.report(
                "dropped_as_late", {"batch_id": progress.batchId, "rows": dropped_count}
            )
