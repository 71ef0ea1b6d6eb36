"""Stores that support physical deletion of rows: Parquet tables and the checkpointed state of a streaming count.

A store is a directory of generations. Erasure writes a new generation, updates the pointer and deletes the old one.
The library only deletes files written in the same run, so generations from earlier runs must be deleted by the
store's owner. `superseded` lists them until then.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, isnotnull

from millrace.sources.inputs import stream_files
from millrace.sources.sinks import BATCH_ID, ParquetFolder
from millrace.sources.storage import Folder
from millrace.streaming.run import Run, RunOptions
from millrace.streaming.saved_state import read_aggregation_state

_POINTERS = "_current"
_GENERATION = "generation"
_ATTEMPTS = "_attempts"


class ParquetStore:
    """A table in which `user_col` identifies each row's user. `location` is a plain Parquet directory."""

    def __init__(self, spark: SparkSession, path: str, user_col: str = "user_id"):
        self.spark, self.user = spark, user_col
        self._folder = Folder(spark, path)

    @property
    def location(self) -> str:
        if (current_generation := self._current()) is None:
            raise LookupError(f"nothing has been stored at {self._folder.path}")
        return f"{self._folder.path}/{current_generation}"

    def read(self) -> DataFrame:
        return self.spark.read.parquet(self.location)

    def replace(self, rows: DataFrame) -> None:
        """Replace the store's contents with `rows`. Readers see the old data until the write completes."""
        old_generation = self._current()
        new_generation = self._folder.reserve(_GENERATION)
        self._write(rows, f"{self._folder.path}/{new_generation}")
        self._folder.publish(
            f"{_POINTERS}/{len(self._folder.names(_POINTERS)):012d}",
            new_generation.encode(),
        )
        self._folder.discard(old_generation)

    def superseded(self) -> list[str]:
        """Return the paths of all non-current generations, which may still contain erased rows."""
        generations = {
            name for name in self._folder.names() if name.startswith(_GENERATION)
        }
        return [
            f"{self._folder.path}/{name}"
            for name in sorted(generations - {self._current()})
        ]

    def _current(self) -> str | None:
        pointers = list(filter(str.isdigit, self._folder.names(_POINTERS)))
        return (
            self._folder.read(f"{_POINTERS}/{pointers[-1]}").decode()
            if pointers
            else None
        )

    def _write(self, rows: DataFrame, location: str) -> None:
        rows.write.parquet(location)


class CheckpointedCounts(ParquetStore):
    """The state of a job that counts the rows of `stream_df` per user, as `row_count`.

    Spark's state store retains deleted keys in older files, so erasure requires a new checkpoint. To preserve the
    source offsets, the job is split into two queries. The first checkpoints only offsets and writes per-batch counts
    to the current generation's `inbox` directory. The second sums them and is checkpointed in that generation.
    """

    def __init__(self, stream_df: DataFrame, path: str, user_col: str = "user_id"):
        super().__init__(stream_df.sparkSession, path, user_col)
        self._users = stream_df.where(isnotnull(user_col)).select(user_col)
        self._schema = self._users.schema.toNullable().add("row_count", "long")
        self._reader = Run(self.spark, options=RunOptions(path))

    def resume(self) -> None:
        """Resume from the checkpoint and count the rows that have arrived since the last run."""
        if self._current() is None:
            self.replace(self.spark.createDataFrame([], self._schema))
        inbox = ParquetFolder(self.spark, f"{self.location}/inbox")
        attempt = len(self._folder.names(_ATTEMPTS))
        self._folder.touch(f"{_ATTEMPTS}/{attempt:012d}")

        def write_batch_counts(batch_df: DataFrame, batch_id: int) -> None:
            inbox.append(
                batch_df.groupBy(self.user).agg(count("*").alias("row_count")), batch_id
            )

        self._reader.consume(self._users, write_batch_counts)
        self._add_up(self.location)
        self._folder.touch(f"{_ATTEMPTS}/{attempt:012d}.done")

    def read(self) -> DataFrame:
        return read_aggregation_state(
            self.spark, self._adder(self.location).query_checkpoint(), ["row_count"]
        )

    def _write(self, rows: DataFrame, location: str) -> None:
        if any(map(str.isdigit, self._folder.names(_ATTEMPTS)[-1:])):
            raise RuntimeError(
                "the job was interrupted with counts that are not yet in its state; resume it first"
            )
        ParquetFolder(self.spark, f"{location}/inbox").append(rows, -1)
        self._add_up(location)

    def _adder(self, location: str) -> Run:
        return Run(self.spark, options=RunOptions(location))

    def _add_up(self, location: str) -> None:
        run = self._adder(location)
        counts_df = stream_files(
            self.spark, f"{location}/inbox/{BATCH_ID}=*", self._schema
        )
        run.wait(
            run.start(
                counts_df.groupBy(self.user)
                .sum("row_count")
                .writeStream.outputMode("update")
                .format("noop")
            )
        )
