"""Keyed state for the DataFrame steps of a stream, backed by Spark's state store.

A step running inside `foreachBatch` can split a hot key across many tasks, but has no state of its own, and state
in Parquet would have to be scanned by every batch. Instead, a second query keeps each key's latest row as a streaming
aggregate. The step sends it the keys it needs, and update mode emits only the rows for those keys.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, first, lit, max_by, struct, when
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from millrace.operators.skew import join_on_keys
from millrace.sources.inputs import stream_files
from millrace.sources.sinks import DELETED
from millrace.sources.storage import Folder
from millrace.sources.table import Table
from millrace.streaming.run import Run
from millrace.streaming.saved_state import read_aggregation_state


class KeyedState:
    """State with one row per key. For each version, including replays, a step looks up its keys and then upserts once.

    Use it as a context manager to stop its query on exit. Upserts are also written to `output`, if provided.
    """

    def __init__(
        self, run: Run, name: str, keys: Sequence[str], output: Table | None = None
    ):
        self.keys = list(keys)
        self._run = run
        self._name = f"{name}_state"
        self._output = output
        self._folder = Folder(run.spark, f"{run.checkpoint_dir}/exchange/{name}")
        self._query: StreamingQuery | None = None
        self._made: dict[str, int] = {}
        self._answers = ""

    def __enter__(self) -> KeyedState:
        return self

    def __exit__(self, *_) -> None:
        if self._query:
            self._query.stop()

    def look_up(self, df: DataFrame, version: int) -> DataFrame | None:
        """Return the rows stored before `version` for the keys in `df`, or None if there is no earlier upsert.

        An upsert is applied to the store only on the next version's lookup, once it can no longer be replayed.
        """
        if (
            previous_version := max(
                (v for v in self._upserts() if v < version), default=None
            )
        ) is None:
            return None
        changes_df = self.written(previous_version)
        row_struct = when(
            ~col(DELETED), struct(*changes_df.drop(*self.keys, DELETED).columns)
        )
        changes_df = changes_df.select(
            *self.keys,
            lit(previous_version).cast("long").alias("_version"),
            row_struct.alias("_row"),
        )
        combined_df = changes_df.unionByName(
            df.select(*self.keys, lit(True).alias("_asked")), allowMissingColumns=True
        )
        aggregates = [
            first(name, ignorenulls=True).alias(name)
            for name in ("_version", "_row", "_asked")
        ]
        request_df = combined_df.groupBy(*self.keys).agg(*aggregates)

        self._discard_before(previous_version)
        self._answers, request_path = self._new_folder(
            "answers", version
        ), self._new_folder("request", version)
        request_df.write.parquet(request_path)
        self._query = self._query or self._start(request_df.schema.toNullable())
        # Wait twice: the first call may return based on a file listing that started before the request was written.
        for _ in range(2):
            self._query.processAllAvailable()

        reader = self._run.spark.read.schema(request_df.schema)
        response_df = (
            reader.parquet(self._answers)
            .where("_row IS NOT NULL")
            .dropDuplicates(self.keys)
        )
        requested_keys_df = (
            reader.parquet(request_path).where("_asked").select(*self.keys)
        )
        return join_on_keys(
            response_df, requested_keys_df, self.keys, "left_semi"
        ).select(*self.keys, "_row.*")

    def scan(self) -> DataFrame:
        """Return all rows as of the last lookup, for the rare step that does not know which keys it needs."""
        stored_df = read_aggregation_state(
            self._run.spark, self._run.query_checkpoint(self._name), ["_row", None]
        )
        return stored_df.where("_row IS NOT NULL").select(*self.keys, "_row.*")

    def upsert(
        self,
        df: DataFrame,
        version: int,
        notes: Mapping | None = None,
        *,
        delete_where: Column | None = None,
    ) -> None:
        """Upsert `df`, which must have at most one row per key. Rows matching `delete_where` become tombstones."""
        if version not in self._upserts():
            is_deleted = (
                lit(False) if delete_where is None else delete_where.eqNullSafe(True)
            )
            df.withColumn(DELETED, is_deleted).write.parquet(
                path := self._new_folder("upsert", version)
            )
            Folder(self._run.spark, path).touch("_complete")
        if self._output:
            self._output.upsert(self.written(version), version, notes)

    def written(self, version: int) -> DataFrame:
        """Read back the rows upserted by the current or previous version, to avoid recomputing them."""
        return self._run.spark.read.parquet(
            f"{self._folder.path}/{self._upserts()[version]}"
        )

    def _start(self, schema: StructType) -> StreamingQuery:
        requests_df = stream_files(
            self._run.spark, f"{self._folder.path}/request-*", schema
        )
        latest_df = requests_df.groupBy(*self.keys).agg(
            max_by("_row", "_version").alias("_row")
        )
        writer = latest_df.writeStream.outputMode("update").trigger(
            processingTime="50 milliseconds"
        )
        response_writer = writer.foreachBatch(
            lambda batch_df, _: batch_df.write.mode("append").parquet(self._answers)
        )
        return self._run.launch(response_writer, self._name)

    def _upserts(self) -> dict[int, str]:
        names = [name for name in self._folder.names() if name.startswith("upsert-")]
        return {
            int(name.split("-")[1]): name
            for name in names
            if self._folder.exists(f"{name}/_complete")
        }

    def _new_folder(self, kind: str, version: int) -> str:
        name = self._folder.reserve(f"{kind}-{version}")
        self._made[name] = version
        return f"{self._folder.path}/{name}"

    def _discard_before(self, version: int) -> None:
        for name in [
            name
            for name, folder_version in self._made.items()
            if folder_version < version
        ]:
            self._folder.discard(name)
            del self._made[name]
