"""A partitioned queue on shared storage, serving as a reference connector for Spark's Python Data Source API.

The source is replayable: its offset is the last `log_offset` read from each split. The sink stages
files from the executors and publishes each batch with a single commit file.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import chain

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import concat_ws, md5
from pyspark.sql.datasource import (
    DataSource,
    DataSourceStreamArrowWriter,
    DataSourceStreamReader,
    InputPartition,
    WriterCommitMessage,
)
from pyspark.sql.types import StructType

from millrace.sources.schemas import SCHEMAS
from millrace.sources.storage import Folder

QUEUE_FORMAT = "millrace_queue"


def enqueue(records_df: DataFrame, queue_dir: str) -> None:
    """Append broker records to a queue. Within each split, new offsets must exceed the existing ones."""
    queue = Folder(records_df.sparkSession, queue_dir)
    split = concat_ws("-", md5("topic"), "partition_no").alias("split")
    sorted_df = (
        records_df.select("*", split)
        .repartitionByRange("split", "log_offset")
        .sortWithinPartitions("split", "log_offset")
    )
    sorted_df.write.partitionBy("split").parquet(
        f"{queue.path}/{queue.reserve('segments')}"
    )


def read_committed(spark: SparkSession, sink_dir: str) -> DataFrame:
    """Read the sink's committed records, ignoring uncommitted staged files."""
    sink = Folder(spark, sink_dir)
    commits = [
        json.loads(sink.read(f"commits/{name}"))
        for name in sink.names("commits")
        if name.endswith(".json")
    ]
    paths = [f"{sink.path}/staged/{name}" for name in chain.from_iterable(commits)]
    return spark.read.schema(SCHEMAS["topic_records"]).parquet(*paths)


class QueueDataSource(DataSource):
    @classmethod
    def name(cls) -> str:
        return QUEUE_FORMAT

    def schema(self) -> str:
        return SCHEMAS["topic_records"]

    def streamReader(self, schema: StructType) -> QueueReader:
        return QueueReader(self.options["path"], schema.names)

    def streamWriter(self, schema: StructType, overwrite: bool) -> StagingWriter:
        return StagingWriter(self.options["path"])


@dataclass
class RowGroupPartition(InputPartition):
    """An input partition covering offsets `first` to `last` (inclusive) in one row group of a segment file."""

    split: str
    path: str
    row_group: int
    first: int
    last: int


class QueueReader(DataSourceStreamReader):
    """Plans one task per row group, so that even a single large split is read in parallel."""

    def __init__(self, queue_dir: str, columns: Sequence[str]):
        self._storage, self._root = fs.FileSystem.from_uri(queue_dir)
        self._columns = list(columns)
        self._known: dict[str, list[RowGroupPartition]] = {}

    def initialOffset(self) -> dict:
        return {}

    def latestOffset(self) -> dict:
        return {
            group.split: group.last
            for group in sorted(
                self._chunks(), key=lambda group: (group.split, group.last)
            )
        }

    def partitions(self, start: dict, end: dict) -> list[RowGroupPartition]:
        input_partitions = []
        for group in self._chunks():
            first = max(group.first, start.get(group.split, group.first - 1) + 1)
            last = min(group.last, end.get(group.split, first - 1))
            if first <= last:
                input_partitions.append(
                    RowGroupPartition(
                        group.split, group.path, group.row_group, first, last
                    )
                )
        return input_partitions

    def read(self, partition: RowGroupPartition) -> Iterator[pa.RecordBatch]:
        offset_filter = (pc.field("log_offset") >= partition.first) & (
            pc.field("log_offset") <= partition.last
        )
        with pq.ParquetFile(partition.path, filesystem=self._storage) as segment:
            for batch in segment.iter_batches(
                row_groups=[partition.row_group], columns=self._columns
            ):
                yield from pa.table(batch).filter(offset_filter).to_batches()

    def _chunks(self) -> list[RowGroupPartition]:
        """List the row groups of all fully written segments. Results are cached, so each footer is read once."""
        for folder in self._storage.get_file_info(
            fs.FileSelector(self._root, allow_not_found=True)
        ):
            if (
                folder.path not in self._known
                and self._storage.get_file_info(f"{folder.path}/_SUCCESS").is_file
            ):
                files = self._storage.get_file_info(
                    fs.FileSelector(folder.path, recursive=True)
                )
                segment_paths = [
                    file.path for file in files if file.extension == "parquet"
                ]
                self._known[folder.path] = list(
                    chain.from_iterable(map(self._describe, segment_paths))
                )
        return list(chain.from_iterable(self._known.values()))

    def _describe(self, path: str) -> Iterator[RowGroupPartition]:
        footer = pq.read_metadata(path, filesystem=self._storage)
        for index in range(footer.num_row_groups):
            offset_stats = (
                footer.row_group(index)
                .column(footer.schema.names.index("log_offset"))
                .statistics
            )
            yield RowGroupPartition(
                path.split("/")[-2], path, index, offset_stats.min, offset_stats.max
            )


@dataclass
class StagedFileMessage(WriterCommitMessage):
    file_name: str | None


class StagingWriter(DataSourceStreamArrowWriter):
    def __init__(self, sink_dir: str):
        self._storage, self._root = fs.FileSystem.from_uri(sink_dir)

    def write(self, iterator: Iterator[pa.RecordBatch]) -> StagedFileMessage:
        first_batch = next(iterator, None)
        if first_batch is None:
            return StagedFileMessage(None)
        name = f"{uuid.uuid4().hex}.parquet"
        self._storage.create_dir(f"{self._root}/staged")
        with pq.ParquetWriter(
            f"{self._root}/staged/{name}", first_batch.schema, filesystem=self._storage
        ) as writer:
            for batch in chain([first_batch], iterator):
                writer.write_batch(batch)
        return StagedFileMessage(name)

    def commit(self, messages: list[StagedFileMessage | None], batchId: int) -> None:
        if self._committed(batchId) is not None:
            self.abort(messages, batchId)
            return
        temp_path = f"{self._root}/commits/{uuid.uuid4().hex}.draft"
        self._storage.create_dir(f"{self._root}/commits")
        with self._storage.open_output_stream(temp_path) as file:
            file.write(json.dumps(_file_names(messages)).encode())
        self._storage.move(temp_path, self._commit_path(batchId))

    def abort(self, messages: list[StagedFileMessage | None], batchId: int) -> None:
        """Delete the files staged by this attempt, unless they were committed."""
        for name in set(_file_names(messages)) - set(self._committed(batchId) or ()):
            self._storage.delete_file(f"{self._root}/staged/{name}")

    def _commit_path(self, batch_id: int) -> str:
        return f"{self._root}/commits/{batch_id:012d}.json"

    def _committed(self, batch_id: int) -> list[str] | None:
        if not self._storage.get_file_info(self._commit_path(batch_id)).is_file:
            return None
        with self._storage.open_input_stream(self._commit_path(batch_id)) as file:
            return json.loads(file.read())


def _file_names(messages: list[StagedFileMessage | None]) -> list[str]:
    return [message.file_name for message in messages if message and message.file_name]
