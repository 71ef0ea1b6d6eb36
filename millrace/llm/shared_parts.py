"""Read-only arrays shared by all tasks, built from a table that may be too large to broadcast."""

from __future__ import annotations

import uuid
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.fs
from pyspark import SparkFiles
from pyspark.sql import DataFrame

from millrace.llm.batches import to_list_array, sizes_to_offsets, cache_per_worker
from millrace.session import new_work_dir
from millrace.sources.storage import Folder

NamedArrays = dict[str, np.ndarray]
PartitionLoader = Callable[[], dict[int, NamedArrays]]


def share_partitions(
    df: DataFrame, num_partitions: int, build_arrays: Callable[[pa.Table], NamedArrays]
) -> PartitionLoader:
    """Return a loader that tasks call to get the numeric arrays produced by `build_arrays` for each partition.

    The `part` column holds zero-based partition IDs, and the caller must bound partition size. Empty partitions are
    omitted. A single partition is broadcast. Otherwise, each is built by one task and written to the session's
    shared directory, which Arrow must be able to open. Every executor, including replacements, fetches the files
    once, and its workers memory-map the same pages.
    """
    spark = df.sparkSession
    if num_partitions == 1:
        return cache_per_worker(
            spark,
            lambda partition: {0: build_arrays(partition)} if len(partition) else {},
            df.toArrow(),
        )

    work_dir = new_work_dir(spark)
    uri = Folder(spark, work_dir).uri()

    def write_partition(partition: pa.Table) -> pa.Table:
        return pa.table(
            {
                "part": partition["part"][:1],
                "name": [_write(build_arrays(partition), uri)],
            }
        )

    manifest = (
        df.repartitionById(num_partitions, "part")
        .groupBy("part")
        .applyInArrow(write_partition, "part int, name string")
    )
    file_names = dict(manifest.collect())
    for name in file_names.values():
        spark.sparkContext.addFile(f"{work_dir}/{name}")
    return cache_per_worker(
        spark,
        lambda files: {
            partition_id: _memory_map_arrays(name)
            for partition_id, name in files.items()
        },
        file_names,
    )


def _write(arrays: NamedArrays, uri: str) -> str:
    """Write the arrays to an Arrow IPC file under `uri` and return the file name.

    Each attempt uses a unique name, so a failed attempt may leave an orphaned file but never a corrupt partition.
    """
    batch = pa.record_batch(
        {
            name: to_list_array(values, sizes_to_offsets([len(values)]))
            for name, values in arrays.items()
        }
    )
    filesystem, root = pyarrow.fs.FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))
    filesystem.create_dir(root)
    name = f"part-{uuid.uuid4().hex}.arrow"
    with filesystem.open_output_stream(f"{root}/{name}") as stream, pa.ipc.new_file(
        stream, batch.schema
    ) as writer:
        writer.write_batch(batch)
    return name


def _memory_map_arrays(name: str) -> NamedArrays:
    batch = pa.ipc.open_file(pa.memory_map(SparkFiles.get(name))).get_batch(0)
    return {column: batch[column].values.to_numpy() for column in batch.column_names}
