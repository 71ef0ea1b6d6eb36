"""Small-file compaction for partitioned Parquet tables."""

from __future__ import annotations

from contextlib import AbstractContextManager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, count_if, pmod, xxhash64

from millrace.operators.skew import broadcast_if_small, join_on_keys
from millrace.session import materialize, scoped_settings
from millrace.sources.sinks import ParquetTable, partition_filter, collect_partitions

_MAX_OPEN_FILES = 16


def compact(
    table: ParquetTable, min_files: int = 5, target_bytes: int = 512 * 2**20
) -> DataFrame:
    """Compact each partition that has at least `min_files` files smaller than `target_bytes`.

    New files only become visible once fully written, so an interrupted run is safe to retry.
    Returns one row per partition with its `files_before` count and a `compacted` flag.
    """
    partition_cols = table.partition_by
    plan_df = materialize(
        list_data_files(table)
        .groupBy(*partition_cols)
        .agg(
            count("*").alias("files_before"),
            (count_if(col("file_size") < target_bytes) >= min_files).alias("compacted"),
            ceil(F.sum("file_size") / target_bytes).alias("_pieces"),
        )
    )
    eligible_df = plan_df.where("compacted").select(*partition_cols, "_pieces")
    if num_output_files := eligible_df.agg(F.sum("_pieces")).first()[0]:
        df = table.read().where(
            partition_filter(
                partition_cols, collect_partitions(eligible_df, partition_cols)
            )
        )
        df = df.withColumn(
            "_lot", xxhash64("_metadata.file_name", "_metadata.row_index")
        )
        df = join_on_keys(df, broadcast_if_small(eligible_df), partition_cols)
        with unsorted_writes(df.sparkSession):
            # Over-partition so that two planned output files rarely hash to the same task.
            table.replace(
                df.repartition(
                    4 * num_output_files, *partition_cols, pmod("_lot", "_pieces")
                )
            )
    return plan_df.drop("_pieces")


def unsorted_writes(spark: SparkSession) -> AbstractContextManager[None]:
    """Enable concurrent output writers in the block, so a task writing to a few partitions streams rows to each.

    Otherwise the task first sorts all its rows by partition, uncompressed, which takes many times the output size.
    """
    return scoped_settings(
        spark, {"spark.sql.maxConcurrentOutputFileWriters": str(_MAX_OPEN_FILES)}
    )


def list_data_files(table: ParquetTable) -> DataFrame:
    """Return the partition values, `file_path` and `file_size` of each active, non-empty data file."""
    first_rows_df = table.read().where("_metadata.row_index = 0")
    return first_rows_df.select(
        *table.partition_by, "_metadata.file_path", "_metadata.file_size"
    )
