"""Sinks that are readable without this library: Parquet directories and catalog tables."""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from typing import Protocol
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    count_if,
    lit,
    nullif,
    pmod,
    struct,
    to_json,
    when,
    xxhash64,
)

from millrace.functions.columns import quoted, sql_text
from millrace.operators.skew import broadcast_if_small, join_on_keys
from millrace.session import run_concurrently, materialize
from millrace.sources.storage import Folder

DELETED = "_deleted"
BATCH_ID = "batch_id"
SEGMENT = "table_segment"
_REWRITES_DIR = "/_rewrites/"
_SMALL_FILE_BYTES = 64 << 20
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

# The partition column values of one partition, as strings.
Partition = tuple[str | None, ...]


class Sink(Protocol):
    """The write interface for one output. The last write is replayed after a failure."""

    def append(self, rows: DataFrame, version: int) -> None:
        """Append the rows of one batch."""

    def upsert(self, changes: DataFrame, keys: Sequence[str]) -> None:
        """Apply `changes`, which has at most one row per key. Rows flagged `_deleted` delete their key."""

    def overwrite(self, rows: DataFrame) -> None:
        """Replace all existing rows."""


def force_evaluation(rows: DataFrame) -> None:
    """Evaluate a replayed batch with a no-op write so that the upstream streaming state is still committed."""
    rows.write.format("noop").mode("append").save()


class ParquetFolder:
    """An append-only output, partitioned by `batch_id` and directly readable with `spark.read.parquet`.

    Each batch is written to a hidden staging directory, moved into place, and forwarded to `sink` if one is set.
    """

    def __init__(self, spark: SparkSession, path: str, sink: Sink | None = None):
        self._spark = spark
        self._folder = Folder(spark, path)
        self._sink = sink
        self._schema = None

    def append(self, rows: DataFrame, version: int) -> None:
        batch_marker, self._schema = f"_batches/{version}", rows.schema
        if self._folder.exists(batch_marker):
            force_evaluation(rows)
        else:
            staging_dir = self._folder.reserve("_staged")
            rows.write.parquet(f"{self._folder.path}/{staging_dir}")
            self._folder.publish(batch_marker, staging_dir.encode())
        self._folder.move(
            self._folder.read(batch_marker).decode(), f"{BATCH_ID}={version}"
        )
        if self._sink:
            self._sink.append(self.written(version), version)

    def has_batches(self) -> bool:
        return self._folder.exists("_batches")

    def read(self) -> DataFrame:
        return self._scan("").drop(BATCH_ID)

    def before(self, version: int) -> DataFrame:
        return self._scan("").where(col(BATCH_ID) < version).drop(BATCH_ID)

    def written(self, version: int) -> DataFrame:
        """Read one batch back from storage to avoid recomputing it."""
        return self._scan(f"{BATCH_ID}={version}")

    def _scan(self, name: str) -> DataFrame:
        reader = (
            self._spark.read.schema(self._schema) if self._schema else self._spark.read
        )
        return reader.parquet(f"{self._folder.path}/{name}")


def catalog_table(spark: SparkSession, name: str) -> Sink:
    """Return the sink for an existing catalog table. Appends require the table to have a `batch_id` column."""
    if _describe_table(spark, name).get("provider") != "parquet":
        return MergeTable(spark, name)
    return (SegmentedTable if SEGMENT in spark.table(name).columns else ParquetTable)(
        spark, name
    )


def _describe_table(spark: SparkSession, name: str) -> dict[str, str]:
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {name}").collect()
    details = {row.col_name: row.data_type for row in rows}
    return {
        "provider": details.get("Provider", "").lower(),
        "location": details.get("Location", ""),
    }


@dataclass(frozen=True)
class MergeTable:
    """A sink for table formats with row-level updates, such as Iceberg or Delta. Requires the format's connector."""

    spark: SparkSession
    name: str

    def append(self, rows: DataFrame, version: int) -> None:
        rows.withColumn(BATCH_ID, lit(version)).writeTo(self.name).overwrite(
            col(BATCH_ID) == version
        )

    def upsert(self, changes: DataFrame, keys: Sequence[str]) -> None:
        statement = build_merge_statement(
            self.name, "{changes}", self.spark.table(self.name).columns, keys
        )
        changes.sparkSession.sql(statement, changes=changes)

    def overwrite(self, rows: DataFrame) -> None:
        rows.select(self.spark.table(self.name).columns).writeTo(self.name).overwrite(
            lit(True)
        )


def build_merge_statement(
    target: str, source: str, columns: Sequence[str], keys: Sequence[str]
) -> str:
    """Build an idempotent MERGE statement. `source` must have one row per key and a `_deleted` flag."""
    quoted_columns = list(map(quoted, columns))
    merge_condition = " AND ".join(
        f"t.{key} IS NOT DISTINCT FROM s.{key}" for key in map(quoted, keys)
    )
    updates = ", ".join(f"{name} = s.{name}" for name in quoted_columns)
    values = ", ".join(f"s.{name}" for name in quoted_columns)
    return f"""
        MERGE INTO {target} t USING {source} s ON {merge_condition}
        WHEN MATCHED AND s.{DELETED} THEN DELETE
        WHEN MATCHED THEN UPDATE SET {updates}
        WHEN NOT MATCHED AND NOT s.{DELETED} THEN INSERT ({", ".join(quoted_columns)}) VALUES ({values})"""


class ParquetTable:
    """A sink for a plain Parquet catalog table. Supports one writer at a time.

    A partition with only inserts gets one new file. A partition with updates or deletes, or one that would reach
    `compact_at` small files, is rewritten to a new directory and its catalog location is updated. Changes are atomic
    per partition, and files are never deleted. An unpartitioned table is treated as a single partition that is always
    fully rewritten, so only small tables should be left unpartitioned.
    """

    def __init__(self, spark: SparkSession, name: str, compact_at: int = 5):
        self._spark = spark
        self._name = name
        self._compact_at = compact_at
        self._rewrites = Folder(
            spark,
            _describe_table(spark, name)["location"].partition(_REWRITES_DIR)[0]
            + _REWRITES_DIR,
        )
        self.partition_by = [
            column.name
            for column in spark.catalog.listColumns(name)
            if column.isPartition
        ]

    def read(self) -> DataFrame:
        return self._spark.table(self._name)

    def append(self, rows: DataFrame, version: int) -> None:
        self.upsert(
            rows.withColumns({BATCH_ID: lit(version), DELETED: lit(False)}), [BATCH_ID]
        )

    def upsert(self, changes: DataFrame, keys: Sequence[str]) -> None:
        """Apply `changes`. Matching rows are found by scanning only the keys, with partition pruning where possible."""
        upserts_df = changes.where(~col(DELETED))
        partition_keys = [name for name in self.partition_by if name in keys]
        candidates_df = self.read().where(
            partition_filter(
                partition_keys, collect_partitions(changes, partition_keys)
            )
        )
        matched_partitions = collect_partitions(
            join_on_keys(candidates_df, changes.select(*keys), keys, "left_semi"),
            self.partition_by,
        )
        affected_partitions = (
            collect_partitions(upserts_df, self.partition_by) | matched_partitions
        )
        append_dirs = self._with_room(
            {
                values: encoded
                for values, encoded in affected_partitions.items()
                if values not in matched_partitions
            }
        )
        rewrite_partitions = {
            values: encoded
            for values, encoded in affected_partitions.items()
            if values not in append_dirs
        }
        existing_df = self.read().where(
            partition_filter(self.partition_by, rewrite_partitions)
        )
        unchanged_df = join_on_keys(
            existing_df, changes.select(*keys).distinct(), keys, "left_anti"
        )
        if affected_partitions:
            merged_df = unchanged_df.union(
                upserts_df.select(unchanged_df.columns)
            ).hint("rebalance", *self.partition_by)
            self.replace(merged_df, rewrite_partitions, append_dirs)

    def overwrite(self, rows: DataFrame) -> None:
        self.replace(
            rows.hint("rebalance", *self.partition_by),
            collect_partitions(self.read(), self.partition_by),
        )

    def replace(
        self,
        rows: DataFrame,
        partitions: Iterable[Partition] = (),
        append_dirs: Mapping[Partition, str] | None = None,
    ) -> None:
        """Overwrite the partitions present in `rows`, and empty any of `partitions` that receive no rows.

        Rows for the partitions in `append_dirs` are appended to the given directories instead.
        """
        staging_dir = Folder(
            self._spark, f"{self._rewrites.path}/{self._rewrites.reserve('rows')}"
        )
        columns = [
            col(quoted(field.name)).cast(field.dataType) for field in self.read().schema
        ]
        rows.select(columns).write.partitionBy(*self.partition_by).parquet(
            staging_dir.path
        )
        if not self.partition_by:
            self._spark.sql(
                f"ALTER TABLE {self._name} SET LOCATION {sql_text(staging_dir.path)}"
            )
            return
        staging_dir.touch("empty/_SUCCESS")
        partition_dirs = dict.fromkeys(partitions, "empty")
        partition_dirs |= {
            _parse_partition_path(name): name
            for name in staging_dir.partition_folders(len(self.partition_by))
        }
        for values, target_dir in (append_dirs or {}).items():
            staging_dir.hand_over(partition_dirs.pop(values), target_dir)
        self._spark.catalog.refreshTable(self._name)
        existing_partitions = {
            _parse_partition_path(name)
            for (name,) in self._spark.sql(f"SHOW PARTITIONS {self._name}").collect()
        }

        def build_location_clause(values: Partition, keyword: str) -> str:
            literals = [
                "NULL" if value is None else sql_text(value) for value in values
            ]
            spec = ", ".join(
                f"{quoted(name)} = {value}"
                for name, value in zip(self.partition_by, literals)
            )
            return f"PARTITION ({spec}) {keyword} {sql_text(f'{staging_dir.path}/{partition_dirs[values]}')}"

        actions = [
            build_location_clause(values, "SET LOCATION")
            for values in partition_dirs.keys() & existing_partitions
        ]
        if add_clauses := [
            build_location_clause(values, "LOCATION")
            for values in partition_dirs.keys() - existing_partitions
            if partition_dirs[values] != "empty"
        ]:
            actions.append(f"ADD {' '.join(add_clauses)}")
        run_concurrently(
            *[
                partial(self._spark.sql, f"ALTER TABLE {self._name} {action}")
                for action in actions
            ]
        )

    def _with_room(self, partitions: Mapping[Partition, str]) -> dict[Partition, str]:
        """Return the directories of non-empty `partitions` that can accept another small file without compaction."""
        if not (self.partition_by and partitions):
            return {}
        existing_df = self.read().where(partition_filter(self.partition_by, partitions))
        files_df = existing_df.select(
            _partition_to_json(self.partition_by).alias("part"),
            "_metadata.file_path",
            "_metadata.file_size",
        )
        small_file_count = count_if(col("file_size") < _SMALL_FILE_BYTES)
        partition_stats = (
            files_df.distinct()
            .groupBy("part")
            .agg(small_file_count, F.max("file_path"))
            .collect()
        )
        return {
            tuple(json.loads(values)): unquote(path.rpartition("/")[0])
            for values, count, path in partition_stats
            if count + 1 < self._compact_at
        }


class SegmentedTable(ParquetTable):
    """A `ParquetTable` whose last partition column is an automatically assigned integer `table_segment`.

    Inserted and updated rows go to the latest segment of their partition, which rolls over after `segment_rows`
    rows. Compaction rewrites only that segment, and an update or delete rewrites only the segment that held the row,
    so write amplification does not grow with partition size.
    """

    def __init__(
        self,
        spark: SparkSession,
        name: str,
        compact_at: int = 5,
        segment_rows: int = 5_000_000,
    ):
        super().__init__(spark, name, compact_at)
        if self.partition_by[-1:] != [SEGMENT]:
            raise ValueError(f"the last partition column of {name} must be {SEGMENT}")
        self._segment_rows = segment_rows

    def upsert(self, changes: DataFrame, keys: Sequence[str]) -> None:
        parent_columns = self.partition_by[:-1]
        super().upsert(
            self._placed(
                changes,
                self.read().where(
                    partition_filter(
                        parent_columns, collect_partitions(changes, parent_columns)
                    )
                ),
            ),
            keys,
        )

    def overwrite(self, rows: DataFrame) -> None:
        super().overwrite(self._placed(rows, self.read().limit(0)))

    def _placed(self, rows: DataFrame, existing_df: DataFrame) -> DataFrame:
        """Assign `rows` to their partition's open segment, hashing them across several if they exceed one segment."""
        partition_key = _partition_to_json(self.partition_by[:-1]).alias("_part")
        row_count = F.count("*")
        segment_status_df = existing_df.groupBy(partition_key, SEGMENT).agg(
            (row_count >= self._segment_rows).cast("int").alias("_is_full")
        )
        open_segments_df = segment_status_df.groupBy("_part").agg(
            F.max(col(SEGMENT) + col("_is_full")).alias("_first")
        )
        segment_counts_df = rows.groupBy(partition_key).agg(
            ceil(row_count / self._segment_rows).alias("_needed")
        )
        allocation_df = broadcast_if_small(
            materialize(
                segment_counts_df.join(open_segments_df, "_part", "left").fillna(0)
            )
        )
        row_json = to_json(struct(*map(quoted, rows.columns)))
        segment = col("_first") + when(
            col("_needed") > 1, pmod(xxhash64(row_json), "_needed")
        ).otherwise(0)
        return (
            rows.select("*", partition_key)
            .join(allocation_df, "_part")
            .withColumn(SEGMENT, segment)
            .drop(*allocation_df.columns)
        )


def collect_partitions(rows: DataFrame, columns: Sequence[str]) -> dict[Partition, str]:
    """Map each distinct partition to its JSON encoding. Collects no more values than a catalog is expected to hold."""
    return {
        tuple(json.loads(values)): values
        for (values,) in rows.select(_partition_to_json(columns)).distinct().collect()
    }


def partition_filter(
    columns: Sequence[str], partitions: Mapping[Partition, str]
) -> Column:
    """Build a predicate that prunes a scan to the given partitions."""
    return _partition_to_json(columns).isin(list(partitions.values()))


def _partition_to_json(columns: Sequence[str]) -> Column:
    """Encode partition values as a JSON array. Empty strings become null, as in Spark's partitioned writes."""
    values = [nullif(col(quoted(name)).cast("string"), lit("")) for name in columns]
    return to_json(array(*values).cast("array<string>"))


def _parse_partition_path(partition_path: str) -> Partition:
    values = [unquote(level.partition("=")[2]) for level in partition_path.split("/")]
    return tuple(None if value == _NULL_PARTITION else value for value in values)
