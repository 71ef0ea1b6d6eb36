"""Register inputs and outputs in the Spark catalog so they can be queried with SQL."""

from __future__ import annotations

import hashlib
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from millrace.functions.columns import quoted, sql_text
from millrace.sources.sinks import DELETED
from millrace.sources.table import BATCH, Table


class Database:
    """A catalog database of external tables; dropping a table never deletes its data files."""

    def __init__(self, spark: SparkSession, location: str, name: str | None = None):
        """Create the database if needed. The default name derives from `location`, so resumed jobs reuse it."""
        self._spark = spark
        self.name = (
            name or f"millrace_{hashlib.sha256(location.encode()).hexdigest()[:12]}"
        )
        spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {quoted(self.name)} LOCATION {sql_text(location)}"
        )

    def qualified(self, table: str) -> str:
        return f"{quoted(self.name)}.{quoted(table)}"

    def declare(
        self, table: str, path: str, schema: str, partition_by: Sequence[str] = ()
    ) -> str:
        """Register the Parquet files at `path` as an external table. Partitions are not visible until added."""
        partition_clause = (
            f"PARTITIONED BY ({', '.join(map(quoted, partition_by))})"
            if partition_by
            else ""
        )
        name = self.qualified(table)
        self._spark.sql(
            f"CREATE TABLE IF NOT EXISTS {name} ({schema}) USING parquet {partition_clause} LOCATION {sql_text(path)}"
        )
        return name

    def stream(self, table: str, files_per_batch: int | None = None) -> DataFrame:
        reader = self._spark.readStream
        return (
            reader.option("maxFilesPerTrigger", files_per_batch)
            if files_per_batch
            else reader
        ).table(self.qualified(table))

    def add_partitions(
        self, table: str, partitions: Mapping[str, Mapping[str, str]]
    ) -> None:
        """Register partitions, given as a mapping from directory path to partition values."""
        clauses = []
        for path, values in partitions.items():
            spec = ", ".join(
                f"{quoted(name)} = {sql_text(value)}" for name, value in values.items()
            )
            clauses.append(f"PARTITION ({spec}) LOCATION {sql_text(path)}")
        if clauses:
            self._spark.sql(
                f"ALTER TABLE {self.qualified(table)} ADD IF NOT EXISTS {' '.join(clauses)}"
            )

    def expose(self, name: str, table: Table) -> str:
        """Create or replace the view `name` over the table's latest snapshot. Call again after each commit."""
        commit = table.commit()
        schema = StructType.fromJson(commit.schema).toNullable()
        batches = [folder.partition("=")[2] for folder in commit.folders]
        files_table = self.declare(
            f"{name}_files",
            table.path,
            f"{schema.toDDL()}, {DELETED} boolean, {BATCH} string",
            [BATCH],
        )
        self.add_partitions(
            f"{name}_files",
            {f"{table.path}/{BATCH}={batch}": {BATCH: batch} for batch in batches},
        )
        query = f"SELECT * FROM {files_table} WHERE {BATCH} IN ({', '.join(map(sql_text, batches))})"
        if table.keys:
            ranked_query = f"SELECT *, {table.age_sql} AS _age FROM ({query})"
            query = f"SELECT * FROM ({ranked_query}) WHERE _age = 1 AND {DELETED} IS NOT TRUE"
        columns = ", ".join(map(quoted, schema.names))
        self._spark.sql(
            f"CREATE OR REPLACE VIEW {self.qualified(name)} AS SELECT {columns} FROM ({query})"
        )
        return self.qualified(name)
