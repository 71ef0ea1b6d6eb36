"""Readers for the input tables, each stored as a Parquet file or directory named `<name>.parquet`."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from millrace.sources.schemas import SCHEMAS
from millrace.sources.storage import Folder


def input_path(input_dir: str, name: str) -> str:
    return f"{input_dir.rstrip('/')}/{name}.parquet"


def read_input(spark: SparkSession, input_dir: str, name: str) -> DataFrame:
    return spark.read.schema(SCHEMAS[name]).parquet(input_path(input_dir, name))


def conform_to_schema(df: DataFrame, name: str) -> DataFrame:
    """Cast a batch or streaming DataFrame to the schema of input `name`, filling missing columns with null."""
    columns = {column: col(column) for column in df.columns}
    schema = StructType.fromDDL(SCHEMAS[name])
    return df.select(
        *[
            columns.get(field.name, lit(None)).cast(field.dataType).alias(field.name)
            for field in schema
        ]
    )


def stream_files(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream a Parquet file or directory, including files added to the directory later."""
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(streamable_path(spark, path))


def streamable_path(spark: SparkSession, path: str) -> str:
    """Convert a single-file path to a glob pattern, since Spark only streams directories and globs."""
    parent, separator, name = path.rpartition("/")
    return f"{parent}{separator}{{{name}}}" if Folder(spark, path).is_file() else path
