"""Read and write Parquet, ORC, JSON Lines and CSV with options that ensure lossless round trips."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

_TIMESTAMP_OPTIONS = {
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}
# RFC 4180 with whitespace preserved. Null is written as an empty field, and an empty string as "".
_CSV_OPTIONS = {
    **_TIMESTAMP_OPTIONS,
    "header": "true",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
FORMAT_OPTIONS = {
    "parquet": {},
    "orc": {},
    "json": _TIMESTAMP_OPTIONS,
    "csv": _CSV_OPTIONS,
}


def write_files(df: DataFrame, path: str, file_format: str) -> None:
    """Write `df` to a directory that must not already exist."""
    df.write.format(file_format).options(**FORMAT_OPTIONS[file_format]).save(path)


def read_files(
    spark: SparkSession, path: str, file_format: str, schema: StructType | str
) -> DataFrame:
    """Read files written by `write_files`. Malformed records raise an error instead of producing null rows."""
    # Spark reads empty CSV strings as null unless nullValue is a sentinel that never occurs in the data.
    options = {
        **FORMAT_OPTIONS[file_format],
        "mode": "FAILFAST",
        "nullValue": uuid.uuid4().hex,
    }
    return spark.read.format(file_format).schema(schema).options(**options).load(path)
