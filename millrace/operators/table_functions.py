"""User-defined table functions (UDTFs) callable by name from SQL.

Spark's row-based UDTFs buffer the entire output of each call. This module wraps functions as Arrow UDTFs
instead, which stream output in batches, so a call can yield anywhere from zero to millions of rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import Protocol

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udtf, udtf
from pyspark.sql.types import StructType
from pyspark.sql.udtf import UserDefinedTableFunction

from millrace.functions.tuples import arrow_schema, tuples_to_batches, batches_to_tuples

RowExpander = Callable[..., Iterable[tuple]]


class PartitionReader(Protocol):
    """Processes the rows of one table partition in order. Each partition gets a new instance."""

    def eval(self, *args) -> Iterable[tuple]:
        """Called for each row."""

    def terminate(self) -> Iterable[tuple]:
        """Called after the last row."""


def register_row_function(
    spark: SparkSession,
    name: str,
    func: RowExpander,
    args_ddl: str,
    returns: str,
    carries: str = "",
) -> None:
    """Register a UDTF `name(TABLE(t))` that calls `func` on each row of `t` and joins the output to that row.

    `args_ddl` is the schema of the columns passed to `func`, and `carries` is the schema of any passthrough columns.
    The result contains the passthrough columns, the argument columns and the columns in `returns`.
    """
    input_ddl = ", ".join(filter(None, [carries, args_ddl]))
    spark.udtf.register(
        name,
        _build_row_udtf(func, input_ddl, StructType.fromDDL(args_ddl).names, returns),
    )


def register_lateral_function(
    spark: SparkSession, name: str, func: RowExpander, returns: str
) -> None:
    """Register `func` as a UDTF over arbitrary expressions, for use in `LATERAL name(...)` or `lateralJoin`.

    Spark only supports row-based UDTFs in lateral joins, so the output of each call must fit in memory.
    """

    class LateralUDTF:
        def eval(self, *args) -> Iterable[tuple]:
            return func(*args)

    spark.udtf.register(name, udtf(LateralUDTF, returnType=returns))


def register_partition_function(
    spark: SparkSession,
    name: str,
    reader_factory: Callable[[], PartitionReader],
    args_ddl: str,
    returns: str,
) -> None:
    """Register a UDTF that passes the `args_ddl` columns of each partition to a new reader.

    Call it as `name(TABLE(t) PARTITION BY ... ORDER BY ...)`.
    """
    input_schema = arrow_schema(args_ddl)
    output_schema = arrow_schema(returns)

    class PartitionUDTF:
        reader = None

        def eval(self, batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
            reader = self.reader = self.reader or reader_factory()
            return tuples_to_batches(
                (
                    result
                    for row in _to_typed_tuples(batch, input_schema)
                    for result in reader.eval(*row)
                ),
                output_schema,
            )

        def terminate(self) -> Iterator[pa.RecordBatch]:
            return tuples_to_batches(
                self.reader.terminate() if self.reader else (), output_schema
            )

    spark.udtf.register(name, arrow_udtf(PartitionUDTF, returnType=returns))


def expand_rows(
    df: DataFrame, columns: Sequence[str], func: RowExpander, returns: str
) -> DataFrame:
    """Call `func` on the `columns` of each row and join the output to that row, without registering a UDTF."""
    return _build_row_udtf(func, df.schema.toNullable().toDDL(), columns, returns)(
        df.asTable()
    )


def _build_row_udtf(
    func: RowExpander, input_ddl: str, arg_cols: Sequence[str], returns: str
) -> UserDefinedTableFunction:
    input_schema = arrow_schema(input_ddl)
    result_schema = arrow_schema(f"_row bigint, {returns}")
    output_schema, arg_cols = arrow_schema(f"{input_ddl}, {returns}"), list(arg_cols)

    class RowUDTF:
        def eval(self, batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
            batch = batch.select(input_schema.names).cast(input_schema)
            indexed_args = enumerate(batches_to_tuples([batch.select(arg_cols)]))
            for results in tuples_to_batches(
                ((i, *result) for i, args in indexed_args for result in func(*args)),
                result_schema,
            ):
                yield pa.record_batch(
                    [*batch.take(results[0]).columns, *results.columns[1:]],
                    schema=output_schema,
                )

    return arrow_udtf(RowUDTF, returnType=f"{input_ddl}, {returns}")


def _to_typed_tuples(batch: pa.RecordBatch, schema: pa.Schema) -> Iterator[tuple]:
    return batches_to_tuples([batch.select(schema.names).cast(schema)])
