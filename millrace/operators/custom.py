"""Run user-defined Python scalar and aggregate functions on the executors. See also `table_functions`."""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, replace
from functools import reduce
from itertools import starmap
from typing import Any

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import pandas_udf, udf

from millrace.functions.columns import quoted
from millrace.functions.tuples import arrow_schema

ACCUMULATOR = "accumulator"


def register_function(
    spark: SparkSession,
    name: str,
    function: Callable,
    returns: str,
    vectorized: bool = False,
) -> None:
    """Register `function` as the SQL UDF `name`. If `vectorized`, it must take and return pandas Series."""
    spark.udf.register(
        name,
        (
            pandas_udf(function, returns)
            if vectorized
            else udf(function, returns, useArrow=True)
        ),
    )


@dataclass(frozen=True)
class Aggregator:
    """A user-defined aggregate that uses partial aggregation, so no task needs all of a group's rows.

    summarize: aggregates any subset of a group's rows into an accumulator, which can be any picklable value.
    merge: combines two accumulators. Merge order is not guaranteed.
    finish: converts the final accumulator to a value of type `returns`.
    """

    summarize: Callable[[pd.DataFrame], Any]
    merge: Callable[[Any, Any], Any]
    finish: Callable[[Any], Any]
    returns: str

    @classmethod
    def row_by_row(
        cls,
        create: Callable[[], Any],
        add: Callable[[Any, Any], Any],
        merge: Callable,
        finish: Callable,
        returns: str,
    ) -> Aggregator:
        """Build a row-wise aggregator: `create` returns an empty accumulator, `add` returns it updated with a `Row`."""
        return cls(
            lambda pdf: reduce(add, _iter_rows(pdf), create()), merge, finish, returns
        )


def aggregate_with(
    df: DataFrame, keys: Sequence[str], aggregator: Aggregator, name: str
) -> DataFrame:
    """Apply `aggregator` per key and return the result as column `name`. Only accumulators are shuffled, not rows."""
    keys = list(keys)
    key_schema = df.select(*keys).schema.toNullable().toDDL()
    result_type = arrow_schema(f"result {aggregator.returns}").field(0).type

    def compute_partials(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            group_keys, pdfs = frames_by_key(batch, keys)
            partials = pa.array(
                [pickle.dumps(aggregator.summarize(pdf)) for pdf in pdfs], pa.binary()
            )
            yield from group_keys.append_column("_part", [partials]).to_batches()

    def merge_partials(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        partials = (
            pickle.loads(payload)
            for batch in batches
            for payload in batch["_part"].to_pylist()
        )
        result = pa.array(
            [aggregator.finish(reduce(aggregator.merge, partials))],
            result_type,
            from_pandas=True,
        )
        yield pa.record_batch(
            [*[pa.repeat(value, 1) for value in key], result], names=[*keys, name]
        )

    # Sorting makes each key's rows contiguous, so even a hot key produces only one accumulator per batch of its rows.
    partials_df = df.sortWithinPartitions(*keys).mapInArrow(
        compute_partials, f"{key_schema}, _part binary"
    )
    return partials_df.groupBy(*keys).applyInArrow(
        merge_partials, f"{key_schema}, {quoted(name)} {aggregator.returns}"
    )


def merge_accumulators(
    df: DataFrame, keys: Sequence[str], aggregator: Aggregator, name: str
) -> DataFrame:
    """Merge the `accumulator` column per key and return the final result.

    The column is unpickled, so it must only contain trusted data written by this job.
    """

    def merge_stored(pdf: pd.DataFrame) -> Any:
        return reduce(aggregator.merge, map(pickle.loads, pdf[ACCUMULATOR]))

    return aggregate_with(
        df.select(*keys, ACCUMULATOR),
        keys,
        replace(aggregator, summarize=merge_stored),
        name,
    )


def frames_by_key(
    batch: pa.RecordBatch, keys: Sequence[str]
) -> tuple[pa.Table, Iterator[pd.DataFrame]]:
    """Return the batch's distinct keys and a pandas DataFrame of the rows for each key."""
    keys = list(keys)
    indexed_keys = pa.table(batch.select(keys)).append_column(
        "_row", [np.arange(batch.num_rows)]
    )
    groups = indexed_keys.group_by(keys).aggregate([("_row", "list")])
    pdf = batch.to_pandas()
    return groups.select(keys), (
        pdf.iloc[indices] for indices in groups["_row_list"].to_pylist()
    )


def _iter_rows(pdf: pd.DataFrame) -> Iterator[Row]:
    return starmap(Row(*pdf.columns), pdf.to_numpy(object).tolist())
