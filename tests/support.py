"""Shared test helpers for preparing input directories, running DuckDB queries and comparing rows."""

from __future__ import annotations

import math
import os
import random
from collections.abc import Callable, Iterable
from dataclasses import replace
from datetime import datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession

from millrace.jobs.catalog import Job, get_equivalent_sql
from millrace.session import new_work_dir
from millrace.streaming.run import RunOptions

START = datetime(2026, 3, 8, 2, 0)


def data_dir(scale: str) -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


def records(table: str, scale: str = "sf0.01") -> list[dict]:
    return pq.read_table(f"{data_dir(scale)}/{table}.parquet").to_pylist()


def for_each_job(names: Iterable[str]):
    """Return a decorator that turns `check(spark, tmp_path, name)` into a test parametrized over `names`.

    A job on small tables leaves most cores idle, so the first test to run submits all selected tests
    to run concurrently, each in its own Spark session.
    """

    def decorate(check):
        futures = {}

        @pytest.mark.parametrize("name", list(names))
        def test(spark, pool, tmp_path_factory, request, name):
            if not futures:
                selected = [
                    item.callspec.params["name"]
                    for item in request.session.items
                    if item.function is test
                ]
                for job_name in selected:
                    futures[job_name] = pool.submit(
                        check,
                        spark.newSession(),
                        tmp_path_factory.mktemp("job"),
                        job_name,
                    )
            futures[name].result()

        return test

    return decorate


class Scenarios:
    """Registry of `(spark, tmp_path)` functions that run concurrently as separate tests."""

    def __init__(self):
        self._checks = {}

    def __call__(self, check: Callable[[SparkSession, Path], None]) -> None:
        self._checks[check.__name__] = check

    def as_tests(self):
        return for_each_job(self._checks)(
            lambda spark, tmp_path, name: self._checks[name](spark, tmp_path)
        )


def crash_and_restart(
    spark: SparkSession,
    job: Callable[[RunOptions], DataFrame],
    options: RunOptions = RunOptions(),
    batch_id: int | None = 0,
) -> DataFrame:
    """Fail `job` after batch `batch_id` is written but before it is committed, then restart it and return the result.

    If `batch_id` is None, fail on the next batch the job processes.
    """
    options = replace(options, output_dir=options.output_dir or new_work_dir(spark))

    def inject_failure(current_batch_id: int) -> None:
        assert batch_id not in (current_batch_id, None), "planned crash"

    with pytest.raises(StreamingQueryException, match="planned crash"):
        job(replace(options, after_batch=inject_failure))
    return job(options)


def at(seconds: float) -> datetime:
    """Return the timestamp `seconds` after `START`.

    `START` falls in a DST gap in the test session's time zone, which exposes unintended time zone conversions.
    """
    return START + timedelta(seconds=seconds)


def run_duckdb(sql: str, input_dir: str | Path) -> pa.Table:
    """Run `sql` in DuckDB with each Parquet table in `input_dir` registered as a view."""
    with duckdb.connect() as connection:
        for path in Path(input_dir).glob("*.parquet"):
            files = f"{path}/*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{files}'")
        return connection.sql(sql).to_arrow_table()


def to_tuples(rows: DataFrame | pa.Table) -> list[tuple]:
    table = rows.toArrow() if isinstance(rows, DataFrame) else rows
    return list(zip(*[column.to_pylist() for column in table.columns]))


def max_shuffle_records(rows: DataFrame) -> int:
    """Execute the DataFrame and return the maximum number of records written by any shuffle in its plan."""

    def get_max_written(plan) -> int:
        if plan.nodeName() == "AdaptiveSparkPlan":
            return get_max_written(plan.executedPlan())
        if plan.nodeName().endswith("QueryStage"):
            return get_max_written(plan.plan())
        metric = plan.metrics().get("shuffleRecordsWritten")
        children = plan.children()
        child_maxima = [
            get_max_written(children.apply(i)) for i in range(children.size())
        ]
        return max([metric.get().value() if metric.isDefined() else 0, *child_maxima])

    rows.collect()
    return get_max_written(rows._jdf.queryExecution().executedPlan())


def _sort_key(row: tuple) -> tuple:
    def has_float(value) -> bool:
        return (
            isinstance(value, float)
            or isinstance(value, list)
            and any(map(has_float, value))
        )

    return repr([value for value in row if not has_float(value)]), [
        value for value in row if has_float(value)
    ]


def _close(actual, expected) -> bool:
    if isinstance(actual, float) and isinstance(expected, float | int):
        return math.isclose(actual, expected, rel_tol=1e-7, abs_tol=1.5e-6)
    if isinstance(actual, list | tuple) and isinstance(expected, list | tuple):
        return len(actual) == len(expected) and all(map(_close, actual, expected))
    return actual == expected


def assert_rows_equal(
    actual: DataFrame, expected: DataFrame | pa.Table | Iterable[tuple]
) -> None:
    """Assert that the rows match, ignoring order and allowing a small floating-point tolerance."""
    expected_rows = (
        to_tuples(expected)
        if isinstance(expected, DataFrame | pa.Table)
        else list(expected)
    )
    actual_rows = sorted(to_tuples(actual), key=_sort_key)
    expected_rows = sorted(expected_rows, key=_sort_key)
    for a, e in zip(actual_rows, expected_rows):
        assert a == e or _close(
            a, e
        ), f"{a} != {e} ({len(actual_rows)} rows, expected {len(expected_rows)})"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows, expected {len(expected_rows)}"


def assert_matches_sql(result_df: DataFrame, job: Job, input_dir: str | Path) -> int:
    """Assert that a job's result matches its equivalent SQL in DuckDB, and return the row count."""
    expected = run_duckdb(get_equivalent_sql(job), input_dir)
    assert result_df.columns == expected.column_names
    assert_rows_equal(result_df, expected)
    return len(expected)


def split_by_arrival(rows: pa.Table, num_batches: int) -> list[pa.Table]:
    """Split a table into batches in arrival order, or in seeded random order if it has no arrival time column."""
    time_col = next(
        (name for name in ("arrival_time", "record_time") if name in rows.column_names),
        None,
    )
    if time_col:
        rows = rows.sort_by(
            [(time_col, "ascending"), (rows.column_names[0], "ascending")]
        )
    else:
        rows = rows.take(random.Random(0).sample(range(len(rows)), len(rows)))
    batch_size = math.ceil(len(rows) / num_batches)
    return [rows.slice(start, batch_size) for start in range(0, len(rows), batch_size)]


def make_input_table(name: str, rows: list[dict]) -> pa.Table:
    """Build an Arrow table with the schema of input table `name`, filling missing columns with nulls."""
    return pa.Table.from_pylist(
        rows, pq.read_schema(Path(data_dir("sf0.001")) / f"{name}.parquet")
    )


def deliver(input_dir: Path, name: str, rows: pa.Table | list[dict]) -> None:
    """Append a Parquet file to an input table, setting its modification time so streams read files in write order."""
    if isinstance(rows, list):
        rows = make_input_table(name, rows)
    table_dir = input_dir / f"{name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    file_index = len(list(table_dir.iterdir()))
    path = table_dir / f"part-{file_index:05d}.parquet"
    pq.write_table(rows, path)
    mtime = START.timestamp() + file_index
    os.utime(path, (mtime, mtime))
