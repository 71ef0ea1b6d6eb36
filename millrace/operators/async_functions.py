"""Register a user-defined coroutine as a SQL function that runs concurrent calls on each executor."""

from __future__ import annotations

import asyncio
import logging
from collections.abc import Awaitable, Callable, Iterator, Sequence
from contextlib import AbstractAsyncContextManager, AsyncExitStack
from datetime import timedelta
from typing import Any

import pyarrow as pa
from pyspark.sql import SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from millrace.functions.times import SECOND

AsyncFunction = Callable[..., Awaitable[Any]]
# Context manager factory that acquires resources (such as a connection), yields the function, and cleans up on exit.
OpenFunction = Callable[[], AbstractAsyncContextManager[AsyncFunction]]


def register_async_function(
    spark: SparkSession,
    name: str,
    open_function: OpenFunction,
    return_type: str,
    *,
    capacity: int = 100,
    timeout: timedelta = 5 * SECOND,
    fallback: Any = None,
) -> None:
    """Register a coroutine function of one or more arguments as the UDF `name`, for batch and streaming queries.

    Each task enters `open_function()` once and runs at most `capacity` calls concurrently. A call that fails or
    exceeds `timeout` returns `fallback` without affecting other calls. If the function needs no setup, pass
    `lambda: nullcontext(function)`.
    """
    if capacity < 1:
        raise ValueError("capacity must be positive")
    arrow_type = to_arrow_type(DataType.fromDDL(return_type))

    async def call_all(function: AsyncFunction, calls: Sequence[tuple]) -> list:
        results = [fallback] * len(calls)
        pending = enumerate(calls)
        errors = []

        async def worker() -> None:
            for index, arguments in pending:
                try:
                    async with asyncio.timeout(timeout.total_seconds()):
                        results[index] = await function(*arguments)
                except Exception as error:
                    errors.append(repr(error))

        await asyncio.gather(*[worker() for _ in range(capacity)])
        if errors:
            logging.getLogger(__name__).info(
                "%d calls of %s fell back, the first on %s",
                len(errors),
                name,
                errors[0],
            )
        return results

    def process_batches(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        with asyncio.Runner() as runner:
            exit_stack = AsyncExitStack()
            function = runner.run(exit_stack.enter_async_context(open_function()))
            try:
                for batch in batches:
                    columns = [
                        column.to_pylist()
                        for column in (batch if isinstance(batch, tuple) else [batch])
                    ]
                    yield pa.array(
                        runner.run(call_all(function, list(zip(*columns)))), arrow_type
                    )
            finally:
                runner.run(exit_stack.aclose())

    spark.udf.register(
        name, arrow_udf(process_batches, return_type).asNondeterministic()
    )
