"""Enrich rows by key from a high-latency service, using concurrent requests on each executor."""

from __future__ import annotations

import asyncio
import time
from collections import OrderedDict
from collections.abc import Awaitable, Callable, Iterator, Sequence
from dataclasses import dataclass
from datetime import timedelta
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from millrace.functions.times import MILLISECOND, MINUTE, SECOND

FOUND = "found"
MISSING = "missing"
TIMEOUT = "timeout"
NO_KEY = "no_key"

# Looks up a key and returns a dict of fields, or None if the key is not found.
Request = Callable[[Any], Awaitable[dict | None]]


@dataclass(frozen=True)
class LookupPolicy:
    """Per-task concurrency, timeout, retry and cache settings.

    capacity: maximum number of concurrent requests.
    timeout: time limit for each attempt.
    attempts: maximum attempts per request before the task fails.
    backoff, backoff_factor: delay before the first retry, and the multiplier for each subsequent retry.
    on_timeout: `fallback` keeps the row with null fields, `drop` removes it and `fail` raises.
    cache_size, cache_age: maximum number of cached results, and their TTL.
    """

    capacity: int = 100
    timeout: timedelta = 5 * SECOND
    attempts: int = 3
    backoff: timedelta = 100 * MILLISECOND
    backoff_factor: float = 2.0
    on_timeout: str = "fallback"
    cache_size: int = 10_000
    cache_age: timedelta = 5 * MINUTE

    def __post_init__(self):
        if self.on_timeout not in ("fallback", "drop", "fail"):
            raise ValueError("on_timeout must be fallback, drop or fail")
        if min(self.capacity, self.attempts) < 1:
            raise ValueError("capacity and attempts must be positive")


def async_lookup(
    df: DataFrame,
    key: str,
    connect: Callable[[], Request],
    fields: str,
    policy: LookupPolicy | None = None,
) -> DataFrame:
    """Add the lookup `outcome` and the response `fields` (a DDL schema) to each row. Calls `connect` once per task."""
    policy = policy or LookupPolicy()
    lookup_schema = StructType.fromDDL(f"outcome string, {fields}")
    arrow_schema = to_arrow_schema(lookup_schema)

    def enrich(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with asyncio.Runner() as runner:
            client = LookupClient(connect(), policy)
            for batch in batches:
                keys = batch[key].dictionary_encode(null_encoding="encode")
                results = runner.run(client.answer_all(keys.dictionary.to_pylist()))
                row_results = pa.RecordBatch.from_pylist(results, arrow_schema).take(
                    keys.indices
                )
                yield pa.record_batch(
                    batch.columns + row_results.columns,
                    names=batch.column_names + row_results.column_names,
                )

    enriched_df = df.mapInArrow(
        enrich, StructType(df.schema.fields + lookup_schema.fields).toNullable()
    )
    return (
        enriched_df.where(col("outcome") != TIMEOUT)
        if policy.on_timeout == "drop"
        else enriched_df
    )


class LookupClient:
    """Per-task client that applies a `LookupPolicy` to its requests."""

    def __init__(self, request: Request, policy: LookupPolicy):
        self._request = request
        self._policy = policy
        self._cache: OrderedDict[Any, tuple[float, dict]] = OrderedDict()

    async def answer_all(self, keys: Sequence) -> list[dict]:
        results, pending_keys = {}, iter(keys)

        async def worker() -> None:
            for key in pending_keys:
                results[key] = await self._answer(key)

        await asyncio.gather(
            *[worker() for _ in range(min(self._policy.capacity, len(keys)))]
        )
        return [results[key] for key in keys]

    async def _answer(self, key: Any) -> dict:
        if key is None:
            return {"outcome": NO_KEY}
        expires_at, result = self._cache.pop(key, (0.0, None))
        if result is None or expires_at <= time.monotonic():
            try:
                fields = await self._ask(key)
            except TimeoutError:
                if self._policy.on_timeout == "fail":
                    raise
                return {"outcome": TIMEOUT}
            result = (
                {"outcome": MISSING} if fields is None else {**fields, "outcome": FOUND}
            )
            expires_at = time.monotonic() + self._policy.cache_age.total_seconds()
        self._cache[key] = (expires_at, result)
        if len(self._cache) > self._policy.cache_size:
            self._cache.popitem(last=False)
        return result

    async def _ask(self, key: Any) -> dict | None:
        policy = self._policy
        for attempt in range(policy.attempts):
            try:
                async with asyncio.timeout(policy.timeout.total_seconds()):
                    return await self._request(key)
            except Exception as error:
                if isinstance(error, TimeoutError) or attempt + 1 == policy.attempts:
                    raise
            await asyncio.sleep(
                policy.backoff.total_seconds() * policy.backoff_factor**attempt
            )
