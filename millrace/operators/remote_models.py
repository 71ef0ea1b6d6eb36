"""Batched inference against a hosted model, within the provider's rate limits.

Tasks cannot coordinate, so the quotas are split across a fixed number of partitions (`lanes`), each with its own
token buckets. Buckets start empty, so a retried task or the next micro-batch cannot reuse quota that its predecessor
already consumed. Speculative execution must be disabled, as it would run two copies of a partition concurrently.
"""

from __future__ import annotations

import time
from collections import deque
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from datetime import timedelta
from typing import Any, NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    desc,
    lit,
    make_valid_utf8,
    octet_length,
    sha2,
    unhex,
)

from millrace.functions.columns import quoted
from millrace.functions.times import HOUR, MINUTE, now
from millrace.functions.tuples import arrow_schema, tuples_to_batches, batches_to_tuples
from millrace.operators.skew import lookup_join
from millrace.session import materialize

# Sends one request and returns a result for each text, or an exception if that text failed.
Client = Callable[[list[str]], Sequence[Any]]

# Maximum fraction of a partition's token quota in one request. Its refill rate is reduced by the same fraction.
_BURST_FRACTION = 1 / 8


@dataclass(frozen=True)
class Quota:
    """The provider's per-request batch limit, and its job-wide rate limits over any sliding window of `period`."""

    texts_per_request: int = 20
    requests: int = 500
    tokens: int = 60_000
    period: timedelta = MINUTE

    def __post_init__(self):
        if min(self.texts_per_request, self.requests, self.tokens) < 1:
            raise ValueError("every quota must be at least 1")


def four_bytes_a_token(text: Column) -> Column:
    return ceil(octet_length(text) / 4)


@dataclass(frozen=True)
class RemoteModel:
    """Configuration for a hosted model. `connect` creates a client in each task, and `returns` is its result type.

    Each text is tried up to `attempts` times; a request that raises `OSError` counts as an attempt for all its texts.
    At most `lanes` requests run concurrently. Up to `cache_size` responses are cached, with a TTL of `cache_time`.
    """

    connect: Callable[[], Client]
    returns: str
    quota: Quota = Quota()
    count_tokens: Callable[[Column], Column] = four_bytes_a_token
    attempts: int = 3
    lanes: int = 4
    cache_size: int = 100_000
    cache_time: timedelta = HOUR


def predict_remotely(
    rows: DataFrame, text: str, model: RemoteModel, cache: DataFrame | None = None
) -> tuple[DataFrame, DataFrame]:
    """Return `rows` with `token_count`, `outcome` and `prediction` added, and the cache to pass to the next call.

    Texts are deduplicated before sending, and only the failed texts in a request are retried. The outcome is `ok`,
    `failed` once retries are exhausted, or `skipped` if the text is null, empty or exceeds a full period's token
    quota. All input rows are preserved. Requests run eagerly, so reading the results does not repeat them.
    """
    if (
        rows.sparkSession.sparkContext.getConf()
        .get("spark.speculation", "false")
        .lower()
        == "true"
    ):
        raise RuntimeError(
            "turn spark.speculation off: a second copy of a task would exceed the quotas"
        )
    quota, tokens = model.quota, col("token_count")
    token_count_expr = coalesce(model.count_tokens(col(text)), lit(0)).cast("long")
    hashed_df = rows.withColumns(
        {"token_count": token_count_expr, "_digest": unhex(sha2(text, 256))}
    )
    pending_df = hashed_df.select(
        "_digest", make_valid_utf8(text).alias("_text"), tokens
    )
    pending_df = pending_df.where(tokens.between(1, quota.tokens)).dropDuplicates(
        ["_digest"]
    )
    result_dfs = (
        []
        if cache is None
        else [materialize(cache.where(col("answered_at") > now() - model.cache_time))]
    )
    pending_df = materialize(
        pending_df.join(result_dfs[0], "_digest", "left_anti")
        if result_dfs
        else pending_df
    )

    lanes = min(model.lanes, quota.requests // 2)
    burst = int(quota.tokens / lanes * _BURST_FRACTION) if lanes else 0
    responses_df = _ask(
        pending_df.where(tokens <= burst),
        model,
        max(lanes, 1),
        lambda: _TokenBucketLimiter(quota, lanes, burst),
    )
    if not (oversized_df := pending_df.where(tokens > burst)).isEmpty():
        result_dfs.append(
            _ask(oversized_df, model, 1, lambda: _ExclusiveLimiter(quota))
        )
    for result_df in result_dfs:
        responses_df = responses_df.unionByName(result_df)

    joined_df = lookup_join(
        hashed_df.drop("outcome", "prediction"), responses_df, ["_digest"], "left"
    )
    input_cols = [
        quoted(name)
        for name in rows.columns
        if name not in ("token_count", "outcome", "prediction")
    ]
    output_df = joined_df.select(
        *input_cols,
        tokens,
        coalesce("outcome", lit("skipped")).alias("outcome"),
        "prediction",
    )
    return output_df, responses_df.where("outcome = 'ok'").orderBy(
        desc("answered_at"), "_digest"
    ).limit(model.cache_size)


class _TokenBucketLimiter:
    """Rate limiter whose request and token buckets hold one request's worth and refill only between calls.

    Any period therefore exceeds the refill rates by at most one request, regardless of when requests reach the
    provider.
    """

    def __init__(self, quota: Quota, lanes: int, burst: int):
        self.most_tokens = burst
        self._seconds_a_request = quota.period.total_seconds() / (
            quota.requests / lanes - 1
        )
        self._seconds_a_token = quota.period.total_seconds() / (
            quota.tokens / lanes - burst
        )
        self._empty_at = time.monotonic()

    def acquire(self, tokens: int) -> None:
        ready_at = self._empty_at + max(
            self._seconds_a_request, tokens * self._seconds_a_token
        )
        time.sleep(max(0.0, ready_at - time.monotonic()))

    def release(self, is_last: bool) -> None:
        self._empty_at = time.monotonic()


class _ExclusiveLimiter:
    """Rate limiter for texts over the burst limit: one request at a time, with a full idle period before and after."""

    def __init__(self, quota: Quota):
        self.most_tokens = quota.tokens
        self._seconds = quota.period.total_seconds()

    def acquire(self, tokens: int) -> None:
        time.sleep(self._seconds)

    def release(self, is_last: bool) -> None:
        time.sleep(self._seconds * is_last)


class _PendingText(NamedTuple):
    digest: bytes
    text: str
    tokens: int
    attempt: int = 1


class _Backlog:
    """A queue that reads a partition's texts lazily. Retries take priority over unread texts."""

    def __init__(self, rows: Iterator[tuple]):
        self._unread, self.waiting = rows, deque()

    def __bool__(self) -> bool:
        if not self.waiting and (row := next(self._unread, None)):
            self.waiting.append(_PendingText(*row))
        return bool(self.waiting)

    def next_request(self, max_texts: int, token_budget: int) -> list[_PendingText]:
        request = []
        while (
            len(request) < max_texts
            and self
            and (token_budget := token_budget - self.waiting[0].tokens) >= 0
        ):
            request.append(self.waiting.popleft())
        return request


def _ask(
    texts_df: DataFrame, model: RemoteModel, lanes: int, limiter_factory: Callable
) -> DataFrame:
    schema_ddl = f"_digest binary, outcome string, prediction {model.returns}"
    schema = arrow_schema(schema_ddl)

    def send_requests(backlog: _Backlog) -> Iterator[tuple]:
        client = model.connect()
        limiter = limiter_factory()
        while request := backlog.next_request(
            model.quota.texts_per_request, limiter.most_tokens
        ):
            limiter.acquire(sum(item.tokens for item in request))
            for item, result in zip(
                request,
                _try_request(client, [item.text for item in request]),
                strict=True,
            ):
                if not isinstance(result, Exception):
                    yield item.digest, "ok", result
                elif item.attempt < model.attempts:
                    backlog.waiting.append(item._replace(attempt=item.attempt + 1))
                else:
                    yield item.digest, "failed", None
            limiter.release(is_last=not backlog)

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        if backlog := _Backlog(batches_to_tuples(batches)):
            yield from tuples_to_batches(send_requests(backlog), schema)

    responses_df = texts_df.repartition(lanes, "_digest").mapInArrow(
        process_partition, schema_ddl
    )
    return materialize(responses_df.withColumn("answered_at", now()))


def _try_request(client: Client, texts: list[str]) -> Sequence[Any]:
    """Send one request. A connection error or timeout fails all its texts; any other exception fails the job."""
    try:
        return client(texts)
    except OSError as error:
        return [error] * len(texts)
