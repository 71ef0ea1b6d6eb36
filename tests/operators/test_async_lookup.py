import asyncio
from collections import Counter
from dataclasses import replace

import pytest

from millrace.functions.times import MILLISECOND, ZERO_DURATION
from millrace.operators.async_lookup import LookupClient, LookupPolicy, async_lookup
from tests.support import assert_rows_equal

NO_BACKOFF_POLICY = LookupPolicy(backoff=ZERO_DURATION)


class FlakyService:
    """Fake service that fails the first `failures` requests per key and tracks call counts and concurrency."""

    def __init__(self, failures: int = 0):
        self.failures = failures
        self.calls = Counter()
        self.in_flight = 0
        self.most_in_flight = 0

    async def request(self, key):
        self.calls[key] += 1
        self.in_flight += 1
        self.most_in_flight = max(self.most_in_flight, self.in_flight)
        await asyncio.sleep(0)
        self.in_flight -= 1
        if self.calls[key] <= self.failures:
            raise ConnectionError
        return {"value": key}

    def ask(self, policy: LookupPolicy, *batches) -> list:
        client = LookupClient(self.request, policy)
        return [asyncio.run(client.answer_all(keys)) for keys in batches][-1]


def test_requests_run_concurrently_up_to_capacity():
    service = FlakyService()
    assert [
        response["value"] for response in service.ask(NO_BACKOFF_POLICY, range(500))
    ] == list(range(500))
    assert service.most_in_flight == 100


def test_request_is_attempted_up_to_three_times():
    assert FlakyService(failures=2).ask(NO_BACKOFF_POLICY, [1]) == [
        {"value": 1, "outcome": "found"}
    ]
    with pytest.raises(ConnectionError):
        FlakyService(failures=3).ask(NO_BACKOFF_POLICY, [1])


def test_cache_evicts_lru_and_expired_entries():
    service = FlakyService()
    service.ask(replace(NO_BACKOFF_POLICY, cache_size=2), [1], [2], [1], [3], [1], [2])
    assert service.calls == {1: 1, 2: 2, 3: 1}
    service.ask(replace(NO_BACKOFF_POLICY, cache_age=ZERO_DURATION), [9], [9])
    assert service.calls[9] == 2


def test_outcomes_and_timeout_policies(spark):
    async def request(key):
        await asyncio.sleep(60 if key == 3 else 0)
        return {"name": "one"} if key == 1 else None

    def enrich(on_timeout):
        df = spark.createDataFrame(
            [(1,), (1,), (2,), (3,), (None,)], "key int"
        ).coalesce(1)
        return async_lookup(
            df,
            "key",
            lambda: request,
            "name string",
            LookupPolicy(timeout=300 * MILLISECOND, on_timeout=on_timeout),
        )

    completed_rows = [
        (1, "found", "one"),
        (1, "found", "one"),
        (2, "missing", None),
        (None, "no_key", None),
    ]
    assert_rows_equal(enrich("fallback"), [*completed_rows, (3, "timeout", None)])
    assert_rows_equal(enrich("drop"), completed_rows)
    with pytest.raises(Exception, match="TimeoutError"):
        enrich("fail").collect()
