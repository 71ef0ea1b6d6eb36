import json
import os
import time
from collections import Counter
from dataclasses import replace

from millrace.functions.times import MILLISECOND, ZERO_DURATION
from millrace.jobs.models.categories import StubCategoriser, product_auto_categories
from millrace.operators.remote_models import Quota, RemoteModel, predict_remotely
from millrace.streaming.run import RunOptions
from tests.support import assert_rows_equal, deliver, crash_and_restart

QUOTA = Quota(texts_per_request=5, requests=24, tokens=2000, period=150 * MILLISECOND)


def logging_client(log_dir, connect):
    """Wrap a client factory to log each request's timestamp and texts to a per-process file."""
    log_dir.mkdir()

    def connect_with_logging():
        client = connect()

        def send_request(texts):
            with (log_dir / str(os.getpid())).open("a") as log_file:
                log_file.write(json.dumps([time.monotonic(), texts]) + "\n")
            return client(texts)

        return send_request

    return connect_with_logging


def read_logged_requests(log_dir) -> list:
    return sorted(
        json.loads(line)
        for log_file in log_dir.iterdir()
        for line in log_file.read_text().splitlines()
    )


def test_quotas_are_enforced_across_tasks_and_batches(spark, tmp_path):
    texts = [
        f"product {product_id} " * (1 + product_id % 9) for product_id in range(260)
    ]
    texts += ["é" * 4000, "x" * 3000, "y" * 8001, "", None, *["a frequent text"] * 130]
    products = [
        {"product_id": product_id, "description": text}
        for product_id, text in enumerate(texts)
    ]
    for product_batch in (products[::2], products[1::2]):
        deliver(tmp_path, "product_vectors", product_batch)
    quota = QUOTA
    model = RemoteModel(
        logging_client(tmp_path / "log", lambda: StubCategoriser(quota)),
        "bigint",
        quota,
        lanes=3,
    )
    options = RunOptions(files_per_batch=1)
    catalog_df = crash_and_restart(
        spark,
        lambda run: product_auto_categories(spark, str(tmp_path), run, model=model),
        options,
        1,
    )

    requests = read_logged_requests(tmp_path / "log")
    assert max(len(payload) for _, payload in requests) == QUOTA.texts_per_request
    for start, _ in requests:
        window_payloads = [
            payload
            for sent_at, payload in requests
            if 0 <= sent_at - start < QUOTA.period.total_seconds()
        ]
        assert len(window_payloads) <= QUOTA.requests
        assert (
            sum(
                -(-len(text.encode()) // 4)
                for payload in window_payloads
                for text in payload
            )
            <= QUOTA.tokens
        )

    attempt_counts = Counter(text for _, payload in requests for text in payload)
    expected = []
    for product_id, text in enumerate(texts):
        provider = StubCategoriser(Quota())
        responses = (
            [provider([text])[0] for _ in range(2)] if text and len(text) < 8001 else []
        )
        failures = sum(isinstance(response, Exception) for response in responses)
        # Failures are not cached, so failed texts in the replayed batch are retried.
        assert attempt_counts[text] == (
            3 * (1 + product_id % 2) if failures == 2 else failures + bool(responses)
        )
        outcome = "failed" if failures == 2 else "ok" if responses else "skipped"
        expected.append(
            (product_id, outcome, responses[-1] if outcome == "ok" else None)
        )
    assert {1, 2} <= set(attempt_counts.values())
    assert_rows_equal(catalog_df.drop("token_count"), expected)


def test_cache_respects_size_and_ttl_and_connection_errors_are_retried(spark, tmp_path):
    def connect():
        call_counter = iter(range(1000))

        def get_text_lengths(texts):
            if next(call_counter) == 0:
                raise ConnectionError
            return list(map(len, texts))

        return get_text_lengths

    quota = replace(QUOTA, texts_per_request=9)
    model = RemoteModel(
        logging_client(tmp_path / "log", connect), "int", quota, lanes=1, cache_size=4
    )
    df = spark.range(1, 7).selectExpr(
        "repeat('x', int(id)) AS text", "'mine' AS outcome"
    )
    cache = None
    for overrides in ({}, {}, {"cache_time": ZERO_DURATION}):
        predictions_df, cache = predict_remotely(
            df, "text", replace(model, **overrides), cache
        )
        assert_rows_equal(
            predictions_df,
            [("x" * size, -(-size // 4), "ok", size) for size in range(1, 7)],
        )
    assert [len(payload) for _, payload in read_logged_requests(tmp_path / "log")] == [
        6,
        6,
        2,
        2,
        6,
        6,
    ]
