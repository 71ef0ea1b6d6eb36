"""Product catalog categorisation using a hosted model."""

from __future__ import annotations

import hashlib
import time
from collections import deque
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from millrace.functions.times import MILLISECOND
from millrace.operators.remote_models import Quota, RemoteModel, predict_remotely
from millrace.streaming.run import Run, RunOptions


class StubCategoriser:
    """In-process stub for a hosted model provider.

    A text's MD5 hash determines its category and whether it fails transiently or permanently.
    Requests that exceed the quota are rejected. Usage is tracked per instance, so other clients are not counted.
    """

    def __init__(self, quota: Quota):
        self._quota = quota
        self._recent: deque[tuple[float, int]] = deque()
        self._failed_once: set[str] = set()

    def __call__(self, texts: list[str]) -> list[int | Exception]:
        self._recent.append(
            (time.monotonic(), sum(-(-len(text.encode()) // 4) for text in texts))
        )
        while (
            self._recent[0][0]
            <= self._recent[-1][0] - self._quota.period.total_seconds()
        ):
            self._recent.popleft()
        quota = self._quota
        tokens = sum(tokens for _, tokens in self._recent)
        if (
            len(texts) > quota.texts_per_request
            or len(self._recent) > quota.requests
            or tokens > quota.tokens
        ):
            raise RuntimeError(f"{quota} is exceeded")
        return [
            self._answer(hashlib.md5(text.encode(), usedforsecurity=False).hexdigest())
            for text in texts
        ]

    def _answer(self, digest: str) -> int | Exception:
        if digest.endswith("00"):
            return ValueError("this text cannot be categorised")
        if digest.endswith("0") and digest not in self._failed_once:
            self._failed_once.add(digest)
            return TimeoutError("try again")
        self._failed_once.discard(digest)
        return int(digest[0], 16)


def product_auto_categories(
    spark: SparkSession,
    input_dir: str,
    options: RunOptions | None = None,
    *,
    model: RemoteModel | None = None,
    stub_quota: Quota = Quota(period=200 * MILLISECOND),
) -> DataFrame:
    """Categorise product descriptions using batched, rate-limited requests to a remote model.

    If no `model` is given, a stub with a short quota period is used.
    """
    run = Run(spark, input_dir, options)
    model = model or RemoteModel(
        partial(StubCategoriser, stub_quota), "bigint", stub_quota
    )
    catalog = run.output("categories")
    prediction_cache = run.state("answers")

    def categorise_batch(products: DataFrame, batch_id: int) -> None:
        # Include this batch's own cached predictions so that a replay does not pay for the same requests twice.
        predicted, cache = predict_remotely(
            products, "description", model, prediction_cache.before(batch_id + 1)
        )
        prediction_cache.overwrite(cache, batch_id)
        catalog.append(
            predicted.selectExpr(
                "product_id", "token_count", "outcome", "prediction AS category"
            ),
            batch_id,
        )

    run.consume(
        run.stream("product_vectors").select("product_id", "description"),
        categorise_batch,
    )
    return catalog.read()
