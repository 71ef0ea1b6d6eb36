"""Classification and routing of support messages to teams."""

from __future__ import annotations

import asyncio
from collections.abc import AsyncIterator, Sequence
from contextlib import asynccontextmanager
from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from millrace.functions.times import SECOND
from millrace.operators.async_functions import (
    AsyncFunction,
    OpenFunction,
    register_async_function,
)
from millrace.session import run_concurrently
from millrace.streaming.routing import union_all
from millrace.streaming.run import Run, RunOptions

TEAMS = ("billing", "technical", "complaint")
UNKNOWN, UNCERTAIN = "unknown", "uncertain"


@asynccontextmanager
async def classifier_by_length() -> AsyncIterator[AsyncFunction]:
    """Yield a stub for a hosted classifier that labels text by length and simulates occasional hangs and failures."""

    async def classify(text: str | None) -> str:
        if not text:
            return UNKNOWN
        num_bytes = len(text.encode())
        if num_bytes % 97 == 0:
            await asyncio.Event().wait()
        if num_bytes % 31 == 0:
            raise ConnectionError("the classifier is unavailable")
        return TEAMS[num_bytes % 3]

    yield classify


def support_message_triage(
    spark: SparkSession,
    input_dir: str,
    options: RunOptions | None = None,
    *,
    classifier: OpenFunction = classifier_by_length,
    categories: Sequence[str] = (*TEAMS, UNKNOWN),
    capacity: int = 100,
    timeout: timedelta = SECOND,
) -> DataFrame:
    """Classify user messages with a high-latency async function, and write each category to its own output.

    A message is labelled `uncertain` if its call fails, exceeds `timeout` or returns a value not in `categories`.
    """
    run = Run(spark, input_dir, options)
    register_async_function(
        spark,
        "classify_message",
        classifier,
        "string",
        capacity=capacity,
        timeout=timeout,
    )
    predictions = run.state("answers")
    queues = {name: run.output(name) for name in (*categories, UNCERTAIN)}
    category = when(col("category").isin(*categories), col("category")).otherwise(
        UNCERTAIN
    )

    def route_messages(batch: DataFrame, batch_id: int) -> None:
        # The service may be non-deterministic, so persist its predictions and write all outputs from that copy.
        predictions.overwrite(batch, batch_id)
        routed = {
            queue: predictions.read().where(col("category") == name)
            for name, queue in queues.items()
        }
        run_concurrently(
            *[partial(queue.append, df, batch_id) for queue, df in routed.items()]
        )

    messages = run.stream("conversations").where("role = 'user'")
    classified = messages.selectExpr(
        "conv_id", "turn", "text", "classify_message(text) AS category"
    )
    run.consume(classified.withColumn("category", category), route_messages)
    return union_all(*[queue.read() for queue in queues.values()])
