"""Deduplication of messages resent by clients."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, when

from millrace.functions.columns import not_null
from millrace.functions.times import WEEK
from millrace.operators.ranking import earliest_per_key
from millrace.operators.sketches import BloomFilter
from millrace.streaming.arrivals import ArrivalBatch, process_in_arrival_order
from millrace.streaming.deduplication import ExpiringDeduplicator
from millrace.streaming.merging import merge_into
from millrace.streaming.run import Run, RunOptions

ARRIVAL_ORDER = ["arrival_time", "event_id"]


def dedup_messages_ttl(
    spark: SparkSession,
    input_dir: str,
    options: RunOptions | None = None,
    *,
    ttl: timedelta = WEEK,
) -> DataFrame:
    """Deduplicate messages by ID within `ttl`. For rows without an ID, only exact duplicates are dropped."""
    run = Run(spark, input_dir, options)
    output = run.output("messages")
    deduplicator = ExpiringDeduplicator(
        run.state("recent_ids"), ["message_id", "anonymous_id"], ARRIVAL_ORDER, ttl
    )
    anonymous_id = when(isnull("message_id"), col("event_id")).alias("anonymous_id")
    actions = run.stream("user_actions").select(
        "event_id", "message_id", "user_id", "arrival_time", anonymous_id
    )

    def deduplicate_batch(batch: ArrivalBatch) -> None:
        def write_messages(df: DataFrame) -> DataFrame:
            output.append(df.drop("anonymous_id"), batch.version)
            return output.written(batch.version).select("*", anonymous_id)

        deduplicator.admit(batch, write_messages)

    process_in_arrival_order(run, actions, deduplicate_batch, ["event_id"])
    return output.read()


def approx_dedup_messages(
    spark: SparkSession,
    input_dir: str,
    options: RunOptions | None = None,
    *,
    capacity: int = 1_000_000_000,
    error_rate: float = 0.001,
    longest_stretch: timedelta = WEEK,
) -> DataFrame:
    """Deduplicate messages with a fixed-size Bloom filter whose entries never expire.

    False positives drop at most `error_rate` of new messages. The filter uses up to two bytes per message of
    `capacity`; empty blocks use no space. The job fails rather than query a filter that is over capacity.
    Resuming with a larger `capacity` rebuilds the filter from the output table. A backlog is processed in
    batches spanning at most `longest_stretch` of arrival time.
    """
    run = Run(spark, input_dir, options)
    bloom_state = run.state("bloom_filter", ["block"])
    output = run.output("messages")
    bloom = BloomFilter.sized_for(capacity, error_rate)

    def deduplicate_batch(batch: ArrivalBatch) -> None:
        version = batch.version
        metadata = bloom_state.notes_before(version) or {
            "blocks": bloom.blocks,
            "messages": 0,
        }
        if metadata["messages"] > capacity:
            raise RuntimeError(
                f"{metadata['messages']} messages have passed; resume with a capacity above that"
            )
        is_resized = metadata["blocks"] != bloom.blocks
        stored = (
            bloom.of(output.before(version), "message_id")
            if is_resized
            else bloom_state.before(version)
        )
        new_messages = earliest_per_key(batch.rows, ["message_id"], ARRIVAL_ORDER)
        output.append(
            (
                new_messages
                if stored is None
                else bloom.unseen(new_messages, "message_id", stored)
            ),
            version,
        )
        new_messages = output.written(version)
        metadata = {
            "blocks": bloom.blocks,
            "messages": metadata["messages"] + new_messages.count(),
        }
        if is_resized:
            bloom_state.overwrite(
                bloom.of(output.read(), "message_id"), version, metadata
            )
        else:
            merge_into(
                bloom_state,
                bloom.entries(new_messages, "message_id"),
                version,
                bloom.merge(),
                notes=metadata,
            )

    messages = (
        run.stream("user_actions")
        .where(not_null("message_id"))
        .select("message_id", "event_id", "arrival_time")
    )
    process_in_arrival_order(
        run, messages, deduplicate_batch, ["event_id"], longest_stretch=longest_stretch
    )
    return output.read()
