"""Sources and sinks for Kafka topics and for stored records with the same schema."""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    from_json,
    lit,
    shiftleft,
    struct,
    to_json,
    try_element_at,
    try_validate_utf8,
    when,
)

from millrace.functions.times import EPOCH, MILLISECOND, from_zoned, timestamp_literal
from millrace.operators.timeline import Timeline
from millrace.sources.sinks import DELETED

JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}
_PARTITION_BITS = 16

# A timestamp, or an offset per topic partition.
Position = datetime | Mapping[str, Mapping[int, int]]


@dataclass(frozen=True)
class Subscription:
    """A subscription to the listed `topics`, to topics matching `pattern`, or to all topics if neither is set.

    Reads from `start` (inclusive, by default the earliest record) up to the optional `end` (exclusive).
    """

    topics: Sequence[str] = ()
    pattern: str | None = None
    start: Position | None = None
    end: Position | None = None

    def __post_init__(self):
        if self.topics and self.pattern:
            raise ValueError("give topics or a pattern, not both")

    def select(self, records: DataFrame) -> DataFrame:
        """Filter a table or stream of stored records to those that match this subscription."""
        if self.topics:
            records = records.where(col("topic").isin(*self.topics))
        if self.pattern:
            records = records.where(col("topic").rlike(rf"\A(?:{self.pattern})\z"))
        if self.start is not None:
            records = records.where(coalesce(_has_reached(self.start), lit(True)))
        if self.end is not None:
            records = records.where(coalesce(~_has_reached(self.end), lit(True)))
        return records

    def kafka_options(self) -> dict[str, str]:
        """Return options for Spark's Kafka source. Streaming reads have no end option, so `select` applies `end`."""
        options = (
            {"subscribe": ",".join(self.topics)}
            if self.topics
            else {"subscribePattern": self.pattern or ".*"}
        )
        if isinstance(self.start, datetime):
            return options | {
                "startingTimestamp": str((self.start - EPOCH) // MILLISECOND)
            }
        return options | {
            "startingOffsets": (
                "earliest" if self.start is None else json.dumps(self.start)
            )
        }


def _has_reached(position: Position) -> Column:
    """Return whether a record is at or after `position`, or null if `position` has no offset for its partition."""
    if isinstance(position, datetime):
        return col("record_time") >= timestamp_literal(position)
    offsets = from_json(lit(json.dumps(position)), "map<string, map<string, bigint>>")
    topic_offsets = try_element_at(offsets, col("topic"))
    return col("log_offset") >= try_element_at(
        topic_offsets, col("partition_no").cast("string")
    )


def from_kafka_columns(records: DataFrame) -> DataFrame:
    """Convert rows from Spark's Kafka source to the stored record schema. `record_id` is unique within a topic."""
    return records.select(
        (shiftleft("offset", _PARTITION_BITS) + col("partition")).alias("record_id"),
        "topic",
        col("partition").alias("partition_no"),
        col("offset").alias("log_offset"),
        from_zoned("timestamp").alias("record_time"),
        col("key").cast("string").alias("msg_key"),
        try_validate_utf8(col("value").cast("string")).alias("body"),
        col("value").alias("body_bytes"),
    )


def stream_kafka(
    spark: SparkSession, bootstrap_servers: str, subscription: Subscription
) -> DataFrame:
    """Stream the subscribed records from Kafka. Requires Spark's Kafka connector on the classpath."""
    options = {
        "kafka.bootstrap.servers": bootstrap_servers,
        **subscription.kafka_options(),
    }
    return subscription.select(
        from_kafka_columns(spark.readStream.load(format="kafka", **options))
    )


@dataclass(frozen=True)
class KafkaTopic:
    """A sink that sends rows as JSON messages. Requires Spark's Kafka connector on the classpath.

    Delivery is at least once. Batches are sent sequentially, which preserves per-key ordering and makes
    replaying a batch idempotent on a compacted topic.
    """

    servers: str
    topic: str

    def append(self, rows: DataFrame, version: int) -> None:
        self.send(json_messages(rows))

    def upsert(self, changes: DataFrame, keys: Sequence[str]) -> None:
        self.send(json_messages(changes, keys))

    def overwrite(self, rows: DataFrame) -> None:
        raise ValueError(
            f"the topic {self.topic} cannot take an output that is replaced as a whole"
        )

    def send(self, messages: DataFrame) -> None:
        producer_options = {
            "kafka.bootstrap.servers": self.servers,
            "kafka.enable.idempotence": "true",
            "kafka.acks": "all",
        }
        messages.select("key", "value").write.save(
            format="kafka", mode="append", topic=self.topic, **producer_options
        )


def json_messages(rows: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Serialize each row as a JSON `value`, with a JSON `key` if `keys` is given. `_deleted` rows become tombstones."""
    key = to_json(struct(*keys), JSON_OPTIONS) if keys else lit(None).cast("string")
    value = to_json(struct(*rows.drop(DELETED).columns), JSON_OPTIONS)
    if DELETED in rows.columns:
        value = when(~col(DELETED), value)
    return rows.select(key.alias("key"), value.alias("value"))


def keyed_messages(
    changes: DataFrame,
    key_column: str,
    value_columns: Sequence[str],
    order_by: Sequence[str],
    is_deleted: Column,
) -> DataFrame:
    """Convert changes to `key` and JSON `value` messages for a compacted topic. A null value is a tombstone.

    `sequence` numbers each key's messages in the required send order, and they are returned in that order.
    """
    value = when(~is_deleted, to_json(struct(*value_columns), JSON_OPTIONS))
    messages_df = changes.select(
        col(key_column).cast("string").alias("key"), value.alias("value"), *order_by
    )
    timeline = Timeline.of(messages_df, ["key"], order_by, distinct=True)
    return timeline.numbered_for_export("sequence").select("key", "value", "sequence")
