"""Exactly-once message delivery."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, from_json

from millrace.operators.ranking import latest_per_key
from millrace.sources.inputs import read_input
from millrace.sources.queue import QUEUE_FORMAT, QueueDataSource, read_committed
from millrace.sources.topics import KafkaTopic, Subscription, keyed_messages
from millrace.streaming.run import Run, RunOptions

PUBLISHED_PROFILE_FIELDS = ["user_name", "segment", "home_country"]


def exactly_once_relay(
    spark: SparkSession,
    input_dir: str,
    options: RunOptions | None = None,
    *,
    subscription: Subscription = Subscription(),
) -> DataFrame:
    """Copy the subscribed topics with their metadata to an output in which readers see each record exactly once."""
    run = Run(spark, input_dir, options)
    sink = run.output("records")
    run.consume(subscription.select(run.stream("topic_records")), sink.append)
    return sink.read()


def produce_ids(
    spark: SparkSession,
    count: int,
    ids_per_batch: int,
    options: RunOptions | None = None,
) -> DataFrame:
    """Write the ids 1 to `count` as strings, each exactly once, resuming where any previous run stopped."""
    run = Run(spark, options=options).bounded()
    sink = run.output("ids")
    rate_stream = (
        spark.readStream.format("rate-micro-batch")
        .option("rowsPerBatch", ids_per_batch)
        .load()
    )
    ids = rate_stream.selectExpr("value + 1 AS id").where(col("id") <= count)
    batch_max_ids = []

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        sink.append(batch.selectExpr("string(id) AS body"), batch_id)
        batch_max_ids.append(batch.agg(F.max("id")).first()[0])

    # This source emits only one batch each time the query is started.
    while not batch_max_ids or batch_max_ids[-1] not in (None, count):
        run.consume(ids, write_batch)
    return sink.read().selectExpr("bigint(body) AS id", "body")


def sequential_id_feed(
    spark: SparkSession,
    input_dir: str,
    options: RunOptions | None = None,
    *,
    most_ids_per_batch: int = 100_000_000,
) -> DataFrame:
    """Produce a gapless sequence with one id per login event."""
    count = read_input(spark, input_dir, "login_events").count()
    return produce_ids(spark, count, min(most_ids_per_batch, count // 2 + 1), options)


def drain_queue(
    spark: SparkSession, queue_dir: str, options: RunOptions | None = None
) -> DataFrame:
    """Copy a queue through the Python data source and transactional sink, and aggregate committed records per split."""
    run = Run(spark, options=options)
    spark.dataSource.register(QueueDataSource)
    records = spark.readStream.format(QUEUE_FORMAT).load(queue_dir)
    run.drain(
        records.writeStream.format(QUEUE_FORMAT).option("path", run.path("records"))
    )
    payload_size = expr(
        "bigint(coalesce(octet_length(body), 0)) + coalesce(octet_length(body_bytes), 0)"
    )
    return (
        read_committed(spark, run.path("records"))
        .groupBy("topic", "partition_no")
        .agg(
            F.count("*").alias("record_count"),
            F.min("log_offset").alias("first_offset"),
            F.max("log_offset").alias("last_offset"),
            F.sum(payload_size).alias("byte_count"),
        )
    )


def upsert_topic_publish(
    spark: SparkSession,
    input_dir: str,
    options: RunOptions | None = None,
    *,
    send_to: KafkaTopic | None = None,
) -> DataFrame:
    """Publish every profile change as a keyed message, and return the topic's contents after log compaction.

    The messages are stored and, if `send_to` is set, sent to that topic in order per key.
    """
    run = Run(spark, input_dir, options)
    messages = keyed_messages(
        run.read("profile_versions"),
        "user_id",
        PUBLISHED_PROFILE_FIELDS,
        ["update_time", "version_id"],
        col("is_deleted"),
    )
    published = run.publish("messages", messages)
    if send_to:
        send_to.send(
            published.repartition("key").sortWithinPartitions("key", "sequence")
        )
    profile = from_json(
        "value", ", ".join(f"{name} string" for name in PUBLISHED_PROFILE_FIELDS)
    )
    compacted = latest_per_key(published, ["key"], ["sequence"]).withColumn(
        "profile", profile
    )
    return compacted.selectExpr(
        "key AS msg_key",
        "value IS NULL AS is_tombstone",
        "value AS msg_value",
        "profile.*",
    )
