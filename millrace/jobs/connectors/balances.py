"""Aggregate an event topic into a topic of user balances."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, from_json, isnull, lit, max_by

from millrace.functions.columns import not_null
from millrace.functions.json_fields import json_fields, with_json_object
from millrace.operators.skew import lookup_join
from millrace.session import materialize
from millrace.sources.sinks import catalog_table
from millrace.sources.topics import (
    JSON_OPTIONS,
    KafkaTopic,
    Subscription,
    json_messages,
    stream_kafka,
)
from millrace.streaming.keyed_state import KeyedState
from millrace.streaming.merging import lookup_stored_rows
from millrace.streaming.run import Run, RunOptions

EVENT_FIELDS = {"user_id": "bigint", "event_id": "bigint", "amount": "decimal(38,29)"}
BALANCE_FIELDS = "user_id bigint, balance decimal(15,2), last_update timestamp_ntz"
_MAX_AMOUNT = Decimal("99999999.99")


def user_balance_topic(
    spark: SparkSession,
    input_dir: str,
    options: RunOptions | None = None,
    *,
    topic: str = "events-json",
    brokers: str | None = None,
    send_to: KafkaTopic | None = None,
    table: str | None = None,
) -> DataFrame:
    """Maintain each user's balance from a topic of JSON events, and publish every change as a keyed message.

    Records are read from `topic` if `brokers` is set, and otherwise from the `topic_records` input, which may be a
    custom stream with `record_time` and `body`. Redelivered events are deduplicated, however late they arrive.
    Messages are written to the `messages` output and the `send_to` topic, and balances are upserted into the
    existing catalog `table`. Returns the latest message for each user.
    """
    run = Run(spark, input_dir, options)
    events = KeyedState(run, "events", list(EVENT_FIELDS))
    messages = run.output("messages")
    balances = KeyedState(
        run, "balances", ["user_id"], run.output("balances", ["user_id"])
    )
    sinks = [sink for sink in (send_to, table and catalog_table(spark, table)) if sink]

    def update_balances(records: DataFrame, batch_id: int) -> None:
        updates = _find_new_or_backdated_events(records, events, batch_id)
        events.upsert(updates.drop("is_new"), batch_id)
        contributions = updates.selectExpr(
            "user_id", "if(is_new, amount, 0) AS balance", "event_time AS last_update"
        )
        if (
            stored_balances := lookup_stored_rows(balances, updates, batch_id)
        ) is not None:
            contributions = contributions.unionByName(
                _carry_forward_balances(
                    stored_balances, updates.where("NOT is_new"), events
                ),
                True,
            )
        totals = contributions.groupBy("user_id").agg(
            F.sum("balance").cast("decimal(15,2)").alias("balance"),
            F.max("last_update").alias("last_update"),
        )
        balances.upsert(
            totals if stored_balances is None else totals.subtract(stored_balances),
            batch_id,
        )
        changes = balances.written(batch_id)
        messages.append(
            json_messages(changes, ["user_id"]).withColumn("sequence", lit(batch_id)),
            batch_id,
        )
        for sink in sinks:
            sink.upsert(changes, ["user_id"])

    records = (
        stream_kafka(spark, brokers, Subscription([topic]))
        if brokers
        else run.stream("topic_records")
    )
    parsed = with_json_object(
        records.where(coalesce("topic", lit(topic)) == topic), "body", "event"
    )
    valid = parsed.select("record_time", *json_fields("event", EVENT_FIELDS))
    valid = valid.where(
        not_null("user_id", "event_id") & (F.abs("amount") <= _MAX_AMOUNT)
    )
    with events, balances:
        run.consume(
            valid.withColumn("amount", col("amount").cast("decimal(10,2)")),
            update_balances,
        )

    latest_messages = (
        messages.read().groupBy("key").agg(max_by("value", "sequence").alias("value"))
    )
    decoded = latest_messages.withColumn(
        "decoded", from_json("value", BALANCE_FIELDS, JSON_OPTIONS)
    )
    return decoded.selectExpr("decoded.*", "key AS msg_key", "value AS msg_value")


def _find_new_or_backdated_events(
    records: DataFrame, events: KeyedState, batch_id: int
) -> DataFrame:
    """Return deduplicated events that are new (`is_new`) or have an earlier timestamp than the stored event."""
    incoming = materialize(
        records.groupBy(*events.keys).agg(F.min("record_time").alias("event_time"))
    )
    if (stored := lookup_stored_rows(events, incoming, batch_id)) is None:
        return incoming.withColumn("is_new", lit(True))
    joined = incoming.join(
        stored.withColumnRenamed("event_time", "known_time"), events.keys, "left"
    )
    updates = joined.withColumn("is_new", isnull("known_time")).where(
        "is_new OR event_time < known_time"
    )
    return materialize(updates.drop("known_time"))


def _carry_forward_balances(
    stored_balances: DataFrame, backdated: DataFrame, events: KeyedState
) -> DataFrame:
    """Carry stored balances forward, reading event history only for users with a `backdated` event.

    That event may have been the user's latest, so `last_update` has to be recomputed.
    """
    if backdated.isEmpty():
        return stored_balances
    users = backdated.select("user_id").distinct()
    other_events = lookup_join(events.scan(), users, ["user_id"], "left_semi").join(
        backdated, events.keys, "left_anti"
    )
    update_times = (
        stored_balances.join(users, "user_id", "left_anti")
        .drop("balance")
        .union(other_events.select("user_id", "event_time"))
    )
    return stored_balances.drop("last_update").unionByName(
        update_times, allowMissingColumns=True
    )
