"""Deserialize raw broker records into typed events."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    expr,
    format_string,
    isnotnull,
    isnull,
    lit,
    raise_error,
    regexp_extract,
    trim,
    try_element_at,
    try_reflect,
    when,
)

from millrace.functions.columns import not_null
from millrace.functions.json_fields import json_field, json_fields, with_json_object
from millrace.functions.times import from_epoch_millis, parse_iso_utc
from millrace.operators.joins import as_of_join
from millrace.session import run_concurrently
from millrace.sources.codecs import from_avro, from_protobuf, to_protobuf
from millrace.streaming.routing import fan_out, union_all
from millrace.streaming.run import Run, RunOptions

JSON_EVENT_SCHEMA = {
    "event_id": "bigint",
    "user_id": "bigint",
    "event_type": "string",
    "amount": "decimal(38,30)",
    "category": "string",
}
MAX_AMOUNT = Decimal("99999999.99")

# Writer schemas used by the producers of the Avro and Protobuf topics.
AVRO_EVENT_SCHEMA = {
    "type": "record",
    "name": "Event",
    "fields": [
        {"name": "userId", "type": "long"},
        {
            "name": "eventType",
            "type": {
                "type": "enum",
                "name": "Kind",
                "symbols": ["CLICK", "VIEW", "PURCHASE"],
            },
        },
        {"name": "timestamp", "type": "long"},
        {"name": "properties", "type": ["null", {"type": "map", "values": "string"}]},
    ],
}
PROTOBUF_EVENT_SCHEMA = {
    1: ("user_id", "bigint"),
    2: ("event_type", "string"),
    3: ("timestamp_ms", "bigint"),
    4: ("properties", "map<string,string>"),
}


def decode_json_events(records: DataFrame, strict: bool = False) -> DataFrame:
    """Parse each record into typed fields and an `outcome`: ok, validation_failed or parse_error.

    With `strict`, a parse error raises instead. The event time comes from the body if valid, and otherwise
    falls back to the record timestamp.
    """
    millis = json_field("parsed", "event_time", "bigint")
    event_time = coalesce(
        from_epoch_millis(when(millis > 0, millis)),
        parse_iso_utc(json_field("parsed", "event_time", "string")),
        "record_time",
    )
    parsed = with_json_object(records, "body", "parsed").select(
        "record_id",
        "body",
        "parsed",
        *json_fields("parsed", JSON_EVENT_SCHEMA),
        event_time.alias("event_time"),
    )
    is_valid = (
        not_null("event_id", "user_id")
        & col("amount").between(0, MAX_AMOUNT)
        & (trim("category") != "")
    )
    on_parse_error = (
        raise_error(format_string("record %d is not a JSON object", "record_id"))
        if strict
        else "parse_error"
    )
    outcome = (
        when(isnull("parsed"), on_parse_error)
        .when(is_valid, "ok")
        .otherwise("validation_failed")
    )
    return parsed.withColumns(
        {"outcome": outcome, "amount": col("amount").try_cast("decimal(10,2)")}
    ).drop("parsed")


def json_ingest_dead_letters(
    spark: SparkSession,
    input_dir: str,
    options: RunOptions | None = None,
    *,
    strict: bool = False,
) -> DataFrame:
    """Decode JSON events into a typed table, routing invalid records and failure reasons to a dead-letter output."""
    run = Run(spark, input_dir, options)
    events = run.output("events")
    dead_letters = run.output("dead_letters")
    outputs = {
        events: lambda df: df.where("outcome = 'ok'").drop("outcome", "body"),
        dead_letters: lambda df: df.where("outcome <> 'ok'").selectExpr(
            "record_id", "outcome", "body AS raw_body"
        ),
    }
    decoded = decode_json_events(
        run.stream("topic_records").where("topic = 'events-json'"), strict
    )
    run.consume(decoded, lambda batch, batch_id: fan_out(batch, batch_id, outputs))
    return union_all(
        dead_letters.read(), events.read().withColumn("outcome", lit("ok"))
    )


def binary_event_conversion(
    spark: SparkSession, input_dir: str, options: RunOptions | None = None
) -> DataFrame:
    """Decode the Avro and Protobuf topics into one table, and also write the Avro events re-encoded as Protobuf.

    Records that cannot be decoded are quarantined with their raw bytes.
    """
    run = Run(spark, input_dir, options)
    event_schema = (
        "struct<"
        + ", ".join(
            f"{name} {data_type}" for name, data_type in PROTOBUF_EVENT_SCHEMA.values()
        )
        + ">"
    )
    decoders = {
        "events-avro": from_avro("body_bytes", AVRO_EVENT_SCHEMA).cast(event_schema),
        "events-proto": from_protobuf("body_bytes", PROTOBUF_EVENT_SCHEMA),
    }
    records = run.read("topic_records")
    decoded = union_all(
        *[
            records.where(col("topic") == topic).withColumn("event", event)
            for topic, event in decoders.items()
        ]
    )
    events = run.publish(
        "events",
        decoded.selectExpr(
            "record_id",
            "topic",
            "event",
            "if(event IS NULL, body_bytes, NULL) AS body_bytes",
        ),
    )
    converted = events.where("topic = 'events-avro' AND event IS NOT NULL").select(
        "record_id", to_protobuf("event", PROTOBUF_EVENT_SCHEMA).alias("body_bytes")
    )
    run_concurrently(
        lambda: run.publish("avro_as_protobuf", converted),
        lambda: run.publish("undecodable", events.where("event IS NULL").drop("event")),
    )
    return events.select(
        "record_id",
        "topic",
        isnotnull("event").alias("decoded"),
        "event.user_id",
        "event.event_type",
        from_epoch_millis("event.timestamp_ms").alias("event_time"),
        expr(
            "if(event IS NULL, NULL, coalesce(array_size(map_keys(event.properties)), 0L))"
        ).alias("property_count"),
        try_element_at("event.properties", lit("region")).alias("region"),
    )


def legacy_event_migration(
    spark: SparkSession,
    input_dir: str,
    options: RunOptions | None = None,
    *,
    parser: str = "org.apache.commons.lang3.StringUtils#deleteWhitespace",
) -> DataFrame:
    """Stream the legacy CSV topic into a data lake table, enriched with each user's profile as of the event time.

    `parser` names a JVM function that converts a payload to `user,event,epoch milliseconds`.
    Pass a static method as `class#method`, or the name of a SQL function such as one from
    `registerJavaFunction` or `CREATE FUNCTION`. Unparseable payloads go to the `rejected` output.
    """
    run = Run(spark, input_dir, options)
    unified = run.output("unified_events")
    rejected = run.output("rejected")
    is_valid = not_null("user_id", "event_time")

    def with_profiles(events: DataFrame) -> DataFrame:
        valid_events = events.where(is_valid).drop("body")
        return as_of_join(
            valid_events,
            run.read("profile_versions"),
            ["user_id"],
            ["user_name", "segment"],
        )

    def extract_field(group_index: int) -> Column:
        return regexp_extract("line", r"\A[uU](\d+),([^,]*),(\d+)\z", group_index)

    class_name, _, method = parser.partition("#")
    line = (
        try_reflect(lit(class_name), lit(method), "body")
        if method
        else call_function(parser, "body")
    )
    events = (
        run.stream("topic_records")
        .where("topic = 'events-csv'")
        .withColumn("line", line)
        .select(
            "record_id",
            "body",
            extract_field(1).try_cast("bigint").alias("user_id"),
            extract_field(2).alias("event_type"),
            from_epoch_millis(extract_field(3).try_cast("bigint")).alias("event_time"),
        )
    )
    outputs = {
        unified: with_profiles,
        rejected: lambda df: df.where(~is_valid).select("record_id", "body"),
    }
    run.consume(events, lambda batch, batch_id: fan_out(batch, batch_id, outputs))
    return unified.read()
