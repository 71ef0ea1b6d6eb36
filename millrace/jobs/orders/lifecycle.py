"""An event-sourced order service that consumes commands and produces events and order states."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import aggregate, coalesce, col, expr, lit, struct

from millrace.functions.columns import not_null
from millrace.functions.json_fields import json_field, json_fields, with_json_object
from millrace.functions.money import MONEY
from millrace.functions.times import DAY
from millrace.operators.ranking import latest_per_key
from millrace.operators.timeline import Timeline
from millrace.streaming.arrivals import ArrivalBatch, process_in_arrival_order
from millrace.streaming.deduplication import ExpiringDeduplicator
from millrace.streaming.keyed_state import KeyedState
from millrace.streaming.merging import lookup_stored_rows
from millrace.streaming.routing import union_all
from millrace.streaming.run import Run, RunOptions

COMMAND_FIELDS = {"order_id": "bigint", "request_id": "string", "type": "string"}
COMMAND_ORDER = ["record_time", "record_id"]

_PRICE_TYPE = "decimal(36,18)"


def decode_commands(records: DataFrame) -> DataFrame:
    """Parse valid order commands from broker records, summing each command's item prices into `cost`."""
    parsed = with_json_object(
        records.where("topic = 'order-commands'"), "body", "command"
    )
    zero = lit(0).cast(_PRICE_TYPE)
    cost = aggregate(
        json_field("command", "items", "array<variant>"),
        zero,
        lambda acc, item: (
            acc + coalesce(json_field(item, "price", _PRICE_TYPE), zero)
        ).try_cast(_PRICE_TYPE),
    )
    commands = parsed.select(
        *COMMAND_ORDER,
        *json_fields("command", COMMAND_FIELDS),
        coalesce(cost, zero).try_cast(MONEY).alias("cost"),
    )
    return commands.where(
        not_null("order_id", "request_id") & col("type").isin("place", "pay", "cancel")
    )


def apply_commands(commands: DataFrame, states: DataFrame | None = None) -> DataFrame:
    """Return the event produced by each command, starting from the existing order `states` if given.

    An order is placed by its first `place` command and closed by the first non-`place` command after that, so two
    running minimums can replace a state machine. All other commands are rejected.
    """
    if states is not None:
        # Expand each stored state into the commands that produced it. Their record_time is null, so they sort first.
        history = "array_compact(array('place', CASE status WHEN 'PAID' THEN 'pay' WHEN 'CANCELLED' THEN 'cancel' END))"
        replayed = states.selectExpr(
            "order_id", "total AS cost", f"posexplode({history}) AS (record_id, type)"
        )
        commands = union_all(commands, replayed)
    timeline = (
        Timeline.of(commands, ["order_id"], COMMAND_ORDER)
        .assign(command=struct(*COMMAND_ORDER, "type", "cost"))
        .running_min(placing=expr("if(type = 'place', command, NULL)"))
        .running_min(
            closing=expr("if(type <> 'place' AND placing IS NOT NULL, command, NULL)")
        )
    )
    status = """CASE coalesce(closing.type, placing.type)
        WHEN 'place' THEN 'PLACED' WHEN 'pay' THEN 'PAID' WHEN 'cancel' THEN 'CANCELLED' END"""
    return timeline.rows.where(not_null("record_time")).selectExpr(
        "record_id",
        "order_id",
        "request_id",
        f"if(command = placing OR command = closing, {status}, 'REJECTED') AS event",
        f"{status} AS status",
        "placing.cost AS total",
        "record_time",
    )


def replay_events(events: DataFrame) -> DataFrame:
    """Rebuild the current state of each order from the event log alone."""
    latest = latest_per_key(
        events.where("event <> 'REJECTED'"), ["order_id"], COMMAND_ORDER
    )
    return latest.selectExpr("order_id", "event AS status", "total")


def order_lifecycle_events(
    spark: SparkSession,
    input_dir: str,
    options: RunOptions | None = None,
    *,
    retry_window: timedelta = DAY,
) -> DataFrame:
    """Process order commands into an event log and a current-state table, deduplicating retried requests."""
    run = Run(spark, input_dir, options)
    deduplicator = ExpiringDeduplicator(
        run.state("requests"), ["order_id", "request_id"], COMMAND_ORDER, retry_window
    )
    events = run.output("order_events")
    states = KeyedState(
        run, "orders", ["order_id"], run.output("order_states", ["order_id"])
    )

    def process_batch(batch: ArrivalBatch) -> None:
        commands = deduplicator.admit(batch)
        version = batch.version
        events.append(
            apply_commands(commands, lookup_stored_rows(states, commands, version)),
            version,
        )
        states.upsert(replay_events(events.written(version)), version)

    with states:
        decoded = decode_commands(run.stream("topic_records"))
        process_in_arrival_order(
            run, decoded, process_batch, ["record_id"], arrival="record_time"
        )
    return events.read().drop("record_time")
