"""Tests for job behaviour beyond the main result: side outputs, metrics, strict modes and UDFs."""

from datetime import date
from functools import partial
from operator import add

import pytest
from pyspark.sql.functions import raise_error

from millrace.functions.times import WEEK
from millrace.jobs.audits.quality import DeliveryError, delivery_audit
from millrace.jobs.audits.task_logs import phase_durations
from millrace.jobs.clickstream.activity import wall_clock_windows
from millrace.jobs.clickstream.enrichment import tag_counts, user_timeline_export
from millrace.jobs.connectors.brokers import produce_ids
from millrace.jobs.connectors.files import consume_partitions
from millrace.jobs.connectors.ingest import (
    PROTOBUF_EVENT_SCHEMA,
    binary_event_conversion,
    json_ingest_dead_letters,
    legacy_event_migration,
)
from millrace.jobs.fraud.rules import dynamic_rule_alerts
from millrace.jobs.fraud.spending import velocity_alerts
from millrace.jobs.orders.lifecycle import order_lifecycle_events, replay_events
from millrace.jobs.payments.statistics import hourly_amount_stats
from millrace.jobs.state.counters import word_count
from millrace.jobs.state.messages import dedup_messages_ttl
from millrace.jobs.state.saved import (
    backfill_then_stream,
    state_bootstrap,
    state_inspection,
    state_migration,
)
from millrace.jobs.tables.dimensions import (
    product_history,
    profile_contact_fields,
    snapshot_incremental_read,
)
from millrace.jobs.tables.materialized import daily_revenue_refresh
from millrace.operators.custom import Aggregator, register_function
from millrace.sources.codecs import from_protobuf
from millrace.streaming.run import Run, RunOptions
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    at,
    data_dir,
    deliver,
    to_tuples,
    crash_and_restart,
)


@pytest.fixture
def run(spark, tmp_path):
    """Return a run that reads one file per micro-batch and writes outputs that tests can inspect."""
    return Run(
        spark, str(tmp_path), RunOptions(str(tmp_path / "output"), files_per_batch=1)
    )


def records(topic, bodies, first=0, step=1):
    return [
        {
            "record_id": offset,
            "topic": topic,
            "partition_no": 0,
            "log_offset": offset,
            "record_time": at(offset * step),
            "body_bytes" if isinstance(body, bytes) else "body": body,
        }
        for offset, body in enumerate(bodies, first)
    ]


def action(event_id, second, **fields):
    return {
        "event_id": event_id,
        "user_id": 1,
        "event_time": at(second),
        "arrival_time": at(second),
        "source_partition": 0,
        **fields,
    }


def payment(payment_id, second, amount):
    return {
        "payment_id": payment_id,
        "user_id": 1,
        "amount": amount,
        "event_time": at(second),
        "arrival_time": at(second),
    }


def test_json_validation_and_strict_mode(spark, tmp_path):
    # All but the first of these synthetic events are deliberately invalid.
    event_template = '{"event_id": %s, "user_id": 2, "amount": %s, "category": "%s", "event_time": 0}'
    bodies = [
        event_template % ("1", "0.005", "a"),
        event_template % ("1.0", "1", "a"),
        event_template % ("1", "99999999.991", "a"),
        event_template % ("1", "1", "  "),
        "{",
    ]
    deliver(tmp_path, "topic_records", records("events-json", bodies))
    result_df = json_ingest_dead_letters(spark, str(tmp_path)).selectExpr(
        "outcome", "string(amount)", "event_time"
    )
    assert_rows_equal(
        result_df,
        [
            ("ok", "0.01", at(0)),
            *[("validation_failed", None, None)] * 3,
            ("parse_error", None, None),
        ],
    )
    with pytest.raises(Exception, match="record 4 is not a JSON object"):
        json_ingest_dead_letters(spark, str(tmp_path), strict=True)


def test_converts_binary_events_and_quarantines_undecodable_records(
    spark, tmp_path, run
):
    # Hand-encoded events; the last two of each topic are deliberately corrupt.
    avro_records = records(
        "events-avro",
        [
            b"\x0e\x02\xd0\x0f\x02\x02\x0cregion\x04eu\x00",
            b"\x01\x00\x00\x00",
            b"\x0e",
            None,
        ],
    )
    deliver(
        tmp_path,
        "topic_records",
        avro_records + records("events-proto", [b"", b"\x08", None], first=4),
    )
    decoded_df = binary_event_conversion(spark, run.input_dir, run.options).where(
        "decoded"
    )
    assert_rows_equal(
        decoded_df.selectExpr(
            "user_id", "event_type", "second(event_time)", "property_count", "region"
        ),
        [(7, "VIEW", 1, 1, "eu"), (-1, "CLICK", 0, 0, None), (0, "", 0, 0, None)],
    )
    event_col = from_protobuf("body_bytes", PROTOBUF_EVENT_SCHEMA).alias("event")
    converted_df = run.snapshot("avro_as_protobuf").read().select(event_col)
    assert_rows_equal(
        converted_df.select("event.*"),
        [(7, "VIEW", 1000, [("region", "eu")]), (-1, "CLICK", 0, [])],
    )
    assert_rows_equal(
        run.snapshot("undecodable").read().select("record_id"), [(2,), (3,), (5,), (6,)]
    )


def test_order_states_match_event_replay_and_request_ids_expire_after_one_day(
    spark, tmp_path, run
):
    command_template = """{"order_id": 1, "type": "%s", "request_id": "%s",
        "items": [{"price": 1.004}, {"price": 2.001}, {"price": "9"}, 5]}"""
    steps = [
        ("pay", "p"),
        ("place", "o"),
        ("pay", "p"),
        ("pay", "p"),
        ("cancel", "c"),
        ("place", "x"),
    ]
    commands = records(
        "order-commands", [command_template % step for step in steps], step=8 * 3600
    )
    for batch in (commands[:2], commands[2:4], commands[4:]):
        deliver(tmp_path, "topic_records", batch)
    events_df = order_lifecycle_events(spark, run.input_dir, run.options).selectExpr(
        "record_id", "event", "string(total)"
    )
    assert_rows_equal(
        events_df,
        [
            (0, "REJECTED", None),
            (1, "PLACED", "3.01"),
            (3, "PAID", "3.01"),
            (4, "REJECTED", "3.01"),
            (5, "REJECTED", "3.01"),
        ],
    )
    assert_rows_equal(
        replay_events(run.output("order_events").read()),
        run.output("order_states", ["order_id"]).read(),
    )


def test_dedup_accepts_repeated_message_id_exactly_at_ttl_expiry(spark, tmp_path, run):
    ttl_seconds = WEEK.total_seconds()
    first_batch = [
        action(1, 0, message_id="m"),
        action(2, 5, message_id="m"),
        action(3, 5),
        action(4, 5),
    ]
    for batch in (
        first_batch,
        [
            *first_batch,
            action(5, ttl_seconds - 0.001, message_id="m"),
            action(6, ttl_seconds, message_id="m"),
            action(7, ttl_seconds + 5, message_id="m"),
        ],
    ):
        deliver(tmp_path, "user_actions", batch)
    assert_rows_equal(
        dedup_messages_ttl(spark, run.input_dir, run.options).select("event_id"),
        [(1,), (3,), (4,), (6,)],
    )


def test_applies_rule_updates_between_micro_batches(spark, tmp_path):
    def make_rule(version_id, rule_id, second, is_deleted=False):
        return {
            "version_id": version_id,
            "rule_id": rule_id,
            "update_time": at(second),
            "is_deleted": is_deleted,
        }

    def update_rules(batch_id):
        deliver(
            tmp_path,
            "fraud_rules",
            [make_rule(2, "old", 20, is_deleted=True), make_rule(3, "new", 20)],
        )

    deliver(tmp_path, "fraud_rules", [make_rule(1, "old", 0)])
    for payment_id, second in [(1, 10), (2, 20)]:
        deliver(tmp_path, "payments", [payment(payment_id, second, 5)])
    alerts_df = dynamic_rule_alerts(
        spark, str(tmp_path), RunOptions(files_per_batch=1, after_batch=update_rules)
    )
    assert_rows_equal(
        alerts_df.select("payment_id", "rule_id"), [(1, "old"), (2, "new")]
    )


@pytest.mark.parametrize("max_delay", [None, WEEK])
def test_velocity_metrics(spark, tmp_path, max_delay):
    deliver(
        tmp_path,
        "payments",
        [payment(1, 0, 5), payment(2, 1, 2000), payment(3, 2, 2000)],
    )
    metrics = {}
    velocity_alerts(
        spark,
        str(tmp_path),
        RunOptions(max_delay=max_delay, final=True, on_metrics=metrics.__setitem__),
    )
    assert metrics == {
        "amounts": {"batch_id": 0, "histogram": [1, 0, 0, 2, 0]},
        "alerts": {"alert_count": 1},
    }


@pytest.mark.parametrize("job", [state_bootstrap, state_inspection, state_migration])
def test_saved_state_is_applied_once_across_restarts(spark, tmp_path, run, job):
    for batch_index, seconds in enumerate(([-300_000, -200_000, 100_000], [200_000])):
        deliver(
            tmp_path,
            "payments",
            [payment(second, second, batch_index) for second in seconds],
        )
        deliver(
            tmp_path,
            "user_actions",
            [action(second, second, event_type="view") for second in seconds],
        )
        result_df = job(spark, run.input_dir, run.options)
    assert_matches_sql(result_df, job, tmp_path)


def test_backfill_skips_overlap_and_does_not_reread_history(spark, tmp_path, run):
    history_df = spark.createDataFrame(
        [(1, at(0)), (2, at(10))], "user_id bigint, event_time timestamp_ntz"
    )
    deliver(tmp_path, "user_actions", [action(1, 10), action(2, 11)])
    backfill_then_stream(history_df, run.stream("user_actions"), run.options)
    deliver(tmp_path, "user_actions", [action(3, 12)])
    unreadable_df = history_df.where(raise_error("read again").isNull())
    assert_rows_equal(
        backfill_then_stream(unreadable_df, run.stream("user_actions"), run.options),
        [(1, 3, 2, at(0), at(12)), (2, 1, 0, at(10), at(10))],
    )


def test_partitions_are_consumed_once_from_start_date(spark, tmp_path, run):
    for days in ([3, 4], [2, 5]):
        df = spark.createDataFrame(
            [(1, date(2026, 3, day)) for day in days],
            "event_id bigint, event_date date",
        )
        df.write.mode("append").partitionBy("event_date").parquet(
            str(tmp_path / "table")
        )
        totals_df = consume_partitions(
            spark, str(tmp_path / "table"), date(2026, 3, 4), run.options
        )
    assert_rows_equal(totals_df, [(date(2026, 3, 4), 1, 0), (date(2026, 3, 5), 1, 0)])


@pytest.mark.parametrize(
    "bodies",
    [[], ["1", "01"], ["1", "999999999999999999"]],
    ids=["empty", "duplicate", "gap"],
)
def test_strict_audit_rejects_invalid_delivery(spark, tmp_path, bodies):
    deliver(tmp_path, "topic_records", records("sequence-ids", bodies))
    with pytest.raises(DeliveryError):
        delivery_audit(spark, str(tmp_path), strict=True)


def test_valid_delivery_passes_audit_and_logs_without_traces_raise(spark, tmp_path):
    deliver(
        tmp_path,
        "topic_records",
        records("sequence-ids", ["2", "1", "ping"])
        + records("task-logs", ["started"], 3),
    )
    assert_rows_equal(
        delivery_audit(spark, str(tmp_path), strict=True),
        [("delivered", 1, 2, 2), ("unreadable", None, None, 1)],
    )
    with pytest.raises(ValueError, match="no line"):
        phase_durations(spark, str(tmp_path))


def test_user_defined_functions(spark, tmp_path):
    register_function(spark, "initial", lambda name: name and name[0], "string")
    register_function(
        spark,
        "unpipe",
        lambda lines: lines.str.replace("|", ","),
        "string",
        vectorized=True,
    )
    deliver(
        tmp_path,
        "profile_versions",
        [
            {
                "version_id": 1,
                "user_id": 1,
                "user_name": "straße",
                "is_deleted": False,
                "update_time": at(0),
            }
        ],
    )
    deliver(
        tmp_path,
        "topic_records",
        records("events-csv", ["u1|tap|1772935200000", "heartbeat"]),
    )
    deliver(tmp_path, "user_actions", [action(1, 0, tags=["a b", "a"]), action(2, 0)])
    deliver(tmp_path, "payments", [payment(n, n * 1000, n) for n in range(6)])

    assert profile_contact_fields(spark, str(tmp_path)).first().name_upper == "STRASSE"
    assert (
        profile_contact_fields(spark, str(tmp_path), name_function="initial")
        .first()
        .name_upper
        == "s"
    )
    assert_rows_equal(
        legacy_event_migration(spark, str(tmp_path), parser="unpipe"),
        [(0, 1, "tap", at(0), "straße", None)],
    )
    tag_counts_df = tag_counts(
        spark,
        str(tmp_path),
        expand=lambda tags: ((word,) for tag in tags or () for word in tag.split()),
    )
    assert_rows_equal(tag_counts_df, [("a", 2, 1), ("b", 1, 1)])
    sum_of_squares = Aggregator(lambda pdf: sum(pdf.amount**2), add, float, "double")
    assert_rows_equal(
        hourly_amount_stats(
            spark, str(tmp_path), custom={"squares": sum_of_squares}
        ).select("squares"),
        [(14.0,), (41.0,)],
    )


def test_word_count_returns_counts_with_noop_sink(spark, tmp_path):
    deliver(
        tmp_path, "documents", [{"doc_id": 1, "text": "a_1 A naïve a_1"}, {"doc_id": 2}]
    )
    assert_rows_equal(
        word_count(spark, str(tmp_path), sink="noop"),
        [("a_1", 2), ("A", 1), ("na", 1), ("ve", 1)],
    )


def test_processing_time_windows_count_every_event(spark, tmp_path, run):
    for batch in (
        [action(1, 0, event_type="view"), action(2, 0)],
        [action(1, 0, event_type="view")],
    ):
        deliver(tmp_path, "user_actions", batch)
    totals_df = (
        wall_clock_windows(spark, run.input_dir, run.options)
        .groupBy("event_type")
        .sum("event_count")
    )
    assert_rows_equal(totals_df, [("view", 2), (None, 1)])


@pytest.mark.parametrize(("count", "crash_at"), [(0, 0), (6, 1), (7, 2)])
def test_ids_are_contiguous_after_crash_recovery(spark, count, crash_at):
    ids_df = crash_and_restart(
        spark, partial(produce_ids, spark, count, 3), batch_id=crash_at
    )
    assert_rows_equal(ids_df, [(n, str(n)) for n in range(1, count + 1)])


def test_daily_snapshots_resume_across_runs_and_expire(spark, tmp_path, run):
    for days in ([0, 1], [2, 3]):
        rows = [
            {
                "version_id": day,
                "product_id": 1,
                "update_time": at(day * 86400),
                "is_deleted": day == 3,
            }
            for day in days
        ]
        deliver(tmp_path, "product_versions", rows)
        changes_df = snapshot_incremental_read(
            spark, run.input_dir, run.options, keep_snapshots=3
        )
    assert_rows_equal(
        changes_df.drop("price"),
        [(date(2026, 3, 10), 1, "update", 2), (date(2026, 3, 11), 1, "delete", 2)],
    )


def test_full_refresh_drops_dates_missing_from_input(spark, tmp_path, run):
    daily_revenue_refresh(spark, data_dir("sf0.001"), run.options)
    deliver(
        tmp_path,
        "order_stream",
        [{"order_id": 1, "event_time": at(0), "arrival_time": at(0)}] * 2,
    )
    assert_rows_equal(
        daily_revenue_refresh(spark, run.input_dir, run.options),
        [(date(2026, 3, 8), 1, None)],
    )


def test_product_history_as_of_timestamp(spark, tmp_path):
    versions = [
        (1, 1, 0, False),
        (2, 1, 10, False),
        (3, 2, 0, False),
        (4, 2, 10, True),
        (5, 3, 11, False),
    ]
    rows = [
        {"version_id": v, "product_id": p, "update_time": at(t), "is_deleted": deleted}
        for v, p, t, deleted in versions
    ]
    deliver(tmp_path, "product_versions", rows)
    assert_rows_equal(
        product_history(spark, str(tmp_path), as_of=at(10)).select("version_id"), [(2,)]
    )


def test_timeline_files_are_sorted_by_user_and_sequence(spark):
    exported_df = spark.read.parquet(
        *user_timeline_export(spark, data_dir("sf0.01")).inputFiles()
    )
    rows_in_file_order = [
        row[2:]
        for row in sorted(
            to_tuples(
                exported_df.select(
                    "_metadata.file_name", "_metadata.row_index", "user_id", "seq"
                )
            )
        )
    ]
    assert rows_in_file_order == sorted(rows_in_file_order)
