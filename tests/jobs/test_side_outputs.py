"""Job side outputs are checked against hand-computed expected rows."""

import json
from dataclasses import replace
from datetime import UTC, date, datetime
from decimal import Decimal

import pytest

from millrace.functions.times import HOUR, ZERO_DURATION
from millrace.jobs.catalog import discover_jobs
from millrace.jobs.cdc.drift import audit_cutover
from millrace.sources.catalog import Database
from millrace.sources.sinks import catalog_table
from millrace.sources.table import Table
from millrace.streaming.run import Run, RunOptions
from tests.support import assert_rows_equal, at, deliver

JOBS = discover_jobs()
DAY_ONE = date(2026, 3, 8)


class JobWorkspace:
    """Input and output directories for a single test."""

    def __init__(self, spark, folder):
        self.spark = spark
        self.folder = folder
        self.reports = {}
        self.options = RunOptions(
            str(folder / "output"), on_metrics=self.reports.__setitem__
        )

    def deliver(self, table, columns, rows, **constants):
        deliver(
            self.folder,
            table,
            [dict(zip(columns.split(), row)) | constants for row in rows],
        )

    def run(self, job_name, options=None, **job_kwargs):
        return JOBS[job_name](
            self.spark,
            str(self.folder),
            replace(self.options, **options or {}),
            **job_kwargs,
        )

    def appended(self, name):
        return self.spark.read.parquet(f"{self.options.output_dir}/{name}")

    def keyed(self, name):
        return Table.open(self.spark, f"{self.options.output_dir}/{name}").read()

    def catalog_table(self, schema):
        (self.folder / "own").mkdir()
        return Database(self.spark, str(self.folder)).declare(
            "own", str(self.folder / "own"), schema
        )


@pytest.fixture
def place(spark, tmp_path):
    return JobWorkspace(spark, tmp_path)


# In arrival order: on time, advances the watermark, late, advances it again, and beyond the allowed lateness.
LATE_EVENTS = [
    (n, at(event_second), at(5000 + n))
    for n, event_second in enumerate([10, 500, 20, 4000, 30], 1)
]


def test_user_windows_archive_orders_beyond_allowed_lateness(place):
    place.deliver(
        "order_stream", "order_id event_time arrival_time", LATE_EVENTS, user_id=7
    )
    assert_rows_equal(
        place.run("user_order_windows").select("order_count"), [(2,), (1,), (1,)]
    )
    assert_rows_equal(
        place.appended("late_archive").select("order_id", "window_start"), [(5, at(0))]
    )


def test_minute_metrics_write_dashboard_archive_and_catalog_table(place):
    place.deliver(
        "order_stream",
        "order_id event_time arrival_time",
        LATE_EVENTS,
        product_id=1,
        quantity=2,
    )
    product = {
        "version_id": 1,
        "product_id": 1,
        "is_deleted": False,
        "update_time": at(0),
    }
    place.deliver("product_versions", "category price", [("tea", 3)], **product)
    target_table = place.catalog_table(
        "window_date date, window_start timestamp_ntz, category string, gmv decimal(18,2)"
    )
    place.run(
        "order_minute_metrics",
        {"sinks": {"dashboard": catalog_table(place.spark, target_table)}},
    )
    expected = [
        (at(0), "tea", 2, 12, 1, 1),
        (at(480), "tea", 1, 6, 0, 0),
        (at(3960), "tea", 1, 6, 0, 0),
    ]
    assert_rows_equal(place.keyed("dashboard"), [(DAY_ONE, *row) for row in expected])
    assert_rows_equal(
        place.spark.table(target_table).select("gmv"), [(12,), (6,), (6,)]
    )
    assert_rows_equal(
        place.appended("late_archive").select("order_id", "total"), [(5, 6)]
    )
    assert place.reports["orders"] == {"priced": 5, "accepted": 4, "archived": 1}


def test_dropped_payments_are_archived_and_counted(place):
    place.deliver(
        "payments",
        "payment_id event_time arrival_time",
        LATE_EVENTS,
        user_id=7,
        amount=1,
    )
    place.run("late_window_firings")
    assert_rows_equal(place.appended("dropped").select("payment_id"), [(5,)])
    assert_rows_equal(place.keyed("dropped_per_minute"), [(at(4980), at(5040), 1)])


def test_risk_scoring_emits_fraud_and_velocity_alerts(place):
    orders = [
        (1, at(0), 10, None),
        (2, at(4), 900, "FR"),
        (3, at(4.5), 10, None),
        (4, at(9000), 10, None),
    ]
    place.deliver(
        "order_stream",
        "order_id event_time amount shipping_country",
        orders,
        user_id=7,
        arrival_time=at(0),
    )
    place.deliver("profile_versions", "", [])
    place.run("user_risk_scores")
    assert_rows_equal(place.appended("fraud_alerts").select("order_id"), [(2,)])
    assert_rows_equal(place.appended("velocity_anomalies").select("order_id"), [(3,)])


def test_carts_checked_out_within_timeout_are_completed(place):
    actions = [
        (1, "add_to_cart", at(0)),
        (2, "add_to_cart", at(1)),
        (3, "checkout", at(1801)),
    ]
    constants = {"user_id": 7, "arrival_time": at(0), "source_partition": 0}
    place.deliver(
        "user_actions", "event_id event_type event_time", actions, **constants
    )
    assert_rows_equal(place.run("cart_abandonment").select("event_id"), [(1,)])
    assert_rows_equal(
        place.appended("completed").selectExpr(
            "event_id", "checkout.event_id AS checkout"
        ),
        [(2, 3)],
    )


def test_retract_changelog_also_writes_upsert_changelog(place):
    changes = [(1, "c", '{"a":1}'), (2, "u", '{"a":2}'), (3, "d", None)]
    constants = {
        "source_table": "public.products",
        "row_id": 7,
        "commit_time": at(0),
        "arrival_time": at(0),
    }
    place.deliver("db_changes", "lsn op after_row", changes, **constants)
    place.run("cdc_retract_changelog")
    expected = [(1, "+I", '{"a":1}'), (2, "+U", '{"a":2}'), (3, "-D", '{"a":2}')]
    assert_rows_equal(
        place.keyed("upsert_form").select("lsn", "row_kind", "image"), expected
    )


def test_user_totals_are_registered_in_catalog(place):
    payments = [(1, 5, "USD", at(0)), (2, 6, "USD", at(90_000)), (3, 100, "EUR", at(0))]
    place.deliver(
        "payments",
        "payment_id amount currency event_time",
        payments,
        user_id=7,
        arrival_time=at(0),
    )
    assert place.run("user_daily_summary", database="summaries").count() == 2
    assert_rows_equal(place.spark.table("summaries.user_totals"), [(7, 11, 2)])


def test_metrics_are_refreshed_only_for_affected_users(place):
    start_times = []
    for actions in ([(1, 1), (2, 2)], [(3, 2)]):
        place.deliver(
            "user_actions",
            "event_id user_id",
            actions,
            arrival_time=at(0),
            source_partition=0,
        )
        start_times.append(datetime.now(UTC).replace(tzinfo=None))
        place.run("user_metrics_table")
    refreshed_at = dict(
        place.keyed("user_metrics").select("user_id", "refreshed_at").collect()
    )
    assert start_times[0] <= refreshed_at[1] <= start_times[1] <= refreshed_at[2]


def test_silence_alerts_fire_up_to_latest_payment_with_pre_epoch_times_and_no_new_input(
    place,
):
    payments = [
        (1, 1, datetime(1969, 7, 20, 20, 17)),
        (2, 2, at(0)),
        (3, 3, at(3600)),
        (4, 4, at(13 * 3600)),
    ]
    place.deliver(
        "payments", "payment_id merchant_id event_time", payments, arrival_time=at(0)
    )
    pre_epoch_alert = (1, datetime(1969, 7, 20, 21), datetime(1969, 7, 21, 9))
    assert_rows_equal(
        place.run("merchant_silence_alerts", {"max_delay": HOUR}), [pre_epoch_alert]
    )
    final_alerts = place.run(
        "merchant_silence_alerts", {"max_delay": HOUR, "final": True}
    )
    assert_rows_equal(final_alerts, [pre_epoch_alert, (2, at(3600), at(13 * 3600))])


def test_fact_table_is_reregistered_when_missing_from_catalog(place):
    place.deliver(
        "order_stream",
        "order_id event_time arrival_time",
        LATE_EVENTS[:1],
        product_id=1,
        quantity=2,
    )
    product = {
        "version_id": 1,
        "product_id": 1,
        "is_deleted": False,
        "update_time": at(0),
    }
    place.deliver("product_versions", "category price", [("tea", 3)], **product)
    for database in ("first_catalog", "second_catalog"):
        place.run("enriched_orders_table", database=database)
        assert_rows_equal(
            place.spark.table(f"{database}.enriched_orders").select(
                "order_date", "total"
            ),
            [(DAY_ONE, 6)],
        )


def test_balances_support_custom_source_stream_and_target_table(place):
    def make_event(event_id, amount, second):
        return json.dumps({"event_id": event_id, "user_id": 7, "amount": amount}), at(
            second
        )

    target_table = place.catalog_table("user_id bigint, balance decimal(15,2)")
    schema = "body string, record_time timestamp_ntz"
    first_batch = [
        make_event(1, 1.005, 5),
        make_event(2, 2, 9),
        make_event(3, "4", 9),
        make_event(4, 1e9, 9),
    ]
    for batch in (first_batch, [make_event(2, 2, 20)], [make_event(2, 2, 1)]):
        place.spark.createDataFrame(batch, schema).write.mode("append").parquet(
            str(place.folder / "feed")
        )
        stream_df = place.spark.readStream.schema(schema).parquet(
            str(place.folder / "feed")
        )
        result = place.run(
            "user_balance_topic",
            {"inputs": {"topic_records": stream_df}},
            table=target_table,
        )
    assert_rows_equal(
        result.select("user_id", "balance", "last_update"),
        [(7, Decimal("3.01"), at(5))],
    )
    assert_rows_equal(place.appended("messages").select("sequence"), [(0,), (2,)])
    assert_rows_equal(place.spark.table(target_table), [(7, Decimal("3.01"))])


def test_late_payments_recover_one_alert_and_withdraw_another(place):
    probes = [
        (1, 1, 0),
        (1, 1, 1),
        (2, 1, 0),
        (2, 1, 1),
        (2, 1, 2),
        (1, 2000, 10),
        (2, 2000, 10),
    ]
    payments = [*probes, (3, 50, 100), (1, 1, 5), (2, 50, 5), (3, 50, 101)]
    rows = [
        (n, user, amount, at(event_second), at(200 + n))
        for n, (user, amount, event_second) in enumerate(payments)
    ]
    place.deliver("payments", "payment_id user_id amount event_time arrival_time", rows)
    place.deliver(
        "login_events",
        "login_id event_time arrival_time",
        [(1, at(100), at(200)), (2, at(999), at(999))],
    )
    place.run("live_fraud_monitor", {"max_delay": ZERO_DURATION})
    assert_rows_equal(
        place.appended("alerts").select("pattern", "payment_id"), [("card_testing", 6)]
    )
    assert_rows_equal(place.appended("late_events").select("id"), [(8,), (9,)])
    assert_rows_equal(
        place.keyed("corrections").select("payment_id", "outcome"),
        [(5, "recovered"), (6, "withdrawn")],
    )


def test_drift_or_duplicate_keys_block_cutover(place):
    def make_df(*rows):
        return place.spark.createDataFrame(
            list(rows), "k int, b string, a map<string,int>"
        )

    blue = make_df(
        (None, None, {"x": 1, "y": 2}),
        (1, "", None),
        (2, "b", None),
        (4, "d", None),
        (4, "d", None),
    )
    green = make_df(
        (None, None, {"y": 2, "x": 1}), (1, None, {}), (3, "c", None), (4, "d", None)
    )
    run = Run(place.spark, options=place.options)
    assert_rows_equal(
        audit_cutover(blue, green, ["k"], run).select(
            "k", "finding", "changed_columns"
        ),
        [
            (None, "same", []),
            (1, "changed", ["a", "b"]),
            (2, "only_blue", []),
            (3, "only_green", []),
        ]
        + [(4, "repeated_key", [])],
    )
    assert (
        place.reports["drift"].items()
        >= {"blue_rows": 5, "green_rows": 4, "same": 1, "can_switch": False}.items()
    )
    with pytest.raises(RuntimeError, match="differ"):
        audit_cutover(blue, blue, ["k"], run, strict=True)
    audit_cutover(green, green, ["k"], run, strict=True)
