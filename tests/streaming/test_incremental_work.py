"""Tests that joins and corrections do work proportional to the changes while still updating every affected row."""

import json

from millrace.jobs.cdc.search_documents import order_search_documents
from millrace.jobs.fraud.monitor import live_fraud_monitor
from millrace.streaming.keyed_index import KeyedIndex
from millrace.streaming.run import Run, RunOptions
from tests.support import Scenarios, assert_rows_equal, at, deliver

scenario = Scenarios()
DAY_SECONDS = 86_400


def options_with_metric_capture(metric_name: str, reports: list) -> RunOptions:
    def record_metric(name: str, values: dict) -> None:
        if name == metric_name:
            reports.append(values)

    return RunOptions(files_per_batch=1, state_partitions=2, on_metrics=record_metric)


@scenario
def an_index_pages_a_hot_key_and_a_replay_adds_nothing(spark, tmp_path):
    run = Run(spark, options=RunOptions(str(tmp_path), state_partitions=2))
    initial_rows = [(n if n % 3 else None, n) for n in range(900)]

    def lookup_and_add(
        index: KeyedIndex, new_rows: list, lookup_keys: list, version: int
    ):
        keys_df = spark.createDataFrame([(key,) for key in lookup_keys], "key long")
        return index.exchange(
            spark.createDataFrame(new_rows, "key long, value long"), keys_df, version
        )

    with KeyedIndex(run, "index", ["key"], "value", page_size=20) as index:
        assert_rows_equal(lookup_and_add(index, initial_rows, [1], 0), [])
        pages_df = spark.read.parquet(
            f"{run.checkpoint_dir}/exchange/index_pages/upsert-0-*"
        )
        assert pages_df.selectExpr("max(size(_values))").first()[0] < 40
        assert_rows_equal(
            lookup_and_add(index, [(1, -1), (None, -2), (1, None)], [1, 1, 3], 1),
            [(1, 1)],
        )
    with KeyedIndex(run, "index", ["key"], "value", page_size=20) as index:
        assert_rows_equal(
            lookup_and_add(index, [(1, -1), (None, -2), (1, None)], [1, 1, 3], 1),
            [(1, 1)],
        )
        assert_rows_equal(
            lookup_and_add(index, [], [None, 1], 2),
            [*initial_rows[::3], (None, -2), (1, 1), (1, -1)],
        )


@scenario
def a_batch_rebuilds_only_the_documents_that_show_its_changes(spark, tmp_path):
    def write_cdc_batch(first_lsn, *changes):
        rows = [
            dict(
                lsn=lsn,
                source_table=f"public.{table}",
                op="ud"[not image],
                row_id=key,
                after_row=json.dumps(image),
            )
            for lsn, (table, key, image) in enumerate(changes, first_lsn)
        ]
        deliver(tmp_path, "db_changes", rows)

    orders = [
        ("orders", n, {"status": "PAID", "customer_id": n}) for n in range(1, 300)
    ]
    items = [
        ("order_items", n, {"order_id": n, "product_id": n % 100, "quantity": 1})
        for n in range(300)
    ]
    write_cdc_batch(
        10, *orders, *items, *[("products", n, {"name": f"p{n}"}) for n in range(100)]
    )
    # Cover an order arriving after its item, a customer after their order, an inventory update and a stale change.
    write_cdc_batch(
        1000,
        ("orders", 0, {"status": "PAID", "customer_id": 0}),
        ("customers", 5, {"name": "Kim"}),
    )
    write_cdc_batch(
        2000,
        ("products", 1, {"name": "p1", "inventory_count": 4}),
        ("products", 2, None),
        ("orders", 9, None),
    )
    write_cdc_batch(0, ("products", 2, {"name": "outdated"}))
    reports = []
    documents_df = order_search_documents(
        spark, str(tmp_path), options_with_metric_capture("rebuilt", reports)
    )
    product_names = {n: f"p{n}" for n in range(100) if n != 2}
    expected = [
        (n, "PAID", n, {5: "Kim"}.get(n), [n], [1], [product_names.get(n % 100)])
        for n in range(300)
        if n != 9
    ]
    assert_rows_equal(documents_df, expected)
    assert [report["documents"] for report in reports] == [300, 2, 4, 0]


def write_daily_events(
    tmp_path, days: range, logins: list[tuple], payments: list[tuple]
) -> None:
    """Write login and payment events, adding one for user 0 to each table at the end of each day in `days`.

    Each event is `(id, user ID, event type or amount, event time, arrival time)`, with times as offsets in seconds.
    """
    day_ends = [(day + 1) * DAY_SECONDS for day in days]
    sources = {
        "login_events": (
            "login_id",
            "event_type",
            logins + [(-end, 0, "LOGOUT", end, end) for end in day_ends],
        ),
        "payments": (
            "payment_id",
            "amount",
            payments + [(-end, 0, 50, end, end) for end in day_ends],
        ),
    }
    for table, (key_col, value_col, events) in sources.items():
        columns = [key_col, "user_id", value_col, "event_time", "arrival_time", "ip"]
        rows = [
            (*fields, at(event_time), at(arrival_time), "192.0.2.1")
            for *fields, event_time, arrival_time in events
        ]
        deliver(tmp_path, table, [dict(zip(columns, row)) for row in rows])


@scenario
def a_late_login_withdraws_a_takeover_many_days_after_it(spark, tmp_path):
    def make_takeover_events(user: int, start: int) -> list[tuple]:
        steps = enumerate(["LOGIN_SUCCESS", "PASSWORD_CHANGE", "EMAIL_CHANGE"], 1)
        return [
            (10 * user + step, user, event_type, start + step, start + step)
            for step, event_type in steps
        ]

    # Users 1 and 2 logged in from the same IP on the first day. Both logins arrive late:
    # user 1's before the alert and user 2's after it.
    start, users = 5 * DAY_SECONDS + 100, (1, 2, 3)
    write_daily_events(
        tmp_path, range(4), [(1, 1, "LOGIN_SUCCESS", 5, DAY_SECONDS + 1)], []
    )
    logins = [login for user in users for login in make_takeover_events(user, start)]
    write_daily_events(
        tmp_path,
        range(4, 9),
        logins,
        [(user, user, 2000, start + 10, start + 10) for user in users],
    )
    write_daily_events(
        tmp_path, range(9, 11), [(2, 2, "LOGIN_SUCCESS", 5, 9 * DAY_SECONDS + 1)], []
    )
    alerts_df = live_fraud_monitor(
        spark, str(tmp_path), options_with_metric_capture("rematched", [])
    )
    assert_rows_equal(
        alerts_df.select("user_id", "outcome"),
        [(1, "withdrawn"), (2, "withdrawn"), (3, "confirmed")],
    )


@scenario
def a_correction_takes_only_the_events_around_new_late_ones_and_can_be_undone(
    spark, tmp_path
):
    start = 10 * DAY_SECONDS + 100
    history = [(100 + n, 1, 50, n, n) for n in range(500)]
    probes = [
        (n, 1, amount, start + 10 * n, start + 10 * n)
        for n, amount in enumerate([1, 1, 2000])
    ]
    late_probe = (3, 1, 1, start + 15, 11 * DAY_SECONDS + 1)
    write_daily_events(
        tmp_path,
        range(14),
        [],
        [*history, (99, 1, 50, 0, DAY_SECONDS + 1), *probes, late_probe],
    )
    write_daily_events(
        tmp_path, range(14, 16), [], [(4, 1, 50, start + 17, 14 * DAY_SECONDS + 1)]
    )
    reports = []
    assert_rows_equal(
        live_fraud_monitor(
            spark, str(tmp_path), options_with_metric_capture("rematched", reports)
        ),
        [],
    )
    assert [report["events"] for report in reports] == [505, 5, 0]


test_scenario = scenario.as_tests()
