"""Tests for stateful streaming jobs: incremental input, restart and crash recovery, and state store contents."""

import json
import time
from dataclasses import replace
from datetime import datetime
from decimal import Decimal
from functools import partial

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from millrace.functions.times import DAY, HOUR, MINUTE, SECOND
from millrace.jobs.accounts.addresses import familiar_address_checks, login_challenges
from millrace.jobs.cdc.order_extremes import customer_order_extremes
from millrace.jobs.clickstream.cart_service import cart_reminder_service
from millrace.jobs.clickstream.feedback import view_click_labels
from millrace.jobs.market.vwap import symbol_vwap_flushes
from millrace.keyed.on_streams import read_state
from millrace.sources.table import Table
from millrace.streaming.run import Run, RunOptions
from tests.keyed import expected
from tests.support import (
    Scenarios,
    assert_rows_equal,
    at,
    deliver,
    split_by_arrival,
    records,
    make_input_table,
    to_tuples,
    crash_and_restart,
)

scenario = Scenarios()


def make_run_options(tmp_path, **overrides) -> RunOptions:
    return RunOptions(
        str(tmp_path / "output"), files_per_batch=1, state_partitions=2, **overrides
    )


def run_with_restarts(
    spark, tmp_path, job, table: str, rows: list[dict], options: RunOptions
):
    """Process one file and stop, then process two more with a crash and restart.

    Return the rows emitted by the first run and the final result.
    """
    job, (first_chunk, *remaining_chunks) = partial(
        job, spark, str(tmp_path)
    ), split_by_arrival(make_input_table(table, rows), 3)
    deliver(tmp_path, table, first_chunk)
    first_run_rows = to_tuples(job(replace(options, final=False)))
    for chunk in remaining_chunks:
        deliver(tmp_path, table, chunk)
    return first_run_rows, crash_and_restart(
        spark, job, replace(options, final=True), batch_id=None
    )


def with_hot_key(rows: list[dict], column: str, value) -> list[dict]:
    return [
        row | {column: value} if next(iter(row.values())) % 3 == 0 else row
        for row in rows
    ]


def on_time_actions() -> list[dict]:
    """Return user actions, excluding the few that arrive too late for any practical watermark."""
    actions = records("user_actions")
    return [
        row
        for row in actions
        if not row["event_time"] or row["arrival_time"] - row["event_time"] < DAY
    ]


def attempt(
    number: int, user: int, ip: str, seconds: float = 0, kind: str = "LOGIN_SUCCESS"
) -> dict:
    return {
        "login_id": number,
        "user_id": user,
        "ip": ip,
        "event_type": kind,
        "arrival_time": at(seconds),
    }


def user_ids_in_state(state_df) -> list[int]:
    return sorted(json.loads(row.key)["user_id"] for row in state_df.collect())


@scenario
def carts_are_reported_early_and_released(spark, tmp_path):
    """Cart reports are emitted incrementally, and all state is cleared after the final run."""
    actions = with_hot_key(on_time_actions(), "user_id", 1)
    options = make_run_options(tmp_path, max_delay=2 * DAY)
    first_run_rows, reports_df = run_with_restarts(
        spark, tmp_path, cart_reminder_service, "user_actions", actions, options
    )
    assert_rows_equal(reports_df, expected.cart_reports(actions))
    assert {"reminder", "checkout"} <= {kind for _, kind, *_ in first_run_rows}
    for state_name in ("cart_id", "additions", "quantities", "agenda", "progress"):
        assert read_state(Run(spark, options=options), state_name).isEmpty()


@scenario
def carts_start_from_history(spark, tmp_path):
    """Cart state is bootstrapped from history, and new input after a final run is rejected."""
    actions = records("user_actions")
    start = datetime(2026, 3, 6, 12, 10)
    deliver(tmp_path / "history", "user_actions", actions)
    deliver(
        tmp_path,
        "user_actions",
        [row for row in actions if (row["event_time"] or start) > start - HOUR],
    )
    job = partial(
        cart_reminder_service,
        spark,
        str(tmp_path),
        start_at=start,
        history_dir=str(tmp_path / "history"),
    )
    assert_rows_equal(
        job(make_run_options(tmp_path)),
        [report for report in expected.cart_reports(actions) if report[2] >= start],
    )
    deliver(tmp_path, "user_actions", actions)
    with pytest.raises(StreamingQueryException, match="after a final run"):
        job(make_run_options(tmp_path))


@scenario
def addresses_age_across_restarts(spark, tmp_path):
    """IP address state expires correctly across restarts."""
    logins = with_hot_key(records("login_events"), "user_id", 1)
    first_run_rows, checks_df = run_with_restarts(
        spark,
        tmp_path,
        familiar_address_checks,
        "login_events",
        logins,
        make_run_options(tmp_path),
    )
    assert_rows_equal(checks_df, expected.address_checks(logins))
    assert len(first_run_rows) > checks_df.count() / 4


@scenario
def overlapping_files_are_ordered_and_a_final_run_can_be_resumed(spark, tmp_path):
    """Rows from overlapping files are deduplicated and sorted, and the job can resume after a final run."""
    day_seconds = DAY.total_seconds()
    job = partial(
        familiar_address_checks, spark, str(tmp_path), make_run_options(tmp_path)
    )
    deliver(tmp_path, "login_events", [attempt(2, 1, "b", 10)])
    deliver(tmp_path, "login_events", [attempt(1, 1, "a"), attempt(2, 1, "b", 10)])
    assert job().count() == 4
    deliver(tmp_path, "login_events", [attempt(3, 1, "b", day_seconds)])
    checks_df = (
        job()
        .where("renewal = 'on_write'")
        .select("login_id", "prior_successes", "known_addresses")
    )
    assert_rows_equal(checks_df, [(1, 0, 0), (2, 0, 1), (3, 1, 1)])


@scenario
def an_absent_users_entries_leave_and_late_rows_are_set_aside(spark, tmp_path):
    """State for inactive users is evicted, and late rows are written to a side output."""
    day_seconds = DAY.total_seconds()
    options = make_run_options(tmp_path, max_delay=MINUTE)
    deliver(
        tmp_path,
        "login_events",
        [attempt(1, 1, "a"), attempt(2, 2, "b"), attempt(3, 2, "b", 100, "LOGIN_FAIL")],
    )
    deliver(
        tmp_path,
        "login_events",
        [
            attempt(4, 3, "c", 40),
            attempt(5, 4, "d", 39),
            attempt(6, 5, "e", day_seconds + 61),
        ],
    )
    checks_df = familiar_address_checks(spark, str(tmp_path), options)
    run = Run(spark, options=options)
    assert {row.login_id for row in checks_df.collect()} == {1, 2, 3, 4}
    assert_rows_equal(
        spark.read.parquet(run.path("late_rows")).select("login_id"), [(5,)]
    )
    assert user_ids_in_state(read_state(run, "on_write")) == [3]
    assert user_ids_in_state(read_state(run, "on_access")) == [2, 3]
    assert user_ids_in_state(read_state(run, "progress")) == [2, 3, 5]


@scenario
def counters_by_the_wall_clock_survive_restarts(spark, tmp_path):
    """Counters with a processing-time TTL are restored after a restart."""
    logins = expected.deduplicate_and_sort(
        records("login_events"), "arrival_time", "login_id"
    )
    _, challenges_df = run_with_restarts(
        spark,
        tmp_path,
        login_challenges,
        "login_events",
        logins,
        make_run_options(tmp_path),
    )
    assert_rows_equal(challenges_df, expected.login_challenges(logins))


@scenario
def the_store_expires_values_and_entries_by_the_wall_clock(spark, tmp_path):
    """The state store evicts values and map entries once their processing-time TTL expires."""
    job = partial(
        login_challenges, spark, str(tmp_path), make_run_options(tmp_path), per_user=0
    )
    failed_attempt = partial(attempt, kind="LOGIN_FAIL")
    run = Run(spark, options=make_run_options(tmp_path))
    deliver(
        tmp_path,
        "login_events",
        [
            failed_attempt(1, 1, "a"),
            failed_attempt(2, 1, "a"),
            failed_attempt(3, 2, "b"),
        ],
    )
    job(ttl=2 * SECOND)
    assert (
        user_ids_in_state(read_state(run, "of_user"))
        == user_ids_in_state(read_state(run, "of_address"))
        == [1, 2]
    )
    time.sleep(2)
    deliver(tmp_path, "login_events", [failed_attempt(4, 1, "a")])
    assert_rows_equal(
        job(ttl=2 * SECOND).drop("user_id", "ip"),
        [(1, 0, 0), (2, 1, 1), (3, 0, 0), (4, 0, 0)],
    )
    assert (
        user_ids_in_state(read_state(run, "of_user"))
        == user_ids_in_state(read_state(run, "of_address"))
        == [1]
    )


@scenario
def views_are_labelled_once_and_leave_the_state(spark, tmp_path):
    """Labels are emitted exactly once, and views are evicted from the join state."""
    actions = on_time_actions()
    options = make_run_options(tmp_path, max_delay=2 * DAY)
    job = partial(view_click_labels, salts=2)
    first_run_rows, labels_df = run_with_restarts(
        spark, tmp_path, job, "user_actions", actions, options
    )
    assert_rows_equal(labels_df, expected.view_labels(actions))
    assert {clicked for *_, clicked in first_run_rows} == {True, False} and set(
        first_run_rows
    ) <= set(to_tuples(labels_df))

    def count_views_in_state(**reader_options) -> int:
        return (
            spark.read.format("statestore")
            .options(joinSide="left", operatorId=0, **reader_options)
            .load(checkpoint)
            .count()
        )

    checkpoint = Run(spark, options=options).query_checkpoint()
    assert (
        count_views_in_state(batchId=0)
        > count_views_in_state(batchId=1)
        > count_views_in_state()
        == 0
    )


@scenario
def clicks_match_at_both_bounds_whichever_side_comes_first(spark, tmp_path):
    """The interval join includes both bounds, even when clicks arrive before their view."""

    def make_action(number, kind, seconds, session_id="s"):
        return dict(
            event_id=number,
            event_type=kind,
            event_time=at(seconds),
            session_id=session_id,
            product_id=1,
        )

    clicks = [
        make_action(10 + i, "click", seconds)
        for i, seconds in enumerate([-0.000001, 0, 3600, 3600.000001])
    ]
    deliver(tmp_path, "user_actions", [*clicks, make_action(20, "click", 5, None)])
    deliver(
        tmp_path,
        "user_actions",
        [
            make_action(1, "view", 0),
            make_action(1, "view", 0),
            make_action(2, "view", 0, None),
            *clicks,
        ],
    )
    labels_df = view_click_labels(spark, str(tmp_path), make_run_options(tmp_path))
    assert_rows_equal(
        labels_df.select("view_event_id", "click_event_id"),
        [(1, 11), (1, 12), (2, None)],
    )


@scenario
def extremes_follow_the_changes(spark, tmp_path):
    """CDC events update each customer's min and max in both the changelog and the stored table."""
    changes = records("db_changes")
    job = partial(customer_order_extremes, shards=8)
    first_run_rows, published_df = run_with_restarts(
        spark, tmp_path, job, "db_changes", changes, make_run_options(tmp_path)
    )
    expected_rows = expected.order_extremes(changes)
    assert_rows_equal(published_df, expected_rows)
    assert first_run_rows
    latest_by_customer = {customer: min_max for _, customer, *min_max in expected_rows}
    stored_df = Table.open(spark, str(tmp_path / "output" / "extremes")).read()
    assert_rows_equal(
        stored_df,
        [
            (customer, *min_max)
            for customer, min_max in latest_by_customer.items()
            if min_max[0] is not None
        ],
    )


@scenario
def panes_add_up_across_restarts(spark, tmp_path):
    """Per-pane partial aggregates merge into the correct VWAP across restarts."""
    ticks = with_hot_key(records("stock_ticks"), "symbol", "HOT")
    job = partial(symbol_vwap_flushes, pane_ticks=100, pane_time=DAY)
    first_run_rows, prices_df = run_with_restarts(
        spark, tmp_path, job, "stock_ticks", ticks, make_run_options(tmp_path)
    )
    expected_rows = expected.weighted_prices(ticks)
    assert_rows_equal(
        prices_df,
        [(*row, -(-row[1] // 100), min(row[1], 100)) for row in expected_rows],
    )
    assert first_run_rows and all(
        num_ticks == 100 * num_panes
        for _, num_ticks, *_, num_panes, _ in first_run_rows
    )
    assert read_state(Run(spark, options=make_run_options(tmp_path)), "pane").isEmpty()


@scenario
def a_quiet_symbol_is_flushed_by_the_wall_clock(spark, tmp_path):
    """A processing-time timer flushes the pane of an idle symbol."""
    tick = {
        "tick_id": 1,
        "symbol": "A",
        "price": Decimal("0.10"),
        "volume": 3,
        "event_time": at(0),
    }
    deliver(tmp_path, "stock_ticks", [tick] * 7)
    panes_dir = tmp_path / "output" / "panes"

    def stop_once_flushed(batch_id: int) -> None:
        assert batch_id < 30, "never flushed"
        assert not len(pq.read_table(panes_dir / f"batch_id={batch_id}")), "was flushed"

    options = make_run_options(
        tmp_path, follow=True, freshness=SECOND, after_batch=stop_once_flushed
    )
    with pytest.raises(StreamingQueryException, match="AssertionError: was flushed"):
        symbol_vwap_flushes(spark, str(tmp_path), options, pane_time=SECOND)
    (pane,) = spark.read.parquet(str(panes_dir)).collect()
    assert pane.batch_id > 0 and tuple(pane.result) == (7, 21, 0.1, 0.0)


test_scenario = scenario.as_tests()
