import random

import pytest
from pyspark.sql.functions import col, isnotnull

from millrace.functions.times import SECOND
from millrace.jobs.accounts.addresses import (
    AddressSuccessCounters,
    select_login_attempts,
)
from millrace.jobs.clickstream.cart_service import build_cart_reports
from millrace.jobs.market.vwap import VWAP_AGGREGATOR
from millrace.keyed.extremes import compute_min_max_changes
from millrace.keyed.on_tables import process_table, compute_state_at
from millrace.keyed.process import KeyedProcess
from millrace.keyed.state import StateTtl, ValueStateDescriptor
from millrace.operators.custom import aggregate_with
from millrace.sources.inputs import read_input
from tests.keyed import expected
from tests.support import assert_rows_equal, at, data_dir, records


class EchoProcessor(KeyedProcess):
    """Emit each row and timer event along with a counter that has a 10-second TTL."""

    keys, order = ["key"], ["time", "id"]
    state = {"count": ValueStateDescriptor("bigint", StateTtl(10 * SECOND))}
    returns = "key string, event string, time timestamp_ntz, count bigint"

    def on_row(self, row, context):
        yield row.key, f"row {row.id}", context.now, context["count"].get(0)
        context["count"].set(context["count"].get(0) + 1)
        context.timers["soon"] = context.now + 5 * SECOND

    def on_timer(self, name, context):
        yield *context.key, name, context.now, context["count"].get(0)


def test_same_timestamp_processes_expiry_then_rows_then_timers(spark):
    rows = [
        (None, at(second), row_id)
        for second, row_id in [(0, 1), (5, 2), (5, 2), (5, None), (15, 3)]
    ]
    rows.append(("untimed", None, 4))
    df = spark.createDataFrame(rows, "key string, time timestamp_ntz, id int")
    expected_events = [
        ("row 1", 0, 0),
        ("row None", 5, 1),
        ("row 2", 5, 2),
        ("soon", 10, 3),
        ("row 3", 15, 0),
        ("soon", 20, 1),
    ]
    assert_rows_equal(
        process_table(df, EchoProcessor()),
        [(None, event, at(time), count) for event, time, count in expected_events],
    )
    assert_rows_equal(
        compute_state_at(df, EchoProcessor(), at(10)),
        [(None, 3, [("soon", at(10))], at(10))],
    )
    assert_rows_equal(compute_state_at(df, EchoProcessor(), at(26)), [])


def test_cart_reports_in_batch_mode(spark, any_blocks):
    actions_df = read_input(spark, data_dir("sf0.01"), "user_actions")
    assert_rows_equal(
        build_cart_reports(actions_df), expected.cart_reports(records("user_actions"))
    )


def test_address_ttl_in_batch_mode(spark):
    attempts_df = select_login_attempts(
        read_input(spark, data_dir("sf0.01"), "login_events")
    )
    assert_rows_equal(
        process_table(attempts_df, AddressSuccessCounters()),
        expected.address_checks(records("login_events")),
    )


@pytest.mark.parametrize("shards", [1, 7])
def test_min_max_handles_group_changes_deletes_ties_and_stale_updates(spark, shards):
    rng = random.Random(shards)
    groups = ["hot"] * 6 + ["a", "b", None]
    values = [None, 0, 0, 2**63 - 1, *range(-300, 300)]
    changes = [
        (
            rng.randrange(400),
            sequence,
            at((sequence + rng.randrange(300)) // 4),
            rng.choice(groups),
            rng.choice(values),
        )
        for sequence in range(1500)
    ]
    changes += changes[::9] + [
        (row_id, 2000 + row_id, at(999), None, None) for row_id in range(400)
    ]
    changes_df = spark.createDataFrame(
        changes,
        "id int, sequence long, arrival timestamp_ntz, group string, value long",
    )
    assert_rows_equal(
        compute_min_max_changes(changes_df, shards).drop("arrival"),
        expected.extreme_changes(changes),
    )


def test_vwap_in_batch_mode(spark):
    ticks_df = read_input(spark, data_dir("sf0.01"), "stock_ticks").where(
        isnotnull("price") & (col("volume") > 0)
    )
    prices_df = aggregate_with(
        ticks_df.repartition(5), ["symbol"], VWAP_AGGREGATOR, "total"
    ).select("symbol", "total.*")
    assert_rows_equal(prices_df, expected.weighted_prices(records("stock_ticks")))
