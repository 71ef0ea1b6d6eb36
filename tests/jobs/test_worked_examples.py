"""Small test cases with hand-computed expected results."""

import json
from datetime import date, datetime
from decimal import Decimal

from millrace.jobs.cdc.search_documents import order_search_documents
from millrace.jobs.clickstream.audience import live_active_users
from millrace.jobs.orders.buyers import buyer_cohort_retention, offline_feature_sync
from millrace.jobs.orders.dashboards import top_products_dashboard
from millrace.streaming.run import RunOptions
from tests.support import Scenarios, assert_rows_equal, at, deliver

scenario = Scenarios()
ONE_FILE_PER_BATCH = RunOptions(files_per_batch=1, state_partitions=2)
ORDER = "order_id user_id product_id amount currency event_time"
DAY_SECONDS = 86_400


def add(tmp_path, table: str, columns: str, *rows: tuple) -> None:
    deliver(tmp_path, table, [dict(zip(columns.split(), row)) for row in rows])


@scenario
def a_later_order_changes_the_ranking(spark, tmp_path):
    first_batch = [
        (n, 1, product, 5, "USD", at(n)) for n, product in enumerate([4, 3, 2, 1, None])
    ]
    add(tmp_path, "order_stream", ORDER, *first_batch)
    add(
        tmp_path,
        "order_stream",
        ORDER,
        first_batch[1],
        (5, 1, 4, 1, "USD", at(299)),
        (6, 1, 3, None, "USD", at(300)),
    )
    ranking = [
        (at(0), 1, 4, 2, 6, 6, 26),
        (at(0), 2, 1, 1, 5, 6, 26),
        (at(0), 3, 2, 1, 5, 6, 26),
    ]
    assert_rows_equal(
        top_products_dashboard(spark, str(tmp_path), ONE_FILE_PER_BATCH),
        [*ranking, (at(300), 1, 3, 1, 0, 1, 0)],
    )


@scenario
def half_of_a_cohort_returns(spark, tmp_path):
    purchases = [
        (1, 10, 0),
        (2, None, 0),
        (1, 3, 2),
        (1, -1, 2),
        (3, 7, 2),
        (None, 9, 0),
    ]
    orders = [
        (n, user, 1, amount, "USD", at(day * DAY_SECONDS))
        for n, (user, amount, day) in enumerate(purchases)
    ]
    add(tmp_path, "order_stream", ORDER, *orders, orders[0])
    first_date = date(2026, 3, 8)
    second_date = date(2026, 3, 10)
    cohorts = [
        (first_date, 0, 2, 2, 1.0, 2, 10),
        (first_date, 2, 2, 1, 0.5, 2, 2),
        (second_date, 0, 1, 1, 1.0, 1, 7),
    ]
    assert_rows_equal(buyer_cohort_retention(spark, str(tmp_path)), cohorts)


@scenario
def orders_are_valued_at_the_rate_of_their_time(spark, tmp_path):
    add(
        tmp_path,
        "currency_rates",
        "currency rate update_time",
        ("EUR", Decimal("1.005"), at(10)),
        ("EUR", 2, at(20)),
    )
    purchases = [(1, "EUR", 9), (1, "EUR", 10), (1, "eur", 20), (2, "EUR", 20)]
    orders = [
        (n, 7, product, 1, currency, at(second))
        for n, (product, currency, second) in enumerate(purchases)
    ]
    add(tmp_path, "order_stream", ORDER, *orders, orders[3])
    total_usd = Decimal("3.01")
    assert_rows_equal(
        offline_feature_sync(spark, str(tmp_path)),
        [(7, 1, 3, 0.75, total_usd), (7, 2, 1, 0.25, total_usd)],
    )


@scenario
def a_late_action_counts_from_the_first_step_that_has_not_fired(spark, tmp_path):
    def at_minute(minute, second=0):
        return datetime(2026, 3, 7, 23, minute, second)

    actions = [
        (1, at_minute(57, 30)),
        (None, at_minute(58, 20)),
        (2, at_minute(57)),
        (1, at_minute(59, 20)),
    ]
    rows = [
        (n, user, event_time, at(n)) for n, (user, event_time) in enumerate(actions)
    ]
    add(
        tmp_path,
        "user_actions",
        "event_id user_id event_time arrival_time",
        *rows,
        rows[0],
    )
    early_firings = [
        (at_minute(58), False, at(1), 1, 1),
        (at_minute(59), False, at(3), 3, 2),
    ]
    result = live_active_users(spark, str(tmp_path)).drop("window_start")
    assert_rows_equal(
        result, [*early_firings, (datetime(2026, 3, 8), True, None, 4, 2)]
    )


@scenario
def documents_follow_renames_moves_and_deletes(spark, tmp_path):
    def write_cdc_events(first_lsn, *changes):
        rows = [
            (
                lsn,
                f"public.{table}",
                "u" if after_image else "d",
                row_id,
                json.dumps(after_image),
            )
            for lsn, (table, row_id, after_image) in enumerate(changes, first_lsn)
        ]
        add(tmp_path, "db_changes", "lsn source_table op row_id after_row", *rows)

    orders = [
        ("orders_2026", n, {"status": "PAID", "customer_id": 1}) for n in (1, 2, 3)
    ]
    items = [
        ("order_items", n, {"order_id": 1, "product_id": n, "quantity": 2})
        for n in (1, 2)
    ]
    write_cdc_events(
        0,
        ("customers", 1, {"name": "Kim"}),
        ("products", 1, {"name": "Flour"}),
        *orders,
        *items,
    )
    moved_item = ("order_items", 2, {"order_id": 2, "product_id": 2})
    write_cdc_events(
        10, ("products", 1, {"name": "Rye"}), moved_item, ("orders_2025", 3, None)
    )
    documents = [
        (1, "PAID", 1, "Kim", [1], [2], ["Rye"]),
        (2, "PAID", 1, "Kim", [2], [None], [None]),
    ]
    assert_rows_equal(
        order_search_documents(spark, str(tmp_path), ONE_FILE_PER_BATCH), documents
    )


test_scenario = scenario.as_tests()
