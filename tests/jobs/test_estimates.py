"""Check that approximate jobs stay within their error bounds."""

import math
from bisect import bisect_left, bisect_right

import pyarrow.parquet as pq
import pytest

from millrace.jobs.sketches.estimates import (
    approx_amount_percentiles,
    approx_daily_users,
    approx_product_frequency,
)
from millrace.jobs.state.messages import approx_dedup_messages
from millrace.streaming.run import RunOptions
from tests.support import (
    data_dir,
    deliver,
    run_duckdb,
    split_by_arrival,
    to_tuples,
    crash_and_restart,
)


def query_exact_rows(sql: str) -> list[tuple]:
    return to_tuples(run_duckdb(sql, data_dir("sf0.1")))


def test_daily_users(spark):
    visits = query_exact_rows(
        "SELECT DISTINCT event_time::DATE, user_id FROM user_actions"
    )
    visits = [visit for visit in visits if None not in visit]
    estimates = to_tuples(approx_daily_users(spark, data_dir("sf0.1")))
    assert {day for day, *_ in estimates} == {day for day, _ in visits}
    for day, daily_users, cumulative_users in estimates:
        assert math.isclose(
            daily_users,
            sum(visit_date == day for visit_date, _ in visits),
            rel_tol=0.03,
        )
        assert math.isclose(
            cumulative_users,
            len({user_id for visit_date, user_id in visits if visit_date <= day}),
            rel_tol=0.03,
        )


def test_product_frequency(spark):
    exact_counts = dict(
        query_exact_rows(
            "SELECT product_id, count(*) FROM user_actions WHERE product_id IS NOT NULL GROUP BY 1"
        )
    )
    estimates = dict(to_tuples(approx_product_frequency(spark, data_dir("sf0.1"))))
    errors = [
        estimates[product_id] - count for product_id, count in exact_counts.items()
    ]
    error_bound = math.ceil(sum(exact_counts.values()) / 10_000)
    assert len(estimates) == len(exact_counts) and min(errors) >= 0
    assert sum(error > error_bound for error in errors) <= 0.01 * len(exact_counts)


def test_amount_percentiles(spark):
    sorted_amounts_sql = """SELECT currency, list(amount ORDER BY amount) FROM payments
        WHERE amount IS NOT NULL AND currency IS NOT NULL GROUP BY currency"""
    amounts_by_currency = dict(query_exact_rows(sorted_amounts_sql))
    for currency, count, *estimates in to_tuples(
        approx_amount_percentiles(spark, data_dir("sf0.1"))
    ):
        amounts = amounts_by_currency.pop(currency)
        assert count == len(amounts)
        for quantile, value in zip((0.5, 0.95, 0.99), estimates):
            min_rank = bisect_left(amounts, value) + 1
            max_rank = bisect_right(amounts, value)
            tolerance = 0.001 * count + 1
            assert (
                min_rank <= max_rank
                and min_rank - tolerance <= quantile * count <= max_rank + tolerance
            )
    assert not amounts_by_currency


def test_bloom_dedup_removes_duplicates_with_few_false_positives_after_crash(
    spark, tmp_path
):
    for batch in split_by_arrival(
        pq.read_table(f"{data_dir('sf0.1')}/user_actions.parquet"), 4
    ):
        deliver(tmp_path, "user_actions", batch)
    first_occurrences = query_exact_rows(
        """SELECT message_id, event_id, arrival_time FROM user_actions WHERE message_id IS NOT NULL
           QUALIFY row_number() OVER (PARTITION BY message_id ORDER BY arrival_time, event_id) = 1"""
    )
    result_df = crash_and_restart(
        spark,
        lambda options: approx_dedup_messages(spark, str(tmp_path), options),
        RunOptions(files_per_batch=1),
        2,
    )
    deduped_rows = to_tuples(result_df)
    assert len(deduped_rows) == len(set(deduped_rows)) and set(deduped_rows) <= set(
        first_occurrences
    )
    assert len(deduped_rows) >= 0.999 * len(first_occurrences)


@pytest.mark.parametrize(
    "first_capacity", [{}, {"capacity": 100}], ids=["default", "too small"]
)
def test_bloom_dedup_meets_error_bound_or_raises_when_input_grows_tenfold(
    spark, tmp_path, first_capacity
):
    actions = pq.read_table(f"{data_dir('sf0.01')}/user_actions.parquet")
    (first_batch, *remaining_batches), options = split_by_arrival(
        actions, 10
    ), RunOptions(str(tmp_path / "output"))
    deliver(tmp_path, "user_actions", first_batch)
    approx_dedup_messages(spark, str(tmp_path), options, **first_capacity)
    for batch in remaining_batches:
        deliver(tmp_path, "user_actions", batch)
    if first_capacity:
        with pytest.raises(RuntimeError, match="resume with a capacity"):
            approx_dedup_messages(spark, str(tmp_path), options, **first_capacity)
    deduped_ids = [
        message_id
        for message_id, *_ in to_tuples(
            approx_dedup_messages(spark, str(tmp_path), options)
        )
    ]
    assert (
        len(deduped_ids)
        == len(set(deduped_ids))
        >= 0.998 * len(actions["message_id"].drop_null().unique())
    )
