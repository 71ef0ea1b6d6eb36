"""Test that arrival-order results are independent of how rows are split across files, micro-batches and runs."""

from dataclasses import replace

import pyarrow.parquet as pq
import pytest

from millrace.functions.times import SECOND
from millrace.jobs.catalog import discover_jobs
from millrace.jobs.state.counters import count_windows
from millrace.streaming.arrivals import process_in_arrival_order
from millrace.streaming.run import Run, RunOptions
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    at,
    data_dir,
    deliver,
    for_each_job,
    to_tuples,
)

JOBS = discover_jobs()
STREAMS = {
    "count_windows": "user_actions",
    "dedup_messages_ttl": "user_actions",
    "keyed_line_counter": "topic_records",
    "late_window_firings": "payments",
    "order_lifecycle_events": "topic_records",
    "order_minute_metrics": "order_stream",
    "spend_retract_stream": "payments",
    "user_order_windows": "order_stream",
}


def actions(event_ids, second=0):
    return [
        {
            "event_id": n,
            "user_id": 1,
            "amount": 1,
            "arrival_time": at(second),
            "source_partition": 0,
        }
        for n in event_ids
    ]


@for_each_job(STREAMS)
def test_job_matches_sql_when_input_files_overlap_in_time(spark, tmp_path, name):
    source_table = pq.read_table(f"{data_dir('sf0.01')}/{STREAMS[name]}.parquet")
    for start in (1, 0):
        deliver(
            tmp_path,
            STREAMS[name],
            source_table.take(list(range(start, len(source_table), 2))),
        )
    (tmp_path / "product_versions.parquet").symlink_to(
        f"{data_dir('sf0.01')}/product_versions.parquet"
    )
    assert assert_matches_sql(
        JOBS[name](spark, str(tmp_path), RunOptions(files_per_batch=1)),
        JOBS[name],
        tmp_path,
    )


def test_buffers_rows_until_timestamp_is_complete_and_excludes_late_rows(
    spark, tmp_path
):
    options = RunOptions(str(tmp_path / "output"))
    expected = [(1, 1, 1, 100, 100, 100, 100)]

    def deliver_and_run(rows, **overrides):
        deliver(tmp_path, "user_actions", rows)
        return count_windows(spark, str(tmp_path), replace(options, **overrides))

    assert deliver_and_run(actions(range(51, 151)), final=False).isEmpty()
    assert_rows_equal(deliver_and_run(actions(range(1, 51))), expected)
    assert_rows_equal(deliver_and_run(actions(range(1, 101))), expected)
    with pytest.raises(Exception, match="give it a max_delay"):
        deliver_and_run(actions([0], second=-5))
    assert_rows_equal(deliver_and_run([], max_delay=SECOND), expected)
    assert_rows_equal(
        spark.read.parquet(str(tmp_path / "output" / "late_rows")).select("event_id"),
        [(0,)],
    )


def test_failed_batch_is_retried_with_same_rows_before_new_data(spark, tmp_path):
    run = Run(spark, str(tmp_path), RunOptions(str(tmp_path / "output")))
    attempts = []

    def fail_first_attempt(batch):
        attempts.append(
            (batch.version, sorted(to_tuples(batch.rows.select("event_id"))))
        )
        if len(attempts) == 1:
            raise ConnectionError

    deliver(tmp_path, "user_actions", actions([1, 2]))
    with pytest.raises(ConnectionError):
        process_in_arrival_order(
            run, run.stream("user_actions"), fail_first_attempt, ["event_id"]
        )
    deliver(tmp_path, "user_actions", actions([3], second=1))
    process_in_arrival_order(
        run, run.stream("user_actions"), fail_first_attempt, ["event_id"]
    )
    assert attempts[0] == attempts[1] and [rows for _, rows in attempts[1:]] == [
        [(1,), (2,)],
        [(3,)],
    ]


def test_high_water_marks_are_correct_across_small_batches_and_buffer_eviction(
    spark, tmp_path
):
    arrivals = [
        (payment_id, payment_id // 3 * 10, payment_id * 37 % 50 + payment_id)
        for payment_id in range(28)
    ]
    rows = [
        {
            "payment_id": payment_id,
            "arrival_time": at(arrival_sec),
            "event_time": at(event_sec),
        }
        for payment_id, arrival_sec, event_sec in arrivals
    ]
    for start in range(0, 28, 4):
        deliver(tmp_path, "payments", rows[max(0, start - 1) : start + 4])
    run = Run(
        spark,
        str(tmp_path),
        RunOptions(files_per_batch=1, max_delay=10 * SECOND, final=True),
    )
    high_water_marks = []

    def collect_high_water_marks(batch):
        high_water_marks.extend(
            to_tuples(
                batch.with_high_water("payment_id").select("payment_id", "high_water")
            )
        )

    process_in_arrival_order(
        run,
        run.stream("payments"),
        collect_high_water_marks,
        ["payment_id"],
        clocks=["event_time"],
    )
    assert sorted(high_water_marks) == [
        (
            payment_id,
            at(
                max(
                    [
                        event_sec,
                        *(
                            other_event_sec
                            for _, other_arrival_sec, other_event_sec in arrivals
                            if other_arrival_sec < arrival_sec
                        ),
                    ]
                )
            ),
        )
        for payment_id, arrival_sec, event_sec in arrivals
    ]
    assert run.state("arrivals").read().distinct().count() == 16
