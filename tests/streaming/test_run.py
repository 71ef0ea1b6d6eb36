import time
from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace

import pytest
from pyspark.sql.functions import col

from millrace.functions.times import MILLISECOND, MINUTE, ZERO_DURATION, SECOND
from millrace.jobs.connectors.files import hourly_partition_commit
from millrace.jobs.fraud.spending import rapid_spending_alerts
from millrace.jobs.models.features import user_realtime_features
from millrace.operators.joins import band_join
from millrace.streaming.event_order import process_in_event_order
from millrace.streaming.run import EVENT_CLOCK, STREAM_DEFAULTS, Run, RunOptions
from tests.support import assert_rows_equal, at, deliver, to_tuples


def actions(*seconds):
    return [
        {
            "event_id": second,
            "user_id": 1,
            "event_time": at(second),
            "arrival_time": at(second),
            "source_partition": 0,
        }
        for second in seconds
    ]


def test_emits_rows_once_in_event_order_and_routes_late_rows_to_side_output(
    spark, tmp_path
):
    for batch in ([0, 30, 100], [89, 90, 200], [150, 195]):
        deliver(tmp_path, "user_actions", actions(*batch))
    run = Run(
        spark,
        str(tmp_path),
        RunOptions(files_per_batch=1, max_delay=10 * SECOND, final=True),
    )
    emitted = []

    def collect_rows(release):
        emitted.append(
            sorted(
                to_tuples(release.rows.select("event_id", release.covers("event_time")))
            )
        )

    process_in_event_order(
        run, run.stream("user_actions"), collect_rows, lookback=MINUTE
    )
    assert emitted == [
        [(0, True), (30, True)],
        [(30, False), (90, True), (100, True)],
        [],
        [(195, True), (200, True)],
    ]
    assert_rows_equal(
        run.output("late_rows").read().select("event_id"), [(89,), (150,)]
    )

    deliver(tmp_path, "user_actions", actions(300))
    with pytest.raises(Exception, match="after a final run"):
        process_in_event_order(run, run.stream("user_actions"), collect_rows)


def test_follow_mode_requires_max_delay(spark, tmp_path):
    deliver(tmp_path, "payments", [])
    with pytest.raises(ValueError, match="max_delay"):
        rapid_spending_alerts(spark, str(tmp_path), RunOptions(follow=True))


def test_inactive_users_are_evicted_from_state_and_final_run_is_idempotent(
    spark, tmp_path
):
    payments = [(1, 1, 0), (2, 2, 1000), (3, 2, 1200)]
    rows = [
        {
            "payment_id": n,
            "user_id": user,
            "amount": 6000,
            "event_time": at(t),
            "arrival_time": at(t),
        }
        for n, user, t in payments
    ]
    deliver(tmp_path, "payments", rows)
    options = RunOptions(str(tmp_path / "output"), max_delay=ZERO_DURATION)
    assert rapid_spending_alerts(spark, str(tmp_path), options).isEmpty()
    assert_rows_equal(
        Run(spark, options=options).state("open_sprees").read().select("user_id"),
        [(2,)],
    )
    for _ in range(2):
        assert_rows_equal(
            rapid_spending_alerts(spark, str(tmp_path), replace(options, final=True)),
            [(3, 2, at(1200), 12000)],
        )


def test_watermark_evicts_window_state_and_session_config_is_restored(spark, tmp_path):
    deliver(tmp_path, "user_actions", actions(0, 400, 800, 5000))
    options = RunOptions(str(tmp_path / "output"), max_delay=MINUTE)
    assert user_realtime_features(spark, str(tmp_path), options).count() == 4
    assert (
        spark.read.format("statestore")
        .load(Run(spark, options=options).query_checkpoint())
        .count()
        == 1
    )
    assert all(spark.conf.get(key, None) is None for key in STREAM_DEFAULTS)

    deliver(tmp_path, "user_actions", actions(1))
    metrics = {}
    user_realtime_features(
        spark, str(tmp_path), replace(options, on_metrics=metrics.__setitem__)
    )
    assert metrics["dropped_as_late"]["rows"] == 1
    with pytest.raises(RuntimeError, match="checkpoint"):
        user_realtime_features(
            spark,
            str(tmp_path),
            replace(options, checkpoint_dir=str(tmp_path / "elsewhere")),
        )


def test_stream_stream_band_join(spark, tmp_path):
    for batch in ([0, 21], [10, 20], [31, 500]):
        deliver(tmp_path, "user_actions", actions(*batch))
    run = Run(spark, str(tmp_path), RunOptions(files_per_batch=1, max_delay=MINUTE))
    left, right = (
        run.watermarked(run.stream("user_actions")).select(
            "user_id", col("event_id").alias(name), col(EVENT_CLOCK).alias(f"{name}_at")
        )
        for name in "ab"
    )
    pairs = run.output("pairs")
    joined = band_join(
        left,
        right,
        ["user_id"],
        left_time="a_at",
        right_time="b_at",
        lower=SECOND,
        upper=10 * SECOND,
    )
    run.consume(joined, pairs.append, state_partitions=1)
    assert_rows_equal(
        pairs.read().select("a", "b"), [(0, 10), (10, 20), (20, 21), (21, 31)]
    )
    assert (
        spark.read.format("statestore")
        .option("joinSide", "left")
        .load(run.query_checkpoint())
        .where("value.a < 500")
        .isEmpty()
    )


def test_follow_mode_commits_partitions_as_files_arrive(spark, tmp_path):
    deliver(tmp_path, "user_actions", actions(0, 7205))
    batches = []
    options = RunOptions(
        str(tmp_path / "output"),
        follow=True,
        freshness=200 * MILLISECOND,
        after_batch=batches.append,
    )
    committed = Run(spark, options=options).output("committed_partitions")

    def wait_for_batch(batch_id):
        deadline = time.monotonic() + 120
        while (
            batch_id not in batches
            and not job_future.done()
            and time.monotonic() < deadline
        ):
            time.sleep(0.1)

    with ThreadPoolExecutor(1) as pool:
        job_future = pool.submit(
            hourly_partition_commit, spark, str(tmp_path), options, database="following"
        )
        try:
            wait_for_batch(0)
            assert committed.read().isEmpty()
            deliver(
                tmp_path,
                "user_actions",
                [
                    *actions(7206, -3600),
                    {"event_id": 9, "arrival_time": at(0), "source_partition": 0},
                ],
            )
            wait_for_batch(1)
            for query in spark.streams.active:
                query.processAllAvailable()
        finally:
            for query in spark.streams.active:
                query.stop()
    assert_rows_equal(
        job_future.result().select("event_hour", "row_count", "committed"),
        [("01", 1, True), ("02", 1, True), ("04", 2, False)],
    )
    assert_rows_equal(
        spark.table("following.actions").select("event_id"), [(0,), (-3600,)]
    )
    assert sorted(
        marker.parent.name for marker in tmp_path.glob("output/actions/*/*/_SUCCESS")
    ) == [
        "event_hour=01",
        "event_hour=02",
    ]
    assert spark.read.parquet(str(tmp_path / "output" / "untimed_actions")).count() == 1
