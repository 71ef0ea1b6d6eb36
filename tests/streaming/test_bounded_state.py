"""Tests that state size and the data read per micro-batch stay bounded as a stream runs."""

import pytest

from millrace.functions.times import DAY, HOUR
from millrace.jobs.clickstream.audience import live_active_users
from millrace.jobs.search.assistant import conversation_memory
from millrace.jobs.state.messages import approx_dedup_messages, dedup_messages_ttl
from millrace.streaming.keyed_state import KeyedState
from millrace.streaming.merging import merge_sums_into
from millrace.streaming.run import Run, RunOptions
from tests.support import Scenarios, assert_rows_equal, at, deliver

scenario = Scenarios()


def hourly_messages(hours: range) -> list[dict]:
    """Build one message per hour, with message IDs that repeat every 100 hours."""
    times = {hour: at(0) + hour * HOUR for hour in hours}
    return [
        dict(event_id=n, message_id=str(n % 100), arrival_time=time, event_time=time)
        for n, time in times.items()
    ]


@scenario
def keyed_state_reads_only_the_touched_keys_and_replays_count_once(spark, tmp_path):
    run = Run(spark, options=RunOptions(str(tmp_path), state_partitions=2))

    def increment_hits(totals: KeyedState, num_keys: int, version: int):
        merge_sums_into(
            totals,
            spark.range(num_keys).selectExpr("nullif(id, 0) AS key", "1L AS hits"),
            version,
        )
        return totals.written(version).select("key", "hits")

    with KeyedState(run, "totals", ["key"]) as totals:
        for version, num_keys in enumerate([5000, 2, 0, 2]):
            increment_hits(totals, num_keys, version)
        (query,) = spark.streams.active
        assert [
            progress.numInputRows
            for progress in query.recentProgress
            if progress.numInputRows
        ] == [5000, 2, 2]
    assert not spark.streams.active and not list(
        (tmp_path / "_restart" / "exchange" / "totals").glob("*-[01]-*")
    )
    with KeyedState(run, "totals", ["key"]) as totals:
        assert_rows_equal(increment_hits(totals, 2, version=3), [(None, 3), (1, 3)])
        assert_rows_equal(
            increment_hits(totals, 3, version=7), [(None, 4), (1, 4), (2, 2)]
        )


@scenario
def a_conversation_goes_on_from_its_last_turns(spark, tmp_path):
    for batch in (
        [(1, 0), (1, 2), (1, 3), (1, 4), (1, 5), (2, 1)],
        [(1, 5), (1, 6), (2, 0)],
        [(1, 1), (2, 2)],
    ):
        deliver(
            tmp_path,
            "conversations",
            [dict(conv_id=c, turn=n, role="user", text=str(n)) for c, n in batch],
        )
    memory_df = conversation_memory(
        spark,
        str(tmp_path),
        RunOptions(files_per_batch=1, state_partitions=2),
        length=2,
    )
    turns = [
        (conv_id, n)
        for conv_id, num_turns in {1: 7, 2: 3}.items()
        for n in range(num_turns)
    ]
    assert_rows_equal(
        memory_df,
        [
            (c, n + 1, n, "user", [f"user: {m}" for m in range(n)][-2:])
            for c, n in turns
        ],
    )


@scenario
def message_ids_and_released_rows_are_forgotten(spark, tmp_path):
    options = RunOptions(str(tmp_path / "output"))
    for start in (0, 120):
        deliver(tmp_path, "user_actions", hourly_messages(range(start, start + 120)))
        assert (
            dedup_messages_ttl(spark, str(tmp_path), options, ttl=DAY).count()
            == start + 120
        )
        run = Run(spark, options=options)
        assert [
            run.state(name).read().count() for name in ("recent_ids", "arrivals")
        ] == [24, 1]


@scenario
def a_backlog_meets_the_bloom_filter_in_parts(spark, tmp_path):
    options = RunOptions(str(tmp_path / "output"))
    deliver(tmp_path, "user_actions", hourly_messages(range(190)))
    deduplicated_df = approx_dedup_messages(
        spark, str(tmp_path), options, longest_stretch=4 * DAY
    )
    assert_rows_equal(
        deduplicated_df.select("event_id"), [(event_id,) for event_id in range(100)]
    )
    assert len(list((tmp_path / "output" / "messages").glob("batch_id=*"))) == 2
    assert Run(spark, options=options).state("arrivals").read().count() == 1


@scenario
def active_users_are_published_before_the_input_ends(spark, tmp_path):
    def interrupt_stream(batch_id: int) -> None:
        raise InterruptedError

    for start in (0, 3):
        deliver(tmp_path, "user_actions", hourly_messages(range(start, start + 3)))
    with pytest.raises(Exception, match="InterruptedError"):
        live_active_users(
            spark,
            str(tmp_path),
            RunOptions(
                f"{tmp_path}/output", files_per_batch=1, after_batch=interrupt_stream
            ),
        )
    # The latest timestamp is still buffered, so the watermark is 20 seconds before the second action (at one hour).
    assert spark.read.parquet(str(tmp_path / "output" / "active_users")).count() == 59


test_scenario = scenario.as_tests()
