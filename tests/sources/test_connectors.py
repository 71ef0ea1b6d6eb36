import json
from itertools import product

import pyarrow as pa
import pytest
from pyspark.sql.streaming import DataStreamReader

from millrace.jobs.connectors.brokers import drain_queue
from millrace.sources.formats import FORMAT_OPTIONS, read_files, write_files
from millrace.sources.queue import StagingWriter, enqueue, read_committed
from millrace.sources.schemas import SCHEMAS
from millrace.sources.topics import Subscription, from_kafka_columns, stream_kafka
from millrace.streaming.run import RunOptions
from tests.support import assert_rows_equal, at


@pytest.mark.parametrize("file_format", FORMAT_OPTIONS)
def test_edge_case_values_round_trip_in_every_format(spark, tmp_path, file_format):
    # Synthetic strings: every short combination of characters that cause quoting or escaping issues in text formats.
    chars = ["", " ", ",", '"', "\\", "\n", "\r", "\t", "#", "x", "\0"]
    texts = [
        None,
        "null",
        "\\N",
        "﻿é😀 ",
        "long " * 30_000,
        *sorted({"".join(parts) for parts in product(chars, repeat=3)}),
    ]
    rows = [
        (text, n, at(n + 0.000001) if n else None, text) for n, text in enumerate(texts)
    ]
    df = spark.createDataFrame(
        rows, "first string, n int, t timestamp_ntz, last string"
    )
    write_files(df, str(tmp_path / "copy"), file_format)
    assert_rows_equal(
        read_files(spark, str(tmp_path / "copy"), file_format, df.schema), rows
    )


def records(spark, *positions):
    rows = [
        (n, topic, partition, offset, at(offset), None, "é", None)
        for n, (topic, partition, offset) in enumerate(positions)
    ]
    return spark.createDataFrame(rows, SCHEMAS["topic_records"])


@pytest.mark.parametrize(
    ("subscription", "expected"),
    [
        (Subscription(), [0, 1, 2, 3]),
        (Subscription(["a", "b"]), [0, 1, 3]),
        (Subscription(pattern="a.+"), [2]),
        (Subscription(start=at(5), end=at(9)), [1, 2]),
        (Subscription(start={"a": {0: 5}}, end={"b": {1: 9}}), [1, 2]),
    ],
)
def test_subscription_filters_records(spark, subscription, expected):
    records_df = records(spark, ("a", 0, 4), ("a", 0, 5), ("ab", 0, 6), ("b", 1, 9))
    assert_rows_equal(
        subscription.select(records_df).select("record_id"), [(n,) for n in expected]
    )


def test_kafka_options_and_columns(spark):
    assert Subscription(pattern="e.*").kafka_options() == {
        "subscribePattern": "e.*",
        "startingOffsets": "earliest",
    }
    assert Subscription(["a", "b"], start=at(0)).kafka_options() == {
        "subscribe": "a,b",
        "startingTimestamp": "1772935200000",
    }
    assert json.loads(
        Subscription(start={"a": {0: 5}}).kafka_options()["startingOffsets"]
    ) == {"a": {"0": 5}}
    kafka_df = spark.sql(
        "SELECT 'a' topic, 1 partition, 2L offset, timestamp_millis(1772935200000) timestamp, X'6b' key, X'ff' value"
    )
    assert_rows_equal(
        from_kafka_columns(kafka_df),
        [(2 * 65536 + 1, "a", 1, 2, at(0), "k", None, b"\xff")],
    )


def test_stream_kafka_passes_subscription_options_and_applies_end_offset(
    spark, monkeypatch
):
    columns = [
        "'a' topic",
        "0 partition",
        "id offset",
        "now() timestamp",
        "X'' key",
        "X'' value",
    ]
    captured_options = {}
    kafka_df = spark.range(4).selectExpr(*columns)
    monkeypatch.setattr(
        DataStreamReader,
        "load",
        lambda reader, **options: captured_options.update(options) or kafka_df,
    )
    result_df = stream_kafka(spark, "nowhere:1", Subscription(["a"], end={"a": {0: 2}}))
    assert (
        captured_options.items()
        >= {
            "format": "kafka",
            "kafka.bootstrap.servers": "nowhere:1",
            "subscribe": "a",
        }.items()
    )
    assert result_df.dtypes == records(spark).dtypes
    assert_rows_equal(result_df.select("log_offset"), [(0,), (1,)])


def test_queue_source_resumes_existing_splits_and_discovers_new_splits(spark, tmp_path):
    queue_path = str(tmp_path / "queue")
    options = RunOptions(str(tmp_path / "output"))
    enqueue(
        records(spark, ("a/é", 0, -5), ("a/é", 0, 70), ("a/é", 0, 70), ("", 1, 0)),
        queue_path,
    )
    drain_queue(spark, queue_path, options)
    enqueue(records(spark, ("a/é", 0, 71), ("new", 3, 9)), queue_path)
    assert_rows_equal(
        drain_queue(spark, queue_path, options),
        [("a/é", 0, 4, -5, 71, 8), ("", 1, 1, 0, 0, 2), ("new", 3, 1, 9, 9, 2)],
    )


def test_queue_sink_commits_idempotently_and_hides_aborted_batches(spark, tmp_path):
    writer = StagingWriter(str(tmp_path))

    def stage_record(record_id):
        return [
            writer.write(iter([pa.record_batch({"record_id": [record_id]})])),
            writer.write(iter([])),
            None,
        ]

    commit_messages = stage_record(1)
    writer.commit(commit_messages, 0)
    writer.commit(stage_record(1), 0)
    writer.abort(commit_messages, 0)
    writer.abort(stage_record(2), 1)
    stage_record(3)
    assert_rows_equal(read_committed(spark, str(tmp_path)).select("record_id"), [(1,)])
    assert len(list((tmp_path / "staged").iterdir())) == 2
