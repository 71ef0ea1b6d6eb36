import json
from collections import Counter, defaultdict
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from millrace.jobs.audits.erasure import (
    ErasureIncomplete,
    erase_users,
    get_erasure_requests,
)
from millrace.jobs.audits.payloads import payload_schema_drift
from millrace.sources.erasable import ParquetStore, CheckpointedCounts
from millrace.streaming.run import Run
from tests.support import Scenarios, assert_rows_equal, at, deliver, records

scenario = Scenarios()
JSON_TYPES = {
    type(None): "null",
    bool: "boolean",
    str: "string",
    list: "array",
    dict: "object",
}
JSON_TYPES |= {int: "number", float: "number"}


@scenario
def drift_equals_a_count_with_the_json_module(spark, tmp_path):
    edge_cases = [
        '{"a": 1, "\\u0061": null}',
        "{}",
        ' {"A" : 1e400, "": [], "a.b": {"c": 1}, "ok": true} ',
        "[{}]",
        "{} {}",
    ]
    rows = records("topic_records") + [
        {"topic": "corrections", "record_time": at(0), "body": body}
        for body in edge_cases
    ]
    deliver(tmp_path, "topic_records", rows)
    bodies, expected = defaultdict(list), []
    for row in rows:
        try:
            if isinstance(body := json.loads(row["body"] or ""), dict):
                bodies[row["topic"]].append((row["record_time"].date(), body))
        except ValueError:
            continue
    for topic in ("events-json", "order-commands", "corrections"):
        fields, daily_counts = {
            name for _, body in bodies[topic] for name in body
        }, Counter(day for day, _ in bodies[topic])
        type_counts = Counter(
            (day, name, JSON_TYPES[type(body[name])] if name in body else "missing")
            for day, body in bodies[topic]
            for name in fields
        )
        for (day, *field_and_type), count in type_counts.items():
            is_new = (
                day
                == min(d for d in daily_counts if (d, *field_and_type) in type_counts)
                != min(daily_counts)
            )
            expected.append(
                (topic, day, *field_and_type, count, count / daily_counts[day], is_new)
            )
    assert_rows_equal(payload_schema_drift(spark, str(tmp_path)), expected)


@scenario
def an_undone_delete_is_no_request(spark, tmp_path):
    versions = [
        (1, at(0), 1, True),
        (1, at(0), 2, False),
        (2, at(1), 3, True),
        (2, at(0), 4, False),
    ]
    schema = (
        "user_id long, update_time timestamp_ntz, version_id long, is_deleted boolean"
    )
    assert_rows_equal(
        get_erasure_requests(spark.createDataFrame(versions, schema)), [(2,)]
    )


@scenario
def erased_rows_leave_the_files_and_the_stream_goes_on(spark, tmp_path):
    deliver(tmp_path, "payments", [{"user_id": user_id} for user_id in (1, 1, 2, None)])
    run = Run(spark, str(tmp_path))
    requests_df = spark.createDataFrame([(1,), (9,), (None,)], "user_id long")
    table = ParquetStore(spark, f"{tmp_path}/copy")
    counts = CheckpointedCounts(run.stream("payments"), f"{tmp_path}/job")
    table.replace(run.read("payments"))
    counts.resume()
    stores = {"table": table, "state": counts}
    old_state_path = Path(counts.location)

    retained = [
        ("table", 2, False, 1, 1),
        ("table", None, False, 1, 1),
        ("state", 2, False, 1, 1),
    ]
    assert_rows_equal(
        erase_users(stores, requests_df),
        [("table", 1, True, 2, 0), ("state", 1, True, 1, 0), *retained],
    )
    assert not old_state_path.exists()
    for path in [
        *(tmp_path / "copy").rglob("*.parquet"),
        *(tmp_path / "job").rglob("*.parquet"),
    ]:
        assert 1 not in pq.read_table(path)["user_id"].to_pylist()
    location_after_erasure = table.location
    assert_rows_equal(erase_users(stores, requests_df), retained)
    assert table.location == location_after_erasure

    deliver(tmp_path, "payments", [{"user_id": user_id} for user_id in (2, 3)])
    counts.resume()
    assert_rows_equal(counts.read(), [(2, 2), (3, 1)])


@scenario
def the_audit_fails_while_anything_is_left(spark, tmp_path):
    class NoOpReplaceStore(ParquetStore):
        def replace(self, df):
            pass

    users_df = spark.range(3).toDF("user_id")
    ParquetStore(spark, str(tmp_path)).replace(users_df)
    with pytest.raises(ErasureIncomplete, match="rows of user"):
        erase_users({"users": NoOpReplaceStore(spark, str(tmp_path))}, users_df)
    with pytest.raises(ErasureIncomplete, match="folders of earlier runs"):
        erase_users({"users": ParquetStore(spark, str(tmp_path))}, users_df)


test_scenario = scenario.as_tests()
