import json

import duckdb
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter

from millrace.sources.catalog import Database
from millrace.sources.compaction import compact
from millrace.sources.sinks import (
    SEGMENT,
    MergeTable,
    ParquetFolder,
    ParquetTable,
    SegmentedTable,
    catalog_table,
    build_merge_statement,
)
from millrace.sources.storage import Folder
from millrace.sources.table import Table
from millrace.sources.topics import KafkaTopic
from tests.support import assert_rows_equal, at, to_tuples


def rows(spark, *pairs):
    return spark.createDataFrame(list(pairs), "k int, v string")


def declare_target_table(spark, tmp_path, schema="k int, v string", partition_by=()):
    (tmp_path / "target").mkdir(exist_ok=True)
    return Database(spark, str(tmp_path)).declare(
        "target", str(tmp_path / "target"), schema, partition_by
    )


def test_parquet_folder_append_is_atomic_and_idempotent(spark, tmp_path, monkeypatch):
    ParquetFolder(spark, str(tmp_path)).append(rows(spark, (1, "a")), 0)
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(Folder, "move", lambda *_: 1 / 0)
        ParquetFolder(spark, str(tmp_path)).append(rows(spark, (2, "b"), (3, "c")), 1)
    assert_rows_equal(spark.read.parquet(str(tmp_path)), [(1, "a", 0)])

    # Simulate a partial move on a store without atomic directory renames.
    (tmp_path / "batch_id=1").mkdir()
    staged_file = next(tmp_path.glob("_staged*/*.parquet"))
    staged_file.rename(tmp_path / "batch_id=1" / staged_file.name)
    for _ in range(2):
        ParquetFolder(spark, str(tmp_path)).append(rows(spark, (2, "b"), (3, "c")), 1)
    assert_rows_equal(
        spark.read.parquet(str(tmp_path)), [(1, "a", 0), (2, "b", 1), (3, "c", 1)]
    )


@pytest.mark.parametrize("partition_by", [[], ["v"]])
def test_catalog_sink_applies_upserts_partition_moves_deletes_and_overwrites(
    spark, tmp_path, partition_by
):
    table_name = declare_target_table(spark, tmp_path, partition_by=partition_by)
    output = Table(
        spark, str(tmp_path / "output"), ["k"], sink=catalog_table(spark, table_name)
    )
    output.upsert(
        rows(spark, (1, "a/b"), (2, "c=d%"), (3, None), (None, "e"), (5, "e")), 0
    )
    for _ in range(2):
        changes_df = rows(spark, (1, "e"), (None, None), (5, "gone"), (6, "gone"))
        output.upsert(changes_df, 1, delete_where=changes_df.v.eqNullSafe("gone"))
        assert_rows_equal(
            spark.table(table_name), [(1, "e"), (2, "c=d%"), (3, None), (None, None)]
        )
    output.overwrite(rows(spark, (9, "z")))
    assert_rows_equal(spark.table(table_name), [(9, "z")])


def test_append_is_idempotent_and_rewrites_only_affected_partitions(spark, tmp_path):
    table_name = declare_target_table(
        spark, tmp_path, "k int, v string, batch_id bigint", ["batch_id"]
    )
    output = ParquetFolder(
        spark, str(tmp_path / "output"), catalog_table(spark, table_name)
    )
    output.append(rows(spark, (1, "a"), (1, "a")), 0)
    first_batch_files = spark.table(table_name).select("_metadata.file_path").collect()
    for _ in range(2):
        output.append(rows(spark, (2, "b")), 1)
    assert_rows_equal(spark.table(table_name), [(1, "a", 0), (1, "a", 0), (2, "b", 1)])
    assert (
        spark.table(table_name).where("k = 1").select("_metadata.file_path").collect()
        == first_batch_files
    )


def test_sink_receives_latest_row_by_sequence(spark, tmp_path):
    table_name = declare_target_table(spark, tmp_path)
    output = Table(
        spark,
        str(tmp_path / "output"),
        ["k"],
        sequence=["v"],
        sink=catalog_table(spark, table_name),
    )
    output.upsert(rows(spark, (1, "m"), (2, "m")))
    output.upsert(rows(spark, (1, "a"), (2, "z")))
    assert_rows_equal(spark.table(table_name), [(1, "m"), (2, "z")])


def test_merge_statement_is_valid_and_idempotent(spark, tmp_path):
    with duckdb.connect() as conn:
        conn.execute(
            "CREATE TABLE mirror AS FROM (VALUES (1, 1), (2, 2), (NULL, 3)) t(k, v)"
        )
        changes_sql = "(FROM (VALUES (1, 0, true), (NULL, 4, false), (5, 5, false), (6, 6, true)) t(k, v, _deleted))"
        for _ in range(2):
            conn.execute(
                build_merge_statement("mirror", changes_sql, ["k", "v"], ["k"]).replace(
                    "`", '"'
                )
            )
        assert set(conn.sql("FROM mirror").fetchall()) == {(2, 2), (None, 4), (5, 5)}

    # Spark resolves the whole statement before rejecting MERGE as unsupported on plain Parquet tables.
    output = Table(
        spark,
        str(tmp_path / "output"),
        ["k"],
        sink=MergeTable(spark, declare_target_table(spark, tmp_path)),
    )
    with pytest.raises(Exception, match="MERGE INTO TABLE"):
        output.upsert(rows(spark, (1, "a")))


def test_kafka_sink_writes_keyed_json_and_tombstones(spark, monkeypatch):
    save_calls = []
    monkeypatch.setattr(
        DataFrameWriter,
        "save",
        lambda writer, **options: save_calls.append((writer._df, options)),
    )
    schema = "k int, t timestamp_ntz, _deleted boolean"
    changes_df = spark.createDataFrame(
        [(1, at(0.000001), False), (2, None, True)], schema
    )
    KafkaTopic("nowhere:1", "out").upsert(changes_df, ["k"])
    ((messages_df, options),) = save_calls
    assert (
        options.items()
        >= {
            "format": "kafka",
            "topic": "out",
            "kafka.bootstrap.servers": "nowhere:1",
        }.items()
    )
    assert messages_df.columns == ["key", "value"]
    decoded = [
        (json.loads(key), value and json.loads(value))
        for key, value in sorted(to_tuples(messages_df))
    ]
    assert decoded == [
        ({"k": 1}, {"k": 1, "t": "2026-03-08T02:00:00.000001"}),
        ({"k": 2}, None),
    ]


def test_compaction_merges_small_files_and_recovers_from_interruption(
    spark, tmp_path, monkeypatch
):
    table_name = declare_target_table(
        spark, tmp_path, "v bigint, part string", ["part"]
    )

    def insert_files(partition_expr, num_files):
        df = spark.range(0, 6 * num_files, numPartitions=num_files).selectExpr(
            "id % 4 AS v", f"string({partition_expr}) AS part"
        )
        df.write.insertInto(table_name)
        return df

    def count_files_per_partition():
        return dict(
            spark.sql(
                f"SELECT part, count(DISTINCT _metadata.file_path) FROM {table_name} GROUP BY part"
            ).collect()
        )

    expected = (
        insert_files("'a b'", 6)
        .union(insert_files("'few'", 4))
        .union(insert_files("NULL", 5))
    )
    table = ParquetTable(spark, table_name)
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(Folder, "partition_folders", lambda *_: 1 / 0)
        compact(table)
    assert count_files_per_partition() == {"a b": 6, "few": 4, None: 5}
    compact(table)
    assert count_files_per_partition() == {"a b": 1, "few": 4, None: 1}
    expected = expected.union(insert_files("'a b'", 4))
    assert_rows_equal(
        compact(table), [("a b", 5, True), ("few", 4, False), (None, 1, False)]
    )
    assert count_files_per_partition() == {"a b": 1, "few": 4, None: 1}
    assert_rows_equal(spark.table(table_name), expected)


def test_compaction_write_plan_has_no_sort(spark, tmp_path, monkeypatch):
    table_name = declare_target_table(
        spark, tmp_path, "v bigint, part string", ["part"]
    )
    input_df = spark.range(0, 600, numPartitions=6).selectExpr(
        "id % 50 AS v", "string(id % 3) AS part"
    )
    input_df.write.insertInto(table_name)
    original_replace, plans = ParquetTable.replace, []

    def capture_plan_and_replace(table, df):
        plans.append(
            spark.sql(
                f"EXPLAIN INSERT INTO {table_name} SELECT v, part FROM {{pieces}}",
                pieces=df,
            ).first()[0]
        )
        original_replace(table, df)

    monkeypatch.setattr(ParquetTable, "replace", capture_plan_and_replace)
    assert_rows_equal(
        compact(ParquetTable(spark, table_name)),
        [(partition, 6, True) for partition in "012"],
    )
    assert [("WriteFiles" in plan, "Sort [" in plan) for plan in plans] == [
        (True, False)
    ]
    assert_rows_equal(spark.table(table_name), input_df)


def test_upsert_appends_new_rows_until_compaction_threshold(spark, tmp_path):
    spark.sql(
        f"CREATE TABLE growing (id long, kind string) USING parquet PARTITIONED BY (kind) LOCATION '{tmp_path}'"
    )
    table = ParquetTable(spark, "growing", compact_at=3)
    file_sets = []
    for row_id in (1, 2, 3, 4, 4):
        table.upsert(
            spark.sql(f"SELECT {row_id}L AS id, 'a b/c%' AS kind, false AS _deleted"),
            ["id"],
        )
        assert_rows_equal(table.read(), [(i + 1, "a b/c%") for i in range(row_id)])
        file_sets.append(
            {path for (path,) in table.read().select("_metadata.file_path").collect()}
        )
    assert list(map(len, file_sets)) == [1, 2, 1, 2, 1] and file_sets[0] < file_sets[1]


@pytest.mark.parametrize("outer", [["kind"], []])
def test_segmented_table_limits_write_amplification(spark, tmp_path, outer):
    table_name = declare_target_table(
        spark,
        tmp_path,
        f"id long, price long, kind string, {SEGMENT} int",
        [*outer, SEGMENT],
    )
    assert isinstance(catalog_table(spark, table_name), SegmentedTable)
    table = SegmentedTable(spark, table_name, compact_at=2, segment_rows=200)
    expected_prices = {}

    def count_rows_on_disk() -> int:
        return sum(
            pq.read_metadata(path).num_rows for path in tmp_path.rglob("*.parquet")
        )

    def upsert_and_count_written_rows(changes: dict) -> int:
        count_before = count_rows_on_disk()
        changes_df = spark.createDataFrame(list(changes.items()), "id long, price long")
        table.upsert(
            changes_df.selectExpr(
                "*", "string(NULL) AS kind", "price IS NULL AS _deleted"
            ),
            ["id"],
        )
        expected_prices.update(changes)
        return count_rows_on_disk() - count_before

    assert upsert_and_count_written_rows(dict.fromkeys(range(2000), 1)) == 2000
    for changes in ({2000: 1}, {7: 2, 8: None}, {7: 2, 8: None}):
        assert upsert_and_count_written_rows(changes) < 250 * (len(changes) + 1)
    assert_rows_equal(
        table.read().select("id", "price"),
        [row for row in expected_prices.items() if row[1]],
    )
