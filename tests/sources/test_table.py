import random

import pytest
from pyspark.sql.functions import col, isnull, lit

from millrace.sources.catalog import Database
from millrace.sources.storage import Folder
from millrace.sources.table import Table
from tests.support import assert_rows_equal


def rows(spark, *pairs):
    return spark.createDataFrame(list(pairs), "k int, v int").coalesce(1)


def folders_on_disk(path) -> set[str]:
    return {folder.name for folder in path.iterdir() if folder.name != "_commits"}


def test_upserts_and_deletes_match_dict_model_across_compactions(spark, tmp_path):
    table, rng, model, snapshots = (
        Table(spark, str(tmp_path), ["k"], fold_at=2),
        random.Random(0),
        {},
        [],
    )
    for version in range(7):
        changes = {
            key: rng.choice([None, version, version])
            for key in rng.sample([None, 1, 2, 3, 4], 3)
        }
        table.upsert(rows(spark, *changes.items()), version, delete_where=isnull("v"))
        model = {
            key: value for key, value in (model | changes).items() if value is not None
        }
        snapshots.append(model)
    for version in (2, 5, 6):
        assert_rows_equal(table.read(version), snapshots[version].items())
    assert list(table.commit().folders.values()) == [4, 2, 1]
    assert_rows_equal(
        spark.table(Database(spark, str(tmp_path)).expose("latest", table)),
        model.items(),
    )


def test_replaying_latest_version_is_idempotent(spark, tmp_path):
    Table(spark, str(tmp_path)).append(rows(spark, (1, 1)), 0)
    reopened_table = Table(spark, str(tmp_path))
    reopened_table.append(rows(spark, (1, 1)), 0)
    assert_rows_equal(reopened_table.read(), [(1, 1)])
    assert reopened_table.before(0) is None
    reopened_table.append(rows(spark), 1)
    with pytest.raises(ValueError, match="at version 1"):
        reopened_table.append(rows(spark), 0)


def test_expired_rows_are_dropped_at_next_compaction(spark, tmp_path):
    table = Table(spark, str(tmp_path), fold_at=3)
    for value in (1, None, 3):
        table.append(rows(spark, (0, value)), forget=col("v") < 2)
    assert_rows_equal(table.read(), [(0, None), (0, 3)])


def test_failed_overwrite_preserves_existing_rows(spark, tmp_path):
    table = Table(spark, str(tmp_path))
    table.overwrite(rows(spark, (1, 1)))
    with pytest.raises(Exception, match="DIVIDE_BY_ZERO"):
        table.overwrite(
            spark.range(4).selectExpr("int(id) AS k", "int(1 / (3 - id)) AS v")
        )
    assert_rows_equal(table.read(), [(1, 1)])
    table.overwrite(rows(spark, (2, 2)))
    assert_rows_equal(table.read(), [(2, 2)])


def test_stale_update_does_not_restore_deleted_key_after_compaction(spark, tmp_path):
    table = Table(spark, str(tmp_path), ["k"], sequence=["v"], fold_at=2)
    table.upsert(rows(spark, (1, 5), (2, 5)))
    table.upsert(rows(spark, (1, 9)), delete_where=lit(True))
    table.upsert(rows(spark, (1, 7), (2, 3)))
    assert_rows_equal(Table.open(spark, str(tmp_path)).read(), [(2, 5)])
    with pytest.raises(ValueError, match="was written with"):
        Table(spark, str(tmp_path)).read()


def test_five_appends_are_compacted_into_one_file(spark, tmp_path):
    table = Table(spark, str(tmp_path))
    for value in range(5):
        table.append(rows(spark, (1, value), (2, value)))
    assert len(table.read().inputFiles()) == 1
    assert_rows_equal(
        table.read(), [(key, value) for key in (1, 2) for value in range(5)]
    )


def test_expire_deletes_only_data_written_by_current_run(spark, tmp_path):
    Table(spark, str(tmp_path)).overwrite(rows(spark, (0, 0)))
    (preexisting_folder,) = folders_on_disk(tmp_path)
    table = Table(spark, str(tmp_path))
    for value in (1, 2, 3):
        table.overwrite(rows(spark, (value, value)))
    assert table.expire(keep=2) == [f"{tmp_path}/{preexisting_folder}"]
    assert len(
        folders_on_disk(tmp_path)
    ) == 3 and preexisting_folder in folders_on_disk(tmp_path)
    assert_rows_equal(table.read(2), [(2, 2)])
    with pytest.raises(LookupError):
        table.read(1)


def test_append_only_table_rejects_upsert_and_keyed_table_rejects_append(
    spark, tmp_path
):
    with pytest.raises(ValueError, match="append-only"):
        Table(spark, str(tmp_path)).upsert(rows(spark))
    with pytest.raises(ValueError, match="has keys"):
        Table(spark, str(tmp_path), ["k"]).append(rows(spark))


def test_folder_does_not_overwrite_or_delete_preexisting_files(spark, tmp_path):
    (tmp_path / "theirs").write_text("kept")
    folder = Folder(spark, str(tmp_path))
    with pytest.raises(FileExistsError):
        folder.publish("theirs", b"lost")
    assert not folder.discard("theirs") and not folder.discard("")
    assert folder.read("theirs") == b"kept"
