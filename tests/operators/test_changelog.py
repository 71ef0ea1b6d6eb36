import pytest
from pyspark.sql.functions import col, lit

from millrace.operators.changelog import (
    signed_sums,
    to_append_form,
    to_retract_form,
    to_table,
    to_upsert_form,
)
from millrace.operators.versions import row_changes
from tests.support import assert_rows_equal

SCHEMA = "seq int, row_kind string, key string, v int"
UPSERTS = [
    (1, "+I", "a", 100),
    (2, "+I", "b", 200),
    (3, "+U", "a", 50),
    (4, "-D", "b", None),
    (5, "+I", "b", None),
    (6, "-D", "c", None),
]


def test_retract_form_restores_before_images(spark):
    retract_df = to_retract_form(spark.createDataFrame(UPSERTS, SCHEMA), ["key"], "seq")
    assert_rows_equal(
        retract_df,
        [
            (1, "+I", "a", 100),
            (2, "+I", "b", 200),
            (3, "-U", "a", 100),
            (3, "+U", "a", 50),
            (4, "-D", "b", 200),
            (5, "+I", "b", None),
        ],
    )
    assert to_upsert_form(retract_df).count() == 5


def test_upsert_form_retract_form_and_signed_sums_agree_on_final_table(spark):
    upsert_df = spark.createDataFrame(UPSERTS, SCHEMA)
    retract_df = to_retract_form(upsert_df, ["key"], "seq")
    for changelog_df in (upsert_df, retract_df):
        assert_rows_equal(
            to_table(changelog_df, ["key"], "seq"), [(3, "a", 50), (5, "b", None)]
        )
    assert_rows_equal(
        signed_sums(retract_df, [], {"rows": lit(1), "total": col("v")}), [(2, 50)]
    )


def test_append_form_accepts_only_inserts(spark):
    assert to_append_form(spark.createDataFrame(UPSERTS[:2], SCHEMA)).columns == [
        "seq",
        "key",
        "v",
    ]
    with pytest.raises(ValueError, match="append-only"):
        to_append_form(spark.createDataFrame(UPSERTS, SCHEMA))


def test_row_changes_skips_noop_updates_and_deletes_of_missing_keys(spark):
    writes = [
        (0, 1, 1),
        (0, 2, 2),
        (1, 1, 1),
        (1, 2, 3),
        (1, 3, None),
        (2, 1, None),
        (2, 3, 4),
    ]
    writes_df = spark.createDataFrame(writes, "n int, k int, v int").selectExpr(
        "*", "v IS NULL AS gone"
    )
    changes_df = row_changes(writes_df, ["k"], ["v"], "n", "gone").where("n > 0")
    assert_rows_equal(
        changes_df, [(1, "update", 2, 3), (2, "delete", 1, 1), (2, "insert", 3, 4)]
    )
