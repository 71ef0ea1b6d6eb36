import random
from collections import defaultdict

import pytest
from pyspark.sql.functions import create_map, lit

from millrace.llm.exact_dedup import drop_exact_duplicates, group_exact_duplicates
from millrace.llm.queries import exact_duplicates
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, with_clashing_columns
from tests.support import assert_matches_sql, assert_rows_equal, data_dir


def brute_force_dedup(rows):
    doc_ids_by_text = defaultdict(list)
    for doc_id, text in rows:
        doc_ids_by_text[text or ""].append(doc_id)
    for doc_ids in doc_ids_by_text.values():
        keep_id = max(
            (doc_id for doc_id in doc_ids if doc_id is not None), default=None
        )
        yield from (
            (doc_id, keep_id, len(doc_ids), doc_id == keep_id) for doc_id in doc_ids
        )


def test_query_matches_reference_sql(spark):
    assert assert_matches_sql(
        exact_duplicates(spark, data_dir("sf0.01")),
        exact_duplicates,
        data_dir("sf0.01"),
    )


def test_groups_edge_case_rows_and_long_texts_with_common_prefix(spark):
    long_text = "é" * 600_000
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "Word",
        "word ",
        "word\x00",
        long_text,
        long_text,
        long_text + "a",
        long_text + "b",
        long_text[:-1],
    ]
    rows = [
        *enumerate(texts),
        (None, "word"),
        (None, "no id"),
        (None, "no id"),
        (4, "word"),
        (-5, "x"),
        (-5, "y"),
    ]
    assert_rows_equal(
        group_exact_duplicates(with_clashing_columns(documents(spark, rows))),
        brute_force_dedup(rows),
    )


@pytest.mark.usefixtures("small_blocks")
def test_groups_skewed_texts_ending_at_every_radix_digit(spark):
    rng = random.Random(1)
    texts = [
        "a" * rng.randrange(40) + rng.choice(["", "b", "é"]) for _ in range(200)
    ] + ["a" * 34] * 100
    rows = list(enumerate(texts))
    assert_rows_equal(
        group_exact_duplicates(documents(spark, rows), first_digit_bytes=2),
        brute_force_dedup(rows),
    )


def test_deduplication_keeps_one_row_per_text_and_preserves_columns(spark):
    rows = [
        (1, "a"),
        (2, "a"),
        (2, "a"),
        (3, None),
        (4, ""),
        (None, "a"),
        (None, "b"),
        (None, "b"),
        (1, "c"),
    ]

    def make_wide_df(doc_rows):
        return with_clashing_columns(documents(spark, doc_rows)).withColumn(
            "tags", create_map(lit("k"), "text")
        )

    deduplicated_df = drop_exact_duplicates(make_wide_df(rows))
    assert deduplicated_df.columns == make_wide_df(rows).columns
    assert_rows_equal(
        deduplicated_df, make_wide_df([(2, "a"), (4, ""), (None, "b"), (1, "c")])
    )


def test_empty_input(spark):
    assert_rows_equal(group_exact_duplicates(documents(spark, [])), [])
    assert_rows_equal(drop_exact_duplicates(documents(spark, [])), [])
