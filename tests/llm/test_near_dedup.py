import random
from itertools import combinations

import numpy as np
import pytest

from millrace.llm.chosen_path import Forest
from millrace.llm.components import connected_components
from millrace.llm.near_dedup import drop_near_duplicates, group_near_duplicates
from millrace.llm.queries import near_duplicates
from millrace.llm.tables import ScratchTables
from millrace.operators.skew import MIN_BLOCK_ROWS
from millrace.session import scoped_settings
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    replace_words,
    random_text,
    with_clashing_columns,
)
from tests.support import assert_matches_sql, assert_rows_equal, data_dir


def connected_components_reference(vertices, edges):
    components = {vertex: {vertex} for vertex in vertices}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {vertex: min(component) for vertex, component in components.items()}


def brute_force_near_dedup(rows, width):
    shingles = {}
    for doc_id, text in rows:
        words = (text or "").encode().lower().split()
        starts = range(max(len(words) - width + 1, bool(words)))
        shingles[doc_id] = {tuple(words[start : start + width]) for start in starts}
    overlaps = {
        (a, b): len(shingles[a] & shingles[b]) for a, b in combinations(shingles, 2)
    }
    edges = [
        (a, b)
        for (a, b), n in overlaps.items()
        if 100 * n >= 80 * (len(shingles[a]) + len(shingles[b]) - n) > 0
    ]
    roots = connected_components_reference(shingles, edges)
    return [
        (doc_id, len(shingles[doc_id]), root, root == doc_id)
        for doc_id, root in roots.items()
    ]


def with_random_ids(texts):
    return list(zip(random.Random(0).sample(range(-50, 10**6), len(texts)), texts))


def test_near_duplicates_query_matches_sql(spark):
    assert assert_matches_sql(
        near_duplicates(spark, data_dir("sf0.01")), near_duplicates, data_dir("sf0.01")
    )


def test_groups_edge_case_texts_transitive_matches_and_pairs_at_threshold(spark):
    chain_words = random_text(1, 400).split()
    long_text = random_text(2, 60_000)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "TWO\twords",
        "a a a a a a",
        "a a a a",
        long_text,
        replace_words(long_text, 300, 0),
    ]
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 300, 10)]
    for seed in range(10, 30):
        words = random_text(seed, 103).split()
        texts += [" ".join(words), " ".join(words[:83]), " ".join(words[-82:])]
    rows = with_random_ids(texts)
    result_df = group_near_duplicates(
        with_clashing_columns(documents(spark, rows)), shingle_words=4
    )
    assert_rows_equal(result_df, brute_force_near_dedup(rows, 4))


def test_clusters_split_across_tasks_match_brute_force(spark):
    original = random_text(1, 200)
    boilerplate = random_text(2, 60)
    texts = [replace_words(original, 1 + seed % 6, seed) for seed in range(150)] + [
        original
    ] * 60
    texts += [replace_words(text, 1, 7) for text in texts[:40]]
    texts += [
        f"{boilerplate} {random_text(seed % 90, 25)} {seed}" for seed in range(120)
    ]
    rows = with_random_ids(texts)
    with scoped_settings(spark, {MIN_BLOCK_ROWS: "40"}):
        assert_rows_equal(
            group_near_duplicates(documents(spark, rows), leaf_size=16),
            brute_force_near_dedup(rows, 5),
        )


def test_forest_meets_target_recall():
    forest = Forest(0.8, recall=0.9)
    rng = np.random.default_rng(0)
    num_pairs = 500
    elements = rng.integers(2**63, size=(num_pairs, 100), dtype=np.uint64)
    nodes, sketches = zip(
        *(
            forest.sketch(subset)
            for union in elements
            for subset in (union[:90], union[10:])
        )
    )
    ids = np.repeat(np.arange(2 * num_pairs), len(nodes[0]))
    matrix = np.frombuffer(b"".join(sketches), np.uint8).reshape(2 * num_pairs, -1)
    candidates = [
        row
        for batch in forest.search(np.concatenate(nodes), ids, matrix[ids])
        for row in batch.to_pylist()
    ]
    assert all(row["anchor"] // 2 == row["id"] // 2 for row in candidates)
    assert len({row["anchor"] for row in candidates}) >= 0.9 * num_pairs
    assert forest.trees < Forest(0.8, recall=0.99999).trees


def test_connected_components_on_path_and_star_graphs(spark):
    vertices = random.Random(3).sample(range(1000), 1000)
    edges = [
        *zip(vertices[:499], vertices[1:500]),
        *((vertices[500], leaf) for leaf in vertices[501:]),
    ]
    edges_df = spark.createDataFrame(
        [(max(edge), min(edge)) for edge in edges], "id long, root long"
    )
    expected = [
        (vertex, root)
        for vertex, root in connected_components_reference(vertices, edges).items()
        if vertex != root
    ]
    with ScratchTables(spark) as scratch:
        assert_rows_equal(connected_components(edges_df, scratch), expected)


def test_dedup_preserves_columns_and_rows_with_empty_text_or_null_id(spark):
    text = random_text(1, 200)
    other_text = random_text(2, 200)
    expected = [
        (1, text),
        (1, text),
        (4, None),
        (5, ""),
        (6, ""),
        (None, text),
        (7, other_text),
    ]
    docs = with_clashing_columns(
        documents(
            spark, [*expected, (2, replace_words(text, 1, 0)), (3, text), (3, text)]
        )
    )
    assert_rows_equal(
        drop_near_duplicates(docs), with_clashing_columns(documents(spark, expected))
    )


def test_empty_input_returns_no_rows(spark):
    assert_rows_equal(drop_near_duplicates(documents(spark, [])), [])


def test_rejects_unreachable_recall_target():
    with pytest.raises(ValueError, match="recall"):
        Forest(0.8, recall=1)
