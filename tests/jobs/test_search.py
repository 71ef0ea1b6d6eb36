import hashlib
import math
import re
from collections import Counter
from functools import partial

import numpy as np
import pytest

from millrace.jobs.search.assistant import EXTRACTIVE_RESPONDER, support_agent_replies
from millrace.jobs.search.products import (
    nearest_products_indexed,
    nearest_replacements_exact,
    semantic_product_search,
    vector_index_cells,
)
from millrace.operators.inference import BatchModel
from millrace.sources.table import Table
from millrace.streaming.run import RunOptions
from tests.support import (
    assert_rows_equal,
    at,
    data_dir,
    deliver,
    run_duckdb,
    to_tuples,
    crash_and_restart,
)


def normalize_vectors(pairs) -> dict:
    valid_vectors = {
        key: np.array(values, float)
        for key, values in pairs
        if values is not None and len(values) == 32
    }
    return {
        key: vector / np.linalg.norm(vector)
        for key, vector in valid_vectors.items()
        if np.linalg.norm(vector) > 0
    }


def stored_vectors() -> dict:
    return normalize_vectors(
        to_tuples(
            run_duckdb(
                "SELECT product_id, embedding FROM product_vectors", data_dir("sf0.1")
            )
        )
    )


def embed_query_results(sql: str) -> dict:
    def embed(text):
        digests = [
            hashlib.md5(word.lower().encode()).hexdigest()
            for word in re.findall("[A-Za-z0-9]+", text or "")
        ]
        return [
            sum(int(digest[dim], 16) - 7.5 for digest in digests) for dim in range(32)
        ]

    return normalize_vectors(
        (key, embed(text))
        for key, text in to_tuples(run_duckdb(sql, data_dir("sf0.1")))
    )


def recall_at_10(results, queries: dict, items: dict, skipped: int = 0) -> float:
    """Return recall@10, asserting that each query has ten distinct results in rank order with exact similarities."""
    matrix = np.array(list(items.values()))
    rows = to_tuples(results)
    thresholds = {
        key: np.sort(matrix @ vector)[-10 - skipped] for key, vector in queries.items()
    }
    assert Counter(
        query for query, _ in {(row[0], row[2]) for row in rows}
    ) == dict.fromkeys(queries, 10)
    assert [
        row[1] for row in sorted(rows, key=lambda row: (row[0], -row[3], row[2]))
    ] == [*range(1, 11)] * len(queries)
    assert all(
        abs(queries[query] @ items[item] - similarity) < 1e-6
        for query, _, item, similarity in rows
    )
    return np.mean(
        [similarity >= thresholds[query] - 1e-6 for query, _, _, similarity in rows]
    )


def test_indexed_neighbours(spark):
    vectors = stored_vectors()
    results = nearest_products_indexed(spark, data_dir("sf0.1")).toArrow()
    assert all(product != neighbour for product, _, neighbour, _ in to_tuples(results))
    assert recall_at_10(results, vectors, vectors, skipped=1) > 0.95


def test_semantic_search(spark):
    searches = embed_query_results(
        "SELECT event_id, search_text FROM user_actions WHERE event_type = 'search'"
    )
    products = embed_query_results(
        "SELECT product_id, description FROM product_vectors"
    )
    assert (
        recall_at_10(
            semantic_product_search(spark, data_dir("sf0.1")), searches, products
        )
        > 0.95
    )


def test_equivalent_queries_return_same_products_after_restart(spark, tmp_path):
    (tmp_path / "product_vectors.parquet").symlink_to(
        f"{data_dir('sf0.01')}/product_vectors.parquet"
    )
    for batch in ([(1, "red shoes")], [(1, "red shoes"), (2, " SHOES, red"), (3, "?")]):
        search = {"event_type": "search", "arrival_time": at(0), "source_partition": 0}
        deliver(
            tmp_path,
            "user_actions",
            [{**search, "event_id": n, "search_text": text} for n, text in batch],
        )
    results = crash_and_restart(
        spark,
        partial(semantic_product_search, spark, str(tmp_path)),
        RunOptions(files_per_batch=1),
        1,
    )
    assert results.count() == 20
    assert_rows_equal(
        *[results.where(f"event_id = {n}").drop("event_id") for n in (1, 2)]
    )


def test_index_centroids_converge(spark):
    vectors = stored_vectors()
    rows = to_tuples(vector_index_cells(spark, data_dir("sf0.1")))
    assert sorted(row[0] for row in rows) == sorted(vectors)
    points = np.array([vectors[row[0]] for row in rows])
    cells, assigned_centroids, similarity = (
        np.array([row[column] for row in rows]) for column in (1, 2, 3)
    )
    centroids = np.unique(assigned_centroids, axis=0)
    assert (
        math.sqrt(len(rows)) / 2
        <= len(centroids)
        == len(set(cells))
        <= math.ceil(math.sqrt(len(rows)))
    )
    assert similarity == pytest.approx(
        (points * assigned_centroids).sum(axis=1)
    ) and similarity == pytest.approx((points @ centroids.T).max(axis=1))
    recentred_similarity = sum(
        np.linalg.norm(points[cells == cell].sum(axis=0)) for cell in set(cells)
    ) / len(rows)
    assert recentred_similarity - similarity.mean() < 0.001


def test_invalid_vectors_are_reported(spark, tmp_path):
    deliver(
        tmp_path,
        "product_vectors",
        [
            {"product_id": 1, "embedding": [1.0]},
            {"product_id": 2, "embedding": [0.0] * 32},
        ],
    )
    deliver(tmp_path, "product_versions", [])
    assert nearest_replacements_exact(
        spark, str(tmp_path), RunOptions(str(tmp_path / "output"))
    ).isEmpty()
    rejected = Table.open(spark, str(tmp_path / "output" / "rejected_vectors")).read()
    assert_rows_equal(
        rejected.select("product_id", "problem"),
        [(1, "wrong_dimension"), (2, "all_zero")],
    )
    assert nearest_products_indexed(spark, str(tmp_path)).isEmpty()


def test_responder_receives_documents_and_history(spark, tmp_path):
    # The chat turns and help articles are synthetic test data.
    turns = [
        ("user", "hello"),
        ("assistant", "hi"),
        ("user", "How long do refunds take?"),
        ("user", "???"),
    ]
    texts = [
        "We are open daily. Refunds take a week, long refunds take two.",
        "Parcels ship by air.",
        None,
    ]
    deliver(
        tmp_path,
        "conversations",
        [
            {"conv_id": 1, "turn": n, "role": role, "text": text}
            for n, (role, text) in enumerate(turns)
        ],
    )
    deliver(
        tmp_path,
        "documents",
        [{"doc_id": n, "text": text} for n, text in enumerate(texts)],
    )
    replies = dict(
        to_tuples(support_agent_replies(spark, str(tmp_path)).select("turn", "reply"))
    )
    assert (
        replies.keys() == {0, 2, 3}
        and replies[2] == "Refunds take a week, long refunds take two."
    )

    def echo(question, history, documents):
        return {"seen": history, "read": documents}

    responder = BatchModel(
        EXTRACTIVE_RESPONDER.inputs,
        {"seen": "array<string>", "read": "array<string>"},
        lambda: echo,
    )
    prompts = support_agent_replies(spark, str(tmp_path), responder=responder).where(
        "turn = 2"
    )
    assert_rows_equal(
        prompts.select("seen", "read"), [(["user: hello", "assistant: hi"], texts[:2])]
    )


def test_persisted_index_is_reused_until_catalog_changes(spark, tmp_path):
    catalog = spark.read.parquet(f"{data_dir('sf0.01')}/product_vectors.parquet")

    def find_neighbours(condition, output_dir="output"):
        options = RunOptions(
            str(tmp_path / output_dir),
            inputs={"product_vectors": catalog.where(condition)},
        )
        return nearest_products_indexed(spark, str(tmp_path), options)

    for _ in range(2):
        find_neighbours("product_id % 3 <> 0")
    assert Table(
        spark, str(tmp_path / "output" / "product_index" / "cells")
    ).versions() == [0]
    assert_rows_equal(
        find_neighbours("product_id % 3 <> 1"),
        find_neighbours("product_id % 3 <> 1", "fresh"),
    )
