import numpy as np
import pytest

from millrace.operators import vector_search
from millrace.operators.vector_index import VectorIndex
from millrace.operators.vector_scoring import COSINE, DOT_PRODUCT, L2
from millrace.operators.vector_search import nearest, estimate_probes_for_recall, search
from millrace.sources.table import Table
from tests.support import assert_rows_equal, max_shuffle_records, to_tuples

METRICS = [COSINE, DOT_PRODUCT, L2]


def make_clustered_vectors(count: int, seed: int) -> np.ndarray:
    """Generate vectors with widely varying norms, clustered around a few directions. One third are identical."""
    rng = np.random.default_rng(seed)
    centroids = np.random.default_rng(0).normal(size=(6, 8))
    vectors = (
        centroids[rng.integers(6, size=count)] + 0.3 * rng.normal(size=(count, 8))
    ) * rng.uniform(0.1, 9, (count, 1))
    vectors[::3] = centroids[0]
    return vectors


def frame(spark, vectors: np.ndarray, id_column: str):
    return spark.createDataFrame(
        list(enumerate(vectors.tolist())), f"{id_column} bigint, vector array<double>"
    )


def brute_force(queries: np.ndarray, items: np.ndarray, k: int, metrics) -> list[tuple]:
    rows = []
    for query_id, query in enumerate(queries):
        scores = {
            COSINE: items
            @ query
            / np.linalg.norm(items, axis=1)
            / np.linalg.norm(query),
            DOT_PRODUCT: items @ query,
            L2: np.linalg.norm(items - query, axis=1),
        }
        for metric in metrics:
            rounded_scores = scores[metric].round(6)
            top_k = np.argsort(
                rounded_scores if metric == L2 else -rounded_scores, kind="stable"
            )[:k]
            rows += [
                (
                    query_id,
                    metric,
                    rank,
                    int(item),
                    float(rounded_scores[item]),
                    scores[metric][item].item(),
                )
                for rank, item in enumerate(top_k, 1)
            ]
    return rows


@pytest.fixture(params=[10**6, 0], ids=["broadcast", "joined"], autouse=True)
def either_strategy(request, monkeypatch):
    monkeypatch.setattr(vector_search, "_MOST_BROADCAST_VALUES", request.param)


@pytest.mark.parametrize("count", [400, 3, 0])
def test_exact_search_matches_brute_force(spark, monkeypatch, count):
    monkeypatch.setattr(vector_search, "_TILE_ROWS", 25)
    queries = make_clustered_vectors(40, 1)
    items = make_clustered_vectors(count, 2)
    result_df = nearest(
        frame(spark, queries, "query_id"), frame(spark, items, "item_id"), 5, METRICS
    )
    assert_rows_equal(result_df, brute_force(queries, items, 5, METRICS))


def test_recall_tracks_target_on_unclustered_data(spark, tmp_path):
    queries, items = (
        np.random.default_rng(seed).normal(size=(count, 16))
        for seed, count in [(1, 400), (2, 2500)]
    )
    VectorIndex.build(frame(spark, items, "item_id"), str(tmp_path))
    index = VectorIndex.load(spark, str(tmp_path))
    ground_truth = {
        (query, item)
        for query, _, _, item, *_ in brute_force(queries, items, 10, [COSINE])
    }

    def measure_recall(target_recall: float) -> float:
        queries_df = frame(spark, queries, "query_id")
        probes = estimate_probes_for_recall(index, queries_df, 10, target_recall)
        retrieved = to_tuples(
            search(index, queries_df, 10, probes).select("query_id", "item_id")
        )
        assert len(retrieved) == len(ground_truth)
        return len(ground_truth.intersection(retrieved)) / len(ground_truth)

    assert 0.55 < measure_recall(0.6) < 0.8
    assert measure_recall(0.97) > 0.95


def test_pruning_skewed_cell_preserves_results(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(vector_search, "_TILE_ROWS", 25)
    queries = make_clustered_vectors(90, 3)
    items = make_clustered_vectors(300, 4)
    index = VectorIndex.build(frame(spark, items, "item_id"), str(tmp_path))
    assert_rows_equal(
        search(index, frame(spark, queries, "query_id"), 7, probes=None),
        brute_force(queries, items, 7, [COSINE]),
    )


def test_index_update_rewrites_only_affected_cells_until_drift_threshold(
    spark, tmp_path
):
    vectors = dict(enumerate(np.random.default_rng(0).normal(size=(400, 6)).tolist()))
    members = Table(spark, f"{tmp_path}/members")

    def refresh_index(**options):
        items_df = spark.createDataFrame(
            list(vectors.items()), "item_id long, vector array<double>"
        )
        return VectorIndex.of(items_df, str(tmp_path), **options)

    centroids = refresh_index().cells.centroids
    vectors[400], vectors[1] = vectors.pop(0), [-value for value in vectors[1]]
    index = refresh_index()
    nearest_cells = {
        item: int((centroids @ vector).argmax()) for item, vector in vectors.items()
    }
    assert_rows_equal(index.members.select("item_id", "cell"), nearest_cells.items())
    assert (
        index.cells.sizes.tolist() == np.bincount(list(nearest_cells.values())).tolist()
    )
    assert members.written(1).select("cell").distinct().count() <= 3
    del vectors[2]
    assert refresh_index(drift=0.009).members.count() == members.read().count() == 399


def test_scored_pair_fraction_decreases_with_item_count_despite_outliers(
    spark, monkeypatch
):
    def make_noisy_vectors(count: int, seed: int, min_noise: float) -> np.ndarray:
        rng = np.random.default_rng(seed)
        noise = rng.normal(size=(count, 8)) * (
            min_noise + rng.uniform(size=(count, 1)) ** 4
        )
        return np.eye(8)[rng.integers(4, size=count)] + noise

    def measure_scored_fraction(count: int) -> float:
        queries = make_noisy_vectors(60, 1, 0.3)
        items = make_noisy_vectors(count, 2, 0.02)
        scored_pairs = spark.sparkContext.accumulator(0)
        result_df = nearest(
            frame(spark, queries, "query_id"),
            frame(spark, items, "item_id"),
            5,
            scored=scored_pairs,
        )
        assert_rows_equal(result_df, brute_force(queries, items, 5, [COSINE]))
        return scored_pairs.value / (len(queries) * count)

    monkeypatch.setattr(vector_search, "_TILE_ROWS", 100)
    fraction_1k = measure_scored_fraction(1000)
    fraction_10k = measure_scored_fraction(10_000)
    assert (
        fraction_1k == fraction_10k == 1
        if vector_search._MOST_BROADCAST_VALUES
        else fraction_10k < min(0.5, 0.7 * fraction_1k)
    )


def test_queries_are_not_shuffled_per_probed_cell(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(vector_search, "_BLOCK_VALUES", 2000)
    queries, items = (
        np.random.default_rng(seed).normal(size=(count, 16))
        for seed, count in [(1, 200), (2, 900)]
    )
    index = VectorIndex.build(frame(spark, items, "item_id"), str(tmp_path))
    item_cells = (items @ index.cells.centroids.T).argmax(axis=1)
    expected = []
    for query_id, query in enumerate(queries):
        candidate_ids = np.flatnonzero(
            np.isin(item_cells, np.argsort(-index.cells.centroids @ query)[:20])
        )
        top_k = brute_force(query[None], items[candidate_ids], 2, [COSINE])
        expected += [
            (query_id, metric, rank, int(candidate_ids[item]), *scores)
            for _, metric, rank, item, *scores in top_k
        ]
    result_df = search(index, frame(spark, queries, "query_id"), 2, probes=20)
    assert_rows_equal(result_df, expected)
    assert 0 < max_shuffle_records(result_df) <= 8 * len(queries)
