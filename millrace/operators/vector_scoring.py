"""In-memory top-k scoring for the block of queries and items handled by one vector search task.

Query rows (`asked`) have `query_id`, `metric`, `vector` and `bar`: the score threshold an item must meet to be
returned, or NaN if there is no threshold yet.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa

from millrace.functions.vectors import to_matrix, normalize_rows

COSINE = "cosine"
DOT_PRODUCT = "dot_product"
L2 = "l2"

DECIMALS = 6
# Scores closer than this may be equal once rounded.
ROUNDING_TOLERANCE = 2e-6
_FLOAT32_EPSILON = float(np.finfo(np.float32).eps)
_MAX_SCORES_PER_CHUNK = 4_000_000
_TOP_K_SCHEMA = pa.schema(
    {
        "asker": "int64",
        "rank": "int64",
        "item_id": "int64",
        "score": "double",
        "unrounded": "double",
    }
)


def best_items(asked: pa.Table, ids: np.ndarray, items: np.ndarray, k: int) -> pa.Table:
    """Return the top `k` items that meet each query's score threshold."""
    query_idx, results = _answers(asked, ids, items, k)
    return pa.table(
        {name: asked[name].take(query_idx) for name in ("query_id", "metric")} | results
    ).combine_chunks()


def with_bars(asked: pa.Table, ids: np.ndarray, items: np.ndarray, k: int) -> pa.Table:
    """Return the queries with each threshold tightened to the query's `k`-th best score among `items`."""
    query_idx, results = _answers(asked, ids, items, k)
    is_kth = results["rank"] == k
    return _update_thresholds(asked, query_idx[is_kth], results["score"][is_kth])


class TopKAccumulator:
    """Track the running top `k` items for each query in `asked`, tightening thresholds as better items arrive."""

    def __init__(self, asked: pa.Table, k: int):
        self.asked, self._k = asked, k
        self._signs = np.where(asked["metric"].to_numpy() == L2, 1, -1)
        self._found = [_TOP_K_SCHEMA.empty_table()]
        self._unranked = 0

    def offer(
        self, row_indices: np.ndarray, ids: np.ndarray, items: np.ndarray
    ) -> None:
        """Score `items` against the queries at `row_indices` and accumulate the results."""
        query_idx, results = _answers(
            self.asked.select(["metric", "vector", "bar"]).take(row_indices),
            ids,
            items,
            self._k,
        )
        self._found.append(
            pa.table({"asker": row_indices[query_idx]} | results, _TOP_K_SCHEMA)
        )
        self._unranked += len(query_idx)
        if self._unranked > max(len(self._found[0]), len(self.asked)):
            self._rank()

    def best_items(self) -> pa.Table:
        self._rank()
        results = self._found[0]
        query_columns = {
            name: self.asked[name].take(results["asker"])
            for name in ("query_id", "metric")
        }
        return pa.table(
            query_columns | {name: results[name] for name in _TOP_K_SCHEMA.names[1:]}
        ).combine_chunks()

    def _rank(self) -> None:
        candidates = pa.concat_tables(self._found)
        query_idx, item_id, score = (
            candidates[name].to_numpy() for name in ("asker", "item_id", "score")
        )
        top_idx, rank = _top_k_per_query(
            query_idx, item_id, self._signs[query_idx] * score, self._k
        )
        kth_idx = top_idx[rank == self._k]
        self.asked = _update_thresholds(self.asked, query_idx[kth_idx], score[kth_idx])
        self._found, self._unranked = [
            candidates.take(top_idx).set_column(1, "rank", pa.array(rank))
        ], 0


def _update_thresholds(
    asked: pa.Table, row_indices: np.ndarray, scores: np.ndarray
) -> pa.Table:
    thresholds = asked["bar"].to_numpy().copy()
    thresholds[row_indices] = scores
    return asked.set_column(
        asked.column_names.index("bar"), "bar", pa.array(thresholds)
    ).combine_chunks()


def _top_k_per_query(
    query_idx: np.ndarray, item_id: np.ndarray, cost: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and ranks of each query's `k` lowest-cost candidates."""
    order = np.lexsort((item_id, cost, query_idx))
    rank = np.arange(1, len(order) + 1) - np.searchsorted(
        query_idx[order], query_idx[order]
    )
    return order[rank <= k], rank[rank <= k]


def _answers(
    asked: pa.Table, ids: np.ndarray, items: np.ndarray, k: int
) -> tuple[np.ndarray, dict]:
    """Compute the top `k` results per query. Return each result's query row index and a dict of result columns."""
    vectors = to_matrix(asked["vector"])
    metrics = asked["metric"].to_numpy()
    thresholds = asked["bar"].to_numpy()
    if vectors.shape[1] != items.shape[1]:
        raise ValueError(
            f"queries have dimension {vectors.shape[1]} but items {items.shape[1]}"
        )
    metric_results = []
    for metric in asked["metric"].unique().to_pylist():
        row_indices = np.flatnonzero(metrics == metric)
        query_vectors, item_vectors = (
            (normalize_rows(vectors[row_indices]), normalize_rows(items))
            if metric == COSINE
            else (vectors[row_indices], items)
        )
        query_idx, item_idx = _find_candidate_pairs(
            query_vectors,
            item_vectors,
            thresholds[row_indices],
            k,
            by_distance=metric == L2,
        )
        left = query_vectors[query_idx]
        right = item_vectors[item_idx]
        exact_scores = (
            np.linalg.norm(left - right, axis=1)
            if metric == L2
            else np.einsum("ij,ij->i", left, right)
        )
        metric_results.append(
            (
                row_indices[query_idx],
                ids[item_idx],
                exact_scores,
                exact_scores if metric == L2 else -exact_scores,
            )
        )
    query_idx, item_id, exact_scores, cost = map(np.concatenate, zip(*metric_results))
    top_idx, rank = _top_k_per_query(query_idx, item_id, cost.round(DECIMALS), k)
    score = exact_scores[top_idx].round(DECIMALS) + 0.0
    return query_idx[top_idx], {
        "rank": rank,
        "item_id": item_id[top_idx],
        "score": score,
        "unrounded": exact_scores[top_idx],
    }


def _find_candidate_pairs(
    queries: np.ndarray,
    items: np.ndarray,
    thresholds: np.ndarray,
    k: int,
    by_distance: bool,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the query and item indices of all pairs that could be in the top `k`, using a float32 prefilter.

    A pair's score is its dot product, minus half the item's squared norm when ranking by distance. Items are
    grouped round-robin. The k-th largest group maximum is a lower bound on every top-k score, so only the few
    groups that meet this bound need to be rescanned.
    """
    scale = max(np.abs(queries).max(), np.abs(items).max())
    queries, items = queries / scale, items / scale
    query_norms = np.linalg.norm(queries, axis=1)
    item_sq_norms = (items**2).sum(axis=1)
    max_distance = query_norms + np.sqrt(item_sq_norms.max())
    if by_distance:
        min_scores = (query_norms**2 - (thresholds / scale) ** 2) / 2
        error_margin = (
            ROUNDING_TOLERANCE / scale * (max_distance + ROUNDING_TOLERANCE / scale)
        )
        queries = np.column_stack([queries, np.ones(len(queries))])
        items = np.column_stack([items, -item_sq_norms / 2])
    else:
        min_scores = thresholds / scale**2
        error_margin = ROUNDING_TOLERANCE / scale**2
    error_margin = (
        error_margin + _FLOAT32_EPSILON * (items.shape[1] + 2) * max_distance**2
    )
    queries = queries.astype(np.float32)
    items = items.astype(np.float32)

    num_groups = min(len(items), max(8 * k, math.isqrt(len(items) * k)))
    group_size = -(-len(items) // num_groups)
    kth_idx = -min(k, num_groups)
    chunk_size = max(32, _MAX_SCORES_PER_CHUNK // len(items))
    score_buffer = np.full(
        (min(len(queries), chunk_size), group_size * num_groups), -np.inf, np.float32
    )
    pairs = []
    for start in range(0, len(queries), chunk_size):
        chunk = slice(start, start + chunk_size)
        scores = score_buffer[: len(queries[chunk])]
        np.matmul(queries[chunk], items.T, out=scores[:, : len(items)])
        scores = scores.reshape(-1, group_size, num_groups)
        group_max = scores.max(axis=1)
        cutoffs = (
            np.fmax(
                np.partition(group_max, kth_idx, axis=1)[:, kth_idx], min_scores[chunk]
            )
            - error_margin[chunk]
        )
        query_idx, group_idx = np.nonzero(group_max >= cutoffs[:, None])
        match_idx, member_idx = np.nonzero(
            scores[query_idx, :, group_idx] >= cutoffs[query_idx, None]
        )
        pairs.append(
            np.stack(
                [
                    start + query_idx[match_idx],
                    member_idx * num_groups + group_idx[match_idx],
                ]
            )
        )
    return tuple(np.concatenate(pairs, axis=1))
