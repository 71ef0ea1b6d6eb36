"""Candidate generation for set similarity joins using chosen-path trees.

Based on Christiani, Pagh and Sivertsen, "Scalable and robust set similarity join" (2018). Each tree node picks
a few MinHash functions and buckets its sets by the token that each function selects. Similar sets are likely
to share a branch, and the branching factor is high enough that they probably share a node at any depth.
Small nodes are compared exhaustively, and multiple independent trees increase recall.

Candidates are returned as neighbourhoods rather than pairs: groups of sets, keyed by an `anchor`, such that
similar sets share a group. A million near-duplicates therefore produce only a million rows.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, shiftrightunsigned, xxhash64

from millrace.llm.batches import strings_to_buffers, map_groups, mix64
from millrace.llm.components import local_components
from millrace.llm.tables import ScratchTables, join_groups, task_rows, union_all

SKETCH_TOKENS = 128
_SHARED_BRANCHES_PER_PAIR = 1.6
# Branching does not help for a set expected to share this many branches with the bulk of its node.
_SHARED_BRANCHES_PER_CLUSTER = 1.3
_CLUSTER_SAMPLE_SIZE = 32
_MIN_CLUSTER_FRACTION = 0.25
_ELEMENTS_PER_BATCH = 1024
_NEIGHBOUR_SCHEMA = "anchor long, id long, centrality long"


class Forest:
    """Chosen-path trees that put a pair with Jaccard `similarity` in one neighbourhood with probability >= `recall`."""

    def __init__(self, similarity: float, recall: float, leaf_size: int = 128):
        if not (0 < similarity <= 1 and 0 < recall < 1):
            raise ValueError("similarity must be in (0, 1] and recall in (0, 1)")
        self.leaf_size = leaf_size
        self.branches = math.ceil(_SHARED_BRANCHES_PER_PAIR / similarity)
        self.least_agreement, self.trees = _size_for_recall(
            similarity, self.branches, 1 - recall
        )
        self._crowd_agreement = math.ceil(
            SKETCH_TOKENS * _SHARED_BRANCHES_PER_CLUSTER / self.branches
        )
        multipliers = mix64(
            np.arange(1, 1 + SKETCH_TOKENS + self.trees * self.branches)
        )[:, None] | np.uint64(1)
        self._sketch_orders = multipliers[:SKETCH_TOKENS].astype(np.uint32)
        self._root_orders = multipliers[SKETCH_TOKENS:]

    def sketch(self, elements: np.ndarray) -> tuple[np.ndarray, bytes]:
        """Return the initial node ids and MinHash sketch (one byte per token) for a non-empty set of 64-bit hashes."""
        chunks = [
            elements[start : start + _ELEMENTS_PER_BATCH]
            for start in range(0, len(elements), _ELEMENTS_PER_BATCH)
        ]
        nodes = np.minimum.reduce(
            [(self._root_orders * chunk).min(axis=1) for chunk in chunks]
        )
        tokens = np.minimum.reduce(
            [
                (self._sketch_orders * chunk.astype(np.uint32)).min(axis=1)
                for chunk in chunks
            ]
        )
        return (
            nodes.view(np.int64),
            (tokens ^ tokens >> 8 ^ tokens >> 16).astype(np.uint8).tobytes(),
        )

    def search(
        self, nodes: np.ndarray, ids: np.ndarray, sketches: np.ndarray
    ) -> Iterator[pa.RecordBatch]:
        """Recursively search the subtrees rooted at `nodes` and yield their neighbourhoods."""
        order = np.lexsort((ids, nodes))
        nodes = nodes[order]
        ids = ids[order]
        sketches = sketches[order]
        _, starts, sizes = np.unique(nodes, return_index=True, return_counts=True)
        is_leaf = sizes <= self.leaf_size
        yield self._compare_leaves(
            ids, sketches, np.repeat(np.where(is_leaf, starts + sizes, 0), sizes)
        )
        for start, size in zip(starts[~is_leaf], sizes[~is_leaf]):
            rows = start + np.argsort(mix64(ids[start : start + size]))
            if cluster := self.find_crowd(
                ids[rows[:_CLUSTER_SAMPLE_SIZE]], sketches[rows[:_CLUSTER_SAMPLE_SIZE]]
            ):
                anchor, centre = cluster
                centrality, is_neighbour, is_pruned = self.meet_crowd(
                    sketches[rows], centre
                )
                yield _build_neighbour_batch(
                    np.full(is_neighbour.sum(), anchor),
                    ids[rows[is_neighbour]],
                    centrality[is_neighbour],
                )
                rows = rows[~is_pruned]
            child_rows = np.repeat(rows, self.branches)
            yield from self.search(
                self.children(nodes[rows], sketches[rows]).ravel(),
                ids[child_rows],
                sketches[child_rows],
            )

    def children(self, nodes: np.ndarray, sketches: np.ndarray) -> np.ndarray:
        """Return each set's child node ids. A node id is a hash of its path and determines the tokens it splits on."""
        branch_hashes = mix64(nodes[:, None] + np.arange(1, self.branches + 1))
        split_tokens = np.take_along_axis(
            sketches, (branch_hashes % np.uint64(SKETCH_TOKENS)).astype(np.intp), axis=1
        )
        return mix64(branch_hashes + split_tokens).view(np.int64)

    def find_crowd(
        self, ids: np.ndarray, sketches: np.ndarray
    ) -> tuple[int, np.ndarray] | None:
        """Detect a cluster in a node's sample that is too dense for branching to split.

        Returns its anchor and consensus sketch, or None if too few of the sampled sets belong to it.
        """
        support = (sketches[:, None] == sketches[None]).sum(axis=1)
        centre = sketches[support.argmax(axis=0), np.arange(SKETCH_TOKENS)]
        in_cluster = _count_sketch_matches(sketches, centre) >= self._crowd_agreement
        return (
            (int(ids[in_cluster][0]), centre)
            if in_cluster.mean() >= _MIN_CLUSTER_FRACTION
            else None
        )

    def meet_crowd(
        self, sketches: np.ndarray, centres: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each set's centrality, whether it is in the cluster's neighbourhood, and whether to prune it.

        By the triangle inequality, the neighbourhood contains every candidate match of a set pruned from the tree.
        """
        centrality = _count_sketch_matches(sketches, centres)
        max_distance = SKETCH_TOKENS - self.least_agreement
        return (
            centrality,
            centrality >= self._crowd_agreement - max_distance,
            centrality >= self._crowd_agreement,
        )

    def _compare_leaves(
        self, ids: np.ndarray, sketches: np.ndarray, leaf_ends: np.ndarray
    ) -> pa.RecordBatch:
        """Compare all sketch pairs within each leaf. Connected components of matching pairs become neighbourhoods."""
        rows = np.arange(len(ids))
        left, right = [rows[:0]], [rows[:0]]
        for offset in range(1, self.leaf_size):
            rows = rows[rows + offset < leaf_ends[rows]]
            if not len(rows):
                break
            left.append(
                rows[
                    _count_sketch_matches(sketches[rows], sketches[rows + offset])
                    >= self.least_agreement
                ]
            )
            right.append(left[-1] + offset)
        anchors = local_components(
            len(ids), np.concatenate(left), np.concatenate(right)
        )
        has_match = np.bincount(anchors)[anchors] > 1
        return _build_neighbour_batch(
            ids[anchors[has_match]], ids[has_match], np.zeros(has_match.sum(), np.int64)
        )


def _size_for_recall(
    similarity: float, num_branches: int, max_miss_rate: float
) -> tuple[int, int]:
    """Return the sketch match threshold and number of trees, allotting each half of the false negative budget."""
    match_counts = np.arange(SKETCH_TOKENS + 1)
    binomial_coeffs = np.array(
        [float(math.comb(SKETCH_TOKENS, count)) for count in match_counts]
    )
    pmf = (
        binomial_coeffs
        * similarity**match_counts
        * (1 - similarity) ** (SKETCH_TOKENS - match_counts)
    )
    min_matches = int(np.searchsorted(np.cumsum(pmf), max_miss_rate / 2))
    # The nodes shared by a pair form a branching process; this iteration converges to its extinction probability.
    match_rate = match_counts[min_matches:] / SKETCH_TOKENS
    extinction_prob = 0.0
    for _ in range(1000):
        extinction_prob = (
            1 - match_rate + match_rate * extinction_prob
        ) ** num_branches
    tree_miss_prob = (1 - similarity + similarity * extinction_prob) ** num_branches
    return min_matches, next(
        n
        for n in itertools.count(1)
        if pmf[min_matches:] @ tree_miss_prob**n <= max_miss_rate / 2
    )


def _count_sketch_matches(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return (left == right).view(np.uint8).sum(axis=-1, dtype=np.uint8).astype(np.int64)


def _build_neighbour_batch(
    anchors: np.ndarray, ids: np.ndarray, centrality: np.ndarray
) -> pa.RecordBatch:
    return pa.record_batch({"anchor": anchors, "id": ids, "centrality": centrality})


def _sketches_to_matrix(sketches: pa.Array) -> np.ndarray:
    return strings_to_buffers(sketches)[0].reshape(-1, SKETCH_TOKENS)


def find_neighbourhoods(
    sets: DataFrame, forest: Forest, scratch: ScratchTables
) -> DataFrame:
    """Return distinct (`anchor`, `id`) pairs with their `centrality`.

    `sets` must be materialised and have `id`, `nodes` and `sketch` columns. If a node fits in one task, that
    task searches its entire subtree. Larger nodes are expanded one level per shuffle. The trees mostly find
    the same anchors, so much of their output is deduplicated.
    """

    def search_batch(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        return forest.search(
            batch["node"].to_numpy(),
            batch["id"].to_numpy(),
            _sketches_to_matrix(batch["sketch"]),
        )

    is_oversized = f"size > {max(task_rows(sets.sparkSession), forest.leaf_size)}"
    results, frontier = [], sets
    while True:
        members = frontier.select(explode("nodes").alias("node"), "id")
        node_sizes = (
            members.groupBy("node").agg(F.count("*").alias("size")).where("size > 1")
        )
        node_sizes, has_oversized_nodes = scratch.save_and_test(
            node_sizes, is_oversized
        )
        members = join_groups(members, node_sizes, ["node"], "id").join(
            sets.select("id", "sketch"), "id"
        )
        if has_oversized_nodes:
            members = scratch.save(members.distinct())
        results.append(
            map_groups(
                members.where(f"NOT {is_oversized}").drop("size"),
                "node",
                "id",
                search_batch,
                _NEIGHBOUR_SCHEMA,
            )
        )
        if not has_oversized_nodes:
            return (
                union_all(results)
                .groupBy("anchor", "id")
                .agg(F.max("centrality").alias("centrality"))
            )
        frontier = scratch.save(
            _expand_tree_level(members.where(is_oversized), forest, scratch)
        )
        results.append(frontier.where("anchor IS NOT NULL").drop("nodes"))


def _expand_tree_level(
    members: DataFrame, forest: Forest, scratch: ScratchTables
) -> DataFrame:
    """Run one level of `Forest.search` on nodes spanning multiple tasks.

    Returns each set's neighbourhood and child `nodes`.
    """

    def find_cluster(sample: pa.Table) -> pa.Table:
        sample = sample.sort_by("lot")[:_CLUSTER_SAMPLE_SIZE]
        cluster = forest.find_crowd(
            sample["id"].to_numpy(),
            _sketches_to_matrix(sample["sketch"].combine_chunks()),
        )
        anchor, centre = cluster or (None, np.zeros(SKETCH_TOKENS, np.uint8))
        cluster_columns = {
            "anchor": pa.array([anchor], pa.int64()),
            "centre": [centre.tobytes()],
        }
        return pa.table(
            {"node": sample["node"][:1], "size": sample["size"][:1], **cluster_columns}
        )

    def expand_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sketches = _sketches_to_matrix(batch["sketch"])
            centres = _sketches_to_matrix(
                batch["centre"].fill_null(bytes(SKETCH_TOKENS))
            )
            centrality, is_neighbour, is_pruned = forest.meet_crowd(sketches, centres)
            is_pruned &= batch["anchor"].is_valid().to_numpy(zero_copy_only=False)
            children = forest.children(batch["node"].to_numpy(), sketches)
            nodes = pa.array(list(children), pa.list_(pa.int64()), mask=is_pruned)
            anchors = batch["anchor"].take(
                pa.array(np.arange(len(batch)), mask=~is_neighbour)
            )
            yield pa.record_batch(
                {
                    "anchor": anchors,
                    "id": batch["id"],
                    "centrality": centrality,
                    "nodes": nodes,
                }
            )

    sample_key = shiftrightunsigned(xxhash64("id", "sketch"), 11) / 2**53
    sample = members.withColumn("lot", sample_key).where(
        col("lot") * col("size") < 2 * _CLUSTER_SAMPLE_SIZE
    )
    clusters = sample.groupBy("node").applyInArrow(
        find_cluster, "node long, size long, anchor long, centre binary"
    )
    members_with_clusters = join_groups(
        members.drop("size"), scratch.save(clusters), ["node"], "id", "left"
    )
    return members_with_clusters.mapInArrow(
        expand_partition, f"{_NEIGHBOUR_SCHEMA}, nodes array<long>"
    )
