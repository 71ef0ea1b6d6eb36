"""Exact and approximate k-nearest-neighbor search.

Queries are rows with a `query_id` of any type and a `vector`; items have an integer `item_id` and a
`vector` of the same dimension. Results have `query_id`, `metric`, `rank`, `item_id`, `score` and
`unrounded`. They are ranked by score, rounded to six decimals, with ties broken by the lower item id.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import Accumulator
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, explode, expr, lit

from millrace.functions.vectors import to_matrix, normalize_rows
from millrace.operators.blocks import block_nested_loop_join
from millrace.operators.ranking import top_n
from millrace.operators.skew import assign_tiles, estimated_bytes, grid_size
from millrace.operators.vector_index import CellStats, VectorIndex, row_chunks
from millrace.operators.vector_scoring import (
    COSINE,
    DOT_PRODUCT,
    L2,
    ROUNDING_TOLERANCE,
    TopKAccumulator,
    best_items,
    with_bars,
)
from millrace.session import materialize

# Items whose vectors total at most this many values (64 MB) are broadcast instead of joined.
_MOST_BROADCAST_VALUES = 8_000_000
_TILE_ROWS = 4096
_BLOCK_VALUES = 1 << 20
# A similarity recomputed in another task may differ by this much.
_SIMILARITY_TOLERANCE = 1e-13
# Cell selection holds several query-by-cell matrices in memory at once.
_MATRICES_PER_CELL_SELECTION = 4
_RINGS_PER_CELL = 4
_QUERY_BYTES_PER_TASK = 4 << 20
_MAX_TASK_WAVES = 16
_RESULT_FIELDS = (
    "metric string, rank bigint, item_id bigint, score double, unrounded double"
)


def nearest(
    queries: DataFrame,
    items: DataFrame,
    k: int,
    metrics: Sequence[str] = (COSINE,),
    scored: Accumulator | None = None,
) -> DataFrame:
    """Return the exact `k` nearest items for each query and metric.

    Items too large to broadcast are indexed into cells, and each query scans only the rings of those cells that
    could contain one of its neighbors. Tasks add the number of pairs they score to the `scored` accumulator.
    """
    if unknown_metrics := set(metrics) - {COSINE, DOT_PRODUCT, L2}:
        raise ValueError(f"unknown metrics: {sorted(unknown_metrics)}")
    spark = queries.sparkSession
    prepared_queries = _prepare_queries(queries, metrics)
    items = materialize(_limit_duplicate_vectors(items.select("item_id", "vector"), k))
    item_count, value_count = items.agg(count("*"), F.sum(F.size("vector"))).first()
    if not item_count:
        return spark.createDataFrame([], _result_schema(prepared_queries))
    if value_count > _MOST_BROADCAST_VALUES:
        cell_count = max(
            2, min(math.isqrt(item_count), item_count // (_RINGS_PER_CELL * _TILE_ROWS))
        )
        index = VectorIndex.in_rings(items, cell_count, _TILE_ROWS)
        return _rank_results(
            _search_by_joins(index, prepared_queries, k, None, scored), k
        )

    items_table = items.toArrow()
    items_bc = spark.sparkContext.broadcast(
        (items_table["item_id"].to_numpy(), to_matrix(items_table["vector"]))
    )

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if scored is not None:
                scored.add(len(batch) * item_count)
            yield from best_items(pa.table(batch), *items_bc.value, k).to_batches()

    return prepared_queries.mapInArrow(
        search_partition, _result_schema(prepared_queries)
    )


def search(
    index: VectorIndex,
    queries: DataFrame,
    k: int,
    probes: int | None,
    least_score: float = math.nan,
) -> DataFrame:
    """Return the top `k` items by cosine similarity in each query's `probes` nearest cells (all cells if None).

    Items scoring clearly below `least_score` may be omitted, which allows their cells to be pruned.
    """
    prepared_queries = _prepare_queries(queries, [COSINE], least_score)
    if not index.cells.sizes.any():
        return queries.sparkSession.createDataFrame(
            [], _result_schema(prepared_queries)
        )
    if oversized_cells := np.flatnonzero(index.cells.sizes > _TILE_ROWS).tolist():
        is_oversized = col("cell").isin(oversized_cells)
        pruned_members = _limit_duplicate_vectors(
            index.members.where(is_oversized), k
        ).unionByName(index.members.where(~is_oversized))
        index = index.restricted_to(materialize(pruned_members))
    can_broadcast = (
        index.cells.sizes.sum() * index.cells.centroids.shape[1]
        <= _MOST_BROADCAST_VALUES
    )
    return _rank_results(
        (_search_by_broadcast if can_broadcast else _search_by_joins)(
            index, prepared_queries, k, probes
        ),
        k,
    )


def estimate_probes_for_recall(
    index: VectorIndex,
    queries: DataFrame,
    k: int,
    recall: float,
    sample_size: int = 256,
) -> int | None:
    """Estimate the number of `probes` needed to reach the target `recall` on queries like these.

    The ground truth comes from an exact search for `sample_size` distinct queries. Returns None, meaning
    exact search, if `recall` is 1 or the index or sample is empty.
    """
    if recall >= 1 or not index.cells.sizes.any():
        return None
    sample_df = (
        queries.select("vector").distinct().orderBy(F.hash("vector")).limit(sample_size)
    )
    sample = sample_df.withColumns(
        {"metric": lit(COSINE), "bar": lit(math.nan)}
    ).toArrow()
    if not len(sample):
        return None
    sample = sample.append_column("query_id", pa.array(np.arange(len(sample))))

    def find_neighbor_cells(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from best_items(
                sample, batch["cell"].to_numpy(), to_matrix(batch["vector"]), k
            ).to_batches()

    candidates = index.members.select("vector", "cell").mapInArrow(
        find_neighbor_cells, f"query_id bigint, {_RESULT_FIELDS}"
    )
    ground_truth = _rank_results(candidates, k).toArrow()
    cell_ranks = np.argsort(_rank_cells_by_similarity(index.cells, sample), axis=1) + 1
    required_probes = cell_ranks[
        ground_truth["query_id"].to_numpy(), ground_truth["item_id"].to_numpy()
    ]
    return int(np.quantile(required_probes, recall, method="higher"))


def exclude_self_matches(results: DataFrame, k: int) -> DataFrame:
    """Drop self-matches from each item's `k + 1` nearest neighbors and return the remaining top `k`."""
    return _rank_results(results.where("item_id <> query_id"), k)


def _prepare_queries(
    queries: DataFrame, metrics: Sequence[str], bar: float = math.nan
) -> DataFrame:
    metric = explode(lit(list(metrics))).alias("metric")
    prepared_queries = queries.select(
        "query_id", "vector", metric, lit(float(bar)).alias("bar")
    )
    # Queries are compute-heavy for their size, so default partition sizing would leave cores idle.
    cores = queries.sparkSession.sparkContext.defaultParallelism
    task_waves = min(
        _MAX_TASK_WAVES, estimated_bytes(queries) // (cores * _QUERY_BYTES_PER_TASK) + 1
    )
    return prepared_queries.repartition(cores * task_waves, "query_id", "metric")


def _result_schema(asked: DataFrame) -> str:
    return f"query_id {dict(asked.dtypes)['query_id']}, {_RESULT_FIELDS}"


def _rank_results(candidates: DataFrame, k: int) -> DataFrame:
    return top_n(
        candidates,
        ["query_id", "metric"],
        [expr(f"if(metric = '{L2}', score, -score)"), "item_id"],
        k,
    )


def _limit_duplicate_vectors(items: DataFrame, k: int) -> DataFrame:
    """Keep the `k` lowest item ids per distinct vector, since further duplicates can never rank in the top `k`."""
    return top_n(items, ["vector"], ["item_id"], k).drop("rank")


def _centroid_similarities(cells: CellStats, asked: pa.Table) -> np.ndarray:
    return normalize_rows(to_matrix(asked["vector"])) @ cells.centroids.T


def _rank_cells_by_similarity(cells: CellStats, asked: pa.Table) -> np.ndarray:
    return np.argsort(-(to_matrix(asked["vector"]) @ cells.centroids.T), axis=1)


def _angle_lower_bounds(cells: CellStats, queries: np.ndarray) -> np.ndarray:
    """Return the triangle-inequality lower bound on the angle between each query and any member of each cell."""
    angles = np.arccos(np.clip(normalize_rows(queries) @ cells.centroids.T, -1, 1))
    return np.maximum(
        np.maximum(angles - cells.radii, cells.inner_radii - angles)
        - ROUNDING_TOLERANCE,
        0,
    )


def _find_home_cell(cells: CellStats, asked: pa.Table, k: int) -> np.ndarray:
    """Return each query's home cell: the nearest cell with enough items to set an initial score threshold."""
    queries = to_matrix(asked["vector"])
    has_enough_items = cells.sizes >= min(k, cells.sizes.max())
    similarities = np.where(
        has_enough_items, normalize_rows(queries) @ cells.centroids.T, -np.inf
    )
    if cells.inner_radii.any():
        # Among rings that share a centroid, prefer the one that contains the query.
        similarities -= ROUNDING_TOLERANCE * _angle_lower_bounds(cells, queries)
    return similarities.argmax(axis=1)


def _route_queries(
    cells: CellStats, asked: pa.Table, k: int, probes: int | None
) -> pa.Table:
    """Add each query's home `cell` and its `horizon`, the minimum centroid similarity of the cells it probes.

    A query probes more than `probes` cells if those contain fewer than `k` items.
    """
    min_similarity = np.full(len(asked), -np.inf)
    if probes is not None:
        similarities = _centroid_similarities(cells, asked)
        row_indices = np.arange(len(asked))
        order = np.argsort(-similarities, axis=1)
        sizes = cells.sizes[order]
        probe_counts = np.maximum(
            (sizes.cumsum(axis=1) - sizes < k).sum(axis=1),
            min(probes, len(cells.sizes)),
        )
        min_similarity = (
            similarities[row_indices, order[row_indices, probe_counts - 1]]
            - _SIMILARITY_TOLERANCE
        )
    home_cells = _find_home_cell(cells, asked, k)
    return asked.append_column("cell", pa.array(home_cells)).append_column(
        "horizon", pa.array(min_similarity)
    )


def _candidate_cell_mask(
    cells: CellStats, cell_ids: np.ndarray, asked: pa.Table
) -> np.ndarray:
    """Return a mask of the cells each routed query probes whose triangle-inequality bound meets its threshold."""
    cells = CellStats(
        **{name: values[cell_ids] for name, values in vars(cells).items()}
    )
    queries = to_matrix(asked["vector"])
    metric = asked["metric"].to_numpy()[:, None]
    threshold = asked["bar"].to_numpy()[:, None]
    query_norms = np.linalg.norm(queries, axis=1, keepdims=True)
    max_cosine = np.cos(_angle_lower_bounds(cells, queries))
    max_dot = (
        query_norms
        * max_cosine
        * np.where(max_cosine > 0, cells.longest, cells.shortest)
    )
    closest_norm = np.clip(query_norms * max_cosine, cells.shortest, cells.longest)
    min_distance = np.sqrt(
        np.maximum(
            query_norms**2
            + closest_norm**2
            - 2 * query_norms * closest_norm * max_cosine,
            0,
        )
    )
    score_gap = np.select(
        [metric == COSINE, metric == DOT_PRODUCT],
        [threshold - max_cosine, threshold - max_dot],
        min_distance - threshold,
    )
    is_candidate = ~(score_gap > ROUNDING_TOLERANCE * (1 + np.abs(threshold))) & (
        cells.sizes > 0
    )
    is_probed = (
        _centroid_similarities(cells, asked) >= asked["horizon"].to_numpy()[:, None]
    )
    return is_candidate & (is_probed | (cell_ids == asked["cell"].to_numpy()[:, None]))


def _search_by_broadcast(
    index: VectorIndex, asked: DataFrame, k: int, probes: int | None
) -> DataFrame:
    """Broadcast the index, set each query's threshold from its home cell, and return candidates from unpruned cells."""
    members_table = (
        index.members.select("cell", "item_id", "vector").toArrow().sort_by("cell")
    )
    index_bc = asked.sparkSession.sparkContext.broadcast(
        (
            vars(index.cells),
            members_table["item_id"].to_numpy(),
            to_matrix(members_table["vector"]),
        )
    )

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cells, (ids, vectors) = CellStats(**index_bc.value[0]), index_bc.value[1:]
        end_offsets = cells.sizes.cumsum()
        cell_ids = np.arange(len(cells.sizes))

        def probe_cells(
            queries: pa.Table, cell_mask: np.ndarray, score_fn: Callable
        ) -> Iterator[pa.Table]:
            for cell in np.flatnonzero(cell_mask.any(axis=0)):
                member_slice = slice(
                    end_offsets[cell] - cells.sizes[cell], end_offsets[cell]
                )
                yield score_fn(
                    queries.take(np.flatnonzero(cell_mask[:, cell])),
                    ids[member_slice],
                    vectors[member_slice],
                    k,
                )

        for batch in batches:
            for chunk in row_chunks(batch.num_rows, len(end_offsets)):
                queries = _route_queries(cells, pa.table(batch[chunk]), k, probes)
                home_cell_mask = cell_ids == queries["cell"].to_numpy()[:, None]
                queries = pa.concat_tables(
                    probe_cells(queries, home_cell_mask, with_bars)
                ).combine_chunks()
                for candidates in probe_cells(
                    queries, _candidate_cell_mask(cells, cell_ids, queries), best_items
                ):
                    yield from candidates.to_batches()

    return asked.mapInArrow(search_partition, _result_schema(asked))


def _search_by_joins(
    index: VectorIndex,
    asked: DataFrame,
    k: int,
    probes: int | None,
    scored: Accumulator | None = None,
) -> DataFrame:
    """Search like `_search_by_broadcast`, using a block nested loop join to support an index of any size.

    Each query is shuffled a fixed number of times regardless of how many cells it probes, and each task emits
    only its local top `k` per query.
    """
    spark = asked.sparkSession
    dimension = index.cells.centroids.shape[1]
    cells_bc = spark.sparkContext.broadcast(vars(index.cells))

    def route_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cells = CellStats(**cells_bc.value)
        for batch in batches:
            for chunk in row_chunks(batch.num_rows, len(cells.sizes)):
                yield from _route_queries(
                    cells, pa.table(batch[chunk]), k, probes
                ).to_batches()

    def search_blocks(queries: pa.Table, blocks: Iterator[pa.Table]) -> pa.Table:
        cells = CellStats(**cells_bc.value)
        top_k = TopKAccumulator(queries, k)
        for members in blocks:
            members = members.sort_by("cell")
            ids = members["item_id"].to_numpy()
            vectors = to_matrix(members["vector"])
            cell_ids, starts, sizes = np.unique(
                members["cell"].to_numpy(), return_index=True, return_counts=True
            )
            for chunk in row_chunks(
                len(cell_ids), len(queries) * _MATRICES_PER_CELL_SELECTION
            ):
                cell_mask = _candidate_cell_mask(cells, cell_ids[chunk], top_k.asked)
                for query_mask, start, size in zip(
                    cell_mask.T, starts[chunk], sizes[chunk]
                ):
                    if query_mask.any():
                        top_k.offer(
                            np.flatnonzero(query_mask),
                            ids[start:][:size],
                            vectors[start:][:size],
                        )
                if scored is not None:
                    scored.add(int(cell_mask.sum(axis=0) @ sizes[chunk]))
        return top_k.best_items()

    routed_queries = materialize(
        asked.mapInArrow(
            route_partition,
            f"{asked.schema.toNullable().toDDL()}, cell bigint, horizon double",
        )
    )
    num_query_blocks = routed_queries.count() * max(dimension, k) // _BLOCK_VALUES + 1
    queries_with_thresholds = _with_initial_thresholds(
        index, routed_queries, k, scored
    ).repartition(num_query_blocks, "query_id", "metric")
    return block_nested_loop_join(
        queries_with_thresholds,
        _partition_into_blocks(index),
        search_blocks,
        _result_schema(asked),
    )


def _cell_offsets(index: VectorIndex) -> DataFrame:
    """Return each cell's `size` and `start` offset in the members sorted by cell. The index caps the cell count."""
    sizes = index.cells.sizes
    offsets = pa.table(
        {"cell": np.arange(len(sizes)), "size": sizes, "start": sizes.cumsum() - sizes}
    )
    return index.members.sparkSession.createDataFrame(offsets)


def _partition_into_blocks(index: VectorIndex) -> DataFrame:
    """Repartition the members into evenly sized blocks, each holding consecutive cells or part of a large cell."""
    member_count = int(index.cells.sizes.sum())
    num_blocks = member_count * index.cells.centroids.shape[1] // _BLOCK_VALUES + 1
    block_id = expr(
        f"int((start + pmod(xxhash64(item_id, vector), size)) div {math.ceil(member_count / num_blocks)})"
    )
    members_with_offsets = index.members.join(broadcast(_cell_offsets(index)), "cell")
    return members_with_offsets.repartitionById(num_blocks, block_id).select(
        "cell", "item_id", "vector"
    )


def _with_initial_thresholds(
    index: VectorIndex, routed_queries: DataFrame, k: int, scored: Accumulator | None
) -> DataFrame:
    """Set each routed query's initial score threshold from its home cell.

    Skewed cells with many members or many queries are split into tiles, so no task holds more than a few
    thousand of either. One tile of members is enough to set a threshold.
    """
    columns = routed_queries.columns

    def set_thresholds(queries: pa.Table, members: pa.Table) -> pa.Table:
        if not len(queries) or not len(members):
            return queries.select(columns)
        if scored is not None:
            scored.add(len(queries) * len(members))
        return with_bars(
            queries.select(columns),
            members["item_id"].to_numpy(),
            to_matrix(members["vector"]),
            k,
        )

    cell_counts = (
        routed_queries.groupBy("cell").count().join(_cell_offsets(index), "cell")
    )
    grid = broadcast(
        cell_counts.select("cell", *grid_size("count", "size", _TILE_ROWS))
    )
    tiled_sides = assign_tiles(
        routed_queries.join(grid, "cell"),
        index.members.select("item_id", "vector", "cell").join(grid, "cell"),
    )
    left, right = (side.where("_y = 0").groupBy("cell", "_x") for side in tiled_sides)
    return left.cogroup(right).applyInArrow(set_thresholds, routed_queries.schema)
