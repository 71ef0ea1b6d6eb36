"""An inverted file (IVF) index for vector search: vectors are grouped into cells by their nearest centroid.

Items are rows with an integer `item_id` and a finite, non-zero `vector`.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    acos,
    broadcast,
    col,
    expr,
    least,
    lit,
    percentile_approx,
    xxhash64,
)

from millrace.functions.vectors import from_matrix, to_matrix, normalize_rows
from millrace.session import cached, materialize
from millrace.sources.table import Table

# Centroids are broadcast to every task, so their total size is capped.
_MAX_CENTROID_VALUES = 32_000_000
_MAX_BATCH_SCORES = 2_000_000
_MAX_ITERATIONS = 100
_MAX_RINGS = 32
_TOLERANCE = 0.02


def row_chunks(num_rows: int, num_columns: int) -> Iterator[slice]:
    """Split `num_rows` into slices whose score matrix, `num_columns` wide, fits in a few megabytes."""
    chunk_size = max(1, _MAX_BATCH_SCORES // max(1, num_columns))
    return (
        slice(start, min(start + chunk_size, num_rows))
        for start in range(0, num_rows, chunk_size)
    )


@dataclass(frozen=True)
class CellStats:
    """Per-cell statistics: unit centroid, member count, and min/max of member angles to the centroid and of norms."""

    centroids: np.ndarray
    sizes: np.ndarray
    inner_radii: np.ndarray
    radii: np.ndarray
    shortest: np.ndarray
    longest: np.ndarray


@dataclass(frozen=True)
class VectorIndex:
    """An IVF index. `members` holds each item's `vector`, `length`, `cell` and `similarity` to the cell's centroid.

    `centroids` holds the `centroid` of each non-empty cell, and `cells` holds the in-memory statistics, indexed
    by cell. `probes` is the recommended number of cells to probe per query.
    """

    members: DataFrame
    centroids: DataFrame
    cells: CellStats
    probes: int

    @classmethod
    def build(
        cls,
        items: DataFrame,
        path: str,
        cell_count: int | None = None,
        tolerance: float = _TOLERANCE,
        probes: int | None = None,
    ) -> VectorIndex:
        """Cluster `items` with spherical k-means and write the index to `path`.

        Iterates over all items until the mean similarity would improve by less than `tolerance`. `cell_count`
        defaults to sqrt(item count) and `probes` to 4 * sqrt(cell count). Use `estimate_probes_for_recall` to
        tune `probes` for your own queries.
        """
        spark = items.sparkSession
        with cached(items.select("item_id", "vector")) as items:
            count, dimension, fingerprint = _compute_item_stats(items)
            centroids = _train_centroids(
                items,
                count,
                dimension,
                cell_count or math.ceil(math.sqrt(count)),
                tolerance,
            )
            members_table = Table(spark, f"{path}/members")
            assigned_df = _assign_cells(items, centroids)
            members_table.overwrite(_partition_by_cell(assigned_df, revision=0))

        centroids_df = spark.createDataFrame(
            pa.table(
                {"cell": np.arange(len(centroids)), "centroid": from_matrix(centroids)}
            )
        )
        probes = probes or math.ceil(4 * math.sqrt(len(centroids)))
        metadata = {
            "members": members_table.commit().version,
            "fingerprint": fingerprint,
            "probes": probes,
        }
        Table(spark, f"{path}/cells").overwrite(
            _aggregate_cell_stats(members_table.read()).join(centroids_df, "cell"),
            notes=metadata,
        )
        return cls.load(spark, path)

    @classmethod
    def of(
        cls, items: DataFrame, path: str, probes: int | None = None, drift: float = 0.2
    ) -> VectorIndex:
        """Load the index at `path` and incrementally update it to match `items`, building it if it is missing.

        New or changed items are assigned to the nearest existing cell, and only cells that gain or lose items are
        rewritten. The index is fully rebuilt once the fraction of items changed since the last build exceeds
        `drift`, or stale rows outnumber current ones.
        """
        if (last_commit := Table(items.sparkSession, f"{path}/cells").commit()) is None:
            return cls.build(items, path, probes=probes)
        with cached(items.select("item_id", "vector")) as items:
            _, dimension, fingerprint = _compute_item_stats(items)
            if last_commit.notes["fingerprint"] != fingerprint:
                stale_index = cls.load(items.sparkSession, path)
                dimension_matches = dimension == stale_index.cells.centroids.shape[1]
                if not (
                    dimension_matches
                    and stale_index._revise(
                        items,
                        path,
                        last_commit.notes | {"fingerprint": fingerprint},
                        drift,
                    )
                ):
                    return cls.build(items, path, probes=probes)
        index = cls.load(items.sparkSession, path)
        return replace(index, probes=probes or index.probes)

    def _revise(
        self, items: DataFrame, path: str, metadata: dict, drift: float
    ) -> bool:
        """Write the changed cells as a new revision. Return False if a full rebuild is needed instead."""
        spark = items.sparkSession
        index_size = self.cells.sizes.sum()
        members_table = Table(spark, f"{path}/members")
        vector_hash = xxhash64("vector").alias("mark")
        incoming_df = items.select("item_id", vector_hash, lit(True).alias("is_wanted"))
        joined_df = incoming_df.join(
            self.members.select("item_id", vector_hash, "cell"),
            ["item_id", "mark"],
            "full",
        )
        changes_df = materialize(joined_df.where("is_wanted IS NULL OR cell IS NULL"))
        changed_count = (
            metadata.get("changed", 0) + changes_df.select("item_id").distinct().count()
        )
        was_interrupted = members_table.commit().version != metadata["members"]
        if (
            changed_count > drift * index_size
            or metadata.get("outdated", 0) > index_size
            or was_interrupted
        ):
            return False

        added_df = materialize(
            _assign_cells(
                items.join(changes_df, "item_id", "left_semi"), self.cells.centroids
            )
        )
        affected_cells = materialize(
            changes_df.select("cell").union(added_df.select("cell")).dropna().distinct()
        )
        unchanged_df = self.members.join(affected_cells, "cell", "left_semi").join(
            changes_df, "item_id", "left_anti"
        )
        revision = metadata["members"] + 1
        members_table.append(
            _partition_by_cell(added_df.unionByName(unchanged_df), revision), revision
        )
        cells_table = Table(spark, f"{path}/cells")
        updated_cells = _aggregate_cell_stats(members_table.written(revision)).join(
            self.centroids, "cell"
        )
        stale_count = metadata.get("outdated", 0) + int(
            self.cells.sizes[affected_cells.toArrow()["cell"].to_numpy()].sum()
        )
        metadata = metadata | {
            "members": revision,
            "changed": changed_count,
            "outdated": stale_count,
        }
        cells_table.overwrite(
            updated_cells.unionByName(
                cells_table.read().join(affected_cells, "cell", "left_anti")
            ),
            notes=metadata,
        )
        return True

    def restricted_to(self, members: DataFrame) -> VectorIndex:
        """Return a copy of the index with the same cells but only the given subset of `members`."""
        counts = members.groupBy("cell").count().toArrow()
        sizes = np.zeros_like(self.cells.sizes)
        sizes[counts["cell"].to_numpy()] = counts["count"].to_numpy()
        return replace(self, members=members, cells=replace(self.cells, sizes=sizes))

    @classmethod
    def in_rings(
        cls, items: DataFrame, cell_count: int, rows_per_ring: int
    ) -> VectorIndex:
        """Cluster like `build`, then split each cell by angle to its centroid into rings of about `rows_per_ring`.

        A few outliers can make a cell too wide for any query to prune. Each ring is treated as its own cell, so a
        query far from the centroid skips the dense core, and one near it skips the outliers. Intended for a single
        exact search, so members are not repartitioned. `items` must not be empty and is scanned several times.
        """
        spark, (count, dimension, _) = items.sparkSession, _compute_item_stats(items)
        centroids = _train_centroids(items, count, dimension, cell_count, _TOLERANCE)
        assigned_df = _assign_cells(items.select("item_id", "vector"), centroids)

        max_rings = min(_MAX_RINGS, _MAX_CENTROID_VALUES // centroids.size)
        probabilities = lit([step / max_rings for step in range(1, max_rings + 1)])
        cell_quantiles = (
            assigned_df.groupBy("cell")
            .agg(F.count("*"), percentile_approx("similarity", probabilities, 200))
            .toArrow()
        )
        boundaries = [[] for _ in centroids]
        for cell, size, quantiles in zip(*cell_quantiles.to_pydict().values()):
            num_rings = min(max_rings, math.ceil(size / rows_per_ring))
            boundaries[cell] = [
                quantiles[ring * max_rings // num_rings - 1]
                for ring in range(1, num_rings)
            ]
        ring_counts = np.array(
            [len(cell_boundaries) + 1 for cell_boundaries in boundaries]
        )
        boundary_rows = list(
            zip(
                range(len(boundaries)),
                (ring_counts.cumsum() - ring_counts).tolist(),
                boundaries,
            )
        )
        lookup_df = broadcast(
            spark.createDataFrame(
                boundary_rows, "cell bigint, first bigint, cuts array<double>"
            )
        )
        ring = expr("first + size(filter(cuts, cut -> cut < similarity))")
        members = materialize(
            assigned_df.join(lookup_df, "cell")
            .withColumn("cell", ring)
            .select(assigned_df.columns)
        )

        inner_radius = acos(least(F.max("similarity"), lit(1.0))).alias("inner_radius")
        ring_stats = _aggregate_cell_stats(
            members.withColumn("revision", lit(0)), inner_radius
        ).toArrow()
        centroids = centroids.repeat(ring_counts, axis=0)[ring_stats["cell"].to_numpy()]
        rings = ring_stats.append_column("centroid", from_matrix(centroids))
        lookup_df = spark.createDataFrame(rings.select(["cell", "centroid"]))
        return cls(members, lookup_df, _to_cell_stats(rings), probes=len(rings))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> VectorIndex:
        cells_table = Table(spark, f"{path}/cells")
        cells_df = cells_table.read()
        metadata = cells_table.commit().notes
        members = Table(spark, f"{path}/members").read(metadata["members"])
        if metadata.get("outdated"):
            current_df = members.join(
                broadcast(cells_df.select("cell", "revision")),
                ["cell", "revision"],
                "left_semi",
            )
            members = current_df.select(members.columns)
        cell_stats = _to_cell_stats(
            cells_df.withColumn("inner_radius", lit(0.0)).toArrow()
        )
        return cls(
            members.drop("revision"),
            cells_df.select("cell", "centroid"),
            cell_stats,
            metadata["probes"],
        )


def _to_cell_stats(nonempty_cells: pa.Table) -> CellStats:
    cell_ids = nonempty_cells["cell"].to_numpy()

    def to_dense(values: np.ndarray) -> np.ndarray:
        dense = np.zeros(
            (cell_ids.max(initial=-1) + 1, *values.shape[1:]), values.dtype
        )
        dense[cell_ids] = values
        return dense

    centroids = (
        to_matrix(nonempty_cells["centroid"])
        if len(nonempty_cells)
        else np.empty((0, 1))
    )
    stat_columns = ("size", "inner_radius", "radius", "shortest", "longest")
    return CellStats(
        to_dense(centroids),
        *(to_dense(nonempty_cells[name].to_numpy()) for name in stat_columns),
    )


def _partition_by_cell(members: DataFrame, revision: int) -> DataFrame:
    return (
        members.withColumn("revision", lit(revision))
        .hint("rebalance", "cell")
        .sortWithinPartitions("cell")
    )


def _aggregate_cell_stats(members: DataFrame, *extra_aggregates: Column) -> DataFrame:
    return members.groupBy("cell", "revision").agg(
        F.count("*").alias("size"),
        acos(least(F.min("similarity"), lit(1.0))).alias("radius"),
        F.min("length").alias("shortest"),
        F.max("length").alias("longest"),
        *extra_aggregates,
    )


def _nearest_cells(unit_vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    chunks = row_chunks(len(unit_vectors), len(centroids))
    return np.concatenate(
        [(unit_vectors[chunk] @ centroids.T).argmax(axis=1) for chunk in chunks]
    )


def _cell_sums(unit_vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    cell_ids = _nearest_cells(unit_vectors, centroids)
    return np.stack(
        [
            np.bincount(cell_ids, component, len(centroids))
            for component in unit_vectors.T
        ],
        axis=1,
    )


def _update_centroids(centroids: np.ndarray, sums: np.ndarray) -> np.ndarray:
    return np.where(sums.any(axis=1, keepdims=True), normalize_rows(sums), centroids)


def _train_centroids(
    items: DataFrame, count: int, dimension: int, cell_count: int, tolerance: float
) -> np.ndarray:
    if cell_count * dimension > _MAX_CENTROID_VALUES:
        raise ValueError(
            f"{cell_count} centroids are too many to broadcast; ask for fewer cells"
        )
    return (
        _run_kmeans(items, _initial_centroids(items, cell_count), tolerance * count)
        if count
        else np.empty((0, 1))
    )


def _initial_centroids(items: DataFrame, cell_count: int) -> np.ndarray:
    """Seed centroids from the distinct vectors with the lowest hashes. For the rest, only hashes are shuffled."""
    hashed_df = items.select("vector", xxhash64("vector").alias("hash"))
    (max_hash,) = (
        hashed_df.select("hash")
        .distinct()
        .orderBy("hash")
        .limit(cell_count)
        .agg(F.max("hash"))
        .first()
    )
    sample = (
        hashed_df.where(col("hash") <= max_hash)
        .distinct()
        .orderBy("hash")
        .limit(cell_count)
        .toArrow()
    )
    return normalize_rows(to_matrix(sample["vector"]))


def _compute_item_stats(items: DataFrame) -> tuple[int, int, str]:
    """Return the item count, vector dimension, and a fingerprint that changes on any insert, update or delete."""
    hash_sum = F.sum(xxhash64("item_id", "vector").cast("decimal(28,0)"))
    count, dimension, fingerprint = items.agg(
        F.count("*"), F.max(F.size("vector")), hash_sum
    ).first()
    return count, dimension or 0, f"{count}:{fingerprint}"


def _run_kmeans(
    items: DataFrame, centroids: np.ndarray, min_improvement: float
) -> np.ndarray:
    for _ in range(_MAX_ITERATIONS):
        sums = _sum_vectors_by_cell(items, centroids)
        new_centroids = _update_centroids(centroids, sums)
        if (sums * (new_centroids - centroids)).sum() < min_improvement:
            return centroids
        centroids = new_centroids
    raise RuntimeError(f"the cells did not settle in {_MAX_ITERATIONS} passes")


def _sum_vectors_by_cell(items: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Sum the unit vectors in each cell, pre-aggregating within each partition before the shuffle."""
    centroids_bc = items.sparkSession.sparkContext.broadcast(centroids)

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros_like(centroids_bc.value)
        for batch in batches:
            sums += _cell_sums(
                normalize_rows(to_matrix(batch["vector"])), centroids_bc.value
            )
        flat_indices = np.flatnonzero(sums)
        yield pa.record_batch(
            {"place": flat_indices, "part": sums.ravel()[flat_indices]}
        )

    totals = (
        items.select("vector")
        .mapInArrow(sum_partition, "place bigint, part double")
        .groupBy("place")
        .sum("part")
        .toArrow()
    )
    centroids_bc.unpersist()
    sums = np.zeros(centroids.size)
    sums[totals[0].to_numpy()] = totals[1].to_numpy()
    return sums.reshape(centroids.shape)


def _assign_cells(items: DataFrame, centroids: np.ndarray) -> DataFrame:
    centroids_bc = items.sparkSession.sparkContext.broadcast(centroids)

    def assign_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # A stored cell that has lost all its members has no centroid.
        nonempty_cells = np.flatnonzero(centroids_bc.value.any(axis=1))
        for batch in batches:
            vectors = to_matrix(batch["vector"])
            unit_vectors = normalize_rows(vectors)
            cell_ids = nonempty_cells[
                _nearest_cells(unit_vectors, centroids_bc.value[nonempty_cells])
            ]
            new_columns = [
                np.linalg.norm(vectors, axis=1),
                cell_ids,
                (unit_vectors * centroids_bc.value[cell_ids]).sum(axis=1),
            ]
            yield pa.record_batch(
                [*batch.columns, *new_columns],
                names=[*batch.column_names, "length", "cell", "similarity"],
            )

    return items.mapInArrow(
        assign_partition,
        f"{items.schema.toNullable().toDDL()}, length double, cell bigint, similarity double",
    )
