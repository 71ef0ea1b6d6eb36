"""Connected components, computed on Spark for edge tables or in memory for small graphs within a task."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, when

from millrace.llm.tables import ScratchTables
from millrace.operators.skew import lookup_join


def connected_components(edges: DataFrame, scratch: ScratchTables) -> DataFrame:
    """Return one edge from each non-root vertex to the minimum id in its connected component.

    `edges` must be materialised, with each edge pointing from an `id` to a smaller `root`.

    Each iteration points a vertex at its smallest neighbour's smallest neighbour (pointer jumping) and moves
    its other edges to its smallest neighbour. Path lengths halve each time, so the iteration count is
    logarithmic in the component diameter, and no step collects all members of a component.
    """
    has_changes = True
    while has_changes:
        min_neighbours = edges.groupBy("id").agg(F.min("root").alias("lowest"))
        joined = lookup_join(
            edges, min_neighbours.toDF("root", "beyond"), ["root"], "left"
        ).join(min_neighbours, "id")
        src = when(col("root") == col("lowest"), col("id")).otherwise(col("lowest"))
        dst = coalesce("beyond", "root")
        is_changed = col("beyond").isNotNull() | (col("root") != col("lowest"))
        endpoints = [greatest(src, dst).alias("id"), least(src, dst).alias("root")]
        updated_edges = (
            joined.where(src != dst)
            .groupBy(*endpoints)
            .agg(F.max(is_changed).alias("moved"))
        )
        edges, has_changes = scratch.save_and_test(updated_edges, "moved")
        edges = edges.drop("moved")
    return edges


def local_components(
    num_vertices: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Label each vertex in `range(num_vertices)` with the smallest vertex in its connected component."""
    roots = np.arange(num_vertices)
    while len(left):
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        roots_differ = roots[left] != roots[right]
        left = roots[left[roots_differ]]
        right = roots[right[roots_differ]]
    return roots
