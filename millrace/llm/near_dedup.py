"""Near-duplicate detection using a chosen-path similarity join on word shingles, followed by connected components.

1. Sketch every document in a single scan. Documents with identical shingle sets share one representative.
2. Build chosen-path trees over the sketches to find neighbourhoods of candidate duplicates.
3. Fetch only the candidates' texts and compare their full shingle sets in blocks. Each block emits a spanning
   forest rather than every matching pair.
4. For neighbourhoods larger than one block, first link members through the most central ones. Then compare any
   member outside the largest component with all the others, in tiles, so that no connecting edge is missed.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    greatest,
    lit,
    max_by,
    pmod,
    row_number,
    sequence,
    xxhash64,
)

from millrace.llm.batches import (
    SLICE_BYTES,
    WordHasher,
    map_groups,
    map_texts,
    mix64,
    cache_per_worker,
    slices,
    text_or_empty,
)
from millrace.llm.chosen_path import Forest, find_neighbourhoods
from millrace.llm.components import connected_components, local_components
from millrace.llm.tables import ScratchTables, join_groups, task_rows
from millrace.session import materialize

Shingler = Callable[[pa.Array], list[np.ndarray]]

_BLOCK_ROWS = 256
_BLOCK_SHINGLES = 500_000
_HUBS = 4
_MATRIX_CELLS = 4 << 20


def group_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    similarity: float = 0.8,
    recall: float = 0.99999,
    leaf_size: int = 128,
) -> DataFrame:
    """Return doc_id, n_shingles, component_id (the smallest doc_id in the component) and kept for each row of `docs`.

    Texts are split on ASCII whitespace, with A-Z lower-cased. Each document is represented by its set of shingles
    of `shingle_words` words, stored as 64-bit hashes; a shorter text is a single shingle. Two documents are
    linked when the Jaccard similarity of their full sets is at least `similarity`. A pair exactly at the
    threshold is found with probability `recall`, and more similar pairs with higher probability.

    Texts that are null or have no words are never linked. Neither are rows with a null doc_id, which are kept
    with a null component. Rows that share a doc_id are treated as one document, linked through any of its texts,
    and get the same assignment. Other columns are ignored, regardless of name. Empty input returns no rows.
    """
    spark = docs.sparkSession
    forest = Forest(similarity, recall, leaf_size)
    get_hasher = cache_per_worker(spark, WordHasher)
    texts = docs.select(
        col("doc_id").cast("long").alias("id"), text_or_empty("text").alias("text")
    )

    def shingle(batch: pa.Array) -> list[np.ndarray]:
        return _build_shingle_sets(*get_hasher()(batch), shingle_words)

    with ScratchTables(spark) as scratch:
        sketches = scratch.save(
            texts.select("id", _sketch("text", shingle, forest).alias("set")).select(
                "id", "set.*"
            )
        )
        by_set = sketches.where("id IS NOT NULL AND n_shingles > 0").groupBy(
            "digest", "n_shingles", "nodes", "sketch"
        )
        sets = scratch.save(
            by_set.agg(F.min("id").alias("id"), count("*").alias("size"))
        )
        neighbours = find_neighbourhoods(sets, forest, scratch)
        shingle_counts = sets.groupBy("id").agg(F.sum("n_shingles").alias("n_shingles"))
        neighbours = scratch.save(neighbours.join(shingle_counts, "id"))
        candidates = scratch.save(texts.join(neighbours, "id", "left_semi").distinct())
        roots = _link(
            neighbours,
            lambda blocks: _verify_candidates(blocks, candidates, shingle, similarity),
            scratch,
        )
        return materialize(_assign_components(sketches, sets, roots, scratch))


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, similarity: float = 0.8
) -> DataFrame:
    """Deduplicate `docs`, keeping the rows with the smallest doc_id in each near-duplicate group, with all columns.

    Rows with no words or a null doc_id are kept. Rows that share a doc_id are kept or dropped together.
    """
    groups = group_near_duplicates(docs, shingle_words, similarity)
    duplicate_ids = (
        groups.where("NOT kept").select("doc_id").distinct().alias("_dropped")
    )
    return docs.alias("_docs").join(
        duplicate_ids, col("_docs.doc_id") == col("_dropped.doc_id"), "left_anti"
    )


def _build_shingle_sets(
    word_hashes: np.ndarray, offsets: np.ndarray, width: int
) -> list[np.ndarray]:
    """Return each text's sorted, distinct shingle hashes. Texts are padded so that short ones fill a shingle."""
    padded = np.insert(word_hashes, np.repeat(offsets[1:], width - 1), 0)
    shingles = np.zeros(max(len(padded) - width + 1, 0), np.uint64)
    for position in range(width):
        shingles = (
            shingles * np.uint64(0x9E3779B97F4A7C15)
            + padded[position : position + len(shingles)]
        )
    shingles = mix64(shingles)
    sizes = np.diff(offsets)
    starts = offsets[:-1] + (width - 1) * np.arange(len(sizes))
    ends = starts + np.maximum(sizes - width + 1, sizes > 0)
    sets = []
    for start, end in zip(starts.tolist(), ends.tolist()):
        sorted_hashes = np.sort(shingles[start:end])
        sets.append(
            np.concatenate(
                [
                    sorted_hashes[:1],
                    sorted_hashes[1:][sorted_hashes[1:] != sorted_hashes[:-1]],
                ]
            )
        )
    return sets


def _sketch(text_col: str, shingle: Shingler, forest: Forest) -> Column:
    def sketch_batch(texts: pa.Array) -> pa.Array:
        sets = shingle(texts)
        sketches = [
            forest.sketch(shingles) if len(shingles) else (None, None)
            for shingles in sets
        ]
        columns = {
            "n_shingles": pa.array(map(len, sets), pa.int64()),
            "digest": pa.array(map(xxhash.xxh3_128_digest, sets), pa.binary()),
            "nodes": pa.array([nodes for nodes, _ in sketches], pa.list_(pa.int64())),
            "sketch": pa.array([tokens for _, tokens in sketches], pa.binary()),
        }
        return pa.record_batch(columns).to_struct_array()

    return map_texts(
        text_col,
        sketch_batch,
        "n_shingles long, digest binary, nodes array<long>, sketch binary",
    )


def _link(
    neighbours: DataFrame,
    verify: Callable[[DataFrame], DataFrame],
    scratch: ScratchTables,
) -> DataFrame:
    """Return the component `root` of each linked `id`. `verify` finds the edges within each `block` of ids."""
    block_rows = min(_BLOCK_ROWS, task_rows(neighbours.sparkSession))
    num_blocks = ceil(
        greatest(count("*") / block_rows, F.sum("n_shingles") / _BLOCK_SHINGLES)
    )

    def hash_bucket(count_col: str) -> Column:
        return pmod(xxhash64("id"), col(count_col))

    def explode_buckets(count_col: str) -> Column:
        return explode(sequence(lit(0), col(count_col) - 1))

    def assign_blocks(df: DataFrame, x_bucket: Column, y_bucket: Column) -> DataFrame:
        bucketed = df.withColumn("x", x_bucket).withColumn("y", y_bucket)
        return bucketed.select(xxhash64("anchor", "x", "y").alias("block"), "id")

    sizes = neighbours.groupBy("anchor").agg(
        count("*").alias("size"), num_blocks.alias("blocks")
    )
    sizes, has_oversized = scratch.save_and_test(sizes, "blocks > 1")
    if not has_oversized:
        return connected_components(
            scratch.save(verify(neighbours.selectExpr("anchor AS block", "id"))),
            scratch,
        )

    members = scratch.save(join_groups(neighbours, sizes, ["anchor"], "id"))
    oversized = members.where("blocks > 1")
    rank = row_number().over(
        Window.partitionBy("anchor").orderBy(desc("centrality"), "id")
    )
    hubs = oversized.withColumn("rank", rank).where(col("rank") <= _HUBS)
    blocks = assign_blocks(members, hash_bucket("blocks"), lit(0)).union(
        assign_blocks(hubs, explode_buckets("blocks"), lit(0))
    )
    roots = connected_components(scratch.save(verify(blocks)), scratch)

    oversized = scratch.save(
        oversized.join(roots, "id", "left").withColumn("root", coalesce("root", "id"))
    )
    component_sizes = oversized.groupBy("anchor", "size", "root").count()
    main_roots = scratch.save(
        component_sizes.groupBy("anchor", "size").agg(
            max_by("root", "count").alias("main")
        )
    )
    with_main_root = join_groups(oversized.drop("size"), main_roots, ["anchor"], "id")
    disconnected, has_disconnected = scratch.save_and_test(
        with_main_root.where("root != main"), "true"
    )
    if not has_disconnected:
        return roots
    grid_sizes = scratch.save(
        disconnected.groupBy("anchor", "size", "main").agg(
            num_blocks.alias("stray_blocks")
        )
    )
    grid_members = scratch.save(
        join_groups(oversized.drop("size"), grid_sizes, ["anchor"], "id")
    )
    tiles = assign_blocks(
        grid_members, hash_bucket("blocks"), explode_buckets("stray_blocks")
    )
    tiles = tiles.union(
        assign_blocks(
            grid_members.where("root != main"),
            explode_buckets("blocks"),
            hash_bucket("stray_blocks"),
        )
    )
    return connected_components(roots.union(scratch.save(verify(tiles))), scratch)


def _verify_candidates(
    blocks: DataFrame, texts: DataFrame, shingle: Shingler, similarity: float
) -> DataFrame:
    """Cluster each block by exact Jaccard similarity, linking each `id` to its cluster's smallest id, `root`."""
    threshold = Fraction(similarity).limit_denominator(10**6)

    def cluster_blocks(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        ids = batch["id"].to_numpy()
        starts = np.unique(batch["block"].to_numpy(), return_index=True)[1]
        offsets = [*starts.tolist(), len(ids)]
        roots = ids.copy()
        for block_slice in slices(
            np.add.reduceat(pc.binary_length(batch["text"]).to_numpy(), starts),
            SLICE_BYTES,
        ):
            first = offsets[block_slice.start]
            sets = shingle(batch["text"][first : offsets[block_slice.stop]])
            for start, end in pairwise(
                offsets[block_slice.start : block_slice.stop + 1]
            ):
                roots[start:end] = ids[
                    start
                    + _cluster_similar_sets(
                        sets[start - first : end - first], threshold
                    )
                ]
        yield pa.record_batch({"id": ids[roots != ids], "root": roots[roots != ids]})

    return map_groups(
        blocks.join(texts, "id"), "block", "id", cluster_blocks, "id long, root long"
    )


def _cluster_similar_sets(sets: list[np.ndarray], threshold: Fraction) -> np.ndarray:
    """Return the smallest index in each set's cluster. Intersection sizes come from an incidence matrix product."""
    sizes = np.array([len(shingles) for shingles in sets])
    elements = np.concatenate(sets)
    order = np.argsort(elements, kind="stable")
    elements = elements[order]
    set_idx = np.repeat(np.arange(len(sets)), sizes)[order]
    is_boundary = np.concatenate([[True], elements[1:] != elements[:-1], [True]])
    is_shared = ~(is_boundary[:-1] & is_boundary[1:])
    set_idx = set_idx[is_shared]
    columns = np.cumsum(is_boundary[:-1][is_shared]) - 1
    intersections = np.zeros((len(sets), len(sets)), np.int64)
    width = max(1, _MATRIX_CELLS // len(sets))
    for first_col in range(0, columns.max(initial=-1) + 1, width):
        chunk = slice(*np.searchsorted(columns, [first_col, first_col + width]))
        incidence = np.zeros(
            (len(sets), columns[chunk.stop - 1] - first_col + 1), np.float32
        )
        incidence[set_idx[chunk], columns[chunk] - first_col] = 1
        intersections += (incidence @ incidence.T).astype(np.int64)
    adjacency = (
        intersections * threshold.denominator
        >= (sizes[:, None] + sizes - intersections) * threshold.numerator
    )
    return local_components(len(sets), *np.nonzero(adjacency))


def _assign_components(
    sketches: DataFrame, sets: DataFrame, roots: DataFrame, scratch: ScratchTables
) -> DataFrame:
    """Link each document to the representative of its shingle set and assign its component id."""
    duplicate_sets = sets.where("size > 1").select(
        "digest", "size", col("id").alias("root")
    )
    duplicates = join_groups(
        sketches.select("digest", "id"), duplicate_sets, ["digest"], "id"
    ).where("id != root")
    roots = connected_components(
        roots.union(scratch.save(duplicates.select("id", "root"))), scratch
    )
    docs = sketches.select("id", "n_shingles")
    labelled = docs.where("id IS NOT NULL").join(roots, "id", "left")
    return labelled.unionByName(
        docs.where("id IS NULL"), allowMissingColumns=True
    ).selectExpr(
        "id AS doc_id",
        "n_shingles",
        "coalesce(root, id) AS component_id",
        "root IS NULL AS kept",
    )
