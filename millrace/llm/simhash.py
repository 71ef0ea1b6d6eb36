"""Near-duplicate detection using SimHash fingerprints and exact Hamming radius search.

1. Fingerprint every document in one scan and deduplicate the fingerprints. No text is shuffled.
2. Split the bits into interleaved bands. Fingerprints within the radius differ in at most `radius` bands. Each hash
   table excludes one combination of that many bands, so every such pair shares a bucket in at least one table.
3. Search each bucket by bit-sliced comparison, splitting skewed buckets into tiles. Tasks emit spanning forests
   rather than all matching pairs.
4. Compute the connected components of those edges to get the duplicate groups.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from millrace.llm.batches import (
    to_list_array,
    map_groups,
    map_texts,
    sizes_to_offsets,
    configure_arrow_batch_size,
    expand_ranges,
    split_words,
)
from millrace.llm.bit_slices import find_near_pairs
from millrace.llm.components import connected_components, local_components
from millrace.llm.tables import ScratchTables, join_groups, task_rows
from millrace.session import materialize

_SEED = 42
_TILE_ROWS = 8_192
_MAX_TABLES = 256
# Bit counts are packed as four 16-bit counters per uint64. This batch size cannot overflow them.
_SHINGLE_BATCH_SIZE = 32_768
_FIELDS = np.uint64(0x0001_0001_0001_0001)
# Row roles within a tile: self-join (compared with all later rows), query (compared with candidates), or candidate.
_ASKS_AND_ANSWERS, _ASKS, _ANSWERS = range(3)


def simhash(text: Column | str, shingle_words: int = 5) -> Column:
    """Compute the SimHash fingerprint of the full text as a signed 64-bit integer.

    The text is split on ASCII whitespace, with A-Z lowercased. Each shingle of `shingle_words` consecutive words (or
    all words of a shorter text) is joined with spaces and hashed with XXH64. A bit is set if it is set in more than
    half of the hashes, so ties give 0. Null texts and texts without words have fingerprint 0.
    """
    return map_texts(text, partial(_compute_fingerprints, width=shingle_words), "long")


def group_by_simhash(
    docs: DataFrame, shingle_words: int = 5, radius: int = 4
) -> DataFrame:
    """Return doc_id, fingerprint, component_id (the component's minimum doc_id) and kept for each row of `docs`.

    Rows are connected if their fingerprints differ in at most `radius` bits. Texts without words have fingerprint
    zero and are matched like any other. Duplicate rows and rows that share a doc_id are each labelled by their own
    text. A row with a null doc_id still connects other rows, but is kept only if every doc_id in its group is null.
    Empty input returns no rows. Other columns are ignored, regardless of name.
    """
    if not 0 <= radius < 64:
        raise ValueError("the radius must be from 0 to 63 bits")
    configure_arrow_batch_size(docs.sparkSession)
    with ScratchTables(docs.sparkSession) as scratch:
        hashed_df = docs.select(
            col("doc_id").cast("long"), simhash("text", shingle_words).alias("id")
        )
        hashed_df = scratch.save(hashed_df)
        vertices = scratch.save(
            hashed_df.groupBy("id").agg(
                F.min("doc_id").alias("first"), count("*").alias("size")
            )
        )
        edges = scratch.save(_links(vertices.select("id"), radius, scratch))
        vertex_roots = vertices.join(connected_components(edges, scratch), "id", "left")
        vertex_roots = scratch.save(
            vertex_roots.withColumn("root", coalesce("root", "id"))
        )
        groups = vertex_roots.groupBy("root").agg(
            F.min("first").alias("least"), count("*").alias("size")
        )
        groups = scratch.save(groups.where("size > 1"))
        labels = join_groups(
            vertex_roots.withColumnRenamed("size", "copies"),
            groups,
            ["root"],
            "id",
            "left",
        )
        labels = scratch.save(
            labels.selectExpr(
                "id", "copies AS size", "coalesce(least, first) AS component_id"
            )
        )
        labelled_df = join_groups(hashed_df, labels, ["id"], "doc_id")
        return materialize(
            labelled_df.selectExpr(
                "doc_id",
                "id AS fingerprint",
                "component_id",
                "doc_id <=> component_id AS kept",
            )
        )


def drop_simhash_duplicates(
    docs: DataFrame, shingle_words: int = 5, radius: int = 4
) -> DataFrame:
    """Drop near-duplicates, keeping the rows with the minimum doc_id in each group and preserving all columns.

    Rows with a null doc_id are always kept. Rows that share a doc_id are all kept if any one of them is.
    """
    keep_flags = (
        group_by_simhash(docs, shingle_words, radius)
        .groupBy("doc_id")
        .agg(F.max("kept").alias("kept"))
    )
    duplicate_ids = keep_flags.where("NOT kept").select("doc_id").alias("_dropped")
    return docs.alias("_docs").join(
        duplicate_ids, col("_docs.doc_id") == col("_dropped.doc_id"), "left_anti"
    )


def table_masks(
    num_fingerprints: int, radius: int, target_bucket_size: int
) -> list[int]:
    """Return each hash table's key bitmask, adding bands (and so tables) until the mean bucket is small enough."""
    num_bands = radius + 1
    while (
        num_fingerprints >> 64 * (num_bands - radius) // num_bands > target_bucket_size
        and comb(num_bands + 1, radius) <= _MAX_TABLES
    ):
        num_bands += 1
    band_masks = [
        sum(1 << bit for bit in range(band, 64, num_bands)) for band in range(num_bands)
    ]
    masks = [sum(selected) for selected in combinations(band_masks, num_bands - radius)]
    return np.array(masks, np.uint64).view(np.int64).tolist()


def _compute_fingerprints(texts: pa.Array, width: int) -> pa.Array:
    words, offsets = split_words(pc.ascii_lower(texts))
    joined_words = pc.binary_join(
        to_list_array(words.cast(pa.binary()), [0, len(words)]), b" "
    )[0].as_py()
    word_starts = sizes_to_offsets(pc.binary_length(words).to_numpy() + 1)
    word_counts = np.diff(offsets)
    shingle_counts = np.maximum(word_counts - width + 1, word_counts > 0)
    doc_indices, word_indices = expand_ranges(offsets[:-1], shingle_counts)
    bit_counts = np.zeros((len(texts), 4, 16), np.int64)
    hash_fn = xxhash.xxh64_intdigest
    for i in range(0, len(doc_indices), _SHINGLE_BATCH_SIZE):
        doc_idx = doc_indices[i : i + _SHINGLE_BATCH_SIZE]
        word_idx = word_indices[i : i + _SHINGLE_BATCH_SIZE]
        starts, ends = (
            word_starts[word_idx],
            word_starts[word_idx + np.minimum(word_counts[doc_idx], width)] - 1,
        )
        hashes = np.array(
            [
                hash_fn(joined_words[a:b], _SEED)
                for a, b in zip(starts.tolist(), ends.tolist())
            ],
            "<u8",
        )
        doc_starts = np.flatnonzero(np.diff(doc_idx, prepend=-1))
        sums = np.stack(
            [
                np.add.reduceat(hashes >> np.uint64(bit) & _FIELDS, doc_starts)
                for bit in range(16)
            ],
            axis=1,
        )
        bit_counts[doc_idx[doc_starts]] += (
            sums.view("<u2").reshape(-1, 16, 4).swapaxes(1, 2)
        )
    is_set = 2 * bit_counts.reshape(-1, 64) > shingle_counts[:, None]
    return pa.array(np.packbits(is_set, axis=1, bitorder="little").view("<i8").ravel())


def _links(fingerprints: DataFrame, radius: int, scratch: ScratchTables) -> DataFrame:
    """Build edges from a distinct fingerprint `id` to a smaller `root`, connecting all pairs within the radius."""
    tile_rows = min(_TILE_ROWS, task_rows(fingerprints.sparkSession))
    masks = table_masks(fingerprints.count(), radius, tile_rows // 2)
    bucket = xxhash64("mask", col("id").bitwiseAND(col("mask")))
    bucketed_df = fingerprints.withColumn("mask", explode(lit(masks))).select(
        "id", bucket.alias("bucket")
    )
    bucket_sizes = bucketed_df.groupBy("bucket").agg(count("*").alias("size"))
    skewed_buckets, has_skew = scratch.save_and_test(
        bucket_sizes.where(col("size") > tile_rows), "true"
    )
    tiles = bucketed_df.select(
        "id", col("bucket").alias("tile"), lit(_ASKS_AND_ANSWERS).alias("role")
    )
    if has_skew:
        num_blocks = coalesce(ceil(col("size") / tile_rows), lit(1))
        block = pmod(xxhash64("id"), num_blocks)
        other_block = col("other")
        sized_df = join_groups(bucketed_df, skewed_buckets, ["bucket"], "id", "left")
        tiles = sized_df.withColumn(
            "other", explode(sequence(lit(0), num_blocks - 1))
        ).select(
            "id",
            xxhash64(
                "bucket", least(block, other_block), greatest(block, other_block)
            ).alias("tile"),
            when(block == other_block, _ASKS_AND_ANSWERS)
            .when(block < other_block, _ASKS)
            .otherwise(_ANSWERS)
            .alias("role"),
        )
    return map_groups(
        tiles,
        "tile",
        "role",
        partial(_build_spanning_forest, radius=radius),
        "id long, root long",
    )


def _build_spanning_forest(
    tiles: pa.RecordBatch, radius: int
) -> Iterator[pa.RecordBatch]:
    ids, tile, role = (tiles[name].to_numpy() for name in ("id", "tile", "role"))
    base_key = 3 * np.cumsum(np.append(False, tile[1:] != tile[:-1]))
    candidate_starts, ends = (
        np.searchsorted(base_key + role, base_key + step)
        for step in (_ANSWERS, _ANSWERS + 1)
    )
    starts = np.choose(role, [np.arange(len(ids)) + 1, candidate_starts, ends])
    unique_ids, vertex_idx = np.unique(ids, return_inverse=True)
    roots = np.arange(len(unique_ids))
    for left, right in find_near_pairs(ids, starts, ends, radius):
        if len(left):
            roots = local_components(
                len(roots), roots[vertex_idx[left]], roots[vertex_idx[right]]
            )[roots]
    is_non_root = unique_ids[roots] != unique_ids
    yield pa.record_batch(
        {"id": unique_ids[is_non_root], "root": unique_ids[roots[is_non_root]]}
    )
