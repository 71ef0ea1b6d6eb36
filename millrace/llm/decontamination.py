"""Detect exact and edited copies of benchmark items in training documents using n-gram seeding and local alignment.

The first scan computes the document frequency of each benchmark n-gram. The second scan joins each document with
the n-grams and runs Smith-Waterman between the passage around each hit and the matching item. Passages with a rare
seed are always aligned; the rest are pruned if their score upper bound is too low. The join probes an index of the
benchmark's hashed n-grams, so neither texts nor candidate pairs are shuffled. A small index is broadcast. A large
one is built in parallel and memory-mapped by partition, and all partitions are probed in the same two scans.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    floor,
    lit,
    octet_length,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from millrace.llm.batches import (
    to_list_array,
    map_texts,
    sizes_to_offsets,
    cache_per_worker,
    expand_ranges,
    slices,
    text_or_empty,
    text_slices,
)
from millrace.llm.folded_words import FoldedWordHasher
from millrace.llm.shared_parts import PartitionLoader, share_partitions
from millrace.session import materialize

MATCH, MISMATCH, GAP = 2, -1, -1
_NGRAM_HASH_BASE = 0x2545F4914F6CDD1D
_ALIGNMENT_BATCH_WORDS = 200_000
_HITS_AT_ONCE = 200_000
_BITMAP_BITS_PER_HASH = 32
_LEAK_ARRAY_TYPE = "array<struct<score: long, similarity: double, item_id: long, start_word: long, end_word: long>>"
_LEAK_ARROW_SCHEMA = pa.schema(
    {
        "score": "int64",
        "similarity": "double",
        "item_id": "int64",
        "start_word": "int64",
        "end_word": "int64",
    }
)


@dataclass(frozen=True)
class LeakRule:
    """Thresholds for classifying an alignment as a leak and an n-gram of `seed_words` words as rare.

    An alignment must score at least as much as an exact copy of a `share` fraction of the item. The required
    length is at least `least_words` (or the whole item, if shorter) and at most `enough_words`.

    An n-gram is rare if it occurs in at most `rare_share` of the documents, or in at most `rare_documents`. Rarity
    only controls candidate pruning and never affects the result: a copy that retains one n-gram of the item is
    detected even if it appears in much of the corpus.
    """

    seed_words: int = 3
    share: float = 0.5
    least_words: int = 8
    enough_words: int = 13
    rare_share: float = 1e-4
    rare_documents: int = 50

    def least_scores(self, item_lengths: np.ndarray) -> np.ndarray:
        return MATCH * np.minimum(
            item_lengths,
            np.clip(self.share * item_lengths, self.least_words, self.enough_words),
        )


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: LeakRule = LeakRule(),
    part_bytes: int = 8 << 20,
    round_bytes: int = 2 << 30,
) -> DataFrame:
    """Add a `leaks` column with the best alignment of the full `text` against each leaked item (`item_id`, `text`).

    Each leak has a score, a similarity (the fraction of a perfect score), the item_id, and the passage's start_word
    and end_word. The array is sorted by these fields in descending order. Matching ignores case, punctuation and
    Unicode variants. Null or empty texts have no leaks, and items shorter than a seed never match. Duplicate items
    count once, and a null item_id is passed through like any other. All rows are preserved, including duplicates,
    and an existing `leaks` column is replaced. Empty input stays empty, and an empty benchmark produces no leaks.

    The size limits only control partitioning and never affect the result. Each task indexes `part_bytes` of
    benchmark text, which is also the broadcast limit. For benchmarks up to `round_bytes`, the documents are scanned
    twice and never copied; the index takes about five times the text size on each executor's disk. Each additional
    round costs two more scans and a copy.
    """
    items = benchmark.select(
        col("item_id").cast("long"), text_or_empty("text").alias("text")
    ).distinct()
    total_bytes = items.agg(F.sum(octet_length("text") + 8)).first()[0] or 1
    num_rounds = math.ceil(total_bytes / round_bytes)
    parts = math.ceil(total_bytes / num_rounds / part_bytes)
    bucket = pmod(xxhash64("item_id", "text"), lit(num_rounds * parts)).cast("int")

    def build_round_leaks(round_idx: int) -> Column:
        round_items = items.where(floor(bucket / parts) == round_idx).withColumn(
            "part", bucket % parts
        )
        return _build_leaks_column(round_items, parts, docs, rule)

    result_df = docs.withColumn("leaks", build_round_leaks(0))
    for round_idx in range(1, num_rounds):
        result_df = materialize(result_df).withColumn(
            "leaks", concat("leaks", build_round_leaks(round_idx))
        )
    return result_df.withColumn("leaks", sort_array("leaks", asc=False))


def drop_leaks(
    docs: DataFrame, benchmark: DataFrame, rule: LeakRule = LeakRule()
) -> DataFrame:
    """Drop the rows of `docs` flagged by `find_leaks`. Other rows, including null and empty texts, are unchanged."""
    annotated_df = find_leaks(
        docs.select(struct("*").alias("row"), "text"), benchmark, rule
    )
    return annotated_df.where("size(leaks) = 0").select("row.*")


def _build_leaks_column(
    items: DataFrame, parts: int, docs: DataFrame, rule: LeakRule
) -> Column:
    get_hasher = cache_per_worker(docs.sparkSession, FoldedWordHasher)

    def hash_texts(texts: pa.Array) -> _HashedTexts:
        return _HashedTexts(*get_hasher()(texts), rule.seed_words)

    load_indexes = share_partitions(
        items,
        parts,
        lambda part: vars(_ItemIndex.of(hash_texts(part["text"]), part["item_id"])),
    )
    common_ngrams_df = _find_common_ngrams(docs, hash_texts, load_indexes, rule)
    load_common = share_partitions(
        common_ngrams_df,
        parts,
        lambda part: {"common": np.sort(part["gram"].to_numpy())},
    )

    def find_batch_leaks(batch: pa.Array) -> pa.Array:
        texts = hash_texts(batch)
        results = [
            (np.zeros(0, np.int64), pa.RecordBatch.from_pylist([], _LEAK_ARROW_SCHEMA))
        ]
        results += [
            _ItemIndex(**index).leaks(texts, rule, **load_common().get(part, {}))
            for part, index in load_indexes().items()
        ]
        rows = np.concatenate([rows for rows, _ in results])
        records = pa.concat_batches([records for _, records in results]).take(
            np.argsort(rows)
        )
        return to_list_array(
            records.to_struct_array(),
            sizes_to_offsets(np.bincount(rows, minlength=len(batch))),
        )

    return map_texts("text", find_batch_leaks, _LEAK_ARRAY_TYPE)


def _find_common_ngrams(
    docs: DataFrame,
    hash_texts: Callable[[pa.Array], _HashedTexts],
    load_indexes: PartitionLoader,
    rule: LeakRule,
) -> DataFrame:
    """Return the `part` and `gram` of each benchmark n-gram whose document frequency exceeds the rarity threshold."""

    def count_ngrams(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            # Sentinel partition -1 carries the total document count, which avoids an extra scan.
            yield pa.record_batch(
                {"part": [-1], "gram": [0], "documents": [len(batch)]}
            )
            for chunk in text_slices(batch["text"]):
                texts = hash_texts(batch["text"][chunk])
                for part, index in load_indexes().items():
                    ngrams, doc_counts = _ItemIndex(**index).frequencies(texts)
                    yield pa.record_batch(
                        {
                            "part": np.full(len(ngrams), part),
                            "gram": ngrams,
                            "documents": doc_counts,
                        }
                    )

    partial_counts_df = docs.select(text_or_empty("text").alias("text")).mapInArrow(
        count_ngrams, "part long, gram long, documents long"
    )
    counts_df = materialize(
        partial_counts_df.groupBy("part", "gram").agg(
            F.sum("documents").alias("documents")
        )
    )
    total_docs = counts_df.where("part < 0").agg(F.sum("documents")).first()[0] or 0
    is_common = col("documents") > max(
        rule.rare_documents, rule.rare_share * total_docs
    )
    return (
        counts_df.where("part >= 0")
        .where(is_common)
        .select(col("part").cast("int"), "gram")
    )


class _HashedTexts:
    """Concatenated word hashes for a batch of texts, plus the hash of the `width`-word n-gram at each position."""

    def __init__(self, words: np.ndarray, offsets: np.ndarray, width: int):
        self.words = words
        self.offsets = offsets
        self._width = width
        self.grams = np.zeros(max(len(words) - width + 1, 0), np.int64)
        for step in range(width):
            self.grams = (
                self.grams * _NGRAM_HASH_BASE + words[step : step + len(self.grams)]
            )

    def located(self, positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the row index and position of each given n-gram that does not cross a text boundary."""
        rows = np.searchsorted(self.offsets, positions, "right") - 1
        in_bounds = positions + self._width <= self.offsets[rows + 1]
        return rows[in_bounds], positions[in_bounds]


@dataclass(frozen=True)
class _ItemIndex:
    """Inverted index of benchmark items: their concatenated word hashes and sorted (n-gram, item) seed pairs.

    No lookup scans a whole array, so a memory-mapped index is paged in only where the texts hit it.
    """

    ids: np.ndarray
    lacks_id: np.ndarray
    words: np.ndarray
    offsets: np.ndarray
    word_marks: np.ndarray
    seed_grams: np.ndarray
    seed_items: np.ndarray
    seed_marks: np.ndarray

    @classmethod
    def of(cls, texts: _HashedTexts, ids: pa.Array | pa.ChunkedArray) -> _ItemIndex:
        items, positions = texts.located(np.arange(len(texts.grams)))
        order = np.argsort(texts.grams[positions], kind="stable")
        ngrams = texts.grams[positions[order]]
        items = items[order]
        is_first = np.ones(len(ngrams), bool)
        is_first[1:] = (ngrams[1:] != ngrams[:-1]) | (items[1:] != items[:-1])
        word_to_item = np.repeat(np.arange(len(ids)), np.diff(texts.offsets))
        return cls(
            ids=np.asarray(ids.fill_null(0)),
            lacks_id=np.asarray(ids.is_null().cast(pa.uint8())),
            words=texts.words,
            offsets=texts.offsets,
            word_marks=_build_hash_bitmap(
                word_to_item * _NGRAM_HASH_BASE + texts.words
            ),
            seed_grams=ngrams[is_first],
            seed_items=items[is_first].astype(np.int32),
            seed_marks=_build_hash_bitmap(ngrams),
        )

    def frequencies(self, texts: _HashedTexts) -> tuple[np.ndarray, np.ndarray]:
        """Return the indexed n-grams that occur in `texts` and their document frequencies."""
        rows, _, seeds = self._occurrences(texts)
        deduped_seeds = np.unique(seeds * len(texts.offsets) + rows) // len(
            texts.offsets
        )
        seeds, counts = np.unique(deduped_seeds, return_counts=True)
        return self.seed_grams[seeds], counts

    def leaks(
        self,
        texts: _HashedTexts,
        rule: LeakRule,
        common: np.ndarray = np.zeros(0, np.int64),
    ) -> tuple[np.ndarray, pa.RecordBatch]:
        """Return the row index and best alignment of each (text, item) pair with a leak. `common` must be sorted."""
        rows, items, starts, ends = np.concatenate(
            list(self._candidates(texts, common, rule)), axis=1
        )
        sizes = self._sizes(items)
        alignments = [
            smith_waterman(
                texts.words,
                starts[chunk],
                ends[chunk],
                self.words,
                self.offsets[items[chunk]],
                sizes[chunk],
            )
            for chunk in slices(ends - starts, _ALIGNMENT_BATCH_WORDS)
        ]
        scores, match_starts, match_ends = np.concatenate(alignments, axis=1)
        leak_idx = np.flatnonzero(scores >= rule.least_scores(sizes))
        leak_idx = leak_idx[np.argsort(-scores[leak_idx], kind="stable")]
        best = leak_idx[
            np.unique((rows * len(self.offsets) + items)[leak_idx], return_index=True)[
                1
            ]
        ]
        columns = {
            "score": scores[best],
            "similarity": scores[best] / (MATCH * sizes[best]),
            "item_id": pa.array(
                self.ids[items[best]], mask=self.lacks_id[items[best]] > 0
            ),
            "start_word": match_starts[best] - texts.offsets[rows[best]],
            "end_word": match_ends[best] - texts.offsets[rows[best]],
        }
        return rows[best], pa.record_batch(columns, _LEAK_ARROW_SCHEMA)

    def _sizes(self, items: np.ndarray) -> np.ndarray:
        return self.offsets[items + 1] - self.offsets[items]

    def _occurrences(
        self, texts: _HashedTexts
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the row index, position and first seed index of each occurrence of an indexed n-gram in `texts`."""
        rows, positions = texts.located(
            np.flatnonzero(_bitmap_contains(self.seed_marks, texts.grams))
        )
        seeds, counts = _runs(self.seed_grams, texts.grams[positions])
        return rows[counts > 0], positions[counts > 0], seeds[counts > 0]

    def _candidates(
        self, texts: _HashedTexts, common: np.ndarray, rule: LeakRule
    ) -> Iterator[np.ndarray]:
        """Yield candidate passages to align, batched by item because thousands of items may share a common n-gram."""
        rows, positions, first_seeds = self._occurrences(texts)
        ngram_order = np.argsort(first_seeds)
        ngrams, first_hits, counts = np.unique(
            texts.grams[positions[ngram_order]], return_index=True, return_counts=True
        )
        is_rare = _runs(common, ngrams)[1] == 0
        ngram_idx, seeds = expand_ranges(*_runs(self.seed_grams, ngrams))
        item_order = np.argsort(self.seed_items[seeds])
        ngram_idx = ngram_idx[item_order]
        items = self.seed_items[seeds[item_order]].astype(np.int64)
        item_offsets = np.append(np.unique(items, return_index=True)[1], len(items))
        for item_slice in slices(
            np.diff(sizes_to_offsets(counts[ngram_idx])[item_offsets]), _HITS_AT_ONCE
        ):
            seed_slice = slice(
                item_offsets[item_slice.start], item_offsets[item_slice.stop]
            )
            seed_idx, hits = expand_ranges(
                first_hits[ngram_idx[seed_slice]], counts[ngram_idx[seed_slice]]
            )
            order = np.lexsort(
                (positions[ngram_order[hits]], items[seed_slice][seed_idx])
            )
            seed_idx = seed_slice.start + seed_idx[order]
            hits = ngram_order[hits[order]]
            passages, passage_idx = self._passages(
                texts.offsets, rows[hits], positions[hits], items[seed_idx]
            )
            is_candidate = np.bincount(passage_idx, is_rare[ngram_idx[seed_idx]]) > 0
            common_only_idx = np.flatnonzero(~is_candidate)
            for chunk in slices(
                (passages[3] - passages[2])[common_only_idx], _ALIGNMENT_BATCH_WORDS
            ):
                is_candidate[common_only_idx[chunk]] = self._could_leak(
                    texts.words, *passages[1:, common_only_idx[chunk]], rule
                )
            yield passages[:, is_candidate]

    def _passages(
        self,
        offsets: np.ndarray,
        rows: np.ndarray,
        positions: np.ndarray,
        items: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Merge overlapping windows around hits into passages. Hits must be sorted by item and position.

        Return the (row, item, start, end) of each passage and the passage index of each hit.
        """
        # In any longer alignment, the gap penalties exceed the item's maximum score.
        max_span = self._sizes(items) * (1 - MATCH // GAP)
        starts = np.maximum(positions - max_span, offsets[rows])
        ends = np.minimum(positions + max_span, offsets[rows + 1])
        is_start = np.ones(len(rows), bool)
        is_start[1:] = (items[1:] != items[:-1]) | (starts[1:] >= ends[:-1])
        return (
            np.stack(
                [
                    rows[is_start],
                    items[is_start],
                    starts[is_start],
                    ends[np.roll(is_start, -1)],
                ]
            ),
            np.cumsum(is_start) - 1,
        )

    def _could_leak(
        self,
        words: np.ndarray,
        items: np.ndarray,
        starts: np.ndarray,
        ends: np.ndarray,
        rule: LeakRule,
    ) -> np.ndarray:
        """Return whether an upper bound on each passage's alignment score reaches the leak threshold.

        The bound is the best score of any span when every word that occurs in the item counts as a match.
        Bitmap collisions can only raise the bound, so there are no false negatives.
        """
        passage_idx, positions = expand_ranges(starts, ends - starts)
        has_word = _bitmap_contains(
            self.word_marks, items[passage_idx] * _NGRAM_HASH_BASE + words[positions]
        )
        word_scores = np.where(has_word, MATCH, max(MISMATCH, GAP))
        # Offset each passage below all earlier prefix sums so that no span crosses a passage boundary.
        prefix_sums = np.cumsum(word_scores) - passage_idx * MATCH * len(word_scores)
        span_scores = prefix_sums - np.minimum.accumulate(prefix_sums - word_scores)
        return np.maximum.reduceat(
            span_scores, sizes_to_offsets(ends - starts)[:-1]
        ) >= rule.least_scores(self._sizes(items))


def _runs(
    sorted_array: np.ndarray, values: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and occurrence count of each value in a sorted array."""
    starts = sorted_array.searchsorted(values)
    return starts, sorted_array.searchsorted(values, "right") - starts


def _build_hash_bitmap(hashes: np.ndarray) -> np.ndarray:
    """Build a sparse bitmap in which each hash sets the bit indexed by its low-order bits."""
    bits = np.zeros(_BITMAP_BITS_PER_HASH << len(hashes).bit_length(), bool)
    bits[hashes & len(bits) - 1] = True
    return np.packbits(bits, bitorder="little")


def _bitmap_contains(bitmap: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    return (
        bitmap.take(hashes >> 3 & len(bitmap) - 1) >> (hashes.astype(np.uint8) & 7) & 1
    ).view(bool)


def smith_waterman(
    words: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
    items: np.ndarray,
    item_starts: np.ndarray,
    sizes: np.ndarray,
) -> np.ndarray:
    """Return each passage's best local alignment with its item as three rows: score, and start and end in `words`.

    Passages are concatenated, longest item first, each preceded by a left boundary cell. Every step processes one
    item word for all passages. A cell is encoded as `score * scale + start_cell`, so one maximum selects both the
    score and the alignment start. Gaps along a passage are computed as a running maximum, with an increasing bias
    that stops scores from carrying over into the next passage.
    """
    order = np.argsort(-sizes, kind="stable")
    item_starts = item_starts[order]
    sizes = sizes[order]
    widths = (ends - starts + 1)[order]
    passage_idx, positions = expand_ranges(starts[order] - 1, widths)
    offsets = sizes_to_offsets(widths)
    cells = np.arange(len(passage_idx))
    passage_words = words[positions]
    passage_words[offsets[:-1]] = -1
    scale = len(cells) + 1
    bias = (passage_idx * MATCH * (sizes.max(initial=0) + 1) - cells * GAP) * scale
    current, best = cells.copy(), cells.copy()
    for step in range(sizes.max(initial=0)):
        num_active = np.count_nonzero(sizes > step)
        active_end = offsets[num_active]
        is_match = passage_words[:active_end] == np.repeat(
            items[item_starts[:num_active] + step], widths[:num_active]
        )
        previous = current[:active_end]
        current = np.maximum(previous + GAP * scale, cells[:active_end])
        current[1:] = np.maximum(
            current[1:],
            previous[:-1] + np.where(is_match[1:], MATCH * scale, MISMATCH * scale),
        )
        current[offsets[:num_active]] = offsets[:num_active]
        current = np.maximum.accumulate(current + bias[:active_end]) - bias[:active_end]
        np.maximum(best[:active_end], current, out=best[:active_end])
    best_cells = np.lexsort((-(best // scale), passage_idx))[offsets[:-1]]
    return np.stack(
        [
            best[best_cells] // scale,
            positions[best[best_cells] % scale] + 1,
            positions[best_cells] + 1,
        ]
    )[:, np.argsort(order)]
