"""Byte-level BPE encoding and decoding, with merges ordered by a hierarchical-bitmap priority queue.

Each pre-token is stored as a linked list of symbols. Candidate merges are bucketed by rank, and a tree of
64-bit words tracks the non-empty buckets, so finding the next merge costs one find-first-set per level rather
than a scan of the pre-token. A megabyte of text without spaces therefore takes seconds instead of hours.
"""

from __future__ import annotations

from collections.abc import Iterator
from heapq import heappop, heappush
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf

from millrace.llm.batches import (
    SLICE_BYTES,
    WordCache,
    strings_to_buffers,
    flatten,
    to_list_array,
    map_texts,
    sizes_to_offsets,
    cache_per_worker,
    slices,
    buffers_to_strings,
    text_slices,
)
from millrace.llm.vocabulary import read_ranks

# The published pre-tokenisation pattern for byte-level vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
_MAX_WHITESPACE_CODE_POINT = 0x3000
_MERGE_BATCH_BYTES = 16 << 10
_NONE = -1


class BytePairCodec:
    """Column functions for BPE encoding and decoding with a `.tiktoken` rank file, without special tokens.

    Rows are processed independently, so duplicate rows, extra columns and empty tables need no special handling.
    """

    def __init__(self, spark: SparkSession, ranks_path: str | Path):
        ranks = read_ranks(ranks_path)
        self._encoder = cache_per_worker(spark, _Encoder, ranks)
        self._tokens = cache_per_worker(spark, _tokens_by_rank, ranks)

    def encode(self, text: Column | str) -> Column:
        """Encode text to token ids without truncation. Null or empty text produces an empty array."""
        get_encoder = self._encoder
        return map_texts(text, lambda texts: get_encoder().encode(texts), "array<int>")

    def decode(self, ids: Column | str) -> Column:
        """Decode token ids to bytes. A null array produces empty bytes; a null or unknown id raises an error."""
        get_tokens = self._tokens

        def decode_ids(id_lists: pa.Array) -> pa.Array:
            chunks = slices(np.diff(flatten(id_lists)[1]), SLICE_BYTES // 4)
            return pa.concat_arrays(
                [_decode(id_lists[chunk], get_tokens()) for chunk in chunks]
            )

        return arrow_udf(decode_ids, "binary")(ids)


class RankQueue:
    """Priority queue of positions, with one bucket per rank and a hierarchical bitmap of non-empty buckets."""

    def __init__(self, ranks: int):
        self._buckets: list[list[int]] = [[] for _ in range(ranks)]
        self._levels: list[list[int]] = []
        self._lowest = 0
        while ranks > 1 or not self._levels:
            ranks = (ranks + 63) >> 6
            self._levels.append([0] * ranks)

    def push(self, rank: int, position: int) -> None:
        if not (bucket := self._buckets[rank]):
            self._mark(rank)
        heappush(bucket, position)

    def fill(self, rank: int, positions: list[int]) -> None:
        """Bulk-load an empty bucket. `positions` must be sorted in ascending order."""
        self._mark(rank)
        self._buckets[rank] = positions

    def drain(self) -> Iterator[tuple[int, int]]:
        """Pop the smallest (rank, position) until the queue is empty, including entries pushed during iteration."""
        while self._levels[-1][0]:
            rank = 0
            for level in reversed(self._levels):
                rank = rank << 6 | (level[rank] & -level[rank]).bit_length() - 1
            self._lowest, bucket = rank, self._buckets[rank]
            while bucket and self._lowest == rank:
                yield rank, heappop(bucket)
            if not bucket:
                self._clear(rank)

    def _mark(self, rank: int) -> None:
        self._lowest = min(self._lowest, rank)
        for level in self._levels:
            level[rank >> 6] |= 1 << (rank & 63)
            rank >>= 6

    def _clear(self, rank: int) -> None:
        for level in self._levels:
            level[rank >> 6] &= ~(1 << (rank & 63))
            if level[rank := rank >> 6]:
                break


class Merger:
    """Applies BPE merges to batches of concatenated pre-tokens, sharing a queue so each rank is located only once."""

    def __init__(self, ranks: dict[bytes, int]):
        self._ranks = ranks
        self._queue = RankQueue(max(ranks.values()) + 1)
        self._of_byte = np.array([ranks[bytes([byte])] for byte in range(256)])
        self._of_two_bytes = np.array(
            [ranks.get(pair.to_bytes(2), _NONE) for pair in range(1 << 16)], np.int32
        )

    def __call__(self, pre_tokens: pa.Array) -> pa.Array:
        """Return the token ids for each pre-token. An exact vocabulary match takes precedence over merging."""
        pieces = pre_tokens.cast(pa.binary())
        merged_ids = pa.concat_arrays(
            [
                self._merge(pieces[chunk])
                for chunk in text_slices(pieces, _MERGE_BATCH_BYTES)
            ]
        )
        exact_ids = pa.array(
            map(self._ranks.get, pieces.to_numpy(zero_copy_only=False)), pa.int32()
        )
        return pc.if_else(
            exact_ids.is_valid(),
            to_list_array(exact_ids, np.arange(len(exact_ids) + 1)),
            merged_ids,
        )

    def _merge(self, pieces: pa.Array) -> pa.Array:
        data, offsets = strings_to_buffers(pieces)
        text = data.tobytes()
        num_bytes = len(data)
        get_rank = self._ranks.get
        push = self._queue.push
        is_boundary = np.isin(np.arange(num_bytes + 1), offsets).tolist()
        next_pos = list(range(1, num_bytes + 2))
        prev_pos = list(range(-1, num_bytes))
        ids = self._of_byte[data].tolist()
        # Rank of merging the symbol at each position with the next. Queue entries with a different rank are stale.
        pair_ranks = self._offer_pairs(data, offsets)
        for rank, start in self._queue.drain():
            if pair_ranks[start] != rank:
                continue
            right_start = next_pos[start]
            next_start = next_pos[start] = next_pos[right_start]
            prev_pos[next_start], ids[start] = start, rank
            ids[right_start] = pair_ranks[right_start] = pair_ranks[start] = _NONE
            if not is_boundary[next_start]:
                rank = pair_ranks[start] = get_rank(
                    text[start : next_pos[next_start]], _NONE
                )
                if rank != _NONE:
                    push(rank, start)
            if not is_boundary[start]:
                prev_start = prev_pos[start]
                rank = pair_ranks[prev_start] = get_rank(
                    text[prev_start:next_start], _NONE
                )
                if rank != _NONE:
                    push(rank, prev_start)
        ids = np.array(ids, np.int32)
        return to_list_array(ids[ids != _NONE], sizes_to_offsets(ids != _NONE)[offsets])

    def _offer_pairs(self, data: np.ndarray, offsets: np.ndarray) -> list[int]:
        pair_ranks = self._of_two_bytes[data.astype(np.intp) << 8 | np.roll(data, -1)]
        pair_ranks[offsets[1:] - 1] = _NONE
        order = np.argsort(pair_ranks, kind="stable")
        ranks, starts = (
            values.tolist()
            for values in np.unique(pair_ranks[order], return_index=True)
        )
        positions = order.tolist()
        for rank, start, end in zip(ranks, starts, [*starts[1:], None]):
            if rank != _NONE:
                self._queue.fill(rank, positions[start:end])
        return pair_ranks.tolist()


class _Encoder:
    """Splits texts into words and then pre-tokens for BPE merging, caching results at both levels."""

    def __init__(self, ranks: dict[bytes, int]):
        self._split = regex.compile(SPLIT_PATTERN).findall
        self._may_end_space = np.zeros(256, bool)
        whitespace_chars = regex.findall(
            r"\s", "".join(map(chr, range(_MAX_WHITESPACE_CODE_POINT + 1)))
        )
        self._may_end_space[[char.encode()[-1] for char in whitespace_chars]] = True
        self._pre_tokens = WordCache(Merger(ranks))
        self._words = WordCache(self._encode_words)

    def encode(self, texts: pa.Array) -> pa.Array:
        # No match or lookahead in the pattern crosses from non-whitespace into whitespace, so splitting there is safe.
        data, offsets = strings_to_buffers(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        whitespace_positions = np.flatnonzero((data == ord(" ")) | (data == ord("\n")))
        is_boundary[
            whitespace_positions[~self._may_end_space[data[whitespace_positions - 1]]]
        ] = True
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        return to_list_array(
            *self._words.joined(
                buffers_to_strings(data, boundaries).view(pa.string()),
                np.searchsorted(boundaries, offsets),
            )
        )

    def _encode_words(self, words: pa.Array) -> pa.Array:
        pre_tokens = pa.array(
            map(self._split, words.to_numpy(zero_copy_only=False)),
            pa.list_(pa.string()),
        )
        return to_list_array(*self._pre_tokens.joined(*flatten(pre_tokens)))


def _tokens_by_rank(ranks: dict[bytes, int]) -> pa.Array:
    tokens = {rank: token for token, rank in ranks.items()}
    return pa.array(map(tokens.get, range(max(tokens) + 1)), pa.large_binary())


def _decode(id_lists: pa.Array, tokens: pa.Array) -> pa.Array:
    ids, offsets = flatten(id_lists)
    indices = ids.fill_null(-1).to_numpy()
    decoded_tokens = tokens.take(
        pa.array(indices, mask=(indices < 0) | (indices >= len(tokens)))
    )
    if decoded_tokens.null_count:
        raise ValueError("a token id is null or not in the vocabulary")
    data, token_offsets = strings_to_buffers(decoded_tokens)
    return buffers_to_strings(data, token_offsets[offsets])
