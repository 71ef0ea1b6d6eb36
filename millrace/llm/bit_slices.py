"""Bit-sliced Hamming distance search that compares a 64-bit fingerprint with 64 others at once.

Fingerprints are transposed into bit planes: each word of plane p holds bit p of a block of 64 fingerprints, one per lane.
Carry-save adders accumulate the distances in bit-sliced counters, and a block is pruned once all lanes exceed the radius.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from millrace.llm.batches import expand_ranges, slices

LANES = 64
# Small enough for the counters to fit in the CPU cache.
_BLOCKS_PER_BATCH = 16_384
_LOW_LANE_MASKS = np.array(
    [(1 << num_lanes) - 1 for num_lanes in range(LANES + 1)], np.uint64
).view(np.int64)


def find_near_pairs(
    fingerprints: np.ndarray, starts: np.ndarray, ends: np.ndarray, radius: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield index pairs (i, j) with `starts[i] <= j < ends[i]` and a Hamming distance of at most `radius`.

    Pairs are yielded in batches of bounded size.
    """
    planes = to_bit_planes(fingerprints)
    first_blocks = starts // LANES
    block_counts = np.where(starts < ends, (ends - 1) // LANES - first_blocks + 1, 0)
    for chunk in slices(block_counts, _BLOCKS_PER_BATCH):
        query_indices, blocks = expand_ranges(first_blocks[chunk], block_counts[chunk])
        query_indices += chunk.start
        start_masks, end_masks = (
            _LOW_LANE_MASKS.take(bound[query_indices] - blocks * LANES, mode="clip")
            for bound in (starts, ends)
        )
        match_indices, lane_masks = _find_lanes_within_radius(
            planes,
            fingerprints[query_indices],
            blocks,
            end_masks & ~start_masks,
            radius,
        )
        hits, lanes = np.nonzero(_bits(lane_masks))
        yield query_indices[match_indices[hits]], blocks[
            match_indices[hits]
        ] * LANES + lanes


def to_bit_planes(fingerprints: np.ndarray) -> np.ndarray:
    """Transpose fingerprints into a matrix of 64-bit words indexed by (plane, block)."""
    bits = _bits(np.pad(fingerprints, (0, -len(fingerprints) % LANES)))
    return np.packbits(np.ascontiguousarray(bits.T), axis=1, bitorder="little").view(
        "<i8"
    )


def _bits(words: np.ndarray) -> np.ndarray:
    return (
        np.unpackbits(words.astype("<i8").view(np.uint8), bitorder="little")
        .reshape(-1, 64)
        .view(bool)
    )


def _find_lanes_within_radius(
    planes: np.ndarray,
    queries: np.ndarray,
    blocks: np.ndarray,
    active_lanes: np.ndarray,
    radius: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and lane masks of the (query, block) pairs with active lanes within `radius`.

    The counters are biased so that they overflow as soon as the distance exceeds `radius`.
    """
    counter_bits = radius.bit_length()
    bias = (1 << counter_bits) - 1 - radius
    counters = [np.full(len(blocks), -(bias >> bit & 1)) for bit in range(counter_bits)]
    pair_indices = np.arange(len(blocks))
    for start_bit in range(0, 64, 1 << counter_bits):
        bits = range(start_bit, start_bit + (1 << counter_bits))
        # The two shifts broadcast one bit of each query to all lanes.
        carries = [
            planes[bit].take(blocks) ^ ((queries << (63 - bit)) >> 63) for bit in bits
        ]
        for counter in counters:
            carries = [
                _carry_save_add(counter, left, right)
                for left, right in zip(carries[::2], carries[1::2])
            ]
        active_lanes = active_lanes & ~carries[0]
        if len(remaining := np.flatnonzero(active_lanes)) < len(active_lanes):
            arrays = (pair_indices, queries, blocks, active_lanes, *counters)
            pair_indices, queries, blocks, active_lanes, *counters = (
                array.take(remaining) for array in arrays
            )
        if not len(active_lanes):
            break
    return pair_indices, active_lanes


def _carry_save_add(
    counter: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Add two bits per lane to one bit plane of a counter, in place, and return the carries."""
    partial_sum = counter ^ left
    carries = counter & left | partial_sum & right
    np.bitwise_xor(partial_sum, right, out=counter)
    return carries
