"""Exact nearest-neighbour search that caches the candidate entries for each cell of a coarse grid."""

from __future__ import annotations

import numpy as np

from millrace.llm.batches import mix64, sizes_to_offsets


class CellCache:
    """Find the nearest row of the integer matrix `entries` for each point in a batch of integer points.

    For any point in a cell, the nearest-neighbour distance is bounded by the smallest of the entries' maximum
    distances to the cell's bounding box. Entries whose minimum distance exceeds that bound are pruned. The rest,
    including ties, are the cell's candidates and are cached as a bitset in a hash table with `num_slots` slots.
    Each slot also stores its cell's coordinates, so collisions affect only performance.
    """

    def __init__(self, entries: np.ndarray, num_slots: int, side: int | None = None):
        self._entries = entries
        self._side = side or _half_spacing(entries)
        self._factors = mix64(np.arange(1, entries.shape[1] + 1))
        self._cells = np.zeros((num_slots, entries.shape[1]), np.int64)
        self._candidates = np.zeros((num_slots, -(-len(entries) // 8)), np.uint8)
        self.cells_examined = self.distances_evaluated = 0

    def nearest(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each point's nearest entry index and squared distance. Ties resolve to the lowest index."""
        candidates = np.unpackbits(self._look_up(points // self._side), axis=1).view(
            bool
        )
        point_idx, entry_idx = np.nonzero(candidates)
        starts = sizes_to_offsets(np.bincount(point_idx))[:-1]
        distances = _squared_norms(
            points.take(point_idx, axis=0) - self._entries.take(entry_idx, axis=0)
        )
        self.distances_evaluated += len(distances)
        min_distances = np.minimum.reduceat(distances, starts)
        return (
            np.minimum.reduceat(
                np.where(
                    distances == min_distances[point_idx], entry_idx, len(self._entries)
                ),
                starts,
            ),
            min_distances,
        )

    def _look_up(self, cells: np.ndarray) -> np.ndarray:
        """Return the candidate bitset of each cell. Cells that hash to the same slot are processed sequentially."""
        slots = (
            mix64(cells.view(np.uint64) @ self._factors) % np.uint64(len(self._cells))
        ).astype(np.intp)
        candidates = self._candidates[slots]
        pending = np.arange(len(cells))
        # Every cell has at least one candidate, so an all-zero bitset means the slot is empty.
        is_miss = (self._cells[slots] != cells).any(axis=1) | ~candidates.any(axis=1)
        while len(pending := pending[is_miss]):
            target_slots, first_idx = np.unique(slots[pending], return_index=True)
            self._cells[target_slots] = cells[pending[first_idx]]
            self._candidates[target_slots] = self._undominated(
                self._cells[target_slots]
            )
            candidates[pending] = self._candidates[slots[pending]]
            is_miss = (self._cells[slots[pending]] != cells[pending]).any(axis=1)
        return candidates

    def _undominated(self, cells: np.ndarray) -> np.ndarray:
        self.cells_examined += len(cells)
        min_distances, max_distances = np.zeros(
            (2, len(cells), len(self._entries)), np.int64
        )
        for cell_coords, entry_coords in zip(cells.T, self._entries.T):
            unique_coords, inverse = np.unique(cell_coords, return_inverse=True)
            lower_gap = unique_coords[:, None] * self._side - entry_coords
            upper_gap = -lower_gap - (self._side - 1)
            min_distances += (
                np.maximum(np.maximum(lower_gap, upper_gap), 0) ** 2
            ).take(inverse, axis=0)
            max_distances += (np.minimum(lower_gap, upper_gap) ** 2).take(
                inverse, axis=0
            )
        return np.packbits(
            min_distances <= max_distances.min(axis=1, keepdims=True), axis=1
        )


def _squared_norms(vectors: np.ndarray) -> np.ndarray:
    return np.einsum("...i,...i->...", vectors, vectors)


def _half_spacing(entries: np.ndarray) -> int:
    """Return half the median nearest-neighbour distance. Cells of that width have few candidates and many points."""
    unique_entries = np.unique(entries, axis=0)
    if len(unique_entries) == 1:
        return 1
    nearest_sq_distances = np.sort(
        _squared_norms(unique_entries[:, None] - unique_entries), axis=1
    )[:, 1]
    return int(
        np.clip(
            np.sqrt(np.median(nearest_sq_distances)) / 2,
            1,
            np.abs(unique_entries).max(),
        )
    )
