"""The forward-backward algorithm over all segmentations of words into subword pieces.

Words are processed in vectorised batches. Long words are split into chunks: each chunk gets a forward pass from every
vertex where a piece of the previous chunk can end, and forward and backward values are then propagated across chunks.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from millrace.llm.batches import strings_to_buffers, text_slices

# Longer words, as in scripts without spaces, are processed in chunks of this size. Chunking does not affect results.
_CHUNK_BYTES = 256
_LATTICE_CELLS = 1 << 20


class PieceTrie:
    """A byte trie that matches all vocabulary pieces at every byte offset in a batch of words."""

    def __init__(self, pieces: Sequence[bytes]):
        prefixes = sorted(
            {piece[:size] for piece in pieces for size in range(len(piece) + 1)}
        )
        nodes = {prefix: node for node, prefix in enumerate(prefixes)}
        keys = np.array(
            [nodes[prefix[:-1]] << 8 | prefix[-1] for prefix in prefixes[1:]]
        )
        self._children = np.argsort(keys) + 1
        self._keys = keys[self._children - 1]
        self._pieces = np.full(len(prefixes), -1)
        self._pieces[[nodes[piece] for piece in pieces]] = np.arange(len(pieces))
        self._chunk_bytes = max(_CHUNK_BYTES, *map(len, pieces))

    def log_probabilities(self, words: pa.Array, log_probs: np.ndarray) -> np.ndarray:
        """Return log probabilities for words of any length, with one column per column of `log_probs`."""
        scores = np.zeros((len(words), log_probs.shape[1]))
        batch_bytes = _LATTICE_CELLS // (log_probs.shape[1] + 4)
        short_idx, long_idx = self._by_length(words)
        for word_slice in text_slices(words.take(short_idx), batch_bytes):
            scores[short_idx[word_slice]] = self.lattice(
                words.take(short_idx[word_slice])
            ).log_probabilities(log_probs)
        for i in long_idx:
            scores[i] = _carried(self._transfers(words[i], log_probs, batch_bytes))[-1][
                0
            ]
        return scores

    def expected_pieces(
        self, words: pa.Array, log_probs: np.ndarray, counts: np.ndarray
    ) -> np.ndarray:
        """Return expected piece counts like `Lattice.expected_pieces`, but for words of any length."""
        short_idx, long_idx = self._by_length(words)
        totals = self.lattice(words.take(short_idx)).expected_pieces(
            log_probs, counts[short_idx]
        )
        batch_bytes = _LATTICE_CELLS // 4
        for i in long_idx:
            boundaries = iter(
                _chunk_boundary_values(
                    list(self._transfers(words[i], log_probs, batch_bytes))
                )
            )
            for lattice in self._chunks(words[i], batch_bytes):
                totals = totals + counts[i] * lattice.expected_between(
                    log_probs, self._chunk_bytes, boundaries
                )
        return totals

    def _by_length(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        is_long = pc.binary_length(words).to_numpy() > self._chunk_bytes
        return np.flatnonzero(~is_long), np.flatnonzero(is_long)

    def _chunks(self, word: pa.Scalar, batch_bytes: int) -> Iterator[Lattice]:
        """Yield lattices over a word's chunks. A chunk includes all pieces that start in it, wherever they end."""
        data = word.as_buffer().to_pybytes()
        size = self._chunk_bytes
        for first in range(0, len(data), step := max(batch_bytes // size, 1) * size):
            windows = [
                data[start : start + 2 * size]
                for start in range(first, min(first + step, len(data)), size)
            ]
            yield self.lattice(pa.array(windows), starts_before=size)

    def _transfers(
        self, word: pa.Scalar, log_probs: np.ndarray, batch_bytes: int
    ) -> Iterator[np.ndarray]:
        entries = 1
        for lattice in self._chunks(word, batch_bytes):
            yield from lattice.transfers(
                log_probs, self._chunk_bytes, max(entries, lattice.longest_piece)
            )
            entries = lattice.longest_piece

    def lattice(self, words: pa.Array, starts_before: float = np.inf) -> Lattice:
        data, offsets = strings_to_buffers(words)
        word_idx = np.repeat(np.arange(len(words)), np.diff(offsets))
        starts = np.flatnonzero(
            np.arange(len(data)) - offsets[word_idx] < starts_before
        )
        nodes = np.zeros(len(starts), np.int64)
        size = 0
        edges = []
        while len(starts):
            keys = nodes << 8 | data[starts + size]
            slots = np.searchsorted(self._keys, keys).clip(max=len(self._keys) - 1)
            exists = self._keys[slots] == keys
            starts = starts[exists]
            nodes = self._children[slots[exists]]
            size = size + 1
            is_piece = self._pieces[nodes] >= 0
            edges.append(
                [
                    starts[is_piece],
                    np.full(is_piece.sum(), size),
                    self._pieces[nodes[is_piece]],
                ]
            )
            has_more = starts + size < offsets[word_idx[starts] + 1]
            starts, nodes = starts[has_more], nodes[has_more]
        starts, sizes, pieces = np.concatenate(
            [np.zeros((3, 0), np.int64), *edges], axis=1
        )
        return Lattice(offsets, word_idx[starts], starts, sizes, pieces)


class Lattice:
    """Segmentation lattice for a batch of words, with a vertex per byte boundary and an edge per matching piece."""

    def __init__(
        self,
        offsets: np.ndarray,
        words: np.ndarray,
        starts: np.ndarray,
        sizes: np.ndarray,
        pieces: np.ndarray,
    ):
        vertices = offsets + np.arange(len(offsets))
        self._firsts = vertices[:-1]
        self._lasts = vertices[1:] - 1
        self._vertices = vertices[-1]
        self.longest_piece = sizes.max(initial=1)
        # Edges with the same size and offset in different words share no vertex, so they can be processed in one step.
        step_keys = (starts - offsets[words]) * (self.longest_piece + 1) + sizes
        order = np.argsort(step_keys, kind="stable")
        self._words = words[order]
        self._pieces = pieces[order]
        self._sources = (starts + words)[order]
        self._targets = self._sources + sizes[order]
        split_points = (np.flatnonzero(np.diff(step_keys[order])) + 1).tolist()
        self._steps = [
            slice(*bounds)
            for bounds in zip([0, *split_points], [*split_points, len(order)])
        ]

    def log_probabilities(self, log_probs: np.ndarray) -> np.ndarray:
        """Return each word's log probability over all segmentations, with one column per column of `log_probs`."""
        return self._forward(log_probs, self._firsts)[self._lasts]

    def expected_pieces(self, log_probs: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Return expected piece counts for one language, weighting each word by its frequency in `counts`."""
        forward = self._forward(log_probs, self._firsts)
        return self._uses(
            log_probs, forward, self._lasts, np.log(counts) - forward[self._lasts]
        )

    def transfers(self, log_probs: np.ndarray, size: int, entries: int) -> np.ndarray:
        """Return each `size`-byte chunk's log transfer matrix, from its entry vertices to those of the next chunk."""
        exits = self._border(size, self.longest_piece)
        return np.stack(
            [
                self._forward(log_probs, entry)[exits]
                for entry in self._border(0, entries).T
            ],
            axis=1,
        )

    def expected_between(
        self,
        log_probs: np.ndarray,
        size: int,
        boundaries: Iterator[tuple[np.ndarray, np.ndarray]],
    ) -> np.ndarray:
        """Return expected piece counts, consuming one (forward, backward) pair from `boundaries` per chunk."""
        entry_values, exit_values = np.full((2, len(self._firsts), size), -np.inf)
        for chunk, (forward, backward) in zip(range(len(self._firsts)), boundaries):
            entry_values[chunk, : len(forward)], exit_values[chunk, : len(backward)] = (
                forward,
                backward,
            )
        forward = self._forward(log_probs, self._border(0, size), entry_values)
        return self._uses(log_probs, forward, self._border(size, size), exit_values)

    def _border(self, offset: int, width: int) -> np.ndarray:
        """Return `width` vertices per word from `offset`, clamped to its end. Any past the end map to a sentinel."""
        vertices = np.minimum(self._firsts + offset, self._lasts)[:, None] + np.arange(
            width
        )
        return np.where(vertices <= self._lasts[:, None], vertices, self._vertices)

    def _forward(
        self, log_probs: np.ndarray, origins: np.ndarray, values: np.ndarray | float = 0
    ) -> np.ndarray:
        return self._sweep(
            log_probs, origins, values, self._sources, self._targets, self._steps
        )

    def _uses(
        self,
        log_probs: np.ndarray,
        forward: np.ndarray,
        ends: np.ndarray,
        values: np.ndarray,
    ) -> np.ndarray:
        backward = self._sweep(
            log_probs, ends, values, self._targets, self._sources, self._steps[::-1]
        )
        log_edge_counts = (
            forward[self._sources] + log_probs[self._pieces] + backward[self._targets]
        )
        return np.bincount(self._pieces, np.exp(log_edge_counts), len(log_probs))

    def _sweep(
        self,
        log_probs: np.ndarray,
        origins: np.ndarray,
        values: np.ndarray | float,
        sources: np.ndarray,
        targets: np.ndarray,
        steps: list[slice],
    ) -> np.ndarray:
        vertex_scores = np.full(
            (self._vertices + 1, *log_probs.shape[1:]), -np.inf, np.float32
        )
        vertex_scores[origins], vertex_scores[-1] = values, -np.inf
        for step in steps:
            edge_scores = vertex_scores[sources[step]] + log_probs[self._pieces[step]]
            vertex_scores[targets[step]] = np.logaddexp(
                vertex_scores[targets[step]], edge_scores
            )
        return vertex_scores


def _carried(transfers: Iterable[np.ndarray]) -> list[np.ndarray]:
    """Return the forward values at the start of each chunk of a word, followed by those at the end of the word."""
    forward = [np.zeros(1)]
    for transfer in transfers:
        forward.append(
            np.logaddexp.reduce(
                forward[-1][:, None] + transfer[: len(forward[-1])], axis=0
            )
        )
    return forward


def _chunk_boundary_values(
    transfers: list[np.ndarray],
) -> list[tuple[np.ndarray, np.ndarray]]:
    """Return each chunk's forward values at entry and backward values at exit, normalised so all paths sum to 1."""
    *entry_values, final_values = _carried(transfers)
    backward, boundaries = -final_values[:1], []
    for forward, transfer in zip(entry_values[::-1], transfers[::-1]):
        boundaries.append((forward - forward.max(), backward + forward.max()))
        backward = np.logaddexp.reduce(
            transfer[: len(forward), : len(backward)] + backward, axis=1
        )
    return boundaries[::-1]
