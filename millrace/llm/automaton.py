"""Compile multiple regular expressions into one minimal byte-level DFA, stored in NumPy arrays.

Patterns use Python's syntax for literals, character classes, groups, alternation, quantifiers and `(?i:...)`, with
ASCII semantics. Anchors, lookarounds and backreferences cannot be represented in this DFA and are rejected. Patterns
are parsed with the private modules of `re`, as tested with Python 3.13.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from re import _compiler, _parser

import numpy as np

# This byte never occurs in UTF-8 and no pattern matches it, so it is a safe delimiter between texts.
SEPARATOR = 0xFF
_MAX_STATES = 60_000
_LANE_BYTES = 500


@dataclass(frozen=True)
class Automaton:
    """A DFA with start state 0 and next state `transitions[state, byte]`.

    Bit n of `accepts[state]` is set if the state accepts pattern n.
    """

    transitions: np.ndarray
    accepts: np.ndarray

    def run(self, data: np.ndarray) -> np.ndarray:
        """Return the DFA state after each byte.

        The input is split into vectorized lanes, each run speculatively from the start state. The correct state is
        then propagated into each lane until it converges with the speculative one, usually within a few bytes. The few
        that have not converged after a full lane are fixed sequentially, to avoid rescanning bytes repeatedly.
        """
        table = self.transitions.astype(np.int32).ravel() << 8
        lanes = (
            np.pad(data, (0, -len(data) % _LANE_BYTES))
            .reshape(-1, _LANE_BYTES)
            .T.copy()
        )
        states = np.empty(lanes.shape, np.int32)
        current = np.int32(0)
        for step, column in enumerate(lanes):
            current = states[step] = table.take(current + column)
        states = states.T.ravel()[: len(data)]
        pending_offsets = np.arange(_LANE_BYTES, len(data), _LANE_BYTES)
        for _ in range(_LANE_BYTES):
            if not len(pending_offsets):
                break
            propagated = table[states[pending_offsets - 1] + data[pending_offsets]]
            changed = propagated != states[pending_offsets]
            states[pending_offsets] = propagated
            pending_offsets = (
                pending_offsets[changed & (pending_offsets + 1 < len(data))] + 1
            )
        table_view = table.data
        states_view = states.data
        data_view = np.ascontiguousarray(data).data
        for offset in pending_offsets.tolist():
            while (
                offset < len(data_view)
                and (state := table_view[states_view[offset - 1] + data_view[offset]])
                != states_view[offset]
            ):
                states_view[offset], offset = state, offset + 1
        return states >> 8


def compile_matcher(patterns: Sequence[str]) -> Automaton:
    """Compile a DFA that scans forward from the start of a match and accepts at every possible end position."""
    return _minimise(*_determinise(_Nfa(patterns, backwards=False), restarts=False))


def compile_start_finder(patterns: Sequence[str]) -> Automaton:
    """Compile a DFA that scans a text in reverse and accepts at every position where a match starts."""
    return _minimise(*_determinise(_Nfa(patterns, backwards=True), restarts=True))


class _Nfa:
    """An NFA built by Thompson's construction. A state has epsilon transitions and at most one byte-set transition."""

    def __init__(self, patterns: Sequence[str], backwards: bool):
        if len(patterns) > 63:
            raise ValueError("an automaton holds at most 63 patterns")
        self._backwards = backwards
        self.free_moves: list[list[int]] = [[]]
        self.byte_moves: dict[int, tuple[frozenset[int], int]] = {}
        self.accepts: dict[int, int] = {}
        for pattern_id, pattern in enumerate(patterns):
            tree = _parser.parse(pattern.encode())
            if tree.getwidth()[0] == 0:
                raise ValueError(f"{pattern!r} matches the empty text")
            self.accepts[self._after(self._sequence(tree, 0, tree.state.flags))] = (
                1 << pattern_id
            )

    def closure(self, states: Iterable[int]) -> frozenset[int]:
        visited, stack = set(), list(states)
        while stack:
            if (state := stack.pop()) not in visited:
                visited.add(state)
                stack += self.free_moves[state]
        return frozenset(
            state
            for state in visited
            if state in self.byte_moves or state in self.accepts
        )

    def _after(self, *states: int) -> int:
        """Add a state with an epsilon transition from each of `states`, and return its ID."""
        for state in states:
            self.free_moves[state].append(len(self.free_moves))
        self.free_moves.append([])
        return len(self.free_moves) - 1

    def _sequence(self, tree: _parser.SubPattern, state: int, flags: int) -> int:
        for opcode, value in reversed(tree.data) if self._backwards else tree.data:
            if opcode in (
                _parser.LITERAL,
                _parser.NOT_LITERAL,
                _parser.IN,
                _parser.ANY,
            ):
                byte_pattern = _compiler.compile(
                    _parser.SubPattern(_parser.State(), [(opcode, value)]), flags
                )
                byte_set = frozenset(
                    b"".join(byte_pattern.findall(bytes(range(SEPARATOR))))
                )
                source, state = self._after(state), self._after()
                self.byte_moves[source] = byte_set, state
            elif opcode == _parser.SUBPATTERN:
                _, added_flags, removed_flags, body = value
                state = self._sequence(
                    body, state, (flags | added_flags) & ~removed_flags
                )
            elif opcode == _parser.BRANCH:
                state = self._after(
                    *[self._sequence(branch, state, flags) for branch in value[1]]
                )
            elif opcode == _parser.MAX_REPEAT:
                state = self._repeat(*value, state, flags)
            else:
                raise ValueError(f"{opcode} is not supported in a rule")
        return state

    def _repeat(
        self,
        min_count: int,
        max_count: int,
        body: _parser.SubPattern,
        state: int,
        flags: int,
    ) -> int:
        for _ in range(min_count):
            state = self._sequence(body, state, flags)
        if max_count == _parser.MAXREPEAT:
            loop = self._after(state)
            self.free_moves[self._sequence(body, loop, flags)].append(loop)
            return self._after(loop)
        for _ in range(max_count - min_count):
            state = self._after(state, self._sequence(body, state, flags))
        return state


def _determinise(
    nfa: _Nfa, restarts: bool
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Run subset construction over byte equivalence classes. Return transitions, accept masks and byte classes."""
    byte_sets = {byte_set for byte_set, _ in nfa.byte_moves.values()}
    membership = [
        [False, *(byte in byte_set for byte_set in byte_sets)] for byte in range(256)
    ]
    _, representatives, byte_classes = np.unique(
        membership, axis=0, return_index=True, return_inverse=True
    )
    nfa_transitions = {
        state: (
            [
                class_id
                for class_id, byte in enumerate(representatives.tolist())
                if byte in byte_set
            ],
            nfa.closure([target]),
        )
        for state, (byte_set, target) in nfa.byte_moves.items()
    }

    def advance(
        subset: frozenset[int], targets: list[frozenset[int]]
    ) -> list[frozenset[int]]:
        for class_ids, reachable in (
            nfa_transitions[state] for state in subset if state in nfa_transitions
        ):
            for class_id in class_ids:
                targets[class_id] |= reachable
        return targets

    # In an unanchored search, the start states belong to every subset and are left implicit.
    start = nfa.closure([0])
    base_targets = [frozenset()] * len(representatives)
    if restarts:
        start, base_targets = frozenset(), advance(start, base_targets)
    subsets = [start]
    subset_ids = {start: 0}
    transitions = []
    for subset in subsets:
        targets = advance(subset, list(base_targets))
        for target in targets:
            if target not in subset_ids:
                subset_ids[target] = len(subsets)
                subsets.append(target)
        if len(subsets) > _MAX_STATES:
            raise ValueError(
                f"the patterns need over {_MAX_STATES} states; use fewer counted repeats"
            )
        transitions.append([subset_ids[target] for target in targets])
    accepts = [sum(nfa.accepts.get(state, 0) for state in subset) for subset in subsets]
    return np.array(transitions), np.array(accepts, np.int64), byte_classes.ravel()


def _minimise(
    transitions: np.ndarray, accepts: np.ndarray, byte_classes: np.ndarray
) -> Automaton:
    """Minimise the DFA with Moore's algorithm, merging states with the same accept mask and target blocks."""
    blocks, block_count = accepts, 0
    while True:
        signatures = np.column_stack([blocks, blocks[transitions]])
        _, first_indices, blocks = np.unique(
            signatures, axis=0, return_index=True, return_inverse=True
        )
        blocks = np.argsort(np.argsort(first_indices))[blocks.ravel()]
        if len(first_indices) == block_count:
            representatives = np.sort(first_indices)
            return Automaton(
                blocks[transitions[representatives]][:, byte_classes].astype(np.uint16),
                accepts[representatives],
            )
        block_count = len(first_indices)
