"""Regex-style pattern matching over consecutive rows, with nested groups, alternation and unbounded repetition.

    browsing = row(is_search).optional().then(row(is_view).repeated(), row(is_click | is_cart).repeated())
    journeys = match_regular(sessions, browsing.repeated().then(row(is_checkout)), within=HOUR).disjoint()

Spark evaluates the conditions. The pattern is compiled to a deterministic finite automaton (DFA), so a range of rows
is a function that maps an entry state to an exit state and the last match completed in the range. These functions are
composed first within a page, as a segment tree queried in logarithmic time per start row, and then across pages.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import timedelta
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, expr, lit, sort_array, struct, when

from millrace.functions.times import epoch_micros, duration_to_micros
from millrace.operators.greedy import find_first_above
from millrace.operators.joins import as_of_join
from millrace.operators.skew import lookup_join
from millrace.operators.spans import KEY, PAGE, Pages, Spans, map_pages
from millrace.operators.timeline import Timeline
from millrace.session import materialize

_DEAD, _START = 0, 1
_ACCEPT = 0
_MAX_STATES = 1_024
_MAX_SYMBOLS = 4_096
_MAX_CONDITIONS = 63


class RegularPattern:
    """A row pattern. Ambiguous matches are resolved with the same precedence as in a backtracking regex engine."""

    def then(self, *others: RegularPattern) -> RegularPattern:
        return _Sequence((self, *others))

    def __or__(self, other: RegularPattern) -> RegularPattern:
        """Match either pattern, preferring the left one."""
        return _Choice((self, other))

    def optional(self, reluctant: bool = False) -> RegularPattern:
        return _EMPTY_PATTERN | self if reluctant else self | _EMPTY_PATTERN

    def repeated(
        self, min_count: int = 1, max_count: int | None = None, reluctant: bool = False
    ) -> RegularPattern:
        """Repeat the pattern `min_count` to `max_count` times (unbounded by default). Greedy unless `reluctant`."""
        if (
            _can_be_empty(self)
            or min_count < 0
            or max_count is not None
            and max_count < min_count
        ):
            raise ValueError(
                "a repeat needs a possible count, and a pattern that takes at least one row"
            )
        tail = _Loop(self, reluctant) if max_count is None else _EMPTY_PATTERN
        for _ in range(min_count, max_count or min_count):
            tail = self.then(tail).optional(reluctant)
        return _Sequence((*[self] * min_count, tail))


@dataclass(frozen=True, eq=False)
class _Row(RegularPattern):
    condition: Column


@dataclass(frozen=True, eq=False)
class _Sequence(RegularPattern):
    parts: tuple[RegularPattern, ...]


@dataclass(frozen=True, eq=False)
class _Choice(RegularPattern):
    parts: tuple[RegularPattern, ...]


@dataclass(frozen=True, eq=False)
class _Loop(RegularPattern):
    body: RegularPattern
    reluctant: bool


_EMPTY_PATTERN = _Sequence(())


def row(condition: Column) -> RegularPattern:
    """Return a pattern that matches a single row satisfying `condition`."""
    return _Row(condition)


def match_regular(
    timeline: Timeline, pattern: RegularPattern, within: timedelta | None = None
) -> Spans:
    """Find the highest-priority match starting at each row, among those that span at most `within`.

    Duration is measured on the timeline's first ordering column.
    """
    graph = PatternGraph(pattern)
    pages = Pages.of(timeline)
    masks = [
        when(condition, 1 << bit).otherwise(0).cast("long")
        for bit, condition in enumerate(graph.conditions)
    ]
    time_micros = lit(0).cast("long") if within is None else epoch_micros(pages.time)
    encoded_df = pages.rows.select(
        KEY, PAGE, "position", time_micros.alias("_at"), sum(masks).alias("_symbol")
    )
    symbol_stats = (
        encoded_df.groupBy("_symbol").agg(F.max(PAGE)).limit(_MAX_SYMBOLS + 1).collect()
    )
    if len(symbol_stats) > _MAX_SYMBOLS:
        raise ValueError(
            f"the pattern's conditions hold in over {_MAX_SYMBOLS} combinations"
        )

    span = duration_to_micros(within or timedelta(0))
    match_fn = partial(
        _match_within_pages,
        graph.automaton(sorted(symbol for symbol, _ in symbol_stats)),
        span,
    )
    added_schema = (
        "match_end bigint, _state int, _reached array<bigint>, _exits array<bigint>"
    )
    matches_df = page_matches_df = materialize(
        map_pages(encoded_df, match_fn, added_schema)
    )
    if any(last_page for _, last_page in symbol_stats):
        resolved_df = page_matches_df.where(col("_state") == _DEAD).select(
            KEY, "position", "match_end"
        )
        matches_df = resolved_df.union(
            materialize(_match_across_pages(page_matches_df, span))
        )
    return Spans(
        pages, matches_df.where("match_end > 0").select(KEY, "position", "match_end")
    )


@dataclass(frozen=True)
class Automaton:
    """A DFA with transition table `moves`, indexed by symbol and state. A symbol is a bitmask of true conditions."""

    symbols: np.ndarray
    moves: np.ndarray
    accepts: np.ndarray


class PatternGraph:
    """A pattern's NFA. Each node either consumes a row matching a condition or has prioritized epsilon transitions."""

    def __init__(self, pattern: RegularPattern):
        if _can_be_empty(pattern):
            raise ValueError("a pattern must match at least one row")
        self._bits: dict[_Row, int] = {}
        self._nodes: list[tuple[int | None, list[int]]] = [(None, [])]
        self._entry = self._add(pattern, _ACCEPT)
        self.conditions = [leaf.condition for leaf in self._bits]
        if len(self.conditions) > _MAX_CONDITIONS:
            raise ValueError(
                f"a pattern can have {_MAX_CONDITIONS} conditions; use one `row` for equal ones"
            )

    def automaton(self, symbols: Sequence[int]) -> Automaton:
        """Build the DFA by subset construction.

        Each state lists its active NFA nodes in priority order. Nodes ranked below a completed match are dropped.
        """
        states = [(), self._live([self._entry])]
        state_ids = {state: state_id for state_id, state in enumerate(states)}
        transitions = []
        for state in states:
            active_nodes = [self._nodes[node] for node in state if node != _ACCEPT]
            for symbol in symbols:
                next_state = self._live(
                    [targets[0] for bit, targets in active_nodes if symbol >> bit & 1]
                )
                if state_ids.setdefault(next_state, len(states)) == len(states):
                    states.append(next_state)
                transitions.append(state_ids[next_state])
            if len(states) > _MAX_STATES:
                raise ValueError(f"the pattern needs over {_MAX_STATES} states")
        table = np.array(transitions, np.int16).reshape(len(states), len(symbols)).T
        return Automaton(
            np.array(symbols, np.int64),
            table,
            np.array([_ACCEPT in state for state in states]),
        )

    def _add(self, pattern: RegularPattern, next_node: int) -> int:
        """Add `pattern` to the graph ahead of `next_node` and return its entry node."""
        if isinstance(pattern, _Sequence):
            for part in reversed(pattern.parts):
                next_node = self._add(part, next_node)
            return next_node
        node, targets = len(self._nodes), []
        bit = (
            self._bits.setdefault(pattern, len(self._bits))
            if isinstance(pattern, _Row)
            else None
        )
        self._nodes.append((bit, targets))
        if isinstance(pattern, _Row):
            targets.append(next_node)
        elif isinstance(pattern, _Choice):
            targets += [self._add(part, next_node) for part in pattern.parts]
        else:
            body_entry = self._add(pattern.body, node)
            targets += (
                [next_node, body_entry]
                if pattern.reluctant
                else [body_entry, next_node]
            )
        return node

    def _live(self, entry_nodes: list[int]) -> tuple[int, ...]:
        active_nodes = []
        visited = set()
        stack = entry_nodes[::-1]
        while stack and _ACCEPT not in visited:
            if (node := stack.pop()) not in visited:
                visited.add(node)
                bit, targets = self._nodes[node]
                if bit is None and node != _ACCEPT:
                    stack += targets[::-1]
                else:
                    active_nodes.append(node)
        return tuple(active_nodes)


class RangeTransitions:
    """A segment tree of state transitions over aligned ranges of 1, 2, 4, ... up to `longest` rows."""

    def __init__(self, automaton: Automaton, symbols: np.ndarray, longest: int):
        exit_states = automaton.moves[np.searchsorted(automaton.symbols, symbols)]
        match_ends = (
            automaton.accepts[exit_states]
            * np.arange(1, len(symbols) + 1, dtype=np.int32)[:, None]
        )
        self._levels = [(exit_states, match_ends)]
        while 1 << len(self._levels) <= longest:
            left = slice(0, len(exit_states) - 1, 2)
            right = slice(1, None, 2)
            match_ends = np.maximum(
                match_ends[left],
                np.take_along_axis(match_ends[right], exit_states[left], axis=1),
            )
            exit_states = np.take_along_axis(
                exit_states[right], exit_states[left], axis=1
            )
            self._levels.append((exit_states, match_ends))

    def cross(
        self, starts: np.ndarray, stops: np.ndarray, state: int = _START
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each range's exit state and the exclusive end index of its last completed match (0 if none)."""
        cursors = starts.copy()
        states = np.full(len(starts), state)
        last_ends = np.zeros(len(starts), np.int64)
        levels = range(len(self._levels))
        # Ascend the tree to align each cursor with the largest segment that fits, then descend to reach its stop.
        for step, level in enumerate([*levels, *reversed(levels)]):
            exit_states, match_ends = self._levels[level]
            can_advance = (cursors + (1 << level) <= stops) & (states != _DEAD)
            active = np.flatnonzero(
                can_advance & (cursors >> level & 1 == 1)
                if step in levels
                else can_advance
            )
            index = cursors[active] >> level, states[active]
            states[active], last_ends[active] = exit_states[index], np.maximum(
                last_ends[active], match_ends[index]
            )
            cursors[active] += 1 << level
        return states, last_ends


def _can_be_empty(pattern: RegularPattern) -> bool:
    if isinstance(pattern, _Row | _Loop):
        return isinstance(pattern, _Loop)
    return (all if isinstance(pattern, _Sequence) else any)(
        map(_can_be_empty, pattern.parts)
    )


def _match_within_pages(
    automaton: Automaton, span: int, pages: pa.RecordBatch, offsets: np.ndarray
) -> pa.RecordBatch:
    """Find each start row's best match within its page, and its `_state` at the page end unless it times out first.

    So that matches can continue into later pages, each row of those pages stores the last match end so far for every
    entry state in `_reached`. The last row of each also stores the corresponding exit states in `_exits`.
    """
    page_sizes = np.diff(offsets)
    indices = np.arange(len(pages))
    page_starts = np.repeat(offsets[:-1], page_sizes)
    page_ends = np.repeat(offsets[1:], page_sizes)
    times = pages["_at"].to_numpy()
    position_before = np.append(0, pages["position"].to_numpy())
    tree = RangeTransitions(automaton, pages["_symbol"].to_numpy(), page_sizes.max())
    stops = np.minimum(
        find_first_above(times, times + span, indices, page_ends), page_ends
    )
    states, match_ends = tree.cross(indices, stops)

    is_later_page = pages[PAGE].to_numpy() > 0
    all_states = range(len(automaton.accepts))
    prefixes = [
        tree.cross(page_starts[is_later_page], indices[is_later_page] + 1, state)
        for state in all_states
    ]
    exit_states, prefix_match_ends = np.stack(prefixes, axis=2)
    is_page_end = is_later_page & (indices + 1 == page_ends)

    def to_state_lists(values: np.ndarray, row_mask: np.ndarray) -> pa.Array:
        list_offsets = np.append(0, np.cumsum(row_mask) * len(all_states)).astype(
            np.int32
        )
        return pa.ListArray.from_arrays(list_offsets, values.ravel())

    columns = {
        "match_end": position_before[match_ends],
        "_state": np.where(stops == page_ends, states, _DEAD).astype(np.int32),
        "_reached": to_state_lists(position_before[prefix_match_ends], is_later_page),
        "_exits": to_state_lists(exit_states[is_page_end[is_later_page]], is_page_end),
    }
    return pa.record_batch(columns)


def _match_across_pages(page_matches_df: DataFrame, span: int) -> DataFrame:
    """Extend each partial match across whole pages, then to its last row within the time limit, on page `_target`."""
    later_df = page_matches_df.where(col(PAGE) > 0)
    starts_df = page_matches_df.where(col("_state") != _DEAD).drop("_reached", "_exits")
    starts_df = starts_df.withColumn("_until", col("_at") + span)
    targets_df = later_df.withColumn("_target", col(PAGE))
    join_options = {
        "time": "_until",
        "version_time": "_at",
        "tiebreak": "position",
        "deleted": None,
    }
    starts_df = materialize(
        as_of_join(
            starts_df, targets_df, [KEY], ["_target", "_reached"], **join_options
        )
    )

    summary = struct(PAGE, "_exits", "_reached")
    pages_df = (
        later_df.where("size(_exits) > 0")
        .groupBy(KEY)
        .agg(sort_array(collect_list(summary)).alias("_pages"))
    )
    transition = expr(
        f"""aggregate(
        slice(_pages, {PAGE} + 1, _target - {PAGE} - 1),
        named_struct('state', _state, 'last', 0L),
        (so_far, page) -> named_struct(
            'state', int(page._exits[so_far.state]), 'last', greatest(so_far.last, page._reached[so_far.state])))"""
    )
    join_keys = [KEY, PAGE, "_state", "_target"]
    ranges_df = lookup_join(
        starts_df.where(col("_target") > col(PAGE)).select(join_keys).distinct(),
        pages_df,
        [KEY],
    )
    joined_df = lookup_join(
        starts_df,
        ranges_df.select(*join_keys, transition.alias("_passed")),
        join_keys,
        "left",
    )
    last_end = "greatest(match_end, _passed.last, get(_reached, _passed.state))"
    return joined_df.selectExpr(KEY, "position", f"{last_end} AS match_end")
