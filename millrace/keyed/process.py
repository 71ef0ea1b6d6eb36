"""The keyed process API and the order in which rows, timers and TTL expirations are processed."""

from __future__ import annotations

from collections import namedtuple
from collections.abc import Iterable, Iterator, Mapping, Sequence
from datetime import datetime
from typing import Any

from millrace.keyed.agenda import PagedPriorityQueue, SortKey
from millrace.keyed.state import (
    TtlClock,
    MapStateDescriptor,
    ListStateDescriptor,
    ListState,
    MapState,
    ValueStateDescriptor,
    ValueState,
)

_EXPIRY, _ROW, _TIMER, _AFTERWARDS = range(4)


class KeyedProcess:
    """Stateful logic that processes each key's rows in order. Persist data in its state, not in attributes.

    keys: the columns that scope state and timers. Null is a valid key value.
    order: a `timestamp_ntz` event-time column, followed by tie-breaker columns. Rows are deduplicated on these
        columns. In processing-time mode, any columns (or none) may be used to order rows within a micro-batch.
    state: the state descriptors, by name.
    returns: the schema of the tuples yielded by `on_row` and `on_timer`.

    At the same timestamp, TTL expirations are processed first, then rows, then timers in name order.
    """

    keys: Sequence[str]
    order: Sequence[str]
    state: Mapping[
        str, ValueStateDescriptor | ListStateDescriptor | MapStateDescriptor
    ] = {}
    returns: str

    def on_row(self, row: Any, context: Context) -> Iterable[tuple] | None:
        """Process one row, passed as a named tuple. Structs in the row and in state are plain tuples."""
        raise NotImplementedError

    def on_timer(self, name: str, context: Context) -> Iterable[tuple] | None:
        """Handle a timer. All timers fire at the end of the input, so a timer must not reschedule itself forever."""


class Context:
    """The current time, state and timers of one key. `context[name]` returns the named state variable.

    `timers` maps names to firing times: assign to set or reschedule a timer, and remove its entry to cancel it.
    """

    def __init__(self, key: tuple):
        self.key = key
        self.now = datetime.min
        self.timers: dict[str, datetime] = {}
        self.states: dict[str, ValueState | ListState | MapState] = {}

    def __getitem__(self, name: str) -> Any:
        return self.states[name]


class RowLayout:
    """Extracts a process's grouping key and sort key from row tuples with the given columns."""

    def __init__(self, process: KeyedProcess, columns: Sequence[str]):
        self.named = namedtuple("Row", columns, rename=True)._make
        self._keys, self._order = (
            [columns.index(name) for name in names]
            for names in (process.keys, process.order)
        )

    def key(self, row: tuple) -> tuple:
        return tuple(row[index] for index in self._keys)

    def place(self, row: tuple, processing_time: datetime | None = None) -> SortKey:
        """Return the row's sort key. Nulls sort first, as in Spark."""
        tie_breakers = self._order if processing_time else self._order[1:]
        return (
            processing_time or row[self._order[0]],
            _ROW,
            *[(row[index] is not None, row[index]) for index in tie_breakers],
        )


def before(time: datetime) -> SortKey:
    return (time,)


def inclusive_upper_bound(time: datetime) -> SortKey:
    return time, _AFTERWARDS


class KeyRunner:
    """Runs a process for one key. `stores` holds its state store variables, if any, and `sizes` their entry counts.

    If `sizes` is None, the process runs in processing time, where the state store expires entries without notice.
    """

    def __init__(
        self,
        process: KeyedProcess,
        layout: RowLayout,
        key: tuple,
        queue: PagedPriorityQueue,
        stores: Mapping[str, Any],
        sizes: Mapping[str, int] | None,
    ):
        self._process = process
        self._layout = layout
        self._last = None
        self.agenda, self.context = queue, Context(key)
        for name, descriptor in process.state.items():
            size_and_clock = (
                (None, None)
                if sizes is None
                else (sizes.get(name, 0), self._ageing(name))
            )
            self.context.states[name] = descriptor.open(
                stores.get(name), *size_and_clock
            )

    def next_place(self) -> SortKey | None:
        timers = [(time, _TIMER, name) for name, time in self.context.timers.items()]
        return min(filter(None, [self.agenda.first(), *timers]), default=None)

    def advance(self, limit: SortKey) -> Iterator[tuple]:
        """Process all rows, timers and TTL expirations up to and including `limit`, and yield the results."""
        context = self.context
        while (sort_key := self.next_place()) and sort_key <= limit:
            context.now, kind = sort_key[:2]
            if kind == _TIMER:
                del context.timers[sort_key[2]]
                yield from self._process.on_timer(sort_key[2], context) or ()
                continue
            row, is_duplicate, self._last = (
                self.agenda.pop(),
                sort_key == self._last,
                sort_key,
            )
            if kind == _EXPIRY and not is_duplicate:
                context[sort_key[2]].check(sort_key[3])
            elif kind == _ROW and not (is_duplicate and self._process.order):
                yield from self._process.on_row(self._layout.named(row), context) or ()

    def _ageing(self, name: str) -> TtlClock:
        context, queue = self.context, self.agenda
        return TtlClock(
            lambda: context.now,
            lambda time, key: queue.push((time, _EXPIRY, name, key), None),
        )
