"""Per-key value, list and map state, with an optional TTL for values and map entries.

On a stream, each is backed by a variable in Spark's state store, where every call costs a round trip. These classes
therefore read lazily and write back only modified entries once the key has been processed. On a table there is no
backing store.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping
from dataclasses import dataclass
from datetime import datetime, timedelta
from typing import Any

from pyspark.sql.streaming import stateful_processor as spark_state
from pyspark.sql.streaming.stateful_processor import StatefulProcessorHandle

from millrace.functions.times import MILLISECOND

_MOST_CACHED = 50_000
# Spark serializes longer lists through pandas, which would change their element types.
_APPEND_BATCH_SIZE = 99


@dataclass(frozen=True)
class StateTtl:
    """Expires an entry once `after` has elapsed since its last write or, with `renew_on_read`, its last access."""

    after: timedelta
    renew_on_read: bool = False

    def __post_init__(self):
        if self.after < MILLISECOND:
            raise ValueError("an entry must live for at least a millisecond")


@dataclass(frozen=True)
class TtlClock:
    """Event-time TTL callbacks that get the current time and schedule an expiration check for a key."""

    now: Callable[[], datetime]
    check_at: Callable[[datetime, Any], None]


@dataclass(frozen=True)
class ValueStateDescriptor:
    """Declares a state variable holding a single value of a Spark SQL `type`."""

    type: str
    expiry: StateTtl | None = None

    def in_store(
        self, handle: StatefulProcessorHandle, name: str, wall_clock: bool
    ) -> _ValueStateMapAdapter:
        return _ValueStateMapAdapter(
            handle.getValueState(
                name, _entry_schema(self.type), _ttl(self.expiry, wall_clock)
            )
        )

    def open(
        self,
        store: _ValueStateMapAdapter | None,
        size: int | None,
        ttl_clock: TtlClock | None,
    ) -> ValueState:
        return ValueState(MapState(store, size, self.expiry, ttl_clock))


@dataclass(frozen=True)
class ListStateDescriptor:
    """Declares a list state variable."""

    item_type: str

    @property
    def type(self) -> str:
        return f"array<{self.item_type}>"

    def in_store(
        self, handle: StatefulProcessorHandle, name: str, wall_clock: bool
    ) -> spark_state.ListState:
        return handle.getListState(name, f"value {self.item_type}")

    def open(
        self,
        store: spark_state.ListState | None,
        size: int | None,
        ttl_clock: TtlClock | None,
    ) -> ListState:
        return ListState(store, size)


@dataclass(frozen=True)
class MapStateDescriptor:
    """Declares a map state variable. The TTL applies per entry."""

    key_type: str
    value_type: str
    expiry: StateTtl | None = None

    @property
    def type(self) -> str:
        return f"map<{self.key_type}, {self.value_type}>"

    def in_store(
        self, handle: StatefulProcessorHandle, name: str, wall_clock: bool
    ) -> spark_state.MapState:
        schemas = f"entry {self.key_type}", _entry_schema(self.value_type)
        return handle.getMapState(name, *schemas, _ttl(self.expiry, wall_clock))

    def open(
        self,
        store: spark_state.MapState | None,
        size: int | None,
        ttl_clock: TtlClock | None,
    ) -> MapState:
        return MapState(store, size, self.expiry, ttl_clock)


class MapState:
    """Map state with a write-back cache. Keys must not be None. `size` is the number of stored entries, if known.

    With `ttl_clock`, each entry stores its expiration time. Without it, the state store applies a processing-time TTL.
    """

    def __init__(
        self,
        store: Any,
        size: int | None,
        ttl: StateTtl | None,
        ttl_clock: TtlClock | None,
    ):
        self._stored = store
        self._size = size
        self._may_be_stored = size != 0
        self._expiry = ttl
        self._ageing = ttl and ttl_clock
        self._cache: dict[Any, tuple[Any, datetime | None] | None] = {}
        self._changed: set = set()

    def get(self, key: Any, default: Any = None) -> Any:
        if (entry := self._entry(key)) is None:
            return default
        if self._expiry and self._expiry.renew_on_read:
            self.put(key, entry[0])
        return entry[0]

    def put(self, key: Any, value: Any) -> None:
        expires_at = None
        if self._ageing:
            expires_at = (
                min(self._ageing.now(), datetime.max - self._expiry.after)
                + self._expiry.after
            )
            if self._entry(key) is None:
                self._ageing.check_at(expires_at, key)
        self._replace(key, (value, expires_at))

    def remove(self, key: Any) -> None:
        if self._entry(key) is not None:
            self._replace(key, None)

    def clear(self) -> None:
        if self._may_be_stored:
            self._stored.clear()
        self._cache, self._changed, self._size, self._may_be_stored = (
            {},
            set(),
            0,
            False,
        )

    def items(self) -> Iterator[tuple[Any, Any]]:
        """Yield key-value pairs in arbitrary order. Neither iterating nor counting refreshes an entry's TTL."""
        if self._may_be_stored:
            entries = (
                (_structs_to_tuples(key), _structs_to_tuples(value))
                for (key,), (value, _) in self._stored.iterator()
            )
            yield from (
                (key, value) for key, value in entries if key not in self._cache
            )
        yield from ((key, entry[0]) for key, entry in self._cache.items() if entry)

    def __len__(self) -> int:
        if self._size is None:
            self._size = sum(1 for _ in self.items())
        return self._size

    def check(self, key: Any) -> None:
        """Evict the entry if it has expired. If its TTL was refreshed, reschedule the check for its new expiration."""
        if entry := self._entry(key):
            if entry[1] <= self._ageing.now():
                self._replace(key, None)
            else:
                self._ageing.check_at(entry[1], key)

    def export(self) -> dict:
        return dict(self.items())

    def restore(self, entries: Mapping) -> None:
        for key, value in entries.items():
            self.put(key, value)

    def save(self) -> None:
        for key in self._changed:
            if entry := self._cache[key]:
                self._stored.updateValue(
                    (_structs_to_tuples(key),), _structs_to_tuples(entry)
                )
            else:
                self._stored.removeKey((_structs_to_tuples(key),))
        self._may_be_stored |= bool(self._changed)
        self._cache, self._changed = {}, set()

    def _entry(self, key: Any) -> tuple[Any, datetime | None] | None:
        if key not in self._cache:
            if self._stored and len(self._cache) >= _MOST_CACHED:
                self.save()
            if not self._may_be_stored:
                return None
            self._cache[key] = _structs_to_tuples(
                self._stored.getValue((_structs_to_tuples(key),))
            )
        return self._cache[key]

    def _replace(self, key: Any, entry: tuple[Any, datetime | None] | None) -> None:
        size_delta = (entry is not None) - (self._entry(key) is not None)
        if self._size is not None:
            self._size += size_delta
        if entry or self._may_be_stored:
            self._cache[key] = entry
            self._changed.add(key)
        else:
            del self._cache[key]
            self._changed.discard(key)


class ValueState:
    def __init__(self, entries: MapState):
        self._entries = entries
        self.clear = entries.clear
        self.check = entries.check
        self.save = entries.save

    def get(self, default: Any = None) -> Any:
        return self._entries.get(0, default)

    def set(self, value: Any) -> None:
        self._entries.put(0, value)

    def __len__(self) -> int:
        return len(self._entries)

    export, restore = get, set


class ListState:
    """List state that buffers appends without reading from the state store."""

    def __init__(self, store: spark_state.ListState | None, size: int | None):
        self._stored, self._stored_size = store, size
        self._added: list = []

    def append(self, item: Any) -> None:
        self._added.append(item)
        if self._stored and len(self._added) >= _MOST_CACHED:
            self.save()

    def clear(self) -> None:
        if self._stored_size != 0:
            self._stored.clear()
        self._added, self._stored_size = [], 0

    def __iter__(self) -> Iterator:
        if self._stored_size != 0:
            yield from (_structs_to_tuples(item) for (item,) in self._stored.get())
        yield from self._added

    def __len__(self) -> int:
        if self._stored_size is None:
            self._stored_size = sum(1 for _ in self._stored.get())
        return self._stored_size + len(self._added)

    def export(self) -> list:
        return list(self)

    def restore(self, items: Iterable) -> None:
        self._added.extend(items)

    def save(self) -> None:
        for start in range(0, len(self._added), _APPEND_BATCH_SIZE):
            self._stored.appendList(
                [
                    (_structs_to_tuples(item),)
                    for item in self._added[start : start + _APPEND_BATCH_SIZE]
                ]
            )
        if self._stored_size is not None:
            self._stored_size += len(self._added)
        self._added = []


class _ValueStateMapAdapter:
    """Adapts Spark's value state to its map state interface."""

    def __init__(self, store: spark_state.ValueState):
        self.clear = store.clear
        self.getValue = lambda _: store.get()
        self.updateValue = lambda _, entry: store.update(entry)
        self.removeKey = lambda _: store.clear()
        self.iterator = lambda: [((0,), entry) for entry in [store.get()] if entry]


def _entry_schema(value_type: str) -> str:
    return f"value {value_type}, expires_at timestamp_ntz"


def _ttl(ttl: StateTtl | None, wall_clock: bool) -> int | None:
    return ttl.after // MILLISECOND if ttl and wall_clock else None


def _structs_to_tuples(value: Any) -> Any:
    """Recursively convert structs to plain tuples, the only struct representation the state store accepts."""
    if isinstance(value, tuple):
        return tuple(map(_structs_to_tuples, value))
    return list(map(_structs_to_tuples, value)) if isinstance(value, list) else value
