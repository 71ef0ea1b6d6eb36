"""A time-ordered priority queue of pending work for a key."""

from __future__ import annotations

import heapq
import itertools
import pickle
from typing import Any

from pyspark.sql.streaming.stateful_processor import MapState

# A timestamp, a priority that orders item types with the same timestamp, and any further tiebreakers.
SortKey = tuple


class PagedPriorityQueue:
    """A priority queue that spills large backlogs to map state as sorted pages.

    A page is loaded only when its first item is due, so the cost of a micro-batch depends on the items pushed and
    popped, not on the backlog size. Merging holds one page per sorted run in memory, however large the backlog is.
    """

    def __init__(
        self,
        pages: MapState | None = None,
        saved: tuple | None = None,
        page_items: int = 256,
        run_items: int = 131_072,
    ):
        self._pages = pages
        self._page_items = page_items
        self._run_items = run_items
        self._heap: list[tuple[SortKey, int, Any]] = []
        self._arrivals = itertools.count()
        items, self._directory, self._pages_made = saved or ([], [], 0)
        for item in items:
            self.push(*item)

    def push(self, sort_key: SortKey, item: Any) -> None:
        heapq.heappush(self._heap, (sort_key, next(self._arrivals), item))

    def first(self) -> SortKey | None:
        return min(
            (queue[0][0] for queue in (self._heap, self._directory) if queue),
            default=None,
        )

    def pop(self) -> Any:
        if self._directory and self._directory[0][0] == self.first():
            page_key = heapq.heappop(self._directory)[1:]
            for item in pickle.loads(self._pages.getValue(page_key)[0]):
                self.push(*item)
            self._pages.removeKey(page_key)
        return heapq.heappop(self._heap)[2]

    def spill_if_full(self) -> None:
        if len(self._heap) >= self._run_items:
            self._spill()

    def save(self) -> tuple:
        """Return the state needed to restore the queue. A heap smaller than one page is inlined, not spilled."""
        if len(self._heap) >= self._page_items:
            self._spill()
        return (
            [(sort_key, item) for sort_key, _, item in sorted(self._heap)],
            self._directory,
            self._pages_made,
        )

    def _spill(self) -> None:
        sorted_run, self._heap = sorted(self._heap), []
        for start in range(0, len(sorted_run), self._page_items):
            page = [
                (sort_key, item)
                for sort_key, _, item in sorted_run[start : start + self._page_items]
            ]
            self._pages.updateValue((self._pages_made,), (pickle.dumps(page),))
            heapq.heappush(self._directory, (page[0][0], self._pages_made))
            self._pages_made += 1
