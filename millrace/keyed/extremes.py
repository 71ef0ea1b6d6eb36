"""Incremental min and max per group over rows that can be updated, moved between groups or deleted.

Retracting a min or max requires the next value, so all values are kept in a sorted multiset per group. Aggregation
has two stages. The first hash-partitions rows into shards by ID and emits only when a shard's min or max for a group
changes. The second stores only those partial results. This spreads a heavily skewed group across all shards.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections.abc import Iterable, Iterator
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, pmod, xxhash64

from millrace.functions.columns import not_null
from millrace.keyed.on_streams import Writer, process_stream
from millrace.keyed.on_tables import process_table
from millrace.keyed.process import Context, KeyedProcess
from millrace.keyed.state import MapStateDescriptor
from millrace.streaming.run import Run


def compute_min_max_changes(changes: DataFrame, shards: int = 256) -> DataFrame:
    """Return a row (`arrival`, `sequence`, `group`, `least`, `greatest`) for each change to a group's min or max.

    Each input change has the columns `id`, `sequence`, `arrival`, `group` and `value`, and sets the group and value
    for that ID; if either is null, the row is retracted. Changes are applied in order of `arrival`, then `sequence`.
    A change is ignored unless its sequence exceeds all earlier ones for its ID. Changes with equal sequences
    must be exact duplicates. The min and max are null once a group is empty.
    """
    sharded, shard_stage, global_stage = _build_min_max_stages(changes, shards)
    return process_table(process_table(sharded, shard_stage), global_stage)


def stream_min_max_changes(
    run: Run, changes: DataFrame, write: Writer, shards: int = 256
) -> None:
    """Compute min/max changes on a stream, passing each micro-batch to `write`. `shards` is fixed on the first run."""
    sharded, *stages = _build_min_max_stages(changes, shards)
    process_stream(run, sharded, stages, write, arrives_in_order=True)


class Multiset:
    """One group's values and their counts, in sorted pages. An update reads and writes only its value's page.

    A group with multiple pages also has a directory of page IDs and the lower bound of each page after the first.
    """

    def __init__(self, context: Context, group: Any, page_values: int = 128):
        self._pages = context["pages"]
        self._directories = context["directories"]
        self._group = group
        self._page_values = page_values
        self._numbers, self._bounds = self._directories.get(group, ([0], []))

    @staticmethod
    def declare(group_type: str, value_type: str) -> dict[str, MapStateDescriptor]:
        page_schema = (
            f"struct<distinct_values: array<{value_type}>, counts: array<bigint>>"
        )
        return {
            "pages": MapStateDescriptor(
                f"struct<owner: {group_type}, number: bigint>", page_schema
            ),
            "directories": MapStateDescriptor(
                group_type,
                f"struct<numbers: array<bigint>, bounds: array<{value_type}>>",
            ),
        }

    def extremes(self) -> list:
        """Return `[min, max]`, or an empty list if there are no values."""
        first_page_values = self._page(0)[0]
        last_page_values = self._page(-1)[0]
        return first_page_values[:1] + last_page_values[-1:]

    def exchange(self, retracted: Iterable, added: Iterable) -> tuple[list, list]:
        """Apply additions and retractions, and return `[min, max]` before and after the update."""
        old_min_max = self.extremes()
        for delta, values in ((1, added), (-1, retracted)):
            for value in values:
                self._count(value, delta)
        return old_min_max, self.extremes()

    def _page(self, page_index: int) -> tuple[list, list]:
        return self._pages.get((self._group, self._numbers[page_index]), ([], []))

    def _count(self, value: Any, delta: int) -> None:
        page_index = bisect_right(self._bounds, value)
        (values, counts), page_key = self._page(page_index), (
            self._group,
            self._numbers[page_index],
        )
        value_index = bisect_left(values, value)
        if values[value_index : value_index + 1] != [value]:
            values.insert(value_index, value)
            counts.insert(value_index, 0)
        counts[value_index] += delta
        if not counts[value_index]:
            del values[value_index], counts[value_index]
        if len(values) > self._page_values:
            mid = len(values) // 2
            self._numbers.insert(page_index + 1, max(self._numbers) + 1)
            self._bounds.insert(page_index, values[mid])
            self._pages.put(
                (self._group, self._numbers[page_index + 1]),
                (values[mid:], counts[mid:]),
            )
            del values[mid:], counts[mid:]
            self._save_directory()
        if values:
            self._pages.put(page_key, (values, counts))
        else:
            self._pages.remove(page_key)
            del (
                self._numbers[page_index],
                self._bounds[max(page_index - 1, 0) : max(page_index, 1)],
            )
            self._save_directory()

    def _save_directory(self) -> None:
        self._numbers = self._numbers or [0]
        if self._numbers == [0]:
            self._directories.remove(self._group)
        else:
            self._directories.put(self._group, (self._numbers, self._bounds))


class _ShardMinMax(KeyedProcess):
    keys, order = ["shard"], ["arrival", "sequence"]

    def __init__(self, types: dict[str, str]):
        schema = "struct<sequence: {sequence}, owner: {group}, value: {value}>".format(
            **types
        )
        self.state = {
            "rows": MapStateDescriptor(types["id"], schema),
            **Multiset.declare(types["group"], types["value"]),
        }
        self.returns = """arrival timestamp_ntz, sequence {sequence}, `group` {group},
            withdrawn array<{value}>, added array<{value}>""".format(**types)

    def on_row(self, row: Any, context: Context) -> Iterator[tuple]:
        last_sequence, old_group, old_value = context["rows"].get(
            row.id, (None, None, None)
        )
        if last_sequence is not None and row.sequence <= last_sequence:
            return
        new_group = None if row.value is None else row.group
        context["rows"].put(row.id, (row.sequence, new_group, row.value))
        for group in {old_group, new_group} - {None}:
            retracted = [old_value] * (group == old_group)
            added = [row.value] * (group == new_group)
            old_min_max, new_min_max = Multiset(context, group).exchange(
                retracted, added
            )
            if new_min_max != old_min_max:
                yield row.arrival, row.sequence, group, old_min_max, new_min_max


class _GlobalMinMax(KeyedProcess):
    keys, order = ["group"], ["arrival", "sequence"]

    def __init__(self, types: dict[str, str]):
        self.state = Multiset.declare(types["group"], types["value"])
        self.returns = """arrival timestamp_ntz, sequence {sequence}, `group` {group},
            least {value}, greatest {value}""".format(**types)

    def on_row(self, row: Any, context: Context) -> Iterator[tuple]:
        old_min_max, new_min_max = Multiset(context, row.group).exchange(
            row.withdrawn, row.added
        )
        if new_min_max != old_min_max:
            yield row.arrival, row.sequence, row.group, *(new_min_max or [None, None])


def _build_min_max_stages(
    changes: DataFrame, shards: int
) -> tuple[DataFrame, KeyedProcess, KeyedProcess]:
    changes = changes.select("id", "sequence", "arrival", "group", "value").where(
        not_null("id", "sequence")
    )
    sharded = changes.withColumn("shard", pmod(xxhash64("id"), lit(shards)))
    types = dict(changes.dtypes)
    return sharded, _ShardMinMax(types), _GlobalMinMax(types)
