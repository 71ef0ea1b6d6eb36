"""Forward search from every row of a timeline, and selection of non-overlapping matches.

Each key's rows are numbered and split into pages that fit in a Python worker. A search first scans its starting page.
If unresolved, it continues over one-row summaries of the later pages and finishes in just one of those pages.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, expr, lit, row_number, struct

from millrace.operators.greedy import select_non_overlapping
from millrace.operators.skew import get_min_block_rows
from millrace.operators.timeline import Timeline
from millrace.session import materialize

KEY, PAGE = "_key", "_page_number"


@dataclass(frozen=True)
class Pages:
    """A timeline's `rows`, materialized with a 1-based `position`, a 0-based page number and a struct of the keys."""

    rows: DataFrame
    time: str

    @classmethod
    def of(cls, timeline: Timeline) -> Pages:
        """Paginate a timeline. Pages per key are capped near the page size, so a key's summaries also fit one task."""
        page_size = max(
            get_min_block_rows(timeline.light.sparkSession),
            math.isqrt(timeline.blocks * timeline.block_rows),
        )
        numbered_df = timeline.number("position").rows
        key = struct(
            lit(0), *[name for name in timeline.keys if name in numbered_df.columns]
        )
        page = expr(f"int((position - 1) div {page_size})")
        return cls(
            materialize(numbered_df.withColumns({KEY: key, PAGE: page})),
            timeline.order[0],
        )


@dataclass(frozen=True)
class Spans:
    """Search results. `found` holds the key, start `position` and `match_end` of each match."""

    pages: Pages
    found: DataFrame

    def overlapping(self) -> DataFrame:
        """Return the first row of every match, with its `position` and the last row's position as `match_end`."""
        return self.pages.rows.join(self.found, [KEY, "position"]).drop(KEY, PAGE)

    def disjoint(self) -> Timeline:
        """Greedily select non-overlapping matches, earliest first, and return all of their rows.

        Each row has its `position`, plus its match's first and last positions as `match_start` and `match_end`.
        Group by the keys and `match_start` to aggregate over a match of any length.
        """
        starts = Timeline.of(self.found, [KEY], ["position"])
        selected_df = (
            select_non_overlapping(starts, col("position"), col("match_end"))
            .where("picked")
            .rows
        )
        markers_df = selected_df.selectExpr(
            KEY, "position", "struct(position AS match_start, match_end) AS _match"
        )
        merged_df = self.pages.rows.withColumn("_is_row", lit(True)).unionByName(
            materialize(markers_df), True
        )
        filled = Timeline.of(merged_df, [KEY], ["position", "_is_row"]).last_known(
            _match="_match"
        )
        matched = filled.where("_is_row AND position <= _match.match_end")
        return matched.apply(lambda df: df.select("*", "_match.*").drop("_match"))


def map_pages(
    df: DataFrame,
    search: Callable[[pa.RecordBatch, np.ndarray], pa.RecordBatch],
    added_ddl: str,
) -> DataFrame:
    """Append the columns in `added_ddl`, which `search` computes from a sorted batch of whole pages and page offsets."""

    def search_batch(pages: pa.RecordBatch) -> pa.RecordBatch:
        offsets = np.append(
            np.flatnonzero(pages["_opens"].to_numpy(zero_copy_only=False)), len(pages)
        )
        added = search(pages, offsets)
        return pa.record_batch(
            [*pages.columns, *added.columns],
            names=[*pages.schema.names, *added.schema.names],
        )

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer = []
        for batch in batches:
            last_page_start = np.flatnonzero(
                batch["_opens"].to_numpy(zero_copy_only=False)
            )[-1:].tolist()
            if last_page_start and (buffer or last_page_start[0]):
                yield search_batch(
                    _concat_batches([*buffer, batch[: last_page_start[0]]])
                )
                buffer, batch = [], batch[last_page_start[0] :]
            buffer.append(batch)
        if buffer:
            yield search_batch(_concat_batches(buffer))

    is_page_start = (
        row_number().over(Window.partitionBy(KEY, PAGE).orderBy("position")) == 1
    )
    sorted_df = df.withColumn("_opens", is_page_start).sortWithinPartitions(
        KEY, PAGE, "position"
    )
    return sorted_df.mapInArrow(
        process_partition, f"{sorted_df.schema.toNullable().toDDL()}, {added_ddl}"
    ).drop("_opens")


def _concat_batches(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
    return pa.Table.from_batches(batches).combine_chunks().to_batches()[0]
