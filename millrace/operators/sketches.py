"""Fixed-size probabilistic sketches, represented as DataFrames so that they can be stored, merged and joined."""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_or, broadcast, coalesce, count, expr, lit

from millrace.functions.columns import named

_MAX_BROADCAST_COUNTERS = 2_000_000


@dataclass(frozen=True)
class CountMinSketch:
    """A count-min sketch (Cormode and Muthukrishnan, 2005) stored as rows of `counter` and `hits`."""

    width: int
    depth: int

    @classmethod
    def sized_for(cls, relative_error: float, confidence: float) -> CountMinSketch:
        """Size a sketch to overestimate by at most `relative_error` of the row count, with probability `confidence`."""
        return cls(
            math.ceil(math.e / relative_error), math.ceil(-math.log(1 - confidence))
        )

    def _counters(self, item_col: str) -> Column:
        indices = (
            f"{row * self.width} + pmod(xxhash64({row}, {item_col}), {self.width})"
            for row in range(self.depth)
        )
        return expr(f"explode(array({', '.join(indices)}))").alias("counter")

    def build(self, rows: DataFrame, item_col: str) -> DataFrame:
        """Build a sketch of `item_col`. Sketches of the same size can be merged by summing `hits` per `counter`."""
        return (
            rows.select(self._counters(item_col))
            .groupBy("counter")
            .agg(count("*").alias("hits"))
        )

    def estimate(
        self, sketch_df: DataFrame, items_df: DataFrame, item_col: str
    ) -> DataFrame:
        """Return the `estimated_count` of each distinct item. Counts are never underestimated."""
        if self.width * self.depth <= _MAX_BROADCAST_COUNTERS:
            sketch_df = broadcast(sketch_df)
        counters_df = (
            items_df.select(item_col)
            .distinct()
            .select(item_col, self._counters(item_col))
            .join(sketch_df, "counter", "left")
        )
        return counters_df.groupBy(item_col).agg(
            F.min(coalesce("hits", lit(0))).alias("estimated_count")
        )


_WORD_COLUMNS = [f"word_{index}" for index in range(8)]


@dataclass(frozen=True)
class BloomFilter:
    """A blocked Bloom filter (Putze, Sanders and Singler, 2007) with one row per block of eight words.

    Each item sets one bit in every word of its block, so a lookup is a single equi-join and the filter does not
    need to fit in one executor's memory.
    """

    blocks: int

    @classmethod
    def sized_for(cls, expected_items: int, error_rate: float) -> BloomFilter:
        if not 0 < error_rate < 1:
            raise ValueError("the error rate must lie between 0 and 1")
        items_per_block = 256.0
        while _false_positive_rate(items_per_block) > error_rate:
            items_per_block *= 0.97
        return cls(max(1, math.ceil(expected_items / items_per_block)))

    def _block(self, item_col: str) -> str:
        return f"pmod(xxhash64({item_col}), {self.blocks}) AS block"

    @staticmethod
    def _bits(item_col: str) -> list[str]:
        return [
            f"shiftleft(1L, int(shiftright(xxhash64(1, {item_col}), {6 * n}) & 63))"
            for n in range(len(_WORD_COLUMNS))
        ]

    def entries(self, rows: DataFrame, item_col: str) -> DataFrame:
        """Return the bits set by each row. Aggregate them per `block` with `merge()` to build the filter."""
        return rows.selectExpr(
            self._block(item_col),
            *[
                f"{bit} AS {word}"
                for bit, word in zip(self._bits(item_col), _WORD_COLUMNS)
            ],
        )

    @staticmethod
    def merge() -> dict[str, Column]:
        return {word: bit_or(word) for word in _WORD_COLUMNS}

    def of(self, rows: DataFrame, item_col: str) -> DataFrame:
        """Build a filter containing the items in `rows`."""
        return self.entries(rows, item_col).groupBy("block").agg(*named(self.merge()))

    def unseen(self, rows: DataFrame, item_col: str, filter_df: DataFrame) -> DataFrame:
        """Return the rows whose item is definitely not in the Bloom filter `filter_df`."""
        any_bit_unset = " OR ".join(
            f"({word} & {bit}) = 0"
            for bit, word in zip(self._bits(item_col), _WORD_COLUMNS)
        )
        joined_df = rows.selectExpr("*", self._block(item_col)).join(
            filter_df, "block", "left"
        )
        return joined_df.where(f"coalesce({any_bit_unset}, true)").select(rows.columns)


def _false_positive_rate(items_per_block: float) -> float:
    """Return the false positive rate, averaged over the Poisson distribution of the number of items per block."""
    rate = 0.0
    probability = math.exp(-items_per_block)
    for item_count in range(1, int(3 * items_per_block) + 30):
        probability *= items_per_block / item_count
        rate += probability * (1 - (63 / 64) ** item_count) ** len(_WORD_COLUMNS)
    return rate
