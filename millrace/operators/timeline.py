"""Ordered window calculations per key that stay parallel under data skew.

A window partitioned by key sends all of a key's rows to one task. A `Timeline` first samples the input
to find hot keys that are too large for that, and range-partitions each into consecutive blocks at sampled
boundaries. Other keys use plain windows. A hot key is windowed block by block, and each block receives
a one-row summary of the preceding blocks. Sampling affects only the block boundaries, never the
results.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from operator import add

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    broadcast,
    coalesce,
    col,
    desc,
    explode,
    expr,
    greatest,
    lag,
    last,
    lead,
    least,
    lit,
    max_by,
    min_by,
    struct,
    when,
    xxhash64,
)

from millrace.functions.columns import as_column, named
from millrace.operators.skew import find_hot_keys, join_on_keys
from millrace.session import materialize

BLOCK = "_block"

Value = Column | str


@dataclass(frozen=True)
class Timeline:
    """Rows partitioned by `keys` and sorted by `order`, which must break ties wherever row order matters.

    `light` holds the keys that fit in one task. `heavy` holds the hot keys, if any, with their block number
    in `_block`. Each key has at most `blocks` blocks of about `block_rows` rows.
    """

    keys: tuple[str, ...]
    order: tuple[str, ...]
    light: DataFrame
    heavy: DataFrame | None = None
    blocks: int = 1
    block_rows: int = 0

    @classmethod
    def of(
        cls,
        rows: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        *,
        distinct: bool = False,
    ) -> Timeline:
        """Build a timeline. With `distinct`, rows with equal `keys` and `order` are assumed identical and deduplicated.

        Unless the input is small, this runs one job to sample it and another to materialize any hot keys.
        """
        if not keys:
            # Use a constant that the optimizer cannot fold, so joins on it remain hash joins.
            rows = rows.withColumn("_whole", xxhash64(*order) * 0)
            keys = ["_whole"]
        keys, order = tuple(keys), tuple(order)
        hot = find_hot_keys(rows, keys, order, has_copies=distinct)
        sort_key = struct(*order)
        light = rows if hot is None else hot.attach(rows, "_blocks", "left_anti")
        if distinct:
            # Duplicates are adjacent in the sort that later windows need anyway, so this avoids an extra shuffle.
            prev_key = lag(sort_key).over(Window.partitionBy(*keys).orderBy(*order))
            light = (
                light.withColumn("_is_copy", sort_key.eqNullSafe(prev_key))
                .where("NOT _is_copy")
                .drop("_is_copy")
            )
        if hot is None:
            return cls(keys, order, light)
        heavy = hot.attach(rows, "_cuts", "inner")
        heavy = with_count_at_most(
            heavy, BLOCK, "_cuts", hot.place, hot.most_blocks
        ).drop("_cuts")
        heavy = materialize(heavy.distinct() if distinct else heavy)
        return cls(keys, order, light, heavy, hot.most_blocks, hot.block_rows)

    @property
    def rows(self) -> DataFrame:
        rows = (
            self.light
            if self.heavy is None
            else self.light.unionByName(self.heavy.drop(BLOCK))
        )
        return rows.drop("_whole")

    def apply(self, transform: Callable[[DataFrame], DataFrame]) -> Timeline:
        """Apply a row-wise transformation, which must pass through any columns it does not use."""
        heavy = None if self.heavy is None else transform(self.heavy)
        return replace(self, light=transform(self.light), heavy=heavy)

    def assign(self, **columns: Column) -> Timeline:
        return self.apply(lambda rows: rows.withColumns(columns))

    def where(self, condition: Value) -> Timeline:
        return self.apply(lambda rows: rows.where(condition))

    def drop(self, *names: str) -> Timeline:
        return self.apply(lambda rows: rows.drop(*names))

    def for_each(self, name: str, variants: Sequence[str]) -> Timeline:
        """Replicate the rows once per variant, adding the variant as a new partition key `name`."""
        replicated = self.assign(**{name: explode(lit(list(variants)))})
        return replace(replicated, keys=(*self.keys, name))

    def number(self, name: str) -> Timeline:
        """Add a 1-based row number within each key."""
        return self.running_sum(**{name: lit(1)})

    def numbered_for_export(self, name: str) -> DataFrame:
        """Return the numbered rows, clustered by key and sorted. A hot key spans consecutive partitions."""
        numbered = self.number(name)
        if numbered.heavy is not None:
            numbered = replace(
                numbered, heavy=numbered.heavy.repartitionByRange(*self.keys, name)
            )
        return numbered.apply(
            lambda rows: rows.sortWithinPartitions(*self.keys, *self.order)
        ).rows

    def running(
        self,
        aggregate: Callable[[Column], Column],
        combine: Callable[[Column, Column], Column],
        /,
        **values: Value,
    ) -> Timeline:
        """Compute a running aggregate over the current row and all preceding rows.

        `aggregate` must accept its own partial results as input, and `combine` must merge two partial results.
        """

        def window_fn(value: Column, rows: WindowSpec) -> Column:
            return aggregate(value).over(self._up_to(rows, 0))

        def merge(carry: Column, local: Column) -> Column:
            return coalesce(combine(carry, local), carry, local)

        return self._scan(
            values, window_fn, aggregate, aggregate, merge, backwards=False
        )

    def running_sum(self, **values: Value) -> Timeline:
        return self.running(F.sum, add, **values)

    def running_max(self, **values: Value) -> Timeline:
        return self.running(F.max, greatest, **values)

    def running_min(self, **values: Value) -> Timeline:
        return self.running(F.min, least, **values)

    def overall(self, **aggregates: Column) -> Timeline:
        """Add aggregates computed over all rows of each key."""
        key_window = Window.partitionBy(*self.keys)
        light = self.light.withColumns(
            {name: value.over(key_window) for name, value in aggregates.items()}
        )
        if self.heavy is None:
            return replace(self, light=light)
        totals_df = self.heavy.groupBy(*self.keys).agg(*named(aggregates))
        return replace(
            self,
            light=light,
            heavy=join_summary(self.heavy.drop(*aggregates), totals_df, self.keys),
        )

    def last_known(self, **values: Value) -> Timeline:
        """Forward fill: add the last non-null value at or before the current row."""
        return self._nearest(
            values, lambda value, rows: _last_non_null(value).over(self._up_to(rows, 0))
        )

    def next_known(self, **values: Value) -> Timeline:
        """Add the first non-null value strictly after the current row."""

        def window_fn(value: Column, rows: WindowSpec) -> Column:
            return _last_non_null(value).over(self._up_to(rows, -1, backwards=True))

        return self._nearest(values, window_fn, backwards=True)

    def previous(self, **values: Value) -> Timeline:
        """Add the value from the previous row (lag)."""
        return self._adjacent(values, lag, backwards=False)

    def following(self, **values: Value) -> Timeline:
        """Add the value from the next row (lead)."""
        return self._adjacent(values, lead, backwards=True)

    def nearby(
        self,
        before: int,
        after: int,
        build_columns: Callable[[WindowSpec], Mapping[str, Column]],
    ) -> Timeline:
        """Add window columns whose frames span at most `before` preceding and `after` following rows.

        `build_columns` receives the ordered window. The blocks of a hot key overlap enough to cover that frame.
        """
        light = self.light.withColumns(
            dict(build_columns(Window.partitionBy(*self.keys).orderBy(*self.order)))
        )
        if self.heavy is None:
            return replace(self, light=light)
        size = max(self.block_rows, before, after)
        block_ids = expr(
            f"sequence(greatest(_place - {after}, 0) div {size}, (_place + {before}) div {size})"
        )
        heavy = (
            self.number("_place")
            .heavy.withColumn("_stretch", explode(block_ids))
            .withColumns(
                dict(
                    build_columns(
                        Window.partitionBy(*self.keys, "_stretch").orderBy("_place")
                    )
                )
            )
            .where(f"_stretch = _place div {size}")
            .drop("_place", "_stretch")
        )
        return replace(self, light=light, heavy=heavy)

    def _up_to(self, rows: WindowSpec, end: int, backwards: bool = False) -> WindowSpec:
        order = map(desc if backwards else asc, self.order)
        return rows.orderBy(*order).rowsBetween(Window.unboundedPreceding, end)

    def _nearest(
        self, values: Mapping[str, Value], window_fn: Callable, backwards: bool = False
    ) -> Timeline:
        def get_boundary_value(value: Column) -> Column:
            sort_key = when(value.isNotNull(), struct(*self.order))
            return min_by(value, sort_key) if backwards else max_by(value, sort_key)

        return self._scan(
            values,
            window_fn,
            get_boundary_value,
            _last_non_null,
            lambda carry, local: coalesce(local, carry),
            backwards,
        )

    def _adjacent(
        self, values: Mapping[str, Value], shift: Callable, backwards: bool
    ) -> Timeline:
        # Wrapping in a struct distinguishes an adjacent row with null values from one in another block.
        wrapped = struct(
            *[as_column(value).alias(name) for name, value in values.items()]
        )
        shifted = self._nearest(
            {"_box": wrapped},
            lambda value, rows: shift(value).over(rows.orderBy(*self.order)),
            backwards,
        )
        return shifted.assign(**{name: col(f"_box.{name}") for name in values}).drop(
            "_box"
        )

    def _scan(
        self,
        values: Mapping[str, Value],
        window_fn: Callable[[Column, WindowSpec], Column],
        block_agg: Callable[[Column], Column],
        prefix_agg: Callable[[Column], Column],
        merge: Callable[[Column, Column], Column],
        backwards: bool,
    ) -> Timeline:
        """Run a two-level prefix scan.

        `window_fn` scans within one window partition. `block_agg` reduces a block to one value,
        `prefix_agg` combines the summaries of the blocks already scanned, and `merge` combines the two levels.
        """
        columns = {name: as_column(value) for name, value in values.items()}
        key_window = Window.partitionBy(*self.keys)
        light = self.light.withColumns(
            {name: window_fn(value, key_window) for name, value in columns.items()}
        )
        if self.heavy is None:
            return replace(self, light=light)

        block_keys = [*self.keys, BLOCK]
        carry_cols = {name: f"_carried_{name}" for name in columns}
        prior_blocks = key_window.orderBy(
            desc(BLOCK) if backwards else BLOCK
        ).rowsBetween(Window.unboundedPreceding, -1)
        summaries_df = (
            self.heavy.groupBy(*block_keys)
            .agg(
                *[
                    block_agg(value).alias(carry_cols[name])
                    for name, value in columns.items()
                ]
            )
            .withColumns(
                {
                    name: prefix_agg(col(name)).over(prior_blocks)
                    for name in carry_cols.values()
                }
            )
        )
        types = {field.name: field.dataType.simpleString() for field in light.schema}
        merged_cols = {
            name: merge(
                col(carry_cols[name]), window_fn(value, Window.partitionBy(*block_keys))
            ).cast(types[name])
            for name, value in columns.items()
        }
        heavy = join_summary(self.heavy, summaries_df, block_keys).withColumns(
            merged_cols
        )
        return replace(self, light=light, heavy=heavy.drop(*carry_cols.values()))


def join_summary(rows: DataFrame, summary: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Broadcast join a summary with at most one row per block. `find_hot_keys` bounds the number of blocks."""
    # No broadcast can reach this limit. It keeps Spark's size estimate from squaring with every timeline operation.
    return join_on_keys(rows, broadcast(materialize(summary.limit(2**30))), keys)


def with_count_at_most(
    rows: DataFrame, name: str, sorted_array: str, value: Column, max_length: int
) -> DataFrame:
    """Add the count of elements <= `value` in `sorted_array`, which has at most `max_length` elements.

    Uses a binary search, unrolled so that Spark can generate code for it.
    """
    rows = rows.withColumns({name: lit(0), "_sought": value})
    for bit in reversed(range(max_length.bit_length())):
        probe = f"{name} + {1 << bit}"
        rows = rows.withColumn(
            name,
            expr(f"if(get({sorted_array}, {probe} - 1) <= _sought, {probe}, {name})"),
        )
    return rows.drop("_sought")


def _last_non_null(value: Column) -> Column:
    return last(value, ignorenulls=True)
