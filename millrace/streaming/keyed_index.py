"""A multi-valued index in Spark's state store, for reverse foreign key lookups."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    count,
    explode,
    expr,
    isnotnull,
    pmod,
    xxhash64,
)

from millrace.operators.skew import lookup_join
from millrace.session import run_concurrently, materialize
from millrace.streaming.keyed_state import KeyedState
from millrace.streaming.merging import union_with_stored
from millrace.streaming.routing import union_all
from millrace.streaming.run import Run


class KeyedIndex:
    """An append-only index from each key to its values. Use it as a context manager to stop its queries on exit.

    A key's values are stored in immutable, numbered pages of about `page_size` values, distributed across the store.
    The cost of an append is therefore independent of the key's size, and many tasks can read a large key in parallel.
    """

    def __init__(
        self,
        run: Run,
        name: str,
        keys: Sequence[str],
        value: str,
        page_size: int = 1000,
    ):
        self._keys = list(keys)
        self._value = value
        self._page_size = page_size
        self._page_counts = KeyedState(run, f"{name}_page_counts", keys)
        self._pages = KeyedState(run, f"{name}_pages", [*keys, "_page"])

    def __enter__(self) -> KeyedIndex:
        return self

    def __exit__(self, *error) -> None:
        try:
            self._page_counts.__exit__(*error)
        finally:
            self._pages.__exit__(*error)

    def exchange(
        self, entries_df: DataFrame, lookup_df: DataFrame, version: int
    ) -> DataFrame:
        """Add `entries_df` to the index, and return the entries stored before `version` for the keys in `lookup_df`.

        Call once per version; replaying a version adds nothing and returns the same result. Null keys are supported,
        but null values are dropped. Values are not deduplicated.
        """
        keys = self._keys
        entries_df = entries_df.select(*keys, self._value).where(isnotnull(self._value))
        batch_keys_df = union_all(
            entries_df.selectExpr(*keys, "1 AS _added"),
            lookup_df.selectExpr(*keys, "true AS _asked"),
        )
        by_key = union_with_stored(
            self._page_counts, batch_keys_df.withColumn("_pages", expr("0L")), version
        ).groupBy(*keys)
        new_page_count = ceil(count("_added") / self._page_size).alias("_new")
        counts_df = materialize(
            by_key.agg(
                F.max("_pages").alias("_old"),
                new_page_count,
                F.max("_asked").alias("_asked"),
            )
        )

        page_keys_df = counts_df.where("_asked AND _old > 0").selectExpr(
            *keys, "explode(sequence(0L, _old - 1)) AS _page"
        )
        stored_pages_df = self._pages.look_up(page_keys_df, version)

        changed_counts_df = counts_df.where("_new > 0")
        page = (col("_old") + pmod(xxhash64(self._value), "_new")).alias("_page")
        new_pages_df = (
            lookup_join(entries_df, changed_counts_df, keys)
            .groupBy(*keys, page)
            .agg(collect_list(self._value).alias("_values"))
        )
        run_concurrently(
            lambda: self._pages.upsert(new_pages_df, version),
            lambda: self._page_counts.upsert(
                changed_counts_df.selectExpr(*keys, "_old + _new AS _pages"), version
            ),
        )
        return (
            entries_df.limit(0)
            if stored_pages_df is None
            else stored_pages_df.select(*keys, explode("_values").alias(self._value))
        )
