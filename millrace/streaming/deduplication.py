"""Streaming deduplication with state bounded by a TTL."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, struct

from millrace.functions.times import MICROSECOND, timestamp_literal
from millrace.operators.greedy import apply_cooldown
from millrace.operators.skew import lookup_join
from millrace.operators.timeline import Timeline
from millrace.session import cached, materialize
from millrace.sources.table import Table
from millrace.streaming.arrivals import ArrivalBatch

_SWEEPS_PER_TTL = 4


class ExpiringDeduplicator:
    """Emits the first row per key, then drops duplicates until `ttl` has elapsed since the key's last emitted row.

    The first column in `order` must be the timestamp that the stream is batched by. The key and timestamp of each
    emitted row are stored in `state_table`. Expired entries are evicted periodically, so the state spans at most
    1.25 times `ttl`.
    """

    def __init__(
        self,
        state_table: Table,
        keys: Sequence[str],
        order: Sequence[str],
        ttl: timedelta,
    ):
        self._memory = state_table
        self._keys = keys
        self._order = order
        self._ttl = ttl

    def admit(
        self,
        batch: ArrivalBatch,
        persist: Callable[[DataFrame], DataFrame] = materialize,
    ) -> DataFrame:
        """Deduplicate `batch`, update the state, and return the result as materialized by `persist`."""
        df, timestamp = batch.rows, col(self._order[0])
        if (state_df := self._memory.before(batch.version)) is not None:
            has_expired = timestamp + self._ttl <= timestamp_literal(batch.since)
            expiry_df = (
                state_df.where(~has_expired)
                .groupBy(*self._keys)
                .agg((F.max(timestamp) + self._ttl).alias("_expires"))
            )
            joined_df = lookup_join(df, expiry_df, self._keys, "left")
            df = joined_df.where(
                isnull("_expires") | (timestamp >= col("_expires"))
            ).drop("_expires")

        # A key's first row suppresses duplicates within its `ttl`. Only the rare later rows need a sequential scan.
        sort_key = struct(*self._order)
        is_first = col("_is_first")
        timeline = Timeline.of(df, self._keys, self._order, distinct=True).running_min(
            _first=sort_key
        )
        is_after_ttl = timestamp >= col("_first")[self._order[0]] + self._ttl
        candidates_df = timeline.rows.withColumn(
            "_is_first", sort_key == col("_first")
        ).where(is_first | is_after_ttl)
        with cached(candidates_df.drop("_first")) as candidates_df:
            deduplicated_df = candidates_df.where(is_first)
            if candidates_df.where(~is_first).count():
                after_ttl_timeline = Timeline.of(
                    candidates_df.where(~is_first), self._keys, self._order
                )
                deduplicated_df = deduplicated_df.unionByName(
                    apply_cooldown(
                        after_ttl_timeline, self._order[0], self._ttl - MICROSECOND
                    ).rows
                )
            deduplicated_df = persist(deduplicated_df.drop("_is_first"))
        self._remember(deduplicated_df.select(*self._keys, timestamp), state_df, batch)
        return deduplicated_df

    def _remember(
        self, emitted_df: DataFrame, state_df: DataFrame | None, batch: ArrivalBatch
    ) -> None:
        is_unexpired = col(self._order[0]) + self._ttl > timestamp_literal(
            batch.reached
        )
        batch_bounds = (batch.since or batch.reached, batch.reached)
        if (
            len(
                {
                    (bound - datetime.min) * _SWEEPS_PER_TTL // self._ttl
                    for bound in batch_bounds
                }
            )
            == 1
        ):
            self._memory.append(emitted_df.where(is_unexpired), batch.version)
        else:
            self._memory.overwrite(
                emitted_df.union(state_df.select(emitted_df.columns)).where(
                    is_unexpired
                ),
                batch.version,
            )
