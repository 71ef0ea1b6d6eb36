"""Temporal joins: as-of joins, band joins, dynamic rule matching and one-to-one pairing with a timeout."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    greatest,
    inline,
    lit,
    pmod,
    sort_array,
    struct,
    when,
)

from millrace.functions.columns import not_null, quoted
from millrace.functions.times import MICROSECOND, floor_time
from millrace.operators.skew import (
    broadcast_if_small,
    assign_tiles,
    estimated_bytes,
    grid_size,
    join_on_keys,
    lookup_join,
    row_hash,
)
from millrace.operators.timeline import Timeline, with_count_at_most
from millrace.session import materialize

LOT = "lot"

_MIN_PAGE_SIZE = 1023
_SIZE_RATIO_THRESHOLD = 10
_MAX_TASKS_PER_CORE = 8
_MAX_BROADCAST_SPECIAL_KEY_ROWS = 100_000
_MAX_INLINE_VERSIONS = 31
# A task can sort this many narrow pairs in memory.
_PAIRS_PER_TASK = 2_000_000
_PAIRS_PER_LOT = 200_000


def as_of_join(
    facts_df: DataFrame,
    versions_df: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    *,
    time: str = "event_time",
    version_time: str = "update_time",
    tiebreak: str | None = "version_id",
    deleted: str | None = "is_deleted",
    how: str = "left",
    page_size: int | None = None,
) -> DataFrame:
    """Add `columns` from the version of each fact's key that was effective at the fact's `time`.

    The effective version has the latest `version_time` at or before `time`, with ties going to the highest
    `tiebreak`. A fact with no such version, or whose version is `deleted`, gets nulls or, in an inner join,
    is dropped. The facts may be a stream. To join many batches with the same versions, use `PackedVersions`.
    """
    versions_bytes = estimated_bytes(versions_df.select(*keys, version_time, *columns))
    if (
        not facts_df.isStreaming
        and versions_bytes > _SIZE_RATIO_THRESHOLD * estimated_bytes(facts_df)
    ):
        # A micro-batch references few of a large dimension's keys, so filter out the rest before packing.
        versions_df = versions_df.join(
            facts_df.select(*keys).distinct(), list(keys), "left_semi"
        )
    pack_options = {
        "version_time": version_time,
        "tiebreak": tiebreak,
        "deleted": deleted,
        "page_size": page_size,
    }
    return PackedVersions.of(versions_df, keys, columns, **pack_options).join(
        facts_df, time, how
    )


class _SpecialKeyLookup:
    """Lookup table for keys that need special handling. Broadcast when it has few rows, to avoid shuffling facts."""

    def __init__(self, rows: DataFrame):
        self._rows = materialize(rows)
        self._are_few = self._rows.count() <= _MAX_BROADCAST_SPECIAL_KEY_ROWS

    def look_up(self, facts_df: DataFrame, keys: Sequence[str], how: str) -> DataFrame:
        if self._are_few:
            return join_on_keys(facts_df, broadcast(self._rows), keys, how)
        return lookup_join(facts_df, self._rows, keys, how)


@dataclass(frozen=True)
class PackedVersions:
    """A version history prepared for as-of joins. See `as_of_join` for the arguments.

    Each key's versions are sorted and packed into pages. A fact is equi-joined with one page and its version
    is found by binary search, so facts are neither sorted by time nor duplicated. If a key has several
    pages, the right one is found first by binary search over the `directory` of page start times.
    """

    keys: Sequence[str]
    pages: DataFrame
    directory: _SpecialKeyLookup | None
    longest: int
    page_size: int

    @classmethod
    def of(
        cls,
        versions_df: DataFrame,
        keys: Sequence[str],
        columns: Sequence[str],
        *,
        version_time: str = "update_time",
        tiebreak: str | None = "version_id",
        deleted: str | None = "is_deleted",
        page_size: int | None = None,
    ) -> PackedVersions:
        payload = when(~col(deleted) if deleted else lit(True), struct(*columns))
        entries_df = versions_df.where(not_null(*keys, version_time)).select(
            *keys,
            col(version_time).alias("_at"),
            expr(tiebreak or "0").alias("_tie"),
            payload.alias("_row"),
        )
        max_versions = (
            entries_df.groupBy(*keys).count().agg(F.max("count")).first()[0] or 1
        )
        page_size = page_size or max(_MIN_PAGE_SIZE, math.isqrt(max_versions))
        page_keys, directory = list(keys), None
        if max_versions > page_size:
            numbered_df = (
                Timeline.of(entries_df, keys, ["_at", "_tie"], distinct=True)
                .number("_page")
                .rows
            )
            entries_df = materialize(
                numbered_df.withColumn(
                    "_page", expr(f"int((_page - 1) div {page_size} + 1)")
                )
            )
            page_starts_df = entries_df.groupBy(*keys, "_page").agg(
                F.min("_at").alias("_at")
            )
            page_starts_df = page_starts_df.groupBy(*keys).agg(
                sort_array(collect_list("_at")).alias("_starts")
            )
            directory = _SpecialKeyLookup(page_starts_df.where("size(_starts) > 1"))
            page_keys.append("_page")
        pages_df = entries_df.groupBy(*page_keys).agg(
            sort_array(collect_list(struct("_at", "_tie", "_row"))).alias("_all")
        )
        pages_df = pages_df.selectExpr(
            *page_keys, "_all._at AS _times", "_all._row AS _rows"
        )
        return cls(keys, pages_df, directory, max_versions, page_size)

    def stored(self) -> PackedVersions:
        """Return a copy with its pages materialized in shared storage, so they are computed only once."""
        return replace(self, pages=materialize(self.pages))

    def join(
        self, facts_df: DataFrame, time: str = "event_time", how: str = "left"
    ) -> DataFrame:
        if how not in ("left", "inner"):
            raise ValueError("an as-of join is 'left' or 'inner'")
        joined_df, page_keys = facts_df, list(self.keys)
        if self.directory is not None:
            joined_df = self.directory.look_up(facts_df, self.keys, "left")
            max_pages = self.longest // self.page_size + 1
            joined_df = with_count_at_most(
                joined_df, "_page", "_starts", col(time), max_pages
            ).drop("_starts")
            joined_df = joined_df.withColumn("_page", greatest("_page", lit(1)))
            page_keys.append("_page")
        joined_df = lookup_join(joined_df, self.pages, page_keys, how)
        return _select_effective_version(
            joined_df, facts_df.columns, time, min(self.longest, self.page_size), how
        )


def _select_effective_version(
    paged_df: DataFrame,
    passthrough_cols: Sequence[str],
    time: str,
    longest: int,
    how: str,
) -> DataFrame:
    """Select each row's `passthrough_cols` and the columns of the version in its page effective at `time`."""
    indexed_df = with_count_at_most(paged_df, "_count", "_times", col(time), longest)
    # Use a generator to drop facts without a version; a filter would be pushed down into every step of the search.
    generator = "inline" if how == "inner" else "inline_outer"
    effective_df = indexed_df.withColumn("_row", expr("get(_rows, _count - 1)"))
    return effective_df.selectExpr(
        *map(quoted, passthrough_cols),
        f"{generator}(if(_row IS NULL, NULL, array(_row)))",
    )


def linked_as_of_join(
    facts_df: DataFrame,
    links_df: DataFrame,
    versions_df: DataFrame,
    key: str,
    target: str,
    columns: Sequence[str],
    *,
    time: str = "event_time",
) -> DataFrame:
    """Join each fact to the few links for its `key`, and add `columns` as an inner `as_of_join` on `target` would.

    A link's `target` references `key` in `versions_df`. The pairs far outnumber the facts, so the fan-out happens after
    the last shuffle: each fact is joined with one array of links, each with its target's history inlined. Only pairs
    whose target has a long history are looked up individually.

    The result adds the salt column `lot`, shared by all pairs of a fact, and is partitioned by `key` and `lot`.
    A window or grouping that includes both needs no shuffle. Facts and links are read several times.
    """
    fact_stats_df = materialize(
        facts_df.groupBy(key).agg(
            count("*").alias("_facts"), F.min(time).alias("_since")
        )
    )
    fact_count = fact_stats_df.agg(F.sum("_facts")).first()[0] or 0
    link_count, max_fan_out = (
        links_df.groupBy(key).count().agg(F.sum("count"), F.max("count")).first()
    )
    estimated_pairs = fact_count * (max_fan_out or 0) + (link_count or 0)
    num_partitions = max(
        facts_df.sparkSession.sparkContext.defaultParallelism,
        math.ceil(estimated_pairs / _PAIRS_PER_TASK),
    )
    num_salts = ceil(col("_facts") * (max_fan_out or 0) / _PAIRS_PER_LOT).alias("_lots")
    hot_keys_df = broadcast_if_small(
        fact_stats_df.select(key, num_salts).where("_lots > 1")
    )

    history_df = versions_df.withColumnRenamed(key, target)
    hot_targets_df = (
        history_df.groupBy(target)
        .count()
        .where(col("count") > _MAX_INLINE_VERSIONS)
        .select(target)
    )
    hot_targets_df = broadcast_if_small(materialize(hot_targets_df))
    link_cols = [name for name in links_df.columns if name != key]

    pages_df = PackedVersions.of(
        history_df.join(hot_targets_df, target, "left_anti"), [target], columns
    ).pages
    # Prune versions that were superseded before the earliest fact.
    start_index_sql = "greatest(size(filter(_times, start -> start <= _since)), 1)"
    pages_df = pages_df.crossJoin(
        broadcast(fact_stats_df.agg(F.min("_since").alias("_since")))
    ).select(
        target,
        *[
            F.slice(name, expr(start_index_sql), _MAX_INLINE_VERSIONS).alias(name)
            for name in ("_times", "_rows")
        ],
    )
    packed_links_df = (
        lookup_join(links_df, pages_df, [target])
        .join(hot_keys_df, key, "left")
        .withColumn(LOT, expr("explode(sequence(0L, coalesce(_lots, 1) - 1))"))
        .repartition(num_partitions, key, LOT)
        .groupBy(key, LOT)
        .agg(collect_list(struct(*link_cols, "_times", "_rows")).alias("_carried"))
    )

    hot_target_pairs_df = _SpecialKeyLookup(
        links_df.where(not_null(key)).join(hot_targets_df, target, "left_semi")
    ).look_up(facts_df, [key], "inner")
    hot_target_pairs_df = as_of_join(
        hot_target_pairs_df,
        history_df.join(hot_targets_df, target, "left_semi"),
        [target],
        columns,
        time=time,
        how="inner",
    )
    resolved_link = struct(
        *link_cols, array(time).alias("_times"), array(struct(*columns)).alias("_rows")
    )
    salted_facts_df = (
        facts_df.unionByName(
            hot_target_pairs_df.select(
                *facts_df.columns, array(resolved_link).alias("_looked_up")
            ),
            allowMissingColumns=True,
        )
        .join(hot_keys_df, key, "left")
        .withColumn(LOT, pmod(row_hash(facts_df), coalesce("_lots", lit(1))))
        .repartition(num_partitions, key, LOT)
    )
    pairs_df = salted_facts_df.join(packed_links_df, [key, LOT], "left").select(
        *facts_df.columns, LOT, inline(coalesce("_looked_up", "_carried"))
    )
    return _select_effective_version(
        pairs_df,
        [*facts_df.columns, LOT, *link_cols],
        time,
        _MAX_INLINE_VERSIONS,
        "inner",
    )


def band_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    *,
    left_time: str,
    right_time: str,
    lower: timedelta,
    upper: timedelta,
    tile_rows: int = 1_000,
) -> DataFrame:
    """Join rows with equal `keys` where `right_time - left_time` is between `lower` and `upper`, inclusive.

    Time buckets as wide as the band are part of the join key, so only rows close in time are
    compared. A bucket with more than `tile_rows` rows on either side is further split into tiles. Apart from
    the keys, the two sides need different column names. Streams use Spark's built-in interval join,
    which evicts state based on the watermarks of the two time columns.
    """
    if upper < lower:
        raise ValueError("the band is empty")
    in_band = col(right_time).between(col(left_time) + lower, col(left_time) + upper)
    bucket_width = max(upper - lower, MICROSECOND)
    first_bucket = floor_time(col(left_time) + lower, bucket_width)
    left = left.withColumn(
        "_slot", explode(array(first_bucket, first_bucket + bucket_width))
    )
    right = right.withColumn("_slot", floor_time(right_time, bucket_width))
    join_keys = [*keys, "_slot"]
    if not (left.isStreaming or right.isStreaming):
        left, right, join_keys = _tile_join_inputs(
            left.where(not_null(*join_keys)),
            right.where(not_null(*join_keys)),
            join_keys,
            tile_rows,
        )
    return left.join(right, join_keys).where(in_band).drop("_slot", "_x", "_y")


def _tile_join_inputs(
    left: DataFrame, right: DataFrame, on: list[str], tile_rows: int
) -> tuple[DataFrame, DataFrame, list[str]]:
    """Return the inputs and keys of an equivalent join, with partitions sized by output pairs, not input rows."""
    union_df = left.selectExpr(*on, "true AS _is_left").unionByName(
        right.selectExpr(*on, "false AS _is_left")
    )
    counts_df = union_df.groupBy(*on).agg(
        expr("count_if(_is_left) AS _lefts"), expr("count_if(NOT _is_left) AS _rights")
    )
    counts_df = counts_df.where("_lefts > 0 AND _rights > 0")
    pair_count, max_key_rows = counts_df.selectExpr(
        "sum(double(_lefts) * _rights)", "max(greatest(_lefts, _rights))"
    ).first()
    if (max_key_rows or 0) > tile_rows:
        hot_keys_df = counts_df.where(greatest("_lefts", "_rights") > tile_rows)
        grid_df = materialize(
            hot_keys_df.select(*on, *grid_size("_lefts", "_rights", tile_rows))
        )
        left, right = assign_tiles(
            left.join(grid_df, on, "left"), right.join(grid_df, on, "left")
        )
        on = [*on, "_x", "_y"]
    if (num_partitions := math.ceil((pair_count or 0) / tile_rows**2)) > 1:
        num_cores = left.sparkSession.sparkContext.defaultParallelism
        left = left.repartition(
            min(num_partitions, _MAX_TASKS_PER_CORE * num_cores), *on
        )
    return left, right, on


def match_rules(
    events: DataFrame, rules: DataFrame, match_cols: Sequence[str], condition: Column
) -> DataFrame:
    """Join each event to every rule that it satisfies.

    A rule's value in each of `match_cols` must equal the event's or be null, which acts as a wildcard.
    Each event is looked up under all combinations of its own values and wildcards, so it is never compared
    with rules that those columns exclude. `condition` filters the remaining candidates.
    """
    lookup_cols = {name: f"_wanted_{name}" for name in match_cols}
    for name, lookup_col in lookup_cols.items():
        events = events.withColumn(
            lookup_col, explode(array_distinct(array(name, lit(None))))
        )
    candidates_df = join_on_keys(
        events,
        broadcast_if_small(rules.withColumnsRenamed(lookup_cols)),
        [*lookup_cols.values()],
    )
    return candidates_df.where(condition).drop(*lookup_cols.values())


def pair_with_timeout(
    timeline: Timeline, side: str, time: str, timeout: timedelta
) -> DataFrame:
    """Pair rows from two sides one-to-one, in timeline order.

    A row is paired with the pending row from the other `side`, if any. Otherwise it stays pending for up to
    `timeout`, or until a row from the same side replaces it. Returns every row that was pending, with its
    `partner` (a struct, or null) and its status in `fate`: matched, replaced or timeout.
    """
    row_struct = struct(
        *[name for name in timeline.light.columns if name not in timeline.keys]
    )
    within_timeout = col("partner")[time] <= col(time) + timeout
    is_other_side = col("partner")[side] != col(side)
    status = (
        when(within_timeout & is_other_side, "matched")
        .when(within_timeout, "replaced")
        .otherwise("timeout")
    )
    timeline = (
        timeline.following(partner=row_struct).assign(fate=status).number("_turn")
    )
    is_matched = col("fate") == "matched"
    # In a run of rows that could each pair with the next, every second row is consumed by the previous one.
    run_start = when(expr("_could_be_taken IS NOT TRUE"), col("_turn"))
    pending = (
        timeline.previous(_could_be_taken=is_matched)
        .last_known(_run=run_start)
        .where("(_turn - _run) % 2 = 0")
    )
    return pending.rows.withColumn("partner", when(is_matched, col("partner"))).drop(
        "_turn", "_could_be_taken", "_run"
    )
