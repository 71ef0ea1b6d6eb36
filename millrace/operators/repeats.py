"""Matching of quantified patterns, such as `A+ B*? C`, over consecutive rows with regular expression semantics.

There is no backtracking. Parts are resolved in reverse order, using a window to find, for each row, where the part
can end so that the remaining parts match. The cost is therefore linear regardless of run length.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnotnull, isnull, lit, struct, when

from millrace.operators.joins import as_of_join
from millrace.operators.skew import lookup_join
from millrace.operators.timeline import Timeline
from millrace.session import materialize


@dataclass(frozen=True)
class Repeat:
    """A pattern part that matches consecutive rows satisfying `condition`.

    `least` is the minimum row count, and `single` caps the count at one. The part consumes as many rows as possible
    while still letting the pattern match, or as few as possible if `reluctant`.
    """

    name: str
    condition: Column
    least: int = 1
    single: bool = False
    reluctant: bool = False


def match_runs(
    timeline: Timeline,
    parts: Sequence[Repeat],
    columns: Sequence[str],
    within: timedelta | None = None,
) -> Timeline:
    """Return every row that starts a contiguous match of `parts`, spanning at most `within` if given.

    Adds `position` and one struct column per part, holding its row `count` and its `first` and `last` rows (their
    position, time and `columns`; null if it matched no rows). The time is the timeline's first ordering column.
    Matches may overlap; use `select_non_overlapping` to apply a skip rule.
    """
    if not any(part.least for part in parts) or any(
        part.least < 0 or part.single and part.least > 1 for part in parts
    ):
        raise ValueError(
            "a pattern must take at least one row, and each part a possible number of them"
        )
    row = struct(*dict.fromkeys(["position", timeline.order[0], *columns]))
    timeline = timeline.number("position")
    output_cols = timeline.light.columns
    for index in reversed(range(len(parts))):
        timeline = _extend_match(
            timeline, parts[index], parts[index + 1 :], row, shortest=within is not None
        )
    if within is not None:
        return _fit_matches_to_window(timeline, parts, row, output_cols, within)
    matches = timeline.where("_match IS NOT NULL").assign(
        **{part.name: col("_match")[part.name] for part in parts}
    )
    return matches.drop(
        *[name for name in timeline.light.columns if name not in output_cols]
    )


def _matched_range(first: Column, last: Column) -> Column:
    count = coalesce(last["position"] - first["position"] + 1, lit(0))
    return struct(
        count.alias("count"),
        when(last.isNotNull(), first).alias("first"),
        last.alias("last"),
    )


def _extend_match(
    timeline: Timeline,
    part: Repeat,
    suffix: Sequence[Repeat],
    row: Column,
    shortest: bool,
) -> Timeline:
    """Prepend `part` to `_match`, the preferred (or `shortest`) match of the `suffix` parts starting at each row.

    An exit is a row where `part` can end, paired with the suffix match that follows it. Each row also records its own
    exit and the nearest and farthest exits reachable from it.
    """
    null_row = when(lit(False), row)
    is_match = part.condition.eqNullSafe(True)
    empty_match = struct(
        *[_matched_range(null_row, null_row).alias(p.name) for p in suffix],
        null_row.alias("_end"),
    )
    if suffix:
        timeline = timeline.next_known(_next=struct("_match"))
        match_at_end = when(
            isnull("_next") & lit(not any(p.least for p in suffix)), empty_match
        )
        suffix_at_next = coalesce("_next._match", match_at_end)
        suffix_at_current = col("_match")
    else:
        suffix_at_next = suffix_at_current = empty_match
    timeline = timeline.assign(
        _exit=when(
            is_match & suffix_at_next.isNotNull(),
            struct(row.alias("last"), suffix_at_next.alias("rest")),
        )
    )
    nearest = farthest = col("_exit")
    if not part.single:
        timeline = timeline.next_known(
            _ahead=when(~is_match | isnotnull("_exit"), struct("_exit"))
        )
        nearest = when(is_match, coalesce("_exit", "_ahead._exit"))
        for _ in range(part.least - 1):
            timeline = timeline.next_known(_on=struct(nearest.alias("near")))
            nearest = when(is_match, col("_on.near"))
        final_exit = when(isnull("_ahead._exit"), col("_exit"))
        timeline = timeline.next_known(_far=final_exit)
        farthest = when(nearest.isNotNull(), coalesce(final_exit, "_far"))

    def build_match(last: Column, rest: Column) -> Column:
        fields = [rest[p.name].alias(p.name) for p in suffix]
        return struct(
            _matched_range(row, last).alias(part.name),
            *fields,
            coalesce(rest["_end"], last).alias("_end"),
        )

    prefer_shortest = shortest or part.reluctant
    can_skip = suffix_at_current.isNotNull() & lit(part.least == 0)
    timeline = timeline.assign(_chosen=nearest if prefer_shortest else farthest)
    with_part = when(
        isnotnull("_chosen"), build_match(col("_chosen.last"), col("_chosen.rest"))
    )
    without_part = when(can_skip, build_match(null_row, suffix_at_current))
    options = struct(
        nearest["last"].alias("near"),
        farthest["last"].alias("far"),
        can_skip.alias("can_skip"),
        coalesce("_exit.rest._end", "_exit.last").alias("end"),
    )
    preferred = (
        coalesce(without_part, with_part)
        if prefer_shortest
        else coalesce(with_part, without_part)
    )
    return timeline.assign(**{f"_options_{part.name}": options, "_match": preferred})


def _fit_matches_to_window(
    timeline: Timeline,
    parts: Sequence[Repeat],
    row: Column,
    output_cols: list[str],
    within: timedelta,
) -> Timeline:
    """Resolve the preferred match, part by part, for each row whose shortest match spans at most `within`.

    A later exit never produces an earlier match end. A greedy part therefore ends at its farthest exit or at the last
    exit from which the remaining parts can meet the deadline, whichever comes first.
    """
    time_col, df = timeline.order[0], timeline.rows
    keys, output_cols = (
        [name for name in names if name in df.columns]
        for names in (timeline.keys, output_cols)
    )
    df = materialize(df.withColumns({"_key": struct(lit(0), *keys), "_here": row}))
    matches_df = df.withColumns(
        {"_deadline": col(time_col) + within, "_from": col("position")}
    )
    output_cols = [*output_cols, "_key", "_deadline", "_from"]
    matches_df = matches_df.where(col("_match._end")[time_col] <= col("_deadline"))
    for part in parts:
        options = col(f"_options_{part.name}")
        if part is not parts[0]:
            starts_df = df.select(
                "_key", col("position").alias("_from"), "_here", options
            )
            matches_df = lookup_join(matches_df, starts_df, ["_key", "_from"], "left")
        last = when(~options["can_skip"], options["near"])
        if not part.reluctant and not (part.single and part.least):
            exits_df = df.select(
                "_key",
                "position",
                options["end"][time_col].alias("_ends"),
                col("_here").alias("_limit"),
            )
            join_options = {
                "time": "_deadline",
                "version_time": "_ends",
                "tiebreak": "position",
                "deleted": None,
            }
            matches_df = as_of_join(
                matches_df.select(*output_cols, "_here", options),
                exits_df,
                ["_key"],
                ["_limit"],
                **join_options,
            )
            is_reachable = options["far"].isNotNull() & (
                col("_limit.position") >= col("_from")
            )
            last = when(is_reachable, F.least(options["far"], "_limit"))
        matches_df = matches_df.select(
            *output_cols, _matched_range(col("_here"), last).alias(part.name)
        )
        matches_df, output_cols = matches_df.withColumn(
            "_from", col("_from") + col(part.name)["count"]
        ), [*output_cols, part.name]
    return Timeline.of(
        materialize(matches_df.drop("_key", "_deadline", "_from")), keys, timeline.order
    )


def matched_rows(
    timeline: Timeline, matches_df: DataFrame, part_names: Sequence[str]
) -> DataFrame:
    """Return the rows of non-overlapping matches, each tagged with its `classifier` (part name) and `match_start`.

    Group the result by the keys and `match_start` to compute per-match aggregates.
    """
    df = timeline.number("position").rows.withColumn("_is_row", lit(True))
    keys = [name for name in timeline.keys if name in df.columns]
    ends = [col(name)["last"]["position"].alias(name) for name in part_names]
    markers_df = matches_df.select(
        *keys,
        "position",
        struct(col("position").alias("_start"), *ends).alias("_match"),
    )
    merged = Timeline.of(
        df.unionByName(markers_df, allowMissingColumns=True),
        keys,
        ["position", "_is_row"],
    )
    part_name = coalesce(
        *[when(col("position") <= col("_match")[name], name) for name in part_names]
    )
    tagged_df = (
        merged.last_known(_match="_match")
        .assign(classifier=part_name, match_start=col("_match._start"))
        .rows
    )
    return tagged_df.where("_is_row AND classifier IS NOT NULL").drop(
        "_is_row", "_match"
    )
