"""Pattern matching over consecutive rows, with groups, alternation, quantifiers and conditions on earlier rows.

A bounded-length pattern expands to a list of alternatives that label consecutive rows, in order of preference. Each
is an ordinary column expression over the next few rows, so Spark tests every start position in parallel:

    fail = step("fail", lambda row, _: row.event_type == "LOGIN_FAIL")
    pattern = fail.times(2, 3).then(step("next"))
    match_pattern(logins, pattern, lambda match: {"failures": match.count("fail")}, within=MINUTE)

For unbounded quantifiers see `repeats`, `regular` and `crossings`, and for non-contiguous steps
see `sequences` and `chains`.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from datetime import timedelta
from functools import cache

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    expr,
    lead,
    lit,
    struct,
    when,
)

from millrace.operators.greedy import select_non_overlapping
from millrace.operators.timeline import Timeline

_MAX_ALTERNATIVES = 256


@dataclass(frozen=True)
class Match:
    """Matched rows, as struct columns, with the name of the step that matched each one."""

    names: tuple[str, ...]
    structs: tuple[Column, ...]
    absent: Column

    def rows(self, name: str | None = None) -> list[Column]:
        return [
            row
            for step_name, row in zip(self.names, self.structs)
            if name in (None, step_name)
        ]

    def first(self, name: str | None = None) -> Column:
        return next(iter(self.rows(name)), self.absent)

    def last(self, name: str | None = None) -> Column:
        return next(reversed(self.rows(name)), self.absent)

    def count(self, name: str | None = None) -> Column:
        return expr(f"{len(self.rows(name))}L")

    def sum(self, column: str, name: str | None = None) -> Column:
        return sum((coalesce(row[column], lit(0)) for row in self.rows(name)), lit(0))

    def all_rows(self) -> Column:
        """Return an array of the matched rows, each with its step name as `classifier`. Explode it with `inline`."""
        return array(
            *[
                row.withField("classifier", lit(name))
                for name, row in zip(self.names, self.structs)
            ]
        )


Condition = Callable[[Column, Match], Column]
_Alternative = tuple[tuple[str, Condition | None], ...]


@dataclass(frozen=True)
class Pattern:
    ways: tuple[_Alternative, ...]

    def __post_init__(self):
        if len(self.ways) > _MAX_ALTERNATIVES:
            raise ValueError(
                f"the pattern has over {_MAX_ALTERNATIVES} forms; collapse runs instead of repeating steps"
            )

    def then(self, other: Pattern) -> Pattern:
        return Pattern(tuple(head + tail for head in self.ways for tail in other.ways))

    def __or__(self, other: Pattern) -> Pattern:
        """Match either pattern, preferring the left one."""
        return Pattern(self.ways + other.ways)

    def optional(self, reluctant: bool = False) -> Pattern:
        return _EMPTY_PATTERN | self if reluctant else self | _EMPTY_PATTERN

    def times(
        self, min_count: int, max_count: int | None = None, reluctant: bool = False
    ) -> Pattern:
        """Repeat `min_count` to `max_count` times, matching greedily unless `reluctant` is set."""
        repeated = _EMPTY_PATTERN
        for _ in range(min_count, min_count if max_count is None else max_count):
            repeated = self.then(repeated).optional(reluctant)
        for _ in range(min_count):
            repeated = self.then(repeated)
        return repeated


_EMPTY_PATTERN = Pattern(((),))


def step(name: str, condition: Condition | None = None) -> Pattern:
    """Match a single row. `condition` receives the row and the partial match before it; if omitted, any row matches."""
    return Pattern((((name, condition),),))


# A skip rule maps the step names of a match to the offset of the first row that may start the next match.
SkipRule = Callable[[tuple[str, ...]], int]


def skip_past_last_row(names: tuple[str, ...]) -> int:
    return len(names)


def skip_to_next_row(names: tuple[str, ...]) -> int:
    return 1


def skip_to_first(name: str) -> SkipRule:
    return lambda names: names.index(name)


def skip_to_last(name: str) -> SkipRule:
    return lambda names: len(names) - 1 - names[::-1].index(name)


def match_pattern(
    timeline: Timeline,
    pattern: Pattern,
    measures: Callable[[Match], Mapping[str, Column]],
    *,
    within: timedelta | None = None,
    time: str = "event_time",
    skip: SkipRule | None = skip_past_last_row,
) -> Timeline:
    """Return the first row of each match, with its `measures` added. Call `number` on the result for match numbers.

    Matches are chosen by earliest start, then by the most preferred alternative spanning at most `within`. The
    search resumes at the offset given by `skip`. With `skip=None`, all matching alternatives at all starts are returned.
    """
    if () in pattern.ways:
        raise ValueError("a pattern must match at least one row")
    resume_offsets = [
        skip(tuple(name for name, _ in alternative)) if skip else 1
        for alternative in pattern.ways
    ]
    if min(resume_offsets) < 1:
        raise ValueError("the search cannot resume at the first row of a match")

    max_length = max(map(len, pattern.ways))
    lookahead_names = [f"_ahead_{offset}" for offset in range(max_length)]
    lookahead_cols = tuple(map(col, lookahead_names))
    null_row = when(lit(False), lookahead_cols[0])

    def build_match(alternative: _Alternative) -> Match:
        return Match(
            tuple(name for name, _ in alternative),
            lookahead_cols[: len(alternative)],
            null_row,
        )

    @cache
    def build_predicate(alternative: _Alternative) -> Column:
        if not alternative:
            return lit(True)
        prefix, (_, condition) = alternative[:-1], alternative[-1]
        return (
            build_predicate(prefix)
            & condition(lookahead_cols[len(prefix)], build_match(prefix))
            if condition
            else build_predicate(prefix)
        )

    @cache
    def is_within_time_limit(length: int) -> Column:
        return (
            lit(True)
            if within is None
            else lookahead_cols[length - 1][time] <= col(time) + within
        )

    def build_result(alternative: _Alternative, offset: int) -> Column:
        measure_cols = [
            value.alias(name)
            for name, value in measures(build_match(alternative)).items()
        ]
        return when(
            build_predicate(alternative) & is_within_time_limit(len(alternative)),
            struct(lit(offset).alias("_resume"), *measure_cols),
        )

    row_struct = struct(*timeline.light.columns)
    result_cols = list(map(build_result, pattern.ways, resume_offsets))
    matches = (
        timeline.number("_turn")
        .nearby(
            0,
            max_length - 1,
            lambda window: {
                name: lead(row_struct, n).over(window)
                for n, name in enumerate(lookahead_names)
            },
        )
        .assign(
            _match=explode(
                array(coalesce(*result_cols)) if skip else array(*result_cols)
            )
        )
        .where("_match IS NOT NULL")
        .drop(*lookahead_names)
    )
    if max(resume_offsets) > 1:
        matches = select_non_overlapping(
            matches, col("_turn"), expr("_turn + _match._resume - 1")
        ).where("picked")
    measure_names = matches.light.schema["_match"].dataType.names[1:]
    return matches.assign(**{name: col("_match")[name] for name in measure_names}).drop(
        "_match", "_turn", "picked"
    )
