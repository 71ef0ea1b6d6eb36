import random
import re
from itertools import combinations

import pytest
from pyspark.sql.functions import col, explode

from millrace.functions.times import SECOND
from millrace.operators.patterns import (
    match_pattern,
    skip_past_last_row,
    skip_to_first,
    skip_to_last,
    skip_to_next_row,
    step,
)
from millrace.operators.sequences import (
    Stage,
    followed_by,
    followed_by_any,
    next_greater,
)
from millrace.operators.timeline import Timeline
from millrace.session import scoped_settings
from tests.support import assert_rows_equal, at


def events(spark, values) -> Timeline:
    """Build a single-key timeline with one event per value, spaced one second apart and numbered from 0."""
    data_type = "string" if isinstance(values, str) else "int"
    rows = [(1, n, at(n), value) for n, value in enumerate(values)]
    return Timeline.of(
        spark.createDataFrame(
            rows, f"key int, n int, event_time timestamp_ntz, v {data_type}"
        ),
        ["key"],
        ["event_time", "n"],
    )


def letter_step(name: str):
    return step(name, lambda row, _: row.v == name)


A = letter_step("a")
B = letter_step("b")
C = letter_step("c")
ANY = step("any")
TEXT = "".join(random.Random(0).choices("aabbc", k=150))


@pytest.mark.parametrize(
    ("expression", "pattern"),
    [
        ("ab{1,3}", A.then(B.times(1, 3))),
        ("a.{0,3}?c", A.then(ANY.times(0, 3, reluctant=True)).then(C)),
        ("(a|ab)(c|b{2})?", (A | A.then(B)).then((C | B.times(2)).optional())),
        ("(ab|b){1,3}.", (A.then(B) | B).times(1, 3).then(ANY)),
    ],
    ids=lambda value: value if isinstance(value, str) else "",
)
def test_match_pattern_agrees_with_regex(spark, expression, pattern):
    matches = match_pattern(
        events(spark, TEXT), pattern, lambda match: {"length": match.count()}
    )
    assert_rows_equal(
        matches.rows.select("n", "length"),
        [(m.start(), len(m.group())) for m in re.finditer(expression, TEXT)],
    )


def test_within_falls_back_to_lower_priority_alternative(spark):
    matches = match_pattern(
        events(spark, "abbbb"),
        A.then(B.times(1, 4)),
        lambda match: {"end": match.last().n},
        within=2 * SECOND,
    )
    assert_rows_equal(matches.rows.select("n", "end"), [(0, 2)])


DOWN = step("down", lambda row, match: row.v < match.last().v)
DIP_PATTERN = (
    step("open")
    .then(DOWN.times(1, 4))
    .then(step("up", lambda row, match: row.v > match.last("down").v))
)
PRICES = [100, 95, 90, 92, 88, 90]


@pytest.mark.parametrize(
    ("skip", "expected"),
    [
        (skip_past_last_row, [[100, 95, 90, 92]]),
        (skip_to_next_row, [[100, 95, 90, 92], [95, 90, 92], [92, 88, 90]]),
        (skip_to_first("down"), [[100, 95, 90, 92], [95, 90, 92], [92, 88, 90]]),
        (skip_to_last("down"), [[100, 95, 90, 92], [92, 88, 90]]),
    ],
)
def test_after_match_skip_strategies(spark, skip, expected):
    matches = match_pattern(
        events(spark, PRICES),
        DIP_PATTERN,
        lambda match: {"prices": match.all_rows().v},
        skip=skip,
    )
    assert_rows_equal(matches.rows.select("prices"), [(prices,) for prices in expected])


def test_measures_and_all_rows_per_match(spark):
    def build_measures(match):
        return {
            "rows": match.all_rows(),
            "fallen": match.sum("v", "down"),
            "missing": match.first("other").v,
        }

    matches_df = (
        match_pattern(events(spark, PRICES), DIP_PATTERN, build_measures)
        .number("match_number")
        .rows
    )
    assert_rows_equal(
        matches_df.select(
            "match_number", "fallen", "missing", explode("rows.classifier")
        ),
        [(1, 185, None, name) for name in ("open", "down", "down", "up")],
    )


def test_returns_all_alternatives_without_skip_strategy(spark):
    matches = match_pattern(
        events(spark, "abb"),
        A.then(B.times(1, 2)),
        lambda match: {"end": match.last().n},
        skip=None,
    )
    assert_rows_equal(matches.rows.select("n", "end"), [(0, 1), (0, 2)])


def test_rejects_invalid_patterns(spark):
    with pytest.raises(ValueError, match="at least one row"):
        match_pattern(events(spark, "a"), A.optional(), lambda match: {})
    with pytest.raises(ValueError, match="resume"):
        match_pattern(
            events(spark, "a"), A.then(B), lambda match: {}, skip=skip_to_first("a")
        )
    with pytest.raises(ValueError, match="forms"):
        (A | B).times(1, 12)


def make_stage(name: str, within_seconds: int | None = None) -> Stage:
    return Stage(name, col("v") == name[0], within_seconds and within_seconds * SECOND)


def test_followed_by_matches_first_row_per_stage_and_reports_timeouts(
    spark, any_blocks
):
    matches_df = followed_by(
        events(spark, "axaxbxbcxabxxxcca"),
        [make_stage("a"), make_stage("b", 3), make_stage("c", 3)],
        ["n"],
    ).rows
    assert_rows_equal(
        matches_df.select("n", "b.n", "c.n"),
        [(0, None, None), (2, 4, 7), (9, 10, None), (16, None, None)],
    )


def test_followed_by_any_returns_all_combinations_within_time_limits(spark):
    stages = [make_stage("a1"), make_stage("a2", 2), make_stage("c")]
    matches_df = followed_by_any(
        events(spark, TEXT[:60]).rows, ["key"], ["event_time", "n"], stages, 6 * SECOND
    )
    expected = [
        (x, y, z)
        for x, y, z in combinations(range(60), 3)
        if TEXT[x] + TEXT[y] + TEXT[z] == "aac" and y - x <= 2 and z - x <= 6
    ]
    assert expected
    assert_rows_equal(matches_df.select("a1.n", "a2.n", "c.n"), expected)


@pytest.mark.parametrize(
    "values",
    [
        random.Random(3).choices(range(-20, 20), k=120),
        [*range(60, 0, -1), *[30] * 30, *range(70)],
    ],
    ids=["random", "valley"],
)
def test_next_greater(spark, any_blocks, values):
    expected = {
        n: next((m for m in range(n, len(values)) if values[m] > value), None)
        for n, value in enumerate(values)
    }
    with scoped_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        matches_df = next_greater(events(spark, values), col("v"), ["n"])
    assert_rows_equal(
        matches_df.select("n", "greater.n"),
        [(n, m) for n, m in expected.items() if m is not None],
    )
