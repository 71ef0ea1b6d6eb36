import random
import re

import pytest
from pyspark.sql.functions import array, col, lit, nullif

from millrace.functions.times import SECOND
from millrace.operators.repeats import Repeat, match_runs, matched_rows
from millrace.operators.skew import MIN_BLOCK_ROWS
from tests.operators.test_patterns import events
from tests.support import assert_rows_equal, for_each_job

TEXT = "".join(random.Random(1).choices("aaabbc", k=200)) + "a" * 30 + "b" * 30 + "cab"
QUANTIFIERS = {
    "": (1, True),
    "?": (0, True),
    "*": (0, False),
    "+": (1, False),
    "{2,}": (2, False),
}
# Character classes overlap so a row can match several parts. A number after the pattern is its time limit in seconds.
CASES = [
    "[ab]+ [b]",
    "[a]+ [ab]{2,} [abc] [ab]+",
    "[ab]* [b]+? [bc]? [a]*",
    "[abc]*? [b]{2,}? [ab]?? [ac]",
    "[ab]+ [b] [abc]* split",
    "[ab]+ [b] 4",
    "[ab]* [bc]+? [b]? [ac]{2,} [b]* 7",
    "[a]*? [abc]+ [c] 5 split",
]


@for_each_job(CASES)
def test_match_runs_agrees_with_regex(spark, tmp_path, case):
    if case.endswith("split"):
        spark.conf.set(MIN_BLOCK_ROWS, "3")
    terms = list(re.finditer(r"\[(\w+)\](\{2,\}|[?*+]|)(\??)", case))
    within_seconds = next(
        (int(token) for token in case.split() if token.isdigit()), None
    )
    parts = [
        Repeat(
            f"p{index}",
            nullif(col("v").isin(*term[1]), lit(False)),
            *QUANTIFIERS[term[2]],
            bool(term[3]),
        )
        for index, term in enumerate(terms)
    ]
    matches_df = match_runs(
        events(spark, TEXT), parts, ["n"], within_seconds and within_seconds * SECOND
    ).rows
    span_columns = [
        array(*[f"{part.name}.{field}" for field in ("count", "first.n", "last.n")])
        for part in parts
    ]

    regex = re.compile("".join(f"({term[0]})" for term in terms))
    expected = []
    for start in range(len(TEXT)):
        if match := regex.match(TEXT, start, start + 1 + (within_seconds or len(TEXT))):
            spans = [
                [end - first, first, end - 1] if end > first else [0, None, None]
                for first, end in match.regs[1:]
            ]
            expected.append((start, *spans))
    assert expected
    assert_rows_equal(matches_df.select("n", *span_columns), expected)


def test_matched_rows_are_tagged_with_part_name(spark, any_blocks):
    timeline = events(spark, "aabcb")
    parts = [Repeat("a", col("v") == "a", least=0), Repeat("b", col("v") == "b")]
    tagged_df = matched_rows(
        timeline, match_runs(timeline, parts, []).rows.where("n IN (0, 4)"), ["a", "b"]
    )
    assert_rows_equal(
        tagged_df.select("n", "classifier", "match_start"),
        [(0, "a", 1), (1, "a", 1), (2, "b", 1), (4, "b", 5)],
    )


def test_rejects_patterns_that_allow_empty_matches(spark):
    with pytest.raises(ValueError, match="at least one row"):
        match_runs(events(spark, "a"), [Repeat("a", lit(True), least=0)], [])
