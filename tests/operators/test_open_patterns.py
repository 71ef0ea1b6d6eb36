"""Test unbounded-length patterns against `re`, a linear scan and brute-force enumeration."""

import random
import re
from collections import defaultdict
from decimal import Decimal
from itertools import accumulate, combinations, pairwise

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from millrace.functions.times import HOUR, MINUTE, SECOND
from millrace.jobs.clickstream.journeys import checkout_journeys
from millrace.jobs.fraud.probing import limit_probing_chains
from millrace.jobs.market.bursts import volume_bursts
from millrace.operators.chains import Step, PartialMatchState, aggregate_matches
from millrace.operators.crossings import match_until_total
from millrace.operators.regular import (
    PatternGraph,
    RangeTransitions,
    match_regular,
    row,
)
from millrace.operators.skew import MIN_BLOCK_ROWS
from millrace.operators.timeline import Timeline
from tests.support import Scenarios, assert_rows_equal, at, data_dir, deliver, records

scenario = Scenarios()
untimed = settings(deadline=None, database=None, max_examples=300)


def random_pattern(rng: random.Random, depth: int):
    """Return a random pattern over sets of letters and its equivalent regex. Neither can produce an empty match."""
    if not depth:
        letters = rng.choice(["a", "b", "c", "ab", "bc"])
        return row(letters), f"[{letters}]"
    (left, left_regex), (right, right_regex) = (
        random_pattern(rng, rng.randrange(depth)) for _ in range(2)
    )
    min_count = rng.randrange(3)
    extra_count = rng.choice([None, None, 0, 2])
    lazy = rng.random() < 0.3
    max_count = None if extra_count is None else min_count + extra_count
    repeat = left.repeated(min_count, max_count, lazy)
    repeat_regex = (
        f"(?:{left_regex}){{{min_count},{'' if max_count is None else max_count}}}"
        + "?" * lazy
    )
    return rng.choice(
        [
            (left | right, f"(?:{left_regex}|{right_regex})"),
            (
                left.then(right.optional(lazy)),
                f"{left_regex}(?:{right_regex})?" + "?" * lazy,
            ),
            (repeat.then(right), repeat_regex + right_regex),
            (right.then(repeat), right_regex + repeat_regex),
        ]
    )


@untimed
@given(st.integers(0, 2**32))
def test_range_transitions_match_regex(seed):
    rng = random.Random(seed)
    (pattern, regex), text = random_pattern(rng, 3), "".join(
        rng.choices("aabbcx", k=rng.randint(1, 24))
    )
    graph = PatternGraph(pattern)
    symbols = [
        sum((letter in letters) << bit for bit, letters in enumerate(graph.conditions))
        for letter in text
    ]
    starts, stops = np.array(list(combinations(range(len(text) + 1), 2))).T
    _, ends = RangeTransitions(
        graph.automaton(sorted(set(symbols))), np.array(symbols), len(text)
    ).cross(starts, stops)
    matches = map(re.compile(regex).match, [text] * len(starts), starts, stops)
    assert ends.tolist() == [match.end() if match else 0 for match in matches]


def test_rejects_patterns_that_allow_empty_matches():
    with pytest.raises(ValueError, match="at least one row"):
        row("a").optional().repeated()
    with pytest.raises(ValueError, match="at least one row"):
        PatternGraph(row("a").repeated(0))


def all_matches(steps, rows, start=0):
    """Yield the values of every match in (mask, value) rows. Bit i of `mask` is set if the row satisfies `steps[i]`."""
    if not steps:
        yield []
        return
    (mode, rising), candidates = steps[0], [
        index for index in range(start, len(rows)) if rows[index][0] & 1
    ]

    def can_follow(prev_index, next_index):
        return not rising or rows[prev_index][1] < rows[next_index][1]

    for size in range(1, 2 if mode == "one" else len(candidates) + 1):
        for selected in combinations(candidates, size):
            skips_row = any(
                can_follow(a, index)
                for a, b in pairwise(selected)
                for index in candidates
                if a < index < b
            )
            if all(can_follow(*pair) for pair in pairwise(selected)) and not (
                mode == "each" and skips_row
            ):
                for suffix in all_matches(
                    steps[1:],
                    [(mask >> 1, value) for mask, value in rows],
                    selected[-1] + 1,
                ):
                    yield [rows[index][1] for index in selected] + suffix


def summarize_matches(matches):
    matches = list(matches)
    return (
        (len(matches), max(map(len, matches)), max(map(sum, matches)))
        if matches
        else None
    )


@untimed
@given(
    st.lists(
        st.tuples(st.sampled_from(["one", "each", "any"]), st.booleans()),
        min_size=1,
        max_size=3,
    ),
    st.lists(
        st.tuples(st.sampled_from([1, 2, 3, 4, 7, 7]), st.integers(-4, 4)), max_size=8
    ),
)
def test_partial_match_state_aggregates_match_brute_force(steps, rows):
    state = PartialMatchState(steps, -4, 4)
    for mask, value in rows:
        state.take(mask, value)
    assert state.matches == summarize_matches(all_matches(steps, rows))


def make_partitioned_timeline(spark, rows_by_key: dict, value_type: str) -> Timeline:
    """Build a timeline from (second, value) rows, with small pages and the hot key split into blocks."""
    spark.conf.set(MIN_BLOCK_ROWS, "3")
    data = [
        (key, at(second), i, value)
        for key, rows in rows_by_key.items()
        for i, (second, value) in enumerate(rows)
    ]
    df = spark.createDataFrame(
        data, f"key string, time timestamp_ntz, place int, value {value_type}"
    )
    timeline = Timeline.of(df, ["key"], ["time", "place"])
    assert timeline.heavy is not None
    return timeline


def with_random_times(rng: random.Random, values: list) -> list[tuple]:
    return list(zip(accumulate(rng.choices([0, 0, 1, 2], k=len(values))), values))


def group_rows_by_key(table: str, key: str, *required: str) -> dict[object, list[dict]]:
    rows_by_key = defaultdict(list)
    rows = [row for row in records(table) if None not in map(row.get, (key, *required))]
    for _, record in sorted(
        {(row["event_time"], next(iter(row.values()))): row for row in rows}.items()
    ):
        rows_by_key[record[key]].append(record)
    return rows_by_key


@scenario
def nested_repeats_span_many_pages(spark, tmp_path):
    rng = random.Random(0)
    texts = {
        "hot": "".join(rng.choices(["ab", "aab", "abb", "c"], [20, 20, 20, 1], k=400))
        + "xab",
        None: "abcxabbc",
    }
    rows_by_key = {
        key: with_random_times(rng, list(text)) for key, text in texts.items()
    }
    a, b, c = (row(col("value") == letter) for letter in "abc")
    pattern = (a.repeated().then(b.repeated()) | c).repeated().then(c)
    regex = re.compile("(?:a+b+|c)+c")
    timeline = make_partitioned_timeline(spark, rows_by_key, "string")
    for within_seconds in (None, 150):
        expected = []
        for key, rows in rows_by_key.items():
            for start, (start_time, _) in enumerate(rows):
                stop = sum(
                    within_seconds is None or time <= start_time + within_seconds
                    for time, _ in rows
                )
                if match := regex.match(texts[key], start, stop):
                    expected.append((key, start + 1, match.end()))
        matches_df = match_regular(
            timeline, pattern, within_seconds and within_seconds * SECOND
        ).overlapping()
        assert_rows_equal(matches_df.select("key", "position", "match_end"), expected)


def first_crossings(rows: list[tuple], threshold, within) -> list[tuple[int, int]]:
    """Return the first and last indices of disjoint runs of (time, amount) rows whose total reaches `threshold`."""
    runs, start = [], 0
    while start < len(rows):
        totals = accumulate(
            amount for time, amount in rows[start:] if time <= rows[start][0] + within
        )
        if end_offset := next(
            (offset for offset, total in enumerate(totals) if total >= threshold), 0
        ):
            runs.append((start, start + end_offset))
        start += end_offset + 1
    return runs


@scenario
def running_totals_with_negative_amounts_span_many_pages(spark, tmp_path):
    rng = random.Random(3)
    amounts = [Decimal(rng.randint(-500, 520)) / 100 for _ in range(3000)] + list(
        map(Decimal, (-99, 60, 50))
    )
    rows_by_key = {
        "hot": with_random_times(rng, amounts),
        None: with_random_times(rng, list(map(Decimal, (40, 39, 0, 1, -5, 45)))),
    }
    timeline = make_partitioned_timeline(spark, rows_by_key, "decimal(6,2)")
    value = col("value")
    runs = match_until_total(timeline, value, 40, opens=value < 40, within=300 * SECOND)
    expected = [
        (key, a + 1, b + 1, b - a + 1)
        for key, rows in rows_by_key.items()
        for a, b in first_crossings(rows, 40, 300)
    ]
    assert max(length for *_, length in expected) > 256
    assert_rows_equal(
        runs.disjoint().rows.groupBy("key", "match_start", "match_end").count(),
        expected,
    )


@scenario
def a_relaxed_repeat_between_other_steps_on_a_split_key(spark, tmp_path):
    rng, value = random.Random(2), col("value")
    rows_by_key = {
        key: with_random_times(rng, rng.choices(range(-3, 9), k=size))
        for key, size in {"hot": 500, None: 9}.items()
    }
    steps = [
        Step(value < 2),
        Step(value.between(1, 5), "each", rising=True),
        Step(value > 3, "any"),
    ]
    expected = []
    for key, rows in rows_by_key.items():
        for index, (time, _) in (
            (index, event) for index, event in enumerate(rows) if event[1] > 6
        ):
            window = [
                ((v < 2) + 2 * (1 <= v <= 5) + 4 * (v > 3), v)
                for t, v in rows[:index]
                if t >= time - 5
            ]
            if summary := summarize_matches(
                all_matches([(step.takes, step.rising) for step in steps], window)
            ):
                expected.append(
                    (
                        key,
                        index,
                        len(window),
                        Decimal(summary[0]),
                        summary[1],
                        Decimal(summary[2]),
                    )
                )
    aggregated_df = aggregate_matches(
        make_partitioned_timeline(spark, rows_by_key, "int"),
        steps,
        value > 6,
        value,
        5 * SECOND,
    )
    assert_rows_equal(aggregated_df.drop("time", "value"), expected)


@scenario
def checkout_journeys_equal_a_regular_expression(spark, tmp_path):
    event_codes = {
        "search": "s",
        "view": "v",
        "click": "c",
        "add_to_cart": "a",
        "checkout": "k",
    }
    expected = []
    for session_id, rows in group_rows_by_key(
        "user_actions", "session_id", "event_time"
    ).items():
        text = "".join(event_codes.get(event["event_type"], "x") for event in rows)
        for end, last in (
            (end, last)
            for end, last in enumerate(rows, 1)
            if last["event_type"] == "checkout"
        ):
            window_start = sum(
                event["event_time"] < last["event_time"] - HOUR for event in rows
            )
            if match := re.compile("(s?v+[ca]+)+k$").search(text, window_start, end):
                first = rows[match.start()]
                journey = (
                    last["event_id"],
                    session_id,
                    first["event_id"],
                    first["event_time"],
                    last["event_time"],
                )
                expected.append(
                    (
                        *journey,
                        len(re.findall("v+", match[0])),
                        match[0].count("a"),
                        len(match[0]),
                    )
                )
    assert_rows_equal(checkout_journeys(spark, data_dir("sf0.01")), expected)


@scenario
def volume_bursts_equal_a_scan(spark, tmp_path):
    expected = []
    for symbol, ticks in group_rows_by_key(
        "stock_ticks", "symbol", "price", "volume"
    ).items():
        for first, last in first_crossings(
            [(tick["event_time"], tick["volume"]) for tick in ticks], 1000, 10 * MINUTE
        ):
            run = ticks[first : last + 1]
            ids, prices, volumes = (
                [tick[name] for tick in run] for name in ("tick_id", "price", "volume")
            )
            ohlc = prices[0], max(prices), min(prices), prices[-1]
            expected.append((ids[0], ids[-1], symbol, len(run), sum(volumes), *ohlc))
    assert_rows_equal(volume_bursts(spark, data_dir("sf0.01")), expected)


@scenario
def probing_chains_equal_enumeration_and_count_exactly(spark, tmp_path):
    expected = []
    for user_id, rows in group_rows_by_key(
        "payments", "user_id", "event_time", "amount"
    ).items():
        for index, payment in enumerate(rows):
            recent_amounts = [
                p["amount"]
                for p in rows[:index]
                if p["event_time"] >= payment["event_time"] - 10 * MINUTE
            ]
            if payment["amount"] > 1000 and (
                probes := [(1, amount) for amount in recent_amounts if amount < 10]
            ):
                chain_count, max_length, max_total = summarize_matches(
                    all_matches([("any", True)], probes)
                )
                expected.append(
                    (
                        payment["payment_id"],
                        user_id,
                        len(probes),
                        Decimal(chain_count),
                        max_length,
                        max_total,
                    )
                )
    deliver(tmp_path, "payments", records("payments"))
    long_runs = [
        (-1, range(126), Decimal(2**126 - 1)),
        (-2, range(127), None),
        (-3, [-5] * 300, Decimal(300)),
    ]
    for user_id, cents, chain_count in long_runs:
        amounts = [Decimal(amount) / 100 for amount in [*cents, 100_001]]
        id_amounts = enumerate(amounts, 1000 * user_id)
        payments = [
            dict(payment_id=n, user_id=user_id, amount=amount, event_time=at(0))
            for n, amount in id_amounts
        ]
        deliver(tmp_path, "payments", payments)
        max_total = sum(set(amounts[:-1])).quantize(Decimal("0.01"))
        expected.append(
            (
                1000 * user_id + len(cents),
                user_id,
                len(cents),
                chain_count,
                len(set(cents)),
                max_total,
            )
        )
    assert_rows_equal(limit_probing_chains(spark, str(tmp_path)), expected)


@scenario
def empty_tables_have_no_matches(spark, tmp_path):
    jobs = {
        "user_actions": checkout_journeys,
        "stock_ticks": volume_bursts,
        "payments": limit_probing_chains,
    }
    for table, job in jobs.items():
        deliver(tmp_path, table, [])
        assert_rows_equal(job(spark, str(tmp_path)), [])


test_scenario = scenario.as_tests()
