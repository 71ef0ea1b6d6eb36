import re
from bisect import bisect_right
from itertools import groupby

from millrace.functions.times import HOUR
from millrace.jobs.fraud.buildups import payment_buildups
from tests.jobs.dense_inputs import dense_tables
from tests.support import assert_rows_equal, deliver, run_duckdb, to_tuples

# Each payment is encoded by amount as small (s), medium (m) or large (l).
RULES = {
    "greedy": "([ml]+)l",
    "reluctant": "([ml]+?)l",
    "optional": "([ml]*)l",
    "relaxed": "([ml]+)l",
}
PAYMENTS = """SELECT DISTINCT user_id, event_time, payment_id, amount FROM payments
    WHERE user_id IS NOT NULL AND event_time IS NOT NULL AND amount IS NOT NULL ORDER BY ALL"""


def match_with_regex(rule, user_id, payments):
    payments = [
        payment for payment in payments if rule != "relaxed" or payment[3] > 100
    ]
    _, times, ids, amounts = zip(*payments) if payments else [()] * 4
    symbols = "".join("sml"[(amount > 100) + (amount > 1000)] for amount in amounts)
    start = 0
    while start < len(symbols):
        if match := re.compile(RULES[rule]).match(
            symbols, start, bisect_right(times, times[start] + HOUR)
        ):
            buildup = amounts[start : match.end(1)]
            measures = (
                (min(buildup), max(buildup), float(sum(buildup)) / len(buildup))
                if buildup
                else (None, None, None)
            )
            yield rule, ids[match.end(1)], user_id, ids[start], len(buildup), *measures
        start = match.end() if match else start + 1


def test_buildups_match_regex_reference(spark, tmp_path):
    deliver(tmp_path, "payments", dense_tables(rows=2000)["payments"])
    by_user = {
        user_id: list(rows)
        for user_id, rows in groupby(
            to_tuples(run_duckdb(PAYMENTS, tmp_path)), lambda row: row[0]
        )
    }
    expected = [
        row
        for rule in RULES
        for user_group in by_user.items()
        for row in match_with_regex(rule, *user_group)
    ]
    assert len(expected) > 500
    assert_rows_equal(payment_buildups(spark, str(tmp_path)), expected)
