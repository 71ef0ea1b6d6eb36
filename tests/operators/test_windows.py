from datetime import datetime

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, make_dt_interval, session_window

from millrace.functions.times import MINUTE, MONDAY_OFFSET, ZERO_DURATION, SECOND, WEEK
from millrace.operators.lateness import with_high_water, with_timeliness
from millrace.operators.trailing import trailing_sum
from millrace.operators.windows import cumulate, early_firings, hop, sessions, tumble
from tests.support import assert_rows_equal, at


def make_readings_df(spark, *readings):
    rows = [
        (1, n, None if second is None else at(second), value)
        for n, (second, value) in enumerate(readings)
    ]
    return spark.createDataFrame(rows, "key int, n int, t timestamp_ntz, v int")


def test_hop_assigns_rows_to_all_overlapping_windows_and_drops_null_timestamps(spark):
    windows_df = hop(
        make_readings_df(spark, (720, 1), (None, 1)),
        "t",
        15 * MINUTE,
        5 * MINUTE,
        total=F.sum("v"),
    )
    assert_rows_equal(
        windows_df, [(at(start), at(start + 900), 1) for start in (0, 300, 600)]
    )


def test_monday_offset_aligns_weekly_windows_before_and_after_epoch(spark):
    df = spark.createDataFrame(
        [(datetime(2026, 3, 9),), (datetime(1969, 12, 28, 23),)], "t timestamp_ntz"
    )
    weekly_df = tumble(df, "t", WEEK, offset=MONDAY_OFFSET, n=count("*"))
    assert_rows_equal(
        weekly_df.select("window_start"),
        [(datetime(2026, 3, 9),), (datetime(1969, 12, 22),)],
    )


def test_cumulative_windows_carry_totals_forward_and_reset(spark):
    cumulative_df = cumulate(
        make_readings_df(spark, (30, 5), (130, 7), (299, 1)),
        "t",
        MINUTE,
        3 * MINUTE,
        total=col("v"),
    )
    assert_rows_equal(
        cumulative_df.select("window_end", "total"),
        [(at(60), 5), (at(120), 5), (at(180), 12), (at(300), 1), (at(360), 1)],
    )
    with pytest.raises(ValueError, match="multiple"):
        cumulate(make_readings_df(spark), "t", 2 * MINUTE, 3 * MINUTE, total=col("v"))


def test_early_firings_skip_empty_slices(spark):
    firings_df = early_firings(
        make_readings_df(spark, (0, 1), (60, 2), (239, 4)),
        "t",
        2 * MINUTE,
        30 * SECOND,
        total=col("v"),
    )
    assert_rows_equal(
        firings_df.drop("window_start"),
        [
            (at(30), False, 1),
            (at(90), False, 3),
            (at(120), True, 3),
            (at(240), True, 4),
        ],
    )


def test_sessions_with_dynamic_gap_match_spark_session_window(spark):
    df = make_readings_df(
        spark, *[(n * n % 977, 10 if n % 7 else 45) for n in range(90)]
    )
    gap = make_dt_interval(secs=col("v"))
    expected = (
        df.groupBy("key", session_window("t", expr("concat(v, ' seconds')")))
        .count()
        .select("key", "session_window.*", "count")
    )
    assert_rows_equal(sessions(df, "t", ["key"], 10 * SECOND, gap), expected)


def test_trailing_sum_includes_lower_bound_and_excludes_later_ties(spark):
    totals = trailing_sum(
        make_readings_df(spark, (0, 1), (10, 2), (10, 4), (11, 8), (50, 16)),
        ["key"],
        ["t", "n"],
        "v",
        10 * SECOND,
        "s",
    )
    assert_rows_equal(
        totals.rows.select("n", "s"), [(0, 1), (1, 3), (2, 7), (3, 14), (4, 16)]
    )


def test_timeliness_classification_at_boundaries(spark):
    # (arrival second, event second, expected timeliness relative to the row's five-minute window)
    cases = [
        (0, 180, "on_time"),
        (1, 299, "on_time"),
        (2, 10, "on_time"),
        (3, 300, "on_time"),
        (3, 20, "on_time"),
        (4, 30, "late"),
        (5, 420, "on_time"),
        (6, 40, "late"),
        (7, 421, "on_time"),
        (8, 50, "too_late"),
    ]
    rows = [(at(arrival), at(event)) for arrival, event, _ in cases] + [(at(9), None)]
    high_water_df = with_high_water(
        spark.createDataFrame(
            rows, "arrival_time timestamp_ntz, event_time timestamp_ntz"
        )
    )
    classified_df = with_timeliness(
        high_water_df, 5 * MINUTE, ZERO_DURATION, 2 * MINUTE
    )
    assert_rows_equal(
        classified_df.select("event_time", "timeliness"),
        [(at(event), timeliness) for _, event, timeliness in cases],
    )
