import random
from itertools import accumulate, groupby

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, percentile

from millrace.operators import greedy, skew
from millrace.operators.greedy import select_non_overlapping
from millrace.operators.quantiles import exact_quantiles
from millrace.operators.runs import collapse_runs
from millrace.operators.timeline import BLOCK, Timeline
from millrace.session import scoped_settings
from tests.support import assert_rows_equal


def make_skewed_sequences(seed: int = 0) -> dict:
    """Generate value sequences for a hot key, a hot null key, a small key and a key with only null values."""
    rng = random.Random(seed)

    def random_values(count):
        return [rng.choice([None, None, -3, 1, 2, 7]) for _ in range(count)]

    return {
        "large": random_values(70) + [None] * 30 + random_values(20),
        None: random_values(60),
        "small": random_values(2),
        "empty": [None] * 25,
    }


def make_timeline(spark, data: dict, copies: int = 1) -> Timeline:
    rows = [
        (key, n // 3, n, value)
        for key, values in data.items()
        for n, value in enumerate(values)
    ] * copies
    df = spark.createDataFrame(
        random.Random(1).sample(rows, len(rows)), "key string, t int, n int, v int"
    )
    return Timeline.of(df, ["key"], ["t", "n"], distinct=copies > 1)


def drop_nulls(values) -> list:
    return [value for value in values if value is not None]


def test_running_aggregates_ignore_duplicates(spark, any_blocks):
    data = make_skewed_sequences()
    timeline = (
        make_timeline(spark, data, copies=2)
        .number("i")
        .running_sum(s="v")
        .running_max(m="v")
        .overall(c=F.count("v"))
    )
    expected = [
        (
            key,
            n,
            n + 1,
            sum(seen) if seen else None,
            max(seen, default=None),
            len(drop_nulls(values)),
        )
        for key, values in data.items()
        for n in range(len(values))
        for seen in [drop_nulls(values[: n + 1])]
    ]
    assert_rows_equal(timeline.rows.select("key", "n", "i", "s", "m", "c"), expected)


def test_lag_lead_and_nearest_non_null_values(spark, any_blocks):
    data = make_skewed_sequences()
    timeline = (
        make_timeline(spark, data)
        .previous(p="v")
        .following(f="v")
        .last_known(l="v")
        .next_known(x="v")
    )
    expected = [
        (
            key,
            n,
            [None, *values][n],
            [*values, None][n + 1],
            [None, *drop_nulls(values[: n + 1])][-1],
            [*drop_nulls(values[n + 1 :]), None][0],
        )
        for key, values in data.items()
        for n in range(len(values))
    ]
    assert_rows_equal(timeline.rows.select("key", "n", "p", "f", "l", "x"), expected)


def test_window_frames_span_blocks_emptied_by_filter(spark, any_blocks):
    data = make_skewed_sequences()
    timeline = make_timeline(spark, data).where("v IS NOT NULL")
    windowed = timeline.nearby(
        9,
        2,
        lambda window: {"frame": collect_list("v").over(window.rowsBetween(-9, 2))},
    )
    expected = [
        (key, drop_nulls(values)[max(0, n - 9) : n + 3])
        for key, values in data.items()
        for n in range(len(drop_nulls(values)))
    ]
    assert_rows_equal(windowed.rows.select("key", "frame"), expected)


def test_collapse_runs_treats_null_as_label(spark, any_blocks):
    data = make_skewed_sequences()
    runs_df = collapse_runs(make_timeline(spark, data), "v", ["n"]).rows.select(
        "key", "v", "first_row.n", "run_length"
    )
    expected = []
    for key, values in data.items():
        run_lengths = [(label, len(list(run))) for label, run in groupby(values)]
        starts = accumulate((length for _, length in run_lengths), initial=0)
        expected += [
            (key, label, start, length)
            for (label, length), start in zip(run_lengths, starts)
        ]
    assert_rows_equal(runs_df, expected)


@pytest.mark.parametrize("holds", [[4], [0, 1, 2, 30], [150], [10_000]], ids=str)
def test_select_non_overlapping_matches_sequential_reference(
    spark, any_blocks, monkeypatch, holds
):
    monkeypatch.setattr(greedy, "_BLOCKS_MERGED_PER_LEVEL", 6)
    if len(holds) > 1:
        monkeypatch.setattr(greedy, "_MOST_BLOCK_ROWS", 10)
    rng, rows, expected = random.Random(2), [], []
    for key, count in [(1, 400), (None, 90), (2, 1)]:
        last_selected_end = None
        for n, start in enumerate(
            accumulate(rng.choices([0, 1, 1, 2], k=count), initial=-50)
        ):
            end = start + rng.choice(holds)
            rows.append((key, n, start, end))
            if last_selected_end is None or start > last_selected_end:
                expected.append((key, n))
                last_selected_end = end
    timeline = Timeline.of(
        spark.createDataFrame(rows, "key int, n int, a int, b int"), ["key"], ["a", "n"]
    )
    with scoped_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        assert_rows_equal(
            select_non_overlapping(timeline, col("a"), col("b"))
            .rows.where("picked")
            .select("key", "n"),
            expected,
        )


def test_exact_quantiles_match_spark_percentile(spark, any_blocks):
    df = spark.range(400).selectExpr(
        "if(id % 4 = 0, NULL, id % 2) AS key",
        "if(id % 9 = 0, NULL, id * id % 131) AS v",
    )
    expected = df.groupBy("key").agg(
        F.count("v"), *[percentile("v", p) for p in (0.0, 0.5, 0.99, 1.0)]
    )
    assert_rows_equal(
        exact_quantiles(df, ["key"], "v", least=0, median=0.5, tail=0.99, most=1),
        expected,
    )


@pytest.mark.parametrize("most_samples", [200_000, 400])
def test_hot_key_is_split_into_balanced_blocks(spark, monkeypatch, most_samples):
    monkeypatch.setattr(skew, "_MOST_SAMPLES", most_samples)
    df = spark.range(300_000).selectExpr("if(id % 3 = 0, -1, id % 5000) AS key", "id")
    with scoped_settings(spark, {skew.MIN_BLOCK_ROWS: "1000"}):
        timeline = Timeline.of(df, ["key"], ["id"])
    block_sizes = timeline.heavy.groupBy("key", BLOCK).count().collect()
    assert {row.key for row in block_sizes} == {-1}
    assert sum(row["count"] for row in block_sizes) == 100_000
    assert max(row["count"] for row in block_sizes) < 300_000 / 8
    assert timeline.light.count() == 200_000


def test_heavily_duplicated_row_is_deduplicated(spark):
    df = (
        spark.range(90_000)
        .selectExpr("if(id % 3 = 0, 0, id) AS id")
        .selectExpr("id % 1000 AS key", "id")
    )
    with scoped_settings(spark, {skew.MIN_BLOCK_ROWS: "1000"}):
        timeline = Timeline.of(df, ["key"], ["id"], distinct=True)
    assert timeline.heavy.where("id = 0").count() == 1
    assert timeline.rows.count() == 60_001


def test_result_is_unchanged_after_shuffle_file_loss(spark, small_blocks):
    timeline = make_timeline(spark, make_skewed_sequences(), copies=2).number("i")
    result_df = select_non_overlapping(timeline, col("i"), col("i") + 3).rows
    expected = result_df.toArrow()
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    assert_rows_equal(result_df, expected)


def test_empty_input(spark, any_blocks):
    timeline = Timeline.of(
        spark.createDataFrame([], "key int, t bigint"), ["key"], ["t"]
    ).number("n")
    assert_rows_equal(select_non_overlapping(timeline, col("t"), col("t")).rows, [])
