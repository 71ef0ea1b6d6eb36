import random

import pytest
from pyspark.sql.functions import col, spark_partition_id

from millrace.functions.times import SECOND
from millrace.operators import joins, skew
from millrace.operators.joins import (
    LOT,
    as_of_join,
    band_join,
    linked_as_of_join,
    match_rules,
    pair_with_timeout,
)
from millrace.operators.skew import lookup_join, prefilter_by_join_keys
from millrace.operators.timeline import Timeline
from millrace.session import scoped_settings
from tests.support import assert_rows_equal, at


@pytest.mark.parametrize("page_size", [None, 4])
@pytest.mark.parametrize("how", ["left", "inner"])
def test_as_of_join_matches_brute_force_search(spark, how, page_size):
    choice = random.Random(0).choice
    versions = [
        (
            choice([1, 1, 1, 2, None]),
            n,
            at(choice(range(0, 100, 5))),
            choice([False, False, False, True]),
            choice([None, "a", "b"]),
        )
        for n in range(80)
    ]
    facts = [
        (n, choice([1, 1, 2, 3, None]), choice([None, *map(at, range(-10, 110))]))
        for n in range(200)
    ] * 2

    expected = []
    for fact in facts:
        _, key, time = fact
        candidates = [
            (v[2], v[1], v[3], v[4])
            for v in versions
            if key is not None and v[0] == key and time and v[2] <= time
        ]
        *_, is_deleted, value = max(candidates, default=(True, None))
        if how == "left" or not is_deleted:
            expected.append((*fact, None if is_deleted else value))
    joined_df = as_of_join(
        spark.createDataFrame(facts, "id int, key int, event_time timestamp_ntz"),
        spark.createDataFrame(
            versions * 2,
            "key int, version_id int, update_time timestamp_ntz, is_deleted boolean, v string",
        ),
        ["key"],
        ["v"],
        how=how,
        page_size=page_size,
    )
    assert_rows_equal(joined_df, expected)


def test_as_of_join_with_few_facts_and_large_history(spark):
    versions_df = spark.range(20_000).selectExpr(
        "id % 5000 AS key", "id AS update_time", "id AS v"
    )
    facts_df = spark.range(3).selectExpr("id AS key", "id * 4000 - 1 AS event_time")
    joined_df = as_of_join(
        facts_df, versions_df, ["key"], ["v"], tiebreak=None, deleted=None
    )
    assert_rows_equal(joined_df, [(0, -1, None), (1, 3999, 1), (2, 7999, 5002)])


@pytest.mark.parametrize(
    ("lower", "upper", "tile_rows"), [(0, 10, 2000), (-7, 3, 2), (5, 5, 2000)]
)
def test_band_join_includes_both_bounds(spark, lower, upper, tile_rows):
    choice = random.Random(1).choice
    left, right = (
        [(choice([1, 1, 2, None]), choice(range(-40, 40)), n) for n in range(80)]
        for _ in range(2)
    )
    expected = [
        (a[2], b[2])
        for a in left
        for b in right
        if a[0] and a[0] == b[0] and lower <= b[1] - a[1] <= upper
    ]
    joined_df = band_join(
        spark.createDataFrame(
            [(key, at(t), n) for key, t, n in left], "key int, t timestamp_ntz, a int"
        ),
        spark.createDataFrame(
            [(key, at(t), n) for key, t, n in right], "key int, u timestamp_ntz, b int"
        ),
        ["key"],
        left_time="t",
        right_time="u",
        lower=lower * SECOND,
        upper=upper * SECOND,
        tile_rows=tile_rows,
    )
    assert expected
    assert_rows_equal(joined_df.select("a", "b"), expected)


@pytest.mark.parametrize("how", ["inner", "left", "left_anti"])
def test_lookup_join_salts_hot_keys_without_changing_rows(spark, small_blocks, how):
    facts_df = spark.range(900).selectExpr(
        "if(id % 3 = 0, 7, id % 40) AS key", "id", "map('a', id) AS extra"
    )
    dimension_df = spark.range(50).selectExpr("int(id % 25) AS key", "id AS value")
    with scoped_settings(
        spark,
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false",
        },
    ):
        joined_df = lookup_join(facts_df, dimension_df, ["key"], how)
        assert_rows_equal(joined_df, facts_df.join(dimension_df, "key", how))
        if how != "left_anti":
            assert (
                joined_df.where("key = 7")
                .select(spark_partition_id())
                .distinct()
                .count()
                > 4
            )


@pytest.mark.parametrize(("words", "most_passing"), [(1, 2000), (1000, 60)])
def test_join_prefilter_has_no_false_negatives_even_when_saturated(
    spark, monkeypatch, words, most_passing
):
    monkeypatch.setattr(skew, "_SIEVE_WORDS", words)
    df = spark.range(2000).selectExpr(
        "if(id = 0, 5000000000, nullif(id % 1000 - 500, 1)) AS key", "id"
    )
    keys_df = spark.range(60).selectExpr("int(nullif(id % 20 * 7 - 70, 0)) AS key")
    filtered_df = prefilter_by_join_keys(df, keys_df, ["key"])
    assert_rows_equal(
        lookup_join(keys_df, filtered_df, ["key"]), lookup_join(keys_df, df, ["key"])
    )
    assert 40 <= filtered_df.count() <= most_passing
    assert prefilter_by_join_keys(df, keys_df.limit(0), ["key"]).isEmpty()


def test_match_rules_treats_null_as_wildcard_in_rules_but_not_events(spark):
    events_df = spark.createDataFrame(
        [(1, "EUR", "DE"), (2, None, "DE"), (3, "eur", None)],
        "id int, currency string, country string",
    )
    rules_df = spark.createDataFrame(
        [
            ("all", None, None),
            ("euro", "EUR", None),
            ("german", None, "DE"),
            ("both", "EUR", "DE"),
            ("off", None, None),
        ],
        "rule string, currency string, country string",
    )
    matches_df = match_rules(
        events_df, rules_df, ["currency", "country"], col("rule") != "off"
    ).select("id", "rule")
    assert_rows_equal(
        matches_df,
        [
            (1, "all"),
            (1, "euro"),
            (1, "german"),
            (1, "both"),
            (2, "all"),
            (2, "german"),
            (3, "all"),
        ],
    )


def test_pair_with_timeout_consumes_both_rows_and_includes_bound(spark, any_blocks):
    events = [
        ("L", 0),
        ("R", 10),
        ("L", 15),
        ("L", 20),
        ("R", 31),
        ("R", 35),
        ("L", 36),
        ("R", 37),
        ("L", 38),
        ("R", 39),
    ]
    events_df = spark.createDataFrame(
        [(1, side, at(t), t) for side, t in events],
        "key int, side string, t timestamp_ntz, n int",
    )
    paired_df = pair_with_timeout(
        Timeline.of(events_df, ["key"], ["t"]), "side", "t", 10 * SECOND
    )
    assert_rows_equal(
        paired_df.select("n", "fate", "partner.n"),
        [
            (0, "matched", 10),
            (15, "replaced", None),
            (20, "timeout", None),
            (31, "replaced", None),
            (35, "matched", 36),
            (37, "matched", 38),
            (39, "timeout", None),
        ],
    )


def test_linked_as_of_join_handles_short_and_long_histories(spark, monkeypatch):
    monkeypatch.setattr(joins, "_PAIRS_PER_LOT", 50)
    choice = random.Random(0).choice
    versions = [
        (
            key,
            n,
            at(choice(range(0, 100, 5))),
            choice([False, False, True]),
            choice([None, "a", "b"]),
        )
        for n, key in enumerate([1] * 60 + [2] * 31 + [3] * 32 + [4, None])
    ]
    links = [
        (1, 2),
        (1, 3),
        (1, 4),
        (1, 4),
        (1, 9),
        (2, 1),
        (3, None),
        (4, 2),
        (None, 1),
        (None, 2),
    ]
    facts = [
        (
            n,
            choice([1, 1, 1, 2, 3, 4, 5, None]),
            choice([None, *map(at, range(20, 110, 5))]),
        )
        for n in range(100)
    ] * 2

    expected = []
    for fact_id, key, time in facts:
        for target in [
            target
            for source, target in links
            if key and target and time and source == key
        ]:
            candidates = [
                (v[2], v[1], v[3], v[4])
                for v in versions
                if v[0] == target and v[2] <= time
            ]
            *_, is_deleted, value = max(candidates, default=(True, None))
            expected += [] if is_deleted else [(fact_id, key, time, target, value)]
    version_schema = "key int, version_id int, update_time timestamp_ntz, is_deleted boolean, v string"
    joined_df = linked_as_of_join(
        spark.createDataFrame(facts, "id int, key int, event_time timestamp_ntz"),
        spark.createDataFrame(links, "key int, target int"),
        spark.createDataFrame(versions, version_schema),
        "key",
        "target",
        ["v"],
    )
    assert_rows_equal(joined_df.drop(LOT), expected)
