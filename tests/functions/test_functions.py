from datetime import datetime
from decimal import Decimal

import pytest
from pyspark.sql.functions import col, expr, isnotnull

from millrace.functions.columns import sql_text
from millrace.functions.geo import great_circle_km
from millrace.functions.json_fields import (
    has_field,
    is_json_object,
    json_field,
    with_json_object,
)
from millrace.functions.text import to_partition_name
from millrace.functions.times import (
    HOUR,
    floor_time,
    from_epoch_millis,
    from_zoned,
    parse_iso_utc,
    to_zoned,
)
from millrace.functions.vectors import vector_validation_error
from tests.support import at


def evaluate(spark, expression, data_type: str, values) -> list:
    df = spark.createDataFrame(list(enumerate(values)), f"n int, v {data_type}")
    if data_type == "string":
        df = with_json_object(df, "v", "document")
    return [
        result
        for _, result in sorted(
            df.select("n", expression).collect(), key=lambda row: row.n
        )
    ]


def check(spark, expression, data_type: str, expected: dict) -> None:
    assert (
        dict(zip(expected, evaluate(spark, expression, data_type, expected)))
        == expected
    )


def test_json_validation_accepts_only_a_single_complete_object(spark):
    # The invalid documents are synthetic test data.
    valid = ["{}", ' {"a": [1]}\n', '{"a":1,"x":1,"x":2}']
    invalid = [
        None,
        "",
        "[]",
        "7",
        '{"a": 1',
        '{"a": 1} x',
        "{}{}",
        "{},{}",
        "{}]",
        "{'a': 1}",
        '{"a": NaN}',
    ]
    invalid += ['{"a":1},"end of millrace document"', '{"a":1},0]']
    for is_object in (is_json_object("v"), isnotnull("document")):
        check(
            spark,
            is_object,
            "string",
            {text: text in valid for text in valid + invalid},
        )


@pytest.mark.parametrize(
    ("data_type", "expected"),
    [
        (
            "bigint",
            {
                "-7": -7,
                "7.0": None,
                "7e0": None,
                '"7"': None,
                "true": None,
                str(2**63 - 1): 2**63 - 1,
                str(2**63): None,
            },
        ),
        ("int", {str(2**31 - 1): 2**31 - 1, str(2**31): None}),
        ("string", {'"\\u00e9"': "é", '""': "", "7": None, "{}": None, "null": None}),
        (
            "decimal(10,2)",
            {
                "1.005": Decimal("1.01"),
                "2": Decimal(2),
                "1e2": Decimal(100),
                '"1"': None,
                "1e30": None,
            },
        ),
    ],
)
def test_json_field_returns_null_on_type_mismatch(spark, data_type, expected):
    documents = {f'{{"a.b": {text}}}': value for text, value in expected.items()}
    check(spark, json_field("document", "a.b", data_type), "string", documents)


def test_has_field_distinguishes_null_from_missing(spark):
    check(
        spark,
        has_field("document", "a"),
        "string",
        {'{"a": null}': True, '{"A": 1}': False},
    )


def test_parses_iso_utc_timestamps(spark):
    invalid = [
        "2026-02-30T00:00:00Z",
        "2026-03-08T24:00:00Z",
        "2026-03-08 02:00:00",
        "2026-03-08T02:00:00Z\n",
        "soon",
        None,
    ]
    valid = {"2026-03-08T02:00:00Z": at(0), "2026-03-08T02:00:00.25Z": at(0.25)}
    check(spark, parse_iso_utc(col("v")), "string", valid | dict.fromkeys(invalid))


def test_time_arithmetic_ignores_session_time_zone(spark):
    check(
        spark,
        from_zoned(to_zoned("v")),
        "timestamp_ntz",
        {at(1800.000001): at(1800.000001), None: None},
    )
    check(
        spark,
        floor_time("v", HOUR),
        "timestamp_ntz",
        {at(3599): at(0), datetime(1969, 1, 1, 0, 1): datetime(1969, 1, 1)},
    )
    check(
        spark,
        from_epoch_millis("v"),
        "bigint",
        {1772935200001: at(0.001), 2**63 - 1: None, -(2**63): None},
    )


def test_great_circle_distance_to_antipode(spark):
    origin = expr("named_struct('lat', 10D, 'lon', 20D)")
    antipode = expr("named_struct('lat', -10D, 'lon', -160D)")
    assert evaluate(
        spark, great_circle_km(origin, antipode), "int", [0]
    ) == pytest.approx([20015.087])


def test_vector_validation_errors(spark):
    vectors = [
        [0.0, 1.0],
        None,
        [1.0],
        [1.0, None],
        [1.0, float("inf")],
        [float("nan"), 1.0],
        [0.0, -0.0],
    ]
    expected_errors = [
        None,
        "missing",
        "wrong_dimension",
        "not_finite",
        "not_finite",
        "not_finite",
        "all_zero",
    ]
    assert (
        evaluate(spark, vector_validation_error("v", 2), "array<float>", vectors)
        == expected_errors
    )


def test_special_characters_in_partition_names_and_sql_literals(spark):
    check(
        spark,
        to_partition_name(col("v")),
        "string",
        {"a/b": "a_b", "café": "caf_", "": "_empty_", None: "_null_"},
    )
    assert evaluate(spark, expr(sql_text("it's a \\ test")), "int", [0]) == [
        "it's a \\ test"
    ]
