"""Strictly typed field extraction from JSON strings.

`from_json` coerces numbers to strings and tolerates trailing garbage. These helpers parse once to a
VARIANT and return null for a field whose JSON type does not match the declared type. If an object has
duplicate keys, the last value is used.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    concat,
    explode,
    lit,
    lower,
    map_entries,
    schema_of_variant,
    struct,
    substring_index,
    transform,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
)

from millrace.session import allow_duplicate_json_keys


def is_json_object(json_col: str) -> Column:
    """Check whether a string column contains exactly one JSON object."""
    allow_duplicate_json_keys(SparkSession.active())
    return _is_single_object(json_col, _parse_with_sentinel(json_col))


def with_json_object(df: DataFrame, json_col: str, name: str) -> DataFrame:
    """Add the parsed object as column `name`, which is null unless `json_col` contains exactly one JSON object.

    Parsing is wrapped in a generator so that Spark cannot inline it into every expression that reads a field.
    """
    allow_duplicate_json_keys(df.sparkSession)
    parsed = df.withColumn(name, explode(array(_parse_with_sentinel(json_col))))
    return parsed.withColumn(
        name,
        when(
            _is_single_object(json_col, name), try_variant_get(name, "$[0]", "variant")
        ),
    )


def _parse_with_sentinel(json_col: str) -> Column:
    """Parse the input wrapped in a JSON array, with its hash appended as a sentinel.

    The input cannot forge its own hash, so the sentinel is at index 1 only if the input is exactly one JSON value.
    """
    return try_parse_json(
        concat(
            lit("["), json_col, lit(","), xxhash64(json_col).cast("string"), lit("]")
        )
    )


def _is_single_object(json_col: str, parsed: Column | str) -> Column:
    return try_variant_get(parsed, "$[1]", "bigint").eqNullSafe(
        xxhash64(json_col)
    ) & col(json_col).rlike(r"\A\s*\{")


def _path(name: str) -> str:
    return f"$['{name}']" if '"' in name else f'$["{name}"]'


def has_field(document: Column | str, name: str) -> Column:
    """Check whether the object contains the field, even if its value is null."""
    return try_variant_get(document, _path(name), "variant").isNotNull()


def json_field(document: Column | str, name: str, data_type: str) -> Column:
    """Extract a field as `data_type`, or null if it is missing, has a different JSON type or is out of range.

    Integer types accept only JSON integers, while `double` and `decimal(p,s)` accept any JSON number.
    """
    actual_type = schema_of_variant(try_variant_get(document, _path(name), "variant"))
    if data_type in ("int", "bigint"):
        type_matches = actual_type == "BIGINT"
    elif data_type in ("string", "boolean"):
        type_matches = actual_type == data_type.upper()
    elif data_type == "double" or data_type.startswith("decimal"):
        type_matches = actual_type.rlike("^(BIGINT|DECIMAL|DOUBLE)")
    elif data_type == "array<variant>":
        type_matches = actual_type.startswith("ARRAY")
    else:
        raise ValueError(f"a JSON field cannot be read as {data_type}")
    return when(type_matches, try_variant_get(document, _path(name), data_type))


def json_fields(document: Column | str, schema: Mapping[str, str]) -> list[Column]:
    """Extract one column per field in `schema`, which maps field names to data types."""
    return [
        json_field(document, name, data_type).alias(name)
        for name, data_type in schema.items()
    ]


def field_types(document: Column | str) -> Column:
    """Return an array of (`field`, `json_type`) structs, one per field of the object.

    `json_type` is one of null, boolean, number, string, array or object.
    """

    def describe_field(entry: Column) -> Column:
        base_type = lower(substring_index(schema_of_variant(entry["value"]), "<", 1))
        json_type = when(
            base_type.isin("boolean", "string", "array", "object"), base_type
        ).when(base_type != "void", "number")
        return struct(
            entry["key"].alias("field"), json_type.otherwise("null").alias("json_type")
        )

    return transform(
        map_entries(try_variant_get(document, "$", "map<string, variant>")),
        describe_field,
    )
