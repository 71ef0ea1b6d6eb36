"""Text functions for tokenization, phone number extraction, stable hashing and partition names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    conv,
    lit,
    md5,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    substring,
    when,
)

# A phone number: optional country code, optional bracketed area code, and two more groups of digits.
PHONE_PATTERN = r"\+?\d{1,3}[-.\s]?\(?\d{1,4}\)?[-.\s]?\d{1,4}[-.\s]?\d{1,9}"

_MAX_PARTITION_NAME_LENGTH = 60


def words(text: Column) -> Column:
    """Extract all words, defined as maximal runs of ASCII letters, digits and underscores."""
    return regexp_extract_all(text, lit(r"\w+"), 0)


def extract_phone_number(text: Column) -> Column:
    """Return the first phone number in `text`, or an empty string if there is none."""
    return coalesce(regexp_extract(text, PHONE_PATTERN, 0), lit(""))


def md5_prefix_to_int(value: Column, hex_digits: int = 8) -> Column:
    """Hash `value` as a string with MD5 and return the leading hex digits as an integer, reproducible in any engine."""
    return conv(substring(md5(value.cast("string")), 1, hex_digits), 16, 10).cast(
        "bigint"
    )


def to_partition_name(text: Column) -> Column:
    """Sanitize `text` into a short ASCII partition name. Names can collide, so store the original text as well."""
    sanitized = substring(
        regexp_replace(text, r"[^A-Za-z0-9]+", "_"), 1, _MAX_PARTITION_NAME_LENGTH
    )
    return (
        when(text.isNull(), "_null_").when(text == "", "_empty_").otherwise(sanitized)
    )
