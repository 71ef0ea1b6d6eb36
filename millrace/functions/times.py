"""Arithmetic on UTC timestamps stored as TIMESTAMP_NTZ. All results are independent of the session time zone."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    current_timestamp,
    expr,
    hour,
    lit,
    lpad,
    pmod,
    timestamp_add,
    timestamp_micros,
    unix_micros,
    when,
)

from millrace.functions.columns import as_column

MICROSECOND = timedelta(microseconds=1)
MILLISECOND = timedelta(milliseconds=1)
SECOND = timedelta(seconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)
WEEK = timedelta(weeks=1)
ZERO_DURATION = timedelta(0)

EPOCH = datetime(1970, 1, 1)
# The epoch was a Thursday, so weekly windows need this offset to start on Monday.
MONDAY_OFFSET = 4 * DAY

_ISO_TIMESTAMP_PATTERN = r"\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}"


def duration_to_micros(duration: timedelta) -> int:
    return duration // MICROSECOND


def compute_watermark(time: datetime | None, delay: timedelta) -> datetime:
    """Return the watermark `time - delay`, or `datetime.min` if `time` is None or the result would underflow."""
    return max(time or datetime.min, datetime.min + delay) - delay


def timestamp_literal(time: datetime) -> Column:
    """Create a TIMESTAMP_NTZ literal from a naive UTC datetime."""
    return expr(f"TIMESTAMP_NTZ '{time.isoformat(' ')}'")


def micros_between(start: Column | str, end: Column | str) -> Column:
    return call_function("div", as_column(end) - as_column(start), lit(MICROSECOND))


def epoch_micros(time: Column | str) -> Column:
    return micros_between(timestamp_literal(EPOCH), time)


def from_epoch_micros(micros: Column | str) -> Column:
    return timestamp_add("MICROSECOND", micros, timestamp_literal(EPOCH))


def from_epoch_millis(millis: Column | str) -> Column:
    """Convert epoch milliseconds to a timestamp, returning null outside the years 1 to 9999."""
    millis = as_column(millis)
    in_range = millis.between(
        (datetime.min - EPOCH) // MILLISECOND, (datetime.max - EPOCH) // MILLISECOND
    )
    return when(in_range, from_epoch_micros(millis * 1000))


def to_zoned(time: Column | str) -> Column:
    """Convert `time` to the equivalent TIMESTAMP, the only type that Spark watermarks accept."""
    return timestamp_micros(epoch_micros(time))


def from_zoned(time: Column | str) -> Column:
    return from_epoch_micros(unix_micros(time))


def now() -> Column:
    """Return the current UTC timestamp, which is constant within a query or micro-batch."""
    return from_zoned(current_timestamp())


def floor_time(
    time: Column | str, size: timedelta, offset: timedelta = ZERO_DURATION
) -> Column:
    """Round `time` down to the start of its tumbling window of `size`, aligned to the epoch plus `offset`."""
    if size <= ZERO_DURATION:
        raise ValueError("size must be positive")
    micros = epoch_micros(time)
    return from_epoch_micros(
        micros
        - pmod(micros - duration_to_micros(offset), lit(duration_to_micros(size)))
    )


def parse_iso_utc(text: Column, allow_fraction: bool = True) -> Column:
    """Parse an ISO 8601 UTC timestamp such as 2026-03-04T15:00:00Z, returning null if it is invalid."""
    fraction_pattern = r"(\.\d+)?" if allow_fraction else ""
    well_formed = text.rlike(
        rf"\A(?!0000){_ISO_TIMESTAMP_PATTERN}{fraction_pattern}Z\z"
    )
    return when(well_formed, text.try_cast("timestamp_ntz"))


def format_date(time: Column | str) -> Column:
    """Format the date as yyyy-MM-dd."""
    return as_column(time).cast("date").cast("string")


def format_hour(time: Column | str) -> Column:
    """Format the hour of the day as two digits."""
    return lpad(hour(time).cast("string"), 2, "0")
