"""Stream-stream interval joins on event time, backed by Spark's state store."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    explode,
    explode_outer,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from millrace.functions.columns import not_null, quoted
from millrace.functions.times import MILLISECOND, floor_time
from millrace.streaming.run import Run
from millrace.streaming.timers import EventClock


@dataclass(frozen=True)
class JoinSide:
    """A stream and its `timestamp_ntz` column. If `identity` is set, rows are deduplicated on it and `time`."""

    rows: DataFrame
    time: str
    identity: Sequence[str] = ()


def join_streams(
    run: Run,
    left: JoinSide,
    right: JoinSide,
    keys: Sequence[str],
    *,
    lower: timedelta,
    upper: timedelta,
    how: str = "left",
    salts: Column | int = 1,
    extra: dict[str, Column] | None = None,
    output: str = "joined",
) -> DataFrame:
    """Join on `keys` where the right time is `lower` to `upper` after the left (inclusive), appending to `output`.

    A match is written as soon as both rows arrive. A left join also writes each unmatched left row once, padded with
    nulls, when the watermark passes its join interval or a final run ends, so no row is ever retracted. Rows that can
    no longer match are evicted from state. Late rows are dropped and reported as a metric, and rows with a null time
    are filtered out. Null keys never match. Non-key column names must differ between the two sides; `extra` columns
    are computed from the joined columns. Returns the contents of the output.

    Each key's rows are partitioned into time buckets as wide as the join interval; rows with a null key are
    distributed by a content hash. If one bucket of a key is too large for a task, `salts` spreads its left rows over
    that many salt values and replicates the right rows to each. It may be an expression over the keys, and must not
    change across restarts.
    """
    if how not in ("inner", "left") or upper < lower:
        raise ValueError("the join must be 'inner' or 'left', and its band not empty")
    clock = EventClock(run)
    bucket_width = max(upper - lower, MILLISECOND)
    salts = lit(salts)

    def prepare_side(side: JoinSide, df: DataFrame, clock_col: str) -> DataFrame:
        df = clock.attach(df, side.time, clock_col)
        return df.dropDuplicates([*side.identity, clock_col]) if side.identity else df

    # A struct is never null, so Spark infers no not-null filter from the join that would drop the clock's sentinel row.
    def build_join_key(bucket: Column, salt: Column) -> Column:
        return struct(*keys, bucket.alias("_slot"), salt.cast("long").alias("_salt"))

    row_hash = xxhash64(left.time, *left.identity)
    left_salt = when(not_null(*keys), pmod(row_hash, salts)).otherwise(row_hash)
    left_df = prepare_side(left, left.rows, "_left_clock").withColumn(
        "_here", build_join_key(floor_time(left.time, bucket_width), left_salt)
    )
    first_bucket = floor_time(col(right.time) - upper, bucket_width)
    right_df = (
        prepare_side(right, right.rows.where(not_null(*keys)), "_right_clock")
        .withColumn("_slot", explode(array(first_bucket, first_bucket + bucket_width)))
        .withColumn("_salt", explode_outer(sequence(lit(0), salts - 1)))
        .withColumn("_there", build_join_key(col("_slot"), col("_salt")))
        .drop(*keys, "_slot", "_salt")
    )
    since, until = (col("_left_clock") + bound for bound in (lower, upper))
    condition = (
        (col("_here") == col("_there"))
        & (col("_right_clock") >= since)
        & (col("_right_clock") <= until)
    )
    columns = [
        *left.rows.columns,
        *(name for name in right.rows.columns if name not in keys),
    ]
    sink = run.output(output)
    clock.consume(
        left_df.join(right_df, condition, how)
        .select(*map(quoted, columns))
        .withColumns(extra or {}),
        sink.append,
    )
    return sink.read()
