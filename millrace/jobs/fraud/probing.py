"""Detect card limit probing: sequences of small payments with increasing amounts."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from millrace.functions.columns import not_null
from millrace.functions.times import MINUTE
from millrace.operators.chains import Step, aggregate_matches
from millrace.operators.timeline import Timeline
from millrace.sources.inputs import read_input


def _read_payment_timeline(
    spark: SparkSession, input_dir: str, *extra_cols: str
) -> Timeline:
    payments = read_input(spark, input_dir, "payments").where(
        not_null("user_id", "event_time", "amount")
    )
    payments = payments.select(
        "user_id", "event_time", "payment_id", "amount", *extra_cols
    )
    return Timeline.of(
        payments, ["user_id"], ["event_time", "payment_id"], distinct=True
    )


def limit_probing_chains(
    spark: SparkSession,
    input_dir: str,
    *,
    tiny_below: int = 10,
    large_above: int = 1000,
    within: timedelta = 10 * MINUTE,
) -> DataFrame:
    """Count and summarize all increasing subsequences of small payments, of any length, before each large payment."""
    amount = col("amount")
    probe_step = Step(amount < tiny_below, takes="any", rising=True)
    chains = aggregate_matches(
        _read_payment_timeline(spark, input_dir),
        [probe_step],
        amount > large_above,
        amount * 100,
        within,
    )
    return chains.selectExpr(
        "payment_id",
        "user_id",
        "candidates AS probe_count",
        "match_count AS chain_count",
        "longest AS longest_chain",
        "try_cast(greatest_total / 100 AS decimal(18,2)) AS max_chain_total",
    )


def declined_retry_paths(
    spark: SparkSession, input_dir: str, *, within: timedelta = 30 * MINUTE
) -> DataFrame:
    """Find approvals that follow a user's earlier approval and a run of declines, and count the matching paths.

    A path includes every decline between its first and last decline. Other payments in between are skipped.
    """
    is_approved = col("status") == "approved"
    is_declined = col("status") == "declined"
    timeline = _read_payment_timeline(spark, input_dir, "status")
    declined_cents = when(is_declined, col("amount") * 100)
    paths = aggregate_matches(
        timeline,
        [Step(is_approved), Step(is_declined, takes="each")],
        is_approved,
        declined_cents,
        within,
    )
    return paths.selectExpr(
        "payment_id",
        "user_id",
        "match_count AS path_count",
        "longest - 1 AS most_declines",
        "try_cast(greatest_total / 100 AS decimal(18,2)) AS most_declined",
    )
