"""Detect runs of sizeable payments that lead up to a large payment."""

from __future__ import annotations

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, max_by, min_by, try_divide, when

from millrace.functions.columns import not_null
from millrace.functions.times import HOUR
from millrace.jobs.fraud.spending import PAYMENT_ORDER
from millrace.operators.greedy import select_non_overlapping
from millrace.operators.repeats import Repeat, match_runs, matched_rows
from millrace.operators.timeline import Timeline
from millrace.session import run_concurrently, materialize
from millrace.sources.inputs import read_input
from millrace.streaming.routing import union_all

# Quantifier options for the sizeable-payment step, by rule. The relaxed rule also skips all smaller payments.
REPEAT_RULES = {
    "greedy": {},
    "reluctant": {"reluctant": True},
    "optional": {"least": 0},
    "relaxed": {},
}


def payment_buildups(
    spark: SparkSession,
    input_dir: str,
    *,
    sizeable_above: int = 100,
    large_above: int = 1000,
    within: timedelta = HOUR,
) -> DataFrame:
    """Find runs of sizeable payments that end in a large payment, under each of four repetition rules.

    A large payment also counts as sizeable, so it can end or extend a run. Matches do not overlap within a rule.
    """
    payments = read_input(spark, input_dir, "payments").where(
        not_null("user_id", "event_time", "amount")
    )
    is_sizeable = col("amount") > sizeable_above
    is_large = col("amount") > large_above
    candidate_users = payments.where(is_large).select("user_id").distinct()
    payments = payments.select("user_id", *PAYMENT_ORDER, "amount").distinct()
    payments = materialize(payments.join(candidate_users, "user_id", "left_semi"))

    def match_rule(rule: str) -> DataFrame:
        eligible = (
            payments.where(is_sizeable | is_large) if rule == "relaxed" else payments
        )
        timeline = Timeline.of(eligible, ["user_id"], PAYMENT_ORDER)
        pattern = [
            Repeat("run", is_sizeable, **REPEAT_RULES[rule]),
            Repeat("closing", is_large, single=True),
        ]
        matches = select_non_overlapping(
            match_runs(timeline, pattern, [], within),
            col("position"),
            col("closing.last.position"),
        )
        return matched_rows(
            timeline, matches.rows.where("picked"), ["run", "closing"]
        ).withColumn("rule", lit(rule))

    run_amount = when(col("classifier") == "run", col("amount"))
    matched = union_all(
        *run_concurrently(*[partial(match_rule, rule) for rule in REPEAT_RULES])
    )
    match_stats = matched.groupBy(
        col("rule").alias("repeat_rule"), "user_id", "match_start"
    ).agg(
        max_by("payment_id", "position").alias("closing_payment_id"),
        min_by("payment_id", "position").alias("first_payment_id"),
        count(run_amount).alias("run_count"),
        F.min(run_amount).alias("min_amount"),
        F.max(run_amount).alias("max_amount"),
        try_divide(F.sum(run_amount).cast("double"), count(run_amount)).alias(
            "avg_amount"
        ),
    )
    return match_stats.select(
        "repeat_rule", "closing_payment_id", "user_id", *match_stats.columns[-5:]
    )
