"""Detect brute-force login attempts."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, isnull, lit, struct

from millrace.functions.columns import not_null
from millrace.functions.times import MINUTE
from millrace.operators.patterns import Match, match_pattern, step
from millrace.operators.runs import measure_preceding_run
from millrace.operators.sequences import Stage, followed_by_any
from millrace.operators.timeline import Timeline
from millrace.session import materialize
from millrace.sources.inputs import read_input
from millrace.streaming.event_order import EventTimeBatch, process_in_event_order
from millrace.streaming.run import Run, RunOptions

LOGIN_ORDER = ["event_time", "login_id"]


def is_event_type(*event_types: str) -> Column:
    return col("event_type").isin(*event_types)


def read_login_timeline(spark: SparkSession, input_dir: str) -> Timeline:
    """Read each user's account events, deduplicated and ordered by event time."""
    events = read_input(spark, input_dir, "login_events").where(
        not_null("user_id", "event_time")
    )
    return Timeline.of(
        events.select("user_id", *LOGIN_ORDER, "event_type"),
        ["user_id"],
        LOGIN_ORDER,
        distinct=True,
    )


def brute_force_blocks(
    spark: SparkSession,
    input_dir: str,
    options: RunOptions | None = None,
    *,
    attempts: int = 3,
    within: timedelta = MINUTE,
) -> DataFrame:
    """Emit an account block request after a burst of failed logins. Each failure belongs to at most one burst."""
    run = Run(spark, input_dir, options)
    alerts = run.output("alerts")
    unmatched_state = run.state("unused_failures")

    def build_measures(match: Match) -> dict[str, Column]:
        return {
            "fail_end_time": match.last().event_time,
            "last_login_id": match.last().login_id,
        }

    def detect_bursts(batch: EventTimeBatch) -> None:
        failures = batch.resume(unmatched_state, batch.rows)
        timeline = Timeline.of(failures, ["user_id"], LOGIN_ORDER, distinct=True)
        bursts = match_pattern(
            timeline, step("failure").times(attempts), build_measures, within=within
        ).rows.selectExpr(
            "login_id AS first_login_id",
            "user_id",
            "event_time AS fail_start_time",
            "fail_end_time",
            "'brute_force' AS reason",
            "last_login_id",
        )
        alerts.append(bursts, batch.version)

        burst_end = expr(
            "struct(fail_end_time AS event_time, last_login_id AS login_id)"
        )
        last_matched = (
            alerts.written(batch.version)
            .groupBy("user_id")
            .agg(F.max(burst_end).alias("used_through"))
        )
        recent = failures.where(batch.is_pending(col("event_time") + within)).join(
            last_matched, "user_id", "left"
        )
        is_unmatched = isnull("used_through") | (
            struct(*LOGIN_ORDER) > col("used_through")
        )
        batch.carry(unmatched_state, recent.where(is_unmatched).drop("used_through"))

    failed_logins = run.stream("login_events").where(
        is_event_type("LOGIN_FAIL") & not_null("user_id")
    )
    process_in_event_order(
        run, failed_logins.select("user_id", *LOGIN_ORDER), detect_bursts
    )
    return alerts.read().drop("last_login_id")


def failed_logins_then_success(
    spark: SparkSession,
    input_dir: str,
    *,
    attempts: int = 3,
    within: timedelta = MINUTE,
) -> DataFrame:
    """Find successful logins that immediately follow a run of recent failures, suggesting a guessed password."""
    timeline = read_login_timeline(spark, input_dir)
    runs = measure_preceding_run(
        timeline,
        is_event_type("LOGIN_FAIL"),
        is_event_type("LOGIN_SUCCESS"),
        LOGIN_ORDER,
        within=within,
    )
    return runs.where(col("run_length") >= attempts).selectExpr(
        "login_id",
        "user_id",
        "run_length AS fail_count",
        "run_start AS fail_start_time",
        "event_time AS success_time",
    )


def failed_login_triples(
    spark: SparkSession, input_dir: str, *, within: timedelta = MINUTE
) -> DataFrame:
    """List every combination of three failed logins within a time window, to compare stricter and looser alert rules.

    `contiguity` is `strict` if the events are adjacent, `relaxed` if only other event types intervene, else `any`.
    """
    timeline = read_login_timeline(spark, input_dir).running_sum(
        nth_event=lit(1), nth_failure=is_event_type("LOGIN_FAIL").cast("int")
    )
    failures = materialize(
        timeline.rows.where(is_event_type("LOGIN_FAIL")).drop("event_type")
    )
    stages = [Stage(name, lit(True)) for name in ("first", "second", "third")]
    return followed_by_any(
        failures, ["user_id"], LOGIN_ORDER, stages, within
    ).selectExpr(
        "first.login_id AS first_login_id",
        "second.login_id AS second_login_id",
        "third.login_id AS third_login_id",
        "user_id",
        """CASE WHEN third.nth_event - first.nth_event = 2 THEN 'strict'
                WHEN third.nth_failure - first.nth_failure = 2 THEN 'relaxed'
                ELSE 'any' END AS contiguity""",
    )
