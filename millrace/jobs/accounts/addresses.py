"""Track each user's login attempts in keyed state with a TTL."""

from __future__ import annotations

from collections.abc import Iterator
from datetime import timedelta
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from millrace.functions.columns import not_null
from millrace.functions.times import DAY, HOUR
from millrace.keyed.on_streams import process_by_wall_clock, process_stream
from millrace.keyed.process import Context, KeyedProcess
from millrace.keyed.state import MapStateDescriptor, StateTtl, ValueStateDescriptor
from millrace.streaming.run import Run, RunOptions


class AddressSuccessCounters(KeyedProcess):
    """Counts a user's successful logins per IP address under two TTL policies.

    One counter refreshes its TTL only on a success, and the other on every attempt.
    """

    keys, order = ["user_id"], ["arrival_time", "login_id"]
    returns = """renewal string, login_id bigint, user_id bigint, ip string,
        prior_successes bigint, known_addresses bigint"""

    def __init__(self, ttl: timedelta = DAY):
        self.state = {
            "on_write": MapStateDescriptor("string", "bigint", StateTtl(ttl)),
            "on_access": MapStateDescriptor(
                "string", "bigint", StateTtl(ttl, renew_on_read=True)
            ),
        }

    def on_row(self, row: Any, context: Context) -> Iterator[tuple]:
        for ttl_policy, address_state in context.states.items():
            successes = address_state.get(row.ip, 0)
            yield ttl_policy, row.login_id, row.user_id, row.ip, successes, len(
                address_state
            )
            if row.succeeded:
                address_state.put(row.ip, successes + 1)


class FailureCounters(KeyedProcess):
    """Counts a user's consecutive failed logins, both overall and per IP address."""

    keys, order = ["user_id"], ["arrival_time", "login_id"]
    returns = "login_id bigint, user_id bigint, ip string, user_failures bigint, address_failures bigint"

    def __init__(self, ttl: timedelta):
        self.state = {
            "of_user": ValueStateDescriptor("bigint", StateTtl(ttl)),
            "of_address": MapStateDescriptor("string", "bigint", StateTtl(ttl)),
        }

    def on_row(self, row: Any, context: Context) -> Iterator[tuple]:
        user_state = context["of_user"]
        address_state = context["of_address"]
        user_failures = user_state.get(0)
        address_failures = address_state.get(row.ip, 0)
        yield row.login_id, row.user_id, row.ip, user_failures, address_failures
        if row.succeeded:
            user_state.clear()
            address_state.remove(row.ip)
        else:
            user_state.set(user_failures + 1)
            address_state.put(row.ip, address_failures + 1)


def select_login_attempts(logins: DataFrame) -> DataFrame:
    attempts = logins.where(
        not_null("user_id", "ip")
        & col("event_type").isin("LOGIN_SUCCESS", "LOGIN_FAIL")
    )
    return attempts.selectExpr(
        "user_id",
        "arrival_time",
        "login_id",
        "ip",
        "event_type = 'LOGIN_SUCCESS' AS succeeded",
    )


def familiar_address_checks(
    spark: SparkSession,
    input_dir: str,
    options: RunOptions | None = None,
    *,
    ttl: timedelta = DAY,
    wall_clock: bool = False,
) -> DataFrame:
    """For each login attempt, count the user's prior successes from that IP address, using state with a per-entry TTL.

    The TTL is based on row arrival times, so replays are deterministic. For live input, set `wall_clock` to use
    processing time instead and emit each result in the micro-batch in which the attempt arrives.
    """
    run = Run(spark, input_dir, options)
    attempts = select_login_attempts(run.stream("login_events"))
    checks = run.output("checks")
    if wall_clock:
        process_by_wall_clock(run, attempts, AddressSuccessCounters(ttl), checks.append)
    else:
        process_stream(
            run,
            attempts,
            AddressSuccessCounters(ttl),
            checks.append,
            arrives_in_order=True,
        )
    return checks.read()


def login_challenges(
    spark: SparkSession,
    input_dir: str,
    options: RunOptions | None = None,
    *,
    per_user: int = 5,
    per_address: int = 3,
    ttl: timedelta = HOUR,
) -> DataFrame:
    """Flag login attempts for a second-factor challenge after too many failures per user or per IP address.

    The counters are stored in Spark state with a TTL: a counter resets to zero after `ttl` of processing time
    without a new failure. Duplicate attempts count once if they arrive in the same micro-batch.
    """
    run = Run(spark, input_dir, options)
    challenges = run.output("challenges")
    needs_challenge = (col("user_failures") >= per_user) | (
        col("address_failures") >= per_address
    )

    def write_challenges(attempts: DataFrame, batch_id: int) -> None:
        challenges.append(attempts.where(needs_challenge), batch_id)

    process_by_wall_clock(
        run,
        select_login_attempts(run.stream("login_events")),
        FailureCounters(ttl),
        write_challenges,
    )
    return challenges.read()
