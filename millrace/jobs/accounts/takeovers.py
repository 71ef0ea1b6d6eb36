"""Detect credential changes that suggest an account takeover."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from millrace.functions.columns import not_null
from millrace.functions.times import DAY, MINUTE
from millrace.jobs.accounts.failed_logins import is_event_type, read_login_timeline
from millrace.operators.patterns import Match, Pattern, match_pattern, step
from millrace.operators.ranking import earliest_per_key
from millrace.operators.sequences import Stage, followed_by
from millrace.operators.timeline import Timeline
from millrace.sources.table import Table
from millrace.streaming.event_order import EventTimeBatch, process_in_event_order
from millrace.streaming.merging import union_with_stored
from millrace.streaming.routing import union_all
from millrace.streaming.run import Run, RunOptions

CONTACT_CHANGES = ("EMAIL_CHANGE", "PHONE_CHANGE")


def union_account_events(logins: DataFrame, payments: DataFrame) -> DataFrame:
    """Union logins and payments (batch or streaming), dropping null event times. The row key is (`is_login`, `id`)."""
    common_cols = ["user_id", "event_time", "arrival_time"]
    return union_all(
        logins.selectExpr(
            *common_cols, "true AS is_login", "login_id AS id", "event_type", "ip"
        ),
        payments.selectExpr(
            *common_cols, "false AS is_login", "payment_id AS id", "amount"
        ),
    ).where(not_null("event_time"))


def first_logins(events: DataFrame) -> DataFrame:
    """Return each user's first successful login from each IP address."""
    successes = events.where(is_event_type("LOGIN_SUCCESS") & not_null("user_id", "ip"))
    projected = successes.select("user_id", "ip", "event_time", "id")
    earliest_logins = earliest_per_key(
        projected, ["user_id", "ip"], ["event_time", "id"]
    )
    return earliest_logins.selectExpr(
        "*", "true AS is_login", "'LOGIN_SUCCESS' AS event_type"
    )


def first_logins_with_state(events: DataFrame, state: Table, version: int) -> DataFrame:
    """Compute `first_logins` for the IP addresses in a micro-batch, using and updating the history in `state`."""
    state.upsert(
        first_logins(union_with_stored(state, first_logins(events), version)), version
    )
    return state.written(version)


@dataclass(frozen=True)
class TakeoverRule:
    """Matches a login from a new IP address followed by a password change, a contact change and a large payment.

    Each step must occur within its time limit.
    """

    password_within: timedelta = 5 * MINUTE
    contact_within: timedelta = 10 * MINUTE
    payment_within: timedelta = DAY
    payment_above: int = 1000

    @property
    def span(self) -> timedelta:
        return self.password_within + self.contact_within + self.payment_within

    def follows_login(self) -> Column:
        return is_event_type("PASSWORD_CHANGE", *CONTACT_CHANGES) | (
            col("amount") > self.payment_above
        )

    def matches(self, events: DataFrame, new_ip_logins: DataFrame) -> DataFrame:
        candidates = union_all(
            new_ip_logins,
            events.where(not_null("user_id") & self.follows_login()).drop("ip"),
        )
        # Payments sort before account events with the same timestamp, since a matching payment must be strictly later.
        timeline = Timeline.of(
            candidates, ["user_id"], ["event_time", "is_login", "id"], distinct=True
        )
        stages = [
            Stage("login", is_event_type("LOGIN_SUCCESS")),
            Stage("password", is_event_type("PASSWORD_CHANGE"), self.password_within),
            Stage("contact", is_event_type(*CONTACT_CHANGES), self.contact_within),
            Stage("payment", ~col("is_login"), self.payment_within),
        ]
        complete_matches = followed_by(timeline, stages, ["id", "amount"]).rows.where(
            not_null("payment")
        )
        return complete_matches.selectExpr(
            "id AS login_id",
            "user_id",
            "ip",
            "event_time AS login_time",
            "password.event_time AS password_time",
            "contact.event_time AS contact_time",
            "payment.event_time AS payment_time",
            "payment.id AS payment_id",
            "payment.amount AS amount",
        )


def account_takeover_alerts(
    spark: SparkSession,
    input_dir: str,
    options: RunOptions | None = None,
    *,
    rule: TakeoverRule = TakeoverRule(),
) -> DataFrame:
    """Alert on a login from a new IP address followed by a password change, a contact change and a large payment."""
    run = Run(spark, input_dir, options)
    events = union_account_events(run.read("login_events"), run.read("payments"))
    return run.publish("alerts", rule.matches(events, first_logins(events)))


def live_takeover_alerts(
    spark: SparkSession,
    input_dir: str,
    options: RunOptions | None = None,
    *,
    rule: TakeoverRule = TakeoverRule(),
) -> DataFrame:
    """Stream the results of `account_takeover_alerts`, appending each alert once event time passes its payment."""
    run = Run(spark, input_dir, options)
    alerts = run.output("alerts")
    address_state = run.state("addresses", ["user_id", "ip"])

    def emit_alerts(batch: EventTimeBatch) -> None:
        matches = rule.matches(
            batch.rows,
            first_logins_with_state(batch.rows, address_state, batch.version),
        )
        alerts.append(matches.where(batch.covers("payment_time")), batch.version)

    events = union_account_events(
        run.stream("login_events"), run.stream("payments")
    ).drop("arrival_time")
    process_in_event_order(
        run,
        events.where(is_event_type("LOGIN_SUCCESS") | rule.follows_login()),
        emit_alerts,
        lookback=rule.span,
    )
    return alerts.read()


def credential_change_paths(
    spark: SparkSession, input_dir: str, *, within: timedelta = 10 * MINUTE
) -> DataFrame:
    """Find short, completed sessions that change credentials through account recovery or a contact change."""

    def event_step(name: str, *event_types: str) -> Pattern:
        return step(name, lambda row, _: row.event_type.isin(*event_types))

    recovery_path = event_step("recovery", "LOGIN_RECOVERY").then(
        event_step("change", "PASSWORD_CHANGE")
    )
    contact_path = event_step("login", "LOGIN_SUCCESS").then(
        event_step("change", *CONTACT_CHANGES).times(1, 2)
    )
    middle_steps = step("middle").times(0, 3, reluctant=True)
    pattern = (
        (recovery_path | contact_path)
        .then(middle_steps)
        .then(event_step("end", "LOGIN_SUCCESS", "LOGOUT"))
    )

    def build_measures(match: Match) -> dict[str, Column]:
        return {
            "last_login_id": match.last().login_id,
            "path": lit("recovery" if match.rows("recovery") else "contact"),
            "middle_count": match.count("middle"),
            "row_count": match.count(),
        }

    matches = match_pattern(
        read_login_timeline(spark, input_dir), pattern, build_measures, within=within
    ).rows
    return matches.selectExpr(
        "login_id AS first_login_id",
        "last_login_id",
        "user_id",
        "path",
        "middle_count",
        "row_count",
    )
