"""Real-time fraud alerts with corrections for late-arriving events."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    greatest,
    isnull,
    lit,
    struct,
    when,
)

from millrace.functions.columns import not_null
from millrace.functions.times import (
    HOUR,
    ZERO_DURATION,
    SECOND,
    compute_watermark,
    timestamp_literal,
)
from millrace.jobs.accounts.failed_logins import is_event_type
from millrace.jobs.accounts.takeovers import TakeoverRule, union_account_events
from millrace.jobs.fraud.payment_patterns import CardTestingRule
from millrace.operators.skew import lookup_join
from millrace.session import run_concurrently, materialize
from millrace.sources.sinks import DELETED
from millrace.streaming.arrivals import ArrivalBatch, process_in_arrival_order
from millrace.streaming.event_order import EventTimeBatch
from millrace.streaming.keyed_state import KeyedState
from millrace.streaming.merging import union_with_stored
from millrace.streaming.routing import union_all
from millrace.streaming.run import Run, RunOptions

ALERT_COLUMNS = ["pattern", "payment_id", "user_id", "event_time", "amount"]
_EVENT_TIME_EXPRS = {
    "login_time": "if(is_login, event_time, NULL)",
    "payment_time": "if(is_login, NULL, event_time)",
}
# Used as a table's leading key so that corrections can skip files from earlier dates.
_DATE_COLUMN = "event_date"


def live_fraud_monitor(
    spark: SparkSession,
    input_dir: str,
    options: RunOptions | None = None,
    *,
    delay: timedelta = 20 * SECOND,
    correct_every: timedelta = HOUR,
    card_testing: CardTestingRule = CardTestingRule(),
    takeover: TakeoverRule = TakeoverRule(),
) -> DataFrame:
    """Detect card testing and account takeovers in real time, then add or retract alerts based on late events.

    An event is late if it is more than `delay` behind its source table's high-water mark. Late events are excluded
    from the live `alerts` and written to `late_events`. Once per `correct_every` of event time, and at the end of
    the input, payments that new late events could affect are reprocessed and the differences are upserted into the
    `corrections` output. Each pass reads only the dates around those events, regardless of the stream's age, and
    reports the number of reprocessed events as the `rematched` metric.
    """
    run = Run(spark, input_dir, options)
    alerts = run.output("alerts")
    late_events = run.output("late_events")
    corrections = run.output("corrections", [_DATE_COLUMN, "pattern", "payment_id"])
    issued_alerts = run.state("issued", corrections.keys)
    recent_events = run.state("recent")
    pending_intervals = run.state("doubts")
    history = run.state("history", [_DATE_COLUMN, "is_login", "id"])
    first_logins = run.state("first_logins", [_DATE_COLUMN, "id"])
    address_state = KeyedState(run, "addresses", ["user_id", "ip"])
    max_lookback = max(takeover.span, card_testing.within)

    def find_matches(
        events: DataFrame, new_ip_logins: DataFrame, is_due: Column
    ) -> DataFrame:
        card_testing_matches = card_testing.matches(
            events.where("NOT is_login").withColumnRenamed("id", "payment_id")
        )
        card_testing_matches = card_testing_matches.selectExpr(
            "'card_testing'", "payment_id", "user_id", "large_tx_time", "large_amount"
        )
        takeover_matches = takeover.matches(events, new_ip_logins)
        takeover_matches = takeover_matches.selectExpr(
            "'takeover'", "payment_id", "user_id", "payment_time", "amount"
        )
        return (
            card_testing_matches.union(takeover_matches)
            .toDF(*ALERT_COLUMNS)
            .where(is_due)
            .distinct()
        )

    def emit_alerts(
        batch: EventTimeBatch, events: DataFrame, new_ip_logins: DataFrame
    ) -> None:
        alerts.append(
            find_matches(events, new_ip_logins, batch.covers("event_time")),
            batch.version,
        )
        issued_alerts.upsert(
            _with_event_date(alerts.written(batch.version)), batch.version
        )
        takeover_retention = when(
            col("is_login") | (col("amount") > takeover.payment_above),
            lit(takeover.span),
        )
        expires_at = col("event_time") + greatest(
            takeover_retention, lit(card_testing.within)
        )
        batch.carry(recent_events, events.where(batch.is_pending(expires_at)))

    def emit_corrections(batch: EventTimeBatch, intervals: DataFrame) -> None:
        start_date = compute_watermark(
            intervals.agg(F.min("since")).first()[0] or datetime.max, max_lookback
        ).date()

        def filter_to_intervals(
            df: DataFrame, lookback: timedelta = ZERO_DURATION
        ) -> DataFrame:
            joined = lookup_join(
                df.where(col(_DATE_COLUMN) >= start_date), intervals, ["user_id"]
            )
            in_interval = col("event_time").between(
                col("since") - lookback, col("until")
            )
            return joined.where(in_interval).drop("since", "until")

        events, logins = (
            materialize(filter_to_intervals(table.read(), max_lookback))
            for table in (history, first_logins)
        )
        recomputed_alerts = filter_to_intervals(
            materialize(
                _with_event_date(
                    find_matches(events, logins, ~batch.is_pending("event_time"))
                )
            )
        )
        live_alerts = filter_to_intervals(issued_alerts.read()).withColumn(
            "outcome", lit("withdrawn")
        )
        combined = live_alerts.unionByName(
            recomputed_alerts.withColumn("outcome", lit("recovered"))
        )
        compared = combined.groupBy(_DATE_COLUMN, *ALERT_COLUMNS).agg(
            F.max("outcome").alias("outcome"), count("*").alias("sides")
        )
        previous_corrections = corrections.before(batch.version)
        stale_corrections = (
            None
            if previous_corrections is None
            else filter_to_intervals(previous_corrections)
        )
        corrections.revise(
            stale_corrections, compared.where("sides = 1").drop("sides"), batch.version
        )
        run.report("rematched", {"events": events.count()})

    def process_batch(arrivals: ArrivalBatch) -> None:
        version = arrivals.version
        annotated = union_all(
            *[
                arrivals.with_high_water("id", time_col)
                for time_col in _EVENT_TIME_EXPRS
            ]
        )
        annotated = annotated.withColumn(
            "is_late", col("event_time") < col("high_water") - delay
        )
        history.upsert(
            _with_event_date(
                annotated.where(not_null("user_id")).drop(*_EVENT_TIME_EXPRS)
            ),
            version,
        )
        new_events = history.written(version).drop(_DATE_COLUMN, DELETED)
        previous_watermark = min(
            compute_watermark(arrivals.earlier.get(time_col), delay)
            for time_col in _EVENT_TIME_EXPRS
        )
        watermark = min(
            compute_watermark(arrivals.latest.get(time_col), delay)
            for time_col in _EVENT_TIME_EXPRS
        )
        batch = EventTimeBatch(
            version,
            new_events.where("NOT is_late"),
            previous_watermark,
            arrivals.until and watermark,
        )
        on_time = batch.resume(recent_events, batch.rows)
        late = new_events.where("is_late")
        addresses = _track_addresses(on_time.unionByName(late), address_state, version)
        tombstones = _select_tracked_logins(addresses, "displaced").withColumn(
            DELETED, lit(True)
        )
        first_login_changes = union_all(
            _select_tracked_logins(addresses.where("is_changed"), "first"), tombstones
        )
        run_concurrently(
            lambda: emit_alerts(
                batch, on_time, _select_tracked_logins(addresses, "first_on_time")
            ),
            lambda: late_events.append(late.drop("is_late"), version),
            lambda: first_logins.upsert(_with_event_date(first_login_changes), version),
        )

        by_user = batch.resume(
            pending_intervals,
            _find_intervals_to_recompute(late, addresses, max_lookback),
        ).groupBy("user_id")
        intervals = by_user.agg(
            F.min("since").alias("since"), F.max("until").alias("until")
        )
        periods = [
            (timestamp - datetime.min) // correct_every
            for timestamp in (previous_watermark, watermark)
        ]
        if arrivals.since is None or arrivals.until is None or periods[0] < periods[1]:
            emit_corrections(batch, intervals := materialize(intervals))
            intervals = intervals.where(batch.is_pending("until")).withColumn(
                "since", greatest("since", timestamp_literal(watermark))
            )
        batch.carry(pending_intervals, intervals)

    events = union_account_events(run.stream("login_events"), run.stream("payments"))
    events = events.withColumns(
        {time_col: expr(time_expr) for time_col, time_expr in _EVENT_TIME_EXPRS.items()}
    )
    with address_state:
        process_in_arrival_order(
            run,
            events,
            process_batch,
            ["is_login", "id"],
            clocks=list(_EVENT_TIME_EXPRS),
            ends_for_good=True,
            is_live=True,
        )
    by_alert = union_all(alerts.read(), corrections.read()).groupBy(*ALERT_COLUMNS)
    return by_alert.agg(coalesce(F.max("outcome"), lit("confirmed")).alias("outcome"))


def _with_event_date(df: DataFrame) -> DataFrame:
    return df.withColumn(_DATE_COLUMN, col("event_time").cast("date"))


def _track_addresses(
    events: DataFrame, address_state: KeyedState, version: int
) -> DataFrame:
    """Upsert and return the stream's `first` and `first_on_time` successful logins for each user and IP in `events`.

    `is_changed` is true if `events` changed either one. `displaced` holds the previous first login, if superseded.
    """
    login = struct("event_time", "id")
    login_cols = {"first": login, "first_on_time": when(~col("is_late"), login)}
    successful_logins = events.where(
        is_event_type("LOGIN_SUCCESS") & not_null("ip")
    ).withColumns(login_cols | {"is_new": lit(True)})
    combined = union_with_stored(
        address_state,
        successful_logins.select(*address_state.keys, *login_cols, "is_new"),
        version,
    )
    first, first_on_time = (F.min(name) for name in login_cols)
    stored_first, stored_first_on_time = (
        F.min(when(isnull("is_new"), col(name))) for name in login_cols
    )
    state_updates = combined.groupBy(*address_state.keys).agg(
        first.alias("first"),
        first_on_time.alias("first_on_time"),
        (
            ~(
                first.eqNullSafe(stored_first)
                & first_on_time.eqNullSafe(stored_first_on_time)
            )
        ).alias("is_changed"),
        when(first != stored_first, stored_first).alias("displaced"),
    )
    address_state.upsert(state_updates, version)
    return address_state.written(version)


def _select_tracked_logins(addresses: DataFrame, login_col: str) -> DataFrame:
    """Flatten each address's non-null `login_col` struct into a login event."""
    event_exprs = [
        "user_id",
        "ip",
        f"{login_col}.*",
        "true AS is_login",
        "'LOGIN_SUCCESS' AS event_type",
    ]
    return addresses.where(not_null(login_col)).selectExpr(*event_exprs)


def _find_intervals_to_recompute(
    late_events: DataFrame, addresses: DataFrame, max_lookback: timedelta
) -> DataFrame:
    """Return the per-user intervals where alerts may be wrong: after a late event or a first login it supersedes."""
    trigger_events = union_all(
        late_events,
        _select_tracked_logins(addresses, "displaced"),
        _select_tracked_logins(
            addresses.where("is_changed AND first <> first_on_time"), "first_on_time"
        ),
    )
    return trigger_events.select(
        "user_id",
        col("event_time").alias("since"),
        (col("event_time") + max_lookback).alias("until"),
    )
