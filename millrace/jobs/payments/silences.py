"""Merchant inactivity detection using Spark's native keyed state and timers."""

from __future__ import annotations

from collections.abc import Iterator
from datetime import timedelta

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import col, unix_millis, window
from pyspark.sql.streaming.stateful_processor import (
    ExpiredTimerInfo,
    StatefulProcessor,
    StatefulProcessorHandle,
    TimerValues,
)

from millrace.functions.times import HOUR, MILLISECOND
from millrace.streaming.run import EVENT_CLOCK, Run, RunOptions
from millrace.streaming.timers import EventClock, from_timer_millis


class InactivityDetector(StatefulProcessor):
    """Tracks the end of each merchant's last active hour and registers an inactivity timer relative to it."""

    def __init__(self, timeout: timedelta):
        self._silence_ms = timeout // MILLISECOND

    def init(self, handle: StatefulProcessorHandle) -> None:
        self._handle = handle
        self._quiet_since = handle.getValueState("quiet_since", "millis bigint")

    def handleInputRows(
        self, key: tuple, rows: Iterator[Row], timerValues: TimerValues
    ) -> Iterator[Row]:
        (last_active_ms,) = self._quiet_since.get() or (None,)
        if last_active_ms is not None:
            self._handle.deleteTimer(last_active_ms + self._silence_ms)
        for hour_end_ms in sorted(row.hour_end for row in rows):
            if (
                last_active_ms is not None
                and hour_end_ms > last_active_ms + self._silence_ms
            ):
                yield Row(merchant_id=key[0], silent_since=last_active_ms)
            last_active_ms = hour_end_ms
        self._quiet_since.update((last_active_ms,))
        self._handle.registerTimer(last_active_ms + self._silence_ms)

    def handleExpiredTimer(
        self, key: tuple, timerValues: TimerValues, expiredTimerInfo: ExpiredTimerInfo
    ) -> Iterator[Row]:
        self._quiet_since.clear()
        yield Row(
            merchant_id=key[0],
            silent_since=expiredTimerInfo.getExpiryTimeInMs() - self._silence_ms,
        )


def merchant_silence_alerts(
    spark: SparkSession,
    input_dir: str,
    options: RunOptions | None = None,
    *,
    silent_hours: int = 12,
) -> DataFrame:
    """Alert once when a merchant has had no payment for `silent_hours` whole hours.

    Alerts fire when the watermark reaches their alert time; a final run emits all alerts due as of the latest payment.
    Payments are pre-aggregated to one row per merchant and hour, so the cost of the Python processor
    does not grow with a merchant's payment volume.
    """
    run = Run(spark, input_dir, options)
    alerts = run.output("alerts")
    clock = EventClock(run)
    payments = (
        run.stream("payments")
        .where("merchant_id IS NOT NULL")
        .select("merchant_id", "event_time")
    )
    alert_stream = (
        clock.attach(payments, "event_time")
        .groupBy("merchant_id", window(EVENT_CLOCK, "1 hour"))
        .count()
        .select("merchant_id", unix_millis("window.end").alias("hour_end"))
        .groupBy("merchant_id")
        .transformWithState(
            InactivityDetector(silent_hours * HOUR),
            "merchant_id bigint, silent_since bigint",
            "append",
            "EventTime",
        )
        .withColumn("silent_since", from_timer_millis("silent_since"))
        .withColumn("alert_time", col("silent_since") + silent_hours * HOUR)
    )
    clock.consume(alert_stream, alerts.append, stops_at_newest=True)
    return alerts.read()
