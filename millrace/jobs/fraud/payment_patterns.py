"""Detect suspicious sequences and combinations of payments."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from millrace.functions.columns import not_null
from millrace.functions.geo import great_circle_km, is_valid_coordinate
from millrace.functions.times import HOUR, MINUTE
from millrace.jobs.fraud.spending import PAYMENT_ORDER, select_user_spending
from millrace.operators.greedy import select_non_overlapping
from millrace.operators.runs import measure_preceding_run
from millrace.operators.sequences import Stage, followed_by_any, next_greater
from millrace.operators.timeline import Timeline
from millrace.sources.inputs import read_input
from millrace.streaming.event_order import EventTimeBatch, process_in_event_order
from millrace.streaming.run import Run, RunOptions


@dataclass(frozen=True)
class CardTestingRule:
    """Matches a large payment immediately preceded by at least `probes` small ones inside the `within` window."""

    small_below: int = 10
    large_above: int = 1000
    probes: int = 3
    within: timedelta = 10 * MINUTE

    def matches(self, payments: DataFrame) -> DataFrame:
        valid_payments = payments.where(not_null("user_id", "event_time")).select(
            "user_id", *PAYMENT_ORDER, "amount"
        )
        timeline = Timeline.of(
            valid_payments, ["user_id"], PAYMENT_ORDER, distinct=True
        )
        is_small = col("amount") < self.small_below
        is_large = col("amount") > self.large_above
        runs = measure_preceding_run(
            timeline, is_small, is_large, [*PAYMENT_ORDER, "amount"], within=self.within
        )
        output_exprs = [
            "event_time AS large_tx_time",
            "amount AS large_amount",
            "run_length AS small_tx_count",
        ]
        return runs.where(col("run_length") >= self.probes).selectExpr(
            "payment_id", "user_id", *output_exprs
        )


def card_testing_alerts(
    spark: SparkSession, input_dir: str, *, rule: CardTestingRule = CardTestingRule()
) -> DataFrame:
    """Find large payments that immediately follow a run of small ones, a sign that a stolen card is being tested."""
    return rule.matches(read_input(spark, input_dir, "payments"))


def live_card_testing_alerts(
    spark: SparkSession,
    input_dir: str,
    options: RunOptions | None = None,
    *,
    rule: CardTestingRule = CardTestingRule(),
) -> DataFrame:
    """Stream `card_testing_alerts`, appending each alert once the watermark passes its large payment."""
    run = Run(spark, input_dir, options)
    alerts = run.output("alerts")

    def process_batch(batch: EventTimeBatch) -> None:
        alerts.append(
            rule.matches(batch.rows).where(batch.covers("large_tx_time")), batch.version
        )

    process_in_event_order(
        run,
        run.stream("payments").select("user_id", *PAYMENT_ORDER, "amount"),
        process_batch,
        lookback=rule.within,
    )
    return alerts.read()


def large_payment_pairs(
    spark: SparkSession,
    input_dir: str,
    *,
    first_above: int = 1000,
    second_above: int = 5000,
    within: timedelta = HOUR,
) -> DataFrame:
    """Pair each large payment with the user's later very large ones in the time window; `is_next` flags the first."""
    amount = col("amount")
    large_payments = select_user_spending(
        read_input(spark, input_dir, "payments")
    ).where(amount > min(first_above, second_above))
    timeline = Timeline.of(large_payments, ["user_id"], PAYMENT_ORDER, distinct=True)
    with_next = timeline.next_known(
        next_id=when(amount > second_above, col("payment_id"))
    ).rows
    stages = [
        Stage("first", amount > first_above),
        Stage("second", amount > second_above),
    ]
    return followed_by_any(
        with_next, ["user_id"], PAYMENT_ORDER, stages, within
    ).selectExpr(
        "first.payment_id AS first_payment_id",
        "second.payment_id AS second_payment_id",
        "user_id",
        "first.amount AS first_amount",
        "second.amount AS second_amount",
        "first.next_id = second.payment_id AS is_next",
    )


def escalating_payments(
    spark: SparkSession,
    input_dir: str,
    *,
    first_above: int = 100,
    within: timedelta = HOUR,
) -> DataFrame:
    """Match payments over `first_above` to the user's next larger payment in the time window, without overlaps."""
    payments = select_user_spending(read_input(spark, input_dir, "payments"))
    # Payments at or below the threshold can neither start a match nor exceed a payment that does.
    timeline = Timeline.of(
        payments.where(col("amount") > first_above),
        ["user_id"],
        PAYMENT_ORDER,
        distinct=True,
    )
    candidates = next_greater(
        timeline, col("amount") * 100, [*PAYMENT_ORDER, "amount"]
    ).where(col("greater.event_time") <= col("event_time") + within)
    by_position = Timeline.of(candidates, ["user_id"], ["position"])
    matches = select_non_overlapping(
        by_position, col("position"), col("greater.position")
    ).rows.where("picked")
    return matches.selectExpr(
        "payment_id AS first_payment_id",
        "greater.payment_id AS second_payment_id",
        "user_id",
        "amount AS first_amount",
        "greater.amount AS second_amount",
    )


def coordinated_fraud_pairs(
    spark: SparkSession,
    input_dir: str,
    options: RunOptions | None = None,
    *,
    min_amount: int = 1000,
    within: timedelta = 5 * MINUTE,
    farther_than_km: float = 1000.0,
) -> DataFrame:
    """Alert when two geographically distant users make large payments to the same merchant within the time window."""
    run = Run(spark, input_dir, options)
    alerts = run.output("alerts")

    def process_batch(batch: EventTimeBatch) -> None:
        stages = [
            Stage("first", lit(True)),
            Stage("second", batch.covers("event_time")),
        ]
        pairs = followed_by_any(
            batch.rows.distinct(), ["merchant_id"], PAYMENT_ORDER, stages, within
        )
        distant_pairs = (
            pairs.where("first.user_id <> second.user_id")
            .withColumn(
                "distance_km", great_circle_km(col("first.geo"), col("second.geo"))
            )
            .where(col("distance_km") > farther_than_km)
            .selectExpr(
                "first.payment_id AS first_payment_id",
                "second.payment_id AS second_payment_id",
                "merchant_id",
                "first.user_id AS first_user_id",
                "second.user_id AS second_user_id",
                "distance_km",
            )
        )
        alerts.append(distant_pairs, batch.version)

    large_payments = run.stream("payments").where(
        not_null("user_id", "merchant_id")
        & (col("amount") >= min_amount)
        & is_valid_coordinate(col("geo"))
    )
    process_in_event_order(
        run,
        large_payments.select("merchant_id", "user_id", *PAYMENT_ORDER, "geo"),
        process_batch,
        lookback=within,
    )
    return alerts.read()
