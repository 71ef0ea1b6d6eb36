"""Alerts from dynamic rules that analysts can update while the job runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from millrace.operators.joins import match_rules
from millrace.operators.versions import is_valid_at, validity_intervals
from millrace.streaming.run import Run, RunOptions


def dynamic_rule_alerts(
    spark: SparkSession, input_dir: str, options: RunOptions | None = None
) -> DataFrame:
    """Check each payment against the fraud rules in effect at its event time.

    The rule history is reloaded for each micro-batch, so rule changes do not require a restart.
    """
    run = Run(spark, input_dir, options)
    alerts = run.output("alerts", ["payment_id", "rule_id"])
    rule_applies = is_valid_at(col("event_time")) & expr(
        "min_amount IS NULL OR amount >= min_amount"
    )

    def process_batch(payments: DataFrame, batch_id: int) -> None:
        rules = validity_intervals(
            run.read("fraud_rules"), ["rule_id"], ["min_amount", "currency", "country"]
        )
        matches = match_rules(payments, rules, ["currency", "country"], rule_applies)
        alerts.upsert(
            matches.select(
                "payment_id", "rule_id", "version_id", "user_id", "amount"
            ).distinct(),
            batch_id,
        )

    payments = run.stream("payments").select(
        "payment_id", "user_id", "amount", "currency", "country", "event_time"
    )
    run.consume(payments, process_batch)
    return alerts.read()
