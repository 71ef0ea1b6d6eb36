"""Payment fraud scoring with models trained on reviewed payments."""

from __future__ import annotations

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from millrace.functions.columns import not_null
from millrace.functions.text import md5_prefix_to_int
from millrace.functions.times import timestamp_literal
from millrace.jobs.models.store import load_or_train_model
from millrace.operators.classifier import Classifier, FeatureSpec
from millrace.session import run_concurrently
from millrace.streaming.run import Run, RunOptions

TRAINING_CUTOFF = datetime(2026, 3, 9)

# Risk increases with the amount, steeply above a few hundred, and is also elevated for very small amounts.
AMOUNT_FEATURES = FeatureSpec(
    {"amount": "decimal(10,2)"},
    [
        "ln(1 + abs(amount))",
        "greatest(ln(1 + abs(amount)) - 6, 0)",
        "amount < 1",
        "amount IS NULL",
    ],
)
CONTEXT_FEATURES = FeatureSpec(
    {"event_time": "timestamp_ntz", "location_risk": "double"},
    [
        "hour(event_time) < 6",
        "hour(event_time) BETWEEN 6 AND 11",
        "hour(event_time) >= 18",
        "if(location_risk BETWEEN 0 AND 1, location_risk, NULL)",
        "(location_risk BETWEEN 0 AND 1) IS NOT TRUE",
    ],
)
SCORED_COLUMNS = ["payment_id", "user_id", "amount", "event_time", "location_risk"]


def _load_or_train_fraud_model(
    run: Run, name: str, features: FeatureSpec, cutoff: datetime
) -> Classifier:
    labelled = run.read("payments").where(
        not_null("is_fraud") & (col("arrival_time") < timestamp_literal(cutoff))
    )
    examples = labelled.select("payment_id", "is_fraud", *features.inputs).distinct()
    return load_or_train_model(
        run,
        name,
        "fraud_score",
        partial(Classifier.train, examples, "is_fraud", features),
    )


def fraud_model_alerts(
    spark: SparkSession,
    input_dir: str,
    options: RunOptions | None = None,
    *,
    train_before: datetime = TRAINING_CUTOFF,
    alert_threshold: float = 0.8,
) -> DataFrame:
    """Score the payment stream with a saved fraud model and upsert alerts for scores above `alert_threshold`."""
    run = Run(spark, input_dir, options)
    model = _load_or_train_fraud_model(
        run, "fraud", AMOUNT_FEATURES + CONTEXT_FEATURES, train_before
    )
    scores = run.output("scores", ["payment_id"])
    alerts = run.output("alerts", ["payment_id"])

    def upsert_batch(batch: DataFrame, batch_id: int) -> None:
        scores.upsert(batch.distinct(), batch_id)
        alerts.upsert(scores.written(batch_id).where("is_alert"), batch_id)

    is_alert = (col("fraud_score") > alert_threshold).alias("is_alert")
    run.consume(
        model.score(run.stream("payments")).select(
            "payment_id", "user_id", "amount", "fraud_score", is_alert
        ),
        upsert_batch,
    )
    return scores.read()


def fraud_model_ab_split(
    spark: SparkSession,
    input_dir: str,
    options: RunOptions | None = None,
    *,
    train_before: datetime = TRAINING_CUTOFF,
) -> DataFrame:
    """Score payments in a 50/50 A/B split by user: arm a uses only the amount, and arm b adds hour and location."""
    run = Run(spark, input_dir, options)
    arms = {"a": AMOUNT_FEATURES, "b": AMOUNT_FEATURES + CONTEXT_FEATURES}
    models = run_concurrently(
        *[
            partial(
                _load_or_train_fraud_model, run, f"fraud_{arm}", features, train_before
            )
            for arm, features in arms.items()
        ]
    )
    payments = run.read("payments").select(SCORED_COLUMNS).distinct()
    for arm, model in zip(arms, models):
        payments = model.score(payments).withColumnRenamed(
            "fraud_score", f"score_{arm}"
        )
    assigned = payments.withColumn(
        "arm",
        when(md5_prefix_to_int(col("user_id"), hex_digits=1) >= 8, "b").otherwise("a"),
    )
    return assigned.selectExpr(
        "payment_id", "user_id", "arm", "if(arm = 'a', score_a, score_b) AS fraud_score"
    )
