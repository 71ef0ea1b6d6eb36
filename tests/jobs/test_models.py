"""Model scores are evaluated on held-out data."""

from collections import defaultdict

import pandas as pd
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import Observation
from pyspark.sql.functions import count

from millrace.jobs.models.fraud_scores import fraud_model_ab_split, fraud_model_alerts
from millrace.jobs.models.moderation import content_moderation, moderation_cascade
from millrace.jobs.models.recommendations import product_recommendations
from millrace.sources.table import Table
from millrace.streaming.run import RunOptions
from tests.support import (
    assert_rows_equal,
    data_dir,
    deliver,
    run_duckdb,
    max_shuffle_records,
    to_tuples,
)

UNSEEN_PAYMENTS = """SELECT DISTINCT payment_id, is_fraud AS label FROM payments
    WHERE is_fraud IS NOT NULL AND arrival_time >= '2026-03-09'"""
LABELS = "SELECT doc_id, toxic = 1 AS label FROM labels"


def area_under_curve(scored: pd.DataFrame, score_col: str, labels_sql: str) -> float:
    labeled = scored.merge(run_duckdb(labels_sql, data_dir("sf0.1")).to_pandas())
    positives = labeled.label.sum()
    negatives = (~labeled.label).sum()
    assert min(positives, negatives) >= 50
    return (
        labeled[score_col].rank()[labeled.label].mean() - (positives + 1) / 2
    ) / negatives


def test_fraud_model(spark, tmp_path):
    scored = fraud_model_alerts(
        spark, data_dir("sf0.1"), RunOptions(str(tmp_path))
    ).toPandas()
    assert scored.payment_id.is_unique and scored.fraud_score.between(0, 1).all()
    assert area_under_curve(scored, "fraud_score", UNSEEN_PAYMENTS) > 0.85
    alerts = Table.open(spark, str(tmp_path / "alerts")).read()
    assert (
        0 < scored.is_alert.sum() == (scored.fraud_score > 0.8).sum() == alerts.count()
    )


def test_ab_split_uses_separate_users_and_model_per_arm(spark):
    scored = fraud_model_ab_split(spark, data_dir("sf0.1")).toPandas()
    arms = run_duckdb(
        "SELECT DISTINCT payment_id, amount, if(md5(user_id::VARCHAR) >= '8', 'b', 'a') AS arm FROM payments",
        data_dir("sf0.1"),
    )
    matched = scored.merge(arms.to_pandas())
    assert len(matched) == len(scored) == len(arms)
    assert (
        matched[matched.arm == "a"].groupby("amount").fraud_score.nunique().max() == 1
    )
    assert (
        area_under_curve(scored[scored.arm == "a"], "fraud_score", UNSEEN_PAYMENTS)
        > 0.75
    )
    assert (
        area_under_curve(scored[scored.arm == "b"], "fraud_score", UNSEEN_PAYMENTS)
        > 0.85
    )


def test_moderation(spark):
    scored = content_moderation(spark, data_dir("sf0.1")).toPandas()
    assert (
        0.17 < scored.held_out.sum() / len(run_duckdb(LABELS, data_dir("sf0.1"))) < 0.23
    )
    assert area_under_curve(scored[scored.held_out], "toxic_score", LABELS) > 0.85
    assert (
        pd.cut(scored.toxic_score, [-1, 0.3, 0.7, 1], labels=["OK", "REVIEW", "BLOCK"])
        == scored.decision
    ).all()


def test_moderation_recall_holds_for_less_common_languages(spark):
    toxic = run_duckdb(
        "SELECT doc_id, lang FROM documents JOIN labels USING (doc_id) WHERE toxic = 1",
        data_dir("sf0.1"),
    )
    scored = content_moderation(spark, data_dir("sf0.1")).where("held_out").toPandas()
    positives = scored.assign(flagged=scored.decision != "OK").merge(toxic.to_pandas())
    assert (
        positives.flagged.mean() > 0.75
        and positives[positives.lang != "en"].flagged.mean() > 0.6
    )
    assert (
        scored[~scored.doc_id.isin(positives.doc_id)].decision != "OK"
    ).mean() < 0.02


def test_cascade_has_low_escalation_rate(spark):
    scored = moderation_cascade(spark, data_dir("sf0.1")).toPandas()
    assert (
        scored.escalated == scored.cheap_score.between(0.15, 0.85)
    ).all() and 0 < scored.escalated.mean() < 0.2
    assert (scored.escalated == (scored.final_score != scored.cheap_score)).all()
    assert area_under_curve(scored[scored.held_out], "final_score", LABELS) > 0.85


def test_moderation_handles_missing_labels_and_text_in_session_with_observed_metrics(
    spark, tmp_path
):
    spark.range(1).observe(Observation(), count("*")).collect()
    deliver(
        tmp_path,
        "documents",
        [
            {"doc_id": n, "text": text}
            for n, text in enumerate([None, "", "hello", "hello"])
        ],
    )
    deliver(
        tmp_path, "labels", [{"doc_id": 2, "toxic": None}, {"doc_id": 77, "toxic": 1}]
    )
    scores = dict(
        to_tuples(
            content_moderation(spark, str(tmp_path)).select("doc_id", "toxic_score")
        )
    )
    assert scores[0] == scores[1] == 0 and scores[2] == scores[3]


CANDIDATES = """
WITH vectors AS (
    SELECT product_id, embedding::DOUBLE[] AS v FROM product_vectors
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = 32 AND len([x FOR x IN embedding IF x <> 0]) > 0
), neighbours AS (
    SELECT a.product_id, b.product_id AS other, list_cosine_similarity(a.v, b.v) AS similarity
    FROM vectors a JOIN vectors b ON a.product_id <> b.product_id
    QUALIFY row_number() OVER (PARTITION BY a.product_id ORDER BY similarity DESC, other) <= 50 AND similarity > 0.7
)
SELECT event_id, other, similarity
FROM user_actions JOIN neighbours USING (product_id)
JOIN product_versions v ON v.product_id = other AND update_time <= event_time
WHERE event_type = 'view' AND user_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY event_id, other ORDER BY update_time DESC, version_id DESC) = 1
    AND NOT is_deleted
"""


def test_recommendations_rank_valid_candidates_without_lookahead(spark, tmp_path):
    options = RunOptions(str(tmp_path / "output"))
    result = product_recommendations(spark, data_dir("sf0.01"), options)
    candidates = defaultdict(dict)
    rankings = defaultdict(list)
    for view, product, similarity in to_tuples(
        run_duckdb(CANDIDATES, data_dir("sf0.01"))
    ):
        candidates[view][product] = similarity
    for view, rank, _, product, similarity, score in sorted(to_tuples(result)):
        rankings[view].append((-score, product))
        assert rank == len(rankings[view]) and 0 < score < 1
        assert (
            product not in candidates[view]
            or abs(candidates[view][product] - similarity) < 1e-9
        )
    assert all(ranking == sorted(ranking) for ranking in rankings.values())
    hit_count = sum(
        product in candidates[view]
        for view, ranking in rankings.items()
        for _, product in ranking
    )
    assert hit_count >= 0.97 * sum(
        min(10, len(products)) for products in candidates.values()
    )

    # With the same saved model, truncating the input at a cutoff must not change earlier recommendations.
    cutoff = pd.Timestamp("2026-03-06 12:02:30").to_pydatetime()
    for table, time_col in [
        ("user_actions", "event_time"),
        ("product_versions", "update_time"),
        ("product_vectors", None),
    ]:
        rows = pq.read_table(f"{data_dir('sf0.01')}/{table}.parquet")
        deliver(
            tmp_path,
            table,
            rows.filter(pc.field(time_col) < cutoff) if time_col else rows,
        )
    early_actions = spark.read.parquet(str(tmp_path / "user_actions.parquet"))
    assert_rows_equal(
        product_recommendations(spark, str(tmp_path), options),
        result.join(early_actions, "event_id", "left_semi"),
    )


def test_per_view_candidates_are_not_shuffled(spark, published):
    recommendation_count = product_recommendations(spark, data_dir("sf0.01")).count()
    assert (
        0 < max_shuffle_records(published["recommendations"]) < recommendation_count / 2
    )
