"""Product recommendations for each product view."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc

from millrace.functions.columns import not_null
from millrace.jobs.models.features import FEATURE_WINDOW, behaviour_aggregates
from millrace.jobs.models.store import load_or_train_model
from millrace.jobs.search.products import find_similar_products
from millrace.operators.classifier import Classifier, FeatureSpec
from millrace.operators.joins import LOT, as_of_join, linked_as_of_join
from millrace.operators.ranking import top_n
from millrace.operators.windows import tumble
from millrace.session import run_concurrently
from millrace.streaming.run import Run, RunOptions

_CATEGORY_BUCKETS = 32

PRODUCT_FEATURES = FeatureSpec(
    {"category": "string", "price": "decimal(10,2)", "avg_rating": "double"},
    [
        "_log_price",
        "price IS NULL",
        "if(avg_rating BETWEEN 0 AND 5, avg_rating - 3, NULL)",
        *(f"_category_bucket = {bucket}" for bucket in range(_CATEGORY_BUCKETS)),
    ],
    {
        "_log_price": "ln(1 + abs(double(price)))",
        "_category_bucket": f"pmod(xxhash64(category), {_CATEGORY_BUCKETS})",
    },
)
USER_FEATURES = FeatureSpec(
    {"views": "bigint", "unique_products": "bigint", "click_share": "double"},
    [
        "ln(1 + views)",
        "ln(1 + unique_products)",
        "click_share",
        "views IS NULL",
        "click_share * _log_price",
    ],
)


def product_recommendations(
    spark: SparkSession,
    input_dir: str,
    options: RunOptions | None = None,
    *,
    max_candidates: int = 50,
    similarity_threshold: float = 0.7,
    top_k: int = 10,
) -> DataFrame:
    """For each view, rank the similar products available at that time by predicted click probability.

    Features are point-in-time correct: training and scoring use only the product version valid at the event time
    and the user's latest feature window completed by then.
    """
    run = Run(spark, input_dir, options)
    versions = run.read("product_versions")
    product_columns = list(PRODUCT_FEATURES.inputs)

    def prepare_views_and_model() -> tuple[DataFrame, Classifier]:
        interactions = run.publish(
            "interactions", _build_interactions(run.read("user_actions"))
        )

        def train(output_column: str) -> Classifier:
            examples = as_of_join(
                interactions, versions, ["product_id"], product_columns, how="inner"
            )
            return Classifier.train(
                examples, "is_click", PRODUCT_FEATURES + USER_FEATURES, output_column
            )

        return interactions.where("NOT is_click"), load_or_train_model(
            run, "ranking", "score", train
        )

    def retrieve_candidates() -> DataFrame:
        similar = find_similar_products(
            run, max_candidates, least_score=similarity_threshold
        )
        similar = similar.selectExpr(
            "product_id", "neighbour_id", "unrounded AS similarity"
        )
        return run.publish(
            "candidates", similar.where(col("similarity") > similarity_threshold)
        )

    (views, model), neighbours = run_concurrently(
        prepare_views_and_model, retrieve_candidates
    )
    candidates = linked_as_of_join(
        views, neighbours, versions, "product_id", "neighbour_id", product_columns
    )
    # Each view has a single product_id and LOT. Including them in the keys avoids a shuffle when ranking candidates.
    view_keys = ["event_id", "product_id", LOT]
    scored = model.score(candidates).selectExpr(
        *view_keys, "user_id", "neighbour_id AS recommended_id", "similarity", "score"
    )
    top_ranked = top_n(scored, view_keys, [desc("score"), "recommended_id"], top_k)
    return run.publish(
        "recommendations",
        top_ranked.select(
            "event_id", "rank", "user_id", "recommended_id", "similarity", "score"
        ),
    )


def _build_interactions(actions: DataFrame) -> DataFrame:
    """Return product views and clicks, each joined to the user's features from the latest completed window."""
    valid_actions = actions.where(not_null("user_id", "event_time"))
    deduplicated = valid_actions.select(
        "event_id", "user_id", "product_id", "event_type", "event_time"
    ).distinct()
    user_features = tumble(
        deduplicated,
        "event_time",
        FEATURE_WINDOW,
        ["user_id"],
        **behaviour_aggregates(),
    )
    product_events = deduplicated.where(
        "product_id IS NOT NULL AND event_type IN ('view', 'click')"
    ).selectExpr(
        "event_id",
        "user_id",
        "product_id",
        "event_time",
        "event_type = 'click' AS is_click",
    )
    return as_of_join(
        product_events,
        user_features,
        ["user_id"],
        list(USER_FEATURES.inputs),
        version_time="window_end",
        tiebreak=None,
        deleted=None,
    )
