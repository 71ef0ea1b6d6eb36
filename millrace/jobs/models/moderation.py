"""Text toxicity scoring with models trained on labelled documents."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, when

from millrace.jobs.models.store import load_or_train_model
from millrace.operators.skew import repartition_if_small
from millrace.operators.text_classifier import TextClassifier
from millrace.session import run_concurrently
from millrace.streaming.run import Run, RunOptions

# Hold out one in N labelled documents from training.
_HOLDOUT_MODULUS = 5


def _documents(run: Run) -> DataFrame:
    return repartition_if_small(run.read("documents").select("doc_id", "text"))


def _with_labels(run: Run, documents: DataFrame) -> DataFrame:
    """Left-join the `toxic` label and add a `held_out` flag. Score before this join to shuffle less text."""
    labels = run.read("labels").where("toxic IN (0, 1)").select("doc_id", "toxic")
    return documents.join(labels, "doc_id", "left").withColumn(
        "held_out",
        expr(f"toxic IS NOT NULL AND pmod(xxhash64(doc_id), {_HOLDOUT_MODULUS}) = 0"),
    )


def _load_or_train_toxicity_model(
    run: Run, documents: DataFrame, output: str, word_pairs: bool = False
) -> TextClassifier:
    examples = _with_labels(run, documents).where("toxic IS NOT NULL AND NOT held_out")
    train_fn = partial(
        TextClassifier.train, examples, "toxic = 1", word_pairs=word_pairs
    )
    return load_or_train_model(run, output, output, train_fn, TextClassifier)


def content_moderation(
    spark: SparkSession,
    input_dir: str,
    options: RunOptions | None = None,
    *,
    block_threshold: float = 0.7,
    review_threshold: float = 0.3,
) -> DataFrame:
    """Score each document for toxicity and assign a BLOCK, REVIEW or OK decision."""
    run = Run(spark, input_dir, options)
    documents = _documents(run)
    model = _load_or_train_toxicity_model(run, documents, "toxic_score")
    scored = model.score(documents).selectExpr(
        "doc_id", "if(text <> '', toxic_score, 0D) AS toxic_score"
    )
    scored = _with_labels(run, scored).select("doc_id", "held_out", "toxic_score")
    score = col("toxic_score")
    decision = (
        when(score > block_threshold, "BLOCK")
        .when(score > review_threshold, "REVIEW")
        .otherwise("OK")
    )
    return run.publish("moderated", scored.withColumn("decision", decision))


def moderation_cascade(
    spark: SparkSession,
    input_dir: str,
    options: RunOptions | None = None,
    *,
    min_uncertain_score: float = 0.15,
    max_uncertain_score: float = 0.85,
) -> DataFrame:
    """Score all documents with a unigram model, then rescore the uncertain ones with a model that adds bigrams."""
    run = Run(spark, input_dir, options)
    documents = _documents(run)
    unigram_model, bigram_model = run_concurrently(
        partial(_load_or_train_toxicity_model, run, documents, "cheap_score"),
        partial(
            _load_or_train_toxicity_model,
            run,
            documents,
            "costly_score",
            word_pairs=True,
        ),
    )
    is_uncertain = col("cheap_score").between(min_uncertain_score, max_uncertain_score)
    scored = unigram_model.score(documents).select(
        "doc_id",
        "cheap_score",
        is_uncertain.alias("escalated"),
        when(is_uncertain, col("text")).alias("text"),
    )
    first_pass = _with_labels(run, scored).select(
        "doc_id", "held_out", "cheap_score", "escalated", "text"
    )
    triaged = run.publish("first_pass", first_pass)
    confident = triaged.where("NOT escalated").withColumn(
        "final_score", col("cheap_score")
    )
    escalated = bigram_model.score(triaged.where("escalated")).withColumnRenamed(
        "costly_score", "final_score"
    )
    return confident.unionByName(escalated).drop("text")
