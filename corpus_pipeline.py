"""Pipeline that prepares a training corpus, from raw documents to token IDs.

Each stage takes `(spark, docs, sf_dir)`, where `sf_dir` is the input table directory, and processes the full output
of the previous stage. All stages but the last only filter `docs`, preserving any extra columns. Every stage returns
an empty result for empty input, and texts are never truncated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from millrace.llm.decontamination import drop_leaks
from millrace.llm.exact_dedup import drop_exact_duplicates
from millrace.llm.language_id import fit_language_model, filter_by_language
from millrace.llm.near_dedup import drop_near_duplicates
from millrace.llm.queries import read_table, with_token_ids
from millrace.llm.vocabulary import MULTILINGUAL_RANKS, tokenizer_file
from millrace.session import new_work_dir


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents classified as one of the labelled languages, using a probability threshold of 0.5.

    Drops texts that are null, contain no letters, or differ in script or spelling from all labelled documents.
    Rows are not filtered on their own label, even if it is null. Duplicate rows are all kept or all dropped.
    """
    return filter_by_language(
        docs,
        fit_language_model(docs, tokenizer_file(MULTILINGUAL_RANKS)),
        min_score=0.5,
    )


def remove_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by exact text, keeping the row with the largest doc_id. Null text is treated as empty."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near duplicates using five-word shingles, keeping all rows with the smallest doc_id in each cluster.

    Rows with no words or no ID are kept.
    """
    return drop_near_duplicates(docs, shingle_words=5, similarity=0.8)


def remove_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an exact or edited copy of an item in the `benchmark` table.

    Null and empty texts are kept. Duplicate rows are all kept or all dropped.
    """
    return drop_leaks(docs, read_table(spark, sf_dir, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's doc_id and token IDs, with digests of the IDs and of the decoded text.

    Null text produces no token IDs. Duplicate rows are each encoded.
    """
    return with_token_ids(docs)


STAGES = [
    ("language_id", identify_languages),
    ("exact_dedup", remove_copies),
    ("near_dedup", remove_near_copies),
    ("decontamination", remove_leaks),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the `documents` table, writing each result as Parquet under the stage's name."""
    base_dir = output_dir or new_work_dir(spark)
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{base_dir}/{name}")
        docs = spark.read.parquet(f"{base_dir}/{name}")
    return docs
