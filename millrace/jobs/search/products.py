"""Similarity search in the product catalog."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from millrace.functions.columns import not_null
from millrace.functions.vectors import vector_validation_error
from millrace.operators.inference import HASHED_EMBEDDER, BatchModel, predict
from millrace.operators.skew import lookup_join
from millrace.operators.vector_index import VectorIndex
from millrace.operators.vector_scoring import COSINE, DOT_PRODUCT, L2
from millrace.operators.vector_search import nearest, search, exclude_self_matches
from millrace.operators.versions import latest_versions
from millrace.session import materialize
from millrace.streaming.run import Run, RunOptions

EMBEDDING_DIMENSION = 32


def _read_validated_catalog(run: Run) -> DataFrame:
    validation_error = vector_validation_error("embedding", EMBEDDING_DIMENSION).alias(
        "problem"
    )
    return run.read("product_vectors").select(
        "product_id", "embedding", validation_error
    )


def _read_searchable_products(run: Run) -> DataFrame:
    return (
        _read_validated_catalog(run)
        .where("problem IS NULL")
        .selectExpr("product_id AS item_id", "embedding AS vector")
    )


def find_similar_products(
    run: Run, k: int, probes: int | None = None, least_score: float = math.nan
) -> DataFrame:
    """Return each product's `k` approximate nearest neighbours, excluding the product itself."""
    products = _read_searchable_products(run)
    index = VectorIndex.of(products, run.path("product_index"), probes)
    neighbours = search(
        index,
        products.withColumnRenamed("item_id", "query_id"),
        k + 1,
        index.probes,
        least_score,
    )
    return exclude_self_matches(neighbours, k).withColumnsRenamed(
        {"query_id": "product_id", "item_id": "neighbour_id"}
    )


def nearest_products_indexed(
    spark: SparkSession,
    input_dir: str,
    options: RunOptions | None = None,
    *,
    k: int = 10,
    probes: int | None = None,
) -> DataFrame:
    """Find each product's nearest neighbours using an IVF index, which is reused until the catalog changes.

    `probes`, the number of cells scanned per query, trades recall for speed. It is stored with the index.
    """
    neighbours = find_similar_products(Run(spark, input_dir, options), k, probes)
    return neighbours.selectExpr(
        "product_id", "rank", "neighbour_id", "score AS similarity"
    )


def nearest_replacements_exact(
    spark: SparkSession,
    input_dir: str,
    options: RunOptions | None = None,
    *,
    k: int = 5,
) -> DataFrame:
    """Find each discontinued product's exact nearest neighbours among active products, by cosine, dot product and L2.

    Products with invalid vectors are written to the `rejected_vectors` output.
    """
    run = Run(spark, input_dir, options)
    run.publish(
        "rejected_vectors", _read_validated_catalog(run).where(not_null("problem"))
    )
    status = latest_versions(
        run.read("product_versions"), ["product_id"], []
    ).withColumnRenamed("product_id", "item_id")
    products = _read_searchable_products(run).join(status, "item_id")
    discontinued = products.where("is_deleted").withColumnRenamed("item_id", "query_id")
    neighbours = nearest(
        discontinued, products.where("NOT is_deleted"), k, [COSINE, DOT_PRODUCT, L2]
    )
    return neighbours.selectExpr(
        "query_id AS product_id", "metric", "rank", "item_id AS neighbour_id", "score"
    )


def vector_index_cells(
    spark: SparkSession,
    input_dir: str,
    options: RunOptions | None = None,
    *,
    tolerance: float = 0.0009,
) -> DataFrame:
    """Cluster the product embeddings until convergence, store the index, and return each product's cell."""
    run = Run(spark, input_dir, options)
    index = VectorIndex.build(
        _read_searchable_products(run), run.path("product_index"), tolerance=tolerance
    )
    return index.members.join(index.centroids, "cell").selectExpr(
        "item_id AS product_id", "cell", "centroid", "similarity"
    )


def product_text_embeddings(
    spark: SparkSession,
    input_dir: str,
    options: RunOptions | None = None,
    *,
    embedder: BatchModel = HASHED_EMBEDDER,
) -> DataFrame:
    """Store the catalog with an embedding of each description. Use `text_embedder` to wrap a custom model."""
    run = Run(spark, input_dir, options)
    word_count = expr(
        "bigint(coalesce(regexp_count(description, '[A-Za-z0-9]+'), 0)) AS word_count"
    )
    texts = run.read("product_vectors").select(
        "product_id", word_count, col("description").alias("text")
    )
    return run.publish(
        "embedded_catalog",
        predict(texts, embedder).withColumnRenamed("vector", "text_embedding"),
    )


def semantic_product_search(
    spark: SparkSession,
    input_dir: str,
    options: RunOptions | None = None,
    *,
    k: int = 10,
    probes: int | None = None,
    embedder: BatchModel = HASHED_EMBEDDER,
) -> DataFrame:
    """Return the products whose descriptions are most similar to each search query in the clickstream.

    Queries are deduplicated per batch, so each distinct text is embedded and searched once. A search scans `probes`
    cells of an index that is refreshed from the catalog at job startup.
    """
    run = Run(spark, input_dir, options)
    descriptions = run.read("product_vectors").selectExpr(
        "product_id AS item_id", "description AS text"
    )
    embeddings = predict(descriptions, embedder).where(not_null("vector"))
    index = VectorIndex.of(embeddings, run.path("description_index"), probes)
    results = run.output("search_results", ["event_id", "rank"])

    def process_searches(searches: DataFrame, batch_id: int) -> None:
        query_texts = (
            searches.select("query_id").distinct().withColumn("text", col("query_id"))
        )
        queries = materialize(predict(query_texts, embedder).where(not_null("vector")))
        matches = lookup_join(
            searches.distinct(), search(index, queries, k, index.probes), ["query_id"]
        )
        batch_results = matches.selectExpr(
            "event_id", "rank", "item_id AS product_id", "score AS similarity"
        )
        results.upsert(batch_results, batch_id)

    search_events = run.stream("user_actions").where(
        "event_type = 'search' AND search_text IS NOT NULL"
    )
    run.consume(
        search_events.selectExpr("event_id", "search_text AS query_id"),
        process_searches,
    )
    return results.read()
