"""Queries that run each operator on a full table from an input directory, reporting large outputs as digests."""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat_ws,
    count,
    crc32,
    expr,
    get,
    length,
    lit,
    lower,
    lpad,
    posexplode,
    posexplode_outer,
    sha2,
    size,
    transform,
    try_sum,
)

from millrace.llm.bpe import BytePairCodec
from millrace.llm.decontamination import find_leaks
from millrace.llm.exact_dedup import group_exact_duplicates
from millrace.llm.html_extraction import extract_main_text, fit_block_classifier
from millrace.llm.language_id import fit_language_model, predict_languages
from millrace.llm.near_dedup import group_near_duplicates
from millrace.llm.product_codes import encode_vectors, fit_codebooks
from millrace.llm.quote_linking import pack_conversations, link_quotations
from millrace.llm.secret_scan import BASE_RULES, find_secrets
from millrace.llm.simhash import group_by_simhash
from millrace.llm.token_shards import read_token_shards, write_token_shards
from millrace.llm.url_filter import build_url_index, apply_url_rules
from millrace.llm.vectors import is_finite_vector, quantize_vector
from millrace.llm.vocabulary import MULTILINGUAL_RANKS, tokenizer_file
from millrace.llm.whitening import fit_whitening, identity_error, whiten
from millrace.operators.skew import lookup_join
from millrace.session import materialize, new_work_dir
from millrace.sources.inputs import input_path

# The host, path and verdict of each rule.
URL_RULES = [
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
]


def read_table(spark: SparkSession, input_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(input_path(input_dir, name))


def url_verdicts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the verdict and matching rule for each page's URL. URLs that match no rule are allowed."""
    index = build_url_index(
        spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    )
    return apply_url_rules(read_table(spark, input_dir, "pages"), index).select(
        "page_id", "host", "path", "rule", "verdict"
    )


def extract_page_texts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Extract the main content of each page as plain text."""
    pages = read_table(spark, input_dir, "pages")
    extracted = extract_main_text(pages, fit_block_classifier(pages))
    return extracted.select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars")
    )


def exact_duplicates(spark: SparkSession, input_dir: str) -> DataFrame:
    """Map each document to the canonical one with identical text. The digest is only reported, never compared."""
    digest = sha2(coalesce("text", lit("")), 256)
    return group_exact_duplicates(
        read_table(spark, input_dir, "documents"), {"text_sha256": digest}
    )


def near_duplicates(spark: SparkSession, input_dir: str) -> DataFrame:
    """Group near-duplicate documents using four-word shingles and a similarity threshold of 0.8."""
    return group_near_duplicates(
        read_table(spark, input_dir, "documents"), shingle_words=4, similarity=0.8
    )


def detect_benchmark_contamination(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each document's contamination flag, number of leaked benchmark items, and best-aligned item.

    Score ties go to the more complete match, then to the higher item_id.
    """
    doc_leaks = find_leaks(
        read_table(spark, input_dir, "documents"),
        read_table(spark, input_dir, "benchmark"),
    )
    leak_summary = doc_leaks.selectExpr(
        "doc_id", "bigint(size(leaks)) AS n_items", "array_max(leaks) AS best"
    )
    return leak_summary.selectExpr(
        "doc_id", "n_items > 0 AS contaminated", "n_items", "best.*"
    )


def with_token_ids(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Return each document's doc_id, byte-level BPE `ids`, token count, and digests of the IDs and decoded text."""
    codec = BytePairCodec(
        docs.sparkSession, tokenizer_file(MULTILINGUAL_RANKS, tokenizer_dir)
    )
    return docs.select("doc_id", codec.encode("text").alias("ids")).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        sha2(codec.decode("ids"), 256).alias("decoded_sha256"),
        "ids",
    )


def bpe_round_trip(
    spark: SparkSession, input_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode each document and decode it again."""
    return with_token_ids(
        read_table(spark, input_dir, "documents"), tokenizer_dir
    ).drop("ids")


def detect_document_languages(
    spark: SparkSession, input_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Predict each document's language, training on 80% of the documents. The other 20% are marked `held_out`."""
    held_out = coalesce(crc32(col("doc_id").cast("string")) % 5 == 0, lit(True))
    docs = read_table(spark, input_dir, "documents").select(
        "doc_id", "text", "lang", held_out.alias("held_out")
    )
    model = fit_language_model(
        docs.where("NOT held_out"), tokenizer_file(MULTILINGUAL_RANKS, tokenizer_dir)
    )
    return predict_languages(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def scan_document_secrets(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the spans of all secrets in each document, with counts and a digest of the base rule matches."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    base_kinds = [rule.kind for rule in BASE_RULES]
    return find_secrets(read_table(spark, input_dir, "documents")).select(
        "doc_id",
        *[
            size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ],
        sha2(format_spans(filter_by_kind(*base_kinds)), 256).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
    )


def token_file_round_trip(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write the documents as token ID shards, then read them back and report each one's position and checksum."""
    shard_dir = output_dir or new_work_dir(spark)
    tokenizer = tokenizer_file("word_bpe_49k.json", tokenizer_dir)
    write_token_shards(
        read_table(spark, input_dir, "documents"),
        shard_dir,
        tokenizer,
        end_id=2,
        word_by_word=True,
    )
    stored_docs = read_token_shards(spark, shard_dir, packed=True)
    return stored_docs.select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def build_conversations(spark: SparkSession, input_dir: str) -> DataFrame:
    """Thread the `messages` table into conversations by matching quoted text, and strip the quotes."""
    return pack_conversations(link_quotations(read_table(spark, input_dir, "messages")))


def whiten_embeddings(spark: SparkSession, input_dir: str) -> DataFrame:
    """Whiten each finite embedding, returning one row for each of its 16 leading components.

    Elements are quantized to integers with a large offset, and the model is fitted on deduplicated vectors.
    `deviation` is the exact squared distance from the mean times n squared, or null on 64-bit overflow. A vector
    that cannot be whitened, such as one with a mismatched length, produces no rows.
    """
    finite_embeddings = read_table(spark, input_dir, "embeddings").where(
        is_finite_vector("embedding")
    )
    vectors = finite_embeddings.select(
        "vec_id", quantize_vector("embedding", 64, shift=1_000_000).alias("x")
    )
    distinct_vectors = materialize(vectors.select("x").distinct())
    model = fit_whitening(distinct_vectors, "x", components=16)

    elements = distinct_vectors.where(
        is_finite_vector("x") & (size("x") == len(model.origin))
    ).select(posexplode("x"))
    totals = sorted(
        elements.groupBy("pos")
        .agg(count("*"), F.sum(col("col").cast("decimal(20,0)")))
        .collect()
    )
    n = totals[0][1] if totals else 0
    # Subtract the integer part of the mean first, so computing n * x - S cannot overflow unless its square does.
    means = ", ".join(
        "named_struct('whole', {}L, 'rest', {}L)".format(*divmod(int(total), n))
        for *_, total in totals
    )
    residual_sql = f"try_subtract(try_multiply({n}L, entry - mean.whole), mean.rest)"
    residuals_sql = f"zip_with(x, cast(array({means}) AS array<struct<whole: long, rest: long>>), (entry, mean) -> {residual_sql})"
    deviation = expr(
        f"aggregate({residuals_sql}, 0L, (total, one) -> try_add(total, try_multiply(one, one)))"
    )

    whitened = whiten(vectors.withColumn("deviation", deviation), model, "x")
    # An inner explode would add a filter that projects every vector a second time.
    exploded = whitened.select(
        "vec_id", "deviation", posexplode_outer("whitened")
    ).where("pos IS NOT NULL")
    return exploded.select(
        "vec_id",
        (col("pos") + 1).alias("component"),
        lit(n).cast("long").alias("n"),
        "deviation",
        col("col").alias("whitened"),
        get(lit(model.explained.tolist()).cast("array<double>"), "pos").alias(
            "explained"
        ),
        lit(identity_error(distinct_vectors, model, "x")).alias("identity_error"),
    )


def quantize_embeddings(spark: SparkSession, input_dir: str) -> DataFrame:
    """Encode each finite embedding as a 16-byte product quantization code.

    Each row also has its reconstruction error, the total error for its label, and a digest of the codebooks.
    A vector that cannot be encoded, such as one with a mismatched length, has a null code and error.
    """
    finite_embeddings = read_table(spark, input_dir, "embeddings").where(
        is_finite_vector("embedding")
    )
    vectors = materialize(
        finite_embeddings.select(
            "vec_id", "label", quantize_vector("embedding", 256).alias("x")
        )
    )
    codebooks = fit_codebooks(vectors, "x", "vec_id", parts=16, entries=64, rounds=2)
    codes = materialize(encode_vectors(vectors, codebooks, "x").drop("x"))
    label_errors = codes.groupBy("label").agg(try_sum("error").alias("label_error"))
    digest = hashlib.sha256(
        ",".join(map(str, codebooks.entries.ravel().tolist())).encode()
    ).hexdigest()
    return lookup_join(codes, label_errors, ["label"]).select(
        "vec_id",
        lower(F.hex("code")).alias("code"),
        "error",
        "label_error",
        lit(digest).alias("codebooks_sha256"),
    )


def find_simhash_groups(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each document's SimHash over four-word shingles and its group, linking within Hamming distance 4."""
    groups = group_by_simhash(
        read_table(spark, input_dir, "documents"), shingle_words=4, radius=4
    )
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))
