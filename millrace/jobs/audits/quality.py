"""Data quality checks for completeness, validity and key skew."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    desc,
    explode,
    expr,
    lit,
    map_from_arrays,
    stddev_pop,
    when,
)

from millrace.operators.ranking import stable_sample, top_n
from millrace.operators.timeline import Timeline
from millrace.session import materialize
from millrace.sources.inputs import read_input
from millrace.streaming.routing import union_all
from millrace.streaming.run import Run, RunOptions

# Maps each rule name to a SQL predicate that matches the payments violating it.
PAYMENT_RULES = {
    "null_user": "user_id IS NULL",
    "negative_amount": "amount < 0",
    "missing_amount": "amount IS NULL",
    "empty_currency": "currency IS NULL OR trim(currency) = ''",
    "missing_location": "geo.lat IS NULL OR geo.lon IS NULL",
}


class DeliveryError(Exception):
    """Raised when a sequence was not delivered exactly once."""


def audit_sequence(records: DataFrame, text_col: str = "body") -> DataFrame:
    """Parse sequence IDs from `text_col` and report each duplicate and gap, plus delivered and unreadable counts."""
    parsed_id = when(
        col(text_col).rlike(r"\A[0-9]{1,18}\z"), col(text_col).try_cast("bigint")
    )
    counts = materialize(
        records.groupBy(parsed_id.alias("id")).agg(count("*").alias("n"))
    )
    valid_ids = counts.where("id IS NOT NULL")
    ids_after_gap = (
        Timeline.of(valid_ids, [], ["id"])
        .previous(earlier="id")
        .rows.where("id > earlier + 1")
    )

    def build_findings(
        df: DataFrame, kind: str, first_sql: str, last_sql: str, count_sql: str
    ) -> DataFrame:
        return df.selectExpr(
            f"'{kind}' AS finding",
            f"{first_sql} AS first_id",
            f"{last_sql} AS last_id",
            f"{count_sql} AS record_count",
        )

    return union_all(
        build_findings(valid_ids.where("n > 1"), "duplicate", "id", "id", "n"),
        build_findings(
            ids_after_gap, "gap", "earlier + 1", "id - 1", "id - earlier - 1"
        ),
        build_findings(
            valid_ids, "delivered", "min(id)", "max(id)", "coalesce(sum(n), 0)"
        ),
        build_findings(
            counts.where("id IS NULL"),
            "unreadable",
            "min(id)",
            "max(id)",
            "coalesce(sum(n), 0)",
        ),
    )


def summarize_delivery(findings: DataFrame) -> dict[str, int | bool]:
    """Return finding totals and a `passed` flag, which requires at least one delivery and no duplicates or gaps."""
    totals = findings.selectExpr(
        "sum(record_count) FILTER (WHERE finding = 'delivered') AS delivered",
        "count_if(finding = 'duplicate') AS duplicates",
        "count_if(finding = 'gap') AS gaps",
    )
    return (
        totals.selectExpr("*", "delivered > 0 AND duplicates + gaps = 0 AS passed")
        .first()
        .asDict()
    )


def delivery_audit(
    spark: SparkSession,
    input_dir: str,
    options: RunOptions | None = None,
    *,
    strict: bool = False,
) -> DataFrame:
    """Check the sequence topic for duplicates and gaps and report a summary. If `strict`, raise on failure."""
    run = Run(spark, input_dir, options)
    findings = run.publish(
        "findings",
        audit_sequence(run.read("topic_records").where("topic = 'sequence-ids'")),
    )
    summary = summarize_delivery(findings)
    run.report("verdict", summary)
    if strict and not summary["passed"]:
        raise DeliveryError(f"the sequence was not delivered exactly once: {summary}")
    return findings


def payment_quality_checks(
    spark: SparkSession,
    input_dir: str,
    *,
    rules: Mapping[str, str] = PAYMENT_RULES,
    tolerated_percent: int = 1,
) -> DataFrame:
    """Count payment rule violations and duplicates per arrival date, flagging rates above `tolerated_percent`."""
    violation_flags = array(
        *[expr(f"({condition}) IS TRUE") for condition in rules.values()]
    )
    # Duplicate payments are identical in every column, so deduplicate to one row weighted by its count.
    deduplicated = (
        read_input(spark, input_dir, "payments")
        .groupBy(
            "payment_id",
            col("arrival_time").cast("date").alias("arrival_date"),
            violation_flags.alias("broken"),
        )
        .agg(count("*").alias("copies"))
    )
    count_exprs = {
        name: f"sum(if(broken[{index}], copies, 0))" for index, name in enumerate(rules)
    }
    count_exprs["duplicate"] = "sum(copies - 1)"
    counts_by_rule = map_from_arrays(
        lit(list(count_exprs)), array(*map(expr, count_exprs.values()))
    )
    return (
        deduplicated.groupBy("arrival_date")
        .agg(F.sum("copies").alias("row_count"), counts_by_rule.alias("per_rule"))
        .select(
            "arrival_date", "row_count", explode("per_rule").alias("rule", "violations")
        )
        .selectExpr(
            "arrival_date",
            "rule",
            "row_count",
            "violations",
            f"violations * 100 > row_count * {tolerated_percent} AS failed",
        )
    )


def key_skew_profile(
    spark: SparkSession,
    input_dir: str,
    *,
    candidates: Sequence[str] = ("user_id", "product_id", "ip", "source_partition"),
    hottest: int = 10,
    skewed_above: float = 0.5,
) -> DataFrame:
    """Report the most frequent values and the skew (coefficient of variation) of each candidate clickstream key."""
    key_map = map_from_arrays(
        lit(list(candidates)), array(*[col(name).cast("string") for name in candidates])
    )
    key_values = read_input(spark, input_dir, "user_actions").select(
        explode(key_map).alias("key_name", "key_value")
    )
    counts = key_values.groupBy("key_name", "key_value").agg(
        count("*").alias("row_count")
    )
    stats = counts.groupBy("key_name").agg(
        F.sum("row_count").alias("all_rows"),
        count("*").alias("distinct_values"),
        (stddev_pop("row_count") / avg("row_count")).alias("variation"),
    )
    return (
        top_n(counts, ["key_name"], [desc("row_count"), "key_value"], hottest)
        .join(stats, "key_name")
        .selectExpr(
            "key_name",
            "rank",
            "key_value",
            "row_count",
            "row_count / all_rows AS share",
            "distinct_values",
            "variation",
            f"variation > {skewed_above} AS is_skewed",
        )
    )


def sample_matching_rows(
    spark: SparkSession,
    input_dir: str,
    *,
    condition: str = "amount > 100 AND currency IN ('USD', 'EUR')",
    size: int = 100,
) -> DataFrame:
    """Return a deterministic sample of the payments matching a SQL `condition`, with the total match count."""
    matching = (
        read_input(spark, input_dir, "payments")
        .where(condition)
        .select("payment_id", "user_id", "amount", "currency")
        .distinct()
    )
    return stable_sample(matching, "payment_id", size).withColumn(
        "matched_count", matching.agg(count("*")).scalar()
    )
