"""Per-key counters that resume from saved state after a restart."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    sort_array,
    substring_index,
    when,
)

from millrace.functions.columns import named, not_null
from millrace.functions.money import to_money, money_or_zero, total
from millrace.functions.text import words
from millrace.operators.ranking import latest_per_key
from millrace.operators.skew import repartition_if_small
from millrace.session import materialize
from millrace.streaming.arrivals import ArrivalBatch, process_in_arrival_order
from millrace.streaming.keyed_state import KeyedState
from millrace.streaming.merging import (
    update_running_sums,
    lookup_stored_rows,
    union_with_stored,
)
from millrace.streaming.run import Run, RunOptions
from millrace.streaming.saved_state import read_aggregation_state


def keyed_line_counter(
    spark: SparkSession, input_dir: str, options: RunOptions | None = None
) -> DataFrame:
    """Append a running count to each comma-separated line, keyed by its first field."""
    run = Run(spark, input_dir, options)
    counts = KeyedState(run, "counts", ["line_key"])
    lines = run.output("counted_lines")

    def count_lines(batch: ArrivalBatch) -> None:
        order_by = ["record_time", "record_id"]
        counted = update_running_sums(
            counts, batch.rows, batch.version, order_by, running_count=expr("1L")
        )
        line = concat(
            "body", lit(",count="), col("running_count").cast("string")
        ).alias("line")
        lines.append(
            counted.select("record_id", "line_key", "running_count", line),
            batch.version,
        )

    records = run.stream("topic_records").where(
        "topic = 'events-csv' AND body IS NOT NULL"
    )
    keyed = records.select(
        "record_id",
        "record_time",
        "body",
        substring_index("body", ",", 1).alias("line_key"),
    )
    with counts:
        process_in_arrival_order(
            run, keyed, count_lines, ["record_id"], arrival="record_time"
        )
    return lines.read()


def key_count_milestones(
    spark: SparkSession,
    input_dir: str,
    options: RunOptions | None = None,
    *,
    key_space: int = 10_000_000,
    every: int = 1000,
) -> DataFrame:
    """Count hits across millions of keys, emitting exactly once each multiple of `every` that a counter reaches."""
    run = Run(spark, input_dir, options)
    counters = run.output("counters", ["counter_key"])
    milestones = run.output("milestones")

    def emit_milestones(updates: DataFrame, batch_id: int) -> None:
        counters.upsert(updates, batch_id)
        changed = (
            counters.written(batch_id)
            .where(col("hit_count") >= every)
            .withColumn("before", lit(0))
        )
        if (prior := lookup_stored_rows(counters, changed, batch_id)) is not None:
            changed = changed.drop("before").join(
                prior.withColumnRenamed("hit_count", "before"), "counter_key", "left"
            )
        milestone_ranges = changed.selectExpr(
            "counter_key",
            f"coalesce(before, 0) div {every} + 1 AS low",
            f"hit_count div {every} AS high",
        )
        reached = milestone_ranges.where("low <= high").select(
            "counter_key", explode(sequence("low", "high")).alias("number")
        )
        milestones.append(
            reached.select("counter_key", (col("number") * every).alias("milestone")),
            batch_id,
        )

    hits = run.stream("user_actions").where(not_null("user_id"))
    counts = hits.groupBy(pmod("user_id", lit(key_space)).alias("counter_key")).agg(
        count("*").alias("hit_count")
    )
    run.consume(counts, emit_milestones, mode="update")
    emitted = (
        milestones.read()
        .groupBy("counter_key")
        .agg(sort_array(collect_list("milestone")).alias("emitted"))
    )
    report = counters.read().join(emitted, "counter_key", "left")
    return report.select(
        "counter_key", "hit_count", coalesce("emitted", array()).alias("milestones")
    )


def count_windows(
    spark: SparkSession,
    input_dir: str,
    options: RunOptions | None = None,
    *,
    size: int = 100,
) -> DataFrame:
    """Emit window and cumulative totals per user for each tumbling count window of `size` events."""
    run = Run(spark, input_dir, options)
    totals = KeyedState(run, "totals", ["user_id"])
    open_windows = KeyedState(run, "open_windows", ["user_id"])
    window_results = run.output("firings")
    aggregations = {
        "first_event_id": F.max("first_event_id"),
        "last_event_id": F.max("last_event_id"),
        "batch_amount": total("batch_amount"),
        "total_count": F.max("total_count"),
        "total_amount": F.max("total_amount"),
    }

    def update_windows(batch: ArrivalBatch) -> None:
        version = batch.version
        order_by = ["arrival_time", "event_id"]
        actions = materialize(batch.rows.distinct())
        running_totals = update_running_sums(
            totals, actions, version, order_by, n=expr("1L"), spent=col("amount")
        )
        is_window_start = expr(f"(n - 1) % {size} = 0")
        is_window_end = expr(f"n % {size} = 0")
        partials = running_totals.select(
            "user_id",
            expr(f"(n - 1) div {size} + 1").alias("firing"),
            when(is_window_start, col("event_id")).alias("first_event_id"),
            when(is_window_end, col("event_id")).alias("last_event_id"),
            col("amount").alias("batch_amount"),
            when(is_window_end, col("n")).alias("total_count"),
            when(is_window_end, to_money("spent")).alias("total_amount"),
        )
        windows = (
            union_with_stored(open_windows, partials, version)
            .groupBy("user_id", "firing")
            .agg(*named(aggregations))
        )
        windows = materialize(windows)
        is_full = not_null("total_count")
        open_windows.upsert(
            latest_per_key(windows, ["user_id"], ["firing"]),
            version,
            delete_where=is_full,
        )
        window_results.append(windows.where(is_full), version)

    actions = run.stream("user_actions").where(not_null("user_id"))
    actions = actions.select(
        "user_id", "event_id", "arrival_time", money_or_zero("amount").alias("amount")
    )
    with totals, open_windows:
        process_in_arrival_order(run, actions, update_windows, ["event_id"])
    return window_results.read()


def word_count(
    spark: SparkSession,
    input_dir: str,
    options: RunOptions | None = None,
    *,
    sink: str = "table",
) -> DataFrame:
    """Count the words in a stream of documents.

    `sink` selects whether updates are stored (`table`), printed (`console`) or discarded (`noop`). The counts are
    returned regardless of the sink.
    """
    if sink not in ("table", "console", "noop"):
        raise ValueError("sink must be table, console or noop")
    run = Run(spark, input_dir, options)
    documents = repartition_if_small(
        run.stream("documents").select("text"), like=run.read("documents")
    )
    counts = (
        documents.select(explode(words(col("text"))).alias("word"))
        .groupBy("word")
        .agg(count("*").alias("word_count"))
    )
    if sink == "table":
        return run.maintain("word_counts", counts, ["word"])
    run.wait(run.start(counts.writeStream.outputMode("update").format(sink)))
    return read_aggregation_state(spark, run.query_checkpoint(), ["word_count"])
