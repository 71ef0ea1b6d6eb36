"""Checkpoint timing metrics parsed from trace lines in task logs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count, expr, regexp_extract

from millrace.operators.skew import lookup_join
from millrace.session import cached
from millrace.streaming.run import Run, RunOptions

# For example: [trace] ckpt=8 op=ReadOrders task=2/4 phase=SNAPSHOT_END t=1772428931815
_NUMBER = r"(\d{1,18})(?!\d)"
TRACE_PATTERN = rf"\[trace\]\s+ckpt={_NUMBER}\s+op=(\S+)\s+task={_NUMBER}/{_NUMBER}\s+phase=(\S+)\s+t={_NUMBER}"
TRACE_FIELDS = {
    "ckpt": "bigint",
    "op": "string",
    "task": "bigint",
    "tasks": "bigint",
    "phase": "string",
    "t": "bigint",
}


def parse_trace_lines(lines: DataFrame, text_col: str = "body") -> DataFrame:
    """Parse the first trace in each log line into typed columns, skipping lines without a trace."""
    traces = lines.select(
        regexp_extract(text_col, TRACE_PATTERN, 0).alias("trace")
    ).where("trace <> ''")
    fields = [
        regexp_extract("trace", TRACE_PATTERN, group).try_cast(data_type).alias(name)
        for group, (name, data_type) in enumerate(TRACE_FIELDS.items(), start=1)
    ]
    return traces.select(fields)


def phase_durations(
    spark: SparkSession, input_dir: str, options: RunOptions | None = None
) -> DataFrame:
    """Report the start offset and mean task snapshot duration per checkpoint and operator.

    Each parsed trace is stored with its time offset from the start of its checkpoint. Raises `ValueError` if the
    logs contain no traces.
    """
    run = Run(spark, input_dir, options)
    with cached(
        parse_trace_lines(
            run.read("topic_records").where("topic = 'task-logs'")
        ).distinct()
    ) as traces:
        if traces.isEmpty():
            raise ValueError("no line of the task logs holds a trace")
        spans = traces.groupBy("ckpt").agg(
            F.min("t").alias("began"), (F.max("t") - F.min("t")).alias("total_ms")
        )
        timeline = lookup_join(traces, spans, ["ckpt"]).selectExpr(
            "*", "t - began AS offset_ms"
        )
        timeline = run.publish("timeline", timeline)

    duration_sql = "max(t) FILTER (WHERE phase = 'SNAPSHOT_END') - min(t) FILTER (WHERE phase = 'SNAPSHOT_START')"
    task_stats = timeline.groupBy("ckpt", "total_ms", "op", "task", "tasks").agg(
        F.min("offset_ms").alias("offset_ms"),
        expr(f"double({duration_sql})").alias("duration"),
    )
    checkpoint_stats = task_stats.groupBy("ckpt", "total_ms", "op").agg(
        F.min("offset_ms").alias("first_offset_ms"),
        count("duration").alias("task_count"),
        avg("duration").alias("mean_ms"),
    )
    operator_stats = task_stats.groupBy("op").agg(avg("duration").alias("op_mean_ms"))
    return checkpoint_stats.join(operator_stats, "op").select(
        "ckpt",
        "op",
        "first_offset_ms",
        "total_ms",
        "task_count",
        "mean_ms",
        "op_mean_ms",
    )
