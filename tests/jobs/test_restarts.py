"""Streaming jobs produce the same result with incremental input and a restart after a crash."""

from dataclasses import replace
from pathlib import Path

import pyarrow.parquet as pq

from millrace.functions.times import DAY
from millrace.jobs.catalog import discover_jobs
from millrace.sources.inputs import stream_files
from millrace.sources.schemas import SCHEMAS
from millrace.streaming.run import RunOptions
from tests.support import (
    assert_matches_sql,
    data_dir,
    deliver,
    for_each_job,
    split_by_arrival,
    to_tuples,
    crash_and_restart,
)

JOBS = discover_jobs()

# Maps each job to its streaming source tables.
STREAMS = {
    "active_orders_per_customer": ["db_changes"],
    "cdc_replicate_tables": ["db_changes"],
    "cdc_soft_delete_orders": ["db_changes"],
    "cdc_warehouse_load": ["db_changes"],
    "conversation_memory": ["conversations"],
    "count_windows": ["user_actions"],
    "daily_segment_stats": ["user_actions"],
    "dedup_messages_ttl": ["user_actions"],
    "dynamic_rule_alerts": ["payments"],
    "enriched_actions": ["user_actions"],
    "enriched_orders_table": ["order_stream", "product_versions"],
    "hourly_partition_commit": ["user_actions"],
    "ingestion_time_metrics": ["payments"],
    "ip_bucket_rate_limit": ["user_actions"],
    "json_ingest_dead_letters": ["topic_records"],
    "key_count_milestones": ["user_actions"],
    "keyed_line_counter": ["topic_records"],
    "legacy_event_migration": ["topic_records"],
    "live_active_users": ["user_actions"],
    "live_fraud_monitor": ["login_events", "payments"],
    "merchant_silence_alerts": ["payments"],
    "merchant_totals_merge": ["payments"],
    "order_anomaly_alerts": ["order_stream", "payments"],
    "order_lifecycle_events": ["topic_records"],
    "order_minute_metrics": ["order_stream"],
    "order_search_documents": ["db_changes"],
    "orders_usd_table": ["order_stream"],
    "priority_routing": ["payments"],
    "profile_partial_merge": ["profile_versions"],
    "sliding_revenue": ["order_stream"],
    "spend_retract_stream": ["payments"],
    "support_message_triage": ["conversations"],
    "top_products_dashboard": ["order_stream"],
    "user_balance_topic": ["topic_records"],
    "user_category_counts": ["user_actions"],
    "user_daily_summary": ["payments"],
    "user_metrics_table": ["user_actions"],
    "user_realtime_features": ["user_actions"],
    "user_sessions_table": ["user_actions"],
}


def run_with_restarts(
    spark, base_dir: Path, name: str, streams: list[str], options: RunOptions
):
    """Run one batch and stop, then run two more with a crash after the first of those is written.

    Returns the job's output rows after the initial batch.
    """
    input_dir = base_dir / "input"
    input_dir.mkdir()
    batches_by_table = {}
    for source in Path(data_dir("sf0.01")).glob("*.parquet"):
        if source.stem in streams:
            batches_by_table[source.stem] = split_by_arrival(pq.read_table(source), 3)
        else:
            (input_dir / source.name).symlink_to(source)

    for table, (first_batch, *_) in batches_by_table.items():
        deliver(input_dir, table, first_batch)
    initial_rows = to_tuples(
        JOBS[name](spark, str(input_dir), replace(options, final=False))
    )
    for table, (_, *remaining_batches) in batches_by_table.items():
        for batch in remaining_batches:
            deliver(input_dir, table, batch)
    result = crash_and_restart(
        spark,
        lambda run_options: JOBS[name](spark, str(input_dir), run_options),
        options,
        batch_id=None,
    )
    assert_matches_sql(result, JOBS[name], input_dir)
    return initial_rows


@for_each_job(STREAMS)
def test_job_resumes_without_loss_or_duplicates(spark, tmp_path, name):
    options = RunOptions(str(tmp_path / "output"), files_per_batch=1)
    if name == "merchant_silence_alerts":
        # This job needs a watermark for its timers to fire before the end of the input.
        options = replace(options, max_delay=2 * DAY, final=True)
    assert run_with_restarts(spark, tmp_path, name, STREAMS[name], options)


def test_final_run_with_timers_reads_custom_stream_one_file_per_batch(spark, tmp_path):
    for batch in split_by_arrival(
        pq.read_table(f"{data_dir('sf0.001')}/payments.parquet"), 3
    ):
        deliver(tmp_path, "payments", batch)
    payments = stream_files(
        spark,
        str(tmp_path / "payments.parquet"),
        SCHEMAS["payments"],
        files_per_batch=1,
    )
    batch_ids = []
    job = JOBS["merchant_silence_alerts"]
    options = RunOptions(
        inputs={"payments": payments}, state_partitions=2, after_batch=batch_ids.append
    )
    assert assert_matches_sql(job(spark, "no such folder", options), job, tmp_path)
    # One batch per file, one for the end-of-input sentinel row, and one in which the timers fire.
    assert batch_ids == [0, 1, 2, 3, 4]
