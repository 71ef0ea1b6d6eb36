"""Check that every job with a SQL equivalent matches it, with and without splitting skewed keys."""

from pathlib import Path

from millrace.jobs.catalog import discover_jobs, get_equivalent_sql
from millrace.operators.skew import MIN_BLOCK_ROWS
from tests.support import (
    assert_matches_sql,
    data_dir,
    deliver,
    run_duckdb,
    for_each_job,
)

JOBS = {name: job for name, job in discover_jobs().items() if get_equivalent_sql(job)}

ORDER_DEPENDENT = [
    "account_takeover_alerts",
    "browse_cart_idle",
    "brute_force_blocks",
    "card_testing_alerts",
    "cdc_retract_changelog",
    "conversation_memory",
    "count_windows",
    "credential_change_paths",
    "delivery_audit",
    "enriched_actions",
    "escalating_payments",
    "evicted_window_stats",
    "late_window_firings",
    "momentum_signals",
    "periodic_user_counts",
    "price_dips_by_skip_rule",
    "price_peak_rows",
    "price_v_shapes",
    "user_risk_scores",
    "velocity_alerts",
]


@for_each_job(JOBS)
def test_job_matches_equivalent_sql(spark, tmp_path, name):
    result_df = JOBS[name](spark, data_dir("sf0.01"))
    plan = result_df._jdf.queryExecution().executedPlan().toString()
    assert (
        "CartesianProduct" not in plan
        and "NestedLoopJoin" not in plan
        and "BatchEvalPython" not in plan
    )
    assert assert_matches_sql(result_df, JOBS[name], data_dir("sf0.01")) > 0


@for_each_job(ORDER_DEPENDENT)
def test_splitting_skewed_keys_preserves_results(spark, tmp_path, name):
    spark.conf.set(MIN_BLOCK_ROWS, "3")
    spark.conf.set("spark.sql.shuffle.partitions", "24")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    assert_matches_sql(
        JOBS[name](spark, data_dir("sf0.01")), JOBS[name], data_dir("sf0.01")
    )


@for_each_job(
    [
        "dedup_messages_ttl",
        "live_active_users",
        "user_category_counts",
        "user_realtime_features",
    ]
)
def test_job_matches_sql_with_skewed_user_product_and_message_keys(
    spark, tmp_path, name
):
    skewed_actions_sql = """SELECT * REPLACE (
        if(event_id % 3 = 0, 1, user_id) AS user_id, if(event_id % 3 = 0, 'one', message_id) AS message_id,
        if(event_id % 3 = 1, (SELECT mode(product_id) FROM user_actions), product_id) AS product_id
    ) FROM user_actions"""
    deliver(
        tmp_path, "user_actions", run_duckdb(skewed_actions_sql, data_dir("sf0.01"))
    )
    (tmp_path / "product_versions.parquet").symlink_to(
        Path(data_dir("sf0.01")) / "product_versions.parquet"
    )
    spark.conf.set(MIN_BLOCK_ROWS, "200")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    assert assert_matches_sql(JOBS[name](spark, str(tmp_path)), JOBS[name], tmp_path)
