"""Tests for order-dependent jobs on input with many timestamp ties, boundary values, duplicates and nulls."""

from dataclasses import replace

import pyarrow.compute as pc

from millrace.jobs.catalog import discover_jobs
from millrace.streaming.run import RunOptions
from tests.jobs.dense_inputs import MAX_DELAY, dense_tables
from tests.support import (
    assert_matches_sql,
    deliver,
    for_each_job,
    split_by_arrival,
    crash_and_restart,
)

JOBS = discover_jobs()
TABLES = dense_tables()

STREAMS = {
    "brute_force_blocks": ["login_events"],
    "cart_abandonment": ["user_actions"],
    "coordinated_fraud_pairs": ["payments"],
    "inactivity_alerts": ["user_actions"],
    "late_window_firings": ["payments"],
    "live_active_users": ["user_actions"],
    "live_card_testing_alerts": ["payments"],
    "live_cumulative_revenue": ["order_stream"],
    "live_fraud_monitor": ["login_events", "payments"],
    "live_takeover_alerts": ["login_events", "payments"],
    "live_window_firings": ["payments"],
    "order_payment_pairing": ["order_stream", "payments"],
    "payments_within_hour": ["order_stream", "payments"],
    "periodic_user_counts": ["user_actions"],
    "rapid_spending_alerts": ["payments"],
    "user_order_windows": ["order_stream"],
    "user_risk_scores": ["order_stream"],
    "velocity_alerts": ["payments"],
}
# Maps each streaming job to the batch job that its final result must match.
BATCH_EQUIVALENTS = {
    "live_card_testing_alerts": "card_testing_alerts",
    "live_cumulative_revenue": "cumulative_revenue",
    "live_takeover_alerts": "account_takeover_alerts",
    "live_window_firings": "early_window_firings",
}
# Account takeovers are rare, so these jobs use a seed that produces one in the first third of the input.
EARLY_TAKEOVER = dict.fromkeys(
    ["live_fraud_monitor", "live_takeover_alerts"], dense_tables(seed=17)
)
BATCH_JOBS = [
    "account_takeover_alerts",
    "amount_jump_alerts",
    "browse_cart_idle",
    "card_testing_alerts",
    "credential_change_paths",
    "dynamic_gap_sessions",
    "early_window_firings",
    "escalating_payments",
    "failed_login_triples",
    "failed_logins_then_success",
    "hourly_amount_stats",
    "large_payment_pairs",
    "nightly_reconciliation",
    "order_payment_changelog",
]


@for_each_job(BATCH_JOBS)
def test_batch_job_matches_sql(spark, tmp_path, name):
    for table, rows in TABLES.items():
        deliver(tmp_path, table, rows)
    assert (
        assert_matches_sql(JOBS[name](spark, str(tmp_path)), JOBS[name], tmp_path) > 0
    )


@for_each_job(STREAMS)
def test_stream_emits_incrementally_and_recovers_from_stop_and_crash(
    spark, tmp_path, name
):
    (primary_table, *other_tables), tables = STREAMS[name], EARLY_TAKEOVER.get(
        name, TABLES
    )
    batches_by_table = {primary_table: split_by_arrival(tables[primary_table], 3)}
    for table in other_tables:
        after_first, after_second = (
            pc.field("arrival_time") >= batch["arrival_time"][0]
            for batch in batches_by_table[primary_table][1:]
        )
        batches_by_table[table] = [
            tables[table].filter(predicate)
            for predicate in (~after_first, after_first & ~after_second, after_second)
        ]
    deliver(tmp_path, "profile_versions", TABLES["profile_versions"])
    options = RunOptions(
        str(tmp_path / "output"), files_per_batch=1, max_delay=MAX_DELAY
    )

    def run_job(run_options):
        return JOBS[name](spark, str(tmp_path), run_options)

    for table, batches in batches_by_table.items():
        deliver(tmp_path, table, batches[0])
    assert not run_job(options).isEmpty()
    for table, batches in batches_by_table.items():
        for batch in batches[1:]:
            deliver(tmp_path, table, batch)
    result_df = crash_and_restart(
        spark, run_job, replace(options, final=True), batch_id=1
    )
    assert_matches_sql(result_df, JOBS[BATCH_EQUIVALENTS.get(name, name)], tmp_path)
