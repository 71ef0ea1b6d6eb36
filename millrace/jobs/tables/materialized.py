"""Materialized views maintained by streaming updates or a full refresh."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, isnotnull, lit, struct, try_divide

from millrace.functions.columns import not_null
from millrace.functions.money import to_money, total
from millrace.functions.times import HOUR, MINUTE, now
from millrace.operators.joins import as_of_join
from millrace.operators.windows import merge_sessions, session_fragments, tumble
from millrace.session import cached, materialize
from millrace.sources.catalog import Database
from millrace.sources.inputs import input_path, streamable_path
from millrace.sources.schemas import SCHEMAS
from millrace.streaming.run import EVENT_CLOCK, Run, RunOptions


def user_metrics_table(
    spark: SparkSession, input_dir: str, options: RunOptions | None = None
) -> DataFrame:
    """Maintain each user's event count, spend and last activity, refreshed according to the run's `freshness`.

    Each stored row includes the timestamp of its last refresh.
    """
    run = Run(spark, input_dir, options)
    actions = run.stream("user_actions").where(not_null("user_id"))
    metrics = actions.groupBy("user_id").agg(
        count("*").alias("event_count"),
        total("amount").alias("total_spend"),
        F.max("event_time").alias("last_event"),
    )
    return run.maintain(
        "user_metrics", metrics.withColumn("refreshed_at", now()), ["user_id"]
    ).drop("refreshed_at")


def user_sessions_table(
    spark: SparkSession,
    input_dir: str,
    options: RunOptions | None = None,
    *,
    gap: timedelta = 30 * MINUTE,
) -> DataFrame:
    """Maintain a table of user sessions. Events extend or merge the sessions they overlap, regardless of lateness.

    Sessions are keyed by end date first, so a batch skips those that ended before its earliest event date.
    """
    run = Run(spark, input_dir, options)
    sessions = run.output("sessions", ["end_date", "user_id", "session_start"])

    def update_sessions(actions: DataFrame, batch_id: int) -> None:
        fragments = session_fragments(actions, "event_time", ["user_id"], gap)
        affected_sessions = None
        if (stored := sessions.before(batch_id)) is not None:
            fragments = materialize(fragments)
            first_day = fragments.agg(F.min("session_start").cast("date")).first()[0]
            earliest_starts = fragments.groupBy("user_id").agg(
                F.min("session_start").alias("earliest")
            )
            candidates = stored.where(col("end_date") >= lit(first_day)).join(
                earliest_starts, "user_id"
            )
            affected_sessions = materialize(candidates.where("session_end >= earliest"))
            fragments = fragments.unionByName(
                affected_sessions.select(fragments.columns)
            )
        merged = merge_sessions(fragments, ["user_id"]).withColumn(
            "end_date", col("session_end").cast("date")
        )
        sessions.revise(affected_sessions, merged, batch_id)

    run.consume(
        run.stream("user_actions")
        .where(not_null("user_id"))
        .select("user_id", "event_time"),
        update_sessions,
    )
    return sessions.read().drop("end_date")


def orders_usd_table(
    spark: SparkSession, input_dir: str, options: RunOptions | None = None
) -> DataFrame:
    """Maintain a table of orders enriched with the buyer's name and the USD amount as of order time."""
    run = Run(spark, input_dir, options)
    table = run.output("orders_usd", ["order_id"])

    def enrich(orders: DataFrame, batch_id: int) -> None:
        profiles = run.read("profile_versions")
        rates = run.read("currency_rates")
        with_buyer = as_of_join(
            orders.distinct(), profiles, ["user_id"], ["user_name"], how="inner"
        )
        with_rate = as_of_join(
            with_buyer,
            rates,
            ["currency"],
            ["rate"],
            tiebreak=None,
            deleted=None,
            how="inner",
        )
        amount_usd = to_money(expr("amount * rate")).alias("amount_usd")
        table.upsert(
            with_rate.select("order_id", "user_id", "user_name", "rate", amount_usd),
            batch_id,
        )

    run.consume(
        run.stream("order_stream").select(
            "order_id", "user_id", "amount", "currency", "event_time"
        ),
        enrich,
    )
    return table.read()


def daily_revenue_refresh(
    spark: SparkSession, input_dir: str, options: RunOptions | None = None
) -> DataFrame:
    """Recompute daily order counts and revenue and overwrite the report. A failed refresh leaves it unchanged."""
    run = Run(spark, input_dir, options)
    orders = run.read("order_stream").where(not_null("event_time"))
    deduped = orders.select(
        "order_id", col("event_time").cast("date").alias("order_date"), "amount"
    ).distinct()
    report = deduped.groupBy("order_date").agg(
        count("*").alias("order_count"), total("amount").alias("total_revenue")
    )
    return run.publish("daily_revenue", report)


def daily_segment_stats(
    spark: SparkSession, input_dir: str, options: RunOptions | None = None
) -> DataFrame:
    """Maintain a table of hourly activity per user and its daily rollup per customer segment.

    Each batch upserts the affected hours and then recomputes the rollups for their dates.
    """
    run = Run(spark, input_dir, options)
    hourly = run.output("hourly_user_stats", ["event_date", "window_start", "user_id"])
    daily = run.output("daily_segment_stats", ["segment", "event_date"])

    def refresh_stats(updates: DataFrame, batch_id: int) -> None:
        hourly.upsert(updates, batch_id)
        dates = hourly.written(batch_id).select("event_date").distinct().collect()
        is_affected_date = col("event_date").isin([row.event_date for row in dates])
        hourly_stats = hourly.read(batch_id).where(is_affected_date)
        profiles = run.read("profile_versions")
        daily_rollup = (
            as_of_join(
                hourly_stats,
                profiles,
                ["user_id"],
                ["segment"],
                time="window_start",
                how="inner",
            )
            .groupBy("segment", "event_date")
            .agg(
                F.sum("event_count").alias("total_events"),
                total("spend").alias("total_spend"),
            )
        )
        stored = daily.before(batch_id)
        daily.revise(
            None if stored is None else stored.where(is_affected_date),
            daily_rollup,
            batch_id,
        )

    actions = run.watermarked(run.stream("user_actions").where(not_null("user_id")))
    per_hour = tumble(
        actions,
        EVENT_CLOCK,
        HOUR,
        ["user_id"],
        event_count=count("*"),
        spend=total("amount"),
    )
    with_date = per_hour.withColumn(
        "event_date", col("window_start").cast("date")
    ).drop("window_end")
    run.consume(with_date, refresh_stats, mode="update")
    return daily.read()


def user_daily_summary(
    spark: SparkSession,
    input_dir: str,
    options: RunOptions | None = None,
    *,
    database: str | None = None,
) -> DataFrame:
    """Maintain daily and overall USD payment totals per user in catalog tables that can be queried with SQL.

    Registers `payments`, `user_daily_totals` and `user_totals` in `database`.
    """
    run = Run(spark, input_dir, options)
    catalog = Database(spark, run.output_dir, database)
    catalog.declare(
        "payments",
        streamable_path(spark, input_path(input_dir, "payments")),
        SCHEMAS["payments"],
    )
    tables = {
        "user_daily_totals": run.output("user_daily_totals", ["user_id", "event_date"]),
        "user_totals": run.output("user_totals", ["user_id"]),
    }

    def upsert_totals(totals: DataFrame, batch_id: int) -> None:
        with cached(totals):
            for name, table in tables.items():
                updates = totals.where(
                    isnotnull("event_date") == ("event_date" in table.keys)
                )
                table.upsert(
                    updates.select(*table.keys, "total_amount", "tx_count"), batch_id
                )
                catalog.expose(name, table)

    payments = catalog.stream("payments", run.options.files_per_batch)
    usd_payments = payments.where(
        not_null("user_id", "event_time") & (col("currency") == "USD")
    )
    # Emit each payment twice: with its date for the daily totals, and with a null date for the overall totals.
    exploded = usd_payments.selectExpr(
        "user_id", "explode(array(date(event_time), NULL)) AS event_date", "amount"
    )
    aggregations = [total("amount").alias("total_amount"), count("*").alias("tx_count")]
    run.consume(
        exploded.groupBy("user_id", "event_date").agg(*aggregations),
        upsert_totals,
        mode="update",
    )
    if not spark.catalog.tableExists(catalog.qualified("user_daily_totals")):
        # A session-scoped catalog is lost on restart, and a resumed run may have had no batch to re-register tables.
        for name, table in tables.items():
            catalog.expose(name, table)
    return spark.table(catalog.qualified("user_daily_totals"))


def merchant_totals_merge(
    spark: SparkSession, input_dir: str, options: RunOptions | None = None
) -> DataFrame:
    """Merge each batch of payments into two merchant tables: one of aggregates and one of first payments."""
    run = Run(spark, input_dir, options)
    totals = run.output("merchant_totals", ["merchant_id"])
    first_payments = run.output("first_payments", ["merchant_id"])
    merchant_stats = (
        run.stream("payments")
        .where(not_null("merchant_id"))
        .groupBy("merchant_id")
        .agg(
            count("*").alias("payment_count"),
            total("amount").alias("total"),
            F.max("amount").alias("max_amount"),
            try_divide(F.sum("amount").cast("double"), count("amount")).alias(
                "mean_amount"
            ),
            F.max("event_time").alias("last_time"),
            F.min(struct("arrival_time", "payment_id", "amount")).alias("first"),
        )
    )
    first_payment_exprs = [
        "merchant_id",
        "first.payment_id AS first_payment_id",
        "first.amount AS first_amount",
    ]

    def upsert_batch(updates: DataFrame, batch_id: int) -> None:
        updates = materialize(updates)
        totals.upsert(updates.drop("first"), batch_id)
        first_payments.upsert(updates.selectExpr(*first_payment_exprs), batch_id)

    run.consume(merchant_stats, upsert_batch, mode="update")
    return totals.read().join(first_payments.read(), "merchant_id")
