"""Order pricing with point-in-time product prices."""

from __future__ import annotations

from contextlib import nullcontext
from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, struct, when

from millrace.functions.columns import not_null
from millrace.functions.money import to_money, sum_money_or_zero
from millrace.functions.text import to_partition_name
from millrace.functions.times import MINUTE, SECOND
from millrace.operators.joins import PackedVersions, as_of_join
from millrace.operators.lateness import LATE, TOO_LATE, with_timeliness
from millrace.operators.skew import lookup_join
from millrace.session import run_concurrently, materialize, meanwhile
from millrace.sources.catalog import Database
from millrace.sources.sinks import SEGMENT, catalog_table
from millrace.streaming.arrivals import ArrivalBatch, process_in_arrival_order
from millrace.streaming.merging import (
    WINDOW_DATE,
    merge_sums_into,
    lookup_stored_rows,
    with_window_date,
)
from millrace.streaming.routing import connect, fan_out, side
from millrace.streaming.run import Run, RunOptions

ORDER_COLUMNS = ["order_id", "user_id", "product_id", "quantity", "event_time"]
PRODUCT_COLUMNS = ["product_name", "category", "price"]
_FACT_SCHEMA = f"""
    order_id bigint, user_id bigint, product_id bigint, quantity int, event_time timestamp_ntz, product_name string,
    category string, price decimal(10,2), total decimal(18,2), order_date date, category_folder string,
    {SEGMENT} int"""


def price_orders(orders: DataFrame, product_versions: DataFrame) -> DataFrame:
    """Add the product attributes as of order time and the order `total`. Orders with no matching product are dropped."""
    return _with_total(
        as_of_join(
            orders, product_versions, ["product_id"], PRODUCT_COLUMNS, how="inner"
        )
    )


def _with_total(priced_orders: DataFrame) -> DataFrame:
    return priced_orders.withColumn("total", to_money(expr("quantity * price")))


def enriched_orders_table(
    spark: SparkSession,
    input_dir: str,
    options: RunOptions | None = None,
    *,
    database: str | None = None,
) -> DataFrame:
    """Maintain a fact table of priced orders, partitioned by date and category, and a flat mirror of it.

    The fact table is `enriched_orders` in the catalog `database`, stored as plain Parquet. New orders are appended, and
    compaction and repricing rewrite only a bounded segment of a partition. Orders and product versions may arrive out
    of order: a late-arriving version reprices only the affected orders.
    """
    run = Run(spark, input_dir, options)
    order_log = run.state("orders")
    version_log = run.state("product_versions")
    mirror = run.output("enriched_orders_mirror", ["order_date", "order_id"])
    catalog = Database(spark, run.output_dir, database)
    partition_columns = ["order_date", "category_folder", SEGMENT]
    fact_table = catalog_table(
        spark,
        catalog.declare(
            "enriched_orders",
            run.path("enriched_orders"),
            _FACT_SCHEMA,
            partition_columns,
        ),
    )

    def with_category_partition(rows: DataFrame) -> DataFrame:
        return rows.withColumn("category_folder", to_partition_name(col("category")))

    def get_affected_orders(batch_id: int) -> DataFrame:
        orders = order_log.written(batch_id)
        previous_orders = order_log.before(batch_id)
        versions = version_log.written(batch_id)
        if previous_orders is not None and (
            min_date := versions.agg(F.min("update_time").cast("date")).first()[0]
        ):
            changed_products = versions.groupBy("product_id").agg(
                F.min("update_time").alias("since")
            )
            candidates = lookup_join(
                previous_orders.where(col("order_date") >= min_date),
                changed_products,
                ["product_id"],
            )
            orders = orders.unionByName(
                candidates.where("event_time >= since").drop("since")
            )
        return orders.distinct()

    def reprice_orders(batch: DataFrame, batch_id: int) -> None:
        fan_out(
            batch,
            batch_id,
            {
                order_log: partial(side, name="sale"),
                version_log: partial(side, name="product"),
            },
        )
        orders = get_affected_orders(batch_id)
        mirror.revise(
            lookup_stored_rows(mirror, orders, batch_id),
            price_orders(orders, version_log.read(batch_id)),
            batch_id,
        )
        fact_table.upsert(
            with_category_partition(mirror.written(batch_id)), mirror.keys
        )

    if mirror.commit() and fact_table.read().isEmpty():
        # A session-scoped catalog loses its partition metadata on restart, so rebuild from the mirror.
        fact_table.overwrite(with_category_partition(mirror.read()))
    sales = run.stream("order_stream").where(not_null("product_id", "event_time"))
    sales = sales.select(
        *ORDER_COLUMNS, col("event_time").cast("date").alias("order_date")
    )
    run.consume(
        connect(sale=sales, product=run.stream("product_versions").drop("avg_rating")),
        reprice_orders,
    )
    return fact_table.read().select(*sales.columns, *PRODUCT_COLUMNS, "total")


def order_minute_metrics(
    spark: SparkSession,
    input_dir: str,
    options: RunOptions | None = None,
    *,
    delay: timedelta = 30 * SECOND,
    allowed_lateness: timedelta = 10 * MINUTE,
) -> DataFrame:
    """Maintain order counts and sales per minute and category, in a lake table and a dashboard table.

    A late order updates its window; one beyond `allowed_lateness` is archived instead. Every batch reconciles its
    written counts to verify that no priced order was lost. A bounded run packs the product versions once, concurrently
    with stream startup; a run in follow mode rereads them for each batch.
    """
    run = Run(spark, input_dir, options)
    keys = [WINDOW_DATE, "window_start", "category"]
    lake = run.output("minute_metrics", keys)
    dashboard = run.output("dashboard", keys)
    archive = run.output("late_archive")
    is_too_late = col("timeliness") == TOO_LATE

    def pack_prices() -> PackedVersions:
        return PackedVersions.of(
            run.read("product_versions"), ["product_id"], PRODUCT_COLUMNS
        ).stored()

    def join_prices(orders: DataFrame) -> DataFrame:
        if run.options.follow:
            return price_orders(orders, run.read("product_versions"))
        return _with_total(get_packed_prices().join(orders, how="inner"))

    def update_metrics(batch: ArrivalBatch) -> None:
        classified = with_timeliness(
            batch.with_high_water("order_id"), MINUTE, delay, allowed_lateness
        )
        priced_orders = with_window_date(join_prices(classified))
        # Each order to archive forms its own group, so a single pass over the priced orders feeds all outputs.
        archived_order = when(
            is_too_late, struct(*priced_orders.drop(WINDOW_DATE).columns)
        ).alias("archived")
        aggregates = priced_orders.groupBy(*keys, archived_order).agg(
            count("*").alias("priced_count"),
            count_if(~is_too_late).alias("order_count"),
            sum_money_or_zero(when(~is_too_late, col("total"))).alias("gmv"),
            count_if(col("timeliness") == LATE).alias("late_count"),
            count_if(is_too_late).alias("archived_count"),
        )
        aggregates = materialize(aggregates)

        def write_metrics() -> int:
            merge_sums_into(
                lake, aggregates.drop("archived", "priced_count"), batch.version
            )
            written = lake.written(batch.version)
            upsert_dashboard = partial(dashboard.upsert, written, batch.version)
            _, updated_count = run_concurrently(
                upsert_dashboard, partial(_sum_column, written, "order_count")
            )
            return updated_count - _sum_column(
                lookup_stored_rows(lake, written, batch.version), "order_count"
            )

        def archive_late_orders() -> int:
            archive.append(
                aggregates.where(not_null("archived")).select("archived.*"),
                batch.version,
            )
            return archive.written(batch.version).count()

        totals = run_concurrently(
            partial(_sum_column, aggregates, "priced_count"),
            write_metrics,
            archive_late_orders,
        )
        counts = dict(zip(("priced", "accepted", "archived"), totals))
        if counts["priced"] != counts["accepted"] + counts["archived"]:
            raise RuntimeError(
                f"the orders that arrived from {batch.since} on do not add up: {counts}"
            )
        run.report("orders", counts)

    orders = (
        run.stream("order_stream")
        .where(not_null("event_time"))
        .select(*ORDER_COLUMNS, "arrival_time")
    )
    with (
        nullcontext() if run.options.follow else meanwhile(pack_prices)
    ) as get_packed_prices:
        process_in_arrival_order(
            run, orders, update_metrics, ["order_id"], clocks=["event_time"]
        )
    return lake.read().drop(WINDOW_DATE)


def _sum_column(rows: DataFrame | None, column: str) -> int:
    return 0 if rows is None else rows.agg(F.sum(column)).first()[0] or 0
