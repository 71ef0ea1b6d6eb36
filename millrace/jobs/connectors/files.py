"""Write, read, convert and compact file-based datasets."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, isnull, lit

from millrace.functions.columns import not_null
from millrace.functions.money import sum_money_or_zero
from millrace.functions.times import HOUR, SECOND, format_date, floor_time, format_hour
from millrace.operators.skew import join_on_keys
from millrace.session import run_concurrently
from millrace.sources.catalog import Database
from millrace.sources.compaction import compact, list_data_files
from millrace.sources.formats import read_files, write_files
from millrace.sources.inputs import stream_files
from millrace.sources.schemas import SCHEMAS
from millrace.sources.sinks import ParquetTable
from millrace.sources.storage import Folder
from millrace.streaming.routing import union_all
from millrace.streaming.run import Run, RunOptions

HOUR_PARTITION = ["event_date", "event_hour"]


def hourly_partition_commit(
    spark: SparkSession,
    input_dir: str,
    options: RunOptions | None = None,
    *,
    delay: timedelta = 5 * SECOND,
    commit_after: timedelta = HOUR,
    rows_per_file: int = 2_000_000,
    database: str | None = None,
) -> DataFrame:
    """Stream actions into hourly partitions, and commit each once the watermark passes its end plus `commit_after`.

    The job runs three queries. One writes the partitions with Spark's exactly-once file sink, one quarantines
    rows with a null event time, and one monitors the written files. The last writes a `_SUCCESS` marker to each
    completed partition and registers it with the `actions` table in the catalog `database`.
    """
    run = Run(spark, input_dir, options)
    sink_dir = Folder(spark, run.path("actions"))
    committed = run.output("committed_partitions")
    schema = f"{SCHEMAS['user_actions']}, event_date string, event_hour string"
    catalog = Database(spark, run.output_dir, database)
    # Use a separate table location, because the sink's path would expose partitions before they are committed.
    catalog.declare("actions", run.path("actions_table"), schema, HOUR_PARTITION)
    partition_state = run.state("hours")

    def get_complete_partitions(partitions: DataFrame) -> DataFrame:
        watermark = partitions.agg(F.max("newest") - delay).scalar()
        return partitions.where(
            watermark > floor_time("newest", HOUR) + HOUR + commit_after
        ).select(HOUR_PARTITION)

    def commit_partitions(partitions: DataFrame, batch_id: int) -> None:
        partition_state.overwrite(partitions, batch_id)
        to_commit = get_complete_partitions(partition_state.read(batch_id))
        if (previous := partition_state.before(batch_id)) is not None:
            to_commit = to_commit.exceptAll(get_complete_partitions(previous))
        committed.append(to_commit, batch_id)
        committed_rows = committed.written(batch_id).collect()
        rows_by_path = {
            f"event_date={row.event_date}/event_hour={row.event_hour}": row
            for row in committed_rows
        }
        run_concurrently(
            *[partial(sink_dir.touch, f"{path}/_SUCCESS") for path in rows_by_path]
        )
        catalog.add_partitions(
            "actions",
            {
                f"{sink_dir.path}/{path}": row.asDict()
                for path, row in rows_by_path.items()
            },
        )

    actions = run.stream("user_actions")
    hourly = actions.where(not_null("event_time")).withColumns(
        {
            "event_date": format_date("event_time"),
            "event_hour": format_hour("event_time"),
        }
    )
    rebalanced = hourly.hint("rebalance", *HOUR_PARTITION)
    writer = rebalanced.writeStream.partitionBy(*HOUR_PARTITION).options(
        compression="zstd", maxRecordsPerFile=rows_per_file
    )
    quarantine_writer = actions.where(isnull("event_time")).writeStream.option(
        "path", run.path("untimed_actions")
    )
    with run.upstream(
        folders=writer.option("path", sink_dir.path), untimed=quarantine_writer
    ):
        written = stream_files(spark, sink_dir.path, schema)
        run.consume(
            written.groupBy(*HOUR_PARTITION).agg(F.max("event_time").alias("newest")),
            commit_partitions,
            mode="complete",
        )

    per_partition = (
        spark.read.schema(schema).parquet(sink_dir.path).groupBy(*HOUR_PARTITION)
    )
    totals = per_partition.agg(
        count("*").alias("row_count"), sum_money_or_zero("amount").alias("total_amount")
    )
    committed_df = (
        committed.read()
        if committed.has_batches()
        else totals.select(HOUR_PARTITION).limit(0)
    )
    return totals.join(
        committed_df.withColumn("committed", lit(True)), HOUR_PARTITION, "left"
    ).fillna(False)


def consume_partitions(
    spark: SparkSession,
    table_dir: str,
    first_date: date,
    options: RunOptions | None = None,
) -> DataFrame:
    """Stream a table of actions partitioned by `event_date`, starting at `first_date`, and maintain daily totals.

    New partitions, including those added while the job is stopped, are processed exactly once.
    """
    run = Run(spark, options=options)
    actions = stream_files(
        spark,
        table_dir,
        f"{SCHEMAS['user_actions']}, event_date date",
        run.options.files_per_batch,
    )
    per_date = actions.where(col("event_date") >= first_date).groupBy("event_date")
    totals = per_date.agg(
        count("*").alias("row_count"), sum_money_or_zero("amount").alias("total_amount")
    )
    return run.maintain("daily_totals", totals, ["event_date"])


def compact_actions(
    table: ParquetTable, min_files: int = 5, target_bytes: int = 512 * 2**20
) -> DataFrame:
    """Compact a partitioned table of actions, and report the file and row counts visible to readers afterwards."""
    keys = table.partition_by
    plan = compact(table, min_files, target_bytes)
    file_counts = (
        list_data_files(table).groupBy(*keys).agg(count("*").alias("files_after"))
    )
    count_exprs = [
        count("*").alias("row_count"),
        count_distinct("event_id").alias("event_count"),
    ]
    return join_on_keys(
        join_on_keys(plan, file_counts, keys),
        table.read().groupBy(*keys).agg(*count_exprs),
        keys,
    )


def file_format_conversion(
    spark: SparkSession,
    input_dir: str,
    options: RunOptions | None = None,
    *,
    formats: Sequence[str] = ("orc", "json", "csv"),
) -> DataFrame:
    """Export profiles as Parquet, convert the export to each of `formats`, and read all the copies back."""
    run = Run(spark, input_dir, options)
    profiles = run.read("profile_versions").select(
        "version_id",
        "user_id",
        "user_name",
        "notes",
        "address.city",
        "is_deleted",
        "update_time",
    )
    export_dir = run.path(Folder(spark, run.output_dir).reserve("export"))

    def round_trip(df: DataFrame, file_format: str) -> DataFrame:
        write_files(df, f"{export_dir}/{file_format}", file_format)
        return read_files(
            spark, f"{export_dir}/{file_format}", file_format, profiles.schema
        )

    parquet_df = round_trip(profiles, "parquet")
    copies = {
        "parquet": parquet_df,
        **dict(
            zip(
                formats,
                run_concurrently(
                    *[partial(round_trip, parquet_df, fmt) for fmt in formats]
                ),
            )
        ),
    }
    return union_all(
        *[df.select(lit(fmt).alias("file_format"), "*") for fmt, df in copies.items()]
    )
