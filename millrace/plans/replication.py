"""CDC replication from database tables into keyed lake tables, configured by routes."""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import partial
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, expr, isnotnull, isnull, when

from millrace.functions.json_fields import has_field, json_field, with_json_object
from millrace.functions.times import now
from millrace.operators.cdc import SCHEMA_CHANGE, change_rejection_reason, is_delete
from millrace.operators.ranking import latest_per_key
from millrace.plans.schema_evolution import EvolvedSchema, collect_schema_changes
from millrace.session import cached, run_concurrently
from millrace.sources.table import DELETED, Table
from millrace.streaming.run import Run

log = logging.getLogger(__name__)

# Metadata columns added to every replicated table.
ROW_ID = "_row_id"
LSN = "_lsn"
IMAGE = "_image"
INGESTED_AT = "_ingested_at"


@dataclass(frozen=True)
class Route:
    """A mapping from source tables to a sink table, with the row transformations to apply.

    source: regex matched against the full source table name. All matching tables are merged as shards.
    sink: name of the target table.
    columns: types of the columns that consumers depend on. Others are added through schema evolution.
    defaults: default values for any of `columns` missing from a row image.
    derived: additional columns as SQL expressions; each may reference earlier ones.
    keep: SQL filter predicate. A row that no longer matches after an update is deleted.
    """

    source: str
    sink: str
    columns: Mapping[str, str] = field(default_factory=dict)
    defaults: Mapping[str, Any] = field(default_factory=dict)
    derived: Mapping[str, str] = field(default_factory=dict)
    keep: str = "true"


def replicate(
    run: Run, changes: DataFrame, routes: Sequence[Route], schema_policy: str
) -> dict[str, Table]:
    """Apply a CDC stream to one table per route. Each source table uses the first matching route.

    The change with the highest LSN wins and deletes are kept as tombstones, so duplicate and out-of-order
    events are safe. Changes that cannot be applied are written to the `quarantine` output.
    """
    tables = {
        route.sink: run.output(route.sink, [ROW_ID], sequence=[LSN]) for route in routes
    }
    if len(tables) < len(routes):
        raise ValueError(
            "two routes share a sink; match both sources in one route instead"
        )
    quarantine = run.output("quarantine")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            schema_changes_by_sink = collect_schema_changes(batch_df, "sink_table")
            rejected_df = batch_df.where(
                isnotnull("problem") & (col("op") != SCHEMA_CHANGE)
            )
            writes = [partial(quarantine.append, rejected_df, batch_id)]
            for route in routes:
                valid_df = batch_df.where(
                    isnull("problem") & (col("sink_table") == route.sink)
                )
                schema_changes = schema_changes_by_sink.get(route.sink, [])
                writes.append(
                    partial(
                        _apply_to_sink,
                        tables[route.sink],
                        route,
                        valid_df,
                        schema_changes,
                        schema_policy,
                        batch_id,
                    )
                )
            run_concurrently(*writes)

    sink = coalesce(
        *[
            when(col("source_table").rlike(rf"(?s)\A(?:{r.source})\z"), r.sink)
            for r in routes
        ]
    )
    routed_df = (
        changes.withColumn("sink_table", sink)
        .where("sink_table IS NOT NULL")
        .drop("before_row")
    )
    run.consume(
        routed_df.withColumn("problem", change_rejection_reason()), process_batch
    )
    return tables


def _apply_to_sink(
    table: Table,
    route: Route,
    changes: DataFrame,
    announced: list,
    policy: str,
    batch_id: int,
) -> None:
    metadata = table.notes_before(batch_id)
    schema_changes = sorted(
        dict([*metadata.get("announcements", []), *announced]).items()
    )
    schema = EvolvedSchema.replay(schema_changes, policy)
    applied_lsns = [lsn for lsn, _ in schema.applied]
    images_df = changes.select(
        col("row_id").alias(ROW_ID),
        col("lsn").alias(LSN),
        when(~is_delete(), col("after_row")).alias(IMAGE),
    )
    write = table.upsert
    if applied_lsns != metadata.get("applied", []):
        log.info("%s now has the columns %s", route.sink, list(schema.columns))
        if (existing_df := table.before(batch_id, with_deleted=True)) is not None:
            # Existing rows retain their row images, so they can be re-projected to the new schema.
            images_df = images_df.unionByName(existing_df.select(images_df.columns))
            write = table.overwrite
    projected_df = _project_row_images(
        latest_per_key(images_df, [ROW_ID], [LSN]), route, schema
    )
    write(
        projected_df,
        batch_id,
        {"announcements": schema_changes, "applied": applied_lsns},
    )


def _project_row_images(
    images_df: DataFrame, route: Route, schema: EvolvedSchema
) -> DataFrame:
    columns = schema.project("_parsed", LSN)
    for name, data_type in route.columns.items():
        columns[name] = json_field("_parsed", name, data_type)
        if name in route.defaults:
            columns[name] = when(has_field("_parsed", name), columns[name]).otherwise(
                route.defaults[name]
            )
    df = (
        with_json_object(images_df, IMAGE, "_parsed")
        .withColumns(columns)
        .drop("_parsed")
    )
    for name, expression in route.derived.items():
        df = df.withColumn(name, expr(expression))
    return df.withColumns(
        {
            INGESTED_AT: now(),
            DELETED: expr(f"{IMAGE} IS NULL OR ({route.keep}) IS NOT TRUE"),
        }
    )
