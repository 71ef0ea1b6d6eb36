import json
import logging
import random

import pytest

from millrace.jobs.cdc.order_views import active_orders_per_customer
from millrace.jobs.cdc.replicas import (
    cdc_replicate_tables,
    cdc_retract_changelog,
    cdc_schema_evolution,
)
from millrace.plans.schema_evolution import EvolvedSchema, SchemaChangeError
from millrace.sources.table import Table
from millrace.streaming.run import RunOptions
from tests.support import assert_rows_equal, at, data_dir, deliver, run_duckdb

CREATE = {"change": "create", "columns": {"name": "string", "points": "int"}}


def change(lsn, op, row_id=None, image=None, table="public.customers"):
    after_row = json.dumps(image) if isinstance(image, dict) else image
    return {
        "lsn": lsn,
        "source_table": table,
        "op": op,
        "row_id": row_id,
        "after_row": after_row,
        "commit_time": at(lsn),
        "arrival_time": at(lsn),
    }


def fit(value, data_type):
    if data_type == "string":
        return value if isinstance(value, str) else None
    limit = 2**31 if data_type == "int" else 2**63
    return value if type(value) is int and -limit <= value < limit else None


def replay_changes_sequentially(changes: list[dict], policy: str) -> list[tuple]:
    """Apply schema and row changes in LSN order, as a database would, and return the resulting table's cells."""
    schema, table = None, {}
    for entry in sorted(
        {entry["lsn"]: entry for entry in changes}.values(),
        key=lambda entry: entry["lsn"],
    ):
        try:
            image = json.loads(entry["after_row"] or "")
        except ValueError:
            image = None
        change_type, name = (
            (image.get("change"), image.get("column"))
            if entry["op"] == "s" and image
            else (None, None)
        )
        if schema is None:
            schema = dict(image["columns"]) if change_type == "create" else None
        elif entry["op"] == "d":
            table.pop(entry["row_id"], None)
        elif entry["op"] != "s" and image is not None and entry["row_id"] is not None:
            table[entry["row_id"]] = {
                column: fit(image.get(column), data_type)
                for column, data_type in schema.items()
            }
        elif policy == "ignore":
            continue
        elif change_type == "add" and name not in schema:
            schema[name] = image["type"]
            table = {
                key: row | {name: fit(image.get("default"), image["type"])}
                for key, row in table.items()
            }
        elif change_type == "rename" and name in schema and image["to"] not in schema:
            schema[image["to"]] = (
                schema.pop(name) if policy == "evolve" else schema[name]
            )
            table = {
                key: row | {image["to"]: row[name] if policy == "evolve" else None}
                for key, row in table.items()
            }
        elif change_type == "widen" and schema.get(name) == "int":
            schema[name] = "bigint"
        elif change_type == "drop" and policy == "evolve":
            schema.pop(name, None)
    return [
        (
            policy,
            key,
            column,
            data_type,
            None if row[column] is None else str(row[column]),
        )
        for key, row in table.items()
        for column, data_type in schema.items()
    ]


def expected_cells(changes):
    return [
        cell
        for policy in ("evolve", "lenient", "ignore")
        for cell in replay_changes_sequentially(changes, policy)
    ]


def test_schema_evolution_on_customer_changelog(spark):
    changes = run_duckdb(
        "SELECT * FROM db_changes WHERE source_table = 'public.customers'",
        data_dir("sf0.01"),
    ).to_pylist()
    assert_rows_equal(
        cdc_schema_evolution(spark, data_dir("sf0.01")), expected_cells(changes)
    )


@pytest.mark.parametrize("seed", range(3))
def test_schema_evolution_on_random_changelog(spark, tmp_path, seed):
    # Synthetic changelog with malformed row images and many inapplicable schema changes.
    choice = random.Random(seed).choice
    column_names = ["name", "points", "Points", "a.b c", "lsn"]
    values = [None, "", "7", 7, 2**40, 1.5, True]
    changes = [
        change(0, "c", 99, {"name": "before the table"}),
        change(1, "s", image=CREATE),
    ]
    for lsn in range(2, 200):
        schema_change = {
            "change": choice(["add", "add", "rename", "widen", "drop"]),
            "column": choice(column_names),
            "to": choice(column_names),
            "default": choice(values),
        }
        schema_change["type"] = (
            "bigint"
            if schema_change["change"] == "widen"
            else choice(["int", "string"])
        )
        image = choice(
            ['{"name": ', *[{name: choice(values) for name in column_names}] * 5]
        )
        row_change = change(lsn, choice("rcuuud"), choice([None, *range(60)]), image)
        changes += [
            choice(
                [
                    row_change,
                    row_change,
                    change(
                        lsn, "s", image=choice([CREATE, None, *[schema_change] * 8])
                    ),
                ]
            )
        ] * choice([1, 2])
    deliver(tmp_path, "db_changes", changes[::-1])
    assert_rows_equal(
        cdc_schema_evolution(spark, str(tmp_path)), expected_cells(changes)
    )


def test_exception_policy_raises_and_try_evolve_policy_warns(caplog):
    schema_changes = [
        (1, json.dumps(CREATE)),
        (2, '{"change": "drop", "column": "fax"}'),
        (3, '{"change": "drop", "column": "name"}'),
    ]
    with pytest.raises(SchemaChangeError):
        EvolvedSchema.replay(schema_changes, "exception")
    with caplog.at_level(logging.WARNING):
        assert list(EvolvedSchema.replay(schema_changes, "try_evolve").columns) == [
            "points"
        ]
    assert "fax" in caplog.text


def test_replica_applies_late_schema_changes_and_quarantines_malformed_records(
    spark, tmp_path
):
    first_batch = [
        change(1, "s", image=CREATE),
        change(2, "r", 1, {"name": "a"}),
        change(6, "c", 2, {"name": "b", "locale": "fr"}),
        change(9, "d", 3),
    ]
    add_column = {
        "change": "add",
        "column": "locale",
        "type": "string",
        "default": "en",
    }
    # The last row image is deliberately truncated.
    second_batch = [
        change(5, "s", image=add_column),
        change(7, "c", 3, {"name": "gone"}),
        change(8, "u", 1, '{"name": "'),
    ]
    for batch in (first_batch, second_batch):
        deliver(tmp_path, "db_changes", batch)
    cdc_replicate_tables(
        spark, str(tmp_path), RunOptions(str(tmp_path / "lake"), files_per_batch=1)
    )
    customers_df = Table.open(spark, str(tmp_path / "lake" / "customers")).read()
    assert_rows_equal(customers_df.select("name", "locale"), [("a", "en"), ("b", "fr")])
    assert_rows_equal(
        spark.read.parquet(str(tmp_path / "lake" / "quarantine")).select(
            "lsn", "problem"
        ),
        [(8, "unreadable_image")],
    )


def test_deletes_customer_when_last_active_order_is_reassigned(spark, tmp_path):
    for lsn, customer_id, amount in [(1, 10, 500), (3, 20, None), (2, 30, 700)]:
        order = {"customer_id": customer_id, "amount": amount, "status": "PENDING"}
        deliver(
            tmp_path, "db_changes", [change(lsn, "u", 1, order, "public.orders_2026")]
        )
    assert_rows_equal(
        active_orders_per_customer(spark, str(tmp_path), RunOptions(files_per_batch=1)),
        [(20, 1, None)],
    )


def test_append_only_copy_rejects_updates(spark):
    with pytest.raises(ValueError, match="append-only"):
        cdc_retract_changelog(spark, data_dir("sf0.001"), append_only_copy=True)
