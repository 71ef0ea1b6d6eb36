"""Policy-based schema evolution for source tables.

Schema changes are rare, so they are replayed up front to build a history for each final column: which
source field it maps to over each LSN range. Every row can then be projected to the final schema from
its own row image and LSN, in a single pass and in any order.
"""

from __future__ import annotations

import json
import logging
from collections.abc import Iterable
from dataclasses import dataclass, field, replace
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, when

from millrace.functions.json_fields import json_field
from millrace.operators.cdc import SCHEMA_CHANGE

log = logging.getLogger(__name__)

POLICIES = ("evolve", "try_evolve", "lenient", "ignore", "exception")

_INTEGER_BITS = {"int": 32, "bigint": 64}
_TYPES = (*_INTEGER_BITS, "string")
_MAX_SCHEMA_CHANGES = 100_000


class SchemaChangeError(Exception):
    """Raised when the policy forbids a schema change."""


class _InapplicableChangeError(Exception):
    pass


@dataclass(frozen=True)
class FieldMapping:
    """Maps source field `name` to a column after LSN `since`, provided the value matches `data_type`."""

    since: int
    name: str
    data_type: str


@dataclass(frozen=True)
class ColumnHistory:
    feeds: tuple[FieldMapping, ...]
    default: Any = None

    @property
    def data_type(self) -> str:
        return self.feeds[-1].data_type

    def then(self, mapping: FieldMapping) -> ColumnHistory:
        return replace(self, feeds=(*self.feeds, mapping))

    def value(self, image_col: str, lsn_col: str) -> Column:
        """Return the column's final value, given a row's parsed image and the LSN of its last write."""
        value = lit(self.default)
        for mapping in self.feeds:
            value = when(
                col(lsn_col) > mapping.since,
                json_field(image_col, mapping.name, mapping.data_type),
            ).otherwise(value)
        return value.cast(self.data_type)


@dataclass
class EvolvedSchema:
    """A table's schema after replaying its schema changes under one of these policies.

    evolve: apply every change compatible with the current schema and skip the rest.
    try_evolve: same as evolve, but log a warning for each skipped change.
    lenient: never lose data; a drop is a no-op, and a rename only adds the new column.
    ignore: keep the schema that the table was created with.
    exception: fail on the first change after table creation.
    """

    policy: str
    created_at: int | None = None
    columns: dict[str, ColumnHistory] = field(default_factory=dict)
    applied: list[tuple[int, str]] = field(default_factory=list)

    @classmethod
    def replay(
        cls, schema_changes: Iterable[tuple[int, str | None]], policy: str
    ) -> EvolvedSchema:
        if policy not in POLICIES:
            raise ValueError(f"policy must be one of {POLICIES}")
        schema = cls(policy)
        for lsn, change_json in sorted(dict(schema_changes).items()):
            try:
                if schema._apply(lsn, json.loads(change_json or "")):
                    schema.applied.append((lsn, change_json))
            except (json.JSONDecodeError, _InapplicableChangeError):
                level = logging.WARNING if policy == "try_evolve" else logging.DEBUG
                log.log(
                    level, "cannot apply the schema change at %s: %s", lsn, change_json
                )
        return schema

    def project(self, image_col: str, lsn_col: str) -> dict[str, Column]:
        """Return the final columns in order. Spark is case-insensitive, so colliding names get trailing underscores."""
        projected: dict[str, Column] = {}
        for name, history in self.columns.items():
            while name.lower() in map(str.lower, projected):
                name += "_"
            projected[name] = history.value(image_col, lsn_col)
        return projected

    def _apply(self, lsn: int, change: Any) -> bool:
        """Apply a change under the policy and return whether it modified the schema."""
        if self.created_at is None:
            return self._create(lsn, change)
        if self.policy == "ignore":
            return False
        columns = dict(self.columns)
        is_lenient = self.policy == "lenient"
        match change:
            case {"change": "add", "column": str(name), "type": dtype} if (
                name not in columns and dtype in _TYPES
            ):
                default = change.get("default")
                columns[name] = ColumnHistory(
                    (FieldMapping(lsn, name, dtype),),
                    default if _fits(default, dtype) else None,
                )
            case {"change": "rename", "column": str(name), "to": str(new_name)} if (
                name in columns and new_name not in columns
            ):
                mapping = FieldMapping(lsn, new_name, columns[name].data_type)
                columns[new_name] = (
                    ColumnHistory((mapping,))
                    if is_lenient
                    else columns.pop(name).then(mapping)
                )
            case {"change": "widen", "column": str(name), "type": "bigint"} if (
                self._type_of(name) == "int"
            ):
                columns[name] = columns[name].then(FieldMapping(lsn, name, "bigint"))
            case {"change": "drop", "column": str(name)} if name in columns:
                if is_lenient:
                    return False
                del columns[name]
            case _:
                raise _InapplicableChangeError
        if self.policy == "exception":
            raise SchemaChangeError(f"the source's schema changed at {lsn}: {change}")
        self.columns = columns
        return True

    def _create(self, lsn: int, change: Any) -> bool:
        match change:
            case {"change": "create", "columns": dict(types)} if all(
                dtype in _TYPES for dtype in types.values()
            ):
                self.columns = {
                    name: ColumnHistory((FieldMapping(lsn, name, dtype),))
                    for name, dtype in types.items()
                }
                self.created_at = lsn
                return True
        raise _InapplicableChangeError

    def _type_of(self, name: str) -> str | None:
        return self.columns[name].data_type if name in self.columns else None


def _fits(value: Any, data_type: str) -> bool:
    if data_type == "string":
        return isinstance(value, str)
    limit = 2 ** (_INTEGER_BITS[data_type] - 1)
    return type(value) is int and -limit <= value < limit


def collect_schema_changes(
    changes_df: DataFrame, table_col: str
) -> dict[str, list[tuple[int, str | None]]]:
    """Collect the schema changes in `changes_df` as (LSN, JSON string) pairs, grouped by `table_col`."""
    ddl_df = (
        changes_df.where(col("op") == SCHEMA_CHANGE)
        .select(table_col, "lsn", "after_row")
        .distinct()
    )
    rows = ddl_df.orderBy("lsn").take(_MAX_SCHEMA_CHANGES + 1)
    if len(rows) > _MAX_SCHEMA_CHANGES:
        raise RuntimeError(
            f"over {_MAX_SCHEMA_CHANGES} schema changes; is the op column right?"
        )
    changes_by_table: dict[str, list] = {}
    for name, lsn, change_json in rows:
        changes_by_table.setdefault(name, []).append((lsn, change_json))
    return changes_by_table
