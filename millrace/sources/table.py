"""Versioned tables on plain Parquet, the fallback for keyed state and outputs when no table format is installed.

Each write goes to a new directory and then publishes a small commit file that lists the directories
to read. Partial writes are therefore invisible, and a batch replayed after a failure finds its
commit and skips the write. A table supports one writer at a time. External readers can access its
rows through a sink or `Database.expose`.
"""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace
from datetime import UTC, datetime
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, expr, lit
from pyspark.sql.types import StructType

from millrace.functions.columns import quoted
from millrace.operators.skew import join_on_keys
from millrace.sources.sinks import DELETED, Sink, force_evaluation
from millrace.sources.storage import Folder

BATCH = "table_batch"
_COMMITS = "_commits"


@dataclass(frozen=True)
class Commit:
    """Snapshot metadata. `folders` maps each live data directory, oldest first, to the number of writes it holds."""

    version: int
    layout: dict[str, list[str]]
    schema: dict
    folders: dict[str, int]
    written: str | None = None
    notes: dict[str, Any] = field(default_factory=dict)
    committed_at: str = ""


class Table:
    """An append-only or keyed table, written in numbered versions (usually micro-batch IDs).

    With `keys`, reads return the latest row per key, ordered by `sequence` if given and then by write order.
    Every `fold_at` directories that hold the same number of writes are compacted into one, so the number of
    directories to read grows logarithmically. Only the last `retain` snapshots are guaranteed to stay readable.
    Upserts and overwrites are forwarded to `sink` if one is set.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str] = (),
        *,
        sequence: Sequence[str] = (),
        fold_at: int = 5,
        retain: int | None = 30,
        sink: Sink | None = None,
    ):
        if fold_at < 2:
            raise ValueError("fold_at must be at least 2")
        self.spark = spark
        self.keys = list(keys)
        self.sequence = list(sequence)
        self._layout = {"keys": self.keys, "sequence": self.sequence}
        self._sink = sink
        self.fold_at = fold_at
        self.retain = retain
        self._folder = Folder(spark, path)
        self.path = self._folder.path

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> Table:
        """An existing table, with the keys and sequence that it was written with."""
        if (commit := cls(spark, path).commit()) is None:
            raise LookupError(f"there is no table at {path}")
        return cls(spark, path, **commit.layout)

    @property
    def age_sql(self) -> str:
        """The SQL window expression that ranks each key's rows from latest to oldest, starting at 1."""
        order_by = ", ".join(f"{quoted(name)} DESC" for name in [*self.sequence, BATCH])
        return f"row_number() OVER (PARTITION BY {', '.join(map(quoted, self.keys))} ORDER BY {order_by})"

    def append(
        self,
        rows: DataFrame,
        version: int | None = None,
        notes: Mapping | None = None,
        *,
        forget: Column | None = None,
    ) -> None:
        """Append `rows`. Stored rows that match `forget` are purged when their directory is compacted."""
        if self.keys:
            raise ValueError(f"{self.path} has keys; use upsert")
        self._commit(rows, version, notes, keep_earlier=True, forget=forget)

    def upsert(
        self,
        rows: DataFrame,
        version: int | None = None,
        notes: Mapping | None = None,
        *,
        delete_where: Column | None = None,
    ) -> None:
        """Upsert `rows`, which has at most one row per key. Rows that match `delete_where` delete their key."""
        if not self.keys:
            raise ValueError(
                f"{self.path} is append-only and takes no updates or deletes"
            )
        if delete_where is not None:
            rows = rows.withColumn(DELETED, delete_where)
        version = self._commit(rows, version, notes, keep_earlier=True)
        if self._sink:
            changes_df = self.written(version)
            if self.sequence:
                # An existing row with a higher sequence value takes precedence over the one just written.
                latest_df = self.read(version, with_deleted=True)
                changes_df = join_on_keys(
                    latest_df, changes_df.select(self.keys), self.keys, "left_semi"
                )
            self._sink.upsert(changes_df, self.keys)

    def revise(
        self, old_df: DataFrame | None, new_df: DataFrame, version: int | None = None
    ) -> None:
        """Upsert `new_df` and delete the keys that appear only in `old_df`."""
        if old_df is not None:
            tombstones_df = (
                old_df.select(self.keys)
                .exceptAll(new_df.select(self.keys))
                .withColumn(DELETED, lit(True))
            )
            new_df = new_df.unionByName(tombstones_df, allowMissingColumns=True)
        self.upsert(new_df, version)

    def overwrite(
        self, rows: DataFrame, version: int | None = None, notes: Mapping | None = None
    ) -> None:
        """Replace all rows atomically. Readers see the previous snapshot until the write is committed."""
        version = self._commit(rows, version, notes, keep_earlier=False)
        if self._sink:
            self._sink.overwrite(self.read(version))

    def annotate(self, notes: Mapping) -> None:
        """Publish a metadata-only commit with new `notes` as the next version."""
        last_commit = self.commit()
        self._publish(
            replace(
                last_commit,
                version=last_commit.version + 1,
                written=None,
                notes=dict(notes),
            )
        )

    def versions(self) -> list[int]:
        """Return the readable snapshot versions, oldest first."""
        name_parts = [name.partition(".") for name in self._folder.names(_COMMITS)]
        last_expired = max(
            (int(version) for version, _, kind in name_parts if kind == "expired"),
            default=-1,
        )
        return [
            int(version)
            for version, _, kind in name_parts
            if kind == "json" and int(version) > last_expired
        ]

    def commit(self, as_of: int | None = None) -> Commit | None:
        """Return the latest commit at or before version `as_of`, or None if there is none."""
        versions = [
            version for version in self.versions() if as_of is None or version <= as_of
        ]
        return self._load(versions[-1]) if versions else None

    def notes_before(self, version: int) -> dict[str, Any]:
        commit = self.commit(version - 1)
        return commit.notes if commit else {}

    def read(
        self, as_of: int | None = None, *, with_deleted: bool = False
    ) -> DataFrame:
        """Read a snapshot. Set `with_deleted` to include tombstones, flagged in `_deleted`."""
        commit = self.commit(as_of)
        if commit is None:
            raise LookupError(
                f"{self.path} has no snapshot"
                + ("" if as_of is None else f" as of {as_of}")
            )
        self._check_layout(commit)
        df = self._latest(commit.schema, list(commit.folders))
        return (
            df
            if with_deleted or not self.keys
            else df.where(~col(DELETED)).drop(DELETED)
        )

    def read_or_empty(self, schema: StructType | str) -> DataFrame:
        """Read the latest snapshot, or return an empty DataFrame with `schema` if nothing has been committed yet."""
        return (
            self.read() if self.versions() else self.spark.createDataFrame([], schema)
        )

    def before(self, version: int, *, with_deleted: bool = False) -> DataFrame | None:
        """Read the snapshot preceding batch `version`, even on replay. Return None if there is none."""
        return (
            self.read(version - 1, with_deleted=with_deleted)
            if self.commit(version - 1)
            else None
        )

    def written(self, version: int) -> DataFrame:
        """Read the rows written by `version` back from storage to avoid recomputing them."""
        commit = self._load(version)
        return self._latest(commit.schema, [commit.written])

    def expire(self, keep: int) -> list[str]:
        """Expire all but the last `keep` snapshots.

        Directories that no retained snapshot references are deleted if this instance wrote them. Those from
        earlier runs are left to the storage system's retention policy, and their paths are returned.
        """
        if keep < 1:
            raise ValueError("at least one snapshot must be kept")
        versions = self.versions()
        expired_versions = versions[:-keep]
        retained_versions = versions[-keep:]
        if not expired_versions:
            return []
        unreferenced_dirs = self._folders_of(expired_versions) - self._folders_of(
            retained_versions
        )
        markers = [
            name for name in self._folder.names(_COMMITS) if name.endswith(".expired")
        ]
        self._folder.publish(_commit_file(expired_versions[-1], "expired"), b"")
        for name in [
            *map(_commit_file, expired_versions),
            *(f"{_COMMITS}/{marker}" for marker in markers),
        ]:
            self._folder.discard(name)
        return [
            f"{self.path}/{name}"
            for name in sorted(unreferenced_dirs)
            if not self._folder.discard(name)
        ]

    def _commit(
        self,
        rows: DataFrame,
        version: int | None,
        notes: Mapping | None,
        keep_earlier: bool,
        forget: Column | None = None,
    ) -> int:
        versions = self.versions()
        if version is None:
            version = versions[-1] + 1 if versions else 0
        elif versions and version < versions[-1]:
            raise ValueError(
                f"{self.path} is at version {versions[-1]}, so it cannot take version {version}"
            )
        elif version in versions:
            force_evaluation(rows)
            return version
        existing_dirs = (
            self._check_layout(self._load(versions[-1])).folders
            if versions and keep_earlier
            else {}
        )
        schema = rows.drop(DELETED).schema.jsonValue()
        new_dir = self._write(rows, version)
        data_dirs = {**existing_dirs, new_dir: 1}
        while self._is_due_to_fold(data_dirs):
            data_dirs = self._fold(data_dirs, schema, version, forget)
        self._publish(
            Commit(version, self._layout, schema, data_dirs, new_dir, dict(notes or {}))
        )
        if self.retain and len(versions) >= 2 * self.retain:
            self.expire(self.retain)
        return version

    def _check_layout(self, commit: Commit) -> Commit:
        if commit.layout != self._layout:
            raise ValueError(
                f"{self.path} was written with {commit.layout}; use Table.open"
            )
        return commit

    def _write(self, rows: DataFrame, version: int) -> str:
        name = self._folder.reserve(f"{BATCH}={version:012d}")
        rows.write.parquet(f"{self.path}/{name}")
        return name

    def _is_due_to_fold(self, data_dirs: dict[str, int]) -> bool:
        write_counts = list(data_dirs.values())
        return (
            len(write_counts) >= self.fold_at
            and write_counts[-self.fold_at] == write_counts[-1]
        )

    def _fold(
        self,
        data_dirs: dict[str, int],
        schema: dict,
        version: int,
        forget: Column | None,
    ) -> dict[str, int]:
        dirs_to_compact = list(data_dirs)[-self.fold_at :]
        compacted_df = self._latest(schema, dirs_to_compact)
        if forget is not None:
            compacted_df = compacted_df.where(~forget.eqNullSafe(True))
        if self.keys and not self.sequence and len(dirs_to_compact) == len(data_dirs):
            # A full compaction can drop tombstones because no older rows remain for them to mask.
            compacted_df = compacted_df.where(~col(DELETED))
        # Sort by key so that filters on the leading key column can skip most files.
        compacted_df = (
            compacted_df.orderBy(*self.keys)
            if self.keys
            else compacted_df.hint("rebalance")
        )
        write_count = sum(data_dirs.pop(name) for name in dirs_to_compact)
        return {**data_dirs, self._write(compacted_df, version): write_count}

    def _publish(self, commit: Commit) -> None:
        timestamped_commit = replace(commit, committed_at=datetime.now(UTC).isoformat())
        self._folder.publish(
            _commit_file(commit.version),
            json.dumps(asdict(timestamped_commit)).encode(),
        )

    def _load(self, version: int) -> Commit:
        return Commit(**json.loads(self._folder.read(_commit_file(version))))

    def _folders_of(self, versions: Sequence[int]) -> set[str]:
        commits = map(self._load, versions)
        return {
            name
            for commit in commits
            for name in [*commit.folders, commit.written]
            if name
        }

    def _scan(self, schema: dict, data_dirs: Sequence[str]) -> DataFrame:
        read_schema = (
            StructType.fromJson(schema).add(DELETED, "boolean").add(BATCH, "string")
        )
        reader = self.spark.read.schema(read_schema).option("basePath", self.path)
        df = reader.parquet(*[f"{self.path}/{name}" for name in data_dirs])
        return (
            df.withColumn(DELETED, coalesce(DELETED, lit(False)))
            if self.keys
            else df.drop(DELETED)
        )

    def _latest(self, schema: dict, data_dirs: Sequence[str]) -> DataFrame:
        df = self._scan(schema, data_dirs)
        if self.keys and len(data_dirs) > 1:
            # Each directory has at most one row per key, so window partitions stay small regardless of skew.
            df = df.withColumn("_age", expr(self.age_sql)).where("_age = 1")
        return df.drop("_age", BATCH)


def _commit_file(version: int, kind: str = "json") -> str:
    return f"{_COMMITS}/{version:012d}.{kind}"
