"""Process right-to-be-forgotten requests and verify that the users' data has been deleted."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, isnotnull, lit

from millrace.functions.columns import quoted
from millrace.operators.ranking import latest_per_key
from millrace.operators.skew import lookup_join
from millrace.session import run_concurrently, materialize
from millrace.sources.erasable import ParquetStore
from millrace.streaming.routing import union_all


class ErasureIncomplete(RuntimeError):
    """Raised when an erased user's rows remain, or may remain, in a store's files."""


def get_erasure_requests(profile_versions: DataFrame) -> DataFrame:
    """Return the `user_id` of each profile whose latest version is marked as deleted."""
    versions = profile_versions.select(
        "user_id", "update_time", "version_id", "is_deleted"
    )
    return (
        latest_per_key(versions, ["user_id"], ["update_time", "version_id"])
        .where("is_deleted")
        .select("user_id")
    )


def erase_users(stores: Mapping[str, ParquetStore], users: DataFrame) -> DataFrame:
    """Delete all rows for the `user_id`s in `users` from every store, then re-read the stores to verify.

    Returns one audit row per `store` and `user_id` found in it (including null), with `erased`, `rows_before` and
    `rows_after`. Stores with no matching rows are not rewritten, so erasure is idempotent. Raises
    `ErasureIncomplete` if an erased user remains or a superseded directory has not yet been deleted by its owner.
    """
    # Materialize first, because the requests may be read from a store that is about to be rewritten.
    users = materialize(users.where("user_id IS NOT NULL").select("user_id").distinct())
    audit = union_all(
        *run_concurrently(
            *[
                partial(_erase_from_store, name, store, users)
                for name, store in stores.items()
            ]
        )
    )
    if mismatch := audit.where("rows_after <> if(erased, 0, rows_before)").first():
        raise ErasureIncomplete(
            f"{mismatch.store} has {mismatch.rows_after} of {mismatch.rows_before} rows of user {mismatch.user_id}"
        )
    if stale_dirs := [path for store in stores.values() for path in store.superseded()]:
        raise ErasureIncomplete(
            f"delete these folders of earlier runs to finish the erasure: {', '.join(stale_dirs)}"
        )
    return audit


def _erase_from_store(name: str, store: ParquetStore, users: DataFrame) -> DataFrame:
    def count_rows_per_user(count_col: str) -> DataFrame:
        return (
            store.read()
            .groupBy(col(store.user).alias("user_id"))
            .agg(count("*").alias(count_col))
        )

    counts_before = materialize(count_rows_per_user("rows_before"))
    if not counts_before.join(users, "user_id", "left_semi").isEmpty():
        df = store.read()
        retained = lookup_join(df, users.toDF(store.user), [store.user], "left_anti")
        store.replace(retained.select(*map(quoted, df.columns)))
    by_user = counts_before.unionByName(
        count_rows_per_user("rows_after"), allowMissingColumns=True
    ).groupBy("user_id")
    counts = by_user.agg(
        *[
            coalesce(F.sum(column), lit(0)).alias(column)
            for column in ("rows_before", "rows_after")
        ]
    )
    flagged = counts.join(users.withColumn("asked", lit(True)), "user_id", "left")
    is_erased = isnotnull("asked").alias("erased")
    return materialize(
        flagged.select(
            lit(name).alias("store"), "user_id", is_erased, "rows_before", "rows_after"
        )
    )
