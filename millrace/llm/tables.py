"""Intermediate tables and join helpers shared by the corpus operators. Uses only DataFrame operations."""

from __future__ import annotations

import itertools
from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count_if,
    desc,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from millrace.operators.skew import MIN_BLOCK_ROWS
from millrace.session import shared_dir
from millrace.sources.storage import Folder

_DEFAULT_TASK_ROWS = 20_000
_MAX_HOT_KEYS = 10_000


class ScratchTables:
    """Temporary Parquet tables in the shared directory that truncate lineage and survive executor loss.

    The tables are deleted when the `with` block exits, so results must be checkpointed inside it.
    """

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._folder = Folder(spark, shared_dir(spark))
        self._name = self._folder.reserve("scratch")
        self._numbers = itertools.count()

    def __enter__(self) -> ScratchTables:
        return self

    def __exit__(self, *_) -> None:
        self._folder.discard(self._name)

    def save(self, rows: DataFrame) -> DataFrame:
        path = f"{self._folder.path}/{self._name}/{next(self._numbers)}"
        rows.write.parquet(path)
        return self._spark.read.schema(rows.schema).parquet(path)

    def save_and_test(self, rows: DataFrame, condition: str) -> tuple[DataFrame, bool]:
        """Save `rows` and report whether any row matches `condition`, without running an extra job."""
        observation = Observation()
        saved_df = self.save(
            rows.observe(observation, count_if(expr(condition)).alias("matches"))
        )
        return saved_df, observation.get["matches"] > 0


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, dfs)


def task_rows(spark: SparkSession) -> int:
    """Return the per-task row limit for a single group. This affects partitioning only, never results."""
    return int(spark.conf.get(MIN_BLOCK_ROWS, str(_DEFAULT_TASK_ROWS)))


def join_groups(
    rows: DataFrame,
    groups: DataFrame,
    join_keys: Sequence[str],
    salt_col: str,
    how: str = "inner",
) -> DataFrame:
    """Join `rows` to `groups`, a saved table with one row per group and a `size` column, salting hot keys.

    The largest groups are spread across tasks by hashing `salt_col`. Any oversized group left unsalted
    holds less than 1/10,000 of the rows.
    """
    max_task_rows = task_rows(rows.sparkSession)
    skewed_groups = groups.where(col("size") > max_task_rows)
    if skewed_groups.isEmpty():
        return rows.join(groups, list(join_keys), how)
    key_hash = xxhash64(*join_keys)
    salt_counts = skewed_groups.groupBy(key_hash.alias("_hot")).agg(
        ceil(F.max("size") / max_task_rows).alias("_salts")
    )
    hot_keys = broadcast(
        salt_counts.orderBy(desc("_salts"), "_hot").limit(_MAX_HOT_KEYS)
    )

    def add_salt(df: DataFrame, salt: Column) -> DataFrame:
        return (
            df.join(hot_keys, key_hash == col("_hot"), "left")
            .withColumn("_salt", salt)
            .drop("_hot", "_salts")
        )

    num_salts = coalesce("_salts", lit(1))
    salted_rows = add_salt(rows, pmod(xxhash64(salt_col), num_salts))
    replicated_groups = add_salt(groups, explode(sequence(lit(0), num_salts - 1)))
    return salted_rows.join(replicated_groups, [*join_keys, "_salt"], how).drop("_salt")


def row_address() -> Column:
    """Build a composite key of doc_id and text hash that identifies a document even with null or duplicate doc_ids."""
    return struct("doc_id", xxhash64(coalesce("text", lit(""))).alias("text_hash"))


def filter_by_address(docs: DataFrame, addresses: DataFrame, how: str) -> DataFrame:
    """Keep (`left_semi`) or drop (`left_anti`) the rows of `docs` whose composite key matches an `address`."""
    keys_df = addresses.select("address").alias("_listed")
    return docs.join(keys_df, row_address() == col("_listed.address"), how)
