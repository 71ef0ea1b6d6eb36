"""SparkSession setup, shared scratch storage and other cluster utilities."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

T = TypeVar("T")

SHARED_DIR_CONF = "spark.checkpoint.dir"
_ALLOW_DUPLICATE_KEYS_CONF = "spark.sql.variant.allowDuplicateKeys"

SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def build_session(
    name: str = "millrace",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a session with the recommended config. The library also works with any other session."""
    builder = SparkSession.builder.appName(name).config(
        map={**SESSION_DEFAULTS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.partition("[")[0] == "local"


def allow_duplicate_json_keys(spark: SparkSession) -> None:
    """Allow duplicate JSON keys (the last value wins), unless the session already sets this config.

    Spark only reads it at query planning time, so it cannot be scoped with a context manager.
    """
    if spark.conf.get(_ALLOW_DUPLICATE_KEYS_CONF, None) is None:
        spark.conf.set(_ALLOW_DUPLICATE_KEYS_CONF, "true")


def shared_dir(spark: SparkSession) -> str:
    """Return the directory shared by all executors. It may only be left unset in local mode."""
    configured_dir = (
        spark.conf.get(SHARED_DIR_CONF, None) or spark.sparkContext.getCheckpointDir()
    )
    if configured_dir:
        return configured_dir.rstrip("/")
    if not is_local(spark):
        raise RuntimeError(
            f"set {SHARED_DIR_CONF} to a folder that all executors share"
        )
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="millrace-"))
    return spark.sparkContext.getCheckpointDir()


def new_work_dir(spark: SparkSession) -> str:
    """Return a unique path for a new working directory on shared storage."""
    return f"{shared_dir(spark)}/millrace-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint `rows` to shared storage so the result survives executor loss."""
    spark = rows.sparkSession
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(shared_dir(spark))
    return rows.checkpoint()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache `rows` for the duration of the block. Lineage is preserved, so lost partitions are recomputed."""
    # Without this, even a small cached DataFrame keeps all its shuffle partitions and later writes one file for each.
    with scoped_settings(
        rows.sparkSession,
        {"spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true"},
    ):
        rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


@contextmanager
def scoped_settings(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Set SQL configs for the duration of the block and restore the previous values on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def run_concurrently(*actions: Callable[[], T]) -> list[T]:
    """Run independent Spark actions concurrently so straggler tasks do not leave the cluster idle."""
    with_job_properties = inheritable_thread_target(SparkSession.active())
    with ThreadPoolExecutor(max_workers=8) as pool:
        futures = [pool.submit(with_job_properties(action)) for action in actions]
        return [future.result() for future in futures]


@contextmanager
def meanwhile(action: Callable[[], T]) -> Iterator[Callable[[], T]]:
    """Run `action` once in a background thread and yield a function that waits for its result."""
    with ThreadPoolExecutor(max_workers=1) as pool:
        yield pool.submit(
            inheritable_thread_target(SparkSession.active())(action)
        ).result
