from concurrent.futures import ThreadPoolExecutor

import pytest

from millrace.operators.skew import MIN_BLOCK_ROWS
from millrace.session import build_session, scoped_settings
from millrace.streaming.run import Run


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.driver.memory": "6g",
        # The optimising JIT compiler is not worth its cost for thousands of tiny queries, and Hadoop forks per file.
        "spark.driver.extraJavaOptions": (
            "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
            " -Djdk.lang.Process.launchMechanism=vfork"
        ),
        "spark.sql.codegen.cache.maxEntries": "2000",
        "spark.sql.shuffle.partitions": "8",
        # Use a zone far from UTC with daylight saving time, since results must not depend on the session time zone.
        "spark.sql.session.timeZone": "America/Los_Angeles",
    }
    session = build_session("millrace-tests", "local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="module")
def pool():
    executor = ThreadPoolExecutor(4)
    yield executor
    executor.shutdown(cancel_futures=True)


@pytest.fixture
def small_blocks(spark):
    """Lower the skew threshold so that keys with only a few rows are split across tasks."""
    with scoped_settings(spark, {MIN_BLOCK_ROWS: "3"}):
        yield


@pytest.fixture(params=["whole keys", "split keys"])
def any_blocks(request):
    if request.param == "split keys":
        request.getfixturevalue("small_blocks")


@pytest.fixture
def published(monkeypatch):
    """Capture the last DataFrame published to each output, keyed by output name."""
    published_dfs, original_publish = {}, Run.publish

    def record_and_publish(run, name, df):
        published_dfs[name] = df
        return original_publish(run, name, df)

    monkeypatch.setattr(Run, "publish", record_and_publish)
    return published_dfs
