import asyncio
import shutil
import subprocess
from contextlib import asynccontextmanager
from pathlib import Path

import pyspark
import pytest

from millrace.functions.times import SECOND
from millrace.operators.async_functions import register_async_function
from millrace.operators.hive_functions import register_hive_functions
from tests.support import assert_rows_equal

SHOUT_UDF_SOURCE = """public class Shout extends org.apache.hadoop.hive.ql.exec.UDF {
    public String evaluate(String text) { return text == null ? null : text + "!"; }
}"""


def test_async_udf_runs_concurrently_with_single_setup_and_teardown(spark, tmp_path):
    log_path = tmp_path / "log"

    @asynccontextmanager
    async def open_divider():
        in_flight, in_flight_counts = set(), []

        async def divide(number, divisor):
            in_flight.add(number)
            in_flight_counts.append(len(in_flight))
            try:
                await asyncio.sleep(60 if number == 7 else 0)
            finally:
                in_flight.remove(number)
            return number // divisor

        yield divide
        with log_path.open("a") as log_file:
            log_file.write(
                f"{len(in_flight_counts)} calls, {max(in_flight_counts)} at once\n"
            )

    register_async_function(
        spark,
        "divide",
        open_divider,
        "bigint",
        capacity=5,
        timeout=2 * SECOND,
        fallback=-1,
    )
    result_df = spark.range(40, numPartitions=1).selectExpr("id", "divide(id, id % 3)")
    assert_rows_equal(
        result_df, [(n, n // (n % 3) if n % 3 and n != 7 else -1) for n in range(40)]
    )
    assert log_path.read_text() == "40 calls, 5 at once\n"


@pytest.mark.skipif(not shutil.which("javac"), reason="needs a Java compiler")
def test_registers_hive_udf_from_custom_jar(spark, tmp_path):
    (tmp_path / "Shout.java").write_text(SHOUT_UDF_SOURCE)
    class_path = f"{Path(pyspark.__file__).parent}/jars/*"
    subprocess.run(
        ["javac", "-proc:none", "-nowarn", "-cp", class_path, "Shout.java"],
        cwd=tmp_path,
        check=True,
    )
    subprocess.run(["jar", "cf", "legacy.jar", "Shout.class"], cwd=tmp_path, check=True)
    register_hive_functions(spark, {"shout": "Shout"}, str(tmp_path / "legacy.jar"))
    assert_rows_equal(
        spark.range(2).selectExpr("shout(string(nullif(id, 0)))"), [(None,), ("1!",)]
    )
