"""A warehouse report that reuses existing compiled Hive UDFs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from millrace.operators.hive_functions import register_hive_functions
from millrace.sources.inputs import read_input

_REPORT_SQL = """
    SELECT browser, tag, count(*) AS use_count, legacy_percentile(cents, 0.5D) / 100 AS median_amount
    FROM (
        SELECT coalesce(legacy_extract(user_agent, '(Chrome|Firefox|Safari)', 1), '') AS browser,
            bigint(amount * 100) AS cents, tags
        FROM {actions}
    )
    LATERAL VIEW legacy_explode(tags) listed AS tag
    WHERE tag IS NOT NULL
    GROUP BY browser, tag"""


def legacy_function_report(
    spark: SparkSession,
    input_dir: str,
    *,
    jar_path: str | None = None,
    extract_class: str = "org.apache.hadoop.hive.ql.udf.UDFRegExpExtract",
    explode_class: str = "org.apache.hadoop.hive.ql.udf.generic.GenericUDTFExplode",
    percentile_class: str = "org.apache.hadoop.hive.ql.udf.UDAFPercentile",
) -> DataFrame:
    """Report the usage count and median amount per browser and tag using a Hive UDF, UDTF and UDAF.

    The classes are loaded from `jar_path` or the classpath. The defaults ship with Spark.
    """
    classes = {
        "legacy_extract": extract_class,
        "legacy_explode": explode_class,
        "legacy_percentile": percentile_class,
    }
    register_hive_functions(spark, classes, jar_path)
    return spark.sql(_REPORT_SQL, actions=read_input(spark, input_dir, "user_actions"))
