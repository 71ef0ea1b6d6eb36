"""Register compiled Hive UDF classes with Spark without modifying them."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

from millrace.functions.columns import quoted, sql_text


def register_hive_functions(
    spark: SparkSession, classes: Mapping[str, str], jar_path: str | None = None
) -> None:
    """Register Hive UDF, UDTF and UDAF classes as SQL functions under their names in `classes`.

    Pass `jar_path` if the classes are not already on the classpath. No metastore is needed.
    """
    if jar_path:
        spark.sql(f"ADD JAR {sql_text(jar_path)}")
    for name, class_name in classes.items():
        if spark.conf.get("spark.sql.catalogImplementation") == "hive":
            spark.sql(
                f"CREATE OR REPLACE TEMPORARY FUNCTION {quoted(name)} AS {sql_text(class_name)}"
            )
        else:
            _register_without_hive_support(spark, name, class_name)


def _register_without_hive_support(
    spark: SparkSession, name: str, class_name: str
) -> None:
    """Register via Spark's Hive wrappers, since a non-Hive session rejects the DDL but can run the function.

    The wrappers are not a public API; this is tested with Spark 4.1.2.
    """
    jvm_sql = spark._jvm.org.apache.spark.sql
    scala_none = spark._jvm.scala.Option.empty()
    identifier = jvm_sql.catalyst.FunctionIdentifier(name)
    catalog_function = jvm_sql.catalyst.catalog.CatalogFunction(
        identifier, class_name, scala_none.toList()
    )
    hive_state_builder = jvm_sql.hive.HiveSessionStateBuilder(
        spark._jsparkSession, scala_none
    )
    hive_state_builder.catalog().registerFunction(catalog_function, True, scala_none)
    function_builder = (
        hive_state_builder.functionRegistry().lookupFunctionBuilder(identifier).get()
    )
    spark._jsparkSession.sessionState().functionRegistry().createOrReplaceTempFunction(
        name, function_builder, "hive"
    )
