import sys
from datetime import datetime
from decimal import Decimal

from pyspark.sql.functions import expr

from millrace.jobs.market.resampling import price_grid_resample
from millrace.operators.table_functions import (
    expand_rows,
    register_lateral_function,
    register_partition_function,
    register_row_function,
)
from tests.support import assert_rows_equal, deliver


def test_row_function_yields_zero_or_millions_of_rows_without_buffering(spark):
    def count_up(size):
        initial_blocks = sys.getallocatedblocks()
        yield from ((number,) for number in range(size or 0))
        if sys.getallocatedblocks() - initial_blocks > 500_000:
            raise MemoryError("the rows of a call are being collected")

    register_row_function(
        spark, "count_up", count_up, "size int", "number bigint", carries="name string"
    )
    input_sql = "SELECT *, 1 AS other FROM VALUES (0, 'none'), (NULL, 'null'), (2000000, 'many'), (2, NULL) t(size, name)"
    totals_df = spark.sql(
        f"SELECT name, size, count(*), max(number) FROM count_up(TABLE({input_sql})) GROUP BY ALL"
    )
    assert_rows_equal(
        totals_df, [("many", 2_000_000, 2_000_000, 1_999_999), (None, 2, 2, 1)]
    )


def test_function_runs_via_lateral_join_or_without_registration(spark):
    def find_divisors(number):
        return ((divisor,) for divisor in range(2, number) if number % divisor == 0)

    register_lateral_function(spark, "divisors", find_divisors, "divisor int")
    expected = [(4, 2), (6, 2), (6, 3)]
    assert_rows_equal(
        spark.sql("SELECT * FROM range(7), LATERAL divisors(id)"), expected
    )
    assert_rows_equal(
        expand_rows(spark.range(7), ["id"], find_divisors, "divisor int"), expected
    )


def test_partition_function_reads_each_partition_in_order(spark):
    class IdCollector:
        def __init__(self):
            self.key, self.seen = None, []

        def eval(self, key, number):
            self.key, self.seen = key, [*self.seen, number]
            return ()

        def terminate(self):
            yield self.key, self.seen

    register_partition_function(
        spark,
        "joined",
        IdCollector,
        "key bigint, id bigint",
        "key bigint, ids array<bigint>",
    )
    df = spark.range(7).withColumn("key", expr("nullif(id % 3, 0)"))
    ids_by_key_df = spark.sql(
        "SELECT * FROM joined(TABLE({rows}) PARTITION BY key ORDER BY id DESC)", rows=df
    )
    assert_rows_equal(ids_by_key_df, [(None, [6, 3, 0]), (1, [4, 1]), (2, [5, 2])])


def test_resampling_forward_fills_gaps_but_not_across_midnight(spark, tmp_path):
    def ts(day, hour, minute):
        return datetime(2026, 3, day, hour, minute)

    times = [
        ts(7, 23, 40),
        ts(7, 23, 40),
        ts(7, 23, 46),
        ts(7, 23, 59),
        ts(8, 0, 0),
        ts(9, 0, 1),
        ts(9, 0, 4),
    ]
    ticks = [
        {"tick_id": n, "symbol": "A", "price": Decimal(n), "event_time": time}
        for n, time in enumerate(times)
    ]
    deliver(tmp_path, "stock_ticks", ticks * 2)
    expected = [
        (ts(7, 23, 40), 1, False),
        (ts(7, 23, 45), 1, True),
        (ts(7, 23, 50), 2, False),
        (ts(7, 23, 55), 2, True),
    ]
    assert_rows_equal(
        price_grid_resample(spark, str(tmp_path)).drop("symbol", "price"),
        [*expected, (ts(8, 0, 0), 4, False)],
    )
