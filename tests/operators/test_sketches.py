from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col

from millrace.functions.columns import named
from millrace.operators.sketches import BloomFilter, CountMinSketch


def test_bloom_filter_at_capacity_has_no_false_negatives_and_bounded_false_positives(
    spark,
):
    bloom = BloomFilter.sized_for(50_000, 0.001)
    inserted_df, absent_df = (
        spark.range(*bounds).selectExpr("string(id) AS item")
        for bounds in [(0, 50_000), (50_000, 350_000)]
    )
    blocks_df = (
        bloom.entries(inserted_df, "item").groupBy("block").agg(*named(bloom.merge()))
    )
    assert bloom.blocks * 512 < 18 * 50_000
    assert bloom.unseen(inserted_df, "item", blocks_df).isEmpty()
    assert (
        0
        < 300_000 - bloom.unseen(absent_df, "item", blocks_df).count()
        < 300_000 * 0.0013
    )


def test_count_min_never_underestimates_and_stays_within_error_bound(spark):
    df = spark.range(60_000).selectExpr("if(id % 3 = 0, 0, id % 9000) AS item")
    count_min = CountMinSketch.sized_for(0.002, 0.99)
    sketch_df = count_min.build(df, "item")
    comparison_df = count_min.estimate(sketch_df, df, "item").join(
        df.groupBy("item").count(), "item"
    )
    error = col("estimated_count") - col("count")
    min_error, violation_rate = comparison_df.agg(
        F.min(error), avg((error > 120).cast("int"))
    ).first()
    assert sketch_df.count() <= count_min.width * count_min.depth
    assert min_error >= 0 and violation_rate <= 0.01
