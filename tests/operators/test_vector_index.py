import numpy as np
from pyspark.sql.functions import xxhash64

from millrace.functions.vectors import to_matrix, normalize_rows
from millrace.operators import vector_index
from tests.support import max_shuffle_records


def test_centroid_initialization_avoids_full_shuffle(spark, monkeypatch):
    items_df = spark.range(3000, numPartitions=3).selectExpr(
        "id AS item_id", "array(double(id % 1000), 7D) AS vector"
    )
    expected_seeds = (
        items_df.select("vector")
        .distinct()
        .orderBy(xxhash64("vector"))
        .limit(4)
        .toArrow()
    )
    collected_dfs = []
    original_to_arrow = type(items_df).toArrow

    def spy_to_arrow(df):
        collected_dfs.append(df)
        return original_to_arrow(df)

    monkeypatch.setattr(type(items_df), "toArrow", spy_to_arrow)
    assert np.array_equal(
        vector_index._initial_centroids(items_df, 4),
        normalize_rows(to_matrix(expected_seeds["vector"])),
    )
    assert 0 < max_shuffle_records(collected_dfs[-1]) <= 3 * 4
