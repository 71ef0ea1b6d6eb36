from millrace.operators import text_classifier
from millrace.operators.text_classifier import TextClassifier
from millrace.session import scoped_settings


def test_gradient_task_count_depends_on_term_count_not_input_partitions(
    spark, monkeypatch
):
    original_fit = text_classifier._fit
    partition_counts = []

    def fit_spy(hashed_df, penalty):
        partition_counts.append(hashed_df.rdd.getNumPartitions())
        return original_fit(hashed_df, penalty)

    monkeypatch.setattr(text_classifier, "_fit", fit_spy)
    monkeypatch.setattr(text_classifier, "_TERMS_PER_TASK", 200)
    df = spark.range(200, numPartitions=8).selectExpr(
        "id % 2 = 0 AS ripe", "if(ripe, 'red pear', 'hard pear') text"
    )
    with scoped_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        model = TextClassifier.train(df, "ripe", "chance", buckets=64, penalties=[0.05])
    assert partition_counts == [2, 2]
    assert model.score(df).where("ripe <> (chance > 0.5)").isEmpty()
