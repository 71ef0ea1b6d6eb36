import math
from pathlib import Path

import numpy as np
import pytest

from millrace.operators.classifier import Classifier, FeatureSpec
from millrace.operators.inference import (
    HASHED_EMBEDDER,
    BatchModel,
    SignatureError,
    onnx_model,
    predict,
    text_embedder,
)
from tests.support import assert_rows_equal


def test_embeddings_ignore_case_order_and_punctuation(spark):
    texts = ["Red shoes, size 9", "9 SIZE shoes... red", "", None, "é ü"]
    vectors = dict(
        predict(
            spark.createDataFrame(list(enumerate(texts)), "id int, text string"),
            HASHED_EMBEDDER,
        ).collect()
    )
    assert vectors[0] == vectors[1] and math.isclose(np.linalg.norm(vectors[0]), 1)
    assert vectors[2] is vectors[3] is vectors[4] is None


def test_predict_validates_model_inputs_and_outputs(spark):
    texts_df = spark.createDataFrame([("a",)], "text string")
    with pytest.raises(SignatureError, match="bigint"):
        predict(spark.range(1).toDF("text"), HASHED_EMBEDDER)
    with pytest.raises(Exception, match="dimension 4"):
        predict(
            texts_df, text_embedder(lambda: lambda batch: np.ones((len(batch), 3)), 4)
        ).collect()
    with pytest.raises(Exception, match="one value per row"):
        predict(
            texts_df,
            BatchModel(
                {"text": "string"},
                {"score": "double"},
                lambda: lambda text: {"score": []},
            ),
        ).collect()


def test_onnx_model_scores_batches(spark):
    onnx_datasets = pytest.importorskip("onnxruntime.datasets")
    # This sample model multiplies a 3 x 2 input element-wise by the numbers 1 to 6.
    model = onnx_model(
        Path(onnx_datasets.get_example("mul_1.onnx")).read_bytes(),
        {"X": "array<float>"},
        {"Y": "array<float>"},
    )
    df = spark.range(3, numPartitions=1).selectExpr("id", "array(1F, 10F) AS X")
    assert_rows_equal(
        predict(df, model), [(0, [1.0, 20.0]), (1, [3.0, 40.0]), (2, [5.0, 60.0])]
    )


def test_saved_classifier_recovers_true_probabilities(spark, tmp_path):
    train_df = (
        spark.range(20_000)
        .selectExpr("id % 41 / 10 - 2 AS x")
        .selectExpr("x", "rand(1) < 1 / (1 + exp(1 - 2 * x)) AS hit")
    )
    Classifier.train(
        train_df, "hit", FeatureSpec({"x": "double"}, ["x"]), "p", penalty=0
    ).save(spark, str(tmp_path))
    model = Classifier.load(spark, str(tmp_path), "p")
    scores = dict(
        model.score(spark.createDataFrame([(0.5,), (None,)], "x double")).collect()
    )
    assert scores == pytest.approx({0.5: 0.5, None: 1 / (1 + math.e)}, abs=0.03)
    with pytest.raises(SignatureError):
        Classifier.load(spark, str(tmp_path), "other")
    with pytest.raises(SignatureError):
        model.score(spark.range(1))


@pytest.mark.parametrize("examples", [0, 30])
def test_training_handles_empty_or_single_class_data(spark, examples):
    model = Classifier.train(
        spark.range(examples), "false", FeatureSpec({"id": "bigint"}, ["id"]), "p"
    )
    assert 0 <= model.score(spark.range(5, 6)).first().p <= 0.5
