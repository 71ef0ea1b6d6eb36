"""Bag-of-words text classification using MLlib logistic regression."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF, SQLTransformer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, expr, greatest, lit, log, size

from millrace.session import run_concurrently, materialize, new_work_dir
from millrace.sources.storage import Folder

_WORDS_SQL = r"regexp_extract_all(lower(coalesce(text, '')), '\\p{L}+', 0)"
_BIGRAMS_SQL = (
    "transform(_words, (word, place) -> concat_ws(' ', get(_words, place - 1), word))"
)
_POINTER = "current"
_VALIDATION_MODULUS = 5
# Each task sends a gradient over all buckets on every training iteration, so it needs this many terms to be worthwhile.
_TERMS_PER_TASK = 1 << 26


@dataclass(frozen=True)
class TextClassifier:
    """Scores the `text` column, treating null as an empty string."""

    model: PipelineModel
    output: str

    @classmethod
    def train(
        cls,
        train_df: DataFrame,
        label: str,
        output: str,
        word_pairs: bool = False,
        buckets: int = 1 << 18,
        penalties: Sequence[float] = (2e-3, 2e-4, 2e-5),
    ) -> TextClassifier:
        """Train a classifier to predict the boolean SQL expression `label`.

        Words, plus bigrams if `word_pairs` is set, are hashed into `buckets` features. The L1 part of the elastic net
        penalty zeroes the weights of uninformative words, but also of rare words if it is too strong. The best of
        `penalties` is therefore selected on a 20% validation split, then used to refit on all examples.
        """
        terms_sql = f"concat(_words, {_BIGRAMS_SQL})" if word_pairs else "_words"
        stages = [
            SQLTransformer(
                statement=f"SELECT *, {terms_sql} AS _terms FROM (SELECT *, {_WORDS_SQL} AS _words FROM __THIS__)"
            ),
            HashingTF(
                inputCol="_terms",
                outputCol="_features",
                numFeatures=buckets,
                binary=True,
            ),
        ]
        rows = train_df.selectExpr(f"double({label}) AS label", "text")
        # Split by text hash so duplicates of a validation row cannot leak into the training set.
        rows = rows.withColumn(
            "_validates", expr(f"pmod(xxhash64(text), {_VALIDATION_MODULUS}) = 0")
        )
        # Add one empty example per class as a prior that keeps the fit finite on any input.
        rows = rows.union(
            train_df.sparkSession.range(2, numPartitions=1).selectExpr(
                "double(id)", "''", "false"
            )
        )
        hashed = Pipeline(stages=stages).fit(rows).transform(rows)
        hashed = materialize(
            hashed.select(
                "label", "_features", "_validates", size("_terms").alias("_size")
            )
        )
        term_count = hashed.agg(F.sum("_size")).first()[0]
        hashed = hashed.coalesce(max(1, math.ceil(term_count / _TERMS_PER_TASK)))
        losses = run_concurrently(
            *[partial(_validation_loss, hashed, penalty) for penalty in penalties]
        )
        return cls(
            PipelineModel(
                [*stages, _fit(hashed, penalties[losses.index(min(losses))])]
            ),
            output,
        )

    def score(self, rows: DataFrame) -> DataFrame:
        """Add the positive class probability as the output column. It is never null."""
        probability = vector_to_array(col("_chances"))[1]
        return self.model.transform(rows).select(
            *rows.columns, probability.alias(self.output)
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model. MLlib writes many files, so the save is committed by publishing a pointer file last."""
        folder = Folder(spark, path)
        name = folder.reserve("pipeline")
        self.model.save(f"{folder.path}/{name}")
        folder.publish(_POINTER, name.encode())

    @staticmethod
    def is_saved(spark: SparkSession, path: str) -> bool:
        return Folder(spark, path).exists(_POINTER)

    @classmethod
    def load(cls, spark: SparkSession, path: str, output: str) -> TextClassifier:
        return cls(
            PipelineModel.load(f"{path}/{Folder(spark, path).read(_POINTER).decode()}"),
            output,
        )


def _fit(hashed: DataFrame, penalty: float) -> LogisticRegressionModel:
    """Fit a model, then save and reload it to drop its session reference, which is not always serializable."""
    estimator = LogisticRegression(
        featuresCol="_features",
        probabilityCol="_chances",
        predictionCol="",
        rawPredictionCol="",
        regParam=penalty,
        elasticNetParam=0.9,
        standardization=False,
        maxIter=40,
        tol=1e-3,
    )
    path = new_work_dir(hashed.sparkSession)
    estimator.fit(hashed).save(path)
    return LogisticRegressionModel.load(path)


def _validation_loss(hashed: DataFrame, penalty: float) -> float:
    """Fit on the training split and return the validation log loss, or zero if there are no validation rows."""
    scored_df = _fit(hashed.where("NOT _validates"), penalty).transform(
        hashed.where("_validates")
    )
    label_probability = vector_to_array(col("_chances"))[col("label").cast("int")]
    return (
        scored_df.agg(avg(-log(greatest(label_probability, lit(1e-15))))).first()[0]
        or 0.0
    )
