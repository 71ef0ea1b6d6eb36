"""Logistic regression models trained with MLlib and scored as plain SQL expressions, in batch or streaming."""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass, field

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from millrace.operators.inference import SignatureError, check_inputs
from millrace.session import materialize
from millrace.sources.storage import Folder

_MODEL_FILE = "model.json"


@dataclass(frozen=True)
class FeatureSpec:
    """A model's input schema and feature definitions.

    inputs: required columns and their types.
    terms: numeric SQL feature expressions. Nulls are treated as zero.
    helpers: derived columns available to the terms, as SQL expressions over the inputs.
    """

    inputs: Mapping[str, str]
    terms: Sequence[str]
    helpers: Mapping[str, str] = field(default_factory=dict)

    def __add__(self, other: FeatureSpec) -> FeatureSpec:
        return FeatureSpec(
            {**self.inputs, **other.inputs},
            [*self.terms, *other.terms],
            {**self.helpers, **other.helpers},
        )

    def prepare(self, df: DataFrame) -> tuple[DataFrame, list[str]]:
        """Return `df` with the helper columns added, and SQL that evaluates each term as a non-null double."""
        check_inputs(df, self.inputs)
        prepared_df = df.selectExpr(
            "*", *[f"{sql} AS {name}" for name, sql in self.helpers.items()]
        )
        return prepared_df, [f"coalesce(double({term}), 0D)" for term in self.terms]


@dataclass(frozen=True)
class Classifier:
    features: FeatureSpec
    output: str
    weights: Sequence[float]
    intercept: float

    @classmethod
    def train(
        cls,
        examples_df: DataFrame,
        label: str,
        features: FeatureSpec,
        output: str,
        penalty: float = 1e-3,
    ) -> Classifier:
        """Fit a model to the boolean SQL expression `label`, with L2 regularization strength `penalty`."""
        prepared_df, terms = features.prepare(examples_df)
        labeled_df = prepared_df.selectExpr(
            f"double({label}) AS label", f"array({', '.join([*terms, '0D'])}) AS terms"
        )
        # Add one all-zero example per class as a prior, which keeps the fit finite on any input.
        prior_df = examples_df.sparkSession.range(2, numPartitions=1).selectExpr(
            "double(id)", f"array_repeat(0D, {len(terms) + 1})"
        )
        training_df = materialize(labeled_df.union(prior_df).hint("rebalance")).select(
            "label", array_to_vector(col("terms")).alias("features")
        )
        model = LogisticRegression(regParam=penalty, maxIter=50, tol=1e-4).fit(
            training_df
        )
        return cls(
            features,
            output,
            model.coefficients.toArray()[:-1].tolist(),
            model.intercept,
        )

    def score(self, df: DataFrame) -> DataFrame:
        """Add the predicted probability as the output column. It is never null."""
        prepared_df, terms = self.features.prepare(df)
        margin = _balanced_sum(
            [
                f"{self.intercept!r}D",
                *(f"{weight!r}D * {term}" for weight, term in zip(self.weights, terms)),
            ]
        )
        return prepared_df.withColumn(
            self.output, expr(f"1 / (1 + exp(-({margin})))")
        ).drop(*self.features.helpers)

    def save(self, spark: SparkSession, path: str) -> None:
        Folder(spark, path).publish(
            _MODEL_FILE, json.dumps(asdict(self), indent=1).encode()
        )

    @staticmethod
    def is_saved(spark: SparkSession, path: str) -> bool:
        return Folder(spark, path).exists(_MODEL_FILE)

    @classmethod
    def load(cls, spark: SparkSession, path: str, output: str) -> Classifier:
        """Load a saved model and validate that it produces the column `output`."""
        saved = json.loads(Folder(spark, path).read(_MODEL_FILE))
        model = cls(**{**saved, "features": FeatureSpec(**saved["features"])})
        if model.output != output or len(model.weights) != len(model.features.terms):
            raise SignatureError(f"{path} does not hold a model for {output}")
        return model


def _balanced_sum(terms: Sequence[str]) -> str:
    """Build a SQL sum as a balanced tree. Logarithmic nesting depth keeps query analysis fast."""
    middle = len(terms) // 2
    return (
        f"({_balanced_sum(terms[:middle])} + {_balanced_sum(terms[middle:])})"
        if middle
        else terms[0]
    )
