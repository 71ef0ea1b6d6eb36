"""Persistence for a job's trained models."""

from __future__ import annotations

from collections.abc import Callable
from typing import TypeVar

from millrace.operators.classifier import Classifier
from millrace.streaming.run import Run

Model = TypeVar("Model")


def load_or_train_model(
    run: Run,
    name: str,
    output_column: str,
    train_fn: Callable[[str], Model],
    kind: type[Model] = Classifier,
) -> Model:
    """Load the model that produces `output_column`, training and saving it first if no saved model exists.

    This ensures that a resumed job keeps scoring with the same model.
    """
    path = run.path(f"models/{name}")
    if not kind.is_saved(run.spark, path):
        train_fn(output_column).save(run.spark, path)
    return kind.load(run.spark, path, output_column)
