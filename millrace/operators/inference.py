"""Model inference on a table or stream in Arrow batches. The model is loaded once per task."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DataType, StructField, StructType

from millrace.functions.vectors import (
    HASHED_DIMENSION,
    from_matrix,
    hashed_embedding,
    to_matrix,
    normalize_rows,
)


class SignatureError(ValueError):
    """A model's declared inputs or outputs do not match the actual ones."""


def check_inputs(df: DataFrame, inputs: Mapping[str, str]) -> None:
    actual_types = dict(df.dtypes)
    for name, data_type in inputs.items():
        if actual_types.get(name) != DataType.fromDDL(data_type).simpleString():
            raise SignatureError(
                f"the model takes {name} as {data_type}, but it is {actual_types.get(name, 'absent')}"
            )


@dataclass(frozen=True)
class BatchModel:
    """A model with declared column types.

    `load` runs on the executors and returns a function that takes one Arrow array per input, by name,
    and returns a sequence of the same length for each output.
    """

    inputs: Mapping[str, str]
    outputs: Mapping[str, str]
    load: Callable[[], Callable[..., Mapping[str, Any]]]


def predict(df: DataFrame, model: BatchModel) -> DataFrame:
    """Replace the model's input columns with its outputs; all other columns are passed through."""
    check_inputs(df, model.inputs)
    passthrough_fields = [
        field for field in df.schema if field.name not in model.inputs
    ]
    output_schema = StructType(
        [
            StructField(name, DataType.fromDDL(data_type))
            for name, data_type in model.outputs.items()
        ]
    )
    arrow_output_schema = to_arrow_schema(output_schema)

    def predict_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        predict_fn = model.load()
        for batch in batches:
            results = predict_fn(**{name: batch[name] for name in model.inputs})
            if set(results) != set(model.outputs) or any(
                len(values) != batch.num_rows for values in results.values()
            ):
                raise SignatureError(
                    f"the model must return one value per row for each of {list(model.outputs)}"
                )
            outputs = {
                field.name: pa.array(results[field.name], field.type)
                for field in arrow_output_schema
            }
            yield pa.record_batch(
                {field.name: batch[field.name] for field in passthrough_fields}
                | outputs
            )

    return df.mapInArrow(
        predict_batches,
        StructType(passthrough_fields + output_schema.fields).toNullable(),
    )


def text_embedder(
    load: Callable[[], Callable[[pa.Array], np.ndarray]], dimension: int
) -> BatchModel:
    """Build a model that maps `text` to a unit-length `vector`, or to null if the embedding is all zeros.

    `load` returns a function that maps an Arrow array of texts to a matrix with `dimension` columns.
    """

    def load_embedder() -> Callable[[pa.Array], dict]:
        embed = load()

        def embed_and_validate(text: pa.Array) -> dict:
            matrix = np.asarray(embed(text), np.float64)
            if matrix.shape != (len(text), dimension):
                raise SignatureError(
                    f"expected {len(text)} vectors of dimension {dimension}, got shape {matrix.shape}"
                )
            indices = pa.array(np.arange(len(text)), mask=~matrix.any(axis=1))
            return {"vector": from_matrix(normalize_rows(matrix)).take(indices)}

        return embed_and_validate

    return BatchModel({"text": "string"}, {"vector": "array<double>"}, load_embedder)


HASHED_EMBEDDER = text_embedder(lambda: hashed_embedding, HASHED_DIMENSION)


def onnx_model(
    model_bytes: bytes, inputs: Mapping[str, str], outputs: Mapping[str, str]
) -> BatchModel:
    """Build a model from the bytes of an ONNX file. Its float inputs and its outputs map to columns by name."""

    def load_model() -> Callable[..., dict]:
        try:
            import onnxruntime
        except ImportError as error:
            raise ImportError(
                "ONNX models need the package 'onnxruntime' on every executor"
            ) from error
        session_options = onnxruntime.SessionOptions()
        session_options.intra_op_num_threads = 1
        session = onnxruntime.InferenceSession(
            model_bytes, session_options, providers=["CPUExecutionProvider"]
        )

        def run_inference(**columns: pa.Array) -> dict:
            tensors = {
                name: to_matrix(column).astype(np.float32)
                for name, column in columns.items()
            }
            results = session.run(list(outputs), tensors)
            return {
                name: from_matrix(values) if values.ndim == 2 else values
                for name, values in zip(outputs, results)
            }

        return run_inference

    return BatchModel(inputs, outputs, load_model)
