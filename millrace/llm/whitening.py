"""PCA whitening of embeddings by incremental eigendecomposition.

1. Aggregate each partition's vectors into one `Spectrum` using centred rank-one updates.
2. Tree-reduce the spectra to a single spectrum, also using rank-one updates.
3. Project all vectors onto its leading eigenvectors in a second scan. Solving the small eigenproblem of the projected
   covariance (Rayleigh-Ritz) corrects mixing between those eigenvectors caused by rounding error.

The driver collects only one spectrum and one small matrix, regardless of the row count.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, size, spark_partition_id, when

from millrace.llm.batches import to_list_array
from millrace.llm.spectrum import Spectrum
from millrace.llm.vectors import (
    most_common_length,
    restore_null_rows,
    is_bounded_vector,
    vectors_to_matrix,
)

_SPECTRUM_SCHEMA = (
    "count long, mean array<double>, values array<double>, vectors array<double>"
)
_MERGE_FAN_IN = 16
_BLOCK_VALUES = 2 << 20
# Squaring larger values could overflow.
_MAX_ABS_VALUE = 1e100
# Eigenvalues below this fraction of the largest are treated as rounding noise.
_MIN_VARIANCE_RATIO = 1e-13


@dataclass(frozen=True)
class WhiteningModel:
    """Fitted whitening transform with unit-norm `components` (columns) in descending order of variance.

    Each component's largest-magnitude element is positive. The mean is `origin + offset`, where `origin` is one of
    the input vectors. Subtracting it first preserves precision for data far from zero.
    """

    origin: np.ndarray
    offset: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    total_variance: float

    @property
    def explained(self) -> np.ndarray:
        return self.variances / self.total_variance

    def apply(self, points: np.ndarray) -> np.ndarray:
        return (
            (points - self.origin - self.offset)
            @ self.components
            / np.sqrt(self.variances)
        )


def fit_whitening(
    df: DataFrame, vector_col: str = "embedding", components: int = 16, spare: int = 8
) -> WhiteningModel:
    """Fit the top principal components of the valid vectors' population covariance, oversampling by `spare`.

    A vector is valid if it has the most common length and only finite elements of magnitude at most 1e100. Duplicate
    rows are counted, so deduplicate first if needed. Zero-variance directions cannot be whitened and are dropped:
    empty input, or input with a single distinct vector, yields no components. Repeated eigenvalues get an arbitrary
    orthonormal basis of their eigenspace. Other columns are ignored. `df` is scanned three times.
    """
    dim = most_common_length(df, vector_col)
    points = _select_valid_points(df, vector_col, dim)
    if (first_row := points.first()) is None:
        return WhiteningModel(
            np.zeros(0), np.zeros(0), np.zeros((0, 0)), np.zeros(0), 0.0
        )
    origin = np.array(first_row.point)
    spectrum = _compute_spectrum(points, origin)
    basis = spectrum.vectors[:, ::-1][:, : components + spare]
    total_variance = spectrum.values.sum() / spectrum.count
    projection = WhiteningModel(
        origin, spectrum.mean, basis, np.ones(basis.shape[1]), total_variance
    )
    variances, rotation = np.linalg.eigh(_covariance(points, projection))
    top_indices = np.flatnonzero(variances > _MIN_VARIANCE_RATIO * variances[-1])[::-1][
        :components
    ]
    refined_basis = basis @ rotation[:, top_indices]
    signs = np.sign(
        refined_basis[np.abs(refined_basis).argmax(axis=0), np.arange(len(top_indices))]
    )
    return WhiteningModel(
        origin,
        spectrum.mean,
        refined_basis * signs,
        variances[top_indices],
        total_variance,
    )


def whiten(
    df: DataFrame,
    model: WhiteningModel,
    vector_col: str = "embedding",
    output_col: str = "whitened",
) -> DataFrame:
    """Add or replace `output_col` with the whitened vector (one value per component), or null for invalid vectors."""
    dim, num_components = model.components.shape

    @arrow_udf("array<double>")
    def project(vectors: pa.Array) -> pa.Array:
        whitened = model.apply(vectors_to_matrix(vectors, dim))
        return restore_null_rows(
            vectors,
            to_list_array(
                whitened.ravel(), np.arange(len(whitened) + 1) * num_components
            ),
        )

    return df.withColumn(
        output_col,
        project(
            when(_is_usable(vector_col, dim), col(vector_col).cast("array<double>"))
        ),
    )


def identity_error(
    df: DataFrame, model: WhiteningModel, vector_col: str = "embedding"
) -> float:
    """Return the whitened covariance's maximum absolute deviation from the identity, or 0 with no components."""
    dim, num_components = model.components.shape
    if not num_components:
        return 0.0
    return float(
        np.abs(
            _covariance(_select_valid_points(df, vector_col, dim), model)
            - np.eye(num_components)
        ).max()
    )


def _is_usable(vector_col: str, dim: int) -> Column:
    return (size(vector_col) == dim) & is_bounded_vector(
        col(vector_col), _MAX_ABS_VALUE
    )


def _select_valid_points(df: DataFrame, vector_col: str, dim: int) -> DataFrame:
    return df.where(_is_usable(vector_col, dim)).select(
        col(vector_col).cast("array<double>").alias("point")
    )


def _blocks(batches: Iterable[pa.RecordBatch], dim: int) -> Iterator[np.ndarray]:
    """Yield a partition's points as matrices of bounded size."""
    buffer = []
    for batch in batches:
        buffer.append(vectors_to_matrix(batch["point"], dim))
        if sum(matrix.size for matrix in buffer) >= _BLOCK_VALUES:
            yield np.concatenate(buffer)
            buffer = []
    if buffer:
        yield np.concatenate(buffer)


def _compute_spectrum(points: DataFrame, origin: np.ndarray) -> Spectrum:
    dim = len(origin)

    def serialize(spectrum: Spectrum) -> pa.Table:
        arrays = {
            name: [np.ravel(getattr(spectrum, name))]
            for name in ("mean", "values", "vectors")
        }
        return pa.table({"count": [spectrum.count], **arrays})

    def deserialize(spectra: pa.Table, row_idx: int) -> Spectrum:
        mean, values, vectors = (
            spectra[name][row_idx].values.to_numpy()
            for name in ("mean", "values", "vectors")
        )
        return Spectrum(
            spectra["count"][row_idx].as_py(), mean, values, vectors.reshape(dim, dim)
        )

    def aggregate_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        spectrum = Spectrum.empty(dim)
        for block in _blocks(batches, dim):
            spectrum.add_points(block - origin)
        if spectrum.count:
            yield from serialize(spectrum).to_batches()

    def merge_spectra(spectra: pa.Table) -> Spectrum:
        first_idx, *remaining_indices = np.argsort(spectra["part"].to_numpy())
        spectrum = deserialize(spectra, first_idx)
        for row_idx in remaining_indices:
            spectrum.add_spectrum(deserialize(spectra, row_idx))
        return spectrum

    def merge_group(spectra: pa.Table) -> pa.Table:
        return serialize(merge_spectra(spectra)).append_column(
            "part", spectra["parent"][:1]
        )

    num_partitions = points.rdd.getNumPartitions()
    spectra = points.mapInArrow(aggregate_partition, _SPECTRUM_SCHEMA).withColumn(
        "part", spark_partition_id()
    )
    while num_partitions > 1:
        num_partitions = -(-num_partitions // _MERGE_FAN_IN)
        grouped_spectra = spectra.withColumn(
            "parent", col("part") % num_partitions
        ).groupBy("parent")
        spectra = grouped_spectra.applyInArrow(
            merge_group, f"{_SPECTRUM_SCHEMA}, part int"
        )
    return merge_spectra(spectra.toArrow())


def _covariance(points: DataFrame, model: WhiteningModel) -> np.ndarray:
    """Compute the covariance of the transformed points. A column of ones gives the count and sums in the same pass."""
    dim, num_components = model.components.shape

    def compute_moments(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((num_components + 1, num_components + 1))
        for block in _blocks(batches, dim):
            augmented = np.column_stack([model.apply(block), np.ones(len(block))])
            sums += augmented.T @ augmented
        yield pa.record_batch({"cell": np.arange(sums.size), "total": sums.ravel()})

    cell_totals = (
        points.mapInArrow(compute_moments, "cell long, total double")
        .groupBy("cell")
        .sum("total")
        .toArrow()
    )
    sums = np.zeros((num_components + 1, num_components + 1))
    sums.flat[cell_totals[0].to_numpy()] = cell_totals[1].to_numpy()
    means = sums / max(sums[-1, -1], 1)
    return means[:-1, :-1] - np.outer(means[-1, :-1], means[-1, :-1])
