import math

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from millrace.llm.queries import whiten_embeddings
from millrace.llm.spectrum import Spectrum, rank_one_update
from millrace.llm.whitening import fit_whitening, identity_error, whiten
from tests.llm.corpus import stored
from tests.llm.embeddings import invalid_vectors, store_embeddings
from tests.support import data_dir, to_tuples


def brute_force_whitening(rows):
    quantized = [
        (vec_id, tuple(math.floor(64 * entry) + 1_000_000 for entry in vector))
        for vec_id, vector in rows
    ]
    distinct_vectors = {x for _, x in quantized}
    n = len(distinct_vectors)
    sums = [sum(column) for column in zip(*distinct_vectors)]
    scaled_deviations = {
        x: [n * entry - total for entry, total in zip(x, sums)]
        for x in distinct_vectors
    }
    centred = np.array(list(scaled_deviations.values())) / n
    eigvals, eigvecs = np.linalg.eigh(centred.T @ centred / n)
    for component, (eigval, eigvec) in enumerate(
        list(zip(eigvals[::-1], eigvecs.T[::-1]))[:16], 1
    ):
        eigvec = eigvec * np.sign(eigvec[np.abs(eigvec).argmax()])
        for vec_id, x in quantized if eigval > 1e-9 else []:
            whitened = np.array(scaled_deviations[x]) / n @ eigvec / math.sqrt(eigval)
            yield vec_id, component, n, sum(
                d * d for d in scaled_deviations[x]
            ), whitened, eigval / eigvals.sum(), 0


def assert_whitened(result_df, rows):
    actual, expected = (
        sorted(table, key=lambda row: repr(row[:4]))
        for table in (to_tuples(result_df), brute_force_whitening(rows))
    )
    assert [row[:4] for row in actual] == [row[:4] for row in expected]
    np.testing.assert_allclose(
        [row[4:] for row in actual], [row[4:] for row in expected], rtol=0, atol=1e-10
    )


def assert_eigendecomposition(eigvals, eigvecs, matrix, tolerance=1e-13):
    np.testing.assert_allclose(
        eigvecs.T @ eigvecs, np.eye(len(eigvals)), rtol=0, atol=tolerance
    )
    np.testing.assert_allclose(
        eigvecs * eigvals @ eigvecs.T,
        matrix,
        rtol=0,
        atol=tolerance * np.abs(matrix).max(),
    )
    assert (np.diff(eigvals) >= 0).all() and eigvals[0] >= 0


VALUES = st.sampled_from(
    [0, 1e-30, 1e-15, 1e-8, 1, 1 + 2e-16, 1 + 4e-15, 1 + 1e-10, 2, 3, 1e9]
)
WEIGHTS = st.sampled_from([0, 1e-20, -1e-14, 1e-8, -1e-3, 0.5, 1, -1, 7, 1e6])


@given(st.lists(st.tuples(VALUES, WEIGHTS), min_size=1, max_size=12))
def test_rank_one_update_handles_repeated_clustered_and_unchanged_eigenvalues(pairs):
    eigvals, update_vector = np.array(sorted(pairs), float).T
    updated = rank_one_update(eigvals, np.eye(len(eigvals)), update_vector)
    assert_eigendecomposition(
        *updated, np.diag(eigvals) + np.outer(update_vector, update_vector)
    )


@pytest.mark.parametrize("block", [1, 7, 150])
def test_merged_spectra_match_full_scatter_matrix(block):
    points = (
        np.random.default_rng(block).normal(size=(300, 20)) * np.logspace(-4, 2, 20) + 5
    )
    spectra = Spectrum.empty(20), Spectrum.empty(20)
    for i, start in enumerate(range(0, len(points), block)):
        spectra[i % 2].add_points(points[start : start + block])
    spectra[0].add_spectrum(spectra[1])
    assert spectra[0].count == len(points)
    assert_eigendecomposition(
        spectra[0].values,
        spectra[0].vectors,
        np.cov(points.T, bias=True) * len(points),
        1e-12,
    )


def test_whiten_embeddings_matches_brute_force(spark):
    rows = [(row["vec_id"], row["embedding"]) for row in stored("embeddings")]
    assert_whitened(whiten_embeddings(spark, data_dir("sf0.01")), rows)


def test_drops_invalid_vectors_and_deduplicates_before_fitting(spark, tmp_path):
    vectors = np.random.default_rng(0).normal(size=(9, 24)).astype(np.float32).tolist()
    rows = [*enumerate(vectors + vectors[:1] * 30), (None, vectors[1]), (2, vectors[2])]
    invalid = [
        (-1, vector)
        for vector in [
            *invalid_vectors(24),
            [],
            [1.0, 2.0],
            [1e30] * 24,
            [0.25] * 50_000,
        ]
    ]
    result_df = whiten_embeddings(
        spark,
        store_embeddings(spark, tmp_path, [(*row, None) for row in rows + invalid]),
    )
    assert result_df.count() == len(rows) * 8
    assert_whitened(result_df, rows)


@pytest.mark.parametrize(
    "vectors",
    [[], [None, []], [[1.0, 2.0]] * 3],
    ids=["no rows", "no vectors", "no variance"],
)
def test_empty_or_zero_variance_input_returns_no_rows(spark, tmp_path, vectors):
    input_dir = store_embeddings(
        spark, tmp_path, [(vec_id, vector, 0) for vec_id, vector in enumerate(vectors)]
    )
    assert to_tuples(whiten_embeddings(spark, input_dir)) == []


def test_handles_repeated_eigenvalues_across_many_partitions(spark):
    rows = [
        (vector.tolist(), "mine")
        for vector in np.concatenate([np.eye(12), -np.eye(12)]) * 3 + 1e9
    ]
    df = spark.createDataFrame(
        [*rows, (None, "mine")], "embedding array<double>, whitened string"
    ).repartition(20)
    model = fit_whitening(df, components=3, spare=1)
    np.testing.assert_allclose(model.explained, [1 / 12] * 3)
    assert identity_error(df, model) < 1e-12
    assert (
        sorted(len(row.whitened or []) for row in whiten(df, model).collect())
        == [0] + [3] * 24
    )
