import hashlib
from collections import Counter

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from millrace.llm.grid_cells import CellCache
from millrace.llm.product_codes import decode_vectors, encode_vectors, fit_codebooks
from millrace.llm.queries import quantize_embeddings
from tests.llm.corpus import stored
from tests.llm.embeddings import invalid_vectors, store_embeddings
from tests.support import assert_rows_equal, data_dir


def pairwise_squared_distances(points, centroids):
    return ((points[:, None] - centroids) ** 2).sum(axis=2)


def brute_force_quantize(rows):
    rows = sorted(rows, key=lambda row: (row[0] is None, row[0] or 0, row[1]))
    vectors = np.floor(np.array([vector for _, vector, _ in rows]) * 256).astype(int)
    codebook_values, distances = [], []
    for subvectors in np.split(vectors, 16, axis=1):
        codebook = subvectors[:64].copy()
        for _ in range(2):
            assignments = pairwise_squared_distances(subvectors, codebook).argmin(
                axis=1
            )
            for index in set(assignments):
                codebook[index] = (
                    subvectors[assignments == index].sum(axis=0)
                    // (assignments == index).sum()
                )
        codebook_values += codebook.ravel().tolist()
        distances.append(pairwise_squared_distances(subvectors, codebook))
    codes = np.argmin(distances, axis=2).T
    errors = np.min(distances, axis=2).sum(axis=0).tolist()
    error_by_label = Counter()
    for (*_, label), error in zip(rows, errors):
        error_by_label[label] += error
    digest = hashlib.sha256(",".join(map(str, codebook_values)).encode()).hexdigest()
    return [
        (vec_id, bytes(code.tolist()).hex(), error, error_by_label[label], digest)
        for (vec_id, _, label), code, error in zip(rows, codes, errors)
    ]


POINTS = st.lists(st.tuples(*[st.integers(-9, 9)] * 3), min_size=1, max_size=40).map(
    np.array
)


@given(
    POINTS,
    POINTS,
    POINTS,
    st.sampled_from([1, 3, 1000]),
    st.sampled_from([None, 1, 4, 50]),
)
def test_cell_cache_matches_brute_force_including_ties(
    centroids, first_batch, second_batch, slots, cell_size
):
    cache = CellCache(centroids, slots, cell_size)
    for points in (first_batch, second_batch, first_batch):
        distances = pairwise_squared_distances(points, centroids)
        np.testing.assert_array_equal(
            cache.nearest(points), [distances.argmin(axis=1), distances.min(axis=1)]
        )


def test_cell_cache_reuses_cells_and_skips_most_distance_computations():
    points = (np.random.default_rng(0).normal(size=(400_000, 4)) * 32).astype(int)
    cache = CellCache(points[:64], 1 << 16)
    for batch in np.split(points, 100):
        cache.nearest(batch)
    assert cache.cells_examined < len(points) / 5
    assert cache.distances_evaluated < len(points) * 64 / 8


def test_quantize_embeddings_matches_brute_force(spark):
    rows = [
        (row["vec_id"], row["embedding"], row["label"]) for row in stored("embeddings")
    ]
    assert_rows_equal(
        quantize_embeddings(spark, data_dir("sf0.01")), brute_force_quantize(rows)
    )


@pytest.mark.parametrize("count", [5, 200])
def test_handles_ties_duplicates_null_labels_and_invalid_vectors(
    spark, tmp_path, any_blocks, count
):
    vectors = (
        np.random.default_rng(1).integers(-3, 3, size=(count, 32)) / 256
    ).tolist()
    rows = [
        (7 * i % 211, vector, [None, 1, 1, 2][i % 4])
        for i, vector in enumerate(vectors)
    ]
    rows += [rows[0], (None, vectors[1], 2)]
    invalid = [(-1, vector, 1) for vector in invalid_vectors(32)]
    unencodable = [
        (-2, vector, 9)
        for vector in ([], [1.0], [1e9] * 32, [1e30] * 32, [0.25] * 50_000)
    ]
    expected = brute_force_quantize(rows)
    expected += [(-2, None, None, None, expected[0][-1])] * len(unencodable)
    assert_rows_equal(
        quantize_embeddings(
            spark, store_embeddings(spark, tmp_path, rows + invalid + unencodable)
        ),
        expected,
    )


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert_rows_equal(
        quantize_embeddings(spark, store_embeddings(spark, tmp_path, [])), []
    )


def test_reconstruction_error_matches_reported_error(spark):
    vectors = np.random.default_rng(2).integers(-(10**8), 10**8, size=(60, 7)).tolist()
    df = spark.createDataFrame(
        list(enumerate([*vectors, None])), "error long, vector array<int>"
    )
    codebooks = fit_codebooks(df, "vector", "error", parts=3, entries=9)
    decoded_df = encode_vectors(df, codebooks, "vector").select(
        "vector", decode_vectors("code", codebooks), "error"
    )
    for vector, decoded, error in decoded_df.collect():
        assert error == (
            sum((a - b) ** 2 for a, b in zip(vector, decoded, strict=True))
            if vector
            else decoded
        )
