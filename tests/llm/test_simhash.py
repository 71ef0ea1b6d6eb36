import random
from itertools import combinations

import numpy as np
import pytest
import xxhash
from hypothesis import given
from hypothesis import strategies as st

from millrace.llm.bit_slices import find_near_pairs
from millrace.llm.queries import find_simhash_groups
from millrace.llm.simhash import drop_simhash_duplicates, group_by_simhash, table_masks
from millrace.operators.skew import MIN_BLOCK_ROWS
from millrace.session import scoped_settings
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    replace_words,
    random_text,
    stored,
    with_clashing_columns,
)
from tests.llm.test_near_dedup import with_random_ids, connected_components_reference
from tests.support import assert_rows_equal, data_dir


def fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = [
        b" ".join(words[start : start + 4])
        for start in range(max(len(words) - 3, bool(words)))
    ]
    bit_strings = [
        f"{xxhash.xxh64_intdigest(shingle, 42):064b}" for shingle in shingles
    ]
    return int(
        "0"
        + "".join(
            "01"[2 * column.count("1") > len(bit_strings)]
            for column in zip(*bit_strings)
        ),
        2,
    )


def brute_force_simhash_dedup(
    rows, format_hash=lambda value: value - (value >> 63 << 64)
):
    hashes = {doc_id: fingerprint(text) for doc_id, text in rows}
    edges = [
        (a, b)
        for a, b in combinations(hashes, 2)
        if (hashes[a] ^ hashes[b]).bit_count() <= 4
    ]
    roots = connected_components_reference(hashes, edges)
    return [
        (doc_id, format_hash(hashes[doc_id]), root, root == doc_id)
        for doc_id, root in roots.items()
    ]


@given(
    st.integers(1, 200),
    st.sampled_from([0, 1, 2, 3, 4, 7, 8, 33, 63]),
    st.integers(0, 2**32),
)
def test_bit_sliced_search_matches_brute_force_hamming_distance(count, radius, seed):
    rng = random.Random(seed)
    base_hash = rng.getrandbits(64)
    bit_flips = [rng.sample(range(64), rng.randrange(radius + 2)) for _ in range(count)]
    hashes = [base_hash ^ sum(1 << bit for bit in bits) for bits in bit_flips]
    starts, ends = (np.array([rng.randint(0, count) for _ in hashes]) for _ in range(2))
    pair_batches = find_near_pairs(
        np.array(hashes, np.uint64).view(np.int64), starts, ends, radius
    )
    candidates = [(i, j) for i in range(count) for j in range(starts[i], ends[i])]
    expected = [
        (i, j) for i, j in candidates if (hashes[i] ^ hashes[j]).bit_count() <= radius
    ]
    assert sorted(pair for batch in pair_batches for pair in zip(*batch)) == expected


@given(
    st.sets(st.integers(0, 63), max_size=4),
    st.sampled_from([10, 10**8, 10**11, 10**14]),
)
def test_any_four_bits_are_excluded_by_at_least_one_table_mask(bits, count):
    assert any(
        not mask & sum(1 << bit for bit in bits) for mask in table_masks(count, 4, 4096)
    )


def test_simhash_groups_match_brute_force(spark):
    rows = [(doc["doc_id"], doc["text"]) for doc in stored("documents")]
    assert_rows_equal(
        find_simhash_groups(spark, data_dir("sf0.01")),
        brute_force_simhash_dedup(rows, "{:016x}".format),
    )


@pytest.mark.parametrize("task_rows", ["20000", "12"], ids=["whole buckets", "tiles"])
def test_groups_edge_case_texts_transitive_matches_and_large_clusters(spark, task_rows):
    chain_words = random_text(1, 900).split()
    repeated_text = random_text(2, 300)
    long_text = random_text(3, 70_000)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "TWO\twords",
        "one two three four five",
        "a " * 70_000,
        long_text,
        replace_words(long_text, 9, 0),
    ]
    texts += [" ".join(chain_words[start : start + 500]) for start in range(0, 400, 4)]
    texts += [repeated_text] * 150 + [
        replace_words(repeated_text, 2, seed) for seed in range(200)
    ]
    rows = with_random_ids(texts)
    with scoped_settings(spark, {MIN_BLOCK_ROWS: task_rows}):
        assert_rows_equal(
            group_by_simhash(with_clashing_columns(documents(spark, rows)), 4),
            brute_force_simhash_dedup(rows),
        )


def test_handles_null_and_duplicate_ids(spark):
    rows = [(None, "a"), (5, "a"), (5, "a"), (7, "A"), (7, "b"), (8, "b"), (None, "c")]
    docs = with_clashing_columns(documents(spark, rows))
    expected_groups = [
        (None, 5, False),
        (5, 5, True),
        (5, 5, True),
        (7, 5, False),
        (7, 7, True),
        (8, 7, False),
    ]
    assert_rows_equal(
        group_by_simhash(docs).drop("fingerprint"),
        [*expected_groups, (None, None, True)],
    )
    deduplicated_df = drop_simhash_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert_rows_equal(
        deduplicated_df.select("doc_id", "text"), [row for row in rows if row[0] != 8]
    )


def test_empty_input_returns_no_rows(spark):
    assert_rows_equal(group_by_simhash(documents(spark, [])), [])
