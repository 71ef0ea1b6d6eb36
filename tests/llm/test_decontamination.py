import re
import unicodedata

import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from millrace.llm import decontamination
from millrace.llm.batches import sizes_to_offsets
from millrace.llm.decontamination import (
    GAP,
    MATCH,
    MISMATCH,
    LeakRule,
    drop_leaks,
    find_leaks,
    smith_waterman,
)
from millrace.llm.folded_words import FoldedWordHasher
from millrace.llm.queries import detect_benchmark_contamination
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    replace_words,
    random_text,
    stored,
    with_clashing_columns,
)
from tests.support import assert_rows_equal, data_dir, deliver

ITEMS = {item_id: random_text(1000 + item_id, 40) for item_id in range(12)}
FOLDED_WORDS = FoldedWordHasher()


def benchmark(spark, rows=tuple(ITEMS.items())):
    return spark.createDataFrame(list(rows), "item_id long, text string")


def pad_with_random_text(passage, seed):
    return f"{random_text(seed, 50)} {passage} {random_text(-seed - 1, 50)}"


def best_score(passage, item):
    max_score, prev_row = 0, [0] * (len(passage) + 1)
    for item_word in item:
        row = [0]
        for i, word in enumerate(passage):
            diagonal = prev_row[i] + (MATCH if word == item_word else MISMATCH)
            row.append(max(0, diagonal, prev_row[i + 1] + GAP, row[-1] + GAP))
        max_score, prev_row = max(max_score, *row), row
    return max_score


sequences = st.lists(st.integers(1, 4), min_size=1, max_size=14)


@given(st.lists(st.tuples(sequences, sequences), min_size=1, max_size=6))
def test_batched_smith_waterman_matches_reference(pairs):
    passages, items = zip(*pairs)
    words = np.concatenate(passages)
    item_sizes = np.array(list(map(len, items)))
    offsets = sizes_to_offsets(list(map(len, passages)))
    alignments = smith_waterman(
        words,
        offsets[:-1],
        offsets[1:],
        np.concatenate(items),
        sizes_to_offsets(item_sizes)[:-1],
        item_sizes,
    )
    for (passage, item), (score, start, end) in zip(pairs, alignments.T):
        assert score == best_score(passage, item) == best_score(words[start:end], item)


def test_detects_exact_and_edited_copies_and_ignores_short_overlaps(spark):
    words = ITEMS[3].split()
    # Synthetic leaks: one exact copy, then a different perturbation for each item.
    leaks = {
        0: ITEMS[0],
        1: ITEMS[1].upper().replace(" ", ",\n"),
        2: replace_words(ITEMS[2], 10, 0),
        3: " ".join([*words[:10], "a", "b", "c", *words[10:25], *words[28:]]),
        4: " ".join(ITEMS[4].split()[20:] + ITEMS[4].split()[:20]),
        5: " ".join(ITEMS[5].split()[10:24]),
    }
    rows = [
        (doc_id, pad_with_random_text(text, doc_id)) for doc_id, text in leaks.items()
    ]
    rows += [
        (6, f"{random_text(6, 200_000)} {ITEMS[6]}"),
        (50, pad_with_random_text(" ".join(words[:7]), 50)),
    ]
    rows += [(100 + i, text) for i, text in enumerate(EDGE_CASE_TEXTS)]
    leaks_df = find_leaks(
        with_clashing_columns(documents(spark, rows)),
        with_clashing_columns(benchmark(spark)),
    )
    leaks_df = leaks_df.selectExpr("doc_id", "inline(leaks)")
    assert_rows_equal(
        leaks_df.select("doc_id", "item_id"), [(doc_id, doc_id) for doc_id in range(7)]
    )
    full_matches_df = leaks_df.where("similarity = 1").select(
        "doc_id", "score", "start_word", "end_word"
    )
    assert_rows_equal(
        full_matches_df, [(0, 80, 50, 90), (1, 80, 50, 90), (6, 80, 200_000, 200_040)]
    )


def test_detects_frequent_item_with_partitioned_benchmark(spark):
    rows = [
        (doc_id, pad_with_random_text(ITEMS[0] * (doc_id % 3 == 0), doc_id))
        for doc_id in range(300)
    ]
    leaks_df = find_leaks(
        documents(spark, rows),
        benchmark(spark),
        LeakRule(rare_documents=5),
        part_bytes=1500,
    )
    assert_rows_equal(
        leaks_df.select("doc_id", "leaks.item_id"),
        [(doc_id, [0] * (doc_id % 3 == 0)) for doc_id in range(300)],
    )


def test_detects_edited_item_shared_by_many_documents(spark):
    # Synthetic leaks: item n with every n-th word replaced.
    copies = {
        n: " ".join(
            word if i % n else "x" for i, word in enumerate(ITEMS[n].split(), 1)
        )
        for n in (5, 6, 7, 8)
    }
    rows = [
        (doc_id, pad_with_random_text(copies[5 + doc_id % 4], doc_id))
        for doc_id in range(800)
    ]
    leaks_df = find_leaks(documents(spark, rows), benchmark(spark))
    assert_rows_equal(
        leaks_df.select("doc_id", "leaks.item_id"),
        [(doc_id, [5 + doc_id % 4]) for doc_id in range(800)],
    )


def test_common_and_rare_seeds_find_same_leaks_regardless_of_hit_batch_size(
    monkeypatch,
):
    items = [random_text(seed, 3 + seed, 12) for seed in range(30)]
    texts = [random_text(100 + seed, seed, 12 + seed % 20) for seed in range(300)]
    items, texts = (
        decontamination._HashedTexts(*FOLDED_WORDS(pa.array(strings)), 3)
        for strings in (items, texts)
    )
    index = decontamination._ItemIndex.of(items, pa.array(range(30)))

    def collect_leaks(common_ngrams):
        row_indices, leak_details = index.leaks(texts, LeakRule(), common_ngrams)
        return list(zip(row_indices, leak_details.to_pylist()))

    expected = collect_leaks(index.seed_grams[:0])
    assert expected and collect_leaks(index.seed_grams) == expected
    monkeypatch.setattr(decontamination, "_HITS_AT_ONCE", 50)
    assert collect_leaks(index.seed_grams) == expected


def test_partitioned_benchmark_scans_documents_only_twice(spark):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    docs_df = documents(
        spark,
        [
            (doc_id, pad_with_random_text(ITEMS.get(doc_id, ""), doc_id))
            for doc_id in range(40)
        ],
    )
    leaks_df = find_leaks(
        docs_df.mapInArrow(count_rows, docs_df.schema), benchmark(spark), part_bytes=400
    )
    assert_rows_equal(
        leaks_df.select("doc_id", "leaks.item_id"),
        [(doc_id, [doc_id] * (doc_id < 12)) for doc_id in range(40)],
    )
    assert rows_read.value == 2 * 40


def test_leaks_are_independent_of_partition_and_round_size(spark):
    items = [
        (seed or None, random_text(seed, 6 + 2 * seed, 14)) for seed in range(12)
    ] + [(20, None), (21, ""), (22, "a b")]
    texts = [random_text(100 + seed, seed, 14 + seed % 9) for seed in range(90)] + [
        items[0][1],
        *EDGE_CASE_TEXTS,
    ]
    texts.append(" ".join(text for _, text in items[:12]))
    docs_df, items, rule = (
        documents(spark, enumerate(texts)),
        benchmark(spark, items * 2),
        LeakRule(rare_documents=1),
    )
    expected = find_leaks(docs_df, items, rule).toArrow()
    assert (
        max(map(len, expected["leaks"].to_pylist())) == 12
        and expected["leaks"][90][0]["item_id"].as_py() is None
    )
    assert_rows_equal(
        find_leaks(docs_df, items, rule, part_bytes=100, round_bytes=500), expected
    )


def test_drop_leaks_handles_nulls_and_duplicates_in_both_inputs(spark):
    items = [
        (None, ITEMS[0]),
        (1, ITEMS[1]),
        (1, ITEMS[1]),
        (2, None),
        (3, ""),
        (4, "word"),
    ]
    clean_rows = [(1, "word"), (1, "word"), (None, "word"), (2, None), (3, "")]
    contaminated_rows = [(1, ITEMS[0]), (None, ITEMS[1]), (5, ITEMS[1]), (5, ITEMS[1])]
    docs_df = with_clashing_columns(documents(spark, clean_rows + contaminated_rows))
    assert_rows_equal(
        drop_leaks(docs_df, benchmark(spark, items)),
        with_clashing_columns(documents(spark, clean_rows)),
    )


def test_query_matches_brute_force_alignment_of_seeded_pairs(spark, tmp_path):
    items = [random_text(seed, 6 + 2 * seed, 14).split() for seed in (*range(12), 3)]
    texts = [
        random_text(100 + seed, seed, 14 + seed % 9).split() for seed in range(90)
    ] + [items[3]]
    deliver(
        tmp_path,
        "benchmark",
        [
            {"item_id": item_id, "text": " ".join(item)}
            for item_id, item in enumerate(items)
        ],
    )
    deliver(
        tmp_path,
        "documents",
        [
            {"doc_id": doc_id, "text": " ".join(text)}
            for doc_id, text in enumerate(texts)
        ],
    )

    def find_expected_leaks(text):
        for item_id, item in enumerate(items):
            shared_trigrams = {*zip(text, text[1:], text[2:])} & {
                *zip(item, item[1:], item[2:])
            }
            if shared_trigrams and (score := best_score(text, item)) >= MATCH * min(
                len(item), max(len(item) / 2, 8), 13
            ):
                yield score, score / (MATCH * len(item)), item_id

    leaks_per_doc = [list(find_expected_leaks(text)) for text in texts]
    expected = [
        (doc_id, len(leaks), *max(leaks, default=[None] * 3))
        for doc_id, leaks in enumerate(leaks_per_doc)
    ]
    assert expected[-1][-1] == 12
    assert_rows_equal(
        detect_benchmark_contamination(spark, str(tmp_path)).drop(
            "contaminated", "start_word", "end_word"
        ),
        expected,
    )


def test_empty_inputs(spark):
    assert_rows_equal(drop_leaks(documents(spark, []), benchmark(spark)), [])
    assert_rows_equal(
        drop_leaks(documents(spark, [(1, ITEMS[0])]), benchmark(spark, [])),
        [(1, ITEMS[0])],
    )


def test_flags_documents_with_long_benchmark_overlap(spark):
    def extract_ngrams(text, n):
        words = "".join(
            char if char.isalnum() else " " for char in text.casefold()
        ).split()
        return set(zip(*(words[i:] for i in range(n))))

    def find_overlapping_doc_ids(n):
        benchmark_ngrams = set().union(
            *(extract_ngrams(item["text"], n) for item in stored("benchmark"))
        )
        return {
            doc["doc_id"]
            for doc in stored("documents")
            if extract_ngrams(doc["text"], n) & benchmark_ngrams
        }

    results = detect_benchmark_contamination(spark, data_dir("sf0.01")).collect()
    assert len(results) == len(stored("documents"))
    assert (
        set()
        < find_overlapping_doc_ids(13)
        <= {row.doc_id for row in results if row.contaminated}
        <= find_overlapping_doc_ids(6)
    )


@given(st.lists(st.text("aAßsSéｅe\u0301ﬁ1字か_ ,\n\x00", max_size=12), max_size=6))
def test_word_hashes_match_iff_normalized_words_match(texts):
    words = [
        re.findall(
            "[字か]|[^字か_ ,\n\x00]+", unicodedata.normalize("NFKC", text).casefold()
        )
        for text in texts
    ]
    hashes, offsets = FOLDED_WORDS(pa.array(texts, pa.string()))
    assert np.diff(offsets).tolist() == list(map(len, words))
    assert (
        len(set(hashes))
        == len(set(sum(words, [])))
        == len(set(zip(hashes, sum(words, []))))
    )
