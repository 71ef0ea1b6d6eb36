import math
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest

from millrace.llm import lattices
from millrace.llm.language_id import (
    LanguageModel,
    fit_language_model,
    filter_by_language,
    predict_languages,
)
from millrace.llm.lattices import PieceTrie
from millrace.llm.queries import detect_document_languages
from millrace.llm.vocabulary import MULTILINGUAL_RANKS, tokenizer_file
from tests.llm.corpus import documents, stored, with_clashing_columns
from tests.support import assert_rows_equal, deliver

PIECES = [b"a", b"b", b"ab", b"ba", b"aa", b"aba", b"bbbb"]
WORDS = {
    "de": "der die das und nicht schön straße haben werden zwischen über einem".split(),
    "en": "the and that with through which would their should nothing while from".split(),
    "ru": "что это было когда только может очень потому через между если".split(),
}


def random_sentence(language, num_words, seed=0):
    return " ".join(random.Random(seed).choices(WORDS[language], k=num_words))


def fit_model(spark, rows, **options):
    labelled_df = with_clashing_columns(
        spark.createDataFrame(rows, "text string, lang string")
    )
    return fit_language_model(
        labelled_df, tokenizer_file(MULTILINGUAL_RANKS), **options
    )


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (random_sentence(language, 50, seed), language)
        for language in WORDS
        for seed in range(20)
    ]
    return fit_model(
        spark,
        [*rows, rows[0], (None, "en"), ("", "de"), (random_sentence("en", 50), None)],
    )


def segmentations(word):
    if not word:
        return [[]]
    prefix_ids = [
        piece_id for piece_id, piece in enumerate(PIECES) if word.startswith(piece)
    ]
    return [
        [piece_id, *rest]
        for piece_id in prefix_ids
        for rest in segmentations(word[len(PIECES[piece_id]) :])
    ]


def test_lattice_sums_over_all_segmentations():
    rng = np.random.default_rng(0)
    probs = rng.dirichlet(np.ones(len(PIECES)))
    words = ["".join(rng.choice(["a", "b"], size)) for size in rng.integers(1, 11, 40)]
    counts = rng.integers(1, 5, len(words))
    word_probs = []
    piece_counts = np.zeros(len(PIECES))
    for word, count in zip(words, counts):
        weighted_paths = [
            (path, math.prod(probs[path])) for path in segmentations(word.encode())
        ]
        word_probs.append(sum(weight for _, weight in weighted_paths))
        for path, weight in weighted_paths:
            np.add.at(piece_counts, path, count * weight / word_probs[-1])
    lattice = PieceTrie(PIECES).lattice(pa.array(words))
    np.testing.assert_allclose(
        lattice.log_probabilities(np.log(probs)), np.log(word_probs), rtol=1e-5
    )
    np.testing.assert_allclose(
        lattice.expected_pieces(np.log(probs), counts), piece_counts, rtol=1e-4
    )


def forward_algorithm(word, log_probs):
    forward = [0.0]
    for end in range(1, len(word) + 1):
        scores = [
            forward[start] + log_probs.get(word[start:end], -np.inf)
            for start in range(max(end - 40, 0), end)
        ]
        forward.append(np.logaddexp.reduce(scores))
    return forward[-1]


@pytest.mark.parametrize("chunk_bytes, cells", [(256, 1 << 20), (4, 6), (5, 100)])
def test_chunking_long_words_preserves_scores_and_expected_counts(
    monkeypatch, chunk_bytes, cells
):
    monkeypatch.setattr(lattices, "_CHUNK_BYTES", chunk_bytes)
    monkeypatch.setattr(lattices, "_LATTICE_CELLS", cells)
    rng = np.random.default_rng(0)
    trie = PieceTrie(PIECES)
    log_probs = np.log(rng.dirichlet(np.ones(len(PIECES)), 2))
    words = [
        "".join(rng.choice(["a", "b"], size))
        for size in (3, 6, 8, 10, 256, 257, 512, 1000)
    ]
    expected = [
        [forward_algorithm(word.encode(), dict(zip(PIECES, row))) for row in log_probs]
        for word in words
    ]
    np.testing.assert_allclose(
        trie.log_probabilities(pa.array(words), log_probs.T), expected, rtol=1e-5
    )
    counts = np.arange(1, len(words) + 1)
    unchunked_counts = trie.lattice(pa.array(words)).expected_pieces(
        log_probs[0], counts
    )
    np.testing.assert_allclose(
        trie.expected_pieces(pa.array(words), log_probs[0], counts),
        unchunked_counts,
        rtol=1e-3,
    )


def test_predictions_match_reference_forward_algorithm(spark, model):
    texts = [
        "der the",
        "Und, and; что",
        "ein",
        "so",
        "xq zv",
        "zwischen" * 125 + " the",
    ]
    expected = []
    tables = [dict(zip(model.pieces, column.tolist())) for column in model.log_pieces.T]
    tables.append(dict.fromkeys(model.pieces, -math.log(len(model.pieces))))
    for text in texts:
        words = [f" {word.strip(',;')}".encode() for word in text.lower().split()]
        log_joint = np.append(model.log_priors, math.log(0.001))
        log_joint += [
            sum(forward_algorithm(word, table) for word in words) for table in tables
        ]
        score = math.exp(log_joint[:-1].max() - np.logaddexp.reduce(log_joint))
        expected.append(
            (model.languages[log_joint[:-1].argmax()], pytest.approx(score, rel=1e-4))
        )
    predictions = (
        predict_languages(documents(spark, enumerate(texts)), model)
        .orderBy("doc_id")
        .collect()
    )
    assert [(row.lang_pred, row.score) for row in predictions] == expected


def test_tie_resolves_to_first_language(spark):
    tied_model = LanguageModel(
        [b" ", b"a"],
        ["first", "second"],
        np.log([0.5, 0.5]),
        np.log(np.full((2, 2), 0.5)),
    )
    assert_rows_equal(
        predict_languages(documents(spark, [(1, "aa")]), tied_model).select(
            "lang_pred"
        ),
        [("first",)],
    )


def test_predicts_edge_case_and_long_mixed_language_texts(spark, model):
    cases = [
        (None, "und"),
        ("", "und"),
        ("12 345 !!! 😀", "und"),
        ("ZWISCHEN!", "de"),
        ("ZWISCHEN!", "de"),
        ("(without)", "en"),
        ("потом", "ru"),
        (f"{random_sentence('en', 20_000)} {random_sentence('de', 200_000)}", "de"),
        ("что" * 100_000, "ru"),
    ]
    docs = with_clashing_columns(documents(spark, enumerate(text for text, _ in cases)))
    predictions = (
        predict_languages(docs, model)
        .orderBy("doc_id")
        .select("lang_pred", "score")
        .collect()
    )
    assert [row.lang_pred for row in predictions] == [language for _, language in cases]
    assert all(
        row.score == 0 if row.lang_pred == "und" else 0 < row.score <= 1
        for row in predictions
    )


def test_filter_keeps_full_rows_for_requested_languages(spark, model):
    expected = [
        (1, random_sentence("en", 9)),
        (1, random_sentence("en", 9)),
        (None, random_sentence("ru", 9)),
    ]
    docs = with_clashing_columns(
        documents(
            spark, [*expected, (2, random_sentence("de", 9)), (3, None), (4, "404")]
        )
    )
    assert_rows_equal(
        filter_by_language(docs, model, ["en", "ru"]),
        with_clashing_columns(documents(spark, expected)),
    )
    assert_rows_equal(filter_by_language(documents(spark, []), model), [])


def test_unknown_scripts_and_random_letters_are_rejected(spark, model):
    texts = [
        "Η γλώσσα αυτή δεν είναι γνωστή",
        "これは学習されていない言語です",
        "xqzjkv pfwqx zzkqj vvxqpj",
    ]
    assert_rows_equal(
        filter_by_language(documents(spark, enumerate(texts)), model, min_score=0.01),
        [],
    )


def test_empty_model_predicts_und_and_drops_only_texts_without_letters(spark):
    empty_model = fit_model(spark, [])
    docs = documents(spark, [(1, "word"), (2, "1")])
    assert_rows_equal(
        predict_languages(docs, empty_model),
        [(1, "word", "und", 0.0), (2, "1", "und", 0.0)],
    )
    assert_rows_equal(filter_by_language(docs, empty_model), [(1, "word")])


def test_rejects_too_many_languages(spark):
    with pytest.raises(ValueError, match="more than 1 languages"):
        fit_model(spark, [("a", "x"), ("b", "y")], max_languages=1)


def test_held_out_documents_are_predicted_without_label_leakage(spark, tmp_path):
    docs = stored("documents")
    held_out = {
        doc["doc_id"]: doc["lang"]
        for doc in docs
        if zlib.crc32(str(doc["doc_id"]).encode()) % 5 == 0
    }
    deliver(
        tmp_path,
        "documents",
        [
            doc | {"lang": "hidden"} if doc["doc_id"] in held_out else doc
            for doc in docs
        ],
    )
    predictions = detect_document_languages(spark, str(tmp_path)).collect()
    assert (
        len(predictions) == len(docs)
        and {row.doc_id for row in predictions if row.held_out} == held_out.keys()
    )
    assert "hidden" not in {row.lang_pred for row in predictions}
    assert (
        np.mean(
            [
                row.lang_pred == held_out[row.doc_id]
                for row in predictions
                if row.held_out
            ]
        )
        >= 0.97
    )
