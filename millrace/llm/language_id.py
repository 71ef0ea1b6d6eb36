"""Language identification with one unigram model per language over a fixed, public subword vocabulary.

A word has many possible segmentations into subword pieces. Its probability in a language is the sum over all of them,
computed by the forward algorithm on the word's lattice, and a text's probability is the product over its words.
Training is expectation-maximisation over the word counts of all labelled documents, one Spark job per pass.
"""

from __future__ import annotations

import string
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, col, lit, struct

from millrace.llm.batches import (
    WordCache,
    strings_to_buffers,
    flatten,
    map_texts,
    cache_per_worker,
    release_memory,
    split_words,
    text_or_empty,
    text_slices,
)
from millrace.llm.lattices import PieceTrie
from millrace.llm.tables import ScratchTables
from millrace.llm.vocabulary import read_ranks

UNDETERMINED = "und"
_WORD = r"\p{L}[\p{L}\p{M}]*"
# The total smoothing pseudo-count is the larger of a fixed count and a fraction of the language's piece count.
_SMOOTHING_PIECES, _SMOOTHING_SHARE = 2500, 0.02
_MIN_BYTE_PROBABILITY = 1e-4
_UNDETERMINED_PRIOR = 0.001
_MAX_PENDING_COUNTS = 750_000


@dataclass(frozen=True)
class LanguageModel:
    """Per-language unigram models. `log_pieces` holds log probabilities with shape (pieces, languages)."""

    pieces: list[bytes]
    languages: list[str]
    log_priors: np.ndarray
    log_pieces: np.ndarray


def fit_language_model(
    labelled_df: DataFrame,
    ranks_path: str | Path,
    passes: int = 3,
    max_languages: int = 256,
) -> LanguageModel:
    """Train on the full `text` of every row with a non-null `lang`, using the vocabulary in a `.tiktoken` file.

    Rows are not deduplicated. `max_languages` bounds the model size; exceeding it raises `ValueError`.
    """
    spark = labelled_df.sparkSession
    labelled_df = labelled_df.select(col("lang").cast("string"), "text").where(
        "lang IS NOT NULL"
    )
    lang_counts = (
        labelled_df.groupBy("lang")
        .count()
        .orderBy("lang")
        .limit(max_languages + 1)
        .collect()
    )
    if len(lang_counts) > max_languages:
        raise ValueError(f"the documents have more than {max_languages} languages")
    languages = [name for name, _ in lang_counts]
    doc_counts = np.array([count for _, count in lang_counts], float)
    pieces = [piece for piece in read_ranks(ranks_path) if piece]
    log_probs = np.full((len(pieces), len(languages)), -np.log(len(pieces)), np.float32)
    if languages:
        lang_index = (array_position(lit(languages), col("lang")) - 1).alias("language")
        partial_df = labelled_df.select(lang_index, text_or_empty("text").alias("text"))
        partial_df = partial_df.mapInArrow(
            _count_words, "language long, word string, count long"
        )
        get_trie = cache_per_worker(spark, PieceTrie, pieces)
        with ScratchTables(spark) as scratch:
            counts_df = scratch.save(
                partial_df.groupBy("language", "word").agg(
                    F.sum("count").alias("count")
                )
            )
            for _ in range(passes):
                log_probs = _smoothed_log_probs(
                    _expected_piece_counts(counts_df, get_trie, log_probs), pieces
                )
    return LanguageModel(
        pieces, languages, np.log(doc_counts / doc_counts.sum()), log_probs
    )


def predict_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add `lang_pred`, the most likely language of the full `text`, and `score`, its posterior probability.

    The posterior includes a uniform background model, so a text in an unknown script, or of random letters,
    scores near 0.

    Only letters are scored, case-insensitively. A text that is null or has no letters gets `und` and 0, as do all
    texts if the model has no languages. Ties go to the first language by name. Rows are scored independently
    and none are dropped, so empty input gives empty output. Existing `lang_pred` and `score` columns are overwritten.
    """
    prediction = _prediction_column(docs.sparkSession, model)
    return docs.withColumns(
        {"lang_pred": prediction["language"], "score": prediction["score"]}
    )


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    languages: Sequence[str] | None = None,
    min_score: float = 0.5,
) -> DataFrame:
    """Return the rows, unchanged, whose predicted language is in `languages` with a score of at least `min_score`.

    `languages` defaults to all of the model's languages. Texts that are null or have no letters are dropped. If the
    model has no languages, all other rows are kept.
    """
    if not model.languages:
        return docs.where(col("text").rlike(r"\p{L}"))
    prediction = _prediction_column(docs.sparkSession, model)
    is_allowed = prediction["language"].isin(
        list(model.languages if languages is None else languages)
    )
    return docs.where(is_allowed & (prediction["score"] >= min_score))


def _extract_words(tokens: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the lower-cased words, space-prefixed to match the vocabulary, and each word's index in `tokens`."""
    tokens = pc.utf8_lower(pc.ascii_trim(tokens.cast(pa.string()), string.punctuation))
    is_word = pc.utf8_is_alpha(tokens)
    alpha_idx, mixed_idx = (
        np.flatnonzero(is_word.to_numpy(zero_copy_only=False) == flag)
        for flag in (True, False)
    )
    matches = map(regex.compile(_WORD).findall, tokens.take(mixed_idx).to_pylist())
    words, offsets = flatten(pa.array(matches, pa.list_(pa.string())))
    words = pc.binary_join_element_wise(
        "", pa.concat_arrays([tokens.take(alpha_idx), words]), " "
    )
    return words, np.append(alpha_idx, np.repeat(mixed_idx, np.diff(offsets)))


def _count_words(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield partial counts by language and word. Tokens are deduplicated across texts before word extraction."""

    def aggregate_counts(tables: list[pa.Table]) -> list[pa.RecordBatch]:
        totals = (
            pa.concat_tables(tables)
            .group_by(["language", "run"], use_threads=False)
            .aggregate([("n", "sum")])
        )
        output_batches = []
        for chunk in totals.to_batches(max_chunksize=50_000):
            words, rows = _extract_words(chunk["run"])
            columns = {
                "language": chunk["language"].take(rows),
                "word": words,
                "count": chunk["n_sum"].take(rows),
            }
            output_batches.append(pa.record_batch(columns))
        return output_batches

    pending = []
    for batch in batches:
        for language in batch["language"].unique():
            texts = batch["text"].filter(pc.equal(batch["language"], language))
            for text_slice in text_slices(texts):
                tokens, counts = (
                    split_words(texts[text_slice])[0].value_counts().flatten()
                )
                pending.append(
                    pa.table(
                        {
                            "language": pa.repeat(language, len(tokens)),
                            "run": tokens,
                            "n": counts,
                        }
                    )
                )
                if sum(map(len, pending)) > _MAX_PENDING_COUNTS:
                    yield from aggregate_counts(pending)
                    pending = []
    if pending:
        yield from aggregate_counts(pending)
    release_memory()


def _expected_piece_counts(
    counts_df: DataFrame, get_trie: Callable[[], PieceTrie], log_probs: np.ndarray
) -> np.ndarray:
    """Compute expected piece counts per language (the E-step). Task output is bounded by the model size."""
    broadcast_model = counts_df.sparkSession.sparkContext.broadcast(log_probs)

    def run_e_step(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(broadcast_model.value.shape)
        for batch in batches:
            for language in batch["language"].unique().to_pylist():
                rows = batch.filter(pc.equal(batch["language"], language))
                lang_model = broadcast_model.value[:, language]
                counts[:, language] += get_trie().expected_pieces(
                    rows["word"], lang_model, rows["count"].to_numpy()
                )
        nonzero_idx = np.flatnonzero(counts)
        yield pa.record_batch(
            {"cell": nonzero_idx, "uses": counts.ravel()[nonzero_idx]}
        )

    partial_df = counts_df.mapInArrow(run_e_step, "cell long, uses double")
    totals = partial_df.groupBy("cell").agg(F.sum("uses").alias("uses")).toArrow()
    broadcast_model.unpersist()
    piece_counts = np.zeros(log_probs.shape)
    piece_counts.ravel()[totals["cell"].to_numpy()] = totals["uses"].to_numpy()
    return piece_counts


def _smoothed_log_probs(piece_counts: np.ndarray, pieces: list[bytes]) -> np.ndarray:
    """Convert counts to smoothed log probabilities. Unseen pieces made of more frequent bytes get more mass."""
    data, offsets = strings_to_buffers(pa.array(pieces))
    sizes = np.diff(offsets)
    log_probs = np.empty(piece_counts.shape, np.float32)
    for language, counts in enumerate(piece_counts.T):
        byte_counts = np.bincount(data, np.repeat(counts, sizes), 256)
        byte_log_probs = np.log(
            byte_counts / max(byte_counts.sum(), 1) + _MIN_BYTE_PROBABILITY
        )
        prior = np.exp(np.add.reduceat(byte_log_probs[data], offsets[:-1]) / sizes)
        counts = counts + prior / prior.sum() * max(
            _SMOOTHING_PIECES, _SMOOTHING_SHARE * counts.sum()
        )
        log_probs[:, language] = np.log(counts / counts.sum())
    return log_probs


def _prediction_column(spark: SparkSession, model: LanguageModel) -> Column:
    if not model.languages:
        return struct(lit(UNDETERMINED).alias("language"), lit(0.0).alias("score"))
    get_scorer = cache_per_worker(
        spark,
        _Scorer,
        model.pieces,
        model.languages,
        model.log_priors,
        model.log_pieces,
    )
    return map_texts(
        "text",
        lambda texts: get_scorer().predict(texts),
        "language string, score double",
    )


class _Scorer:
    def __init__(
        self,
        pieces: list[bytes],
        languages: list[str],
        log_priors: np.ndarray,
        log_probs: np.ndarray,
    ):
        self._trie = PieceTrie(pieces)
        self._log_priors = np.append(log_priors, np.log(_UNDETERMINED_PRIOR))
        self._log_pieces = np.insert(
            log_probs, len(languages), -np.log(len(pieces)), axis=1
        )
        self._answers = pa.array([*languages, UNDETERMINED])
        self._runs = WordCache(self._score_runs)

    def _score_runs(self, tokens: pa.Array) -> pa.Array:
        """Return each whitespace-delimited token's log probability under each model, followed by its word count."""
        num_models = len(self._log_priors)
        words, token_idx = _extract_words(tokens)
        scores = np.zeros((len(tokens), num_models + 1), np.float32)
        np.add.at(
            scores[:, :-1],
            token_idx,
            self._trie.log_probabilities(words, self._log_pieces).astype(np.float32),
        )
        scores[:, -1] = np.bincount(token_idx, minlength=len(tokens))
        return pa.FixedSizeListArray.from_arrays(scores.ravel(), num_models + 1)

    def predict(self, texts: pa.Array) -> pa.Array:
        tokens, offsets = split_words(texts)
        token_scores, rows = self._runs.look_up(tokens)
        columns = (
            token_scores.flatten().to_numpy().reshape(-1, token_scores.type.list_size).T
        )
        text_idx = np.repeat(np.arange(len(texts)), np.diff(offsets))
        *log_likelihoods, word_counts = [
            np.bincount(text_idx, column[rows], len(texts)) for column in columns
        ]
        log_joint = np.column_stack(log_likelihoods) + self._log_priors
        lang_log_joint = log_joint[:, :-1]
        score = np.exp(
            lang_log_joint.max(axis=1) - np.logaddexp.reduce(log_joint, axis=1)
        ) * (word_counts > 0)
        best_idx = np.where(
            word_counts > 0, lang_log_joint.argmax(axis=1), lang_log_joint.shape[1]
        )
        return pa.record_batch(
            {"language": self._answers.take(best_idx), "score": score}
        ).to_struct_array()
