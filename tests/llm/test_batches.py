import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import xxhash64

from millrace.llm.batches import (
    WordCache,
    strings_to_buffers,
    hash_strings,
    map_groups,
    split_words,
    buffers_to_strings,
)
from millrace.session import scoped_settings
from tests.llm.corpus import EDGE_CASE_TEXTS
from tests.support import assert_rows_equal

texts = st.lists(st.text("aé \t\x0b\x1c\xa0", max_size=8), max_size=8)


@given(texts)
def test_splits_words_only_on_ascii_whitespace(strings):
    words, offsets = split_words(pa.array(["skipped", *strings])[1:])
    actual = [words[start:end].to_pylist() for start, end in zip(offsets, offsets[1:])]
    assert actual == [
        [word.decode() for word in text.encode().split()] for text in strings
    ]


@given(texts)
def test_sliced_array_round_trips_through_buffers(strings):
    assert buffers_to_strings(
        *strings_to_buffers(pa.array(["skipped", *strings])[1:])
    ).to_pylist() == [text.encode() for text in strings]


@given(st.lists(texts, max_size=6), st.integers(0, 200))
def test_word_cache_returns_correct_values_when_full(batches, max_bytes):
    cache = WordCache(
        lambda words: pa.array(map(len, words.to_pylist()), pa.int64()), max_bytes
    )
    for words in batches:
        values, indices = cache.look_up(pa.array(words, pa.string()))
        assert values.take(indices).to_pylist() == list(map(len, words))


def test_hash_strings_matches_spark_xxhash64(spark):
    hashed_df = spark.createDataFrame(
        [(text,) for text in EDGE_CASE_TEXTS[1:]], "text string"
    ).select(xxhash64("text"))
    assert_rows_equal(
        hashed_df,
        [
            (digest,)
            for digest in hash_strings(pa.array(EDGE_CASE_TEXTS[1:]))
            .view("int64")
            .tolist()
        ],
    )


def test_map_groups_does_not_split_groups_across_batches(spark):
    def count_by_key(batch):
        yield pa.RecordBatch.from_struct_array(batch["key"].value_counts())

    df = spark.range(100).selectExpr("id", "id % 10 AS key")
    counts_df = map_groups(df, "key", "id", count_by_key, "values long, counts long")
    with scoped_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        assert_rows_equal(counts_df, [(key, 10) for key in range(10)])
