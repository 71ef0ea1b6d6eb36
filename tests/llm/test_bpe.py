import hashlib
import heapq
import random

import pytest
import tiktoken
from hypothesis import given
from hypothesis import strategies as st
from pyspark.errors import PythonException

from millrace.llm.bpe import SPLIT_PATTERN, BytePairCodec, RankQueue
from millrace.llm.queries import bpe_round_trip
from millrace.llm.vocabulary import MULTILINGUAL_RANKS, read_ranks, tokenizer_file
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, stored, with_clashing_columns
from tests.support import assert_rows_equal, data_dir


def tiktoken_encoder(name):
    ranks = read_ranks(tokenizer_file(name))
    return tiktoken.Encoding(
        name, pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    ).encode_ordinary


@given(
    st.lists(
        st.none()
        | st.tuples(
            st.sampled_from([0, 1, 63, 64, 4095, 4096, 4999]), st.integers(0, 9)
        )
    )
)
def test_rank_queue_matches_heapq(steps):
    queue, heap = RankQueue(5000), []
    drain_iter = queue.drain()
    for entry in steps:
        if entry:
            queue.push(*entry)
            heapq.heappush(heap, entry)
        elif heap:
            assert next(drain_iter) == heapq.heappop(heap)
    assert list(drain_iter) == sorted(heap)


@pytest.mark.parametrize("name", [MULTILINGUAL_RANKS, "byte_bpe_50k.tiktoken"])
def test_edge_case_and_random_texts_match_tiktoken_and_round_trip(spark, name):
    rng = random.Random(0)
    fragments = [
        " ",
        " ",
        "\n",
        "\t",
        "\xa0",
        "\u3000",
        "\x1c",
        "'s",
        "'",
        "ll",
        "the",
        "à",
        "Å",
        "7",
        "٣",
        "!",
        "字",
        "😀",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "<|endoftext|>",
        "a" * 30_001,
        " " * 5000,
    ]
    texts += ["".join(rng.choices("etaoin", k=50_000))]
    texts += ["".join(rng.choices(fragments, k=rng.randrange(14))) for _ in range(3000)]
    codec = BytePairCodec(spark, tokenizer_file(name))
    reference_encode = tiktoken_encoder(name)
    encoded_df = with_clashing_columns(documents(spark, enumerate(texts))).withColumn(
        "ids", codec.encode("text")
    )
    expected = [
        (doc_id, reference_encode(text or ""), (text or "").encode())
        for doc_id, text in enumerate(texts)
    ]
    assert_rows_equal(encoded_df.select("doc_id", "ids", codec.decode("ids")), expected)


def test_round_trip_query_returns_expected_digests(spark):
    reference_encode = tiktoken_encoder(MULTILINGUAL_RANKS)
    expected = []
    for doc in stored("documents"):
        token_ids = reference_encode(doc["text"])
        digests = [
            hashlib.sha256(text.encode()).hexdigest()
            for text in (",".join(map(str, token_ids)), doc["text"])
        ]
        expected.append((doc["doc_id"], len(token_ids), *digests))
    assert_rows_equal(bpe_round_trip(spark, data_dir("sf0.01")), expected)


def test_empty_input_null_arrays_and_unknown_token_ids(spark):
    codec = BytePairCodec(spark, tokenizer_file(MULTILINGUAL_RANKS))

    def decode(token_ids):
        return spark.createDataFrame([(token_ids,)], "ids array<int>").select(
            codec.decode("ids")
        )

    assert_rows_equal(
        documents(spark, []).select(codec.decode(codec.encode("text"))), []
    )
    assert_rows_equal(decode(None), [(b"",)])
    for unknown_id in (None, -1, 10**6):
        with pytest.raises(PythonException, match="not in the vocabulary"):
            decode([1, unknown_id]).collect()
