import random
import zlib
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
import zstandard
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from millrace.llm.plane_files import PlaneLayout, PlaneReader, PlaneWriter
from millrace.llm.queries import token_file_round_trip
from millrace.llm.token_shards import read_token_shards, write_token_shards
from millrace.llm.vocabulary import tokenizer_file
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    random_text,
    stored,
    with_clashing_columns,
)
from tests.support import assert_rows_equal, data_dir

WORD_TOKENIZER = "word_bpe_49k.json"
END_ID = 2


def serialize_shard(ids, layout):
    stream = pa.BufferOutputStream()
    writer = PlaneWriter(stream, layout)
    for doc_id, token_ids in enumerate(np.array_split(np.array(ids), 3)):
        writer.add(pa.array([doc_id]), np.array([len(token_ids)]), token_ids)
    writer.finish()
    return stream.getvalue().to_pybytes()


def expected_token_offsets(rows, name):
    tokenizer = Tokenizer.from_file(str(tokenizer_file(name)))
    encoded = [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, END_ID]
        for _, text in rows
    ]
    offsets = accumulate(map(len, encoded), initial=0)
    return [
        (doc_id, offset, len(ids), ids)
        for (doc_id, _), offset, ids in zip(rows, offsets, encoded)
    ]


@given(
    st.builds(
        PlaneLayout,
        st.integers(1, 20),
        st.sampled_from([2, 4]),
        st.sampled_from([1, 8]),
    ),
    st.data(),
)
def test_any_token_range_round_trips(layout, data):
    ids = data.draw(
        st.lists(st.integers(0, 256**layout.id_bytes - 1), min_size=1, max_size=60)
    )
    start, end = sorted(data.draw(st.tuples(*[st.integers(0, len(ids))] * 2)))
    assert (
        PlaneReader(pa.BufferReader(serialize_shard(ids, layout)))
        .read(start, end)
        .tolist()
        == ids[start:end]
    )


def test_unused_planes_add_minimal_overhead_and_corruption_is_detected():
    ids = np.random.default_rng(0).integers(256, size=100_000)
    content = serialize_shard(ids, PlaneLayout())
    assert len(content) < 1.02 * len(ids)
    with pytest.raises(ValueError, match="not a complete file"):
        PlaneReader(pa.BufferReader(content[:-1]))
    with pytest.raises(zstandard.ZstdError):
        PlaneReader(pa.BufferReader(content[:99] + bytes(8) + content[107:])).read(0, 1)


@pytest.mark.parametrize(
    "name, word_by_word, plane_bits",
    [(WORD_TOKENIZER, True, 8), ("byte_bpe_50k.json", False, 1)],
)
def test_edge_case_rows_round_trip_in_order_across_shards(
    spark, tmp_path, name, word_by_word, plane_bits
):
    rng = random.Random(0)
    fragments = [
        " ",
        " ",
        "\n",
        "\xa0",
        "\x1c",
        "'s",
        "'",
        "Σ",
        "ΑΣ",
        "e",
        "\u0301",
        "7",
        "!",
        "字",
        "<|endoftext|>",
        "<|",
    ]
    texts = [*EDGE_CASE_TEXTS, random_text(1, 50_000), "ab" * 20_000]
    texts += ["".join(rng.choices(fragments, k=rng.randrange(14))) for _ in range(1000)]
    rows = [
        (None, "no id"),
        (-7, "twice"),
        (-7, "twice"),
        *enumerate(texts),
        (2**62, "last"),
    ]
    docs = with_clashing_columns(documents(spark, rng.sample(rows, len(rows))))
    options = {
        "word_by_word": word_by_word,
        "plane_bits": plane_bits,
        "chunk_ids": 500,
        "shard_ids": 2000,
    }
    manifest = write_token_shards(
        docs, str(tmp_path), tokenizer_file(name), END_ID, **options
    )
    assert manifest.count() > 3
    (tmp_path / "tokens-of-a-lost-attempt.planes").write_bytes(b"half written")
    assert_rows_equal(
        read_token_shards(spark, str(tmp_path)), expected_token_offsets(rows, name)
    )


def test_round_trip_checksums_match_reference_tokenizer(spark):
    rows = expected_token_offsets(
        sorted((doc["doc_id"], doc["text"]) for doc in stored("documents")),
        WORD_TOKENIZER,
    )
    expected = [
        (*row[:3], zlib.crc32(np.array(row[3], "<u4").tobytes())) for row in rows
    ]
    assert_rows_equal(token_file_round_trip(spark, data_dir("sf0.01")), expected)


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert_rows_equal(
        write_token_shards(
            documents(spark, []), str(tmp_path), tokenizer_file(WORD_TOKENIZER), END_ID
        ),
        [],
    )
    assert_rows_equal(read_token_shards(spark, str(tmp_path)), [])
