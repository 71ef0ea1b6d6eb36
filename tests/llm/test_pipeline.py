import random

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    replace_words,
    stored,
    with_clashing_columns,
)
from tests.support import assert_rows_equal, deliver


def test_each_stage_removes_expected_documents(spark, tmp_path):
    benchmark_item = stored("benchmark")[0]
    docs_by_prefix = {
        doc["text"][:40]: doc
        for doc in stored("documents")
        if 300 < len(doc["text"].split()) < 600
    }
    clean_docs = [
        doc | {"doc_id": 100 + i}
        for i, doc in enumerate(list(docs_by_prefix.values())[:60])
    ]
    long_text = " ".join(
        random.Random(0).choices(clean_docs[-1]["text"].split(), k=150_000)
    )
    clean_docs.append(clean_docs[-1] | {"doc_id": 500, "text": long_text})
    removed_by_stage = {
        "language_id": [
            {"doc_id": 1, "text": None, "lang": "en"},
            {"doc_id": 2, "text": "404 - 500"},
        ],
        "exact_dedup": [clean_docs[0] | {"doc_id": 3}, clean_docs[1]],
        "near_dedup": [
            clean_docs[2]
            | {"doc_id": 900, "text": replace_words(clean_docs[2]["text"], 2, 0)}
        ],
        "decontamination": [
            {
                "doc_id": 901,
                "text": f"It is said that {replace_words(benchmark_item['text'], 3, 0)}",
            }
        ],
        "bpe_encoding": [],
    }
    rows = [*clean_docs, *(doc for docs in removed_by_stage.values() for doc in docs)]
    deliver(tmp_path, "documents", rows)
    deliver(tmp_path, "benchmark", [benchmark_item])
    encoded_df = corpus_pipeline.run(spark, str(tmp_path), str(tmp_path / "out"))

    assert [stage for stage, _ in corpus_pipeline.STAGES] == list(removed_by_stage)
    for stage, removed_docs in removed_by_stage.items():
        for doc in removed_docs:
            rows.remove(doc)
        stage_output = pq.read_table(tmp_path / "out" / stage)
        assert sorted(stage_output["doc_id"].to_pylist()) == sorted(
            doc["doc_id"] for doc in rows
        ), stage
        assert stage == "bpe_encoding" or stage_output.column_names == list(
            clean_docs[0]
        )
    assert encoded_df.where("n_tokens = size(ids) AND n_tokens > 300").count() == len(
        clean_docs
    )


@pytest.mark.parametrize(
    "texts", [[], EDGE_CASE_TEXTS * 2], ids=["no rows", "odd rows"]
)
def test_pipeline_handles_empty_and_edge_case_inputs(spark, tmp_path, texts):
    rows = [(i or None, text, ["en", None][i % 2]) for i, text in enumerate(texts)]
    docs = with_clashing_columns(
        spark.createDataFrame(rows, "doc_id long, text string, lang string")
    )
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    deliver(tmp_path, "benchmark", stored("benchmark"))
    # No labelled training text resembles the accented or Chinese text, so their language is unknown.
    unknown_lang_texts = {
        text for text in texts if text and text.startswith(("Ünïcödé", "汉字"))
    }
    last_id_by_text = {
        text: doc_id
        for doc_id, text in enumerate(texts)
        if text and any(map(str.isalpha, text))
    }
    expected = [
        (doc_id,)
        for text, doc_id in last_id_by_text.items()
        if text not in unknown_lang_texts
    ]
    assert_rows_equal(
        corpus_pipeline.run(spark, str(tmp_path)).select("doc_id"), expected
    )
