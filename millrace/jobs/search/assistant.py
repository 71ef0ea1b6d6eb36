"""Document retrieval, conversation history and reply generation for a support assistant."""

from __future__ import annotations

import re

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    coalesce,
    col,
    collect_list,
    concat_ws,
    expr,
    greatest,
    inline,
    lit,
    sha2,
    sort_array,
    struct,
    when,
)

from millrace.functions.columns import not_null
from millrace.operators.inference import HASHED_EMBEDDER, BatchModel, predict
from millrace.operators.skew import (
    lookup_join,
    prefilter_by_join_keys,
    repartition_if_small,
)
from millrace.operators.timeline import Timeline
from millrace.operators.vector_search import nearest
from millrace.session import materialize
from millrace.sources.table import Table
from millrace.streaming.keyed_state import KeyedState
from millrace.streaming.merging import lookup_stored_rows
from millrace.streaming.run import Run, RunOptions

TURN_ORDER = ["turn", "role", "text"]
QUESTION_COLUMNS = ["conv_id", "turn", "question"]


def with_history(turns: DataFrame, length: int) -> DataFrame:
    """Number each conversation's distinct turns as `seq`, and add up to `length` preceding turns as `history`."""

    def collect_history(window: WindowSpec) -> dict[str, Column]:
        return {
            "history": collect_list(concat_ws(": ", "role", "text")).over(
                window.rowsBetween(-length, -1)
            )
        }

    timeline = Timeline.of(
        turns.where(not_null(*TURN_ORDER)), ["conv_id"], TURN_ORDER, distinct=True
    )
    return timeline.number("seq").nearby(length, 0, collect_history).rows


def conversation_memory(
    spark: SparkSession,
    input_dir: str,
    options: RunOptions | None = None,
    *,
    length: int = 10,
) -> DataFrame:
    """Store every conversation turn with its preceding turns. Turns may arrive out of order.

    Conversations are extended from their latest turns, which are held in keyed state. The full stored conversation
    is read only when it receives an out-of-order turn.
    """
    run = Run(spark, input_dir, options)
    memory = run.output("memory", ["conv_id", "seq"])
    tail_state = KeyedState(run, "endings", ["conv_id"])

    def upsert_turns(turns: DataFrame, batch_id: int) -> None:
        stored = _load_context_turns(tail_state, memory, turns, batch_id)
        updates = (
            with_history(turns, length)
            if stored is None
            else _extend_conversations(stored, turns, length)
        )
        memory.upsert(
            updates.select("conv_id", "seq", *TURN_ORDER, "history"), batch_id
        )
        tail_state.upsert(
            _get_latest_turns(memory.written(batch_id), stored, length + 1), batch_id
        )

    with tail_state:
        run.consume(
            run.stream("conversations").where(not_null(*TURN_ORDER)), upsert_turns
        )
    return memory.read().drop("text")


def _load_context_turns(
    tail_state: KeyedState, memory: Table, turns: DataFrame, batch_id: int
) -> DataFrame | None:
    if (tails := lookup_stored_rows(tail_state, turns, batch_id)) is None:
        return None
    earliest_turns = turns.groupBy("conv_id").agg(
        F.min(struct(*TURN_ORDER)).alias("earliest")
    )
    last_turn = struct(*[array_max("ending")[name].alias(name) for name in TURN_ORDER])
    tails = materialize(
        lookup_join(tails, earliest_turns, ["conv_id"]).withColumn(
            "goes_back", col("earliest") < last_turn
        )
    )
    stored = tails.where("NOT goes_back").select("conv_id", inline("ending"))
    if not (out_of_order := tails.where("goes_back")).isEmpty():
        stored = stored.union(
            lookup_stored_rows(memory, out_of_order, batch_id, ["conv_id"]).select(
                stored.columns
            )
        )
    return materialize(stored)


def _get_latest_turns(
    written: DataFrame, stored: DataFrame | None, max_turns: int
) -> DataFrame:
    """Return the latest `max_turns` turns of each conversation. Renumbered turns use their new, higher `seq`."""
    turns = written if stored is None else written.select(stored.columns).union(stored)
    deduped = turns.groupBy("conv_id", *TURN_ORDER).agg(F.max("seq").alias("seq"))
    ranked = deduped.withColumn(
        "age", expr("row_number() OVER (PARTITION BY conv_id ORDER BY seq DESC)")
    )
    tail = collect_list(struct("seq", *TURN_ORDER)).alias("ending")
    return ranked.where(col("age") <= max_turns).groupBy("conv_id").agg(tail)


def _extend_conversations(
    stored: DataFrame, turns: DataFrame, length: int
) -> DataFrame:
    """Recompute each affected conversation from its earliest new turn, with `length` prior stored turns as context."""
    sort_key = struct(*TURN_ORDER)
    earliest_turns = turns.groupBy("conv_id").agg(F.min(sort_key).alias("earliest"))
    joined = lookup_join(stored, earliest_turns, ["conv_id"])
    last_unchanged_seq = F.max(
        when(sort_key < col("earliest"), col("seq")).otherwise(0)
    )
    seq_offsets = materialize(
        joined.groupBy("conv_id").agg(last_unchanged_seq.alias("intact"))
    )
    context_turns = lookup_join(stored, seq_offsets, ["conv_id"]).where(
        col("seq") > col("intact") - length
    )
    renumbered = with_history(
        turns.unionByName(context_turns.select(turns.columns)), length
    )
    return (
        lookup_join(renumbered, seq_offsets, ["conv_id"], "left")
        .withColumn("seq", col("seq") + greatest(col("intact") - length, lit(0)))
        .where("intact IS NULL OR seq > intact")
    )


def _retrieve_documents(
    run: Run, k: int, embedder: BatchModel
) -> tuple[DataFrame, DataFrame]:
    """Store and return each question's ranked matches, and each question with its `documents` in rank order."""
    user_turns = run.read("conversations").where("role = 'user' AND text IS NOT NULL")
    questions = (
        user_turns.selectExpr("conv_id", "turn", "text AS question")
        .distinct()
        .withColumn("query_id", sha2("question", 256))
    )
    query_texts = questions.selectExpr("query_id", "question AS text").distinct()
    documents = run.read("documents").select("doc_id", "text")
    doc_vectors = predict(
        repartition_if_small(documents).withColumnRenamed("doc_id", "item_id"), embedder
    ).where(not_null("vector"))
    pairs_scored = run.spark.sparkContext.accumulator(0)
    neighbours = nearest(
        predict(query_texts, embedder).where(not_null("vector")),
        doc_vectors,
        k,
        scored=pairs_scored,
    )
    ranked = lookup_join(questions, neighbours, ["query_id"]).selectExpr(
        *QUESTION_COLUMNS, "rank", "item_id AS doc_id", "score AS similarity"
    )
    matches = run.publish("matches", ranked)
    run.report(
        "search",
        {
            "pairs_scored": pairs_scored.value,
            "all_pairs": query_texts.count() * documents.count(),
        },
    )
    ranked_texts = sort_array(collect_list(struct("rank", "text")))["text"]
    matched_docs = prefilter_by_join_keys(documents, matches, ["doc_id"])
    contexts = (
        lookup_join(matches, matched_docs, ["doc_id"])
        .groupBy(*QUESTION_COLUMNS)
        .agg(ranked_texts.alias("documents"))
    )
    return matches, run.publish("contexts", contexts)


def retrieve_context(
    spark: SparkSession,
    input_dir: str,
    options: RunOptions | None = None,
    *,
    k: int = 5,
    embedder: BatchModel = HASHED_EMBEDDER,
) -> DataFrame:
    """Retrieve the top `k` documents per user question by exact similarity search, and store their texts as context."""
    matches, _ = _retrieve_documents(Run(spark, input_dir, options), k, embedder)
    return matches


def _extract_best_sentence(
    question: pa.Array, history: pa.Array, documents: pa.Array
) -> dict[str, list[str]]:
    def tokenize(text: str) -> set[str]:
        return set(re.findall(r"\w+", text.lower()))

    def select_reply(text: str, previous_turns: list[str], sources: list[str]) -> str:
        question_tokens = tokenize(text)
        history_tokens = tokenize(" ".join(previous_turns))

        def score_sentence(sentence: str) -> tuple[int, int]:
            sentence_tokens = tokenize(sentence)
            return len(sentence_tokens & question_tokens), len(
                sentence_tokens & history_tokens
            )

        return max(
            re.findall(r"[^.!?\n]+[.!?]?", "\n".join(sources)),
            key=score_sentence,
            default="",
        ).strip()

    return {
        "reply": list(
            map(
                select_reply,
                question.to_pylist(),
                history.to_pylist(),
                documents.to_pylist(),
            )
        )
    }


# Stub for a language model: returns the retrieved sentence with the highest word overlap with the question.
EXTRACTIVE_RESPONDER = BatchModel(
    {"question": "string", "history": "array<string>", "documents": "array<string>"},
    {"reply": "string"},
    lambda: _extract_best_sentence,
)


def support_agent_replies(
    spark: SparkSession,
    input_dir: str,
    options: RunOptions | None = None,
    *,
    k: int = 5,
    history_length: int = 10,
    embedder: BatchModel = HASHED_EMBEDDER,
    responder: BatchModel = EXTRACTIVE_RESPONDER,
) -> DataFrame:
    """Generate a reply to each user question with `responder`, using retrieved documents and conversation history."""
    run = Run(spark, input_dir, options)
    _, contexts = _retrieve_documents(run, k, embedder)
    turns = with_history(run.read("conversations"), history_length).where(
        "role = 'user'"
    )
    prompts = turns.selectExpr("conv_id", "seq", "turn", "text AS question", "history")
    grounded_prompts = prompts.join(contexts, QUESTION_COLUMNS, "left").withColumn(
        "documents", coalesce("documents", array())
    )
    return run.publish("replies", predict(grounded_prompts, responder))
