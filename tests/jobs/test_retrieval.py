"""Retrieval from a corpus that is too large to broadcast."""

from millrace.jobs.search.assistant import retrieve_context, support_agent_replies
from millrace.operators import vector_search
from millrace.session import scoped_settings
from millrace.sources.table import Table
from millrace.streaming.run import RunOptions
from tests.support import assert_rows_equal, data_dir, max_shuffle_records


def check_without_broadcast(spark, monkeypatch, published, job) -> None:
    expected = job(spark, data_dir("sf0.01")).toArrow()
    monkeypatch.setattr(vector_search, "_MOST_BROADCAST_VALUES", 0)
    monkeypatch.setattr(vector_search, "_TILE_ROWS", 20)
    assert_rows_equal(job(spark, data_dir("sf0.01")), expected)
    assert (
        0
        < max_shuffle_records(published["matches"])
        <= 2 * len(published["matches"].collect())
    )


def test_retrieval_without_broadcast_limits_query_replication(
    spark, monkeypatch, published
):
    check_without_broadcast(spark, monkeypatch, published, retrieve_context)


def test_replies_without_broadcast_limit_query_replication(
    spark, monkeypatch, published
):
    check_without_broadcast(spark, monkeypatch, published, support_agent_replies)


def sparse_query_options(spark) -> RunOptions:
    # The documents and chat turns are synthetic test data.
    documents = spark.range(2000).selectExpr(
        "id AS doc_id", "concat('topic', id) AS text"
    )
    turns = spark.range(10).selectExpr(
        "id AS conv_id", "0 AS turn", "'user' AS role", "concat('topic', id) AS text"
    )
    return RunOptions(inputs={"documents": documents, "conversations": turns})


def test_unmatched_documents_are_not_shuffled(spark, published):
    with scoped_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        retrieve_context(spark, None, sparse_query_options(spark), k=1)
        assert_rows_equal(
            published["contexts"],
            [(n, 0, f"topic{n}", [f"topic{n}"]) for n in range(10)],
        )
        assert 0 < max_shuffle_records(published["contexts"]) <= 10


def test_replies_from_large_corpus_write_only_output_tables(spark, monkeypatch):
    written_tables = []
    original_overwrite = Table.overwrite

    def record_overwrite(table, *args, **kwargs):
        written_tables.append(table.path.rpartition("/")[2])
        original_overwrite(table, *args, **kwargs)

    monkeypatch.setattr(Table, "overwrite", record_overwrite)
    monkeypatch.setattr(vector_search, "_MOST_BROADCAST_VALUES", 0)
    monkeypatch.setattr(vector_search, "_TILE_ROWS", 100)
    replies = support_agent_replies(spark, None, sparse_query_options(spark))
    assert_rows_equal(
        replies.select("conv_id", "reply"), [(n, f"topic{n}") for n in range(10)]
    )
    assert written_tables == ["matches", "contexts", "replies"]
