"""Tests for quote linking. All messages are synthetic."""

import random

from millrace.llm.queries import build_conversations
from millrace.llm.quote_linking import pack_conversations, link_quotations
from tests.llm.corpus import random_text, with_clashing_columns
from tests.support import assert_rows_equal


def make_messages_df(spark, rows):
    return spark.createDataFrame(
        list(rows), "message_id long, role string, text string"
    )


def quote_text(text):
    return "\n".join(f"> {line}" for line in text.split("\n"))


def test_links_nested_partial_and_rewrapped_quotes(spark):
    rows = [
        (1, "user", "Is the mill open\non Sundays?\n\nAnd is there a café?"),
        (2, "user", "Who lost a red scarf?"),
        (
            3,
            "assistant",
            "On Monday, Kim wrote:\r\n> is the MILL\r\n> open on Sundays?\r\n\r\nFrom ten to four.",
        ),
        (4, "user", "Thanks!\n\n> From ten to four.\n> > Is the mill open on Sundays?"),
        (
            5,
            "assistant",
            ">And is there a café?\nYes.\n> Nobody said this.\nIt has cake.",
        ),
        (
            6,
            "user",
            "> A message that the archive lacks.\n>> Who lost a red scarf?\nI did.",
        ),
        (7, "user", "> Said only later.\n2 > 1"),
        (8, "user", "Said only later."),
    ]
    assert_rows_equal(
        link_quotations(with_clashing_columns(make_messages_df(spark, rows))),
        [
            (1, 0, 1, None, "user", rows[0][2]),
            (1, 1, 3, 1, "assistant", "From ten to four."),
            (1, 2, 5, 1, "assistant", "Yes.\nIt has cake."),
            (1, 3, 4, 3, "user", "Thanks!"),
            (2, 0, 2, None, "user", "Who lost a red scarf?"),
            (2, 1, 6, 2, "user", "I did."),
            (7, 0, 7, None, "user", "2 > 1"),
            (8, 0, 8, None, "user", "Said only later."),
        ],
    )


def test_links_single_sentences_and_trimmed_rewrapped_quotes(spark):
    cases = [
        (
            "Hello. The wheel turns again. We oiled\nthe axle on Friday! Come and see it.",
            None,
        ),
        ("> The wheel turns again.\nGood news", 0),
        ("> again. We oiled the\n> axle on Friday! Come\nWith what", 0),
        ("> Hello. This is from a message that the archive lacks.\nWho is that", None),
        ("Bring flour. Bring eggs.", None),
        ("Bring flour. Bring eggs. Bring milk.", None),
        ("> Bring flour. Bring eggs.\nI will", 4),
        ("水车修好了。欢迎参观。", None),
        ("> 欢迎参观。\n好", 7),
    ]
    linked_df = link_quotations(
        make_messages_df(
            spark, [(i, "user", text) for i, (text, _) in enumerate(cases)]
        )
    )
    assert_rows_equal(
        linked_df.select("message_id", "reply_to"),
        enumerate(parent for _, parent in cases),
    )


def test_only_attributions_and_quotes_are_removed(spark):
    attributions = [
        "On Tue, 3 Mar 2026 at 10:15 pm, Kim van Dam <kim@example.org> wrote:",
        "Am 3. März 2026 um 10:15 schrieb Kim Roth <kim@example.org>:",
        "Le 3 mars 2026 à 10:15, Kim a écrit :",
        "kim42 writes: ",
    ]
    non_attribution = (
        "I disagree strongly, and the board agrees with me, despite what Kim wrote:"
    )
    code = "Try this:\n```python\n>>> print(1)\n\n\n\n> Close the mill.\n```\nIt works."
    texts = [
        "Close the mill.",
        code,
        *(
            f"{line}\n> Close the mill.\nNo."
            for line in [non_attribution, *attributions]
        ),
    ]
    linked_df = link_quotations(
        make_messages_df(spark, [(i, "user", text) for i, text in enumerate(texts)])
    )
    expected = [
        (None, texts[0]),
        (None, code),
        (0, f"{non_attribution}\nNo."),
        *[(0, "No.")] * len(attributions),
    ]
    assert_rows_equal(linked_df.select("reply_to", "text"), expected)


def test_build_conversations_matches_brute_force(spark, tmp_path):
    rng = random.Random(0)
    bodies = [random_text(rng.randrange(25), 8) for _ in range(80)]
    quotes = [random_text(rng.randrange(30), 8) for _ in bodies]
    rows = [
        (message_id, "user", f"> {quote}\n{body}")
        for message_id, (quote, body) in enumerate(zip(quotes, bodies))
    ]
    make_messages_df(spark, rows).write.parquet(str(tmp_path / "messages.parquet"))
    roots, expected = {}, []
    for message_id, quote in enumerate(quotes):
        parent = max(
            (
                earlier_id
                for earlier_id in range(message_id)
                if bodies[earlier_id] == quote
            ),
            default=None,
        )
        roots[message_id] = roots.get(parent, message_id)
        expected.append((roots[message_id], message_id, parent, bodies[message_id]))
    turns_df = build_conversations(spark, str(tmp_path)).selectExpr(
        "conversation_id", "inline(messages)"
    )
    assert_rows_equal(turns_df.drop("turn", "role"), expected)


def test_nested_quote_disambiguates_identical_replies(spark):
    texts = [
        "Tea?",
        "Coffee?",
        "> Tea?\nYes.",
        "> Coffee?\nYes.",
        ">> Tea?\n> Yes.\nMilk?",
        "> Yes.\nGood.",
    ]
    linked_df = link_quotations(
        make_messages_df(spark, [(i, "user", text) for i, text in enumerate(texts)])
    )
    assert_rows_equal(
        linked_df.select("message_id", "reply_to"), enumerate([None, None, 0, 1, 2, 3])
    )


def test_handles_deep_threads_and_skewed_reply_counts(spark, any_blocks):
    rng = random.Random(0)
    ids = sorted(rng.sample(range(-(10**12), 10**12), 300))
    nodes = {ids[0]: (ids[0], 0, None)}
    rows = [(ids[0], "user", random_text(ids[0], 8))]
    for i, message_id in enumerate(ids[1:], 1):
        parent = (
            ids[i - 1]
            if i < 80
            else rng.choice([ids[0], ids[0], None, rng.choice(ids[:i])])
        )
        nodes[message_id] = (
            (nodes[parent][0], nodes[parent][1] + 1, parent)
            if parent
            else (message_id, 0, None)
        )
        rows.append(
            (
                message_id,
                "user",
                f"{quote_text(random_text(parent, 8)) if parent else ''}\n{random_text(message_id, 8)}",
            )
        )
    expected = []
    for root in {root for root, _, _ in nodes.values()}:
        thread = sorted(
            (depth, node_id, parent)
            for node_id, (node_root, depth, parent) in nodes.items()
            if node_root == root
        )
        expected += [
            (root, turn, node_id, parent, "user", random_text(node_id, 8))
            for turn, (_, node_id, parent) in enumerate(thread)
        ]
    assert_rows_equal(link_quotations(make_messages_df(spark, rows)), expected)


def test_handles_edge_case_rows_and_splits_conversations_into_parts(spark):
    long_text = "\n".join(random_text(seed, 10) for seed in range(20_000))
    rows = [
        (1, None, None),
        (2, "user", ""),
        (3, "user", long_text),
        (3, "user", long_text),
        (None, "user", "> Hm.\nAlone"),
    ]
    rows += [
        (4, "assistant", f"{quote_text(long_text)}\nHm."),
        (5, None, "> Hm."),
        (6, "user", ">\n>> \n"),
    ]
    conversations_df = pack_conversations(
        link_quotations(make_messages_df(spark, rows)), turns_per_row=2
    )
    assert_rows_equal(
        conversations_df.select(
            "conversation_id", "part", "messages.role", "messages.content"
        ),
        [
            (1, 0, [None], [""]),
            (2, 0, ["user"], [""]),
            (3, 0, ["user", "assistant"], [long_text, "Hm."]),
            (3, 1, [None], [""]),
            (6, 0, ["user"], [""]),
            (None, 0, ["user"], ["Alone"]),
        ],
    )


def test_empty_input_returns_no_rows(spark):
    assert_rows_equal(
        pack_conversations(link_quotations(make_messages_df(spark, []))), []
    )
