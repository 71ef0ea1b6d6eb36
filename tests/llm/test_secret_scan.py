"""Tests for secret scanning. All credentials are fake and grant no access."""

import hashlib
import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from millrace.llm.automaton import compile_matcher, compile_start_finder
from millrace.llm.queries import scan_document_secrets
from millrace.llm.secret_scan import SecretRule, find_secrets
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, stored, with_clashing_columns
from tests.support import assert_rows_equal, deliver

# Base secret rules as (kind, regex, capture group to measure, minimum length of that group).
BASE = [
    (
        "assign",
        r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    ("access", "AKIA[A-Z0-9]+", 0, 20),
    ("hex", "[0-9a-f]+", 0, 24),
]
PATTERNS = ["a(b|cd)*a", "(?i:ab){2,3}", "[^a]c?d+", r"\d.b", "(a|b)*abb"]
MATCHER = compile_matcher(PATTERNS)
FINDER = compile_start_finder(PATTERNS)


def scan_with_backtracking(text):
    spans = sorted(
        (match.start(), rule_index, f"{kind}:{match.start()}:{match.end()}")
        for rule_index, (kind, pattern, group, min_length) in enumerate(BASE)
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    )
    counts = [
        sum(span[1] == rule_index for span in spans) for rule_index in range(len(BASE))
    ]
    return (
        *counts,
        hashlib.sha256(",".join(span[2] for span in spans).encode()).hexdigest(),
    )


@settings(max_examples=300)
@given(st.text("abcdAB1\n", min_size=1, max_size=12))
def test_automata_match_backtracking_regex(text):
    def match_mask(match_fn, substring):
        return sum(
            bool(match_fn(pattern, substring)) << i
            for i, pattern in enumerate(PATTERNS)
        )

    data = np.frombuffer(text.encode(), np.uint8)
    offsets = range(len(text))
    assert MATCHER.accepts[MATCHER.run(data)].tolist() == [
        match_mask(re.fullmatch, text[: end + 1]) for end in offsets
    ]
    assert FINDER.accepts[FINDER.run(data[::-1])[::-1]].tolist() == [
        match_mask(re.match, text[start:]) for start in offsets
    ]


def test_states_spanning_many_lanes_match_sequential_scan():
    data = np.frombuffer(
        (b"xac" + b"d" * 70_000 + b"a" + b"cd" * 3000 + b"a") * 2, np.uint8
    )[::-1]
    states = [0]
    for byte in data:
        states.append(FINDER.transitions[states[-1], byte])
    assert FINDER.run(data).tolist() == states[1:]


def test_equivalent_patterns_minimise_to_the_same_automaton():
    simple = compile_matcher(["(a|b)*abb"])
    redundant = compile_matcher(["(a*b*)*(abb|aabb)"])
    assert len(simple.accepts) == 5
    assert np.array_equal(simple.transitions, redundant.transitions)


def test_state_propagates_across_lanes():
    matcher = compile_matcher(["(aaaaaaa)+"])
    accepted = matcher.accepts[matcher.run(np.full(3000, ord("a"), np.uint8))]
    assert np.flatnonzero(accepted).tolist() == list(range(6, 3000, 7))


@pytest.mark.parametrize("pattern", ["a*", "^a", r"(a)\1", "a(?=b)", "a+?"])
def test_rejects_unsupported_patterns(pattern):
    with pytest.raises(ValueError):
        compile_matcher([pattern])


def test_base_rule_spans_match_backtracking_regex(spark, tmp_path):
    rng = random.Random(0)
    fragments = [
        "token",
        "PassWD",
        "api_key",
        "APIKEY",
        "ſecret",
        "=",
        "=",
        ":",
        " ",
        "'",
        '"',
        "\n",
    ]
    fragments += [
        "é",
        "😀",
        "x.y",
        "AKIA",
        "AKIATESTTEST",
        "00000000",
        "0123456789abcdef",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "é" * 700_000 + "secret = abcdef",
        "f" * 300_000,
        "token=" * 20_000,
    ]
    texts += ["".join(rng.choices(fragments, k=rng.randrange(25))) for _ in range(5000)]
    texts += [doc["text"] for doc in stored("documents")]
    deliver(
        tmp_path,
        "documents",
        [{"doc_id": doc_id, "text": text} for doc_id, text in enumerate(texts)],
    )
    result_df = scan_document_secrets(spark, str(tmp_path)).drop("spans")
    assert_rows_equal(
        result_df,
        [(doc_id, *scan_with_backtracking(text)) for doc_id, text in enumerate(texts)],
    )


def test_detects_additional_formats_alongside_base_rules(spark):
    text = f"é token=ghp_{'X' * 36} at ftp://nobody:madeup@example.org"
    result_df = find_secrets(
        with_clashing_columns(documents(spark, [(None, text)]))
    ).selectExpr("inline(secrets)")
    assert_rows_equal(
        result_df, [("assign", 2, 48), ("github", 8, 48), ("url_password", 55, 72)]
    )


def test_custom_rules_do_not_match_across_documents(spark):
    docs = documents(spark, [(1, "<a"), (2, "b>"), (3, "<é><>")]).coalesce(1)
    result_df = find_secrets(docs, [SecretRule("tag", "<[^>]*>", min_bytes=3)])
    assert_rows_equal(
        result_df.selectExpr("doc_id", "inline(secrets)"), [(3, "tag", 0, 3)]
    )


def test_empty_input_returns_no_rows(spark):
    assert_rows_equal(find_secrets(documents(spark, [])), [])
