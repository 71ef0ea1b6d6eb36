"""Tests for HTML main text extraction. All pages are synthetic."""

import html
import re

import numpy as np
import pytest

from millrace.llm import lstm
from millrace.llm.html_blocks import Blocks
from millrace.llm.html_extraction import extract_main_text, fit_block_classifier
from millrace.llm.queries import extract_page_texts, read_table
from tests.llm.corpus import stored, with_clashing_columns
from tests.support import assert_rows_equal, data_dir

TITLE = "The mill by the river reopens"
PARAGRAPHS = [
    "After eleven years of repairs the old wheel turned again on Sunday, and half of the village came to watch it.",
    "The millers had replaced every paddle by hand, using oak from the same wood as the first builders did.",
    "Flour will be sold on the first Saturday of each month, for as long as the river carries enough water.",
]
BODY = "".join(f"<p>{paragraph}</p>" for paragraph in PARAGRAPHS)
LINKS = "".join(
    f'<li><a href="/{name}">{name}</a></li>'
    for name in ("Home", "Sport", "Weather", "Contact")
)
READER_COMMENT = "I walked past it for years and never thought that I would see it turn, so thank you all very much."
LAYOUTS = {
    "semantic tags": f"""
        <header><a href="/">Valley Post</a></header><nav><ul>{LINKS}</ul></nav>
        <main><article><h1>{TITLE}</h1>{BODY}</article>
        <section id="comments"><h2>Comments</h2><article><p>{READER_COMMENT}</p></article></section></main>
        <aside><h3>Most read</h3><ul>{LINKS}</ul></aside><footer><p>All rights reserved.</p></footer>""",
    "class names": f"""
        <div class="cookie-notice">We use cookies to count our readers. <button>Accept</button></div>
        <div id="topMenu"><ul>{LINKS}</ul></div><div class="post"><h1>{TITLE}</h1>{BODY}</div>
        <div class="comments"><div class="comment"><p>{READER_COMMENT}</p></div></div><div class="site-footer">Imprint</div>""",
    "furniture inside the article": f"""
        <article><h1>{TITLE}</h1><p>{PARAGRAPHS[0]}<div class="ad-slot">Boots at half price, this week only.</div>
        <p>{PARAGRAPHS[1]}<script>show("</p>")</script><p>{PARAGRAPHS[2]}
        <form><label>Your email</label><input><button>Subscribe</button></form></article>""",
    "table cells": f"""
        <table><tr><td><a href="/">Home</a> | <a href="/n">News</a>
        <tr><td><a href="/a">Sport</a><br><a href="/b">Weather</a><td><h1>{TITLE}</h1>{"<br>".join(PARAGRAPHS)}
        <tr><td>&copy; Valley Post</table>""",
    "inline furniture": f"""
        <cookie-banner class="cookie-banner">We use cookies to count our readers.</cookie-banner>
        <article><h1>{TITLE}</h1><p>{PARAGRAPHS[0]} <span class="advert">Boots at <span>half</span> price.</span></p>
        <ins class="adsbygoogle">Win a holiday by the sea.</ins><script src=/js/>track("reader")</script>
        <p>{PARAGRAPHS[1]} <span hidden>Words for search engines only.</span> {PARAGRAPHS[2]}</p></article>""",
    "a custom element": f"""
        <article><h1>{TITLE}</h1>{BODY}<cookie-banner>We use cookies to count our readers.</cookie-banner></article>""",
    "a body behind a paywall": f"""
        <nav><ul>{LINKS}</ul></nav><article><h1>{TITLE}</h1><div class="article-body paywall">{BODY}</div></article>""",
    **{
        f"a section called {name}": f"""
        <nav><ul>{LINKS}</ul></nav><article><h1>{TITLE}</h1><p>{PARAGRAPHS[0]}</p>
        <section id="{name}"><p>{PARAGRAPHS[1]}</p><p>{PARAGRAPHS[2]}</p></section></article><footer>Imprint</footer>"""
        for name in ("legal-background", "side-effects", "discussion")
    },
    "no hints": f"""
        <div><ul>{LINKS}</ul></div><div><h1>{TITLE}</h1>{BODY}</div>
        <div><a href="/a">Privacy policy</a> | <a href="/b">Terms of use</a></div>""",
}


@pytest.fixture(scope="module")
def labeller(spark):
    return fit_block_classifier(
        with_clashing_columns(read_table(spark, data_dir("sf0.001"), "pages"))
    )


def pages(spark, rows):
    return spark.createDataFrame(list(rows), "name string, html string")


@pytest.mark.parametrize(
    "page, texts",
    [
        ("<p>a<b>b</b>c<br>d\n\t e<p>f", ["abc d e", "f"]),
        (
            "<P title='a>b'>&lt;i&gt; &amp;amp; &#233;&#xE9;&nbsp;&copy</P>",
            ["<i> &amp; éé ©"],
        ),
        (
            "<title>t</title><style>p{}</style><!-- <p>c --><script>'</p>'</script>1 < 2",
            ["1 < 2"],
        ),
        (
            "</div><ul><li>a<li>b</ul>c<div>d<div>e</div>f",
            ["a", "b", "c", "d", "e", "f"],
        ),
        ("<p>a<script>never closed", ["a"]),
        ("<p> </p><div", []),
        ("<script src=/js/>code</script><svg><title/></svg>a", ["a"]),
        (
            "<p>a<b class=ad>b<b>c</b>d</b>e<img class=ad>f<pre>g<i class=comment>h</i></pre>",
            ["a", "bcd", "ef", "gh"],
        ),
    ],
)
def test_splits_pages_into_leaf_blocks(page, texts):
    assert Blocks([page]).texts.to_pylist() == texts


def test_backpropagation_matches_finite_differences():
    rng = np.random.default_rng(0)
    weights = {
        name: values.astype(float) for name, values in lstm.init_weights(5, rng).items()
    }
    vectors = rng.normal(size=(7, 5))
    offsets = np.array([0, 2, 2, 7])
    labels = np.array([1, 0, 1, np.nan, 0, 0, 1])

    def compute_loss(name, delta):
        perturbed_weights = weights | {name: weights[name] + delta}
        logits = lstm.compute_logits(
            perturbed_weights, lstm.embed(perturbed_weights, vectors), offsets
        )
        return np.nansum(np.logaddexp(0, logits) - labels * logits)

    for name, gradient in lstm.compute_gradients(
        weights, vectors, offsets, labels
    ).items():
        delta = 1e-6 * rng.normal(size=gradient.shape)
        assert (
            compute_loss(name, delta) - compute_loss(name, -delta)
        ) / 2 == pytest.approx((gradient * delta).sum(), rel=1e-4)


def test_block_logits_use_bidirectional_context_from_same_page_only():
    rng = np.random.default_rng(0)
    weights = lstm.init_weights(5, rng)
    vectors = rng.normal(size=(8, 5))
    perturbed_vectors = vectors + 3 * (np.arange(8) == 2)[:, None]
    offsets = np.array([0, 5, 8])
    before, after = (
        lstm.compute_logits(weights, lstm.embed(weights, inputs), offsets)
        for inputs in (vectors, perturbed_vectors)
    )
    assert (before != after).tolist() == [True] * 5 + [False] * 3


def test_generalizes_to_unseen_layouts(spark, labeller):
    extracted_df = extract_main_text(pages(spark, LAYOUTS.items()), labeller).select(
        "name", "text"
    )
    assert_rows_equal(
        extracted_df, [(name, " ".join([TITLE, *PARAGRAPHS])) for name in LAYOUTS]
    )


def test_handles_edge_case_and_very_long_pages(spark, labeller):
    long_page = f"<nav><ul>{LINKS}</ul></nav><article><h1>{TITLE}</h1>{BODY * 4000}</article><footer>Imprint</footer>"
    nested_page = f"{'<div>' * 20_000}<article><h1>{TITLE}</h1>{BODY}"
    rows = [
        (None, None),
        ("", ""),
        ("", ""),
        ("menu", f"<nav><ul>{LINKS}</ul></nav>"),
        ("long", long_page),
        ("deep", nested_page),
    ]
    expected_texts = {
        "long": " ".join([TITLE, *PARAGRAPHS * 4000]),
        "deep": " ".join([TITLE, *PARAGRAPHS]),
    }
    extracted_df = extract_main_text(
        with_clashing_columns(pages(spark, rows)).selectExpr("*", "1 AS text"), labeller
    )
    assert_rows_equal(
        extracted_df.select("name", "text"),
        [(name, expected_texts.get(name, "")) for name, _ in rows],
    )


def test_empty_input(spark):
    assert_rows_equal(
        extract_main_text(
            pages(spark, []),
            fit_block_classifier(pages(spark, []), layouts=20, updates=2),
        ),
        [],
    )


def test_extracts_articles_from_crawl_larger_than_training_sample(spark):
    def extract_article_text(page):
        inner_html = re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        return " ".join(html.unescape(re.sub("<[^>]*>", " ", inner_html)).split())

    expected_pages = [
        (page["page_id"], page["url"], extract_article_text(page["html"]))
        for page in stored("pages", "sf0.1")
    ]
    assert_rows_equal(
        extract_page_texts(spark, data_dir("sf0.1")),
        [(*page, len(page[2])) for page in expected_pages],
    )
