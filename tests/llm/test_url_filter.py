import random

import pytest

from millrace.llm import url_filter
from millrace.llm.queries import URL_RULES, url_verdicts
from millrace.llm.url_filter import build_url_index, apply_url_rules
from tests.llm.corpus import with_clashing_columns
from tests.support import assert_matches_sql, assert_rows_equal, data_dir

VERDICT_COLUMNS = ["url", "host", "path", "rule", "verdict"]


def make_url_index(spark, rules, **options):
    return build_url_index(
        spark.createDataFrame(rules, "host string, path string, verdict string"),
        **options,
    )


def pages(spark, urls):
    return spark.createDataFrame([(url,) for url in urls], "url string")


def test_url_verdicts_query_matches_sql(spark):
    assert assert_matches_sql(
        url_verdicts(spark, data_dir("sf0.01")), url_verdicts, data_dir("sf0.01")
    )


def test_handles_edge_case_urls(spark):
    long_host = "a." * 100_000 + "example.net"
    long_path = "/en/" + "x" * 1_000_000
    expected = [
        (None, "", "", None, "allow"),
        (None, "", "", None, "allow"),
        ("", "", "", None, "allow"),
        ("example.net/de/", "", "", None, "allow"),
        (
            "http://WWW.Example.NET/en/a?b#c",
            "www.example.net",
            "/en/a",
            "example.net/en/",
            "allow",
        ),
        ("http://example.net/EN/", "example.net", "/EN/", "net/", "block"),
        ("http://example.net/en", "example.net", "/en", "net/", "block"),
        ("http://example.net?/en/", "example.net", "", None, "allow"),
        ("http://notexample.com/de/", "notexample.com", "/de/", None, "allow"),
        ("http://example.com:80/de/", "example.com:80", "/de/", None, "allow"),
        ("x://É.org/fr/://net/\n", "É.org", "/fr/://net/\n", "org/fr/", "allow"),
        (":///de/", "", "/de/", None, "allow"),
        (
            f"a://{long_host}{long_path}",
            long_host,
            long_path,
            "example.net/en/",
            "allow",
        ),
    ]
    verdicts_df = apply_url_rules(
        with_clashing_columns(pages(spark, [row[0] for row in expected])),
        make_url_index(spark, URL_RULES),
    )
    assert_rows_equal(
        verdicts_df.select(*VERDICT_COLUMNS, "size"),
        [(*row, "my size") for row in expected],
    )


@pytest.mark.parametrize("digest_bits", [64, 3])
def test_sharded_index_with_hash_collisions_matches_brute_force(
    spark, monkeypatch, digest_bits
):
    monkeypatch.setattr(url_filter, "_SHARD_BYTES", 4000)
    rng = random.Random(digest_bits)

    def random_host_and_path():
        labels = rng.choices("abcd", k=rng.randint(1, 4))
        path_chars = rng.choices("xé/", k=rng.randint(0, 3))
        return ".".join(labels), "/" + "".join(path_chars)

    rules = {random_host_and_path(): rng.choice(["allow", "block"]) for _ in range(200)}
    expected = []
    for host, path in (random_host_and_path() for _ in range(1500)):
        matching_rules = [
            rule
            for rule in rules
            if f".{host}".endswith(f".{rule[0]}") and path.startswith(rule[1])
        ]
        best_match = max(
            matching_rules,
            key=lambda rule: (len("".join(rule)), len(rule[0])),
            default=None,
        )
        expected.append(
            (
                f"https://{host}{path}",
                host,
                path,
                best_match and "".join(best_match),
                rules.get(best_match, "block"),
            )
        )
    index = make_url_index(
        spark,
        [(*rule, verdict) for rule, verdict in rules.items()],
        digest_bits=digest_bits,
    )
    assert len(index.shards) > 1
    assert_rows_equal(
        apply_url_rules(
            pages(spark, [row[0] for row in expected]), index, default="block"
        ),
        expected,
    )


def test_only_shard_names_are_collected_to_driver(spark, monkeypatch):
    dataframe_cls = type(spark.range(0))
    collected = []

    def spy_on(action):
        def wrapper(*args):
            collected.append(list(action(*args)))
            return collected[-1]

        return wrapper

    for method in ("collect", "toLocalIterator"):
        monkeypatch.setattr(
            dataframe_cls, method, spy_on(getattr(dataframe_cls, method))
        )
    index = make_url_index(
        spark, [(f"host{i}.example", "/", "block") for i in range(2000)]
    )
    assert len(repr(collected)) < 1000
    assert_rows_equal(
        apply_url_rules(pages(spark, ["x://host7.example/"]), index).select("verdict"),
        [("block",)],
    )


def test_block_rule_takes_precedence_on_tie(spark):
    index = make_url_index(
        spark,
        [("A.org", None, "allow"), ("a.org", "", "block"), ("a.org", "", "allow")],
    )
    assert_rows_equal(
        apply_url_rules(pages(spark, ["x://a.org"]), index),
        [("x://a.org", "a.org", "", "a.org", "block")],
    )


def test_handles_empty_rules_and_empty_input(spark):
    index = make_url_index(spark, [])
    assert_rows_equal(
        apply_url_rules(pages(spark, ["x://a.org/"]), index),
        [("x://a.org/", "a.org", "/", None, "allow")],
    )
    assert_rows_equal(apply_url_rules(pages(spark, []), index), [])


def test_rejects_invalid_rules_and_oversized_indexes(spark):
    with pytest.raises(ValueError, match="3 rules"):
        make_url_index(
            spark,
            [(None, "/", "allow"), ("a.org", "x", "allow"), ("a.org", "/", "maybe")],
        )
    with pytest.raises(ValueError, match="max_bytes"):
        make_url_index(spark, URL_RULES, max_bytes=10)
