"""Small synthetic text corpora for tests."""

from __future__ import annotations

import random
from collections.abc import Iterable

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import data_dir

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n\x0b\x0c ",
    "word",
    "two Words",
    "12 345 !!!",
    "Ünïcödé İstanbul STRASSE straße ǅ",
    "no\xa0break\u2003space\u3000wide\x85next\x1cfile",
    "汉字没有空格。かな 😀👩‍👩‍👧 e\u0301",
    "nul\x00inside \x7f",
    "it's we'll 'quoted'  twice   thrice\n\n\n end ",
]

# Column names that the operators use internally.
CLASHING_NAMES = """
    id root size count row rest bucket digit address text_hash set node block kept keep_id group_size component_id
    n_shingles score similarity item_id lang_pred language held_out host path rule verdict secrets ids start
    n_tokens file turn level slot passage _salt _hot _listed _dropped
""".split()


def random_text(seed: int, num_words: int, vocab_size: int = 50_000) -> str:
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocab_size)}" for _ in range(num_words))


def replace_words(text: str, num_replacements: int, seed: int) -> str:
    """Return the text with `num_replacements` randomly chosen words replaced."""
    rng, words = random.Random(seed), text.split()
    for i in rng.sample(range(len(words)), num_replacements):
        words[i] = f"x{rng.randrange(10**9)}"
    return " ".join(words)


def documents(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    return spark.createDataFrame(list(rows), "doc_id long, text string")


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: lit(f"my {name}") for name in CLASHING_NAMES if name not in df.columns}
    )


def stored(table: str, scale: str = "sf0.01") -> list[dict]:
    return pq.read_table(f"{data_dir(scale)}/{table}.parquet").to_pylist()
