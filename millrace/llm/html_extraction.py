"""Extract the main text of web pages with a recurrent block classifier.

Each page is a sequence of leaf blocks, represented by their tag paths and hashed words. A bidirectional LSTM
processes the whole sequence and classifies each block as article text or boilerplate, following Leonhardt, Anand
and Khosla, "Boilerplate removal using a neural sequence labeling model" (2020). Extraction requires no shuffle.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import octet_length, shiftrightunsigned, xxhash64

from millrace.llm import lstm
from millrace.llm.batches import (
    WordHasher,
    to_list_array,
    map_texts,
    sizes_to_offsets,
    cache_per_worker,
    split_words,
    text_or_empty,
)
from millrace.llm.html_blocks import Blocks
from millrace.llm.page_layouts import ARTICLE_MARK, PageComposer

_BATCH_BYTES = 2 << 20


def fit_block_classifier(
    pages: DataFrame,
    sample_pages: int = 200,
    sample_page_bytes: int = 200_000,
    layouts: int = 3000,
    updates: int = 500,
    seed: int = 0,
) -> lstm.Weights:
    """Train on a hash-based sample of up to `sample_pages` distinct pages, each at most `sample_page_bytes` long.

    Sampled blocks are labelled only where the `html` markup is unambiguous. Their text is also used to generate
    `layouts` fully labelled synthetic pages. If the sample is empty, training uses the synthetic pages alone.
    """
    sample_key = shiftrightunsigned(xxhash64("html"), 11) / 2**53
    candidates_df = pages.where(
        (octet_length("html") <= sample_page_bytes)
        & (sample_key * pages.count() < 2 * sample_pages)
    )
    sample_df = (
        candidates_df.select(text_or_empty("html").alias("html"))
        .distinct()
        .orderBy(sample_key)
        .limit(sample_pages)
    )
    crawled = Blocks(row.html for row in sample_df.collect())
    composer = PageComposer(split_words(crawled.texts)[0], seed)
    synthetic = Blocks(composer.page() for _ in range(layouts))
    in_article = pc.starts_with(synthetic.texts, ARTICLE_MARK).to_numpy(
        zero_copy_only=False
    )
    synthetic.texts = pc.replace_substring(synthetic.texts, ARTICLE_MARK, "")

    hasher = WordHasher()
    features = [
        batch.astype(np.float16)
        for blocks in (crawled, synthetic)
        for batch in blocks.vectors(hasher)
    ]
    offsets = np.concatenate(
        [crawled.offsets, crawled.offsets[-1] + synthetic.offsets[1:]]
    )
    return lstm.fit(
        np.concatenate(features),
        offsets,
        np.append(crawled.evident_labels(), in_article),
        updates,
        seed,
    )


def extract_main_text(pages: DataFrame, weights: lstm.Weights) -> DataFrame:
    """Add a `text` column with the article blocks of the full `html`, in page order, joined by single spaces.

    The text is empty if the page is null, empty or has no article. Malformed markup is tolerated. Rows are processed
    independently and none is dropped, so empty input stays empty. An existing `text` column is replaced.
    """
    get_hasher = cache_per_worker(pages.sparkSession, WordHasher)
    text = map_texts(
        "html",
        lambda batch: extract_main_text_batch(batch, weights, get_hasher()),
        "string",
        _BATCH_BYTES,
    )
    return pages.withColumn("text", text)


def extract_main_text_batch(
    pages: pa.Array, weights: lstm.Weights, hasher: WordHasher
) -> pa.Array:
    blocks = Blocks(pages.to_pylist())
    if not len(blocks.texts):
        return pa.repeat("", len(pages))
    embeddings = np.concatenate(
        [lstm.embed(weights, features) for features in blocks.vectors(hasher)]
    )
    in_article = lstm.compute_logits(weights, embeddings, blocks.offsets) > 0
    return pc.binary_join(
        to_list_array(
            blocks.texts.filter(in_article),
            sizes_to_offsets(in_article)[blocks.offsets],
        ),
        " ",
    )
