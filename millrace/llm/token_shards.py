"""Write and read a corpus as binary shards of token ids, ordered by doc_id.

Spark range-partitions and sorts the documents, and each task encodes its partition in the `plane_files` format.
Each task attempt writes uniquely named files, and the Parquet `manifest` committed by Spark lists only those from
successful attempts. Executor loss can therefore leave orphaned files, but never an incorrect result.
"""

from __future__ import annotations

import itertools
import string
import uuid
from collections.abc import Iterable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id, xxhash64
from tokenizers import Tokenizer

from millrace.llm.batches import (
    SLICE_BYTES,
    WordCache,
    strings_to_buffers,
    flatten,
    to_list_array,
    sizes_to_offsets,
    cache_per_worker,
    slices,
    split_words,
    buffers_to_strings,
    text_or_empty,
    text_slices,
)
from millrace.llm.plane_files import PlaneLayout, PlaneReader, PlaneWriter

_MANIFEST_SCHEMA = "file string, start long, n_tokens long"
_WORDS_PER_CALL = 2000


def write_token_shards(
    docs: DataFrame,
    shard_dir: str,
    tokenizer_path: str | Path,
    end_id: int,
    *,
    word_by_word: bool = False,
    plane_bits: int = 8,
    chunk_ids: int = 1 << 16,
    shard_ids: int = 1 << 27,
) -> DataFrame:
    """Tokenize each `text` without truncation, append `end_id`, and write shards of up to roughly `shard_ids` tokens.

    Returns the manifest, with each shard's file, start (global token offset) and n_tokens. `shard_dir` must be a
    path or URI accessible to both Spark and Arrow, with no existing manifest. Set `word_by_word` if the tokenizer
    drops whitespace and splits words from punctuation: each distinct word is then encoded only once, with the same
    result.

    Null or empty texts produce only `end_id`. Null doc_ids sort first, ties on doc_id are broken by text hash,
    and duplicate rows are preserved. Empty input produces an empty manifest. Other columns are ignored.
    """
    spark = docs.sparkSession
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")
    max_token_id = max(end_id, *Tokenizer.from_str(tokenizer_json).get_vocab().values())
    layout = PlaneLayout(chunk_ids, 2 if max_token_id < 1 << 16 else 4, plane_bits)
    get_encoder = cache_per_worker(spark, _Encoder, tokenizer_json, word_by_word)

    def encode_batches(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[tuple[int, tuple]]:
        """Yield batches of encoded documents, each with its task-local shard index."""
        tokens_written = 0
        for batch in batches:
            for row_slice in text_slices(batch["text"], min(SLICE_BYTES, shard_ids)):
                ids, offsets = get_encoder().encode(batch["text"][row_slice])
                ids = np.insert(ids, offsets[1:], end_id)
                yield tokens_written // shard_ids, (
                    batch["doc_id"][row_slice],
                    np.diff(offsets) + 1,
                    ids,
                )
                tokens_written += len(ids)

    def write_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, root = _resolve_filesystem(shard_dir)
        filesystem.create_dir(root)
        for shard_idx, shard_batches in itertools.groupby(
            encode_batches(batches), key=lambda item: item[0]
        ):
            filename = f"tokens-{uuid.uuid4().hex}.planes"
            with filesystem.open_output_stream(f"{root}/{filename}") as stream:
                writer = PlaneWriter(stream, layout)
                for _, documents in shard_batches:
                    writer.add(*documents)
                writer.finish()
            yield pa.record_batch(
                {"file": [filename], "number": [shard_idx], "n_tokens": [writer.tokens]}
            )

    sort_keys = [col("doc_id"), xxhash64("text")]
    texts_df = docs.select(
        col("doc_id").cast("long"), text_or_empty("text").alias("text")
    )
    sorted_df = texts_df.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    shards = sorted_df.mapInArrow(
        write_partition, "file string, number long, n_tokens long"
    )
    shards = shards.withColumn("task", spark_partition_id())
    # An unpartitioned window is safe here because there is only one row per shard.
    start_offset = F.sum("n_tokens").over(Window.orderBy("task", "number")) - col(
        "n_tokens"
    )
    shards.select("file", start_offset.alias("start"), "n_tokens").write.parquet(
        f"{shard_dir}/manifest"
    )
    return read_manifest(spark, shard_dir)


def read_manifest(spark: SparkSession, shard_dir: str) -> DataFrame:
    return spark.read.schema(_MANIFEST_SCHEMA).parquet(f"{shard_dir}/manifest")


def read_token_shards(
    spark: SparkSession, shard_dir: str, packed: bool = False
) -> DataFrame:
    """Read shards into one row per document, with doc_id, start (global token offset), n_tokens and ids.

    The ids are an array or, if `packed`, a binary value of little-endian unsigned 32-bit integers.
    """

    def read_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, root = _resolve_filesystem(shard_dir)
        for shard in (shard for batch in batches for shard in batch.to_pylist()):
            with filesystem.open_input_file(f"{root}/{shard['file']}") as file:
                yield from _documents(PlaneReader(file), shard["start"], packed)

    manifest = read_manifest(spark, shard_dir)
    partitioned_manifest = manifest.repartitionByRange(
        max(1, manifest.count()), "start"
    )
    ids_type = "binary" if packed else "array<int>"
    return partitioned_manifest.mapInArrow(
        read_partition, f"doc_id long, start long, n_tokens long, ids {ids_type}"
    )


def _documents(
    reader: PlaneReader, shard_start: int, packed: bool
) -> Iterator[pa.RecordBatch]:
    sizes = reader.documents["n_tokens"].to_numpy()
    starts = sizes_to_offsets(sizes)
    for row_slice in slices(sizes, SLICE_BYTES // 4):
        ids = reader.read(int(starts[row_slice.start]), int(starts[row_slice.stop]))
        offsets = sizes_to_offsets(sizes[row_slice])
        if packed:
            ids_array = buffers_to_strings(
                ids.astype("<u4").view(np.uint8), 4 * offsets
            )
        else:
            ids_array = to_list_array(ids.astype(np.int32), offsets)
        doc_metadata = {
            "doc_id": reader.documents["doc_id"][row_slice],
            "start": shard_start + starts[row_slice],
        }
        yield pa.record_batch(
            {**doc_metadata, "n_tokens": sizes[row_slice], "ids": ids_array}
        )


def _resolve_filesystem(uri: str) -> tuple[pyarrow.fs.FileSystem, str]:
    """Return the Arrow filesystem and path for `uri`, translating Hadoop's `s3a://` scheme to Arrow's `s3://`."""
    return pyarrow.fs.FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))


class _Encoder:
    def __init__(self, tokenizer_json: str, word_by_word: bool):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        suffix = getattr(self._tokenizer.model, "end_of_word_suffix", None) or ()
        vocabulary = self._tokenizer.get_vocab()
        self._word_ends = np.array(
            [vocabulary[token] for token in vocabulary if token.endswith(suffix)],
            np.int32,
        )
        special_chars = "".join(
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        )
        self._is_mark = np.isin(
            np.arange(256),
            [ord(char) for char in string.punctuation if char not in special_chars],
        )
        self._words = WordCache(self._encode_words) if word_by_word else None

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the per-text offsets."""
        if self._words:
            return self._words.joined(*split_words(self._with_marks_apart(texts)))
        ids, offsets = flatten(
            pa.array(map(self._ids_of, texts.to_pylist()), pa.list_(pa.int32()))
        )
        return ids.to_numpy(), offsets

    def _with_marks_apart(self, texts: pa.Array) -> pa.Array:
        """Insert a space between a lowercase letter and trailing punctuation, so `word,` reuses the cached `word`."""
        data, offsets = strings_to_buffers(texts)
        punct_idx = np.flatnonzero(self._is_mark[data])
        punct_idx = punct_idx[
            (data[punct_idx - 1] >= ord("a")) & (data[punct_idx - 1] <= ord("z"))
        ]
        return buffers_to_strings(
            np.insert(data, punct_idx, ord(" ")),
            offsets + punct_idx.searchsorted(offsets),
        ).view(pa.string())

    def _ids_of(self, text: str) -> np.ndarray:
        return np.array(
            self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids,
            np.int32,
        )

    def _encode_words(self, words: pa.Array) -> pa.Array:
        is_alpha = pc.utf8_is_alpha(words).to_numpy(zero_copy_only=False)
        encoded_batches = [
            (indices, self._encode_some(words.take(indices).to_pylist(), alpha_only))
            for alpha_only in (True, False)
            for indices in np.array_split(
                np.flatnonzero(is_alpha == alpha_only),
                len(words) // _WORDS_PER_CALL + 1,
            )
        ]
        indices, encoded = zip(*encoded_batches)
        return pa.concat_arrays(encoded).take(np.argsort(np.concatenate(indices)))

    def _encode_some(self, words: list[str], alpha_only: bool) -> pa.Array:
        """Encode a batch of words, as one joined string (twice as fast) if the token ids mark every word boundary."""
        if alpha_only and len(self._word_ends):
            ids = self._ids_of(" ".join(words))
            if len(ends := np.flatnonzero(np.isin(ids, self._word_ends))) == len(words):
                return to_list_array(ids, np.append(0, ends + 1))
        encoding = self._tokenizer.encode(
            words, is_pretokenized=True, add_special_tokens=False
        )
        sizes = np.bincount(np.array(encoding.word_ids, np.int64), minlength=len(words))
        return to_list_array(np.array(encoding.ids, np.int32), sizes_to_offsets(sizes))
