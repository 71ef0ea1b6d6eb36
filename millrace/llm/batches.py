"""Utilities for processing Arrow batches of text within a Spark task using bounded memory."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise
from typing import Any, TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, lit, make_valid_utf8

from millrace.functions.columns import as_column

T = TypeVar("T")

SLICE_BYTES = 4 << 20
_WORD_CACHE_BYTES = 32 << 20
_MAX_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def text_or_empty(column: Column | str) -> Column:
    """Cast to string, replacing nulls with empty strings and invalid UTF-8 with U+FFFD."""
    return coalesce(make_valid_utf8(as_column(column).cast("string")), lit(""))


def configure_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches sent to Python to `SLICE_BYTES`, unless the session already sets a limit.

    Several copies of each batch are held off-heap. Spark reads this setting only at query execution time.
    """
    if spark.conf.get(_MAX_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_MAX_BATCH_BYTES_CONF, str(SLICE_BYTES))


def release_memory() -> None:
    """Release unused Arrow memory. Otherwise a worker retains its peak allocation until it exits, even when idle."""
    pa.default_memory_pool().release_unused()


def cache_per_worker(
    spark: SparkSession, factory: Callable[..., T], *args: Any
) -> Callable[[], T]:
    """Return a getter for use in tasks that evaluates `factory(*args)` once per Python worker.

    `args` is broadcast, so it must be bounded in size and contain only built-in or NumPy types.
    """
    configure_arrow_batch_size(spark)
    broadcast = spark.sparkContext.broadcast({"data": args})

    def get_or_create() -> T:
        cache = broadcast.value
        if "built" not in cache:
            cache["built"] = factory(*cache["data"])
        return cache["built"]

    return get_or_create


def map_texts(
    column: Column | str,
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
    slice_bytes: int = SLICE_BYTES,
) -> Column:
    """Apply `func` as an Arrow UDF, passing it about `slice_bytes` of complete, non-null texts per call."""

    def process_batch(texts: pa.Array) -> pa.Array:
        results = pa.concat_arrays(
            [func(texts[chunk]) for chunk in text_slices(texts, slice_bytes)]
        )
        release_memory()
        return results

    return arrow_udf(process_batch, return_type)(text_or_empty(column))


def map_groups(
    df: DataFrame,
    group_key: str,
    sort_key: str,
    func: Callable[[pa.RecordBatch], Iterable[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Apply `func` to sorted batches of complete groups. The caller must bound the group size."""

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        pending = []
        for batch in batches:
            batch = pa.concat_batches([*pending, batch])
            keys = batch[group_key].to_numpy()
            last_group_start = int(np.searchsorted(keys, keys[-1]))
            pending = [batch[last_group_start:]]
            if last_group_start:
                yield from func(batch[:last_group_start])
        for batch in pending:
            yield from func(batch)
        release_memory()

    return (
        df.repartition(group_key)
        .sortWithinPartitions(group_key, sort_key)
        .mapInArrow(process_partition, schema)
    )


def slices(sizes: np.ndarray, target_size: int) -> list[slice]:
    """Split items into contiguous slices totalling about `target_size` each. Always returns at least one slice."""
    boundaries = (
        np.flatnonzero(np.diff(sizes_to_offsets(sizes)[:-1] // target_size)) + 1
    )
    return [
        slice(start, end)
        for start, end in pairwise([0, *boundaries.tolist(), len(sizes)])
    ]


def text_slices(texts: pa.Array, slice_bytes: int = SLICE_BYTES) -> list[slice]:
    return slices(pc.binary_length(texts).to_numpy(), slice_bytes)


def sizes_to_offsets(sizes: np.ndarray | list[int]) -> np.ndarray:
    """Return the start offset of each item, followed by the end offset of the last."""
    offsets = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, dtype=np.int64, out=offsets[1:])
    return offsets


def expand_ranges(
    starts: np.ndarray, sizes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Expand ranges into two flat arrays: each element's range index and its value."""
    range_indices = np.repeat(np.arange(len(sizes)), sizes)
    return (
        range_indices,
        np.arange(len(range_indices))
        + (starts - sizes_to_offsets(sizes)[:-1])[range_indices],
    )


def flatten(lists: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the flattened values and offsets of a list array, treating null lists as empty."""
    return lists.flatten(), sizes_to_offsets(
        pc.list_value_length(lists).fill_null(0).to_numpy()
    )


def to_list_array(values: pa.Array | np.ndarray, offsets: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def strings_to_buffers(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of a string array's data buffer, along with its offsets."""
    strings = strings.cast(pa.large_binary())
    _, offsets, data = strings.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        strings.offset : strings.offset + len(strings) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def buffers_to_strings(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array from a data buffer and offsets (the inverse of `strings_to_buffers`)."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts on ASCII whitespace and return the non-empty words with per-text offsets."""
    words, offsets = flatten(pc.ascii_split_whitespace(texts))
    is_word = pc.binary_length(words).to_numpy() > 0
    return (
        (words, offsets)
        if is_word.all()
        else (words.filter(is_word), sizes_to_offsets(is_word)[offsets])
    )


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return unsigned 64-bit hashes that match Spark's `xxhash64` bit for bit."""
    spark_seed = 42
    byte_strings = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.array(
        [xxhash.xxh64_intdigest(string, spark_seed) for string in byte_strings],
        np.uint64,
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a 64-bit bijection in which every input bit affects every output bit."""
    values = values.view(np.uint64)
    values = (values ^ values >> np.uint64(30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ values >> np.uint64(27)) * np.uint64(0x94D049BB133111EB)
    return values ^ values >> np.uint64(31)


class WordCache:
    """Size-bounded cache that runs an expensive per-word function only on cache misses.

    When full, it evicts the newest entries, since frequent words tend to appear early.
    """

    def __init__(
        self,
        compute: Callable[[pa.Array], pa.Array],
        max_bytes: int = _WORD_CACHE_BYTES,
    ):
        self._compute = compute
        self._most_bytes = max_bytes
        self._words = pa.array([], pa.string())
        self._values = compute(self._words)

    def look_up(self, words: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Return an array of values and each word's index into it, computing any uncached values."""
        encoded = words.cast(pa.string()).dictionary_encode()
        dict_indices = (
            pc.index_in(self._words, value_set=encoded.dictionary)
            .fill_null(-1)
            .to_numpy()
        )
        cache_indices = np.full(len(encoded.dictionary), -1)
        cache_indices[dict_indices[dict_indices >= 0]] = np.flatnonzero(
            dict_indices >= 0
        )
        new_words = encoded.dictionary.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(len(new_words))
        values = pa.concat_arrays([self._values, self._compute(new_words)])
        self._words, self._values = pa.concat_arrays([self._words, new_words]), values
        while (
            len(self._words)
            and self._words.nbytes + self._values.nbytes > self._most_bytes
        ):
            num_retained = len(self._words) * 7 // 8
            self._words, self._values = (
                self._words[:num_retained],
                self._values[:num_retained],
            )
        return values, cache_indices[encoded.indices.to_numpy()]

    def joined(
        self, words: pa.Array, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Concatenate list-valued results in word order and return them with per-text offsets."""
        values, indices = self.look_up(words)
        items, word_offsets = flatten(values.take(indices))
        return items.to_numpy(), word_offsets[offsets]


class WordHasher:
    """Hashes each word after ASCII lowercasing and returns the hashes with per-text offsets."""

    def __init__(self):
        self._memo = WordCache(
            lambda words: pa.array(hash_strings(words)), _WORD_CACHE_BYTES // 8
        )

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        words, offsets = split_words(pc.ascii_lower(texts))
        hashes, indices = self._memo.look_up(words)
        return hashes.to_numpy()[indices], offsets
