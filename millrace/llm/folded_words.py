"""Vectorized word hashing that ignores case, punctuation and Unicode variants."""

from __future__ import annotations

import sys
import unicodedata

import numpy as np
import pyarrow as pa
import regex

from millrace.llm.batches import mix64, sizes_to_offsets, text_slices

# A word is a run of letters and digits, or one character of a script that is written without spaces.
_IN_WORD, _WHOLE_WORD = 1, 2
_CHAR_CLASS_PATTERNS = {
    _IN_WORD: r"[\p{L}\p{M}\p{N}]+",
    _WHOLE_WORD: r"[\p{Han}\p{Hiragana}\p{Katakana}]+",
}
_HASH_BASE = 0x9E3779B97F4A7C15
# Small enough for the working arrays to fit in the CPU cache.
_HASH_SLICE_BYTES = 64 << 10


class FoldedWordHasher:
    """Compute a 64-bit hash of each word and the word offsets of each text.

    Uses a polynomial rolling hash over the characters. A word's hash is the difference of two prefix sums over
    the text, normalized by its start position, which avoids extracting substrings.
    """

    def __init__(self):
        all_chars = (
            np.arange(sys.maxunicode + 1, dtype="<u4")
            .tobytes()
            .decode("utf-32-le", "surrogatepass")
        )
        self._kinds = np.zeros(len(all_chars), np.uint8)
        for char_class, pattern in _CHAR_CLASS_PATTERNS.items():
            for match in regex.finditer(pattern, all_chars):
                self._kinds[match.start() : match.end()] = char_class
        self._powers = np.zeros((2, 0), np.uint64)

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        hashes, word_counts = zip(
            *[
                self._hash(texts[chunk].to_pylist())
                for chunk in text_slices(texts, _HASH_SLICE_BYTES)
            ]
        )
        return np.concatenate(hashes).view(np.int64), sizes_to_offsets(
            np.concatenate(word_counts)
        )

    def _hash(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        normalized = [unicodedata.normalize("NFKC", text).casefold() for text in texts]
        code_points = np.frombuffer(
            " ".join(["", *normalized, ""]).encode("utf-32-le"), "<u4"
        ).astype(np.intp)
        char_classes = self._kinds.take(code_points)
        boundaries = np.flatnonzero(
            (char_classes[:-1] != char_classes[1:]) | (char_classes[1:] == _WHOLE_WORD)
        )
        prefix_ends = boundaries[char_classes[1:].take(boundaries) > 0]
        word_ends = boundaries[char_classes.take(boundaries) > 0]
        if self._powers.shape[1] < len(code_points):
            bases = np.array([[_HASH_BASE], [pow(_HASH_BASE, -1, 1 << 64)]], np.uint64)
            self._powers = np.cumprod(
                np.repeat(bases, len(code_points) + _HASH_SLICE_BYTES, axis=1), axis=1
            )
        prefix_sums = np.cumsum(
            code_points.view(np.uint64) * self._powers[0, : len(code_points)]
        )
        hashes = mix64(
            (prefix_sums.take(word_ends) - prefix_sums.take(prefix_ends))
            * self._powers[1].take(prefix_ends)
        )
        return hashes, np.diff(
            prefix_ends.searchsorted(
                sizes_to_offsets([len(text) + 1 for text in normalized])
            )
        )
