"""Detect credentials in text using a single deterministic finite automaton (DFA) for all rules.

One backward pass over the bytes finds the start of every match, at a cost independent of the number of
rules. Only the matches are then scanned forward to find their end positions.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import astuple, dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from millrace.llm.automaton import (
    SEPARATOR,
    Automaton,
    compile_matcher,
    compile_start_finder,
)
from millrace.llm.batches import (
    strings_to_buffers,
    to_list_array,
    map_texts,
    cache_per_worker,
)

_SCAN_BYTES = 2 << 20


@dataclass(frozen=True)
class SecretRule:
    """A detection rule that selects the non-overlapping, leftmost-longest matches of `pattern`.

    Matches are then dropped if they are shorter than `min_bytes` or do not fully match `confirm`.
    """

    kind: str
    pattern: str
    min_bytes: int = 1
    confirm: str | None = None


_ASSIGNMENT = r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?[A-Za-z0-9+/_.=-]"""

# Credential assignments, cloud access key IDs and long hexadecimal strings.
BASE_RULES = (
    SecretRule("assign", _ASSIGNMENT + "+", confirm=_ASSIGNMENT + "{6,}"),
    SecretRule("access", "AKIA[A-Z0-9]+", 20),
    SecretRule("hex", "[0-9a-f]{24,}"),
)
# The published formats of some widely used tokens and keys.
FORMAT_RULES = (
    SecretRule("github", "gh[oprsu]_[A-Za-z0-9]+", 40),
    SecretRule("slack", "xox[abprs]-[A-Za-z0-9-]+", 24),
    SecretRule("google", "AIza[A-Za-z0-9_-]+", 39),
    SecretRule("stripe", "[rs]k_live_[A-Za-z0-9]+", 32),
    SecretRule("jwt", r"eyJ[A-Za-z0-9_-]+\.eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+", 36),
    SecretRule(
        "private_key",
        r"-----BEGIN (RSA |DSA |EC |OPENSSH |ENCRYPTED )?PRIVATE KEY-----[A-Za-z0-9+/=\r\n]*",
    ),
    SecretRule("url_password", r"://[^\s:/@]+:[^\s/@]+@"),
)


def find_secrets(
    docs: DataFrame, rules: Sequence[SecretRule] = BASE_RULES + FORMAT_RULES
) -> DataFrame:
    """Add a `secrets` column with the kind, start and end of every match in `text`, sorted by start, then by rule.

    Positions are zero-based code point offsets with an exclusive end. Matches of different rules may overlap.
    Null or empty text has no matches. Rows are scanned independently and never dropped, and empty input produces
    empty output. An existing `secrets` column is replaced.
    """
    patterns = [rule.pattern for rule in rules]
    finder = compile_start_finder(patterns)
    matcher = compile_matcher(
        patterns + [rule.confirm or rule.pattern for rule in rules]
    )
    rule_specs = [(rule.kind, rule.min_bytes) for rule in rules]
    get_scanner = cache_per_worker(
        docs.sparkSession, _Scanner, astuple(finder), astuple(matcher), rule_specs
    )
    return_type = "array<struct<kind: string, start: long, end: long>>"
    return docs.withColumn(
        "secrets",
        map_texts(
            "text", lambda texts: get_scanner().scan(texts), return_type, _SCAN_BYTES
        ),
    )


class _Scanner:
    def __init__(self, finder: tuple, matcher: tuple, rules: list[tuple[str, int]]):
        self._finder = Automaton(*finder)
        self._rules = rules
        transitions, accepts = matcher
        is_dead_state = (transitions == np.arange(len(accepts))[:, None]).all(axis=1)
        self._moves = transitions.tolist()
        self._accepts = accepts.tolist()
        self._dead = int(is_dead_state.argmax())

    def scan(self, texts: pa.Array) -> pa.Array:
        data, offsets = strings_to_buffers(texts)
        data = np.insert(data, offsets[1:], SEPARATOR)
        offsets = offsets + np.arange(len(offsets))
        starts, rule_indexes, ends = (
            np.array(sorted(self._matches(data)), np.int64).reshape(-1, 3).T
        )
        continuation_offsets = np.flatnonzero(data & 0xC0 == 0x80)

        def to_code_point_offsets(byte_offsets: np.ndarray) -> np.ndarray:
            return byte_offsets - np.searchsorted(continuation_offsets, byte_offsets)

        text_starts = to_code_point_offsets(
            offsets[np.searchsorted(offsets, starts, "right") - 1]
        )
        spans = {
            "kind": pa.array(
                [self._rules[rule_index][0] for rule_index in rule_indexes], pa.string()
            ),
            "start": to_code_point_offsets(starts) - text_starts,
            "end": to_code_point_offsets(ends) - text_starts,
        }
        return to_list_array(
            pa.record_batch(spans).to_struct_array(), np.searchsorted(starts, offsets)
        )

    def _matches(self, data: np.ndarray) -> Iterator[tuple[int, int, int]]:
        states = self._finder.run(data[::-1])[::-1]
        candidate_starts = np.flatnonzero((self._finder.accepts != 0)[states])
        rule_masks = self._finder.accepts[states[candidate_starts]]
        for rule_index, (_, min_bytes) in enumerate(self._rules):
            starts = candidate_starts[rule_masks >> rule_index & 1 == 1]
            cursor = 0
            while cursor < len(starts):
                start = int(starts[cursor])
                end, accept_mask = self._longest_match(
                    data.data, start, 1 << rule_index
                )
                if (
                    end - start >= min_bytes
                    and accept_mask >> len(self._rules) + rule_index & 1
                ):
                    yield start, rule_index, end
                cursor = starts.searchsorted(end)

    def _longest_match(
        self, data: memoryview, start: int, rule_bit: int
    ) -> tuple[int, int]:
        """Return the end offset of the rule's longest match and a bitmask of all patterns that accept there."""
        state, longest = 0, (start, 0)
        for end, byte in enumerate(data[start:], start + 1):
            state = self._moves[state][byte]
            if state == self._dead:
                break
            if self._accepts[state] & rule_bit:
                longest = end, self._accepts[state]
        return longest
