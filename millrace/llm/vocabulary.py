"""Locate and load public tokenizer files."""

from __future__ import annotations

import base64
import os
from pathlib import Path

MULTILINGUAL_RANKS = "byte_bpe_multi_50k.tiktoken"


def tokenizer_file(name: str, tokenizer_dir: str | None = None) -> Path:
    """Return the path to `name` in `tokenizer_dir`, which defaults to the TOKENIZER_DIR environment variable."""
    return Path(tokenizer_dir or os.environ["TOKENIZER_DIR"]) / name


def read_ranks(path: str | Path) -> dict[bytes, int]:
    """Read the token-to-rank mapping from a `.tiktoken` file, which must include all 256 single-byte tokens."""
    lines = [
        line.split() for line in Path(path).read_bytes().splitlines() if line.strip()
    ]
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    if any(bytes([byte]) not in ranks for byte in range(256)):
        raise ValueError(f"{path} lacks a token for some single byte")
    return ranks
