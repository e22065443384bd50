"""Vectorised hashing of words and word shingles of UTF-8 text.

A word is a maximal run of bytes other than the ASCII white space ``0x20`` and
``0x09-0x0D``; ``A-Z`` are lower-cased first. Hashes are 64-bit and depend only on the words,
never on the machine, the batch or the position in a text.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

#: Bytes hashed at once; longer texts go through in blocks that end between words.
BLOCK = 1 << 20

_MULTIPLIER = 0x9E3779B97F4A7C15
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers so that every input bit reaches every output bit."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _byte_codes() -> np.ndarray:
    lowered = np.arange(256, dtype=np.uint64)
    lowered[65:91] += 32
    codes = mix(lowered + np.uint64(_MULTIPLIER))
    codes[_SPACE] = 0
    return codes


_CODES = _byte_codes()


@lru_cache(maxsize=1)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    steps = np.full((2, n), [[_MULTIPLIER], [pow(_MULTIPLIER, -1, 1 << 64)]], dtype=np.uint64)
    steps[:, 0] = 1
    up, down = np.cumprod(steps, axis=1, dtype=np.uint64)
    return up, down


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """At least ``n`` powers of the hash multiplier and of its inverse modulo 2**64."""
    return _powers(BLOCK + (1 << 16) if n <= BLOCK + (1 << 16) else n)


def _hash_block(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    inside = ~_SPACE[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    starts = np.flatnonzero(begins)
    if not len(starts):
        return np.empty(0, dtype=np.uint64), starts
    up, down = powers(len(data))
    sums = np.add.reduceat(_CODES[data] * up[: len(data)], starts)
    return mix(sums * down[starts]), starts


def word_hashes(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash and first byte position of every word of one text, given as its bytes."""
    if len(data) <= BLOCK:
        return _hash_block(data)
    parts, at = [], 0
    while at < len(data):
        end = min(at + BLOCK, len(data))
        while end < len(data):  # a word is never cut; a run without white space stays whole
            gap = np.flatnonzero(_SPACE[data[end : end + BLOCK]])
            if len(gap):
                end += int(gap[0])
                break
            end = min(end + BLOCK, len(data))
        hashes, starts = _hash_block(data[at:end])
        parts.append((hashes, starts + at))
        at = end
    return np.concatenate([p[0] for p in parts]), np.concatenate([p[1] for p in parts])


def shingle_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Hash of every window of ``size`` consecutive words, as signed 64-bit integers.

    Fewer words than ``size`` give one hash of the whole sequence, no words give none.
    """
    n = len(words)
    if n == 0:
        return np.empty(0, dtype=np.int64)
    width = min(n, size)
    total = np.full(n - width + 1, width, dtype=np.uint64)
    for j in range(width):
        total = total * np.uint64(_MULTIPLIER) + words[j : n - width + 1 + j]
    return mix(total).view(np.int64)


def text_bytes(column: pa.Array) -> Iterator[np.ndarray]:
    """The UTF-8 bytes of every text of an Arrow column, without copies; null counts as empty."""
    if pa.types.is_string(column.type) or pa.types.is_binary(column.type):
        width = np.int32
    else:
        column, width = column.cast(pa.large_binary()), np.int64
    _, offsets, data = column.buffers()
    ends = np.frombuffer(offsets, dtype=width)[column.offset : column.offset + len(column) + 1]
    whole = np.frombuffer(data, dtype=np.uint8) if data is not None and data.size else np.empty(0, np.uint8)
    valid = column.is_valid().to_numpy(zero_copy_only=False)
    for i, there in enumerate(valid):
        yield whole[ends[i] : ends[i + 1]] if there else whole[:0]
