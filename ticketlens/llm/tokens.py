"""Token ids of byte-level BPE vocabularies, each distinct word of many texts encoded once.

The split pattern always start a new word where white space follows a visible
character and where another ASCII character follows a letter, whatever stands around. Texts are
cut there, the parts are hashed, and only parts that are new to the Python worker are encoded.
"""

from __future__ import annotations

from base64 import b64decode
from functools import lru_cache
from itertools import chain

import numpy as np
import tiktoken

from ticketlens.llm.hashing import BLOCK, mix, powers

#: How the vocabularies split a text before they merge bytes.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Words whose ids a Python worker remembers before it starts afresh.
REMEMBERED = 1_500_000

_BYTES = np.arange(256)
_SPACE = (_BYTES == 0x20) | ((_BYTES >= 0x09) & (_BYTES <= 0x0D))
_LETTER = ((_BYTES | 0x20) >= 0x61) & ((_BYTES | 0x20) <= 0x7A)
_VISIBLE = (_BYTES > 0x20) & (_BYTES < 0x7F)
_OTHER = _VISIBLE & ~_LETTER
#: After the byte C3 follow the letters of Latin-1 and two signs; none of them is white space.
_SIGNS = np.isin(_BYTES, [0x97, 0xB7])
_CODES = mix(_BYTES.astype(np.uint64) + np.uint64(1))


def word_starts(data: np.ndarray) -> np.ndarray:
    """Mark the bytes where a new word starts in any context."""
    latin = np.zeros(len(data), dtype=bool)
    latin[1:] = data[:-1] == 0xC3
    visible = _VISIBLE[data] | latin
    letter = _LETTER[data] | latin & ~_SIGNS[data]
    starts = np.zeros(len(data), dtype=bool)
    starts[1:] = _SPACE[data[1:]] & visible[:-1] | _OTHER[data[1:]] & letter[:-1]
    return starts


def load_encoding(ranks: bytes) -> tiktoken.Encoding:
    """A byte-level tokenizer from the content of a rank file, without special tokens."""
    pairs = (line.split() for line in ranks.splitlines() if line)
    return tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, special_tokens={},
                             mergeable_ranks={b64decode(token): int(rank) for token, rank in pairs})


class WordEncoder:
    """Encoder with a sorted table of the words it has met and one array with all their ids."""

    def __init__(self, ranks: bytes) -> None:
        self.encoding = load_encoding(ranks)
        self._forget()

    def _forget(self) -> None:
        self.keys = np.empty(0, dtype=np.uint64)
        self.begins = self.sizes = np.empty(0, dtype=np.int64)
        self.ids = np.empty(0, dtype="<u4")

    def _learn(self, keys: np.ndarray, words: list[bytes]) -> None:
        found = [self.encoding.encode_ordinary(word.decode("utf-8", "replace")) for word in words]
        sizes = np.fromiter(map(len, found), dtype=np.int64, count=len(found))
        begins = len(self.ids) + np.cumsum(sizes) - sizes
        self.ids = np.concatenate([self.ids, np.fromiter(chain.from_iterable(found), dtype="<u4", count=sizes.sum())])
        at = np.searchsorted(self.keys, keys)
        self.keys, self.begins, self.sizes = (
            np.insert(old, at, new) for old, new in ((self.keys, keys), (self.begins, begins), (self.sizes, sizes)))

    def _look_up(self, data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of consecutive words, and how many each word has."""
        up, down = powers(len(data))
        hashes = mix(np.add.reduceat(_CODES[data] * up[: len(data)], starts) * down[starts])
        distinct, first, word = np.unique(hashes, return_index=True, return_inverse=True)
        if len(self.keys) > REMEMBERED:
            self._forget()
        place = np.searchsorted(self.keys, distinct)
        new = np.append(self.keys, np.uint64(0))[place] != distinct
        new[place == len(self.keys)] = True
        if new.any():
            ends, raw = np.append(starts[1:], len(data)), data.tobytes()
            self._learn(distinct[new], [raw[a:b] for a, b in zip(starts[first[new]], ends[first[new]], strict=True)])
            place = np.searchsorted(self.keys, distinct)
        counts = self.sizes[place][word]
        ahead = np.cumsum(counts) - counts
        return self.ids[np.arange(counts.sum()) + np.repeat(self.begins[place][word] - ahead, counts)], counts

    def _encode_block(self, data: np.ndarray, ends: np.ndarray) -> list[np.ndarray]:
        """Ids of the texts that end at the given positions of ``data``."""
        begins = np.concatenate([[0], ends[:-1]])
        marks = word_starts(data)
        marks[begins[begins < ends]] = True
        starts = np.flatnonzero(marks)
        ids, counts = self._look_up(data, starts)
        total = np.concatenate([[0], np.cumsum(counts)])
        return np.split(ids, total[np.searchsorted(starts, ends[:-1])])

    def _encode_long(self, data: np.ndarray) -> np.ndarray:
        parts, at = [], 0
        while at < len(data):
            end = at + BLOCK
            while end < len(data):
                marks = np.flatnonzero(word_starts(data[end - 2 : end + BLOCK])[2:])
                if len(marks):
                    end += int(marks[0])
                    break
                end += BLOCK
            parts += self._encode_block(data[at:end], np.array([len(data[at:end])]))
            at = end
        return np.concatenate(parts)

    def encode(self, texts: list[np.ndarray]) -> list[np.ndarray]:
        """Ids of every text, given as UTF-8 bytes."""
        out: list[np.ndarray] = []
        waiting: list[np.ndarray] = []
        size = 0

        def flush() -> None:
            if size:
                out.extend(self._encode_block(np.concatenate(waiting), np.cumsum([len(x) for x in waiting])))
            else:
                out.extend(np.empty(0, dtype="<u4") for _ in waiting)

        for data in texts:
            if size + len(data) > BLOCK:
                flush()
                waiting, size = [], 0
            if len(data) > BLOCK:
                out.append(self._encode_long(data))
            else:
                waiting.append(data)
                size += len(data)
        flush()
        return out


@lru_cache(maxsize=1)
def word_encoder(ranks: bytes) -> WordEncoder:
    """The encoder of this Python worker, kept from task to task."""
    return WordEncoder(ranks)
