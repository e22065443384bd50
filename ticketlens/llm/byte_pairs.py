"""Byte-pair encoding of whole texts as a tree reduction.

A text is halved until its parts are short, the parts are encoded on their own, and
neighbours are joined pairwise. At a join only a window around the seam is encoded again. It
grows until both its edges are places where the split pattern starts a new word in any context;
tokens outside such a window cannot change, so the join equals the encoding of the joined text.

A single word that is itself very long (a run of one kind of character) is reduced the same
way over its bytes. There a window is final once the token pairs at its edges encode to
themselves, which for byte pairs merged by rank proves the whole sequence.

Decoding concatenates the bytes of the halves up the same tree.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache
from hashlib import sha256
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketlens.llm.tables import table
from ticketlens.llm.tokens import SPLIT_PATTERN, load_encoding

#: Characters of a text, or bytes of a single word, that are encoded without halving.
LEAF = 256
#: First size of the window around a seam, in characters or tokens to each side.
SEAM = 16

#: Where a word starts whatever stands around: white space after a visible character, and
#: anything else after a letter or a digit of a run.
_WORD_START = regex.compile(r"(?<=\S)(?=\s)|(?<=\p{L})(?=[^\p{L}])|(?<=\p{N})(?=[^\p{N}])")
_SPLIT = regex.compile(SPLIT_PATTERN)


class TreeEncoder:
    def __init__(self, encoding: tiktoken.Encoding) -> None:
        self.encoding = encoding

    def _bytes(self, ids: list[int]) -> bytes:
        return self.encoding.decode_bytes(ids)

    def _settled(self, left: list[int], right: list[int]) -> bool:
        """Whether the tokens that meet between two sequences encode to themselves."""
        if not left or not right:
            return True
        pair = [left[-1], right[0]]
        return self.encoding._encode_single_piece(self._bytes(pair)) == pair

    def word(self, word: bytes) -> list[int]:
        """Ids of one match of the split pattern."""
        if len(word) <= LEAF:
            return self.encoding._encode_single_piece(word)
        half = len(word) // 2
        left, right = self.word(word[:half]), self.word(word[half:])
        before = after = 0
        middle: list[int] = []
        while True:
            head, tail = left[: len(left) - before], right[after:]
            fits = self._settled(head, middle or tail), self._settled(middle or head, tail)
            if all(fits):
                return head + middle + tail
            before = min(len(left), before + (not fits[0] or not middle) * max(SEAM, before))
            after = min(len(right), after + (not fits[1] or not middle) * max(SEAM, after))
            seam = self._bytes(left[len(left) - before :] + right[:after])
            whole = len(seam) == len(word) or len(seam) <= LEAF
            middle = self.encoding._encode_single_piece(seam) if whole else self.word(seam)

    def _leaf(self, text: str) -> list[int]:
        if len(text) <= LEAF:
            return self.encoding.encode_ordinary(text)
        return [i for match in _SPLIT.finditer(text) for i in self.word(match[0].encode())]

    def _drop(self, ids: list[int], size: int, last: bool) -> list[int]:
        """Leave out the first or last tokens that spell ``size`` bytes."""
        spelled = count = 0
        while spelled < size:
            count += 1
            spelled += len(self.encoding.decode_single_token_bytes(ids[-count if last else count - 1]))
        return ids[: len(ids) - count] if last else ids[count:]

    def encode(self, text: str, start: int = 0, end: int | None = None) -> list[int]:
        """Ids of ``text[start:end]``, as encoding every match of the split pattern gives them."""
        end = len(text) if end is None else end
        if end - start <= LEAF:
            return self._leaf(text[start:end])
        seam = (start + end) // 2
        left, right = self.encode(text, start, seam), self.encode(text, seam, end)
        reach, low, high = SEAM, None, None
        while low is None or high is None:
            if low is None:
                edges = [m.start() for m in _WORD_START.finditer(text, max(start, seam - reach), seam)]
                low = edges[0] if edges else start if seam - reach <= start else None
            if high is None:
                edge = _WORD_START.search(text, seam, min(end, seam + reach))
                high = edge.start() if edge else end if seam + reach >= end else None
            reach *= 2
        left = self._drop(left, len(text[low:seam].encode()), last=True)
        right = self._drop(right, len(text[seam:high].encode()), last=False)
        return left + self._leaf(text[low:high]) + right

    def decode(self, ids: list[int]) -> bytes:
        if len(ids) <= LEAF:
            return self._bytes(ids)
        half = len(ids) // 2
        return self.decode(ids[:half]) + self.decode(ids[half:])


@lru_cache(maxsize=1)
def _encoder(ranks: bytes) -> TreeEncoder:
    return TreeEncoder(load_encoding(ranks))


def encode_texts(docs: DataFrame, ranks_file: str, keep_ids: bool = True) -> DataFrame:
    """Encode whole texts with a byte-level vocabulary and decode the ids again.

    ``docs`` needs an integer ``doc_id`` and a string ``text``; other columns are ignored.
    ``ranks_file`` is a rank file that the driver reads. Returns a row per input row:
    ``doc_id``, ``n_tokens``, ``ids_sha256`` (lower-case hex over the ids as little-endian
    32-bit integers), ``decoded_sha256`` (over the decoded bytes, so equal to that of the text)
    and, unless switched off, the ``ids`` themselves.

    Names of special tokens are ordinary text. Null texts count as empty and have no tokens.
    Repeated rows and null ids pass through, an empty table gives an empty result.
    """
    ranks = docs.sparkSession.sparkContext.broadcast(Path(ranks_file).read_bytes())
    names = ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"] + ["ids"] * keep_ids

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(ranks.value)
        for batch in batches:
            for at in range(0, len(batch), 500):
                part = batch.slice(at, 500)
                rows = []
                for text in part.column(1):
                    ids = encoder.encode(text.as_py() or "")
                    raw = np.array(ids, dtype="<u4")
                    rows.append((len(ids), sha256(raw.tobytes()).hexdigest(),
                                 sha256(encoder.decode(ids)).hexdigest(), raw.view("<i4") if keep_ids else None))
                sizes, digests, decoded, kept = zip(*rows, strict=True)
                columns = [part.column(0), pa.array(sizes, pa.int64()), pa.array(digests), pa.array(decoded)]
                if keep_ids:
                    ends = np.cumsum([0, *sizes], dtype=np.int32)
                    columns.append(pa.ListArray.from_arrays(ends, np.concatenate(kept)))
                yield pa.RecordBatch.from_arrays(columns, names)

    schema = "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string" + ", ids array<int>" * keep_ids
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(encoded, schema)


def encoded_documents(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token counts and digests of the whole ``documents`` table, multilingual vocabulary.

    The vocabulary is ``byte_bpe_multi_50k.tiktoken`` of ``tokenizer_dir``, or of the folder
    that the environment variable ``TOKENIZER_DIR`` names.
    """
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    ranks_file = os.path.join(folder, "byte_bpe_multi_50k.tiktoken")
    return encode_texts(table(spark, data_dir, "documents"), ranks_file, keep_ids=False)
