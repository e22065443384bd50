"""Packing of tokenised documents into fixed-size training windows.

Documents are placed one after another. Each goes to the fill level that leaves the smallest
sum of squared counts of partially filled windows, so no fill level piles up and the gaps that
later documents need stay available. The counts live in one array with an entry per level.
Every Spark task packs the documents it reads; nothing is shuffled.
"""

from __future__ import annotations

import os
from collections import deque
from collections.abc import Iterator
from pathlib import Path
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketlens.llm.hashing import text_bytes
from ticketlens.llm.tables import table
from ticketlens.llm.tokens import word_encoder

WINDOW = 1024
#: The id that ends every document.
END = 0

SCHEMA = ("doc_id long, start long, length long, ids_crc32 long, doc_tokens long, "
          "sequence_id long, offset long")

class Packer:
    """Windows under construction in one task, and the pieces placed so far.

    The latest documents wait in a reserve that holds at least as many ids as all open windows
    lack. At the end the reserve is cut to fill those windows exactly.
    """

    def __init__(self, first_sequence: int = 0, window: int = WINDOW) -> None:
        self.window = window
        self.next_sequence = first_sequence
        self.open: list[list[int]] = [[] for _ in range(window + 1)]
        # cost[level] of taking a window away from a level and of adding one to it; level 0
        # stands for a new window, the last level for a finished one
        self.leave = np.full(window + 1, np.inf)
        self.enter = np.ones(window + 1)
        self.leave[0] = self.enter[window] = 0
        self.gap = 0
        self.reserve: deque[tuple[int, np.ndarray]] = deque()
        self.reserved = 0
        self.pieces: list[tuple] = []

    def _put(self, doc: tuple[int, np.ndarray], start: int, length: int, sequence: int, offset: int) -> None:
        ids = doc[1]
        self.pieces.append((doc[0], start, length, crc32(ids[start : start + length]), len(ids), sequence, offset))

    def _new_window(self) -> int:
        self.next_sequence += 1
        return self.next_sequence - 1

    def _recount(self, level: int) -> None:
        if 0 < level < self.window:
            n = len(self.open[level])
            self.leave[level] = 1 - 2 * n if n else np.inf
            self.enter[level] = 1 + 2 * n

    def _place(self, doc: tuple[int, np.ndarray]) -> None:
        whole, rest = divmod(len(doc[1]), self.window)
        for i in range(whole):
            self._put(doc, i * self.window, self.window, self._new_window(), 0)
        if not rest:
            return
        costs = self.leave[: self.window + 1 - rest] + self.enter[rest:]
        level = len(costs) - 1 - int(np.argmin(costs[::-1]))  # the fullest window among equals
        sequence = self.open[level].pop() if level else self._new_window()
        self._put(doc, whole * self.window, rest, sequence, level)
        self.gap += self.window * (level == 0) - rest
        if level + rest < self.window:
            self.open[level + rest].append(sequence)
        self._recount(level)
        self._recount(level + rest)

    def add(self, doc_id: int, ids: np.ndarray) -> None:
        self.reserve.append((doc_id, ids))
        self.reserved += len(ids)
        while self.reserve and self.reserved - len(self.reserve[0][1]) >= self.gap + self.window:
            doc = self.reserve.popleft()
            self.reserved -= len(doc[1])
            self._place(doc)

    def _spaces(self) -> Iterator[tuple[int, int, int]]:
        """Sequence, offset and room of the spaces that the reserve fills, in order."""
        for level in range(self.window - 1, 0, -1):
            for sequence in self.open[level]:
                yield sequence, level, self.window - level
        left = self.reserved - self.gap
        while left > 0:  # the last ids go to windows whose sizes are powers of two: no padding
            room = self.window if left >= self.window else 1 << (left.bit_length() - 1)
            yield self._new_window(), 0, room
            left -= room

    def finish(self) -> None:
        """Fill every open window from the reserve and place what remains of it."""
        spaces, room = self._spaces(), 0
        for doc in self.reserve:
            start = 0
            while start < len(doc[1]):
                if not room:
                    sequence, offset, room = next(spaces)
                length = min(room, len(doc[1]) - start)
                self._put(doc, start, length, sequence, offset)
                start, offset, room = start + length, offset + length, room - length
        self.reserve.clear()

    def take(self) -> pa.RecordBatch:
        """The pieces placed since the last call."""
        columns = list(zip(*self.pieces, strict=True)) or [[]] * 7
        self.pieces = []
        names = [part.split()[0] for part in SCHEMA.split(", ")]
        return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names)


def pack(docs: DataFrame, ranks_file: str) -> DataFrame:
    """Cut documents into pieces and lay the pieces into sequences of at most 1024 tokens.

    ``docs`` needs an integer ``doc_id`` and a string ``text``; other columns are ignored.
    ``ranks_file`` is the rank file of a byte-level vocabulary, which the driver reads.
    A document's ids are those of its text followed by id 0, so null and empty texts have one.

    Returns a row per piece: ``doc_id``, ``start`` (ids of the document before the piece),
    ``length``, ``ids_crc32`` (of the ids as little-endian 32-bit integers), ``doc_tokens``,
    ``sequence_id`` and ``offset`` (ids of the sequence before the piece). Every id is in one
    piece. Documents of up to 1024 ids stay whole except those that fill the last gaps.
    Sequences hold 1024 ids, or a smaller power of two at the end of a task. Repeated rows are
    packed like any other, a null id stays null, an empty table gives no pieces.
    """
    ranks = docs.sparkSession.sparkContext.broadcast(Path(ranks_file).read_bytes())

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(ranks.value)
        end = np.array([END], dtype="<u4")
        packer = Packer(TaskContext.get().partitionId() << 40)
        for batch in batches:
            encoded = encoder.encode(list(text_bytes(batch.column(1))))
            for doc_id, ids in zip(batch.column(0).to_pylist(), encoded, strict=True):
                packer.add(doc_id, np.concatenate([ids, end]))
            yield packer.take()
        packer.finish()
        yield packer.take()

    columns = [F.col("doc_id").cast("long"), F.col("text").cast("string")]
    return docs.select(columns).mapInArrow(packed, SCHEMA)


def packed_documents(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Training sequences of the whole ``documents`` table.

    The vocabulary is ``byte_bpe_50k.tiktoken`` of ``tokenizer_dir``, or of the folder that the
    environment variable ``TOKENIZER_DIR`` names.
    """
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return pack(table(spark, data_dir, "documents"), os.path.join(folder, "byte_bpe_50k.tiktoken"))
