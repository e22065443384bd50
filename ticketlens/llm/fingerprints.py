"""Document fingerprints that stay comparable between texts of very different length.

A fingerprint keeps the hash of every 12-byte window that falls below a fixed fraction of the
hash range, and at least the smallest few hashes, so that short texts have one of their own too.
Its size grows with the text, two fingerprints can be merged into the fingerprint of both texts
together, and the share of one that lies in another estimates how much of the shorter text the
longer one contains.
"""

from __future__ import annotations

from base64 import b64decode, b64encode
from collections.abc import Iterable, Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ticketlens.llm.hashing import BLOCK, mix, powers
from ticketlens.llm.tables import table

#: Bytes per window, the share of windows whose hash is kept (one in KEPT_ONE_IN, a power of
#: two), and the number of smallest hashes kept in any case.
WIDTH = 12
KEPT_ONE_IN = 16
FEWEST = 32

#: Bytes stored per kept hash.
_STORED = 6
_LIMIT = np.uint64(2 ** (8 * _STORED) // KEPT_ONE_IN)
_CODES = mix(np.arange(1, 257, dtype=np.uint64))


def _window_hashes(data: np.ndarray) -> np.ndarray:
    width = min(WIDTH, len(data))
    up, down = powers(len(data))
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(_CODES[data] * up[: len(data)], dtype=np.uint64)])
    return mix((sums[width:] - sums[:-width]) * down[: len(data) - width + 1])


def _smallest(hashes: np.ndarray) -> np.ndarray:
    """Those of a text's hashes that its fingerprint keeps, sorted and each once."""
    below = np.unique(hashes[hashes < _LIMIT])
    return below if len(below) >= FEWEST else np.unique(hashes)[:FEWEST]


def kept_hashes(text: str) -> np.ndarray:
    """The sorted hashes that form the fingerprint of a text, each below 2**48."""
    data = np.frombuffer(text.encode("utf-8", "replace"), dtype=np.uint8)
    found = [np.empty(0, dtype=np.uint64)]
    for at in range(0, max(len(data) - WIDTH, 0) + 1 if len(data) else 0, BLOCK):
        found.append(_smallest(_window_hashes(data[at : at + BLOCK + WIDTH - 1]) >> np.uint64(64 - 8 * _STORED)))
    return found[-1] if len(found) <= 2 else _smallest(np.concatenate(found))


def to_string(hashes: np.ndarray) -> str:
    return b64encode(hashes.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :_STORED].tobytes()).decode()


def from_string(fingerprint: str) -> np.ndarray:
    stored = np.frombuffer(b64decode(fingerprint), dtype=np.uint8).reshape(-1, _STORED)
    return np.pad(stored, ((0, 0), (0, 8 - _STORED))).view("<u8").ravel()


def merged(fingerprints: Iterable[str]) -> str:
    """The fingerprint of several texts taken together."""
    return to_string(_smallest(np.concatenate([np.empty(0, np.uint64), *map(from_string, fingerprints)])))


def _complete_below(hashes: np.ndarray) -> int:
    """The bound under which a fingerprint holds every hash of its text."""
    return 2 ** (8 * _STORED) if len(hashes) < FEWEST else max(int(_LIMIT), int(hashes[-1]) + 1)


def containment(a: np.ndarray, b: np.ndarray) -> float:
    """Share of the smaller fingerprint that the other one holds; 1 if both are empty.

    Only the range in which both are complete counts. If one has no hash there, the share is 0.
    """
    if not len(a) or not len(b):
        return float(len(a) == len(b))
    bound = np.uint64(min(_complete_below(a), _complete_below(b)))
    a, b = a[: np.searchsorted(a, bound)], b[: np.searchsorted(b, bound)]
    return len(np.intersect1d(a, b, assume_unique=True)) / max(1, min(len(a), len(b)))


def _in_order(docs: DataFrame) -> DataFrame:
    """Deal documents out by descending id, each part followed by the first rows of the next part.

    The part after the last one is the first. Only the rows at the edges of the parts, one for
    each shuffle partition, are sent twice.
    """
    spark = docs.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    edges = docs.stat.approxQuantile("doc_id", [i / parts for i in range(1, parts)], 1 / (4 * parts)) if parts > 1 else []
    edges = sorted({int(edge) for edge in edges})
    steps = [1 << i for i in reversed(range(len(edges).bit_length()))] or [1]
    splits = F.lit(edges) if edges else F.array().cast("array<long>")
    # binary search: how many edges are at or below the id
    part = F.aggregate(F.lit(steps), F.lit(0), lambda at, step: F.when(
        F.get(splits, at + step - 1) <= F.col("doc_id"), at + step).otherwise(at))
    first = docs.select(part.alias("part"), "doc_id").groupBy("part").agg(F.max("doc_id").alias("first_id"))
    above = Window.orderBy("part")  # a row for each part
    first = first.select("part", "first_id", F.coalesce(
        F.lead("part").over(above), F.first("part").over(above)).alias("part_before"))
    rows = docs.withColumn("part", part).join(F.broadcast(first), "part")
    places = F.when(F.col("doc_id").eqNullSafe(F.col("first_id")), F.array(
        F.struct("part", F.lit(False).alias("again")), F.struct(F.col("part_before").alias("part"), F.lit(True).alias("again"))))
    places = F.coalesce(places, F.array(F.struct("part", F.lit(False).alias("again"))))
    return (rows.select(F.explode(places).alias("place"), "doc_id", "text")
            .select("place.part", "place.again", "doc_id", "text")
            .repartitionById(parts, "part")
            .sortWithinPartitions("part", "again", F.desc_nulls_last("doc_id"), "text"))


def _compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    before = None
    for batch in batches:
        rows = []
        for part, again, doc_id, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            own = to_string(found := kept_hashes(text))
            if before is not None and before[0] == part:
                _, last_id, last_text, last_found, last_own = before
                cut = len(last_text) // 3
                edited = last_text[: len(last_text) - cut] + text[:cut]
                edited_found = kept_hashes(edited)
                rows.append((last_id, len(last_text), sha256(edited.encode("utf-8", "replace")).hexdigest(), last_own,
                             to_string(edited_found), containment(last_found, edited_found), containment(last_found, found)))
            before = None if again else (part, doc_id, text, found, own)
        if rows:
            yield pa.RecordBatch.from_pylist([dict(zip(_SCHEMA.names, row, strict=True)) for row in rows], _SCHEMA)


_SCHEMA = pa.schema([
    ("doc_id", pa.int64()), ("n_chars", pa.int64()), ("edited_sha256", pa.string()), ("fingerprint", pa.string()),
    ("edited_fingerprint", pa.string()), ("near_edited", pa.float64()), ("near_next", pa.float64())])


def fingerprint_texts(docs: DataFrame) -> DataFrame:
    """Fingerprint whole texts and measure how well the fingerprints recognise an edited text.

    The edited text of a document has its last third replaced by the beginning of the next
    document in descending order of ``doc_id``; the document after the last is the first.

    ``docs`` needs an integer ``doc_id`` and a string ``text``; other columns are ignored.
    Returns a row per input row: ``doc_id``, ``n_chars``, ``edited_sha256``, ``fingerprint``,
    ``edited_fingerprint``, ``near_edited`` and ``near_next`` (containment of the document's
    fingerprint and that of its edited text, or of the next document).

    Null texts count as empty. Rows without an id come last, rows with equal ids follow each
    other by text. Only empty texts have an empty fingerprint; two of those count as alike. A
    single row is its own next document; an empty table gives an empty result.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"),
                       F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    return _in_order(docs).mapInArrow(
        _compared, "doc_id long, n_chars long, edited_sha256 string, fingerprint string, "
                   "edited_fingerprint string, near_edited double, near_next double")


def fingerprinted_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of the whole ``documents`` table."""
    return fingerprint_texts(table(spark, data_dir, "documents"))
