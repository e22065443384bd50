"""Near-duplicate documents through bottom-k sketches of their word shingles.

One hash function orders all shingles; a document's sketch is its ``SKETCH`` smallest hashes.
Inverted lists of the retained values generate candidate pairs, an estimate from the sketch of
the pair's union filters them, and the exact similarity of the full shingle sets decides.

Each document is listed only under its rarest retained values. Two documents that reach the
similarity share many retained values, so they must meet under one of the rarest; a passage
found in thousands of otherwise different documents therefore creates no candidates. Documents
with equal shingle sets are folded into one before any of this.

Values that many different texts retain (a template with thousands of edited copies) do not
expand into pairs. All documents of such a group are compared with a few representatives, which
ties most of them together. Only the documents left over still meet the whole group, in blocks of
bounded size, so the work grows with the number of copies and no link is missed.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from hashlib import blake2b

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ticketlens.llm.bloom import KEY_BITS, filter_words, holds
from ticketlens.llm.components import connected_components
from ticketlens.llm.hashing import shingle_hashes, text_bytes, word_hashes
from ticketlens.llm.tables import stored, table

#: Words per shingle, and the similarity in percent from which documents are linked.
SHINGLE_WORDS = 5
SIMILAR_PERCENT = 75
#: Hashes kept per document. Pairs at the similarity share at least SHARED of them but for one
#: in two million; sets of up to EXACT_SIZE hashes are compared without any error.
SKETCH = 64
SHARED = 30
EXACT_SIZE = SKETCH * SIMILAR_PERCENT // 100
#: Lists of up to LIST_PAIRS documents expand into pairs; longer ones are compared in blocks
#: that hold about BLOCK_DOCS documents or BLOCK_SHINGLES hashes.
LIST_PAIRS = 32
BLOCK_DOCS = 1000
BLOCK_SHINGLES = 500_000
#: Representatives of a crowded group.
REPRESENTATIVES = 32

#: Most 64-bit words of the filter that picks texts for the exact comparison: 8 MB.
MOST_FILTER_WORDS = 1 << 20

_COLUMNS = 4096


def _shingle_set(data: np.ndarray) -> np.ndarray:
    return np.unique(shingle_hashes(word_hashes(data)[0], SHINGLE_WORDS))


def _sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes, keys, kept = [], [], []
        for data in text_bytes(batch.column(1)):
            full = _shingle_set(data)
            sizes.append(len(full))
            keys.append(blake2b(full.tobytes(), digest_size=16).digest())
            kept.append(full[:SKETCH])
        ends = np.cumsum([0, *map(len, kept)], dtype=np.int32)
        values = np.concatenate(kept) if kept else np.empty(0, dtype=np.int64)
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(sizes, pa.int64()), pa.array(keys, pa.binary()),
             pa.ListArray.from_arrays(ends, values)], ["doc_id", "n_shingles", "set_key", "sketch"])


def _full_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        first, kept = 0, []
        for row, data in enumerate(text_bytes(batch.column(1)), start=1):
            kept.append(_shingle_set(data))
            if row == batch.num_rows or sum(map(len, kept)) >= BLOCK_SHINGLES:
                ends = np.cumsum([0, *map(len, kept)], dtype=np.int32)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, row - first), pa.ListArray.from_arrays(ends, np.concatenate(kept))],
                    ["doc_id", "shingles"])
                first, kept = row, []


def _rare_postings(distinct: DataFrame) -> DataFrame:
    """List each document under the rarest of its retained values that others retain too."""
    postings = distinct.select("doc_id", F.size("sketch").alias("kept"), F.explode("sketch").alias("value"))
    common = postings.groupBy("value").agg(F.count("*").alias("listed")).where("listed > 1")
    exact = F.ceil(F.col("kept") * SIMILAR_PERCENT / 100)
    needed = F.when(F.col("kept") <= EXACT_SIZE, exact).otherwise(F.floor(F.col("kept") * SHARED / SKETCH))
    return (postings.join(common, "value").groupBy("doc_id", "kept")
            .agg(F.sort_array(F.collect_list(F.struct("listed", "value"))).alias("shared"))
            # values that no other document retains are rarer still and use up places
            .withColumn("places", (F.size("shared") - needed + 1).cast("int"))
            .where("places > 0")
            .select("doc_id", F.explode(F.slice("shared", 1, F.col("places"))).alias("entry"))
            .select("doc_id", "entry.value", "entry.listed"))


def _candidate_pairs(postings: DataFrame, distinct: DataFrame) -> DataFrame:
    """Pairs from short lists whose union sketch does not rule the similarity out."""
    lists = postings.groupBy("value").agg(F.sort_array(F.collect_set("doc_id")).alias("ids")).where("size(ids) > 1")
    pairs = (lists.select(F.explode(F.expr(
        "flatten(transform(ids, (b, i) -> transform(slice(ids, 1, i), a -> struct(a, b))))")).alias("pair"))
        .select("pair.a", "pair.b").distinct())
    left = distinct.select(F.col("doc_id").alias("a"), F.col("sketch").alias("sketch_a"))
    right = distinct.select(F.col("doc_id").alias("b"), F.col("sketch").alias("sketch_b"))
    union = F.slice(F.sort_array(F.array_union("sketch_a", "sketch_b")), 1, SKETCH)
    both = F.array_intersect(F.array_intersect("sketch_a", "sketch_b"), union)
    return (pairs.join(left, "a").join(right, "b")
            .where(F.size(both) * SKETCH >= F.size(union) * SHARED).select("a", "b"))


def _linked(left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
    """Which sets of two lists reach the similarity, as a matrix of booleans."""
    values, column, found = np.unique(np.concatenate([*left, *right]), return_inverse=True, return_counts=True)
    sizes = np.array([len(x) for x in (*left, *right)])
    row = np.repeat(np.arange(len(sizes)), sizes)
    shared = found[column] > 1
    place = (np.cumsum(found > 1) - 1)[column[shared]]
    row = row[shared]
    order = np.argsort(place, kind="stable")
    place, row = place[order], row[order]
    common = np.zeros((len(left), len(right)), dtype=np.float32)
    for at in range(0, int(place[-1]) + 1 if len(place) else 0, _COLUMNS):
        span = slice(*np.searchsorted(place, [at, at + _COLUMNS]))
        has = np.zeros((len(sizes), _COLUMNS), dtype=np.float32)
        has[row[span], place[span] - at] = 1
        common += has[: len(left)] @ has[len(left) :].T
    union = sizes[: len(left), None] + sizes[None, len(left) :] - common
    return 100 * common >= SIMILAR_PERCENT * union


def _tied(left: np.ndarray, right: np.ndarray, linked: np.ndarray) -> pd.DataFrame:
    """Links between two blocks, each document tied to the smallest id it reaches in them."""
    up, down = left.copy(), right.copy()
    far = np.iinfo(np.int64).max
    while True:
        new_up = np.minimum(up, np.where(linked, down[None, :], far).min(axis=1))
        new_down = np.minimum(down, np.where(linked, new_up[:, None], far).min(axis=0))
        if (new_up == up).all() and (new_down == down).all():
            break
        up, down = new_up, new_down
    return pd.DataFrame({"a": np.concatenate([left, right]), "b": np.concatenate([up, down])})


def _each(left: np.ndarray, right: np.ndarray, linked: np.ndarray) -> pd.DataFrame:
    """Every link between two blocks."""
    first, second = np.nonzero(linked)
    return pd.DataFrame({"a": left[first], "b": right[second]})


def _compare(left: DataFrame, right: DataFrame, found: Callable[[np.ndarray, np.ndarray, np.ndarray], pd.DataFrame]) -> DataFrame:
    """Links between two sides of every group, two bounded blocks at a time.

    Both sides have ``group``, ``doc_id`` and ``shingles``. Returns ``group, a, b``.
    """
    def blocks(side: DataFrame, name: str) -> DataFrame:
        return side.groupBy("group").agg(F.greatest(F.ceil(F.count("*") / BLOCK_DOCS), F.ceil(
            F.sum(F.size("shingles")) / BLOCK_SHINGLES), F.lit(1)).cast("int").alias(name))

    sizes = stored(blocks(left, "left_blocks").join(blocks(right, "right_blocks"), "group"), "near_duplicates")

    def dealt(side: DataFrame, own: str, other: str) -> DataFrame:
        return (side.join(sizes, "group").withColumn(own, F.pmod(F.xxhash64("doc_id"), f"{own}_blocks").cast("int"))
                .withColumn(other, F.explode(F.expr(f"sequence(0, {other}_blocks - 1)")))
                .select("group", "left", "right", F.lit(own).alias("side"), "doc_id", "shingles"))

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        a, b = (rows[rows["side"] == side] for side in ("left", "right"))
        if a.empty or b.empty:
            return pd.DataFrame({"group": [], "a": [], "b": []}, dtype="int64")
        links = found(a["doc_id"].to_numpy(), b["doc_id"].to_numpy(), _linked(list(a["shingles"]), list(b["shingles"])))
        links = links[links["a"] != links["b"]].drop_duplicates()
        return links.assign(group=a["group"].iloc[0])[["group", "a", "b"]]

    return (dealt(left, "left", "right").unionAll(dealt(right, "right", "left")).groupBy("group", "left", "right")
            .applyInPandas(compare, "group long, a long, b long"))


def _group_links(groups: DataFrame, sets: DataFrame) -> DataFrame:
    """Links that connect all that is alike within groups of any size.

    The hub is the representative with most links. What it reaches, directly or through another
    representative, hangs together and needs no more comparisons among itself.
    """
    members = groups.join(sets, "doc_id").select("group", "doc_id", "shingles")
    order = Window.partitionBy("group").orderBy(F.xxhash64("doc_id"))
    chosen = stored(groups.withColumn("place", F.row_number().over(order)).where(F.col("place") <= REPRESENTATIVES)
                    .select("group", "doc_id"), "near_duplicates")
    direct = stored(_compare(members, chosen.join(sets, "doc_id"), _each), "near_duplicates")
    hubs = direct.groupBy("group", "b").agg(F.count("*").alias("n")).groupBy("group").agg(
        F.max_by("b", F.struct("n", "b")).alias("hub"))
    near = direct.join(hubs, "group").where("b = hub").select("group", F.col("a").alias("b")).unionAll(
        hubs.select("group", F.col("hub").alias("b")))
    together = direct.join(near, ["group", "b"]).select("group", F.col("a").alias("doc_id")).unionAll(
        near.select("group", F.col("b").alias("doc_id"))).distinct()
    left_over = stored(groups.join(together, ["group", "doc_id"], "left_anti"), "near_duplicates")
    rest = _compare(left_over.join(sets, "doc_id").select("group", "doc_id", "shingles"), members, _tied)
    return direct.unionAll(rest).select("a", "b")


def _only(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """The documents with a wanted id; a Bloom filter of bounded size spares most others the shuffle."""
    wanted = stored(wanted, "near_duplicates")
    words = min(max(wanted.count() * KEY_BITS // 64, 1), MOST_FILTER_WORDS)
    bits = stored(filter_words(wanted.select(F.col("doc_id").alias("key")), 0, words), "near_duplicates")
    return docs.where(holds(bits, words, F.col("doc_id"))).join(wanted, "doc_id", "left_semi")


def near_duplicates(docs: DataFrame) -> DataFrame:
    """Group documents that share three quarters of their five-word shingles, directly or in chains.

    ``docs`` needs an integer ``doc_id`` and a string ``text``; other columns are ignored. The
    result has a row per input row: ``doc_id``, ``n_shingles`` (size of its shingle set),
    ``component_id`` (the smallest ``doc_id`` reachable through links, itself included) and
    ``kept`` (whether it is that document).

    Texts of one to four words form a single shingle. Null, empty and blank texts have no
    shingle and link with nothing. Rows that repeat an id are one document with several texts,
    linked if any of them is. Rows with a null id link with nothing and are kept, with a null
    component. An empty table gives an empty result.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    sketches = stored(docs.mapInArrow(
        _sketches, "doc_id long, n_shingles long, set_key binary, sketch array<long>"), "near_duplicates")
    worded = sketches.where("n_shingles > 0 and doc_id is not null")
    first = worded.groupBy("set_key").agg(F.min("doc_id").alias("first_id"), F.count("*").alias("copies"))
    distinct = stored(worded.join(first.withColumnRenamed("first_id", "doc_id"), ["set_key", "doc_id"])
                      .select("doc_id", "sketch").dropDuplicates(["doc_id", "sketch"]), "near_duplicates")
    postings = stored(_rare_postings(distinct), "near_duplicates")
    listed = postings.groupBy("value").agg(F.count("*").alias("here"), F.min("doc_id").alias("low"))
    long_lists = listed.where(F.col("here") > LIST_PAIRS).select("value", "low")
    short_lists = postings.join(listed.where(F.col("here").between(2, LIST_PAIRS)).select("value"), "value", "left_semi")
    pairs = stored(_candidate_pairs(short_lists, distinct), "near_duplicates")

    crowded = postings.join(long_lists, "value").select(F.col("doc_id").alias("a"), F.col("low").alias("b")).distinct()
    crowded = stored(crowded, "near_duplicates")
    tied = connected_components(crowded)
    groups = tied.select(F.col("node").alias("doc_id"), F.col("component").alias("group")).unionAll(
        tied.select(F.col("component").alias("doc_id"), F.col("component").alias("group")).distinct())

    wanted = pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).unionAll(groups.select("doc_id")).distinct()
    sets = stored(_only(docs, wanted).mapInArrow(
        _full_sets, "doc_id long, shingles array<long>"), "near_duplicates")
    left = sets.select(F.col("doc_id").alias("a"), F.col("shingles").alias("set_a"))
    right = sets.select(F.col("doc_id").alias("b"), F.col("shingles").alias("set_b"))
    common = F.size(F.array_intersect("set_a", "set_b"))
    union = F.size("set_a") + F.size("set_b") - common
    exact = pairs.join(left, "a").join(right, "b").where(common * 100 >= union * SIMILAR_PERCENT).select("a", "b")
    components = connected_components(exact.unionAll(_group_links(groups, sets)))

    merged = (first.join(components, F.col("first_id") == F.col("node"), "left")
              .where("copies > 1 or component is not null")
              .select("set_key", F.coalesce("component", "first_id").alias("component")))
    component = F.coalesce("component", "doc_id")
    return (sketches.drop("sketch").join(merged, "set_key", "left")
            .select("doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), component).alias("component_id"),
                    F.coalesce(F.col("doc_id") == component, F.lit(True)).alias("kept")))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of the whole ``documents`` table."""
    return near_duplicates(table(spark, data_dir, "documents"))


def keep_one_of_each(docs: DataFrame) -> DataFrame:
    """The documents without those whose group holds a smaller id, all columns kept.

    Rows with a null id and texts without a word stay, as do all rows of an id that is kept. An empty
    table gives an empty result.
    """
    dropped = near_duplicates(docs).where("not kept").select("doc_id").distinct()
    return docs.join(dropped, "doc_id", "left_anti").select(*docs.columns)
