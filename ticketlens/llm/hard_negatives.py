"""Hard negatives for contrastive training: rows of other labels that score almost like a positive.

Every positive of an anchor asks for the best negatives at or a little below its own score, so
the windows of an anchor's positives overlap. The positives' scores are the windows' upper
limits. They cut the scores into disjoint slots, and one pass over all rows keeps the best few
negatives of each slot. The window of a positive is then read off by merging its slot with those
below it, in falling order.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ticketlens.llm.tables import stored
from ticketlens.llm.vectors import ROWS, finite, matrix, meet

#: Positives of an anchor, and negatives for each of them.
POSITIVES = 5
NEGATIVES = 5
#: A negative scores at least this percentage of its positive, and at most as much.
LEAST_PERCENT = 80
#: Components are rounded down to steps of 1 / STEPS, which makes scores whole and ties real.
STEPS = 256

#: Anchors scored at once, and parts into which all rows, and those of a label, are split at least.
_AT_ONCE = 128
_PARTS = 32
_LABEL_PARTS = 8


def _scores(rows: pa.Table, anchors: pa.Table) -> Iterator[tuple[int, np.ndarray]]:
    """For every anchor its place and its inner product with all rows, as exact integers."""
    size = max((np.diff(c.offsets).max(initial=0) for t in (rows, anchors) for c in t["vector"].chunks), default=0)
    left, right = (np.floor(STEPS * matrix(t["vector"], size)) for t in (rows, anchors))
    if np.abs(left).max(initial=0) * np.abs(right).max(initial=0) * size >= 2**53:  # doubles would round
        left, right = left.astype(np.int64), right.astype(np.int64)
    for start in range(0, len(right), _AT_ONCE):
        for place, row in enumerate(right[start : start + _AT_ONCE] @ left.T, start):
            yield place, row.astype(np.int64)


def _highest(scores: np.ndarray, ids: np.ndarray, among: np.ndarray, k: int) -> np.ndarray:
    """Those ``k`` of the places ``among`` with the highest scores, ties by smaller id."""
    if len(among) > 4 * k:
        limit = np.partition(scores[among], len(among) - k)[len(among) - k]
        among = among[scores[among] >= limit]
    return among[np.lexsort((ids[among], -scores[among]))[:k]]


def _table(names: list[str], parts: list[tuple]) -> pa.Table:
    """Rows from parts that hold an anchor's id, a slot, and arrays of ids and scores."""
    sizes = [len(p[2]) for p in parts]
    columns = [np.repeat(np.array([p[i] for p in parts], np.int64), sizes) for i in (0, 1)]
    columns += [np.concatenate([np.empty(0, np.int64), *[p[i] for p in parts]]) for i in (2, 3)]
    return pa.table(dict(zip(names, columns)))


def _find_positives(k: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    def find(rows: pa.Table, anchors: pa.Table) -> pa.Table:
        ids, anchor_ids = rows["vec_id"].to_numpy(), anchors["query_id"].to_numpy()
        parts = []
        for place, scores in _scores(rows, anchors):
            best = _highest(scores, ids, np.flatnonzero(ids != anchor_ids[place]), k)
            parts.append((anchor_ids[place], 0, ids[best], scores[best]))
        return _table(["query_id", "slot", "vec_id", "score"], parts)

    return find


def _fill_slots(k: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    def fill(rows: pa.Table, anchors: pa.Table) -> pa.Table:
        ids, labels = rows["vec_id"].to_numpy(), rows["label"].to_numpy()
        anchor_ids, own = anchors["query_id"].to_numpy(), anchors["own_label"].to_numpy()
        limits = anchors["limits"].to_pylist()  # falling
        parts = []
        for place, scores in _scores(rows, anchors):
            falling = np.array(limits[place])
            wanted = np.flatnonzero((scores <= falling[0]) & (100 * scores >= LEAST_PERCENT * falling[-1])
                                    & (labels != own[place]) & (ids != anchor_ids[place]))
            slots = len(falling) - 1 - np.searchsorted(falling[::-1], scores[wanted])
            # what lies too far below its slot's limit is in no window
            near = 100 * scores[wanted] >= LEAST_PERCENT * falling[slots]
            wanted, slots = wanted[near], slots[near]
            for slot in np.unique(slots):
                best = _highest(scores, ids, wanted[slots == slot], k)
                parts.append((anchor_ids[place], slot, ids[best], scores[best]))
        return _table(["query_id", "slot", "vec_id", "score"], parts)

    return fill


def _best(found: DataFrame, k: int) -> DataFrame:
    """The ``k`` best rows of every anchor and slot."""
    falling = Window.partitionBy("query_id", "slot").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("place", F.row_number().over(falling)).where(F.col("place") <= k)


def hard_negatives(rows: DataFrame, is_anchor: Column, vector: str = "embedding", positives: int = POSITIVES,
                   negatives: int = NEGATIVES) -> DataFrame:
    """Find for each anchor its best positives, and for each of those its best hard negatives.

    ``rows`` needs integers ``vec_id`` and ``label`` and an array of numbers; other columns are
    ignored. ``is_anchor`` marks the anchors among the rows. The score of two rows is the inner
    product of their vectors in steps of 1 / STEPS. Positives are the ``positives`` other rows of
    the anchor's label that score highest; negatives are the highest rows of other labels among
    those that score from LEAST_PERCENT to 100 percent of the positive. Ties go to the smaller id.

    Returns ``anchor_id, positive_id, rank`` (from 1)``, negative_id, positive_score,
    negative_score``. Positives without such negatives, and anchors without positives, have no row.

    Rows with a null id or label, or a vector that is null or holds anything but finite numbers,
    take no part. Shorter vectors are taken to end in zeros. Rows that repeat an id count one by
    one, but never for an anchor of that id; of anchors that repeat an id the smallest counts.
    Scores must fit 64 bits, as they do for components up to a million. An empty table gives
    an empty result.
    """
    kind = "float" if dict(rows.dtypes)[vector] == "array<float>" else "double"
    marked = rows.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("long").alias("label"),
                         F.col(vector).cast(f"array<{kind}>").alias("vector"), is_anchor.alias("is_anchor"))
    marked = marked.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & finite(F.col("vector")))
    vectors = marked.select("vec_id", "label", "vector")
    anchors = (marked.where("is_anchor").groupBy(F.col("vec_id").alias("query_id"))
               .agg(F.min(F.struct("label", "vector")).alias("row")).select("query_id", "row.*"))
    schema = "query_id long, slot long, vec_id long, score long"

    alike = _best(meet(vectors, anchors, "label", _find_positives(positives), schema, _LABEL_PARTS), positives)
    chosen = stored(alike.groupBy("query_id").agg(F.sort_array(F.collect_list(
        F.struct("place", F.col("vec_id").alias("id"), "score"))).alias("positives")), "hard_negatives")
    limited = anchors.join(chosen, "query_id").select(
        "query_id", F.col("label").alias("own_label"), "vector", F.col("positives.score").alias("limits"))
    parts = max(_PARTS, -(-vectors.count() // ROWS))
    unlike = _best(meet(vectors.withColumn("part", F.pmod(F.xxhash64("vec_id"), F.lit(parts))),
                        limited.withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(parts - 1).cast("long")))),
                        "part", _fill_slots(negatives), schema), negatives)
    slots = unlike.groupBy("query_id").agg(F.sort_array(F.collect_list(
        F.struct((-F.col("score")).alias("below"), F.col("vec_id").alias("id"), "slot"))).alias("found"))

    def window(positive: Column, place: Column) -> Column:
        """From the positive's slot downwards, the best negatives that are near enough."""
        return F.slice(F.filter("found", lambda x: (x["slot"] >= place) & (
            -100 * x["below"] >= LEAST_PERCENT * positive["score"])), 1, negatives)

    answers = F.transform("positives", lambda positive, place: F.struct(
        positive["id"].alias("positive_id"), positive["score"].alias("positive_score"), window(positive, place).alias("window")))
    return (chosen.join(slots, "query_id").select(F.col("query_id").alias("anchor_id"), F.inline(answers))
            .select("anchor_id", "positive_id", "positive_score", F.posexplode("window").alias("at", "negative"))
            .select("anchor_id", "positive_id", (F.col("at") + 1).cast("int").alias("rank"),
                    F.col("negative.id").alias("negative_id"), "positive_score",
                    (-F.col("negative.below")).alias("negative_score")))
