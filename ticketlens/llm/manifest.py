"""Merkle manifest of a dataset: hashes that prove each document to be the one published.

Every document is a leaf. Runs of three neighbouring nodes are hashed into one, level by level:
first among the documents of a source, in order of their ids, up to the source's subroot, then
among the subroots up to the root. A document's proof is what its runs held besides, from which
anyone who trusts the root can check a copy of that document alone.

The trees are cut into superblocks, subtrees of bounded size. Their tops form smaller trees,
proven first and in the same way. Leaves and the outer nodes that their superblock needs then
meet in one group each, which reduces the subtree, joins the inner and the outer part of the
proofs, and folds every copy's hash up to the root. So a source may hold any share of a table.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from hashlib import sha256

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ticketlens.llm.tables import stored

#: Nodes hashed into one, and levels of a superblock, which thus holds up to 3**8 = 6561 leaves.
RUN = 3
LEVELS = 8

#: Columns of a document that its leaf covers, in this order.
COVERED = ("doc_id", "source", "lang", "n_chars", "text")

_PROVEN = ("tree long, position long, doc_id long, leaf string, before array<string>, after array<string>, "
           "roots array<string>, folded string")


def leaf_hash(*columns: Column) -> Column:
    """Hash of a row's values as lowercase hex: each as its length in bytes, a colon and its text.

    Null is a dash, so that no two different rows are written alike.
    """
    texts = [c.cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def _hash(*texts: str) -> str:
    return sha256("".join(texts).encode()).hexdigest()


def _reduce(nodes: list[str], size: int, levels: int) -> list[list[str]]:
    """All levels of a superblock, up to its only top node; ``size`` is that of the whole tree."""
    found = [nodes]
    while len(found) <= levels and (size > RUN**levels or len(found[-1]) > 1):
        below = found[-1]
        found.append([_hash(*below[at : at + RUN]) for at in range(0, len(below), RUN)])
    return found


def _top(levels: int) -> Callable[[pd.DataFrame], pd.DataFrame]:
    def top(block: pd.DataFrame) -> pd.DataFrame:
        block = block.sort_values("position")
        tree, position, size = (int(block[c].iloc[0]) for c in ("tree", "position", "size"))
        node = _reduce(block["leaf"].tolist(), size, levels)[-1][0]
        return pd.DataFrame({"tree": [tree], "position": [position // RUN**levels],
                             "size": [-(-size // RUN**levels)], "leaf": [node]})

    return top


def _finish(levels: int) -> Callable[[pd.DataFrame, pd.DataFrame], pd.DataFrame]:
    def finish(block: pd.DataFrame, outer: pd.DataFrame) -> pd.DataFrame:
        block = block.sort_values("position")
        inner = _reduce(block["leaf"].tolist(), int(block["size"].iloc[0]), levels)[:-1]
        beside = [[("".join(nodes[at - at % RUN : at]), "".join(nodes[at + 1 : at - at % RUN + RUN]))
                   for at in range(len(nodes))] for nodes in inner]
        further = list(zip(outer["before"].iloc[0], outer["after"].iloc[0]))
        before, after, folded = [], [], []
        for at, node in enumerate(block["presented"]):
            path = [level[at // RUN**height] for height, level in enumerate(beside)] + further
            for left, right in path:
                node = _hash(left, node, right)
            before.append([left for left, _ in path])
            after.append([right for _, right in path])
            folded.append(node)
        return pd.DataFrame({
            "tree": block["tree"], "position": block["position"], "doc_id": block["doc_id"], "leaf": block["leaf"],
            "before": before, "after": after, "roots": [outer["roots"].iloc[0]] * len(block), "folded": folded})

    return finish


def _numbered(rows: DataFrame, tree: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Number the rows of each tree in order, without gathering a tree in one task.

    Adds ``tree`` (a number that grows in the order of the tree's columns), ``position`` from 0 and
    ``size``. Rows are sorted over all tasks and written; only a row per tree and task is counted up.
    """
    keys = [*tree, *order]
    ordered = stored(rows.repartitionByRange(*keys).sortWithinPartitions(*keys)
                     .withColumn("at", F.monotonically_increasing_id()), "manifest")
    part = F.shiftright("at", 33)  # the task that wrote the row
    of_tree = Window.partitionBy(*tree)
    earlier = of_tree.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = ordered.groupBy(*tree, part.alias("part")).agg(F.min("at").alias("first"), F.count("*").alias("n")).select(
        *[F.col(c).alias(f"of_{c}") for c in tree], "part", (F.coalesce(F.sum("n").over(earlier), F.lit(0)) - F.col("first")).alias("shift"),
        F.min("first").over(of_tree).alias("tree"), F.sum("n").over(of_tree).alias("size"))
    same = part == F.col("part")
    for c in tree:
        same &= F.col(c).eqNullSafe(F.col(f"of_{c}"))
    return ordered.join(parts, same).withColumn("position", F.col("at") + F.col("shift"))


def _blocks(nodes: DataFrame, levels: int) -> DataFrame:
    return nodes.withColumn("block", F.expr(f"position div {RUN**levels}"))


def _proven(leaves: DataFrame, outer: DataFrame, levels: int) -> DataFrame:
    """Bring the leaves of every superblock together with the nodes around it."""
    outer = outer.select("tree", F.col("position").alias("block"), "before", "after", "roots")
    return (_blocks(leaves, levels).groupBy("tree", "block").cogroup(outer.groupBy("tree", "block"))
            .applyInPandas(_finish(levels), _PROVEN))


def _outer(leaves: DataFrame, levels: int) -> DataFrame:
    """For every superblock the path from its top to the root of its tree."""
    tops = stored(_blocks(leaves.select("tree", "position", "size", "leaf"), levels).groupBy("tree", "block")
                  .applyInPandas(_top(levels), "tree long, position long, size long, leaf string"), "manifest")
    if (tops.agg(F.max("size")).first()[0] or 1) == 1:
        nothing = F.array().cast("array<string>")
        return tops.select("tree", "position", nothing.alias("before"), nothing.alias("after"), F.array("leaf").alias("roots"))
    nodes = tops.withColumns({"doc_id": F.lit(None).cast("long"), "presented": F.col("leaf")})
    return stored(_proven(nodes, _outer(tops, levels), levels), "manifest")


def manifest(docs: DataFrame, presented: Column | None = None, columns: Sequence[str] = COVERED,
             levels: int = LEVELS) -> DataFrame:
    """Hash a table into one root, prove every document, and check copies against the root.

    ``docs`` needs an integer ``doc_id``, a ``source`` and the covered ``columns``; others are
    ignored. ``presented`` is the :func:`leaf_hash` of the copy to check, by default that of the
    row itself. Returns ``doc_id, leaf, subroot`` (of its source)``, root``, the proof as
    ``before`` and ``after`` (for each level what its run holds left and right of the path),
    ``folded_root`` (what the copy gives with that proof) and ``verified``, whether it is the root.

    Hashes are SHA-256 in lowercase hex. Sources ascend by their bytes, ids by value, null comes
    first in both. Rows that repeat an id each have a leaf, in order of their hashes. The last run
    of a level may be short, down to a single node; a lone leaf is its source's subroot, a lone
    subroot the root. An empty table gives an empty result, without a root.
    """
    leaf = leaf_hash(*[F.col(c) for c in columns])
    rows = docs.select(F.col("source").cast("string").alias("source"), F.col("doc_id").cast("long").alias("doc_id"),
                       leaf.alias("leaf"), (leaf if presented is None else presented).alias("presented"))
    leaves = _numbered(rows, ["source"], ["doc_id", "leaf", "presented"]).select(
        "tree", "position", "size", "doc_id", "leaf", "presented")
    inside = _outer(leaves, levels)

    subroots = inside.where("position = 0").select(F.col("tree").alias("source_tree"), F.col("roots")[0].alias("leaf"))
    sources = _numbered(subroots.withColumn("dataset", F.lit(0)), ["dataset"], ["source_tree"]).withColumns(
        {"doc_id": F.col("source_tree"), "presented": F.col("leaf")})
    above = _proven(sources.select("tree", "position", "size", "doc_id", "leaf", "presented"), _outer(sources, levels), levels)
    above = above.select(F.col("doc_id").alias("tree"), *[F.col(c).alias(f"{c}_above") for c in ("before", "after", "roots")])
    outer = inside.join(above, "tree").select(
        "tree", "position", *[F.concat(c, f"{c}_above").alias(c) for c in ("before", "after", "roots")])
    return _proven(leaves, outer, levels).select(
        "doc_id", "leaf", F.col("roots")[0].alias("subroot"), F.col("roots")[1].alias("root"), "before", "after",
        F.col("folded").alias("folded_root"), (F.col("folded") == F.col("roots")[1]).alias("verified"))


def proof_hash(before: Column, after: Column) -> Column:
    """One hash for a proof: all its nodes, level by level and from left to right."""
    return F.sha2(F.array_join(F.zip_with(before, after, lambda left, right: F.concat(left, right)), ""), 256)
