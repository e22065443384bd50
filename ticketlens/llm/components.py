"""Connected components of a link table, computed with joins and grouped minima."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticketlens.llm.tables import stored


def _hang_larger(links: DataFrame) -> DataFrame:
    """Hang every larger neighbour of a node onto the smallest id of its neighbourhood."""
    both = links.unionAll(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    low = both.groupBy("a").agg(F.least("a", F.min("b")).alias("low"))
    return both.where("b > a").join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))


def _hang_smaller(links: DataFrame) -> DataFrame:
    """Hang a node and its smaller neighbours onto the smallest of them; links run down."""
    low = links.groupBy("a").agg(F.min("b").alias("low"))
    moved = links.join(low, "a").where("b > low").select(F.col("b").alias("a"), F.col("low").alias("b"))
    return moved.unionAll(low.select("a", F.col("low").alias("b"))).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """Give every linked node the smallest id it can reach.

    ``links`` has two integer columns ``a`` and ``b``; direction, repeats and loops do not
    matter, rows with a null are ignored. Returns ``node`` and ``component`` for all nodes but
    the smallest of each component; an empty table gives an empty result. The number of rounds
    grows with the logarithm of the longest chain, and each round is one stored table.
    """
    links = stored(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                   .distinct(), "components")
    before = None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before or state[0] == 0:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
        before = state
        links = stored(_hang_smaller(_hang_larger(links)), "components")
