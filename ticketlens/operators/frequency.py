"""Frequency operators: counts per key, top-k, top-n per group and restriction to top keys.

All rankings count first and rank afterwards, so windows and sorts only ever see the small
grouped result, never the raw rows. Grouped counts use Spark's partial aggregation: each task
combines its rows before the shuffle, which also absorbs hot keys (one code or plate holding
a large share of the rows costs one row per task in the exchange).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _cols(keys) -> list[Column]:
    if isinstance(keys, (str, Column)):
        keys = [keys]
    return [F.col(k) if isinstance(k, str) else k for k in keys]


def frequencies(df: DataFrame, keys, name: str = "n") -> DataFrame:
    """Rows per key (``count(*)``); a NULL key is a group of its own."""
    return df.groupBy(*_cols(keys)).agg(F.count(F.lit(1)).alias(name))


def non_null_frequencies(df: DataFrame, key: str, name: str = "n_non_null") -> DataFrame:
    """Non-NULL values per key group (``count(key)``): the NULL group shows 0."""
    return df.groupBy(key).agg(F.count(F.col(key)).alias(name))


def top_k(df: DataFrame, key: str, k: int, name: str = "n") -> DataFrame:
    """The ``k`` keys with the most rows, ties broken by key ascending with NULL last.

    Exactly ``k`` rows come back when there are at least ``k`` groups. The sort and limit
    plan as a single top-k (``TakeOrderedAndProject``), never a full sort.
    """
    counts = frequencies(df, key, name)
    return counts.orderBy(F.desc(name), F.asc_nulls_last(key)).limit(k)


def top_keys(df: DataFrame, key: str, k: int, exclude: Sequence = ()) -> DataFrame:
    """The ``k`` most frequent non-NULL values of ``key`` (ties: smaller value), one column.

    The result has at most ``k`` rows by construction, so it is safe to broadcast.
    """
    c = F.col(key)
    cond = c.isNotNull()
    if exclude:
        cond = cond & ~c.isin(*exclude)
    return top_k(df.where(cond), key, k).select(key)


def restrict_to_top_keys(df: DataFrame, key: str, k: int, exclude: Sequence = ()) -> DataFrame:
    """Rows of ``df`` whose ``key`` is among its ``k`` most frequent non-NULL values.

    The top keys are found from ``df`` itself and applied with a broadcast left-semi join;
    the broadcast side is bounded by ``k`` rows whatever the data size. ``df`` is read twice:
    once, pruned to ``key``, for the top keys and once for the rows. When only counts of the
    kept rows are needed, count first and use :func:`restrict_counts_to_top_keys`, which
    reads once.
    """
    kept = df.join(F.broadcast(top_keys(df, key, k, exclude)), on=key, how="left_semi")
    return kept.select(*df.columns)


def restrict_counts_to_top_keys(counts: DataFrame, key: str, k: int, by: str = "n") -> DataFrame:
    """Rows of a grouped table whose ``key`` is among the ``k`` keys with the largest total
    ``by`` (ties: smaller key).

    The counts are grouped finer than ``key`` (for example per precinct and code). Each row
    gets its key's total from a window partitioned by key, and the keys are ranked by total
    with a dense rank; a key's rows share one rank, so ranks up to ``k`` are the top keys.
    Both windows run over the grouped table, never over tickets, and the rank limit is pushed
    below the ranking's exchange, so only candidate rows gather for it. Unlike a join with
    the top keys, nothing here lets the optimizer send the tickets through a second scan.
    ``counts`` must not hold a NULL ``key``: filter the rows before counting.
    """
    with_total = counts.withColumn("__total", F.sum(by).over(Window.partitionBy(key)))
    key_rank = F.dense_rank().over(Window.orderBy(F.desc("__total"), F.asc(key)))
    ranked = with_total.withColumn("__key_rank", key_rank)
    return ranked.where(F.col("__key_rank") <= k).drop("__total", "__key_rank")


def rank_within(counts: DataFrame, group, by: str = "n", name: str = "rnk") -> DataFrame:
    """Dense rank of ``by`` descending within ``group``: ties share a rank, no gaps."""
    w = Window.partitionBy(*_cols(group)).orderBy(F.desc(by))
    return counts.withColumn(name, F.dense_rank().over(w))


def top_n_per_group(df: DataFrame, group, item, n: int | None = None, name: str = "n") -> DataFrame:
    """Count rows per ``(group, item)`` and keep dense ranks up to ``n`` within each group.

    Ties can return more than ``n`` rows per group; that is the point of a dense rank. With
    ``n=None`` every pair is returned with its rank. Spark pushes the rank limit below the
    window shuffle (``WindowGroupLimit``), so only candidate rows move.
    """
    group_cols = _cols(group)
    item_cols = _cols(item)
    counts = df.groupBy(*group_cols, *item_cols).agg(F.count(F.lit(1)).alias(name))
    ranked = rank_within(counts, [c for c in group_cols], by=name)
    if n is not None:
        ranked = ranked.where(F.col("rnk") <= n)
    return ranked


def cumulative_share(counts: DataFrame, key: str, by: str = "n") -> DataFrame:
    """Order keys by ``by`` descending (ties: key ascending, NULL last) and add ``position``,
    the running count ``cum_n``, the grand ``total`` and ``cum_share = cum_n / total``.

    ``counts`` is a grouped result with one row per key, so the single ordered window runs
    over few rows however large the raw table is.
    """
    order = [F.desc(by), F.asc_nulls_last(key)]
    w = Window.orderBy(*order)
    running = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (counts
            .withColumn("position", F.row_number().over(w))
            .withColumn("cum_n", F.sum(by).over(running))
            .withColumn("total", F.sum(by).over(Window.partitionBy()))
            .withColumn("cum_share", F.col("cum_n") / F.col("total")))
