"""Cleaning operators: year selection, placeholder repair and exclusion of bad entries."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ticketlens.functions.dates import in_year


def filter_year(df: DataFrame, year: int, date_col: str = "issue_date") -> DataFrame:
    """Rows whose issue day (exact ISO text naming a real day) lies in ``year``.

    The test is written as a text range plus a validity check, so the range reaches the
    Parquet scan as a pushed filter. Rows without a valid day drop out. The year is a
    parameter because a fiscal-year file covers parts of two calendar years.
    """
    return df.where(in_year(F.col(date_col), year))


def most_frequent_value(df: DataFrame, col: str, exclude: Iterable = ()) -> DataFrame:
    """One-row, one-column DataFrame holding the most frequent non-NULL value of ``col``.

    Values in ``exclude`` are left out so a placeholder cannot win. Ties go to the smallest
    value. Empty when no value is left. The grouped count is combined map-side, so even a value
    holding most rows costs one small shuffle.
    """
    c = F.col(col)
    cond = c.isNotNull()
    excluded = list(exclude)
    if excluded:
        cond = cond & ~c.isin(*excluded)
    return (df.where(cond).groupBy(c.alias("value")).agg(F.count(F.lit(1)).alias("n"))
            .orderBy(F.desc("n"), F.asc("value")).limit(1).select("value"))


def fill_value(df: DataFrame, col: str, sentinel) -> Column:
    """The repair value for ``sentinel`` as a scalar subquery (NULL when there is none).

    A scalar subquery runs once and is inlined into the plan as a value: no join and no
    collect on the calling side.
    """
    return most_frequent_value(df, col, exclude=[sentinel]).scalar()


def impute_sentinel(df: DataFrame, col: str, sentinel, value=None) -> DataFrame:
    """Replace ``sentinel`` in ``col`` by ``value`` (a literal or a column expression such as a
    scalar subquery), or by the most frequent other value.

    NULL stays NULL. When no other value exists the column is left unchanged.
    """
    c = F.col(col)
    if value is None:
        fill = fill_value(df, col, sentinel)
    else:
        fill = value if isinstance(value, Column) else F.lit(value)
    repaired = F.when(c == F.lit(sentinel), F.coalesce(fill, c)).otherwise(c)
    return df.withColumn(col, repaired)


def with_count_fill_value(counts: DataFrame, col: str, sentinel, by: str = "n",
                          name: str = "fill_value") -> DataFrame:
    """Add to a per-value count table (one row per value of ``col``) the value that would
    replace ``sentinel``: the most frequent value other than the sentinel and NULL, ties to
    the smaller value, NULL when there is none.

    The choice is a window over the count table, which has one row per distinct value, so
    questions that only need counts after the repair read the tickets once.
    """
    c = F.col(col)
    real = c.isNotNull() & (c != F.lit(sentinel))
    order = Window.orderBy(F.desc_nulls_last(F.when(real, F.col(by))), F.asc_nulls_last(c)).rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing)
    return counts.withColumn(name, F.first(F.when(real, c), ignorenulls=True).over(order))


def repaired_counts(counts: DataFrame, col: str, sentinel, by: str = "n") -> DataFrame:
    """Counts per value of ``col`` after replacing ``sentinel`` as :func:`impute_sentinel`
    does, computed from the counts per recorded value."""
    c = F.col(col)
    filled = with_count_fill_value(counts, col, sentinel, by, "__fill")
    repaired = F.when(c == F.lit(sentinel), F.coalesce(F.col("__fill"), c)).otherwise(c)
    return filled.groupBy(repaired.alias(col)).agg(F.sum(by).cast("bigint").alias(by))


def exclude_values(df: DataFrame, col: str, values: Iterable) -> DataFrame:
    """Drop rows whose ``col`` is one of ``values``; NULL rows stay."""
    c = F.col(col)
    vals = list(values)
    return df.where(c.isNull() | ~c.isin(*vals))
