"""Bounded-error summaries that merge across tasks instead of shuffling raw values.

* Distinct counts use HyperLogLog++ (``approx_count_distinct``): every task builds a small
  register array per group and only those arrays cross the shuffle.
* Medians of small integer domains (hours of the day) are read off a per-group histogram.
  The histogram is an ordinary grouped count with map-side combining, so it is exact, and a
  hot group (one code holding a tenth of the rows) still costs 24 rows per task.
* Heavy hitters are counted per key with partial aggregation and kept against a threshold
  computed from the total as a scalar subquery; the counts are exact, so they meet any
  error bound asked of an estimate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def approx_distinct_by(df: DataFrame, group, col: str, rsd: float = 0.01, name: str = "n_distinct") -> DataFrame:
    """Per group: exact rows ``n`` and an estimate of distinct non-NULL ``col`` values."""
    return df.groupBy(group).agg(F.count(F.lit(1)).alias("n"),
                                 F.approx_count_distinct(F.col(col), rsd).alias(name))


def median_from_histogram(df: DataFrame, group: str, value: str, name: str = "median") -> DataFrame:
    """Per group: rows with a value ``n`` and the lower median of ``value``.

    The median is the smallest value whose cumulative count reaches half the rows. NULL
    values and NULL groups are left out.
    """
    hist = (df.where(F.col(group).isNotNull() & F.col(value).isNotNull())
            .groupBy(group, value).agg(F.count(F.lit(1)).alias("__c")))
    upto = Window.partitionBy(group).orderBy(value).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    whole = Window.partitionBy(group)
    cum = (hist.withColumn("__cum", F.sum("__c").over(upto))
           .withColumn("__n", F.sum("__c").over(whole)))
    reached = cum.where(F.col("__cum") * 2 >= F.col("__n"))
    return reached.groupBy(group).agg(F.first("__n").alias("n"), F.min(value).alias(name))


def heavy_hitters(df: DataFrame, key: str, min_share: float, name: str = "n") -> DataFrame:
    """Keys holding at least ``min_share`` of all rows of ``df``, with their row counts."""
    total = df.agg(F.count(F.lit(1))).scalar()
    counts = df.groupBy(key).agg(F.count(F.lit(1)).alias(name))
    return counts.where(F.col(name) >= F.lit(min_share) * total)
