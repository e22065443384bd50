"""Pricing operators: a fine per code and revenue estimates from counts.

Revenue per group of few values is computed on counts: tickets are first aggregated to
``(group, code)`` pairs, the pairs are priced by joining the fine lookup, and the priced
pairs are summed per group, so the join sees at most one row per pair whatever the ticket
volume. Revenue per group of many small values (plates) prices the rows through the
broadcast lookup instead and aggregates once. The lookup side is one row per code.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def average_fines(fines: DataFrame, key: str = "violation_code",
                  rates: Sequence[str] = ("fine_high_density", "fine_other"), name: str = "fine") -> DataFrame:
    """One row per code: the mean of its non-NULL area fines, NULL when all are NULL."""
    present = [F.col(r).isNotNull().cast("int") for r in rates]
    total = F.lit(0).cast("double")
    for r in rates:
        total = total + F.coalesce(F.col(r).cast("double"), F.lit(0.0))
    n_present = present[0]
    for p in present[1:]:
        n_present = n_present + p
    fine = F.when(n_present > 0, total / n_present)
    return fines.select(F.col(key), fine.alias(name))


def value_by_key(counts: DataFrame, rates: DataFrame, key: str, rate: str = "fine",
                 count: str = "n", amount: str = "amount") -> DataFrame:
    """Inner-join counts to rates on ``key`` and add ``amount = count * rate``.

    Keys without a rate row drop out; a NULL rate gives a NULL amount. The rate key is cast
    to the counts' key type so the join is a plain equi-join with a single key column.
    """
    key_type = dict(counts.dtypes)[key]
    priced = rates.select(F.col(key).cast(key_type).alias(key), F.col(rate))
    joined = counts.join(priced, on=key, how="inner")
    return joined.withColumn(amount, F.col(count) * F.col(rate))


def revenue_by(df: DataFrame, rates: DataFrame, group: Sequence[str], key: str = "violation_code",
               rate: str = "fine", price_rows: bool = False) -> DataFrame:
    """Per ``group``: rows ``n``, priced rows ``n_priced`` and ``amount``, the sum of fines.

    Rows whose code is NULL, has no rate row or a NULL rate are unpriced; ``amount`` is 0
    when a group has no priced row.

    Two plans give the same answer. By default ``(group, key)`` pairs are counted first
    (partial aggregation), the rate lookup is left-joined to the pairs and the priced pairs
    are summed per group: right when groups are few (precincts, seasons), since each task
    then ships a handful of pairs. With ``price_rows=True`` the lookup is left-joined to the
    rows and the group is aggregated once: right when groups are many and small (plates),
    where counting pairs would not shrink the data and would cost a second shuffle. The
    lookup holds one row per code, so the planner's size check broadcasts it to the scan.
    """
    group = list(group)
    if price_rows:
        key_type = dict(df.dtypes)[key]
        lookup = rates.select(F.col(key).cast(key_type).alias(key), F.col(rate).alias("__rate"))
        priced = df.select(*group, key).join(lookup, on=key, how="left").withColumn("__n", F.lit(1))
    else:
        pairs = df.groupBy(*group, key).agg(F.count(F.lit(1)).alias("__n"))
        key_type = dict(pairs.dtypes)[key]
        lookup = rates.select(F.col(key).cast(key_type).alias(key), F.col(rate).alias("__rate"))
        priced = pairs.join(lookup, on=key, how="left")
    has_rate = F.col("__rate").isNotNull()
    return priced.groupBy(*group).agg(
        F.sum("__n").cast("bigint").alias("n"),
        F.coalesce(F.sum(F.when(has_rate, F.col("__n"))), F.lit(0)).cast("bigint").alias("n_priced"),
        F.coalesce(F.sum(F.when(has_rate, F.col("__n") * F.col("__rate"))), F.lit(0.0)).alias("amount"),
    )
