"""Small helpers shared by the column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_col(c) -> Column:
    """Accept a column name or a Column."""
    return F.col(c) if isinstance(c, str) else c


def bucketize(value, edges, labels) -> Column:
    """Label ``value`` by half-open buckets ``[edges[i], edges[i+1])``.

    ``labels`` has one entry per bucket. Values outside every bucket, and NULL, get NULL.
    """
    if len(labels) != len(edges) - 1:
        raise ValueError("bucketize needs exactly one label per pair of neighbouring edges")
    v = as_col(value)
    expr = None
    for lo, hi, label in zip(edges[:-1], edges[1:], labels):
        cond = (v >= F.lit(lo)) & (v < F.lit(hi))
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr
