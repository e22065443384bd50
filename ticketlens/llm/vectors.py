"""Vectors in Spark columns, and groups of bounded size in which rows meet queries."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Most rows and most queries that meet in one group: 16 MB each at 64 floats a vector.
ROWS = 65_536
QUERIES = 65_536


def finite(vector: Column) -> Column:
    """Whether a vector is there and all its components are numbers."""
    return vector.isNotNull() & F.forall(vector, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))


def matrix(column: pa.ChunkedArray | pa.Array, size: int) -> np.ndarray:
    """The vectors of an Arrow column as rows of doubles; shorter ones end in zeros."""
    lists = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    lengths = np.diff(lists.offsets.to_numpy())
    values = lists.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    if (lengths == size).all():
        return values.reshape(-1, size)
    out = np.zeros((len(lists), size))
    place = np.arange(len(values)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    out[np.repeat(np.arange(len(lists)), lengths), place] = values
    return out


def meet(rows: DataFrame, queries: DataFrame, key: str, function: Callable[[pa.Table, pa.Table], pa.Table],
         schema: str, least_parts: int = 1) -> DataFrame:
    """Apply ``function`` to groups in which every row meets every query of its ``key`` once.

    ``rows`` are told apart by ``vec_id`` and ``queries`` by ``query_id``. A key with more than
    ROWS rows or QUERIES queries is split into several groups, so a key that holds a third of
    a table burdens no single task; its rows are split into ``least_parts`` at least.
    """
    row_parts = F.greatest(F.ceil(F.count("*") / ROWS), F.lit(least_parts)).cast("int")
    sizes = rows.groupBy(key).agg(row_parts.alias("row_parts")).join(
        queries.groupBy(key).agg(F.ceil(F.count("*") / QUERIES).cast("int").alias("query_parts")), key)

    def dealt(side: DataFrame, name: str, own: str, other: str) -> DataFrame:
        return (side.join(sizes, key)
                .withColumn(f"{own}_part", F.pmod(F.xxhash64(name), f"{own}_parts").cast("int"))
                .withColumn(f"{other}_part", F.explode(F.sequence(F.lit(0), F.col(f"{other}_parts") - 1)))
                .drop("row_parts", "query_parts").groupBy(key, "row_part", "query_part"))

    return (dealt(rows, "vec_id", "row", "query").cogroup(dealt(queries, "query_id", "query", "row"))
            .applyInArrow(function, schema))
