"""Version operators: reduce a feed of re-published records to one row per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Rows of a table for which :func:`tasks_for` plans one task.
TASK_ROWS = 500_000


def tasks_for(table: DataFrame) -> int:
    """How many tasks should share a shuffle of a stored table, so that none grows with the table.

    Rows of Parquet files are counted from their footers.
    """
    return max(table.sparkSession.sparkContext.defaultParallelism, -(-table.count() // TASK_ROWS))


def pick_version(df: DataFrame, key: str | Sequence[str] = "summons_number", version: str = "ingested_at",
                 latest: bool = True) -> DataFrame:
    """The row with the greatest (``latest=True``) or smallest ``version`` per ``key``.

    An aggregate keeps, per key, the row with the extreme version (``max_by``/``min_by`` over
    the row as a struct). Each task combines its rows per key before the shuffle, so even a
    key repeated on a large share of the rows moves one row per task. Rows sharing key and
    version must be identical for the choice to be unique, as they are in the ticket feed.
    The columns keep their order.
    """
    keys = [key] if isinstance(key, str) else list(key)
    others = [c for c in df.columns if c not in keys]
    pick = F.max_by if latest else F.min_by
    chosen = df.groupBy(*keys).agg(pick(F.struct(*[F.col(c) for c in others]), F.col(version)).alias("__row"))
    return chosen.select(*[F.col(c) if c in keys else F.col(f"__row.{c}").alias(c) for c in df.columns])
