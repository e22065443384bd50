"""Profiling operators: schema, shape, uniqueness, cardinalities, NULL audit and previews.

Each operator returns a small lazy DataFrame. Multi-column measures are computed in a single
aggregate pass and then unpivoted, so a table is scanned once however many columns are
profiled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def schema_profile(spark: SparkSession, df: DataFrame) -> DataFrame:
    """One row per column in table order: ``position`` (1-based), ``column_name``, ``data_type``.

    Only the schema is read, never the data; the rows are as many as the table has columns.
    """
    rows = [(i, f.name, f.dataType.simpleString()) for i, f in enumerate(df.schema.fields, start=1)]
    return spark.createDataFrame(rows, "position int, column_name string, data_type string")


def shape(df: DataFrame) -> DataFrame:
    """``n_rows`` (every repeat counted) and ``n_columns``."""
    return df.agg(F.count(F.lit(1)).alias("n_rows")).select(
        "n_rows", F.lit(len(df.columns)).cast("int").alias("n_columns"))


def uniqueness(df: DataFrame, key: str, row_key: Sequence[str] | None = None) -> DataFrame:
    """Rows, distinct non-NULL keys and distinct whole rows (NULLs equal to NULLs).

    One scan: rows are first grouped with their multiplicity (map-side de-duplication happens
    before the shuffle), then the grouped result gives all three counts. By default the rows
    are grouped on all columns. When the table guarantees that rows equal on ``row_key`` are
    copies, pass those columns (they must include ``key``): the shuffle then carries only
    them instead of whole rows, with the same counts.
    """
    cols = [F.col(f"`{c}`") for c in (row_key or df.columns)]
    grouped = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("__copies"))
    return grouped.agg(
        F.sum("__copies").cast("bigint").alias("n_rows"),
        F.count_distinct(F.col(f"`{key}`")).alias("n_distinct_keys"),
        F.count(F.lit(1)).alias("n_distinct_rows"),
    ).select(F.coalesce("n_rows", F.lit(0).cast("bigint")).alias("n_rows"), "n_distinct_keys", "n_distinct_rows")


def cardinalities(df: DataFrame, columns: Sequence[str], approx: bool = False,
                  rsd: float = 0.01) -> DataFrame:
    """Distinct non-NULL values per column: ``column_name, n_distinct``.

    Exact counts use one aggregate with an ``Expand`` per column; with ``approx=True`` a
    HyperLogLog++ sketch per column is merged across tasks instead, which needs no shuffle of
    the values at all and stays within ``rsd`` relative standard error.
    """
    if approx:
        aggs = [F.approx_count_distinct(F.col(c), rsd).alias(c) for c in columns]
    else:
        aggs = [F.count_distinct(F.col(c)).alias(c) for c in columns]
    wide = df.agg(*aggs)
    return _unpivot_measure(wide, columns, "n_distinct")


def _unpivot_measure(wide: DataFrame, columns: Sequence[str], measure: str) -> DataFrame:
    rows = [F.struct(F.lit(c).alias("column_name"), F.col(f"`{c}`").cast("bigint").alias(measure))
            for c in columns]
    return wide.select(F.explode(F.array(*rows)).alias("r")).select("r.*")


def null_profile(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """NULL count of every column in one pass: ``column_name, n_rows, n_null``.

    Empty or blank text is a value, not NULL. Columns without NULLs appear with 0.
    """
    columns = list(columns or df.columns)
    aggs = [F.count(F.lit(1)).alias("__n_rows")]
    aggs += [F.count_if(F.col(f"`{c}`").isNull()).alias(f"__null_{i}") for i, c in enumerate(columns)]
    wide = df.agg(*aggs)
    rows = [F.struct(F.lit(c).alias("column_name"),
                     F.col("__n_rows").alias("n_rows"),
                     F.col(f"__null_{i}").cast("bigint").alias("n_null"))
            for i, c in enumerate(columns)]
    return wide.select(F.explode(F.array(*rows)).alias("r")).select("r.*")


def preview(df: DataFrame, order_by: Sequence[str], n: int = 6) -> DataFrame:
    """The first ``n`` rows in a fixed order (a top-n, not a full sort)."""
    return df.orderBy(*[F.asc_nulls_last(c) for c in order_by]).limit(n)


def distinct_rows(df: DataFrame) -> DataFrame:
    """Whole-row de-duplication; NULLs compare equal."""
    return df.distinct()


def key_repeats(df: DataFrame, key: str, version: str) -> DataFrame:
    """Keys found on two or more rows: ``n_rows`` and the number of distinct ``version`` values.

    Copies of the same version give ``n_versions`` 1; corrected versions raise it.
    """
    return (df.groupBy(key)
            .agg(F.count(F.lit(1)).alias("n_rows"), F.count_distinct(F.col(version)).alias("n_versions"))
            .where(F.col("n_rows") >= 2))
