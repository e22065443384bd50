"""Helpers to compare a Spark result with the same question asked of DuckDB."""

from __future__ import annotations

import datetime as dt
import math
from pathlib import Path

import duckdb

import ticketlens

SQL_DIR = Path(ticketlens.__file__).resolve().parent / "plans" / "sql"
TABLES = ("tickets", "ticket_lines", "fines", "precincts", "issuance_log")


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def oracle_sql(name: str) -> str:
    return (SQL_DIR / f"{name}.sql").read_text()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return round(v, 9)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, bool):
        return int(v)
    return v


def _sort_key(row):
    return tuple((x is None, str(type(x).__name__), x if x is not None else 0) for x in row)


def normalise(rows):
    out = [tuple(_norm(v) for v in r) for r in rows]
    return sorted(out, key=_sort_key)


def close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, (float, int)) or isinstance(b, float) and isinstance(a, (float, int)):
        return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=1e-9)
    return a == b


def diff(spark_df, con, sql: str, ordered: bool = False):
    """Return a list of problems (empty when the results agree)."""
    problems = []
    rel = con.sql(sql)
    duck_cols = list(rel.columns)
    duck_rows = rel.fetchall()
    spark_rows = [tuple(r) for r in spark_df.collect()]
    if list(spark_df.columns) != duck_cols:
        problems.append(f"columns differ: spark {spark_df.columns} duckdb {duck_cols}")
    if len(spark_rows) != len(duck_rows):
        problems.append(f"row counts differ: spark {len(spark_rows)} duckdb {len(duck_rows)}")
    a = [tuple(_norm(v) for v in r) for r in spark_rows] if ordered else normalise(spark_rows)
    b = [tuple(_norm(v) for v in r) for r in duck_rows] if ordered else normalise(duck_rows)
    shown = 0
    for ra, rb in zip(a, b):
        if len(ra) != len(rb) or not all(close(x, y) for x, y in zip(ra, rb)):
            problems.append(f"row differs: spark {ra} duckdb {rb}")
            shown += 1
            if shown >= 5:
                break
    return problems
