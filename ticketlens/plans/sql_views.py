"""The SQL front end: the ticket tables as named views, and questions asked in SQL text.

Analysts who prefer SQL register the tables once and query them with ``spark.sql``; Catalyst
plans SQL text and DataFrame calls into the same physical plans. The derived columns the
analyses need (valid issue day, 12-hour clock hour, time bin) are added to a view with
built-in expressions rather than UDFs, so SQL queries stay inside whole-stage code
generation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ticketlens.functions.clock import clock_hour, time_of_day_bin
from ticketlens.functions.dates import issue_day
from ticketlens.plans.common import DEFAULT_YEAR, year_tickets
from ticketlens.sources.tables import read_fines, read_precincts, read_tickets


def register_views(spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR) -> list[str]:
    """Create (or replace) session views over the tables.

    ``tickets``, ``fines`` and ``precincts`` are the tables as stored. ``tickets_year`` holds
    the tickets of ``year`` with ``issue_day``, ``hour_of_day`` and ``time_bin`` added, the
    usual starting point of the analyses. Returns the view names.
    """
    read_tickets(spark, data_dir).createOrReplaceTempView("tickets")
    read_fines(spark, data_dir).createOrReplaceTempView("fines")
    read_precincts(spark, data_dir).createOrReplaceTempView("precincts")
    hour = clock_hour("violation_time")
    year_tickets(spark, data_dir, year).withColumns({
        "issue_day": issue_day("issue_date"),
        "hour_of_day": hour,
        "time_bin": time_of_day_bin(hour),
    }).createOrReplaceTempView("tickets_year")
    return ["tickets", "fines", "precincts", "tickets_year"]


#: The five most frequent codes of the year, ties broken by code, NULL last.
TOP_CODES_SQL = """
SELECT violation_code, count(*) AS n
FROM tickets_year
GROUP BY violation_code
ORDER BY n DESC, violation_code ASC NULLS LAST
LIMIT 5
"""

#: The three most common codes of every time bin, by dense rank over the grouped counts.
TOP_CODES_BY_TIME_BIN_SQL = """
SELECT time_bin, violation_code, n, rnk
FROM (
    SELECT time_bin, violation_code, n,
           dense_rank() OVER (PARTITION BY time_bin ORDER BY n DESC) AS rnk
    FROM (SELECT time_bin, violation_code, count(*) AS n
          FROM tickets_year GROUP BY time_bin, violation_code)
)
WHERE rnk <= 3
"""


def top_violation_codes_sql(spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """The five most frequent codes, asked in SQL over the session views."""
    register_views(spark, data_dir, year)
    return spark.sql(TOP_CODES_SQL)


def top_codes_by_time_bin_sql(spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """The three most common codes per time bin, asked in SQL over the session views."""
    register_views(spark, data_dir, year)
    return spark.sql(TOP_CODES_BY_TIME_BIN_SQL)


def year_rows(spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """The tickets of one year as a lazy DataFrame (the filter reaches the Parquet scan)."""
    return year_tickets(spark, data_dir, year)


__all__ = ["register_views", "top_violation_codes_sql", "top_codes_by_time_bin_sql", "year_rows"]
