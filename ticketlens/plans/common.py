"""Inputs shared by the ticket analyses.

``year_tickets`` is the input of most questions: the rows of one calendar year, every repeat
counted. The year is a parameter because the published feed is a fiscal-year file that
covers parts of two calendar years; the default follows the exploratory study, 2017.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketlens.functions.clock import (
    clock_hour,
    clock_hour_compat,
    time_of_day_bin,
    time_of_day_bin_compat,
)
from ticketlens.functions.dates import issue_day, season, season_compat
from ticketlens.operators.clean import filter_year
from ticketlens.sources.tables import read_tickets

DEFAULT_YEAR = 2017


def year_tickets(spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """Tickets whose issue day lies in ``year``; repeats and corrected versions all count."""
    return filter_year(read_tickets(spark, data_dir), year)


def dated_tickets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tickets of every year that have a valid issue day, with ``issue_day`` added."""
    df = read_tickets(spark, data_dir).withColumn("issue_day", issue_day("issue_date"))
    return df.where(F.col("issue_day").isNotNull())


def with_time_bins(df: DataFrame, compat: bool = False) -> DataFrame:
    """Add ``hour_of_day`` and ``time_bin`` from ``violation_time``."""
    if compat:
        hour = clock_hour_compat("violation_time")
        return df.withColumns({"hour_of_day": hour, "time_bin": time_of_day_bin_compat(hour)})
    hour = clock_hour("violation_time")
    return df.withColumns({"hour_of_day": hour, "time_bin": time_of_day_bin(hour)})


def with_season(df: DataFrame, compat: bool = False) -> DataFrame:
    """Add ``issue_day``, ``issue_month`` and ``season`` from ``issue_date``."""
    day = issue_day("issue_date")
    month = F.month(day)
    return df.withColumns({
        "issue_day": day,
        "issue_month": month,
        "season": season_compat(month) if compat else season(month),
    })
