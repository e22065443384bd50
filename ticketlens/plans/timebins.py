"""When tickets are written: clock hours, four-hour bins, weekdays and seasons.

Each binned question comes in the intended reading and, where the original exploratory script
gave different answers, a ``compat`` reading that reproduces its code as written (afternoon
hours shifted by 12 even at 12 PM, a catch-all last bin labelled as it was, December counted as
autumn).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ticketlens.functions.clock import (
    clock_hour,
    clock_hour_compat,
    event_micros,
    time_of_day_bin,
    time_of_day_bin_compat,
)
from ticketlens.functions.dates import issue_day, season, season_compat, weekday
from ticketlens.operators.frequency import (
    frequencies,
    rank_within,
    restrict_counts_to_top_keys,
    top_n_per_group,
)
from ticketlens.plans.common import DEFAULT_YEAR, with_season, with_time_bins, year_tickets
from ticketlens.sources.tables import read_tickets


def _distinct_values(spark: SparkSession, data_dir: str, col: str) -> DataFrame:
    """Distinct values of one ticket column, NULL included (map-side de-duplicated)."""
    return read_tickets(spark, data_dir).select(col).distinct()


def clock_hour_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct ``violation_time`` with its 12-hour-clock hour of day."""
    return _distinct_values(spark, data_dir, "violation_time").select(
        "violation_time", clock_hour("violation_time").alias("hour_of_day"))


def clock_hour_compat_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct ``violation_time`` read as the original script's code reads it."""
    hour = clock_hour_compat("violation_time")
    return _distinct_values(spark, data_dir, "violation_time").select(
        "violation_time", hour.alias("hour_of_day"), time_of_day_bin_compat(hour).alias("time_bin"))


def time_of_day_bin_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct ``violation_time`` with its four-hour bin (NULL when unreadable)."""
    return _distinct_values(spark, data_dir, "violation_time").select(
        "violation_time", time_of_day_bin(clock_hour("violation_time")).alias("time_bin"))


def issue_date_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct ``issue_date`` text with its parsed day, year and month."""
    day = issue_day("issue_date")
    return _distinct_values(spark, data_dir, "issue_date").select(
        "issue_date", day.alias("issue_day"), F.year(day).alias("issue_year"), F.month(day).alias("issue_month"))


def season_bin_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct ``issue_date`` with its season, intended and as originally coded."""
    month = F.month(issue_day("issue_date"))
    return _distinct_values(spark, data_dir, "issue_date").select(
        "issue_date", season(month).alias("season"), season_compat(month).alias("season_compat"))


def top_codes_by_time_bin(spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR, n: int = 3,
                          compat: bool = False) -> DataFrame:
    """The ``n`` most common codes (dense rank) in each four-hour bin of one year."""
    df = with_time_bins(year_tickets(spark, data_dir, year), compat)
    return top_n_per_group(df, "time_bin", "violation_code", n=n)


def top_codes_by_time_bin_compat(spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR,
                                 n: int = 3) -> DataFrame:
    return top_codes_by_time_bin(spark, data_dir, year, n, compat=True)


def _code_bin_counts(spark: SparkSession, data_dir: str, year: int, compat: bool = False) -> DataFrame:
    """Tickets per (code, time bin) of one year, NULL codes left out, NULL bins kept."""
    df = year_tickets(spark, data_dir, year).where(F.col("violation_code").isNotNull())
    return frequencies(with_time_bins(df, compat), ["violation_code", "time_bin"])


def peak_bins_for_top_codes(spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR, k_codes: int = 3,
                            k_bins: int = 3, compat: bool = False) -> DataFrame:
    """The ``k_bins`` busiest bins of the ``k_codes`` most common codes pooled together.

    One pass: tickets per (code, bin), the top codes read off that table, their bins summed.
    """
    pairs = _code_bin_counts(spark, data_dir, year, compat)
    pooled = restrict_counts_to_top_keys(pairs, "violation_code", k_codes).groupBy("time_bin").agg(
        F.sum("n").cast("bigint").alias("n"))
    return pooled.orderBy(F.desc("n"), F.asc_nulls_last("time_bin")).limit(k_bins)


def peak_bins_for_top_codes_compat(spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR,
                                   k_codes: int = 3, k_bins: int = 3) -> DataFrame:
    return peak_bins_for_top_codes(spark, data_dir, year, k_codes, k_bins, compat=True)


def peak_bin_per_code(spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR, k_codes: int = 3,
                      n: int = 3) -> DataFrame:
    """For each of the ``k_codes`` most common codes, its bins ranked separately (one pass,
    like :func:`peak_bins_for_top_codes`)."""
    top = restrict_counts_to_top_keys(_code_bin_counts(spark, data_dir, year), "violation_code", k_codes)
    return rank_within(top, "violation_code").where(F.col("rnk") <= n)


def tickets_by_season(spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR,
                      compat: bool = False) -> DataFrame:
    """Tickets per season of one year.

    A calendar year cut from a fiscal-year file covers its months unevenly, so season totals
    reflect coverage as much as seasonality.
    """
    df = with_season(year_tickets(spark, data_dir, year), compat)
    return frequencies(df, "season")


def tickets_by_season_compat(spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR) -> DataFrame:
    return tickets_by_season(spark, data_dir, year, compat=True)


def top_codes_by_season(spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR, n: int = 3,
                        compat: bool = False) -> DataFrame:
    """The ``n`` most common codes (dense rank) in each season of one year."""
    df = with_season(year_tickets(spark, data_dir, year), compat)
    return top_n_per_group(df, "season", "violation_code", n=n)


def top_codes_by_season_compat(spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR,
                               n: int = 3) -> DataFrame:
    return top_codes_by_season(spark, data_dir, year, n, compat=True)


def hour_code_counts(spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """Tickets per hour of day and code; unreadable hours and NULL codes are groups."""
    df = year_tickets(spark, data_dir, year).withColumn("hour_of_day", clock_hour("violation_time"))
    return frequencies(df, ["hour_of_day", "violation_code"])


def weekday_time_bin_counts(spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """Tickets per ISO weekday (1 = Monday) and four-hour bin."""
    df = with_time_bins(year_tickets(spark, data_dir, year))
    df = df.withColumn("weekday", weekday(issue_day("issue_date")))
    return frequencies(df, ["weekday", "time_bin"])


def weekday_code_counts(spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """Tickets per ISO weekday (1 = Monday) and code, with the weekday's share of the code.

    ``share_of_code`` sets codes of very different sizes side by side: a code written mostly
    on weekdays shows five shares near a fifth and two near zero, whatever its volume. The
    share is a window over the grouped counts (at most seven rows per code), never over the
    tickets themselves; a NULL code is a group of its own.
    """
    df = year_tickets(spark, data_dir, year).withColumn("weekday", weekday(issue_day("issue_date")))
    counts = frequencies(df, ["weekday", "violation_code"])
    code_total = F.sum("n").over(Window.partitionBy("violation_code"))
    return counts.withColumn("share_of_code", F.col("n") / code_total)


def code_peak_hour(spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """Each violation code's busiest hour of day and the share of its tickets in that hour.

    Shares are of the code's tickets with a readable clock time; ties go to the earlier hour.
    NULL codes and unreadable times are left out. Tickets are counted per (code, hour) first;
    the ranking and the code totals are windows over that table, at most 24 rows per code.
    """
    df = year_tickets(spark, data_dir, year).withColumn("hour_of_day", clock_hour("violation_time"))
    df = df.where(F.col("violation_code").isNotNull() & F.col("hour_of_day").isNotNull())
    counts = frequencies(df, ["violation_code", "hour_of_day"])
    by_code = Window.partitionBy("violation_code")
    first = F.row_number().over(by_code.orderBy(F.desc("n"), F.asc("hour_of_day")))
    ranked = counts.withColumns({"__first": first, "n_code": F.sum("n").over(by_code)})
    return (ranked.where(F.col("__first") == 1)
            .select("violation_code", F.col("hour_of_day").alias("peak_hour"), F.col("n").alias("n_peak"),
                    "n_code", (F.col("n") / F.col("n_code")).alias("peak_share")))


def ticket_event_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """The moment of every ticket's violation and the hours until its record reached the feed.

    The moment joins the issue day with the clock text and is read as UTC whatever the session's
    time zone; it is NULL, and so are the hours, when either is not valid.
    """
    return (read_tickets(spark, data_dir).withColumn("__at", event_micros("issue_date", "violation_time"))
            .select("summons_number", "issue_date", "violation_time", "ingested_at",
                    F.timestamp_micros("__at").alias("event_at"),
                    ((F.unix_micros("ingested_at") - F.col("__at")) / 3_600_000_000).alias("hours_to_feed")))
