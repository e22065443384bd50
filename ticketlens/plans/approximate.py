"""Bounded-error answers that avoid exact distinct shuffles on very large years."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketlens.functions.clock import clock_hour
from ticketlens.operators.profile import cardinalities
from ticketlens.operators.sketches import approx_distinct_by, median_from_histogram
from ticketlens.plans.common import DEFAULT_YEAR, dated_tickets, year_tickets
from ticketlens.session import run_dir
from ticketlens.sources.tables import PLATE_PLACEHOLDER

#: Size of a day's plate sketch, as a power of two: 0.8% standard error in at most 8 KB.
PLATE_SKETCH_SIZE = 14

#: Requested relative standard error of the HyperLogLog++ sketches. Five of
#: them stay inside the 5% that every group of a report must keep.
SKETCH_RSD = 0.01


def approx_cardinalities(spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """Estimated distinct states, codes and violation precincts of one year."""
    return cardinalities(year_tickets(spark, data_dir, year),
                         ["registration_state", "violation_code", "violation_precinct"],
                         approx=True, rsd=SKETCH_RSD)


def approx_distinct_plates_by_state(spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """Per registration state: exact rows and estimated distinct plates."""
    return approx_distinct_by(year_tickets(spark, data_dir, year), "registration_state", "plate_id",
                              rsd=SKETCH_RSD, name="n_plates")


def approx_heavy_plates(spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR,
                        min_share: float = 0.001) -> DataFrame:
    """Plates with at least ``min_share`` of the year's tickets (placeholder and NULL left out).

    The share is taken of all the year's tickets, placeholder rows included.
    """
    df = year_tickets(spark, data_dir, year)
    total = df.agg(F.count(F.lit(1))).scalar()
    plates = df.where(F.col("plate_id").isNotNull() & (F.col("plate_id") != PLATE_PLACEHOLDER))
    counts = plates.groupBy("plate_id").agg(F.count(F.lit(1)).alias("n"))
    return counts.where(F.col("n") >= F.lit(min_share) * total)


def approx_median_hour_by_code(spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """Median hour of day of each code's tickets, from an exact per-code hour histogram."""
    df = year_tickets(spark, data_dir, year).withColumn("hour_of_day", clock_hour("violation_time"))
    return median_from_histogram(df, "violation_code", "hour_of_day", name="median_hour")


def write_daily_plates(tickets: DataFrame, folder: str) -> None:
    """Store per ``issue_day`` the number of tickets and a mergeable sketch of their plates."""
    (tickets.groupBy("issue_day")
     .agg(F.count("*").alias("n"), F.hll_sketch_agg("plate_id", PLATE_SKETCH_SIZE).alias("plates"))
     .write.parquet(folder))


def distinct_plates(daily: DataFrame, periods: Iterable[tuple[dt.date, dt.date]] | None = None) -> DataFrame:
    """Tickets and estimated distinct plates of any periods, from the daily summary alone.

    ``periods`` are pairs of first and last day and may overlap; by default every month and year with
    tickets. A plate ticketed on several days of a period counts once.
    """
    if periods is None:
        starts = [(F.trunc("issue_day", unit), step) for unit, step in (("year", 12), ("month", 1))]
        limits = daily.select(F.inline(F.array(*[
            F.struct(first.alias("first_day"), F.date_sub(F.add_months(first, step), 1).alias("last_day"))
            for first, step in starts])))
    else:
        limits = daily.sparkSession.createDataFrame(list(periods), "first_day date, last_day date")
    days = limits.distinct().withColumn("issue_day", F.explode_outer(F.when(
        F.col("first_day") <= F.col("last_day"), F.sequence("first_day", "last_day"))))
    return (days.join(daily, "issue_day", "left").groupBy("first_day", "last_day")
            .agg(F.coalesce(F.sum("n"), F.lit(0)).alias("n"),
                 F.coalesce(F.hll_sketch_estimate(F.hll_union_agg("plates")), F.lit(0)).alias("n_plates")))


def distinct_plates_by_period(spark: SparkSession, data_dir: str,
                              periods: Iterable[tuple[dt.date, dt.date]] | None = None) -> DataFrame:
    """Distinct plates per month and year (or other periods), from a stored summary of each day."""
    folder = run_dir(spark, "distinct_plates_by_period")
    write_daily_plates(dated_tickets(spark, data_dir), folder)
    return distinct_plates(spark.read.parquet(folder), periods)
