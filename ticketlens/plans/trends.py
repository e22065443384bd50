"""Ticket volume over time: months, days, rolling weeks, years and arrival delays.

These questions use every year of the feed. Rows are first reduced to counts per day (or
month, or year) and key; windows and self-joins then run over those small series.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ticketlens.functions.dates import SEASON_MONTHS, day_start_micros, issue_day, season, utc_date
from ticketlens.operators.frequency import frequencies, top_n_per_group
from ticketlens.plans.common import dated_tickets
from ticketlens.sources.tables import read_table, read_tickets

#: A record counts as late when it reaches the feed this many days or more after its issue day.
LATE_AFTER_DAYS = 30


def monthly_code_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tickets per issue year, month and code across all years."""
    df = dated_tickets(spark, data_dir).withColumns({
        "issue_year": F.year("issue_day"), "issue_month": F.month("issue_day")})
    return frequencies(df, ["issue_year", "issue_month", "violation_code"])


def daily_ticket_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tickets and distinct plates per issue day across all years."""
    return (dated_tickets(spark, data_dir).groupBy("issue_day")
            .agg(F.count(F.lit(1)).alias("n"), F.count_distinct("plate_id").alias("n_plates")))


def daily_code_counts(df: DataFrame, day: str = "issue_day", key: str = "violation_code") -> DataFrame:
    """Rows per ``(key, day)``; NULL keys left out."""
    return (df.where(F.col(key).isNotNull()).groupBy(key, day)
            .agg(F.count(F.lit(1)).alias("n_day")))


def rolling_7day_code_counts(spark: SparkSession, data_dir: str, days: int = 7) -> DataFrame:
    """Each code's daily tickets and its trailing ``days``-day total.

    The window is a range over day numbers, so days without tickets count as empty without
    materialising them. It runs over the per-day counts, one row per code and day.
    """
    daily = daily_code_counts(dated_tickets(spark, data_dir)).withColumn("__d", F.unix_date("issue_day"))
    w = Window.partitionBy("violation_code").orderBy("__d").rangeBetween(-(days - 1), 0)
    return (daily.withColumn("n_7day", F.sum("n_day").over(w))
            .select("violation_code", "issue_day", "n_day", "n_7day"))


def top_codes_by_year(spark: SparkSession, data_dir: str, n: int = 3) -> DataFrame:
    """The ``n`` most common codes (dense rank) of every issue year."""
    df = dated_tickets(spark, data_dir).withColumn("issue_year", F.year("issue_day"))
    return top_n_per_group(df, "issue_year", "violation_code", n=n)


def code_year_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each code's tickets per year against the calendar year before (0 if none).

    The year before is a range window of exactly one year over the per-code yearly counts,
    so a gap year gives 0 rather than an older year's count, and the tickets are read once.
    """
    df = dated_tickets(spark, data_dir).where(F.col("violation_code").isNotNull())
    yearly = df.groupBy("violation_code", F.year("issue_day").alias("issue_year")).agg(
        F.count(F.lit(1)).alias("n"))
    year_before = Window.partitionBy("violation_code").orderBy("issue_year").rangeBetween(-1, -1)
    n_prev = F.coalesce(F.sum("n").over(year_before), F.lit(0)).cast("bigint")
    return yearly.select("violation_code", "issue_year", "n", n_prev.alias("n_prev"),
                         (F.col("n") - n_prev).alias("change"))


def late_arrival_profile(spark: SparkSession, data_dir: str, late_after_days: int = LATE_AFTER_DAYS) -> DataFrame:
    """Per UTC arrival month: records, records without an issue day, and late records.

    A record is late when it arrived at or after midnight UTC starting its issue day plus
    ``late_after_days`` days. Times are compared as epoch microseconds, so the session time
    zone plays no part.
    """
    df = read_tickets(spark, data_dir)
    day = issue_day("issue_date")
    arrival = utc_date("ingested_at")
    late_from = day_start_micros(day) + F.lit(late_after_days * 86_400_000_000)
    is_late = day.isNotNull() & (F.unix_micros("ingested_at") >= late_from)
    return (df.groupBy(F.year(arrival).alias("ingest_year"), F.month(arrival).alias("ingest_month"))
            .agg(F.count(F.lit(1)).alias("n"),
                 F.count_if(day.isNull()).cast("bigint").alias("n_no_day"),
                 F.count_if(is_late).cast("bigint").alias("n_late")))


def season_index_by_code(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much more or less often than usual each violation code is ticketed per season.

    Reads the issuance log, each ticket once. ``season_index`` is the code's tickets per day of the
    season over its tickets per day of the whole log: 1 is as often as usual. Days are calendar days
    from the log's first to its last, with or without tickets, so a season covered twice does not
    look busier than one covered once. A code has a row for every covered season.
    """
    log = read_table(spark, data_dir, "issuance_log").select("summons_number", "issued_on", "violation_code").distinct()
    in_season = {name: season(F.month("issued_on")) == name for name in SEASON_MONTHS}
    codes = log.groupBy("violation_code").agg(
        F.min("issued_on").alias("first"), F.max("issued_on").alias("last"), F.count("*").alias("n_all"),
        *[F.count_if(within).alias(name) for name, within in in_season.items()])
    everywhere = Window.partitionBy()  # a row per violation code
    days = F.sequence(F.min("first").over(everywhere), F.max("last").over(everywhere))
    covered = codes.withColumn("days", days)

    def of_season(name: str) -> Column:
        n_days = F.size(F.filter("days", lambda day: F.month(day).isin(*SEASON_MONTHS[name])))
        return F.struct(F.lit(name).alias("season"), F.col(name).alias("n"), n_days.cast("long").alias("n_days"))

    rows = covered.where("violation_code is not null").select(
        "violation_code", "n_all", F.size("days").alias("all_days"), F.inline(F.array(*map(of_season, SEASON_MONTHS))))
    return rows.where("n_days > 0").select(
        "season", "violation_code", "n", "n_days",
        (F.col("n") / F.col("n_days") / (F.col("n_all") / F.col("all_days"))).alias("season_index"))


def unusual_code_days(spark: SparkSession, data_dir: str, deviations: float = 3.0, weeks: int = 4) -> DataFrame:
    """Days on which a violation code was ticketed far more or less than usual for the weekday.

    Reads the issuance log, each ticket once. ``usual_n`` is the median of the code's tickets on the
    same weekday up to ``weeks`` weeks before and after, as far as the log covers them. A day is
    unusual when it differs by more than ``deviations`` times the square root of that, the spread of
    random counts. Days without a single ticket count as 0 and can be unusual too.
    """
    log = read_table(spark, data_dir, "issuance_log").select("summons_number", "issued_on", "violation_code").distinct()
    counts = frequencies(log, ["violation_code", "issued_on"])  # from here on bounded by codes and days
    everywhere, in_order = Window.partitionBy(), Window.partitionBy("violation_code").orderBy("issued_on")
    spans = counts.withColumns({"first": F.min("issued_on").over(everywhere), "last": F.max("issued_on").over(everywhere)}).withColumns({
        "from": F.when(F.lag("issued_on").over(in_order).isNull(), F.col("first")).otherwise(F.col("issued_on")),
        "to": F.coalesce(F.date_sub(F.lead("issued_on").over(in_order), 1), "last")})
    # each count also stands for the days without tickets around it, so that no day is missing
    daily = spans.where("violation_code is not null").select(
        "violation_code", F.col("issued_on").alias("counted_on"), F.col("n").alias("counted"),
        F.explode(F.sequence("from", "to")).alias("issued_on")).withColumn(
        "n", F.when(F.col("issued_on") == F.col("counted_on"), F.col("counted")).otherwise(0))
    near = [f("n", 7 * week).over(in_order) for week in range(1, weeks + 1) for f in (F.lag, F.lead)]
    compared = daily.withColumn("near", F.array_sort(F.array_compact(F.array(*near)))).where(F.size("near") > 0)
    size = F.size("near")
    middle = F.element_at("near", F.floor((size + 1) / 2).cast("int")) + F.element_at("near", F.floor(size / 2).cast("int") + 1)
    usual = compared.withColumn("usual_n", middle / F.lit(2.0))
    return usual.where(F.abs(F.col("n") - F.col("usual_n")) > deviations * F.sqrt(F.greatest("usual_n", F.lit(1.0)))).select(
        "issued_on", "violation_code", "n", "usual_n")
