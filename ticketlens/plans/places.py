"""Where tickets are written: boroughs and precinct profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketlens.functions.clock import clock_hour
from ticketlens.operators.frequency import frequencies
from ticketlens.plans.common import DEFAULT_YEAR, year_tickets
from ticketlens.sources.tables import BAD_PRECINCT, STATE_PLACEHOLDER, read_precincts

#: The home state of the city's plates; every other real state is out of state.
HOME_STATE = "NY"


def tickets_by_borough(spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """Tickets per borough of the violation precinct; unmatched precincts form the NULL group.

    Tickets are counted per precinct first, then the counts are joined to the precinct
    lookup, so the join sees one row per precinct value.
    """
    counts = frequencies(year_tickets(spark, data_dir, year), "violation_precinct")
    precincts = read_precincts(spark, data_dir).select(F.col("precinct").alias("violation_precinct"), "borough")
    return (counts.join(precincts, "violation_precinct", "left")
            .groupBy("borough").agg(F.sum("n").cast("bigint").alias("n")))


def _valid_precinct(col: str):
    return F.col(col).isNotNull() & (F.col(col) != BAD_PRECINCT)


def precinct_code_lift(spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """How much more common each code is in a violation precinct than city-wide.

    ``lift = (n / precinct rows) / (code rows / all rows)``. Pairs are counted once; the
    precinct and code totals are window sums over the pair counts.
    """
    from pyspark.sql import Window

    df = year_tickets(spark, data_dir, year)
    df = df.where(_valid_precinct("violation_precinct") & F.col("violation_code").isNotNull())
    pairs = frequencies(df, ["violation_precinct", "violation_code"])
    precinct_n = F.sum("n").over(Window.partitionBy("violation_precinct"))
    code_n = F.sum("n").over(Window.partitionBy("violation_code"))
    total = F.sum("n").over(Window.partitionBy())
    share = F.col("n") / precinct_n
    return pairs.select("violation_precinct", "violation_code", "n",
                        share.alias("precinct_share"),
                        (share / (code_n / total)).alias("lift"))


def out_of_state_share_by_precinct(spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """Per violation precinct, the share of tickets given to out-of-state plates."""
    df = year_tickets(spark, data_dir, year).where(_valid_precinct("violation_precinct"))
    state = F.col("registration_state")
    out = state.isNotNull() & (state != HOME_STATE) & (state != STATE_PLACEHOLDER)
    agg = df.groupBy("violation_precinct").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(out).cast("bigint").alias("n_out_of_state"))
    return agg.withColumn("share", F.col("n_out_of_state") / F.col("n"))


def precinct_mismatch_rate(spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """Per issuing precinct, how often the violation precinct differs (or is missing)."""
    df = year_tickets(spark, data_dir, year).where(_valid_precinct("issuer_precinct"))
    elsewhere = ~F.col("violation_precinct").eqNullSafe(F.col("issuer_precinct"))
    agg = df.groupBy("issuer_precinct").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(elsewhere).cast("bigint").alias("n_elsewhere"))
    return agg.withColumn("share", F.col("n_elsewhere") / F.col("n"))


def precinct_hour_profile(spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """Per violation precinct, tickets per hour of day and the hour's share of the precinct.

    Tells precincts that write tickets around the clock from daytime ones. Precinct 0 and
    NULL precincts are left out; an unreadable clock time is a NULL hour of its own, so a
    precinct's shares add up to one. The share is a window over the grouped counts (at most
    25 rows per precinct), never over the tickets.
    """
    from pyspark.sql import Window

    df = year_tickets(spark, data_dir, year).where(_valid_precinct("violation_precinct"))
    counts = frequencies(df.withColumn("hour_of_day", clock_hour("violation_time")),
                         ["violation_precinct", "hour_of_day"])
    precinct_n = F.sum("n").over(Window.partitionBy("violation_precinct"))
    return counts.withColumn("share_of_precinct", F.col("n") / precinct_n)


def out_of_state_code_mix(spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """Which codes out-of-state plates get more (or less) often than home-state plates.

    Per violation code: tickets of home-state and of out-of-state plates, each as a share
    of its side's tickets, and ``ratio = out_share / home_share`` (NULL when the code has no
    home-state ticket). Placeholder and NULL states belong to neither side; NULL codes are
    left out. One grouped count per code with both sides as conditional counts; the side
    totals are window sums over that table of at most a hundred rows.
    """
    from pyspark.sql import Window

    state = F.col("registration_state")
    df = year_tickets(spark, data_dir, year).where(
        state.isNotNull() & (state != STATE_PLACEHOLDER) & F.col("violation_code").isNotNull())
    home = state == HOME_STATE
    counts = df.groupBy("violation_code").agg(
        F.count_if(home).cast("bigint").alias("n_home"), F.count_if(~home).cast("bigint").alias("n_out"))
    everything = Window.partitionBy()
    home_share = F.col("n_home") / F.sum("n_home").over(everything)
    out_share = F.col("n_out") / F.sum("n_out").over(everything)
    shares = counts.withColumns({"home_share": home_share, "out_share": out_share})
    ratio = F.when(F.col("home_share") > 0, F.col("out_share") / F.col("home_share"))
    return shares.withColumn("ratio", ratio)


def borough_code_lift(spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """How much more common each code is in a borough than city-wide.

    Per (borough, code): tickets ``n``, the code's share of the borough's tickets and
    ``lift = borough_share / (code rows / all rows)``, over tickets whose violation precinct
    is a known precinct and whose code is not NULL. Tickets are counted per (precinct, code)
    before the precinct lookup is joined, so the join sees one row per pair; the totals are
    window sums over the (borough, code) table.
    """
    from pyspark.sql import Window

    df = year_tickets(spark, data_dir, year).where(F.col("violation_code").isNotNull())
    pairs = frequencies(df, ["violation_precinct", "violation_code"])
    precincts = read_precincts(spark, data_dir).select(F.col("precinct").alias("violation_precinct"), "borough")
    counts = (pairs.join(precincts, "violation_precinct")
              .groupBy("borough", "violation_code").agg(F.sum("n").cast("bigint").alias("n")))
    borough_n = F.sum("n").over(Window.partitionBy("borough"))
    code_n = F.sum("n").over(Window.partitionBy("violation_code"))
    total = F.sum("n").over(Window.partitionBy())
    share = F.col("n") / borough_n
    return counts.select("borough", "violation_code", "n", share.alias("borough_share"),
                         (share / (code_n / total)).alias("lift"))
