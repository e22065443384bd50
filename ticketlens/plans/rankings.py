"""Frequencies and rankings of one year's tickets: states, codes, vehicles, precincts, plates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ticketlens.operators.clean import exclude_values, impute_sentinel, repaired_counts, with_count_fill_value
from ticketlens.operators.frequency import (
    cumulative_share,
    frequencies,
    non_null_frequencies,
    rank_within,
    restrict_counts_to_top_keys,
    restrict_to_top_keys,
    top_k,
    top_keys,
    top_n_per_group,
)
from ticketlens.plans.common import DEFAULT_YEAR, with_season, year_tickets
from ticketlens.sources.tables import BAD_PRECINCT, PLATE_PLACEHOLDER, STATE_PLACEHOLDER


def state_frequency(spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """Tickets per registration state as recorded, placeholder and NULL included."""
    return frequencies(year_tickets(spark, data_dir, year), "registration_state")


def states_by_frequency(spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """All registration states, the most ticketed first; ties in the order of the codes."""
    return state_frequency(spark, data_dir, year).orderBy(F.desc("n"), F.asc_nulls_last("registration_state"))


def codes_common_to_top_precincts(spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR, k: int = 3,
                                  frequent: int = 3) -> DataFrame:
    """Whether the frequent codes of the ``k`` busiest issuer precincts are common to them.

    One row per code of rank 1 to ``frequent`` in at least one of them: ``n_precincts`` where it
    is frequent and ``n``, its tickets in all of them. The tickets are read once and grouped by
    precinct and code; everything else runs on that table.
    """
    valid = F.col("issuer_precinct").isNotNull() & (F.col("issuer_precinct") != BAD_PRECINCT)
    counts = (year_tickets(spark, data_dir, year).where(valid)
              .groupBy("issuer_precinct", "violation_code").agg(F.count(F.lit(1)).alias("c"))
              .withColumn("total", F.sum("c").over(Window.partitionBy("issuer_precinct"))))
    busiest = F.dense_rank().over(Window.orderBy(F.desc("total"), "issuer_precinct"))
    rank = F.dense_rank().over(Window.partitionBy("issuer_precinct").orderBy(F.desc("c")))
    ranked = (counts.withColumn("place", busiest).where(F.col("place") <= k)
              .where(F.col("violation_code").isNotNull()).withColumn("rank", rank))
    return (ranked.groupBy("violation_code")
            .agg(F.count_if(F.col("rank") <= frequent).cast("int").alias("n_precincts"), F.sum("c").alias("n"))
            .where(F.col("n_precincts") > 0))


def impute_state_placeholder(spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """One year's tickets with state placeholder '99' replaced by the most frequent real state."""
    return impute_sentinel(year_tickets(spark, data_dir, year), "registration_state", STATE_PLACEHOLDER)


def state_frequency_repaired(spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """Tickets per registration state after the placeholder repair.

    Computed from the counts per recorded state: the fill value is the top real state of
    that table and the placeholder's count moves to it, so the tickets are read once.
    """
    return repaired_counts(state_frequency(spark, data_dir, year), "registration_state", STATE_PLACEHOLDER)


def state_repair_audit(spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """The placeholder, its fill value, how many rows it replaces and the year's rows.

    One pass: counts per recorded state, the fill value chosen over that table, then one
    aggregate of it.
    """
    counts = with_count_fill_value(state_frequency(spark, data_dir, year), "registration_state", STATE_PLACEHOLDER)
    is_placeholder = F.col("registration_state") == F.lit(STATE_PLACEHOLDER)
    totals = counts.agg(
        F.first("fill_value", ignorenulls=True).alias("fill_value"),
        F.coalesce(F.sum(F.when(is_placeholder, F.col("n"))), F.lit(0)).cast("bigint").alias("n_replaced"),
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("n_rows"),
    )
    return totals.select(F.lit(STATE_PLACEHOLDER).alias("placeholder"), "fill_value", "n_replaced", "n_rows")


def _top(spark, data_dir, year, key, k, drop_bad=False):
    df = year_tickets(spark, data_dir, year)
    if drop_bad:
        df = exclude_values(df, key, [BAD_PRECINCT])
    return top_k(df, key, k)


def top_violation_codes(spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR, k: int = 5) -> DataFrame:
    """The ``k`` most frequent violation codes (ties: smaller code)."""
    return _top(spark, data_dir, year, "violation_code", k)


def top_body_types(spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR, k: int = 5) -> DataFrame:
    """The ``k`` most frequent vehicle body types as recorded."""
    return _top(spark, data_dir, year, "vehicle_body_type", k)


def top_makes(spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR, k: int = 5) -> DataFrame:
    """The ``k`` most frequent vehicle makes as recorded."""
    return _top(spark, data_dir, year, "vehicle_make", k)


def top_violation_precincts(spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR,
                            k: int = 5) -> DataFrame:
    """The ``k`` busiest violation precincts, bad entry 0 left out."""
    return _top(spark, data_dir, year, "violation_precinct", k, drop_bad=True)


def top_issuer_precincts(spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR, k: int = 5) -> DataFrame:
    """The ``k`` busiest issuing precincts, bad entry 0 left out."""
    return _top(spark, data_dir, year, "issuer_precinct", k, drop_bad=True)


def codes_in_top_precincts(spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR,
                           n_precincts: int = 3) -> DataFrame:
    """Every violation code of the busiest issuing precincts, ranked within its precinct."""
    df = year_tickets(spark, data_dir, year)
    df = df.where(F.col("issuer_precinct").isNotNull() & (F.col("issuer_precinct") != BAD_PRECINCT))
    pairs = frequencies(df, ["issuer_precinct", "violation_code"])
    busiest = restrict_counts_to_top_keys(pairs, "issuer_precinct", n_precincts)
    return rank_within(busiest, "issuer_precinct")


def precinct_top_codes(spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR, n: int = 3) -> DataFrame:
    """The ``n`` most common codes (dense rank) of every issuing precinct."""
    df = year_tickets(spark, data_dir, year)
    df = df.where(F.col("issuer_precinct").isNotNull() & (F.col("issuer_precinct") != BAD_PRECINCT))
    return top_n_per_group(df, "issuer_precinct", "violation_code", n=n)


def violation_code_frequencies(spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """Every violation code with its tickets and share of the year."""
    df = year_tickets(spark, data_dir, year)
    counts = frequencies(df, "violation_code")
    total = counts.agg(F.sum("n")).scalar()
    return counts.withColumn("share", F.col("n") / total)


def body_type_counts_non_null(spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """Non-NULL body-type values per body-type group (the NULL group counts 0)."""
    return non_null_frequencies(year_tickets(spark, data_dir, year), "vehicle_body_type")


def tickets_in_top_codes(spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR, k: int = 3) -> DataFrame:
    """One year's tickets whose code is among the ``k`` most frequent codes."""
    return restrict_to_top_keys(year_tickets(spark, data_dir, year), "violation_code", k)


def codes_covering_share(spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR,
                         share: float = 0.8) -> DataFrame:
    """The shortest run of most frequent codes whose tickets reach ``share`` of the year.

    Codes are ordered by tickets (ties: smaller code); a code is kept while the codes before
    it still cover less than ``share``. The running total runs over the grouped counts, one
    row per code, not over tickets.
    """
    df = year_tickets(spark, data_dir, year).where(F.col("violation_code").isNotNull())
    ranked = cumulative_share(frequencies(df, "violation_code"), "violation_code")
    before = (F.col("cum_n") - F.col("n")).cast("double")
    return (ranked.where(before < F.lit(share) * F.col("total"))
            .select("violation_code", F.col("position").cast("int").alias("position"), "n", "cum_share"))


def top_plates(spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR, k: int = 10) -> DataFrame:
    """The ``k`` plates with the most tickets, placeholder and NULL left out."""
    df = year_tickets(spark, data_dir, year)
    df = df.where(F.col("plate_id").isNotNull() & (F.col("plate_id") != PLATE_PLACEHOLDER))
    return top_k(df, "plate_id", k)


def tickets_per_plate_histogram(spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """How many plates got one ticket, two tickets, and so on."""
    df = year_tickets(spark, data_dir, year)
    df = df.where(F.col("plate_id").isNotNull() & (F.col("plate_id") != PLATE_PLACEHOLDER))
    per_plate = frequencies(df, "plate_id", "tickets_per_plate")
    return per_plate.groupBy("tickets_per_plate").agg(F.count(F.lit(1)).alias("n_plates"))


def top_makes_by_season(spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR, n: int = 3) -> DataFrame:
    """The ``n`` most ticketed makes (dense rank) of every season."""
    df = with_season(year_tickets(spark, data_dir, year))
    return top_n_per_group(df, "season", "vehicle_make", n=n)


__all__ = [
    "state_frequency", "impute_state_placeholder", "state_frequency_repaired", "state_repair_audit",
    "top_violation_codes", "top_body_types", "top_makes", "top_violation_precincts",
    "top_issuer_precincts", "codes_in_top_precincts", "precinct_top_codes",
    "violation_code_frequencies", "body_type_counts_non_null", "tickets_in_top_codes",
    "codes_covering_share", "top_plates", "tickets_per_plate_histogram", "top_makes_by_season",
    "top_keys",
]
