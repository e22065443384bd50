"""The whole exploratory ticket analysis as one job, in one long result table.

Steps, in the order of the original study: load the feed, keep one calendar year, check
shape, coverage, repeats, cardinalities and NULLs, repair the state placeholder, rank codes,
vehicles and precincts, bin times of day and seasons, and price the top codes.

The year's rows are written once under the shared folder. One grouping-sets pass over them
computes every grouped count the rankings need (codes, vehicles, precincts, states, time bins,
seasons and their pairs), and that small table is written too; the rankings then read only
it. Besides the year extract, only the whole-row uniqueness check and the one-pass NULL audit
scan the year's rows. The result is the union of the sections with a uniform layout:

``section`` (what was measured), ``grp`` (the group within the section, e.g. a time bin),
``item`` (the counted value as text), ``n`` (rows), ``value`` (a share or amount, or NULL)
and ``rnk`` (rank within the group where the section ranks).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketlens.functions.clock import clock_hour, clock_hour_compat, time_of_day_bin, time_of_day_bin_compat
from ticketlens.functions.dates import issue_day, season, season_compat
from ticketlens.operators.clean import filter_year
from ticketlens.operators.frequency import frequencies, rank_within
from ticketlens.operators.profile import null_profile, uniqueness
from ticketlens.operators.valuation import average_fines, value_by_key
from ticketlens.plans.common import DEFAULT_YEAR
from ticketlens.session import run_dir
from ticketlens.sources.tables import (
    BAD_PRECINCT,
    STATE_PLACEHOLDER,
    TICKET_COLUMNS,
    TICKET_ROW_KEY,
    read_fines,
    read_tickets,
)

REPORT_COLUMNS = ("section", "grp", "item", "n", "value", "rnk")


def _rows(df: DataFrame, section: str, item: Column, n: Column, grp: Column | None = None,
          value: Column | None = None, rnk: Column | None = None) -> DataFrame:
    return df.select(
        F.lit(section).alias("section"),
        (grp if grp is not None else F.lit(None)).cast("string").alias("grp"),
        item.cast("string").alias("item"),
        n.cast("bigint").alias("n"),
        (value if value is not None else F.lit(None)).cast("double").alias("value"),
        (rnk if rnk is not None else F.lit(None)).cast("int").alias("rnk"),
    )


#: Dimensions of the one-pass grouped counts and the grouping sets the sections read.
DIMENSIONS = ("violation_code", "vehicle_body_type", "vehicle_make", "violation_precinct", "issuer_precinct",
              "registration_state", "time_bin", "time_bin_compat", "season", "season_compat")
GROUPING_SETS = {
    "body": ("vehicle_body_type",),
    "make": ("vehicle_make",),
    "violation_precinct": ("violation_precinct",),
    "state": ("registration_state",),
    "bin_code": ("time_bin", "violation_code"),
    "compat_bin_code": ("time_bin_compat", "violation_code"),
    "compat_season": ("season_compat",),
    "season_code": ("season", "violation_code"),
    "precinct_code": ("issuer_precinct", "violation_code"),
}

#: Counts that are sums over a pair set instead of sets of their own: every ticket of the
#: year has exactly one time bin (NULL included) and one season, so summing a pair table
#: over its other key gives the single-key counts. Each set fewer is one expanded copy fewer
#: of every row in the grouping-sets pass.
DERIVED_SETS = {
    "code": ("bin_code", "violation_code"),
    "bin": ("bin_code", "time_bin"),
    "season": ("season_code", "season"),
    "issuer_precinct": ("precinct_code", "issuer_precinct"),
}


def _grouping_id(columns) -> int:
    """Spark's grouping id of a set: one bit per dimension, set when it is not grouped."""
    gid = 0
    for dim in DIMENSIONS:
        gid = (gid << 1) | (0 if dim in columns else 1)
    return gid


def grouped_counts(year_rows: DataFrame) -> DataFrame:
    """Row counts for every grouping set in one pass over the year's rows.

    Spark expands each row once per grouping set and combines the expanded rows map-side, so
    one scan feeds every ranking of the report and the shuffle carries only partial counts.
    """
    hour = clock_hour("violation_time")
    month = F.month(issue_day("issue_date"))
    binned = year_rows.select(
        *[c for c in DIMENSIONS[:6]],
        time_of_day_bin(hour).alias("time_bin"),
        time_of_day_bin_compat(clock_hour_compat("violation_time")).alias("time_bin_compat"),
        season(month).alias("season"),
        season_compat(month).alias("season_compat"),
    )
    sets = [list(cols) for cols in GROUPING_SETS.values()]
    return binned.groupingSets(sets, *DIMENSIONS).agg(
        F.count(F.lit(1)).alias("n"), F.grouping_id().alias("gid"))


def _slice(counts: DataFrame, name: str) -> DataFrame:
    if name in DERIVED_SETS:
        base, key = DERIVED_SETS[name]
        return _slice(counts, base).groupBy(key).agg(F.sum("n").alias("n"))
    cols = GROUPING_SETS[name]
    return counts.where(F.col("gid") == _grouping_id(cols)).select(*cols, "n")


def _top(counts: DataFrame, section: str, key: str, k: int) -> DataFrame:
    ranked = counts.orderBy(F.desc("n"), F.asc_nulls_last(key)).limit(k)
    return _rows(ranked, section, F.col(key), F.col("n"))


def _top_keys(counts: DataFrame, key: str, k: int, exclude=()) -> DataFrame:
    cond = F.col(key).isNotNull()
    for value in exclude:
        cond = cond & (F.col(key) != F.lit(value))
    return counts.where(cond).orderBy(F.desc("n"), F.asc(key)).limit(k).select(key)


def _ranked(pairs: DataFrame, section: str, group: str, item: str, n: int | None) -> DataFrame:
    ranked = rank_within(pairs, group)
    if n is not None:
        ranked = ranked.where(F.col("rnk") <= n)
    return _rows(ranked, section, F.col(item), F.col("n"), grp=F.col(group), rnk=F.col("rnk"))


def report_sections(tickets: DataFrame, year_rows: DataFrame, counts: DataFrame, fines: DataFrame,
                    k: int = 5, n: int = 3) -> list[DataFrame]:
    """Every section of the study as a list of small DataFrames in the report layout.

    ``counts`` is :func:`grouped_counts` of ``year_rows``; apart from the whole-row
    uniqueness check and the NULL audit, every section reads only those counts.
    """
    sections = []
    by_year = frequencies(tickets.select(F.year(issue_day("issue_date")).alias("year")), "year")
    shape = by_year.agg(F.sum("n").alias("n"))
    sections.append(_rows(shape, "rows", F.lit("all"), F.col("n"), value=F.lit(len(tickets.columns))))
    sections.append(_rows(by_year, "tickets_by_year", F.col("year"), F.col("n")))

    totals = uniqueness(year_rows, "summons_number", TICKET_ROW_KEY)
    figures = (("rows", "n_rows"), ("distinct_summons", "n_distinct_keys"), ("distinct_rows", "n_distinct_rows"))
    laid_out = totals.select(F.inline(F.array(*[
        F.struct(F.lit(item).alias("item"), F.col(n).alias("n")) for item, n in figures])))
    sections.append(_rows(laid_out, "year_rows", F.col("item"), F.col("n")))
    for col, name in (("registration_state", "state"), ("violation_code", "code"),
                      ("violation_precinct", "violation_precinct")):
        distinct = _slice(counts, name).agg(F.count(F.col(col)).alias("n"))
        sections.append(_rows(distinct, "distinct_values", F.lit(col), F.col("n")))
    sections.append(_rows(null_profile(year_rows, TICKET_COLUMNS), "nulls", F.col("column_name"), F.col("n_null")))

    states = _slice(counts, "state")
    fill = _top_keys(states, "registration_state", 1, exclude=[STATE_PLACEHOLDER]).scalar()
    state = F.col("registration_state")
    repaired = (states.select(F.when(state == STATE_PLACEHOLDER, F.coalesce(fill, state)).otherwise(state)
                              .alias("registration_state"), "n")
                .groupBy("registration_state").agg(F.sum("n").alias("n")))
    sections.append(_rows(states, "states_recorded", state, F.col("n")))
    sections.append(_rows(repaired, "states_repaired", state, F.col("n")))
    for key, name in (("violation_code", "code"), ("vehicle_body_type", "body"), ("vehicle_make", "make")):
        sections.append(_top(_slice(counts, name), f"top_{key}", key, k))
    for key in ("violation_precinct", "issuer_precinct"):
        valid = _slice(counts, key).where(F.col(key).isNull() | (F.col(key) != BAD_PRECINCT))
        sections.append(_top(valid, f"top_{key}", key, k))
    busiest = _top_keys(_slice(counts, "issuer_precinct"), "issuer_precinct", n, exclude=[BAD_PRECINCT])
    pairs = _slice(counts, "precinct_code").join(F.broadcast(busiest), "issuer_precinct", "left_semi")
    sections.append(_ranked(pairs, "codes_in_top_precincts", "issuer_precinct", "violation_code", n))

    sections.append(_rows(_slice(counts, "bin"), "tickets_by_time_bin", F.col("time_bin"), F.col("n")))
    sections.append(_ranked(_slice(counts, "bin_code"), "top_codes_by_time_bin", "time_bin", "violation_code", n))
    sections.append(_ranked(_slice(counts, "compat_bin_code"), "top_codes_by_time_bin_compat",
                            "time_bin_compat", "violation_code", n))
    top_codes = _top_keys(_slice(counts, "code"), "violation_code", n)
    pooled = (_slice(counts, "bin_code").join(F.broadcast(top_codes), "violation_code", "left_semi")
              .groupBy("time_bin").agg(F.sum("n").alias("n")))
    sections.append(_top(pooled, "peak_bins_for_top_codes", "time_bin", n))

    sections.append(_rows(_slice(counts, "season"), "tickets_by_season", F.col("season"), F.col("n")))
    sections.append(_rows(_slice(counts, "compat_season"), "tickets_by_season_compat",
                          F.col("season_compat"), F.col("n")))
    sections.append(_ranked(_slice(counts, "season_code"), "top_codes_by_season", "season", "violation_code", n))

    code_counts = _slice(counts, "code").join(F.broadcast(top_codes), "violation_code", "left_semi")
    priced = value_by_key(code_counts, average_fines(fines), "violation_code")
    sections.append(_rows(priced, "revenue_of_top_codes", F.col("violation_code"), F.col("n"),
                          value=F.col("amount")))
    return sections


def ticket_eda_report(spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR,
                      out_dir: str | None = None) -> DataFrame:
    """Run the whole study for ``year`` and return the report table.

    The year's rows and the grouped counts are written to ``out_dir`` (default: a fresh folder
    under the shared folder) and read back, so every section starts from a written table.
    """
    out_dir = out_dir or run_dir(spark, "ticket_eda_report")
    tickets = read_tickets(spark, data_dir)
    filter_year(tickets, year).write.mode("errorifexists").parquet(f"{out_dir}/year_rows")
    year_rows = spark.read.parquet(f"{out_dir}/year_rows")
    grouped_counts(year_rows).write.mode("errorifexists").parquet(f"{out_dir}/grouped_counts")
    counts = spark.read.parquet(f"{out_dir}/grouped_counts")
    sections = report_sections(tickets, year_rows, counts, read_fines(spark, data_dir))
    return reduce(DataFrame.unionByName, sections)
