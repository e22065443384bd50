"""Data-quality checks across the feed: faulty records, plate histories, conflicting states, make
spellings, and how soon plates come back."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ticketlens.functions.clock import clock_hour
from ticketlens.functions.dates import issue_day, utc_date
from ticketlens.operators.versions import pick_version, tasks_for
from ticketlens.plans.common import DEFAULT_YEAR, year_tickets
from ticketlens.session import run_dir
from ticketlens.sources.tables import (
    PLATE_PLACEHOLDER,
    STATE_PLACEHOLDER,
    TICKET_COLUMNS,
    TICKET_ROW_KEY,
    read_precincts,
    read_tickets,
)


def _real_plates(df: DataFrame) -> DataFrame:
    return df.where(F.col("plate_id").isNotNull() & (F.col("plate_id") != PLATE_PLACEHOLDER))


def plate_ticket_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every plate's history: tickets, distinct codes, first and last valid issue day.

    Rows are first counted per plate, code and day, so a fleet plate holding a few percent of all
    rows is spread over many tasks; what then gathers per plate is bounded by its codes and days. A
    larger table is shared among more tasks.
    """
    tickets = read_tickets(spark, data_dir)
    tasks, key = tasks_for(tickets), ("plate_id", "violation_code", "__day")
    per_day = (_real_plates(tickets).select("plate_id", "violation_code", issue_day("issue_date").alias("__day"))
               .repartition(tasks, *key).groupBy(*key).agg(F.count(F.lit(1)).alias("__n")))
    return per_day.repartition(tasks, "plate_id").groupBy("plate_id").agg(
        F.sum("__n").alias("n"),
        F.count_distinct("violation_code").alias("n_codes"),
        F.min("__day").alias("first_day"),
        F.max("__day").alias("last_day"),
    )


def plate_state_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plates recorded with two or more real registration states, with all their rows."""
    df = _real_plates(read_tickets(spark, data_dir))
    state = F.col("registration_state")
    real_state = F.when(state.isNotNull() & (state != STATE_PLACEHOLDER), state)
    return (df.groupBy("plate_id")
            .agg(F.count_distinct(real_state).alias("n_states"), F.count(F.lit(1)).alias("n"))
            .where(F.col("n_states") >= 2))


def make_spelling_variants(spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """Makes recorded in several spellings that differ only in case or surrounding blanks.

    Rows are first counted per stored value (one row per spelling); the normal form and the
    variant count are then computed over those few rows.
    """
    df = year_tickets(spark, data_dir, year).where(F.col("vehicle_make").isNotNull())
    counts = df.groupBy("vehicle_make").agg(F.count(F.lit(1)).alias("n"))
    normal = F.upper(F.trim(F.col("vehicle_make")))
    with_normal = counts.withColumn("make_normal", normal)
    variants = F.count(F.lit(1)).over(Window.partitionBy("make_normal"))
    return (with_normal.withColumn("__variants", variants).where(F.col("__variants") >= 2)
            .select("make_normal", "vehicle_make", "n"))


def plate_repeat_intervals(spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """How soon ticketed plates are ticketed again, as a histogram of gaps in days.

    A plate's tickets are its distinct summons numbers (copies and corrected versions of a
    ticket count once per issue day). Every ticket of a plate after its first gives one gap:
    the days since the plate's previous ticket, 0 for a second ticket on the same day.
    Returns ``gap_days, n_tickets, n_plates``: tickets that came back after that gap, and
    the plates they belong to. Placeholder and NULL plates are left out.

    Tickets are first reduced to one row per (plate, issue day), so the window that orders a
    plate's days sees at most one row per calendar day: a fleet plate holding a large share
    of all tickets still gives a window partition of a few hundred rows.
    """
    df = _real_plates(year_tickets(spark, data_dir, year)).withColumn("__day", issue_day("issue_date"))
    per_day = df.groupBy("plate_id", "__day").agg(F.count_distinct("summons_number").alias("__n"))
    prev = F.lag("__day").over(Window.partitionBy("plate_id").orderBy("__day"))
    with_prev = per_day.withColumn("__prev", prev)
    gap = F.struct(F.datediff("__day", "__prev").alias("gap_days"),
                   F.when(F.col("__prev").isNotNull(), F.lit(1)).otherwise(F.lit(0)).cast("bigint").alias("cnt"))
    same_day = F.struct(F.lit(0).alias("gap_days"), (F.col("__n") - 1).cast("bigint").alias("cnt"))
    gaps = (with_prev.select("plate_id", F.explode(F.array(gap, same_day)).alias("g"))
            .where(F.col("g.cnt") > 0).select("plate_id", "g.gap_days", "g.cnt"))
    return gaps.groupBy("gap_days").agg(F.sum("cnt").alias("n_tickets"),
                                        F.count_distinct("plate_id").alias("n_plates"))


def plate_state_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plates whose recorded registration state changes over time, across the whole feed.

    Only the latest version of each ticket counts, so a corrected record is no change. A
    plate's history is its distinct (issue day, real state) pairs, taken in day order (on
    a day with two states, in state order). A change is a pair whose state differs from the
    previous pair's. Returns, for plates with at least one change: ``n_days`` with a real
    state, ``n_states``, ``n_changes``, ``first_day``, ``last_day`` and ``kind``:
    ``switch`` for a single change between two states on different days (a re-registration)
    and ``mixed`` otherwise (states going back and forth point to recording errors).
    Placeholder and NULL plates and states, and rows without a valid issue day, are left out.

    The window that orders a plate's history sees one row per day and state, so a fleet
    plate with a large share of all tickets still gives a partition of a few hundred rows.
    A larger table is shared among more tasks.
    """
    state = F.col("registration_state")
    tickets = read_tickets(spark, data_dir)
    tasks, pair = tasks_for(tickets), ("plate_id", "__day", "registration_state")
    current = pick_version(tickets.select("summons_number", "plate_id", "registration_state", "issue_date", "ingested_at")
                           .repartition(tasks, "summons_number"))
    df = (_real_plates(current).where(state.isNotNull() & (state != STATE_PLACEHOLDER))
          .withColumn("__day", issue_day("issue_date")).where(F.col("__day").isNotNull()))
    history = df.select(*pair).repartition(tasks, *pair).distinct().repartition(tasks, "plate_id")
    in_order = Window.partitionBy("plate_id").orderBy("__day", "registration_state")
    changed = F.coalesce(F.lag("registration_state").over(in_order) != state, F.lit(False))
    new_day = F.coalesce(F.lag("__day").over(in_order) != F.col("__day"), F.lit(True))
    per_plate = history.withColumns({"__changed": changed, "__new_day": new_day}).groupBy("plate_id").agg(
        F.count_if("__new_day").cast("bigint").alias("n_days"),
        F.size(F.collect_set("registration_state")).cast("bigint").alias("n_states"),
        F.count("*").alias("__pairs"),
        F.count_if("__changed").cast("bigint").alias("n_changes"),
        F.min("__day").alias("first_day"),
        F.max("__day").alias("last_day"))
    apart = F.col("__pairs") == F.col("n_days")  # no day with two states
    kind = F.when((F.col("n_changes") == 1) & (F.col("n_states") == 2) & apart, F.lit("switch")).otherwise(F.lit("mixed"))
    return per_plate.where(F.col("n_changes") >= 1).withColumn("kind", kind).drop("__pairs")


def with_bad_columns(tickets: DataFrame, precincts: DataFrame) -> DataFrame:
    """Add ``bad_columns``, the names of a record's faulty columns in table order.

    A value is faulty when it is missing, a placeholder or not of its column's form, an issue day
    also when it lies after the record's arrival, a precinct when ``precincts`` does not list it.
    """
    listed = precincts.select("precinct")
    for column in ("violation_precinct", "issuer_precinct"):
        # a row per precinct: small enough for the planner to send to every task
        tickets = tickets.join(listed.withColumnRenamed("precinct", f"listed_{column}"), F.col(column) == F.col(f"listed_{column}"), "left")

    def blank(column: str) -> Column:
        return F.coalesce(F.trim(column), F.lit("")) == ""

    day, code = issue_day("issue_date"), F.col("violation_code")
    faulty = {
        "plate_id": F.coalesce("plate_id", F.lit(PLATE_PLACEHOLDER)) == PLATE_PLACEHOLDER,
        "registration_state": F.coalesce("registration_state", F.lit(STATE_PLACEHOLDER)) == STATE_PLACEHOLDER,
        "issue_date": day.isNull() | (day > utc_date("ingested_at")),
        "violation_code": code.isNull() | ~code.between(1, 99),
        "vehicle_body_type": blank("vehicle_body_type"),
        "vehicle_make": blank("vehicle_make"),
        "violation_precinct": F.col("listed_violation_precinct").isNull(),
        "issuer_precinct": F.col("listed_issuer_precinct").isNull(),
        "violation_time": clock_hour("violation_time").isNull(),
    }
    names = [F.when(faulty[c], F.lit(c)) for c in TICKET_COLUMNS if c in faulty]
    return tickets.select(*TICKET_COLUMNS, F.array_compact(F.array(*names)).alias("bad_columns"))


def check_tickets(tickets: DataFrame, precincts: DataFrame, folder: str) -> tuple[DataFrame, DataFrame]:
    """Divide the records into two tables under ``folder`` and return both.

    ``sound=true`` holds the records without a fault, ``sound=false`` is the quarantine, where
    ``bad_columns`` says what is wrong. Copies make one record. Both are written in one pass.
    """
    judged = with_bad_columns(tickets.dropDuplicates(list(TICKET_ROW_KEY)), precincts)
    judged.withColumn("sound", F.size("bad_columns") == 0).write.partitionBy("sound").parquet(folder)
    stored = tickets.sparkSession.read.schema(judged.schema.add("sound", "boolean")).parquet(folder)
    return stored.where("sound").select(*TICKET_COLUMNS), stored.where("not sound").drop("sound")


def ticket_quality_check(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """The faulty records with the names of their faulty columns, after :func:`check_tickets` has
    written the sound and the faulty ones (under the shared folder by default)."""
    folder = folder or run_dir(spark, "ticket_quality_check")
    _, faulty = check_tickets(read_tickets(spark, data_dir), read_precincts(spark, data_dir), folder)
    return faulty.select(*TICKET_ROW_KEY, "bad_columns")
