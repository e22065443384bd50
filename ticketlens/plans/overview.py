"""First look at the feed: shape, schema, years covered, repeats and NULLs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketlens.functions.dates import issue_day
from ticketlens.operators import profile
from ticketlens.operators.versions import pick_version
from ticketlens.plans.common import DEFAULT_YEAR, year_tickets
from ticketlens.sources.tables import TICKET_COLUMNS, TICKET_ROW_KEY, read_table, read_tickets


def schema_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ticket table's columns with 1-based position and simple type name."""
    return profile.schema_profile(spark, read_table(spark, data_dir, "tickets"))


def dataset_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count (every repeat counted) and column count of the ticket table."""
    return profile.shape(read_table(spark, data_dir, "tickets"))


def tickets_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tickets per issue year; rows without a valid ISO issue day form the NULL year."""
    tickets = read_tickets(spark, data_dir)
    return (tickets.groupBy(F.year(issue_day("issue_date")).alias("year"))
            .agg(F.count(F.lit(1)).alias("n")))


def ticket_totals(spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """Rows, distinct summons numbers and distinct whole rows of one year.

    Feed rows equal on summons number and arrival time are copies, so whole rows are told
    apart by those two columns and only they are shuffled.
    """
    return profile.uniqueness(year_tickets(spark, data_dir, year), "summons_number", TICKET_ROW_KEY)


def cardinalities(spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """Exact distinct states, codes and violation precincts of one year."""
    return profile.cardinalities(year_tickets(spark, data_dir, year),
                                 ["registration_state", "violation_code", "violation_precinct"])


def ticket_null_audit(spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """NULL count of all eleven ticket columns of one year, in one pass."""
    return profile.null_profile(year_tickets(spark, data_dir, year), TICKET_COLUMNS)


def preview_rows(spark: SparkSession, data_dir: str, n: int = 6) -> DataFrame:
    """The first ``n`` tickets by summons number, then arrival time."""
    return profile.preview(read_tickets(spark, data_dir), ["summons_number", "ingested_at"], n)


def distinct_tickets(spark: SparkSession, data_dir: str) -> DataFrame:
    """The feed without whole-row repeats; corrected versions stay as separate rows."""
    return profile.distinct_rows(read_tickets(spark, data_dir))


def duplicate_summons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summons numbers on two or more rows, with rows and distinct published versions."""
    return profile.key_repeats(read_tickets(spark, data_dir), "summons_number", "ingested_at")


def latest_ticket_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current state of every ticket: its most recently published row."""
    return pick_version(read_tickets(spark, data_dir), "summons_number", "ingested_at", latest=True)
