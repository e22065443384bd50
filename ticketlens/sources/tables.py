"""The ticket tables: the published feed, its raw CSV export and two small lookups.

Every reader takes the folder that holds the tables and returns a lazy DataFrame, so column
pruning and filters reach the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

#: The ticket feed, one row per published record, in table order.
TICKET_SCHEMA = T.StructType([
    T.StructField("summons_number", T.LongType()),
    T.StructField("plate_id", T.StringType()),
    T.StructField("registration_state", T.StringType()),
    T.StructField("issue_date", T.StringType()),
    T.StructField("violation_code", T.IntegerType()),
    T.StructField("vehicle_body_type", T.StringType()),
    T.StructField("vehicle_make", T.StringType()),
    T.StructField("violation_precinct", T.IntegerType()),
    T.StructField("issuer_precinct", T.IntegerType()),
    T.StructField("violation_time", T.StringType()),
    T.StructField("ingested_at", T.TimestampType()),
])

TICKET_COLUMNS = tuple(f.name for f in TICKET_SCHEMA.fields)

#: The ten record fields of the CSV export, in header order.
RECORD_COLUMNS = TICKET_COLUMNS[:10]

#: The raw export: one row per physical line of a CSV file.
TICKET_LINES_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("line_number", T.LongType()),
    T.StructField("line", T.StringType()),
    T.StructField("received_at", T.TimestampType()),
])

#: Placeholder values the feed uses instead of NULL.
#: Columns that identify a feed row: two rows equal on them are copies of one record.
TICKET_ROW_KEY = ("summons_number", "ingested_at")

STATE_PLACEHOLDER = "99"
PLATE_PLACEHOLDER = "BLANKPLATE"
BAD_PRECINCT = 0


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def read_tickets(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ticket feed with its declared column order."""
    return read_table(spark, data_dir, "tickets").select(*TICKET_COLUMNS)


def read_ticket_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "ticket_lines")


def read_fines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fines per violation code: one row per code, two area fines that may be NULL."""
    return read_table(spark, data_dir, "fines")


def read_precincts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Police precincts with their borough."""
    return read_table(spark, data_dir, "precincts")
