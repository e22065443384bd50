"""Streaming jobs over the live ticket feed and arriving export files.

Every job has a ``start_*`` function that starts the streaming query (state and progress in
``checkpoint_dir``, output under ``out_dir``) and a ``read_*`` function that reads the sink
as the job's current result. Stopping and restarting a job with the same folders resumes it
where it stopped; nothing is lost or written twice.

Lateness rules are row predicates on ``ingested_at`` against the row's own event time, so the
set of counted rows does not depend on how the feed is cut into micro-batches. Event-time
watermarks are deliberately not used for dropping rows: a single mistyped future issue year
would push an event-time watermark decades ahead and silently discard every later row.
Aggregation state is keyed by calendar buckets (day and code, hour and precinct), so it grows
with the calendar, not with the ticket volume.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from ticketlens.functions.clock import clock_hour
from ticketlens.functions.dates import day_start_micros, issue_day
from ticketlens.operators.versions import pick_version, tasks_for
from ticketlens.sources.csv_export import flatten_judged, judge_lines
from ticketlens.sources.tables import RECORD_COLUMNS, TICKET_COLUMNS, TICKET_SCHEMA
from ticketlens.streaming.feed import read_batches, read_export_lines, read_feed, start

DAY_MICROS = 86_400_000_000
HOUR_MICROS = 3_600_000_000

# --------------------------------------------------------------------------- export ingest

RECORD_SCHEMA = T.StructType(
    [T.StructField("file_name", T.StringType()), T.StructField("line_number", T.LongType())]
    + [f for f in TICKET_SCHEMA.fields if f.name in RECORD_COLUMNS])

QUARANTINE_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType()), T.StructField("line_number", T.LongType()),
    T.StructField("line", T.StringType()), T.StructField("reason", T.StringType())])


def _ingest_batch(out_dir: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        # One write per micro-batch: records and quarantine side by side, split by outcome.
        flat = flatten_judged(judge_lines(batch))
        flat.write.mode("overwrite").partitionBy("outcome").parquet(f"{out_dir}/batch={batch_id}")

    return write


def start_export_ingest(spark: SparkSession, landing_dir: str, out_dir: str, checkpoint_dir: str,
                        files_per_batch: int = 1, available_now: bool = True,
                        processing_time: str | None = None) -> StreamingQuery:
    """Ingest arriving export files: typed records and quarantined lines, each exactly once."""
    lines = read_export_lines(spark, landing_dir, files_per_batch)
    return start(lines, _ingest_batch(out_dir), checkpoint_dir, "append", available_now, processing_time)


def read_ingested(spark: SparkSession, out_dir: str) -> tuple[DataFrame, DataFrame]:
    """The ingested ticket records and the quarantined lines."""
    schema = T.StructType(QUARANTINE_SCHEMA.fields + RECORD_SCHEMA.fields[2:])
    all_rows = read_batches(spark, out_dir, schema.add("outcome", T.StringType()))
    records = all_rows.where(F.col("outcome") == "record").select(*RECORD_SCHEMA.fieldNames())
    quarantine = all_rows.where(F.col("outcome") == "quarantine").select(*QUARANTINE_SCHEMA.fieldNames())
    return records, quarantine


# --------------------------------------------------------------------------- first version

def _new_tickets_writer(out_dir: str):
    """Write the first row of every summons number that no earlier micro-batch has passed on.

    The rows passed on are the job's memory, of which only the numbers are read. A micro-batch that
    runs again ignores its own earlier output. More tickets are shared among more tasks.
    """
    number = ("number", "missing")  # a missing summons number is a number like any other

    def keyed(rows: DataFrame) -> DataFrame:
        return rows.withColumns({"number": F.coalesce("summons_number", F.lit(0)), "missing": F.col("summons_number").isNull()})

    def write(batch: DataFrame, batch_id: int) -> None:
        passed = read_batches(batch.sparkSession, out_dir, T.StructType([*TICKET_SCHEMA.fields, T.StructField("batch", T.LongType())]))
        seen = passed.where(F.col("batch") < batch_id).select("summons_number")
        tasks = tasks_for(seen.unionAll(batch.select("summons_number")))
        first = pick_version(keyed(batch.select(*TICKET_COLUMNS)).repartition(tasks, *number), number, latest=False)
        new = first.join(keyed(seen).select(*number).repartition(tasks, *number), list(number), "left_anti")
        new.select(*TICKET_COLUMNS).write.mode("overwrite").parquet(f"{out_dir}/batch={batch_id}")

    return write


def start_dedup(spark: SparkSession, landing_dir: str, out_dir: str, checkpoint_dir: str,
                files_per_batch: int = 1, available_now: bool = True,
                processing_time: str | None = None) -> StreamingQuery:
    """Pass on each ticket once: the first record seen for every summons number."""
    return start(read_feed(spark, landing_dir, files_per_batch), _new_tickets_writer(out_dir), checkpoint_dir, "append",
                 available_now, processing_time)


def read_dedup(spark: SparkSession, out_dir: str) -> DataFrame:
    """Tickets passed on by :func:`start_dedup`: one row per summons number."""
    return read_batches(spark, out_dir, TICKET_SCHEMA).select(*TICKET_COLUMNS)


# --------------------------------------------------------------------------- counts with lateness

def on_time_daily(feed: DataFrame, lateness_days: int) -> DataFrame:
    """Feed rows with an issue day that arrived before the day's end plus the lateness."""
    day = issue_day("issue_date")
    deadline = day_start_micros(day) + F.lit((1 + lateness_days) * DAY_MICROS)
    return (feed.withColumn("issue_day", day)
            .where(F.col("issue_day").isNotNull() & (F.unix_micros("ingested_at") < deadline)))


def _count_writer(out_dir: str, key_cols: list[str]):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.select(*key_cols, "n").write.mode("overwrite").parquet(f"{out_dir}/batch={batch_id}")

    return write


def start_daily_code_counts(spark: SparkSession, landing_dir: str, out_dir: str, checkpoint_dir: str,
                            lateness_days: int = 30, files_per_batch: int = 1, available_now: bool = True,
                            processing_time: str | None = None) -> StreamingQuery:
    """Maintain tickets per issue day and code, dropping rows that arrive too late.

    Update mode: every micro-batch writes the new totals of the keys it touched.
    """
    rows = on_time_daily(read_feed(spark, landing_dir, files_per_batch), lateness_days)
    counts = rows.groupBy("issue_day", "violation_code").agg(F.count(F.lit(1)).alias("n"))
    return start(counts, _count_writer(out_dir, ["issue_day", "violation_code"]), checkpoint_dir,
                 "update", available_now, processing_time)


def read_latest_counts(spark: SparkSession, out_dir: str, schema: T.StructType, key_cols: list[str]) -> DataFrame:
    """Current totals from an update-mode count sink: counts only grow, so the latest is the
    largest."""
    return read_batches(spark, out_dir, schema).groupBy(*key_cols).agg(F.max("n").alias("n"))


DAILY_COUNT_SCHEMA = T.StructType([
    T.StructField("issue_day", T.DateType()), T.StructField("violation_code", T.IntegerType()),
    T.StructField("n", T.LongType())])


def read_daily_code_counts(spark: SparkSession, out_dir: str) -> DataFrame:
    return read_latest_counts(spark, out_dir, DAILY_COUNT_SCHEMA, ["issue_day", "violation_code"])


def on_time_hourly(feed: DataFrame, lateness_days: int) -> DataFrame:
    """Feed rows with an event hour (issue day at the clock hour, UTC) that arrived before
    the hour's end plus the lateness."""
    day = issue_day("issue_date")
    hour = clock_hour("violation_time")
    start_micros = day_start_micros(day) + hour.cast("long") * F.lit(HOUR_MICROS)
    deadline = start_micros + F.lit(HOUR_MICROS + lateness_days * DAY_MICROS)
    return (feed.withColumn("window_start", F.timestamp_micros(start_micros))
            .where(F.col("window_start").isNotNull() & (F.unix_micros("ingested_at") < deadline)))


def start_hourly_precinct_counts(spark: SparkSession, landing_dir: str, out_dir: str, checkpoint_dir: str,
                                 lateness_days: int = 30, files_per_batch: int = 1,
                                 available_now: bool = True, processing_time: str | None = None) -> StreamingQuery:
    """Tickets per violation precinct in one-hour event-time windows, with a lateness limit."""
    rows = on_time_hourly(read_feed(spark, landing_dir, files_per_batch), lateness_days)
    counts = rows.groupBy("violation_precinct", "window_start").agg(F.count(F.lit(1)).alias("n"))
    return start(counts, _count_writer(out_dir, ["violation_precinct", "window_start"]), checkpoint_dir,
                 "update", available_now, processing_time)


HOURLY_COUNT_SCHEMA = T.StructType([
    T.StructField("violation_precinct", T.IntegerType()), T.StructField("window_start", T.TimestampType()),
    T.StructField("n", T.LongType())])


def read_hourly_precinct_counts(spark: SparkSession, out_dir: str) -> DataFrame:
    return read_latest_counts(spark, out_dir, HOURLY_COUNT_SCHEMA, ["violation_precinct", "window_start"])
