"""Tables kept current from the ticket feed: latest tickets, their full history, daily revenue,
alerts on repeat offenders.

Each job reads the feed in micro-batches and merges every batch into a :class:`BucketStore`; no
rows are held in streaming state. Tables of tickets grow by a part with every batch, so a batch costs
no more when the table is large. Merging looks only at a ticket's ``ingested_at``, so neither
the order and size of the batches nor a replayed batch or a restart changes the final tables.
Only the alerts need the feed in order of arrival.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from ticketlens.functions.dates import issue_day
from ticketlens.operators.valuation import average_fines
from ticketlens.operators.versions import pick_version, tasks_for
from ticketlens.sources.tables import PLATE_PLACEHOLDER, TICKET_COLUMNS, TICKET_ROW_KEY, TICKET_SCHEMA
from ticketlens.streaming.feed import read_feed, start
from ticketlens.streaming.store import BUCKETS, BucketStore

Merge = Callable[[BucketStore, DataFrame], None]

#: Up to so many ticket numbers are sent to every task. Of more, every task gets a bitmap with BITS places
#: for each number, in blocks as large as Spark makes them; only rows that it can't rule out move.
MOST_SENT = 2_000_000
BITS, BLOCK = 32, 8 * 4096


def _start(merge: Merge, spark: SparkSession, landing_dir: str, out_dir: str, checkpoint_dir: str, buckets: int,
           files_per_batch: int | None, available_now: bool, processing_time: str | None,
           key: str = "summons_number") -> StreamingQuery:
    store = BucketStore(spark, out_dir, buckets)

    def merge_batch(batch: DataFrame, batch_id: int) -> None:
        store.forget()
        merge(store, store.with_bucket(batch.select(*TICKET_COLUMNS), key))
        store.publish(batch.sparkSession)

    return start(read_feed(spark, landing_dir, files_per_batch), merge_batch, checkpoint_dir, "append",
                 available_now, processing_time)


# --------------------------------------------------------------------------- tickets in parts

MOVED_SCHEMA = T.StructType([
    T.StructField("number", T.LongType()), T.StructField("stored", T.BooleanType()), T.StructField("part", T.LongType())])


def _numbered(rows: DataFrame) -> DataFrame:
    """Add a ``number`` to find tickets by. Missing ones share the number 0, until they are merged."""
    return rows.withColumn("number", F.coalesce("summons_number", F.lit(0)))


def near_rows(rows: DataFrame, numbers: DataFrame, count: int) -> tuple[DataFrame, DataFrame]:
    """Split rows into those that may have one of ``count`` numbers and those that surely have none."""
    place = F.pmod(F.xxhash64("number"), F.lit(BITS * count))
    block, bit = F.floor(place / BLOCK), (place % BLOCK).cast("int")
    blocks = numbers.groupBy(block.alias("block")).agg(F.bitmap_construct_agg(bit).alias("bits"))
    byte = F.conv(F.hex(F.substring("bits", F.floor(bit / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    found = F.coalesce(F.getbit(byte, bit % 8) == 1, F.lit(False))
    marked = rows.withColumn("block", block).join(F.broadcast(blocks), "block", "left").withColumn("found", found)
    return marked.where("found").select(*rows.columns), marked.where("not found").select(*rows.columns)


def join_few(rows: DataFrame, numbers: DataFrame, how: str) -> DataFrame:
    """Join rows with distinct numbers that most of them don't have, without moving those.

    ``how`` is ``left``, ``left_semi`` or ``left_anti``.
    """
    count = numbers.count()
    if count <= MOST_SENT:
        return rows.join(F.broadcast(numbers), "number", how)
    near, far = near_rows(rows, numbers, count)
    near = near.join(numbers, "number", how)
    return near if how == "left_semi" else near.unionByName(far, allowMissingColumns=True)


def read_tickets_of(store: BucketStore, spark: SparkSession, table: str, schema: T.StructType,
                    among: DataFrame | None = None) -> DataFrame:
    """The rows of a table of tickets, or only those with a ``number`` in ``among``, without those that
    moved to a later part."""
    rows = _numbered(store.read(spark, table, T.StructType([*schema.fields, T.StructField("part", T.LongType())])))
    moved = store.read(spark, "moved", MOVED_SCHEMA).where("stored")
    if among is not None:
        rows, moved = join_few(rows, among, "left_semi"), join_few(moved, among, "left_semi")
    moved = moved.groupBy("number").agg(F.max("part").alias("moved_to"))
    return join_few(rows, moved, "left").where("moved_to is null or part >= moved_to").select(*schema.fieldNames())


def merge_tickets(store: BucketStore, table: str, schema: T.StructType, batch: DataFrame,
                  merged: Callable[[DataFrame, DataFrame], DataFrame]) -> DataFrame:
    """Add a part with the batch's tickets and return it.

    Most tickets come once. Their rows in ``batch``, which have the columns of the table, are written as
    they are. ``merged`` makes the new rows of all other tickets from those stored and those that
    arrived. These tickets move to the new part; their earlier rows no longer count.
    """
    spark, columns = batch.sparkSession, schema.fieldNames()
    rows = _numbered(batch.select(*columns))
    known = _numbered(store.read(spark, table, schema))
    numbers = known.select("number", F.lit(True).alias("stored")).unionAll(rows.select("number", F.lit(False).alias("stored")))
    found = numbers.repartition(tasks_for(numbers), "number").groupBy("number").agg(
        F.bool_or("stored").alias("stored"), F.count("*").alias("n"), F.count_if(~F.col("stored")).alias("arrived"))
    moved = store.add("moved", found.where("arrived > 0 and n > 1").select("number", "stored", F.lit(store.part).cast("long").alias("part")))
    several = moved.select("number")
    earlier = read_tickets_of(store, spark, table, schema, among=moved.where("stored").select("number"))
    again = merged(earlier, join_few(rows, several, "left_semi").select(*columns)).select(*columns)
    once = join_few(rows, several, "left_anti").select(*columns)
    return store.add(table, once.unionAll(again).withColumn("part", F.lit(store.part).cast("long")))


# --------------------------------------------------------------------------- current state


def merge_current(store: BucketStore, batch: DataFrame) -> None:
    """Insert new tickets and replace those of which the batch holds a later version."""
    merge_tickets(store, "tickets", TICKET_SCHEMA, batch, lambda stored, arrived: pick_version(stored.unionAll(arrived)))


def start_upsert(spark: SparkSession, landing_dir: str, out_dir: str, checkpoint_dir: str, files_per_batch: int | None = 1,
                 available_now: bool = True, processing_time: str | None = None, buckets: int = BUCKETS) -> StreamingQuery:
    """Merge the feed into a table with one row per summons number, its latest version."""
    return _start(merge_current, spark, landing_dir, out_dir, checkpoint_dir, buckets, files_per_batch, available_now,
                  processing_time)


def read_current(spark: SparkSession, out_dir: str) -> DataFrame:
    """The latest version of every ticket merged so far."""
    return read_tickets_of(BucketStore(spark, out_dir), spark, "tickets", TICKET_SCHEMA)


# --------------------------------------------------------------------------- history

HISTORY_SCHEMA = T.StructType(TICKET_SCHEMA.fields + [
    T.StructField("version_number", T.IntegerType()), T.StructField("valid_to", T.TimestampType()),
    T.StructField("changed_columns", T.ArrayType(T.StringType()))])


def with_validity(versions: DataFrame) -> DataFrame:
    """Number the versions of each ticket, end each where the next begins, and name what changed.

    ``versions`` has one row per summons number and ``ingested_at``.
    """
    in_order = Window.partitionBy("summons_number").orderBy("ingested_at")

    def changed(column: str) -> Column:
        return F.when(~F.col(column).eqNullSafe(F.lag(column).over(in_order)), F.lit(column))

    number = F.row_number().over(in_order)
    changes = F.array_compact(F.array(*[changed(c) for c in TICKET_COLUMNS if c not in TICKET_ROW_KEY]))
    return versions.withColumns({
        "version_number": number, "valid_to": F.lead("ingested_at").over(in_order),
        "changed_columns": F.when(number == 1, F.array().cast("array<string>")).otherwise(changes)})


def merge_history(store: BucketStore, batch: DataFrame) -> None:
    """Add the batch's versions, ending the versions that they replace."""

    def merged(stored: DataFrame, arrived: DataFrame) -> DataFrame:
        return with_validity(stored.unionAll(arrived).select(*TICKET_COLUMNS).dropDuplicates(list(TICKET_ROW_KEY)))

    first = batch.withColumns({
        "version_number": F.lit(1), "valid_to": F.lit(None).cast("timestamp"), "changed_columns": F.array().cast("array<string>")})
    merge_tickets(store, "history", HISTORY_SCHEMA, first, merged)


def start_history(spark: SparkSession, landing_dir: str, out_dir: str, checkpoint_dir: str, files_per_batch: int | None = 1,
                  available_now: bool = True, processing_time: str | None = None, buckets: int = BUCKETS) -> StreamingQuery:
    """Keep every published version of each ticket with the time it was valid."""
    return _start(merge_history, spark, landing_dir, out_dir, checkpoint_dir, buckets, files_per_batch, available_now,
                  processing_time)


def read_history(spark: SparkSession, out_dir: str) -> DataFrame:
    """All versions: the ticket columns, ``version_number`` from 1, ``valid_to`` (NULL for the
    latest) and ``changed_columns``, those that differ from the version before."""
    return read_tickets_of(BucketStore(spark, out_dir), spark, "history", HISTORY_SCHEMA)


def tickets_at(history: DataFrame, moment: dt.datetime | Column) -> DataFrame:
    """The tickets as the feed showed them at ``moment``, one row per summons number."""
    at = moment if isinstance(moment, Column) else F.lit(moment)
    return history.where((F.col("ingested_at") <= at) & (F.col("valid_to").isNull() | (F.col("valid_to") > at))).select(
        *TICKET_COLUMNS)


# --------------------------------------------------------------------------- daily revenue

_GROUP = [T.StructField("issue_day", T.DateType()), T.StructField("violation_precinct", T.IntegerType())]
_COUNTED = T.StructType([T.StructField("ingested_at", T.TimestampType()), *_GROUP, T.StructField("fine", T.DoubleType())])
PRICED_SCHEMA = T.StructType([
    T.StructField("summons_number", T.LongType()), T.StructField("counted", _COUNTED), T.StructField("counted_before", _COUNTED)])
REVENUE_SCHEMA = T.StructType(_GROUP + [
    T.StructField("n", T.LongType()), T.StructField("n_priced", T.LongType()), T.StructField("amount", T.DoubleType())])


def _sums(rows: DataFrame, *key: str) -> DataFrame:
    return rows.groupBy(*key).agg(*[F.sum(c).alias(c) for c in ("n", "n_priced", "amount")])


def merge_revenue(fines: DataFrame) -> Merge:
    """Count new tickets in, and take corrected ones out of the group and amount they had.

    What a ticket was counted as is stored with it, so a later change of the fines does not
    disturb what is taken back.
    """
    rates = average_fines(fines)

    def merged(stored: DataFrame, arrived: DataFrame) -> DataFrame:
        rows = stored.withColumn("stored", F.lit(1)).unionAll(arrived.withColumn("stored", F.lit(0)))
        return rows.groupBy("summons_number").agg(
            F.max_by("counted", F.struct("counted.ingested_at", "stored")).alias("counted"),
            F.max(F.when(F.col("stored") == 1, F.col("counted"))).alias("counted_before"))

    def merge(store: BucketStore, batch: DataFrame) -> None:
        new = batch.join(rates, "violation_code", "left").select("summons_number", F.struct(
            "ingested_at", issue_day("issue_date").alias("issue_day"), "violation_precinct", "fine").alias("counted"),
            F.lit(None).cast(_COUNTED).alias("counted_before"))
        written = merge_tickets(store, "priced_tickets", PRICED_SCHEMA, new, merged)

        moved = written.where("counted_before is null or counted.ingested_at > counted_before.ingested_at")
        signed = moved.select(F.inline(F.array(F.struct(F.lit(1).alias("sign"), F.col("counted").alias("row")),
                                               F.struct(F.lit(-1).alias("sign"), F.col("counted_before").alias("row")))))
        priced = F.col("row.fine").isNotNull().cast("int")
        changes = signed.where("row is not null").select(
            "row.issue_day", "row.violation_precinct", F.col("sign").cast("long").alias("n"),
            (F.col("sign") * priced).cast("long").alias("n_priced"),
            (F.col("sign") * F.coalesce("row.fine", F.lit(0.0))).alias("amount"))
        group = ("issue_day", "violation_precinct")
        changes = store.with_bucket(_sums(changes, *group), *group)
        groups = store.read(batch.sparkSession, "revenue", REVENUE_SCHEMA, touched_by=changes)
        store.write("revenue", _sums(groups.unionByName(changes).repartition("bucket"), "bucket", *group))

    return merge


def start_daily_revenue(spark: SparkSession, landing_dir: str, out_dir: str, checkpoint_dir: str, fines: DataFrame,
                        files_per_batch: int | None = 1, available_now: bool = True, processing_time: str | None = None,
                        buckets: int = BUCKETS) -> StreamingQuery:
    """Keep the estimated fine revenue per issue day and violation precinct current."""
    return _start(merge_revenue(fines), spark, landing_dir, out_dir, checkpoint_dir, buckets, files_per_batch,
                  available_now, processing_time)


def read_daily_revenue(spark: SparkSession, out_dir: str) -> DataFrame:
    """Tickets ``n``, those with a fine ``n_priced`` and the sum of their fines per day and precinct.

    NULL days and precincts are groups of their own; groups that lost their last ticket are gone.
    """
    groups = BucketStore(spark, out_dir).read(spark, "revenue", REVENUE_SCHEMA).where("n > 0")
    amount = F.when(F.col("n_priced") > 0, F.col("amount")).otherwise(F.lit(0.0))
    return groups.withColumn("amount", amount).select(*REVENUE_SCHEMA.fieldNames())


# --------------------------------------------------------------------------- repeat offenders

PLATE = ("bucket", "plate_id")
RECENT_SCHEMA = T.StructType([
    T.StructField("plate_id", T.StringType()), T.StructField("summons_number", T.LongType()),
    T.StructField("ingested_at", T.TimestampType())])
ALERT_SCHEMA = T.StructType([
    T.StructField("plate_id", T.StringType()), T.StructField("alerted_at", T.TimestampType()), T.StructField("n", T.LongType())])


def first_alerts(rows: DataFrame, threshold: int, days: int) -> DataFrame:
    """The first moment at which a plate has ``threshold`` different tickets from the last ``days`` days.

    A row counts from its arrival until it is ``days`` old or its ticket arrives again, whichever is
    first; the running total of these comings and goings is the number of different recent tickets.
    """
    several = F.count("*").over(Window.partitionBy(*PLATE)) >= threshold  # most plates have too few rows at all
    rows = rows.withColumn("several", several).where("several").drop("several")
    again = F.lead("ingested_at").over(Window.partitionBy(*PLATE, "summons_number").orderBy("ingested_at"))
    until = F.least(again, F.col("ingested_at") + F.make_dt_interval(F.lit(days)))
    steps = rows.withColumn("until", until).select(*PLATE, F.inline(F.array(
        F.struct(F.col("ingested_at").alias("at"), F.lit(1).alias("step")), F.struct(F.col("until").alias("at"), F.lit(-1).alias("step")))))
    recent = F.sum("step").over(Window.partitionBy(*PLATE).orderBy("at"))
    reached = (steps.groupBy(*PLATE, "at").agg(F.sum("step").alias("step"))
               .withColumn("n", recent).where(F.col("n") >= threshold))
    return reached.groupBy(*PLATE).agg(F.min("at").alias("alerted_at"), F.min_by("n", "at").alias("n"))


def merge_alerts(threshold: int, days: int) -> Merge:
    """Raise alerts for plates that a batch brings to the threshold, once each.

    Rows are remembered for ``days`` days. Rows of plates with an earlier alert can't change it and
    are left out at once, so plates with very many tickets don't pile up.
    """

    def merge(store: BucketStore, batch: DataFrame) -> None:
        spark = batch.sparkSession
        arrivals = batch.groupBy("bucket").agg(F.max("ingested_at").alias("newest")).collect()  # a row per bucket
        touched = spark.createDataFrame(arrivals, "bucket int, newest timestamp")
        raised = store.read(spark, "alerts", ALERT_SCHEMA, touched_by=touched)
        known = store.read(spark, "recent_tickets", RECENT_SCHEMA, touched_by=touched)
        rows = batch.where(F.col("plate_id") != PLATE_PLACEHOLDER).select("bucket", *RECENT_SCHEMA.fieldNames())
        tasks = tasks_for(known.select("bucket").unionAll(batch.select("bucket")))
        settled = raised.select(*PLATE, "alerted_at")
        # all that follows is done per plate, so the rows move only once
        rows = known.unionByName(rows).repartition(tasks, *PLATE).join(settled, list(PLATE), "left").where(
            "alerted_at is null or ingested_at <= alerted_at").drop("alerted_at")
        alerts = raised.unionByName(first_alerts(rows, threshold, days))
        first = F.min(F.struct("alerted_at", (-F.col("n")).alias("n")))  # of one moment, the fullest count
        store.write("alerts", alerts.repartition("bucket").groupBy(*PLATE).agg(first.alias("first")).select(
            *PLATE, "first.alerted_at", (-F.col("first.n")).alias("n")))
        newest = max((r["newest"] for r in arrivals if r["newest"] is not None), default=None)
        if newest is not None:
            recent = rows.where(F.col("ingested_at") > F.lit(newest - dt.timedelta(days=days))).distinct()
            store.write("recent_tickets", recent.repartition("bucket"))

    return merge


def start_repeat_alerts(spark: SparkSession, landing_dir: str, out_dir: str, checkpoint_dir: str, threshold: int = 5, days: int = 30,
                        files_per_batch: int | None = 1, available_now: bool = True, processing_time: str | None = None,
                        buckets: int = BUCKETS) -> StreamingQuery:
    """Alert on plates as soon as ``threshold`` tickets of theirs arrive within ``days`` days.

    The feed has to land in order of ``ingested_at``; how it is cut into files and batches does not matter.
    """
    return _start(merge_alerts(threshold, days), spark, landing_dir, out_dir, checkpoint_dir, buckets, files_per_batch,
                  available_now, processing_time, key="plate_id")


def read_repeat_alerts(spark: SparkSession, out_dir: str) -> DataFrame:
    """Alerted plates with the moment ``alerted_at`` and their recent tickets ``n`` at that moment."""
    return BucketStore(spark, out_dir).read(spark, "alerts", ALERT_SCHEMA).select(*ALERT_SCHEMA.fieldNames())
