"""Stored tables that a stream keeps up to date, split into buckets of keys or grown by parts.

A batch writes anew only the buckets whose keys it holds, or adds one part and leaves the earlier
ones. The new files are not seen until :meth:`BucketStore.publish` adds one small file to the log,
which names the current files of every bucket and part written, in any number of tables; all of them
change in that one step or none does. A job
that stops before that leaves the tables as they were, and runs the batch again when it returns.

One job writes to a store at a time; readers may read while it does. Replaced files stay where they
are, so that running readers can finish.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ticketlens.streaming.feed import read_batches

#: Stands in the log for a table that is not split into buckets; the numbers below it for parts.
WHOLE = -1

#: Buckets of a new store. A bucket is written by one task, so choose so many that each holds a few
#: hundred megabytes when the table has its full size; a store keeps the number it began with.
BUCKETS = 16

LOG_SCHEMA = T.StructType([
    T.StructField("step", T.LongType()), T.StructField("table", T.StringType()), T.StructField("bucket", T.IntegerType()),
    T.StructField("written", T.StringType()), T.StructField("buckets", T.IntegerType())])


class BucketStore:
    """The tables under ``folder``; each has a column ``bucket`` made by :meth:`with_bucket`."""

    def __init__(self, spark: SparkSession, folder: str, buckets: int = BUCKETS):
        self.folder, self.buckets = folder.rstrip("/"), buckets
        self._pending: list[tuple] = []
        log = read_batches(spark, f"{self.folder}/log", LOG_SCHEMA)
        newest = log.groupBy("table", "bucket").agg(F.max(F.struct("step", "written", "buckets")).alias("at"))
        current = newest.select("table", "bucket", "at.*").collect()  # a row per bucket or part
        self._current = {(r["table"], r["bucket"]): r["written"] for r in current}
        self._step = max((r["step"] for r in current), default=0)
        if current:
            self.buckets = current[0]["buckets"]

    @property
    def part(self) -> int:
        """The number of the part that is being written; later parts have higher numbers."""
        return self._step + 1

    def with_bucket(self, rows: DataFrame, *key: str) -> DataFrame:
        return rows.withColumn("bucket", F.pmod(F.xxhash64(*key), F.lit(self.buckets)).cast("int"))

    def read(self, spark: SparkSession, table: str, schema: T.StructType, touched_by: DataFrame | None = None) -> DataFrame:
        """The published rows of a table, or only those in the buckets of other rows."""
        wanted = None if touched_by is None else {r["bucket"] for r in touched_by.select("bucket").distinct().collect()}
        schema = T.StructType([f for f in schema.fields if f.name != "bucket"] + [T.StructField("bucket", T.IntegerType())])
        paths = [f"{self.folder}/{table}/written={written}" + (f"/bucket={bucket}" if bucket > WHOLE else "")
                 for (name, bucket), written in sorted(self._current.items())
                 if name == table and (wanted is None or bucket in wanted)]
        if not paths:
            return spark.createDataFrame([], schema)
        found = spark.read.schema(schema).option("basePath", f"{self.folder}/{table}").parquet(*paths)
        return found.select(*schema.fieldNames())

    def write(self, table: str, rows: DataFrame) -> DataFrame:
        """Write whole buckets, to be published later, and return them as read back."""
        spark, written = rows.sparkSession, uuid.uuid4().hex
        path = f"{self.folder}/{table}/written={written}"
        rows.write.partitionBy("bucket").parquet(path)
        found = spark.read.schema(rows.schema).parquet(path)
        self._pending += [(table, r["bucket"], written) for r in found.select("bucket").distinct().collect()]
        return found

    def add(self, table: str, rows: DataFrame) -> DataFrame:
        """Write the next part of a table, to be published later, and return it as read back."""
        written = uuid.uuid4().hex
        path = f"{self.folder}/{table}/written={written}"
        rows.write.parquet(path)
        self._pending.append((table, WHOLE - self.part, written))
        return rows.sparkSession.read.schema(rows.schema).parquet(path)

    def replace(self, table: str, rows: DataFrame, *partitions: str) -> None:
        """Write a whole table, divided by ``partitions`` instead of buckets, to be published later."""
        written = uuid.uuid4().hex
        rows.write.partitionBy(*partitions).parquet(f"{self.folder}/{table}/written={written}")
        self._pending.append((table, WHOLE, written))

    def publish(self, spark: SparkSession) -> None:
        """Make all buckets written since the last time current, in one step."""
        if self._pending:
            rows = [(self._step + 1, *bucket, self.buckets) for bucket in self._pending]
            spark.createDataFrame(rows, LOG_SCHEMA).coalesce(1).write.mode("append").parquet(f"{self.folder}/log")
            self._current |= {(table, bucket): written for table, bucket, written in self._pending}
            self._step, self._pending = self._step + 1, []

    def forget(self) -> None:
        """Leave out what an interrupted batch wrote and did not publish."""
        self._pending = []
