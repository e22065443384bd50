"""Streaming sources and exactly-once sinks shared by the streaming jobs.

The live feed lands as Parquet files in a landing folder (tickets in the ticket layout, raw
export lines in the line layout). Jobs read it with Structured Streaming's file source, which
records processed files in the checkpoint, so a restart resumes with the next file.

Sinks use ``foreachBatch`` and write each micro-batch to its own folder ``batch=<id>`` with
overwrite. A micro-batch that is re-run after a failure has the same id and the same input
(both are in the checkpoint's offset log), so it replaces its own earlier output: every batch
lands exactly once.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from ticketlens.sources.tables import TICKET_LINES_SCHEMA, TICKET_SCHEMA


def read_feed(spark: SparkSession, landing_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """The ticket feed as a stream of Parquet files."""
    reader = spark.readStream.schema(TICKET_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(landing_dir)


def read_export_lines(spark: SparkSession, landing_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """Raw export lines (``file_name, line_number, line, received_at``) as a stream."""
    reader = spark.readStream.schema(TICKET_LINES_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(landing_dir)


def batch_writer(out_dir: str) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function writing each micro-batch to ``out_dir/batch=<id>``."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out_dir}/batch={batch_id}")

    return write


def start(stream: DataFrame, sink: Callable[[DataFrame, int], None], checkpoint_dir: str,
          output_mode: str = "append", available_now: bool = True,
          processing_time: str | None = None) -> StreamingQuery:
    """Start a streaming query with a ``foreachBatch`` sink.

    ``available_now`` processes everything that has landed and stops (a scheduled run);
    otherwise the query keeps running and picks up new files every ``processing_time``.
    """
    writer = (stream.writeStream.foreachBatch(sink).outputMode(output_mode)
              .option("checkpointLocation", checkpoint_dir))
    if available_now and processing_time is None:
        writer = writer.trigger(availableNow=True)
    elif processing_time is not None:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def read_batches(spark: SparkSession, out_dir: str, schema) -> DataFrame:
    """All micro-batch outputs under ``out_dir`` as one table (empty when nothing landed)."""
    try:
        return spark.read.schema(schema).parquet(out_dir)
    except Exception as exc:  # an empty sink has no folder yet
        if "PATH_NOT_FOUND" in str(exc) or "Path does not exist" in str(exc):
            return spark.createDataFrame([], schema)
        raise
