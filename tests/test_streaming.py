"""Streaming jobs: final results equal the batch answers, and stops and restarts lose or
repeat nothing."""

import glob
import os

import pytest
from pyspark.sql import functions as F

from compare import normalise

from conftest import data_dir
from ticketlens.operators.versions import pick_version
from ticketlens.sources.tables import read_tickets
from ticketlens.streaming import jobs


def _stage(df, order_col, folder, n_files):
    df.repartitionByRange(n_files, order_col).sortWithinPartitions(order_col).write.parquet(folder)
    for i, path in enumerate(sorted(glob.glob(os.path.join(folder, "part-*")))):
        os.utime(path, (1_600_000_000 + i, 1_600_000_000 + i))


def _run_in_pieces(start, spark, landing, out, checkpoint, stops):
    """Run the job one micro-batch per start for ``stops`` starts, then to the end."""
    for _ in range(stops):
        query = start(spark, landing, out, checkpoint, files_per_batch=1, available_now=False,
                      processing_time="100 milliseconds")
        while query.lastProgress is None or query.lastProgress.get("batchId") is None:
            query.awaitTermination(0.2)
        query.stop()
    start(spark, landing, out, checkpoint, files_per_batch=2).awaitTermination()


@pytest.fixture(scope="module")
def feed(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("feed") / "landing")
    tickets = read_tickets(spark, data_dir("odd"))
    _stage(tickets, "ingested_at", folder, 8)
    return tickets, folder


def test_dedup_passes_each_summons_once(spark, feed, scratch):
    tickets, landing = feed
    _run_in_pieces(jobs.start_dedup, spark, landing, f"{scratch}/out", f"{scratch}/cp", stops=2)
    got = jobs.read_dedup(spark, f"{scratch}/out")
    assert got.count() == got.select("summons_number").distinct().count()
    expected = pick_version(tickets, latest=False)
    assert normalise(got.collect()) == normalise(expected.collect())
    assert not os.path.exists(f"{scratch}/cp/state")  # no second copy of the tickets


def test_daily_counts_survive_restarts(spark, feed, scratch):
    tickets, landing = feed
    _run_in_pieces(jobs.start_daily_code_counts, spark, landing, f"{scratch}/out", f"{scratch}/cp", stops=2)
    got = jobs.read_daily_code_counts(spark, f"{scratch}/out")
    expected = jobs.on_time_daily(tickets, 30).groupBy("issue_day", "violation_code").count()
    assert normalise(got.collect()) == normalise(expected.collect())


def test_copies_and_corrections_in_later_batches_never_pass(spark, scratch):
    """Made-up feed: a ticket, then its copy and a corrected version with an earlier arrival."""
    first = read_tickets(spark, data_dir("odd")).where("registration_state is not null").limit(1).collect()
    rows = spark.createDataFrame(first, read_tickets(spark, data_dir("odd")).schema)
    landing = f"{scratch}/landing"
    earlier = rows.withColumn("ingested_at", F.col("ingested_at") - F.expr("interval 1 day")).withColumn("plate_id", F.lit("X"))
    for batch in (rows, rows, earlier):
        batch.coalesce(1).write.mode("append").parquet(landing)
        jobs.start_dedup(spark, landing, f"{scratch}/out", f"{scratch}/cp").awaitTermination()
    assert normalise(jobs.read_dedup(spark, f"{scratch}/out").collect()) == normalise(first)
