"""Tables kept current from the feed: equal after any batches, replays and restarts."""

import datetime as dt
import re

import pytest
from pyspark.sql import functions as F

from compare import normalise
from conftest import data_dir
from ticketlens.operators.versions import pick_version
from ticketlens.sources.tables import TICKET_COLUMNS, TICKET_SCHEMA, read_fines, read_tickets
from ticketlens.streaming import kept_tables
from ticketlens.streaming.store import BucketStore


@pytest.fixture(scope="module")
def tickets(spark):
    return read_tickets(spark, data_dir("odd"))


@pytest.fixture(scope="module")
def landing(tickets, tmp_path_factory):
    """The feed in six files that are in no order at all, so versions arrive late as well."""
    folder = str(tmp_path_factory.mktemp("feed") / "landing")
    tickets.repartition(6).write.parquet(folder)
    return folder


def start_revenue(spark, *args, **options):
    return kept_tables.start_daily_revenue(spark, *args, fines=read_fines(spark, data_dir("odd")), **options)


def plain_history(tickets):
    """Versions of every ticket in plain Python."""
    found, before = [], None
    for row in sorted(set(tickets.collect()), key=lambda r: (r["summons_number"], r["ingested_at"])):
        if before and before["summons_number"] == row["summons_number"]:
            found[-1][12] = row["ingested_at"]
            changed = [c for c in TICKET_COLUMNS[:10] if row[c] != before[c]]
            found.append([*row, found[-1][11] + 1, None, changed])
        else:
            found.append([*row, 1, None, []])
        before = row
    return found


JOBS = {"current": (kept_tables.start_upsert, kept_tables.read_current),
        "history": (kept_tables.start_history, kept_tables.read_history),
        "revenue": (start_revenue, kept_tables.read_daily_revenue)}


def plain(rows):
    return normalise([tuple(tuple(v) if isinstance(v, list) else v for v in r) for r in rows])


def test_a_batch_that_fails_before_publishing_leaves_the_tables(spark, tickets, scratch):
    rows = tickets.where("summons_number % 2 = 0")
    store = BucketStore(spark, scratch, buckets=4)
    kept_tables.merge_current(store, store.with_bucket(rows, "summons_number"))
    store.publish(spark)
    before = plain(kept_tables.read_current(spark, scratch).collect())
    kept_tables.merge_current(store, store.with_bucket(tickets, "summons_number"))  # and then the job is lost
    assert plain(kept_tables.read_current(spark, scratch).collect()) == before == plain(pick_version(rows).collect())


def test_only_touched_buckets_are_written_anew(spark, tickets, scratch):
    """A bucket would hold many more tickets than the one that comes again; only that one is written."""
    store = BucketStore(spark, scratch, buckets=8)
    kept_tables.merge_current(store, store.with_bucket(tickets, "summons_number"))
    store.publish(spark)
    first = store.read(spark, "tickets", TICKET_SCHEMA)
    one = store.with_bucket(tickets.limit(1), "summons_number")
    kept_tables.merge_current(store, one)
    store.publish(spark)
    now = store.read(spark, "tickets", TICKET_SCHEMA)
    assert set(first.inputFiles()) < set(now.inputFiles()) and now.count() == first.count() + 1
    assert BucketStore(spark, scratch, buckets=99).buckets == 8
    assert plain(kept_tables.read_current(spark, scratch).collect()) == plain(pick_version(tickets).collect())


def test_a_new_version_leaves_the_stored_history(spark, scratch):
    """Made-up tickets: the second batch corrects one of them, so only its two versions are written."""
    store = BucketStore(spark, scratch)
    for day, numbers in ((1, range(50)), (2, [7])):
        rows = [(n, f"P{day}", "NY", "2017-01-02", 21, None, None, 5, 5, None, dt.datetime(2017, 2, day)) for n in numbers]
        before = set(store.read(spark, "history", kept_tables.HISTORY_SCHEMA).inputFiles())
        kept_tables.merge_history(store, store.with_bucket(spark.createDataFrame(rows, TICKET_SCHEMA), "summons_number"))
        store.publish(spark)
    stored = store.read(spark, "history", kept_tables.HISTORY_SCHEMA)
    assert before < set(stored.inputFiles()) and stored.count() == 52
    history = kept_tables.read_history(spark, scratch)
    assert history.count() == 51
    assert [(r.version_number, r.valid_to, r.changed_columns) for r in history.where("summons_number = 7").orderBy("version_number").collect()] == [
        (1, dt.datetime(2017, 2, 2), []), (2, None, ["plate_id"])]


def test_only_rows_of_corrected_tickets_move(spark, monkeypatch):
    """More corrected tickets than are sent to every task must not make all others move."""
    monkeypatch.setattr(kept_tables, "MOST_SENT", 100)
    rows = spark.range(50_000).select(F.col("id").alias("number"), (F.col("id") * 2).alias("twice"))
    few = spark.range(0, 50_000, 100).select(F.col("id").alias("number"), F.lit(3).alias("part"))
    joined = {how: kept_tables.join_few(rows, few, how) for how in ("left", "left_semi", "left_anti")}
    for how, found in joined.items():
        assert found.columns == rows.join(few, "number", how).columns
        assert sorted(map(tuple, found.collect()), key=str) == sorted(map(tuple, rows.join(few, "number", how).collect()), key=str)
    moved = spark.sparkContext.accumulator(0)
    near = kept_tables.near_rows(rows, few, few.count())[0]
    near.foreach(lambda row: moved.add(1))
    assert 500 <= moved.value < 5000


def test_a_past_state_can_be_reported_again(spark, tickets, landing, scratch):
    kept_tables.start_history(spark, landing, f"{scratch}/out", f"{scratch}/cp", files_per_batch=6).awaitTermination()
    history = kept_tables.read_history(spark, f"{scratch}/out")
    for moment in (dt.datetime(2016, 1, 1), dt.datetime(2017, 3, 1), dt.datetime(2030, 1, 1)):
        then = pick_version(tickets.where(F.col("ingested_at") <= F.lit(moment)))
        assert plain(kept_tables.tickets_at(history, moment).collect()) == plain(then.collect())


def test_a_corrected_ticket_leaves_its_group(spark, scratch):
    """Made-up tickets: the second batch moves the only ticket of a group to another precinct."""
    fines = spark.createDataFrame([(21, 60, 50)], "violation_code int, fine_high_density int, fine_other int")

    def ticket(number, precinct, code, day):
        return (number, "P", "NY", "2017-01-02", code, None, None, precinct, None, None, dt.datetime(2017, 2, day))

    for rows in ([ticket(1, 5, 21, 1), ticket(2, 7, 99, 1)], [ticket(1, 7, 21, 2), ticket(1, 7, 21, 2)]):
        spark.createDataFrame(rows, TICKET_SCHEMA).coalesce(1).write.mode("append").parquet(f"{scratch}/landing")
        kept_tables.start_daily_revenue(spark, f"{scratch}/landing", f"{scratch}/out", f"{scratch}/cp", fines).awaitTermination()
    day = dt.date(2017, 1, 2)
    assert [tuple(r) for r in kept_tables.read_daily_revenue(spark, f"{scratch}/out").collect()] == [(day, 7, 2, 1, 55.0)]


def plain_alerts(tickets, threshold, days):
    """The first moment with enough different recent tickets per plate, in plain Python."""
    span, found = dt.timedelta(days=days), {}
    rows = {}
    for r in tickets.collect():
        if r["plate_id"] not in (None, "BLANKPLATE"):
            rows.setdefault(r["plate_id"], []).append((r["ingested_at"], r["summons_number"]))
    for plate, seen in rows.items():
        for moment in sorted({at for at, _ in seen}):
            recent = {number for at, number in seen if moment - span < at <= moment}
            if len(recent) >= threshold:
                found[plate] = (plate, moment, len(recent))
                break
    return list(found.values())


def test_alerts_do_not_depend_on_batches_or_restarts(spark, tickets, scratch):
    wanted = normalise(plain_alerts(tickets, 3, 20))
    assert len(wanted) > 100
    days = F.date_diff("ingested_at", F.lit("2016-07-01"))
    for job, length in (("months", 60), ("quarters", 250)):  # each piece arrives, and the job starts again
        for piece in range(800 // length + 1):
            arrived = tickets.where(F.floor(days / length) == piece)
            arrived.repartition(2, "plate_id").write.mode("append").parquet(f"{scratch}/{job}/landing")
            kept_tables.start_repeat_alerts(spark, f"{scratch}/{job}/landing", f"{scratch}/{job}/out", f"{scratch}/{job}/cp", threshold=3,
                                            days=20, files_per_batch=None, buckets=4).awaitTermination()
        assert normalise(kept_tables.read_repeat_alerts(spark, f"{scratch}/{job}/out").collect()) == wanted


def test_alert_rows_move_once_to_their_plate(spark, tickets, scratch, monkeypatch):
    plans = {}

    def recorded(store, table, rows, write=BucketStore.write):
        plans[table] = rows._jdf.queryExecution().executedPlan().toString()
        return write(store, table, rows)

    monkeypatch.setattr(BucketStore, "write", recorded)
    store = BucketStore(spark, scratch)
    kept_tables.merge_alerts(5, 30)(store, store.with_bucket(tickets, "plate_id"))
    moves = re.findall(r"hashpartitioning\((.*), \d+\)", plans["alerts"])
    assert moves and not [m for m in moves if "summons_number" in m or "at#" in m]
