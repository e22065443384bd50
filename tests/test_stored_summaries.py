"""Tickets stored by month, the sketch table of daily plates, listed extracts, season indexes."""

import datetime as dt

import pytest
from pyspark.sql import functions as F
from conftest import data_dir
from ticketlens.plans import approximate, trends
from ticketlens.plans.common import dated_tickets


def test_distinct_plates_of_any_period_come_from_the_daily_sketches(spark, scratch):
    tickets = dated_tickets(spark, data_dir("sf0.1"))
    approximate.write_daily_plates(tickets, f"{scratch}/daily")
    daily = spark.read.parquet(f"{scratch}/daily")
    day = dt.date
    periods = [(day(2016, 7, 1), day(2017, 6, 30)), (day(2017, 1, 10), day(2017, 1, 10)), (day(1990, 1, 1), day(1990, 2, 1)),
               (day(2017, 1, 1), day(2017, 3, 31)), (day(2017, 1, 10), day(2017, 1, 10)), (day(2017, 5, 2), day(2017, 5, 1))]
    asked = {(r["first_day"], r["last_day"]): r for r in approximate.distinct_plates(daily, periods).collect()}
    assert asked.keys() == set(periods)
    months = approximate.distinct_plates(daily).collect()
    assert len(months) == tickets.select(F.trunc("issue_day", "month")).distinct().count() + tickets.select(F.year("issue_day")).distinct().count()
    for row in [*asked.values(), *sorted(months, key=lambda r: -r["n"])[:8]]:
        rows = tickets.where(F.col("issue_day").between(row["first_day"], row["last_day"]))
        n, plates = rows.agg(F.count("*"), F.count_distinct("plate_id")).first()
        assert row["n"] == n and abs(row["n_plates"] - plates) <= (2 if plates < 40 else 0.05 * plates)
    assert "tickets" not in approximate.distinct_plates(daily)._jdf.queryExecution().optimizedPlan().toString()


def test_season_indexes_average_one(spark):
    rows = trends.season_index_by_code(spark, data_dir("sf0.01")).collect()
    codes = {r["violation_code"] for r in rows}
    assert len(rows) == 4 * len(codes)
    for code in codes:
        own = [r for r in rows if r["violation_code"] == code]
        days = sum(r["n_days"] for r in own)
        assert sum(r["season_index"] * r["n_days"] for r in own) / days == pytest.approx(1)
