"""Issue-date parsing, the year filter and seasons."""

import datetime as dt

from pyspark.sql import functions as F

from conftest import data_dir
from ticketlens.functions.dates import issue_day, season, season_compat, utc_date, weekday
from ticketlens.operators.clean import filter_year

DATES = [
    ("2017-01-15", dt.date(2017, 1, 15)),
    ("2016-02-29", dt.date(2016, 2, 29)),
    ("2017-02-29", None),
    ("2017-02-30", None),
    ("02/28/2017", None),
    ("2017-6-5", None),
    ("20170412", None),
    (" 2017-04-12", None),
    ("2017-04-12 ", None),
    ("2017-04-12\n", None),
    ("", None),
    (None, None),
]


def test_issue_day(spark):
    df = spark.createDataFrame([(d,) for d, _ in DATES], "d string")
    got = {r["d"]: r["x"] for r in df.select("d", issue_day("d").alias("x")).collect()}
    for text, expected in DATES:
        assert got[text] == expected, text


def test_seasons(spark):
    df = spark.createDataFrame([(m,) for m in [None, *range(1, 13)]], "m int")
    rows = {r["m"]: (r["s"], r["c"]) for r in df.select("m", season("m").alias("s"), season_compat("m").alias("c")).collect()}
    assert rows[None] == (None, "Winter")
    assert rows[12] == ("Winter", "Autumn")
    assert [rows[m][0] for m in range(1, 13)] == (
        ["Winter"] * 2 + ["Spring"] * 3 + ["Summer"] * 3 + ["Autumn"] * 3 + ["Winter"])
    assert [rows[m][1] for m in range(1, 13)] == (
        ["Winter"] * 2 + ["Spring"] * 3 + ["Summer"] * 3 + ["Autumn"] * 4)


def test_year_filter_keeps_only_valid_days_of_the_year(spark):
    df = spark.createDataFrame([(d,) for d, _ in DATES] + [("2016-12-31",), ("2018-01-01",), ("2017-12-31",)],
                               "issue_date string")
    kept = sorted(r[0] for r in filter_year(df, 2017).collect())
    assert kept == ["2017-01-15", "2017-12-31"]


def test_year_filter_reaches_the_parquet_scan(spark):
    from ticketlens.sources.tables import read_tickets

    plan = filter_year(read_tickets(spark, data_dir("sf0.001")), 2017)._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(issue_date), GreaterThanOrEqual(issue_date,2017-01-01)" in plan


def test_weekday_and_utc_date(spark):
    df = spark.createDataFrame([(dt.date(2017, 1, 1),), (dt.date(2017, 1, 2),)], "d date")
    assert [r[0] for r in df.select(weekday("d")).collect()] == [7, 1]
    instant = dt.datetime(2017, 3, 2, 4, 30, tzinfo=dt.timezone.utc)
    ts = spark.range(1).select(F.lit(instant).alias("t"))
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        row = ts.select(utc_date(F.col("t")).alias("u"), F.to_date("t").alias("local")).first()
        assert (row["u"], row["local"]) == (dt.date(2017, 3, 2), dt.date(2017, 3, 1))
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
