"""SQL text and DataFrame calls agree, and the full report agrees with the analyses."""

from pyspark.sql import functions as F

from compare import normalise
from conftest import data_dir
from ticketlens.plans import rankings, report, sql_views, timebins


def test_sql_and_dataframe_forms_agree(spark):
    path = data_dir("odd")
    assert [tuple(r) for r in sql_views.top_violation_codes_sql(spark, path).collect()] == \
        [tuple(r) for r in rankings.top_violation_codes(spark, path).collect()]
    assert normalise(sql_views.top_codes_by_time_bin_sql(spark, path).collect()) == \
        normalise(timebins.top_codes_by_time_bin(spark, path).collect())


def test_report_checks_uniqueness_once(spark):
    tickets = spark.read.parquet(f"{data_dir('odd')}/tickets.parquet")
    fines = spark.read.parquet(f"{data_dir('odd')}/fines.parquet")
    sections = report.report_sections(tickets, tickets, report.grouped_counts(tickets), fines)
    checks = [s for s in sections if "n_distinct_keys" in s._jdf.queryExecution().analyzed().toString()]
    assert len(checks) == 1
    assert {r["item"] for r in checks[0].collect()} == {"rows", "distinct_summons", "distinct_rows"}
