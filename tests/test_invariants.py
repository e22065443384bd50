"""Invariants across analyses: counts that must add up, shares that must sum to one, and
answers that must not depend on how Spark partitions the work."""

import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from ticketlens.functions.dates import issue_day
from ticketlens.plans import places, quality, timebins
from ticketlens.plans.common import year_tickets


@pytest.fixture(scope="module")
def path():
    return data_dir("odd")


@pytest.fixture(scope="module")
def year_rows(spark, path):
    return year_tickets(spark, path).count()


@pytest.mark.parametrize("analysis", [timebins.tickets_by_season, timebins.tickets_by_season_compat,
                                      timebins.weekday_code_counts, timebins.weekday_time_bin_counts,
                                      timebins.hour_code_counts
                                      ])
def test_counts_add_up_to_the_year(spark, path, year_rows, analysis):
    assert analysis(spark, path).agg(F.sum("n")).first()[0] == year_rows


def test_shares_sum_to_one(spark, path):
    checks = [(timebins.weekday_code_counts, "violation_code", "share_of_code"),
              (places.precinct_hour_profile, "violation_precinct", "share_of_precinct")]
    for analysis, group, share in checks:
        sums = analysis(spark, path).groupBy(group).agg(F.sum(share).alias("s")).collect()
        assert sums and all(abs(r["s"] - 1.0) < 1e-9 for r in sums), analysis.__name__


def test_out_of_state_shares_sum_to_one(spark, path):
    row = places.out_of_state_code_mix(spark, path).agg(F.sum("home_share"), F.sum("out_share")).first()
    assert abs(row[0] - 1.0) < 1e-9 and abs(row[1] - 1.0) < 1e-9


def test_repeat_intervals_count_every_ticket_after_a_plates_first(spark, path):
    df = year_tickets(spark, path).where("plate_id IS NOT NULL AND plate_id <> 'BLANKPLATE'")
    per_day = df.select("plate_id", issue_day("issue_date").alias("d"), "summons_number").distinct()
    tickets, plates = per_day.count(), per_day.select("plate_id").distinct().count()
    got = quality.plate_repeat_intervals(spark, path).agg(F.sum("n_tickets")).first()[0]
    assert got == tickets - plates
