"""Bounded-error answers against exact counts, and the shape of the physical plans."""

import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from ticketlens.plans import approximate, rankings
from ticketlens.plans.common import year_tickets


def _within(estimate, exact):
    return abs(estimate - exact) <= (2 if exact < 40 else 0.05 * exact)


@pytest.mark.parametrize("name", ["odd", "sf0.01"])
def test_approx_cardinalities(spark, name):
    path = data_dir(name)
    df = year_tickets(spark, path)
    for row in approximate.approx_cardinalities(spark, path).collect():
        exact = df.select(F.count_distinct(row["column_name"])).first()[0]
        assert _within(row["n_distinct"], exact), row


@pytest.mark.parametrize("name", ["odd", "sf0.01"])
def test_approx_distinct_plates_by_state(spark, name):
    path = data_dir(name)
    exact = {r[0]: (r[1], r[2]) for r in year_tickets(spark, path).groupBy("registration_state")
             .agg(F.count(F.lit(1)), F.count_distinct("plate_id")).collect()}
    got = approximate.approx_distinct_plates_by_state(spark, path).collect()
    assert len(got) == len(exact)
    for r in got:
        n, plates = exact[r["registration_state"]]
        assert r["n"] == n and _within(r["n_plates"], plates), r


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_top_k_is_a_single_top_n(spark):
    plan = _plan(rankings.top_violation_codes(spark, data_dir("sf0.001")))
    assert "TakeOrderedAndProject" in plan
    assert "ReadSchema: struct<issue_date:string,violation_code:int>" in plan


def test_top_key_restriction_is_broadcast(spark):
    df = rankings.tickets_in_top_codes(spark, data_dir("sf0.001"))
    df.collect()
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "LeftSemi" in plan


def test_fill_value_is_a_scalar_subquery(spark):
    plan = _plan(rankings.impute_state_placeholder(spark, data_dir("sf0.001")))
    assert "Subquery" in plan and "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def _ticket_scans(plan):
    return plan.count("tickets.parquet]")


def test_plate_gaps_window_runs_over_grouped_days(spark):
    from ticketlens.plans import quality

    plan = _plan(quality.plate_repeat_intervals(spark, data_dir("sf0.001")))
    window_at = plan.index("Window [")
    below = plan[window_at:]
    assert "HashAggregate(keys=[plate_id" in below, plan
