"""Larger tables are shared among more tasks, so no task grows with the table."""

import re

import pytest

from conftest import data_dir
from ticketlens.operators import versions
from ticketlens.plans import quality, vehicles


@pytest.mark.parametrize("query", [vehicles.standing_vehicle_episodes, quality.plate_state_changes, quality.plate_ticket_counts])
def test_every_shuffle_grows_with_the_table(spark, monkeypatch, query):
    monkeypatch.setattr(versions, "TASK_ROWS", 100)
    tasks = versions.tasks_for(spark.read.parquet(data_dir("odd") + "/tickets.parquet"))
    plan = query(spark, data_dir("odd"))._jdf.queryExecution().executedPlan().toString()
    assert tasks > 8 and set(re.findall(r"hashpartitioning\(.*, (\d+)\)", plan)) == {str(tasks)}
