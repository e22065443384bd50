"""Changes of a plate's recorded state, told apart from corrected records."""

import datetime as dt

from ticketlens.plans import quality, rankings
from ticketlens.sources.tables import TICKET_SCHEMA

from conftest import data_dir


def ticket(number, plate, state, day, arrived):
    """A made-up ticket row."""
    return (number, plate, state, day, 21, "SUBN", "FORD", 1, 1, "0100A", dt.datetime(2017, 6, arrived))


def test_a_corrected_ticket_is_no_change(spark, scratch):
    rows = [ticket(1, "A", "NY", "2017-05-01", 1), ticket(1, "A", "NJ", "2017-05-01", 2),
            ticket(2, "B", "NY", "2017-05-01", 1), ticket(3, "B", "NJ", "2017-05-09", 1),
            ticket(4, "C", "NY", "2017-05-01", 1), ticket(5, "C", "NJ", "2017-05-01", 1)]
    spark.createDataFrame(rows, TICKET_SCHEMA).write.parquet(f"{scratch}/tickets.parquet")
    found = {r["plate_id"]: r["kind"] for r in quality.plate_state_changes(spark, scratch).collect()}
    assert found == {"B": "switch", "C": "mixed"}


def test_states_come_largest_first(spark):
    rows = rankings.states_by_frequency(spark, data_dir("sf0.01")).collect()
    assert len(rows) > 20 and [r["n"] for r in rows] == sorted((r["n"] for r in rows), reverse=True)
