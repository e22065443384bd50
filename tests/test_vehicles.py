"""Clone suspects and code pairs: made-up tickets with known answers, and the shape of the plans."""

import datetime as dt

from compare import diff, duck, oracle_sql
from conftest import data_dir
from ticketlens.plans import vehicles
from ticketlens.sources.tables import TICKET_SCHEMA


def write_tables(spark, folder, tickets):
    """Made-up tickets: (number, plate, state, day, code, precinct, clock, arrival day)."""
    rows = [(n, plate, state, day, code, None, None, precinct, precinct, clock, dt.datetime(2018, 1, arrived))
            for n, plate, state, day, code, precinct, clock, arrived in tickets]
    spark.createDataFrame(rows, TICKET_SCHEMA).write.parquet(f"{folder}/tickets.parquet")
    precincts = [(1, "A"), (2, "A"), (3, "B")]
    spark.createDataFrame([(p, b, "made-up station") for p, b in precincts], "precinct int, borough string, name string") \
        .write.parquet(f"{folder}/precincts.parquet")


def test_suspects_at_midnight_at_the_limit_and_after_corrections(spark, scratch):
    day, after = "2017-03-01", "2017-03-02"
    write_tables(spark, scratch, [
        (1, "MIDNIGHT", "NY", day, 1, 1, "1150P", 1), (2, "MIDNIGHT", "NY", after, 1, 3, "1220A", 1),  # exactly half an hour
        (3, "LATER", "NY", day, 1, 1, "0100P", 1), (4, "LATER", "NY", day, 1, 3, "0131P", 1),
        (5, "SAME", "NY", day, 1, 1, "0100P", 1), (6, "SAME", "NY", day, 1, 2, "0100P", 1),
        (7, "STATES", "NY", day, 1, 1, "0100P", 1), (8, "STATES", "NJ", day, 1, 3, "0100P", 1),
        (9, "MOVED", "NY", day, 1, 1, "0100P", 1), (10, "MOVED", "NY", day, 1, 3, "0100P", 1), (10, "MOVED", "NY", day, 1, 2, "0100P", 2),
        (11, "BLANKPLATE", "NY", day, 1, 1, "0100P", 1), (12, "BLANKPLATE", "NY", day, 1, 3, "0100P", 1)])
    found = vehicles.cloned_plate_suspects(spark, scratch).collect()
    assert [tuple(r) for r in found] == [
        ("MIDNIGHT", "NY", 2, dt.datetime(2017, 3, 1, 23, 50), dt.datetime(2017, 3, 2, 0, 20))]
    assert {r["plate_id"] for r in vehicles.cloned_plate_suspects(spark, scratch, minutes=31).collect()} == {"MIDNIGHT", "LATER"}
    assert vehicles.cloned_plate_suspects(spark, scratch, minutes=3000).count() == 2


def test_whole_tables_match_reference_sql(spark):
    path = data_dir("sf0.01")
    for name in ("cloned_plate_suspects", "codes_sharing_plates"):
        problems = diff(getattr(vehicles, name)(spark, path), duck(path), oracle_sql(name))
        assert not problems, name + "\n" + "\n".join(problems)


def test_tickets_are_read_once_and_never_joined_to_tickets(spark):
    for job in (vehicles.cloned_plate_suspects, vehicles.codes_sharing_plates):
        plan = job(spark, data_dir("sf0.001"))._jdf.queryExecution().executedPlan().toString()
        assert plan.count("tickets.parquet") == 1 and "SortMergeJoin" not in plan
    suspects = vehicles.cloned_plate_suspects(spark, data_dir("sf0.001"))
    plan = suspects._jdf.queryExecution().executedPlan().toString()
    assert "slot" in plan[plan.index("Window"):]  # a vehicle's days are dealt to different tasks


def test_lift_counts_plates_with_a_single_code(spark, scratch):
    tickets = [(1, "P", "NY", "2017-01-01", 5, 1, None, 1), (2, "P", "NY", "2017-01-01", 7, 1, None, 1),
               (3, "P", "NY", "2017-01-02", 7, 1, None, 1), (4, "Q", "NY", "2017-01-01", 5, 1, None, 1),
               (5, "R", "NY", "2017-01-01", 9, 1, None, 1), (6, None, "NY", "2017-01-01", 9, 1, None, 1)]
    write_tables(spark, scratch, tickets)
    assert [tuple(r) for r in vehicles.codes_sharing_plates(spark, scratch).collect()] == [(5, 7, 1, 1 * 3 / (2 * 1))]


def test_episodes_end_after_a_gap_and_after_a_ticket_elsewhere(spark, scratch):
    first, second, third, fourth = (f"2017-03-0{d}" for d in range(1, 5))
    write_tables(spark, scratch, [
        (1, "CHAIN", "NY", first, 1, 1, "0100P", 1), (2, "CHAIN", "NY", third, 1, 1, "0100P", 1),  # exactly 48 hours
        (3, "CHAIN", "NY", fourth, 1, 1, "0100P", 1),
        (4, "LATER", "NY", first, 1, 1, "0100P", 1), (5, "LATER", "NY", third, 1, 1, "0101P", 1),
        (6, "MOVED", "NY", first, 1, 1, "0100P", 1), (7, "MOVED", "NY", second, 1, 2, "0100P", 1), (8, "MOVED", "NY", third, 1, 1, "0100P", 1),
        (9, "BOTH", "NY", first, 1, 1, "0100P", 1), (10, "BOTH", "NY", first, 1, 2, "0100P", 1), (11, "BOTH", "NY", second, 1, 1, "0100P", 1),
        (12, "ONCE", "NY", first, 1, 1, "0100P", 1), (12, "ONCE", "NY", second, 1, 1, "0100P", 2),  # a correction
        (13, "SAME", "NY", first, 1, 3, "0100P", 1), (14, "SAME", "NY", first, 1, 3, "0100P", 1)])
    found = {r["plate_id"]: (r["violation_precinct"], r["first_at"].day, r["last_at"].day, r["n"])
             for r in vehicles.standing_vehicle_episodes(spark, scratch).collect()}
    assert found == {"CHAIN": (1, 1, 4, 3), "BOTH": (1, 1, 2, 2), "SAME": (3, 1, 1, 2)}
    assert "LATER" in {r["plate_id"] for r in vehicles.standing_vehicle_episodes(spark, scratch, hours=49).collect()}


def test_register_settles_each_column_alone(spark):
    """Made-up plates: ties go to the smaller value, and a missing value is no conflict."""
    rows = [("P", "NY", "ford ", "SUBN"), ("P", "NJ", " FORD", None), ("P", "99", "BMW", "  "), ("P", None, "", "van"),
            ("Q", "99", None, ""), ("BLANKPLATE", "NY", "FORD", "VAN"), (None, "NY", "FORD", "VAN")]
    tickets = spark.createDataFrame(rows, "plate_id string, registration_state string, vehicle_make string, vehicle_body_type string")
    assert sorted(map(tuple, vehicles.register(tickets).collect())) == [
        ("P", "NJ", "FORD", "SUBN", 4, 3), ("Q", None, None, None, 1, 0)]
