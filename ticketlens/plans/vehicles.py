"""Questions about single vehicles: suspected clones, vehicles left standing, a register of plates, and
the codes that meet on one plate."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ticketlens.functions.clock import event_micros
from ticketlens.operators.versions import pick_version, tasks_for
from ticketlens.plans.common import DEFAULT_YEAR, year_tickets
from ticketlens.session import run_dir
from ticketlens.sources.tables import BAD_PRECINCT, PLATE_PLACEHOLDER, STATE_PLACEHOLDER, read_precincts, read_tickets

MINUTE_MICROS = 60_000_000
DAY_MICROS = 1440 * MINUTE_MICROS

#: Columns that identify a vehicle.
VEHICLE = ("plate_id", "registration_state")


def cloned_plate_suspects(spark: SparkSession, data_dir: str, minutes: int = 30) -> DataFrame:
    """Vehicles ticketed in two boroughs within ``minutes``, a sign of cloned or misread plates.

    Every ticket looks at the tickets of its vehicle (plate and state) up to ``minutes`` before and
    after it; it is suspect when they lie in more than one borough. Returns per vehicle with
    suspect tickets their number ``n_suspect`` and the first and last moment.

    A vehicle's tickets are looked at day by day, with a copy of those close to midnight on the
    neighbouring day, so a fleet plate with many tickets is spread over as many tasks as it has days.
    """
    columns = ("plate_id", "registration_state", "issue_date", "violation_time", "violation_precinct")
    latest = pick_version(read_tickets(spark, data_dir).select("summons_number", *columns, "ingested_at"))
    precincts = read_precincts(spark, data_dir).select(F.col("precinct").alias("violation_precinct"), "borough")
    placed = (latest.where((F.col("plate_id") != PLATE_PLACEHOLDER) & (F.col("registration_state") != STATE_PLACEHOLDER))
              .withColumn("at", event_micros("issue_date", "violation_time")).where("at is not null")
              .join(precincts, "violation_precinct").select("plate_id", "registration_state", "borough", "at"))
    reach = minutes * MINUTE_MICROS
    slot = max(DAY_MICROS, reach)

    def slot_of(micros) -> Column:
        return F.floor(micros / slot)

    near = (Window.partitionBy("plate_id", "registration_state", "slot").orderBy("at").rangeBetween(-reach, reach))
    suspect = (placed.withColumn("slot", F.explode(F.array_distinct(F.array(
        slot_of(F.col("at") - reach), slot_of(F.col("at")), slot_of(F.col("at") + reach)))))
        .withColumn("elsewhere", F.min("borough").over(near) != F.max("borough").over(near))
        .where(F.col("elsewhere") & (F.col("slot") == slot_of(F.col("at")))))
    return suspect.groupBy("plate_id", "registration_state").agg(
        F.count("*").alias("n_suspect"), F.timestamp_micros(F.min("at")).alias("first_at"),
        F.timestamp_micros(F.max("at")).alias("last_at"))


def standing_vehicle_episodes(spark: SparkSession, data_dir: str, hours: int = 48) -> DataFrame:
    """Vehicles that collect ticket after ticket in one precinct, as those left standing do.

    A ticket continues the episode of its vehicle's last one in the same precinct when they are at
    most ``hours`` apart and the vehicle was not ticketed elsewhere in between. Returns the episodes
    of two or more tickets with their first and last moment and number of tickets.

    Tickets of one moment are counted before a vehicle's moments are put in order, so what one task
    orders is bounded by the minutes of the calendar, however often a fleet plate is ticketed. A larger
    table is shared among more tasks.
    """
    tickets = read_tickets(spark, data_dir)
    tasks = tasks_for(tickets)
    latest = pick_version(tickets.select(
        "summons_number", *VEHICLE, "issue_date", "violation_time", "violation_precinct", "ingested_at")
        .repartition(tasks, "summons_number"))
    moments = (latest.where((F.col("plate_id") != PLATE_PLACEHOLDER) & (F.col("registration_state") != STATE_PLACEHOLDER)
                            & (F.col("violation_precinct") != BAD_PRECINCT))
               .select(*VEHICLE, "violation_precinct", event_micros("issue_date", "violation_time").alias("at")).where("at is not null")
               .repartition(tasks, *VEHICLE, "violation_precinct", "at")
               .groupBy(*VEHICLE, "violation_precinct", "at").agg(F.count("*").alias("n"))
               .repartition(tasks, *VEHICLE))  # serves both windows and the last count
    anywhere = Window.partitionBy(*VEHICLE).orderBy("at").rangeBetween(Window.unboundedPreceding, -1)
    here = Window.partitionBy(*VEHICLE, "violation_precinct").orderBy("at")
    before = F.lag("at").over(here)
    continues = (F.col("at") - before <= hours * 60 * MINUTE_MICROS) & (F.col("last_anywhere") == before)
    episodes = (moments.withColumn("last_anywhere", F.max("at").over(anywhere))
                .withColumn("starts", F.when(continues, 0).otherwise(1))
                .withColumn("episode", F.sum("starts").over(here)))
    return (episodes.groupBy(*VEHICLE, "violation_precinct", "episode")
            .agg(F.timestamp_micros(F.min("at")).alias("first_at"), F.timestamp_micros(F.max("at")).alias("last_at"),
                 F.sum("n").alias("n"))
            .where("n >= 2").drop("episode"))


def register(tickets: DataFrame) -> DataFrame:
    """One row per plate with the state, make and body type that most of its tickets record.

    ``tickets`` has one row per ticket. Each column is settled on its own, ties going to the smallest
    value; it is NULL when no ticket has a value. Makes and body types are compared without case and
    surrounding spaces. ``n`` counts the plate's tickets, ``n_conflicting`` those with a value other
    than the settled one. NULL, blank text and the state placeholder are no values.

    Equal tickets of a plate are counted first; what follows sees its different combinations only.
    """
    values = {"registration_state": F.nullif("registration_state", F.lit(STATE_PLACEHOLDER)),
              "vehicle_make": F.upper(F.trim("vehicle_make")), "vehicle_body_type": F.upper(F.trim("vehicle_body_type"))}
    present = {name: F.when(F.trim(value) != "", value).alias(name) for name, value in values.items()}
    kinds = (tickets.where(F.col("plate_id") != PLATE_PLACEHOLDER).select("plate_id", *present.values())
             .groupBy("plate_id", *present).agg(F.count("*").alias("n"))
             .repartition("plate_id"))  # serves every window and the last count
    plate = Window.partitionBy("plate_id")
    for name in present:
        kinds = kinds.withColumn(f"{name}_n", F.sum("n").over(Window.partitionBy("plate_id", name)))
    best = {name: F.min(F.when(F.col(name).isNotNull(), F.struct(-F.col(f"{name}_n"), F.col(name).alias("value")))).over(plate)
            for name in present}
    settled = kinds.withColumns({f"{name}_best": row["value"] for name, row in best.items()})
    differs = [F.coalesce(F.col(name) != F.col(f"{name}_best"), F.lit(False)) for name in present]
    conflict = differs[0] | differs[1] | differs[2]
    return settled.groupBy("plate_id").agg(
        *[F.max(f"{name}_best").alias(name) for name in present], F.sum("n").alias("n"),
        F.sum(F.when(conflict, F.col("n")).otherwise(0)).alias("n_conflicting"))


def vehicle_register(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """The :func:`register` of all plates from the latest version of every ticket, written as a table
    (under the shared folder by default) and read back."""
    folder = folder or run_dir(spark, "vehicle_register")
    columns = ("summons_number", "plate_id", "registration_state", "vehicle_make", "vehicle_body_type", "ingested_at")
    register(pick_version(read_tickets(spark, data_dir).select(*columns))).write.parquet(folder)
    return spark.read.parquet(folder)


def codes_sharing_plates(spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """Pairs of violation codes found on the same plates, and how much more often than by chance.

    However often a plate has a code, it counts once for it. ``lift`` compares ``n_plates``, the plates
    with both codes, with what independent codes would give. Tickets are gathered to one set of
    codes per plate; the pairs of a plate are then bounded by the number of codes, and every total is
    read off the table of pairs. Rows without a code or a real plate are left out.
    """
    tickets = year_tickets(spark, data_dir, year).where(
        (F.col("plate_id") != PLATE_PLACEHOLDER) & F.col("violation_code").isNotNull())
    codes = tickets.groupBy("plate_id").agg(F.sort_array(F.collect_set("violation_code")).alias("codes"))
    # with itself each code counts its plates; the pair without codes counts all plates
    pairs = F.flatten(F.transform("codes", lambda a, i: F.transform(
        F.slice("codes", i + 1, F.size("codes")), lambda b: F.struct(a.alias("code_a"), b.alias("code_b")))))
    nothing = F.lit(None).cast("int")
    counts = (codes.select(F.inline(F.concat(pairs, F.array(F.struct(nothing.alias("code_a"), nothing.alias("code_b"))))))
              .groupBy("code_a", "code_b").agg(F.count("*").alias("n_plates")))

    def plates(condition, *of: str) -> Column:
        return F.max(F.when(condition, F.col("n_plates"))).over(Window.partitionBy(*of))

    alone = F.col("code_a") == F.col("code_b")
    expected = plates(alone, "code_a") * plates(alone, "code_b").cast("double")
    return (counts.withColumn("lift", F.col("n_plates") * plates(F.col("code_a").isNull()) / expected)
            .where("code_a < code_b").select("code_a", "code_b", "n_plates", "lift"))
