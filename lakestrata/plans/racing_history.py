"""Race by race and over whole careers: gaps on track, decided titles, lap records, spells with a team."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..operators.dedupe import latest_per_key

#: Most points that a driver could take from one race, before and since 2010.
WIN_POINTS = {"until_2009": 10, "since_2010": 25}


def race_gaps(laps: DataFrame) -> DataFrame:
    """Every driver's race time after each lap, their place by it, and the gaps to the leader and to the car ahead.

    A driver's laps count up to the first one that is missing, since later race times would
    be too short. Of repeated laps the newest drop's row counts, then the slower time. That
    choice is made before rows are dealt by race, so only one row of each lap is moved;
    both windows then work on one race at a time, and a driver with very many laps is spread
    over their races.
    """
    once = latest_per_key(laps.select("raceId", "driverId", "lap", "file_date", "milliseconds"), ["raceId", "driverId", "lap"], order=["file_date", "milliseconds"])
    driven = Window.partitionBy("race_id", "driver_id").orderBy("lap")
    rows = once.where("lap >= 1").select(F.col("raceId").alias("race_id"), F.col("driverId").alias("driver_id"), "lap", "milliseconds").repartition("race_id")
    rows = rows.withColumns({"nth": F.row_number().over(driven), "total_ms": F.sum(F.col("milliseconds").cast("long")).over(driven)}).where("nth = lap")
    field = Window.partitionBy("race_id", "lap").orderBy("total_ms")
    total, faster = F.col("total_ms"), field.rangeBetween(Window.unboundedPreceding, -1)
    return rows.select(
        "race_id", "driver_id", "lap", "total_ms", F.rank().over(field).alias("place"),
        (total - F.min(total).over(field)).alias("gap_to_leader_ms"), (total - F.max(total).over(faster)).alias("gap_ahead_ms"),
    )


def title_deciders(entries: DataFrame, races: DataFrame) -> DataFrame:
    """The race of each season after which nobody could catch the leader any more; NULL if there is none.

    A driver's total holds from one of their races to the next, so each entry is repeated for
    the races in between, and every race sees the totals of all drivers without a join of
    drivers with races. Those yet to enter have 0.
    """
    season = Window.partitionBy("year")
    calendar = races.select(F.col("raceId").alias("race_id"), F.row_number().over(season.orderBy("date", "round", "raceId")).alias("nth"), F.count("*").over(season).alias("held"))
    career = Window.partitionBy("race_year", "driver_id").orderBy("nth")
    until = F.coalesce(F.lead("nth").over(career) - 1, F.col("held").cast("int"))
    rows = entries.select("race_id", "race_year", "driver_id", "points").join(calendar, "race_id").withColumns({"total": F.sum(F.col("points").cast("double")).over(career), "until": until})
    after = rows.select("race_year", "driver_id", "total", "held", "race_id", F.col("nth").alias("own"), F.explode(F.sequence("nth", "until")).alias("nth"))
    # a season's drivers, the highest total first
    best = F.sort_array(F.collect_list(F.struct("total", "driver_id")), asc=False)
    tables = after.groupBy("race_year", "nth").agg(F.max(F.when(F.col("own") == F.col("nth"), F.col("race_id"))).alias("race_id"), (F.max("held") - F.col("nth")).alias("races_left"), best.alias("best"))
    lead = F.get("best", F.lit(0))["total"] - F.coalesce(F.get("best", F.lit(1))["total"], F.lit(0.0))
    to_win = F.when(F.col("race_year") < 2010, WIN_POINTS["until_2009"]).otherwise(WIN_POINTS["since_2010"]) * F.col("races_left")
    decided = F.when(F.col("race_id").isNotNull() & (lead > to_win), F.struct("nth", F.get("best", F.lit(0))["driver_id"].alias("driver_id"), "race_id", "races_left", lead.alias("lead")))
    first = tables.select("race_year", decided.alias("decided")).groupBy("race_year").agg(F.min("decided").alias("decided"))
    return first.select("race_year", *[F.col(f"decided.{c}").alias(c) for c in ("driver_id", "race_id", "races_left", "lead")])


def lap_records(laps: DataFrame, races: DataFrame) -> DataFrame:
    """Every race that set a circuit's lap record: who drove it, the record before, and when it was broken.

    Each race is reduced to its fastest lap first, so the history of a circuit is a window
    over its races only. Equalling the record does not set one.
    """
    best = laps.groupBy("raceId").agg(F.min(F.struct("milliseconds", "lap", "driverId")).alias("best"))
    held = races.select("raceId", "circuitId", "date", "round").join(best, "raceId")
    order = Window.partitionBy("circuitId").orderBy("date", "round", "raceId")
    record = F.min("best.milliseconds").over(order.rowsBetween(Window.unboundedPreceding, -1))
    sets = held.withColumn("previous_ms", record).where("previous_ms IS NULL OR best.milliseconds < previous_ms")
    return sets.select(
        F.col("circuitId").alias("circuit_id"), F.col("raceId").alias("race_id"), F.col("date").alias("race_date"), F.col("best.driverId").alias("driver_id"),
        "best.lap", "best.milliseconds", "previous_ms", F.lead("date").over(order).alias("broken_on"),
    )


def driver_team_spells(entries: DataFrame) -> DataFrame:
    """Each driver's unbroken runs of races for one team, with dates, points and best finishes.

    Races the driver missed don't end a spell; a race for another team does.
    """
    career = Window.partitionBy("driver_id").orderBy("date", "round", "race_id")
    moved = ~F.col("constructor_id").eqNullSafe(F.lag("constructor_id").over(career))
    rows = entries.withColumn("moved", moved.cast("int")).withColumn("spell", F.sum("moved").over(career))
    spells = rows.groupBy("driver_id", "spell").agg(
        F.min_by("race_id", F.struct("date", "round", "race_id")).alias("first_race_id"), F.first("constructor_id").alias("constructor_id"),
        F.min("date").alias("first_date"), F.max("date").alias("last_date"), F.count("*").alias("races"),
        F.sum(F.col("points").cast("double")).alias("points"), F.min("position_order").alias("best_finish"),
    )
    return spells.drop("spell").withColumn("career_best", F.min("best_finish").over(Window.partitionBy("driver_id")))


def results_repeats_merged(results: DataFrame) -> DataFrame:
    """Repeated result rows of an entrant as one, with every figure that any of them carries.

    Rows that disagree on team or points stay apart, for someone to settle, with the same
    figures. Repeats are merged inside each task first; the window then sees one row for each
    team and points an entrant was given.
    """
    figures = {"grid": "grid", "laps": "laps", "milliseconds": "milliseconds", "fastestLapSpeed": "fastest_lap_speed"}
    rows = results.groupBy(F.col("raceId").alias("race_id"), F.col("driverId").alias("driver_id"), F.col("constructorId").alias("constructor_id"), "points")
    entrant = Window.partitionBy("race_id", "driver_id")
    greatest: dict[str, Column] = {name: F.max(name).over(entrant) for name in figures.values()}
    return rows.agg(*[F.max(c).alias(name) for c, name in figures.items()]).withColumns(greatest)
