"""Comparisons of drivers and races that need more than one pass: strength, stints, line-ups, team mates."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators.dedupe import latest_per_key
from ..operators.layout import task_count
from ..session import run_folder
from ..sources.raw import read_raw

#: Share of a driver's score that is passed on with votes.
DAMPING = 0.85
#: Times that scores are passed on between two writes.
PASSES = 4
#: Laps that one task takes when they are split into stints.
STINT_ROWS_PER_TASK = 250_000


def race_entries(spark: SparkSession, root: str) -> DataFrame:
    """One results row for each race and driver, with the race's season, date and round.

    The newest drop counts, then the greatest result id, points, finishing order and team.
    """
    rows = read_raw(spark, root, "results").select("raceId", "driverId", "file_date", "resultId", "points", "positionOrder", "constructorId")
    one = latest_per_key(rows, ["raceId", "driverId"], order=["file_date", "resultId", "points", "positionOrder", "constructorId"])
    races = read_raw(spark, root, "races").select("raceId", F.col("year").alias("race_year"), "date", "round")
    return one.join(races, "raceId").select(
        F.col("raceId").alias("race_id"), "race_year", "date", "round", F.col("driverId").alias("driver_id"),
        F.col("constructorId").alias("constructor_id"), F.col("positionOrder").alias("position_order"), "points",
    )


def _season_order(*keys: str):
    return Window.partitionBy("race_year", *keys).orderBy("date", "round", "race_id")


# --------------------------------------------------------------------------- strength


def driver_strength(spark: SparkSession, entries: DataFrame, tolerance: float = 5e-4) -> DataFrame:
    """Each driver's strength from who finished ahead of whom; all strengths add up to 1.

    In every race each driver votes for all drivers ahead, and passes their own score on
    with these votes, so beating strong drivers counts for more. Drivers whose careers
    overlap carry scores from one era to the next. ``tolerance`` bounds the relative error.

    The scores are passed on again and again until they settle. Votes are never listed one by
    one: adding up a race's scores from the last driver to the first gives everyone what
    those behind them pass on. Each round is written to the shared folder, so a
    lost executor costs one round.
    """
    folder = run_folder(spark, "strength")
    votes = F.rank().over(Window.partitionBy("race_id").orderBy("position_order")) - 1
    entries.where("position_order IS NOT NULL").select("race_id", "driver_id", "position_order", votes.alias("votes")).write.parquet(f"{folder}/places")
    places = spark.read.parquet(f"{folder}/places")
    career = entries.groupBy("driver_id").agg(F.min("race_year").alias("first_year"), F.max("race_year").alias("last_year"), F.count("*").alias("races"))
    cast = places.groupBy("driver_id").agg(F.sum("votes").alias("votes"))
    career.join(cast, "driver_id", "left").fillna(0, ["votes"]).write.parquet(f"{folder}/drivers")
    drivers = spark.read.parquet(f"{folder}/drivers")
    cast = drivers.select("driver_id", "votes")
    behind = Window.partitionBy("race_id").orderBy(F.desc("position_order")).rangeBetween(Window.unboundedPreceding, -1)

    def passed_on(scores: DataFrame) -> DataFrame:
        given = places.drop("votes").join(scores.where("votes > 0").select("driver_id", (F.col("score") / F.col("votes")).alias("gives")), "driver_id", "left")
        gained = given.withColumn("gained", F.sum("gives").over(behind)).groupBy("driver_id").agg(F.sum("gained").alias("gained"))
        return cast.join(gained, "driver_id", "left").select("driver_id", "votes", (1 + DAMPING * F.coalesce("gained", F.lit(0.0))).alias("score"))

    # everyone starts a pass with 1; what drivers without votes would hand to all alike only scales the scores
    scores, left = cast.withColumn("score", F.lit(1 / (1 - DAMPING))), DAMPING**PASSES
    for step in range(200):
        new = scores
        for _ in range(PASSES):
            new = passed_on(new)
        new.write.parquet(f"{folder}/{step}")
        new = spark.read.parquet(f"{folder}/{step}")
        both = new.join(scores.select("driver_id", F.col("score").alias("before")), "driver_id")
        moved, total, passing, n = both.agg(F.sum(F.abs(F.col("score") - F.col("before"))), F.sum("score"), F.sum(F.when(F.col("votes") > 0, F.col("score"))), F.count("*")).first()
        # further rounds move a geometric series at most, and no score is below 1
        if (moved or 0.0) * left / (1 - left) <= tolerance:
            return drivers.drop("votes").join(new.select("driver_id", (F.col("score") / F.lit(total)).alias("score")), "driver_id")
        # settled scores add up to n and what is passed on; scaled to do so, only their proportions are left to settle
        scores = new.withColumn("score", F.col("score") * (n / (total - DAMPING * (passing or 0.0))))
    raise RuntimeError("scores did not settle")


# --------------------------------------------------------------------------- stints


def stint_pace(laps: DataFrame, stops: DataFrame) -> DataFrame:
    """Per race, driver and stint between pit stops: its laps, mean and best time, and milliseconds lost with each lap.

    The lap of a stop ends its stint. Times of the first lap and of stop laps are left out,
    as they say nothing about pace. Both tables are dealt by race and driver, and each lap
    finds its stint in the driver's few stops of that race, so no range join is needed and a
    driver who races all the time is spread over tasks. There are more tasks for more laps, as
    a task keeps its laps in memory for several steps.
    """
    key = ["raceId", "driverId"]
    tasks = task_count(laps, STINT_ROWS_PER_TASK)
    once = laps.where("lap IS NOT NULL").drop("file_date").repartition(tasks, *key).distinct()
    stopped = stops.groupBy(*key).agg(F.collect_set("lap").alias("stops"))
    joined = once.join(stopped, key, "left").withColumn("stops", F.coalesce("stops", F.array().cast("array<int>")))
    rows = joined.select(
        F.col("raceId").alias("race_id"), F.col("driverId").alias("driver_id"), "lap",
        (F.size(F.filter("stops", lambda s: s < F.col("lap"))) + 1).alias("stint"),
        F.when((F.col("lap") != 1) & ~F.array_contains("stops", F.col("lap")), F.col("milliseconds")).alias("ms"),
    )
    return rows.groupBy("race_id", "driver_id", "stint").agg(
        F.min("lap").alias("first_lap"), F.max("lap").alias("last_lap"), F.count_distinct("lap").alias("laps"),
        F.avg("ms").alias("mean_ms"), F.min("ms").alias("best_ms"), F.regr_slope("ms", "lap").alias("fade_ms"),
    )


# --------------------------------------------------------------------------- seasons and line-ups


def points_by_race(entries: DataFrame) -> DataFrame:
    """One record for each race: a map from driver id, as text, to points."""
    pair = F.struct(F.col("driver_id").cast("string"), "points")
    return entries.groupBy("race_id").agg(F.map_from_entries(F.collect_list(pair)).alias("points"))


def championship_progress(records: DataFrame, races: DataFrame) -> DataFrame:
    """Every driver's points total after each race they entered, from records (race_id, map of points).

    Races of a season are ordered by date, round and id.
    """
    seasons = races.select(F.col("raceId").alias("race_id"), F.col("year").alias("race_year"), "date", "round")
    rows = records.select("race_id", F.explode("points").alias("driver", "points")).join(seasons, "race_id")
    rows = rows.withColumn("driver_id", F.col("driver").cast("long"))
    so_far = _season_order("driver_id").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return rows.select(
        "race_id", "race_year", "driver_id", "points",
        F.sum(F.col("points").cast("double")).over(so_far).alias("points_so_far"), F.count("*").over(so_far).alias("races_so_far"),
    )


def _ordered_drivers(rows: DataFrame, name: str) -> DataFrame:
    """Per race, its drivers by ``place`` and id: a starting grid at most."""
    ordered = F.array_sort(F.collect_list(F.struct("place", "driver_id")))
    return rows.groupBy("race_id").agg(F.transform(ordered, lambda x: x["driver_id"]).alias(name))


def grid_finish_board(races: DataFrame, qualifying: DataFrame, entries: DataFrame) -> DataFrame:
    """Place by place, who qualified and who finished there; the shorter list is filled up with NULL."""
    best = qualifying.groupBy(F.col("raceId").alias("race_id"), F.col("driverId").alias("driver_id")).agg(F.min("position").alias("place"))
    finish = entries.select("race_id", "driver_id", F.col("position_order").alias("place"))
    both = _ordered_drivers(best, "qualified").join(_ordered_drivers(finish, "finished"), "race_id", "full")
    both = both.join(races.select(F.col("raceId").alias("race_id")), "race_id", "left_semi")
    none = F.array().cast("array<bigint>")
    pairs = F.arrays_zip(F.coalesce("qualified", none).alias("qualified"), F.coalesce("finished", none).alias("finished"))
    rows = both.select("race_id", F.posexplode(pairs).alias("at", "pair"))
    return rows.select("race_id", (F.col("at") + 1).alias("place"), F.col("pair.qualified").alias("qualified_driver_id"), F.col("pair.finished").alias("finished_driver_id"))


def race_lineup_changes(results: DataFrame, races: DataFrame) -> DataFrame:
    """Who joined, left and stayed from one race of a season to the next; NULL for a season's first race."""
    lineup = results.groupBy(F.col("raceId").alias("race_id")).agg(F.array_sort(F.collect_set("driverId")).alias("now"))
    seasons = races.select(F.col("raceId").alias("race_id"), F.col("year").alias("race_year"), "date", "round")
    order = _season_order()
    rows = lineup.join(seasons, "race_id").withColumns({"previous_race_id": F.lag("race_id").over(order), "before": F.lag("now").over(order)})
    return rows.select(
        "race_id", "race_year", "previous_race_id", F.array_except("now", "before").alias("joined"),
        F.array_except("before", "now").alias("left_out"), F.array_intersect("now", "before").alias("stayed"),
    )


def teammate_comparison(entries: DataFrame) -> DataFrame:
    """Per season, team and pair of drivers: races together, who was ahead how often, and both drivers' points there.

    A team's few entries of a race are gathered first and paired within that row, so the
    table is never joined to itself.
    """
    entry = F.struct("driver_id", "position_order", F.col("points").cast("double").alias("points"))
    teams = entries.groupBy("race_year", "race_id", "constructor_id").agg(F.collect_list(entry).alias("drivers"))
    one = teams.select("race_year", "constructor_id", "drivers", F.explode("drivers").alias("a"))
    pairs = one.select("race_year", "constructor_id", "a", F.explode(F.filter("drivers", lambda d: d["driver_id"] > F.col("a.driver_id"))).alias("b"))
    ahead = lambda x, y: F.count(F.when(F.col(f"{x}.position_order") < F.col(f"{y}.position_order"), 1))
    return pairs.groupBy("race_year", "constructor_id", F.col("a.driver_id").alias("driver_a"), F.col("b.driver_id").alias("driver_b")).agg(
        F.count("*").alias("races"), ahead("a", "b").alias("a_ahead"), ahead("b", "a").alias("b_ahead"),
        F.sum("a.points").alias("points_a"), F.sum("b.points").alias("points_b"),
    )
