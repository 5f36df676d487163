"""Racing reports and load checks over raw and processed tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.timeparse import clock_text_ms, duration_ms
from ..operators.dedupe import latest_per_key
from ..operators.reshape import flatten_nested, null_profile, pivot_counts
from ..sources.raw import read_raw
from .racing import current_results, processed_fact


def races_without_results(spark: SparkSession, root: str) -> DataFrame:
    """Calendar races with no result row in any drop (an anti join; NULL ids match nothing)."""
    races = read_raw(spark, root, "races")
    results = read_raw(spark, root, "results").select(F.col("raceId"))
    return races.join(results, "raceId", "left_anti").select(
        F.col("raceId").alias("race_id"),
        F.col("year").alias("race_year"),
        "round",
        "name",
        F.col("date").alias("race_date"),
    )


def season_compare(spark: SparkSession, root: str, season_a: int, season_b: int) -> DataFrame:
    """Each driver's points in two seasons side by side (a full-outer comparison in one pass).

    Drivers with a current result in only one of the seasons keep a NULL for the other.
    """
    res = current_results(spark, root, ["points"])
    races = read_raw(spark, root, "races").select("raceId", "year").where(F.col("year").isin(season_a, season_b))
    j = res.select("raceId", "driverId", "points").join(races, "raceId")
    g = j.groupBy(F.col("driverId").alias("driver_id")).agg(
        F.sum(F.when(F.col("year") == season_a, F.col("points").cast("double"))).alias("points_a"),
        F.sum(F.when(F.col("year") == season_b, F.col("points").cast("double"))).alias("points_b"),
    )
    return g.withColumn("diff", F.col("points_b") - F.col("points_a"))


def _laps_once(spark: SparkSession, root: str) -> DataFrame:
    """Lap rows with one row per (race, driver, lap): the newest drop's, exact repeats once."""
    raw = read_raw(spark, root, "lap_times")
    return latest_per_key(raw, ["raceId", "driverId", "lap"], order=["file_date"])


def lap_position_changes(spark: SparkSession, root: str) -> DataFrame:
    """Place on the previous and next lap present, and places gained, for every lap.

    The de-duplication and the window share one partitioning on (race, driver).
    """
    raw = read_raw(spark, root, "lap_times").repartition("raceId", "driverId")
    laps = latest_per_key(raw, ["raceId", "driverId", "lap"], order=["file_date"])
    w = Window.partitionBy("raceId", "driverId").orderBy("lap")
    prev = F.lag("position").over(w)
    return laps.select(
        F.col("raceId").alias("race_id"),
        F.col("driverId").alias("driver_id"),
        "lap",
        "position",
        prev.alias("prev_position"),
        F.lead("position").over(w).alias("next_position"),
        (prev - F.col("position")).alias("gained"),
    )


def fastest_laps_per_race(spark: SparkSession, root: str, n: int = 3) -> DataFrame:
    """The ``n`` fastest laps of each race, ties included (competition rank).

    Filtering directly on the rank lets Spark insert a per-partition group limit before
    the window, so only candidate rows are sorted.
    """
    laps = _laps_once(spark, root).where(F.col("milliseconds").isNotNull())
    w = Window.partitionBy("raceId").orderBy("milliseconds")
    ranked = laps.withColumn("lap_rank", F.rank().over(w)).where(F.col("lap_rank") <= n)
    return ranked.select(
        F.col("raceId").alias("race_id"),
        F.col("driverId").alias("driver_id"),
        "lap",
        "milliseconds",
        "time",
        F.col("lap_rank").cast("int"),
    )


def pit_stop_summary(spark: SparkSession, root: str) -> DataFrame:
    """Stops, total and longest stop time per race and driver, with text durations checked."""
    raw = read_raw(spark, root, "pit_stops")
    stops = latest_per_key(raw, ["raceId", "driverId", "stop"], order=["file_date"])
    parsed = duration_ms(F.col("duration"))
    bad = parsed.isNull() | (parsed != F.col("milliseconds"))
    return stops.groupBy(F.col("raceId").alias("race_id"), F.col("driverId").alias("driver_id")).agg(
        F.count_distinct("stop").alias("stops"),
        F.sum("milliseconds").cast("bigint").alias("total_ms"),
        F.max("milliseconds").alias("longest_ms"),
        F.sum(parsed).cast("bigint").alias("parsed_total_ms"),
        F.count(F.when(bad, 1)).alias("mismatches"),
    )


def lap_time_profile(spark: SparkSession, root: str) -> DataFrame:
    """Count, mean, sample standard deviation and extremes of lap times per race."""
    laps = read_raw(spark, root, "lap_times").distinct()
    return laps.groupBy(F.col("raceId").alias("race_id")).agg(
        F.count("milliseconds").alias("laps"),
        F.avg("milliseconds").alias("mean_ms"),
        F.stddev_samp("milliseconds").alias("stddev_ms"),
        F.min("milliseconds").alias("min_ms"),
        F.max("milliseconds").alias("max_ms"),
    )


def lap_time_text_check(spark: SparkSession, root: str) -> DataFrame:
    """Rows per race whose ``m:ss.fff`` text is unreadable or disagrees with milliseconds."""
    laps = read_raw(spark, root, "lap_times")
    parsed = clock_text_ms(F.col("time"))
    return laps.groupBy(F.col("raceId").alias("race_id")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(parsed.isNull(), 1)).alias("unparsable"),
        F.count(F.when(parsed != F.col("milliseconds"), 1)).alias("mismatched"),
    )


def results_null_profile(spark: SparkSession, root: str) -> DataFrame:
    """NULL count of every raw results column, in table order, with the table's row count."""
    return null_profile(read_raw(spark, root, "results"))


def results_duplicate_keys(spark: SparkSession, root: str) -> DataFrame:
    """Race and driver pairs occurring more than once in the raw results.

    Rows are first folded into distinct whole rows with their multiplicity, so the
    per-key step sees each distinct row once.
    """
    raw = read_raw(spark, root, "results")
    folded = raw.groupBy(*raw.columns).agg(F.count(F.lit(1)).alias("n"))
    g = folded.groupBy(F.col("raceId").alias("race_id"), F.col("driverId").alias("driver_id")).agg(
        F.sum("n").cast("bigint").alias("occurrences"),
        F.count(F.lit(1)).alias("distinct_rows"),
        F.count_distinct("file_date").alias("drops"),
        F.count_distinct("resultId").alias("result_ids"),
    )
    return g.where(F.col("occurrences") > 1)


def team_podium_pivot(spark: SparkSession, root: str) -> DataFrame:
    """Per team, counts of first, second and third places; a place never reached is NULL."""
    res = current_results(spark, root, ["constructorId", "position"]).withColumnRenamed("constructorId", "constructor_id")
    return pivot_counts(res, ["constructor_id"], "position", [1, 2, 3], ["p1", "p2", "p3"])


def team_podium_unpivot(podium: DataFrame) -> DataFrame:
    """One row per team and place, NULL cells kept."""
    return podium.unpivot("constructor_id", ["p1", "p2", "p3"], "place", "finishes")


def team_value_rank(spark: SparkSession, root: str) -> DataFrame:
    """Average and total points per result row for each team, ranked by average.

    The rank runs over one row per team, a bounded set.
    """
    res = processed_fact(spark, root, "results", columns=["constructor_id", "points"])
    teams = read_raw(spark, root, "constructors").select(F.col("constructorId").alias("constructor_id"), F.col("name").alias("team"))
    g = res.groupBy("constructor_id").agg(
        F.count(F.lit(1)).alias("entries"),
        F.sum(F.col("points").cast("double")).alias("total_points"),
        F.avg(F.col("points").cast("double")).alias("avg_points"),
    )
    j = g.join(F.broadcast(teams), "constructor_id")
    rank = F.rank().over(Window.orderBy(F.desc_nulls_last("avg_points")))
    return j.select("constructor_id", "team", "entries", "total_points", "avg_points", rank.cast("int").alias("value_rank"))


def race_nested_results(spark: SparkSession, root: str) -> DataFrame:
    """One nested record per race: facts struct, ordered entrants array, points map.

    Entrants are gathered per race (a grid, so a bounded group) after the per-race
    aggregation; races without results get NULL collections through the outer join.
    """
    res = current_results(spark, root, ["positionOrder", "points"])
    entry = F.struct(
        F.col("positionOrder").alias("position_order"),
        F.col("driverId").alias("driver_id"),
        F.col("points").alias("points"),
    )
    per_race = res.groupBy(F.col("raceId").alias("race_id")).agg(F.array_sort(F.collect_list(entry)).alias("e"))
    entries = F.transform(
        F.col("e"), lambda x: F.struct(x["driver_id"].alias("driver_id"), x["position_order"].alias("position_order"), x["points"].alias("points"))
    )
    # Last entry per driver wins in the map (a driver can hold two current results).
    last_per_driver = F.expr("filter(e, (x, i) -> NOT exists(slice(e, i + 2, size(e)), y -> y.driver_id = x.driver_id))")
    pts = F.map_from_entries(
        F.transform(last_per_driver, lambda x: F.struct(x["driver_id"].cast("string"), x["points"]))
    )
    per_race = per_race.select(
        "race_id",
        entries.alias("entries"),
        F.transform(F.col("e"), lambda x: x["driver_id"]).alias("driver_ids"),
        pts.alias("points_by_driver"),
    )
    races = read_raw(spark, root, "races").select(
        F.col("raceId").alias("race_id"),
        F.struct(F.col("year").alias("year"), F.col("round").alias("round"), F.col("name").alias("name")).alias("race"),
    )
    return races.join(per_race, "race_id", "left").select("race_id", "race", "entries", "driver_ids", "points_by_driver")


def flatten_race_entries(nested: DataFrame) -> DataFrame:
    """Nested race records back to flat columns, one row per entrant, empty races kept."""
    flat = flatten_nested(nested, explode=["entries"], keep=["points_by_driver", "driver_ids"])
    return flat.select(
        "race_id", "race_year", "race_round", "race_name", "entries_driver_id", "entries_position_order", "entries_points"
    )


def results_try_cast(spark: SparkSession, root: str) -> DataFrame:
    """Text result fields as numbers, NULL where the text is not a number; never fails."""
    raw = read_raw(spark, root, "results")
    return raw.select(
        F.col("resultId").alias("result_id"),
        F.col("raceId").alias("race_id"),
        F.col("driverId").alias("driver_id"),
        F.trim(F.col("positionText")).try_cast("int").alias("position_num"),
        F.trim(F.col("statusId")).try_cast("int").alias("status_num"),
        (F.col("time").isNull() | (F.col("time") == F.lit("\\N"))).alias("time_is_missing"),
    )


def circuit_season_grid(spark: SparkSession, root: str) -> DataFrame:
    """Every circuit against every season, with the races held there (0 where none).

    The grid is built without a cartesian join: each circuit row is expanded over the
    calendar span of seasons (a bounded range of years) and then equi-joined to the
    seasons that actually occur, so the work is proportional to circuits x seasons.
    """
    races = read_raw(spark, root, "races").select("raceId", "year", "circuitId")
    span = races.agg(F.min("year").alias("lo"), F.max("year").alias("hi")).collect()[0]
    circuits = read_raw(spark, root, "circuits").select(F.col("circuitId").alias("circuit_id"), F.col("name").alias("circuit_name"))
    if span.lo is None:
        return circuits.select("circuit_id", "circuit_name", F.lit(None).cast("int").alias("season"), F.lit(0).cast("bigint").alias("races_held")).limit(0)
    seasons = races.select(F.col("year").alias("season")).distinct()
    grid = circuits.select("circuit_id", "circuit_name", F.explode(F.sequence(F.lit(span.lo), F.lit(span.hi))).alias("season"))
    grid = grid.join(seasons, "season")
    # Races of circuits missing from the circuit table find no grid cell and drop out here.
    held = races.groupBy(F.col("circuitId").alias("circuit_id"), F.col("year").alias("season")).count()
    out = grid.join(held, ["circuit_id", "season"], "left")
    return out.select("circuit_id", "circuit_name", "season", F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("races_held"))


def season_results_param(spark: SparkSession, table: str, races_table: str, season: int) -> DataFrame:
    """Raw results of table ``table`` for races of ``season``, with names and values bound.

    The table names go through ``IDENTIFIER`` and the season through a typed named
    parameter, so neither is pasted into the SQL text.
    """
    if isinstance(season, bool) or not isinstance(season, int):
        raise TypeError(f"season must be an integer, not {season!r}")
    sql = (
        "SELECT r.resultId AS result_id, r.raceId AS race_id, r.driverId AS driver_id, r.points "
        "FROM IDENTIFIER(:results) AS r JOIN IDENTIFIER(:races) AS c ON r.raceId = c.raceId "
        "WHERE c.year = :season"
    )
    return spark.sql(sql, args={"results": table, "races": races_table, "season": season})


def layered_race_wins(spark: SparkSession, root: str, warehouse: str, prefix: str = "racing") -> DataFrame:
    """Bronze over the raw files, silver renamed by queries, gold wins per driver name.

    Each layer is its own database located under ``warehouse``; every table is replaced
    on rerun. Bronze tables only register the existing files (dropping them keeps the
    data); silver and gold are managed tables built with CREATE TABLE AS SELECT.
    """
    bronze, silver, gold = f"{prefix}_bronze", f"{prefix}_silver", f"{prefix}_gold"
    for db in (bronze, silver, gold):
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {db} LOCATION '{warehouse}/{db}.db'")
    for entity in ("drivers", "results"):
        spark.sql(f"DROP TABLE IF EXISTS {bronze}.{entity}")
        spark.sql(f"CREATE TABLE {bronze}.{entity} USING parquet LOCATION '{root}/{entity}.parquet'")
    spark.sql(f"DROP TABLE IF EXISTS {silver}.drivers")
    spark.sql(
        f"""CREATE TABLE {silver}.drivers USING parquet AS
        SELECT driverId AS driver_id, driverRef AS driver_ref, number, code,
               concat(name.forename, ' ', name.surname) AS name, dob, nationality
        FROM {bronze}.drivers"""
    )
    spark.sql(f"DROP TABLE IF EXISTS {silver}.results")
    spark.sql(
        f"""CREATE TABLE {silver}.results USING parquet AS
        SELECT resultId AS result_id, raceId AS race_id, driverId AS driver_id,
               constructorId AS constructor_id, position, points, file_date
        FROM {bronze}.results"""
    )
    spark.sql(f"DROP TABLE IF EXISTS {gold}.driver_wins")
    spark.sql(
        f"""CREATE TABLE {gold}.driver_wins USING parquet AS
        SELECT d.name, count(*) AS number_of_wins
        FROM {silver}.results r JOIN {silver}.drivers d ON r.driver_id = d.driver_id
        WHERE r.position = 1
        GROUP BY d.name"""
    )
    return spark.table(f"{gold}.driver_wins").orderBy(F.desc("number_of_wins"), "name")



def qualifying_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Each entrant's best qualifying lap and its gap to pole, per race.

    Over processed qualifying (newest drop per entry). The best lap is the fastest of the
    q1, q2 and q3 texts read as ``m:ss.fff`` (empty or unreadable text is ignored); pole is
    the race's fastest best lap. Entrants without any readable time keep NULL figures.
    """
    q = processed_fact(spark, root, "qualifying")
    best = F.least(clock_text_ms(F.col("q1")), clock_text_ms(F.col("q2")), clock_text_ms(F.col("q3")))
    w = Window.partitionBy("race_id")
    return q.select("race_id", "driver_id", "position", best.alias("best_ms")).select(
        "race_id",
        "driver_id",
        "position",
        "best_ms",
        F.min("best_ms").over(w).alias("pole_ms"),
        (F.col("best_ms") - F.min("best_ms").over(w)).alias("gap_ms"),
    )


def pit_stop_strategy(spark: SparkSession, root: str) -> DataFrame:
    """Per race and team: drivers who stopped, stops, first stop lap and mean laps between stops.

    Stops are the newest row per (race, driver, stop); each stopping driver's team comes
    from their current result in that race (the least team id if a driver has two), and
    stops of drivers without a result are left out. The gap is counted between a driver's
    consecutive stops (a window over one driver's stops in one race, a bounded group).
    """
    stops = latest_per_key(read_raw(spark, root, "pit_stops"), ["raceId", "driverId", "stop"], order=["file_date"])
    res = current_results(spark, root, ["constructorId"]).groupBy("raceId", "driverId").agg(F.min("constructorId").alias("constructor_id"))
    w = Window.partitionBy("raceId", "driverId").orderBy("lap", "stop")
    with_gap = stops.select("raceId", "driverId", "lap", (F.col("lap") - F.lag("lap").over(w)).alias("gap"))
    j = with_gap.join(res, ["raceId", "driverId"])
    return j.groupBy(F.col("raceId").alias("race_id"), "constructor_id").agg(
        F.count_distinct("driverId").alias("drivers"),
        F.count(F.lit(1)).alias("stops"),
        F.min("lap").alias("first_stop_lap"),
        F.avg("gap").alias("mean_gap_laps"),
    )
