"""Racing feed: raw drops to processed tables to presentation tables.

Layers
  raw           weekly drops as delivered (``sources.raw``)
  processed     typed, renamed, de-duplicated, lineage-stamped (``ingest_*``)
  presentation  results joined to their dimensions, standings and normalized points

Each processed fact table is defined as "the table after ingesting every drop up to P
in date order". ``processed_*`` compute that state in one pass (``operators.replay``);
``ingest_drop`` performs the same step for a single new drop against a stored table, which
is how a weekly run works.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators.dedupe import latest_per_key
from ..operators.merge import merge_frames
from ..operators.replay import one_row_per_drop, replay_upserts
from ..sources.raw import read_drop, read_raw, read_upto
from ..sources.tables import VersionedTable, list_files

DEFAULT_SOURCE = "feed"


def _clock(run_ts: Column | str | None) -> Column:
    if run_ts is None:
        return F.current_timestamp()
    if isinstance(run_ts, str):
        return F.to_timestamp(F.lit(run_ts))
    return run_ts


def _date(p: str | None) -> Column:
    return F.lit(p).cast("date")


def stamp_lineage(df: DataFrame, source: str, file_date: Column, run_ts: Column | str | None) -> DataFrame:
    """Add ``data_source``, ``file_date`` and ``ingestion_date`` load metadata."""
    return df.withColumns(
        {
            "data_source": F.lit(source),
            "file_date": file_date.cast("date"),
            "ingestion_date": _clock(run_ts),
        }
    )


# --------------------------------------------------------------------------- snapshots


def circuits_processed(raw: DataFrame, file_date: str, source: str = DEFAULT_SOURCE, run_ts=None) -> DataFrame:
    df = raw.select(
        F.col("circuitId").alias("circuit_id"),
        F.col("circuitRef").alias("circuit_ref"),
        "name",
        "location",
        "country",
        F.col("lat").alias("latitude"),
        F.col("lng").alias("longitude"),
        F.col("alt").alias("altitude"),
    )
    return stamp_lineage(df, source, _date(file_date), run_ts)


def constructors_processed(raw: DataFrame, file_date: str, source: str = DEFAULT_SOURCE, run_ts=None) -> DataFrame:
    df = raw.select(
        F.col("constructorId").alias("constructor_id"),
        F.col("constructorRef").alias("constructor_ref"),
        "name",
        "nationality",
    )
    return stamp_lineage(df, source, _date(file_date), run_ts)


def full_name(name: Column) -> Column:
    """``forename surname`` exactly as stored; NULL when either part (or the struct) is NULL."""
    return F.concat(name.getField("forename"), F.lit(" "), name.getField("surname"))


def drivers_processed(raw: DataFrame, file_date: str, source: str = DEFAULT_SOURCE, run_ts=None) -> DataFrame:
    df = raw.select(
        F.col("driverId").alias("driver_id"),
        F.col("driverRef").alias("driver_ref"),
        "number",
        "code",
        full_name(F.col("name")).alias("name"),
        "dob",
        "nationality",
    )
    return stamp_lineage(df, source, _date(file_date), run_ts)


def race_start(date: Column, time: Column) -> Column:
    """Date and clock time read together; NULL (never an error) when the time is absent or invalid."""
    text = F.concat(F.date_format(date, "yyyy-MM-dd"), F.lit(" "), time)
    return F.try_to_timestamp(text, F.lit("yyyy-MM-dd HH:mm:ss"))


def races_processed(raw: DataFrame, file_date: str, source: str = DEFAULT_SOURCE, run_ts=None) -> DataFrame:
    df = raw.select(
        F.col("raceId").alias("race_id"),
        F.col("year").alias("race_year"),
        "round",
        F.col("circuitId").alias("circuit_id"),
        "name",
        race_start(F.col("date"), F.col("time")).alias("race_timestamp"),
    )
    return stamp_lineage(df, source, _date(file_date), run_ts)


SNAPSHOT_BUILDERS = {
    "circuits": circuits_processed,
    "races": races_processed,
    "constructors": constructors_processed,
    "drivers": drivers_processed,
}
SNAPSHOT_LAYOUT = {"races": ("race_year",)}


def ingest_snapshot(spark: SparkSession, root: str, entity: str, file_date: str, source: str = DEFAULT_SOURCE, run_ts=None) -> DataFrame:
    """Processed rows of one snapshot entity (circuits, races, constructors, drivers)."""
    return SNAPSHOT_BUILDERS[entity](read_raw(spark, root, entity), file_date, source, run_ts)


# --------------------------------------------------------------------------- facts


def rename_results(raw: DataFrame) -> DataFrame:
    """Raw results renamed to snake case; ``statusId`` is dropped, values unchanged."""
    return raw.select(
        F.col("resultId").alias("result_id"),
        F.col("raceId").alias("race_id"),
        F.col("driverId").alias("driver_id"),
        F.col("constructorId").alias("constructor_id"),
        "number",
        "grid",
        "position",
        F.col("positionText").alias("position_text"),
        F.col("positionOrder").alias("position_order"),
        "points",
        "laps",
        "time",
        "milliseconds",
        F.col("fastestLap").alias("fastest_lap"),
        "rank",
        F.col("fastestLapTime").alias("fastest_lap_time"),
        F.col("fastestLapSpeed").alias("fastest_lap_speed"),
        "file_date",
    )


def rename_pit_stops(raw: DataFrame) -> DataFrame:
    return raw.select(
        F.col("raceId").alias("race_id"),
        F.col("driverId").alias("driver_id"),
        "stop",
        "lap",
        "time",
        "duration",
        "milliseconds",
        "file_date",
    )


def rename_lap_times(raw: DataFrame) -> DataFrame:
    return raw.select(
        F.col("raceId").alias("race_id"),
        F.col("driverId").alias("driver_id"),
        "lap",
        "position",
        "time",
        "milliseconds",
        "file_date",
    )


def rename_qualifying(raw: DataFrame) -> DataFrame:
    return raw.select(
        F.col("qualifyId").alias("qualify_id"),
        F.col("raceId").alias("race_id"),
        F.col("driverId").alias("driver_id"),
        F.col("constructorId").alias("constructor_id"),
        "number",
        "position",
        "q1",
        "q2",
        "q3",
        "file_date",
    )


@dataclass(frozen=True)
class FactSpec:
    """How one incremental entity is renamed, de-duplicated within a drop and merged."""

    rename: Callable[[DataFrame], DataFrame]
    keys: tuple[str, ...]
    within: tuple[str, ...]
    on_conflict: str
    co_partition: tuple[str, ...]


FACT_SPECS = {
    # Results: one row per race and driver within a drop (which one is open), then an
    # upsert on result and race. Each step is its own aggregation with map-side combining,
    # so no single race, however large, lands in one task.
    "results": FactSpec(rename_results, ("result_id", "race_id"), ("race_id", "driver_id"), "keep_one", ()),
    "pit_stops": FactSpec(rename_pit_stops, ("race_id", "driver_id", "stop"), ("race_id", "driver_id", "stop"), "fail", ("race_id", "driver_id", "stop")),
    # Lap times are the largest table and one driver holds a tenth of it: partition on
    # the whole key, never on the driver alone.
    "lap_times": FactSpec(rename_lap_times, ("race_id", "driver_id", "lap"), ("race_id", "driver_id", "lap"), "fail", ("race_id", "driver_id", "lap")),
    "qualifying": FactSpec(rename_qualifying, ("qualify_id", "race_id"), ("qualify_id", "race_id"), "fail", ("qualify_id", "race_id")),
}


def _only(rows: DataFrame, *columns: str) -> DataFrame:
    """``rows`` with the named columns in table order.

    De-duplication compares whole rows, so Spark cannot drop unused columns below it. Chosen
    here, before it, only these are read.
    """
    return rows.select(*[c for c in rows.columns if c in columns])


def _deciding_first(results: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Results with the columns that decide which of two rows for one race and driver counts, then ``columns``.

    Where a drop holds two such rows, the least one is kept, compared column by column. With
    these columns always read and always compared first, all tables and reports keep
    the same row, whatever else they read.
    """
    names = {c.replace("_", "").lower(): c for c in results.columns}
    first = [names[c] for c in ("resultid", "driverid", "constructorid", "positionorder", "points", "position")]
    return results.select(*first, *[c for c in results.columns if c not in first and (columns is None or c in columns)])


def processed_fact(
    spark: SparkSession,
    root: str,
    entity: str,
    upto: str | None = None,
    source: str = DEFAULT_SOURCE,
    run_ts=None,
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """The processed table of an incremental entity after every drop up to ``upto``.

    ``file_date`` is the drop that last wrote each row. Given ``columns``, only these and
    the entity's keys are read.
    """
    spec = FACT_SPECS[entity]
    rows = spec.rename(read_upto(spark, root, entity, upto))
    if columns is not None:
        columns = [*spec.keys, *spec.within, *columns, "file_date"]
    wanted = rows.columns if columns is None else [c for c in rows.columns if c in columns]
    rows = _deciding_first(rows, columns) if entity == "results" else rows.select(*wanted)
    state = replay_upserts(rows, spec.keys, spec.within, spec.on_conflict, spec.co_partition).select(*wanted)
    return state.withColumns({"data_source": F.lit(source), "ingestion_date": _clock(run_ts)}).select(
        *[c for c in state.columns if c != "file_date"], "data_source", "file_date", "ingestion_date"
    )


def drop_batch(spark: SparkSession, root: str, entity: str, file_date: str, source: str = DEFAULT_SOURCE, run_ts=None) -> DataFrame:
    """One drop of an incremental entity, renamed, stamped, and reduced to one row for each merge key."""
    spec = FACT_SPECS[entity]
    rows = spec.rename(read_drop(spark, root, entity, file_date))
    ordered = _deciding_first(rows) if entity == "results" else rows
    one = replay_upserts(ordered, spec.keys, spec.within, spec.on_conflict).select(*rows.columns)
    return one.withColumns({"data_source": F.lit(source), "ingestion_date": _clock(run_ts)}).select(
        *[c for c in one.columns if c != "file_date"], "data_source", "file_date", "ingestion_date"
    )


# Processed fact tables are laid out in hash buckets of race_id: a weekly drop touches few
# races, so its merge rewrites only their buckets. The bucket count bounds the number of
# folders whatever the number of races.
RACE_BUCKETS = 64
BUCKET_COL = "race_bucket"


def processed_table_path(warehouse: str, entity: str) -> str:
    return f"{warehouse}/{entity}"


def read_processed(spark: SparkSession, warehouse: str, entity: str) -> DataFrame:
    """A stored processed table with its published columns (the bucket folder column dropped)."""
    if entity in SNAPSHOT_BUILDERS:
        return VersionedTable(spark, processed_table_path(warehouse, entity)).read()
    path = processed_table_path(warehouse, entity)
    if not list_files(spark, path, ".parquet"):
        # No drop has delivered this entity yet: an empty table with the processed columns.
        from ..sources.raw import SCHEMAS

        empty = FACT_SPECS[entity].rename(spark.createDataFrame([], SCHEMAS[entity]))
        rows = empty.withColumns({"data_source": F.lit(None).cast("string"), "ingestion_date": F.lit(None).cast("timestamp")})
        return rows.select(*[c for c in empty.columns if c != "file_date"], "data_source", "file_date", "ingestion_date")
    return spark.read.parquet(path).drop(BUCKET_COL)


def ingest_drop(
    spark: SparkSession,
    root: str,
    entity: str,
    file_date: str,
    warehouse: str,
    source: str = DEFAULT_SOURCE,
    run_ts=None,
    stage_root: str | None = None,
) -> int:
    """Weekly step for one entity of drop ``file_date`` into ``warehouse``.

    Snapshot entities are written whole as the next version of their table. Incremental
    entities are created on first use and otherwise merged on the entity's keys, rewriting
    only the race buckets the drop touches; every other row is left where it is. Returns
    the row count of the table afterwards.
    """
    from ..operators.layout import bucket_of, merge_into_partitions

    path = processed_table_path(warehouse, entity)
    if entity in SNAPSHOT_BUILDERS:
        table = VersionedTable(spark, path, SNAPSHOT_LAYOUT.get(entity, ()))
        table.write(ingest_snapshot(spark, root, entity, file_date, source, run_ts))
        return table.read().count()
    batch = drop_batch(spark, root, entity, file_date, source, run_ts)
    batch = batch.withColumn(BUCKET_COL, bucket_of("race_id", RACE_BUCKETS))
    # A fresh staging folder per attempt, so a retried run never collides with a failed one.
    stage = f"{stage_root or warehouse}/_stage_{entity}_{file_date}_{uuid.uuid4().hex[:12]}"
    merge_into_partitions(spark, path, batch, [*FACT_SPECS[entity].keys, BUCKET_COL], BUCKET_COL, stage)
    return spark.read.parquet(path).count() if list_files(spark, path, ".parquet") else 0


def current_results(spark: SparkSession, root: str, columns: Sequence[str], upto: str | None = None) -> DataFrame:
    """Raw-named current results: per drop one row per race and driver, then the newest drop per result.

    Holds ``columns``, the ids of result, race and driver, ``file_date``, and the columns
    that decide between two rows of one drop.
    """
    spec = FACT_SPECS["results"]
    raw = _deciding_first(read_upto(spark, root, "results", upto), ["raceId", "driverId", *columns, "file_date"])
    return replay_upserts(raw, ("resultId", "raceId"), ("raceId", "driverId"), spec.on_conflict)


# --------------------------------------------------------------------------- presentation


#: Presentation columns that come from the results themselves, with their processed names.
RESULT_FACTS = {"grid": "grid", "fastest_lap": "fastest_lap", "race_time": "time", "points": "points", "position": "position"}


def _per_drop_results(spark: SparkSession, root: str, upto: str | None, facts: Sequence[str] = tuple(RESULT_FACTS.values())) -> DataFrame:
    """Ids and ``facts`` exactly as each drop wrote them (one row per race and driver per drop).

    Rows are hash-partitioned on (race_id, driver_id) once: the per-drop de-duplication,
    the broadcast dimension joins and the later newest-row-per-(race, driver) step all
    reuse that partitioning, so presentation results cost a single shuffle. The key holds
    at most one row per drop and entrant, so no partition can grow with one hot race.
    """
    rows = _deciding_first(rename_results(read_upto(spark, root, "results", upto)), ["race_id", "driver_id", *facts, "file_date"])
    return one_row_per_drop(rows.repartition("race_id", "driver_id"), ("race_id", "driver_id"), "keep_one")


def latest_of_drop(spark: SparkSession, root: str, file_date: str) -> DataFrame:
    """One row per race and driver of drop ``file_date``, with ids, the columns of ``RESULT_FACTS`` and ``file_date``."""
    rows = _deciding_first(rename_results(read_drop(spark, root, "results", file_date)), ["race_id", "driver_id", *RESULT_FACTS.values(), "file_date"])
    return one_row_per_drop(rows, ("race_id", "driver_id"), "keep_one")


def race_results(spark: SparkSession, root: str, upto: str | None = None, run_ts=None, columns: Sequence[str] | None = None) -> DataFrame:
    """Presentation race results after every drop up to ``upto``, or only ``columns`` and ids of them.

    Each drop's results are inner-joined to races, circuits, drivers and constructors and
    upserted on (race_id, driver_id), the newest drop winning. The three fixed-size
    dimensions are broadcast; races grows with the data, so its join is left to the
    planner (adaptive execution switches it to a broadcast when the runtime size allows).
    """
    facts = [own for name, own in RESULT_FACTS.items() if columns is None or name in columns]
    joined = enrich_results(spark, root, _per_drop_results(spark, root, upto, facts))
    if columns is not None:
        joined = _only(joined, "race_id", "driver_id", *columns, "file_date")
    latest = latest_per_key(joined, ["race_id", "driver_id"], order=["file_date"])
    return latest.withColumn("created_date", _clock(run_ts))


def race_results_step(
    spark: SparkSession,
    root: str,
    processed: DataFrame,
    file_date: str,
    target: VersionedTable,
    run_ts=None,
) -> DataFrame:
    """Weekly step: merge one drop's processed results into the presentation table.

    Only the rows the drop wrote are read (an equality on ``file_date``, pushed to the
    scan), joined to their dimensions and upserted on (race_id, driver_id).
    """
    batch = enrich_results(spark, root, processed.where(F.col("file_date") == _date(file_date)))
    batch = batch.withColumn("created_date", _clock(run_ts))
    state = merge_frames(target.read(), batch, ["race_id", "driver_id"]) if target.exists() else batch
    target.write(state)
    return target.read()


def enrich_results(spark: SparkSession, root: str, res: DataFrame) -> DataFrame:
    """Processed results inner-joined to races, circuits, drivers and teams (presentation columns).

    The three fixed-size dimensions are broadcast; races grows with the data, so its join
    is left to the planner (adaptive execution switches it to a broadcast when the
    runtime size allows).
    """
    races = read_raw(spark, root, "races").select(
        F.col("raceId").alias("race_id"),
        F.col("year").alias("race_year"),
        F.col("name").alias("race_name"),
        race_start(F.col("date"), F.col("time")).alias("race_date"),
        F.col("circuitId").alias("circuit_id"),
    )
    circuits = read_raw(spark, root, "circuits").select(
        F.col("circuitId").alias("circuit_id"), F.col("location").alias("circuit_location")
    )
    drivers = read_raw(spark, root, "drivers").select(
        F.col("driverId").alias("driver_id"),
        full_name(F.col("name")).alias("driver_name"),
        F.col("number").alias("driver_number"),
        F.col("nationality").alias("driver_nationality"),
    )
    teams = read_raw(spark, root, "constructors").select(
        F.col("constructorId").alias("constructor_id"), F.col("name").alias("team")
    )
    return (
        res.join(races, "race_id")
        .join(F.broadcast(circuits), "circuit_id")
        .join(F.broadcast(drivers), "driver_id")
        .join(F.broadcast(teams), "constructor_id")
        .select(
            "race_id",
            "race_year",
            "race_name",
            "race_date",
            "circuit_location",
            "driver_id",
            "driver_name",
            "driver_number",
            "driver_nationality",
            "constructor_id",
            "team",
            *[F.col(own).alias(name) for name, own in RESULT_FACTS.items() if own in res.columns],
            "file_date",
        )
    )


def _competition_rank(order: list[Column], partition: list[str] | None = None) -> Column:
    w = Window.orderBy(*order) if not partition else Window.partitionBy(*partition).orderBy(*order)
    return F.rank().over(w)


def driver_standings_from(rr: DataFrame) -> DataFrame:
    """Season standings per driver from presentation race results.

    Name and nationality depend on the driver id alone, so they are grouping keys rather
    than aggregates: the aggregation buffers stay fixed-width and Spark uses a hash
    aggregate with map-side combining.
    """
    g = rr.groupBy("race_year", "driver_id", "driver_name", "driver_nationality").agg(
        F.sum(F.col("points").cast("double")).alias("total_points"),
        F.count(F.when(F.col("position") == 1, 1)).alias("wins"),
    )
    rank = _competition_rank([F.desc("total_points"), F.desc("wins")], ["race_year"])
    return g.withColumn("rank", rank.cast("int"))


def team_standings_from(rr: DataFrame) -> DataFrame:
    """Season standings per team (all its drivers) from presentation race results."""
    g = rr.groupBy("race_year", "constructor_id", "team").agg(
        F.sum(F.col("points").cast("double")).alias("total_points"),
        F.count(F.when(F.col("position") == 1, 1)).alias("wins"),
    )
    rank = _competition_rank([F.desc("total_points"), F.desc("wins")], ["race_year"])
    return g.withColumn("rank", rank.cast("int"))


def touched_seasons(rr: DataFrame, file_date: str) -> DataFrame:
    """Seasons with a presentation row written by drop ``file_date`` (kept distributed)."""
    return rr.where(F.col("file_date") == _date(file_date)).select("race_year").distinct()


def recompute_seasons(rr: DataFrame, seasons: DataFrame, builder) -> DataFrame:
    """Standings of only the given seasons, from all their rows.

    The season set is joined (semi join), not collected to the driver; it is at most one
    row per season, so it is broadcast.
    """
    return builder(rr.join(F.broadcast(seasons), "race_year", "left_semi"))


def update_standings(
    standings: DataFrame | None,
    rr: DataFrame,
    file_date: str,
    builder,
    keys: list[str],
) -> DataFrame:
    """Weekly step: recompute the seasons a drop touches and merge them into the standings."""
    fresh = recompute_seasons(rr, touched_seasons(rr, file_date), builder)
    if standings is None:
        return fresh
    return merge_frames(standings, fresh, keys, check_unique=False)


def driver_standings(spark: SparkSession, root: str, upto: str | None = None) -> DataFrame:
    columns = ["race_year", "driver_name", "driver_nationality", "points", "position"]
    return driver_standings_from(race_results(spark, root, upto, columns=columns)).select(
        "race_year", "driver_id", "driver_name", "driver_nationality", "total_points", "wins", "rank"
    )


def constructor_standings(spark: SparkSession, root: str, upto: str | None = None) -> DataFrame:
    columns = ["race_year", "constructor_id", "team", "points", "position"]
    return team_standings_from(race_results(spark, root, upto, columns=columns)).select(
        "race_year", "constructor_id", "team", "total_points", "wins", "rank"
    )


def calculated_race_results(spark: SparkSession, root: str, upto: str | None = None, run_ts=None, cutoff: int = 10) -> DataFrame:
    """Top-``cutoff`` finishes scored ``cutoff + 1 - position``, merged per driver and race.

    Per (driver_id, race_id) the newest qualifying drop supplies the values; the key was
    inserted by its first qualifying drop (created_date) and updated by any later one
    (updated_date). A later drop whose row dropped out of the top ten leaves the earlier
    row alone, because only qualifying rows take part.
    """
    scored = score_results(spark, root, _per_drop_results(spark, root, upto, ["points", "position"]), cutoff)
    # A match updates only position, points and score: the other columns stay as the
    # first qualifying drop inserted them.
    g = scored.groupBy("driver_id", "race_id").agg(
        F.min(F.struct("file_date", "race_year", "team_name", "driver_name")).alias("first"),
        F.max(F.struct("file_date", "position", "points", "calculated_points")).alias("r"),
        F.count(F.lit(1)).alias("drops"),
    )
    clock = _clock(run_ts)
    return g.select(
        F.col("first.race_year").alias("race_year"),
        F.col("first.team_name").alias("team_name"),
        "driver_id",
        F.col("first.driver_name").alias("driver_name"),
        "race_id",
        F.col("r.position").alias("position"),
        F.col("r.points").alias("points"),
        F.col("r.calculated_points").alias("calculated_points"),
        clock.alias("created_date"),
        F.when(F.col("drops") > 1, clock).cast("timestamp").alias("updated_date"),
    )


def score_results(spark: SparkSession, root: str, res: DataFrame, cutoff: int = 10) -> DataFrame:
    """Processed result rows in the top ``cutoff``, joined to driver, team and season, scored.

    Keeps ``file_date``; ``calculated_points = cutoff + 1 - position``. A NULL position
    is never in the top ten.
    """
    drivers = read_raw(spark, root, "drivers").select(
        F.col("driverId").alias("driver_id"), full_name(F.col("name")).alias("driver_name")
    )
    teams = read_raw(spark, root, "constructors").select(
        F.col("constructorId").alias("constructor_id"), F.col("name").alias("team_name")
    )
    races = read_raw(spark, root, "races").select(F.col("raceId").alias("race_id"), F.col("year").alias("race_year"))
    j = (
        res.where(F.col("position") <= cutoff)
        .join(F.broadcast(drivers), "driver_id")
        .join(F.broadcast(teams), "constructor_id")
        .join(races, "race_id")
    )
    return j.select(
        "race_year",
        "team_name",
        "driver_id",
        "driver_name",
        "race_id",
        "position",
        "points",
        (F.lit(cutoff + 1) - F.col("position")).cast("int").alias("calculated_points"),
        "file_date",
    )


def calculated_merge_step(target: DataFrame | None, batch: DataFrame, run_ts) -> DataFrame:
    """Weekly step of ``calculated_race_results``: merge one drop's scored rows.

    Matches update position, points and calculated_points and stamp updated_date; new keys
    are inserted with created_date and a NULL updated_date.
    """
    clock = _clock(run_ts)
    if target is None:
        return batch.withColumns({"created_date": clock, "updated_date": F.lit(None).cast("timestamp")})
    from ..operators.merge import S, merge_assign

    on_update = {c: S(c) for c in ("position", "points", "calculated_points")}
    on_update["updated_date"] = clock
    on_insert = {c: S(c) for c in batch.columns}
    on_insert["created_date"] = clock
    return merge_assign(target, batch, ["driver_id", "race_id"], on_update, on_insert)


def dominance(
    calc: DataFrame,
    entity: str,
    min_count: int,
    first_season: int | None = None,
    last_season: int | None = None,
) -> DataFrame:
    """Count, sum and average of normalized points per driver or team, for enough finishes."""
    df = calc
    if first_season is not None:
        df = df.where(F.col("race_year") >= first_season)
    if last_season is not None:
        df = df.where(F.col("race_year") <= last_season)
    if entity == "driver":
        keys, extra = ["driver_id"], [F.max("driver_name").alias("driver_name")]
    elif entity == "team":
        keys, extra = ["team_name"], []
    else:
        raise ValueError("entity must be 'driver' or 'team'")
    g = df.groupBy(*keys).agg(
        *extra,
        F.count(F.lit(1)).alias("total_races"),
        F.sum("calculated_points").cast("bigint").alias("total_points"),
    )
    g = g.withColumn("avg_points", F.col("total_points") / F.col("total_races"))
    return g.where(F.col("total_races") >= min_count).orderBy(F.desc("avg_points"), *keys)


def dominance_trend(calc: DataFrame, entity: str, min_count: int, top: int) -> DataFrame:
    """Yearly figures for the all-time top ``top`` by average, ties at the edge included.

    ``calc`` is read once: it is summed up per season, and each driver or team then carries
    its seasons (at most one entry a year) through the ranking. That runs over one row
    per driver or team, so its single-partition window is small. Rows without a driver
    or team take no part.
    """
    key = "driver_id" if entity == "driver" else "team_name"
    extra = [F.max("driver_name").alias("driver_name")] if entity == "driver" else []
    yearly = calc.where(F.col(key).isNotNull()).groupBy("race_year", key).agg(
        *extra,
        F.count(F.lit(1)).alias("total_races"),
        F.sum("calculated_points").cast("bigint").alias("total_points"),
    )
    whole = yearly.groupBy(key).agg(
        F.sum("total_races").alias("races"),
        F.sum("total_points").alias("points"),
        F.collect_list(F.struct(*[c for c in yearly.columns if c != key])).alias("seasons"),
    )
    place = F.rank().over(Window.orderBy(F.desc(F.col("points") / F.col("races"))))
    kept = whole.where(F.col("races") >= min_count).withColumn("r", place).where(F.col("r") <= top)
    g = kept.select(key, F.inline("seasons")).withColumn("avg_points", F.col("total_points") / F.col("total_races"))
    return g.orderBy("race_year", F.desc("avg_points"), key)
