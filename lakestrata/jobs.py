"""Runnable jobs over a folder of raw tables, one function per job, each ``(spark, root)``.

``root`` holds the raw tables as ``<name>.parquet``. Parameters that a job takes are
given module-level defaults here (drop date = the newest drop, run times fixed where a
job documents a parameter time); the building blocks in ``plans`` and ``operators``
take them explicitly.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .operators import layout
from .operators.merge import delete_where, update_where
from .operators.profile import orphan_keys as find_orphans, partition_skew
from .operators.replay import one_row_per_drop
from .operators.search import ranked_search
from .plans import chat, complaint_reports, complaints as C, control, harmonized, note_history, presentation
from .plans import racing as R, racing_analysis as RA, racing_history as RH, racing_reports as RR
from .session import run_folder
from .sources.files import write_plain_lines
from .sources.raw import INCREMENTAL_ENTITIES, SNAPSHOT_ENTITIES, drop_dates, last_drop, read_drop, read_raw, read_upto
from .sources.tables import VersionedTable

SOURCE_LABEL = "feed"
SEASON_A, SEASON_B = 2024, 2025
COMPLAINT_MARK = "2025-01-01 00:00:00"
# Run time stamped on rows written by the jobs below (pass the clock in, so reruns agree).
RUN_TS = "2026-12-01 00:00:00"
RUN_ID = "run-0001"
EXPORT_ROWS_PER_FILE = 5000
RESULTS_PER_TASK = 20_000
CLUSTER_FILES = 8
BACKFILL_WIDTH = 10_000
BULK_UPDATE_FROM = 100800
BULK_UPDATE_STATUS = 100001
BULK_DELETE_FROM = 101350


# --------------------------------------------------------------------------- racing: ingestion


def _snapshot_job(entity: str):
    def job(spark: SparkSession, root: str) -> DataFrame:
        return R.ingest_snapshot(spark, root, entity, last_drop(spark, root), SOURCE_LABEL, RUN_TS)

    job.__name__ = f"ingest_{entity}"
    job.__doc__ = f"Processed {entity} from the newest drop's full snapshot (declared types, renamed, url dropped, stamped)."
    return job


ingest_circuits = _snapshot_job("circuits")
ingest_races = _snapshot_job("races")
ingest_constructors = _snapshot_job("constructors")
ingest_drivers = _snapshot_job("drivers")


def _fact_job(entity: str):
    def job(spark: SparkSession, root: str) -> DataFrame:
        return R.processed_fact(spark, root, entity, None, SOURCE_LABEL, RUN_TS)

    job.__name__ = f"ingest_{entity}"
    job.__doc__ = f"Processed {entity} after every drop, each upserted on its keys in date order."
    return job


ingest_results = _fact_job("results")
ingest_pit_stops = _fact_job("pit_stops")
ingest_lap_times = _fact_job("lap_times")
ingest_qualifying = _fact_job("qualifying")


def ingest_file_drop(spark: SparkSession, root: str, file_date: str | None = None, warehouse: str | None = None) -> DataFrame:
    """Run the eight ingests of one drop in order into ``warehouse``; one status row per entity.

    The first failing step is reported ``Failed``, later steps do not run, and the run
    raises after reporting. Rerunning a drop leaves every table as one clean run would.
    """
    file_date = file_date or last_drop(spark, root)
    warehouse = warehouse or run_folder(spark, "processed")
    report = []
    failure = None
    for entity in (*SNAPSHOT_ENTITIES, *INCREMENTAL_ENTITIES):
        raw = read_raw(spark, root, entity) if entity in SNAPSHOT_ENTITIES else read_drop(spark, root, entity, file_date)
        rows_read = raw.count()
        try:
            R.ingest_drop(spark, root, entity, file_date, warehouse, SOURCE_LABEL)
            report.append((entity, rows_read, "Success"))
        except Exception as exc:
            report.append((entity, rows_read, "Failed"))
            failure = exc
            break
    out = spark.createDataFrame(report, "entity STRING, rows_read BIGINT, status STRING").select(
        "entity", F.lit(file_date).cast("date").alias("file_date"), "rows_read", "status"
    )
    if failure is not None:
        out.collect()
        raise failure
    return out


def replay_all_drops(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Rebuild all eight processed tables and report each table's row count after every drop.

    The final tables are written once each from the closed form of the drop-by-drop
    replay (see ``operators.replay``). A fact table's count after drop d is the number of
    its keys first written at or before d: one aggregation per table and a running sum,
    not one rewrite per drop. Snapshot tables count all their rows at every drop.
    """
    warehouse = warehouse or run_folder(spark, "replay")
    dates = drop_dates(spark, root)
    last = dates[-1]
    drops = spark.createDataFrame([(d,) for d in dates], "file_date STRING").select(F.col("file_date").cast("date"))
    counts = None
    for entity in SNAPSHOT_ENTITIES:
        df = R.ingest_snapshot(spark, root, entity, last, SOURCE_LABEL)
        VersionedTable(spark, f"{warehouse}/{entity}", R.SNAPSHOT_LAYOUT.get(entity, ())).write(df)
        # A snapshot table holds all its rows after every drop: one count, stamped on each date.
        n = read_raw(spark, root, entity).count()
        c = drops.select(F.lit(entity).alias("table_name"), "file_date", F.lit(n).cast("bigint").alias("row_count"))
        counts = c if counts is None else counts.unionByName(c)
    for entity in INCREMENTAL_ENTITIES:
        spec = R.FACT_SPECS[entity]
        state = R.processed_fact(spark, root, entity, None, SOURCE_LABEL)
        bucketed = state.withColumn(R.BUCKET_COL, layout.bucket_of("race_id", R.RACE_BUCKETS))
        # Same bucketed layout as the weekly step, so weekly merges can continue from here.
        layout.partitioned_export(bucketed, R.processed_table_path(warehouse, entity), [R.BUCKET_COL], spread_by=list(spec.keys))
        rows = spec.rename(read_raw(spark, root, entity))
        per_drop = one_row_per_drop(rows, spec.within, spec.on_conflict)
        first = per_drop.groupBy(*spec.keys).agg(F.min("file_date").alias("file_date"))
        new_keys = first.groupBy("file_date").agg(F.count(F.lit(1)).alias("n"))
        w = Window.orderBy("file_date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
        # One row per drop date (a small, bounded set), so the running sum is cheap.
        running = drops.join(new_keys, "file_date", "left").select(
            "file_date", F.sum(F.coalesce(F.col("n"), F.lit(0))).over(w).cast("bigint").alias("row_count")
        )
        counts = counts.unionByName(running.select(F.lit(entity).alias("table_name"), "file_date", "row_count"))
    return counts


def results_partition_overwrite(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Write each drop so the races it carries are replaced whole and other races survive.

    Replaying many drops one partition overwrite at a time would rewrite the table once per
    drop, so the table is first created in one write from its closed form up to the
    second-newest drop (each race holds exactly the rows of the newest drop that carried
    it); the newest drop is then applied as the weekly step does, replacing only its races.
    A race has few rows, so the time goes into the number of folders, which all cores share.
    """
    target = target or run_folder(spark, "results_by_race")
    cols = ["result_id", "race_id", "driver_id", "points", "position", "file_date"]
    dates = drop_dates(spark, root)
    if len(dates) > 1:
        earlier = R.rename_results(read_upto(spark, root, "results", dates[-2])).select(*cols)
        newest = earlier.groupBy("race_id").agg(F.max("file_date").alias("file_date"))
        layout.overwrite_partitions(earlier.join(newest, ["race_id", "file_date"], "left_semi"), target, ["race_id"], layout.task_count(earlier, RESULTS_PER_TASK))
    batch = R.rename_results(read_drop(spark, root, "results", dates[-1])).select(*cols)
    layout.overwrite_partitions(batch, target, ["race_id"])
    # The partition folder names carry race_id as text; read it back with its declared type.
    out = spark.read.schema("result_id BIGINT, driver_id BIGINT, points FLOAT, position INT, file_date DATE, race_id BIGINT").parquet(target)
    return out.select("result_id", "race_id", "driver_id", "points", "position", "file_date")


def lap_times_partitioned_export(spark: SparkSession, root: str, dest: str | None = None, max_rows: int = EXPORT_ROWS_PER_FILE) -> DataFrame:
    """Lap times written one folder per season, at most ``max_rows`` rows per file, read back."""
    dest = dest or run_folder(spark, "lap_times_by_season")
    laps = R.rename_lap_times(read_raw(spark, root, "lap_times")).drop("file_date")
    races = read_raw(spark, root, "races").select(F.col("raceId").alias("race_id"), F.col("year").alias("race_year"))
    layout.partitioned_export(laps.join(races, "race_id", "left"), dest, ["race_year"], max_rows, spread_by=["race_id", "driver_id", "lap"])
    return spark.read.parquet(dest).select("race_id", "driver_id", "lap", "position", "time", "milliseconds", "race_year")


def lap_times_clustering(spark: SparkSession, root: str, dest: str | None = None, n_files: int = CLUSTER_FILES) -> DataFrame:
    """Lap times rewritten as ``n_files`` files each holding a narrow (race, driver) range."""
    dest = dest or run_folder(spark, "lap_times_clustered")
    return layout.cluster_rows(spark, read_raw(spark, root, "lap_times"), dest, ["raceId", "driverId"], n_files)


def results_snapshot_export(spark: SparkSession, root: str, dest: str | None = None, at: str = RUN_TS) -> DataFrame:
    """Raw results copied to a new time-stamped CSV folder; returns its path and row count."""
    from .sources.files import snapshot_export

    dest = dest or run_folder(spark, "exports")
    return snapshot_export(spark, read_raw(spark, root, "results"), dest, "results", at)


# --------------------------------------------------------------------------- racing: presentation and reports


def race_results(spark: SparkSession, root: str) -> DataFrame:
    return R.race_results(spark, root, None, RUN_TS)


def driver_standings(spark: SparkSession, root: str) -> DataFrame:
    return R.driver_standings(spark, root)


def constructor_standings(spark: SparkSession, root: str) -> DataFrame:
    return R.constructor_standings(spark, root)


def calculated_race_results(spark: SparkSession, root: str) -> DataFrame:
    return R.calculated_race_results(spark, root, None, RUN_TS)


def weekly_presentation_refresh(spark: SparkSession, root: str, warehouse: str | None = None, file_date: str | None = None) -> DataFrame:
    """The newest drop (or ``file_date``) merged into the stored presentation tables; what changed in each."""
    return presentation.refresh_newest(spark, root, warehouse or run_folder(spark, "presentation"), file_date, RUN_TS)


def dominant_drivers(spark: SparkSession, root: str, first: int | None = None, last: int | None = None) -> DataFrame:
    return R.dominance(R.calculated_race_results(spark, root), "driver", 50, first, last).select(
        "driver_id", "driver_name", "total_races", "total_points", "avg_points"
    )


def dominant_teams(spark: SparkSession, root: str, first: int | None = None, last: int | None = None) -> DataFrame:
    return R.dominance(R.calculated_race_results(spark, root), "team", 100, first, last).select(
        "team_name", "total_races", "total_points", "avg_points"
    )


def dominant_driver_trend(spark: SparkSession, root: str) -> DataFrame:
    return R.dominance_trend(R.calculated_race_results(spark, root), "driver", 50, 10).select(
        "race_year", "driver_id", "driver_name", "total_races", "total_points", "avg_points"
    )


def dominant_team_trend(spark: SparkSession, root: str) -> DataFrame:
    return R.dominance_trend(R.calculated_race_results(spark, root), "team", 100, 5).select(
        "race_year", "team_name", "total_races", "total_points", "avg_points"
    )


def races_without_results(spark: SparkSession, root: str) -> DataFrame:
    return RR.races_without_results(spark, root)


def season_compare(spark: SparkSession, root: str) -> DataFrame:
    return RR.season_compare(spark, root, SEASON_A, SEASON_B)


def lap_position_changes(spark: SparkSession, root: str) -> DataFrame:
    return RR.lap_position_changes(spark, root)


def fastest_laps_per_race(spark: SparkSession, root: str) -> DataFrame:
    return RR.fastest_laps_per_race(spark, root, 3)


def pit_stop_summary(spark: SparkSession, root: str) -> DataFrame:
    return RR.pit_stop_summary(spark, root)


def lap_time_profile(spark: SparkSession, root: str) -> DataFrame:
    return RR.lap_time_profile(spark, root)


def lap_time_text_check(spark: SparkSession, root: str) -> DataFrame:
    return RR.lap_time_text_check(spark, root)


def results_null_profile(spark: SparkSession, root: str) -> DataFrame:
    return RR.results_null_profile(spark, root)


def results_duplicate_keys(spark: SparkSession, root: str) -> DataFrame:
    return RR.results_duplicate_keys(spark, root)


def team_podium_pivot(spark: SparkSession, root: str) -> DataFrame:
    return RR.team_podium_pivot(spark, root)


def team_podium_unpivot(spark: SparkSession, root: str) -> DataFrame:
    return RR.team_podium_unpivot(RR.team_podium_pivot(spark, root))


def team_value_rank(spark: SparkSession, root: str) -> DataFrame:
    return RR.team_value_rank(spark, root)


def race_nested_results(spark: SparkSession, root: str) -> DataFrame:
    return RR.race_nested_results(spark, root)


def flatten_race_entries(spark: SparkSession, root: str) -> DataFrame:
    return RR.flatten_race_entries(RR.race_nested_results(spark, root))


def results_try_cast(spark: SparkSession, root: str) -> DataFrame:
    return RR.results_try_cast(spark, root)


def circuit_season_grid(spark: SparkSession, root: str) -> DataFrame:
    return RR.circuit_season_grid(spark, root)


def season_results_param(spark: SparkSession, root: str, season: int = SEASON_B) -> DataFrame:
    """The stored season query bound to the raw results and races of ``root``."""
    read_raw(spark, root, "results").createOrReplaceTempView("raw_results")
    read_raw(spark, root, "races").createOrReplaceTempView("raw_races")
    return RR.season_results_param(spark, "raw_results", "raw_races", season)


def layered_race_wins(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    warehouse = warehouse or run_folder(spark, "layers")
    prefix = "l" + re.sub(r"[^0-9a-z]", "", warehouse.rsplit("-", 1)[-1].lower())
    return RR.layered_race_wins(spark, root, warehouse, prefix)


def driver_strength(spark: SparkSession, root: str) -> DataFrame:
    """All drivers of all eras on one scale, from who finished ahead of whom."""
    return RA.driver_strength(spark, RA.race_entries(spark, root))


def stint_pace(spark: SparkSession, root: str) -> DataFrame:
    return RA.stint_pace(read_raw(spark, root, "lap_times"), read_raw(spark, root, "pit_stops"))


def grid_finish_board(spark: SparkSession, root: str) -> DataFrame:
    return RA.grid_finish_board(read_raw(spark, root, "races"), read_raw(spark, root, "qualifying"), RA.race_entries(spark, root))


def race_lineup_changes(spark: SparkSession, root: str) -> DataFrame:
    return RA.race_lineup_changes(read_raw(spark, root, "results"), read_raw(spark, root, "races"))


def teammate_comparison(spark: SparkSession, root: str) -> DataFrame:
    return RA.teammate_comparison(RA.race_entries(spark, root))


def race_gaps(spark: SparkSession, root: str) -> DataFrame:
    return RH.race_gaps(read_raw(spark, root, "lap_times"))


def title_deciders(spark: SparkSession, root: str) -> DataFrame:
    return RH.title_deciders(RA.race_entries(spark, root), read_raw(spark, root, "races"))


def lap_records(spark: SparkSession, root: str) -> DataFrame:
    return RH.lap_records(read_raw(spark, root, "lap_times"), read_raw(spark, root, "races"))


def driver_team_spells(spark: SparkSession, root: str) -> DataFrame:
    return RH.driver_team_spells(RA.race_entries(spark, root))


def results_repeats_merged(spark: SparkSession, root: str) -> DataFrame:
    return RH.results_repeats_merged(read_raw(spark, root, "results"))


#: Which key columns of which table should have a partner where.
LINKS = (
    *[(child, (key,), parent) for key, parent in (("raceId", "races"), ("driverId", "drivers")) for child in INCREMENTAL_ENTITIES],
    ("results", ("constructorId",), "constructors"),
    ("qualifying", ("constructorId",), "constructors"),
    ("races", ("circuitId",), "circuits"),
    *[(child, ("raceId", "driverId"), "results") for child in INCREMENTAL_ENTITIES if child != "results"],
    ("complaint_notes", ("complaint_id",), "complaints"),
    ("complaint_note_versions", ("complaint_id",), "complaints"),
)


def orphan_keys(spark: SparkSession, root: str) -> DataFrame:
    """Every link between the raw tables, with the keys that have no partner."""
    names = {name for child, _, parent in LINKS for name in (child, parent)}
    return find_orphans({name: read_raw(spark, root, name) for name in names}, LINKS)


def lap_partition_skew(spark: SparkSession, root: str) -> DataFrame:
    """How evenly lap times would be spread by race, driver, lap, drop date or season.

    Values are counted inside each task first; seasons are summed up from the counts of their races.
    """
    laps = read_raw(spark, root, "lap_times").select("raceId", "driverId", "lap", F.unix_date("file_date").alias("file_date"))
    values = F.explode(F.array(*[F.struct(F.lit(c).alias("candidate"), F.col(c).cast("long").alias("value")) for c in laps.columns]))
    counts = laps.select(values.alias("v")).groupBy("v.candidate", "v.value").agg(F.count("*").alias("rows"))
    seasons = read_raw(spark, root, "races").select(F.col("raceId").alias("value"), F.col("year").cast("long").alias("season"))
    by_season = counts.where("candidate = 'raceId'").join(seasons, "value", "left").groupBy(F.lit("season").alias("candidate"), F.col("season").alias("value")).agg(F.sum("rows").alias("rows"))
    dated = F.when(F.col("candidate") == "file_date", F.date_from_unix_date(F.col("value").cast("int")).cast("string")).otherwise(F.col("value").cast("string"))
    return partition_skew(counts.unionByName(by_season), dated)


# --------------------------------------------------------------------------- complaint records


def complaint_redact(spark: SparkSession, root: str) -> DataFrame:
    return C.complaint_redact(C.complaints(spark, root).select("complaint_id", "description", "resolution"))


def complaint_decode(spark: SparkSession, root: str) -> DataFrame:
    return C.complaint_decode(C.complaints(spark, root), C.codes(spark, root))


def complaint_flag_normalize(spark: SparkSession, root: str) -> DataFrame:
    return C.complaint_flags(C.complaints(spark, root))


def complaint_incremental_extract(spark: SparkSession, root: str, mark: str = COMPLAINT_MARK, scope=None) -> DataFrame:
    return C.extract_since(C.complaints(spark, root), mark, scope).select(
        "complaint_id", "project_id", "status_id", "product_code", "description", "loaded_at", "updated_at"
    )


def complaints_changed_parents(spark: SparkSession, root: str, mark: str = COMPLAINT_MARK) -> DataFrame:
    return C.changed_parents(C.complaints(spark, root), read_raw(spark, root, "complaint_notes"), mark)


def complaint_coded_load(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """First audited load into an empty harmonized table (mark from an empty run log).

    The harmonized table is bucketed by complaint id, so later incremental runs rewrite
    only the buckets their batch touches.
    """
    work = work or run_folder(spark, "coded_load")
    log = control.RunLog(spark, VersionedTable(spark, f"{work}/run_log"))
    target = layout.BucketedTable(spark, f"{work}/harmonized", key="complaint_id")
    return C.coded_load(spark, root, target, log, RUN_ID, RUN_TS)


def audited_load_log(spark: SparkSession, root: str, work: str | None = None, mark: str = COMPLAINT_MARK) -> DataFrame:
    """Run-log entry of one audited load of the coded extract since ``mark``."""
    work = work or run_folder(spark, "audited_load")
    log = control.RunLog(spark, VersionedTable(spark, f"{work}/run_log"))
    target = VersionedTable(spark, f"{work}/extract")
    rows = C.extract_since(C.complaints(spark, root), mark)

    def load(observe):
        target.write(observe(rows))

    control.audited_load(spark, log, RUN_ID, "coded", "coded", "complaints", mark, load, "complaint_id")
    return log.read().select(
        "run_id", "step_id", "source", "table_name", "status", "row_count", "min_id", "max_id", "error",
        "source_mark", "started_at", "ended_at",
    )


def complaint_notes_load(spark: SparkSession, root: str, work: str | None = None, mark: str = COMPLAINT_MARK) -> DataFrame:
    work = work or run_folder(spark, "notes_load")
    return C.notes_load(spark, root, mark, False, RUN_ID, layout.BucketedTable(spark, f"{work}/harmonized_notes", key="complaint_id"))


def legacy_attr_load(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    work = work or run_folder(spark, "legacy_load")
    return C.legacy_load(spark, root, layout.BucketedTable(spark, f"{work}/harmonized_legacy", key="record_id"))


def harmonized_complaints(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """The coded, notes and legacy loads into one shared table, which is returned."""
    work = work or run_folder(spark, "harmonized")
    log = control.RunLog(spark, VersionedTable(spark, f"{work}/run_log"))
    table = harmonized.open_table(spark, root, f"{work}/complaints")
    for name in harmonized.LOADS:
        harmonized.run_load(spark, root, name, table, log, RUN_ID, RUN_TS)
    return table.read()


def legacy_grid_rows(spark: SparkSession, root: str, mark: str = COMPLAINT_MARK) -> DataFrame:
    return C.legacy_grid_rows(read_raw(spark, root, "complaint_attrs"), C.codes(spark, root), mark)


def collapse_spaces(text: str) -> str:
    """A plain-Python text cleaner: line breaks and runs of spaces become single spaces."""
    return " ".join(text.split())


def complaint_text_scrub(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """The caller's cleaner (here ``collapse_spaces``) over the text columns, written back."""
    work = work or run_folder(spark, "text_scrub")
    table = VersionedTable(spark, f"{work}/complaints_clean")
    cleaned = C.map_text(C.complaints(spark, root), ["description", "resolution"], collapse_spaces)
    table.write(cleaned)
    return table.read().select("complaint_id", "description", "resolution")


def complaint_history_backfill(spark: SparkSession, root: str, work: str | None = None, width: int = BACKFILL_WIDTH) -> DataFrame:
    work = work or run_folder(spark, "backfill")
    target = VersionedTable(spark, f"{work}/complaints")
    src = C.complaints(spark, root)
    target.write(src)
    return C.range_backfill(spark, src, target, "complaint_id", width, C.complaint_redact)


def note_sequence_numbers(spark: SparkSession, root: str) -> DataFrame:
    return C.note_sequence_numbers(read_raw(spark, root, "complaint_notes"))


def latest_note_per_type(spark: SparkSession, root: str) -> DataFrame:
    return C.latest_note_per_type(read_raw(spark, root, "complaint_notes"))


def complaint_notes_history(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """Each complaint's note summary as it stood at every weekly load, from the stored history."""
    return note_history.load_newest(spark, read_raw(spark, root, "complaint_note_versions"), work or run_folder(spark, "note_history"))


def complaint_trend_alerts(spark: SparkSession, root: str) -> DataFrame:
    return complaint_reports.complaint_trend_alerts(C.complaints(spark, root))


def complaint_closure_times(spark: SparkSession, root: str) -> DataFrame:
    return complaint_reports.complaint_closure_times(C.complaints(spark, root), read_raw(spark, root, "complaint_notes"))


def complaint_backlog(spark: SparkSession, root: str) -> DataFrame:
    return complaint_reports.complaint_backlog(C.complaints(spark, root), read_raw(spark, root, "complaint_notes"))


def complaint_signals(spark: SparkSession, root: str) -> DataFrame:
    return complaint_reports.complaint_signals(C.complaints(spark, root))


def complaint_search(spark: SparkSession, root: str, searches: DataFrame | None = None, top: int = 10) -> DataFrame:
    """The best complaints of all sources for each search (search_id, text); by default, for every failure's name."""
    if searches is None:
        searches = C.codes(spark, root).where("category = 'failure'").select(F.col("code_id").alias("search_id"), F.col("name").alias("text"))
    return ranked_search(harmonized_complaints(spark, root), harmonized.KEYS, ["description", "resolution", "notes"], searches, top)


def reportable_complaints_export(spark: SparkSession, root: str, dest: str | None = None) -> DataFrame:
    """Lines for the authority, written as text files to a new version folder of ``dest``; the newest one counts."""
    dest = VersionedTable(spark, dest or run_folder(spark, "reportable"))
    rows = complaint_reports.reportable_fields(harmonized_complaints(spark, root))
    write_plain_lines(rows.select("fields.*"), dest.path(dest.next_version()))
    return rows.select("key.*", F.concat_ws("|", *[f"fields.{name}" for name in complaint_reports.REPORT_FIELDS]).alias("line"))


def complaint_complete_records(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """Complaints with all required fields; the others go to a table of their own, with what they lack."""
    work = work or run_folder(spark, "complete_records")
    complete, incomplete = complaint_reports.split_incomplete(C.complaints(spark, root), "complaint_id")
    incomplete.write.parquet(f"{work}/incomplete")
    return complete


def code_usage(spark: SparkSession, root: str) -> DataFrame:
    return complaint_reports.code_usage(C.codes(spark, root), C.complaints(spark, root), read_raw(spark, root, "complaint_attrs"))


def complaint_row_hash(spark: SparkSession, root: str) -> DataFrame:
    return C.complaint_row_hash(C.complaints(spark, root))


def complaint_random_split(spark: SparkSession, root: str) -> DataFrame:
    return C.random_split_parts(C.complaints(spark, root), 3, 42)


def complaints_by_product(spark: SparkSession, root: str, dest: str | None = None) -> DataFrame:
    """Per-product totals, written as Parquet and as CSV with header, then read back."""
    dest = dest or run_folder(spark, "by_product")
    out = C.complaints_by_product(C.complaints(spark, root), read_raw(spark, root, "complaint_notes"), C.codes(spark, root))
    out.write.mode("errorifexists").parquet(f"{dest}/parquet")
    spark.read.parquet(f"{dest}/parquet").write.mode("errorifexists").option("header", True).csv(f"{dest}/csv")
    return spark.read.parquet(f"{dest}/parquet")


def project_top_products(spark: SparkSession, root: str) -> DataFrame:
    return C.project_top_products(C.complaints(spark, root), 3)


def complaint_monthly_summary(spark: SparkSession, root: str) -> DataFrame:
    return C.complaint_monthly_summary(C.complaints(spark, root), 1)


def code_table_check(spark: SparkSession, root: str) -> DataFrame:
    return C.code_table_check(C.codes(spark, root), C.complaints(spark, root), read_raw(spark, root, "complaint_attrs"))


def complaint_bulk_update(spark: SparkSession, root: str, run_ts: str = RUN_TS) -> DataFrame:
    df = C.complaints(spark, root).select("complaint_id", "failure_code", "status_id", "updated_at")
    cond = F.col("failure_code") >= BULK_UPDATE_FROM
    return update_where(df, cond, {"status_id": F.lit(BULK_UPDATE_STATUS), "updated_at": F.to_timestamp(F.lit(run_ts))})


def complaint_bulk_delete(spark: SparkSession, root: str) -> DataFrame:
    df = C.complaints(spark, root).select("complaint_id", "hazard_code", "status_id", "description")
    return delete_where(df, F.col("hazard_code") >= BULK_DELETE_FROM)


def watermark_from_target(spark: SparkSession, root: str, lookback_days: int = 0) -> DataFrame:
    return control.watermark_from_target(C.complaints(spark, root), lookback_days)


def reconcile_counts(spark: SparkSession, root: str, scope=None, work: str | None = None) -> DataFrame:
    """Source complaints in scope against the coded load's target rows of source 1."""
    from .operators.reconcile import reconcile_counts as rc

    src = C.complaints(spark, root)
    if scope is not None:
        src = src.where(F.col("project_id").isin(list(scope)))
    work = work or run_folder(spark, "reconcile_counts")
    log = control.RunLog(spark, VersionedTable(spark, f"{work}/run_log"))
    target = VersionedTable(spark, f"{work}/harmonized")
    loaded = C.coded_load(spark, root, target, log, RUN_ID, RUN_TS, scope=scope, mark=control.DEFAULT_MARK)
    return rc(src, loaded.where(F.col("source_id") == C.CODED_SOURCE_ID))


# --------------------------------------------------------------------------- instruction data


def _records(spark: SparkSession, root: str) -> DataFrame:
    return chat.instruction_records(read_raw_conversations(spark, root), RUN_TS.replace(" ", "T"))


def read_raw_conversations(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.schema("conv_id BIGINT, turn BIGINT, role STRING, text STRING").parquet(f"{root}/conversations.parquet")


def instruction_records(spark: SparkSession, root: str, dest: str | None = None) -> DataFrame:
    """Records appended to a JSON-lines folder and read back."""
    dest = dest or run_folder(spark, "instructions")
    chat.append_records(_records(spark, root), dest)
    return chat.read_records(spark, dest)


def render_chat(spark: SparkSession, root: str) -> DataFrame:
    return chat.render_chat(_records(spark, root))


def tokenize_fixed(spark: SparkSession, root: str, length: int = 512) -> DataFrame:
    return chat.tokenize_fixed(chat.render_chat(_records(spark, root)), "text", length)


def extract_reply(spark: SparkSession, root: str) -> DataFrame:
    r = chat.render_chat(_records(spark, root))
    return r.select("conv_id", "turn", chat.extract_reply(F.col("text"), F.col("prompt")).alias("reply"))


def qualifying_gaps(spark: SparkSession, root: str) -> DataFrame:
    return RR.qualifying_gaps(spark, root)


def pit_stop_strategy(spark: SparkSession, root: str) -> DataFrame:
    return RR.pit_stop_strategy(spark, root)
