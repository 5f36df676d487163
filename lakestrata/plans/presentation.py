"""The stored presentation tables of the racing feed, and their weekly refresh.

A weekly drop touches few races and few seasons. The refresh merges the drop's rows into the
race results, computes only the touched seasons' standings anew from those, and merges the
drop's scored finishes, so its cost follows the drop, not the history. The tables end up
as if they had been built from all drops at once.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.layout import RangedTable
from ..operators.merge import merge_actions, merge_upsert
from ..sources.raw import drop_dates, read_drop, read_raw
from ..sources.tables import remove_own_folder, stage
from . import racing as R


@dataclass(frozen=True)
class Standings:
    """A standings table: how it is computed from race results, and the key of its rows."""

    build: Callable[[DataFrame], DataFrame]
    keys: tuple[str, ...]


STANDINGS = {
    "driver_standings": Standings(R.driver_standings_from, ("race_year", "driver_id")),
    "constructor_standings": Standings(R.team_standings_from, ("race_year", "constructor_id")),
}
REPORT_SCHEMA = "table_name STRING, rows_merged BIGINT, rows_inserted BIGINT, rows_updated BIGINT, row_count BIGINT"


def _states(spark: SparkSession, root: str, upto: str | None, run_ts) -> dict[str, DataFrame]:
    """All four tables after every drop up to ``upto``; with None, their columns and no rows."""
    results = R.race_results(spark, root, upto, run_ts)
    states = {"race_results": results} | {name: s.build(results) for name, s in STANDINGS.items()}
    states["calculated_race_results"] = R.calculated_race_results(spark, root, upto, run_ts)
    return states if upto else {name: df.limit(0) for name, df in states.items()}


def open_tables(spark: SparkSession, root: str, warehouse: str, upto: str | None, run_ts=None, rows_per_range: int = 1_000_000) -> dict[str, RangedTable]:
    """The four tables below ``warehouse``, laid out by race or season; new ones are filled with all drops up to ``upto``."""
    races = read_raw(spark, root, "races").select(F.col("raceId").alias("race_id"), F.col("year").alias("race_year"))
    tables = {}
    for name, state in _states(spark, root, upto, run_ts).items():
        key = "race_year" if name in STANDINGS else "race_id"
        tables[name] = RangedTable.open(spark, f"{warehouse}/{name}", key, state.schema.toDDL(), races, rows_per_range)
        if upto and tables[name].read().isEmpty():
            tables[name].merge(state, lambda _, new: new)
    return tables


def _merge(table: RangedTable, name: str, batch: DataFrame, keys: list[str], merge: Callable[[DataFrame, DataFrame], DataFrame]) -> tuple:
    """Merge ``batch`` into the table; the report's row for it."""
    spark, staging = batch.sparkSession, f"{table.root}_stage_{uuid.uuid4().hex[:12]}"
    tagged = stage(merge_actions(table.touched_by(batch), batch, keys), staging)
    counts = {r.action: r["count"] for r in tagged.groupBy("action").count().collect()}
    table.merge(tagged.drop("action"), merge)
    remove_own_folder(spark, staging)
    inserted, updated = counts.get("insert", 0), counts.get("update", 0)
    return name, inserted + updated, inserted, updated, table.read().count()


def weekly_refresh(spark: SparkSession, root: str, file_date: str, tables: dict[str, RangedTable], run_ts=None) -> DataFrame:
    """Bring the stored tables up to drop ``file_date``; one row for each table with what was merged.

    A repeated refresh inserts nothing. The first failure is raised, and later tables
    stay as they were; a new run mends them.
    """
    rows = R.latest_of_drop(spark, root, file_date)
    batch = R.enrich_results(spark, root, rows).withColumn("created_date", R._clock(run_ts))
    keys = ["race_id", "driver_id"]
    report = [_merge(tables["race_results"], "race_results", batch, keys, lambda old, new: merge_upsert(old, new, keys, check_unique=False))]
    stored = tables["race_results"].read()
    # a late row names its season even if a later drop has replaced it
    seasons = batch.select("race_year").distinct()
    for name, standings in STANDINGS.items():
        fresh = R.recompute_seasons(stored, seasons, standings.build)
        # a touched season is replaced whole: a correction can take a team out of it
        replaced = lambda old, new: old.join(F.broadcast(new.select("race_year").distinct()), "race_year", "left_anti").unionByName(new)
        report.append(_merge(tables[name], name, fresh, list(standings.keys), replaced))
    scored = R.score_results(spark, root, rows).drop("file_date")
    name = "calculated_race_results"
    report.append(_merge(tables[name], name, scored, keys, lambda old, new: R.calculated_merge_step(old, new, run_ts)))
    return spark.createDataFrame(report, REPORT_SCHEMA)


def refresh_newest(spark: SparkSession, root: str, warehouse: str, file_date: str | None = None, run_ts=None) -> DataFrame:
    """``weekly_refresh`` for one drop (by default the newest), over tables that hold all drops before it."""
    dates = drop_dates(spark, root, ["results"])
    file_date = file_date or dates[-1]
    before = max((d for d in dates if d < file_date), default=None)
    return weekly_refresh(spark, root, file_date, open_tables(spark, root, warehouse, before, run_ts), run_ts)
