"""Dominance reports with thresholds low enough to select many rows on the test tables."""

from __future__ import annotations

import pandas as pd

from lakestrata.plans import racing as R


def brute(calc: pd.DataFrame, key: str, min_count: int) -> pd.DataFrame:
    g = calc.groupby(key).agg(total_races=("calculated_points", "size"), total_points=("calculated_points", "sum"))
    g = g[g.total_races >= min_count]
    g["avg_points"] = g.total_points / g.total_races
    return g


def test_dominance_and_trend_with_low_thresholds(spark, root):
    calc = R.calculated_race_results(spark, root, None, "2026-12-01 00:00:00")
    pdf = calc.toPandas()
    for entity, key, min_count, top in (("driver", "driver_id", 2, 10), ("team", "team_name", 2, 5)):
        got = {getattr(r, key): (r.total_races, r.total_points) for r in R.dominance(calc, entity, min_count).collect()}
        want = brute(pdf, key, min_count)
        assert len(got) > 3
        assert got == {k: (int(r.total_races), int(r.total_points)) for k, r in want.iterrows()}
        ranked = want.avg_points.rank(method="min", ascending=False)
        kept = set(ranked[ranked <= top].index)
        trend = R.dominance_trend(calc, entity, min_count, top).collect()
        assert {getattr(r, key) for r in trend} == kept
        season = pdf[pdf[key].isin(kept)].groupby(["race_year", key]).size()
        assert {(r.race_year, getattr(r, key)): r.total_races for r in trend} == {k: int(v) for k, v in season.items()}


def test_season_range_filters_before_counting(spark, root):
    calc = R.calculated_race_results(spark, root, None, "2026-12-01 00:00:00")
    pdf = calc.toPandas()
    got = {r.driver_id: r.total_races for r in R.dominance(calc, "driver", 2, 1990, 2010).collect()}
    part = pdf[(pdf.race_year >= 1990) & (pdf.race_year <= 2010)]
    want = brute(part, "driver_id", 2)
    assert got == {k: int(v) for k, v in want.total_races.items()}
