"""Every job with an expected-result SQL file returns the same rows as DuckDB running that SQL.

Run on the regular tables and on the odd tables (NULLs, repeated rows, repeated keys).
"""

from __future__ import annotations

import os

import pytest

from lakestrata import jobs, sql

from .conftest import assert_same, data_dir, duck_for

# On the odd tables these jobs must fail: one drop holds a lap key with two different rows.
FAIL_ON_ODD = {"ingest_lap_times", "replay_all_drops"}


@pytest.mark.parametrize("name", sql.names())
def test_job_matches_expected_sql(spark, root, duck, name):
    df = getattr(jobs, name)(spark, root)
    assert_same(df, duck, sql.load(name))


@pytest.fixture(scope="module")
def odd():
    path = data_dir("odd")
    if not os.path.isdir(path):
        pytest.skip("no odd tables beside the scale folders")
    return path, duck_for(path)


@pytest.mark.parametrize("name", sql.names())
def test_job_matches_expected_sql_on_odd_rows(spark, odd, name):
    path, con = odd
    if name in FAIL_ON_ODD:
        with pytest.raises(Exception, match="conflicting rows in one drop"):
            getattr(jobs, name)(spark, path).collect()
        return
    assert_same(getattr(jobs, name)(spark, path), con, sql.load(name))
