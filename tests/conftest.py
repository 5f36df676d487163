"""Shared fixtures: a local Spark session, the test tables and a DuckDB connection over them."""

from __future__ import annotations

import math
import os
import tempfile
from collections import Counter
from datetime import date, datetime
from decimal import Decimal

import duckdb
import pytest
from pyspark.sql import SparkSession

TABLES = [
    "circuits", "constructors", "drivers", "races", "results", "lap_times", "pit_stops", "qualifying",
    "complaint_codes", "complaints", "complaint_notes", "complaint_note_versions", "complaint_attrs", "conversations",
]


def data_dir(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def spark():
    s = (
        SparkSession.builder.master("local[*]")
        .appName("lakestrata-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .getOrCreate()
    )
    s.sparkContext.setLogLevel("ERROR")
    if not s.sparkContext.getCheckpointDir():
        s.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    yield s


@pytest.fixture(scope="session")
def root() -> str:
    return data_dir("sf0.01")


@pytest.fixture(scope="session")
def small_root() -> str:
    return data_dir("sf0.001")


def duck_for(path: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        f = os.path.join(path, f"{t}.parquet")
        if os.path.exists(f):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{f}')")
    return con


@pytest.fixture(scope="session")
def duck(root):
    return duck_for(root)


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6)
    if isinstance(v, Decimal):
        return round(float(v), 6)
    if isinstance(v, datetime):
        return v.replace(tzinfo=None).isoformat(sep=" ")
    if isinstance(v, date):
        return v.isoformat()
    if isinstance(v, dict):
        return tuple(sorted((str(k), _norm(x)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    return v


def spark_rows(df) -> Counter:
    return Counter(tuple(_norm(x) for x in r) for r in df.collect())


def duck_rows(con, sql: str) -> tuple[list[str], Counter]:
    rel = con.sql(sql)
    cols = rel.columns
    return cols, Counter(tuple(_norm(x) for x in r) for r in rel.fetchall())


def assert_same(df, con, sql: str) -> None:
    cols, expected = duck_rows(con, sql)
    assert df.columns == cols, f"columns differ: {df.columns} vs {cols}"
    got = spark_rows(df)
    missing = expected - got
    extra = got - expected
    assert not missing and not extra, f"missing {list(missing.items())[:5]} extra {list(extra.items())[:5]}"
