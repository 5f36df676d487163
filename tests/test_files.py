"""File readers, layouts and nested records on small files the tests write."""

from __future__ import annotations

import uuid

import pytest
from pyspark.sql import functions as F

from lakestrata.operators import layout
from lakestrata.operators.reshape import flatten_nested, null_profile
from lakestrata.sources import files as FS
from lakestrata.sources.tables import VersionedTable, list_dirs, list_files


def scratch(spark, name):
    return f"{spark.sparkContext.getCheckpointDir()}/tests/{name}-{uuid.uuid4().hex[:8]}"


SCHEMA = "month STRING, emp_count INT, units INT"


def write_lines(spark, lines):
    path = scratch(spark, "csv")
    spark.createDataFrame([(x,) for x in lines], "value string").coalesce(1).write.text(path)
    return path


def test_quarantine_keeps_raw_bad_lines_and_failfast_raises(spark):
    # Invented rows; the second has a word where a number belongs.
    path = write_lines(spark, ["month,emp_count,units", "Jan,10,5", "Feb,ten,6", "Mar,12,7"])
    staged = FS.read_csv_quarantine(spark, path, SCHEMA, scratch(spark, "stage"))
    bad = FS.quarantined_rows(staged).collect()
    assert [(r.month, r.emp_count, r.corrupt_record) for r in bad] == [("Feb", None, "Feb,ten,6")]
    good = FS.good_rows(staged)
    assert good.count() == 2 and good.select("month").count() == 2
    with pytest.raises(Exception):
        FS.read_csv(spark, path, SCHEMA, mode="FAILFAST").collect()


def test_untyped_csv_is_all_text(spark):
    path = write_lines(spark, ["1,2,1:23.456", "3,4,0:59.000"])
    df = FS.read_csv_untyped(spark, path)
    assert df.columns == ["_c0", "_c1", "_c2"] and dict(df.dtypes)["_c2"] == "string"
    assert sorted(r._c2 for r in df.collect()) == ["0:59.000", "1:23.456"]


def test_schema_policies(spark):
    t = spark.createDataFrame([(1, 2.0)], "a long, b double")
    b = spark.createDataFrame([(2, 3.0, "x")], "a long, b double, c string")
    with pytest.raises(ValueError, match="schema mismatch"):
        FS.append_with_policy(t, b, "reject")
    assert sorted(tuple(r) for r in FS.append_with_policy(t, b, "add").collect()) == [(1, 2.0, None), (2, 3.0, "x")]
    assert FS.append_with_policy(t, b, "replace").count() == 1


def test_partition_overwrite_keeps_untouched_partitions(spark):
    path = scratch(spark, "parts")
    first = spark.createDataFrame([(1, "a"), (1, "b"), (2, "c")], "p long, v string")
    layout.overwrite_partitions(first, path, ["p"])
    layout.overwrite_partitions(spark.createDataFrame([(1, "z")], "p long, v string"), path, ["p"])
    assert sorted((r.p, r.v) for r in spark.read.parquet(path).collect()) == [(1, "z"), (2, "c")]


def test_partitioned_export_caps_rows_per_file(spark):
    path = scratch(spark, "export")
    df = spark.range(0, 1000).select((F.col("id") % 3).alias("k"), "id")
    layout.partitioned_export(df, path, ["k"], max_records=100)
    files = spark.read.parquet(path).select(F.col("_metadata.file_path").alias("f"), "k").groupBy("f").agg(
        F.count(F.lit(1)).alias("n"), F.count_distinct("k").alias("keys")
    )
    assert files.agg(F.max("n")).collect()[0][0] <= 100
    assert files.agg(F.max("keys")).collect()[0][0] == 1
    assert spark.read.parquet(path).count() == 1000


def test_compaction_and_clustering_keep_rows(spark):
    src = scratch(spark, "small")
    df = spark.range(0, 5000).select((F.col("id") % 50).alias("race"), "id")
    df.repartition(40).write.parquet(src)
    out = layout.compact_files(spark, src, scratch(spark, "compact"), 2000)
    assert out.count() == 5000 and len(out.inputFiles()) == 3
    clustered = layout.cluster_rows(spark, df, scratch(spark, "cluster"), ["race", "id"], 5)
    ranges = clustered.groupBy(F.col("_metadata.file_path")).agg(F.min("race").alias("lo"), F.max("race").alias("hi")).collect()
    assert len(ranges) == 5 and sum(r.hi - r.lo + 1 for r in ranges) <= 50 + 5


def test_clustered_files_larger_than_one_sort_are_in_order(spark):
    df = spark.range(0, 5000, 1, 7).selectExpr("id % 50 AS race", "id", "IF(id % 9 = 0, NULL, date_add(DATE'2024-01-01', int(id))) AS day", "named_struct('t', TIMESTAMP'2024-01-01 01:02:03.456789') AS at")
    out = layout.cluster_rows(spark, df, path := scratch(spark, "cluster"), ["race", "id"], 4, rows_per_sort=300)
    assert out.dtypes == df.dtypes and out.exceptAll(df).count() == 0 and df.exceptAll(out).count() == 0
    files = sorted([tuple(r) for r in spark.read.parquet(f).select("race", "id").collect()] for f in out.inputFiles())
    assert len(files) == 4 and sum(files, []) == sorted((n % 50, n) for n in range(5000))
    folder, name = path.rsplit("/", 1)
    assert [d for d in list_dirs(spark, folder) if d.startswith(name)] == [name]  # nothing staged is left
    few = layout.cluster_rows(spark, df, scratch(spark, "cluster"), ["race"], 60, rows_per_sort=10)
    assert few.count() == 5000 and 40 <= len(few.inputFiles()) <= 50


def test_flatten_expands_structs_explodes_arrays_and_rejects_collisions(spark):
    df = spark.createDataFrame(
        [(1, (2020, "x"), [(7, 1.0), (8, 2.0)]), (2, (2021, "y"), None)],
        "id long, race struct<year:int,name:string>, entries array<struct<d:long,p:double>>",
    )
    flat = flatten_nested(df, explode=["entries"])
    assert sorted(tuple(r) for r in flat.select("id", "race_year", "entries_d").collect()) == [(1, 2020, 7), (1, 2020, 8), (2, 2021, None)]
    clash = spark.createDataFrame([(1, (2,))], "a_b long, a struct<b:long>")
    with pytest.raises(ValueError, match="duplicate column"):
        flatten_nested(clash)


def test_null_profile_counts_per_column(spark):
    df = spark.createDataFrame([(1, None), (None, None), (3, "x")], "a long, b string")
    assert [tuple(r) for r in null_profile(df).collect()] == [("a", 1, 3), ("b", 2, 3)]


def test_versioned_table_survives_a_half_written_version(spark):
    from lakestrata.sources.tables import VersionedTable

    root = scratch(spark, "versions")
    t = VersionedTable(spark, root)
    t.write(spark.range(3))
    # A version folder without its completion marker, as a failed write leaves it.
    spark.range(100).write.parquet(f"{root}/v00002")
    from lakestrata.sources.tables import _fs

    fs, p, jvm = _fs(spark, f"{root}/v00002/_SUCCESS")
    fs.delete(p, False)
    assert t.current_version() == 1 and t.read().count() == 3
    assert t.write(spark.range(5)) == 3 and t.read().count() == 5


def _writing_tasks(paths) -> set[str]:
    return {p.rsplit("/part-", 1)[1].split("-")[0] for p in paths}


def test_many_small_partitions_are_shared_by_the_writing_tasks(spark):
    path = scratch(spark, "folders")
    layout.overwrite_partitions(spark.range(200).select("id", (F.col("id") % 50).alias("p")), path, ["p"], tasks=4)
    files = list_files(spark, path, ".parquet")
    assert len(files) == 50 and len(_writing_tasks(files)) == 4


def test_compacted_files_keep_to_their_target(spark):
    table = VersionedTable(spark, scratch(spark, "compacted"))
    table.write(spark.range(5000).repartition(40))
    out = layout.compact_table(table, 2000)
    sizes = [r["count"] for r in out.groupBy(F.col("_metadata.file_path")).count().collect()]
    assert sum(sizes) == 5000 and max(sizes) <= 2000 and len(sizes) < 10
