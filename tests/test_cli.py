"""The command-line runner lists the jobs and runs one into a Parquet folder."""

from __future__ import annotations

import uuid

from lakestrata.__main__ import job_names, main


def test_lists_jobs(capsys):
    assert main(["--list"]) == 0
    names = capsys.readouterr().out.split()
    assert "driver_standings" in names and "complaint_redact" in names and names == job_names()


def test_runs_one_job(spark, small_root):
    out = f"{spark.sparkContext.getCheckpointDir()}/tests/cli-{uuid.uuid4().hex[:8]}"
    assert main(["complaint_row_hash", small_root, out]) == 0
    assert spark.read.parquet(out).count() == spark.read.parquet(f"{small_root}/complaints.parquet").count()
