"""Run one job from the command line and write its result as Parquet.

    python -m lakestrata JOB RAW_ROOT OUTPUT [--checkpoint-dir DIR]
    python -m lakestrata --list

The session comes from ``spark-submit`` (or a local default). ``--checkpoint-dir`` is used
only when the session has no ``spark.checkpoint.dir`` of its own.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession

from . import jobs


def job_names() -> list[str]:
    out = []
    for name, fn in vars(jobs).items():
        if name.startswith("_") or not callable(fn) or getattr(fn, "__module__", "") != jobs.__name__:
            continue
        params = list(inspect.signature(fn).parameters)
        if params[:2] == ["spark", "root"]:
            out.append(name)
    return sorted(out)


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m lakestrata", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("raw_root", nargs="?")
    parser.add_argument("output", nargs="?")
    parser.add_argument("--checkpoint-dir")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    if args.list:
        print("\n".join(job_names()))
        return 0
    if not (args.job and args.raw_root and args.output):
        parser.error("JOB, RAW_ROOT and OUTPUT are required")
    if args.job not in job_names():
        parser.error(f"unknown job {args.job!r}; see --list")
    spark = SparkSession.builder.appName(f"lakestrata-{args.job}").getOrCreate()
    if args.checkpoint_dir and not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(args.checkpoint_dir)
    getattr(jobs, args.job)(spark, args.raw_root).write.mode("errorifexists").parquet(args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())
