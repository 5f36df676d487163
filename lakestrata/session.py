"""Where jobs write intermediate and output tables.

Jobs that write take their folder from the session's checkpoint directory
(``spark.checkpoint.dir``, set by the cluster to a shared file system). Nothing is
written to a machine-local temporary folder, and every run takes a new sub-folder, so
concurrent or repeated runs never overwrite each other.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint directory.

    On a cluster it must be set (a shared file system). A single-machine session
    (``local`` master) without one gets a fresh folder of its own, since there every
    task runs on the one machine that holds it.
    """
    d = spark.sparkContext.getCheckpointDir()
    if not d:
        d = spark.conf.get("spark.checkpoint.dir", None)
    if not d and spark.sparkContext.master.startswith("local"):
        import tempfile

        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="lakestrata-"))
        d = spark.sparkContext.getCheckpointDir()
    if not d:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at a shared folder for job outputs")
    return d.rstrip("/")


def run_folder(spark: SparkSession, name: str) -> str:
    """A new, unique folder for one run of job ``name`` under the checkpoint directory."""
    return f"{checkpoint_root(spark)}/lakestrata/{name}-{uuid.uuid4().hex[:12]}"
