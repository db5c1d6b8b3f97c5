"""Where jobs put the tables they stage, their checkpoints and their progress.

Everything goes under the shared folder the cluster names in
``spark.checkpoint.dir``, so that every executor sees it and a restarted job finds
its earlier progress. Only a local session without that setting (as in tests)
gets a fresh folder of its own under the system temporary directory.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_root(spark: SparkSession) -> str:
    """The shared folder for staged tables and checkpoints.

    Reads ``spark.checkpoint.dir`` (or the checkpoint folder already set on the
    context). If neither is set and the session runs in local mode, a fresh
    folder is made and registered; on a cluster that is an error, since a
    machine-local folder is not visible to executors.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
        if not root:
            if not sc.master.startswith("local"):
                raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
            root = tempfile.mkdtemp(prefix="wakewatch-")
        sc.setCheckpointDir(root)
        root = sc.getCheckpointDir() or root
    return root


def materialize(df: DataFrame) -> DataFrame:
    """Writes ``df`` once to the shared checkpoint folder and returns it read from
    there. Used where a job reads the same intermediate result more than once:
    it is computed once, and its lineage is cut so a lost executor recomputes
    from the written files rather than from the raw input."""
    shared_root(df.sparkSession)
    return df.checkpoint(eager=True)


def run_folder(spark: SparkSession, job: str) -> str:
    """A folder of its own for one run of ``job`` under the shared root."""
    return join(shared_root(spark), "wakewatch", job, uuid.uuid4().hex)


def join(base: str, *parts: str) -> str:
    """Joins path parts, keeping URI schemes such as ``hdfs://`` intact."""
    out = base.rstrip("/")
    for p in parts:
        out = out + "/" + p.strip("/")
    return out
