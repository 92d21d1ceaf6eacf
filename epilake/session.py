"""Session-level helpers: where feeds live and where jobs may write.

Jobs never change session settings.  Feeds are Parquet files named after the
feed inside one folder; scratch output of a job goes under the session's
checkpoint folder (``spark.checkpoint.dir``), which on a cluster is shared
storage that every executor can reach.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def read_feed(spark: SparkSession, feed_dir: str, name: str) -> DataFrame:
    """Read the feed ``name`` stored as ``<feed_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{feed_dir.rstrip('/')}/{name}.parquet")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir`` for this session.

    The SparkContext's own checkpoint folder wins, then the setting.  When
    neither is set, a local-mode session (tests, a laptop) gets a private
    local folder; any other session is an error, because executors on
    other machines could not see a local folder.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    if not sc.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder on storage shared by all executors")
    local = tempfile.mkdtemp(prefix="epilake-checkpoint-")
    sc.setCheckpointDir(local)
    return local


def work_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder path under the checkpoint root for one job run.

    The folder is not created; writers create it.  Each call returns a fresh
    name, so runs never collide and never clean up after one another.
    """
    return f"{checkpoint_root(spark)}/epilake-{purpose}-{uuid.uuid4().hex[:12]}"
