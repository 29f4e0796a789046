"""Session settings and the shared work folder.

Every job pins the session time zone to UTC: the feeds carry UTC instants, and every
day, hour and window boundary in this library is a UTC one.

Jobs that write (landing streams, compaction, partitioned copies, state tables) put
their output and checkpoints under the folder the cluster names in
``spark.checkpoint.dir``. That folder must be on a store every executor can reach, so
a lost executor's work can be redone from it. Only a local-mode session without that
setting (a developer machine or a test) gets a fresh scratch folder of its own.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_DIR_CONF = "spark.checkpoint.dir"


def use_utc(spark: SparkSession) -> SparkSession:
    """Pin the session time zone to UTC and return the session."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written tables.

    Read from the session (``spark.checkpoint.dir``, or a checkpoint folder already set
    on the context). When neither is set and the master is local, a new scratch folder
    is made and set as the context's checkpoint folder; on a cluster a missing setting
    is an error, because a machine-local folder would not survive the loss of an
    executor.
    """
    root = spark.conf.get(CHECKPOINT_DIR_CONF, None) or spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    master = spark.sparkContext.master or ""
    if not master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_CONF} to a shared folder (HDFS, S3, ...) before running "
            "jobs that write tables or checkpoints"
        )
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="fleetlake-"))
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A folder path, unique to this run, under the shared checkpoint root.

    Nothing is created: Spark's writers create the folder on first write.
    """
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def join_path(base: str, *parts: str) -> str:
    """Join path segments with exactly one slash between them (plain or URI paths)."""
    out = base.rstrip("/")
    for part in parts:
        out = f"{out}/{part.strip('/')}"
    return out
