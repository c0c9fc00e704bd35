"""Where jobs put the tables they own.

Jobs that "replace a table" or keep state (checkpoints, ledgers, versioned
tables) need a shared, durable folder that every executor can reach.  The
cluster names one in ``spark.checkpoint.dir``; a deployment may name a
separate warehouse in ``railspark.warehouse.dir``.  Nothing here falls back
to a machine-local temporary folder: with neither setting present the job
fails with a clear message.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

WAREHOUSE_CONF = "railspark.warehouse.dir"
CHECKPOINT_CONF = "spark.checkpoint.dir"


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder named by the session."""
    root = spark.conf.get(CHECKPOINT_CONF, None)
    if not root:
        try:
            root = spark.sparkContext.getCheckpointDir()
        except Exception:  # Spark Connect sessions have no SparkContext
            root = None
    if not root:
        raise RuntimeError(
            f"set {CHECKPOINT_CONF} to a shared folder (HDFS, S3, NFS) before running this job"
        )
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make ``DataFrame.checkpoint()`` write under the session's shared folder."""
    root = checkpoint_root(spark)
    try:
        sc = spark.sparkContext
    except Exception:  # Spark Connect: the server applies spark.checkpoint.dir itself
        return root
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root


def warehouse_root(spark: SparkSession) -> str:
    """Folder holding the tables this library writes."""
    root = spark.conf.get(WAREHOUSE_CONF, None)
    if root:
        return root.rstrip("/")
    return checkpoint_root(spark) + "/railspark-warehouse"


def table_path(spark: SparkSession, name: str) -> str:
    """Stable location of a named table; rewriting it replaces earlier output."""
    return f"{warehouse_root(spark)}/{name}"


def run_path(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of a stateful job (its checkpoint and state)."""
    return f"{warehouse_root(spark)}/runs/{name}/{uuid.uuid4().hex}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder and drop its lineage.

    Used by iterative jobs so that a lost executor recomputes from the
    checkpoint, not from the first iteration.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)
