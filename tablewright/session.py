"""Session-level helpers: where intermediate data lives.

Everything that must outlive a task (checkpoints, intermediate tables, the
output of load jobs that are asked to write somewhere of their own) goes under
the folder the cluster names in ``spark.checkpoint.dir``.  That folder must be
shared storage on a cluster.  Only a local session with no setting gets a fresh
private temporary folder, so tests run anywhere.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """Return the shared checkpoint folder, setting one only for local sessions without it."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        current = sc.getCheckpointDir()
        if current:
            return current
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at shared storage (for example an "
                "object-store or HDFS folder) so checkpoints survive executor loss"
            )
        root = tempfile.mkdtemp(prefix="tablewright-ckpt-")
        spark.conf.set("spark.checkpoint.dir", root)
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unused folder under the checkpoint root for one run of a job."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/tablewright/{name}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder and return it as read from there, so that later steps do not compute it again."""
    folder = scratch_path(df.sparkSession, name)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def materialize(df: DataFrame) -> DataFrame:
    """Reliably checkpoint ``df`` (eagerly) and return the checkpointed frame.

    Used where a plan is non-deterministic (ids derived from partition layout)
    and must be computed exactly once, and to cut long lineages.  The frame is
    cached while the checkpoint is written, so the plan runs once rather than
    once for the checkpoint's count and again for its write.
    """
    checkpoint_root(df.sparkSession)
    cached = df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return cached.checkpoint(eager=True)
    finally:
        cached.unpersist()
