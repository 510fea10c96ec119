"""Where jobs keep intermediate and published tables.

Jobs write into the shared folder the cluster names in ``spark.checkpoint.dir``
(read from the session, never from a machine-local default), each run in a
fresh sub-folder, so executors on any node can read what another wrote and a
lost executor never loses a stage output that was already written.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder configured for this session."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; configure a shared folder for job outputs"
        )
    return root.rstrip("/")


def fresh_dir(spark: SparkSession, label: str) -> str:
    """A new, unused folder under the checkpoint root for one run of a job."""
    return f"{checkpoint_root(spark)}/{label}-{uuid.uuid4().hex}"


def use_checkpoint_root(spark: SparkSession) -> str:
    """Make ``DataFrame.checkpoint()`` write under the session's checkpoint
    root (a SparkContext only reads ``spark.checkpoint.dir`` at start)."""
    root = checkpoint_root(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root
