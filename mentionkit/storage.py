"""Where jobs keep the tables they write.

Jobs write under the cluster's shared checkpoint folder (``spark.checkpoint.dir``),
which every executor can reach. Only a local session without that setting gets a
fresh temporary folder, so tests and laptops work without configuration.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

STORAGE_SUBDIR = "mentionkit"


def checkpoint_root(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, setting a local one only if unset."""
    try:
        sc = spark.sparkContext
    except Exception:  # Spark Connect sessions expose settings but no SparkContext
        root = spark.conf.get("spark.checkpoint.dir", None)
        if not root:
            raise RuntimeError("spark.checkpoint.dir is not set; point it at shared storage")
        return root.rstrip("/")
    root = sc.getCheckpointDir() or sc.getConf().get("spark.checkpoint.dir", None)
    if root:
        return root.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at shared storage that every executor can reach"
        )
    root = tempfile.mkdtemp(prefix="mentionkit-checkpoints-")
    sc.setCheckpointDir(root)
    return sc.getCheckpointDir() or root


def join_path(base: str, *parts: str) -> str:
    """Join path segments with '/', keeping URI schemes such as hdfs:// or s3a:// intact."""
    out = base.rstrip("/")
    for part in parts:
        out = f"{out}/{part.strip('/')}"
    return out


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh, empty folder for one run of ``job`` under the shared storage root."""
    return join_path(checkpoint_root(spark), STORAGE_SUBDIR, f"{job}-{uuid.uuid4().hex[:12]}")


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make sure ``DataFrame.checkpoint()`` has a reliable place to write."""
    checkpoint_root(spark)
