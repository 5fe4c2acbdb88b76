"""Where jobs keep intermediate and demonstration output.

On a cluster ``spark.checkpoint.dir`` names a folder every executor can
reach; jobs write their scratch output and checkpoints below it.  Only a
session that has none (a local run or a test) gets a fresh local folder.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def checkpoint_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder, set to a fresh local one
    when a local session has none."""
    root = spark.conf.get(CHECKPOINT_CONF, None) or spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError(f"set {CHECKPOINT_CONF} to a folder that all executors share")
        root = tempfile.mkdtemp(prefix="league-analytics-")
        spark.conf.set(CHECKPOINT_CONF, root)
    spark.sparkContext.setCheckpointDir(root)
    return root


def fresh_dir(spark: SparkSession, label: str) -> str:
    """A new, unused folder below the checkpoint root."""
    return os.path.join(checkpoint_root(spark), f"{label}-{uuid.uuid4().hex}")
