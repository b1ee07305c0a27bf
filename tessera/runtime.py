"""Session-level helpers: where iterative jobs cut lineage and where jobs write.

Iterative jobs (graph search, global numbering) cut lineage with a reliable
``checkpoint()``, which lands in the shared folder named by
``spark.checkpoint.dir``.  On a cluster that setting must name a shared file
system; the helpers here only fall back to a fresh local folder when the
session runs in local mode and nothing is configured.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def checkpoint_root(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, making sure Spark uses it.

    Order: an explicit ``SparkContext`` checkpoint dir, then the
    ``spark.checkpoint.dir`` setting.  When neither is set and the session is
    local, a fresh folder is created for this process; on a cluster that case
    is an error, because a machine-local folder would not survive executor
    loss.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get(CHECKPOINT_CONF, None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"{CHECKPOINT_CONF} is not set; iterative jobs need a shared checkpoint folder"
            )
        configured = tempfile.mkdtemp(prefix="tessera-checkpoints-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A fresh, not yet existing folder under the checkpoint root for one job's outputs."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/tessera-runs/{label}-{uuid.uuid4().hex[:12]}"


def table_path(data_dir: str, name: str) -> str:
    """Location of one Parquet table inside a data folder."""
    return os.path.join(data_dir, f"{name}.parquet")
