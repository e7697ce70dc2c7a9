"""Shared storage locations for jobs that write intermediate or served tables.

Jobs never invent a machine-local folder on a cluster: they write under the shared
folder the session names in ``spark.checkpoint.dir``. Only a local-mode session
without that setting (a developer laptop, a test) gets a fresh temporary folder,
which is then also registered as the session's checkpoint directory.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def shared_root(spark: SparkSession) -> str:
    """The session's shared work folder, from ``spark.checkpoint.dir``."""
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_CONF, None) or sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not (sc.master or "").startswith("local"):
        raise RuntimeError(
            f"{CHECKPOINT_CONF} is not set; point it at a folder every executor can reach")
    root = tempfile.mkdtemp(prefix="sectorwatch-")
    sc.setCheckpointDir(root)
    return root


def new_folder(spark: SparkSession, label: str) -> str:
    """A fresh, unused folder path under the shared root for one run of a job."""
    return f"{shared_root(spark)}/sectorwatch/{label}-{uuid.uuid4().hex[:12]}"
