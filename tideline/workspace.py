"""Where jobs keep tables, checkpoints and saved schemas.

Jobs write under the shared folder the cluster names in `spark.checkpoint.dir`. Only when
the session leaves it unset (a local run or a test) does the library create a temporary
folder and register it as the checkpoint folder, so later jobs of the session share it.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

from tideline.session import checkpoint_root


def workspace_root(spark: SparkSession) -> str:
    root = checkpoint_root(spark)
    if not root:
        root = tempfile.mkdtemp(prefix="tideline-")
        spark.sparkContext.setCheckpointDir(root)
        root = spark.sparkContext.getCheckpointDir() or root
    return root.rstrip("/")


def workspace(spark: SparkSession, *parts: str) -> str:
    """A path under the workspace root."""
    return "/".join([workspace_root(spark), "tideline", *parts])


def run_folder(spark: SparkSession, job: str) -> str:
    """A new, unique folder for one run of `job`."""
    return workspace(spark, "runs", f"{job}-{uuid.uuid4().hex[:12]}")
