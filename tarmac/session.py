"""Where jobs keep intermediate and output tables.

Every job that writes (quarantine tables, ingested tables, streaming state, saved
models) writes below one shared root: the folder the cluster names in
``spark.checkpoint.dir``. Only when the session names none, as in local tests, is a
fresh local folder created and registered as the checkpoint directory.
"""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import SparkSession


def shared_root(spark: SparkSession) -> str:
    """The shared folder for intermediate tables, from the session's settings."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if root:
        return root.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not re.match(r"local(\[|$)", spark.sparkContext.master):
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    root = tempfile.mkdtemp(prefix="tarmac-")
    spark.sparkContext.setCheckpointDir(root)
    return root


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder path below the shared root, one per call.

    Outputs never overwrite an earlier run: each run gets its own folder.
    """
    return f"{shared_root(spark)}/tarmac/{name}-{uuid.uuid4().hex}"
