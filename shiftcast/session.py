"""Where jobs keep intermediate tables: the shared folder the session names for checkpoints."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder, which a cluster points at shared storage.

    Reads ``spark.checkpoint.dir`` (or the folder set on the SparkContext). Only a
    local-mode session with no such setting gets a folder of its own; on a cluster
    a missing setting is an error, since a machine-local folder would not survive
    the loss of an executor.
    """
    sc = spark.sparkContext
    folder = sc.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if folder:
        sc.setCheckpointDir(folder)
        return sc.getCheckpointDir().rstrip("/")
    if sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="shiftcast-"))
        return sc.getCheckpointDir().rstrip("/")
    raise RuntimeError("spark.checkpoint.dir is not set; point it at a shared folder")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh folder path under the shared folder, unique to this call."""
    return f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def table_path(folder: str, name: str) -> str:
    """The path of table ``name`` inside a folder of input tables."""
    return f"{folder.rstrip('/')}/{name}.parquet"
