"""Writers for the published tables.

Parquet has no transaction log, so a table that must never be seen half-written
is kept as numbered versions: each write goes to a new version folder and the
table's current version is the newest one whose write committed (Spark writes a
``_SUCCESS`` marker when a job commits). A failed write leaves the previous version
as the current one.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession


def replace_partitions(df: DataFrame, path: str, partition_by: str = "network", fmt: str = "parquet") -> None:
    """Replace only the partitions present in ``df``; other partitions' files stay as they are."""
    (
        df.write.format(fmt)
        .mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(partition_by)
        .save(path)
    )


def append(df: DataFrame, path: str, partition_by: str = "network", fmt: str = "parquet") -> None:
    df.write.format(fmt).mode("append").partitionBy(partition_by).save(path)


def filesystem(spark: SparkSession, path: str):
    """The Hadoop file system holding ``path``, and the path as a Hadoop path."""
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def committed_versions(spark: SparkSession, root: str) -> list[str]:
    """Version folders under ``root`` whose write committed, oldest first."""
    fs, jroot = filesystem(spark, root)
    if not fs.exists(jroot):
        return []
    names = []
    for status in fs.listStatus(jroot):
        p = status.getPath()
        if status.isDirectory() and p.getName().startswith("v=") and fs.exists(p.suffix("/_SUCCESS")):
            names.append(p.getName())
    return sorted(names)


def current_version(spark: SparkSession, root: str) -> str | None:
    versions = committed_versions(spark, root)
    return f"{root.rstrip('/')}/{versions[-1]}" if versions else None


def read_versioned(spark: SparkSession, root: str, fmt: str = "parquet") -> DataFrame:
    path = current_version(spark, root)
    if path is None:
        raise FileNotFoundError(f"no committed version under {root}")
    return spark.read.format(fmt).load(path)


def write_version(df: DataFrame, root: str, partition_by: str | None = "network", fmt: str = "parquet") -> str:
    """Write ``df`` as a new version of the table at ``root`` and return its folder.

    Readers switch to it only once the write has committed.
    """
    name = f"v={time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
    path = f"{root.rstrip('/')}/{name}"
    writer = df.write.format(fmt).mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(partition_by)
    writer.save(path)
    return path
