"""A table in versions that each rewrite only the days they touch.

Rows lie in ``write=<id>/version=<microseconds>/<day column>=<day>`` under the table's folder, which are
ordinary Hive partitions. The table as it stood at some time is, for each day, the newest version
from before that time, so a version costs no more than the days it changes. A write counts once
Spark has marked it as complete; one that fails changes nothing.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shiftcast.sources.sinks import filesystem

#: Folders that this process wrote; only these may be deleted when they expire.
_written_here: set[str] = set()
#: Holds one file for each running reader; Spark ignores folders that start with an underscore.
READERS = "_readers"


@dataclass(frozen=True)
class DayTable:
    """A versioned table at ``root`` with the columns of ``schema``, partitioned by the date column ``day``."""

    root: str
    schema: str
    day: str = "run_date"


@dataclass(frozen=True)
class Expired:
    """Folders that no longer serve a kept time: deleted, still being read, or written by other runs."""

    deleted: tuple[str, ...]
    being_read: tuple[str, ...]
    of_other_runs: tuple[str, ...]


def write_days(rows: DataFrame, table: DayTable, version: Column | None = None) -> str:
    """Write whole days as their newest version and return the folder of this write.

    ``version`` says since when the rows hold, in microseconds since 1970 (default: now); it may differ
    from row to row, which writes several versions at once.
    """
    version = F.lit(time.time_ns() // 1000) if version is None else version
    folder = f"{table.root.rstrip('/')}/write={time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
    _written_here.add(folder)
    stamped = rows.withColumn("version", version.cast("long"))
    # Days of very different sizes: large ones are split over several tasks, small ones share one.
    stamped.hint("rebalance", "version", table.day).write.partitionBy("version", table.day).parquet(folder)
    return folder


def _partitions(spark: SparkSession, table: DayTable) -> list[tuple[str, int, str, str]]:
    """Day, version, write folder and path of every day of every completed write."""
    fs, _ = filesystem(spark, table.root)
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    done = {s.getPath().getParent().getName() for s in fs.globStatus(path(f"{table.root}/write=*/_SUCCESS")) or []}
    found = []
    for status in fs.globStatus(path(f"{table.root}/write=*/version=*/{table.day}=*")) or []:
        write, version, day = status.getPath().toString().rsplit("/", 3)[1:]
        if write in done:
            found.append((day, int(version.split("=")[1]), write, f"{table.root.rstrip('/')}/{write}/{version}/{day}"))
    return sorted(found)


def _standing(partitions: list, before: int | None) -> dict[str, str]:
    """For each day, the path of its newest version from before that time."""
    return {day: path for day, version, _, path in partitions if before is None or version < before}


def read_days(spark: SparkSession, table: DayTable, before: int | None = None, paths: list[str] | None = None) -> DataFrame:
    """The table as it stood just before a time in microseconds since 1970, or as it is now."""
    if paths is None:
        paths = list(_standing(_partitions(spark, table), before).values())
    if not paths:
        return spark.createDataFrame([], table.schema)
    rows = spark.read.option("basePath", table.root).schema(table.schema).parquet(*paths)
    names = [c.split()[0] for c in table.schema.split(",")]
    return rows.select(*names)


@contextmanager
def reading(spark: SparkSession, table: DayTable, *times: int | None) -> Iterator[list[DataFrame]]:
    """The table as it stood before each of ``times``, safe from expiry until the block ends."""
    fs, _ = filesystem(spark, table.root)
    note = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{table.root}/{READERS}/{uuid.uuid4().hex}")
    try:
        while True:
            standing = [list(_standing(_partitions(spark, table), t).values()) for t in times]
            stream = fs.create(note, True)
            stream.write(bytearray("\n".join(path for paths in standing for path in paths).encode()))
            stream.close()
            # An expiry that began before the note was written may have taken some of these folders.
            if all(set(paths) <= {p[3] for p in _partitions(spark, table)} for paths in standing):
                break
        yield [read_days(spark, table, paths=paths) for paths in standing]
    finally:
        fs.delete(note, False)


def _being_read(spark: SparkSession, table: DayTable) -> set[str]:
    fs, folder = filesystem(spark, f"{table.root}/{READERS}")
    if not fs.exists(folder) or not fs.listStatus(folder):
        return set()
    return {r[0] for r in spark.read.text(f"{table.root}/{READERS}/*").distinct().collect()}


def expire_days(spark: SparkSession, table: DayTable, before: int) -> Expired:
    """Give up states of the table from before a time; later states stay readable.

    Deletes folders that this process wrote. Those of other runs are only listed, to be removed by
    whoever owns the storage, and so are those that a running job still reads.
    """
    partitions = _partitions(spark, table)
    needed = set(_standing(partitions, before).values())
    old = [(write, path) for _, version, write, path in partitions if version < before and path not in needed]
    in_use = _being_read(spark, table)
    deleted, read, others = [], [], []
    for write, path in old:
        if path in in_use:
            read.append(path)
        elif f"{table.root.rstrip('/')}/{write}" in _written_here:
            fs, folder = filesystem(spark, path)
            fs.delete(folder, True)
            deleted.append(path)
        else:
            others.append(path)
    return Expired(tuple(deleted), tuple(read), tuple(others))
