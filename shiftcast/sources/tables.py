"""Declared schemas and readers for the planning feed's three tables.

Each reader first checks the stored schema for the columns the jobs need and fails
naming any that are missing, then reads with the declared types so a column stored
with another type fails loudly instead of being guessed at.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, kind(), True) for name, kind in fields])


# One row per recommendation and load, as the planning feed delivers it. History
# and daily snapshots share this layout.
RECOMMENDATION_SCHEMA = _schema(
    ("rec_id", LongType),
    ("network", StringType),
    ("MaterialID_batchoutput", StringType),
    ("Batch", StringType),
    ("SourceDC", StringType),
    ("DestinationDC", StringType),
    ("Report_Run_Date", StringType),
    ("ArrivalDate", DateType),
    ("DispatchDate", StringType),
    ("ProductionDate", DateType),
    ("ExpirationDate", DateType),
    ("QtyMovedInPUM", DoubleType),
    ("MovedValue", DoubleType),
    ("DaystoSalvage", IntegerType),
    ("WeekstoSalvage", IntegerType),
    ("ShelfLifeRemainingPercent", DoubleType),
    ("Freshness", StringType),
    ("Distance", DoubleType),
    ("MovedWeight", DoubleType),
    ("ProductPlanningUnitsPerCase", IntegerType),
    ("QtyMovedInCases", DoubleType),
    ("SalvageDate", DateType),
    ("IsExecuted", StringType),
    ("loaded_at", TimestampType),
)

# Predictions published by earlier runs, one row per recommendation and publication.
ARCHIVE_SCHEMA = _schema(
    ("rec_id", LongType),
    ("network", StringType),
    ("run_date", DateType),
    ("model_version", StringType),
    ("p_executed", DoubleType),
    ("prediction", DoubleType),
    ("prediction_gated", IntegerType),
    ("written_at", TimestampType),
)

# Columns a history table must have for training and its reports.
HISTORY_REQUIRED = (
    "rec_id",
    "network",
    "Report_Run_Date",
    "DispatchDate",
    "QtyMovedInPUM",
    "MovedValue",
    "DaystoSalvage",
    "Distance",
    "IsExecuted",
    "loaded_at",
)

# A daily snapshot must carry every column of the published prediction table.
# Outcomes may not be known yet.
DAILY_REQUIRED = tuple(f.name for f in RECOMMENDATION_SCHEMA.fields if f.name != "IsExecuted")

ARCHIVE_REQUIRED = tuple(f.name for f in ARCHIVE_SCHEMA.fields)


@dataclass(frozen=True)
class NetworkTables:
    """One table for each network, for use wherever a table's path is expected.

    ``paths`` has pairs of a network and its table's path; the tables need no network column.
    """

    paths: tuple[tuple[str, str], ...]
    fmt: str = "parquet"


def input_state(spark: SparkSession, source: str | NetworkTables) -> tuple:
    """Number, bytes, latest change and a hash of names, sizes and times of a table's files.

    Spark lists the files; their contents are not read.
    """
    paths = [source] if isinstance(source, str) else [path for _, path in source.paths]
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(paths)
    listed = F.xxhash64("path", "length", "modificationTime")
    return tuple(files.agg(F.count("*"), F.sum("length"), F.max("modificationTime"), F.bit_xor(listed)).first())


class MissingColumnsError(ValueError):
    """A table lacks columns a job needs."""


def require_columns(stored: StructType, required: tuple[str, ...], table: str) -> None:
    present = {f.name.lower() for f in stored.fields}
    missing = [c for c in required if c.lower() not in present]
    if missing:
        raise MissingColumnsError(f"{table} is missing required columns: {', '.join(missing)}")


def read_declared(
    spark: SparkSession,
    path: str | NetworkTables,
    schema: StructType,
    required: tuple[str, ...],
    table: str,
    fmt: str = "parquet",
    optional: tuple[str, ...] = (),
) -> DataFrame:
    """Read ``path`` with ``schema`` after checking ``required`` columns are stored.

    Of the other columns that the table does not store, ``optional`` ones come back as nulls. The rest
    are left out, so that a job that needs one fails naming it.
    """
    if isinstance(path, NetworkTables):
        own = tuple(c for c in required if c != "network")
        parts = [
            read_declared(spark, one, schema, own, f"{table} of {network}", path.fmt, optional).withColumn("network", F.lit(network))
            for network, one in path.paths
        ]
        return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
    stored = spark.read.format(fmt).load(path).schema
    require_columns(stored, required, table)
    keep = [f for f in schema.fields if f.name.lower() in {s.name.lower() for s in stored.fields}]
    declared = StructType(keep)
    df = spark.read.format(fmt).schema(declared).load(path)
    for f in schema.fields:
        if f.name not in df.columns and f.name in optional:
            df = df.withColumn(f.name, F.lit(None).cast(f.dataType))
    return df.select(*[f.name for f in schema.fields if f.name in df.columns])


def read_history(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Labelled past recommendations."""
    return read_declared(spark, path, RECOMMENDATION_SCHEMA, HISTORY_REQUIRED, "move_history", fmt)


def read_daily(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Daily recommendation snapshots, re-deliveries included."""
    return read_declared(spark, path, RECOMMENDATION_SCHEMA, DAILY_REQUIRED, "move_daily", fmt, optional=("IsExecuted",))


def read_archive(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Predictions published by earlier runs."""
    return read_declared(spark, path, ARCHIVE_SCHEMA, ARCHIVE_REQUIRED, "prediction_archive", fmt)
