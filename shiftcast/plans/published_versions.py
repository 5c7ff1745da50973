"""The published prediction table as it stood on earlier days."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shiftcast.operators.dedup import latest
from shiftcast.plans.ingest import FeedPaths
from shiftcast.session import scratch_path
from shiftcast.sources.day_versions import DayTable, expire_days, reading, write_days
from shiftcast.sources.tables import ARCHIVE_SCHEMA, read_archive

DAY_MICROS = 86_400_000_000
ARCHIVE_DDL = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in ARCHIVE_SCHEMA.fields)


def end_of_day(day: str) -> int:
    """Midnight UTC after a day written as YYYY-MM-DD, in microseconds since 1970."""
    return ((dt.date.fromisoformat(day) - dt.date(1970, 1, 1)).days + 1) * DAY_MICROS


def write_publication_days(archive: DataFrame, table: DayTable) -> None:
    """Write one version of the prediction table for each day on which something was published.

    A version holds the report days published on that day, each complete: every recommendation
    with its latest publication so far.
    """
    key = ["rec_id", "run_date"]
    published = F.floor(F.unix_micros("written_at") / F.lit(DAY_MICROS))
    last_of_day = latest(archive.withColumn("_published", published), [*key, "_published"], "written_at")
    next_day = F.lead("_published").over(Window.partitionBy(*key).orderBy("_published"))
    rows = last_of_day.withColumn("_next", next_day)
    versions = last_of_day.select(F.col("run_date").alias("_run_date"), F.col("_published").alias("_version")).distinct()
    holds = (F.col("_published") <= F.col("_version")) & (F.col("_next").isNull() | (F.col("_version") < F.col("_next")))
    states = rows.join(versions, F.col("run_date").eqNullSafe(F.col("_run_date")) & holds)
    day_end = (F.col("_version") + 1) * F.lit(DAY_MICROS) - 1
    write_days(states.select(*archive.columns, "_version"), table, day_end)


def changes_between(before: DataFrame, after: DataFrame) -> DataFrame:
    """Each row of the later table with the earlier table's score, and whether it is new, rescored or the same."""
    old = before.select(
        F.col("rec_id").alias("_id"), F.col("run_date").alias("_day"), F.col("written_at").alias("_written"),
        F.col("p_executed").alias("p_before"), F.col("prediction_gated").alias("gated_before"),
    )
    same_key = (F.col("rec_id") == F.col("_id")) & F.col("run_date").eqNullSafe(F.col("_day"))
    change = (
        F.when(F.col("_id").isNull(), "new").when(F.col("written_at") != F.col("_written"), "rescored").otherwise("same")
    )
    return after.join(old, same_key, "left").select(
        "rec_id", "run_date", "network", "p_before", F.col("p_executed").alias("p_after"),
        "gated_before", F.col("prediction_gated").alias("gated_after"), change.alias("change"),
    )


# The two days that the comparison covers unless told otherwise.
EARLIER_DAY, LATER_DAY = "2025-01-08", "2025-01-10"


def predictions_between_days(spark: SparkSession, sf_dir: str, earlier: str = EARLIER_DAY, later: str = LATER_DAY) -> DataFrame:
    """What was added to the published predictions, or scored anew, between the ends of two days."""
    root = scratch_path(spark, "prediction-versions")
    table = DayTable(root, ARCHIVE_DDL)
    write_publication_days(read_archive(spark, FeedPaths.in_folder(sf_dir).archive), table)
    expire_days(spark, table, end_of_day(earlier))
    result = scratch_path(spark, "prediction-changes")
    with reading(spark, table, end_of_day(earlier), end_of_day(later)) as (before, after):
        changes_between(before, after).write.parquet(result)
    return spark.read.parquet(result)


# DuckDB statement that states what the comparison of the two days returns.
PREDICTIONS_BETWEEN_DAYS_SQL = f"""
WITH before AS (
  SELECT * FROM prediction_archive WHERE written_at < TIMESTAMP '{EARLIER_DAY}' + INTERVAL 1 DAY
  QUALIFY row_number() OVER (PARTITION BY rec_id, run_date ORDER BY written_at DESC) = 1
),
after AS (
  SELECT * FROM prediction_archive WHERE written_at < TIMESTAMP '{LATER_DAY}' + INTERVAL 1 DAY
  QUALIFY row_number() OVER (PARTITION BY rec_id, run_date ORDER BY written_at DESC) = 1
)
SELECT a.rec_id, a.run_date, a.network, b.p_executed AS p_before, a.p_executed AS p_after,
  b.prediction_gated AS gated_before, a.prediction_gated AS gated_after,
  CASE WHEN b.rec_id IS NULL THEN 'new' WHEN a.written_at <> b.written_at THEN 'rescored' ELSE 'same' END AS change
FROM after a LEFT JOIN before b ON a.rec_id = b.rec_id AND a.run_date IS NOT DISTINCT FROM b.run_date
"""
