"""Ingest: type the feed, keep usable rows and quarantine the rest with a reason.

History rows are kept as often as they were loaded (a repeated load is a repeated
training row). Daily snapshots are collapsed to each recommendation's first
delivery before typing, since a re-delivery is the same recommendation.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shiftcast.config import DEFAULT_SETTINGS, LABEL, LEAD_TIME, ModelSettings
from shiftcast.functions.columns import label_value, normalized_network
from shiftcast.operators.dedup import first_arrival
from shiftcast.operators.validation import checked_daily, checked_history, quarantined, usable
from shiftcast.session import table_path
from shiftcast.sources.tables import read_daily, read_history


@dataclass(frozen=True)
class FeedPaths:
    """Locations of the three input tables."""

    history: str
    daily: str
    archive: str

    @classmethod
    def in_folder(cls, folder: str) -> "FeedPaths":
        return cls(
            history=table_path(folder, "move_history"),
            daily=table_path(folder, "move_daily"),
            archive=table_path(folder, "prediction_archive"),
        )


HISTORY_COLUMNS = (
    "rec_id",
    "network",
    "Report_Run_Date",
    "DispatchDate",
    "QtyMovedInPUM",
    "MovedValue",
    "DaystoSalvage",
    "Distance",
    "Value_of_move",
    LEAD_TIME,
    LABEL,
    "loaded_at",
)

# The published prediction table's daily columns, in order.
DAILY_OUTPUT_COLUMNS = (
    "MaterialID_batchoutput",
    "Batch",
    "SourceDC",
    "DestinationDC",
    "Report_Run_Date",
    "ArrivalDate",
    "DispatchDate",
    "ProductionDate",
    "ExpirationDate",
    "QtyMovedInPUM",
    "MovedValue",
    "DaystoSalvage",
    "WeekstoSalvage",
    "ShelfLifeRemainingPercent",
    "Freshness",
    "Distance",
    "MovedWeight",
    "ProductPlanningUnitsPerCase",
    "QtyMovedInCases",
    "SalvageDate",
    LABEL,
)

DAILY_COLUMNS = ("rec_id", "network", *DAILY_OUTPUT_COLUMNS, "Value_of_move", "first_loaded_at")


def checked_history_rows(spark: SparkSession, history_path: str, settings: ModelSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Every history row, typed, with ``reason`` null for usable rows."""
    return checked_history(read_history(spark, history_path), settings.networks, settings.features)


def valid_history(spark: SparkSession, history_path: str, settings: ModelSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Typed history rows usable for training, all typed columns kept."""
    return usable(checked_history_rows(spark, history_path, settings))


# Daily columns that typing and validation read.
DAILY_CHECK_COLUMNS = (
    "network",
    "Report_Run_Date",
    "DispatchDate",
    "QtyMovedInPUM",
    "MovedValue",
    "DaystoSalvage",
    "Distance",
    LABEL,
)


def first_daily_rows(spark: SparkSession, daily_path: str, columns: tuple[str, ...] | None = None) -> DataFrame:
    """Each daily recommendation's first delivery, columns as stored.

    ``columns`` limits the carried columns (rec_id and loaded_at always come along),
    so the dedup shuffles only what the caller reads.
    """
    raw = read_daily(spark, daily_path)
    if columns is not None:
        keep = ["rec_id", "loaded_at", *[c for c in columns if c not in ("rec_id", "loaded_at")]]
        raw = raw.select(*dict.fromkeys(keep))
    return first_arrival(raw, ("rec_id",), "loaded_at")


def checked_daily_rows(
    spark: SparkSession,
    daily_path: str,
    settings: ModelSettings = DEFAULT_SETTINGS,
    columns: tuple[str, ...] | None = None,
) -> DataFrame:
    """One typed row per daily rec_id, with ``reason`` null for scorable rows."""
    carried = None if columns is None else (*DAILY_CHECK_COLUMNS, *columns)
    return checked_daily(first_daily_rows(spark, daily_path, carried), settings.networks, settings.features)


def scorable_daily(
    spark: SparkSession,
    daily_path: str,
    settings: ModelSettings = DEFAULT_SETTINGS,
    columns: tuple[str, ...] | None = None,
) -> DataFrame:
    """Scorable daily rows, one per rec_id, in the published column layout.

    With ``columns``, only those daily columns are carried besides the ones
    validation needs and the derived ones.
    """
    rows = usable(checked_daily_rows(spark, daily_path, settings, columns)).withColumnRenamed("loaded_at", "first_loaded_at")
    return rows.select(*[c for c in DAILY_COLUMNS if c in rows.columns])


def daily_outcomes(spark: SparkSession, daily_path: str) -> DataFrame:
    """rec_id and its typed label (null when unknown or invalid), from the first delivery."""
    return first_daily_rows(spark, daily_path, (LABEL,)).select("rec_id", label_value(LABEL).alias("outcome"))


def history_ingest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Valid, typed history rows for training, repeated loads kept."""
    paths = FeedPaths.in_folder(sf_dir)
    return valid_history(spark, paths.history).select(*HISTORY_COLUMNS)


def daily_ingest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Scorable daily recommendations, one per rec_id at its first delivery."""
    paths = FeedPaths.in_folder(sf_dir)
    return scorable_daily(spark, paths.daily)


def rejected_from(spark: SparkSession, paths: FeedPaths, settings: ModelSettings = DEFAULT_SETTINGS) -> DataFrame:
    history = quarantined(checked_history_rows(spark, paths.history, settings), "history")
    daily = quarantined(checked_daily_rows(spark, paths.daily, settings), "daily")
    return history.unionByName(daily)


def rejected_rows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every unusable history row and unscorable daily rec_id, each with one reason."""
    return rejected_from(spark, FeedPaths.in_folder(sf_dir))


def summarize_rejections(rejected: DataFrame) -> DataFrame:
    return (
        rejected.withColumn("network", normalized_network("network"))
        .groupBy("source", "network", "reason")
        .agg(F.count(F.lit(1)).alias("rows"))
    )


def rejection_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quarantined row counts per source, normalised network and reason."""
    return summarize_rejections(rejected_rows(spark, sf_dir))


def write_ingest(
    spark: SparkSession,
    paths: FeedPaths,
    output_dir: str,
    settings: ModelSettings = DEFAULT_SETTINGS,
) -> dict[str, str]:
    """Write valid history, scorable daily rows and the quarantine as tables.

    Each input is typed and checked once and kept for the two writes that split it.
    """
    out = {
        "history": f"{output_dir}/history_valid",
        "daily": f"{output_dir}/daily_scorable",
        "quarantine": f"{output_dir}/quarantine",
    }
    hist = checked_history_rows(spark, paths.history, settings).persist()
    daily = checked_daily_rows(spark, paths.daily, settings).persist()
    try:
        usable(hist).select(*HISTORY_COLUMNS).write.mode("overwrite").partitionBy("network").parquet(out["history"])
        (
            usable(daily)
            .withColumnRenamed("loaded_at", "first_loaded_at")
            .select(*DAILY_COLUMNS)
            .write.mode("overwrite")
            .partitionBy("network")
            .parquet(out["daily"])
        )
        quarantined(hist, "history").unionByName(quarantined(daily, "daily")).write.mode("overwrite").parquet(
            out["quarantine"]
        )
    finally:
        hist.unpersist()
        daily.unpersist()
    return out



# DuckDB statements that state what the ingest queries return, over views named
# move_history, move_daily and prediction_archive. The common table expressions
# below type the feed the same way the Spark code does; later statements build on
# them.
FEED_CTES_SQL = r"""
typed_history AS (
  SELECT *,
    network AS network_raw,
    lower(regexp_replace(network, '^\s+|\s+$', '', 'g')) AS net,
    try_cast(nullif(regexp_extract(Report_Run_Date, '^(\d{4}-\d{2}-\d{2})( |$)', 1), '') AS DATE) AS report_day,
    try_cast(nullif(regexp_extract(DispatchDate, '^(\d{4}-\d{2}-\d{2})( |$)', 1), '') AS DATE) AS dispatch_day,
    CASE try_cast(IsExecuted AS DOUBLE) WHEN 0 THEN 0 WHEN 1 THEN 1 END AS y,
    QtyMovedInPUM * MovedValue AS vom
  FROM move_history
),
checked_history AS (
  SELECT *,
    CASE
      WHEN net IS NULL OR net NOT IN ('npw', 'frozen', 'ambient', 'chilled') THEN 'no_model'
      WHEN y IS NULL THEN 'bad_label'
      WHEN DaystoSalvage IS NULL OR Distance IS NULL OR isnan(Distance) OR vom IS NULL OR isnan(vom)
        THEN 'missing_feature'
    END AS reason
  FROM typed_history
),
valid_history AS (SELECT * FROM checked_history WHERE reason IS NULL),
first_daily AS (
  SELECT * FROM move_daily
  QUALIFY row_number() OVER (PARTITION BY rec_id ORDER BY loaded_at) = 1
),
typed_daily AS (
  SELECT *,
    network AS network_raw,
    lower(regexp_replace(network, '^\s+|\s+$', '', 'g')) AS net,
    try_cast(nullif(regexp_extract(Report_Run_Date, '^(\d{4}-\d{2}-\d{2})( |$)', 1), '') AS DATE) AS report_day,
    try_cast(nullif(regexp_extract(DispatchDate, '^(\d{4}-\d{2}-\d{2})( |$)', 1), '') AS DATE) AS dispatch_day,
    CASE try_cast(IsExecuted AS DOUBLE) WHEN 0 THEN 0 WHEN 1 THEN 1 END AS y,
    QtyMovedInPUM * MovedValue AS vom
  FROM first_daily
),
checked_daily AS (
  SELECT *,
    CASE
      WHEN net IS NULL OR net NOT IN ('npw', 'frozen', 'ambient', 'chilled') THEN 'no_model'
      WHEN DaystoSalvage IS NULL OR Distance IS NULL OR isnan(Distance) OR vom IS NULL OR isnan(vom)
        THEN 'missing_feature'
    END AS reason
  FROM typed_daily
),
scorable_daily AS (SELECT * FROM checked_daily WHERE reason IS NULL),
current_archive AS (
  SELECT rec_id, network, run_date, p_executed, prediction, prediction_gated, model_version, written_at,
    count(*) OVER (PARTITION BY rec_id, run_date) AS publications
  FROM prediction_archive
  QUALIFY row_number() OVER (PARTITION BY rec_id, run_date ORDER BY written_at DESC) = 1
),
evaluated_archive AS (
  SELECT c.*, d.y AS y
  FROM current_archive c JOIN typed_daily d USING (rec_id)
  WHERE d.y IS NOT NULL
)
"""

HISTORY_INGEST_SQL = f"""
WITH {FEED_CTES_SQL}
SELECT rec_id, net AS network, report_day AS Report_Run_Date, dispatch_day AS DispatchDate,
  QtyMovedInPUM, MovedValue, DaystoSalvage, Distance, vom AS Value_of_move,
  CAST(dispatch_day - report_day AS INTEGER) AS Time_duration_before_move, y AS IsExecuted, loaded_at
FROM valid_history
"""

DAILY_INGEST_SQL = f"""
WITH {FEED_CTES_SQL}
SELECT rec_id, net AS network, MaterialID_batchoutput, Batch, SourceDC, DestinationDC,
  report_day AS Report_Run_Date, ArrivalDate, dispatch_day AS DispatchDate, ProductionDate, ExpirationDate,
  QtyMovedInPUM, MovedValue, DaystoSalvage, WeekstoSalvage, ShelfLifeRemainingPercent, Freshness, Distance,
  MovedWeight, ProductPlanningUnitsPerCase, QtyMovedInCases, SalvageDate, y AS IsExecuted,
  vom AS Value_of_move, loaded_at AS first_loaded_at
FROM scorable_daily
"""

REJECTED_ROWS_SQL = f"""
WITH {FEED_CTES_SQL}
SELECT 'history' AS source, rec_id, network_raw AS network, reason, loaded_at
FROM checked_history WHERE reason IS NOT NULL
UNION ALL
SELECT 'daily' AS source, rec_id, network_raw AS network, reason, loaded_at
FROM checked_daily WHERE reason IS NOT NULL
"""

REJECTION_SUMMARY_SQL = f"""
WITH {FEED_CTES_SQL}
SELECT source, net AS network, reason, count(*) AS rows
FROM (
  SELECT 'history' AS source, net, reason FROM checked_history WHERE reason IS NOT NULL
  UNION ALL
  SELECT 'daily' AS source, net, reason FROM checked_daily WHERE reason IS NOT NULL
)
GROUP BY ALL
"""
