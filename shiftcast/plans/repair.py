"""Restore missing model inputs of rejected recommendations from other columns and rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shiftcast.config import FEATURES
from shiftcast.functions.columns import is_number, material_key, move_value, text_date
from shiftcast.operators import forest
from shiftcast.operators.validation import MISSING_FEATURE, features_present
from shiftcast.plans.ingest import FEED_CTES_SQL, FeedPaths, checked_daily_rows, checked_history_rows
from shiftcast.plans.training import TrainedNetworks, train_networks
from shiftcast.session import scratch_path
from shiftcast.sources.sinks import write_version
from shiftcast.sources.tables import read_daily, read_history

INPUTS = ("QtyMovedInPUM", "MovedValue", "DaystoSalvage", "Distance")
CLUES = ("SalvageDate", "Report_Run_Date", "QtyMovedInCases", "ProductPlanningUnitsPerCase", "SourceDC", "DestinationDC")
MATERIAL = "MaterialID_batchoutput"
LANE, PRICE_LIST = ("SourceDC", "DestinationDC"), ("material", "report_year")


def most_frequent(rows: DataFrame, keys: tuple[str, ...], value: str) -> DataFrame:
    """The most frequent usable ``value`` for each key, as ``usual_<value>``; of equally frequent ones the smallest."""
    counts = rows.filter(is_number(value)).groupBy(*keys, value).agg(F.count("*").alias("n"))
    best = counts.groupBy(*keys).agg(F.max(F.struct("n", (-F.col(value)).alias("minus"))).alias("best"))
    return best.select(*keys, (-F.col("best.minus")).alias(f"usual_{value}"))


def or_else(value: str, restored: Column) -> Column:
    """The value where it is usable, else the restored one where that is, else null."""
    return F.when(is_number(value), F.col(value)).when(is_number(restored), restored)


def restored_rows(spark: SparkSession, paths: FeedPaths) -> DataFrame:
    """Every row rejected for a missing feature, with what could be restored; ``repaired`` if all of it could.

    Days to salvage follow from the salvage date and quantities from cases. A missing distance is
    the usual one of the lane, a missing price the usual one of the material in that year.
    """
    columns = ("rec_id", "network", "network_raw", "loaded_at", MATERIAL, *INPUTS, *CLUES)
    history = checked_history_rows(spark, paths.history).withColumn("source", F.lit("history"))
    daily = checked_daily_rows(spark, paths.daily, columns=(MATERIAL, *CLUES)).withColumn("source", F.lit("daily"))
    rejected = history.select("source", "reason", *columns).unionByName(daily.select("source", "reason", *columns))
    rejected = rejected.filter(F.col("reason") == MISSING_FEATURE)

    seen = [t.select(*LANE, MATERIAL, "Report_Run_Date", "Distance", "MovedValue") for t in (read_history(spark, paths.history), read_daily(spark, paths.daily))]
    keys = {"material": material_key(MATERIAL), "report_year": F.year(text_date(F.col("Report_Run_Date")))}
    seen = seen[0].unionByName(seen[1]).withColumns(keys)
    rejected = rejected.withColumns(keys | {"report_year": F.year("Report_Run_Date")})
    known = rejected.join(most_frequent(seen, LANE, "Distance"), list(LANE), "left")
    known = known.join(most_frequent(seen, PRICE_LIST, "MovedValue"), list(PRICE_LIST), "left")
    restored = known.withColumns({
        "DaystoSalvage": or_else("DaystoSalvage", F.datediff("SalvageDate", "Report_Run_Date")),
        "QtyMovedInPUM": or_else("QtyMovedInPUM", F.col("QtyMovedInCases") * F.col("ProductPlanningUnitsPerCase")),
        "Distance": or_else("Distance", F.col("usual_Distance")),
        "MovedValue": or_else("MovedValue", F.col("usual_MovedValue")),
    }).withColumn("Value_of_move", move_value())
    return restored.select("source", "rec_id", "network", "network_raw", "reason", "loaded_at", *FEATURES, features_present().alias("repaired"))


def repair_rejected(spark: SparkSession, paths: FeedPaths, trained: TrainedNetworks, output_dir: str) -> DataFrame:
    """Repair rejected rows, score the repaired daily ones, and write them and the rest as tables.

    ``output_dir`` gets ``predictions`` (repaired daily rows with their scores) and ``quarantine`` (rows
    that stay unusable). Returns all rows, with a score where one was given.
    """
    rows = spark.read.parquet(write_version(restored_rows(spark, paths), f"{output_dir}/restored", partition_by=None))
    scorable = F.col("repaired") & (F.col("source") == "daily")
    scored = forest.score(rows.filter(scorable), trained.models, trained.settings)
    predictions = write_version(scored.drop("network_raw", "reason", "repaired"), f"{output_dir}/predictions", partition_by=None)
    left = rows.filter(~F.col("repaired")).select("source", "rec_id", F.col("network_raw").alias("network"), "reason", "loaded_at")
    write_version(left, f"{output_dir}/quarantine", partition_by=None)
    scores = spark.read.parquet(predictions).withColumn("repaired", F.lit(True))
    return rows.filter(~scorable).unionByName(scores, allowMissingColumns=True)


def repaired_recommendations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rejected recommendations with their restored features, and scores for the daily ones that became usable."""
    paths = FeedPaths.in_folder(sf_dir)
    rows = repair_rejected(spark, paths, train_networks(spark, paths.history), scratch_path(spark, "repaired"))
    return rows.select("source", "rec_id", "network", *FEATURES, "repaired", "p_executed", "prediction_gated")


# DuckDB statement that states the restored features, without scores.
RESTORED_FEATURES_SQL = f"""
WITH {FEED_CTES_SQL},
seen AS (
  SELECT SourceDC, DestinationDC, ltrim(MaterialID_batchoutput, '0') AS material, Distance, MovedValue,
    year(try_cast(nullif(regexp_extract(Report_Run_Date, '^(\\d{{4}}-\\d{{2}}-\\d{{2}})( |$)', 1), '') AS DATE)) AS report_year
  FROM (SELECT * FROM move_history UNION ALL BY NAME SELECT * FROM move_daily)
),
distances AS (
  SELECT SourceDC, DestinationDC, Distance AS usual_distance FROM seen WHERE Distance IS NOT NULL AND NOT isnan(Distance)
  GROUP BY SourceDC, DestinationDC, Distance QUALIFY row_number() OVER (PARTITION BY SourceDC, DestinationDC ORDER BY count(*) DESC, Distance) = 1
),
prices AS (
  SELECT material, report_year, MovedValue AS usual_value FROM seen WHERE MovedValue IS NOT NULL AND NOT isnan(MovedValue)
  GROUP BY material, report_year, MovedValue QUALIFY row_number() OVER (PARTITION BY material, report_year ORDER BY count(*) DESC, MovedValue) = 1
),
rejected AS (
  SELECT 'history' AS source, * FROM checked_history WHERE reason = 'missing_feature'
  UNION ALL BY NAME
  SELECT 'daily' AS source, * FROM checked_daily WHERE reason = 'missing_feature'
),
restored AS (
  SELECT source, rec_id, net AS network,
    CAST(coalesce(DaystoSalvage, SalvageDate - report_day) AS INTEGER) AS DaystoSalvage,
    coalesce(CASE WHEN isnan(Distance) THEN NULL ELSE Distance END, usual_distance) AS Distance,
    coalesce(QtyMovedInPUM, QtyMovedInCases * ProductPlanningUnitsPerCase) * coalesce(MovedValue, usual_value) AS Value_of_move
  FROM rejected r
  LEFT JOIN distances d ON d.SourceDC = r.SourceDC AND d.DestinationDC = r.DestinationDC
  LEFT JOIN prices p ON p.material = ltrim(r.MaterialID_batchoutput, '0') AND p.report_year = year(r.report_day)
)
SELECT *, DaystoSalvage IS NOT NULL AND Distance IS NOT NULL AND Value_of_move IS NOT NULL AS repaired FROM restored
"""
