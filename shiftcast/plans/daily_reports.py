"""Reports over the daily snapshots: delivery lateness and planned outbound load."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shiftcast.config import LABEL
from shiftcast.functions.columns import material_key, normalized_network, rate, seconds_after_day_start, text_date
from shiftcast.plans.ingest import FEED_CTES_SQL, FeedPaths, scorable_daily, valid_history
from shiftcast.sources.tables import read_daily


def late_daily_rows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per network and report day: rows delivered after the report day, and the worst delay.

    A row is late once it lands at or after midnight UTC starting the next day.
    Every delivery counts, re-deliveries included.
    """
    raw = read_daily(spark, FeedPaths.in_folder(sf_dir).daily)
    rows = raw.select(
        normalized_network("network").alias("network"),
        text_date("Report_Run_Date").alias("run_date"),
        "loaded_at",
    ).filter(F.col("run_date").isNotNull())
    delay_hours = seconds_after_day_start("loaded_at", "run_date") / F.lit(3600.0)
    late = delay_hours >= F.lit(24.0)
    return rows.groupBy("network", "run_date").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(late).alias("late_rows"),
        F.max(F.when(late, delay_hours)).alias("max_delay_hours"),
    )


def source_dc_daily_load(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Planned outbound moves, quantity, value, weight and destinations per source DC and day."""
    rows = scorable_daily(spark, FeedPaths.in_folder(sf_dir).daily, columns=("SourceDC", "DestinationDC", "MovedWeight")).filter(F.col("Report_Run_Date").isNotNull())
    return rows.groupBy("network", "SourceDC", F.col("Report_Run_Date").alias("run_date")).agg(
        F.count(F.lit(1)).alias("moves"),
        F.sum("QtyMovedInPUM").alias("qty_total"),
        F.sum("Value_of_move").alias("value_total"),
        F.sum("MovedWeight").alias("weight_total"),
        F.count_distinct("DestinationDC").alias("destinations"),
    )



def reversing_recommendations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Recommendations that would send a material back to where a carried-out move brought it from.

    A move counts until its batch's salvage day. Of several, the latest dispatched is named. Moves
    and recommendations are first reduced to one row per lane, material and dates, so that a
    busy lane does not pair all its moves with all its recommendations.
    """
    paths = FeedPaths.in_folder(sf_dir)
    lane = ["network", "material", "SourceDC", "DestinationDC"]
    daily = scorable_daily(spark, paths.daily, columns=("MaterialID_batchoutput", "SourceDC", "DestinationDC", "SalvageDate"))
    columns = ["rec_id", *lane, "DispatchDate", "SalvageDate", LABEL]
    recommended = daily.withColumn("material", material_key()).select(*columns)
    history = valid_history(spark, paths.history).withColumn("material", material_key()).select(*columns)
    moves = (
        history.unionByName(recommended)
        .filter((F.col(LABEL) == 1) & (F.col("SourceDC") != F.col("DestinationDC")))
        .groupBy(
            "network", "material", F.col("DestinationDC").alias("SourceDC"), F.col("SourceDC").alias("DestinationDC"),
            F.col("DispatchDate").alias("moved"), F.col("SalvageDate").alias("until"),
        )
        .agg(F.min("rec_id").alias("move_id"))
    )
    latest = F.max(F.struct("moved", (-F.col("move_id")).alias("minus"))).alias("latest")
    reversed_moves = (
        recommended.select(*lane, "DispatchDate").distinct().join(moves, lane)
        .filter((F.col("DispatchDate") > F.col("moved")) & (F.col("DispatchDate") <= F.col("until")))
        .groupBy(*lane, "DispatchDate").agg(latest)
    )
    return recommended.join(reversed_moves, [*lane, "DispatchDate"], "left").select(
        "rec_id", *lane, "DispatchDate",
        (-F.col("latest.minus")).alias("reverses_rec_id"),
        F.datediff("DispatchDate", "latest.moved").alias("days_since"),
    )



def salvage_value_at_risk(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per network and report day: recommended moves whose batch is already past salvage.

    Scorable daily rows (one per rec_id) with a readable report day; a batch is past
    salvage when its days to salvage are negative.
    """
    rows = scorable_daily(spark, FeedPaths.in_folder(sf_dir).daily, columns=()).filter(
        F.col("Report_Run_Date").isNotNull()
    )
    past = F.col("DaystoSalvage") < 0
    out = rows.groupBy("network", F.col("Report_Run_Date").alias("run_date")).agg(
        F.count(F.lit(1)).alias("moves"),
        F.count_if(past).alias("moves_past_salvage"),
        F.sum("Value_of_move").alias("value_all"),
        F.sum(F.when(past, F.col("Value_of_move")).otherwise(F.lit(0.0))).alias("value_past_salvage"),
    )
    return out.withColumn("value_share_past_salvage", rate("value_past_salvage", "value_all"))

# DuckDB statements that state what these reports return (typed feed as in ingest).
LATE_DAILY_ROWS_SQL = f"""
WITH {FEED_CTES_SQL},
rows AS (
  SELECT lower(regexp_replace(network, '^\\s+|\\s+$', '', 'g')) AS network,
    try_cast(nullif(regexp_extract(Report_Run_Date, '^(\\d{{4}}-\\d{{2}}-\\d{{2}})( |$)', 1), '') AS DATE) AS run_date,
    loaded_at
  FROM move_daily
),
d AS (
  SELECT network, run_date, (epoch(loaded_at) - epoch(CAST(run_date AS TIMESTAMP))) / 3600.0 AS delay
  FROM rows WHERE run_date IS NOT NULL
)
SELECT network, run_date, count(*) AS rows, count(*) FILTER (WHERE delay >= 24) AS late_rows,
  max(delay) FILTER (WHERE delay >= 24) AS max_delay_hours
FROM d GROUP BY ALL
"""

SOURCE_DC_DAILY_LOAD_SQL = f"""
WITH {FEED_CTES_SQL}
SELECT net AS network, SourceDC, report_day AS run_date, count(*) AS moves, sum(QtyMovedInPUM) AS qty_total,
  sum(vom) AS value_total, sum(MovedWeight) AS weight_total, count(DISTINCT DestinationDC) AS destinations
FROM scorable_daily WHERE report_day IS NOT NULL GROUP BY ALL
"""

SALVAGE_VALUE_AT_RISK_SQL = f"""
WITH {FEED_CTES_SQL}
SELECT net AS network, report_day AS run_date, count(*) AS moves,
  count(*) FILTER (WHERE DaystoSalvage < 0) AS moves_past_salvage, sum(vom) AS value_all,
  coalesce(sum(vom) FILTER (WHERE DaystoSalvage < 0), 0) AS value_past_salvage,
  coalesce(sum(vom) FILTER (WHERE DaystoSalvage < 0), 0) / nullif(sum(vom), 0) AS value_share_past_salvage
FROM scorable_daily WHERE report_day IS NOT NULL GROUP BY ALL
"""

REVERSING_RECOMMENDATIONS_SQL = f"""
WITH {FEED_CTES_SQL},
recommended AS (
  SELECT rec_id, net, ltrim(MaterialID_batchoutput, '0') AS material, SourceDC, DestinationDC, dispatch_day, SalvageDate, y
  FROM scorable_daily
),
moves AS (
  SELECT * FROM recommended WHERE y = 1
  UNION ALL
  SELECT rec_id, net, ltrim(MaterialID_batchoutput, '0'), SourceDC, DestinationDC, dispatch_day, SalvageDate, y
  FROM valid_history WHERE y = 1
)
SELECT r.rec_id, r.net AS network, r.material, r.SourceDC, r.DestinationDC, r.dispatch_day AS DispatchDate,
  m.rec_id AS reverses_rec_id, CAST(r.dispatch_day - m.dispatch_day AS INTEGER) AS days_since
FROM recommended r LEFT JOIN moves m
  ON r.net = m.net AND r.material = m.material AND r.SourceDC = m.DestinationDC AND r.DestinationDC = m.SourceDC
  AND r.SourceDC <> r.DestinationDC AND r.dispatch_day > m.dispatch_day AND r.dispatch_day <= m.SalvageDate
QUALIFY row_number() OVER (PARTITION BY r.rec_id ORDER BY m.dispatch_day DESC NULLS LAST, m.rec_id) = 1
"""
