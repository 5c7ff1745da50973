"""Reports on the predictions that earlier runs published.

The archive holds one row per recommendation and publication; a rerun publishes a
recommendation again with a new score. The current prediction of a
(rec_id, run_date) is its latest publication. Outcomes come from the daily feed:
the label of the recommendation's first delivery, once it is known.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shiftcast.config import DEFAULT_SETTINGS, LABEL
from shiftcast.functions.columns import rate
from shiftcast.operators.dedup import latest
from shiftcast.operators.metrics import (
    binned_auc,
    calibration_bins as calibration_table,
    confusion_counts,
    exact_auc,
    gate_sweep,
    gated_precision,
)
from shiftcast.plans.ingest import FEED_CTES_SQL, FeedPaths, daily_outcomes, scorable_daily, valid_history
from shiftcast.sources.tables import read_archive

ARCHIVE_KEY = ("rec_id", "run_date")

CURRENT_COLUMNS = (
    "rec_id",
    "network",
    "run_date",
    "p_executed",
    "prediction",
    "prediction_gated",
    "model_version",
    "written_at",
    "publications",
)


def current_archive(archive: DataFrame) -> DataFrame:
    """One row per (rec_id, run_date): its latest publication, with the publication count."""
    return latest(archive, ARCHIVE_KEY, "written_at", count_as="publications").select(*CURRENT_COLUMNS)


def current_for(spark: SparkSession, sf_dir: str) -> DataFrame:
    return current_archive(read_archive(spark, FeedPaths.in_folder(sf_dir).archive))


def evaluated_rows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Current predictions whose recommendation's outcome is known (label 0 or 1)."""
    paths = FeedPaths.in_folder(sf_dir)
    outcomes = daily_outcomes(spark, paths.daily).filter(F.col("outcome").isNotNull())
    return current_for(spark, sf_dir).join(outcomes, "rec_id").withColumn(LABEL, F.col("outcome"))


def archive_latest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Current published predictions, the latest publication winning."""
    return current_for(spark, sf_dir)


def realized_metrics(rows: DataFrame) -> DataFrame:
    """n, confusion counts, accuracy, exact AUC and gated precision per network."""
    counts = confusion_counts(rows, ["network"], count_as="n")
    auc = exact_auc(rows, ["network"])
    precision = gated_precision(rows, ["network"])
    return (
        counts.join(auc, "network", "left")
        .join(precision, "network", "left")
        .select("network", "n", "tn", "fp", "fn", "tp", "accuracy", "auc", "gated_precision")
    )


def archive_realized_metrics(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How the published predictions did once outcomes became known."""
    return realized_metrics(evaluated_rows(spark, sf_dir))


def archive_binned_auc(spark: SparkSession, sf_dir: str) -> DataFrame:
    """AUC of the published scores from at most 1000 score thresholds, per network."""
    rows = evaluated_rows(spark, sf_dir)
    counts = rows.groupBy("network").agg(F.count(F.lit(1)).alias("n"))
    cached = rows.persist()
    try:
        networks = sorted(r["network"] for r in cached.select("network").distinct().collect())
        aucs = spark.createDataFrame(binned_auc(cached, "network", networks), "network string, auc double")
    finally:
        cached.unpersist()
    return counts.join(aucs, "network", "left").select("network", "n", "auc")


def gate_threshold_sweep(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Precision, recall and accuracy of the gated prediction for gates 0.50 to 0.95."""
    return gate_sweep(evaluated_rows(spark, sf_dir), ["network"])


def calibration_bins(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Published probability against observed execution in ten bins per network."""
    return calibration_table(evaluated_rows(spark, sf_dir), ["network"])


def archive_score_drift(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Recommendations published more than once: first and last score, version and gate."""
    archive = read_archive(spark, FeedPaths.in_folder(sf_dir).archive)
    pub = F.struct("written_at", "p_executed", "model_version", "prediction_gated", "network")
    grouped = (
        archive.groupBy(*ARCHIVE_KEY)
        .agg(F.count(F.lit(1)).alias("publications"), F.min(pub).alias("first"), F.max(pub).alias("last"))
        .filter(F.col("publications") >= 2)
    )
    return grouped.select(
        "rec_id",
        "run_date",
        F.col("last.network").alias("network"),
        "publications",
        F.col("first.p_executed").alias("first_p"),
        F.col("last.p_executed").alias("last_p"),
        (F.col("last.p_executed") - F.col("first.p_executed")).alias("delta"),
        F.col("first.model_version").alias("first_version"),
        F.col("last.model_version").alias("last_version"),
        (F.col("first.prediction_gated") != F.col("last.prediction_gated")).alias("gate_changed"),
    )


def current_with_daily(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Current predictions joined to their scorable daily row on rec_id and report day."""
    daily = scorable_daily(spark, FeedPaths.in_folder(sf_dir).daily, columns=("SourceDC", "DestinationDC")).select(
        "rec_id",
        F.col("Report_Run_Date").alias("run_date"),
        "Value_of_move",
        "SourceDC",
        "DestinationDC",
    )
    return current_for(spark, sf_dir).join(daily, ["rec_id", "run_date"])


# How many gated recommendations per network and day planners see first.
PRIORITY_TOP = 10


def daily_priority_ranking(spark: SparkSession, sf_dir: str, top: int = PRIORITY_TOP) -> DataFrame:
    """Per network and report day, the gated recommendations most likely to be carried out.

    The rank filter sits right on the window, so Spark keeps only the leading rows
    of each group on the map side before the shuffle.
    """
    rows = current_with_daily(spark, sf_dir).filter(F.col("prediction_gated") == 1)
    order = Window.partitionBy("network", "run_date").orderBy(
        F.col("p_executed").desc(), F.col("Value_of_move").desc(), F.col("rec_id").asc()
    )
    ranked = rows.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= top)
    return ranked.select(
        "network", "run_date", F.col("rank").cast("int"), "rec_id", "p_executed", "Value_of_move", "SourceDC", "DestinationDC"
    )


def gated_value_by_day(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per network and report day: value of published moves and the gated share of it."""
    rows = current_with_daily(spark, sf_dir)
    is_gated = F.col("prediction_gated") == 1
    out = rows.groupBy("network", "run_date").agg(
        F.count(F.lit(1)).alias("moves"),
        F.sum("Value_of_move").alias("value_all"),
        F.count_if(is_gated).alias("moves_gated"),
        F.sum(F.when(is_gated, F.col("Value_of_move")).otherwise(F.lit(0.0))).alias("value_gated"),
    )
    return out.withColumn("gated_value_share", rate("value_gated", "value_all"))


def network_day_coverage(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per network and report day: scorable recommendations, how many were published, status."""
    paths = FeedPaths.in_folder(sf_dir)
    daily = scorable_daily(spark, paths.daily, columns=()).filter(F.col("Report_Run_Date").isNotNull())
    published_keys = (
        read_archive(spark, paths.archive).select("rec_id", "run_date").distinct().withColumn("_published", F.lit(True))
    )
    joined = daily.join(
        published_keys,
        (daily["rec_id"] == published_keys["rec_id"]) & (daily["Report_Run_Date"] == published_keys["run_date"]),
        "left",
    )
    out = joined.groupBy(daily["network"], F.col("Report_Run_Date").alias("run_date")).agg(
        F.count(F.lit(1)).alias("scorable"), F.count_if(F.col("_published")).alias("published")
    )
    out = out.withColumn("unpublished", F.col("scorable") - F.col("published"))
    status = (
        F.when(F.col("unpublished") == 0, F.lit("complete"))
        .when(F.col("published") == 0, F.lit("missing"))
        .otherwise(F.lit("partial"))
    )
    return out.withColumn("status", status)


def summarize_published(current: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Per network and report day: published, predicted and gated positives, known outcomes."""
    rows = current.join(outcomes, "rec_id", "left")
    gated_row = F.col("prediction_gated") == 1
    outcome = F.col("outcome")
    return rows.groupBy("network", "run_date").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("prediction") == 1).alias("predicted_positive"),
        F.count_if(gated_row).alias("gated_positive"),
        F.count_if(outcome.isNotNull()).alias("known"),
        F.count_if(outcome == 1).alias("executed"),
        F.count_if(gated_row & (outcome == 1)).alias("gated_executed"),
    )


def published_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per network and report day: published predictions, gated positives and known outcomes."""
    paths = FeedPaths.in_folder(sf_dir)
    return summarize_published(current_for(spark, sf_dir), daily_outcomes(spark, paths.daily))


def attach_archived_predictions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each scorable daily recommendation with its stored current prediction; own label kept."""
    daily = scorable_daily(spark, FeedPaths.in_folder(sf_dir).daily, columns=())
    current = current_for(spark, sf_dir).select(
        "rec_id", "run_date", "p_executed", "prediction", "prediction_gated", "model_version"
    )
    joined = daily.join(
        current, (daily["rec_id"] == current["rec_id"]) & (daily["Report_Run_Date"] == current["run_date"])
    )
    return joined.select(
        daily["rec_id"],
        daily["network"],
        "Report_Run_Date",
        "DaystoSalvage",
        "Distance",
        "Value_of_move",
        daily[LABEL],
        "p_executed",
        "prediction",
        "prediction_gated",
        "model_version",
    )


MERGED_COLUMNS = (
    "origin",
    "rec_id",
    "network",
    "Report_Run_Date",
    "DispatchDate",
    "DaystoSalvage",
    "Distance",
    "Value_of_move",
    LABEL,
    "p_executed",
    "prediction",
    "prediction_gated",
)


def merged_with_history(history_rows: DataFrame, daily_rows: DataFrame, current: DataFrame) -> DataFrame:
    """History rows (no scores) and published daily rows (with scores) in one table."""
    history = history_rows.select(
        F.lit("history").alias("origin"),
        *MERGED_COLUMNS[1:9],
        F.lit(None).cast("double").alias("p_executed"),
        F.lit(None).cast("double").alias("prediction"),
        F.lit(None).cast("int").alias("prediction_gated"),
    )
    scores = current.select("rec_id", "p_executed", "prediction", "prediction_gated")
    daily = daily_rows.join(scores, "rec_id").select(F.lit("daily").alias("origin"), *MERGED_COLUMNS[1:])
    return history.unionByName(daily)


def merge_with_history(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Historical recommendations and published daily predictions, marked by origin."""
    paths = FeedPaths.in_folder(sf_dir)
    return merged_with_history(
        valid_history(spark, paths.history, DEFAULT_SETTINGS),
        scorable_daily(spark, paths.daily, columns=()),
        current_for(spark, sf_dir),
    )


def write_merged(merged: DataFrame, path: str) -> None:
    """Write the merged table partitioned by origin and network."""
    merged.write.mode("overwrite").partitionBy("origin", "network").parquet(path)


# DuckDB statements that state what these reports return (typed feed as in ingest).
ARCHIVE_LATEST_SQL = f"""
WITH {FEED_CTES_SQL}
SELECT * FROM current_archive
"""

EXACT_AUC_SQL = """
per_score AS (
  SELECT network, p_executed AS s, count(*) FILTER (WHERE y = 1) AS pos, count(*) FILTER (WHERE y = 0) AS neg
  FROM scored GROUP BY ALL
),
below AS (
  SELECT *, coalesce(sum(neg) OVER (PARTITION BY network ORDER BY s
    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS neg_below
  FROM per_score
),
auc AS (
  SELECT network,
    CASE WHEN sum(pos) > 0 AND sum(neg) > 0
      THEN sum(pos * (neg_below + neg / 2.0)) / (CAST(sum(pos) AS DOUBLE) * sum(neg)) END AS auc
  FROM below GROUP BY ALL
)
"""

ARCHIVE_REALIZED_METRICS_SQL = f"""
WITH {FEED_CTES_SQL},
scored AS (SELECT * FROM evaluated_archive),
{EXACT_AUC_SQL}
SELECT network, count(*) AS n,
  count(*) FILTER (WHERE y = 0 AND prediction <> 1) AS tn,
  count(*) FILTER (WHERE y = 0 AND prediction = 1) AS fp,
  count(*) FILTER (WHERE y = 1 AND prediction <> 1) AS fn,
  count(*) FILTER (WHERE y = 1 AND prediction = 1) AS tp,
  CAST(count(*) FILTER (WHERE y = prediction) AS DOUBLE) / count(*) AS accuracy,
  any_value(auc.auc) AS auc,
  CAST(count(*) FILTER (WHERE prediction_gated = 1 AND y = 1) AS DOUBLE)
    / nullif(count(*) FILTER (WHERE prediction_gated = 1), 0) AS gated_precision
FROM scored JOIN auc USING (network) GROUP BY network
"""

GATE_SWEEP_SQL = """
SELECT network, t AS threshold,
  count(*) FILTER (WHERE prediction = 1 AND p_executed > t) AS gated,
  count(*) FILTER (WHERE prediction = 1 AND p_executed > t AND y = 1) AS gated_executed,
  CAST(count(*) FILTER (WHERE prediction = 1 AND p_executed > t AND y = 1) AS DOUBLE)
    / nullif(count(*) FILTER (WHERE prediction = 1 AND p_executed > t), 0) AS precision,
  CAST(count(*) FILTER (WHERE prediction = 1 AND p_executed > t AND y = 1) AS DOUBLE)
    / nullif(count(*) FILTER (WHERE y = 1), 0) AS recall,
  CAST(count(*) FILTER (WHERE (prediction = 1 AND p_executed > t AND y = 1)
    OR (NOT (prediction = 1 AND p_executed > t) AND y = 0)) AS DOUBLE) / count(*) AS accuracy
FROM scored, (VALUES (0.50::DOUBLE), (0.55::DOUBLE), (0.60::DOUBLE), (0.65::DOUBLE), (0.70::DOUBLE),
  (0.75::DOUBLE), (0.80::DOUBLE), (0.85::DOUBLE), (0.90::DOUBLE), (0.95::DOUBLE)) g(t)
GROUP BY ALL
"""

GATE_THRESHOLD_SWEEP_SQL = f"""
WITH {FEED_CTES_SQL},
scored AS (SELECT * FROM evaluated_archive)
{GATE_SWEEP_SQL}
"""

CALIBRATION_SQL = """
SELECT network, CAST(least(floor(p_executed * 10), 9) AS INTEGER) AS bin, count(*) AS rows,
  avg(p_executed) AS mean_p, avg(CAST(y AS DOUBLE)) AS executed_share
FROM scored GROUP BY ALL
"""

CALIBRATION_BINS_SQL = f"""
WITH {FEED_CTES_SQL},
scored AS (SELECT * FROM evaluated_archive)
{CALIBRATION_SQL}
"""

ARCHIVE_SCORE_DRIFT_SQL = """
SELECT rec_id, run_date, arg_max(network, written_at) AS network, count(*) AS publications,
  arg_min(p_executed, written_at) AS first_p, arg_max(p_executed, written_at) AS last_p,
  arg_max(p_executed, written_at) - arg_min(p_executed, written_at) AS delta,
  arg_min(model_version, written_at) AS first_version, arg_max(model_version, written_at) AS last_version,
  arg_min(prediction_gated, written_at) <> arg_max(prediction_gated, written_at) AS gate_changed
FROM prediction_archive GROUP BY rec_id, run_date HAVING count(*) >= 2
"""

CURRENT_WITH_DAILY_SQL = """
current_daily AS (
  SELECT c.*, d.vom AS Value_of_move, d.SourceDC, d.DestinationDC
  FROM current_archive c JOIN scorable_daily d ON d.rec_id = c.rec_id AND d.report_day = c.run_date
)
"""

DAILY_PRIORITY_RANKING_SQL = f"""
WITH {FEED_CTES_SQL}, {CURRENT_WITH_DAILY_SQL}
SELECT network, run_date,
  CAST(row_number() OVER (PARTITION BY network, run_date
    ORDER BY p_executed DESC, Value_of_move DESC, rec_id ASC) AS INTEGER) AS rank,
  rec_id, p_executed, Value_of_move, SourceDC, DestinationDC
FROM current_daily WHERE prediction_gated = 1
QUALIFY rank <= 10
"""

GATED_VALUE_BY_DAY_SQL = f"""
WITH {FEED_CTES_SQL}, {CURRENT_WITH_DAILY_SQL}
SELECT network, run_date, count(*) AS moves, sum(Value_of_move) AS value_all,
  count(*) FILTER (WHERE prediction_gated = 1) AS moves_gated,
  coalesce(sum(Value_of_move) FILTER (WHERE prediction_gated = 1), 0) AS value_gated,
  coalesce(sum(Value_of_move) FILTER (WHERE prediction_gated = 1), 0) / nullif(sum(Value_of_move), 0)
    AS gated_value_share
FROM current_daily GROUP BY ALL
"""

NETWORK_DAY_COVERAGE_SQL = f"""
WITH {FEED_CTES_SQL},
pub AS (SELECT DISTINCT rec_id, run_date FROM prediction_archive),
c AS (
  SELECT d.net AS network, d.report_day AS run_date, count(*) AS scorable, count(p.rec_id) AS published
  FROM scorable_daily d LEFT JOIN pub p ON p.rec_id = d.rec_id AND p.run_date = d.report_day
  WHERE d.report_day IS NOT NULL GROUP BY ALL
)
SELECT network, run_date, scorable, published, scorable - published AS unpublished,
  CASE WHEN scorable = published THEN 'complete' WHEN published = 0 THEN 'missing' ELSE 'partial' END AS status
FROM c
"""

PUBLISHED_SUMMARY_SQL = f"""
WITH {FEED_CTES_SQL}
SELECT c.network, c.run_date, count(*) AS rows,
  count(*) FILTER (WHERE c.prediction = 1) AS predicted_positive,
  count(*) FILTER (WHERE c.prediction_gated = 1) AS gated_positive,
  count(d.y) AS known,
  count(*) FILTER (WHERE d.y = 1) AS executed,
  count(*) FILTER (WHERE c.prediction_gated = 1 AND d.y = 1) AS gated_executed
FROM current_archive c LEFT JOIN typed_daily d USING (rec_id)
GROUP BY ALL
"""

ATTACH_ARCHIVED_PREDICTIONS_SQL = f"""
WITH {FEED_CTES_SQL}
SELECT d.rec_id, d.net AS network, d.report_day AS Report_Run_Date, d.DaystoSalvage, d.Distance,
  d.vom AS Value_of_move, d.y AS IsExecuted, c.p_executed, c.prediction, c.prediction_gated, c.model_version
FROM scorable_daily d JOIN current_archive c ON c.rec_id = d.rec_id AND c.run_date = d.report_day
"""

MERGE_WITH_HISTORY_SQL = f"""
WITH {FEED_CTES_SQL}
SELECT 'history' AS origin, rec_id, net AS network, report_day AS Report_Run_Date, dispatch_day AS DispatchDate,
  DaystoSalvage, Distance, vom AS Value_of_move, y AS IsExecuted,
  CAST(NULL AS DOUBLE) AS p_executed, CAST(NULL AS DOUBLE) AS prediction, CAST(NULL AS INTEGER) AS prediction_gated
FROM valid_history
UNION ALL
SELECT 'daily', d.rec_id, d.net, d.report_day, d.dispatch_day, d.DaystoSalvage, d.Distance, d.vom, d.y,
  c.p_executed, c.prediction, c.prediction_gated
FROM scorable_daily d JOIN current_archive c USING (rec_id)
"""
