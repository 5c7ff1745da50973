"""Reports over the labelled history: feed quality, feature profiles and execution rates.

All of them are grouped aggregates over the typed history, combined on the map side
before the shuffle, so a dominant network, material or lane never lands whole in
one task. Where a report ranks or rolls over groups, the window runs over the
already-aggregated rows (days, months, materials), not over raw recommendations.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shiftcast.config import DEFAULT_SETTINGS, FEATURES, LABEL, LEAD_TIME
from shiftcast.functions.columns import (
    is_modelled,
    is_number,
    label_value,
    material_key,
    month_start,
    move_value,
    normalized_network,
    normalized_text,
    rate,
    seconds_after_day_start,
)
from shiftcast.plans.ingest import FEED_CTES_SQL, FeedPaths, scorable_daily, valid_history
from shiftcast.sources.tables import read_history

# Quantiles reported for every feature.
QUANTILES = (0.1, 0.25, 0.5, 0.75, 0.9)


def _valid(spark: SparkSession, sf_dir: str) -> DataFrame:
    return valid_history(spark, FeedPaths.in_folder(sf_dir).history)


def _execution(grouped) -> DataFrame:
    out = grouped.agg(F.count(F.lit(1)).alias("moves"), F.count_if(F.col(LABEL) == 1).alias("executed"))
    return out.withColumn("rate", rate("executed", "moves"))


def _unpivot_features(df: DataFrame, keys: list[str], fields: list[str]) -> DataFrame:
    """Turn per-feature column groups ``<feature>__<field>`` into one row per feature."""
    rows = F.array(
        *[
            F.struct(F.lit(feat).alias("feature"), *[F.col(f"{feat}__{k}").alias(k) for k in fields])
            for feat in FEATURES
        ]
    )
    return df.select(*keys, F.inline(rows))


def feature_profile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Null, NaN and range profile of the three features per network, before validation."""
    raw = read_history(spark, FeedPaths.in_folder(sf_dir).history)
    rows = raw.select(
        normalized_network("network").alias("network"),
        F.col("DaystoSalvage").cast("double").alias("DaystoSalvage"),
        F.col("Distance"),
        move_value().alias("Value_of_move"),
    ).filter(is_modelled("network", DEFAULT_SETTINGS.networks))
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for feat in FEATURES:
        c = F.col(feat)
        good = F.when(is_number(c), c)
        aggs += [
            F.count_if(c.isNull()).alias(f"{feat}__nulls"),
            F.count_if(F.isnan(c)).alias(f"{feat}__nans"),
            F.min(good).alias(f"{feat}__min"),
            F.max(good).alias(f"{feat}__max"),
            F.avg(good).alias(f"{feat}__mean"),
        ]
    wide = rows.groupBy("network").agg(*aggs)
    for feat in FEATURES:
        wide = wide.withColumn(f"{feat}__rows", F.col("_rows"))
    long = _unpivot_features(
        wide, ["network"], ["rows", "nulls", "nans", "min", "max", "mean"]
    )
    return long.select("network", "feature", "rows", "nulls", "nans", "min", "max", "mean")


def feature_quantiles(spark: SparkSession, sf_dir: str, quantiles=QUANTILES) -> DataFrame:
    """Approximate quantiles (rank error well under 1%) of each feature per network."""
    qs = [float(q) for q in quantiles]
    wide = _valid(spark, sf_dir).groupBy("network").agg(
        *[
            F.percentile_approx(F.col(feat).cast("double"), qs, 10000).alias(f"{feat}__values")
            for feat in FEATURES
        ]
    )
    long = _unpivot_features(wide, ["network"], ["values"])
    return long.select(
        "network", "feature", F.inline(F.arrays_zip(F.array(*[F.lit(q) for q in qs]).alias("q"), F.col("values").alias("value")))
    )


def history_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Recommendations loaded more than once, and whether all their copies are identical.

    Ids are counted first, so that whole rows are compared only for the few that
    repeat. Identical means the smallest and largest row of the key are equal in every
    column (nulls equal nulls, NaN equals NaN): two map-side-combined aggregates,
    never a collection of a key's rows.
    """
    raw = read_history(spark, FeedPaths.in_folder(sf_dir).history)
    repeated = raw.groupBy("rec_id").count().filter(F.col("count") > 1).select(F.col("rec_id").alias("_id"))
    rest = F.struct(*[F.col(c) for c in raw.columns if c != "rec_id"])
    grouped = raw.join(repeated, F.col("rec_id").eqNullSafe(F.col("_id")), "left_semi").groupBy("rec_id").agg(
        F.count(F.lit(1)).alias("copies"), F.min(rest).alias("_lo"), F.max(rest).alias("_hi")
    )
    return grouped.select("rec_id", "copies", F.col("_lo").eqNullSafe(F.col("_hi")).alias("identical"))


def equal_feature_conflicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of valid rows with identical features but both outcomes."""
    out = _execution(_valid(spark, sf_dir).groupBy("network", *FEATURES))
    return out.filter((F.col("executed") > 0) & (F.col("executed") < F.col("moves"))).select(
        "network", *FEATURES, F.col("moves").alias("rows"), "executed"
    )


def feature_drift(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Daily feature means against the history the forests learned from, per network."""
    paths = FeedPaths.in_folder(sf_dir)

    def means(df: DataFrame, prefix: str) -> DataFrame:
        wide = df.groupBy("network").agg(
            F.count(F.lit(1)).alias("_n"),
            *[F.avg(F.col(feat).cast("double")).alias(f"{feat}__mean") for feat in FEATURES],
        )
        for feat in FEATURES:
            wide = wide.withColumn(f"{feat}__rows", F.col("_n"))
        long = _unpivot_features(wide, ["network"], ["rows", "mean"])
        return long.select(
            "network", "feature", F.col("rows").alias(f"{prefix}_rows"), F.col("mean").alias(f"{prefix}_mean")
        )

    spine = spark.createDataFrame(
        [(n, f) for n in DEFAULT_SETTINGS.networks for f in FEATURES], "network string, feature string"
    )
    history = means(valid_history(spark, paths.history), "history")
    daily = means(scorable_daily(spark, paths.daily, columns=()), "daily")
    out = spine.join(history, ["network", "feature"], "left").join(daily, ["network", "feature"], "left")
    return out.select(
        "network",
        "feature",
        F.coalesce("history_rows", F.lit(0)).cast("long").alias("history_rows"),
        "history_mean",
        F.coalesce("daily_rows", F.lit(0)).cast("long").alias("daily_rows"),
        "daily_mean",
        (F.col("daily_mean") - F.col("history_mean")).alias("difference"),
    )


def label_balance(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Class balance of all labelled history per network, unusable labels included."""
    raw = read_history(spark, FeedPaths.in_folder(sf_dir).history)
    rows = raw.select(normalized_network("network").alias("network"), label_value(LABEL).alias("y")).filter(
        is_modelled("network", DEFAULT_SETTINGS.networks)
    )
    out = rows.groupBy("network").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("y") == 0).alias("label0"),
        F.count_if(F.col("y") == 1).alias("label1"),
        F.count_if(F.col("y").isNull()).alias("label_invalid"),
    )
    return out.withColumn("positive_share", rate("label1", F.col("label0") + F.col("label1")))


# A history row counts as backfilled when it landed this many days after its report day.
BACKFILL_DAYS = 7


def history_backfill_rows(spark: SparkSession, sf_dir: str, days: int = BACKFILL_DAYS) -> DataFrame:
    """Per network and report month: rows that reached the history a week or more late."""
    rows = _valid(spark, sf_dir).filter(F.col("Report_Run_Date").isNotNull())
    delay_days = seconds_after_day_start("loaded_at", "Report_Run_Date") / F.lit(86400.0)
    late = delay_days >= F.lit(float(days))
    return (
        rows.withColumns({"month": month_start("Report_Run_Date"), "_delay": delay_days})
        .groupBy("network", "month")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_if(late).alias("backfilled"),
            F.max(F.when(late, F.col("_delay"))).alias("max_delay_days"),
        )
    )


def lane_execution_rates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Execution rate and moved value per network and lane (source DC to destination DC)."""
    grouped = _valid(spark, sf_dir).groupBy("network", "SourceDC", "DestinationDC")
    out = grouped.agg(
        F.count(F.lit(1)).alias("moves"),
        F.count_if(F.col(LABEL) == 1).alias("executed"),
        F.sum("Value_of_move").alias("value_total"),
    )
    return out.select(
        "network", "SourceDC", "DestinationDC", "moves", "executed", rate("executed", "moves").alias("rate"), "value_total"
    )


# How many of each network's most recommended materials are reported.
MATERIAL_TOP = 20


def material_execution_top(spark: SparkSession, sf_dir: str, top: int = MATERIAL_TOP) -> DataFrame:
    """Per network, the most often recommended materials with their execution rates."""
    per_material = _execution(
        _valid(spark, sf_dir).withColumn("material", material_key()).groupBy("network", "material")
    )
    order = Window.partitionBy("network").orderBy(F.col("moves").desc(), F.col("material").asc())
    ranked = per_material.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= top)
    return ranked.select("network", F.col("rank").cast("int"), "material", "moves", "executed", "rate")


def monthly_execution_rate(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Monthly execution rate per network and its change from the previous month."""
    rows = _valid(spark, sf_dir).filter(F.col("Report_Run_Date").isNotNull())
    monthly = _execution(rows.withColumn("month", month_start("Report_Run_Date")).groupBy("network", "month"))
    by_month = Window.partitionBy("network").orderBy("month")
    prev_month = F.lag("month").over(by_month)
    prev_rate = F.when(prev_month == F.add_months("month", -1), F.lag("rate").over(by_month))
    out = monthly.withColumn("prev_rate", prev_rate)
    return out.select(
        "network", "month", "moves", "executed", "rate", "prev_rate", (F.col("rate") - F.col("prev_rate")).alias("change")
    )


def rolling_execution_rate(spark: SparkSession, sf_dir: str, days: int = 7) -> DataFrame:
    """Trailing seven-calendar-day execution rate per network and report day."""
    rows = _valid(spark, sf_dir).filter(F.col("Report_Run_Date").isNotNull())
    daily = rows.groupBy("network", F.col("Report_Run_Date").alias("day")).agg(
        F.count(F.lit(1)).alias("_m"), F.count_if(F.col(LABEL) == 1).alias("_e")
    )
    trailing = Window.partitionBy("network").orderBy(F.unix_date("day")).rangeBetween(-(days - 1), 0)
    out = daily.select(
        "network",
        "day",
        F.sum("_m").over(trailing).cast("long").alias("moves_7d"),
        F.sum("_e").over(trailing).cast("long").alias("executed_7d"),
    )
    return out.withColumn("rate_7d", rate("executed_7d", "moves_7d"))


def lead_time_distribution(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Execution rate by signed days between recommendation and dispatch."""
    rows = _valid(spark, sf_dir).withColumn("lead_days", F.col(LEAD_TIME))
    return _execution(rows.groupBy("network", "lead_days")).select("network", "lead_days", "moves", "executed", "rate")


def execution_by_weeks_to_salvage(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Execution rate by weeks left before salvage, as stored."""
    return _execution(_valid(spark, sf_dir).groupBy("network", "WeekstoSalvage")).select(
        "network", "WeekstoSalvage", "moves", "executed", "rate"
    )


def freshness_execution_rates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Execution rate per freshness class, case and surrounding spaces ignored."""
    rows = _valid(spark, sf_dir).withColumn("freshness", normalized_text("Freshness"))
    return _execution(rows.groupBy("network", "freshness")).select("network", "freshness", "moves", "executed", "rate")


def distinct_materials_approx(spark: SparkSession, sf_dir: str, rsd: float = 0.01) -> DataFrame:
    """Moves and approximate distinct materials per network and report month (HyperLogLog++)."""
    rows = _valid(spark, sf_dir).filter(F.col("Report_Run_Date").isNotNull())
    return (
        rows.withColumns({"month": month_start("Report_Run_Date"), "material": material_key()})
        .groupBy("network", "month")
        .agg(F.count(F.lit(1)).alias("moves"), F.approx_count_distinct("material", rsd).alias("materials"))
    )



def lane_reroute_share(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per network and lane: the usual distance and the share of moves that went further.

    A lane's distance is fixed except when a move is rerouted, so its usual distance
    is its most frequent one (ties to the shorter). Rows are first reduced to one
    row per lane and distance, so a busy lane never reaches one task whole.
    """
    per_distance = _valid(spark, sf_dir).groupBy("network", "SourceDC", "DestinationDC", "Distance").agg(
        F.count(F.lit(1)).alias("_n"), F.count_if(F.col(LABEL) == 1).alias("_e")
    )
    lane = ["network", "SourceDC", "DestinationDC"]
    usual = per_distance.groupBy(*lane).agg(
        F.max(F.struct(F.col("_n"), (-F.col("Distance")).alias("_neg"))).alias("_top")
    ).select(*lane, (-F.col("_top._neg")).alias("usual_distance"))
    further = F.col("Distance") > F.col("usual_distance")
    out = per_distance.join(usual, lane).groupBy(*lane, "usual_distance").agg(
        F.sum("_n").alias("moves"),
        F.sum(F.when(further, F.col("_n")).otherwise(0)).alias("rerouted"),
        F.sum(F.when(further, F.col("_e")).otherwise(0)).alias("rerouted_executed"),
    )
    return out.select(
        *lane,
        "usual_distance",
        F.col("moves").cast("long").alias("moves"),
        F.col("rerouted").cast("long").alias("rerouted"),
        rate("rerouted", "moves").alias("rerouted_share"),
        rate("rerouted_executed", "rerouted").alias("rerouted_rate"),
    )

# DuckDB statements that state what these reports return (typed feed as in ingest).
FEATURE_PROFILE_SQL = f"""
WITH {FEED_CTES_SQL},
rows AS (SELECT net AS network, CAST(DaystoSalvage AS DOUBLE) AS d, Distance AS s, vom AS v
         FROM typed_history WHERE net IN ('npw', 'frozen', 'ambient', 'chilled')),
long AS (
  SELECT network, 'DaystoSalvage' AS feature, d AS x FROM rows
  UNION ALL SELECT network, 'Distance', s FROM rows
  UNION ALL SELECT network, 'Value_of_move', v FROM rows
)
SELECT network, feature, count(*) AS rows,
  count(*) FILTER (WHERE x IS NULL) AS nulls,
  count(*) FILTER (WHERE isnan(x)) AS nans,
  min(x) FILTER (WHERE NOT isnan(x)) AS min,
  max(x) FILTER (WHERE NOT isnan(x)) AS max,
  avg(x) FILTER (WHERE NOT isnan(x)) AS mean
FROM long GROUP BY ALL
"""

HISTORY_DUPLICATES_SQL = """
SELECT rec_id, count(*) AS copies, count(DISTINCT (
  network, MaterialID_batchoutput, Batch, SourceDC, DestinationDC, Report_Run_Date, ArrivalDate,
  DispatchDate, ProductionDate, ExpirationDate, QtyMovedInPUM, MovedValue, DaystoSalvage, WeekstoSalvage,
  ShelfLifeRemainingPercent, Freshness, Distance, MovedWeight, ProductPlanningUnitsPerCase,
  QtyMovedInCases, SalvageDate, IsExecuted, loaded_at)) = 1 AS identical
FROM move_history GROUP BY rec_id HAVING count(*) > 1
"""

EQUAL_FEATURE_CONFLICTS_SQL = f"""
WITH {FEED_CTES_SQL}
SELECT net AS network, DaystoSalvage, Distance, vom AS Value_of_move, count(*) AS rows,
  count(*) FILTER (WHERE y = 1) AS executed
FROM valid_history GROUP BY ALL
HAVING count(*) FILTER (WHERE y = 1) > 0 AND count(*) FILTER (WHERE y = 0) > 0
"""

FEATURE_DRIFT_SQL = f"""
WITH {FEED_CTES_SQL},
spine AS (
  SELECT * FROM (VALUES ('npw'), ('frozen'), ('ambient'), ('chilled')) n(network),
    (VALUES ('DaystoSalvage'), ('Distance'), ('Value_of_move')) f(feature)
),
hist AS (
  SELECT net AS network, 'DaystoSalvage' AS feature, CAST(DaystoSalvage AS DOUBLE) AS x FROM valid_history
  UNION ALL SELECT net, 'Distance', Distance FROM valid_history
  UNION ALL SELECT net, 'Value_of_move', vom FROM valid_history
),
day AS (
  SELECT net AS network, 'DaystoSalvage' AS feature, CAST(DaystoSalvage AS DOUBLE) AS x FROM scorable_daily
  UNION ALL SELECT net, 'Distance', Distance FROM scorable_daily
  UNION ALL SELECT net, 'Value_of_move', vom FROM scorable_daily
),
h AS (SELECT network, feature, count(*) AS n, avg(x) AS m FROM hist GROUP BY ALL),
d AS (SELECT network, feature, count(*) AS n, avg(x) AS m FROM day GROUP BY ALL)
SELECT s.network, s.feature, coalesce(h.n, 0) AS history_rows, h.m AS history_mean,
  coalesce(d.n, 0) AS daily_rows, d.m AS daily_mean, d.m - h.m AS difference
FROM spine s LEFT JOIN h USING (network, feature) LEFT JOIN d USING (network, feature)
"""

LABEL_BALANCE_SQL = f"""
WITH {FEED_CTES_SQL}
SELECT net AS network, count(*) AS rows,
  count(*) FILTER (WHERE y = 0) AS label0,
  count(*) FILTER (WHERE y = 1) AS label1,
  count(*) FILTER (WHERE y IS NULL) AS label_invalid,
  CAST(count(*) FILTER (WHERE y = 1) AS DOUBLE) / nullif(count(*) FILTER (WHERE y IS NOT NULL), 0) AS positive_share
FROM typed_history WHERE net IN ('npw', 'frozen', 'ambient', 'chilled') GROUP BY ALL
"""

HISTORY_BACKFILL_ROWS_SQL = f"""
WITH {FEED_CTES_SQL},
rows AS (
  SELECT net AS network, date_trunc('month', report_day)::DATE AS month,
    (epoch(loaded_at) - epoch(CAST(report_day AS TIMESTAMP))) / 86400.0 AS delay
  FROM valid_history WHERE report_day IS NOT NULL
)
SELECT network, month, count(*) AS rows, count(*) FILTER (WHERE delay >= 7) AS backfilled,
  max(delay) FILTER (WHERE delay >= 7) AS max_delay_days
FROM rows GROUP BY ALL
"""

LANE_EXECUTION_RATES_SQL = f"""
WITH {FEED_CTES_SQL}
SELECT net AS network, SourceDC, DestinationDC, count(*) AS moves,
  count(*) FILTER (WHERE y = 1) AS executed,
  CAST(count(*) FILTER (WHERE y = 1) AS DOUBLE) / count(*) AS rate,
  sum(vom) AS value_total
FROM valid_history GROUP BY ALL
"""

MATERIAL_EXECUTION_TOP_SQL = f"""
WITH {FEED_CTES_SQL},
m AS (
  SELECT net AS network, regexp_replace(MaterialID_batchoutput, '^0+', '') AS material, count(*) AS moves,
    count(*) FILTER (WHERE y = 1) AS executed
  FROM valid_history GROUP BY ALL
)
SELECT network, CAST(row_number() OVER (PARTITION BY network ORDER BY moves DESC, material ASC) AS INTEGER) AS rank,
  material, moves, executed, CAST(executed AS DOUBLE) / moves AS rate
FROM m QUALIFY rank <= 20
"""

MONTHLY_EXECUTION_RATE_SQL = f"""
WITH {FEED_CTES_SQL},
m AS (
  SELECT net AS network, date_trunc('month', report_day)::DATE AS month, count(*) AS moves,
    count(*) FILTER (WHERE y = 1) AS executed
  FROM valid_history WHERE report_day IS NOT NULL GROUP BY ALL
),
r AS (SELECT *, CAST(executed AS DOUBLE) / moves AS rate FROM m)
SELECT a.network, a.month, a.moves, a.executed, a.rate, p.rate AS prev_rate, a.rate - p.rate AS change
FROM r a LEFT JOIN r p ON p.network = a.network AND p.month = (a.month - INTERVAL 1 MONTH)::DATE
"""

ROLLING_EXECUTION_RATE_SQL = f"""
WITH {FEED_CTES_SQL},
d AS (
  SELECT net AS network, report_day AS day, count(*) AS m, count(*) FILTER (WHERE y = 1) AS e
  FROM valid_history WHERE report_day IS NOT NULL GROUP BY ALL
)
SELECT a.network, a.day, CAST(sum(b.m) AS BIGINT) AS moves_7d, CAST(sum(b.e) AS BIGINT) AS executed_7d,
  CAST(sum(b.e) AS DOUBLE) / sum(b.m) AS rate_7d
FROM d a JOIN d b ON a.network = b.network AND b.day BETWEEN a.day - 6 AND a.day
GROUP BY a.network, a.day
"""

LEAD_TIME_DISTRIBUTION_SQL = f"""
WITH {FEED_CTES_SQL}
SELECT net AS network, CAST(dispatch_day - report_day AS INTEGER) AS lead_days, count(*) AS moves,
  count(*) FILTER (WHERE y = 1) AS executed, CAST(count(*) FILTER (WHERE y = 1) AS DOUBLE) / count(*) AS rate
FROM valid_history GROUP BY ALL
"""

EXECUTION_BY_WEEKS_TO_SALVAGE_SQL = f"""
WITH {FEED_CTES_SQL}
SELECT net AS network, WeekstoSalvage, count(*) AS moves,
  count(*) FILTER (WHERE y = 1) AS executed, CAST(count(*) FILTER (WHERE y = 1) AS DOUBLE) / count(*) AS rate
FROM valid_history GROUP BY ALL
"""

FRESHNESS_EXECUTION_RATES_SQL = f"""
WITH {FEED_CTES_SQL}
SELECT net AS network, lower(regexp_replace(Freshness, '^\\s+|\\s+$', '', 'g')) AS freshness, count(*) AS moves,
  count(*) FILTER (WHERE y = 1) AS executed, CAST(count(*) FILTER (WHERE y = 1) AS DOUBLE) / count(*) AS rate
FROM valid_history GROUP BY ALL
"""

LANE_REROUTE_SHARE_SQL = f"""
WITH {FEED_CTES_SQL},
d AS (
  SELECT net AS network, SourceDC, DestinationDC, Distance, count(*) AS n, count(*) FILTER (WHERE y = 1) AS e
  FROM valid_history GROUP BY ALL
),
u AS (
  SELECT network, SourceDC, DestinationDC, Distance AS usual_distance FROM d
  QUALIFY row_number() OVER (PARTITION BY network, SourceDC, DestinationDC ORDER BY n DESC, Distance ASC) = 1
)
SELECT network, SourceDC, DestinationDC, usual_distance, CAST(sum(n) AS BIGINT) AS moves,
  CAST(coalesce(sum(n) FILTER (WHERE Distance > usual_distance), 0) AS BIGINT) AS rerouted,
  coalesce(sum(n) FILTER (WHERE Distance > usual_distance), 0) / sum(n) AS rerouted_share,
  sum(e) FILTER (WHERE Distance > usual_distance) / nullif(sum(n) FILTER (WHERE Distance > usual_distance), 0)
    AS rerouted_rate
FROM d JOIN u USING (network, SourceDC, DestinationDC) GROUP BY ALL
"""
