"""Reports that help planners act: scores in force at dispatch, moves to combine, lost value, changed lanes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shiftcast.config import LABEL
from shiftcast.functions.columns import day_start_seconds, material_key, rate
from shiftcast.operators.as_of import latest_before
from shiftcast.operators.changes import rate_changes
from shiftcast.operators.dedup import first_arrival
from shiftcast.operators.intervals import overlapping
from shiftcast.plans.ingest import FEED_CTES_SQL, FeedPaths, scorable_daily, valid_history
from shiftcast.sources.tables import read_archive


def score_at_dispatch(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each recommendation with the published score that was in force when it was dispatched.

    That is the latest publication for its report day from before the end of its dispatch day.
    ``published_later`` counts the publications that came too late to matter.
    """
    paths = FeedPaths.in_folder(sf_dir)
    day_end = F.timestamp_seconds(day_start_seconds(F.date_add("DispatchDate", 1)))
    moves = scorable_daily(spark, paths.daily, columns=()).select(
        "rec_id", "network", F.col("Report_Run_Date").alias("run_date"), "DispatchDate", LABEL, day_end.alias("day_end")
    )
    published = read_archive(spark, paths.archive).select(
        "rec_id", "run_date", "written_at", "p_executed", "prediction_gated", "model_version"
    )
    joined = latest_before(moves, published, ["rec_id", "run_date"], "day_end", "written_at")
    in_force = [F.col(f"found.{c}").alias(c) for c in ("p_executed", "prediction_gated", "model_version", "written_at")]
    return joined.select("rec_id", "network", "DispatchDate", LABEL, *in_force, F.col("later").alias("published_later"))


def moves_to_combine(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Recommended moves that carry the same material out of the same DC while others are on the road.

    Moves are first counted by their days on the road, and only these periods are compared, so the
    work grows with the days covered and not with the square of a material's moves.
    """
    columns = ("MaterialID_batchoutput", "SourceDC", "DestinationDC", "ArrivalDate")
    moves = scorable_daily(spark, FeedPaths.in_folder(sf_dir).daily, columns=columns)
    moves = moves.filter(F.col("DispatchDate") <= F.col("ArrivalDate")).withColumn("material", material_key())
    load, days = ["network", "material", "SourceDC"], ["DispatchDate", "ArrivalDate"]
    lane = [*load, "DestinationDC"]

    periods = moves.groupBy(*load, *days).agg(F.count("*").alias("n"), F.sum("QtyMovedInPUM").alias("qty"))
    together = (
        overlapping(periods.select(*load, *days), periods, load, *days)
        .groupBy(*load, *days).agg(F.sum("other_n").alias("n"), F.sum("other_qty").alias("qty"))
    )

    # A move never combines with itself, so each period offers its smallest rec_id and the next one.
    ids = moves.groupBy(*lane, *days).agg(F.count("*").alias("n"), F.min("rec_id").alias("id"))
    after = moves.join(ids, [*lane, *days]).filter(F.col("rec_id") > F.col("id"))
    after = after.groupBy(*lane, *days).agg(F.min("rec_id").alias("next_id"))
    ids = ids.join(after, [*lane, *days], "left")
    own = (F.col("DispatchDate") == F.col("other_DispatchDate")) & (F.col("ArrivalDate") == F.col("other_ArrivalDate"))
    next_id = F.when(own, F.col("other_next_id")).otherwise(F.col("other_id"))
    same_lane = (
        overlapping(ids.select(*lane, *days), ids, lane, *days)
        .groupBy(*lane, *days)
        .agg(
            F.sum("other_n").alias("n_lane"),
            F.min(F.struct("other_DispatchDate", F.col("other_id").alias("id"))).alias("best"),
            F.min(F.when(next_id.isNotNull(), F.struct("other_DispatchDate", next_id.alias("id")))).alias("second"),
        )
    )
    partner = F.when(F.col("best.id") == F.col("rec_id"), F.col("second.id")).otherwise(F.col("best.id"))
    return (
        moves.join(together, [*load, *days], "left").join(same_lane, [*lane, *days], "left")
        .select(
            "rec_id", *lane, *days,
            (F.coalesce("n", F.lit(1)) - 1).alias("together"),
            (F.coalesce("n_lane", F.lit(1)) - 1).alias("same_destination"),
            F.coalesce("qty", "QtyMovedInPUM").alias("qty_together"),
            partner.alias("combine_with"),
        )
    )


#: Columns of each level of the value report, by the bits that Spark sets for left-out columns.
VALUE_LEVELS = {
    "all": (),
    "network": ("network",),
    "dc": ("network", "SourceDC"),
    "material": ("network", "material"),
    "dc_material": ("network", "SourceDC", "material"),
}


def first_valid_rows(spark: SparkSession, history_path: str, columns: list[str]) -> DataFrame:
    """Each historical recommendation once: its earliest valid row, with ``rec_id``, ``loaded_at`` and ``columns``."""
    return first_arrival(valid_history(spark, history_path).select("rec_id", "loaded_at", *columns))


def missed_value_rollup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Value of recommended moves that were not carried out, with subtotals at five levels.

    Moves are summed by network, DC and material once; all levels are computed from those sums.
    """
    rows = first_valid_rows(
        spark, FeedPaths.in_folder(sf_dir).history, ["network", "SourceDC", "MaterialID_batchoutput", LABEL, "Value_of_move"]
    )
    finest = ["network", "SourceDC", "material"]
    sums = rows.groupBy("network", "SourceDC", material_key().alias("material")).agg(
        F.count("*").alias("moves"),
        F.count_if(F.col(LABEL) == 1).alias("executed"),
        F.sum("Value_of_move").alias("value_total"),
        F.sum(F.when(F.col(LABEL) == 0, F.col("Value_of_move")).otherwise(0.0)).alias("value_missed"),
    )
    measures = ["moves", "executed", "value_total", "value_missed"]
    sets = [[F.col(c) for c in columns] for columns in VALUE_LEVELS.values()]
    levels = sums.groupingSets(sets, *finest).agg(F.grouping_id().alias("left_out"), *[F.sum(c).alias(c) for c in measures])
    level = F.lit(None).cast("string")
    for name, columns in VALUE_LEVELS.items():
        bits = sum(1 << place for place, c in enumerate(reversed(finest)) if c not in columns)
        level = F.when(F.col("left_out") == bits, F.lit(name)).otherwise(level)
    all_missed = sums.agg(F.sum("value_missed")).scalar()
    return levels.filter(F.col("moves") > 0).select(
        level.alias("level"), *finest, "moves", "executed", rate("executed", "moves").alias("rate"),
        "value_total", "value_missed", rate("value_missed", all_missed).alias("missed_share"),
    )


#: Twice the gain in log-likelihood that a changed rate must bring.
LEAST_GAIN = 10.0


def lane_rate_changes(spark: SparkSession, sf_dir: str, least_gain: float = LEAST_GAIN) -> DataFrame:
    """Days on which a lane's execution rate changed, with the rates before and after."""
    lane = ["network", "SourceDC", "DestinationDC"]
    rows = first_valid_rows(spark, FeedPaths.in_folder(sf_dir).history, [*lane, "Report_Run_Date", LABEL])
    daily = (
        rows.filter(F.col("Report_Run_Date").isNotNull())
        .groupBy(*lane, F.col("Report_Run_Date").alias("day"))
        .agg(F.count("*").alias("moves"), F.count_if(F.col(LABEL) == 1).alias("executed"))
    )
    return rate_changes(daily, lane, least_gain)


# DuckDB statements that state what these reports return (typed feed as in ingest).
SCORE_AT_DISPATCH_SQL = f"""
WITH {FEED_CTES_SQL}
SELECT d.rec_id, d.net AS network, d.dispatch_day AS DispatchDate, d.y AS IsExecuted,
  arg_max(a.p_executed, a.written_at) FILTER (WHERE a.written_at < d.dispatch_day + INTERVAL 1 DAY) AS p_executed,
  arg_max(a.prediction_gated, a.written_at) FILTER (WHERE a.written_at < d.dispatch_day + INTERVAL 1 DAY) AS prediction_gated,
  arg_max(a.model_version, a.written_at) FILTER (WHERE a.written_at < d.dispatch_day + INTERVAL 1 DAY) AS model_version,
  max(a.written_at) FILTER (WHERE a.written_at < d.dispatch_day + INTERVAL 1 DAY) AS written_at,
  CASE WHEN d.dispatch_day IS NOT NULL
    THEN count(*) FILTER (WHERE a.written_at >= d.dispatch_day + INTERVAL 1 DAY) END AS published_later
FROM scorable_daily d LEFT JOIN prediction_archive a ON a.rec_id = d.rec_id AND a.run_date = d.report_day
GROUP BY d.rec_id, d.net, d.dispatch_day, d.y
"""

MOVES_TO_COMBINE_SQL = f"""
WITH {FEED_CTES_SQL},
moves AS (
  SELECT rec_id, net AS network, ltrim(MaterialID_batchoutput, '0') AS material, SourceDC, DestinationDC,
    dispatch_day AS DispatchDate, ArrivalDate, QtyMovedInPUM AS qty
  FROM scorable_daily WHERE dispatch_day <= ArrivalDate
)
SELECT m.rec_id, m.network, m.material, m.SourceDC, m.DestinationDC, m.DispatchDate, m.ArrivalDate,
  count(o.rec_id) AS together, count(o.rec_id) FILTER (WHERE o.DestinationDC = m.DestinationDC) AS same_destination,
  any_value(m.qty) + coalesce(sum(o.qty), 0) AS qty_together,
  arg_min(o.rec_id, (o.DispatchDate, o.rec_id)) FILTER (WHERE o.DestinationDC = m.DestinationDC) AS combine_with
FROM moves m LEFT JOIN moves o
  ON o.rec_id <> m.rec_id AND o.network = m.network AND o.material = m.material AND o.SourceDC = m.SourceDC
  AND o.DispatchDate <= m.ArrivalDate AND m.DispatchDate <= o.ArrivalDate
GROUP BY m.rec_id, m.network, m.material, m.SourceDC, m.DestinationDC, m.DispatchDate, m.ArrivalDate
"""

MISSED_VALUE_ROLLUP_SQL = f"""
WITH {FEED_CTES_SQL},
moves AS (
  SELECT net AS network, SourceDC, ltrim(MaterialID_batchoutput, '0') AS material, y, vom
  FROM valid_history QUALIFY row_number() OVER (PARTITION BY rec_id ORDER BY loaded_at) = 1
),
levels AS (
  SELECT CASE grouping(network, SourceDC, material)
      WHEN 7 THEN 'all' WHEN 3 THEN 'network' WHEN 1 THEN 'dc' WHEN 2 THEN 'material' ELSE 'dc_material' END AS level,
    network, SourceDC, material, count(*) AS moves, count(*) FILTER (WHERE y = 1) AS executed,
    sum(vom) AS value_total, coalesce(sum(vom) FILTER (WHERE y = 0), 0) AS value_missed
  FROM moves
  GROUP BY GROUPING SETS ((), (network), (network, SourceDC), (network, material), (network, SourceDC, material))
)
SELECT level, network, SourceDC, material, moves, executed, executed / moves AS rate, value_total, value_missed,
  value_missed / nullif((SELECT value_missed FROM levels WHERE level = 'all'), 0) AS missed_share
FROM levels WHERE moves > 0
"""
