"""Judge forests on what came after their training, and replace them only by better ones."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shiftcast.config import DEFAULT_SETTINGS, KEY, LABEL, ModelSettings
from shiftcast.functions.columns import rate, seconds_after_day_start
from shiftcast.operators import forest
from shiftcast.operators.metrics import exact_auc, metrics_from_counts, score_counts
from shiftcast.operators.validation import usable
from shiftcast.plans.ingest import FeedPaths, checked_daily_rows, valid_history
from shiftcast.plans.scoring import score_daily
from shiftcast.plans.training import expected_rows, fit_networks, membership, train_networks, training_summary
from shiftcast.session import scratch_path, shared_dir
from shiftcast.sources.tables import RECOMMENDATION_SCHEMA

#: First days of the quarters that the backtest judges.
TEST_QUARTERS = ("2024-01-01", "2024-04-01", "2024-07-01", "2024-10-01")
#: Outcomes reported up to this day join the history; later ones judge the forests.
CUT_OFF = "2025-01-07"

REPORT_SCHEMA = (
    "network string, history_rows long, outcomes_added long, train_rows long, test_rows long, rebalanced_rows long, "
    "judged long, auc_current double, auc_retrained double, promoted boolean, open_scored long, gated_positive long"
)


def backtest(valid: DataFrame, quarters: Sequence[str], settings: ModelSettings = DEFAULT_SETTINGS) -> DataFrame:
    """One row per network and quarter: a forest of all that was known before, judged on the quarter.

    A row was known if both its report day and its arrival lie before the quarter. A network
    without both outcomes by then has no forest and no measures for that quarter.
    """
    spark = valid.sparkSession
    shared_dir(spark)
    rows = valid.filter(F.col("Report_Run_Date").isNotNull())
    rows = rows.select(KEY, "network", "Report_Run_Date", "loaded_at", *settings.features, LABEL).repartition(KEY).persist()
    sizes, scores = [], []
    for text in quarters:
        first = F.lit(text).cast("date")
        known = (F.col("Report_Run_Date") < first) & (seconds_after_day_start("loaded_at", first) < 0)
        judged = (F.col("Report_Run_Date") >= first) & (F.col("Report_Run_Date") < F.add_months(first, 3))
        members, counts = membership(rows.filter(known), settings, check=False, split=False)
        trainable = [r for r in counts if r["n0"] and r["n1"]]
        networks = [r["network"] for r in trainable]
        members = members.filter(F.col("network").isin(networks)).persist()
        rebalanced = {r["network"]: r["rows"] for r in members.groupBy("network").agg(F.sum("copies").alias("rows")).collect()}
        tested = {r["network"]: r["count"] for r in rows.filter(judged).groupBy("network").count().collect()}
        trained_on = {r["network"]: r["train_rows"] for r in counts}
        sizes += [(n, text, trained_on.get(n, 0), rebalanced.get(n), tested.get(n, 0)) for n in settings.networks]
        if networks:
            models = forest.fit_per_network(members, settings, networks=networks, rows_per_network=expected_rows(trainable))
            scored = forest.score(rows.filter(judged), models, settings)
            scores.append(score_counts(scored.withColumn("quarter", first), ["network", "quarter"]).checkpoint())
        members.unpersist()
    rows.unpersist()
    table = spark.createDataFrame(sizes, "network string, quarter string, train_rows long, rebalanced_rows long, test_rows long")
    table = table.withColumn("quarter", F.col("quarter").cast("date"))
    if not scores:
        measures = (F.lit(None).cast("double").alias(c) for c in ("accuracy", "auc", "gated_precision"))
        return table.select("*", *measures)
    by_score = reduce(DataFrame.union, scores)
    gated = by_score.filter(F.col("p_executed") > settings.gate).groupBy("network", "quarter")
    precision = gated.agg(rate(F.sum("_pos"), F.sum("_pos") + F.sum("_neg")).alias("gated_precision"))
    measures = metrics_from_counts(by_score, ["network", "quarter"]).select("network", "quarter", "accuracy", "auc")
    return table.join(measures, ["network", "quarter"], "left").join(precision, ["network", "quarter"], "left")


def walk_forward_backtest(spark: SparkSession, sf_dir: str, quarters: Sequence[str] = TEST_QUARTERS) -> DataFrame:
    """How forests trained before each quarter would have done in it."""
    result = backtest(valid_history(spark, FeedPaths.in_folder(sf_dir).history), quarters)
    return result.select(
        "network", "quarter", "train_rows", "rebalanced_rows", "test_rows", "accuracy", "auc", "gated_precision"
    )


def as_delivered(typed: DataFrame) -> DataFrame:
    """Typed recommendations in the layout of the planning feed, so that they can be read as history.

    Columns that the table does not store are null.
    """
    stored = {c: F.col(c) for c in typed.columns}
    return typed.select(*(stored.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name) for f in RECOMMENDATION_SCHEMA.fields))


def retrain(
    spark: SparkSession, history: str, daily: str, cut_off: str, output: str, settings: ModelSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Retrain on outcomes up to ``cut_off`` and keep whichever forest ranks later outcomes better.

    Writes under ``output``: ``history`` (the extended history, which a later run can take as its
    own), ``models`` (the chosen forest of each network) and ``predictions`` (the recommendations
    still open, scored by them). Outcomes whose rec_id is in the history already are not added
    again. Returns one row per network.
    """
    shared_dir(spark)
    valid = valid_history(spark, history, settings)
    rows = usable(checked_daily_rows(spark, daily, settings)).checkpoint()
    fresh = rows.filter(F.col(LABEL).isNotNull() & F.col("Report_Run_Date").isNotNull())
    fresh = fresh.join(valid.select(KEY).distinct(), KEY, "left_anti").checkpoint()
    added = fresh.filter(F.col("Report_Run_Date") <= F.lit(cut_off).cast("date"))
    judged = fresh.filter(F.col("Report_Run_Date") > F.lit(cut_off).cast("date"))
    as_delivered(valid).unionByName(as_delivered(added)).write.parquet(f"{output}/history")

    current = train_networks(spark, history, settings).models
    retrained = fit_networks(valid_history(spark, f"{output}/history", settings), settings)
    split = {r["network"]: r for r in training_summary(retrained).collect()}
    retrained.release()

    def ranking(models: dict) -> dict[str, float | None]:
        return {r["network"]: r["auc"] for r in exact_auc(forest.score(judged, models, settings), ["network"]).collect()}

    def sizes(frame: DataFrame) -> dict[str, int]:
        return {r["network"]: r["count"] for r in frame.groupBy("network").count().collect()}

    before, after = ranking(current), ranking(retrained.models)
    better = {n for n in settings.networks if None not in (before.get(n), after.get(n)) and after[n] > before[n]}
    chosen = {n: (retrained.models if n in better else current)[n] for n in settings.networks}
    forest.save_models(spark, chosen, settings.features, f"{output}/models")
    still_open = rows.filter(F.col(LABEL).isNull())
    score_daily(still_open, chosen, settings).write.partitionBy("network").parquet(f"{output}/predictions")
    predictions = spark.read.schema("rec_id long, prediction_gated int, network string").parquet(f"{output}/predictions")

    n_history, n_added, n_judged, n_open = map(sizes, (valid, added, judged, predictions))
    n_gated = sizes(predictions.filter("prediction_gated = 1"))
    report = [
        (
            n, n_history.get(n, 0), n_added.get(n, 0), split[n]["train_rows"], split[n]["test_rows"],
            split[n]["rebalanced_rows"], n_judged.get(n, 0), before.get(n), after.get(n), n in better,
            n_open.get(n, 0), n_gated.get(n, 0),
        )
        for n in settings.networks
    ]
    return spark.createDataFrame(report, REPORT_SCHEMA)


def retrain_and_promote(spark: SparkSession, sf_dir: str, cut_off: str = CUT_OFF) -> DataFrame:
    """Retrain with newly known outcomes; a retrained forest is used only if it ranks later ones better."""
    paths = FeedPaths.in_folder(sf_dir)
    return retrain(spark, paths.history, paths.daily, cut_off, scratch_path(spark, "retraining"))
