"""Score recommendations with the per-network forests, and compare model choices.

Scoring is in place: each input row comes out exactly once with its own label, so
rows that share feature values are never multiplied or relabelled.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shiftcast.config import DEFAULT_SETTINGS, FEATURES, KEY, LABEL, ModelSettings
from shiftcast.functions.columns import unit_hash
from shiftcast.operators import forest
from shiftcast.operators.metrics import (
    calibration_bins,
    confusion_counts,
    exact_auc,
    gate_sweep,
    gated_precision,
)
from shiftcast.operators.sampling import TEST, TRAIN
from shiftcast.plans.archive import current_for
from shiftcast.plans.ingest import DAILY_OUTPUT_COLUMNS, FeedPaths, scorable_daily
from shiftcast.plans.training import (
    TrainedNetworks,
    expected_rows,
    holdout_metrics,
    membership,
    train_networks,
)
from shiftcast.session import scratch_path, shared_dir

SCORE_COLUMNS = ("prediction", "p_executed", "prediction_gated")
PREDICTION_COLUMNS = ("rec_id", "network", *DAILY_OUTPUT_COLUMNS, *SCORE_COLUMNS)


def score_daily(daily: DataFrame, models: dict, settings: ModelSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Scorable daily rows with their network's scores, in the published column order."""
    return forest.score(daily, models, settings).select(*PREDICTION_COLUMNS)


def scored_daily_for(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Today's scored recommendations, scored once per session and kept for every report."""
    paths = FeedPaths.in_folder(sf_dir)
    trained = train_networks(spark, paths.history)
    shared_dir(spark)

    def score() -> DataFrame:
        # Stored first, so that re-deliveries are collapsed once and not for each network.
        return score_daily(scorable_daily(spark, paths.daily).checkpoint(), trained.models, trained.settings)

    return trained.kept_daily_scores(paths.daily, score)


def daily_scoring(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every scorable daily recommendation scored by its network's forest and gated at 80%."""
    return scored_daily_for(spark, sf_dir)


def history_backscoring(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every valid history row scored by its network's forest, with its half of the split."""
    trained = train_networks(spark, FeedPaths.in_folder(sf_dir).history)
    scored = forest.score(trained.membership, trained.models, trained.settings)
    return scored.select(KEY, "network", "Report_Run_Date", "half", LABEL, "p_executed", "prediction", "prediction_gated")


def write_backscored(scored: DataFrame, path: str) -> None:
    scored.write.mode("overwrite").partitionBy("network").parquet(path)


def forest_calibration(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Forest probability against observed execution on the test half, ten bins per network."""
    trained = train_networks(spark, FeedPaths.in_folder(sf_dir).history)
    return calibration_bins(trained.holdout_scores(), ["network"])


def forest_gate_sweep(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Gated precision, recall and accuracy of the forest on the test half, gates 0.50 to 0.95."""
    trained = train_networks(spark, FeedPaths.in_folder(sf_dir).history)
    return gate_sweep(trained.holdout_scores(), ["network"])


def outcome_metrics(scored: DataFrame) -> DataFrame:
    rows = scored.filter(F.col(LABEL).isin(0, 1))
    counts = confusion_counts(rows, ["network"], count_as="n")
    return (
        counts.join(exact_auc(rows, ["network"]), "network", "left")
        .join(gated_precision(rows, ["network"]), "network", "left")
        .select("network", "n", "tn", "fp", "fn", "tp", "accuracy", "auc", "gated_precision")
    )


def forest_daily_outcome_metrics(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The forests tested on daily recommendations whose outcome is now known."""
    return outcome_metrics(scored_daily_for(spark, sf_dir))


def forest_vs_archive_agreement(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Today's forest scores against the scores published earlier for the same recommendations."""
    scored = scored_daily_for(spark, sf_dir).select(
        "rec_id", "network", F.col("Report_Run_Date").alias("run_date"), "prediction", "p_executed", "prediction_gated"
    )
    current = current_for(spark, sf_dir).select(
        "rec_id",
        "run_date",
        F.col("prediction").alias("_a_pred"),
        F.col("p_executed").alias("_a_p"),
        F.col("prediction_gated").alias("_a_gate"),
    )
    pairs = scored.join(current, ["rec_id", "run_date"])
    return pairs.groupBy("network").agg(
        F.count(F.lit(1)).alias("pairs"),
        F.count_if(F.col("prediction") == F.col("_a_pred")).alias("same_prediction"),
        F.count_if(F.col("prediction_gated") == F.col("_a_gate")).alias("same_gate"),
        F.avg(F.abs(F.col("p_executed") - F.col("_a_p"))).alias("mean_abs_diff"),
    )


# Gradient-boosted trees compared with the forest.
GBT_ITERATIONS = 50
GBT_DEPTH = 5
GBT_STEP = 0.1


def refit(trained: TrainedNetworks, make_estimator) -> dict:
    """Fit another estimator per network on the same rebalanced training halves."""
    settings = trained.settings
    rebalanced = trained.half(TRAIN).select(KEY, "network", *settings.features, LABEL, "copies")
    return forest.fit_per_network(rebalanced, settings, make_estimator, rows_per_network=expected_rows(trained.ratios))


def gbt_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Gradient-boosted trees per network against the forest, on the same halves."""
    trained = train_networks(spark, FeedPaths.in_folder(sf_dir).history)
    settings = trained.settings
    models = refit(trained, lambda: forest.gbt_estimator(settings, GBT_ITERATIONS, GBT_DEPTH, GBT_STEP))
    scored = forest.score(trained.half(TEST), models, settings)
    metrics = holdout_metrics(scored).select("network", "test_rows", "auc", "accuracy")
    forest_auc = trained.holdout_metrics().select("network", F.col("auc").alias("forest_auc"))
    described = f"maxIter={GBT_ITERATIONS}, maxDepth={GBT_DEPTH}, stepSize={GBT_STEP}, seed={settings.seed}"
    return metrics.join(forest_auc, "network", "left").withColumn("settings", F.lit(described))


# Candidate (trees, depth) settings for cross-validation; the first is the default recipe.
FOREST_GRID = ((70, 10), (40, 6), (70, 8))
CV_FOLDS = 3
# Folds fitted at the same time; each fits all networks.
FOLDS_AT_ONCE = 3
FOLD_SALT = "fold:42:"


def _fold(k: int):
    return F.least(F.floor(unit_hash(FOLD_SALT, KEY) * F.lit(float(k))), F.lit(k - 1)).cast("int")


def tuned(spark: SparkSession, history_path: str, grid=FOREST_GRID, k: int = CV_FOLDS):
    """Cross-validate the grid on each network's training half; refit the winners.

    Folds split the training half by rec_id, so copies of a recommendation stay in
    one fold. Each fold's training rows are rebalanced on their own, once for all
    settings; the held-out fold is scored as it is. Returns the result table and the chosen models.
    """
    base = train_networks(spark, history_path)
    settings = base.settings
    train_half = base.half(TRAIN).select(KEY, "network", *settings.features, LABEL).withColumn("_fold", _fold(k)).persist()
    estimators = [partial(forest.forest_estimator, settings, trees, depth) for trees, depth in grid]

    def run(i: int) -> list[tuple]:
        members, ratios = membership(train_half.filter(F.col("_fold") != i), settings, split=False)
        rebalanced = members.select(KEY, "network", *settings.features, LABEL, "copies").persist()
        fitted = forest.fit_each(rebalanced, settings, estimators, rows_per_network=expected_rows(ratios))
        rebalanced.unpersist()
        held_out = train_half.filter(F.col("_fold") == i)
        found = []
        for (trees, depth), models in zip(grid, fitted):
            auc = exact_auc(forest.score(held_out, models, settings), ["network"]).collect()
            found += [(r["network"], trees, depth, i, r["auc"]) for r in auc]
        return found

    with ThreadPoolExecutor(max_workers=FOLDS_AT_ONCE) as pool:
        results = [row for part in pool.map(run, range(k)) for row in part]
    train_half.unpersist()

    cv = spark.createDataFrame(results, "network string, num_trees int, max_depth int, fold int, auc double")
    chosen = best_settings(results, grid, settings.networks)

    def refit_winner(net: str):
        _, trees, depth = chosen[net]
        if (trees, depth) == (settings.num_trees, settings.max_depth):
            return net, base.models[net]
        rows = base.half(TRAIN).filter(F.col("network") == net)
        rebalanced = rows.select(KEY, "network", *settings.features, LABEL, "copies")

        def make():
            return forest.forest_estimator(settings, trees, depth)

        return net, forest.fit_per_network(rebalanced, settings, make, [net], expected_rows(base.ratios))[net]

    with ThreadPoolExecutor(max_workers=max(1, len(chosen))) as pool:
        models = dict(pool.map(refit_winner, list(chosen)))
    test_auc = exact_auc(forest.score(base.half(TEST), models, settings), ["network"])
    table = spark.createDataFrame(
        [(net, trees, depth, k, score) for net, (score, trees, depth) in chosen.items()],
        "network string, num_trees int, max_depth int, folds int, cv_auc double",
    ).join(test_auc.withColumnRenamed("auc", "test_auc"), "network", "left")
    return table, models, cv


def best_settings(results: list[tuple], grid, networks) -> dict[str, tuple[float, int, int]]:
    """Per network, the (mean fold AUC, trees, depth) with the best mean; grid order breaks ties.

    ``results`` holds (network, trees, depth, fold, auc) rows; folds lacking a class
    (auc None) are left out of the mean.
    """
    chosen: dict[str, tuple[float, int, int]] = {}
    for net in networks:
        for trees, depth in grid:
            aucs = [r[4] for r in results if r[0] == net and (r[1], r[2]) == (trees, depth) and r[4] is not None]
            if not aucs:
                continue
            mean = sum(aucs) / len(aucs)
            if net not in chosen or mean > chosen[net][0]:
                chosen[net] = (mean, trees, depth)
    return chosen


def tuned_forest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Forest settings chosen per network by cross-validated AUC, with the holdout AUC.

    The chosen models are saved in the session's shared folder, for scoring with
    :func:`score_from_saved`.
    """
    table, models, _ = tuned(spark, FeedPaths.in_folder(sf_dir).history)
    forest.save_models(spark, models, FEATURES, scratch_path(spark, "tuned-models"))
    return table.select("network", "num_trees", "max_depth", "folds", "cv_auc", "test_auc")


def score_from_saved(spark: SparkSession, model_path: str, daily_path: str, networks) -> DataFrame:
    """Score scorable daily rows with models loaded from ``model_path`` alone."""
    models, features = forest.load_models(spark, model_path, list(networks))
    settings = DEFAULT_SETTINGS.with_features(*features)
    shared_dir(spark)
    daily = scorable_daily(spark, daily_path, DEFAULT_SETTINGS).checkpoint()
    return score_daily(daily, models, settings)


def score_with_saved_models(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fit and save per-network forests, then score daily rows from the saved models alone."""
    paths = FeedPaths.in_folder(sf_dir)
    trained = train_networks(spark, paths.history)
    path = scratch_path(spark, "models")
    forest.save_models(spark, trained.models, trained.settings.features, path)
    scored = score_from_saved(spark, path, paths.daily, trained.settings.networks)
    return scored.select("rec_id", "network", "Report_Run_Date", LABEL, *SCORE_COLUMNS)

