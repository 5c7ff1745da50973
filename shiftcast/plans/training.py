"""Train one forest per network and evaluate it on the untouched test half.

The training recipe: valid history, a hash split in half, the training half's
positives resampled to f = (n0 / n1) / 3 copies each, and a 70-tree, depth-10
random forest per network. Fitted networks are kept per session and input, so
the reports that need the same forests (holdout metrics, importances, scores)
fit them once.
"""

from __future__ import annotations

import threading
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, LongType, StringType, StructField, StructType

from shiftcast.config import DEFAULT_SETTINGS, FEATURES, KEY, LABEL, LEAD_TIME, ModelSettings
from shiftcast.operators import forest
from shiftcast.operators.metrics import metrics_from_counts, score_counts, threshold_metrics
from shiftcast.operators.sampling import (
    TEST,
    TRAIN,
    check_classes,
    class_ratios,
    with_copies,
    with_half,
)
from shiftcast.plans.ingest import FEED_CTES_SQL, FeedPaths, valid_history
from shiftcast.sources.tables import input_state

MEMBERSHIP_COLUMNS = (KEY, "network", "Report_Run_Date", *FEATURES, LEAD_TIME, LABEL, "half", "copies")

RATIO_SCHEMA = StructType(
    [
        StructField("network", StringType()),
        StructField("train_rows", LongType()),
        StructField("test_rows", LongType()),
        StructField("n0", LongType()),
        StructField("n1", LongType()),
        StructField("ratio_f", DoubleType()),
    ]
)


@dataclass
class TrainedNetworks:
    """Fitted models per network with the split they were fitted on."""

    settings: ModelSettings
    membership: DataFrame
    ratios: list
    models: dict = field(default_factory=dict)
    _scores: DataFrame | None = None
    _metrics: DataFrame | None = None
    _counts: DataFrame | None = None
    _daily: dict = field(default_factory=dict)

    def kept_daily_scores(self, daily_path: str, score) -> DataFrame:
        """Scores of a daily table as its files are now, computed by ``score`` and kept until they change."""
        state = input_state(self.membership.sparkSession, daily_path)
        kept = self._daily.get(daily_path)
        if kept is None or kept[0] != state:
            if kept is not None:
                kept[1].unpersist()
            kept = self._daily[daily_path] = state, score().persist()
        return kept[1]

    def release(self) -> None:
        """Free every kept table."""
        for frame in (self._scores, self._counts, self.membership, *(scores for _, scores in self._daily.values())):
            if frame is not None:
                frame.unpersist()

    def ratio_table(self) -> DataFrame:
        spark = self.membership.sparkSession
        return spark.createDataFrame([tuple(r) for r in self.ratios], RATIO_SCHEMA)

    def half(self, name: str) -> DataFrame:
        return self.membership.filter(F.col("half") == name)

    def holdout_scores(self) -> DataFrame:
        """The forest's scores of every test-half row, computed once and kept.

        Holdout metrics, calibration, gate sweeps and the score audit all read
        these rows, so the forests score the test half a single time.
        """
        if self._scores is None:
            scored = forest.score(self.half(TEST), self.models, self.settings)
            self._scores = scored.select(
                KEY, "network", LABEL, "p_executed", "prediction", "prediction_gated"
            ).persist()
        return self._scores

    def holdout_metrics(self) -> DataFrame:
        """Holdout metrics per network, derived from a kept table of label counts per score."""
        if self._metrics is None:
            self._counts = score_counts(self.holdout_scores(), ["network"]).persist()
            self._metrics = _holdout_columns(metrics_from_counts(self._counts, ["network"], count_as="test_rows"))
        return self._metrics


_cache: dict[tuple, tuple[tuple, TrainedNetworks]] = {}
_lock = threading.Lock()


def membership(
    valid: DataFrame, settings: ModelSettings, check: bool = True, split: bool = True
) -> tuple[DataFrame, list]:
    """Valid rows with their half and copy count, and the per-network class counts.

    With ``split`` false every row is a training row (as for a cross-validation
    fold). Only the per-network count table (one row per network) reaches the
    driver, to check that both classes are present before anything is fitted.
    """
    split = with_half(valid, settings) if split else valid.withColumn("half", F.lit(TRAIN))
    ratio_rows = [r for r in class_ratios(split, settings).collect() if r["network"] in settings.networks]
    if check:
        check_classes(ratio_rows, settings.networks)
    spark = valid.sparkSession
    ratios = spark.createDataFrame([tuple(r[c] for c in RATIO_SCHEMA.names) for r in ratio_rows], RATIO_SCHEMA)
    return with_copies(split, ratios, settings), ratio_rows


def fit_networks(
    valid: DataFrame,
    settings: ModelSettings = DEFAULT_SETTINGS,
    make_estimator=None,
) -> TrainedNetworks:
    """Split, rebalance and fit one model per network on already-validated rows.

    The split rows are kept: the class count that checks every network and the
    membership both read that one copy. The rows are hashed by rec_id first, so
    that a table stored as a few large files is scored and fitted by every core.
    """
    keep = [c for c in MEMBERSHIP_COLUMNS if c in valid.columns or c == "half"]
    split = with_half(valid, settings).select(*[c for c in keep if c != "copies"]).repartition(KEY).persist()
    spark = valid.sparkSession
    ratio_rows = [r for r in class_ratios(split, settings).collect() if r["network"] in settings.networks]
    check_classes(ratio_rows, settings.networks)
    ratios = spark.createDataFrame([tuple(r[c] for c in RATIO_SCHEMA.names) for r in ratio_rows], RATIO_SCHEMA)
    number = sum(r["train_rows"] + r["test_rows"] for r in ratio_rows)
    # Smaller tables are kept in fewer parts, as every later step starts a task for each.
    parts = max(spark.sparkContext.defaultParallelism, forest.train_partitions(settings, number))
    members = with_copies(split.coalesce(parts), ratios, settings).persist()
    rebalanced = members.filter(F.col("half") == TRAIN).select(KEY, "network", *settings.features, LABEL, "copies")
    try:
        models = forest.fit_per_network(rebalanced, settings, make_estimator, rows_per_network=expected_rows(ratio_rows))
    finally:
        split.unpersist()
    return TrainedNetworks(settings, members, ratio_rows, models)


def expected_rows(ratio_rows: list) -> dict[str, int]:
    """Expected rebalanced training rows per network: n0 + n1 * f."""
    return {r["network"]: int(r["n0"] + r["n1"] * (r["ratio_f"] or 0.0)) for r in ratio_rows}


def train_networks(
    spark: SparkSession,
    history_path: str,
    settings: ModelSettings = DEFAULT_SETTINGS,
    day_range: tuple[str, str] | None = None,
) -> TrainedNetworks:
    """Forests for every modelled network, fitted once per session and state of the input files.

    When the files have changed since the last fit, the old forests and their kept
    tables are released and new ones are fitted.

    Rows must be valid as for ingest; when the feature list includes lead time,
    rows without one are left out of this model only. ``day_range`` keeps report
    days in an inclusive range (rows without a report day are left out).
    """
    key = (spark.sparkContext.applicationId, history_path, settings, day_range)
    state = input_state(spark, history_path)
    with _lock:
        fitted_on, hit = _cache.get(key, (None, None))
    if hit is not None and fitted_on == state:
        return hit
    if hit is not None:
        hit.release()
    valid = valid_history(spark, history_path, settings.with_features(*FEATURES))
    for name in settings.features:
        if name not in FEATURES:
            valid = valid.filter(F.col(name).isNotNull())
    if day_range is not None:
        first, last = day_range
        valid = valid.filter(F.col("Report_Run_Date").between(F.lit(first).cast("date"), F.lit(last).cast("date")))
    trained = fit_networks(valid, settings)
    with _lock:
        _cache[key] = state, trained
    return trained


def training_summary(trained: TrainedNetworks) -> DataFrame:
    """Per network: split sizes, class counts, f, rebalanced sizes, trees and depth."""
    spark = trained.membership.sparkSession
    rebalanced = trained.membership.groupBy("network").agg(
        F.sum("copies").cast("long").alias("rebalanced_rows"),
        F.sum(F.when(F.col(LABEL) == 1, F.col("copies")).otherwise(0)).cast("long").alias("rebalanced_positives"),
    )
    shape = spark.createDataFrame(
        [(net, m.getNumTrees, forest.max_tree_depth(m)) for net, m in trained.models.items()],
        "network string, num_trees int, max_tree_depth int",
    )
    return (
        trained.ratio_table()
        .join(rebalanced, "network")
        .join(shape, "network")
        .select(
            "network",
            "train_rows",
            "test_rows",
            "n0",
            "n1",
            "ratio_f",
            "rebalanced_rows",
            "rebalanced_positives",
            F.col("num_trees").cast(IntegerType()),
            F.col("max_tree_depth").cast(IntegerType()),
        )
    )


def holdout_metrics(scored: DataFrame) -> DataFrame:
    """test_rows, confusion counts, accuracy and exact AUC per network.

    The prediction is p_executed > 0.5, so every measure comes from one table of
    label counts per distinct score and the forest scores each row once.
    """
    return _holdout_columns(threshold_metrics(scored, ["network"], count_as="test_rows"))


def _holdout_columns(metrics: DataFrame) -> DataFrame:
    return metrics.select("network", "test_rows", "tn", "fp", "fn", "tp", "accuracy", "auc")


def history_path_of(sf_dir: str) -> str:
    return FeedPaths.in_folder(sf_dir).history


def train_network_models(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fit the per-network forests and report split, rebalancing and model shape."""
    return training_summary(train_networks(spark, history_path_of(sf_dir)))


def training_membership(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each valid history row's half and how often it enters the rebalanced set."""
    valid = valid_history(spark, history_path_of(sf_dir))
    members, _ = membership(valid, DEFAULT_SETTINGS, check=False)
    return members.select(KEY, "network", LABEL, "half", "copies")


def write_membership(spark: SparkSession, history_path: str, path: str, settings: ModelSettings = DEFAULT_SETTINGS) -> None:
    """Write every valid row's half and copy count, partitioned by network, for later runs to reuse."""
    members, _ = membership(valid_history(spark, history_path, settings), settings, check=False)
    members.select(KEY, "network", LABEL, "half", "copies").write.mode("overwrite").partitionBy("network").parquet(path)


def holdout_evaluation(spark: SparkSession, sf_dir: str) -> DataFrame:
    """AUC, accuracy and confusion counts of each forest on its untouched test half."""
    return train_networks(spark, history_path_of(sf_dir)).holdout_metrics()


def forest_holdout_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The forest's score for every test-half row, for auditing the holdout metrics."""
    trained = train_networks(spark, history_path_of(sf_dir))
    return trained.holdout_scores().select(KEY, "network", LABEL, "p_executed", "prediction", "prediction_gated")


def feature_importances(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Normalised impurity-decrease importance of each feature per network, ranked."""
    trained = train_networks(spark, history_path_of(sf_dir))
    rows = []
    for net, model in trained.models.items():
        values = model.featureImportances.toArray()
        for name, value in zip(trained.settings.features, values):
            rows.append((net, name, float(value)))
    df = spark.createDataFrame(rows, "network string, feature string, importance double")
    order = Window.partitionBy("network").orderBy(F.col("importance").desc(), F.col("feature"))
    return df.withColumn("rank", F.row_number().over(order))


def forest_with_lead_time(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The forest with lead time as a fourth feature, against the three-feature forest."""
    path = history_path_of(sf_dir)
    four = DEFAULT_SETTINGS.with_features(*FEATURES, LEAD_TIME)
    trained = train_networks(spark, path, four)
    base = train_networks(spark, path).holdout_metrics().select("network", F.col("auc").alias("auc_three_features"))
    metrics = trained.holdout_metrics()
    return (
        trained.ratio_table()
        .join(metrics.select("network", "auc", "accuracy"), "network")
        .join(base, "network", "left")
        .select("network", "train_rows", "test_rows", "auc", "accuracy", "auc_three_features")
    )


# Report days the windowed retraining keeps: the most recent year of history.
WINDOW_FIRST_DAY = "2024-01-01"
WINDOW_LAST_DAY = "2024-12-31"


def windowed_training(spark: SparkSession, sf_dir: str, first: str = WINDOW_FIRST_DAY, last: str = WINDOW_LAST_DAY) -> DataFrame:
    """Retrain the forests on report days in [first, last] only and evaluate them."""
    trained = train_networks(spark, history_path_of(sf_dir), DEFAULT_SETTINGS, (first, last))
    summary = training_summary(trained)
    auc = trained.holdout_metrics().select("network", "auc")
    return summary.join(auc, "network", "left").select(
        "network", "train_rows", "test_rows", "n0", "n1", "ratio_f", "rebalanced_rows", "auc"
    )


# DuckDB statement that states each valid history row's half and copy count.
TRAINING_MEMBERSHIP_SQL = f"""
WITH {FEED_CTES_SQL},
u AS (
  SELECT rec_id, net AS network, y AS IsExecuted,
    CAST(('0x' || substr(md5('split:42:' || CAST(rec_id AS VARCHAR)), 1, 8)) AS BIGINT) / 4294967296.0 AS u_split,
    CAST(('0x' || substr(md5('resample:42:' || CAST(rec_id AS VARCHAR)), 1, 8)) AS BIGINT) / 4294967296.0 AS u_res
  FROM valid_history
),
r AS (
  SELECT network,
    (CAST(count(*) FILTER (WHERE u_split < 0.5 AND IsExecuted = 0) AS DOUBLE)
      / nullif(count(*) FILTER (WHERE u_split < 0.5 AND IsExecuted = 1), 0)) / 3.0 AS f
  FROM u GROUP BY network
)
SELECT rec_id, network, IsExecuted, CASE WHEN u_split < 0.5 THEN 'train' ELSE 'test' END AS half,
  CAST(CASE WHEN u_split >= 0.5 THEN 0 WHEN IsExecuted = 0 THEN 1
    ELSE floor(f) + CASE WHEN u_res < f - floor(f) THEN 1 ELSE 0 END END AS INTEGER) AS copies
FROM u JOIN r USING (network)
"""
