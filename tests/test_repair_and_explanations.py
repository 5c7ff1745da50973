"""Restored features, explained scores, runs over one table per network, and tuned forests."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from compare import mismatch
from shiftcast.config import FEATURES
from shiftcast.functions.columns import normalized_network
from shiftcast.operators import forest
from shiftcast.operators.metrics import exact_auc
from shiftcast.operators.sampling import TEST, EmptyClassError
from shiftcast.plans import publishing, scoring
from shiftcast.plans.explanations import CREDITS, explained_scores
from shiftcast.plans.repair import RESTORED_FEATURES_SQL, repaired_recommendations
from shiftcast.plans.training import train_networks
from shiftcast.session import table_path
from shiftcast.sources.sinks import read_versioned


def test_features_are_restored_and_only_usable_daily_rows_scored(spark, data_root):
    folder = f"{data_root}/odd"
    rows = repaired_recommendations(spark, folder)
    assert mismatch(rows.drop("p_executed", "prediction_gated"), RESTORED_FEATURES_SQL, folder) is None
    scored = F.col("p_executed").isNotNull()
    assert rows.filter(scored != (F.col("repaired") & (F.col("source") == "daily"))).isEmpty()
    assert not rows.filter(scored).isEmpty()


def test_credits_add_up_to_the_score(spark, small):
    explained = explained_scores(spark, small)
    total = sum((F.col(c) for c in CREDITS.values()), F.col("base"))
    assert explained.select(F.max(F.abs(total - F.col("p_executed")))).first()[0] < 1e-9
    assert explained.groupBy("network").agg(F.count_distinct("base").alias("n")).filter("n > 1").isEmpty()
    for r in explained.limit(50).collect():
        parts = {f: abs(r[c]) for f, c in CREDITS.items()}
        assert r.main_feature == max(parts, key=parts.get)


def network_tables(spark, folder, scratch, rows_of):
    """One history and one daily table for each network, made from the rows of a given one."""
    paths = {}
    for net, source in rows_of.items():
        paths[net] = (f"{scratch}/{net}_history", f"{scratch}/{net}_daily")
        for path, name in zip(paths[net], ("move_history", "move_daily"), strict=True):
            rows = spark.read.parquet(table_path(folder, name)).filter(normalized_network("network") == source)
            rows.drop("network").write.orc(path)
    return paths


def test_every_network_leaves_its_own_record(spark, small, scratch):
    tables = network_tables(spark, small, scratch, {"frozen": "frozen", "petcare": "frozen"})
    report = {r.network: r for r in publishing.report_networks(spark, tables, f"{scratch}/out", "orc").collect()}
    assert sorted(report) == ["frozen", "petcare"]
    for net, r in report.items():
        assert r.train_rows + r.test_rows == r.history_valid and r.tn + r.fp + r.fn + r.tp == r.test_rows
        assert r.gated_positive <= r.predicted_positive <= r.daily_scored
        assert read_versioned(spark, f"{scratch}/out/{net}_quarantine", "orc").count() == r.history_rejected + r.daily_rejected
        assert read_versioned(spark, f"{scratch}/out/{net}_prediction", "orc").count() == r.daily_scored
    fixed = ("history_valid", "history_rejected", "train_rows", "rebalanced_rows", "daily_scored", "daily_rejected", "executed")
    assert [report["frozen"][c] for c in fixed] == [report["petcare"][c] for c in fixed]


def test_a_network_without_outcomes_stops_the_run_before_it_writes(spark, small, scratch):
    tables = network_tables(spark, small, scratch, {"frozen": "frozen", "toys": "no such network"})
    with pytest.raises(EmptyClassError, match="toys"):
        publishing.run_networks(spark, tables, f"{scratch}/out", "orc")
    with pytest.raises(FileNotFoundError):
        read_versioned(spark, f"{scratch}/out/frozen_prediction", "orc")


def test_tuned_forest_chooses_by_folds_and_can_be_saved(spark, small, scratch):
    path = table_path(small, "move_history")
    table, models, cv = scoring.tuned(spark, path, grid=((6, 3), (4, 2)), k=2)
    folds = cv.groupBy("network", "num_trees", "max_depth").agg(F.count_distinct("fold").alias("folds"), F.avg("auc").alias("mean")).collect()
    assert {r.folds for r in folds} == {2}
    rows = {r.network: r for r in table.collect()}
    for net, r in rows.items():
        means = {(f.num_trees, f.max_depth): f.mean for f in folds if f.network == net}
        assert r.cv_auc == pytest.approx(max(means.values())) == pytest.approx(means[r.num_trees, r.max_depth])
        assert models[net].getNumTrees == r.num_trees
    forest.save_models(spark, models, FEATURES, f"{scratch}/models")
    loaded, features = forest.load_models(spark, f"{scratch}/models", list(models))
    trained = train_networks(spark, path)
    again = exact_auc(forest.score(trained.half(TEST), loaded, trained.settings, features), ["network"])
    assert {r.network: r.auc for r in again.collect()} == pytest.approx({net: r.test_auc for net, r in rows.items()})


def test_folds_are_disjoint_and_keep_copies_together(spark, small):
    rows = train_networks(spark, table_path(small, "move_history")).membership.withColumn("fold", scoring._fold(3))
    assert rows.groupBy("rec_id").agg(F.count_distinct("fold").alias("n")).filter("n > 1").isEmpty()
    assert {r.fold for r in rows.select("fold").distinct().collect()} == {0, 1, 2}
