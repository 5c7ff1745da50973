"""Invariants of the fitted forests and of scoring, which depend on the model and not on fixed values."""

from __future__ import annotations

from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from shiftcast.config import DEFAULT_SETTINGS, FEATURES
from shiftcast.operators import forest
from shiftcast.operators.sampling import expand_copies
from shiftcast.plans import publishing, scoring, training
from shiftcast.plans.ingest import FeedPaths, daily_ingest, history_ingest, valid_history
from shiftcast.sources.sinks import read_versioned


def _laws(df):
    bad = df.filter(
        (F.col("p_executed") < 0)
        | (F.col("p_executed") > 1)
        | ((F.col("prediction") == 1) != (F.col("p_executed") > 0.5))
        | ((F.col("prediction_gated") == 1) != ((F.col("prediction") == 1) & (F.col("p_executed") > 0.8)))
    )
    return bad.count()


def test_training_summary_shape(spark, small):
    summary = {r["network"]: r for r in training.train_network_models(spark, small).collect()}
    assert set(summary) == set(DEFAULT_SETTINGS.networks)
    members = training.training_membership(spark, small)
    sums = {r["network"]: r[1] for r in members.groupBy("network").agg(F.sum("copies")).collect()}
    for net, row in summary.items():
        assert row["num_trees"] == 70 and 1 <= row["max_tree_depth"] <= 10
        assert row["rebalanced_rows"] == sums[net]
        assert row["ratio_f"] == pytest.approx(row["n0"] / row["n1"] / 3)
        assert row["train_rows"] + row["test_rows"] == members.filter(F.col("network") == net).count()


def test_holdout_metrics_add_up(spark, small):
    for row in training.holdout_evaluation(spark, small).collect():
        assert row["tn"] + row["fp"] + row["fn"] + row["tp"] == row["test_rows"]
        assert 0 <= row["auc"] <= 1


def test_holdout_scores_reproduce_the_metrics(spark, small):
    scores = training.forest_holdout_scores(spark, small)
    assert _laws(scores) == 0
    direct = {r["network"]: r for r in training.holdout_evaluation(spark, small).collect()}
    again = {r["network"]: r for r in training.holdout_metrics(scores).collect()}
    for net in direct:
        assert direct[net]["tp"] == again[net]["tp"] and direct[net]["auc"] == pytest.approx(again[net]["auc"])


def test_daily_scoring_keeps_every_scorable_row_once(spark, small):
    scored = scoring.daily_scoring(spark, small)
    assert scored.count() == daily_ingest(spark, small).count()
    assert scored.select("rec_id").distinct().count() == scored.count()
    assert _laws(scored) == 0
    assert scored.columns[-3:] == ["prediction", "p_executed", "prediction_gated"]


def test_equal_features_keep_their_own_labels(spark, small):
    trained = training.train_networks(spark, FeedPaths.in_folder(small).history)
    # Made-up rows: three share every feature value but not the label.
    rows = spark.createDataFrame(
        [(1, "npw", 1, 2.0, 3.0, 0), (2, "npw", 1, 2.0, 3.0, 1), (3, "npw", 1, 2.0, 3.0, 1), (4, "npw", 4, 5.0, 6.0, 0)],
        "rec_id long, network string, DaystoSalvage int, Distance double, Value_of_move double, IsExecuted int",
    )
    out = forest.score(rows, trained.models, trained.settings).orderBy("rec_id").collect()
    assert [(r["rec_id"], r["IsExecuted"]) for r in out] == [(1, 0), (2, 1), (3, 1), (4, 0)]
    assert out[0]["p_executed"] == out[1]["p_executed"] == out[2]["p_executed"]


def test_saved_models_score_like_the_originals(spark, small, scratch):
    paths = FeedPaths.in_folder(small)
    trained = training.train_networks(spark, paths.history)
    forest.save_models(spark, trained.models, FEATURES, f"{scratch}/models")
    before = {r["rec_id"]: r["p_executed"] for r in scoring.daily_scoring(spark, small).collect()}
    after = scoring.score_from_saved(spark, f"{scratch}/models", paths.daily, DEFAULT_SETTINGS.networks)
    for r in after.collect():
        assert r["p_executed"] == pytest.approx(before[r["rec_id"]], rel=1e-12, abs=1e-15)


def test_a_missing_saved_model_names_its_network(spark, small, scratch):
    trained = training.train_networks(spark, FeedPaths.in_folder(small).history)
    forest.save_models(spark, {"npw": trained.models["npw"]}, FEATURES, f"{scratch}/models")
    with pytest.raises(forest.MissingModelError, match="frozen"):
        forest.load_models(spark, f"{scratch}/models", ["npw", "frozen"])


def test_lead_time_forest_uses_rows_with_a_lead_time(spark, small):
    hist = history_ingest(spark, small)
    with_lead = {r[0]: r[1] for r in hist.filter(F.col("Time_duration_before_move").isNotNull()).groupBy("network").count().collect()}
    for r in training.forest_with_lead_time(spark, small).collect():
        assert r["train_rows"] + r["test_rows"] == with_lead[r["network"]]
        assert 0 <= r["auc"] <= 1


def test_full_run_counts_agree_with_the_published_table(spark, small, scratch):
    summary = publishing.run_daily(spark, FeedPaths.in_folder(small), scratch)
    published = read_versioned(spark, f"{scratch}/predictions")
    per_net = {r[0]: r[1] for r in published.groupBy("network").count().collect()}
    for r in summary.collect():
        assert r["gated_positive"] <= r["predicted_positive"] <= r["daily_scored"]
        assert per_net.get(r["network"], 0) == r["daily_scored"]


def test_an_untrainable_network_fails_before_any_write(spark, small, scratch):
    odd = replace(DEFAULT_SETTINGS, networks=("npw", "dairy"))
    with pytest.raises(ValueError, match="dairy"):
        publishing.run_daily(spark, FeedPaths.in_folder(small), scratch, networks=odd.networks)
    import os

    assert not os.path.exists(f"{scratch}/predictions")


def _feed(spark, small, folder, keep, rename=None):
    """A folder with the rows of both tables that pass ``keep``, their network renamed if asked."""
    for name in ("move_history", "move_daily"):
        rows = spark.read.parquet(f"{small}/{name}.parquet").filter(keep)
        if rename:
            rows = rows.withColumn("network", F.lit(rename))
        rows.coalesce(1).write.mode("overwrite").parquet(f"{folder}/{name}.parquet")


def test_a_second_run_uses_the_files_as_they_are_now(spark, small, scratch):
    few = replace(DEFAULT_SETTINGS, num_trees=3, max_depth=3)
    paths = FeedPaths.in_folder(f"{scratch}/feed")
    for keep in ("rec_id % 2 = 0", "rec_id % 2 = 1"):
        _feed(spark, small, f"{scratch}/feed", keep)
        summary = publishing.run_daily(spark, paths, f"{scratch}/out", ("ambient",), few).first()
        published = read_versioned(spark, f"{scratch}/out/predictions")
        expected = daily_ingest(spark, f"{scratch}/feed").filter("network = 'ambient'")
        assert {r[0] for r in published.select("rec_id").collect()} == {r[0] for r in expected.select("rec_id").collect()}
        valid = history_ingest(spark, f"{scratch}/feed").filter("network = 'ambient'").count()
        assert summary["train_rows"] + summary["test_rows"] == summary["history_valid"] == valid


def test_a_new_network_is_trained_and_published(spark, small, scratch):
    few = replace(DEFAULT_SETTINGS, num_trees=3, max_depth=3)
    _feed(spark, small, f"{scratch}/feed", "lower(trim(network)) = 'ambient'", "petcare")
    summary = publishing.run_daily(spark, FeedPaths.in_folder(f"{scratch}/feed"), f"{scratch}/out", ("petcare",), few).collect()
    assert [r["network"] for r in summary] == ["petcare"] and summary[0]["daily_scored"] > 0


def test_forests_do_not_depend_on_the_cluster(spark, small):
    few = replace(DEFAULT_SETTINGS, num_trees=5)
    valid = valid_history(spark, FeedPaths.in_folder(small).history)
    scores = []
    for partitions in (2, 7):
        trained = training.fit_networks(valid.repartition(partitions), few)
        scores.append({r["rec_id"]: r["p_executed"] for r in trained.holdout_scores().collect()})
        trained.release()
    assert scores[0] == scores[1]


def test_scoring_keeps_column_types(spark, small):
    types = dict(scoring.daily_scoring(spark, small).dtypes)
    assert (types["DaystoSalvage"], types["Distance"], types["IsExecuted"]) == ("int", "double", "int")


def test_windowed_training_uses_only_its_report_days(spark, small):
    days = history_ingest(spark, small).filter("Report_Run_Date between '2024-03-01' and '2024-12-31'")
    inside = {r[0]: r[1] for r in days.groupBy("network").count().collect()}
    for r in training.windowed_training(spark, small, "2024-03-01", "2024-12-31").collect():
        assert r["train_rows"] + r["test_rows"] == inside[r["network"]]


def test_large_networks_are_fitted_in_bounded_tasks(spark):
    assert forest.train_partitions(DEFAULT_SETTINGS, 10_000) == 4
    assert forest.train_partitions(DEFAULT_SETTINGS, 20_000_000) == 80
    assert not forest.forest_estimator(DEFAULT_SETTINGS).getCacheNodeIds()


def test_large_networks_are_sorted_by_features(spark):
    made_up = [(i, 0, i * 7 % 5, float(i * 3 % 4), float(i), i % 2) for i in range(40)]
    rows = spark.createDataFrame(made_up, "rec_id long, copy int, DaystoSalvage int, Distance double, Value_of_move double, IsExecuted int")
    by_id = [r[0][2] for r in forest.training_frame(rows, DEFAULT_SETTINGS, 1, 40).collect()]
    by_features = [tuple(r[0]) for r in forest.training_frame(rows, DEFAULT_SETTINGS, 1, 1_000_000).collect()]
    assert by_id == sorted(by_id) and by_features == sorted(by_features) and len(by_features) == 40


def test_like_rows_of_large_networks_are_counted_whatever_their_number(spark):
    few = replace(DEFAULT_SETTINGS, networks=("npw",), num_trees=5, most_rows_sorted_by_id=1000, least_groups_drawn=500, values_per_feature=4)
    groups, scores = [], []
    for number, partitions in ((20_000, 3), (80_000, 3), (80_000, 8)):
        # Made-up rows: no two have the same features; short moves are carried out more often.
        rows = spark.range(0, number, 1, partitions).select(
            F.col("id").alias("rec_id"), F.lit("npw").alias("network"), F.lit(0).alias("copy"), (F.col("id") % 90).cast("int").alias("DaystoSalvage"),
            (F.col("id") * 7919 % number / 7 + 0.1).alias("Distance"), (F.col("id") * 104_729 % number / 3 - 50).alias("Value_of_move"),
            (F.col("id") * 7919 % number + F.col("id") % 11 * 2000 < number / 2).cast("int").alias("IsExecuted"),
        )
        typical = forest.typical_values(rows, few)["npw"]
        counted = forest.counted_rows(rows, few, typical, number)
        sums = {r[0]: r[1] for r in counted.groupBy("IsExecuted").agg(F.sum(forest.WEIGHT)).collect()}
        assert sums == pytest.approx({r[0]: r[1] for r in rows.groupBy("IsExecuted").count().collect()})
        groups.append(counted.count())

        models = forest.fit_per_network(rows, few, rows_per_network={"npw": number})
        moved = rows.withColumns({f: forest.nearest(F.col(f), typical[f]) for f in few.features})
        own, near = ({r["rec_id"]: r["p_executed"] for r in forest.score(r, models, few).collect()} for r in (rows, moved))
        assert own == near and len(set(own.values())) > 2
        scores.append(own)
    assert max(groups) <= 500 + 2 * 4**3
    assert scores[1] == pytest.approx(scores[2])
    forest.fit_per_network(rows, few, lambda: forest.gbt_estimator(few, 2, 2), rows_per_network={"npw": number})


def _made_up_moves(spark, number):
    """Made-up rows with a few copies each; short moves are carried out more often."""
    return spark.range(0, number, 1, 3).select(
        F.col("id").alias("rec_id"), F.lit("npw").alias("network"), (F.col("id") % 90).cast("int").alias("DaystoSalvage"),
        (F.col("id") * 7919 % number / 7).alias("Distance"), (F.col("id") * 104_729 % number / 3 - 50).alias("Value_of_move"),
        (F.col("id") * 7919 % number + F.col("id") % 11 * 200 < number / 2).cast("int").alias("IsExecuted"), (F.col("id") % 4).cast("int").alias("copies"),
    )


def test_rows_count_as_often_as_their_copies(spark):
    few = replace(DEFAULT_SETTINGS, networks=("npw",), num_trees=4, max_depth=4, least_groups_drawn=500, values_per_feature=5)
    rows = _made_up_moves(spark, 4000).persist()
    for most in (1000, 1_000_000):
        settings = replace(few, most_rows_sorted_by_id=most)
        estimators = [lambda: forest.forest_estimator(settings), lambda: forest.forest_estimator(settings, 2, 3)]
        fitted = forest.fit_each(rows, settings, estimators, rows_per_network={"npw": 6000})
        written_out = forest.fit_per_network(expand_copies(rows), settings, rows_per_network={"npw": 6000})
        assert [models["npw"].getNumTrees for models in fitted] == [4, 2]
        one, other = ({r["rec_id"]: r["p_executed"] for r in forest.score(rows, m, settings).collect()} for m in (fitted[0], written_out))
        assert one == other and len(set(one.values())) > 2


def test_rows_that_are_alike_to_a_model_are_scored_once(spark):
    few = replace(DEFAULT_SETTINGS, networks=("npw",), num_trees=4, max_depth=4)
    rows = _made_up_moves(spark, 4000).persist()
    for make in (None, lambda: forest.gbt_estimator(few, 3, 3)):
        models = forest.fit_per_network(rows, few, make)
        singly = forest.score(rows, models, few)
        looked_up = forest.score(rows, models, replace(few, most_rows_scored_singly=100))
        assert looked_up.columns == singly.columns and looked_up.dtypes == singly.dtypes
        assert {tuple(r) for r in looked_up.collect()} == {tuple(r) for r in singly.collect()}
    incomplete = rows.withColumn("Distance", F.when(F.col("rec_id") != 7, F.col("Distance")))
    with pytest.raises(Exception, match="lacks one of DaystoSalvage, Distance"):
        forest.score(incomplete, models, replace(few, most_rows_scored_singly=100)).collect()


def test_tasks_that_look_scores_up_do_not_get_the_model(spark, capsys):
    few = replace(DEFAULT_SETTINGS, networks=("npw",), num_trees=4, max_depth=4)
    rows = _made_up_moves(spark, 4000).persist()
    models = forest.fit_per_network(rows, few)
    plans = []
    for most in (100, 1_000_000):
        forest.score(rows, models, replace(few, most_rows_scored_singly=most)).explain()
        plans.append(capsys.readouterr().out)
    assert "UDF" not in plans[0] and "UDF" in plans[1]
