"""Laws of the queries whose results depend on a model or an approximation."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from shiftcast.config import FEATURES
from shiftcast.functions.columns import material_key
from shiftcast.plans import archive, history_reports, publishing, scoring, training
from shiftcast.plans.ingest import daily_ingest, valid_history, FeedPaths
from shiftcast.operators.metrics import exact_auc


def test_holdout_auc_is_well_above_chance(spark, medium):
    for row in training.holdout_evaluation(spark, medium).collect():
        assert row["auc"] >= 0.7, row


def test_feature_quantiles_respect_the_rank_error(spark, medium):
    valid = valid_history(spark, FeedPaths.in_folder(medium).history)
    values = {}
    for r in valid.select("network", *FEATURES).collect():
        for f in FEATURES:
            values.setdefault((r["network"], f), []).append(float(r[f]))
    for r in history_reports.feature_quantiles(spark, medium).collect():
        xs = values[(r["network"], r["feature"])]
        n = len(xs)
        smaller = sum(1 for x in xs if x < r["value"])
        larger = sum(1 for x in xs if x > r["value"])
        assert smaller <= (r["q"] + 0.01) * n and larger <= (1 - r["q"] + 0.01) * n


def test_distinct_materials_are_within_five_percent(spark, medium):
    valid = valid_history(spark, FeedPaths.in_folder(medium).history).filter(F.col("Report_Run_Date").isNotNull())
    exact = {
        (r[0], r[1]): r[2]
        for r in valid.groupBy("network", F.trunc("Report_Run_Date", "month"))
        .agg(F.count_distinct(material_key()))
        .collect()
    }
    for r in history_reports.distinct_materials_approx(spark, medium).collect():
        assert abs(r["materials"] - exact[(r["network"], r["month"])]) <= 0.05 * exact[(r["network"], r["month"])]


def test_binned_auc_is_close_to_the_exact_auc(spark, medium):
    exact = {r["network"]: r["auc"] for r in archive.archive_realized_metrics(spark, medium).collect()}
    for r in archive.archive_binned_auc(spark, medium).collect():
        assert r["auc"] == pytest.approx(exact[r["network"]], rel=0.002)


def test_calibration_and_gate_sweep_laws(spark, small):
    test_rows = {r["network"]: r["test_rows"] for r in training.holdout_evaluation(spark, small).collect()}
    totals = {}
    for r in scoring.forest_calibration(spark, small).collect():
        assert r["bin"] / 10 <= r["mean_p"] <= (r["bin"] + 1) / 10
        totals[r["network"]] = totals.get(r["network"], 0) + r["rows"]
    assert totals == test_rows
    gated_at_80 = {
        r[0]: r[1]
        for r in training.forest_holdout_scores(spark, small).groupBy("network").agg(F.count_if(F.col("prediction_gated") == 1)).collect()
    }
    sweep = scoring.forest_gate_sweep(spark, small).collect()
    for net in test_rows:
        rows = sorted((r for r in sweep if r["network"] == net), key=lambda r: r["threshold"])
        gated = [r["gated"] for r in rows]
        assert gated == sorted(gated, reverse=True)
        assert [r["gated"] for r in rows if r["threshold"] == 0.8] == [gated_at_80[net]]


def test_backscoring_agrees_with_the_holdout(spark, small):
    back = scoring.history_backscoring(spark, small)
    summary = {r["network"]: r for r in training.train_network_models(spark, small).collect()}
    counts = {(r["network"], r["half"]): r["count"] for r in back.groupBy("network", "half").count().collect()}
    for net, row in summary.items():
        assert counts[(net, "train")] == row["train_rows"] and counts[(net, "test")] == row["test_rows"]
    holdout = training.forest_holdout_scores(spark, small).select("rec_id", F.col("p_executed").alias("h"))
    joined = back.filter(F.col("half") == "test").select("rec_id", "p_executed").distinct().join(holdout.distinct(), "rec_id")
    assert joined.filter(F.col("p_executed") != F.col("h")).count() == 0


def test_daily_outcome_metrics_use_every_known_outcome(spark, small):
    known = {r[0]: r[1] for r in daily_ingest(spark, small).filter(F.col("IsExecuted").isin(0, 1)).groupBy("network").count().collect()}
    for r in scoring.forest_daily_outcome_metrics(spark, small).collect():
        assert r["n"] == known[r["network"]] == r["tn"] + r["fp"] + r["fn"] + r["tp"]


def test_agreement_pairs_match_the_archive_join(spark, small):
    pairs = {r[0]: r[1] for r in archive.attach_archived_predictions(spark, small).groupBy("network").count().collect()}
    for r in scoring.forest_vs_archive_agreement(spark, small).collect():
        assert r["pairs"] == pairs[r["network"]] and r["same_gate"] <= r["pairs"]


def test_saved_models_reproduce_daily_scoring(spark, small):
    saved = scoring.score_with_saved_models(spark, small)
    direct = scoring.daily_scoring(spark, small).select("rec_id", F.col("p_executed").alias("d"))
    assert saved.count() == direct.count()
    diff = saved.join(direct, "rec_id").select(F.max(F.abs(F.col("p_executed") - F.col("d")))).first()[0]
    assert diff <= 1e-12


def test_publishing_queries_keep_their_fixed_parts(spark, small):
    current = archive.archive_latest(spark, small)
    daily = scoring.daily_scoring(spark, small).select("rec_id", "network", F.col("Report_Run_Date").alias("run_date"))
    up = publishing.upsert_predictions(spark, small)
    assert up.count() == current.select("rec_id", "run_date").unionByName(daily.select("rec_id", "run_date")).distinct().count()
    rerun = publishing.rerun_selected_networks(spark, small)
    others = current.filter(F.col("network") != "frozen").select(*publishing.PUBLISHED_COLUMNS)
    assert sorted(map(tuple, rerun.filter(F.col("network") != "frozen").collect())) == sorted(map(tuple, others.collect()))
    assert rerun.filter(F.col("network") == "frozen").count() == daily.filter(F.col("network") == "frozen").count()
    published = archive.archive_latest(spark, small).select("network", "run_date").distinct()
    # A plain anti-join keeps rows without a report day, which count as unpublished.
    expected = daily.join(published, ["network", "run_date"], "left_anti").count()
    assert publishing.resume_after_stop(spark, small).count() == expected


def test_gbt_and_tuned_forest_report_sane_values(spark, small):
    forest_rows = {r["network"]: r["test_rows"] for r in training.holdout_evaluation(spark, small).collect()}
    for r in scoring.gbt_scores(spark, small).collect():
        assert r["test_rows"] == forest_rows[r["network"]] and 0 <= r["auc"] <= 1


def test_feature_importances_sum_to_one(spark, small):
    rows = training.feature_importances(spark, small).collect()
    for net in {r["network"] for r in rows}:
        mine = [r for r in rows if r["network"] == net]
        assert sum(r["importance"] for r in mine) == pytest.approx(1.0, abs=1e-9)
        assert sorted(r["rank"] for r in mine) == [1, 2, 3]


def test_exact_auc_ignores_partitioning(spark, small):
    scores = training.forest_holdout_scores(spark, small)
    a = {r["network"]: r["auc"] for r in exact_auc(scores, ["network"]).collect()}
    b = {r["network"]: r["auc"] for r in exact_auc(scores.repartition(5), ["network"], buckets=7).collect()}
    assert a.keys() == b.keys() and all(a[k] == pytest.approx(b[k]) for k in a)
