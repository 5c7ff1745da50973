"""Corrected probabilities, backtests and retraining, on small tables and against their laws."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from shiftcast.config import ModelSettings
from shiftcast.plans.ingest import FeedPaths, valid_history
from shiftcast.plans.recalibration import recalibrated, recalibrated_gate
from shiftcast.plans.retraining import backtest, retrain

QUICK = ModelSettings(num_trees=3, max_depth=4)


def test_calibration_is_the_best_non_decreasing_fit(spark):
    draw = random.Random(3)
    known = [("npw", draw.randrange(12) / 12, draw.randrange(2)) for _ in range(60)]
    rows = [*known, ("npw", -1.0, None), ("npw", 5.0, None), ("frozen", 0.9, None)]
    found = {(r.network, r.p_executed): r for r in recalibrated(spark.createDataFrame(rows, "network string, p_executed double, outcome int")).collect()}
    scores = sorted({p for _, p, _ in known})

    def mean(low: int, high: int) -> float:
        labels = [y for _, p, y in known if scores[low] <= p <= scores[high]]
        return sum(labels) / len(labels)

    for i, score in enumerate(scores):
        best = max(min(mean(j, k) for k in range(i, len(scores))) for j in range(i + 1))
        assert found["npw", score].p_calibrated == pytest.approx(best)
        assert found["npw", score].gated_calibrated == int(best > 0.8 + 1e-9)
    assert found["npw", -1.0].p_calibrated == found["npw", scores[0]].p_calibrated
    assert found["npw", 5.0].p_calibrated == found["npw", scores[-1]].p_calibrated
    assert found["frozen", 0.9].p_calibrated is None and found["frozen", 0.9].gated_calibrated == 0


def test_calibrated_mean_is_the_execution_rate(spark, medium):
    rows = recalibrated_gate(spark, medium)
    assert rows.count() == rows.select("rec_id", "run_date").distinct().count()
    by_network = rows.filter("p_calibrated IS NOT NULL").groupBy("network")
    assert by_network.agg(F.corr("p_executed", "p_calibrated").alias("c")).filter("c <= 0.5").count() == 0


def test_backtest_never_sees_the_future(spark, small):
    valid = valid_history(spark, FeedPaths.in_folder(small).history)
    result = backtest(valid, ["1990-01-01", "2024-04-01"], QUICK).collect()
    assert len(result) == 8
    for row in result:
        known = valid.filter((F.col("network") == row.network) & (F.col("Report_Run_Date") < F.lit(row.quarter)))
        if row.quarter.year == 1990:
            assert (row.train_rows, row.rebalanced_rows, row.test_rows, row.accuracy, row.auc) == (0, None, 0, None, None)
        else:
            assert 0 < row.train_rows <= known.count() and 0 <= row.accuracy <= 1


def test_outcomes_join_the_history_once(spark, small, scratch):
    paths = FeedPaths.in_folder(small)
    first = retrain(spark, paths.history, paths.daily, "2025-01-07", f"{scratch}/first", QUICK).collect()
    second = retrain(spark, f"{scratch}/first/history", paths.daily, "2025-01-07", f"{scratch}/second", QUICK).collect()
    assert sum(r.outcomes_added for r in first) > 0 == sum(r.outcomes_added for r in second)
    for one, two in zip(first, second, strict=True):
        assert one.train_rows + one.test_rows == one.history_rows + one.outcomes_added == two.history_rows
        assert one.judged == two.judged and one.open_scored == two.open_scored
        assert not two.promoted
