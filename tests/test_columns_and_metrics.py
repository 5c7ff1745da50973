"""Hand-sized cases for cleaning rules and metrics, including deliberately dirty rows."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from shiftcast.config import DEFAULT_SETTINGS
from shiftcast.functions.columns import (
    gated,
    label_value,
    lead_days,
    material_key,
    move_value,
    normalized_network,
    text_date,
    unit_hash,
)
from shiftcast.operators.metrics import (
    calibration_bins,
    confusion_counts,
    exact_auc,
    gate_sweep,
    threshold_metrics,
)
from shiftcast.operators.validation import checked_daily, checked_history


def test_text_dates_keep_only_a_leading_iso_day(spark):
    df = spark.createDataFrame(
        [("2024-03-01",), ("2024-03-01 10:00:00",), ("03/01/2024",), ("2024/03/01",), ("2024-02-30",), ("",), (None,)],
        "s string",
    )
    got = [r[0] for r in df.select(text_date("s")).collect()]
    assert got == [dt.date(2024, 3, 1), dt.date(2024, 3, 1), None, None, None, None, None]


def test_labels_accept_only_zero_and_one(spark):
    df = spark.createDataFrame([("1",), ("0",), ("1.0",), ("0.0",), ("yes",), ("2",), ("",), (None,)], "s string")
    assert [r[0] for r in df.select(label_value("s")).collect()] == [1, 0, 1, 0, None, None, None, None]


def test_network_is_trimmed_and_lower_cased(spark):
    df = spark.createDataFrame([("NPW",), (" frozen",), ("chilled\t",), ("Dairy",)], "s string")
    assert [r[0] for r in df.select(normalized_network("s")).collect()] == ["npw", "frozen", "chilled", "dairy"]


def test_material_key_drops_leading_zeros(spark):
    df = spark.createDataFrame([("000000000012345678",), ("12345678",)], "s string")
    assert {r[0] for r in df.select(material_key("s")).collect()} == {"12345678"}


# A made-up valid history row, then deliberately dirty variants that each change one field.
BASE = ("r", "npw", "2024-02-28", "2024-03-01", 4.0, 2.5, 10, 100.0, "1")
COLS = "rec_id long, network string, Report_Run_Date string, DispatchDate string, QtyMovedInPUM double, MovedValue double, DaystoSalvage int, Distance double, IsExecuted string, loaded_at timestamp"


def _history(spark, changes):
    rows = []
    for i, change in enumerate(changes):
        row = dict(zip(["rec_id", "network", "Report_Run_Date", "DispatchDate", "QtyMovedInPUM", "MovedValue", "DaystoSalvage", "Distance", "IsExecuted"], BASE))
        row.update(change)
        row["rec_id"] = i
        row["loaded_at"] = dt.datetime(2024, 3, 1, 3, 0)
        rows.append(row)
    df = spark.createDataFrame(rows, COLS)
    return checked_history(df, DEFAULT_SETTINGS.networks).orderBy("rec_id").collect()


def test_dirty_history_rows(spark):
    out = _history(
        spark,
        [
            {},
            {"DispatchDate": "2024-02-26"},
            {"DispatchDate": "2024-03-01 10:00:00"},
            {"DispatchDate": "03/01/2024"},
            {"IsExecuted": "1.0"},
            {"IsExecuted": None},
            {"IsExecuted": "yes"},
            {"IsExecuted": "2"},
            {"Distance": None},
            {"Distance": float("nan")},
            {"MovedValue": None},
            {"network": "dairy"},
        ],
    )
    first = out[0]
    assert first["Time_duration_before_move"] == 2 and first["Value_of_move"] == 10.0 and first["IsExecuted"] == 1
    assert first["reason"] is None
    assert out[1]["Time_duration_before_move"] == -2 and out[1]["reason"] is None
    assert out[2]["Time_duration_before_move"] == 2 and out[2]["reason"] is None
    assert out[3]["Time_duration_before_move"] is None and out[3]["reason"] is None
    assert out[4]["IsExecuted"] == 1 and out[4]["reason"] is None
    assert [r["reason"] for r in out[5:8]] == ["bad_label"] * 3
    assert [r["reason"] for r in out[8:11]] == ["missing_feature"] * 3
    assert out[11]["reason"] == "no_model"


def test_daily_rows_without_a_label_are_still_scorable(spark):
    df = spark.createDataFrame(
        [(1, "npw", "2025-01-02", "2025-01-02", 4.0, 2.5, 10, 100.0, None, None)], COLS
    )
    row = checked_daily(df, DEFAULT_SETTINGS.networks).first()
    assert row["reason"] is None and row["IsExecuted"] is None


def test_unit_hash_is_stable_and_uniform(spark):
    df = spark.range(20000).select(unit_hash("split:42:", "id").alias("u"))
    stats = df.agg(F.min("u"), F.max("u"), F.avg("u")).first()
    assert 0 <= stats[0] and stats[1] < 1 and abs(stats[2] - 0.5) < 0.01
    again = spark.range(20000).repartition(7).select("id", unit_hash("split:42:", "id").alias("u"))
    first = dict(spark.range(20000).select("id", unit_hash("split:42:", "id")).collect())
    assert all(first[r["id"]] == r["u"] for r in again.collect())


def test_value_and_lead_time(spark):
    df = spark.createDataFrame([(2.0, 3.5, dt.date(2024, 1, 5), dt.date(2024, 1, 1))], "q double, v double, a date, b date")
    row = df.select(move_value("q", "v"), lead_days("a", "b")).first()
    assert row[0] == 7.0 and row[1] == 4


# Ten made-up scored rows whose metrics are known by hand.
SCORED = [(1, 0.9), (1, 0.8), (0, 0.8), (1, 0.6), (0, 0.6), (0, 0.55), (1, 0.5), (0, 0.3), (0, 0.2), (0, 0.1)]


@pytest.fixture()
def scored(spark):
    df = spark.createDataFrame([("g", y, p) for y, p in SCORED], "network string, IsExecuted int, p_executed double")
    pred = F.when(F.col("p_executed") > 0.5, 1.0).otherwise(0.0)
    return df.withColumn("prediction", pred).withColumn("prediction_gated", gated(pred, "p_executed", 0.8))


def test_confusion_counts_put_the_actual_label_first(scored):
    row = confusion_counts(scored, ["network"]).first()
    assert (row["tn"], row["fp"], row["fn"], row["tp"]) == (3, 3, 1, 3)
    assert row["accuracy"] == pytest.approx(0.6)
    gate = confusion_counts(scored, ["network"], prediction="prediction_gated").first()
    assert (gate["tn"], gate["fp"], gate["fn"], gate["tp"]) == (6, 0, 3, 1)
    assert gate["accuracy"] == pytest.approx(0.7)


def test_exact_auc_counts_ties_half(scored):
    assert exact_auc(scored, ["network"]).first()["auc"] == pytest.approx(19 / 24)
    both = threshold_metrics(scored, ["network"]).first()
    assert both["auc"] == pytest.approx(19 / 24) and (both["tn"], both["fp"], both["fn"], both["tp"]) == (3, 3, 1, 3)


def test_exact_auc_matches_a_brute_force_count(spark):
    import random

    rng = random.Random(7)
    rows = [("a" if i % 3 else "b", int(rng.random() < 0.3), round(rng.random(), 2)) for i in range(600)]
    df = spark.createDataFrame(rows, "network string, IsExecuted int, p_executed double")
    got = {r["network"]: r["auc"] for r in exact_auc(df, ["network"], buckets=16).collect()}
    for net in ("a", "b"):
        pos = [p for n, y, p in rows if n == net and y == 1]
        neg = [p for n, y, p in rows if n == net and y == 0]
        wins = sum(1.0 if a > b else 0.5 if a == b else 0.0 for a in pos for b in neg)
        assert got[net] == pytest.approx(wins / (len(pos) * len(neg)))


def test_auc_is_null_without_both_classes(spark):
    df = spark.createDataFrame([("a", 1, 0.2), ("a", 1, 0.7)], "network string, IsExecuted int, p_executed double")
    assert exact_auc(df, ["network"]).first()["auc"] is None


def test_gate_is_strict_and_sweep_is_monotone(scored):
    rows = {r["threshold"]: r for r in gate_sweep(scored, ["network"]).collect()}
    assert rows[0.8]["gated"] == 1
    counts = [rows[t]["gated"] for t in sorted(rows)]
    assert counts == sorted(counts, reverse=True)
    assert rows[0.5]["gated"] == 6 and rows[0.5]["precision"] == pytest.approx(0.5)


def test_calibration_puts_probability_one_in_the_top_bin(spark):
    df = spark.createDataFrame([("a", 1, 1.0), ("a", 0, 0.95), ("a", 0, 0.05)], "network string, IsExecuted int, p_executed double")
    bins = {r["bin"]: r["rows"] for r in calibration_bins(df, ["network"]).collect()}
    assert bins == {9: 2, 0: 1}


def test_a_missing_required_column_is_named(spark, scratch):
    from shiftcast.sources.tables import MissingColumnsError, read_history

    spark.createDataFrame([(1, "npw")], "rec_id long, network string").write.parquet(f"{scratch}/h")
    with pytest.raises(MissingColumnsError, match="Distance"):
        read_history(spark, f"{scratch}/h")
