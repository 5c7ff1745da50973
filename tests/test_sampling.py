"""Split and rebalancing: disjoint, exhaustive, independent of partitioning, and checked."""

from __future__ import annotations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from shiftcast.config import DEFAULT_SETTINGS
from shiftcast.operators.sampling import (
    EmptyClassError,
    check_classes,
    class_ratios,
    expand_copies,
    with_copies,
    with_half,
)


def _rows(spark, n0, n1, network="npw"):
    data = [(i, network, 0) for i in range(n0)] + [(n0 + i, network, 1) for i in range(n1)]
    return spark.createDataFrame(data, "rec_id long, network string, IsExecuted int")


@settings(max_examples=5, deadline=None)
@given(st.integers(min_value=1, max_value=9))
def test_split_is_disjoint_exhaustive_and_ignores_partitioning(spark, parts):
    df = spark.range(3000).select(F.col("id").alias("rec_id"), F.lit("npw").alias("network"), F.lit(0).alias("IsExecuted"))
    a = {r["rec_id"]: r["half"] for r in with_half(df, DEFAULT_SETTINGS).collect()}
    b = {r["rec_id"]: r["half"] for r in with_half(df.repartition(parts), DEFAULT_SETTINGS).collect()}
    assert a == b and len(a) == 3000 and set(a.values()) == {"train", "test"}


@pytest.mark.parametrize(
    "n0, n1, f",
    [(900, 100, 3.0), (300, 100, 1.0), (150, 100, 0.5)],
)
def test_copies_follow_the_class_ratio(spark, n0, n1, f):
    rows = _rows(spark, n0, n1).withColumn("half", F.lit("train"))
    ratios = class_ratios(rows, DEFAULT_SETTINGS)
    assert ratios.first()["ratio_f"] == pytest.approx(f)
    members = with_copies(rows, ratios, DEFAULT_SETTINGS)
    positives = members.filter("IsExecuted = 1").agg(F.sum("copies")).first()[0]
    negatives = members.filter("IsExecuted = 0").agg(F.sum("copies")).first()[0]
    assert negatives == n0
    if f == int(f):
        assert positives == n1 * f
    else:
        assert abs(positives - n1 * f) < 0.25 * n1
    assert expand_copies(members).count() == n0 + positives


@pytest.mark.parametrize("n0, n1", [(100, 0), (0, 100)])
def test_an_empty_class_names_the_network(spark, n0, n1):
    rows = _rows(spark, n0, n1, "frozen").withColumn("half", F.lit("train"))
    with pytest.raises(EmptyClassError, match="frozen"):
        check_classes(class_ratios(rows, DEFAULT_SETTINGS).collect(), ("frozen",))


def test_test_half_rows_never_enter_training(spark):
    rows = _rows(spark, 50, 10).withColumn("half", F.lit("test"))
    ratios = spark.createDataFrame([("npw", 2.0)], "network string, ratio_f double")
    assert with_copies(rows, ratios, DEFAULT_SETTINGS).agg(F.sum("copies")).first()[0] == 0


def test_best_settings_prefers_the_highest_mean_and_the_first_on_ties():
    from shiftcast.plans.scoring import best_settings

    grid = ((70, 10), (40, 6))
    results = [
        ("npw", 70, 10, 0, 0.8), ("npw", 70, 10, 1, 0.7),
        ("npw", 40, 6, 0, 0.9), ("npw", 40, 6, 1, None),
        ("frozen", 70, 10, 0, 0.6), ("frozen", 40, 6, 0, 0.6),
    ]
    chosen = best_settings(results, grid, ("npw", "frozen"))
    assert chosen["npw"] == (0.9, 40, 6)
    assert chosen["frozen"] == (0.6, 70, 10)
