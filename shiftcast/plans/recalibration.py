"""Correct published probabilities by known outcomes, so that the gate means what it says."""

from __future__ import annotations

from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shiftcast.config import DEFAULT_SETTINGS
from shiftcast.plans.archive import current_for
from shiftcast.plans.ingest import FeedPaths, daily_outcomes
from shiftcast.session import shared_dir

#: Calibrated values this close to the gate count as equal to it.
TOLERANCE = 1e-9


def recalibrated(rows: DataFrame, gate: float = DEFAULT_SETTINGS.gate) -> DataFrame:
    """Add ``p_calibrated`` and ``gated_calibrated`` to rows with network, p_executed and outcome.

    Each network gets the non-decreasing function of the score that is nearest to the outcomes
    by least squares. It is fitted on one weighted row per distinct score. Networks without a known
    outcome get null and are not gated.
    """
    known = (
        rows.filter(F.col("outcome").isNotNull() & F.col("p_executed").isNotNull())
        .groupBy("network", "p_executed")
        .agg(F.avg("outcome").alias("share"), F.count("*").cast("double").alias("weight"))
        .checkpoint()
    )
    networks = sorted(r["network"] for r in known.select("network").distinct().collect() if r["network"] is not None)
    calibrated = F.lit(None).cast("double")
    scored = rows
    for k, network in enumerate(networks):
        estimator = IsotonicRegression(
            featuresCol="p_executed", labelCol="share", weightCol="weight", predictionCol=f"_calibrated_{k}"
        )
        scored = estimator.fit(known.filter(F.col("network") == network)).transform(scored)
        calibrated = F.when(F.col("network") == network, F.col(f"_calibrated_{k}")).otherwise(calibrated)
    passes = F.coalesce(F.col("p_calibrated") > gate + TOLERANCE, F.lit(False))
    return scored.select(*rows.columns, calibrated.alias("p_calibrated")).withColumn("gated_calibrated", passes.cast("int"))


def recalibrated_gate(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every current published prediction with its corrected probability and a gate on that."""
    shared_dir(spark)
    outcomes = daily_outcomes(spark, FeedPaths.in_folder(sf_dir).daily)
    rows = current_for(spark, sf_dir).join(outcomes, "rec_id", "left")
    return recalibrated(rows).select(
        "rec_id", "run_date", "network", "p_executed", "prediction_gated",
        F.col("outcome").isNotNull().alias("evaluated"), "p_calibrated", "gated_calibrated",
    )
