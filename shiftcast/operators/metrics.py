"""Classification metrics as grouped aggregates, one row per group.

Everything here is a distributed aggregate: no scored rows travel to the driver.
The exact area under the ROC curve uses a two-level prefix sum over score buckets,
so no single task ever has to order all of a group's scores.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shiftcast.config import LABEL
from shiftcast.functions.columns import rate

# Gate thresholds compared in sweeps: 0.50 to 0.95 in steps of 0.05, as decimals.
SWEEP_THRESHOLDS = (0.50, 0.55, 0.60, 0.65, 0.70, 0.75, 0.80, 0.85, 0.90, 0.95)


def confusion_counts(
    df: DataFrame,
    group_cols: Sequence[str],
    label: str = LABEL,
    prediction: str = "prediction",
    count_as: str = "n",
) -> DataFrame:
    """tn, fp, fn, tp (actual label first) and accuracy per group."""
    y = F.col(label)
    p = F.col(prediction) == 1
    out = df.groupBy(*group_cols).agg(
        F.count(F.lit(1)).alias(count_as),
        F.count_if((y == 0) & ~p).alias("tn"),
        F.count_if((y == 0) & p).alias("fp"),
        F.count_if((y == 1) & ~p).alias("fn"),
        F.count_if((y == 1) & p).alias("tp"),
    )
    return out.withColumn("accuracy", rate(F.col("tp") + F.col("tn"), F.col(count_as)))


def score_bucket(score: Column, buckets: int) -> Column:
    """A bucket index that never decreases as the score grows; probabilities spread evenly."""
    raw = F.floor(score * F.lit(float(buckets)))
    return F.least(F.greatest(raw, F.lit(0)), F.lit(buckets - 1)).cast("int")


def score_counts(df: DataFrame, group_cols: Sequence[str], label: str = LABEL, score: str = "p_executed") -> DataFrame:
    """Label-0 and label-1 rows per group and distinct score (map-side combined).

    Every threshold metric of a score can be computed from this table alone, so the
    scored rows are read once however many metrics are wanted. Only the label is
    filtered here: a filter on a model score would be pushed below the projection
    that computes it and evaluate the model twice per row. Null scores form their
    own group, which the metrics skip.
    """
    y = F.col(label)
    return (
        df.filter(y.isin(0, 1))
        .groupBy(*group_cols, score)
        .agg(F.count_if(y == 1).alias("_pos"), F.count_if(y == 0).alias("_neg"))
    )


def auc_from_counts(counts: DataFrame, group_cols: Sequence[str], score: str = "p_executed", buckets: int = 1 << 16) -> DataFrame:
    """Exact AUC from :func:`score_counts`, ties counting half; null for a one-class group.

    Each score's negatives-below count is the negatives in lower buckets (a window
    over at most ``buckets`` rows per group) plus the negatives at lower scores in
    its own bucket (a window over that bucket only), so no task orders a whole
    group's scores.
    """
    g = list(group_cols)
    per_score = counts.filter(F.col(score).isNotNull()).withColumn("_b", score_bucket(F.col(score), buckets))
    below_bucket = Window.partitionBy(*g).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    per_bucket = (
        per_score.groupBy(*g, "_b")
        .agg(F.sum("_neg").alias("_bneg"))
        .withColumn("_neg_lower_buckets", F.coalesce(F.sum("_bneg").over(below_bucket), F.lit(0)))
        .drop("_bneg")
    )
    below_in_bucket = Window.partitionBy(*g, "_b").orderBy(score).rowsBetween(Window.unboundedPreceding, -1)
    ranked = per_score.withColumn("_neg_lower_here", F.coalesce(F.sum("_neg").over(below_in_bucket), F.lit(0)))
    joined = ranked.join(per_bucket, [*g, "_b"])
    wins = F.col("_pos") * (
        F.col("_neg_lower_buckets") + F.col("_neg_lower_here") + F.col("_neg") / F.lit(2.0)
    )
    totals = joined.groupBy(*g).agg(
        F.sum(wins.cast("double")).alias("_wins"),
        F.sum("_pos").alias("_P"),
        F.sum("_neg").alias("_N"),
    )
    auc = F.when(
        (F.col("_P") > 0) & (F.col("_N") > 0),
        F.col("_wins") / (F.col("_P").cast("double") * F.col("_N").cast("double")),
    )
    return totals.select(*g, auc.alias("auc"))


def exact_auc(
    df: DataFrame,
    group_cols: Sequence[str],
    label: str = LABEL,
    score: str = "p_executed",
    buckets: int = 1 << 16,
) -> DataFrame:
    """Probability that a random positive outscores a random negative, ties counting half."""
    return auc_from_counts(score_counts(df, group_cols, label, score), group_cols, score, buckets)


def threshold_metrics(
    df: DataFrame,
    group_cols: Sequence[str],
    label: str = LABEL,
    score: str = "p_executed",
    threshold: float = 0.5,
    count_as: str = "n",
) -> DataFrame:
    """Confusion counts, accuracy and exact AUC of ``score > threshold`` from one pass.

    For rows whose prediction is defined by the score itself; rows must carry a
    0/1 label.
    """
    return metrics_from_counts(score_counts(df, group_cols, label, score), group_cols, score, threshold, count_as)


def metrics_from_counts(
    counts: DataFrame,
    group_cols: Sequence[str],
    score: str = "p_executed",
    threshold: float = 0.5,
    count_as: str = "n",
) -> DataFrame:
    """Confusion counts, accuracy and exact AUC of ``score > threshold`` from :func:`score_counts`."""
    counts = counts.filter(F.col(score).isNotNull())
    above = F.col(score) > F.lit(threshold)
    confusion = counts.groupBy(*group_cols).agg(
        (F.sum("_pos") + F.sum("_neg")).alias(count_as),
        F.sum(F.when(~above, F.col("_neg")).otherwise(0)).alias("tn"),
        F.sum(F.when(above, F.col("_neg")).otherwise(0)).alias("fp"),
        F.sum(F.when(~above, F.col("_pos")).otherwise(0)).alias("fn"),
        F.sum(F.when(above, F.col("_pos")).otherwise(0)).alias("tp"),
    )
    confusion = confusion.select(
        *group_cols, *[F.col(c).cast("long").alias(c) for c in (count_as, "tn", "fp", "fn", "tp")]
    ).withColumn("accuracy", rate(F.col("tp") + F.col("tn"), F.col(count_as)))
    return confusion.join(auc_from_counts(counts, group_cols, score), list(group_cols), "left")


def gated_precision(
    df: DataFrame, group_cols: Sequence[str], label: str = LABEL, gate_col: str = "prediction_gated"
) -> DataFrame:
    """Share of label 1 among gated rows per group; null when nothing is gated."""
    gated = F.col(gate_col) == 1
    out = df.groupBy(*group_cols).agg(
        F.count_if(gated).alias("_g"), F.count_if(gated & (F.col(label) == 1)).alias("_ge")
    )
    return out.select(*group_cols, rate("_ge", "_g").alias("gated_precision"))


def gate_sweep(
    df: DataFrame,
    group_cols: Sequence[str],
    thresholds: Sequence[float] = SWEEP_THRESHOLDS,
    label: str = LABEL,
    probability: str = "p_executed",
    prediction: str = "prediction",
) -> DataFrame:
    """Gated count, precision, recall and accuracy per group and threshold.

    A row is gated at t when its prediction is 1 and its probability is strictly
    above t. All thresholds come from one pass: conditional counts per threshold,
    then unpivoted to one row per threshold.
    """
    y = F.col(label)
    aggs = [
        F.count(F.lit(1)).alias("_n"),
        F.count_if(y == 1).alias("_pos"),
        F.count_if(y == 0).alias("_neg"),
    ]
    for i, t in enumerate(thresholds):
        g = (F.col(prediction) == 1) & (F.col(probability) > F.lit(float(t)))
        aggs.append(F.count_if(g).alias(f"_g{i}"))
        aggs.append(F.count_if(g & (y == 1)).alias(f"_ge{i}"))
    counts = df.groupBy(*group_cols).agg(*aggs)
    rows = F.array(
        *[
            F.struct(
                F.lit(float(t)).alias("threshold"),
                F.col(f"_g{i}").alias("gated"),
                F.col(f"_ge{i}").alias("gated_executed"),
            )
            for i, t in enumerate(thresholds)
        ]
    )
    long = counts.select(*group_cols, "_n", "_pos", "_neg", F.inline(rows))
    gated_negatives = F.col("gated") - F.col("gated_executed")
    return long.select(
        *group_cols,
        "threshold",
        "gated",
        "gated_executed",
        rate("gated_executed", "gated").alias("precision"),
        rate("gated_executed", "_pos").alias("recall"),
        rate(F.col("gated_executed") + F.col("_neg") - gated_negatives, "_n").alias("accuracy"),
    )


def calibration_bins(
    df: DataFrame, group_cols: Sequence[str], label: str = LABEL, probability: str = "p_executed"
) -> DataFrame:
    """Rows, mean probability and observed positive share in ten probability bins."""
    p = F.col(probability)
    b = F.least(F.floor(p * F.lit(10.0)), F.lit(9)).cast("int")
    return (
        df.withColumn("bin", b)
        .groupBy(*group_cols, "bin")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.avg(p).alias("mean_p"),
            F.avg(F.col(label).cast("double")).alias("executed_share"),
        )
    )


def binned_auc(
    df: DataFrame,
    group_col: str,
    groups: Sequence[str],
    label: str = LABEL,
    score: str = "p_executed",
    num_bins: int = 1000,
) -> list[tuple[str, float | None]]:
    """Area under ROC from at most ``num_bins`` score thresholds, per group value.

    Uses MLlib's evaluator, which sorts scores in a distributed job and down-samples
    the curve to ``num_bins`` points. One evaluation per listed group; a group
    lacking a class gives None.
    """
    from pyspark.ml.evaluation import BinaryClassificationEvaluator

    evaluator = BinaryClassificationEvaluator(
        rawPredictionCol=score, labelCol="_label", metricName="areaUnderROC", numBins=num_bins
    )
    rows = df.select(group_col, F.col(score).cast("double").alias(score), F.col(label).cast("double").alias("_label"))
    out: list[tuple[str, float | None]] = []
    for g in groups:
        part = rows.filter(F.col(group_col) == g)
        classes = part.agg(F.count_if(F.col("_label") == 1).alias("p"), F.count_if(F.col("_label") == 0).alias("n")).first()
        if not classes["p"] or not classes["n"]:
            out.append((g, None))
        else:
            out.append((g, float(evaluator.evaluate(part))))
    return out
