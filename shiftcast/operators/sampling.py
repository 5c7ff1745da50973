"""Reproducible train/test split and class rebalancing.

The split and the number of copies of each positive row are drawn from a hash of
the recommendation id, not from a partition-dependent random stream, so the same
history always gives the same training set. Copies of a repeated load share their
id and therefore their half and copy count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shiftcast.config import KEY, LABEL, ModelSettings
from shiftcast.functions.columns import unit_hash

TRAIN = "train"
TEST = "test"


class EmptyClassError(ValueError):
    """A network's training half lacks one of the two outcomes."""


def with_half(df: DataFrame, settings: ModelSettings) -> DataFrame:
    """Add ``half``: 'train' when the split draw is below the split fraction, else 'test'."""
    draw = unit_hash(settings.split_salt, KEY)
    return df.withColumn("half", F.when(draw < F.lit(settings.split_fraction), F.lit(TRAIN)).otherwise(F.lit(TEST)))


def class_ratios(split: DataFrame, settings: ModelSettings) -> DataFrame:
    """Per network: training-half counts n0, n1, test rows and f = (n0 / n1) / divisor.

    One row per network, so the table is bounded by the number of networks.
    """
    is_train = F.col("half") == TRAIN
    counts = split.groupBy("network").agg(
        F.count_if(is_train).alias("train_rows"),
        F.count_if(~is_train).alias("test_rows"),
        F.count_if(is_train & (F.col(LABEL) == 0)).alias("n0"),
        F.count_if(is_train & (F.col(LABEL) == 1)).alias("n1"),
    )
    ratio = F.try_divide(F.col("n0").cast("double"), F.col("n1").cast("double")) / F.lit(settings.ratio_divisor)
    return counts.withColumn("ratio_f", ratio)


def check_classes(ratios_rows: list, networks: tuple[str, ...]) -> None:
    """Fail naming every network whose training half lacks a class."""
    seen = {r["network"]: r for r in ratios_rows}
    bad = []
    for net in networks:
        row = seen.get(net)
        if row is None or not row["n0"] or not row["n1"]:
            n0 = row["n0"] if row else 0
            n1 = row["n1"] if row else 0
            bad.append(f"{net} (n0={n0}, n1={n1})")
    if bad:
        raise EmptyClassError("training half has an empty class for network(s): " + ", ".join(bad))


def with_copies(split: DataFrame, ratios: DataFrame, settings: ModelSettings) -> DataFrame:
    """Add ``copies``: how often a row enters the rebalanced training set.

    0 in the test half, 1 for a label-0 training row, and for a label-1 training
    row floor(f) plus one more when the resample draw is below the fractional part
    of f. ``ratios`` has one row per network.
    """
    f = F.col("ratio_f")
    whole = F.floor(f)
    extra = F.when(unit_hash(settings.resample_salt, KEY) < (f - whole), F.lit(1)).otherwise(F.lit(0))
    n_copies = (
        F.when(F.col("half") != TRAIN, F.lit(0))
        .when(F.col(LABEL) == 0, F.lit(1))
        .otherwise(whole.cast("int") + extra)
    )
    # The ratio table holds one row per network, a bound fixed by configuration.
    joined = split.join(F.broadcast(ratios.select("network", "ratio_f")), "network", "left")
    return joined.withColumn("copies", n_copies.cast("int")).drop("ratio_f")


def expand_copies(df: DataFrame) -> DataFrame:
    """Repeat each row ``copies`` times (rows with 0 copies disappear)."""
    return (
        df.filter(F.col("copies") > 0)
        .select("*", F.posexplode(F.array_repeat(F.lit(0), F.col("copies"))).alias("copy", "_unused"))
        .drop("_unused")
    )
