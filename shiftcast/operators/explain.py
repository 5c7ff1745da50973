"""How far each feature moved a forest's score, following every row through every tree."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


@dataclass(frozen=True)
class ForestNodes:
    """Nodes of all trees of a forest in one list; a leaf has feature -1 and is its own child."""

    roots: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    right: np.ndarray
    share: np.ndarray

    def credits(self, rows: np.ndarray) -> tuple[float, np.ndarray]:
        """The forest's share of label 1 before any split, and what each feature's splits add for each row."""
        at = np.tile(self.roots, (len(rows), 1))
        credits = np.zeros(rows.shape)
        each = np.arange(len(rows))[:, None]
        while (self.feature[at] >= 0).any():
            feature = self.feature[at]
            goes_left = rows[each, feature] <= self.threshold[at]
            child = np.where(goes_left, self.left[at], self.right[at])
            step = self.share[child] - self.share[at]
            for f in range(rows.shape[1]):
                credits[:, f] += np.where(feature == f, step, 0.0).sum(axis=1)
            at = child
        return float(self.share[self.roots].mean()), credits / len(self.roots)


def forest_nodes(spark: SparkSession, saved_model: str) -> ForestNodes:
    """Read a saved random forest's nodes.

    They are few whatever the data: at most trees * 2^(depth + 1).
    """
    node = F.col("nodeData")
    nodes = spark.read.parquet(f"{saved_model}/data").select(
        "treeID", node.id.alias("id"), node.leftChild.alias("left"), node.rightChild.alias("right"),
        node.split.featureIndex.alias("feature"), F.get(node.split.leftCategoriesOrThreshold, F.lit(0)).alias("threshold"),
        (node.impurityStats[1] / (node.impurityStats[0] + node.impurityStats[1])).alias("share"),
    ).toPandas().sort_values(["treeID", "id"], ignore_index=True)
    roots = np.flatnonzero(nodes["id"] == 0)
    start = np.repeat(roots, np.diff(np.append(roots, len(nodes))))
    leaf = nodes["left"].to_numpy() < 0
    own = np.arange(len(nodes))
    return ForestNodes(
        roots, np.where(leaf, -1, nodes["feature"]), nodes["threshold"].fillna(0.0).to_numpy(),
        np.where(leaf, own, start + nodes["left"]), np.where(leaf, own, start + nodes["right"]), nodes["share"].to_numpy(),
    )


def with_credits(rows: DataFrame, forests: Mapping[str, ForestNodes], features: Sequence[str], names: Sequence[str]) -> DataFrame:
    """Add ``base`` and one column of ``names`` for each feature: its part in the score of the row's network."""
    shared = rows.sparkSession.sparkContext.broadcast(dict(forests))

    @F.pandas_udf(", ".join(f"{c} double" for c in ("base", *names)))
    def explain(network: pd.Series, *columns: pd.Series) -> pd.DataFrame:
        values = np.column_stack([c.to_numpy(dtype=np.float64) for c in columns])
        out = np.zeros((len(values), 1 + len(columns)))
        for net, places in network.groupby(network).indices.items():
            out[places, 0], out[places, 1:] = shared.value[net].credits(values[places])
        return pd.DataFrame(out, columns=["base", *names])

    explained = rows.withColumn("_credits", explain("network", *[F.col(f).cast("double") for f in features]))
    return explained.select(*rows.columns, "_credits.*")
