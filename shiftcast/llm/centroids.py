"""Centroid clustering of vectors in whole numbers, so that every run and every cluster size gives the same result."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shiftcast.session import scratch_path, shared_dir, table_path

#: Components are kept within this range, so that squared distances fit 64 bits.
MOST = 1 << 27
FARTHEST = np.iinfo(np.int64).max
ASSIGNED_SCHEMA = "vec_id {id}, cluster int, distance long"


@dataclass(frozen=True)
class Centroids:
    """Centroids (one in each row, numbered from 0) in order of their components' sum, with their deviations."""

    values: np.ndarray
    number: np.ndarray
    sums: np.ndarray
    deviations: np.ndarray

    @classmethod
    def of(cls, centroids: list[list[int]]) -> "Centroids":
        values = np.array(centroids, np.int64)
        order = np.argsort(values.sum(axis=1), kind="stable")
        return cls(values[order], order, values.sum(axis=1)[order], deviations(values)[order])

    def nearest(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Number of the nearest centroid of each row (the smallest of equally near ones) and its squared distance.

        Each vector looks at centroids from its own mean outwards. Means that differ by m are at least
        dimensions * m^2 apart, which ends the search once it exceeds the best distance; adding the squared
        difference of deviations rules out single centroids. The others are compared exactly.
        """
        count, dimensions = self.values.shape
        sums, spread = vectors.sum(axis=1), deviations(vectors)
        best = np.full(len(vectors), FARTHEST)
        label = np.full(len(vectors), count)
        above = np.searchsorted(self.sums, sums)
        below = above - 1
        open_rows = np.arange(len(vectors))
        while len(open_rows):
            low, high = below[open_rows], above[open_rows]
            to_low = np.where(low >= 0, sums[open_rows] - self.sums[low], np.inf)
            to_high = np.where(high < count, self.sums[np.minimum(high, count - 1)] - sums[open_rows], np.inf)
            down = to_low <= to_high
            apart = np.where(down, to_low, to_high) ** 2 / dimensions
            near = _may_be_within(apart, best[open_rows]) & np.isfinite(apart)
            open_rows, down, apart = open_rows[near], down[near], apart[near]
            centroid = np.where(down, below[open_rows], above[open_rows])
            below[open_rows] -= down
            above[open_rows] += ~down
            bound = apart + (spread[open_rows] - self.deviations[centroid]) ** 2
            near = _may_be_within(bound, best[open_rows])
            rows, centroid = open_rows[near], centroid[near]
            distance = ((vectors[rows] - self.values[centroid]) ** 2).sum(axis=1)
            number = self.number[centroid]
            closer = (distance < best[rows]) | (distance == best[rows]) & (number < label[rows])
            best[rows[closer]], label[rows[closer]] = distance[closer], number[closer]
        return label, best


def deviations(vectors: np.ndarray) -> np.ndarray:
    """Length of what is left of each row once its mean is taken off every component."""
    return np.linalg.norm(vectors - vectors.mean(axis=1, keepdims=True), axis=1)


def _may_be_within(bound: np.ndarray, best: np.ndarray) -> np.ndarray:
    """Whether a bound in floating point may be at most ``best``, rounding errors allowed for."""
    return bound * (1 - 1e-9) - 1 <= best


def _matrix(batch: pa.RecordBatch, dimensions: int) -> np.ndarray:
    return batch.column("components").flatten().to_numpy(zero_copy_only=False).astype(np.int64).reshape(-1, dimensions)


def whole_vectors(rows: DataFrame, dimensions: int, scale: int) -> DataFrame:
    """``vec_id`` and ``components``: floor(scale * x) of every vector with this many finite components."""
    x = F.col("embedding")
    finite = F.forall(x, lambda v: F.coalesce(F.abs(v.cast("double")) < float("inf"), F.lit(False)))
    scaled = F.transform(x, lambda v: F.greatest(F.lit(-MOST), F.least(F.lit(MOST), F.floor(v.cast("double") * scale))).cast("int"))
    return rows.filter((F.size(x) == dimensions) & finite).select("vec_id", scaled.alias("components"))


def mean_vectors(vectors: DataFrame, centroids: list[list[int]], dimensions: int) -> list[list[int]]:
    """Each centroid's members' mean, rounded down; a centroid without members stays."""

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        search = Centroids.of(centroids)
        rows = np.zeros(len(centroids), np.int64)
        sums = np.zeros((len(centroids), dimensions), np.int64)
        for batch in batches:
            matrix = _matrix(batch, dimensions)
            label, _ = search.nearest(matrix)
            rows += np.bincount(label, minlength=len(centroids))
            for c in np.unique(label):
                sums[c] += matrix[label == c].sum(axis=0)
        found = np.flatnonzero(rows)
        yield pa.RecordBatch.from_pydict(
            {"cluster": pa.array(found, pa.int32()), "n": pa.array(rows[found]), "sums": pa.array(sums[found].tolist(), pa.list_(pa.int64()))}
        )

    partial = vectors.select("components").mapInArrow(add_up, "cluster int, n long, sums array<long>")
    whole = F.lit(0).cast("decimal(38,0)")
    totals = partial.select("cluster", "n", F.posexplode("sums").alias("place", "part")).groupBy("cluster", "place").agg(
        F.sum("n").alias("n"), F.sum(F.col("part") + whole).alias("total")
    )
    # One number for each centroid and component, whatever the table's size.
    moved = [list(c) for c in centroids]
    for r in totals.collect():
        moved[r.cluster][r.place] = int(r.total) // r.n
    return moved


def assigned(vectors: DataFrame, centroids: list[list[int]], dimensions: int) -> DataFrame:
    """Each vector's cluster and squared distance."""

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        search = Centroids.of(centroids)
        for batch in batches:
            label, distance = search.nearest(_matrix(batch, dimensions))
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id"), pa.array(label, pa.int32()), pa.array(distance)], ["vec_id", "cluster", "distance"]
            )

    id_type = vectors.schema["vec_id"].dataType.simpleString()
    return vectors.mapInArrow(assign, ASSIGNED_SCHEMA.format(id=id_type))


def cluster(rows: DataFrame, clusters: int = 16, rounds: int = 3, dimensions: int = 64, scale: int = 64, seed: str = "1:") -> DataFrame:
    """Cluster the vectors of ``rows`` (vec_id, embedding) around ``clusters`` centroids.

    Vectors of another length or with a null, NaN or infinite component are left out. The first centroids
    are the vectors whose ids have the smallest hashes. After ``rounds`` of moving them every vector is
    assigned once more. Returns vec_id, cluster, distance (squared), cluster_inertia, inertia and
    centroid_sha256 (of the final centroid's components). Rows with equal ids stay separate rows; a null
    id hashes as an empty one. No usable vector gives no row, and fewer vectors than ``clusters`` give as
    many clusters as there are vectors.
    """
    spark = rows.sparkSession
    shared_dir(spark)
    path = scratch_path(spark, "whole-vectors")
    whole_vectors(rows, dimensions, scale).write.parquet(path)
    vectors = spark.read.parquet(path)
    order = F.sha2(F.concat(F.lit(seed), F.coalesce(F.col("vec_id").cast("string"), F.lit(""))), 256)
    centroids = [list(r.components) for r in vectors.orderBy(order, "components").limit(clusters).collect()]
    for _ in range(rounds if centroids else 0):
        centroids = mean_vectors(vectors, centroids, dimensions)

    path = scratch_path(spark, "assigned-vectors")
    if centroids:
        assigned(vectors, centroids, dimensions).write.parquet(path)
    else:
        vectors.selectExpr("vec_id", "0 AS cluster", "0L AS distance").write.parquet(path)
    found = spark.read.parquet(path)
    sums = {r.cluster: int(r.total) for r in found.groupBy("cluster").agg(F.sum(F.col("distance").cast("decimal(38,0)")).alias("total")).collect()}
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids]
    about = spark.createDataFrame(
        [(c, total, sum(sums.values()), digests[c]) for c, total in sums.items()],
        "cluster int, cluster_inertia long, inertia long, centroid_sha256 string",
    )
    return found.join(F.broadcast(about), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")


def vector_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """All embeddings in 16 clusters."""
    return cluster(spark.read.parquet(table_path(folder, "embeddings")))
