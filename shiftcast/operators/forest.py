"""Per-network tree ensembles: fit, score and persist.

Each network gets its own MLlib model. Fits are distributed MLlib jobs; the
networks are fitted from a small thread pool so their jobs share the cluster
instead of running one after another. Scoring is a JVM-side ``transform`` per
network, unioned into one frame, with no Python on the row path. Of many rows that
take the same way through every tree, only one is sent through them.
"""

from __future__ import annotations

import math
import re
from collections.abc import Callable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import reduce
from operator import or_

from pyspark.ml import PipelineModel
from pyspark.ml.classification import GBTClassifier, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shiftcast.config import KEY, LABEL, ModelSettings
from shiftcast.functions.columns import gated, positive_prediction
from shiftcast.operators.sampling import expand_copies
from shiftcast.session import shared_dir
from shiftcast.sources.sinks import filesystem

FEATURES_VEC = "_features"
WEIGHT = "_weight"
#: Combinations of intervals that may be looked up; a forest over three features has at most 32^3.
MOST_COMBINATIONS = 1 << 20
LOOKUP_TASKS = 8
#: Networks whose alike rows are scored at the same time.
NETWORKS_AT_ONCE = 4


def assemble(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Pack the feature columns into one vector; rows must already be validated.

    The columns themselves keep their types.
    """
    assembler = VectorAssembler(inputCols=list(features), outputCol=FEATURES_VEC, handleInvalid="error")
    return assembler.transform(df)


def training_frame(rows: DataFrame, settings: ModelSettings, partitions: int, expected: int = 0) -> DataFrame:
    """Expanded training rows of one network, laid out the same way on every run.

    Hash partitioning on the id and a sort inside each partition fix what the
    bootstrap sampler sees, so the forest is repeatable for a given partition count.
    A table with many ``expected`` rows is sorted by its features first: neighbours then
    fall into the same tree nodes, whose statistics are still in the processor's cache.
    """
    first = settings.features if expected > settings.most_rows_sorted_by_id else ()
    laid_out = rows.repartition(partitions, KEY).sortWithinPartitions(*first, KEY, "copy")
    weight = [WEIGHT] if WEIGHT in rows.columns else []
    return assemble(laid_out, settings.features).select(FEATURES_VEC, F.col(LABEL).cast("double").alias(LABEL), *weight)


def times_counted(rows: DataFrame) -> Column:
    """How often each training row counts: its ``copies``, or once if it was repeated already."""
    return F.lit(1) if "copy" in rows.columns or "copies" not in rows.columns else F.col("copies")


def typical_values(rows: DataFrame, settings: ModelSettings) -> dict[str, dict[str, list[float]]]:
    """Per network and feature, ascending values with about equally many rows near each.

    They are quantiles of all rows' values, rounded to 13 binary digits so that few are counted.
    """
    values = F.array(*[F.col(f).cast("double") for f in settings.features])
    each = rows.select("network", times_counted(rows).alias("times"), F.posexplode(values).alias("feature", "value")).filter("times > 0")
    step = F.pow(F.lit(2.0), F.floor(F.log2(F.abs("value"))) - 12)
    rounded = F.coalesce(F.floor(F.col("value") / step) * step, F.lit(0.0))
    counts = each.groupBy("network", "feature", rounded.alias("value")).agg(F.sum("times").alias("count"))
    shares = [i / (settings.values_per_feature - 1) for i in range(settings.values_per_feature)]
    found: dict[str, dict[str, list[float]]] = {}
    for r in counts.groupBy("network", "feature").agg(F.percentile("value", shares, F.col("count")).alias("typical")).collect():
        found.setdefault(r["network"], {})[settings.features[r["feature"]]] = sorted(set(r["typical"]))
    return found


def interval(value: Column, bounds: Sequence[float], first: int = 0) -> Column:
    """How many of the ascending ``bounds`` lie below ``value``, found by halving them."""
    if not bounds:
        return F.lit(first)
    middle = len(bounds) // 2
    above = interval(value, bounds[middle + 1 :], first + middle + 1)
    return F.when(value > F.lit(bounds[middle]), above).otherwise(interval(value, bounds[:middle], first))


def nearest(value: Column, typical: Sequence[float]) -> Column:
    """The typical value nearest to ``value``, the lower one in the middle between two.

    Trees fitted on typical values split in the middle between two of them, so every row goes the
    same way through a tree as its typical values do.
    """
    middles = [(low + high) / 2 for low, high in zip(typical, typical[1:])]
    return F.get(F.array(*[F.lit(float(v)) for v in typical]), interval(value.cast("double"), middles))


def counted_rows(rows: DataFrame, settings: ModelSettings, typical: Mapping[str, Sequence[float]], expected: int) -> DataFrame:
    """One network's training rows as groups with the same label and typical values, weighted by their size.

    Every row counts in full, but there are only so many groups, however many rows. Large groups are
    divided, so that a tree's bootstrap draws groups of about equal size.
    """
    like = rows.select(*[nearest(F.col(f), typical[f]).alias(f) for f in settings.features], LABEL, times_counted(rows).alias("times"))
    most = max(1, expected // settings.least_groups_drawn)
    parts = F.ceil(F.col("count") / F.lit(most))
    groups = like.filter("times > 0").groupBy(*settings.features, LABEL).agg(F.sum("times").alias("count")).withColumn(WEIGHT, F.col("count") / parts)
    return groups.select(
        F.xxhash64(*settings.features, LABEL).alias(KEY), *settings.features, LABEL, WEIGHT, F.explode(F.sequence(F.lit(1), parts)).alias("copy")
    )


def forest_estimator(settings: ModelSettings, num_trees: int | None = None, max_depth: int | None = None):
    """A random forest that finds each row's nodes anew on every level.

    Kept node ids take nearly as much memory as the rows themselves, and more than double what each
    task reads for a level.
    """
    return RandomForestClassifier(
        featuresCol=FEATURES_VEC,
        labelCol=LABEL,
        numTrees=num_trees or settings.num_trees,
        maxDepth=max_depth or settings.max_depth,
        seed=settings.seed,
        maxMemoryInMB=settings.max_memory_mb,
        cacheNodeIds=False,
    )


def train_partitions(settings: ModelSettings, rows: int) -> int:
    """Partitions for a network's training rows: fixed by the row count, whatever the cluster."""
    return settings.train_partitions or max(settings.least_train_partitions, -(-rows // settings.rows_per_train_partition))


def fit_per_network(
    rebalanced: DataFrame,
    settings: ModelSettings,
    make_estimator: Callable[[], object] | None = None,
    networks: Sequence[str] | None = None,
    rows_per_network: Mapping[str, int] | None = None,
) -> dict[str, object]:
    """Fit one model per network on its rebalanced training rows, as :func:`fit_each` does."""
    make = make_estimator or (lambda: forest_estimator(settings))
    return fit_each(rebalanced, settings, [make], networks, rows_per_network)[0]


def fit_each(
    rebalanced: DataFrame,
    settings: ModelSettings,
    estimators: Sequence[Callable[[], object]],
    networks: Sequence[str] | None = None,
    rows_per_network: Mapping[str, int] | None = None,
) -> list[dict[str, object]]:
    """For each estimator, one model per network, all fitted on the same training rows.

    ``rebalanced`` holds every network, either with each row's ``copies`` or with the
    copies written out; it should be persisted by the caller since each network filters
    it. Networks are fitted concurrently. ``rows_per_network`` (expected training rows)
    sizes each network's partitioning, and tells which networks are so large that their
    like rows are counted before the fits.
    """
    nets = list(networks or settings.networks)
    sizes = rows_per_network or {}
    large = [net for net in nets if sizes.get(net, 0) > settings.most_rows_sorted_by_id]
    typical = typical_values(rebalanced.filter(F.col("network").isin(large)), settings) if large else {}

    def fit(net: str) -> list:
        rows = rebalanced.filter(F.col("network") == net)
        size = sizes.get(net, 0)
        if net not in typical:
            repeated = rows if "copy" in rows.columns else expand_copies(rows)
            frame = training_frame(repeated, settings, train_partitions(settings, size), size)
            return [make().fit(frame) for make in estimators]
        counted = counted_rows(rows, settings, typical[net], size).repartition(settings.least_train_partitions).persist()
        try:
            frame = training_frame(counted, settings, train_partitions(settings, counted.count()), size)
            return [make().setWeightCol(WEIGHT).fit(frame) for make in estimators]
        finally:
            counted.unpersist()

    with ThreadPoolExecutor(max_workers=max(1, len(nets))) as pool:
        fitted = list(pool.map(fit, nets))
    return [dict(zip(nets, models)) for models in zip(*fitted)]


def split_bounds(model) -> dict[int, list[float]]:
    """Per feature index, the ascending values at which any tree of the model splits."""
    found: dict[int, set[float]] = {}
    for feature, bound in set(re.findall(r"If \(feature (\d+) <= ([^)]+)\)", model.toDebugString)):
        found.setdefault(int(feature), set()).add(float(bound))
    return {feature: sorted(bounds) for feature, bounds in found.items()}


def transformed(rows: DataFrame, model, features: Sequence[str]) -> DataFrame:
    """The rows with ``p_executed``, each sent through every tree."""
    model = model.copy()
    model.setFeaturesCol(FEATURES_VEC)
    model.setPredictionCol("_argmax")
    model.setRawPredictionCol("_raw")
    model.setProbabilityCol("_prob")
    scored = model.transform(assemble(rows, features))
    return scored.withColumn("p_executed", vector_to_array(F.col("_prob"))[1]).drop(FEATURES_VEC, "_argmax", "_raw", "_prob")


def looked_up(rows: DataFrame, model, features: Sequence[str]) -> DataFrame:
    """The same scores as :func:`transformed`, with one row sent through the trees for all that are alike to them.

    Trees only tell on which side of their bounds a value lies. Rows whose features lie in the same
    intervals between all bounds of the model get the same score, and there are only so many
    combinations of intervals, however many rows. Their scores are stored first: a table that is still
    to be computed takes the whole model along to every task that looks something up in it.
    """
    bounds = split_bounds(model)
    if math.prod(len(b) + 1 for b in bounds.values()) > MOST_COMBINATIONS:
        return transformed(rows, model, features)
    place = F.lit(0)
    for i, name in enumerate(features):
        known = bounds.get(i, [])
        place = place * F.lit(len(known) + 1) + interval(F.col(name).cast("double"), known)
    missing = [F.col(f).isNull() | F.isnan(F.col(f).cast("double")) for f in features]
    error = F.raise_error(F.lit(f"a row to score lacks one of {', '.join(features)}"))
    placed = rows.withColumn("_place", F.when(reduce(or_, missing), error.cast("int")).otherwise(place))
    examples = placed.groupBy("_place").agg(*[F.min(f).alias(f) for f in features])
    # Every task that scores gets the whole model, so few tasks share these few rows.
    examples = examples.repartition(LOOKUP_TASKS)
    shared_dir(rows.sparkSession)
    scores = transformed(examples, model, features).select("_place", "p_executed").checkpoint()
    return placed.join(F.broadcast(scores), "_place", "left").drop("_place")


def score(
    rows: DataFrame,
    models: Mapping[str, object],
    settings: ModelSettings,
    features: Sequence[str] | None = None,
) -> DataFrame:
    """Score rows in place: every input row of a modelled network comes out once.

    Adds ``p_executed`` (probability of label 1), ``prediction`` (1.0 when
    p_executed > 0.5) and ``prediction_gated`` (1 when prediction is 1 and
    p_executed is strictly above the gate). Rows of networks without a model are
    left out. The rows are read more than once, so they should be persisted or stored.
    """
    feats = list(features or settings.features)
    if not models:
        raise ValueError("no models to score with")
    of_models = rows.filter(F.col("network").isin(list(models)))
    sizes = {r["network"]: r["count"] for r in of_models.groupBy("network").count().collect()}

    def scored(net: str) -> DataFrame:
        way = looked_up if sizes.get(net, 0) > settings.most_rows_scored_singly else transformed
        return way(rows.filter(F.col("network") == net), models[net], feats)

    with ThreadPoolExecutor(max_workers=min(len(models), NETWORKS_AT_ONCE)) as pool:
        parts = list(pool.map(scored, models))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.withColumns(
        {
            "prediction": positive_prediction("p_executed"),
            "prediction_gated": gated(positive_prediction("p_executed"), "p_executed", settings.gate),
        }
    )


def max_tree_depth(model) -> int:
    return max(t.depth for t in model.trees)


def save_models(spark: SparkSession, models: Mapping[str, object], features: Sequence[str], path: str) -> None:
    """Save each network's model under ``path/<network>`` as a pipeline with its feature list.

    The saved pipeline is the vector assembler over ``features`` followed by the
    fitted model, so a later run needs nothing but the folder to score.
    """
    for net, model in models.items():
        assembler = VectorAssembler(inputCols=list(features), outputCol=FEATURES_VEC, handleInvalid="error")
        PipelineModel(stages=[assembler, model]).write().overwrite().save(f"{path}/{net}")


class MissingModelError(FileNotFoundError):
    """A network has no saved model."""


def load_models(spark: SparkSession, path: str, networks: Sequence[str]) -> tuple[dict[str, object], list[str]]:
    """Load each network's saved pipeline; fail naming every network without one.

    Returns the fitted models and the feature list their pipelines assemble.
    """
    models: dict[str, object] = {}
    features: list[str] | None = None
    missing = []
    for net in networks:
        fs, folder = filesystem(spark, f"{path}/{net}")
        if not fs.exists(folder):
            missing.append(net)
            continue
        assembler, model = PipelineModel.load(f"{path}/{net}").stages
        names = list(assembler.getInputCols())
        if features is not None and features != names:
            raise ValueError(f"saved models disagree on features: {features} vs {names}")
        features = names
        models[net] = model
    if missing:
        raise MissingModelError("no saved model for network(s): " + ", ".join(missing))
    return models, list(features or [])


def gbt_estimator(settings: ModelSettings, max_iter: int = 50, max_depth: int = 5, step_size: float = 0.1):
    return GBTClassifier(
        featuresCol=FEATURES_VEC,
        labelCol=LABEL,
        maxIter=max_iter,
        maxDepth=max_depth,
        stepSize=step_size,
        seed=settings.seed,
        maxMemoryInMB=settings.max_memory_mb,
        cacheNodeIds=False,
    )
