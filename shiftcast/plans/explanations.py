"""Why a recommendation got its score."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shiftcast.functions.columns import move_value
from shiftcast.operators.explain import forest_nodes, with_credits
from shiftcast.plans.ingest import FeedPaths
from shiftcast.plans.scoring import scored_daily_for
from shiftcast.plans.training import TrainedNetworks, train_networks
from shiftcast.session import scratch_path

#: Name of each feature's part in the score.
CREDITS = {"DaystoSalvage": "by_days", "Distance": "by_distance", "Value_of_move": "by_value"}


def explain_scores(scored: DataFrame, trained: TrainedNetworks) -> DataFrame:
    """Add each feature's part in ``p_executed`` and ``main_feature``, the one that moved the score most."""
    spark = scored.sparkSession
    folder = scratch_path(spark, "forest-nodes")
    forests = {}
    for net, model in trained.models.items():
        model.save(f"{folder}/{net}")
        forests[net] = forest_nodes(spark, f"{folder}/{net}")
    parts = [CREDITS[f] for f in trained.settings.features]
    explained = with_credits(scored, forests, trained.settings.features, parts)
    largest = F.greatest(*[F.abs(c) for c in parts])
    named = [F.when(F.abs(part) == largest, F.lit(f)) for f, part in zip(trained.settings.features, parts, strict=True)]
    return explained.withColumn("main_feature", reduce(lambda a, b: F.coalesce(a, b), named))


def explained_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every scored recommendation with what each feature added to or took from its network's starting value."""
    trained = train_networks(spark, FeedPaths.in_folder(sf_dir).history)
    scored = scored_daily_for(spark, sf_dir).withColumn("Value_of_move", move_value())
    scored = scored.select("rec_id", "network", *trained.settings.features, "p_executed")
    explained = explain_scores(scored, trained)
    return explained.select("rec_id", "network", "p_executed", "base", *CREDITS.values(), "main_feature")
