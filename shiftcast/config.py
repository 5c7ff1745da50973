"""Settings shared by every job: column names, the feature list and the model recipe."""

from __future__ import annotations

from dataclasses import dataclass, replace

# Product networks that have a model.
MODELLED_NETWORKS = ("npw", "frozen", "ambient", "chilled")

# Model inputs, in vector order.
FEATURES = ("DaystoSalvage", "Distance", "Value_of_move")

# Lead time before the move, the optional fourth feature.
LEAD_TIME = "Time_duration_before_move"

LABEL = "IsExecuted"
KEY = "rec_id"


@dataclass(frozen=True)
class ModelSettings:
    """How history is split, rebalanced and fitted, and how scores are gated.

    The split and the resampling draw from a hash of the recommendation id, so the
    same rows land in the same half with the same copy counts whatever the
    partitioning or row order.
    """

    networks: tuple[str, ...] = MODELLED_NETWORKS
    features: tuple[str, ...] = FEATURES
    split_fraction: float = 0.5
    split_salt: str = "split:42:"
    resample_salt: str = "resample:42:"
    ratio_divisor: float = 3.0
    num_trees: int = 70
    max_depth: int = 10
    seed: int = 42
    gate: float = 0.8
    # Partitions a network's training rows are hashed into before fitting. The
    # forest's bootstrap depends on partitioning, so the count is fixed by the data:
    # one partition per ``rows_per_train_partition`` rows, and never fewer than
    # ``least_train_partitions``. ``train_partitions`` overrides the rule.
    train_partitions: int | None = None
    least_train_partitions: int = 4
    rows_per_train_partition: int = 250_000
    # Networks with more training rows than this are fitted on counts of like rows, sorted by
    # features.
    most_rows_sorted_by_id: int = 100_000
    # A tree's bootstrap then draws at least this many groups of about equal size.
    least_groups_drawn: int = 40_000
    # Values per feature that rows are told apart by when they are counted: as many as MLlib has bins.
    values_per_feature: int = 32
    # Of more rows than this in a network, those that are alike to its model are scored once.
    most_rows_scored_singly: int = 50_000
    # Memory MLlib may use per pass to collect split statistics; more memory means
    # more tree nodes per pass over the data and fewer passes.
    max_memory_mb: int = 512

    def with_features(self, *features: str) -> "ModelSettings":
        return replace(self, features=tuple(features))


DEFAULT_SETTINGS = ModelSettings()
