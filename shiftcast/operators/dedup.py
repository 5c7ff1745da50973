"""Collapse repeated deliveries to one row per key.

Both operators are plain grouped aggregates: Spark combines rows of a key on the
map side before the shuffle, so a key delivered many times (even a third of the
table) never lands whole in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _pick(df: DataFrame, keys: Sequence[str], order: str, fn, count_as: str | None) -> DataFrame:
    rest = [c for c in df.columns if c not in keys and c != order]
    aggs = [fn(F.struct(F.col(order), *[F.col(c) for c in rest])).alias("_row")]
    if count_as:
        aggs.append(F.count(F.lit(1)).alias(count_as))
    picked = df.groupBy(*keys).agg(*aggs)
    out = picked.select(*keys, *[F.col(f"_row.{c}").alias(c) for c in [order, *rest]], *([count_as] if count_as else []))
    return out.select(*df.columns, *([count_as] if count_as else []))


def first_arrival(df: DataFrame, keys: Sequence[str] = ("rec_id",), order: str = "loaded_at", count_as: str | None = None) -> DataFrame:
    """The row with the smallest ``order`` per key (ties broken by the remaining columns)."""
    return _pick(df, list(keys), order, F.min, count_as)


def latest(df: DataFrame, keys: Sequence[str], order: str, count_as: str | None = None) -> DataFrame:
    """The row with the largest ``order`` per key, optionally with the row count of the key."""
    return _pick(df, list(keys), order, F.max, count_as)
