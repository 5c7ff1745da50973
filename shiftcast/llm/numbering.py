"""Consecutive numbers for tables of any size."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def number_rows(rows: DataFrame, groups: list[str], order: list[str], name: str, n_rows: int) -> DataFrame:
    """Number the rows of each group from 0 without gaps, in column ``name``.

    A group is dealt into about sqrt(n_rows) blocks by a hash of ``order``, so that even one
    group with all rows is numbered by many tasks: rows are counted per block, and each block
    starts where the blocks before it end. ``order`` must tell rows apart for numbers that do
    not change between runs. ``rows`` is read twice and should be a stored table.
    """
    blocks = max(1, math.isqrt(n_rows))
    dealt = rows.withColumn("_block", F.pmod(F.xxhash64(*order), F.lit(blocks)))
    before = Window.partitionBy(*groups).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        dealt.groupBy(*groups, "_block")
        .agg(F.count("*").alias("_n"))
        .withColumn("_start", F.coalesce(F.sum("_n").over(before), F.lit(0)))
        .drop("_n")
    )
    within = Window.partitionBy(*groups, "_block").orderBy(*order)
    return (
        dealt.join(starts, [*groups, "_block"])
        .withColumn(name, F.col("_start") + F.row_number().over(within) - 1)
        .drop("_block", "_start")
    )


def number_sorted(values: DataFrame, column: str, name: str) -> DataFrame:
    """The different values of ``column`` with their place in sorted order, from 0, in column ``name``.

    Values are dealt into ranges that are sorted side by side; only one row for each range is ever
    in one task.
    """
    ranges = values.select(column).distinct().repartitionByRange(column).withColumn("_range", F.spark_partition_id()).checkpoint()
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    starts = ranges.groupBy("_range").agg(F.count("*").alias("_n")).withColumn("_start", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    within = Window.partitionBy("_range").orderBy(column)
    return ranges.join(starts, "_range").select(column, (F.col("_start") + F.row_number().over(within) - 1).alias(name))
