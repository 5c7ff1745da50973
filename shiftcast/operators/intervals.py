"""Interval join: pairs of rows whose ranges of days overlap."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _bucket(day: str | Column, width: int) -> Column:
    return F.floor(F.unix_date(day) / F.lit(width))


def overlapping(left: DataFrame, right: DataFrame, on: Sequence[str], first: str, last: str, width: int = 7) -> DataFrame:
    """Pairs of a left and a right row with equal ``on`` whose days ``first`` to ``last`` share at least one.

    The right row's other columns come out with the prefix ``other_``. Rows meet in buckets of
    ``width`` days instead of all with all, and a pair comes from the bucket in which its
    overlap begins, so each is given once. Rows with a null day or key, or that end before they
    start, overlap with nothing.
    """
    ordered = F.col(first) <= F.col(last)
    spread = F.explode(F.sequence(_bucket(first, width), _bucket(last, width)))
    ours = left.filter(ordered).withColumn("_bucket", spread)
    theirs = right.filter(ordered).withColumn("_bucket", spread)
    theirs = theirs.select(*on, "_bucket", *[F.col(c).alias(f"other_{c}") for c in right.columns if c not in on])
    begins = F.greatest(first, f"other_{first}")
    return (
        ours.join(theirs, [*on, "_bucket"])
        .filter((begins <= F.least(last, f"other_{last}")) & (F.col("_bucket") == _bucket(begins, width)))
        .drop("_bucket")
    )
