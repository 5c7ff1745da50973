"""As-of join: for each row, the latest row of another table from before its time."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DAY_MICROS = 86_400_000_000


def latest_before(
    left: DataFrame, right: DataFrame, on: Sequence[str], left_time: str, right_time: str, span_days: int = 30
) -> DataFrame:
    """Every left row once, with the latest right row of equal ``on`` strictly before its time.

    Adds ``found`` (a struct of that right row, null without one), ``earlier`` and ``later``: how many
    right rows lie before the left row's time, and at or after it. A left row without a time has null
    in all three; a null in ``on`` matches nothing. Of right rows with equal times the one with the
    larger values counts as later.

    Rows of both tables are sorted together instead of being paired. A key's rows are sorted in
    spans of ``span_days``, and what the spans before hold is carried over from one row for each
    span, so that a key with very many rows is spread over several tasks.
    """
    known = reduce(and_, (F.col(c).isNotNull() for c in (*on, right_time)))
    offered = right.filter(known).select(*on, F.col(right_time).alias("_at"), F.struct(*right.columns).alias("_found"))
    asked = left.select(*on, F.col(left_time).alias("_at"), F.struct(*left.columns).alias("_row"))
    span = F.floor(F.unix_micros("_at") / F.lit(span_days * DAY_MICROS))
    events = asked.unionByName(offered, allowMissingColumns=True).withColumn("_span", span)

    so_far = (
        Window.partitionBy(*on, "_span").orderBy("_at", F.col("_row").isNull(), "_found")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    rows = events.select(
        *on, "_span", "_at", "_row",
        F.last("_found", ignorenulls=True).over(so_far).alias("_near"),
        F.count("_found").over(so_far).alias("_near_rows"),
    ).filter(F.col("_row").isNotNull())

    key = Window.partitionBy(*on)
    before = key.orderBy("_span").rowsBetween(Window.unboundedPreceding, -1)
    spans = (
        events.groupBy(*on, "_span")
        .agg(
            F.max(F.when(F.col("_found").isNotNull(), F.struct("_at", "_found"))).alias("_last"),
            F.count("_found").alias("_rows"),
        )
        .select(
            *on, "_span",
            F.last("_last._found", ignorenulls=True).over(before).alias("_far"),
            F.sum("_rows").over(before).alias("_far_rows"),
            F.sum("_rows").over(key).alias("_all_rows"),
        )
    )
    timed = F.col("_at").isNotNull()
    earlier = F.col("_near_rows") + F.coalesce("_far_rows", F.lit(0))
    return rows.join(spans, [*on, "_span"], "left").select(
        "_row.*",
        F.when(timed, F.coalesce("_near", "_far")).alias("found"),
        F.when(timed, earlier).alias("earlier"),
        F.when(timed, F.coalesce("_all_rows", F.lit(0)) - earlier).alias("later"),
    )
