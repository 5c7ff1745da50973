"""Column expressions that clean and derive the feed's fields.

All of them are built-in Spark SQL expressions, so they stay inside whole-stage
code generation and behave the same whether ANSI mode is on or off.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnLike = Column | str


def _col(c: ColumnLike) -> Column:
    return F.col(c) if isinstance(c, str) else c


def normalized_text(c: ColumnLike) -> Column:
    """Trim surrounding white space (spaces, tabs) and lower-case."""
    return F.lower(F.regexp_replace(_col(c), r"^\s+|\s+$", ""))


def normalized_network(c: ColumnLike = "network") -> Column:
    return normalized_text(c)


def is_modelled(network: ColumnLike, networks: Iterable[str]) -> Column:
    """True when an already-normalised network has a model; never null."""
    return F.coalesce(_col(network).isin(list(networks)), F.lit(False))


def text_date(c: ColumnLike) -> Column:
    """A date from text that starts with ``YYYY-MM-DD``.

    Anything after a following space (a time of day) is ignored. Other layouts,
    such as ``YYYY/MM/DD`` or ``MM/DD/YYYY``, and impossible days give null.
    """
    leading = F.regexp_extract(_col(c), r"^(\d{4}-\d{2}-\d{2})( |$)", 1)
    return F.when(leading != "", leading.try_cast("date"))


def label_value(c: ColumnLike = "IsExecuted") -> Column:
    """The outcome as 0 or 1; text such as ``'1.0'`` counts, anything else is null."""
    number = _col(c).try_cast("double")
    return F.when(number == 0.0, F.lit(0)).when(number == 1.0, F.lit(1)).cast("int")


def move_value(qty: ColumnLike = "QtyMovedInPUM", value: ColumnLike = "MovedValue") -> Column:
    """Value of the move: quantity times value per planning unit."""
    return _col(qty).cast("double") * _col(value).cast("double")


def lead_days(dispatch: ColumnLike, report: ColumnLike) -> Column:
    """Signed days from the report day to the dispatch day; null if either is null."""
    return F.datediff(_col(dispatch), _col(report))


def is_number(c: ColumnLike) -> Column:
    """Non-null and, for floating point, not NaN."""
    col = _col(c)
    return col.isNotNull() & ~F.isnan(col.cast("double"))


def unit_hash(salt: str, key: ColumnLike) -> Column:
    """A uniform draw in [0, 1) fixed by ``salt`` and the key.

    The first 8 hex digits of md5(salt followed by the key in decimal), divided by
    2^32. The same key always draws the same number, on any partitioning.
    """
    digest = F.md5(F.concat(F.lit(salt), _col(key).cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint") / F.lit(4294967296.0)


def gated(prediction: ColumnLike, probability: ColumnLike, threshold: float) -> Column:
    """1 when the prediction is 1 and its probability is strictly above the threshold."""
    return F.when(
        (_col(prediction) == 1.0) & (_col(probability) > F.lit(threshold)), F.lit(1)
    ).otherwise(F.lit(0))


def positive_prediction(probability: ColumnLike) -> Column:
    """1.0 when the probability of execution is above one half, else 0.0."""
    return F.when(_col(probability) > 0.5, F.lit(1.0)).otherwise(F.lit(0.0))


def material_key(c: ColumnLike = "MaterialID_batchoutput") -> Column:
    """Material id without leading zeros, so padded and unpadded ids match."""
    return F.regexp_replace(_col(c), r"^0+", "")


def day_start_seconds(day: ColumnLike) -> Column:
    """Seconds since the epoch at midnight UTC starting ``day``."""
    return F.unix_date(_col(day)).cast("long") * F.lit(86400)


def seconds_after_day_start(ts: ColumnLike, day: ColumnLike) -> Column:
    """Seconds from midnight UTC of ``day`` to ``ts``, independent of the session time zone."""
    return F.unix_micros(_col(ts)) / F.lit(1e6) - day_start_seconds(day)


def month_start(day: ColumnLike) -> Column:
    return F.trunc(_col(day), "month")


def rate(numerator: ColumnLike, denominator: ColumnLike) -> Column:
    """numerator / denominator as a double, null when the denominator is 0 or null."""
    return F.try_divide(_col(numerator).cast("double"), _col(denominator).cast("double"))
