"""Typing and fail-safe validation of recommendation rows.

Every input row is typed once and given a rejection reason (null when usable), so a
single pass yields both the usable rows and the quarantine, and every row is
accounted for exactly once.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shiftcast.config import FEATURES, LABEL, LEAD_TIME
from shiftcast.functions.columns import (
    is_modelled,
    is_number,
    label_value,
    lead_days,
    move_value,
    normalized_network,
    text_date,
)

NO_MODEL = "no_model"
BAD_LABEL = "bad_label"
MISSING_FEATURE = "missing_feature"


def typed_recommendations(raw: DataFrame) -> DataFrame:
    """Type the text columns and derive move value and lead time.

    ``network`` becomes its trimmed lower-case form and the stored value is kept as
    ``network_raw``. ``IsExecuted`` becomes 0, 1 or null.
    """
    typed = raw.withColumns(
        {
            "network_raw": F.col("network"),
            "network": normalized_network("network"),
            "Report_Run_Date": text_date("Report_Run_Date"),
            "DispatchDate": text_date("DispatchDate"),
            LABEL: label_value(LABEL),
        }
    )
    return typed.withColumns(
        {
            "Value_of_move": move_value("QtyMovedInPUM", "MovedValue"),
            LEAD_TIME: lead_days("DispatchDate", "Report_Run_Date"),
        }
    )


def features_present(features: Iterable[str] = FEATURES) -> Column:
    cond = F.lit(True)
    for name in features:
        cond = cond & is_number(name)
    return cond


def history_reason(networks: Iterable[str], features: Iterable[str] = FEATURES) -> Column:
    """Why a typed history row cannot train a model; null when it can."""
    return (
        F.when(~is_modelled("network", networks), F.lit(NO_MODEL))
        .when(F.col(LABEL).isNull(), F.lit(BAD_LABEL))
        .when(~features_present(features), F.lit(MISSING_FEATURE))
    )


def daily_reason(networks: Iterable[str], features: Iterable[str] = FEATURES) -> Column:
    """Why a typed daily row cannot be scored; null when it can. The label may be missing."""
    return F.when(~is_modelled("network", networks), F.lit(NO_MODEL)).when(
        ~features_present(features), F.lit(MISSING_FEATURE)
    )


def checked_history(raw: DataFrame, networks: Iterable[str], features: Iterable[str] = FEATURES) -> DataFrame:
    """Typed history rows, each with ``reason`` (null for a usable row)."""
    return typed_recommendations(raw).withColumn("reason", history_reason(networks, features))


def checked_daily(first_rows: DataFrame, networks: Iterable[str], features: Iterable[str] = FEATURES) -> DataFrame:
    """Typed daily rows (one per rec_id), each with ``reason`` (null when scorable)."""
    return typed_recommendations(first_rows).withColumn("reason", daily_reason(networks, features))


def usable(checked: DataFrame) -> DataFrame:
    return checked.filter(F.col("reason").isNull()).drop("reason")


def quarantined(checked: DataFrame, source: str) -> DataFrame:
    """Rejected rows with their reason and the network as stored."""
    return checked.filter(F.col("reason").isNotNull()).select(
        F.lit(source).alias("source"),
        "rec_id",
        F.col("network_raw").alias("network"),
        "reason",
        "loaded_at",
    )
