"""Days on which the rate of an outcome changed, found by splitting a series of daily counts."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

#: Gains that differ by less count as equal, and the earliest day wins.
TIE = 1e-9
CHANGE_SCHEMA = "change_day date, gain double, moves_before long, rate_before double, moves_after long, rate_after double"


def log_likelihood(n: np.ndarray, k: np.ndarray) -> np.ndarray:
    """Log-likelihood of k outcomes in n at their own rate; 0 where all or none have it."""
    mixed = (k > 0) & (k < n)
    n, k = np.where(mixed, n, 2.0), np.where(mixed, k, 1.0)
    return np.where(mixed, k * np.log(k / n) + (n - k) * np.log((n - k) / n), 0.0)


def split_series(n: np.ndarray, k: np.ndarray, least_gain: float) -> list[tuple[int, float]]:
    """Positions before which the series splits, with the gain of each split, in order.

    The series is cut where the two parts are likeliest to have rates of their own, then each part is
    searched alike, for as long as twice the gain in log-likelihood is above ``least_gain``.
    """
    moves, hits = np.append(0, np.cumsum(n)), np.append(0, np.cumsum(k))
    found, spans = [], [(0, len(n))]
    while spans:
        start, end = spans.pop()
        if end - start < 2:
            continue
        cut = np.arange(start + 1, end)
        before = log_likelihood(moves[cut] - moves[start], hits[cut] - hits[start])
        after = log_likelihood(moves[end] - moves[cut], hits[end] - hits[cut])
        whole = log_likelihood(moves[[end]] - moves[start], hits[[end]] - hits[start])
        gains = 2 * (before + after - whole)
        best = int(np.argmax(gains >= gains.max() - TIE))
        if gains[best] > least_gain:
            found.append((int(cut[best]), float(gains[best])))
            spans += [(start, int(cut[best])), (int(cut[best]), end)]
    return sorted(found)


def rate_changes(daily: DataFrame, keys: list[str], least_gain: float) -> DataFrame:
    """Change days of each key's daily counts (``day``, ``moves``, ``executed``).

    ``daily`` has one row for each key and day, so that a group is never larger than the number of days.
    """

    def search(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("day")
        n, k = rows["moves"].to_numpy(), rows["executed"].to_numpy()
        found = split_series(n, k, least_gain)
        edges = [0, *(at for at, _ in found), len(rows)]
        parts = [(int(n[a:b].sum()), int(k[a:b].sum())) for a, b in zip(edges, edges[1:])]
        out = [
            (rows["day"].iloc[at], gain, m, hit / m, m2, hit2 / m2)
            for (at, gain), (m, hit), (m2, hit2) in zip(found, parts, parts[1:])
        ]
        changes = pd.DataFrame(out, columns=["change_day", "gain", "moves_before", "rate_before", "moves_after", "rate_after"])
        for place, name in enumerate(keys):
            changes.insert(place, name, rows[name].iloc[0])
        return changes

    key_types = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in daily.schema.fields if f.name in keys)
    return daily.select(*keys, "day", "moves", "executed").groupBy(*keys).applyInPandas(search, f"{key_types}, {CHANGE_SCHEMA}")
