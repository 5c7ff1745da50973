"""Compare a Spark result with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter
from decimal import Decimal

import duckdb

TABLES = ("move_history", "move_daily", "prediction_archive")


def duckdb_rows(sql: str, folder: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, cur.fetchall()


def _norm(v, places: int):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, Decimal):
        v = float(v)
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        if v == int(v) and abs(v) < 2**53:
            return int(v)
        return round(v, places)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    return v


def normalized(rows, places: int = 6) -> Counter:
    return Counter(tuple(_norm(v, places) for v in r) for r in rows)


def _sort_key(row: tuple) -> tuple:
    return tuple((x is None, round(x, 4) if isinstance(x, float) else str(x)) for x in row)


def _close(a: tuple, b: tuple, tol: float) -> bool:
    for x, y in zip(a, b):
        if isinstance(x, (int, float)) and isinstance(y, (int, float)) and not isinstance(x, bool):
            if not math.isclose(x, y, rel_tol=tol, abs_tol=tol):
                return False
        elif x != y:
            return False
    return True


def mismatch(spark_df, sql: str, folder: str, limit: int = 5, places: int = 6) -> str | None:
    """None when both sides hold the same rows (doubles to ``places`` places), else a description."""
    names, expected = duckdb_rows(sql, folder)
    if list(spark_df.columns) != names:
        return f"columns differ: spark {spark_df.columns} vs sql {names}"
    got = normalized([tuple(r) for r in spark_df.collect()], places)
    want = normalized(expected, places)
    if got == want:
        return None
    a = sorted(got.elements(), key=_sort_key)
    b = sorted(want.elements(), key=_sort_key)
    if len(a) == len(b) and all(_close(x, y, 2 * 10.0**-places) for x, y in zip(a, b)):
        return None
    only_sql = list((want - got).elements())[:limit]
    only_spark = list((got - want).elements())[:limit]
    return (
        f"{sum(got.values())} spark rows vs {sum(want.values())} sql rows; "
        f"only in sql: {only_sql}; only in spark: {only_spark}"
    )
