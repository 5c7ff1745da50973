"""As-of and interval joins, change days and versions by day, against plain versions on small made-up rows."""

from __future__ import annotations

import datetime as dt
import math
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from shiftcast.operators.as_of import latest_before
from shiftcast.operators.changes import split_series
from shiftcast.operators.intervals import overlapping
from shiftcast.plans.ingest import valid_history
from shiftcast.plans.planning_reports import LEAST_GAIN, lane_rate_changes
from shiftcast.session import table_path
from shiftcast.sources.day_versions import DayTable, expire_days, read_days, reading, write_days

START = dt.datetime(2025, 1, 1)
DAY = dt.date(2025, 1, 1)


def test_as_of_join_equals_a_search_of_all_rows(spark):
    draw = random.Random(1)

    def moment():
        return START + dt.timedelta(hours=draw.randrange(24 * 120))

    # Key "hot" holds most rows and several spans; some keys and times are missing.
    keys = ["hot"] * 6 + ["b", "c", None]
    left = [(i, draw.choice(keys), None if i % 17 == 0 else moment()) for i in range(300)]
    right = [(draw.choice(keys), None if i % 19 == 0 else moment() + dt.timedelta(seconds=i), i) for i in range(200)]
    asked = spark.createDataFrame(left, "id int, key string, at timestamp").repartition(3)
    offered = spark.createDataFrame(right, "key string, written timestamp, value int").repartition(4)
    found = {r.id: r for r in latest_before(asked, offered, ["key"], "at", "written", span_days=10).collect()}
    assert len(found) == len(left)
    for i, key, at in left:
        same = [(w, v) for k, w, v in right if k == key and None not in (k, w)]
        before = [x for x in same if at and x[0] < at]
        expected = (max(before)[1] if before else None, len(before), len(same) - len(before)) if at else (None, None, None)
        r = found[i]
        assert (r.found and r.found.value, r.earlier, r.later) == expected


def test_overlapping_ranges_meet_once(spark):
    draw = random.Random(2)
    rows = []
    for i in range(150):
        first = DAY + dt.timedelta(days=draw.randrange(60))
        rows.append((i, draw.choice(["a", "b", None]), first, first + dt.timedelta(days=draw.choice([0, 1, 5, 40, -2]))))
    rows.append((999, "a", DAY, None))
    table = spark.createDataFrame(rows, "id int, key string, first date, last date")
    found = sorted((r.id, r.other_id) for r in overlapping(table, table, ["key"], "first", "last", width=4).collect())
    whole = [r for r in rows if r[3] and r[2] <= r[3]]
    assert found == sorted((a[0], b[0]) for a in whole for b in whole if a[1] == b[1] is not None and a[2] <= b[3] and b[2] <= a[3])


def plain_split(days: list[tuple[int, int]], offset: int = 0) -> list[tuple[int, float]]:
    """Change positions by the definition, one span at a time."""

    def likelihood(part):
        n, k = sum(x[0] for x in part), sum(x[1] for x in part)
        return sum(x * math.log(x / n) for x in (k, n - k) if x)

    gains = [2 * (likelihood(days[:i]) + likelihood(days[i:]) - likelihood(days)) for i in range(1, len(days))]
    if not gains or max(gains) <= LEAST_GAIN:
        return []
    at = next(i for i, g in enumerate(gains, 1) if g >= max(gains) - 1e-9)
    return [*plain_split(days[:at], offset), (offset + at, gains[at - 1]), *plain_split(days[at:], offset + at)]


def test_series_split_as_defined():
    import numpy as np

    draw = random.Random(3)
    for _ in range(40):
        rates = [draw.choice([0.05, 0.5, 0.95]) for _ in range(4)]
        days = [(n := draw.randrange(1, 9), sum(draw.random() < r for _ in range(n))) for r in rates for _ in range(draw.randrange(1, 25))]
        found = split_series(np.array([n for n, _ in days]), np.array([k for _, k in days]), LEAST_GAIN)
        expected = plain_split(days)
        assert [i for i, _ in found] == [i for i, _ in expected]
        assert [g for _, g in found] == pytest.approx([g for _, g in expected])


def test_lane_changes_of_the_given_history(spark, medium):
    rows = valid_history(spark, table_path(medium, "move_history")).select(
        "rec_id", "loaded_at", "network", "SourceDC", "DestinationDC", "Report_Run_Date", "IsExecuted"
    ).collect()
    first = {}
    for r in rows:
        if r.rec_id not in first or r.loaded_at < first[r.rec_id].loaded_at:
            first[r.rec_id] = r
    lanes = defaultdict(lambda: defaultdict(list))
    for r in first.values():
        if r.Report_Run_Date:
            lanes[r.network, r.SourceDC, r.DestinationDC][r.Report_Run_Date].append(r.IsExecuted)
    expected = {}
    for lane, by_day in lanes.items():
        days = sorted(by_day)
        counts = [(len(by_day[d]), sum(by_day[d])) for d in days]
        cuts = plain_split(counts)
        edges = [0, *(i for i, _ in cuts), len(days)]
        sums = [(sum(n for n, _ in counts[a:b]), sum(k for _, k in counts[a:b])) for a, b in zip(edges, edges[1:])]
        for (i, gain), (n, k), (m, h) in zip(cuts, sums, sums[1:]):
            expected[*lane, days[i]] = pytest.approx((gain, n, k / n, m, h / m))
    found = {tuple(r)[:4]: tuple(r)[4:] for r in lane_rate_changes(spark, medium).collect()}
    assert found and found == expected


SCHEMA = "rec_id long, run_date date, score double"


def days_of(spark, rows):
    return spark.createDataFrame([(i, d and DAY + dt.timedelta(days=d), s) for i, d, s in rows], SCHEMA)


def test_versions_rewrite_only_their_days_and_expire(spark, scratch):
    table = DayTable(f"{scratch}/table", SCHEMA)
    write_days(days_of(spark, [(1, 1, 0.1), (2, 2, 0.2), (3, None, 0.3)]), table, F.lit(100))
    write_days(days_of(spark, [(2, 2, 0.5), (4, 2, 0.4)]), table, F.lit(200))
    with pytest.raises(Exception, match="stop"):
        write_days(days_of(spark, [(9, 1, 0.9)]).withColumn("score", F.raise_error("stop").cast("double")), table, F.lit(300))

    def scores(rows):
        return sorted((r.rec_id, r.score) for r in rows.collect())

    old, new = [(1, 0.1), (2, 0.2), (3, 0.3)], [(1, 0.1), (2, 0.5), (3, 0.3), (4, 0.4)]
    assert scores(read_days(spark, table)) == new
    assert scores(read_days(spark, table, before=200)) == old
    assert scores(read_days(spark, table, before=100)) == []
    with reading(spark, table, 150, None) as (before, after):
        assert len(expire_days(spark, table, before=250).being_read) == 1
        assert scores(before) == old and scores(after) == new
    expired = expire_days(spark, table, before=250)
    assert len(expired.deleted) == 1 and not expired.being_read and not expired.of_other_runs
    assert scores(read_days(spark, table)) == new
    assert expire_days(spark, table, before=250).deleted == ()
