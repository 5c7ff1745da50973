"""Publishing semantics: upserts, partial reruns and resumed runs on small tables."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from shiftcast.plans import publishing
from shiftcast.sources.day_versions import DayTable, read_days, write_days
from shiftcast.sources.sinks import read_versioned, write_version

COLS = "rec_id long, network string, run_date date, p_executed double, prediction double, prediction_gated int"
D1, D2 = dt.date(2025, 1, 1), dt.date(2025, 1, 2)


def _frame(spark, rows):
    return spark.createDataFrame(rows, COLS)


def test_upsert_inserts_updates_and_keeps(spark, scratch):
    root = DayTable(f"{scratch}/table", COLS)
    write_days(_frame(spark, [(1, "npw", D1, 0.2, 0.0, 0), (2, "npw", D1, 0.9, 1.0, 1)]), root)
    batch = _frame(spark, [(2, "npw", D1, 0.4, 0.0, 0), (3, "frozen", D2, 0.85, 1.0, 1), (4, "npw", None, 0.1, 0.0, 0)])
    first = {(r["rec_id"], r["run_date"]): r for r in publishing.upsert_table(spark, root, batch).collect()}
    assert {k: r["action"] for k, r in first.items()} == {
        (1, D1): "kept",
        (2, D1): "updated",
        (3, D2): "inserted",
        (4, None): "inserted",
    }
    assert first[(2, D1)]["p_executed"] == 0.4
    second = publishing.upsert_table(spark, root, batch)
    assert second.filter(F.col("action") == "inserted").count() == 0
    assert sorted(tuple(r)[:6] for r in second.collect()) == sorted(tuple(r)[:6] for r in first.values())


def test_a_failed_upsert_leaves_the_old_version(spark, scratch):
    root = DayTable(f"{scratch}/table", COLS)
    write_days(_frame(spark, [(1, "npw", D1, 0.2, 0.0, 0)]), root)
    bad = _frame(spark, [(1, "npw", D1, 0.3, 0.0, 0)]).withColumn("p_executed", F.raise_error("stop"))
    with pytest.raises(Exception, match="stop"):
        publishing.upsert_table(spark, root, bad)
    assert [r["p_executed"] for r in read_days(spark, root).collect()] == [0.2]


def test_an_upsert_writes_only_the_days_of_its_batch(spark, scratch):
    table = DayTable(f"{scratch}/table", COLS)
    write_days(_frame(spark, [(1, "npw", D1, 0.2, 0.0, 0), (2, "npw", D2, 0.9, 1.0, 1), (3, "npw", None, 0.1, 0.0, 0)]), table)
    before = set(os.listdir(table.root))
    found = publishing.upsert_table(spark, table, _frame(spark, [(2, "npw", D2, 0.3, 0.0, 0)]))
    assert sorted((r["rec_id"], r["p_executed"], r["action"]) for r in found.collect()) == [(1, 0.2, "kept"), (2, 0.3, "updated"), (3, 0.1, "kept")]
    (written,) = set(os.listdir(table.root)) - before
    (version,) = [v for v in os.listdir(f"{table.root}/{written}") if v.startswith("version=")]
    assert os.listdir(f"{table.root}/{written}/{version}") == [f"run_date={D2}"]


def _files(path):
    out = {}
    for base, _, names in os.walk(path):
        for n in names:
            full = os.path.join(base, n)
            out[full] = os.stat(full).st_mtime_ns
    return out


def test_rerun_replaces_only_the_chosen_partitions(spark, scratch):
    table = write_version(_frame(spark, [(1, "npw", D1, 0.2, 0.0, 0), (2, "frozen", D1, 0.9, 1.0, 1)]), f"{scratch}/published")
    npw_before = {k: v for k, v in _files(table).items() if "network=npw" in k}
    scored = spark.createDataFrame(
        [(3, "frozen", D2, 0.7, 1.0, 0), (4, "npw", D2, 0.1, 0.0, 0)],
        "rec_id long, network string, Report_Run_Date date, p_executed double, prediction double, prediction_gated int",
    )
    publishing.rerun_networks(spark, table, scored, ["frozen"])
    after = publishing.read_published(spark, table)
    assert sorted((r["rec_id"], r["network"]) for r in after.collect()) == [(1, "npw"), (3, "frozen")]
    assert {k: v for k, v in _files(table).items() if "network=npw" in k} == npw_before


def test_resume_appends_only_unpublished_days_and_only_once(spark, scratch):
    table = write_version(_frame(spark, [(1, "npw", D1, 0.2, 0.0, 0)]), f"{scratch}/published")
    scored = spark.createDataFrame(
        [(1, "npw", D1, 0.3, 0.0, 0), (2, "npw", D2, 0.6, 1.0, 0), (3, "frozen", D1, 0.9, 1.0, 1), (5, "npw", None, 0.1, 0.0, 0)],
        "rec_id long, network string, Report_Run_Date date, p_executed double, prediction double, prediction_gated int",
    )
    appended = publishing.resume_publication(spark, table, scored)
    assert sorted(r["rec_id"] for r in appended.collect()) == [2, 3, 5]
    assert publishing.resume_publication(spark, table, scored).count() == 0
    assert publishing.read_published(spark, table).filter("rec_id = 1").first()["p_executed"] == 0.2


def test_ingest_accounts_for_every_row_once(spark, small, scratch):
    from shiftcast.plans.ingest import FeedPaths, write_ingest

    paths = FeedPaths.in_folder(small)
    out = write_ingest(spark, paths, scratch)
    history_rows = spark.read.parquet(paths.history).count()
    daily_ids = spark.read.parquet(paths.daily).select("rec_id").distinct().count()
    quarantine = spark.read.parquet(out["quarantine"])
    assert spark.read.parquet(out["history"]).count() + quarantine.filter("source = 'history'").count() == history_rows
    assert spark.read.parquet(out["daily"]).count() + quarantine.filter("source = 'daily'").count() == daily_ids


def test_membership_table_round_trip(spark, small, scratch):
    from shiftcast.plans.ingest import FeedPaths
    from shiftcast.plans.training import training_membership, write_membership

    write_membership(spark, FeedPaths.in_folder(small).history, f"{scratch}/members")
    stored = spark.read.parquet(f"{scratch}/members").select("rec_id", "network", "IsExecuted", "half", "copies")
    fresh = training_membership(spark, small)
    assert sorted(map(tuple, stored.collect())) == sorted(map(tuple, fresh.collect()))


def test_scored_history_and_merged_tables_round_trip(spark, small, scratch):
    from shiftcast.plans.archive import merge_with_history, write_merged
    from shiftcast.plans.scoring import history_backscoring, write_backscored

    scored = history_backscoring(spark, small)
    write_backscored(scored, f"{scratch}/scored")
    back = spark.read.parquet(f"{scratch}/scored")
    assert back.count() == scored.count()
    assert {r[0] for r in back.select("network").distinct().collect()} <= {"npw", "frozen", "ambient", "chilled"}
    merged = merge_with_history(spark, small)
    write_merged(merged, f"{scratch}/merged")
    stored = spark.read.parquet(f"{scratch}/merged")
    assert {(r[0], r[1]) for r in stored.groupBy("origin").count().collect()} == {
        (r[0], r[1]) for r in merged.groupBy("origin").count().collect()
    }


def test_a_failed_write_keeps_the_published_predictions(spark, scratch):
    root = f"{scratch}/predictions"
    write_version(_frame(spark, [(1, "npw", D1, 0.2, 0.0, 0)]), root)
    with pytest.raises(Exception, match="stop"):
        write_version(_frame(spark, [(2, "npw", D1, 0.3, 0.0, 0)]).withColumn("p_executed", F.raise_error("stop").cast("double")), root)
    assert [r["rec_id"] for r in read_versioned(spark, root).collect()] == [1]


def test_a_report_names_the_column_that_its_history_lacks(spark, small, scratch):
    from shiftcast.plans.history_reports import label_balance, lane_execution_rates

    spark.read.parquet(f"{small}/move_history.parquet").drop("SourceDC").write.parquet(f"{scratch}/move_history.parquet")
    assert label_balance(spark, scratch).count() == label_balance(spark, small).count()
    with pytest.raises(Exception, match="SourceDC"):
        lane_execution_rates(spark, scratch).count()


def test_the_daily_run_writes_the_given_format(spark, small, scratch):
    from shiftcast.plans.ingest import FeedPaths

    summary = {r["network"]: r for r in publishing.run_daily(spark, FeedPaths.in_folder(small), scratch, fmt="orc").collect()}
    published = read_versioned(spark, f"{scratch}/predictions", "orc").groupBy("network").count()
    assert {r["network"]: r["count"] for r in published.collect()} == {n: r["daily_scored"] for n, r in summary.items()}
    for name in ("quarantine", "holdout_metrics", "run_summary"):
        assert not read_versioned(spark, f"{scratch}/{name}", "orc").isEmpty()
