"""Publish predictions: full daily run, upsert, partial reruns and resuming a stopped run."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shiftcast.config import DEFAULT_SETTINGS, LABEL, ModelSettings
from shiftcast.operators.validation import quarantined, usable
from shiftcast.plans.archive import current_for
from shiftcast.plans.ingest import DAILY_COLUMNS, FeedPaths, checked_daily_rows, checked_history_rows, scorable_daily
from shiftcast.plans.scoring import score_daily, scored_daily_for
from shiftcast.plans.training import train_networks, training_summary
from shiftcast.session import scratch_path, shared_dir
from shiftcast.sources.day_versions import DayTable, read_days, write_days
from shiftcast.sources.sinks import append, replace_partitions, write_version
from shiftcast.sources.tables import NetworkTables, read_archive

PUBLISHED_COLUMNS = ("rec_id", "network", "run_date", "p_executed", "prediction", "prediction_gated")
PUBLISHED_SCHEMA = "rec_id long, network string, run_date date, p_executed double, prediction double, prediction_gated int"


def as_published(scored: DataFrame) -> DataFrame:
    """Scored daily rows in the published prediction table's key layout."""
    return scored.select(
        "rec_id", "network", F.col("Report_Run_Date").alias("run_date"), "p_executed", "prediction", "prediction_gated"
    )


def merge_predictions(target: DataFrame, batch: DataFrame) -> DataFrame:
    """Upsert ``batch`` into ``target`` by (rec_id, run_date); run_date may be null.

    A batch key replaces the target row ('updated') or adds one ('inserted'); a key
    only in the target keeps its row ('kept').
    """
    t = target.select(*PUBLISHED_COLUMNS).alias("t")
    b = batch.select(*PUBLISHED_COLUMNS).alias("b")
    on = (F.col("t.rec_id") == F.col("b.rec_id")) & F.col("t.run_date").eqNullSafe(F.col("b.run_date"))
    joined = t.join(b, on, "full_outer")
    from_batch = F.col("b.rec_id").isNotNull()
    action = (
        F.when(from_batch & F.col("t.rec_id").isNotNull(), F.lit("updated"))
        .when(from_batch, F.lit("inserted"))
        .otherwise(F.lit("kept"))
    )
    picked = [F.when(from_batch, F.col(f"b.{c}")).otherwise(F.col(f"t.{c}")).alias(c) for c in PUBLISHED_COLUMNS]
    return joined.select(*picked, action.alias("action"))


def upsert_table(spark: SparkSession, table: DayTable, batch: DataFrame) -> DataFrame:
    """Merge ``batch`` into the versioned table and return the whole table with what happened to each row.

    Only the batch's report days are read, merged and written again, as their newest version. Until
    that write is complete readers see the old table, so a failed merge leaves it unchanged.
    """
    target = read_days(spark, table)
    # One value for each report day in the batch.
    days = [r[0] for r in batch.select(table.day).distinct().collect()]
    day = F.col(table.day)
    touched = F.coalesce(day.isin([d for d in days if d is not None]), F.lit(None in days))
    folder = write_days(merge_predictions(target.filter(touched), batch), table)
    merged = spark.read.schema(f"{table.schema}, action string").parquet(folder)
    columns = [*PUBLISHED_COLUMNS, "action"]
    return merged.select(*columns).unionByName(target.filter(~touched).withColumn("action", F.lit("kept")).select(*columns))


def upsert_predictions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Merge today's forest scores into the current published predictions."""
    table = DayTable(scratch_path(spark, "published"), PUBLISHED_SCHEMA)
    write_days(current_for(spark, sf_dir).select(*PUBLISHED_COLUMNS), table)
    return upsert_table(spark, table, as_published(scored_daily_for(spark, sf_dir)))


class NothingToPublishError(ValueError):
    """A rerun found no rows for a network it was asked to republish."""


def rerun_networks(spark: SparkSession, table: str, scored: DataFrame, networks: list[str]) -> None:
    """Replace the partitions of ``networks`` in the published table; leave the others' files alone."""
    rows = as_published(scored.filter(F.col("network").isin(networks)))
    present = {r["network"] for r in rows.select("network").distinct().collect()}
    empty = [n for n in networks if n not in present]
    if empty:
        raise NothingToPublishError("no rows to republish for network(s): " + ", ".join(empty))
    replace_partitions(rows.select(*PUBLISHED_COLUMNS), table)


def read_published(spark: SparkSession, table: str) -> DataFrame:
    return spark.read.parquet(table).select(*PUBLISHED_COLUMNS)


# Networks republished by the example rerun.
RERUN_NETWORKS = ("frozen",)


def rerun_selected_networks(spark: SparkSession, sf_dir: str, networks=RERUN_NETWORKS) -> DataFrame:
    """Republish chosen networks into a table of the current predictions; others untouched."""
    table = write_version(current_for(spark, sf_dir).select(*PUBLISHED_COLUMNS), scratch_path(spark, "published"))
    rerun_networks(spark, table, scored_daily_for(spark, sf_dir), list(networks))
    return read_published(spark, table)


def unpublished(spark: SparkSession, table: str, rows: DataFrame, day: str) -> DataFrame:
    """The rows whose network and report day (column ``day``) the table has never published."""
    published = spark.read.parquet(table).select(F.col("network").alias("_network"), F.col("run_date").alias("_day")).distinct()
    same = (F.col("network") == F.col("_network")) & F.col(day).eqNullSafe(F.col("_day"))
    return rows.join(published, same, "left_anti")


def resume_publication(spark: SparkSession, table: str, scored: DataFrame) -> DataFrame:
    """Append scored rows of (network, report day) pairs the table has never published.

    Rows without a report day count as unpublished. The appended rows are
    materialised in the checkpoint folder first, so what is returned is exactly
    what was appended, and running again appends nothing.
    """
    missing = unpublished(spark, table, as_published(scored), "run_date").checkpoint(eager=True)
    append(missing.select(*PUBLISHED_COLUMNS), table)
    return missing


def resume_after_stop(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Restart a stopped publication: score and append only the network-days never published."""
    paths = FeedPaths.in_folder(sf_dir)
    table = write_version(read_archive(spark, paths.archive).select(*PUBLISHED_COLUMNS), scratch_path(spark, "published"))
    trained = train_networks(spark, paths.history)
    missing = unpublished(spark, table, scorable_daily(spark, paths.daily), "Report_Run_Date").checkpoint()
    return resume_publication(spark, table, score_daily(missing, trained.models, trained.settings))


def run_daily(
    spark: SparkSession,
    paths: FeedPaths,
    output_dir: str,
    networks: tuple[str, ...] = DEFAULT_SETTINGS.networks,
    settings: ModelSettings = DEFAULT_SETTINGS,
    fmt: str = "parquet",
) -> DataFrame:
    """The whole daily run, from one entry point.

    Ingests both inputs, fits a forest per network (failing before anything is
    written if a network cannot be trained), evaluates the holdout, scores today's
    recommendations and publishes every network in one write. Writes the
    quarantine, metrics, predictions and run summary as versioned tables under
    ``output_dir``, whose earlier versions stay current until the new ones are
    complete, and returns the summary, one row per network. ``fmt`` is their storage format.
    """
    settings = replace(settings, networks=tuple(networks))
    trained = train_networks(spark, paths.history, settings)

    # Each input is typed and checked once; the quarantine, the counts and the
    # scoring all read that copy, which is released when the run is done.
    history = checked_history_rows(spark, paths.history, settings)
    history = history.select("rec_id", "network", "network_raw", "reason", "loaded_at").persist()
    daily = checked_daily_rows(spark, paths.daily, settings).persist()
    try:
        quarantine = quarantined(history, "history").unionByName(quarantined(daily, "daily"))
        write_version(quarantine, f"{output_dir}/quarantine", partition_by=None, fmt=fmt)
        metrics = write_version(trained.holdout_metrics(), f"{output_dir}/holdout_metrics", partition_by=None, fmt=fmt)

        scorable = usable(daily).withColumnRenamed("loaded_at", "first_loaded_at").select(*DAILY_COLUMNS)
        scored = trained.kept_daily_scores(paths.daily, lambda: score_daily(scorable, trained.models, settings))
        published = spark.read.format(fmt).load(write_version(scored, f"{output_dir}/predictions", fmt=fmt))

        history_counts = history.groupBy("network").agg(
            F.count_if(F.col("reason").isNull()).alias("history_valid"),
            F.count_if(F.col("reason").isNotNull()).alias("history_rejected"),
        )
        published_counts = published.groupBy("network").agg(
            F.count(F.lit(1)).alias("daily_scored"),
            F.count_if(F.col("prediction") == 1).alias("predicted_positive"),
            F.count_if(F.col("prediction_gated") == 1).alias("gated_positive"),
            F.count_if(F.col(LABEL) == 1).alias("executed"),
        )
        spine = spark.createDataFrame([(n,) for n in settings.networks], "network string")
        summary = (
            spine.join(history_counts, "network", "left")
            .join(training_summary(trained).select("network", "train_rows", "test_rows", "rebalanced_rows"), "network", "left")
            .join(spark.read.format(fmt).load(metrics).select("network", "auc", "accuracy"), "network", "left")
            .join(published_counts, "network", "left")
            .select(
                "network",
                *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in ("history_valid", "history_rejected")],
                "train_rows",
                "test_rows",
                "rebalanced_rows",
                "auc",
                "accuracy",
                *[
                    F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)
                    for c in ("daily_scored", "predicted_positive", "gated_positive", "executed")
                ],
            )
        )
        return spark.read.format(fmt).load(write_version(summary, f"{output_dir}/run_summary", partition_by=None, fmt=fmt))
    finally:
        history.unpersist()
        daily.unpersist()


NETWORK_REPORT_COLUMNS = (
    "network", "history_valid", "history_rejected", "train_rows", "test_rows", "rebalanced_rows", "tn", "fp", "fn", "tp",
    "accuracy", "auc", "daily_scored", "daily_rejected", "predicted_positive", "gated_positive", "executed",
)


def publish_networks(
    spark: SparkSession, networks: dict[str, tuple[str, str]], output_dir: str, fmt: str = "parquet", settings: ModelSettings = DEFAULT_SETTINGS
) -> tuple[dict[str, str], str]:
    """The daily run for networks that each keep a history and a daily table of their own.

    ``networks`` maps each name to the paths of its two tables, stored as ``fmt``. All networks
    are trained before anything is written; one that cannot be trained fails the run by name.
    Each then gets new versions of its tables ``<network>_quarantine`` and ``<network>_prediction``;
    ``holdout_metrics`` and ``run_summary`` get one row for each network. Returns the folders of the
    predictions by network, and that of the summary.
    """
    shared_dir(spark)
    own = {net: replace(settings, networks=(net,)) for net in networks}

    def train(net: str):
        return train_networks(spark, NetworkTables(((net, networks[net][0]),), fmt), own[net])

    with ThreadPoolExecutor(max_workers=4) as pool:
        trained = dict(zip(networks, pool.map(train, networks), strict=True))
    written, metrics, counts = {}, [], []
    for net, (history_path, daily_path) in networks.items():
        history = checked_history_rows(spark, NetworkTables(((net, history_path),), fmt), own[net])
        history = history.select("rec_id", "network_raw", "reason", "loaded_at").checkpoint()
        daily = checked_daily_rows(spark, NetworkTables(((net, daily_path),), fmt), own[net]).checkpoint()
        quarantine = quarantined(history, "history").unionByName(quarantined(daily, "daily"))
        quarantine = write_version(quarantine, f"{output_dir}/{net}_quarantine", partition_by=None, fmt=fmt)
        scorable = usable(daily).withColumnRenamed("loaded_at", "first_loaded_at").select(*DAILY_COLUMNS)
        scored = score_daily(scorable, trained[net].models, own[net])
        written[net] = write_version(scored, f"{output_dir}/{net}_prediction", partition_by=None, fmt=fmt)

        metrics.append(trained[net].holdout_metrics().checkpoint())
        rejected = spark.read.format(fmt).load(quarantine).agg(
            F.count_if(F.col("source") == "history").alias("history_rejected"), F.count_if(F.col("source") == "daily").alias("daily_rejected")
        )
        published = spark.read.format(fmt).load(written[net]).agg(
            F.count("*").alias("daily_scored"),
            F.count_if(F.col("prediction") == 1).alias("predicted_positive"),
            F.count_if(F.col("prediction_gated") == 1).alias("gated_positive"),
            F.count_if(F.col(LABEL) == 1).alias("executed"),
        )
        rebalanced = training_summary(trained[net]).select("network", "train_rows", "rebalanced_rows")
        for part in (rejected, published):
            rebalanced = rebalanced.join(part.withColumn("network", F.lit(net)), "network")
        counts.append(rebalanced.withColumn("history_valid", F.lit(history.filter("reason is null").count())).checkpoint())
        trained[net].release()

    metrics = write_version(reduce(DataFrame.unionByName, metrics), f"{output_dir}/holdout_metrics", partition_by=None, fmt=fmt)
    summary = reduce(DataFrame.unionByName, counts).join(spark.read.format(fmt).load(metrics), "network", "left")
    summary = write_version(summary.select(*NETWORK_REPORT_COLUMNS), f"{output_dir}/run_summary", partition_by=None, fmt=fmt)
    return written, summary


def run_networks(
    spark: SparkSession, networks: dict[str, tuple[str, str]], output_dir: str, fmt: str = "parquet", settings: ModelSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """All predictions of :func:`publish_networks`."""
    written, _ = publish_networks(spark, networks, output_dir, fmt, settings)
    return reduce(DataFrame.unionByName, (spark.read.format(fmt).load(path) for path in written.values()))


def report_networks(
    spark: SparkSession, networks: dict[str, tuple[str, str]], output_dir: str, fmt: str = "parquet", settings: ModelSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """The run summary of :func:`publish_networks`: one row of counts and holdout metrics for each network."""
    _, summary = publish_networks(spark, networks, output_dir, fmt, settings)
    return spark.read.format(fmt).load(summary)


def full_daily_run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The whole daily run over the feed in ``sf_dir``, written under the shared folder."""
    return run_daily(spark, FeedPaths.in_folder(sf_dir), scratch_path(spark, "daily-run"))

