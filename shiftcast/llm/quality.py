"""Quality rules for documents, judged by how their hosts' documents do."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shiftcast.llm.session import prepare
from shiftcast.session import table_path

WHITE_SPACE = " \t\n\v\f\r"
SYMBOLS = "#*$%&|<>"
STATS = "n_words long, word_chars long, n_symbols long, n_lines long, n_dup_lines long, n_repeat_words long"
#: Symbols per word and share of repeated lines above which a document fails: at most hosts, and at distrusted ones.
LIMITS, STRICT_LIMITS = (1.0, 0.5), (0.1, 0.3)
#: A host is distrusted if more than this share of its documents fails, beyond so many standard deviations of doubt.
DISTRUST, DOUBT = 0.5, 2.0
#: Least and most documents that the beta prior may count for.
STRENGTHS = (1.0, 1e6)
#: Up to so many distrusted hosts are sent to every task; more are joined by a shuffle.
BROADCAST_HOSTS = 100_000


def repeated_words(words: list[bytes]) -> int:
    """How many words lie in a window of three words that occurs more than once."""
    if len(words) < 4:
        return 0
    numbers: dict[bytes, int] = {}
    codes = np.fromiter((numbers.setdefault(w, len(numbers)) for w in words), np.int64, len(words))
    pairs = np.unique(codes[:-1] * len(numbers) + codes[1:], return_inverse=True)[1]
    _, window, times = np.unique(pairs[:-1] * len(numbers) + codes[2:], return_inverse=True, return_counts=True)
    again = times[window] > 1
    covered = np.zeros(len(words), bool)
    for shift in range(3):
        covered[shift : len(again) + shift] |= again
    return int(covered.sum())


def text_stats(text: str | None) -> tuple[int, ...]:
    text = text or ""
    words = text.encode("utf-8", "replace").split()
    lines = [line for line in text.split("\n") if line.strip(WHITE_SPACE)]
    return (
        len(words),
        len(text) - sum(map(text.count, WHITE_SPACE)),
        sum(map(text.count, SYMBOLS)),
        len(lines),
        len(lines) - len(set(lines)),
        repeated_words(words),
    )


def stats_of(text: Column) -> Column:
    """A struct of the counts in ``STATS``. A null text counts as empty.

    Marked as not deterministic so that Spark measures a text once, not again in each filter on the counts.
    """

    @F.pandas_udf(STATS)
    def measure(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([text_stats(t) for t in texts], columns=[c.split()[0] for c in STATS.split(", ")])

    return measure.asNondeterministic()(text)


def base_failed(stats: str) -> Column:
    """Fewer than 50 words, or more than half of them in repeated windows."""
    s = F.col(stats)
    return (s.n_words < 50) | (100 * s.n_repeat_words > 50 * s.n_words)


def beyond(stats: str, limits: tuple[float, float]) -> Column:
    s = F.col(stats)
    return (s.n_symbols > limits[0] * s.n_words) | (s.n_dup_lines > limits[1] * s.n_lines)


def beta_prior(hosts: DataFrame) -> tuple[float, float]:
    """Mean and strength (alpha + beta) of the beta distribution that hosts' failure rates come from.

    ``hosts`` has ``n`` and ``failures``. Rates of small hosts differ by chance alone. The strength
    comes from how much more the rates differ than chance explains, each weighted by its host's size;
    hosts of one document each cannot show that, and give the greatest strength.
    """
    n, failures = F.col("n").cast("double"), F.col("failures").cast("double")
    hosts_seen, documents, squares, failed, spread = hosts.agg(
        F.count("*"), F.sum(n), F.sum(n * n), F.sum(failures), F.sum(failures * failures / n)
    ).first()
    mean = failed / documents if documents else 0.0
    by_chance = hosts_seen - 1
    room = documents - squares / documents - by_chance if documents else 0.0
    if not 0 < mean < 1 or room <= 1e-9 * documents:
        return mean, STRENGTHS[1]
    alike = ((spread - mean * failed) / (mean * (1 - mean)) - by_chance) / room
    return mean, min(max(1 / alike - 1, STRENGTHS[0]), STRENGTHS[1]) if alike > 0 else STRENGTHS[1]


def host_failure_rates(measured: DataFrame) -> DataFrame:
    """The expected share of failing documents of each host (``host_rate``), and its standard deviation (``doubt``).

    A host with few documents says little about itself: its failures are added to those of the
    beta prior of all hosts. A null host is a host of its own.
    """
    failed = base_failed("stats") | beyond("stats", LIMITS)
    hosts = measured.groupBy("host").agg(F.count("*").alias("n"), F.sum(failed.cast("long")).alias("failures"))
    mean, strength = beta_prior(hosts)
    rate = F.col("host_rate")
    return hosts.withColumn("host_rate", (F.col("failures") + mean * strength) / (F.col("n") + strength)).select(
        "host", "host_rate", F.sqrt(rate * (1 - rate) / (F.col("n") + strength + 1)).alias("doubt")
    )


def judge(measured: DataFrame) -> DataFrame:
    """Add ``kept`` to rows with ``host`` and ``stats``.

    A document is dropped if it fails a base rule or is beyond the limits, which are stricter
    where the host's other documents mostly fail. A clean document is kept at any host. ``measured``
    is read several times and should be a stored table.
    """
    distrusted = host_failure_rates(measured).filter(F.col("host_rate") - DOUBT * F.col("doubt") > DISTRUST).checkpoint()
    if distrusted.count() <= BROADCAST_HOSTS:
        distrusted = F.broadcast(distrusted)
    distrusted = distrusted.select(F.col("host").alias("_host"), F.lit(True).alias("_strict"))
    joined = measured.join(distrusted, F.col("host").eqNullSafe(F.col("_host")), "left")
    beyond_limits = F.when(F.col("_strict"), beyond("stats", STRICT_LIMITS)).otherwise(beyond("stats", LIMITS))
    return joined.withColumn("kept", ~(base_failed("stats") | beyond_limits)).drop("_host", "_strict")


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Measure every document and say whether it is kept. A null text counts as empty and fails."""
    prepare(spark)
    documents = spark.read.parquet(table_path(folder, "documents"))
    measured = documents.select("doc_id", F.col("source").alias("host"), stats_of(F.col("text")).alias("stats"))
    return judge(measured.checkpoint()).select(
        "doc_id",
        *(f"stats.{c}" for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")),
        base_failed("stats").alias("base_failed"),
        "kept",
    )
