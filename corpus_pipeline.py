"""From raw documents to packed training sequences, one stored table after another."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shiftcast.llm.language import UNKNOWN, held_out, identify, learn_languages
from shiftcast.llm.near_duplicates import near_duplicate_classes
from shiftcast.llm.packing import packed_documents
from shiftcast.llm.quality import judge, stats_of
from shiftcast.llm.session import prepare
from shiftcast.session import scratch_path, table_path


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents for which the model names a language; those without a letter go."""
    model = learn_languages(docs.filter(~held_out()))
    return docs.filter(identify(model, F.col("text")).lang != UNKNOWN)


def good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that pass the quality rules of their host.

    Rows are stored with their counts, so that each text is measured once.
    """
    prepare(spark)
    row = F.struct(*(F.col(c) for c in docs.columns))
    path = scratch_path(spark, "measured")
    docs.select(row.alias("row"), F.col("source").alias("host"), stats_of(F.col("text")).alias("stats")).write.parquet(path)
    return judge(spark.read.parquet(path)).filter("kept").select("row.*")


def one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest doc_id of each class of near-duplicates.

    Rows that repeat both doc_id and text are one document, whose first row stays. Different texts
    under one doc_id, or under none, are different documents.
    """
    key = F.struct("doc_id", F.xxhash64("text").alias("text"))
    documents = near_duplicate_classes(docs.select(key.alias("doc_id"), "text")).groupBy("doc_id")
    documents = documents.agg(F.min("class_id").alias("class_id"), F.count("*").alias("rows"))
    stays = F.col("doc_id") == F.col("class_id")
    marked = documents.filter(~stays | (F.col("rows") > 1)).select(F.col("doc_id").alias("key"), stays.alias("stays")).checkpoint()
    rows = docs.select(key.alias("key"), F.struct(*docs.columns).alias("row"))
    kept = rows.join(marked, "key", "left_anti")
    repeated = marked.filter("stays")
    if not repeated.isEmpty():
        kept = kept.union(rows.join(repeated, "key", "left_semi").dropDuplicates(["key"]))
    return kept.select("row.*")


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place all documents in training sequences of 1024 tokens."""
    return packed_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("language", known_language),
    ("quality", good_quality),
    ("near_duplicates", one_of_each),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table; each stage's result is stored before the next reads it."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for name, stage in STAGES:
        path = scratch_path(spark, f"corpus-{name}")
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
