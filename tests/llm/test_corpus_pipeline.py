"""Each stage of the corpus pipeline on small tables with odd rows, and all of them together."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline
from corpus_pipeline import STAGES, known_language, one_of_each

from shiftcast.session import table_path

#: Columns of a documents table, with extra ones whose names the stages use themselves.
COLUMNS = "doc_id long, text string, lang string, source string, row string, key long, class_id long, stats string, host string, kept int"
WORDS = "river stone garden window letter summer winter market bridge candle silver forest kitchen teacher journey".split()


def prose(seed: int, n: int = 120) -> str:
    draw = random.Random(seed)
    return " ".join(f"the {draw.choice(WORDS)}{draw.choice(WORDS)} {draw.choice(WORDS)}{draw.choice(WORDS)}" for _ in range(n))


@pytest.fixture()
def table(spark, scratch):
    def write(rows: list[tuple]):
        full = [(*row, "en", "a.org", "r", 1, 2, "s", "h", 3) for row in rows]
        spark.createDataFrame(full, COLUMNS).write.parquet(f"{scratch}/documents.parquet")
        return spark.read.parquet(f"{scratch}/documents.parquet"), scratch

    return write


def test_one_document_of_each_group_stays(spark, table):
    """Made-up rows: copies, repeated rows, two texts under one id, and texts without an id."""
    a, b, c, d = map(prose, range(4))
    rows = [(3, a), (5, a + " more"), (7, b), (7, b), (7, b), (5, c), (None, d), (None, d), (None, a), (9, None), (9, None)]
    docs, folder = table(rows)
    kept = one_of_each(spark, docs, folder)
    assert kept.schema == docs.schema
    found = [(r.doc_id, r.text) for r in kept.collect()]
    assert len(found) == 5
    assert {text for _, text in found} - {a, a + " more"} == {b, c, d, None}


def test_documents_without_letters_go(spark, table):
    docs, folder = table([(k, prose(k)) for k in range(20)] + [(20, None), (21, ""), (22, "12 !?")])
    assert {r.doc_id for r in known_language(spark, docs, folder).collect()} == set(range(20))


def test_all_stages_keep_clean_documents(spark, table):
    clean = [(k, prose(k)) for k in range(12)]
    docs, folder = table([*clean, (50, clean[0][1]), (51, "too short"), (52, None), (53, ""), (3, clean[3][1])])
    packed = corpus_pipeline.run(spark, folder).collect()
    assert sorted({r.doc_id for r in packed}) == list(range(12))
    assert len({(r.doc_id, r.piece) for r in packed}) == len(packed)


def test_no_documents_pass_every_stage(spark, table):
    docs, folder = table([])
    for name, stage in STAGES:
        result = stage(spark, spark.read.parquet(table_path(folder, "documents")), folder)
        assert result.count() == 0, name
        assert name == "packing" or result.schema == docs.schema
