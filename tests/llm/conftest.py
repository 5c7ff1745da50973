"""Small documents tables for the text jobs."""

from __future__ import annotations

import pytest

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long, size long, node long, label string, stats string"
PROSE = "the cat sat on the old mat and looked at a bird in the garden while rain fell over all of the quiet town "


@pytest.fixture()
def documents(spark, scratch):
    """Writes a documents table, with extra columns whose names the jobs use themselves, and returns its folder."""

    def write(rows: list[tuple]) -> str:
        full = [(i, text, lang, source, None, 7, 7, "x", "x") for i, text, lang, source in rows]
        spark.createDataFrame(full, COLUMNS).write.parquet(f"{scratch}/documents.parquet")
        return scratch

    return write


@pytest.fixture()
def odd_rows() -> list[tuple]:
    """Made-up rows: nulls, empty and long texts, equal texts and texts outside ASCII."""
    return [
        (1, None, None, None), (2, "", "en", "a"), (3, " \n\t", "en", None), (4, "word", None, "a"),
        (5, PROSE * 3, "en", "a"), (6, PROSE * 3, "en", "b"), (7, PROSE * 400, "en", "b"), (8, "日本語 🎉 Ünïcödé", "ja", "c"),
        (9, "1234 !!! ???", "en", "c"), (-10, "Σίσυφος\x00\x85 x", "el", "c"),
    ]
