"""Sketches, signatures and near-duplicate classes against exact similarities."""

from __future__ import annotations

import random

import numpy as np
from pyspark.sql import functions as F

from shiftcast.llm.fingerprints import as_text, containment, distinct_shingles, merge_sketches, resemblance, sketch
from shiftcast.llm.near_duplicates import near_duplicate_classes, near_duplicates, shingles, signature


def words(draw: random.Random, n: int) -> list[str]:
    return [f"w{draw.randrange(10**6)}" for _ in range(n)]


def test_sketches_estimate_overlap(spark):
    draw = random.Random(4)
    shared, a, b = words(draw, 2000), words(draw, 1000), words(draw, 3000)
    rows = [(" ".join(shared + a), " ".join(shared + b), " ".join(shared))]
    t = spark.createDataFrame(rows, "a string, b string, s string").select(*(sketch(F.col(c), 256).alias(c) for c in "abs"))
    near, inside, size = t.select(
        resemblance(F.col("a"), F.col("b"), 256), containment(F.col("s"), F.col("a"), 256), distinct_shingles(F.col("a"), 256)
    ).first()
    assert abs(near - 1 / 3) < 0.1 and inside > 0.85 and abs(size / 2996 - 1) < 0.25


def test_a_sketch_of_parts_is_that_of_the_whole(spark):
    draw = random.Random(5)
    text = words(draw, 900)
    parts = [(1, " ".join(text[:500])), (1, " ".join(text[496:])), (2, " ".join(text))]
    merged = merge_sketches(spark.createDataFrame(parts, "g int, t string").select("g", sketch(F.col("t")).alias("sketch")), ["g"])
    one, two = (r.sketch for r in merged.orderBy("g").collect())
    assert one == two and len(one) == 64


def test_short_and_missing_texts_have_fingerprints(spark):
    rows = spark.createDataFrame([(None,), ("",), ("A b",), (" a  B ",)], "t string").select(as_text(sketch(F.col("t"))))
    null, empty, one, same = (r[0] for r in rows.collect())
    assert null == empty != one == same and len(one) == 12


def test_signatures_agree_as_often_as_weights_overlap():
    draw = np.random.default_rng(6)
    elements = draw.integers(0, 2**63, 300).astype(np.uint64)
    a, b = draw.uniform(0.1, 4, 300), draw.uniform(0.1, 4, 300)
    b[:200] = a[:200]
    exact = np.minimum(a, b).sum() / np.maximum(a, b).sum()
    assert abs(np.mean(signature(elements, a, 4000) == signature(elements, b, 4000)) - exact) < 0.03


def exact_classes(texts: list[str]) -> dict[int, int]:
    sets = [set(shingles(t).tolist()) for t in texts]
    label = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j in range(i):
            if label[i] != label[j] and len(a & sets[j]) >= 0.8 * len(a | sets[j]):
                old, new = max(label[i], label[j]), min(label[i], label[j])
                label = [new if x == old else x for x in label]
    return dict(enumerate(label))


def found_classes(spark, texts: list[str]) -> dict[int, int]:
    found = near_duplicate_classes(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    return {r.doc_id: r.class_id for r in found.collect()}


def test_classes_match_exact_similarities(spark):
    draw = random.Random(7)
    texts = []
    for _ in range(12):
        origin = words(draw, draw.choice([6, 60, 300]))
        for _ in range(12):
            copy = list(origin)
            for _ in range(draw.randrange(0, 1 + len(origin) // 50)):
                copy[draw.randrange(len(copy))] = "edited"
            texts.append(" ".join(copy))
    assert found_classes(spark, texts) == exact_classes(texts)


def test_copies_of_a_missing_original_find_each_other(spark):
    draw = random.Random(8)
    origin = words(draw, 300)
    texts = []
    for _ in range(700):
        copy = list(origin)
        for place in draw.sample(range(300), 5):
            copy[place] = f"edit{draw.randrange(10**6)}"
        texts.append(" ".join(copy))
    exact = exact_classes(texts)
    assert len(set(exact.values())) < 650
    assert found_classes(spark, texts) == exact


def test_odd_rows_have_classes(spark, documents, odd_rows):
    found = {r.doc_id: r.class_id for r in near_duplicates(spark, documents(odd_rows)).collect()}
    assert len(found) == len(odd_rows)
    assert found[6] == found[5] == 5 and found[3] == found[2] == 2 and found[1] == 1 and found[4] == 4


def test_no_documents_have_no_classes(spark, documents):
    assert near_duplicates(spark, documents([])).count() == 0
