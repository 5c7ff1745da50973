"""Clusters and token alignments against plain versions that compare everything."""

from __future__ import annotations

import hashlib
import math
import os
import random
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

from shiftcast.llm.alignment import align, piece_vocabulary
from shiftcast.llm.centroids import MOST, Centroids, cluster, vector_clusters
from shiftcast.llm.packing import byte_level_encoder, token_ids
from shiftcast.llm.vocabulary import byte_of_character

FOLDER = os.environ["TOKENIZER_DIR"]
BYTE, PIECE = f"{FOLDER}/byte_bpe_50k.json", f"{FOLDER}/piece_bpe_32k.model"
VECTORS = "vec_id long, embedding array<float>, cluster string, distance int"


def plain_clusters(rows, clusters, rounds, dimensions):
    """Assign by comparing every vector with every centroid, in Python's unbounded integers."""
    kept = {i: [math.floor(64 * float(np.float32(x))) for x in v] for i, v in rows if v and len(v) == dimensions and all(x is not None and math.isfinite(x) for x in v)}
    first = sorted(kept, key=lambda i: hashlib.sha256(f"1:{i}".encode()).hexdigest())[:clusters]
    centres = [kept[i] for i in first]

    def nearest(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, c)), k) for k, c in enumerate(centres))

    for _ in range(rounds):
        members = {k: [v for v in kept.values() if nearest(v)[1] == k] for k in range(len(centres))}
        centres = [[sum(x) // len(m) for x in zip(*m)] if m else centres[k] for k, m in members.items()]
    found = {i: nearest(v) for i, v in kept.items()}
    inertia = Counter()
    for d, k in found.values():
        inertia[k] += d
    digest = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centres]
    return {i: (k, d, inertia[k], sum(inertia.values()), digest[k]) for i, (d, k) in found.items()}


def test_clusters_equal_full_comparison(spark):
    draw = random.Random(3)
    rows = [(i, [draw.gauss(i % 5, 1) for _ in range(8)]) for i in range(300)]
    rows += [(300 + i, rows[i][1]) for i in range(40)]
    rows += [(-1, None), (-2, []), (-3, [1.0] * 7), (-4, [None] + [1.0] * 7), (-5, [math.nan] * 8), (-6, [math.inf] * 8)]
    table = spark.createDataFrame([(i, v, "x", 1) for i, v in rows], VECTORS).repartition(5)
    for clusters, rounds in ((7, 3), (1, 2)):
        found = cluster(table, clusters, rounds, dimensions=8).collect()
        assert {r[0]: tuple(r)[1:] for r in found} == plain_clusters(rows, clusters, rounds, 8)


def test_few_no_and_huge_vectors(spark):
    empty = spark.createDataFrame([], VECTORS)
    assert cluster(empty).count() == 0
    rows = [(1, [3e38, -3e38], "", 0), (1, [0.0, 0.0], "", 0), (None, [1.0, 1.0], "", 0), (None, [1.0, 1.0], "", 0)]
    found = cluster(spark.createDataFrame(rows, VECTORS), dimensions=2, rounds=0).collect()
    assert len(found) == 4 and {r.distance for r in found} == {0}


def test_search_is_exact_for_ties_and_extremes():
    draw = np.random.default_rng(5)
    for spread in (2, 1000, MOST):
        vectors = draw.integers(-spread, spread, (500, 64), endpoint=True)
        centres = np.concatenate([vectors[:10], vectors[:3], draw.integers(-spread, spread, (5, 64))])
        apart = ((vectors[:, None] - centres[None]) ** 2).sum(axis=2)
        label, distance = Centroids.of(centres.tolist()).nearest(vectors)
        assert (label == apart.argmin(axis=1)).all() and (distance == apart.min(axis=1)).all()


def test_given_embeddings_match(spark, small):
    rows = [(r.vec_id, r.embedding) for r in spark.read.parquet(f"{small}/embeddings.parquet").collect()]
    assert {r[0]: tuple(r)[1:] for r in vector_clusters(spark, small).collect()} == plain_clusters(rows, 16, 3, 64)


def plain_alignment(rows):
    """Compare the byte ranges of every two tokens of a text."""
    byte, first = byte_of_character(), Tokenizer.from_file(BYTE)
    first.encode_special_tokens = True
    second, _ = piece_vocabulary(PIECE)
    out, pairs = [], Counter()
    for _, text in rows:
        a = [(i, bytes(byte[c] for c in first.id_to_token(i))) for i in first.encode(f" {text}", add_special_tokens=False).ids] if text else []
        b = []
        for i in second.encode(text or ""):
            piece = second.id_to_piece(i)
            b.append((i, bytes([int(piece[3:5], 16)]) if second.is_byte(i) else piece.replace("▁", " ").encode()))
        if not text or not b"".join(x for _, x in a) == b"".join(x for _, x in b) == f" {text}".encode():
            a, b = [], []
        ends = [np.cumsum([0] + [len(x) for _, x in side]).tolist() for side in (a, b)]
        shared = sorted(set(ends[0]) & set(ends[1]) - {0})
        groups = [
            "|".join(",".join(str(i) for (i, _), e in zip(side, edge[1:]) if low < e <= high) for side, edge in zip((a, b), ends))
            for low, high in zip([0, *shared], shared)
        ]
        links = [
            (a[i][0], b[j][0]) for i in range(len(a)) for j in range(len(b))
            if ends[0][i] < ends[1][j + 1] and ends[1][j] < ends[0][i + 1]
        ]
        pairs.update(links)
        out.append((len(a), len(b), len(groups), links, ";".join(groups)))
    best = Counter()
    for (_, j), n in pairs.items():
        best[j] = max(best[j], n)
    return [
        (n_a, n_b, n_g, len(links), sum(pairs[p] == best[p[1]] for p in links), sum(pairs[p] for p in links), hashlib.sha256(g.encode()).hexdigest() if g else "")
        for n_a, n_b, n_g, links, g in out
    ]


def test_alignment_equals_full_comparison(spark, documents, odd_rows):
    draw = random.Random(8)
    words = "the quick don't naïve 日本語 🎉 <|endoftext|> <s> 12345 \n\n tokenization   of\tunusual ▁ it's".split(" ")
    texts = [" ".join(draw.choices(words, k=draw.randrange(1, 60))) for _ in range(60)]
    texts = [t if i % 9 == 0 else t.replace("▁", "") for i, t in enumerate(texts)]
    rows = [(r[0], r[1][:3000] if r[1] else r[1]) for r in odd_rows] + [(100 + i, t) for i, t in enumerate([*texts, texts[1], texts[2]])]
    table = spark.read.parquet(f"{documents([(i, t, None, None) for i, t in rows])}/documents.parquet").repartition(3)
    found = {r.doc_id: tuple(r)[1:] for r in align(table, BYTE, PIECE).collect()}
    assert found == {i: x for (i, _), x in zip(rows, plain_alignment(rows), strict=True)}
    assert any(x[0] == 0 for x in found.values()) and max(x[0] for x in found.values()) > 50


def test_alignment_of_an_empty_table(spark):
    assert align(spark.createDataFrame([], "doc_id long, text string, pairs int"), BYTE, PIECE).count() == 0


@pytest.mark.parametrize("text", ["a" + " " * 12_000 + "b", "\n" * 15_000 + "x y", "q" + "\t \n" * 9000, " " * 11_000 + "\n1", " " * 10_001])
def test_long_runs_of_blanks_have_the_library_ids(text):
    expected = Tokenizer.from_file(BYTE).encode(text, add_special_tokens=False).ids
    assert token_ids(byte_level_encoder(BYTE), text).tolist() == expected
    assert len(token_ids(byte_level_encoder(BYTE), text * 80)) > 0
