"""Language, quality and license rules on worked examples and against plain versions."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from shiftcast.llm.language import identify, language_predictions, language_shares, learn_languages, ngrams
from shiftcast.llm.licenses import BLOCK_END, NAMING, PHRASES, TEMPLATES, license_scan, scan_licenses
from shiftcast.llm.quality import beta_prior, host_failure_rates, judge, quality_verdicts, stats_of, text_stats

ENGLISH = "this is the house that we have seen with all of the other people from town"
GERMAN = "das ist ein Haus und wir haben es mit den anderen Leuten nicht gesehen"


def test_held_out_languages_are_recognised(spark, medium):
    found = language_predictions(spark, medium).join(spark.read.parquet(f"{medium}/documents.parquet").select("doc_id", "lang"), "doc_id")
    right, n = found.filter("held_out").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("double")), F.count("*")).first()
    assert n > 100 and right > 0.97


def test_texts_without_letters_have_no_language(spark, documents, odd_rows):
    rows = {r.doc_id: r for r in language_predictions(spark, documents(odd_rows)).collect()}
    assert len(rows) == len(odd_rows)
    assert {i for i, r in rows.items() if r.lang_pred == "und"} == {1, 2, 3, 9}
    assert all(0 <= r.score <= 1 for r in rows.values())


def test_nothing_learned_means_unknown(spark, documents):
    folder = documents([(1, ENGLISH, None, None)])
    model = learn_languages(spark.read.parquet(f"{folder}/documents.parquet"))
    assert spark.range(1).select(identify(model, F.lit(ENGLISH)).lang).first()[0] == "und"


def test_two_languages(spark):
    rows = [(i, t, lang) for i in range(20) for t, lang in ((ENGLISH, "en"), (GERMAN, "de"))]
    model = learn_languages(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    said = spark.createDataFrame([("the other house",), ("nicht das Haus",)], "t string").select(identify(model, F.col("t")).lang)
    assert [r[0] for r in said.collect()] == ["en", "de"]


def test_a_hundred_languages_are_told_apart(spark):
    draw = random.Random(10)
    letters = "abcdefghijklmnopqrstuvwxyzабвгдежзийклмнопрстуфхцчшщъыьэюя"
    words = {f"l{k:02}": ["".join(draw.choices(letters, k=5)) for _ in range(25)] for k in range(100)}
    texts = [(i, " ".join(draw.choices(own, k=60)), name) for i, (name, own) in enumerate(list(words.items()) * 3)]
    model = learn_languages(spark.createDataFrame(texts, "doc_id long, text string, lang string"))
    assert model.languages == sorted(words)
    known = {name: set(np.concatenate([ngrams(t) for _, t, own in texts if own == name]).tolist()) for name in words}
    for name, own in words.items():
        text = " ".join(draw.choices(own, k=30))
        shares = language_shares(model, text)
        assert model.languages[int(np.argmax(shares))] == name
        exact = np.mean([g in known[name] for g in ngrams(text).tolist()])
        assert abs(shares[model.languages.index(name)] - exact) < 0.1


def plain_stats(text: str) -> tuple[int, ...]:
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = Counter(zip(words, words[1:], words[2:]))
    again = {k + j for k in range(len(words) - 2) if windows[tuple(words[k : k + 3])] > 1 for j in range(3)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    repeated = sum(x in lines[:k] for k, x in enumerate(lines))
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines), repeated, len(again)


def test_counts_match_a_plain_version():
    draw = random.Random(3)
    for _ in range(300):
        text = "".join(draw.choice(["a", "b", "é ", "# ", "\n", " ", "\x1c", " ", "\v", "ab "]) for _ in range(draw.randrange(80)))
        assert text_stats(text) == plain_stats(text), repr(text)


def test_clean_documents_stay_even_at_a_bad_host(spark):
    clean = " ".join(f"word{k}" for k in range(80))
    bars = " ".join(f"word{k}" + " |" * (k % 3 == 0) for k in range(80))
    junk = "buy now " * 60
    rows = [(1, "good", clean), (2, "good", bars), (3, "bad", clean), (4, "bad", bars)]
    rows += [(10 + k, "bad", junk) for k in range(40)] + [(100 + k, "good", clean) for k in range(40)]
    measured = spark.createDataFrame(rows, "id long, host string, text string").select("id", "host", stats_of(F.col("text")).alias("stats"))
    kept = {r.id for r in judge(measured.cache()).filter("kept").collect()}
    assert {1, 2, 3} <= kept and not kept & {4, *range(10, 50)}


def test_the_host_prior_agrees_with_the_most_likely_one(spark):
    draw = np.random.default_rng(5)
    n = draw.integers(1, 60, 800)
    failures = draw.binomial(n, draw.beta(2, 6, 800))
    mean, strength = beta_prior(spark.createDataFrame(pd.DataFrame({"n": n, "failures": failures})))
    seen = Counter(zip(n.tolist(), failures.tolist(), strict=True))

    def likelihood(m: float, s: float) -> float:
        def log_beta(a: float, b: float) -> float:
            return math.lgamma(a) + math.lgamma(b) - math.lgamma(a + b)

        return sum(times * (log_beta(k + m * s, size - k + s - m * s) - log_beta(m * s, s - m * s)) for (size, k), times in seen.items())

    best = max(((m / 100, 1.1**s) for m in range(15, 36) for s in range(5, 40)), key=lambda x: likelihood(*x))
    assert abs(mean - best[0]) < 0.02 and 0.7 < strength / best[1] < 1.4


def test_one_bad_document_does_not_condemn_its_host(spark):
    clean = " ".join(f"word{k}" for k in range(80))
    bars = " ".join(f"word{k}" + " |" * (k % 3 == 0) for k in range(80))
    junk = "buy now " * 60
    stats = spark.createDataFrame([(clean,), (bars,), (junk,)], "text string").select("text", stats_of(F.col("text")).alias("stats")).cache()
    one_each = [(f"h{k}", junk if k % 3 == 0 else clean) for k in range(300)]
    pairs = [("pair", junk), ("pair", bars), *((f"g{k}", clean) for k in range(50) for _ in range(9)), *(("bad", x) for x in [junk] * 60 + [bars])]
    rates = host_failure_rates(spark.createDataFrame(one_each, "host string, text string").join(stats, "text")).collect()
    assert all(abs(r.host_rate - 1 / 3) < 0.01 for r in rates)
    judged = judge(spark.createDataFrame(pairs, "host string, text string").join(stats, "text"))
    assert {(r.host, r.kept) for r in judged.filter(F.col("text") == bars).collect()} == {("pair", True), ("bad", False)}


def test_odd_texts_fail_quality_without_an_error(spark, documents, odd_rows):
    rows = {r.doc_id: r for r in quality_verdicts(spark, documents(odd_rows)).collect()}
    assert len(rows) == len(odd_rows)
    assert rows[1].n_words == rows[2].n_words == 0 and not rows[1].kept


def test_license_phrases_and_notices(spark):
    texts = [
        "Under the MIT-License. And mit\nLICENSE", "admit license", "general  public license, apache license", None,
        "some words\nLicensed under CC BY-NC 3.0.\nmore words", "Released under a license of MIT origin",
        "Redistribution and use in source and binary forms, with or without\nmodification, are permitted if the following conditions are met:",
        "MİT license é mit license",
    ]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    rows = sorted(scan_licenses(docs).collect())
    base = [(r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels) for r in rows]
    assert base[:4] == [(7, 2, 2, 5, "mit"), (2, 0, None, None, ""), (5, 2, 0, 3, "apache,gpl"), (0, 0, None, None, "")]
    assert base[7] == (5, 1, 3, 3, "mit")
    assert [r.labels for r in rows[4:7]] == ["cc-by-nc", "mit", "bsd"]
    assert all(0 <= r.score <= 1 for r in rows)


def test_notices_need_the_name_of_their_license_and_words_close_together(spark):
    far = " and so on ".join(["they were released", "under", "the", "mit", "then a license"])
    texts = [
        "Released under the BSD License", "Released under the Apache License", far, f"{far} released under the MIT license",
        "Released under the license of MIT", "This work is licensed under the GNU Mozilla Public License, version 3",
    ]
    rows = sorted(scan_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")).collect())
    assert [r.labels for r in rows] == ["", "apache", "", "mit", "mit", ""]


def test_every_license_of_a_block_is_named(spark):
    texts = {
        "This Source Code Form is subject to the terms of the Mozilla Public License. Licensed under CC BY 4.0": "cc-by,mpl",
        "Licensed under CC BY-NC-SA 4.0": "cc-by-nc-sa", "Licensed under CC BY-ND 4.0": "cc-by-nd", "Licensed under CC BY-SA 3.0": "cc-by-sa",
        "Licensed under CC BY 4.0 and CC BY-NC 4.0": "cc-by,cc-by-nc", "Licensed under CC BY 4.0, pictures licensed under CC BY-NC 4.0": "cc-by,cc-by-nc",
    }
    rows = scan_licenses(spark.createDataFrame(list(texts.items()), "text string, doc_id string")).collect()
    assert [(r.doc_id, r.labels) for r in rows] == [(x, x) for x in texts.values()]


def plain_labels(text: str) -> set[str]:
    """All notices contained in any span of any block, tried one by one."""
    found = {label for phrase, label in PHRASES.items() if f" {phrase} " in f" {' '.join(re.findall('[0-9a-z]+', text.lower()))} "}
    for block in re.split(BLOCK_END, text):
        words = re.findall("[0-9a-z]+", block.lower())
        for notice, label in TEMPLATES.items():
            run = re.findall("[0-9a-z]+", notice.lower())
            others = {"sa", "nc", "nd"} if "cc" in run else {"lesser", "affero"} if "general" in run else set()
            for start in range(len(words)):
                for end in range(start + 1, min(len(words), start + math.ceil(len(run) / 0.8)) + 1):
                    near = set(words[start:end])
                    if set(run) & NAMING <= near and not (others - set(run)) & near and len(near & set(run)) >= 0.8 * len(set(run)):
                        found.add(label)
    return found


def test_notices_are_found_like_in_an_exhaustive_search(spark):
    draw, texts = random.Random(6), []
    for _ in range(300):
        words = " and ".join(draw.choices(list(TEMPLATES), k=draw.randrange(1, 4))).split()
        for _ in range(draw.randrange(6)):
            k = draw.randrange(len(words))
            words[k : k + draw.randrange(2)] = draw.choice([[], ["lesser"], ["other\n\n"], ["NC"], ["words"], ["MIT"], ["x", "y"]])
        texts.append(" ".join(words))
    rows = scan_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")).collect()
    assert len(rows) == len(texts)
    for r in rows:
        assert set(filter(None, r.labels.split(","))) == plain_labels(texts[r.doc_id]), texts[r.doc_id]


def test_odd_and_repeated_rows_keep_their_own_license_result(spark, documents, odd_rows):
    rows = [*odd_rows, (50, "the mit license", "en", "a"), (50, "the mit license", "en", "a")]
    assert license_scan(spark, documents(rows)).count() == len(rows)


def test_an_empty_table_has_no_licenses(spark):
    assert scan_licenses(spark.createDataFrame([], "doc_id long, text string")).count() == 0
