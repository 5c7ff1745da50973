"""License notices in documents: exact phrases, and text blocks that contain most words of a known notice."""

from __future__ import annotations

import math
import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shiftcast.llm.session import prepare
from shiftcast.session import table_path

#: Phrases that name a license, and their labels.
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}
#: Usual notices, and their labels.
TEMPLATES = {
    "Released under the MIT License": "mit",
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated"
    " documentation files": "mit",
    "Licensed under the Apache License, Version 2.0": "apache",
    "This work is licensed under the GNU General Public License, version 3": "gpl",
    "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General"
    " Public License": "gpl",
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that"
    " the following conditions are met": "bsd",
    "This Source Code Form is subject to the terms of the Mozilla Public License": "mpl",
    "Licensed under CC BY 4.0": "cc-by",
    "Licensed under CC BY-SA 4.0": "cc-by-sa",
    "Licensed under CC BY-NC 4.0": "cc-by-nc",
    "Licensed under CC BY-ND 4.0": "cc-by-nd",
    "Licensed under CC BY-NC-SA 4.0": "cc-by-nc-sa",
    "Licensed under CC BY-NC-ND 4.0": "cc-by-nc-nd",
    "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this"
    " work": "cc0",
    "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General"
    " Public License": "lgpl",
    "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General"
    " Public License": "agpl",
    "This program and the accompanying materials are made available under the terms of the Eclipse Public License": "epl",
    "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby"
    " granted": "isc",
    "Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the software and"
    " accompanying documentation covered by this license": "boost",
    "This software is provided 'as-is', without any express or implied warranty. In no event will the authors be held"
    " liable for any damages arising from the use of this software": "zlib",
    "This is free and unencumbered software released into the public domain": "unlicense",
}
#: Words that tell one license from another. A notice's own ones must all be there.
NAMING = {
    "mit", "apache", "general", "public", "mozilla", "eclipse", "cc", "by", "sa", "nc", "nd", "lesser", "affero",
    "associated", "organization", "unencumbered",
}
#: Words that make another license of the one that a word names. A notice without them ends before the first of them.
VARIANTS = {"cc": {"sa", "nc", "nd"}, "general": {"lesser", "affero"}}
#: Share of a notice's words that a block must have, within a span of at most the notice's length divided by it.
THRESHOLD = 0.8

#: Word characters are digits, ASCII letters and all characters outside ASCII.
WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]"
GAP = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
#: A block ends at an empty line or at a line that ends a sentence, so that wrapped paragraphs stay whole.
BLOCK_END = r"\n\s*\n|(?<=[.:;!?])\s*\n"


def phrase_pattern(phrases: list[str]) -> str:
    """Matches any phrase as consecutive whole words, in either case of ASCII letters."""
    ways = "|".join(GAP.join(phrase.split()) for phrase in phrases)
    return f"(?<!{WORD})(?i:{ways})(?!{WORD})"


def words_of(text: Column) -> Column:
    return F.filter(F.split(F.lower(text), GAP), lambda w: w != "")


def word_count(text: Column) -> Column:
    return F.regexp_count(text, F.lit(f"{WORD}+")).cast("long")


def phrase_columns(text: Column, phrases: dict[str, str]) -> dict[str, Column]:
    """Places of all phrases: how many, the first and last as word numbers from 0, and their labels."""
    any_phrase = phrase_pattern(list(phrases))
    n_base = F.regexp_count(text, F.lit(any_phrase)).cast("long")
    head = F.regexp_replace(text, f"(?s){any_phrase}.*", "")
    before_last = F.regexp_extract(text, f"(?s)^(.*){any_phrase}", 1)
    has = F.regexp_count(text, F.lit(any_phrase)) > 0
    labels = [
        F.when(F.regexp_count(text, F.lit(phrase_pattern([p for p, x in phrases.items() if x == label]))) > 0, label)
        for label in sorted(set(phrases.values()))
    ]
    return {
        "n_base": n_base,
        "first_word": F.when(has, word_count(head)),
        "last_word": F.when(has, word_count(before_last)),
        "base": F.when(has, F.array_compact(F.array(*labels))).otherwise(F.array().cast("array<string>")),
    }


def order_notices(notices: dict[str, str], frequency: dict[str, int], threshold: float) -> tuple[dict[str, int], list[dict]]:
    """Number the notices' words from the rarest in the corpus on, and order each notice's words by it.

    A block with ``needed`` of a notice's words must have one of its ``prefix``, the rarest ones.
    """
    runs = {notice: re.findall(r"[0-9a-z]+", notice.lower()) for notice in notices}
    words = {notice: set(run) for notice, run in runs.items()}
    ranked = sorted(set().union(*words.values()), key=lambda w: (frequency.get(w, 0), w))
    rank = {word: k for k, word in enumerate(ranked)}
    ordered = []
    for notice, label in notices.items():
        ids = sorted(rank[w] for w in words[notice])
        needed = needed_words(len(ids), threshold)
        ordered.append({
            "label": label, "ids": ids, "needed": needed, "prefix": ids[: len(ids) - needed + 1],
            "words": sorted(words[notice]), "names": sorted(words[notice] & NAMING),
            "others": sorted(set().union(*(VARIANTS.get(w, set()) for w in words[notice])) - words[notice]),
            "span": math.ceil(len(runs[notice]) / threshold - 1e-9),
        })
    return rank, ordered


def needed_words(size: int, threshold: float) -> int:
    return math.ceil(threshold * size - 1e-9)


def closest_words(words: Column, notice_words: Column, names: Column, others: Column, span: Column) -> Column:
    """The most words of a notice in any span of a block that has all words naming its license; null if none has.

    A span ends before the first word of ``others``, which would name another license.
    """

    def until(near: Column) -> Column:
        places = F.filter(F.transform(others, lambda w: F.array_position(near, w).cast("int") - 1), lambda at: at >= 0)
        return F.slice(near, F.lit(1), F.coalesce(F.array_min(places), F.size(near)))

    def shared_from(word: Column, place: Column) -> Column:
        near = until(F.slice(words, place + 1, span))
        named = F.size(F.array_except(names, near)) == 0
        return F.when(F.array_contains(notice_words, word) & named, F.size(F.array_intersect(notice_words, near)))

    return F.array_max(F.transform(words, shared_from))


def similar_blocks(blocks: DataFrame, rank: dict[str, int], ordered: list[dict]) -> DataFrame:
    """Join text blocks (``row``, ``block``) with the notices that they contain.

    Exact: a pair is a candidate if it shares a prefix word, if the block is long enough, and if
    enough words follow the shared one on both sides; candidates are then compared in full, and the
    shared words must stand close together, with those that name the license. The notices are
    broadcast; their number is fixed by the caller. Returns row, label and containment of every match.
    """
    number = F.create_map(*(F.lit(x) for pair in rank.items() for x in pair))
    known = F.array_intersect(words_of(F.col("block")), F.lit(list(rank)))
    probes = (
        blocks.select("row", "block", F.monotonically_increasing_id().alias("at"), known.alias("known"))
        .select("row", "block", "at", F.sort_array(F.transform("known", lambda w: F.element_at(number, w))).alias("ids"))
        .select("row", "block", "at", "ids", F.posexplode("ids").alias("place", "id"))
    )
    prefixes = [
        F.struct(
            F.lit(k).alias("notice"), F.lit(n["label"]).alias("label"), F.lit(n["needed"]).alias("needed"),
            F.lit(n["ids"]).alias("notice_ids"), F.lit(place).alias("notice_place"), F.lit(i).alias("id"),
            F.lit(n["words"]).alias("notice_words"), F.array(*map(F.lit, n["names"])).cast("array<string>").alias("names"),
            F.array(*map(F.lit, n["others"])).cast("array<string>").alias("others"), F.lit(n["span"]).alias("span"),
        )
        for k, n in enumerate(ordered)
        for place, i in enumerate(n["prefix"])
    ]
    index = blocks.sparkSession.range(1).select(F.inline(F.array(*prefixes)))
    left = F.least(F.size("ids") - F.col("place"), F.size("notice_ids") - F.col("notice_place"))
    shared = F.size(F.array_intersect("ids", "notice_ids"))
    return (
        probes.join(F.broadcast(index), "id")
        .filter((F.size("ids") >= F.col("needed")) & (left >= F.col("needed")))
        .filter(shared >= F.col("needed"))
        .dropDuplicates(["at", "notice"])
        .withColumn("words", words_of(F.col("block")))
        .withColumn("close", closest_words(*map(F.col, ("words", "notice_words", "names", "others", "span"))))
        .filter(F.col("close") >= F.col("needed"))
        .select("row", "label", (F.col("close") / F.size("notice_ids")).alias("containment"))
    )


def scan_licenses(
    documents: DataFrame, notices: dict[str, str] = TEMPLATES, phrases: dict[str, str] = PHRASES, threshold: float = THRESHOLD
) -> DataFrame:
    """License labels of each document (doc_id, text), from phrases and from blocks like a notice.

    The text is read once: documents whose words could hold a notice keep their text for the
    join, the others only their counts. A null text counts as empty. Repeated rows each get their
    own result.
    """
    prepare(documents.sparkSession)
    text = F.coalesce("text", F.lit(""))
    word_sets = [sorted(set(re.findall(r"[0-9a-z]+", n.lower()))) for n in notices]
    vocabulary = sorted(set().union(*word_sets))
    may_hold = [F.size(F.array_intersect("known", F.lit(w))) >= needed_words(len(w), threshold) for w in word_sets]
    scanned = (
        documents.select("doc_id", text.alias("text"))
        .withColumn("words", words_of(F.col("text")))
        .select("*", F.size("words").cast("long").alias("n_words"), F.array_intersect("words", F.lit(vocabulary)).alias("known"))
        .select(
            "doc_id", "n_words", "known",
            *(column.alias(name) for name, column in phrase_columns(F.col("text"), phrases).items()),
            F.when(F.greatest(*may_hold), F.col("text")).alias("text"),
            F.monotonically_increasing_id().alias("row"),
        )
        .checkpoint()
    )
    seen = scanned.select(F.explode("known").alias("word")).groupBy("word").count().collect()
    rank, ordered = order_notices(notices, {r["word"]: r["count"] for r in seen}, threshold)
    blocks = scanned.filter(F.col("text").isNotNull()).select("row", F.explode(F.split("text", BLOCK_END)).alias("block"))
    found = similar_blocks(blocks, rank, ordered).groupBy("row").agg(
        F.collect_set("label").alias("found"), F.max("containment").alias("containment")
    )
    labels = F.array_union("base", F.coalesce("found", F.array().cast("array<string>")))
    return scanned.join(found, "row", "left").select(
        "doc_id", "n_words", "n_base", "first_word", "last_word",
        F.array_join(F.sort_array("base"), ",").alias("base_labels"),
        F.array_join(F.sort_array(labels), ",").alias("labels"),
        F.when(F.col("n_base") > 0, 1.0).otherwise(F.coalesce("containment", F.lit(0.0))).alias("score"),
    )


def license_scan(spark: SparkSession, folder: str) -> DataFrame:
    """License notices in all documents."""
    return scan_licenses(spark.read.parquet(table_path(folder, "documents")))
