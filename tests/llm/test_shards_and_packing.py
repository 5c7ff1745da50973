"""Sharding, numbering and sequence packing against their laws and an exhaustive search."""

from __future__ import annotations

import itertools
import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from shiftcast.llm.numbering import number_rows, number_sorted
from shiftcast.llm.packing import fullest_combination, pack, plan_sequences, sequence_packing
from shiftcast.llm.shards import kd_tree, shard_documents


def test_numbers_have_no_gaps_in_any_group(spark):
    rows = spark.range(500).selectExpr("id", "if(id % 3 = 0, 'hot', cast(id % 7 as string)) as g")
    found = defaultdict(list)
    for r in number_rows(rows, ["g"], ["id"], "n", 500).collect():
        found[r.g].append(r.n)
    assert all(sorted(n) == list(range(len(n))) for n in found.values())


def test_values_are_numbered_in_sorted_order(spark):
    values = [f"https://host/{i % 300}" for i in range(900)] + ["", "é"]
    found = number_sorted(spark.createDataFrame([(v,) for v in values], "v string"), "v", "n").collect()
    assert sorted((r.n, r.v) for r in found) == list(enumerate(sorted(set(values))))


def plain_leaves(groups: list[tuple[list[int], int]], leaves: int) -> list[list[tuple[list[int], int]]]:
    if leaves == 1:
        return [groups]
    widest = max(range(2), key=lambda d: max(at[d] for at, _ in groups) - min(at[d] for at, _ in groups))
    groups = sorted(groups, key=lambda g: g[0][widest])
    low = (leaves + 1) // 2
    want = sum(size for _, size in groups) * low / leaves
    upto = [0, *itertools.accumulate(size for _, size in groups)]
    cut = min(range(len(upto)), key=lambda k: abs(upto[k] - want))
    return plain_leaves(groups[:cut], low) + plain_leaves(groups[cut:], leaves - low)


def test_the_tree_is_cut_at_weighted_medians(spark):
    draw = random.Random(9)
    groups = [([x, y], draw.randrange(1, 1000)) for x, y in zip(draw.sample(range(10**12), 400), draw.sample(range(10**11), 400))]
    rows = spark.createDataFrame(groups, "at array<long>, bytes long")
    tree = kd_tree(rows, 2, -(-sum(size for _, size in groups) // 6))
    found = defaultdict(set)
    for r in rows.select("at", tree.node_of(F.col("at")).alias("node")).collect():
        found[r.node].add(tuple(r["at"]))
    assert {frozenset(x) for x in found.values()} == {frozenset(tuple(at) for at, _ in leaf) for leaf in plain_leaves(groups, 6)}


def test_sources_that_begin_alike_are_told_apart(spark, documents):
    rows = [(i, f"{i:06} some text", "en", f"https://example.org/{i % 8}") for i in range(1600)]
    folder = documents(rows)
    source = {i: s for i, _, _, s in rows}
    sources = defaultdict(set)
    for r in shard_documents(spark, folder).collect():
        sources[r.shard].add(source[r.doc_id])
    assert len(sources) == 8 and all(len(s) <= 2 for s in sources.values())


def test_shards_are_even_and_keep_equal_texts_together(spark, documents):
    draw = random.Random(1)
    rows = [(i, "x" * draw.randrange(50, 400) + str(i // 2), draw.choice(["en", "fr", None]), f"s{i % 9}") for i in range(2000)]
    rows += [(5000 + i, "copy", "en", f"s{i % 5}") for i in range(100)]
    out = shard_documents(spark, documents(rows)).collect()
    assert len(out) == len(rows)
    size, slots, shard_of = defaultdict(int), defaultdict(list), defaultdict(set)
    texts = {r[0]: r[1] for r in rows}
    for r in out:
        assert (r["size"], r.text_crc32) == (len(texts[r.doc_id]) + 1, zlib.crc32(texts[r.doc_id].encode()))
        size[r.shard] += r["size"]
        slots[r.shard].append(r.slot)
        shard_of[texts[r.doc_id]].add(r.shard)
    assert sorted(size) == list(range(8))
    assert max(size.values()) < 1.03 * min(size.values())
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert all(len(s) == 1 for s in shard_of.values())


def test_odd_and_empty_tables_are_sharded(spark, documents, odd_rows):
    assert shard_documents(spark, documents(odd_rows)).count() == len(odd_rows)


def test_no_rows_give_no_shards(spark, documents):
    assert shard_documents(spark, documents([])).count() == 0


def test_the_fullest_combination_is_found():
    draw = random.Random(2)
    for _ in range(200):
        lengths = [draw.randrange(1, 20) for _ in range(7)]
        room = draw.randrange(0, 60)
        sums = {sum(c) for k in range(8) for c in itertools.combinations(lengths, k)}
        counts = {x: lengths.count(x) for x in lengths}
        chosen = fullest_combination(counts, room)
        assert all(n <= counts[x] for x, n in chosen.items())
        assert sum(x * n for x, n in chosen.items()) == max(s for s in sums if s <= room)


def test_the_plan_uses_each_piece_once():
    plan = plan_sequences({700: 3, 324: 3, 1024: 2, 1: 1000}, 1024)
    assert plan[:, 2].max() + 1 == 6
    assert pytest.approx(6) == (700 * 3 + 324 * 3 + 2048 + 1000) / 1024 + 24 / 1024


def test_lengths_beyond_the_capacity_are_refused(spark):
    with pytest.raises(ValueError):
        pack(spark.createDataFrame([(1, 0, 2000)], "doc_id long, piece int, length long"))


def test_packed_pieces_hold_every_token_once(spark, documents, odd_rows):
    rows = [*odd_rows, (20, "a <|endoftext|> b", "en", "a")]
    out = sequence_packing(spark, documents(rows)).collect()
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    pieces, places = defaultdict(list), defaultdict(list)
    for r in out:
        pieces[r.doc_id].append(r)
        places[r.sequence_id].append((r.offset, r.length))
    for doc_id, text, *_ in rows:
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], "<u4")
        own = sorted(pieces[doc_id], key=lambda r: r.piece)
        assert [r.piece for r in own] == list(range(-(-len(ids) // 1024)))
        assert all(r.length == 1024 for r in own[1:])
        assert sum(r.length for r in own) == len(ids)
        assert all(zlib.crc32(ids[r.start : r.start + r.length].tobytes()) == r.ids_crc32 for r in own)
    for placed in places.values():
        placed.sort()
        assert [o for o, _ in placed] == [sum(n for _, n in placed[:k]) for k in range(len(placed))]
        assert sum(n for _, n in placed) <= 1024
