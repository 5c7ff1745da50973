"""Tokens of two vocabularies laid side by side over the same bytes."""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shiftcast.llm.packing import byte_level_encoder, token_ids
from shiftcast.llm.session import prepare
from shiftcast.session import scratch_path, table_path

#: A pair of ids in one number: the first vocabulary's id times this, plus the second's.
PAIR = 1 << 32
#: Up to this many different pairs, about 50 MB, their counts go to every executor; more are joined by a shuffle.
MOST_SENT_PAIRS = 1_000_000
COUNTS = ("n_a", "n_b", "n_groups", "n_links")


@cache
def byte_vocabulary(path: str) -> pa.Array:
    """The bytes of each id of a byte-level vocabulary; empty for unused ids."""
    encoder = byte_level_encoder(path)
    tokens = [b""] * encoder.n_vocab
    for token in encoder.token_byte_values():
        tokens[encoder.encode_single_token(token)] = token
    return pa.array(tokens, pa.binary())


@cache
def piece_vocabulary(path: str) -> tuple[sentencepiece.SentencePieceProcessor, pa.Array]:
    """A piece vocabulary's encoder and the bytes of each id: byte pieces as their byte, U+2581 as a space."""
    encoder = sentencepiece.SentencePieceProcessor(model_file=path)
    pieces = [
        bytes([int(encoder.id_to_piece(i)[3:5], 16)]) if encoder.is_byte(i) else encoder.id_to_piece(i).replace("▁", " ").encode()
        for i in range(encoder.vocab_size())
    ]
    return encoder, pa.array(pieces, pa.binary())


def flat(ids: list) -> pa.ListArray:
    """Lists of ids as one Arrow array."""
    offsets = np.append(0, np.cumsum([len(x) for x in ids])).astype(np.int32)
    values = np.concatenate([np.asarray(x, np.int32) for x in ids]) if len(ids) else np.zeros(0, np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values))


def spells(ids: pa.ListArray, vocabulary: pa.Array, texts: list[bytes]) -> list[bool]:
    """Whether the bytes of each list's tokens, joined, are the text."""
    joined = pc.binary_join(pa.ListArray.from_arrays(ids.offsets, vocabulary.take(ids.values)), b"")
    return [a == b for a, b in zip(joined.to_pylist(), texts, strict=True)]


def ends(ids: pa.ListArray, vocabulary: pa.Array, name: str) -> pa.Table:
    """One row for each token: its document, the byte offset at which it ends there, and its id."""
    document = pc.list_parent_indices(ids)
    lengths = pc.binary_length(vocabulary).cast(pa.int64()).take(ids.values)
    total = pc.cumulative_sum(lengths)
    before = np.append(0, total.to_numpy())[ids.offsets.to_numpy()]
    return pa.table({"document": document, "end": pc.subtract(total, pa.array(before).take(document)), name: ids.values})


def segments(a: pa.Table, b: pa.Table) -> tuple[pa.Table, pa.Array]:
    """The pairs of tokens that share bytes, in order, and whether both tokens end where a pair does.

    All ends of both vocabularies cut a text into segments. Each segment lies in one token of each, and
    each pair of overlapping tokens shares exactly one, so the tokens that end at or after it are its pair.
    """
    cut = a.join(b, ["document", "end"], join_type="full outer", use_threads=False)
    cut = cut.sort_by([("document", "ascending"), ("end", "ascending")]).combine_chunks()
    together = pc.and_(pc.is_valid(cut["a"]), pc.is_valid(cut["b"]))
    links = pa.table({"document": cut["document"], "a": pc.fill_null_backward(cut["a"]), "b": pc.fill_null_backward(cut["b"])})
    known = {side: pc.cumulative_sum(pc.is_valid(cut[side]).cast(pa.int32())) for side in ("a", "b")}
    return links, pa.table({"document": cut["document"], **known}).filter(together)


def group_texts(borders: pa.Table, tokens: dict[str, pa.Table], documents: int) -> tuple[np.ndarray, list[str]]:
    """How many groups each document has, and all of them written as ``a1,a2|b1;a3|b2,b3``."""
    sides = []
    for side, table in tokens.items():
        offsets = pa.array(np.append(0, borders[side].to_numpy()).astype(np.int32))
        words = table[side].combine_chunks().cast(pa.string())
        sides.append(pc.binary_join(pa.ListArray.from_arrays(offsets, words), ","))
    groups = pc.binary_join_element_wise(*sides, "|")
    counts = np.bincount(borders["document"].to_numpy(), minlength=documents)
    offsets = pa.array(np.append(0, np.cumsum(counts)).astype(np.int32))
    return counts, pc.binary_join(pa.ListArray.from_arrays(offsets, groups), ";").to_pylist()


def aligned_texts(texts: list[str], byte_path: str, piece_path: str) -> tuple[dict[str, np.ndarray], list[str], pa.Table]:
    """Counts and written groups of each text, and how often each pair of ids is linked in it.

    Both vocabularies see a text behind one space. A text that is empty, or that one of them cannot
    spell exactly, has no tokens.
    """
    first, (second, pieces) = byte_level_encoder(byte_path), piece_vocabulary(piece_path)
    tokens = byte_vocabulary(byte_path)
    a = flat([token_ids(first, f" {t}", special=False) if t else [] for t in texts])
    b = flat(second.encode(texts, num_threads=1) if texts else [])
    wanted = [f" {t}".encode() if t else b"" for t in texts]
    good = np.array([bool(t) and x and y for t, x, y in zip(texts, spells(a, tokens, wanted), spells(b, pieces, wanted), strict=True)], bool)
    places = np.flatnonzero(good)
    counts = {name: np.zeros(len(texts), np.int64) for name in COUNTS}
    written = [""] * len(texts)
    if not len(places):
        none = pa.array([], pa.int64())
        return counts, written, pa.table({"document": none, "pair": none, "links": none})
    a, b = a.take(pa.array(places)), b.take(pa.array(places))
    side = {"a": ends(a, tokens, "a"), "b": ends(b, pieces, "b")}
    links, borders = segments(side["a"], side["b"])
    groups, said = group_texts(borders, side, len(places))
    linked = np.bincount(links["document"].to_numpy(), minlength=len(places))
    for name, values in zip(COUNTS, (pc.list_value_length(a), pc.list_value_length(b), groups, linked), strict=True):
        counts[name][places] = values
    for place, text in zip(places, said, strict=True):
        written[place] = text
    pair = pc.add(pc.multiply(links["a"].cast(pa.int64()), PAIR), links["b"].cast(pa.int64()))
    pairs = pa.table({"document": pa.array(places).take(links["document"].combine_chunks()), "pair": pair})
    pairs = pairs.group_by(["document", "pair"], use_threads=False).aggregate([([], "count_all")]).rename_columns(["document", "pair", "links"])
    return counts, written, pairs.sort_by("document")


def aligned_documents(documents: DataFrame, byte_path: str, piece_path: str) -> DataFrame:
    """Each document's counts, digest of its groups, and linked id pairs (``pairs``) with their number (``links``)."""

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [t or "" for t in batch.column("text").to_pylist()]
            counts, written, pairs = aligned_texts(texts, byte_path, piece_path)
            each = np.bincount(pairs["document"].to_numpy(), minlength=len(texts))
            offsets = pa.array(np.append(0, np.cumsum(each)).astype(np.int32))
            lists = [pa.ListArray.from_arrays(offsets, pairs[c].combine_chunks()) for c in ("pair", "links")]
            digests = [hashlib.sha256(w.encode()).hexdigest() if w else "" for w in written]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *[pa.array(counts[c]) for c in COUNTS], pa.array(digests, pa.string()), *lists],
                ["doc_id", *COUNTS, "groups_sha256", "pairs", "links"],
            )

    id_type = documents.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {id_type}, {', '.join(f'{c} long' for c in COUNTS)}, groups_sha256 string, pairs array<long>, links array<long>"
    return documents.select("doc_id", "text").mapInArrow(align, schema)


def pair_counts(aligned: DataFrame) -> DataFrame:
    """How many links of the whole corpus hold each pair, and whether no other pair with its second id has more."""

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            table = pa.table({c: batch.column(c).flatten() for c in ("pairs", "links")})
            part = table.group_by("pairs", use_threads=False).aggregate([("links", "sum")]).select(["pairs", "links_sum"])
            yield from part.rename_columns(["pair", "n"]).combine_chunks().to_batches()

    counts = aligned.select("pairs", "links").mapInArrow(add_up, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n"))
    counts = counts.checkpoint()
    second = F.pmod("pair", F.lit(PAIR))
    highest = counts.groupBy(second.alias("b")).agg(F.max("n").alias("highest"))
    return counts.join(highest, second == F.col("b")).select("pair", "n", (F.col("n") == F.col("highest")).alias("best"))


def align(documents: DataFrame, byte_path: str, piece_path: str) -> DataFrame:
    """Align the tokens of two vocabularies over each document and count how often ids meet in the corpus.

    Returns a row for each document: doc_id, n_a and n_b (tokens), n_groups (stretches after which tokens of
    both end), n_links (overlapping pairs), n_best (links that are their second id's most frequent),
    count_sum (corpus-wide counts over the links) and groups_sha256. A null or empty text, and one
    that a vocabulary cannot spell, has zeros and an empty digest. Repeated rows each count and each give a row;
    an empty table gives none. Other columns are ignored.
    """
    spark = documents.sparkSession
    prepare(spark)
    path = scratch_path(spark, "aligned-tokens")
    aligned_documents(documents, byte_path, piece_path).withColumn("row", F.monotonically_increasing_id()).write.parquet(path)
    aligned = spark.read.parquet(path)
    known = pair_counts(aligned).checkpoint()
    if known.count() <= MOST_SENT_PAIRS:
        known = F.broadcast(known)
    met = aligned.select("row", F.explode(F.arrays_zip("pairs", "links")).alias("p")).select("row", F.col("p.pairs").alias("pair"), "p.links")
    sums = met.join(known, "pair").groupBy("row").agg(
        F.sum(F.when(F.col("best"), F.col("links")).otherwise(0)).alias("n_best"), F.sum(F.col("links") * F.col("n")).alias("count_sum")
    )
    rest = [F.coalesce(c, F.lit(0)).alias(c) for c in ("n_best", "count_sum")]
    return aligned.drop("pairs", "links").join(sums, "row", "left").select("doc_id", *COUNTS, *rest, "groups_sha256")


def token_alignment(spark: SparkSession, folder: str) -> DataFrame:
    """Byte-level tokens against pieces for all documents."""
    tokenizers = os.environ["TOKENIZER_DIR"]
    documents = spark.read.parquet(table_path(folder, "documents"))
    return align(documents, os.path.join(tokenizers, "byte_bpe_50k.json"), os.path.join(tokenizers, "piece_bpe_32k.model"))
