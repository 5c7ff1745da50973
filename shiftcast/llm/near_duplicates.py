"""Classes of near-duplicate documents, found with weighted minwise signatures from hashed darts."""

from __future__ import annotations

import hashlib
import math
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shiftcast.llm.session import prepare
from shiftcast.session import table_path

SHINGLE_WORDS = 5
SIMILARITY = 0.8
#: Texts of similarity 0.8 share none of 32 bands of 5 with probability 3e-6.
BANDS, BAND_ROWS = 32, 5
COORDINATES = BANDS * BAND_ROWS
#: 64-bit numbers in a text's parity marks.
MARKS = 16
#: Members of a mixed bucket that one task compares with the others.
SLICE = 4096
#: Bits of the filter that finds texts to compare; 1 MB.
FILTER_BITS = 1 << 23
U = np.uint64
#: Odd constants that spread and combine hashes.
BASE, CELL, LAYER, ORDINAL = U(0x9E3779B97F4A7C15), U(0xD6E8FEB86659FD93), U(0xA0761D6478BD642F), U(0xE7037ED1A0B428DB)
#: Chances that a cell of unit area has at most 0, 1, 2, ... darts.
AT_MOST = np.cumsum([math.exp(-1) / math.factorial(n) for n in range(18)])


def mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ x >> U(30)) * U(0xBF58476D1CE4E5B9)
    x = (x ^ x >> U(27)) * U(0x94D049BB133111EB)
    return x ^ x >> U(31)


def fraction(x: np.ndarray) -> np.ndarray:
    return (x >> U(11)).astype(np.float64) / 2.0**53


@cache
def powers(bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of BASE and of its inverse modulo 2^64, for texts of up to 2^bits bytes."""
    inverse = pow(int(BASE), -1, 1 << 64)
    return tuple(np.cumprod(np.append(U(1), np.full(1 << bits, b, U))) for b in (BASE, U(inverse)))


def word_hashes(text: str) -> np.ndarray:
    """Hashes of the words (letters, digits and all characters outside ASCII), in lower case."""
    data = np.frombuffer(text.lower().encode("utf-8", "replace"), np.uint8)
    inside = (data >= 128) | (data >= 97) & (data <= 122) | (data >= 48) & (data <= 57)
    edges = np.flatnonzero(np.diff(np.concatenate(([False], inside, [False]))))
    up, down = powers(max(12, len(data).bit_length()))
    sums = np.append(U(0), np.cumsum((data + U(1)) * up[: len(data)]))
    return mix((sums[edges[1::2]] - sums[edges[::2]]) * down[edges[::2]])


def shingles(text: str) -> np.ndarray:
    """Different hashes of all runs of five words, sorted. A shorter text is one shingle, one without words none."""
    words = word_hashes(text)
    width = min(SHINGLE_WORDS, len(words))
    if not width:
        return words
    runs = np.zeros(len(words) - width + 1, U)
    for k in range(width):
        runs = (runs + words[k : len(runs) + k]) * BASE
    return np.unique(mix(runs))


def signature(elements: np.ndarray, weights: np.ndarray, coordinates: int = COORDINATES) -> np.ndarray:
    """Weighted minwise signature: two sets agree in a coordinate as often as their weighted Jaccard similarity.

    Darts fall on cells of each element's region, one unit of weight wide and one unit of rank
    high, about one dart to a cell, at places that depend only on the cell. Each dart belongs to
    one coordinate, which keeps its earliest dart within the weight. Ranks are added until every
    coordinate has a dart.
    """
    layers = np.ceil(weights).astype(np.int64)
    element = np.repeat(np.arange(len(elements)), layers)
    layer = np.arange(len(element)) - np.repeat(np.cumsum(layers) - layers, layers)
    column = mix(elements[element] + layer.astype(U) * LAYER)
    ranks = max(1, math.ceil(coordinates * (math.log(coordinates) + 3) / weights.sum()))
    while True:
        cells = mix(column[:, None] + np.arange(1, ranks + 1, dtype=U) * CELL)
        darts = np.searchsorted(AT_MOST, fraction(cells).ravel())
        cell = np.repeat(np.arange(cells.size), darts)
        ordinal = np.arange(len(cell)) - np.repeat(np.cumsum(darts) - darts, darts)
        dart = mix(cells.ravel()[cell] + (ordinal.astype(U) + U(1)) * ORDINAL)
        where = cell // ranks
        hit = layer[where] + fraction(mix(dart + LAYER)) < weights[element[where]]
        rank = (cell % ranks + fraction(mix(dart + CELL)))[hit]
        dart = dart[hit]
        last_to_first = np.argsort(-rank, kind="stable")
        kept = np.zeros(coordinates, U)
        kept[(dart % U(coordinates))[last_to_first]] = dart[last_to_first]
        if kept.all():
            return kept
        ranks *= 2


def band_keys(kept: np.ndarray) -> np.ndarray:
    """One hash for each band of the signature."""
    keys = np.arange(1, BANDS + 1, dtype=U)
    for row in kept.reshape(BANDS, BAND_ROWS).T:
        keys = mix(keys * BASE + row)
    return keys.view(np.int64)


def content_of(elements: np.ndarray) -> bytes:
    return hashlib.blake2b(elements.tobytes(), digest_size=16).digest()


def signed(text: Column) -> Column:
    """A struct of a digest of the text's shingles and its band keys; null for a null text."""

    @F.pandas_udf("content binary, bands array<long>")
    def sign(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for text in texts:
            elements = None if text is None else shingles(text)
            if elements is None:
                rows.append((None, None))
            elif not len(elements):
                rows.append((content_of(elements), []))
            else:
                rows.append((content_of(elements), band_keys(signature(elements, np.ones(len(elements))))))
        return pd.DataFrame(rows, columns=["content", "bands"])

    return sign(text)


def parity_marks(elements: np.ndarray) -> np.ndarray:
    """One bit for each of 64 * MARKS classes of shingles: whether the text has an odd number of them.

    Two texts differ in at least as many shingles as their marks differ in bits.
    """
    odd = np.bincount((elements % U(64 * MARKS)).astype(np.int64), minlength=64 * MARKS) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def shingles_of(text: Column) -> Column:
    """A struct of the digest, the shingle hashes and the parity marks of a text."""

    @F.pandas_udf("content binary, elements array<long>, marks array<long>")
    def cut(texts: pd.Series) -> pd.DataFrame:
        found = [shingles(text or "") for text in texts]
        return pd.DataFrame({
            "content": [content_of(x) for x in found],
            "elements": [x.view(np.int64) for x in found],
            "marks": [parity_marks(x) for x in found],
        })

    return cut(text)


def shared_buckets(sets: DataFrame) -> DataFrame:
    """The buckets (``key``) of each node, without those it has to itself; ``n`` is a bucket's size."""
    members = sets.select("node", F.explode("bands").alias("key"))
    crowded = members.groupBy("key").agg(F.count("*").alias("n")).filter(F.col("n") > 1)
    return members.join(crowded, "key")


def candidate_links(members: DataFrame) -> DataFrame:
    """Link each member of a bucket to the bucket's hub, so that a bucket of n gives n - 1 links.

    The hub is the member that shares buckets with most others: in a group of edited copies that
    is the text they were made from, which is nearest to all.
    """
    central = members.groupBy("node").agg(F.sum("n").alias("near"))
    members = members.select("node", "key").join(central, "node")
    hubs = members.groupBy("key").agg(F.max(F.struct("near", (-F.col("node")).alias("minus"))).alias("hub"))
    return (
        members.join(hubs.select("key", (-F.col("hub.minus")).alias("hub")), "key")
        .filter(F.col("node") != F.col("hub"))
        .select("node", "hub").distinct()
    )


def open_pairs(members: DataFrame, labels: DataFrame, elements: DataFrame, similarity: float) -> DataFrame:
    """All pairs of texts that share a bucket, are in different components and may be similar.

    Only pairs whose marks or sizes prove them less similar are left out. ``gap`` is the least
    number of shingles in which a pair differs, as a share of its shingles. The members of a
    bucket's largest component are compared with the others only.
    """
    labelled = members.select("key", "node").join(labels, "node")
    parts = labelled.groupBy("key", "label").agg(F.count("*").alias("n"))
    mixed = parts.groupBy("key").agg(F.max(F.struct("n", "label")).alias("main"), F.sum("n").alias("all")).filter("main.n < all")
    mixed = mixed.select("key", F.col("main.label").alias("main"), F.ceil((F.col("all") - F.col("main.n")) / SLICE).alias("slices"))
    marked = (
        labelled.join(mixed, "key")
        .join(elements.select("node", F.size("elements").alias("size"), "marks"), "node").checkpoint()
    )
    each = marked.withColumn("slice", F.explode(F.sequence(F.lit(0).cast("long"), F.col("slices") - 1)))
    others = marked.filter(F.col("label") != F.col("main")).select(
        "key", F.pmod(F.xxhash64("node"), "slices").alias("slice"), F.col("node").alias("hub"),
        F.col("label").alias("hub_label"), F.col("size").alias("hub_size"), F.col("marks").alias("hub_marks"),
    )
    bits = sum(F.bit_count(F.col("marks")[k].bitwiseXOR(F.col("hub_marks")[k])) for k in range(MARKS))
    differ = F.greatest(bits, F.abs(F.col("size") - F.col("hub_size")))
    once = (F.col("label") == F.col("main")) | (F.col("node") < F.col("hub"))
    return (
        each.join(others, ["key", "slice"])
        .filter((F.col("label") != F.col("hub_label")) & once)
        .select("node", "hub", (differ / (F.col("size") + F.col("hub_size"))).alias("gap"))
        .filter(F.col("gap") <= (1 - similarity) / (1 + similarity) + 1e-9)
        .select(F.least("node", "hub").alias("node"), F.greatest("node", "hub").alias("hub"), "gap").distinct()
    )


def likely_among(rows: DataFrame, column: str, ids: DataFrame) -> DataFrame:
    """The rows whose ``column`` has a value of ``ids`` (one column), and a few others.

    A table of at most FILTER_BITS / 64 masks has a bit for each id's hash. It spares a join most of the
    rows that it would drop, and lets more of them pass the more ids there are.
    """

    def place(c: str) -> Column:
        return F.pmod(F.xxhash64(c), F.lit(FILTER_BITS))

    masks = ids.select(place(ids.columns[0]).alias("bit")).groupBy(F.floor(F.col("bit") / 64).alias("word"))
    masks = masks.agg(F.bit_or(F.expr("shiftleft(1L, cast(bit % 64 AS int))")).alias("mask"))
    marked = rows.withColumn("bit", place(column)).withColumn("word", F.floor(F.col("bit") / 64))
    found = marked.join(F.broadcast(masks), "word").filter(F.expr("bit_get(mask, cast(bit % 64 AS int)) = 1"))
    return found.select(rows.columns)


def similar_links(links: DataFrame, elements: DataFrame, similarity: float) -> DataFrame:
    """The links whose texts have at least this Jaccard similarity, computed from all their shingles.

    Shingles of texts without a link are left out before the joins, which would move them for nothing.
    """
    of_hub = elements.select(F.col("node").alias("hub"), F.col("elements").alias("hub_elements"))
    of_hub = likely_among(of_hub, "hub", links.select("hub"))
    elements = likely_among(elements.select("node", "elements"), "node", links.select("node"))
    shared = F.size(F.array_intersect("elements", "hub_elements"))
    joined = links.join(elements, "node").join(of_hub, "hub")
    return joined.filter(shared >= similarity * (F.size("elements") + F.size("hub_elements") - shared)).select(links.columns)


def components(labels: DataFrame, links: DataFrame) -> DataFrame:
    """Join the components (``label``) of nodes along links (``a``, ``b``) between labels.

    In each round a component joins its smallest neighbour and the links between joined ones are
    carried over, until none are left. All tables stay distributed.
    """
    links = links.select("a", "b").distinct().checkpoint()
    while not links.isEmpty():
        both = links.union(links.select("b", "a"))
        joins = both.groupBy("a").agg(F.min("b").alias("b")).select("a", F.least("a", "b").alias("to")).checkpoint()
        labels = (
            labels.join(joins, F.col("label") == F.col("a"), "left")
            .select("node", F.coalesce("to", "label").alias("label")).checkpoint()
        )
        ends = joins.select(F.col("a").alias("b"), F.col("to").alias("other"))
        links = (
            links.join(joins, "a").join(ends, "b")
            .filter(F.col("to") != F.col("other"))
            .select(F.least("to", "other").alias("a"), F.greatest("to", "other").alias("b")).distinct().checkpoint()
        )
    return labels


def settle(pairs: DataFrame, labels: DataFrame, elements: DataFrame, similarity: float) -> tuple[DataFrame, list[DataFrame]]:
    """Compare pairs until each is either in one component or known to be less similar.

    Each text's nearest partners come first, as the components that they join make most other
    comparisons needless. Returns the labels and the links found.
    """
    found = []
    most = 4
    nearest = F.row_number().over(Window.partitionBy("node").orderBy("gap", "hub"))
    while True:
        of_hub = labels.select(F.col("node").alias("hub"), F.col("label").alias("b"))
        apart = pairs.join(labels.withColumnRenamed("label", "a"), "node").join(of_hub, "hub").filter(F.col("a") != F.col("b"))
        apart = apart.withColumn("nearest", nearest).checkpoint()
        if apart.isEmpty():
            return labels, found
        links = similar_links(apart.filter(F.col("nearest") <= most).select("node", "hub", "a", "b"), elements, similarity).checkpoint()
        found.append(links.select("node", "hub"))
        labels = components(labels, links)
        pairs = apart.filter(F.col("nearest") > most).select("node", "hub", "gap")
        most *= 8


def near_duplicate_classes(documents: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """One row for each document (doc_id, text) with the class of near-duplicates it belongs to.

    ``class_id`` is the smallest doc_id of the class. Texts with equal shingles are copies and
    enter the search once. Texts without a word are copies of each other; a null text is alone.
    ``links`` is how many verified links the document's text has to other texts.
    """
    prepare(documents.sparkSession)
    rows = documents.select("doc_id", signed(F.col("text")).alias("s")).select("doc_id", "s.*").checkpoint()
    sets = (
        rows.filter(F.col("content").isNotNull())
        .groupBy("content").agg(F.min("doc_id").alias("doc_id"), F.first("bands").alias("bands"))
        .withColumn("node", F.monotonically_increasing_id()).checkpoint()
    )
    members = shared_buckets(sets).checkpoint()
    links = candidate_links(members).checkpoint()
    linked = links.select("node").union(links.select("hub")).distinct()
    wanted = sets.join(linked, "node").select("node", "content", "doc_id")
    texts = documents.select("doc_id", "text").join(wanted, "doc_id").select("node", "content", shingles_of(F.col("text")).alias("s"))
    elements = texts.filter(F.col("content") == F.col("s.content")).select("node", "s.elements", "s.marks").dropDuplicates(["node"]).checkpoint()
    similar = similar_links(links, elements, similarity).checkpoint()
    alone = linked.select("node", F.col("node").alias("label"))
    labels = components(alone, similar.select(F.col("node").alias("a"), F.col("hub").alias("b")))
    labels, more = settle(open_pairs(members, labels, elements, similarity), labels, elements, similarity)
    for links in more:
        similar = similar.union(links)
    degree = similar.union(similar.select("hub", "node")).distinct().groupBy("node").agg(F.count("*").alias("links"))
    classed = (
        sets.select("node", "content", "doc_id").join(labels, "node", "left").join(degree, "node", "left")
        .select("content", "doc_id", F.coalesce("label", "node").alias("label"), F.coalesce("links", F.lit(0)).alias("links"))
    ).checkpoint()
    names = classed.groupBy("label").agg(F.min("doc_id").alias("class_id")).checkpoint()
    classed = classed.join(names, "label").select("content", "class_id", "links")
    return rows.join(classed, "content", "left").select(
        "doc_id", F.coalesce("class_id", "doc_id").alias("class_id"), F.coalesce("links", F.lit(0)).alias("links")
    )


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate classes of all documents: five-word shingles, similarity of at least 0.8."""
    return near_duplicate_classes(spark.read.parquet(table_path(folder, "documents")))
