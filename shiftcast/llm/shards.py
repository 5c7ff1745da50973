"""Shards of near-equal bytes whose documents have similar metadata."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shiftcast.llm.numbering import number_rows, number_sorted
from shiftcast.llm.session import prepare
from shiftcast.session import table_path

#: A coordinate has 20 bits of the metadata value and 32 bits of the group's hash below them.
VALUE_BITS, HASH_BITS = 20, 32
BUCKETS = 1024
MAX_LEAVES = 100_000


class Tree:
    """Splits of a k-d tree in flat lists, and the expression that walks a row down to its leaf."""

    def __init__(self, leaves: int):
        self.leaves = [leaves]
        self.dimension, self.cut, self.child = [0], [0], [0]

    def split(self, node: int, dimension: int, cut: int) -> None:
        self.dimension[node], self.cut[node], self.child[node] = dimension, cut, len(self.leaves)
        low = (self.leaves[node] + 1) // 2
        for leaves in (low, self.leaves[node] - low):
            self.leaves.append(leaves)
            for column in (self.dimension, self.cut, self.child):
                column.append(0)

    def open_nodes(self) -> list[int]:
        return [n for n, leaves in enumerate(self.leaves) if leaves > 1 and not self.child[n]]

    def node_of(self, coordinates: Column) -> Column:
        """The deepest node so far that holds a row with these coordinates."""
        dimension, cut, child = (F.lit(x) for x in (self.dimension, self.cut, self.child))
        depth = max(self.leaves).bit_length() + 1

        def down(node: Column, _: Column) -> Column:
            above = F.get(coordinates, F.get(dimension, node)) >= F.get(cut, node)
            return F.when(F.get(child, node) > 0, F.get(child, node) + above.cast("int")).otherwise(node)

        return F.aggregate(F.sequence(F.lit(1), F.lit(depth)), F.lit(0), down)


def kd_tree(groups: DataFrame, dimensions: int, target_bytes: int) -> Tree:
    """Split recursively at weighted medians along the widest dimension.

    ``groups`` has ``at`` (an array of coordinates) and ``bytes``. A node that should end as k
    leaves of the target size is cut where ceil(k/2)/k of its bytes lie below, until k is 1. The
    medians come from histograms over ever narrower ranges, all nodes of a level at once; only
    one row for each open node reaches the driver (at most ``MAX_LEAVES``).
    """
    total = groups.agg(F.sum("bytes")).first()[0] or 0
    leaves = max(1, round(total / max(1, target_bytes)))
    if leaves > MAX_LEAVES:
        raise ValueError(f"{leaves} shards of {target_bytes} bytes; at most {MAX_LEAVES} are supported")
    tree = Tree(leaves)
    while opened := tree.open_nodes():
        here = groups.withColumn("node", tree.node_of(F.col("at")))
        here = here.filter(F.get(F.lit([int(n in set(opened)) for n in range(len(tree.leaves))]), F.col("node")) == 1)
        spans = [f(F.get("at", F.lit(d))) for d in range(dimensions) for f in (F.min, F.max)]
        found = {r[0]: r for r in here.groupBy("node").agg(F.sum("bytes"), *spans).collect()}
        ranges = {}
        for node in opened:
            if node not in found:
                tree.split(node, 0, 0)
                continue
            _, size, *ends = found[node]
            widest = max(range(dimensions), key=lambda d: ends[2 * d + 1] - ends[2 * d])
            low = (tree.leaves[node] + 1) // 2
            ranges[node] = [widest, ends[2 * widest], ends[2 * widest + 1] + 1, size * low / tree.leaves[node]]
        for node, (dimension, cut) in weighted_cuts(here, ranges, total / leaves / 1000).items():
            tree.split(node, dimension, cut)
    return tree


def weighted_cuts(here: DataFrame, ranges: dict[int, list], tolerance: float) -> dict[int, tuple[int, int]]:
    """For each node the coordinate below which its wanted bytes lie, as near as groups allow.

    ``ranges`` has, by node: dimension, lowest coordinate, end of the coordinates, wanted bytes.
    """
    cuts = {}
    while ranges:
        nodes = max(ranges) + 1
        dimension, low, end, want = (
            F.lit([type(x)(ranges.get(n, [0, 0, 1, 0.0])[k]) for n in range(nodes)])
            for k, x in enumerate((0, 0, 0, 0.0))
        )
        node, x = F.col("node"), F.get("at", F.get(dimension, F.col("node")))
        step = F.ceil((F.get(end, node) - F.get(low, node)) / BUCKETS)
        open_node = F.get(F.lit([int(n in ranges) for n in range(nodes)]), node) == 1
        histogram = (
            here.filter(open_node & (x >= F.get(low, node)) & (x < F.get(end, node)))
            .groupBy("node", F.floor((x - F.get(low, node)) / step).alias("bucket"))
            .agg(F.sum("bytes").alias("bytes"))
        )
        upto = Window.partitionBy("node").orderBy("bucket")
        crossing = (
            histogram.withColumn("upto", F.sum("bytes").over(upto))
            .filter((F.col("upto") >= F.get(want, node)) & (F.col("upto") - F.col("bytes") < F.get(want, node)))
            .select("node", "bucket", "bytes", "upto")
        )
        for n, bucket, size, total in crossing.collect():
            d, first, last, wanted = ranges.pop(n)
            width = -(-(last - first) // BUCKETS)
            first += bucket * width
            if width == 1 or size <= tolerance:
                nearer_end = total - wanted < wanted - (total - size)
                cuts[n] = (d, first + width * nearer_end)
            else:
                ranges[n] = [d, first, min(last, first + width), wanted - (total - size)]
    return cuts


def shard_documents(spark: SparkSession, folder: str, shards: int = 8) -> DataFrame:
    """Put every document into one of ``shards`` shards of near-equal bytes.

    The k-d tree splits along language, source and text length; languages and sources count by their
    place in sorted order. Documents with equal texts are
    one group and stay in one shard, under the smallest language and source among them; a null
    text has size 1 and counts as empty, null metadata counts as empty and sorts first, and an empty table gives no
    rows. ``slot`` numbers the documents of a shard from 0.
    """
    text = F.coalesce("text", F.lit(""))
    documents = spark.read.parquet(table_path(folder, "documents")).select(
        "doc_id",
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(F.encode(text, "UTF-8")).alias("text_crc32"),
        F.xxhash64(text).alias("copies"),
        F.coalesce("lang", F.lit("")).alias("lang"),
        F.coalesce("source", F.lit("")).alias("source"),
    )
    prepare(spark)
    values = [F.min("lang").alias("lang"), F.min("source").alias("source"), F.log2(F.max("size")).alias("x2")]
    groups = documents.groupBy("copies").agg(
        F.sum("size").alias("bytes"), F.count("*").alias("n"), *values
    ).checkpoint()
    groups = (
        groups.join(number_sorted(groups, "lang", "x0"), "lang").join(number_sorted(groups, "source", "x1"), "source")
        .drop("lang", "source").checkpoint()
    )
    stats = groups.agg(
        F.sum("n"), F.sum("bytes"), *(f(f"x{d}") for d in range(3) for f in (F.min, F.max))
    ).first()
    n_rows, total, *ends = stats
    scaled = [
        F.floor((F.col(f"x{d}") - (ends[2 * d] or 0)) * ((2**VALUE_BITS - 1) / ((ends[2 * d + 1] or 0) - (ends[2 * d] or 0) or 1)))
        for d in range(3)
    ]
    tie = F.shiftrightunsigned(F.xxhash64("copies"), 64 - HASH_BITS)
    groups = groups.select("copies", "bytes", F.array(*(x * 2**HASH_BITS + tie for x in scaled)).alias("at"))
    tree = kd_tree(groups, 3, -(-(total or 0) // shards))
    leaf = {node: k for k, node in enumerate(n for n, c in enumerate(tree.child) if not c)}
    numbers = F.lit([leaf.get(n, -1) for n in range(len(tree.child))])
    placed = groups.select("copies", F.get(numbers, tree.node_of(F.col("at"))).alias("shard"))
    rows = documents.drop("lang", "source").join(placed, "copies").drop("copies").checkpoint()
    return number_rows(rows, ["shard"], ["doc_id", "text_crc32"], "slot", n_rows or 0).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
