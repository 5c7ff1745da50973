"""Bottom-k sketches of a text's shingles, which tell how alike texts are without reading them again."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SHINGLE_WORDS = 5
SIZE = 64
#: Hashes are numbers from 0 to 2^48 - 1.
HASH_BITS = 48


def sketch(text: Column, size: int = SIZE) -> Column:
    """The ``size`` smallest different hashes of the text's five-word shingles, ascending.

    Words are lower-cased and split at white space. A text of fewer than five words is one
    shingle; null counts as the empty text, which has one shingle without words.
    """
    words = F.filter(F.split(F.lower(F.coalesce(text, F.lit(""))), r"\s+"), lambda w: w != "")

    def hashes(w: Column) -> Column:
        starts = F.sequence(F.lit(1), F.greatest(F.size(w) - SHINGLE_WORDS + 1, F.lit(1)))
        return F.transform(starts, lambda i: F.shiftrightunsigned(F.xxhash64(F.slice(w, i, SHINGLE_WORDS)), 64 - HASH_BITS))

    # The outer transform binds the words once; named inside the inner one they would be split again for each shingle.
    shingles = F.transform(F.array(words), hashes)[0]
    return F.slice(F.array_distinct(F.sort_array(shingles)), 1, size)


def union_sketch(a: Column, b: Column, size: int = SIZE) -> Column:
    return F.slice(F.sort_array(F.array_union(a, b)), 1, size)


def resemblance(a: Column, b: Column, size: int = SIZE) -> Column:
    """Estimated shared shingles as a share of all shingles of two texts; exact for texts of up to ``size`` shingles together."""
    both = union_sketch(a, b, size)
    return F.size(F.array_intersect(F.array_intersect(both, a), b)) / F.size(both)


def distinct_shingles(a: Column, size: int = SIZE) -> Column:
    """Estimated number of different shingles; exact below ``size``."""
    largest = F.element_at(a, -1) / F.lit(float(2**HASH_BITS))
    return F.when(F.size(a) < size, F.size(a).cast("double")).otherwise((size - 1) / largest)


def containment(a: Column, b: Column, size: int = SIZE) -> Column:
    """Estimated share of the first text's shingles that the second text has too."""
    shared = resemblance(a, b, size) * distinct_shingles(union_sketch(a, b, size), size)
    return F.least(shared / distinct_shingles(a, size), F.lit(1.0))


def merge_sketches(parts: DataFrame, groups: list[str], size: int = SIZE) -> DataFrame:
    """The sketch of each group's texts together, from the sketches of its parts in column ``sketch``."""
    smallest = Window.partitionBy(*groups).orderBy("_hash")
    return (
        parts.select(*groups, F.explode("sketch").alias("_hash")).distinct()
        .withColumn("_rank", F.row_number().over(smallest)).filter(F.col("_rank") <= size)
        .groupBy(*groups).agg(F.sort_array(F.collect_list("_hash")).alias("sketch"))
    )


def as_text(a: Column) -> Column:
    """A sketch as a string of 12 hexadecimal digits for each hash."""
    return F.array_join(F.transform(a, lambda h: F.lpad(F.lower(F.hex(h)), HASH_BITS // 4, "0")), "")


def edit_likeness(versions: DataFrame) -> DataFrame:
    """Compare each text's fingerprint with that of its edited version and of a neighbour.

    ``versions`` has doc_id, text, sketch, edited and next_sketch. ``kept_in_edited`` is the estimated
    share of the text's shingles that the edited version still has, ``distinct_shingles`` their number.
    """
    sketched = versions.withColumn("edited_sketch", sketch(F.col("edited")))
    return sketched.select(
        "doc_id",
        F.length(F.coalesce("text", F.lit(""))).cast("long").alias("n_chars"),
        F.sha2(F.encode("edited", "UTF-8"), 256).alias("edited_sha256"),
        as_text(F.col("sketch")).alias("fingerprint"),
        as_text(F.col("edited_sketch")).alias("edited_fingerprint"),
        resemblance(F.col("sketch"), F.col("edited_sketch")).alias("near_edited"),
        resemblance(F.col("sketch"), F.col("next_sketch")).alias("near_next"),
        containment(F.col("sketch"), F.col("edited_sketch")).alias("kept_in_edited"),
        distinct_shingles(F.col("sketch")).alias("distinct_shingles"),
    )
