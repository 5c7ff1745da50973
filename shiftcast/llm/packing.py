"""Training sequences of a fixed number of tokens, packed from whole documents."""

from __future__ import annotations

import json
import os
import re
from functools import cache

import numpy as np
import pandas as pd
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shiftcast.llm.numbering import number_rows
from shiftcast.llm.vocabulary import byte_of_character
from shiftcast.llm.session import prepare
from shiftcast.session import table_path

#: How byte-level vocabularies of this kind split a text into the units that merges stay within.
UNITS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@cache
def byte_level_encoder(path: str) -> tiktoken.Encoding:
    """The vocabulary of a byte-level BPE file of the tokenizers library, its ids as merge ranks.

    Gives the same ids as that library, several times as fast. Requires ids in merge order.
    """
    with open(path, encoding="utf-8") as file:
        spec = json.load(file)
    byte = byte_of_character()
    special = {t["content"]: t["id"] for t in spec["added_tokens"]}
    ranks = {
        bytes(byte[c] for c in token): i for token, i in spec["model"]["vocab"].items() if token not in special
    }
    return tiktoken.Encoding(os.path.basename(path), pat_str=UNITS, mergeable_ranks=ranks, special_tokens=special)


#: A run of white space this long is encoded on its own: the pattern would need a stack as deep as the run.
LONG_BLANKS = re.compile(r"[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{10000,}")


@cache
def unit_encoder(encoder: tiktoken.Encoding) -> tiktoken.Encoding:
    """The same vocabulary for text that is a single unit."""
    ranks = {token: encoder.encode_single_token(token) for token in encoder.token_byte_values()}
    return tiktoken.Encoding(f"{encoder.name}-unit", pat_str=r"(?s:.+)", mergeable_ranks=ranks, special_tokens={})


def token_ids(encoder: tiktoken.Encoding, text: str, special: bool = True) -> np.ndarray:
    """The ids of a text of any length; with ``special``, special tokens' strings in it are those tokens."""
    allowed = "all" if special else set()

    def plain(part: str) -> np.ndarray:
        return encoder.encode_to_numpy(part, allowed_special=allowed, disallowed_special=())

    if len(text) < 10000 or not LONG_BLANKS.search(text):
        return plain(text)
    parts, start = [], 0
    for run in LONG_BLANKS.finditer(text):
        # The last blank before a word belongs to what follows, the others are one unit.
        end = run.end() - (run.end() < len(text))
        parts += [plain(text[start : run.start()]), unit_encoder(encoder).encode_to_numpy(text[run.start() : end])]
        start = end
    return np.concatenate([*parts, plain(text[start:])])


def token_pieces(documents: DataFrame, tokenizer: str, capacity: int = 1024, end_id: int = 2) -> DataFrame:
    """The token ids of each document, followed by ``end_id``, in pieces of at most ``capacity``.

    A document that fits is one piece. A longer one is cut so that all pieces but the first are
    full. A null text counts as empty and gives the end token alone. Returns doc_id, piece (from
    0), start (ids of the document before the piece) and ids (little-endian unsigned 32-bit).
    """

    def cut(batches):
        encoder = byte_level_encoder(tokenizer)
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["text"], strict=True):
                ids = np.append(token_ids(encoder, text or ""), end_id).astype("<u4")
                first = (len(ids) - 1) % capacity + 1
                edges = [0, *range(first, len(ids) + 1, capacity)]
                rows += [(doc_id, k, a, ids[a:b].tobytes()) for k, (a, b) in enumerate(zip(edges, edges[1:]))]
            yield pd.DataFrame(rows, columns=["doc_id", "piece", "start", "ids"])

    doc_type = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInPandas(cut, f"doc_id {doc_type}, piece int, start long, ids binary")


def fullest_combination(counts: dict[int, int], room: int) -> dict[int, int]:
    """Copies of each length whose sum comes nearest to ``room``, long ones preferred.

    Bit s of ``reach`` says that some of the lengths tried so far add up to s.
    """
    reach, steps = 1, []
    within = (1 << room + 1) - 1
    for length in sorted(counts, reverse=True):
        for _ in range(min(counts[length], room // length)):
            wider = reach | reach << length & within
            if wider == reach:
                break
            steps.append((length, reach))
            reach = wider
        if reach >> room:
            break
    left, chosen = reach.bit_length() - 1, {}
    for length, before in reversed(steps):
        if not before >> left & 1:
            chosen[length] = chosen.get(length, 0) + 1
            left -= length
    return chosen


def plan_sequences(counts: dict[int, int], capacity: int) -> np.ndarray:
    """Fill sequences with minimum slack, given how many pieces there are of each length.

    Each sequence takes the longest piece left and the combination that fills the rest best; the
    same filling is repeated as often as the pieces allow. The work depends on the number of
    different lengths, not of pieces. Returns rows (length, first piece of that length by number,
    first sequence, pieces in each sequence, offset there), sorted.
    """
    counts, used, sequence, plan = dict(counts), dict.fromkeys(counts, 0), 0, []
    while counts:
        longest = max(counts)
        rest = {k: n - (k == longest) for k, n in counts.items() if n > (k == longest)}
        filling = fullest_combination(rest, capacity - longest)
        filling[longest] = filling.get(longest, 0) + 1
        times = min(counts[k] // n for k, n in filling.items())
        offset = 0
        for length, n in sorted(filling.items(), reverse=True):
            plan.append((length, used[length], sequence, n, offset))
            offset += n * length
            used[length] += n * times
            counts[length] -= n * times
            if not counts[length]:
                del counts[length]
        sequence += times
    return np.array(sorted(plan), np.int64).reshape(-1, 5)


def pack(pieces: DataFrame, capacity: int = 1024) -> DataFrame:
    """Place pieces (doc_id, piece, length, more columns) in sequences of at most ``capacity``.

    Adds ``sequence_id`` and ``offset``. Only the number of pieces of each length, at most
    ``capacity`` rows, reaches the driver. ``pieces`` is read more than once and should be stored.
    """
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    if counts and not 0 < min(counts) <= max(counts) <= capacity:
        raise ValueError(f"lengths must be between 1 and {capacity}")
    plan = plan_sequences(counts, capacity)
    keys = plan[:, 0] << 48 | plan[:, 1]

    @F.pandas_udf("sequence_id long, offset long")
    def place(lengths: pd.Series, numbers: pd.Series) -> pd.DataFrame:
        at = plan[np.searchsorted(keys, lengths.to_numpy() << 48 | numbers.to_numpy(), "right") - 1]
        times, k = np.divmod(numbers.to_numpy() - at[:, 1], at[:, 3])
        return pd.DataFrame({"sequence_id": at[:, 2] + times, "offset": at[:, 4] + k * at[:, 0]})

    numbered = number_rows(pieces, ["length"], ["doc_id", "piece"], "_number", sum(counts.values()))
    return numbered.withColumn("_at", place("length", "_number")).select("*", "_at.*").drop("_at", "_number")


def packed_documents(documents: DataFrame, tokenizer: str, capacity: int = 1024) -> DataFrame:
    """Where each piece of each document lies in the packed sequences, with a checksum of its ids."""
    prepare(documents.sparkSession)
    pieces = token_pieces(documents, tokenizer, capacity).select(
        "doc_id", "piece", "start",
        (F.octet_length("ids") / 4).cast("long").alias("length"),
        F.crc32("ids").alias("ids_crc32"),
    )
    return pack(pieces.checkpoint(), capacity).select(
        "doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"
    )


def sequence_packing(spark: SparkSession, folder: str) -> DataFrame:
    """Pack all documents into sequences of 1024 tokens of the byte-level vocabulary in $TOKENIZER_DIR."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return packed_documents(spark.read.parquet(table_path(folder, "documents")), tokenizer)
