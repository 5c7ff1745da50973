"""Byte-pair encoding for vocabularies of lower-case words, and decoding."""

from __future__ import annotations

import json
import os
import unicodedata
from functools import cache, cached_property
from heapq import heapify, heappop, heappush
from itertools import groupby

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from shiftcast.llm.vocabulary import byte_of_character
from shiftcast.llm.session import prepare
from shiftcast.session import table_path

WORD_END = "</w>"
NEVER = np.iinfo(np.int64).max
#: Texts are encoded in groups of about so many characters, and up to twice so many words are remembered.
GROUP_CHARS, REMEMBERED = 1 << 20, 300_000
#: Words of more symbols are merged one at a time.
LONG_WORD = 200


class WordEncoder:
    """Encodes words by a guess that is checked, and by merging only where the guess fails.

    Every symbol of a word is a byte, the last one with the word's end. A token that is not a
    single symbol has one merge (``rank``) of a ``left`` and a ``right`` token.
    """

    def __init__(self, path: str):
        self.path = path
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        vocabulary = spec["model"]["vocab"]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.names = {i: name for name, i in (vocabulary | self.special).items()}
        size = max(self.names) + 1
        self.rank, self.left, self.right = np.full(size, -1), np.zeros(size, np.int64), np.zeros(size, np.int64)
        merges = [(a, b, a.removesuffix(WORD_END) + b) for a, b in spec["model"]["merges"]]
        a, b, self.merged = np.array([[vocabulary[x] for x in m] for m in merges], np.int64).T
        self.rank[self.merged], self.left[self.merged], self.right[self.merged] = np.arange(len(merges)), a, b
        keys = a << 32 | b
        self.key_order = np.argsort(keys)
        self.keys = np.append(keys[self.key_order], NEVER)
        self.vocabulary = vocabulary
        self.reachable = self.reachable_tokens()
        self.longest = max(map(len, self.reachable))
        self.byte = byte_of_character()
        self.character = {byte: c for c, byte in self.byte.items()}
        pattern = next(p["pattern"]["Regex"] for p in spec["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split")
        self.word_pattern = regex.compile(pattern)
        self.special_pattern = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")")
        self.known: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}

    def merge_ranks(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """The rank of the merge of each a with its b; NEVER where there is none or where b is -1."""
        key = a << 32 | b
        at = np.searchsorted(self.keys, key)
        return np.where(self.keys[at] == key, np.append(self.key_order, 0)[at], NEVER)

    def compatible(self, a: np.ndarray, b: np.ndarray, until: np.ndarray | None = None) -> np.ndarray:
        """Whether tokens a and b can stand side by side: no merge joins a part of a to a part of b.

        Goes back in time through the pieces at the border. Two pieces would be joined if their
        merge came before those that made each part of a larger piece; of equal merges the left
        one comes first. ``until`` ends the time looked at, by default never.
        """
        fits = np.ones(len(a), bool)
        at = np.arange(len(a))
        a_ends = np.full(len(a), NEVER) if until is None else until
        b_ends = np.full(len(a), NEVER) if until is None else until - 1
        while len(at):
            joined = self.merge_ranks(a, b)
            clash = (joined < a_ends) & (joined <= b_ends)
            fits[at[clash]] = False
            undo_a = self.rank[a] > self.rank[b]
            a_ends, b_ends = np.where(undo_a, self.rank[a], a_ends), np.where(undo_a, b_ends, self.rank[b])
            going_on = ~clash & (np.maximum(self.rank[a], self.rank[b]) >= 0)
            a, b = np.where(undo_a, self.right[a], a), np.where(undo_a, b, self.left[b])
            at, a, b, a_ends, b_ends = (x[going_on] for x in (at, a, b, a_ends, b_ends))
        return fits

    def reachable_tokens(self) -> dict[str, int]:
        """The tokens that merging makes of their own text; no others can be in an encoding."""
        merged = self.merged
        fits = self.compatible(self.left[merged], self.right[merged], self.rank[merged])
        good = dict.fromkeys(self.vocabulary.values(), True)
        for token, fit in zip(merged.tolist(), fits.tolist(), strict=True):
            good[token] = fit and good[int(self.left[token])] and good[int(self.right[token])]
        return {name: i for name, i in self.vocabulary.items() if good[i]}

    def guess(self, symbols: str) -> list[int]:
        """The longest token at each place, left to right, never leaving the word's end alone."""
        found, start, end = [], 0, len(symbols)
        whole = symbols + WORD_END
        while start < end:
            token = self.reachable.get(whole[start:]) if end - start <= self.longest else None
            stop = end
            if token is None:
                for stop in range(min(end - 1, start + self.longest), start, -1):
                    token = self.reachable.get(symbols[start:stop])
                    if token is not None:
                        break
            found.append(token)
            start = stop
        return found

    def merge(self, words: list[str]) -> list[list[int]]:
        """Apply the merges to all words side by side: in each the one of lowest rank, leftmost first, until none is left.

        A table holds the tokens of words of similar length, another the rank of each
        neighbouring pair's merge.
        """
        results = [self.merge_long(w) if len(w) > LONG_WORD else [] for w in words]
        short = sorted((k for k, w in enumerate(words) if len(w) <= LONG_WORD), key=lambda k: len(words[k]))
        for _, group in groupby(short, lambda k: len(words[k]).bit_length()):
            group = np.array(list(group))
            tokens = np.full((len(group), max(len(words[k]) for k in group) + 1), -1)
            for row, k in enumerate(group):
                symbols = words[k]
                tokens[row, : len(symbols)] = [self.vocabulary[c] for c in symbols[:-1]] + [self.vocabulary[symbols[-1] + WORD_END]]
            ranks = self.merge_ranks(tokens[:, :-1], tokens[:, 1:])
            while len(group):
                rows, best = np.arange(len(group)), ranks.argmin(1)
                lowest = ranks[rows, best]
                done = lowest == NEVER
                for row in np.flatnonzero(done):
                    results[group[row]] = tokens[row][tokens[row] >= 0].tolist()
                group, tokens, ranks, best, lowest = (x[~done] for x in (group, tokens, ranks, best, lowest))
                rows, width = np.arange(len(group)), tokens.shape[1]
                tokens[rows, best] = self.merged[lowest]
                tokens = tokens[np.arange(width) != best[:, None] + 1].reshape(len(group), width - 1)
                ranks = ranks[np.arange(width - 1) != best[:, None]].reshape(len(group), width - 2)
                for at in (best - 1, best):
                    inside = (at >= 0) & (at < width - 2)
                    row, at = rows[inside], at[inside]
                    ranks[row, at] = self.merge_ranks(tokens[row, at], tokens[row, at + 1])
        return results

    @cached_property
    def rank_of(self) -> dict[int, int]:
        """The rank of each merge by its pair of tokens."""
        return dict(zip(self.keys[:-1].tolist(), self.key_order.tolist(), strict=True))

    def merge_long(self, symbols: str) -> list[int]:
        """Apply the merges to one word, in time that hardly grows faster than its length.

        A heap holds the possible merges by rank and place. One whose tokens have changed since is
        passed over.
        """
        tokens = [self.vocabulary[c] for c in symbols[:-1]] + [self.vocabulary[symbols[-1] + WORD_END]]
        end = len(tokens)
        before, after = list(range(-1, end - 1)), list(range(1, end + 1))
        ranks = self.merge_ranks(np.array(tokens[:-1], np.int64), np.array(tokens[1:], np.int64))
        places = np.flatnonzero(ranks != NEVER)
        heap = (ranks[places] << 32 | places).tolist()
        heapify(heap)
        while heap:
            rank, at = divmod(heappop(heap), 1 << 32)
            gone = after[at]
            if gone == end or tokens[at] < 0 or self.rank_of.get(tokens[at] << 32 | tokens[gone]) != rank:
                continue
            tokens[at], tokens[gone] = int(self.merged[rank]), -1
            after[at] = after[gone]
            if after[at] < end:
                before[after[at]] = at
            for left, right in ((before[at], at), (at, after[at])):
                if left >= 0 and right < end:
                    new = self.rank_of.get(tokens[left] << 32 | tokens[right])
                    if new is not None:
                        heappush(heap, new << 32 | left)
        return [t for t in tokens if t >= 0]

    def learn(self, words: list[str]) -> None:
        """Encode new words: guess all, test all neighbouring tokens at once, merge those that fail."""
        symbols = ["".join(map(self.character.__getitem__, w.encode("utf-8", "replace"))) for w in words]
        guesses = [self.guess(s) for s in symbols]
        lengths = np.array([len(g) for g in guesses], np.int64)
        tokens = np.fromiter((t for g in guesses for t in g), np.int64, lengths.sum())
        word = np.repeat(np.arange(len(words)), lengths)
        inner = np.flatnonzero(word[1:] == word[:-1])
        pairs, at = np.unique(tokens[inner] << 32 | tokens[inner + 1], return_inverse=True)
        fits = self.compatible(pairs >> 32, pairs & 0xFFFFFFFF)[at]
        failed = np.unique(word[inner[~fits]]).tolist()
        for k, ids in zip(failed, self.merge([symbols[k] for k in failed]), strict=True):
            guesses[k] = ids
        for w, ids in zip(words, guesses, strict=True):
            self.known[w] = np.array(ids, "<u4").tobytes()

    @cached_property
    def library(self) -> Tokenizer:
        return Tokenizer.from_file(self.path)

    def words(self, text: str) -> list[str]:
        """The words of a text, normalised.

        Unicode versions differ in characters that Python's tables do not know yet; a text with
        one of them is split by the tokenizers library itself, which takes several times as long.
        """
        if not text.isascii() and any(unicodedata.category(c) == "Cn" for c in set(text)):
            split = self.library.pre_tokenizer.pre_tokenize_str(self.library.normalizer.normalize_str(text))
            return [bytes(map(self.byte.__getitem__, word)).decode("utf-8") for word, _ in split]
        text = unicodedata.normalize("NFC", text).replace("Σ", "σ").lower()
        return self.word_pattern.findall(text)

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of each text as little-endian unsigned 32-bit integers."""
        split = []
        for text in texts:
            if any(name in text for name in self.special):
                parts = self.special_pattern.split(text)
                split.append([w for k, p in enumerate(parts) for w in ([p] if k % 2 else self.words(p))])
            else:
                split.append(self.words(text))
        if len(self.known) > REMEMBERED:
            self.older, self.known = self.known, {}
        self.known |= {name: np.array([i], "<u4").tobytes() for name, i in self.special.items()}
        new = {w for words in split for w in words if w not in self.known}
        again = new & self.older.keys()
        self.known |= {w: self.older[w] for w in again}
        self.learn(list(new - again))
        return [b"".join(map(self.known.__getitem__, words)) for words in split]

    def decode(self, ids: bytes) -> str:
        """The tokens' names with spaces between, as vocabularies without a decoder are read."""
        return " ".join(map(self.names.__getitem__, np.frombuffer(ids, "<u4").tolist()))


@cache
def word_encoder(path: str) -> WordEncoder:
    return WordEncoder(path)


def groups_of(values: pd.Series):
    """Slices of a column with about GROUP_CHARS characters or bytes each."""
    sizes = values.str.len().fillna(0).cumsum() // GROUP_CHARS
    return [rows.index for _, rows in values.groupby(sizes.to_numpy())]


def encode(documents: DataFrame, tokenizer: str) -> DataFrame:
    """Token ids (``ids``, little-endian unsigned 32-bit) of each text (doc_id, text). Null counts as empty."""

    def run(batches):
        encoder = word_encoder(tokenizer)
        for batch in batches:
            for rows in groups_of(batch["text"]):
                part = batch.loc[rows]
                yield pd.DataFrame({"doc_id": part["doc_id"], "ids": encoder.encode([t or "" for t in part["text"]])})

    doc_type = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInPandas(run, f"doc_id {doc_type}, ids binary")


def decode(encoded: DataFrame, tokenizer: str) -> DataFrame:
    """Add the decoded ``text`` to rows of doc_id and ids."""

    def run(batches):
        encoder = word_encoder(tokenizer)
        for batch in batches:
            for rows in groups_of(batch["ids"]):
                part = batch.loc[rows]
                yield part.assign(text=[encoder.decode(ids) for ids in part["ids"]])

    doc_type = encoded.schema["doc_id"].dataType.simpleString()
    return encoded.select("doc_id", "ids").mapInPandas(run, f"doc_id {doc_type}, ids binary, text string")


def encoding_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Encode and decode all documents with the word vocabulary in $TOKENIZER_DIR; digests of ids and texts."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    prepare(spark)
    documents = spark.read.parquet(table_path(folder, "documents"))
    return decode(encode(documents, tokenizer), tokenizer).select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.encode("text", "UTF-8"), 256).alias("decoded_sha256"),
    )
