"""Language identification with n-gram filters whose slots hold one bit for each language."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shiftcast.llm.session import prepare
from shiftcast.session import table_path

UNKNOWN = "und"
HASHES = 3
#: Slots for each learned n-gram, and most slots of a filter (32 MB for every 64 languages). Fuller
#: filters have more false hits, which are subtracted.
SLOTS_PER_NGRAM, MOST_SLOT_BITS = 16, 22
WORD = 64
#: Odd multipliers that send an n-gram to its slots.
MIXERS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9], np.uint64)
CHUNK = 1 << 20


@dataclass
class LanguageModel:
    """``filters[l // 64, slot]`` has bit l % 64 set if an n-gram of ``languages[l]`` was sent to that slot.

    ``false_hits[l]`` is how often an n-gram that language l lacks still seems to be there.
    """

    languages: list[str]
    filters: np.ndarray
    false_hits: np.ndarray


@cache
def letter_codes() -> np.ndarray:
    """By code point: a letter's own code, else a space."""
    return np.array([i if chr(i).isalpha() else 32 for i in range(0x110000)], np.uint32)


def ngrams(text: str) -> np.ndarray:
    """Codes of all three-character sequences of the lower-cased words, each word between spaces."""
    codes = letter_codes()[np.frombuffer(f" {text.lower()} ".encode("utf-32-le", "replace"), np.uint32)]
    blank = codes == 32
    codes = codes[~(blank & np.append(False, blank[:-1]))].astype(np.uint64)
    if len(codes) < 3:
        return np.zeros(0, np.uint64)
    return codes[:-2] << np.uint64(42) | codes[1:-1] << np.uint64(21) | codes[2:]


def slots(grams: np.ndarray, k: int, n_slots: int) -> np.ndarray:
    """The k-th slot of each n-gram in a filter of ``n_slots``, a power of 2."""
    return (grams ^ grams >> np.uint64(29)) * MIXERS[k] >> np.uint64(65 - n_slots.bit_length())


def language_shares(model: LanguageModel, text: str) -> np.ndarray | None:
    """The share of a text's n-grams that each language has, without the filters' false hits.

    None if the text has no letter.
    """
    hits, total = np.zeros(len(model.languages)), 0
    for start in range(0, len(text), CHUNK):
        grams = ngrams(text[start : start + CHUNK])
        places = [slots(grams, k, model.filters.shape[1]) for k in range(HASHES)]
        for word, languages in enumerate(model.filters):
            found = np.bitwise_and.reduce([languages[p] for p in places])
            own = hits[word * WORD : (word + 1) * WORD]
            own += [np.count_nonzero(found & np.uint64(1 << b)) for b in range(len(own))]
        total += len(grams)
    if not total:
        return None
    return np.clip((hits / total - model.false_hits) / (1 - model.false_hits + 1e-9), 0, 1)


def count_ngrams(batches):
    for batch in batches:
        for language, texts in batch.groupby("lang")["text"]:
            grams, n = np.unique(np.concatenate([ngrams(t) for t in texts]), return_counts=True)
            yield pd.DataFrame({"lang": language, "gram": grams.astype(np.int64), "n": n})


def learn_languages(documents: DataFrame, per_language: int = 1000, share: float = 0.3) -> LanguageModel:
    """Learn filters from labelled documents (``doc_id``, ``text``, ``lang``).

    Reads about ``per_language`` documents of each language, or all if there are fewer, chosen by a
    hash of doc_id. An n-gram enters a language's filter if it is at least ``share`` times as frequent
    there as in the language where it is most frequent. Rows with a null text or language are passed
    over. Spark builds the filters; only they reach the driver.
    """
    prepare(documents.sparkSession)
    sizes = {r["lang"]: r["count"] for r in documents.groupBy("lang").count().collect() if r["lang"] is not None}
    share_read = F.create_map(*(F.lit(x) for lang, n in sizes.items() for x in (lang, per_language / n)))
    drawn = F.shiftrightunsigned(F.xxhash64("doc_id"), 11) / 2.0**53
    sample = documents.filter(F.col("text").isNotNull() & (drawn < F.element_at(share_read, F.col("lang")))) if sizes else documents.limit(0)
    counts = (
        sample.select("lang", "text").mapInPandas(count_ngrams, "lang string, gram long, n long")
        .groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    )
    counts = counts.checkpoint()
    totals = counts.groupBy("lang").agg(F.sum("n").alias("total"))
    kept = (
        counts.join(F.broadcast(totals), "lang").withColumn("rate", F.col("n") / F.col("total"))
        .withColumn("top", F.max("rate").over(Window.partitionBy("gram")))
        .filter(F.col("rate") >= share * F.col("top")).select("lang", "gram").checkpoint()
    )
    found = {r["lang"]: r["count"] for r in kept.groupBy("lang").count().collect()}
    languages = sorted(found)
    bits = min(MOST_SLOT_BITS, (SLOTS_PER_NGRAM * sum(found.values())).bit_length())
    filters = np.zeros((-(-len(languages) // WORD), 1 << bits), np.uint64)
    masks = kept.mapInPandas(slot_masks(languages, 1 << bits), "word long, slot long, mask long")
    masks = masks.groupBy("word", "slot").agg(F.bit_or("mask").alias("mask")).toArrow()
    word, slot, mask = (masks[c].to_numpy() for c in ("word", "slot", "mask"))
    filters[word, slot] = mask.view(np.uint64)
    full = [np.mean(filters[n // WORD] >> np.uint64(n % WORD) & np.uint64(1)) for n in range(len(languages))]
    return LanguageModel(languages, filters, np.array(full) ** HASHES)


def slot_masks(languages: list[str], n_slots: int):
    """A function from rows of lang and gram to the bits that they set in the filters."""
    number = {language: n for n, language in enumerate(languages)}

    def masks(batches):
        for batch in batches:
            language = batch["lang"].map(number).to_numpy(np.uint64)
            grams = batch["gram"].to_numpy(np.int64).astype(np.uint64)
            mask = (np.uint64(1) << language % np.uint64(WORD)).view(np.int64)
            for k in range(HASHES):
                slot = slots(grams, k, n_slots).astype(np.int64)
                yield pd.DataFrame({"word": (language // np.uint64(WORD)).astype(np.int64), "slot": slot, "mask": mask})

    return masks


def identify(model: LanguageModel, text: Column) -> Column:
    """A struct of the most likely language (``lang``) and its part of all languages' shares (``score``).

    ``und`` with score 0 if the text is null or has no letter, or if no language was learned. Of
    languages with equal shares the first by name wins.
    """

    @F.pandas_udf("lang string, score double")
    def language_of(texts: pd.Series) -> pd.DataFrame:
        found = []
        for text in texts:
            shares = language_shares(model, text) if text and model.languages else None
            if shares is None:
                found.append((UNKNOWN, 0.0))
            else:
                best = int(np.argmax(shares))
                found.append((model.languages[best], float(shares[best] / max(shares.sum(), 1e-9))))
        return pd.DataFrame(found, columns=["lang", "score"])

    return language_of(text)


def held_out(doc_id: str = "doc_id") -> Column:
    """True for the third of documents that models never learn from."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 3 == 1


def language_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the language of every document with a model learned from two thirds of them."""
    documents = spark.read.parquet(table_path(folder, "documents"))
    model = learn_languages(documents.filter(~held_out()))
    return documents.select("doc_id", held_out().alias("held_out"), identify(model, F.col("text")).alias("found")).select(
        "doc_id", "held_out", F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score")
    )
