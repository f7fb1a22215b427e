"""Identify languages with bit-sliced Bloom filters of letter n-grams.

Every slot of the filter is one machine word with a bit for each language, so a single look-up
returns all languages that use an n-gram. A text's n-grams are looked up at once and the set bits
counted for each language. A filter also answers for n-grams that it never saw, at a rate known
from how full it is; the counts are corrected for that rate, and the language that knows the
largest share of the text's n-grams is chosen.

The filters learn from a bounded sample of labelled documents; prediction reads texts only.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlens.llm.common import read_table

GRAM_CHARS = 3
SAMPLED_DOCUMENTS = 2000  # labelled documents that each language is learned from, about
MAX_GRAMS = 20_000  # most frequent n-grams that a language keeps
MIN_SHARE = 0.005  # of a language's sampled documents that must have an n-gram
MIN_SUPPORT = 0.3  # share of known n-grams under which a text is in no known language
UNKNOWN = "und"
_SLOTS_LOG2 = 19
_BLOCK_CHARS = 2_000_000
_MIX = (np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F))  # odd multipliers


_tables: dict[str, np.ndarray] = {}


def _letters() -> np.ndarray:
    """For every code point, whether it is a letter; made once in each process that needs it."""
    if "letters" not in _tables:
        _tables["letters"] = np.array([chr(c).isalpha() for c in range(0x110000)])
    return _tables["letters"]


def letter_grams(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The n-grams of texts as numbers, the text that each comes from, and which texts have letters.

    Letters count in lower case; anything between them, and either end of a text, is one space.
    """
    lowered = [f" {(t or '').lower()} " for t in texts]
    points = np.frombuffer("".join(lowered).encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
    owner = np.repeat(np.arange(len(texts)), [len(t) for t in lowered])
    letter = _letters()[points]
    has_letter = np.bincount(owner[letter], minlength=len(texts)) > 0
    # Of white space and signs in a row only the first stays.
    keep = letter | np.r_[True, letter[:-1] | (owner[1:] != owner[:-1])]
    letters, owner = np.where(letter, points, 32)[keep].astype(np.uint64), owner[keep]
    count = max(len(letters) - GRAM_CHARS + 1, 0)
    grams = np.zeros(count, np.uint64)
    for i in range(GRAM_CHARS):
        grams = (grams << np.uint64(21)) | letters[i : i + count]
    within = owner[:count] == owner[GRAM_CHARS - 1 :][:count]
    return grams[within], owner[:count][within], has_letter


@dataclass
class LanguageFilters:
    """``slots[i, w]`` has bit b set if language 64 * w + b uses an n-gram that falls on slot i."""

    languages: list[str]
    slots: np.ndarray

    @classmethod
    def build(cls, grams: dict[str, np.ndarray]) -> LanguageFilters:
        slots = np.zeros((1 << _SLOTS_LOG2, len(grams) // 64 + 1), np.uint64)
        for i, known in enumerate(grams.values()):
            for place in _places(known):
                slots[place, i // 64] |= np.uint64(1 << i % 64)
        return cls(list(grams), slots)

    def shares(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """For each text and language the share of n-grams it knows, and which texts have letters."""
        grams, owner, has_letter = letter_grams(texts)
        first, second = _places(grams)
        total = np.maximum(np.bincount(owner, minlength=len(texts)), 1)
        out = np.zeros((len(texts), len(self.languages)))
        for w in range(self.slots.shape[1]):
            masks = self.slots[first, w] & self.slots[second, w]
            for b in range(min(64, len(self.languages) - 64 * w)):
                bit = np.uint64(1 << b)
                known = np.bincount(owner[(masks & bit) != 0], minlength=len(texts)) / total
                false = np.mean((self.slots[:, w] & bit) != 0) ** 2  # both slots taken by chance
                out[:, 64 * w + b] = np.clip((known - false) / max(1 - false, 1e-9), 0, 1)
        return out, has_letter


def _places(grams: np.ndarray) -> list[np.ndarray]:
    """The two slots of each n-gram."""
    return [((grams * m) >> np.uint64(64 - _SLOTS_LOG2)).astype(np.int64) for m in _MIX]


def learn_languages(labelled: DataFrame) -> LanguageFilters:
    """Filters for the languages of ``labelled`` (``doc_id, text, lang``).

    About ``SAMPLED_DOCUMENTS`` documents of each language are read, chosen by a hash of their id,
    and each language keeps at most ``MAX_GRAMS`` n-grams, which are all that reaches the driver.
    """
    rows = labelled.select("doc_id", "text", "lang").where("lang is not null and text is not null and doc_id is not null")
    counts = {r.lang: r.n for r in rows.groupBy("lang").agg(F.count(F.lit(1)).alias("n")).collect()}
    if not counts:
        return LanguageFilters.build({})
    spark = labelled.sparkSession
    # One row for each language, like the counts.
    shares = spark.createDataFrame([(k, min(1.0, SAMPLED_DOCUMENTS / n)) for k, n in counts.items()], "lang string, share double")
    point = F.pmod(F.xxhash64("doc_id", F.lit("language")), F.lit(1_000_000)) / 1_000_000
    sample = rows.join(F.broadcast(shares), "lang").where(point < F.col("share")).select("lang", "text")

    def distinct_grams(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for lang, texts in batch.groupby("lang")["text"]:
                for text in texts:
                    grams = np.unique(letter_grams([text])[0]).astype(np.int64)
                    yield pd.DataFrame({"lang": lang, "gram": np.append(grams, -1)})  # -1 counts documents

    seen = sample.mapInPandas(distinct_grams, "lang string, gram long").groupBy("lang", "gram").agg(F.count(F.lit(1)).alias("n"))
    documents = F.max(F.when(F.col("gram") == -1, F.col("n"))).over(Window.partitionBy("lang"))
    place = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "gram"))
    kept = (
        seen.withColumn("documents", documents)
        .where(F.col("gram") >= 0)
        .withColumn("place", place)
        .where((F.col("place") <= MAX_GRAMS) & (F.col("n") >= MIN_SHARE * F.col("documents")))
        .select("lang", "gram")
        .toPandas()
    )
    order = sorted(counts, key=lambda k: (-counts[k], k))  # the most frequent first, for ties
    grams = {k: g.to_numpy(np.uint64) for k, g in kept.groupby("lang")["gram"]}
    return LanguageFilters.build({k: grams.get(k, np.zeros(0, np.uint64)) for k in order})


def language_of(spark: SparkSession, text: Column, filters: LanguageFilters) -> Column:
    """A struct of ``lang_pred`` and ``score``, the share of the text's n-grams that the language
    knows. A text without letters, or null, is ``und`` with score 0; so is every text if no language
    was learned. A text of unknown n-grams gets the most frequent language, with score 0."""
    shared = spark.sparkContext.broadcast((filters.languages, filters.slots))

    def predict(texts: list[str | None]) -> pd.DataFrame:
        languages, slots = shared.value
        if not languages or not texts:
            return pd.DataFrame({"lang_pred": [UNKNOWN] * len(texts), "score": [0.0] * len(texts)})
        shares, has_letter = LanguageFilters(languages, slots).shares(texts)
        best = shares.argmax(axis=1)
        names = np.where(has_letter, np.array(languages, object)[best], UNKNOWN)
        return pd.DataFrame({"lang_pred": names, "score": np.where(has_letter, shares.max(axis=1), 0.0)})

    @F.pandas_udf("lang_pred string, score double")
    def identify(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            ends = np.cumsum(texts.str.len().fillna(0).to_numpy()) // _BLOCK_CHARS
            yield pd.concat([predict(part.tolist()) for _, part in texts.groupby(ends)] or [predict([])], ignore_index=True)

    return identify(text)


def _held_out() -> Column:
    """A fixed quarter of the documents, by id, that is never learned from."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))


def identify_languages(docs: DataFrame) -> DataFrame:
    """``docs`` with ``held_out``, ``lang_pred`` and ``score`` in place of any such columns."""
    filters = learn_languages(docs.where(~_held_out()))
    found = docs.withColumn("_language", language_of(docs.sparkSession, F.col("text"), filters))
    return found.withColumns(
        {"held_out": _held_out(), "lang_pred": F.col("_language.lang_pred"), "score": F.col("_language.score")}
    ).drop("_language")


def in_known_language(docs: DataFrame) -> DataFrame:
    """The documents, columns unchanged, whose text is in one of the languages learned from them.

    Texts without letters go, and texts with under ``MIN_SUPPORT`` of their n-grams known. If no
    document has a language label, nothing can be told and every text with letters stays.
    """
    filters = learn_languages(docs.where(~_held_out()))
    if not filters.languages:
        return docs.where(F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)))
    found = docs.withColumn("_language", language_of(docs.sparkSession, F.col("text"), filters))
    return found.where((F.col("_language.lang_pred") != UNKNOWN) & (F.col("_language.score") >= MIN_SUPPORT)).drop("_language")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document."""
    return identify_languages(read_table(spark, data_dir, "documents").select("doc_id", "text", "lang")).select(
        "doc_id", "held_out", "lang_pred", "score"
    )
