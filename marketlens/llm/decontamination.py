"""Find benchmark passages in documents by a prefix-filtered containment join.

A benchmark item is cut into windows of ten consecutive words; a shorter item is one window. A
document can only contain a window if it contains every word of it, so the window's rarest word in
the corpus is its necessary prefix: only documents holding that word are candidates. The word's
offset in the window gives the place where the window would start, which must lie inside the
document together with its end (the positional and length bounds). What is left is compared word
for word. Windows with a word that no document has are dropped at once.

Everything is built from Spark's own expressions. The tables made from the benchmark are stored
first, so Spark knows their size when it chooses between broadcasting them and shuffling.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm.common import attach, read_table, stored, text_key

WINDOW_WORDS = 10
# Words are runs of ASCII letters and digits and all characters beyond ASCII.
_NO_WORD = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def words_of(text: str = "text") -> Column:
    """The words of a text with A-Z in lower case; none for a null text."""
    lowered = F.translate(F.coalesce(F.col(text), F.lit("")), string.ascii_uppercase, string.ascii_lowercase)
    return F.array_remove(F.split(lowered, _NO_WORD), "")


def item_windows(items: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """``item_id`` (text) and ``window`` (its words joined by spaces), each pair once."""
    words = items.select(F.col("item_id").cast("string").alias("item_id"), words_of().alias("words"))
    starts = F.sequence(F.lit(1), F.greatest(F.size("words") - (window - 1), F.lit(1)))
    return (
        words.where(F.size("words") > 0)
        .withColumn("start", F.explode(starts))
        .select("item_id", F.array_join(F.slice("words", F.col("start"), window), " ").alias("window"))
        .distinct()
    )


def rarest_words(docs: DataFrame, windows: DataFrame) -> DataFrame:
    """Each window that can occur, with its rarest ``word`` over all documents, the word's
    ``offset`` in the window and the window's ``length`` in words."""
    tokens = stored(
        windows.select("window").distinct().select("window", F.posexplode(F.split("window", " ")).alias("offset", "word")),
        "window_words",
    )
    vocabulary = stored(tokens.select("word").distinct(), "window_vocabulary")
    counts = docs.select(F.explode(words_of()).alias("word")).join(vocabulary, "word").groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    choice = F.struct("n", "word", "offset")
    return (
        tokens.join(counts, "word", "left")
        .groupBy("window")
        .agg(F.min(choice).alias("first"), F.count(F.lit(1)).alias("length"), F.count("n").alias("known"))
        .where("known = length")
        .select("window", F.col("first.word").alias("word"), F.col("first.offset").alias("offset"), F.col("length").cast("int").alias("length"))
    )


def contained_windows(docs: DataFrame, windows: DataFrame) -> DataFrame:
    """Per document row: ``doc_id, text_key, n_words, n_hit`` (words inside any occurrence of a
    window) and ``windows``, the windows that occur."""
    prefixes = stored(rarest_words(docs, windows), "window_prefixes")
    placed = docs.select("doc_id", text_key().alias("text_key"), words_of().alias("words")).select(
        "doc_id", "text_key", F.size("words").alias("n_words"), F.posexplode("words").alias("pos", "word")
    )
    start = F.col("pos") - F.col("offset")
    candidates = (
        placed.join(prefixes, "word")
        .withColumn("start", start)
        .where((F.col("start") >= 0) & (F.col("start") + F.col("length") <= F.col("n_words")))
        .groupBy(F.col("doc_id").alias("_id"), F.col("text_key").alias("_key"))
        .agg(F.collect_set(F.struct("start", "length", "window")).alias("candidates"))
    )
    whole = docs.select("doc_id", text_key().alias("text_key"), "text")
    found = whole.join(
        candidates, whole["doc_id"].eqNullSafe(candidates["_id"]) & (whole["text_key"] == candidates["_key"]), "left"
    ).select("doc_id", "text_key", "candidates", words_of().alias("words"))
    occurs = F.filter("candidates", lambda c: F.array_join(F.slice("words", c["start"] + 1, c["length"]), " ") == c["window"])
    hit = F.flatten(F.transform("occurring", lambda c: F.sequence(c["start"], c["start"] + c["length"] - 1)))
    return found.select(
        "doc_id", "text_key", F.size("words").cast("long").alias("n_words"), F.coalesce(occurs, F.array()).alias("occurring")
    ).select(
        "doc_id",
        "text_key",
        "n_words",
        F.size(F.array_distinct(hit)).cast("long").alias("n_hit"),
        F.array_distinct(F.transform("occurring", lambda c: c["window"])).alias("windows"),
    )


def contamination(docs: DataFrame, items: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """Which benchmark items each document repeats.

    Returns ``doc_id, text_key, n_words, n_hit, n_items, items_sha256, contaminated``, one row per
    row of ``docs``. ``items_sha256`` is the digest of the ids of the items with an occurring
    window, sorted as text and joined by commas (of an empty text if there are none). A null or
    empty text has no words; an item without words occurs nowhere; items that share an id count
    as one.
    """
    windows = stored(item_windows(items, window), "item_windows")
    found = stored(contained_windows(docs, windows), "contained_windows")
    named = (
        found.where("n_hit > 0")
        .select("doc_id", "text_key", F.explode("windows").alias("window"))
        .join(windows, "window")
        .groupBy(F.col("doc_id").alias("_id"), F.col("text_key").alias("_key"))
        .agg(F.sort_array(F.collect_set("item_id")).alias("items"))
    )
    items_of = F.coalesce("items", F.array().cast("array<string>"))
    return found.join(named, found["doc_id"].eqNullSafe(named["_id"]) & (found["text_key"] == named["_key"]), "left").select(
        "doc_id",
        "text_key",
        "n_words",
        "n_hit",
        F.size(items_of).cast("long").alias("n_items"),
        F.sha2(F.array_join(items_of, ",").cast("binary"), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def clean_documents(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The documents in which no benchmark window occurs, with their columns unchanged."""
    found = contamination(docs, items).groupBy("doc_id", "text_key").agg(F.max("contaminated").alias("_contaminated"))
    return attach(docs, found, ["_contaminated"]).where("not _contaminated").drop("_contaminated")


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark windows of ten words in every document."""
    docs, items = read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark")
    return contamination(docs, items).drop("text_key")
