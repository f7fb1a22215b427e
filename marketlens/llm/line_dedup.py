"""Delete runs of lines that repeat earlier ones, found by the hashes of short windows.

From every line on, the shortest stretch of at least five words is a window, and so is the shortest
one that ends with the line. A repeated run of five words or more is covered by the windows inside
it: those that begin at its lines reach all but its last few words, and the one that ends with its
last line has these. So a line is deleted if one of its windows stands at an earlier place too,
whatever else stands beside either, and each window need only be compared with its earliest
occurrence.

Everything is built from Spark's own expressions. Texts are read twice and shuffled once; what
is shuffled besides are hashes of lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlens.llm.common import WORD, attach, read_table, stored, text_key

MIN_WORDS = 5
# A window that more than one in so many windows repeats is looked up rather than joined by its hash.
_FREQUENT = 10_000


def _lines(docs: DataFrame) -> DataFrame:
    """The lines that have words: ``doc_id, text_key, pos, words`` and the ``hash`` of the trimmed line."""
    split = docs.select("doc_id", text_key().alias("text_key"), F.posexplode(F.split("text", "\n")).alias("pos", "line"))
    # A filter on the count itself would be worked out twice.
    return split.where(F.col("line").rlike(WORD)).select(
        "doc_id", "text_key", "pos", F.regexp_count("line", F.lit(WORD)).alias("words"), F.xxhash64(F.trim("line", F.lit(" \t\r"))).alias("hash")
    )


def windows(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """Every window of every document: its ``key``, a hash of its lines, and its ``lines`` by number."""
    rows = _lines(docs).repartition("doc_id", "text_key").dropDuplicates(["doc_id", "text_key", "pos"])
    document = Window.partitionBy("doc_id", "text_key")
    line = F.struct("hash", "pos")
    counted = rows.withColumn("end", F.sum("words").over(document.orderBy("pos").rowsBetween(Window.unboundedPreceding, Window.currentRow))).withColumn(
        "start", F.col("end") - F.col("words")
    )
    found = (
        counted.withColumn("total", F.sum("words").over(document))
        .withColumn("from_here", F.collect_list(line).over(document.orderBy("start").rangeBetween(Window.currentRow, min_words - 1)))
        .withColumn("up_to_here", F.collect_list(line).over(document.orderBy("end").rangeBetween(1 - min_words, Window.currentRow)))
    )
    whole = F.array(F.when(F.col("total") - F.col("start") >= min_words, F.col("from_here")), F.when(F.col("end") >= min_words, F.col("up_to_here")))
    return found.select("doc_id", "text_key", F.explode(F.array_distinct(F.array_compact(whole))).alias("window")).select(
        "doc_id", "text_key", F.xxhash64("window.hash").alias("key"), F.col("window.pos").alias("lines")
    )


def repeated_lines(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """``doc_id, text_key`` and the numbers of its ``repeated`` lines, from 0, for documents that
    have any. Earlier means a smaller doc_id (null last), then an earlier line of the same one."""
    found = stored(windows(docs, min_words), "line_windows")
    place = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "text_key", F.get("lines", F.lit(0)).alias("pos"))
    first = found.groupBy("key").agg(F.min(place).alias("place"), F.count(F.lit(1)).alias("n")).where("n > 1")
    # Fewer than _FREQUENT windows can be that frequent, so they always fit into a broadcast. The join
    # on hashes would send all copies of each to one task.
    first = stored(first, "repeated_windows")
    frequent = F.col("n") > found.count() / _FREQUENT
    often = F.broadcast(first.where(frequent).select("key", "place"))
    seldom = found.join(often.select("key"), "key", "left_anti").join(first.where(~frequent).select("key", "place"), "key")
    return (
        found.join(often, "key")
        .unionByName(seldom)
        .where(place > F.col("place"))
        .select("doc_id", "text_key", F.explode("lines").alias("pos"))
        .groupBy("doc_id", "text_key")
        .agg(F.collect_set("pos").alias("repeated"))
    )


def without_repeated_lines(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """``docs`` with later copies of repeated runs deleted from ``text``, and two more columns,
    ``n_lines`` and ``n_removed``.

    A null text stays null and has no lines. Lines without words never repeat. Rows alike in id and
    text are one document stored twice and lose the same lines.
    """
    found = attach(docs, repeated_lines(docs, min_words), ["repeated"])
    # The outer transform splits each text once, for all of its lines.
    whole = F.transform(
        F.array(F.split("text", "\n")),
        lambda lines: F.array_join(
            F.transform(F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), "repeated"), lambda i: F.get(lines, i)), "\n"
        ),
    )
    text = F.get(whole, F.lit(0))
    n_lines = F.length("text") - F.length(F.replace("text", F.lit("\n"), F.lit(""))) + 1
    return found.select(
        *[F.when(F.col("repeated").isNull(), F.col("text")).otherwise(text).alias("text") if c == "text" else found[c] for c in docs.columns if c not in ("n_lines", "n_removed", "repeated")],
        F.coalesce(n_lines, F.lit(0)).cast("long").alias("n_lines"),
        F.coalesce(F.size("repeated"), F.lit(0)).cast("long").alias("n_removed"),
    )


def document_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's text without the runs of lines that an earlier place already has."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return without_repeated_lines(docs).select("doc_id", "n_lines", "n_removed", "text")
