"""Turn raw documents into a training mix: one language operator, two kinds of deduplication,
benchmark decontamination and source mixing, in this order.

Each stage works on all that the one before it kept, which is stored in between, so a stage that
is lost with its executors starts from a table rather than from the raw documents.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm import decontamination, language_id, line_dedup, simhash_dedup, source_mixing
from marketlens.llm.common import read_table, stored


Stage = Callable[[SparkSession, DataFrame, str], DataFrame]
READ = ("doc_id", "text", "lang", "source", "n_chars")
_OTHERS = "_other_columns"


def _apart(stage: Stage) -> Stage:
    """``stage`` with all columns that no stage reads packed into one, so their names can't clash with
    those that the operators use. A column that the stage adds may not be there already."""

    @wraps(stage)
    def run(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
        others = [c for c in docs.columns if c not in READ]
        if not others:
            return stage(spark, docs, data_dir)
        read = [c for c in docs.columns if c in READ]
        out = stage(spark, docs.select(*read, F.struct(*[F.col(f"`{c}`") for c in others]).alias(_OTHERS)), data_dir)
        added = [c for c in out.columns if c not in read and c != _OTHERS]
        taken = sorted(set(added) & set(others))
        if taken:
            raise ValueError(f"the documents already have columns that {stage.__name__} adds: {', '.join(taken)}")
        return out.select(*[F.col(c) if c in READ else F.col(_OTHERS)[c].alias(c) for c in docs.columns], *added)

    return run


@_apart
def known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents whose text is in none of the languages that the corpus is labelled with; null
    and empty texts go too."""
    return language_id.in_known_language(docs)


@_apart
def distinct_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Delete runs of lines that an earlier document has; a document that has no text left goes."""
    left = line_dedup.without_repeated_lines(docs).drop("n_lines", "n_removed")
    if "n_chars" in left.columns:
        left = left.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return left.where("text <> ''").select(*docs.columns)


@_apart
def one_of_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the first document of each group of near copies; null and empty texts are one group."""
    return simhash_dedup.one_of_each_group(docs)


@_apart
def without_benchmarks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that repeat a passage of a benchmark item; null and empty texts stay."""
    return decontamination.clean_documents(docs, read_table(spark, data_dir, "benchmark"))


@_apart
def mixed_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents of the final mix, with ``taken``, the words to read from each in all; texts
    without words have none to take and go."""
    return source_mixing.mixed_documents(docs)


STAGES = [
    ("languages", known_languages),
    ("lines", distinct_lines),
    ("near_copies", one_of_near_copies),
    ("benchmarks", without_benchmarks),
    ("mix", mixed_sources),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents`` in ``data_dir``."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), f"corpus_{name}")
    return docs
