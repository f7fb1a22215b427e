"""Helpers shared by the text operators: tables, stored intermediates and row keys."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.sources.workspace import new_run_dir

# ASCII white space, the word separators of the word-based operators.
WORD = r"[^\x20\x09-\x0D]+"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


# Delete a query's shuffle files as soon as it ends rather than when the driver collects garbage.
_CLEAN_UP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to the shared folder and read back, which cuts its lineage.

    A lost executor then costs a re-read, tables that steer a join carry their true size, and the
    disk that the step needed is free for the next one.
    """
    spark = df.sparkSession
    path = new_run_dir(spark, name)
    before = spark.conf.get(_CLEAN_UP, "false")
    spark.conf.set(_CLEAN_UP, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(_CLEAN_UP, before)
    return spark.read.schema(df.schema).parquet(path)


def text_key(text: str = "text") -> Column:
    """With the document id, tells rows apart: a repeated id with another text is another row,
    while rows alike in both share every result."""
    return F.xxhash64(F.col(text))


def attach(docs: DataFrame, results: DataFrame, columns: list[str]) -> DataFrame:
    """``docs`` with ``columns`` of ``results``, whose rows are unique in (doc_id, text_key).

    Names are qualified, so ``docs`` may have columns of any name besides ``columns``.
    """
    key, doc = "_attach_key", "_attach_id"
    left = docs.withColumn(key, text_key())
    right = results.select(
        F.col("doc_id").alias(doc), F.col("text_key").alias(f"{key}_r"), *[F.col(c).alias(f"_attach_{c}") for c in columns]
    )
    on = left["doc_id"].eqNullSafe(right[doc]) & (left[key] == right[f"{key}_r"])
    kept = [left[c] for c in docs.columns if c not in columns]
    return left.join(right, on, "left").select(*kept, *[right[f"_attach_{c}"].alias(c) for c in columns])
