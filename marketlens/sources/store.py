"""Stored tables: a target is a folder (one Parquet folder per table) or a catalog database
written as ``catalog:<database>``.

Writing replaces the stored table in full, so a rerun after a stop leaves complete tables.
Helper columns such as ROW_ORDER are never stored.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.sources.tables import data_columns

CATALOG_PREFIX = "catalog:"


def write_table(df: DataFrame, target: str, name: str) -> None:
    """Drop and recreate table ``name`` of ``target`` with exactly the rows of ``df``."""
    out = df.select(*data_columns(df)).write.mode("overwrite")
    if target.startswith(CATALOG_PREFIX):
        out.saveAsTable(f"{target[len(CATALOG_PREFIX):]}.{name}")
    else:
        out.parquet(f"{target.rstrip('/')}/{name}")


def write_tables(frames: dict[str, DataFrame], target: str, parallel: int = 4) -> None:
    """Store several independent tables, running up to ``parallel`` Spark jobs at once.

    Each table is still replaced in full; a failure of one write is raised after the others
    finish.
    """
    if parallel <= 1 or len(frames) <= 1:
        for name, df in frames.items():
            write_table(df, target, name)
        return
    with ThreadPoolExecutor(max_workers=parallel) as pool:
        futures = [pool.submit(write_table, df, target, name) for name, df in frames.items()]
        for f in futures:
            f.result()


def read_stored(spark: SparkSession, target: str, name: str) -> DataFrame:
    """Scan table ``name`` of ``target``."""
    if target.startswith(CATALOG_PREFIX):
        return spark.table(f"{target[len(CATALOG_PREFIX):]}.{name}")
    return spark.read.parquet(f"{target.rstrip('/')}/{name}")


def read_stored_tables(spark: SparkSession, target: str, names) -> dict[str, DataFrame]:
    return {n: read_stored(spark, target, n) for n in names}


def stored_counts(spark: SparkSession, target: str, names, label: str = "table_name") -> DataFrame:
    """``<label>, row_count`` of each stored table, read back from ``target``."""
    frames = [
        read_stored(spark, target, n).agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(n).alias(label), "row_count"
        )
        for n in names
    ]
    return reduce(lambda a, b: a.unionByName(b), frames)


def export_tables(tables: dict[str, DataFrame], target: str) -> DataFrame:
    """Replace each stored table of ``target`` with the given version, one by one (no
    transaction across tables), and report ``table_name, row_count`` read back."""
    spark = next(iter(tables.values())).sparkSession
    write_tables(tables, target)
    return stored_counts(spark, target, list(tables))
