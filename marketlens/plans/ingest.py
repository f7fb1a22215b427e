"""Loading the nine marketplace CSV exports into typed stored tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.operators.profiling import shape_and_nulls
from marketlens.sources.csv import read_csv_table
from marketlens.sources.store import read_stored, write_tables
from marketlens.sources.tables import SCHEMAS, TABLE_NAMES


def ingest_csv_tables(
    spark: SparkSession, csv_root: str, target: str, names: tuple[str, ...] = TABLE_NAMES
) -> DataFrame:
    """Read ``csv_root/<name>/*.csv`` for each table with its declared types, binding columns
    by header name, store each in ``target`` (replacing earlier versions), and return
    ``table_name, row_count, null_cells`` over the declared columns, read back."""
    write_tables(
        {n: read_csv_table(spark, f"{csv_root.rstrip('/')}/{n}", SCHEMAS[n]) for n in names}, target
    )
    frames = []
    for name in names:
        stored = read_stored(spark, target, name).select(*[f.name for f in SCHEMAS[name].fields])
        frames.append(
            shape_and_nulls(stored).select(
                F.lit(name).alias("table_name"), "row_count", "null_cells"
            )
        )
    return reduce(lambda a, b: a.unionByName(b), frames)
