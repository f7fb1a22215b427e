"""Tables in which rows that are alike are merged into one that tells how many rows it stands for.

What only counts or sums rows gives the same result from either kind of table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MERGED = "merged_rows"


def merge_alike(df: DataFrame, keys: list[str | Column], *sums: str) -> DataFrame:
    """One row for each combination of ``keys``, with the sums of ``sums`` and MERGED."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(MERGED), *[F.sum(c).alias(c) for c in sums])


def row_count(df: DataFrame, where: Column | None = None) -> Column:
    """An aggregate that counts the rows ``df`` stands for, or those ``where`` is true."""
    if MERGED not in df.columns:
        return F.count(F.lit(1)) if where is None else F.count_if(where)
    counted = F.col(MERGED) if where is None else F.when(where, F.col(MERGED))
    return F.coalesce(F.sum(counted), F.lit(0).cast("long"))
