"""Windows over small, already aggregated results, and over rows in order of time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F


def every_row() -> WindowSpec:
    """The whole result as one frame. Use only on aggregated rows of bounded count."""
    return Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)


def grand_total(col: str | Column) -> Column:
    """The sum of ``col`` over all rows of a small aggregated result."""
    return F.sum(col).over(every_row())


def with_neighbours(df: DataFrame, key: str, day: str, order: list[str], values: list[str]) -> DataFrame:
    """``df`` with each row's place among the rows of its key and the ``values`` of its neighbours.

    Adds ``place`` (from 1), ``total`` (rows of the key) and ``previous`` and ``next``, structs of
    ``values`` that are null at either end. ``order`` must agree with ``day``. Rows are ordered within
    each day, and days within each key, so a key with very many rows is shared by many tasks.
    """
    at, value = F.struct(*order), F.struct(*values)
    in_day = Window.partitionBy(key, day).orderBy(*order)
    days = df.groupBy(key, day).agg(F.count(F.lit(1)).alias("_n"), F.min_by(value, at).alias("_first"), F.max_by(value, at).alias("_last"))
    by_day = Window.partitionBy(key).orderBy(day)
    around = days.select(
        key,
        day,
        F.coalesce(F.sum("_n").over(by_day.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_earlier"),
        F.sum("_n").over(Window.partitionBy(key)).alias("total"),
        F.lag("_last").over(by_day).alias("_before"),
        F.lead("_first").over(by_day).alias("_after"),
    )
    placed = df.select("*", F.row_number().over(in_day).alias("_at"), F.lag(value).over(in_day).alias("_lag"), F.lead(value).over(in_day).alias("_lead"))
    return placed.join(around, [key, day]).select(
        *df.columns,
        (F.col("_earlier") + F.col("_at")).alias("place"),
        "total",
        F.coalesce("_lag", "_before").alias("previous"),
        F.coalesce("_lead", "_after").alias("next"),
    )
