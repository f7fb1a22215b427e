"""Exact ranks and quantiles without gathering a column in one task.

Columns are turned into (column, value) rows and reduced to their histograms (one row per distinct
value), which a hot value cannot skew. A histogram is cut into buckets of about equal numbers of
rows, using approximate split points; running counts are taken within each bucket, and each bucket
is offset by the total of the buckets before it (at most ``buckets`` rows per column). Bucket
numbers are a pure function of the value, so a recomputed task gives the same answer. However many
columns are ranked, the table is read once for the split points and once for the histograms.
"""

from __future__ import annotations

import math

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BUCKETS = 1024


def _finite(c: Column) -> Column:
    return c.isNotNull() & ~F.isnan(c.cast("double"))


def split_columns(cols: list[str], buckets: int = DEFAULT_BUCKETS) -> list[Column]:
    """Aggregates giving approximate ``buckets``-quantile split points of each column.

    They are small (``buckets - 1`` numbers per column) and only steer how work is divided;
    exact answers never depend on them.
    """
    probs = [i / buckets for i in range(1, buckets)]
    return [
        F.percentile_approx(F.when(_finite(F.col(c)), F.col(c)), probs, 10_000).alias(f"splits{i}")
        for i, c in enumerate(cols)
    ]


def _histograms(df: DataFrame, cols: list[str], splits: list[list]) -> DataFrame:
    """``column, bucket, value, n``: one row per distinct value of each column. Equal values share
    a bucket, and buckets follow value order. Missing values are a NULL that no row counts for."""
    edges = [sorted({float(s) for s in points or []}) or [0.0] for points in splits]
    numbers = df.select(*[F.when(_finite(F.col(c)), F.col(c).cast("double")).alias(f"v{i}") for i, c in enumerate(cols)])
    bucketed = Bucketizer(
        splitsArray=[[-math.inf, *e, math.inf] for e in edges],
        inputCols=[f"v{i}" for i in range(len(cols))],
        outputCols=[f"b{i}" for i in range(len(cols))],
        handleInvalid="keep",
    ).transform(numbers)
    entries = [
        F.struct(F.lit(c).alias("column"), F.coalesce(F.col(f"b{i}").cast("int"), F.lit(0)).alias("bucket"), F.col(f"v{i}").alias("value"))
        for i, c in enumerate(cols)
    ]
    return (
        bucketed.select(F.explode(F.array(*entries)).alias("e"))
        .select("e.*")
        .groupBy("column", "bucket", "value")
        .agg(F.count("value").alias("n"))
    )


def rank_values(
    df: DataFrame, cols: list[str], buckets: int = DEFAULT_BUCKETS, splits: list[list] | None = None
) -> DataFrame:
    """For each distinct value of each column: ``column``, ``value`` (double), ``n``, ``smaller``
    (rows with a strictly smaller value) and ``total``. NULL and NaN add a NULL with ``n`` 0.

    ``splits`` holds each column's results of :func:`split_columns` where they are known already.
    """
    if splits is None:
        splits = list(df.agg(*split_columns(cols, buckets)).first())
    hist = _histograms(df, cols, splits)
    running = Window.partitionBy("column", "bucket").orderBy("value").rowsBetween(
        Window.unboundedPreceding, -1
    )
    earlier = Window.partitionBy("column").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        hist.groupBy("column", "bucket")
        .agg(F.sum("n").alias("_rows"))
        .select(
            "column",
            "bucket",
            F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_offset"),
            F.sum("_rows").over(Window.partitionBy("column")).alias("total"),
        )
    )
    return (
        hist.withColumn("_local", F.coalesce(F.sum("n").over(running), F.lit(0)))
        .join(F.broadcast(offsets), ["column", "bucket"])
        .select("column", "value", "n", (F.col("_local") + F.col("_offset")).alias("smaller"), "total")
    )


def exact_quantiles(
    df: DataFrame,
    cols: list[str],
    qs: list[float],
    buckets: int = DEFAULT_BUCKETS,
    splits: list[list] | None = None,
) -> DataFrame:
    """Exact quantiles of each column (NULL and NaN skipped) as rows ``column, quantile, value``.

    Quantile q is the value at 0-based position q*(n-1) of the sorted values, interpolated
    linearly between neighbours, so 1, 2, 3, 10 give 1.75, 2.5, 4.75 at the quartiles. Without
    values each quantile is NULL; a table without rows gives none.
    """
    start, end = F.col("smaller"), F.col("smaller") + F.col("n") - 1
    found, picks = [], []
    for i, q in enumerate(qs):
        pos = F.lit(float(q)) * (F.col("total") - 1)
        for side, at in (("lo", F.floor(pos)), ("hi", F.ceil(pos))):
            found.append(F.min(F.when((start <= at) & (at <= end), F.col("value"))).alias(f"{side}{i}"))
        found.append(F.first(pos - F.floor(pos)).alias(f"part{i}"))
        value = F.col(f"lo{i}") + (F.col(f"hi{i}") - F.col(f"lo{i}")) * F.col(f"part{i}")
        picks.append(F.struct(F.lit(float(q)).alias("quantile"), value.alias("value")))
    ranked = rank_values(df, cols, buckets, splits)
    return ranked.groupBy("column").agg(*found).select("column", F.inline(F.array(*picks)))


def placed_in_cells(df: DataFrame, key: str, cols: list[str], cells_per_unit: int = 1000) -> DataFrame:
    """``key, column, cell, value, at``: every value of ``cols`` with its place among the values of its
    key in the same narrow cell of the number line. Cells are a pure function of the value, and each
    is a task's work of its own, so a key with very many values is shared by many tasks."""
    entries = F.explode(F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).cast("double").alias("value")) for c in cols])).alias("e")
    values = df.select(key, entries).select(key, "e.*").where("value is not null")
    in_cell = Window.partitionBy(key, "column", "cell").orderBy("value")
    return values.withColumn("cell", F.floor(F.col("value") * cells_per_unit)).withColumn("at", F.row_number().over(in_cell))


def group_medians(df: DataFrame, key: str, cols: list[str]) -> DataFrame:
    """``key`` and the exact median of each of ``cols``: the middle value or the mean of the middle two."""
    placed = placed_in_cells(df, key, cols)
    by_cell = Window.partitionBy(key, "column").orderBy("cell")
    cells = placed.groupBy(key, "column", "cell").agg(F.count(F.lit(1)).alias("n")).select(
        key,
        "column",
        "cell",
        (F.sum("n").over(by_cell.rowsBetween(Window.unboundedPreceding, Window.currentRow)) - F.col("n")).alias("before"),
        F.sum("n").over(Window.partitionBy(key, "column")).alias("total"),
    )
    place = F.col("before") + F.col("at")
    middle = placed.join(cells, [key, "column", "cell"]).where((2 * place >= F.col("total")) & (2 * place <= F.col("total") + 2))
    # Of an odd number of values the condition keeps one, of an even number two.
    return middle.groupBy(key).agg(*[F.avg(F.when(F.col("column") == c, F.col("value"))).alias(c) for c in cols])


def quantile_score(worse: Column, total: Column, levels: int = 5) -> Column:
    """``1 + floor(levels * worse / total)``: a 1..levels score from the count of worse rows."""
    return (F.lit(1) + F.floor(F.lit(levels) * worse / total)).cast("int")
