"""Approximate answers that stay cheap at any scale, and a stratified review sample.

- Distinct buyers per month use HyperLogLog++ sketches (one small sketch per month).
- Quantiles use Greenwald-Khanna summaries, merged across partitions.
- Top products are counted exactly by a partially aggregated group-by: one pass, zero error.
- The sample keeps a row when a seeded hash of its key falls below the stratum's fraction, so
  it does not depend on partitioning or task retries.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.operators.facts import buyer_orders


def approx_distinct_persons_by_month(
    customers: DataFrame, orders: DataFrame, rsd: float = 0.01
) -> DataFrame:
    """Estimated distinct non-NULL people buying in each month of dated orders, any status."""
    return (
        buyer_orders(customers, orders, "dated", expand=False)
        .groupBy(F.year("purchased_at").alias("year"), F.month("purchased_at").alias("month"))
        .agg(F.approx_count_distinct("customer_unique_id", rsd).alias("buyers_estimate"))
        .orderBy("year", "month")
    )


QUANTILES = (0.25, 0.5, 0.75, 0.95, 0.99)


def approx_quantiles(
    columns: list[tuple[str, DataFrame, str]],
    qs: tuple[float, ...] = QUANTILES,
    accuracy: int = 10_000,
) -> DataFrame:
    """``column_name, quantile, value`` per (table, frame, column); the rank error is at most
    ``n / accuracy`` and each value occurs in the column."""
    frames = []
    for t, df, c in columns:
        arr = df.agg(F.percentile_approx(F.col(c), list(qs), accuracy).alias("v"))
        pairs = F.arrays_zip(F.array(*[F.lit(float(q)) for q in qs]).alias("q"), F.col("v"))
        frames.append(
            arr.select(F.explode(pairs).alias("p")).select(
                F.lit(f"{t}.{c}").alias("column_name"),
                F.col("p.q").alias("quantile"),
                F.col("p.v").cast("double").alias("value"),
            )
        )
    return reduce(lambda a, b: a.unionByName(b), frames)


def approx_top_products(items: DataFrame, k: int = 20) -> DataFrame:
    """The k products with the most order lines and their line counts; ties by product id."""
    return (
        items.groupBy("product_id")
        .agg(F.count(F.lit(1)).alias("lines_estimate"))
        .orderBy(F.desc("lines_estimate"), "product_id")
        .limit(k)
    )


def hash_fraction(seed: int, *cols: str):
    """A uniform number in [0, 1) from a seeded hash of the columns."""
    return F.pmod(F.xxhash64(F.lit(seed), *[F.col(c) for c in cols]), F.lit(1 << 40)).cast(
        "double"
    ) / float(1 << 40)


def stratified_sample(
    df: DataFrame, stratum: str, fractions: dict, key: str, seed: int = 7, default: float = 0.0
) -> DataFrame:
    """Rows kept with the probability of their stratum, decided by a seeded hash of ``key``.

    A fixed seed gives the same sample on the same input; each row appears at most once.
    """
    frac = F.lit(default)
    for value, f in fractions.items():
        frac = F.when(F.col(stratum) == value, F.lit(f)).otherwise(frac)
    return df.where(hash_fraction(seed, key) < frac)


def review_sample(reviews: DataFrame, fraction: float = 0.01, seed: int = 7) -> DataFrame:
    """About ``fraction`` of the cleaned reviews at every score, rows unchanged."""
    return stratified_sample(reviews, "review_score", {}, "review_id", seed, default=fraction)
