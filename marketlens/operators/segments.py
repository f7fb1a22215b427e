"""Recency, frequency and monetary value per person, quintile scores and segments.

Scores count, for each person, the people with a strictly worse value. The exact rank routine over
the measures' histograms gives the values at which scores change, four per measure, and people are
scored by comparison with them: no join on a measure, global sort or single-partition window.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.functions import check_sql as sql
from marketlens.functions.numbers import money
from marketlens.operators.customers import customer_value_exact
from marketlens.operators.quantiles import quantile_score, rank_values, split_columns
from marketlens.sources.workspace import checkpoint_root


MEASURES = {"last_day": "r_score", "frequency": "f_score", "monetary": "m_score"}


def rfm_scores(customers: DataFrame, orders: DataFrame, items: DataFrame) -> DataFrame:
    """Per person of the lifetime-value population: recency in days before the latest purchase
    date, frequency (orders), monetary (revenue) and 1-5 scores, where a score is
    ``1 + floor(5 * W / N)`` with W the people with a strictly worse value."""
    # Checkpointing the per-person table to the shared folder runs the order joins once.
    checkpoint_root(customers.sparkSession)
    people = (
        customer_value_exact(customers, orders, items)
        .select(
            "customer_unique_id",
            F.unix_date(F.to_date("last_purchase")).alias("last_day"),
            F.col("total_orders").alias("frequency"),
            F.col("total_revenue").alias("monetary"),
        )
        .checkpoint()
    )
    latest, *splits = people.agg(F.max("last_day"), *split_columns(list(MEASURES))).first()
    # A score never falls as its measure grows, so the smallest value of each score tells all.
    score = quantile_score(F.col("smaller"), F.col("total"))
    levels = range(2, 6)
    starts = {
        row["column"]: [row[f"from{s}"] for s in levels if row[f"from{s}"] is not None]
        for row in rank_values(people, list(MEASURES), splits=splits)
        .where("value is not null")
        .groupBy("column")
        .agg(*[F.min(F.when(score >= s, F.col("value"))).alias(f"from{s}") for s in levels])
        .collect()
    }
    scores = [
        sum((F.when(F.col(c).cast("double") >= v, 1).otherwise(0) for v in starts.get(c, [])), F.lit(1)).alias(name)
        for c, name in MEASURES.items()
    ]
    return people.dropna(subset=list(MEASURES)).select(
        "customer_unique_id",
        (F.lit(latest) - F.col("last_day")).cast("int").alias("recency_days"),
        F.col("frequency").cast("long").alias("frequency"),
        money("monetary").alias("monetary"),
        *scores,
    )


# Segment names by recency and frequency scores, checked in this order.
SEGMENT_RULES = (
    ("champions", "r_score >= 4 AND f_score >= 4"),
    ("loyal", "r_score >= 2 AND f_score >= 4"),
    ("big_spenders", "r_score >= 3 AND m_score >= 5"),
    ("new_customers", "r_score >= 4"),
    ("promising", "r_score = 3"),
    ("at_risk", "r_score <= 2 AND (f_score >= 4 OR m_score >= 4)"),
    ("hibernating", "r_score = 2"),
    ("lost", "TRUE"),
)


def customer_segments(rfm: DataFrame) -> DataFrame:
    """Each person's RFM scores, a compact code such as '5-1-3' and a named segment for
    targeted retention."""
    segment = None
    for name, rule in SEGMENT_RULES:
        segment = (F.when(F.expr(rule), F.lit(name)) if segment is None
                   else segment.when(F.expr(rule), F.lit(name)))
    return rfm.select(
        "*",
        F.concat_ws("-", "r_score", "f_score", "m_score").alias("rfm_code"),
        segment.alias("segment"),
    )


# DuckDB statement of what rfm_scores returns, used by the tests.
_TS = sql.valid_time("o.order_purchase_timestamp")
RFM_SCORES_SQL = f"""
WITH cv AS (
  SELECT c.customer_unique_id, count(DISTINCT o.order_id) AS frequency, sum(i.price) AS monetary,
         max(CAST({_TS} AS DATE)) AS last_date
  FROM shop_customers c JOIN shop_orders o ON c.customer_id = o.customer_id
  JOIN shop_order_items i ON o.order_id = i.order_id
  WHERE {_TS} IS NOT NULL AND {sql.active('o.order_status')} GROUP BY 1),
r AS (SELECT *, date_diff('day', last_date, max(last_date) OVER ()) AS recency_days,
             count(*) OVER () AS n FROM cv)
SELECT customer_unique_id, CAST(recency_days AS INT) AS recency_days,
       CAST(frequency AS BIGINT) AS frequency, CAST(monetary AS DOUBLE) AS monetary,
       CAST(1 + floor(5 * (count(*) OVER (ORDER BY recency_days DESC RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
              - count(*) OVER (PARTITION BY recency_days)) / n) AS INT) AS r_score,
       CAST(1 + floor(5 * (count(*) OVER (ORDER BY frequency RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
              - count(*) OVER (PARTITION BY frequency)) / n) AS INT) AS f_score,
       CAST(1 + floor(5 * (count(*) OVER (ORDER BY monetary RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
              - count(*) OVER (PARTITION BY monetary)) / n) AS INT) AS m_score
FROM r
"""
