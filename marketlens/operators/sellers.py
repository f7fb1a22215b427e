"""Seller analytics: per-seller performance and order flows between seller and buyer states.

One seller can hold a large share of all lines. Lines are therefore first reduced to one row
per (seller, order), whose keys spread evenly, and seller-level totals are then partial
aggregates; adaptive execution splits a skewed join partition if one remains.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.functions import check_sql as sql
from marketlens.functions.numbers import money, pct, ratio
from marketlens.functions.times import parse_time, zoneless_seconds


def seller_orders(items: DataFrame, orders: DataFrame) -> DataFrame:
    """One row per (seller, order) for lines of known orders: lines, revenue, freight, on_time.

    ``on_time`` is NULL unless the order was delivered with valid delivery and estimate times.
    """
    per_pair = items.groupBy("seller_id", "order_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("price").alias("revenue"),
        F.sum("freight_value").alias("freight"),
    )
    delivered = parse_time("order_delivered_customer_date")
    estimated = parse_time("order_estimated_delivery_date")
    rated_orders = orders.select(
        "order_id",
        F.when(
            F.col("order_status") == "delivered", F.to_date(delivered) <= F.to_date(estimated)
        ).alias("on_time"),
    )
    return per_pair.join(rated_orders, "order_id")


def seller_performance(
    items: DataFrame, orders: DataFrame, sellers: DataFrame, reviews: DataFrame
) -> DataFrame:
    """Per seller: state, orders, lines, revenue, freight, on-time share, average review score.

    ``reviews`` are cleaned reviews (first complete row per review id); a review counts once
    for each seller of its order.
    """
    review_totals = reviews.groupBy("order_id").agg(
        F.sum("review_score").alias("_score_sum"), F.count(F.lit(1)).alias("_reviews")
    )
    per_seller = (
        seller_orders(items, orders)
        .join(review_totals, "order_id", "left")
        .groupBy("seller_id")
        .agg(
            F.count(F.lit(1)).alias("orders"),
            F.sum("lines").alias("items"),
            F.sum("revenue").alias("revenue"),
            F.sum("freight").alias("freight"),
            F.count_if(F.col("on_time")).alias("_on_time"),
            F.count("on_time").alias("_rated"),
            F.sum("_score_sum").alias("_score_sum"),
            F.sum("_reviews").alias("_reviews"),
        )
    )
    states = sellers.select("seller_id", "seller_state")
    return per_seller.join(states, "seller_id", "left").select(
        "seller_id",
        "seller_state",
        "orders",
        F.col("items").cast("long").alias("items"),
        money("revenue").alias("revenue"),
        money("freight").alias("freight"),
        pct("_on_time", "_rated").alias("on_time_pct"),
        ratio("_score_sum", "_reviews").alias("avg_review_score"),
    )


def seller_customer_state_flow(
    items: DataFrame, sellers: DataFrame, orders: DataFrame, customers: DataFrame
) -> DataFrame:
    """Orders, revenue and freight from each seller state to each buyer state (stored codes).

    An order with lines from two seller states counts once in each.
    """
    per_pair = items.groupBy("order_id", "seller_id").agg(
        F.sum("price").alias("revenue"), F.sum("freight_value").alias("freight")
    )
    per_state = (
        per_pair.join(sellers.select("seller_id", "seller_state"), "seller_id")
        .groupBy("order_id", "seller_state")
        .agg(F.sum("revenue").alias("revenue"), F.sum("freight").alias("freight"))
    )
    buyer_state = orders.select("order_id", "customer_id").join(
        customers.select("customer_id", "customer_state"), "customer_id"
    )
    return (
        per_state.join(buyer_state, "order_id")
        .groupBy("seller_state", "customer_state")
        .agg(
            F.count(F.lit(1)).alias("orders"),
            F.sum("revenue").alias("revenue"),
            F.sum("freight").alias("freight"),
        )
        .select(
            "seller_state",
            "customer_state",
            "orders",
            money("revenue").alias("revenue"),
            money("freight").alias("freight"),
        )
    )


def seller_delivery_delay(
    items: DataFrame, sellers: DataFrame, orders: DataFrame, customers: DataFrame
) -> DataFrame:
    """Median days from hand-over to the carrier to delivery, per seller state and buyer state, to
    tell slow shipping from slow sellers.

    Delivered orders with both times valid count once in each state they have a seller in. The
    median is exact; its buffer holds a state pair's distinct durations in seconds, whose number
    is bounded by the longest delivery rather than by the orders.
    """
    handed = parse_time("order_delivered_carrier_date")
    delivered = parse_time("order_delivered_customer_date")
    timed = orders.where(F.col("order_status") == "delivered").select(
        "order_id", "customer_id", (zoneless_seconds(delivered) - zoneless_seconds(handed)).alias("seconds")
    ).where(F.col("seconds").isNotNull())
    seller_states = (
        items.select("order_id", "seller_id")
        .join(sellers.select("seller_id", "seller_state"), "seller_id")
        .select("order_id", "seller_state")
        .distinct()
    )
    return (
        timed.join(customers.select("customer_id", "customer_state"), "customer_id")
        .join(seller_states, "order_id")
        .groupBy("seller_state", "customer_state")
        .agg(
            F.count_distinct("order_id").alias("orders"),
            (F.median("seconds") / 86_400).alias("median_days"),
        )
    )


# DuckDB statements of what each query returns, used by the tests.
SELLER_PERFORMANCE_SQL = f"""
WITH lines AS (SELECT i.* FROM shop_order_items i WHERE i.order_id IN (SELECT order_id FROM shop_orders)),
pairs AS (SELECT seller_id, order_id, count(*) AS n, sum(price) AS revenue, sum(freight_value) AS freight
          FROM lines GROUP BY 1, 2),
punct AS (
  SELECT order_id,
         CAST({sql.valid_time('order_delivered_customer_date')} AS DATE)
           <= CAST({sql.valid_time('order_estimated_delivery_date')} AS DATE) AS on_time
  FROM shop_orders WHERE order_status = 'delivered'),
rv AS (SELECT order_id, sum(review_score) AS s, count(*) AS c FROM {sql.kept_reviews()} GROUP BY 1),
agg AS (
  SELECT p.seller_id, count(*) AS orders, sum(n) AS items, sum(revenue) AS revenue,
         sum(freight) AS freight, count(*) FILTER (WHERE on_time) AS ot,
         count(on_time) AS rated, sum(rv.s) AS s, sum(rv.c) AS c
  FROM pairs p LEFT JOIN punct USING (order_id) LEFT JOIN rv USING (order_id) GROUP BY 1)
SELECT a.seller_id, s.seller_state, CAST(orders AS BIGINT) AS orders, CAST(items AS BIGINT) AS items,
       CAST(revenue AS DOUBLE) AS revenue, CAST(freight AS DOUBLE) AS freight,
       {sql.pct('ot', 'rated')} AS on_time_pct,
       {sql.scaled_round('s', 'c', 100)} AS avg_review_score
FROM agg a LEFT JOIN shop_sellers s ON a.seller_id = s.seller_id
"""

SELLER_CUSTOMER_STATE_FLOW_SQL = """
SELECT s.seller_state, c.customer_state, CAST(count(DISTINCT o.order_id) AS BIGINT) AS orders,
       CAST(sum(i.price) AS DOUBLE) AS revenue, CAST(sum(i.freight_value) AS DOUBLE) AS freight
FROM shop_order_items i JOIN shop_sellers s ON i.seller_id = s.seller_id
JOIN shop_orders o ON i.order_id = o.order_id JOIN shop_customers c ON o.customer_id = c.customer_id
GROUP BY 1, 2
"""
