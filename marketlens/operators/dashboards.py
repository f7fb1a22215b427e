"""Aggregate tables behind the executive, geographic, customer and delivery dashboard pages.

Each panel is one aggregation over an order view (see ``marketlens.operators.order_views``)
or a single table. Shares of a whole are taken with a window over the aggregated rows, which
are few (statuses, scores, states, buckets), never over raw rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions import check_sql as sql
from marketlens.functions.merged import row_count
from marketlens.functions.numbers import money, pct, ratio
from marketlens.functions.states import expand_states
from marketlens.functions.times import parse_time
from marketlens.functions.windows import every_row
from marketlens.operators.customers import orders_per_person_of
from marketlens.operators.facts import category_labels
from marketlens.operators.order_views import JoinedOrders, StoredOrders, order_view_table
from marketlens.operators.sales import (
    monthly_new_customers_of,
    monthly_revenue_of,
    state_revenue_totals_of,
)


def _total(col: str):
    return F.sum(col).over(every_row())


def combine_rows(*frames: DataFrame) -> DataFrame:
    """Merge one-row frames with distinct columns into one row, without a join."""
    merged = frames[0]
    for f in frames[1:]:
        merged = merged.unionByName(f, allowMissingColumns=True)
    cols = [c for f in frames for c in f.columns]
    return merged.agg(*[F.max(c).alias(c) for c in cols])


def executive_kpis_of(v, review_stats: DataFrame, people: DataFrame | None = None) -> DataFrame:
    """Orders, people, revenue, average order value and average review score in one row.

    One aggregation over the all-orders view of ``v`` (one row per order with its record and
    line totals); ``review_stats`` is the output of ``review_score_stats`` over cleaned
    reviews. A NULL person id counts as one person. Where the ``people`` of ``v`` are stored,
    they are counted there, so that the aggregation handles each order once and not per kind of id.
    """
    known = F.col("buyer_known")
    with_lines = F.col("lines") > 0
    totals = [
        F.count_distinct("order_id").alias("total_orders"),
        F.max(F.when(known & F.col("customer_unique_id").isNull(), 1).otherwise(0)).alias("_null_person"),
        F.sum(F.when(with_lines, F.col("revenue"))).alias("_revenue"),
        F.count_if(with_lines).alias("_orders_with_lines"),
    ]
    if people is None:
        ids = F.count_distinct(F.when(known, F.col("customer_unique_id")))
        rows = [v.orders("all").agg(*totals, ids.alias("_people"))]
    else:
        rows = [v.orders("all").agg(*totals), people.agg(row_count(people, F.col("has_id")).alias("_people"))]
    return combine_rows(*rows, review_stats.select("avg_review_score")).select(
        "total_orders",
        (F.col("_people") + F.col("_null_person")).alias("total_customers"),
        money(F.coalesce("_revenue", F.lit(0).cast("decimal(22,2)"))).alias("total_revenue"),
        ratio("_revenue", "_orders_with_lines").alias("avg_order_value"),
        "avg_review_score",
    )


def executive_kpis(
    customers: DataFrame, orders: DataFrame, items: DataFrame, review_stats: DataFrame
) -> DataFrame:
    return executive_kpis_of(StoredOrders(order_view_table(customers, orders, items)), review_stats)


def revenue_trend_of(v) -> DataFrame:
    """Orders with lines and their revenue per calendar month of dated purchase."""
    return monthly_revenue_of(v).select(
        "year", "month", "total_orders", money("revenue").alias("revenue")
    ).orderBy("year", "month")


def revenue_trend(orders: DataFrame, items: DataFrame) -> DataFrame:
    return revenue_trend_of(JoinedOrders(None, orders, items))


def orders_by_status_of(v) -> DataFrame:
    """Number and share of orders per status; NULL is its own row."""
    orders = v.orders("all")
    per = orders.groupBy("order_status").agg(row_count(orders).alias("total_orders"))
    return per.select(
        "order_status", "total_orders", pct("total_orders", _total("total_orders")).alias("share_pct")
    ).orderBy(F.desc("total_orders"), "order_status")


def orders_by_status(orders: DataFrame) -> DataFrame:
    return orders_by_status_of(JoinedOrders(None, orders))


def review_score_mix(reviews: DataFrame) -> DataFrame:
    """Number and share of cleaned reviews per score."""
    per = reviews.groupBy("review_score").agg(row_count(reviews).alias("total_reviews"))
    return per.select(
        "review_score",
        "total_reviews",
        pct("total_reviews", _total("total_reviews")).alias("share_pct"),
    ).orderBy("review_score")


def category_totals_of(
    v, items: DataFrame, products: DataFrame, categories: DataFrame
) -> DataFrame:
    """Per category label: ``category, items, revenue`` (exact) over lines of known orders.

    Lines are summed per product before the product join.
    """
    per_product = (
        items.join(v.orders("all").select("order_id"), "order_id", "left_semi")
        .groupBy("product_id")
        .agg(F.count(F.lit(1)).alias("items"), F.sum("price").alias("revenue"))
    )
    return (
        per_product.join(category_labels(products, categories), "product_id")
        .groupBy("category")
        .agg(F.sum("items").alias("items"), F.sum("revenue").alias("revenue"))
    )


def top_categories_of(
    v, items: DataFrame, products: DataFrame, categories: DataFrame, k: int = 10
) -> DataFrame:
    """The k category labels with the highest revenue; ties by label ascending."""
    return (
        category_totals_of(v, items, products, categories)
        .orderBy(F.desc("revenue"), F.asc_nulls_last("category"))
        .limit(k)
        .select("category", F.col("items").cast("long").alias("items"), money("revenue").alias("revenue"))
    )


def top_categories(
    orders: DataFrame, items: DataFrame, products: DataFrame, categories: DataFrame, k: int = 10
) -> DataFrame:
    return top_categories_of(JoinedOrders(None, orders), items, products, categories, k)


def state_revenue_of(v) -> DataFrame:
    """Orders, revenue and revenue share per buyer state with lines."""
    return state_revenue_totals_of(v).select(
        "customer_state",
        "total_orders",
        money("revenue").alias("revenue"),
        pct("revenue", _total("revenue")).alias("share_pct"),
    ).orderBy(F.desc("revenue"), F.asc_nulls_last("customer_state"))


def state_revenue(customers: DataFrame, orders: DataFrame, items: DataFrame) -> DataFrame:
    return state_revenue_of(JoinedOrders(customers, orders, items))


def top_bottom_states_of(v, k: int = 5) -> DataFrame:
    """The k states with the highest and the k with the lowest revenue, with positions."""
    per = state_revenue_totals_of(v).select("customer_state", "revenue")
    top = Window.orderBy(F.desc("revenue"), F.asc_nulls_last("customer_state"))
    bottom = Window.orderBy(F.asc("revenue"), F.asc_nulls_last("customer_state"))
    ranked = per.select(
        "customer_state",
        "revenue",
        F.row_number().over(top).alias("_top"),
        F.row_number().over(bottom).alias("_bottom"),
    )
    sides = F.array(
        F.struct(F.lit("top").alias("side"), F.col("_top").alias("position")),
        F.struct(F.lit("bottom").alias("side"), F.col("_bottom").alias("position")),
    )
    return (
        ranked.select("customer_state", "revenue", F.explode(sides).alias("s"))
        .where(F.col("s.position") <= k)
        .select(
            "s.side",
            F.col("s.position").cast("int").alias("position"),
            "customer_state",
            money("revenue").alias("revenue"),
        )
        .orderBy(F.desc("side"), "position")
    )


def top_bottom_states(
    customers: DataFrame, orders: DataFrame, items: DataFrame, k: int = 5
) -> DataFrame:
    return top_bottom_states_of(JoinedOrders(customers, orders, items), k)


def customer_density(customers: DataFrame) -> DataFrame:
    """Distinct people per buyer state; a person counts in each state they bought from."""
    per = (
        customers.select(
            expand_states("customer_state").alias("customer_state"), "customer_unique_id"
        )
        .groupBy("customer_state")
        .agg(F.count_distinct("customer_unique_id").alias("total_customers"))
    )
    return per.select(
        "customer_state",
        "total_customers",
        pct("total_customers", _total("total_customers")).alias("share_pct"),
    ).orderBy(F.desc("total_customers"), F.asc_nulls_last("customer_state"))


def freight_by_state_of(v) -> DataFrame:
    """Freight per buyer state: total, per order and as a share of revenue."""
    return state_revenue_totals_of(v).select(
        "customer_state",
        money("freight").alias("total_freight"),
        ratio("freight", "total_orders").alias("avg_freight_per_order"),
        pct("freight", "revenue").alias("freight_pct_of_revenue"),
    ).orderBy(F.asc_nulls_last("customer_state"))


def freight_by_state(customers: DataFrame, orders: DataFrame, items: DataFrame) -> DataFrame:
    return freight_by_state_of(JoinedOrders(customers, orders, items))


def acquisition_trend_of(v) -> DataFrame:
    """New people per month of first purchase with the running total so far."""
    running = Window.orderBy("year", "month").rowsBetween(Window.unboundedPreceding, 0)
    return monthly_new_customers_of(v).withColumn(
        "cumulative_customers", F.sum("new_customers").over(running).cast("long")
    ).orderBy("year", "month")


def acquisition_trend(customers: DataFrame, orders: DataFrame) -> DataFrame:
    return acquisition_trend_of(JoinedOrders(customers, orders))


def cohort_retention_of(v) -> DataFrame:
    """Per cohort (month of first active purchase) and months since: active people and share.

    Each person's set of active months is bounded by the calendar, so it is collected per
    person; offset 0 is always 100.
    """
    people = v.people("active").where("has_id").withColumn("cohort", F.array_min("months"))
    cells = people.withColumn("m", F.explode("months")).groupBy("cohort", "m").agg(
        row_count(people).alias("active_customers")
    )
    size = F.max(F.when(F.col("m") == F.col("cohort"), F.col("active_customers"))).over(
        Window.partitionBy("cohort")
    )
    return (
        cells.withColumn("cohort_size", size)
        .select(
            (F.floor(F.col("cohort") / 12)).cast("int").alias("cohort_year"),
            (F.col("cohort") % 12 + 1).cast("int").alias("cohort_month"),
            (F.col("m") - F.col("cohort")).cast("int").alias("months_since"),
            "cohort_size",
            "active_customers",
            pct("active_customers", "cohort_size").alias("retention_pct"),
        )
        .orderBy("cohort_year", "cohort_month", "months_since")
    )


def cohort_retention(customers: DataFrame, orders: DataFrame) -> DataFrame:
    return cohort_retention_of(JoinedOrders(customers, orders))


def repeat_purchase_distribution_of(v) -> DataFrame:
    """Number and share of people by how many orders they placed."""
    people = orders_per_person_of(v)
    per = people.groupBy("order_count").agg(row_count(people).alias("total_customers"))
    return per.select(
        F.col("order_count").cast("long").alias("order_count"),
        "total_customers",
        pct("total_customers", _total("total_customers")).alias("share_pct"),
    ).orderBy("order_count")


def repeat_purchase_distribution(customers: DataFrame, orders: DataFrame) -> DataFrame:
    return repeat_purchase_distribution_of(JoinedOrders(customers, orders))


def ltv_by_state_of(v) -> DataFrame:
    """People, revenue and revenue per person by buyer state, over the lifetime-value orders.

    Revenue is split by the state of each order's record, so a person who moved counts in each
    of their states.
    """
    per_pair = (
        v.buyer_lines("active")
        .groupBy("customer_state", "customer_unique_id")
        .agg(F.sum("revenue").alias("revenue"))
    )
    per = per_pair.groupBy("customer_state").agg(
        F.count(F.lit(1)).alias("total_customers"), F.sum("revenue").alias("revenue")
    )
    return per.select(
        "customer_state",
        "total_customers",
        money("revenue").alias("total_revenue"),
        ratio("revenue", "total_customers").alias("avg_ltv"),
    ).orderBy(F.asc_nulls_last("customer_state"))


def ltv_by_state(customers: DataFrame, orders: DataFrame, items: DataFrame) -> DataFrame:
    return ltv_by_state_of(JoinedOrders(customers, orders, items))


def delivery_time_distribution_of(v, bucket_days: int = 5) -> DataFrame:
    """Delivered orders by buckets of calendar days from purchase to delivery (may be negative)."""
    days = F.datediff(F.to_date("delivered_at"), F.to_date("purchased_at"))
    per = (
        v.orders("all")
        .where(F.col("order_status") == "delivered")
        .select(days.alias("days"))
        .where(F.col("days").isNotNull())
        .groupBy((F.floor(F.col("days") / bucket_days) * bucket_days).cast("int").alias("bucket_start"))
        .agg(F.count(F.lit(1)).alias("total_orders"))
    )
    return per.select(
        "bucket_start", "total_orders", pct("total_orders", _total("total_orders")).alias("share_pct")
    ).orderBy("bucket_start")


def delivery_time_distribution(orders: DataFrame, bucket_days: int = 5) -> DataFrame:
    return delivery_time_distribution_of(JoinedOrders(None, orders), bucket_days)


def delivery_punctuality(orders: DataFrame) -> DataFrame:
    """Delivered raw orders with valid delivery and estimate times: ``order_id, customer_id,
    on_time`` (delivery date on or before the estimated date)."""
    delivered = parse_time("order_delivered_customer_date")
    estimated = parse_time("order_estimated_delivery_date")
    return (
        orders.where(F.col("order_status") == "delivered")
        .select(
            "order_id",
            "customer_id",
            (F.to_date(delivered) <= F.to_date(estimated)).alias("on_time"),
        )
        .where(F.col("on_time").isNotNull())
    )


def on_time_counts(punctual: DataFrame, key: str) -> DataFrame:
    per = punctual.groupBy(key).agg(
        F.count_if("on_time").alias("on_time"), F.count_if(~F.col("on_time")).alias("late")
    )
    return per.select(
        key, "on_time", "late", pct("on_time", F.col("on_time") + F.col("late")).alias("on_time_pct")
    )


def on_time_by_state_of(v) -> DataFrame:
    """Delivered orders on time and late per buyer state, against the estimated date."""
    punctual = (
        v.buyer_orders("all")
        .where(F.col("order_status") == "delivered")
        .select(
            "customer_state",
            (F.to_date("delivered_at") <= F.to_date("estimated_at")).alias("on_time"),
        )
        .where(F.col("on_time").isNotNull())
    )
    return on_time_counts(punctual, "customer_state").orderBy(F.asc_nulls_last("customer_state"))


def on_time_by_state(customers: DataFrame, orders: DataFrame) -> DataFrame:
    return on_time_by_state_of(JoinedOrders(customers, orders))


def payment_methods(payments: DataFrame) -> DataFrame:
    """Payments, orders and value per payment type, with each type's share of value."""
    per = payments.groupBy("payment_type").agg(
        F.count(F.lit(1)).alias("payments"),
        F.count_distinct("order_id").alias("total_orders"),
        F.sum("payment_value").alias("total_value"),
    )
    return per.select(
        "payment_type",
        "payments",
        "total_orders",
        money("total_value").alias("total_value"),
        pct("total_value", _total("total_value")).alias("share_pct"),
    ).orderBy(F.desc("total_value"), F.asc_nulls_last("payment_type"))


def installment_distribution(payments: DataFrame) -> DataFrame:
    """Payments, value and average value per number of installments."""
    per = payments.groupBy("payment_installments").agg(
        F.count(F.lit(1)).alias("payments"), F.sum("payment_value").alias("total_value")
    )
    return per.select(
        "payment_installments",
        "payments",
        money("total_value").alias("total_value"),
        ratio("total_value", "payments").alias("avg_value"),
    ).orderBy("payment_installments")

# DuckDB statements of what each query returns, used by the tests.
_TS = sql.valid_time("o.order_purchase_timestamp")
_STATE = sql.expand_states("c.customer_state")
_KEPT = sql.kept_reviews()

EXECUTIVE_KPIS_SQL = f"""
WITH lines AS (SELECT i.* FROM shop_order_items i
               WHERE i.order_id IN (SELECT order_id FROM shop_orders)),
r AS (SELECT sum({sql.cents('price')}) AS rev, count(DISTINCT order_id) AS n FROM lines)
SELECT (SELECT CAST(count(DISTINCT order_id) AS BIGINT) FROM shop_orders) AS total_orders,
       (SELECT CAST(count(*) AS BIGINT) FROM (SELECT DISTINCT customer_unique_id FROM shop_customers
         WHERE customer_id IN (SELECT customer_id FROM shop_orders))) AS total_customers,
       CAST(coalesce(rev, 0) / 100.0 AS DOUBLE) AS total_revenue,
       {sql.scaled_round('rev', 'n', 1)} AS avg_order_value,
       (SELECT {sql.scaled_round('sum(review_score)', 'count(*)', 100)} FROM {_KEPT})
         AS avg_review_score
FROM r
"""

ORDERS_BY_STATUS_SQL = f"""
SELECT order_status, CAST(count(*) AS BIGINT) AS total_orders,
       {sql.pct('count(*)', 'sum(count(*)) OVER ()')} AS share_pct
FROM shop_orders GROUP BY 1
"""

REVIEW_SCORE_MIX_SQL = f"""
SELECT review_score, CAST(count(*) AS BIGINT) AS total_reviews,
       {sql.pct('count(*)', 'sum(count(*)) OVER ()')} AS share_pct
FROM {_KEPT} GROUP BY 1
"""

TOP_CATEGORIES_SQL = f"""
SELECT coalesce(t.product_category_name_english, coalesce(p.product_category_name, 'unknown'))
         AS category,
       CAST(count(*) AS BIGINT) AS items, CAST(sum(i.price) AS DOUBLE) AS revenue
FROM shop_order_items i JOIN shop_products p ON i.product_id = p.product_id
LEFT JOIN shop_category_names t ON coalesce(p.product_category_name, 'unknown') = t.product_category_name
WHERE i.order_id IN (SELECT order_id FROM shop_orders)
GROUP BY 1 ORDER BY sum(i.price) DESC, category LIMIT 10
"""

_STATE_LINES = f"""
  SELECT {_STATE} AS customer_state, o.order_id, i.price, i.freight_value
  FROM shop_customers c JOIN shop_orders o ON c.customer_id = o.customer_id
  JOIN shop_order_items i ON o.order_id = i.order_id"""

STATE_REVENUE_SQL = f"""
SELECT customer_state, CAST(count(DISTINCT order_id) AS BIGINT) AS total_orders,
       CAST(sum(price) AS DOUBLE) AS revenue,
       {sql.pct(sql.cents('sum(price)'), sql.cents('sum(sum(price)) OVER ()'))} AS share_pct
FROM ({_STATE_LINES}) GROUP BY 1
"""

TOP_BOTTOM_STATES_SQL = f"""
WITH s AS (SELECT customer_state, sum(price) AS revenue FROM ({_STATE_LINES}) GROUP BY 1),
r AS (SELECT *, row_number() OVER (ORDER BY revenue DESC, customer_state ASC NULLS LAST) AS t,
             row_number() OVER (ORDER BY revenue ASC, customer_state ASC NULLS LAST) AS b FROM s)
SELECT 'top' AS side, CAST(t AS INT) AS position, customer_state, CAST(revenue AS DOUBLE) AS revenue
FROM r WHERE t <= 5
UNION ALL
SELECT 'bottom', CAST(b AS INT), customer_state, CAST(revenue AS DOUBLE) FROM r WHERE b <= 5
"""

CUSTOMER_DENSITY_SQL = f"""
SELECT {_STATE} AS customer_state, CAST(count(DISTINCT customer_unique_id) AS BIGINT) AS total_customers,
       {sql.pct('count(DISTINCT customer_unique_id)', 'sum(count(DISTINCT customer_unique_id)) OVER ()')}
         AS share_pct
FROM shop_customers c GROUP BY 1
"""

FREIGHT_BY_STATE_SQL = f"""
SELECT customer_state, CAST(sum(freight_value) AS DOUBLE) AS total_freight,
       {sql.scaled_round(sql.cents('sum(freight_value)'), 'count(DISTINCT order_id)', 1)}
         AS avg_freight_per_order,
       {sql.pct(sql.cents('sum(freight_value)'), sql.cents('sum(price)'))} AS freight_pct_of_revenue
FROM ({_STATE_LINES}) GROUP BY 1
"""

COHORT_RETENTION_SQL = f"""
WITH pm AS (
  SELECT DISTINCT c.customer_unique_id AS person, year({_TS}) * 12 + month({_TS}) - 1 AS m
  FROM shop_customers c JOIN shop_orders o ON c.customer_id = o.customer_id
  WHERE {_TS} IS NOT NULL AND {sql.active('o.order_status')} AND c.customer_unique_id IS NOT NULL),
co AS (SELECT person, min(m) AS cohort FROM pm GROUP BY 1),
sz AS (SELECT cohort, count(*) AS size FROM co GROUP BY 1),
cells AS (SELECT co.cohort, pm.m - co.cohort AS since, count(*) AS act
          FROM pm JOIN co USING (person) GROUP BY 1, 2)
SELECT CAST(cells.cohort // 12 AS INT) AS cohort_year, CAST(cells.cohort % 12 + 1 AS INT) AS cohort_month,
       CAST(since AS INT) AS months_since, CAST(size AS BIGINT) AS cohort_size,
       CAST(act AS BIGINT) AS active_customers, {sql.pct('act', 'size')} AS retention_pct
FROM cells JOIN sz USING (cohort)
"""

REPEAT_PURCHASE_DISTRIBUTION_SQL = f"""
WITH per AS (
  SELECT c.customer_unique_id, count(DISTINCT o.order_id) AS n
  FROM shop_customers c JOIN shop_orders o ON c.customer_id = o.customer_id GROUP BY 1)
SELECT CAST(n AS BIGINT) AS order_count, CAST(count(*) AS BIGINT) AS total_customers,
       {sql.pct('count(*)', 'sum(count(*)) OVER ()')} AS share_pct
FROM per GROUP BY 1
"""

LTV_BY_STATE_SQL = f"""
WITH pairs AS (
  SELECT {_STATE} AS customer_state, c.customer_unique_id, sum(i.price) AS revenue
  FROM shop_customers c JOIN shop_orders o ON c.customer_id = o.customer_id
  JOIN shop_order_items i ON o.order_id = i.order_id
  WHERE {_TS} IS NOT NULL AND {sql.active('o.order_status')}
  GROUP BY 1, 2)
SELECT customer_state, CAST(count(*) AS BIGINT) AS total_customers,
       CAST(sum(revenue) AS DOUBLE) AS total_revenue,
       {sql.scaled_round(sql.cents('sum(revenue)'), 'count(*)', 1)} AS avg_ltv
FROM pairs GROUP BY 1
"""

DELIVERY_TIME_DISTRIBUTION_SQL = f"""
WITH d AS (
  SELECT date_diff('day', CAST({sql.valid_time('order_purchase_timestamp')} AS DATE),
                   CAST({sql.valid_time('order_delivered_customer_date')} AS DATE)) AS days
  FROM shop_orders WHERE order_status = 'delivered')
SELECT CAST(floor(days / 5) * 5 AS INT) AS bucket_start, CAST(count(*) AS BIGINT) AS total_orders,
       {sql.pct('count(*)', 'sum(count(*)) OVER ()')} AS share_pct
FROM d WHERE days IS NOT NULL GROUP BY 1
"""

ON_TIME_BY_STATE_SQL = f"""
WITH d AS (
  SELECT {_STATE} AS customer_state,
         CAST({sql.valid_time('o.order_delivered_customer_date')} AS DATE)
           <= CAST({sql.valid_time('o.order_estimated_delivery_date')} AS DATE) AS on_time
  FROM shop_orders o JOIN shop_customers c ON o.customer_id = c.customer_id
  WHERE o.order_status = 'delivered')
SELECT customer_state, CAST(count(*) FILTER (WHERE on_time) AS BIGINT) AS on_time,
       CAST(count(*) FILTER (WHERE NOT on_time) AS BIGINT) AS late,
       {sql.pct('count(*) FILTER (WHERE on_time)', 'count(*)')} AS on_time_pct
FROM d WHERE on_time IS NOT NULL GROUP BY 1
"""

PAYMENT_METHODS_SQL = f"""
SELECT payment_type, CAST(count(*) AS BIGINT) AS payments,
       CAST(count(DISTINCT order_id) AS BIGINT) AS total_orders,
       CAST(sum(payment_value) AS DOUBLE) AS total_value,
       {sql.pct(sql.cents('sum(payment_value)'), sql.cents('sum(sum(payment_value)) OVER ()'))} AS share_pct
FROM shop_order_payments GROUP BY 1
"""

INSTALLMENT_DISTRIBUTION_SQL = f"""
SELECT payment_installments, CAST(count(*) AS BIGINT) AS payments,
       CAST(sum(payment_value) AS DOUBLE) AS total_value,
       {sql.scaled_round(sql.cents('sum(payment_value)'), 'count(*)', 1)} AS avg_value
FROM shop_order_payments GROUP BY 1
"""
