"""Shared building blocks: per-order line totals, buyers of orders, category labels.

Line-level tables are reduced to one row per order before any join, so the joins move one row
per order instead of one per line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions import check_sql as _sql
from marketlens.functions.states import expand_states
from marketlens.functions.times import parse_time
from marketlens.operators.cleaning import UNKNOWN
from marketlens.operators.scopes import scoped_orders


def order_line_totals(items: DataFrame) -> DataFrame:
    """One row per order with lines: ``order_id, lines, revenue, freight`` (exact sums)."""
    return items.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("price").alias("revenue"),
        F.sum("freight_value").alias("freight"),
    )


def order_payment_totals(payments: DataFrame) -> DataFrame:
    """One row per order with payments: ``order_id, payments, paid`` (exact sum)."""
    return payments.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("payments"),
        F.sum("payment_value").alias("paid"),
    )


def buyer_orders(
    customers: DataFrame, orders: DataFrame, scope: str = "all", expand: bool = True
) -> DataFrame:
    """Orders of a scope joined to their customer record (matches only).

    Columns: order_id, order_status, purchased_at, customer_unique_id, customer_state (names
    when ``expand``).
    """
    state = expand_states("customer_state") if expand else F.col("customer_state")
    buyers = customers.select("customer_id", "customer_unique_id", state.alias("customer_state"))
    o = scoped_orders(orders, scope).select(
        "order_id", "customer_id", "order_status", "purchased_at"
    )
    return o.join(buyers, "customer_id").drop("customer_id")


def category_labels(products: DataFrame, categories: DataFrame) -> DataFrame:
    """``product_id, category``: the English category name where one exists, else the product's
    own category, 'unknown' when missing. The name table is keyed by category name and joined
    by equality; Spark broadcasts it when its measured size allows."""
    names = categories.select("product_category_name", "product_category_name_english")
    p = products.select(
        "product_id",
        F.coalesce(F.col("product_category_name"), F.lit(UNKNOWN)).alias("product_category_name"),
    )
    return p.join(names, "product_category_name", "left").select(
        "product_id",
        F.coalesce("product_category_name_english", "product_category_name").alias("category"),
    )


def order_facts(
    orders: DataFrame, customers: DataFrame, items: DataFrame, payments: DataFrame
) -> DataFrame:
    """One wide row per order: buyer, state (names), status, purchase time, line count,
    revenue, freight, payments and delivery days, as the shared fact table for reports.

    Lines and payments are each reduced to one row per order before the joins, so the table
    is built with three order-keyed joins and no line-level fan-out.
    """
    buyers = customers.select(
        "customer_id", "customer_unique_id", expand_states("customer_state").alias("customer_state")
    )
    lines = order_line_totals(items)
    paid = order_payment_totals(payments)
    purchased = parse_time("order_purchase_timestamp")
    delivered = parse_time("order_delivered_customer_date")
    zero = F.lit(0).cast("decimal(22,2)")
    return (
        orders.join(buyers, "customer_id", "left")
        .join(lines, "order_id", "left")
        .join(paid, "order_id", "left")
        .select(
            "order_id",
            "customer_unique_id",
            "customer_state",
            "order_status",
            purchased.alias("purchased_at"),
            F.coalesce("lines", F.lit(0)).cast("long").alias("items"),
            F.coalesce("revenue", zero).cast("double").alias("revenue"),
            F.coalesce("freight", zero).cast("double").alias("freight"),
            F.coalesce("paid", zero).cast("double").alias("payments"),
            F.when(
                F.col("order_status") == "delivered",
                F.datediff(F.to_date(delivered), F.to_date(purchased)),
            ).alias("delivery_days"),
        )
    )


def payment_reconciliation(orders: DataFrame, items: DataFrame, payments: DataFrame) -> DataFrame:
    """Orders whose payments differ from their line prices plus freight, exact to the cent.

    Lines and payments are summed separately per order and never joined to each other.
    """
    lines = items.groupBy("order_id").agg(
        (F.sum("price") + F.sum("freight_value")).alias("_items_total")
    )
    paid = order_payment_totals(payments)
    zero = F.lit(0).cast("decimal(22,2)")
    return (
        orders.select("order_id", "order_status")
        .join(lines, "order_id", "left")
        .join(paid, "order_id", "left")
        .select(
            "order_id",
            "order_status",
            F.coalesce("_items_total", zero).alias("_items"),
            F.coalesce("paid", zero).alias("_paid"),
        )
        .withColumn("_diff", F.col("_paid") - F.col("_items"))
        .where(F.col("_diff") != 0)
        .select(
            "order_id",
            "order_status",
            F.col("_items").cast("double").alias("items_total"),
            F.col("_paid").cast("double").alias("paid_total"),
            F.col("_diff").cast("double").alias("difference"),
        )
    )


def category_monthly_revenue(
    orders: DataFrame, items: DataFrame, products: DataFrame, categories: DataFrame
) -> DataFrame:
    """Orders, lines and revenue per category label and calendar month of dated purchase.

    Lines are reduced to one row per (order, label) before meeting the orders, so an order
    counts once per label.
    """
    per_order_label = (
        items.select("order_id", "product_id", "price")
        .join(category_labels(products, categories), "product_id")
        .groupBy("order_id", "category")
        .agg(F.count(F.lit(1)).alias("lines"), F.sum("price").alias("revenue"))
    )
    dated = scoped_orders(orders, "dated").select("order_id", "purchased_at")
    return (
        per_order_label.join(dated, "order_id")
        .groupBy(
            F.year("purchased_at").alias("year"),
            F.month("purchased_at").alias("month"),
            "category",
        )
        .agg(
            F.count(F.lit(1)).alias("orders"),
            F.sum("lines").cast("long").alias("items"),
            F.sum("revenue").cast("double").alias("revenue"),
        )
    )


def payment_allocation(payments: DataFrame, items: DataFrame) -> DataFrame:
    """Every payment split over the lines of its order, in proportion to price and freight.

    Returns ``order_id, payment_sequential, order_item_id, seller_id, payment_type, amount``. Parts are
    whole cents and add up to the payment: each is rounded down, and the cents left over go to the
    lines that lost most, ties to the lowest line number. Lines that cost nothing share equally, and a
    payment without lines is one row with its whole value.
    """
    whole = "decimal(38,0)"
    order = Window.partitionBy("order_id")
    cost = ((F.col("price") + F.col("freight_value")) * 100).cast(whole)
    lines = items.select("order_id", "order_item_id", "seller_id", cost.alias("cost")).withColumn("all_cost", F.sum("cost").over(order).cast(whole))
    lines = lines.withColumn("share", F.when(F.col("all_cost") == 0, F.lit(1).cast(whole)).otherwise(F.col("cost")))
    lines = lines.withColumn("of", F.when(F.col("all_cost") == 0, F.count(F.lit(1)).over(order).cast(whole)).otherwise(F.col("all_cost"))).drop("cost", "all_cost")
    payment = Window.partitionBy("order_id", "payment_sequential")
    paid = payments.select("order_id", "payment_sequential", "payment_type", (F.col("payment_value") * 100).cast(whole).alias("cents"))
    lost = F.col("cents") * F.col("share") % F.col("of")
    split = (
        paid.join(lines, "order_id", "left")
        .withColumn("lost", lost)
        .withColumn("part", ((F.col("cents") * F.col("share") - F.col("lost")) / F.col("of")).cast(whole))
        .withColumn("left_over", F.col("cents") - F.sum("part").over(payment))
        .withColumn("turn", F.row_number().over(payment.orderBy(F.desc("lost"), "order_item_id")))
    )
    amount = F.when(F.col("share").isNull(), F.col("cents")).otherwise(F.col("part") + (F.col("turn") <= F.col("left_over")).cast("int"))
    return split.select("order_id", "payment_sequential", "order_item_id", "seller_id", "payment_type", (amount.cast("double") / 100).alias("amount"))


# DuckDB statements of what each query returns, used by the tests.


_PTS = _sql.valid_time("o.order_purchase_timestamp")

ORDER_FACTS_SQL = f"""
WITH l AS (SELECT order_id, count(*) AS n, sum(price) AS rev, sum(freight_value) AS fr
           FROM shop_order_items GROUP BY 1),
p AS (SELECT order_id, sum(payment_value) AS paid FROM shop_order_payments GROUP BY 1)
SELECT o.order_id, c.customer_unique_id, {_sql.expand_states('c.customer_state')} AS customer_state,
       o.order_status, CAST({_PTS} AS TIMESTAMP) AS purchased_at,
       CAST(coalesce(l.n, 0) AS BIGINT) AS items, CAST(coalesce(l.rev, 0) AS DOUBLE) AS revenue,
       CAST(coalesce(l.fr, 0) AS DOUBLE) AS freight, CAST(coalesce(p.paid, 0) AS DOUBLE) AS payments,
       CASE WHEN o.order_status = 'delivered' THEN CAST(date_diff('day', CAST({_PTS} AS DATE),
            CAST({_sql.valid_time('o.order_delivered_customer_date')} AS DATE)) AS INT) END
         AS delivery_days
FROM shop_orders o LEFT JOIN shop_customers c ON o.customer_id = c.customer_id
LEFT JOIN l ON o.order_id = l.order_id LEFT JOIN p ON o.order_id = p.order_id
"""

PAYMENT_RECONCILIATION_SQL = """
WITH l AS (SELECT order_id, sum(price) + sum(freight_value) AS t FROM shop_order_items GROUP BY 1),
p AS (SELECT order_id, sum(payment_value) AS paid FROM shop_order_payments GROUP BY 1),
x AS (SELECT o.order_id, o.order_status, coalesce(l.t, 0) AS items_total, coalesce(p.paid, 0) AS paid_total
      FROM shop_orders o LEFT JOIN l ON o.order_id = l.order_id LEFT JOIN p ON o.order_id = p.order_id)
SELECT order_id, order_status, CAST(items_total AS DOUBLE) AS items_total,
       CAST(paid_total AS DOUBLE) AS paid_total, CAST(paid_total - items_total AS DOUBLE) AS difference
FROM x WHERE paid_total <> items_total
"""

CATEGORY_MONTHLY_REVENUE_SQL = f"""
SELECT CAST(year({_PTS}) AS INT) AS year, CAST(month({_PTS}) AS INT) AS month,
       coalesce(t.product_category_name_english, coalesce(p.product_category_name, 'unknown')) AS category,
       CAST(count(DISTINCT o.order_id) AS BIGINT) AS orders, CAST(count(*) AS BIGINT) AS items,
       CAST(sum(i.price) AS DOUBLE) AS revenue
FROM shop_orders o JOIN shop_order_items i ON o.order_id = i.order_id
JOIN shop_products p ON i.product_id = p.product_id
LEFT JOIN shop_category_names t ON coalesce(p.product_category_name, 'unknown') = t.product_category_name
WHERE {_PTS} IS NOT NULL GROUP BY 1, 2, 3
"""

PAYMENT_ALLOCATION_SQL = f"""
WITH l AS (
  SELECT order_id, order_item_id, seller_id, {_sql.cents('(price + freight_value)')} AS cost,
         sum({_sql.cents('(price + freight_value)')}) OVER (PARTITION BY order_id) AS total, count(*) OVER (PARTITION BY order_id) AS n
  FROM shop_order_items),
s AS (
  SELECT p.*, order_item_id, seller_id, {_sql.cents('payment_value')} AS v,
         CAST(CASE WHEN total = 0 THEN 1 ELSE cost END AS HUGEINT) AS w, CAST(CASE WHEN total = 0 THEN n ELSE total END AS HUGEINT) AS d
  FROM shop_order_payments p LEFT JOIN l USING (order_id)),
r AS (SELECT *, v * w // d AS part, v - sum(v * w // d) OVER g AS spare,
             row_number() OVER (PARTITION BY order_id, payment_sequential ORDER BY v * w % d DESC, order_item_id) AS turn
      FROM s WINDOW g AS (PARTITION BY order_id, payment_sequential))
SELECT order_id, payment_sequential, order_item_id, seller_id, payment_type,
       CASE WHEN w IS NULL THEN v WHEN turn <= spare THEN part + 1 ELSE part END / 100.0 AS amount
FROM r
"""
