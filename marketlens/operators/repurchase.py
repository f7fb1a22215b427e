"""How soon people order again, what goes with it, and which product categories the same people buy."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions import check_sql as sql
from marketlens.functions.numbers import pct
from marketlens.functions.windows import every_row
from marketlens.operators.facts import category_labels
from marketlens.operators.order_views import JoinedOrders


def last_purchase_day(views: JoinedOrders) -> Column:
    """The latest purchase date of any active order, with or without a customer record."""
    return views.orders("active").agg(F.to_date(F.max("purchased_at"))).scalar()


def first_orders(views: JoinedOrders) -> DataFrame:
    """Each person's first active order, and when the next one came.

    Returns ``order_id``, the order's date ``bought``, the date of the person's second order
    ``again`` (null if there is none) and ``outcome``, how the first delivery went: on_time, late or
    other (not delivered, or at an unknown time).
    """
    first = F.struct("purchased_at", "order_id", "order_status", "delivered_at", "estimated_at")
    # First by day, so that a person with very many orders is combined before people are.
    days = (
        views.buyer_orders("active")
        .where("customer_unique_id is not null")
        .groupBy("customer_unique_id", F.to_date("purchased_at").alias("day"))
        .agg(F.min(first).alias("first"), F.count(F.lit(1)).alias("n"))
    )
    people = days.groupBy("customer_unique_id").agg(
        F.min("first").alias("first"), F.min_by("n", "day").alias("on_first_day"), F.array_sort(F.collect_list("day")).alias("days")
    )
    bought = F.col("days")[0]
    known = (F.col("first.order_status") == "delivered") & F.col("first.delivered_at").isNotNull() & F.col("first.estimated_at").isNotNull()
    late = F.to_date("first.delivered_at") > F.to_date("first.estimated_at")
    return people.select(
        "first.order_id",
        bought.alias("bought"),
        F.when(F.col("on_first_day") > 1, bought).otherwise(F.get("days", F.lit(1))).alias("again"),
        F.when(known & late, "late").when(known, "on_time").otherwise("other").alias("outcome"),
    )


def repurchase_curve(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """The share of people who have ordered again by each day after their first order.

    One curve per ``outcome`` of the first delivery (on_time, late, other). People who bought lately
    have had less time to return, so each day's returns are compared with the people still observed
    that day (``at_risk``), and the shares that don't return multiply up. Returns ``outcome, days,
    at_risk, returned, returned_share`` for days on which someone returned.
    """
    views = JoinedOrders(customers, orders)
    waits = first_orders(views).select(
        "outcome",
        F.datediff(F.coalesce("again", last_purchase_day(views)), "bought").alias("days"),
        F.col("again").isNotNull().alias("returned"),
    )
    # At most one row per outcome and day from here on.
    counts = waits.groupBy("outcome", "days").agg(F.count(F.lit(1)).alias("people"), F.count_if("returned").alias("returned"))
    by_day = Window.partitionBy("outcome").orderBy("days")
    at_risk = F.sum("people").over(by_day.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    staying = F.product(1 - F.col("returned") / F.col("at_risk")).over(by_day.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    curve = counts.withColumn("at_risk", at_risk).withColumn("returned_share", 1 - staying)
    return curve.where("returned > 0").select("outcome", "days", "at_risk", "returned", "returned_share").orderBy("outcome", "days")


def return_factors(
    customers: DataFrame,
    orders: DataFrame,
    items: DataFrame,
    payments: DataFrame,
    reviews: DataFrame,
    products: DataFrame,
    categories: DataFrame,
    within_days: int = 365,
) -> DataFrame:
    """How many people order again within ``within_days``, by circumstances of their first order.

    ``reviews`` are the cleaned ones. Only people whose first order lies at least ``within_days`` back
    count, so all had equal time to return. Each has one value for each factor: ``delivery`` (on_time,
    late, other), the lowest ``review_score``, the ``payment_type`` that paid most and the ``category``
    of the dearest line; 'none' where the order has no such thing. Returns ``factor, value, people,
    returned, return_pct``.
    """
    views = JoinedOrders(customers, orders)
    firsts = first_orders(views).where(F.datediff(last_purchase_day(views), "bought") >= within_days)
    # One row per order each, all by order, so that the joins need no further shuffle of the lines.
    scores = reviews.groupBy("order_id").agg(F.min("review_score").cast("string").alias("review_score"))
    by_type = payments.groupBy("order_id", "payment_type").agg(F.sum("payment_value").alias("paid"))
    types = by_type.groupBy("order_id").agg(F.min_by("payment_type", F.struct(-F.col("paid"), "payment_type")).alias("payment_type"))
    dearest = items.groupBy("order_id").agg(F.min_by("product_id", F.struct(-F.col("price"), "order_item_id")).alias("product_id"))
    described = (
        firsts.join(scores, "order_id", "left")
        .join(types, "order_id", "left")
        .join(dearest, "order_id", "left")
        .join(category_labels(products, categories), "product_id", "left")
        .withColumn("delivery", F.col("outcome"))
    )
    factors = ("delivery", "review_score", "payment_type", "category")
    values = F.array(*[F.struct(F.lit(f).alias("factor"), F.coalesce(f, F.lit("none")).alias("value")) for f in factors])
    returned = F.coalesce(F.datediff("again", "bought") <= within_days, F.lit(False))
    return (
        described.select(returned.alias("again"), F.explode(values).alias("f"))
        .groupBy("f.factor", "f.value")
        .agg(F.count(F.lit(1)).alias("people"), F.count_if("again").alias("returned"))
        .withColumn("return_pct", pct("returned", "people"))
    )


def category_affinity(customers: DataFrame, orders: DataFrame, items: DataFrame, products: DataFrame, categories: DataFrame) -> DataFrame:
    """Pairs of categories that the same people buy, and how much more often than by chance.

    Returns ``category_a, category_b, buyers_a, buyers_b, buyers_both, lift`` with category_a before
    category_b. Each person has a short list of categories, from which the pairs come: people never
    meet each other. A category's pair with itself counts its buyers, and an empty pair all people.
    """
    people = JoinedOrders(customers, orders).buyer_orders("active").where("customer_unique_id is not null").select("order_id", "customer_unique_id")
    bought = (
        items.select("order_id", "product_id")
        .join(people, "order_id")
        .join(category_labels(products, categories), "product_id")
        .select("customer_unique_id", "category")
        .distinct()
    )
    lists = bought.groupBy("customer_unique_id").agg(F.array_sort(F.collect_list("category")).alias("found"))
    pairs = F.flatten(
        F.transform("found", lambda a, i: F.transform(F.slice("found", i + 1, F.size("found")), lambda b: F.struct(a.alias("a"), b.alias("b"))))
    )
    nobody = F.array(F.struct(F.lit(None).cast("string").alias("a"), F.lit(None).cast("string").alias("b")))
    counts = lists.select(F.explode(F.concat(pairs, nobody)).alias("pair")).groupBy("pair.a", "pair.b").agg(F.count(F.lit(1)).alias("n"))
    alone = F.when(F.col("a") == F.col("b"), F.col("n"))
    counted = counts.select(
        F.col("a").alias("category_a"),
        F.col("b").alias("category_b"),
        F.max(alone).over(Window.partitionBy("a")).alias("buyers_a"),
        F.max(alone).over(Window.partitionBy("b")).alias("buyers_b"),
        F.col("n").alias("buyers_both"),
        F.max(F.when(F.col("a").isNull(), F.col("n"))).over(every_row()).alias("people"),
    )
    lift = F.col("buyers_both") * F.col("people") / (F.col("buyers_a") * F.col("buyers_b"))
    return counted.where("category_a < category_b").select("category_a", "category_b", "buyers_a", "buyers_b", "buyers_both", lift.alias("lift"))


# DuckDB statements of what the jobs return, used by the tests.
_TS = sql.valid_time("o.order_purchase_timestamp")
_FIRST_ORDERS = f"""
WITH active AS (SELECT o.*, {_TS} AS ts FROM shop_orders o WHERE {_TS} IS NOT NULL AND {sql.active()}),
placed AS (
  SELECT a.*, c.customer_unique_id AS p, row_number() OVER (PARTITION BY c.customer_unique_id ORDER BY ts, order_id) AS n
  FROM active a JOIN shop_customers c USING (customer_id) WHERE c.customer_unique_id IS NOT NULL),
timed AS (
  SELECT p, order_id, CAST(ts AS DATE) AS since, order_status, {sql.valid_time('order_delivered_customer_date')} AS got,
         {sql.valid_time('order_estimated_delivery_date')} AS due FROM placed WHERE n = 1)"""

REPURCHASE_CURVE_SQL = f"""
{_FIRST_ORDERS},
waits AS (
  SELECT CASE WHEN order_status = 'delivered' AND got IS NOT NULL AND due IS NOT NULL
              THEN CASE WHEN CAST(got AS DATE) > CAST(due AS DATE) THEN 'late' ELSE 'on_time' END
              ELSE 'other' END AS outcome,
         s.ts IS NOT NULL AS again,
         coalesce(CAST(s.ts AS DATE), (SELECT CAST(max(ts) AS DATE) FROM active)) - since AS days
  FROM timed LEFT JOIN (SELECT p, ts FROM placed WHERE n = 2) s USING (p)),
steps AS (
  SELECT w.outcome, w.days, count(*) FILTER (again) AS returned,
         (SELECT count(*) FROM waits x WHERE x.outcome = w.outcome AND x.days >= w.days) AS at_risk
  FROM waits w GROUP BY 1, 2 HAVING count(*) FILTER (again) > 0)
SELECT outcome, CAST(days AS INT) AS days, at_risk, returned,
       1 - (SELECT product(1 - s.returned / s.at_risk) FROM steps s WHERE s.outcome = t.outcome AND s.days <= t.days) AS returned_share
FROM steps t
"""

RETURN_FACTORS_SQL = f"""
{_FIRST_ORDERS},
people AS (
  SELECT t.*, coalesce(CAST(s.ts AS DATE) - since <= 365, false) AS again
  FROM timed t LEFT JOIN (SELECT p, ts FROM placed WHERE n = 2) s USING (p)
  WHERE (SELECT CAST(max(ts) AS DATE) FROM active) - since >= 365),
found AS (
  SELECT again, 'delivery' AS factor,
         CASE WHEN order_status <> 'delivered' OR got IS NULL OR due IS NULL THEN 'other'
              WHEN CAST(got AS DATE) > CAST(due AS DATE) THEN 'late' ELSE 'on_time' END AS value FROM people
  UNION ALL
  SELECT again, 'review_score', (SELECT CAST(min(review_score) AS VARCHAR) FROM {sql.kept_reviews()} r WHERE r.order_id = people.order_id) FROM people
  UNION ALL
  SELECT again, 'payment_type', t.payment_type FROM people LEFT JOIN (
    SELECT order_id, payment_type, row_number() OVER (PARTITION BY order_id ORDER BY sum(payment_value) DESC, payment_type) AS k
    FROM shop_order_payments GROUP BY 1, 2) t ON t.order_id = people.order_id AND k = 1
  UNION ALL
  SELECT again, 'category', CASE WHEN r.product_id IS NOT NULL THEN coalesce(n.product_category_name_english, r.product_category_name, 'unknown') END
  FROM people LEFT JOIN (
    SELECT order_id, product_id, row_number() OVER (PARTITION BY order_id ORDER BY price DESC, order_item_id) AS k
    FROM shop_order_items) i ON i.order_id = people.order_id AND k = 1
  LEFT JOIN shop_products r USING (product_id)
  LEFT JOIN shop_category_names n ON coalesce(r.product_category_name, 'unknown') = n.product_category_name)
SELECT factor, coalesce(value, 'none') AS value, count(*) AS people, count(*) FILTER (again) AS returned,
       {sql.pct('count(*) FILTER (again)', 'count(*)')} AS return_pct
FROM found GROUP BY 1, 2
"""

CATEGORY_AFFINITY_SQL = f"""
WITH bought AS (
  SELECT DISTINCT c.customer_unique_id AS p,
         coalesce(n.product_category_name_english, r.product_category_name, 'unknown') AS category
  FROM shop_orders o JOIN shop_customers c USING (customer_id) JOIN shop_order_items i USING (order_id)
  JOIN shop_products r USING (product_id)
  LEFT JOIN shop_category_names n ON coalesce(r.product_category_name, 'unknown') = n.product_category_name
  WHERE {_TS} IS NOT NULL AND {sql.active('o.order_status')} AND c.customer_unique_id IS NOT NULL),
alone AS (SELECT category, count(*) AS n FROM bought GROUP BY 1),
pairs AS (SELECT a.category AS a, b.category AS b, count(*) AS n
          FROM bought a JOIN bought b ON a.p = b.p AND a.category < b.category GROUP BY 1, 2)
SELECT a AS category_a, b AS category_b, x.n AS buyers_a, y.n AS buyers_b, pairs.n AS buyers_both,
       pairs.n * (SELECT count(DISTINCT p) FROM bought) / (x.n * y.n) AS lift
FROM pairs JOIN alone x ON a = x.category JOIN alone y ON b = y.category
"""
