"""Numbers for planning stock, staff and carriers: which products earn most, where orders wait each day,
and how many orders each state will place next week."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions import check_sql as sql
from marketlens.functions.numbers import money, pct
from marketlens.functions.states import STATE_NAMES, expand_states, is_state_code
from marketlens.functions.times import parse_time
from marketlens.operators.scopes import scoped_orders
from marketlens.sources.workspace import checkpoint_root

# Weights that the forecast tries for the latest week in its running average.
LATEST_WEIGHTS = (0.2, 0.4, 0.6, 0.8)


def product_revenue_classes(items: DataFrame, orders: DataFrame, limits: tuple[int, int] = (80, 95)) -> DataFrame:
    """Every sold product with its place by revenue and its class.

    Class A are the products that earn the first ``limits[0]`` percent, B those up to ``limits[1]``, C
    the rest; a product that crosses a limit belongs to the better class. Returns ``product_id, revenue,
    revenue_rank, running_pct, revenue_class``. Products are dealt into ranges by revenue, added up
    within each, and each range starts from the total of those before, so no task sees them all.
    """
    checkpoint_root(items.sparkSession)
    known = orders.select("order_id").distinct()
    revenue = items.join(known, "order_id", "left_semi").groupBy("product_id").agg(F.sum("price").alias("revenue"))
    order = [F.desc("revenue"), F.asc("product_id")]
    # Stored, as ranges may be cut elsewhere when they are worked out again.
    ranges = revenue.repartitionByRange(*order).withColumn("range", F.spark_partition_id()).checkpoint()
    earlier = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    sums = ranges.groupBy("range").agg(F.count(F.lit(1)).alias("n"), F.sum("revenue").alias("sum"))
    starts = sums.select(
        "range",
        F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("products_before"),
        F.coalesce(F.sum("sum").over(earlier), F.lit(0)).alias("revenue_before"),
        F.sum("sum").over(Window.partitionBy(F.lit(1))).alias("total"),
    )
    inside = Window.partitionBy("range").orderBy(*order)
    running = F.sum("revenue").over(inside.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    placed = (
        ranges.withColumn("place", F.row_number().over(inside))
        .withColumn("running", running)
        .join(starts, "range")
        .withColumn("running", F.col("revenue_before") + F.col("running"))
    )
    before = (F.col("running") - F.col("revenue")) * 100
    return placed.select(
        "product_id",
        money("revenue").alias("revenue"),
        (F.col("products_before") + F.col("place")).alias("revenue_rank"),
        pct("running", "total").alias("running_pct"),
        F.when(before < F.col("total") * limits[0], "A").when(before < F.col("total") * limits[1], "B").otherwise("C").alias("revenue_class"),
    )


def open_orders_by_day(orders: DataFrame) -> DataFrame:
    """How many orders waited at each stage on every day from the first purchase to the last.

    Returns ``day, awaiting_approval, awaiting_carrier, in_transit, overdue``. Active orders count from
    the day they are bought until the day before they arrive; delivered ones without an arrival time
    are left out. Each order adds one where a stage begins and takes one away where it ends, so days
    are added up, not orders for every day that they wait.
    """
    day = lambda c: F.to_date(parse_time(c))
    dates = scoped_orders(orders, "active").select(
        "order_status",
        F.to_date("purchased_at").alias("bought"),
        day("order_approved_at").alias("approved"),
        day("order_delivered_carrier_date").alias("handed"),
        day("order_delivered_customer_date").alias("arrived"),
        F.date_add(day("order_estimated_delivery_date"), 1).alias("late"),
    ).where("order_status <> 'delivered' or arrived is not null")
    # F.least passes over nulls: a stage that never ended has no end.
    stages = {
        "awaiting_approval": (F.col("bought"), F.least("approved", "handed", "arrived")),
        "awaiting_carrier": (F.greatest("bought", "approved"), F.least("handed", "arrived")),
        "in_transit": (F.greatest("bought", "handed"), F.col("arrived")),
        "overdue": (F.greatest("bought", "late"), F.col("arrived")),
    }
    reached = {"awaiting_approval": "bought", "awaiting_carrier": "approved", "in_transit": "handed", "overdue": "late"}
    changes = []
    for name, (start, end) in stages.items():
        waited = F.col(reached[name]).isNotNull() & (end.isNull() | (start < end))
        changes += [F.when(waited, F.struct(F.lit(name).alias("stage"), d.alias("day"), F.lit(n).alias("n"))) for d, n in ((start, 1), (end, -1))]
    # From here on at most one row per stage and day.
    changed = dates.select(F.explode(F.array_compact(F.array(*changes))).alias("c")).groupBy("c.day").agg(
        *[F.sum(F.when(F.col("c.stage") == name, F.col("c.n")).otherwise(0)).alias(name) for name in stages]
    )
    days = dates.agg(F.min("bought").alias("a"), F.max("bought").alias("b")).where("a is not null").select(F.explode(F.sequence("a", "b")).alias("day"))
    so_far = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return days.join(changed, "day", "left").select("day", *[F.coalesce(F.sum(name).over(so_far), F.lit(0)).alias(name) for name in stages])


def weekly_orders(customers: DataFrame, orders: DataFrame, first: dt.date, weeks: int) -> DataFrame:
    """Dated orders per buyer state and week (from Monday), with a row for each of the 27 states and each
    of the ``weeks`` weeks from ``first``: ``customer_state, week_start, orders``."""
    end = first + dt.timedelta(weeks=weeks)
    text = F.col("order_purchase_timestamp")  # times sort as text, so files of other years can be skipped
    bought = orders.where((text >= str(first)) & (text < str(end))).select("customer_id", F.to_date(parse_time(text)).alias("day"))
    counts = (
        bought.where("day is not null")
        .join(customers.where(is_state_code("customer_state")).select("customer_id", "customer_state"), "customer_id")
        .groupBy(expand_states("customer_state").alias("customer_state"), F.trunc("day", "week").alias("week_start"))
        .agg(F.count(F.lit(1)).alias("n"))
    )
    states = F.explode(F.array(*[F.lit(name) for name in STATE_NAMES.values()]))
    grid = customers.sparkSession.range(weeks).select(F.date_add(F.lit(first), (F.col("id") * 7).cast("int")).alias("week_start"), states.alias("customer_state"))
    return grid.join(counts, ["customer_state", "week_start"], "left").select("customer_state", "week_start", F.coalesce("n", F.lit(0)).alias("orders"))


def demand_forecast(
    customers: DataFrame,
    orders: DataFrame,
    first: dt.date = dt.date(2018, 1, 1),
    weeks: int = 35,
    history: int = 52,
) -> DataFrame:
    """Orders expected from each state in each of ``weeks`` weeks from Monday ``first``.

    A state gets its share so far of the orders expected in the whole country, which are far steadier
    than its own. That number is a running average in which the latest week has a weight of
    :data:`LATEST_WEIGHTS`; each week takes the weight that would have forecast the earlier weeks best.
    Only orders before a week steer its forecast, from ``history`` weeks before ``first`` on. Returns
    ``customer_state, week_start, predicted_orders``.
    """
    # A row per state and week from here on, however many orders there are.
    counts = weekly_orders(customers, orders, first - dt.timedelta(weeks=history), history + weeks)
    country = counts.withColumn("total", F.sum("orders").over(Window.partitionBy("week_start")))
    earlier = Window.partitionBy("customer_state").orderBy("week_start").rowsBetween(Window.unboundedPreceding, -1)
    known = country.select(
        "customer_state",
        "week_start",
        "orders",
        F.coalesce(F.try_divide(F.sum("orders").over(earlier), F.sum("total").over(earlier)), F.lit(0.0)).alias("share"),
        F.collect_list(F.col("total").cast("double")).over(earlier).alias("totals"),
    )

    def expected(weight: float) -> Column:
        return F.aggregate("totals", F.coalesce(F.get("totals", F.lit(0)), F.lit(0.0)), lambda level, n: level + weight * (n - level))

    tries = F.explode(F.array(*[F.struct(F.lit(w).alias("weight"), (F.col("share") * expected(w)).alias("orders")) for w in LATEST_WEIGHTS]))
    tried = known.select("customer_state", "week_start", "orders", tries.alias("try"))
    missed = tried.groupBy("try.weight", "week_start").agg(F.sum((F.col("try.orders") - F.col("orders")) ** 2).alias("missed"))
    before = Window.partitionBy("weight").orderBy("week_start").rowsBetween(Window.unboundedPreceding, -1)
    best = missed.withColumn("missed", F.sum("missed").over(before)).groupBy("week_start").agg(F.min_by("weight", F.struct("missed", "weight")).alias("best"))
    return (
        tried.where(F.col("week_start") >= F.lit(first))
        .join(best, "week_start")
        .where(F.col("try.weight") == F.col("best"))
        .select("customer_state", "week_start", F.col("try.orders").alias("predicted_orders"))
    )


# DuckDB statements of what the jobs return, used by the tests.
PRODUCT_REVENUE_CLASSES_SQL = f"""
WITH sold AS (SELECT product_id, sum(price) AS revenue FROM shop_order_items
              WHERE order_id IN (SELECT order_id FROM shop_orders) GROUP BY 1),
placed AS (SELECT *, row_number() OVER w AS place, sum(revenue) OVER w AS running, sum(revenue) OVER () AS total
           FROM sold WINDOW w AS (ORDER BY revenue DESC, product_id))
SELECT product_id, CAST(revenue AS DOUBLE) AS revenue, place AS revenue_rank,
       {sql.pct(sql.cents('running'), sql.cents('total'))} AS running_pct,
       CASE WHEN (running - revenue) * 100 < total * 80 THEN 'A' WHEN (running - revenue) * 100 < total * 95 THEN 'B' ELSE 'C' END AS revenue_class
FROM placed
"""


def _date(column: str) -> str:
    return f"CAST({sql.valid_time(column)} AS DATE)"


OPEN_ORDERS_BY_DAY_SQL = f"""
WITH o AS (
  SELECT {_date('order_purchase_timestamp')} AS bought, {_date('order_approved_at')} AS approved,
         {_date('order_delivered_carrier_date')} AS handed, {_date('order_delivered_customer_date')} AS arrived,
         {_date('order_estimated_delivery_date')} AS due
  FROM shop_orders
  WHERE {_date('order_purchase_timestamp')} IS NOT NULL AND {sql.active()}
    AND (order_status <> 'delivered' OR {_date('order_delivered_customer_date')} IS NOT NULL)),
days AS (SELECT CAST(unnest(generate_series(min(bought), max(bought), INTERVAL 1 DAY)) AS DATE) AS day FROM o)
SELECT day,
       count(*) FILTER (bought IS NOT NULL AND (handed IS NULL OR handed > day) AND (approved IS NULL OR approved > day)) AS awaiting_approval,
       count(*) FILTER ((handed IS NULL OR handed > day) AND approved <= day) AS awaiting_carrier,
       count(*) FILTER (handed <= day) AS in_transit,
       count(*) FILTER (due < day) AS overdue
FROM days LEFT JOIN o ON bought <= day AND (arrived IS NULL OR arrived > day) GROUP BY 1
"""
