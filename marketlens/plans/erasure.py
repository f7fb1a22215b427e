"""Erasing people who have long stopped buying from every table that knows them."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.functions import check_sql as sql
from marketlens.functions.keys import computed_keys
from marketlens.functions.times import parse_time
from marketlens.sources.store import read_stored, write_tables
from marketlens.sources.tables import CUSTOMERS, ITEMS, ORDERS, PAYMENTS, REVIEWS

PERSONAL_TABLES = (CUSTOMERS, ORDERS, ITEMS, PAYMENTS, REVIEWS)


def inactive_records(customers: DataFrame, orders: DataFrame, cutoff: str) -> DataFrame:
    """``customer_id`` of all records of people whose every order has a valid time before ``cutoff``.

    An order without a valid time keeps its person, and so does having no order at all.
    """
    bought = F.coalesce(parse_time("order_purchase_timestamp") < F.lit(cutoff).cast("timestamp_ntz"), F.lit(False))
    people = customers.where("customer_unique_id is not null").select("customer_id", "customer_unique_id")
    inactive = (
        orders.select("customer_id", bought.alias("long_ago"))
        .join(people, "customer_id")
        .groupBy("customer_unique_id")
        .agg(F.min("long_ago").alias("inactive"))
        .where("inactive")
    )
    return people.join(inactive, "customer_unique_id", "left_semi").select("customer_id")


def erase_inactive_people(tables: dict[str, DataFrame], target: str, cutoff: str) -> DataFrame:
    """Store the five tables with personal data in ``target`` without inactive people.

    With a person go their customer records and orders, and the lines, payments and reviews of these.
    All other rows stay as they are. Nothing about those erased is stored. Returns ``table_name,
    rows_kept, rows_erased``.
    """
    with (
        computed_keys(inactive_records(tables[CUSTOMERS], tables[ORDERS], cutoff)) as records,
        computed_keys(tables[ORDERS].join(records, "customer_id", "left_semi").select("order_id")) as placed,
    ):
        gone = {CUSTOMERS: (records, "customer_id"), ORDERS: (records, "customer_id")} | {n: (placed, "order_id") for n in (ITEMS, PAYMENTS, REVIEWS)}
        kept = {n: tables[n].join(ids, key, "left_anti").select(*tables[n].columns) for n, (ids, key) in gone.items()}
        write_tables(kept, target)
    spark = tables[CUSTOMERS].sparkSession
    counts = [
        read_stored(spark, target, n).select(F.lit(1).alias("kept")).unionByName(tables[n].select(F.lit(0).alias("kept"))).agg(
            F.lit(n).alias("table_name"), F.count_if(F.col("kept") == 1).alias("rows_kept"), (F.count_if(F.col("kept") == 0) - F.count_if(F.col("kept") == 1)).alias("rows_erased")
        )
        for n in PERSONAL_TABLES
    ]
    return reduce(DataFrame.unionByName, counts)


# DuckDB statement of what the job returns, used by the tests.
_TS = sql.valid_time("order_purchase_timestamp")
INACTIVE_PEOPLE_ERASURE_SQL = f"""
WITH people AS (
  SELECT customer_unique_id AS p FROM shop_orders JOIN shop_customers USING (customer_id) WHERE customer_unique_id IS NOT NULL
  GROUP BY 1 HAVING bool_and({_TS} IS NOT NULL AND {_TS} < TIMESTAMP '2017-01-01')),
records AS (SELECT customer_id FROM shop_customers WHERE customer_unique_id IN (SELECT p FROM people)),
placed AS (SELECT order_id FROM shop_orders WHERE customer_id IN (SELECT customer_id FROM records)),
gone AS (
  SELECT 'shop_customers' AS t, count(*) AS n, (SELECT count(*) FROM shop_customers) AS everyone FROM records
  UNION ALL SELECT 'shop_orders', count(*), (SELECT count(*) FROM shop_orders) FROM placed
  UNION ALL SELECT 'shop_order_items', count(*), (SELECT count(*) FROM shop_order_items) FROM shop_order_items SEMI JOIN placed USING (order_id)
  UNION ALL SELECT 'shop_order_payments', count(*), (SELECT count(*) FROM shop_order_payments) FROM shop_order_payments SEMI JOIN placed USING (order_id)
  UNION ALL SELECT 'shop_order_reviews', count(*), (SELECT count(*) FROM shop_order_reviews) FROM shop_order_reviews SEMI JOIN placed USING (order_id))
SELECT t AS table_name, everyone - n AS rows_kept, n AS rows_erased FROM gone
"""
