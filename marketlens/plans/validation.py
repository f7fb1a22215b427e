"""Checks of the raw tables: broken references, bad times, missing required values, repeats
and far-off coordinates. Failing rows go to a quarantine table with the table and check names
and the row as JSON; the report counts them per check, zeros included.

Broken references and repeated ids are looked for among the keys alone. Whole rows are then chosen by
the failing keys, which are mostly few, so that tables aren't shuffled for them.

"Rows beyond the first" are found by joining each row to the first stored position of its
key, not by a window, so a key holding a large share of rows is split by adaptive execution
instead of being sorted in one task.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.functions.keys import computed_keys
from marketlens.functions.states import is_state_code
from marketlens.functions.times import is_valid_time
from marketlens.sources.store import write_table
from marketlens.sources.tables import (
    CUSTOMERS,
    GEOLOCATION,
    ITEMS,
    ORDERS,
    PAYMENTS,
    REVIEWS,
    ROW_ORDER,
    data_columns,
)

CHECKS = (
    (ORDERS, "bad_purchase_time"),
    (ORDERS, "no_status"),
    (ORDERS, "unknown_customer"),
    (ITEMS, "unknown_order"),
    (PAYMENTS, "unknown_order"),
    (REVIEWS, "incomplete"),
    (REVIEWS, "repeated_id"),
    (CUSTOMERS, "no_person"),
    (CUSTOMERS, "bad_state"),
    (GEOLOCATION, "repeated_row"),
    (GEOLOCATION, "off_map"),
)

# The country's bounding box, in degrees.
LAT_RANGE = (-35.0, 6.0)
LNG_RANGE = (-75.0, -33.0)


def beyond_first(df: DataFrame, keys: list[str]) -> DataFrame:
    """Rows of ``df`` (with ROW_ORDER) after the first stored row of their key; NULL keys
    compare equal."""
    renamed = [f"_key{i}" for i in range(len(keys))]
    firsts = df.groupBy(*[F.col(k).alias(r) for k, r in zip(keys, renamed)]).agg(
        F.min(ROW_ORDER).alias("_first")
    )
    cond = reduce(
        lambda a, b: a & b, [F.col(k).eqNullSafe(F.col(r)) for k, r in zip(keys, renamed)]
    )
    joined = df.join(firsts, cond)
    return joined.where(F.col(ROW_ORDER) != F.col("_first")).select(*df.columns)


def _reported(rows: DataFrame, table: str, check: Column) -> DataFrame:
    """``rows`` as quarantined: table and check names and the row as JSON. ``check`` may give several."""
    return rows.select(
        F.lit(table).alias("table_name"),
        check.alias("check_name"),
        F.to_json(F.struct(*[F.col(c) for c in data_columns(rows)])).alias("row"),
    )


# The column that the checks of references and repeated ids look at.
KEY_CHECKS = {
    (ORDERS, "unknown_customer"): "customer_id",
    (ITEMS, "unknown_order"): "order_id",
    (PAYMENTS, "unknown_order"): "order_id",
    (REVIEWS, "repeated_id"): "review_id",
}


def failing_keys(t: dict[str, DataFrame]) -> DataFrame:
    """``table_name, key`` of each key that is unknown or, in reviews, repeated; NULL is a key too."""
    known = {"unknown_customer": t[CUSTOMERS], "unknown_order": t[ORDERS]}
    found = []
    for (table, check), key in KEY_CHECKS.items():
        keys = t[table].select(key)
        if check in known:
            failing = keys.join(known[check].select(key), key, "left_anti").distinct()
        else:
            failing = keys.groupBy(key).count().where("count > 1")
        found.append(failing.select(F.lit(table).alias("table_name"), F.col(key).alias("key")))
    return reduce(DataFrame.unionByName, found)


def failing_rows(t: dict[str, DataFrame], keys: DataFrame) -> list[DataFrame]:
    """The failing rows of all checks, given the :func:`failing_keys`. Reviews and geolocation must
    carry ROW_ORDER.

    Checks that need only the row itself share one scan of their table.
    """
    lat, lng = F.col("geolocation_lat"), F.col("geolocation_lng")
    row_checks = {
        ORDERS: {
            "bad_purchase_time": ~is_valid_time("order_purchase_timestamp"),
            "no_status": F.col("order_status").isNull(),
        },
        REVIEWS: {"incomplete": F.col("review_score").isNull() | F.col("order_id").isNull()},
        CUSTOMERS: {
            "no_person": F.col("customer_unique_id").isNull(),
            "bad_state": ~is_state_code("customer_state"),
        },
        GEOLOCATION: {"off_map": ~lat.between(*LAT_RANGE) | ~lng.between(*LNG_RANGE)},
    }
    chosen = {
        (table, check): t[table].join(keys.where(F.col("table_name") == table), F.col(key).eqNullSafe(F.col("key")), "left_semi")
        for (table, check), key in KEY_CHECKS.items()
    }
    wider_checks = chosen | {
        (REVIEWS, "repeated_id"): beyond_first(chosen[REVIEWS, "repeated_id"], ["review_id"]),
        (GEOLOCATION, "repeated_row"): beyond_first(t[GEOLOCATION], data_columns(t[GEOLOCATION])),
    }
    failed = {
        table: F.explode(F.array_compact(F.array(*[F.when(bad, F.lit(check)) for check, bad in checks.items()])))
        for table, checks in row_checks.items()
    }
    return [_reported(t[table], table, checks) for table, checks in failed.items()] + [
        _reported(rows, table, F.lit(check)) for (table, check), rows in wider_checks.items()
    ]


def raw_table_validation(spark: SparkSession, t: dict[str, DataFrame], target: str) -> DataFrame:
    """Store the quarantine (``table_name, check_name, row``) and the report
    (``table_name, check_name, failing_rows``) in ``target``; return the report read back."""
    with computed_keys(failing_keys(t)) as keys:
        write_table(reduce(lambda a, b: a.unionByName(b), failing_rows(t, keys)), target, "quarantine")
    quarantine = spark.read.parquet(f"{target.rstrip('/')}/quarantine")
    zeros = spark.createDataFrame(
        [(a, b, 0) for a, b in CHECKS], "table_name string, check_name string, failing_rows long"
    )
    report = (
        quarantine.groupBy("table_name", "check_name")
        .agg(F.count(F.lit(1)).alias("failing_rows"))
        .unionByName(zeros)
        .groupBy("table_name", "check_name")
        .agg(F.sum("failing_rows").alias("failing_rows"))
    )
    write_table(report, target, "report")
    return spark.read.parquet(f"{target.rstrip('/')}/report")


# DuckDB statement of the report, used by the tests.
def _validation_sql() -> str:
    from marketlens.functions import check_sql as sql
    from marketlens.functions.states import STATE_NAMES

    codes = ", ".join(f"'{c}'" for c in STATE_NAMES)
    checks = {
        (ORDERS, "bad_purchase_time"): f"SELECT count(*) FROM shop_orders WHERE {sql.valid_time('order_purchase_timestamp')} IS NULL",
        (ORDERS, "no_status"): "SELECT count(*) FROM shop_orders WHERE order_status IS NULL",
        (ORDERS, "unknown_customer"): "SELECT count(*) FROM shop_orders o WHERE NOT EXISTS (SELECT 1 FROM shop_customers c WHERE c.customer_id = o.customer_id)",
        (ITEMS, "unknown_order"): "SELECT count(*) FROM shop_order_items i WHERE NOT EXISTS (SELECT 1 FROM shop_orders o WHERE o.order_id = i.order_id)",
        (PAYMENTS, "unknown_order"): "SELECT count(*) FROM shop_order_payments i WHERE NOT EXISTS (SELECT 1 FROM shop_orders o WHERE o.order_id = i.order_id)",
        (REVIEWS, "incomplete"): "SELECT count(*) FROM shop_order_reviews WHERE review_score IS NULL OR order_id IS NULL",
        (REVIEWS, "repeated_id"): "SELECT count(*) - count(DISTINCT review_id) FROM shop_order_reviews",
        (CUSTOMERS, "no_person"): "SELECT count(*) FROM shop_customers WHERE customer_unique_id IS NULL",
        (CUSTOMERS, "bad_state"): f"SELECT count(*) FROM shop_customers WHERE customer_state IS NULL OR customer_state NOT IN ({codes})",
        (GEOLOCATION, "repeated_row"): "SELECT (SELECT count(*) FROM shop_geolocation) - (SELECT count(*) FROM (SELECT DISTINCT * FROM shop_geolocation))",
        (GEOLOCATION, "off_map"): f"SELECT count(*) FROM shop_geolocation WHERE NOT (geolocation_lat BETWEEN {LAT_RANGE[0]} AND {LAT_RANGE[1]}) OR NOT (geolocation_lng BETWEEN {LNG_RANGE[0]} AND {LNG_RANGE[1]})",
    }
    return " UNION ALL ".join(
        f"SELECT '{t}' AS table_name, '{c}' AS check_name, CAST(({q}) AS BIGINT) AS failing_rows"
        for (t, c), q in checks.items()
    )


RAW_TABLE_VALIDATION_SQL = _validation_sql()
