"""Where people lived while they bought, and one valid spelling per state and city."""

from __future__ import annotations

import sys
import unicodedata

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.functions import check_sql as sql
from marketlens.functions.states import is_state_code
from marketlens.functions.windows import with_neighbours
from marketlens.operators.cleaning import drop_exact_duplicates
from marketlens.operators.scopes import scoped_orders

_SPACE = r"(?U)\s+"
_OUTER_SPACE = r"(?U)^\s+|\s+$"


def address_history(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """The periods in which each person bought from the same zip prefix.

    A period starts with an order from another zip prefix than the order before and lasts until the
    next one starts, so a person's periods leave no gap, and the last one is open. Returns
    ``customer_unique_id, period_no, zip_code_prefix, valid_from, valid_to, orders`` for all people
    with an id and a dated order.
    """
    placed = (
        scoped_orders(orders, "dated")
        .select("order_id", "customer_id", "purchased_at")
        .join(customers.select("customer_id", "customer_unique_id", F.col("customer_zip_code_prefix").alias("zip_code_prefix")), "customer_id")
        .where("customer_unique_id is not null")
        .select("customer_unique_id", F.to_date("purchased_at").alias("day"), "purchased_at", "order_id", "zip_code_prefix")
    )
    order = ["purchased_at", "order_id"]
    steps = with_neighbours(placed, "customer_unique_id", "day", order, ["zip_code_prefix"])
    moved = F.col("previous").isNull() | ~F.col("previous.zip_code_prefix").eqNullSafe(F.col("zip_code_prefix"))
    starts = steps.where(moved).select(*placed.columns, F.col("place").alias("first_order"), F.col("total").alias("all_orders"))
    periods = with_neighbours(starts, "customer_unique_id", "day", order, ["purchased_at", "first_order"])
    return periods.select(
        "customer_unique_id",
        F.col("place").cast("int").alias("period_no"),
        "zip_code_prefix",
        F.col("purchased_at").alias("valid_from"),
        F.col("next.purchased_at").alias("valid_to"),
        (F.coalesce("next.first_order", F.col("all_orders") + 1) - F.col("first_order")).alias("orders"),
    )


def _accented_letters() -> tuple[str, str]:
    """Letters that canonical decomposition splits into one base letter and marks, and these bases."""
    accented, bases = [], []
    for code in range(0x80, sys.maxunicode + 1):
        parts = unicodedata.normalize("NFD", chr(code)) if unicodedata.decomposition(chr(code)) else ""
        if parts != chr(code) and parts and all(unicodedata.category(m)[0] == "M" for m in parts[1:]) and unicodedata.category(parts[0])[0] != "M":
            accented.append(chr(code))
            bases.append(parts[0])
    return "".join(accented), "".join(bases)


_ACCENTED, _BASES = _accented_letters()


def without_accents(text: str | Column) -> Column:
    """The text in lower case without combining marks, whether or not they are part of a letter."""
    return F.lower(F.regexp_replace(F.translate(text, _ACCENTED, _BASES), r"\p{M}+", ""))


def state_code(state: str | Column) -> Column:
    """The valid state code that a text stands for once outer space and case are mended, else null."""
    code = F.upper(F.regexp_replace(state, _OUTER_SPACE, ""))
    return F.when(is_state_code(code), code)


def zip_states(geolocation: DataFrame) -> DataFrame:
    """``zip, zip_state``: the most frequent valid state among the different rows of a zip prefix."""
    codes = drop_exact_duplicates(geolocation).select(F.col("geolocation_zip_code_prefix").alias("zip"), state_code("geolocation_state").alias("code"))
    counted = codes.where("code is not null").groupBy("zip", "code").agg(F.count(F.lit(1)).alias("n"))
    return counted.groupBy("zip").agg(F.min_by("code", F.struct(-F.col("n"), "code")).alias("zip_state"))


def repaired_addresses(tables: dict[str, tuple[DataFrame, str]], geolocation: DataFrame) -> dict[str, DataFrame]:
    """The given tables with valid states and one spelling per city; nothing else changes.

    ``tables`` has each table with the prefix of its address columns: ``<prefix>_state``,
    ``<prefix>_city`` and ``<prefix>_zip_code_prefix``. A state that isn't valid becomes the usual one
    of its zip prefix, or null. City texts of a state that differ only in space, case or accents are
    one city; it gets the spelling that most records of all tables together have.
    """
    states = zip_states(geolocation)
    placed = {}
    for name, (table, prefix) in tables.items():
        state = F.coalesce(state_code(f"{prefix}_state"), "zip_state")
        city = F.regexp_replace(F.regexp_replace(f"{prefix}_city", _OUTER_SPACE, ""), _SPACE, " ")
        joined = table.join(states, F.col(f"{prefix}_zip_code_prefix") == F.col("zip"), "left")
        placed[name] = joined.select(*table.columns, state.alias("_state"), city.alias("_city"))

    every = None
    for table in placed.values():
        part = table.groupBy("_state", "_city").agg(F.count(F.lit(1)).alias("n"))
        every = part if every is None else every.unionByName(part)
    spelled = every.where("_city is not null").groupBy("_state", "_city").agg(F.sum("n").alias("n")).withColumn("city", without_accents("_city"))
    usual = spelled.groupBy("_state", "city").agg(
        F.min_by("_city", F.struct(-F.col("n"), "_city")).alias("usual"), F.collect_list("_city").alias("spellings")
    )
    lookup = usual.select(F.col("_state").alias("_in"), F.explode("spellings").alias("_as"), "usual")

    out = {}
    for name, (table, prefix) in tables.items():
        found = placed[name].join(lookup, F.col("_state").eqNullSafe(F.col("_in")) & (F.col("_city") == F.col("_as")), "left")
        mended = {f"{prefix}_state": F.col("_state"), f"{prefix}_city": F.col("usual")}
        out[name] = found.select(*[mended[c].alias(c) if c in mended else F.col(c) for c in table.columns])
    return out


# DuckDB statements of what the jobs return, used by the tests.
_TS = sql.valid_time("o.order_purchase_timestamp")
ADDRESS_HISTORY_SQL = f"""
WITH placed AS (
  SELECT c.customer_unique_id AS p, c.customer_zip_code_prefix AS zip, {_TS} AS ts, o.order_id
  FROM shop_orders o JOIN shop_customers c USING (customer_id)
  WHERE {_TS} IS NOT NULL AND c.customer_unique_id IS NOT NULL),
flagged AS (
  SELECT *, CASE WHEN zip IS NOT DISTINCT FROM lag(zip) OVER w AND row_number() OVER w > 1 THEN 0 ELSE 1 END AS new
  FROM placed WINDOW w AS (PARTITION BY p ORDER BY ts, order_id)),
numbered AS (SELECT *, sum(new) OVER (PARTITION BY p ORDER BY ts, order_id) AS no FROM flagged),
periods AS (SELECT p, no, any_value(zip) AS zip, min(ts) AS since, count(*) AS orders FROM numbered GROUP BY 1, 2)
SELECT p AS customer_unique_id, CAST(no AS INT) AS period_no, zip AS zip_code_prefix, since AS valid_from,
       lead(since) OVER (PARTITION BY p ORDER BY no) AS valid_to, orders
FROM periods
"""


def _codes(column: str) -> str:
    from marketlens.functions.states import STATE_NAMES

    known = ", ".join(f"'{c}'" for c in STATE_NAMES)
    return f"(CASE WHEN upper(trim({column})) IN ({known}) THEN upper(trim({column})) END)"


ADDRESS_REPAIR_SQL = f"""
WITH votes AS (
  SELECT geolocation_zip_code_prefix AS zip, {_codes('geolocation_state')} AS code, count(*) AS n
  FROM (SELECT DISTINCT * FROM shop_geolocation) GROUP BY 1, 2),
zips AS (SELECT zip, code FROM votes WHERE code IS NOT NULL
         QUALIFY row_number() OVER (PARTITION BY zip ORDER BY n DESC, code) = 1),
records AS (
  SELECT 'shop_customers' AS table_name, customer_id AS record_id, customer_state AS state, customer_city AS city,
         customer_zip_code_prefix AS zip FROM shop_customers
  UNION ALL
  SELECT 'shop_sellers', seller_id, seller_state, seller_city, seller_zip_code_prefix FROM shop_sellers),
placed AS (
  SELECT table_name, record_id, coalesce({_codes('state')}, code) AS state,
         regexp_replace(trim(city), '\\s+', ' ', 'g') AS city
  FROM records LEFT JOIN zips USING (zip)),
counted AS (SELECT state, city, lower(strip_accents(city)) AS plain, count(*) AS n FROM placed GROUP BY 1, 2),
best AS (SELECT state, plain, city FROM counted
         QUALIFY row_number() OVER (PARTITION BY state, plain ORDER BY n DESC, city) = 1)
SELECT table_name, record_id, p.state, b.city
FROM placed p LEFT JOIN best b ON p.state IS NOT DISTINCT FROM b.state AND lower(strip_accents(p.city)) = b.plain
"""
