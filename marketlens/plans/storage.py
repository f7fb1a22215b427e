"""Cleaning and storing the nine tables, and rewriting stored state codes as names."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.operators.addresses import repaired_addresses
from marketlens.operators.cleaning import clean_dataset, expand_state_codes
from marketlens.sources.store import export_tables, read_stored, write_table, write_tables
from marketlens.sources.tables import CUSTOMERS, GEOLOCATION, SELLERS, TABLE_NAMES, data_columns

STATE_COLUMNS = {CUSTOMERS: "customer_state", GEOLOCATION: "geolocation_state"}


def clean_and_export(tables: dict[str, DataFrame], target: str) -> DataFrame:
    """Clean the nine raw tables and store each in ``target``, replacing earlier versions.

    ``tables`` must give reviews with ROW_ORDER (for keeping the first row per review id).
    Returns ``table_name, row_count, column_count`` of the stored tables, read back.
    """
    cleaned = clean_dataset(tables)
    spark = next(iter(tables.values())).sparkSession
    write_tables({name: cleaned[name] for name in TABLE_NAMES}, target)
    frames = []
    for name in TABLE_NAMES:
        stored = read_stored(spark, target, name)
        frames.append(
            stored.agg(F.count(F.lit(1)).alias("row_count")).select(
                F.lit(name).alias("table_name"),
                "row_count",
                F.lit(len(stored.columns)).cast("long").alias("column_count"),
            )
        )
    return reduce(lambda a, b: a.unionByName(b), frames)


def store_tables(tables: dict[str, DataFrame], target: str) -> DataFrame:
    """Replace each stored table with the given version; ``table_name, row_count``."""
    return export_tables({n: df.select(*data_columns(df)) for n, df in tables.items()}, target)


def state_names_update(spark: SparkSession, source: dict[str, DataFrame], target: str) -> DataFrame:
    """Rewrite the stored customers and geolocation tables of ``source`` into ``target`` with
    state codes as names; every row and column is kept and sellers are not touched. Writing
    to a separate target avoids overwriting a table while reading it.

    Returns ``table_name, state, row_count`` of the rewritten tables, read back.
    """
    for name, col in STATE_COLUMNS.items():
        write_table(expand_state_codes(source[name], col), target, name)
    frames = [
        read_stored(spark, target, name)
        .groupBy(F.col(col).alias("state"))
        .agg(F.count(F.lit(1)).alias("row_count"))
        .select(F.lit(name).alias("table_name"), "state", "row_count")
        for name, col in STATE_COLUMNS.items()
    ]
    return frames[0].unionByName(frames[1])


def store_and_read(df: DataFrame, target: str, name: str) -> DataFrame:
    """Store one table and return it read back."""
    write_table(df, target, name)
    return read_stored(df.sparkSession, target, name)


def address_repair(source: dict[str, DataFrame], target: str) -> DataFrame:
    """Store customers and sellers with repaired addresses, all other columns unchanged.

    Returns ``table_name, record_id, state, city`` of both, read back.
    """
    kinds = {CUSTOMERS: "customer", SELLERS: "seller"}
    repaired = repaired_addresses({name: (source[name], prefix) for name, prefix in kinds.items()}, source[GEOLOCATION])
    frames = [
        store_and_read(repaired[name], target, name).select(
            F.lit(name).alias("table_name"),
            F.col(f"{prefix}_id").alias("record_id"),
            F.col(f"{prefix}_state").alias("state"),
            F.col(f"{prefix}_city").alias("city"),
        )
        for name, prefix in kinds.items()
    ]
    return frames[0].unionByName(frames[1])


# DuckDB statements of what each job returns, used by the tests.
def _counts_sql(label_value_sources: list[tuple[str, str]], extra: str = "") -> str:
    return " UNION ALL ".join(
        f"SELECT '{name}' AS table_name, CAST(count(*) AS BIGINT) AS row_count{extra} FROM {src}"
        for name, src in label_value_sources
    )


def _clean_and_export_sql() -> str:
    from marketlens.functions import check_sql as sql

    rows = {
        "shop_customers": ("shop_customers", 5),
        "shop_geolocation": ("(SELECT DISTINCT * FROM shop_geolocation)", 5),
        "shop_orders": ("shop_orders", 8),
        "shop_order_items": ("shop_order_items", 7),
        "shop_order_payments": ("shop_order_payments", 5),
        "shop_order_reviews": (sql.kept_reviews(), 7),
        "shop_products": ("shop_products", 2),
        "shop_sellers": ("shop_sellers", 4),
        "shop_category_names": ("shop_category_names", 2),
    }
    return " UNION ALL ".join(
        f"SELECT '{n}' AS table_name, CAST(count(*) AS BIGINT) AS row_count, "
        f"CAST({k} AS BIGINT) AS column_count FROM {src}"
        for n, (src, k) in rows.items()
    )


CLEAN_AND_EXPORT_SQL = _clean_and_export_sql()

EXPORT_TABLES_SQL = _counts_sql([(n, n) for n in TABLE_NAMES])


def _state_names_update_sql() -> str:
    from marketlens.functions import check_sql as sql

    return " UNION ALL ".join(
        f"SELECT '{t}' AS table_name, {sql.expand_states(c)} AS state, "
        f"CAST(count(*) AS BIGINT) AS row_count FROM {t} GROUP BY 2"
        for t, c in STATE_COLUMNS.items()
    )


STATE_NAMES_UPDATE_SQL = _state_names_update_sql()
