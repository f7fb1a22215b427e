"""The nine raw marketplace tables: names, declared schemas and loading.

A dataset is a plain ``dict`` from table name to DataFrame. Tables are read lazily from
``<data_dir>/<name>.parquet``; nothing is collected or cached here.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DecimalType,
    DoubleType,
    IntegerType,
    StringType,
    StructField,
    StructType,
)

CUSTOMERS = "shop_customers"
GEOLOCATION = "shop_geolocation"
ORDERS = "shop_orders"
ITEMS = "shop_order_items"
PAYMENTS = "shop_order_payments"
REVIEWS = "shop_order_reviews"
PRODUCTS = "shop_products"
SELLERS = "shop_sellers"
CATEGORIES = "shop_category_names"

TABLE_NAMES = (
    CUSTOMERS,
    GEOLOCATION,
    ORDERS,
    ITEMS,
    PAYMENTS,
    REVIEWS,
    PRODUCTS,
    SELLERS,
    CATEGORIES,
)

# Column holding a row's place in storage: (file path, row index within the file).
ROW_ORDER = "_row_order"

_S, _I, _D, _M = StringType(), IntegerType(), DoubleType(), DecimalType(12, 2)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(n, t, True) for n, t in fields])


# Declared column types of the raw tables, in stored column order.
SCHEMAS: dict[str, StructType] = {
    CUSTOMERS: _schema(
        ("customer_id", _S),
        ("customer_unique_id", _S),
        ("customer_zip_code_prefix", _S),
        ("customer_city", _S),
        ("customer_state", _S),
    ),
    GEOLOCATION: _schema(
        ("geolocation_zip_code_prefix", _S),
        ("geolocation_lat", _D),
        ("geolocation_lng", _D),
        ("geolocation_city", _S),
        ("geolocation_state", _S),
    ),
    ORDERS: _schema(
        ("order_id", _S),
        ("customer_id", _S),
        ("order_status", _S),
        ("order_purchase_timestamp", _S),
        ("order_approved_at", _S),
        ("order_delivered_carrier_date", _S),
        ("order_delivered_customer_date", _S),
        ("order_estimated_delivery_date", _S),
    ),
    ITEMS: _schema(
        ("order_id", _S),
        ("order_item_id", _I),
        ("product_id", _S),
        ("seller_id", _S),
        ("shipping_limit_date", _S),
        ("price", _M),
        ("freight_value", _M),
    ),
    PAYMENTS: _schema(
        ("order_id", _S),
        ("payment_sequential", _I),
        ("payment_type", _S),
        ("payment_installments", _I),
        ("payment_value", _M),
    ),
    REVIEWS: _schema(
        ("review_id", _S),
        ("order_id", _S),
        ("review_score", _I),
        ("review_comment_title", _S),
        ("review_comment_message", _S),
        ("review_creation_date", _S),
        ("review_answer_timestamp", _S),
    ),
    PRODUCTS: _schema(
        ("product_id", _S),
        ("product_category_name", _S),
        ("product_name_lenght", _I),
        ("product_description_lenght", _I),
        ("product_photos_qty", _I),
        ("product_weight_g", _D),
        ("product_length_cm", _D),
        ("product_height_cm", _D),
        ("product_width_cm", _D),
    ),
    SELLERS: _schema(
        ("seller_id", _S),
        ("seller_zip_code_prefix", _S),
        ("seller_city", _S),
        ("seller_state", _S),
    ),
    CATEGORIES: _schema(
        ("product_category_name", _S),
        ("product_category_name_english", _S),
    ),
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def stored_order() -> Column:
    """The place of each row in storage, comparable across files: file path, then row index.

    Only valid directly on a Parquet scan, where Spark exposes the hidden ``_metadata`` column.
    """
    return F.struct(
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.row_index").alias("row"),
    )


def with_stored_order(df: DataFrame) -> DataFrame:
    """Add :data:`ROW_ORDER` to a freshly scanned Parquet table."""
    return df.withColumn(ROW_ORDER, stored_order())


def read_table(spark: SparkSession, data_dir: str, name: str, ordered: bool = False) -> DataFrame:
    """Scan one stored table; with ``ordered`` the row's storage place is kept in ROW_ORDER."""
    df = spark.read.parquet(table_path(data_dir, name))
    return with_stored_order(df) if ordered else df


def load_tables(
    spark: SparkSession,
    data_dir: str,
    names: tuple[str, ...] = TABLE_NAMES,
    ordered: tuple[str, ...] = (),
) -> dict[str, DataFrame]:
    """Lazily scan the named tables of ``data_dir``; tables in ``ordered`` keep ROW_ORDER."""
    return {n: read_table(spark, data_dir, n, ordered=n in ordered) for n in names}


def data_columns(df: DataFrame) -> list[str]:
    """The table's own columns, without helper columns such as ROW_ORDER."""
    return [c for c in df.columns if c != ROW_ORDER]
