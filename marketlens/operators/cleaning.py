"""Cleaning rules for the raw tables.

Reviews: empty text for missing title and message, incomplete rows dropped, 'unknown' for
missing times, then the first stored row per review id. Products: detail columns dropped and
missing category set to 'unknown'. Geolocation: exact copies dropped and state codes expanded.
Customers: state codes expanded; people are never deduplicated, since a person's records carry
their repeat orders. The other tables are stored unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.functions import check_sql as sql
from marketlens.functions.states import expand_states
from marketlens.operators.quantiles import exact_quantiles
from marketlens.sources.tables import (
    CATEGORIES,
    CUSTOMERS,
    GEOLOCATION,
    ITEMS,
    ORDERS,
    PAYMENTS,
    PRODUCTS,
    REVIEWS,
    ROW_ORDER,
    SELLERS,
    data_columns,
)

REVIEW_TEXT_COLUMNS = ("review_comment_title", "review_comment_message")
REVIEW_TIME_COLUMNS = ("review_creation_date", "review_answer_timestamp")
REVIEW_REQUIRED = ("review_score", "order_id")
PRODUCT_DETAIL_COLUMNS = (
    "product_name_lenght",
    "product_description_lenght",
    "product_photos_qty",
    "product_weight_g",
    "product_length_cm",
    "product_height_cm",
    "product_width_cm",
)
PRODUCT_SIZE_COLUMNS = (
    "product_weight_g",
    "product_length_cm",
    "product_height_cm",
    "product_width_cm",
)
UNKNOWN = "unknown"


def fill_review_text(reviews: DataFrame) -> DataFrame:
    """Missing comment title and message become ''; present text is kept exactly."""
    return reviews.withColumns({c: F.coalesce(F.col(c), F.lit("")) for c in REVIEW_TEXT_COLUMNS})


def drop_incomplete(df: DataFrame, required: tuple[str, ...] = REVIEW_REQUIRED) -> DataFrame:
    """Drop rows missing any of the ``required`` columns; repeated rows stay."""
    return df.dropna(how="any", subset=list(required))


def fill_review_dates(reviews: DataFrame) -> DataFrame:
    """Missing creation and answer times become the text 'unknown'; both stay text."""
    return reviews.withColumns(
        {c: F.coalesce(F.col(c).cast("string"), F.lit(UNKNOWN)) for c in REVIEW_TIME_COLUMNS}
    )


def keep_first(df: DataFrame, keys: list[str], order_by: str = ROW_ORDER) -> DataFrame:
    """The first row of each key by ``order_by``; other rows are dropped.

    Done as a min-by aggregation rather than a window, so a key holding a large share of the rows
    is reduced map-side instead of being sorted in one task.
    """
    cols = data_columns(df)
    first = F.min_by(F.struct(*[F.col(c) for c in cols]), F.col(order_by)).alias("_first")
    return df.groupBy(*keys).agg(first).select("_first.*")


def keep_first_review(reviews: DataFrame) -> DataFrame:
    """Complete reviews only, then the first stored row of each review id.

    ``reviews`` must carry ROW_ORDER. Dropping comes first: a review id whose first row is
    incomplete keeps its first complete row.
    """
    return keep_first(drop_incomplete(reviews), ["review_id"])


def drop_product_details(products: DataFrame) -> DataFrame:
    """Remove the seven name-length, description-length, photo, weight and dimension columns."""
    missing = [c for c in PRODUCT_DETAIL_COLUMNS if c not in products.columns]
    if missing:
        raise ValueError(f"products lack the columns {missing}")
    return products.drop(*PRODUCT_DETAIL_COLUMNS)


def fill_category(products: DataFrame) -> DataFrame:
    """A missing product category becomes 'unknown'."""
    return products.withColumn(
        "product_category_name", F.coalesce(F.col("product_category_name"), F.lit(UNKNOWN))
    )


def impute_median(df: DataFrame, cols: tuple[str, ...] = PRODUCT_SIZE_COLUMNS) -> DataFrame:
    """Fill NULLs of each column with its exact median; absent columns are skipped.

    Like a fitted imputer: the medians are found by the distributed exact-quantile routine,
    read back as one number per column, and used as literals. A column with no value stays
    NULL.
    """
    present = [c for c in cols if c in df.columns]
    if not present:
        return df
    found = {r["column"]: r["value"] for r in exact_quantiles(df, present, [0.5]).where("value is not null").collect()}
    return df.withColumns(
        {c: F.coalesce(F.col(c), F.lit(v).cast(df.schema[c].dataType)) for c, v in found.items()}
    )


def drop_exact_duplicates(df: DataFrame) -> DataFrame:
    """Each distinct row once; NULLs compare equal. Copies are merged map-side first."""
    cols = data_columns(df)
    return df.select(*cols).dropDuplicates()


def expand_state_codes(df: DataFrame, col: str = "customer_state") -> DataFrame:
    """Replace the 27 exact state codes in ``col`` by names; other values pass through."""
    return df.withColumn(col, expand_states(col))


def clean_reviews(reviews: DataFrame) -> DataFrame:
    """Reviews as stored after cleaning: text filled, incomplete dropped, times filled,
    first stored row per review id. ``reviews`` must carry ROW_ORDER."""
    filled = fill_review_dates(drop_incomplete(fill_review_text(reviews)))
    return keep_first(filled, ["review_id"])


def clean_products(products: DataFrame) -> DataFrame:
    """Products as stored after cleaning: id and category, missing category 'unknown'."""
    return fill_category(drop_product_details(products))


def clean_geolocation(geolocation: DataFrame) -> DataFrame:
    """Distinct geolocation rows with state codes expanded."""
    return expand_state_codes(drop_exact_duplicates(geolocation), "geolocation_state")


def clean_customers(customers: DataFrame) -> DataFrame:
    """Customer records with state codes expanded; every record is kept."""
    return expand_state_codes(customers.select(*data_columns(customers)), "customer_state")


def clean_dataset(t: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """All nine tables as the cleaning rules leave them. Reviews must carry ROW_ORDER."""
    return {
        CUSTOMERS: clean_customers(t[CUSTOMERS]),
        GEOLOCATION: clean_geolocation(t[GEOLOCATION]),
        ORDERS: t[ORDERS].select(*data_columns(t[ORDERS])),
        ITEMS: t[ITEMS],
        PAYMENTS: t[PAYMENTS],
        REVIEWS: clean_reviews(t[REVIEWS]),
        PRODUCTS: clean_products(t[PRODUCTS]),
        SELLERS: t[SELLERS],
        CATEGORIES: t[CATEGORIES],
    }


# DuckDB statements of what each query returns, used by the tests.
FILL_REVIEW_TEXT_SQL = """
SELECT * REPLACE (coalesce(review_comment_title, '') AS review_comment_title,
                  coalesce(review_comment_message, '') AS review_comment_message)
FROM shop_order_reviews
"""

DROP_INCOMPLETE_REVIEWS_SQL = """
SELECT * FROM shop_order_reviews WHERE review_score IS NOT NULL AND order_id IS NOT NULL
"""

FILL_REVIEW_DATES_SQL = """
SELECT * REPLACE (coalesce(review_creation_date, 'unknown') AS review_creation_date,
                  coalesce(review_answer_timestamp, 'unknown') AS review_answer_timestamp)
FROM shop_order_reviews
"""

DROP_PRODUCT_DETAILS_SQL = "SELECT product_id, product_category_name FROM shop_products"

FILL_CATEGORY_SQL = """
SELECT * REPLACE (coalesce(product_category_name, 'unknown') AS product_category_name)
FROM shop_products
"""

IMPUTE_MEDIAN_SQL = """
SELECT * REPLACE (
  coalesce(product_weight_g, (SELECT median(product_weight_g) FROM shop_products)) AS product_weight_g,
  coalesce(product_length_cm, (SELECT median(product_length_cm) FROM shop_products)) AS product_length_cm,
  coalesce(product_height_cm, (SELECT median(product_height_cm) FROM shop_products)) AS product_height_cm,
  coalesce(product_width_cm, (SELECT median(product_width_cm) FROM shop_products)) AS product_width_cm)
FROM shop_products
"""

DROP_EXACT_DUPLICATES_SQL = "SELECT DISTINCT * FROM shop_geolocation"

KEEP_FIRST_REVIEW_SQL = f"SELECT * FROM {sql.kept_reviews()}"

EXPAND_STATE_CODES_SQL = f"""
SELECT * REPLACE ({sql.expand_states('customer_state')} AS customer_state) FROM shop_customers
"""
