"""Profiling of any table: shape, columns, missing values, frequencies, distinct values,
numeric summaries and duplicates. Each profile reads a table in one aggregation where it can,
and returns a DataFrame rather than printing.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType

from marketlens.functions import check_sql as sql
from marketlens.operators.quantiles import exact_quantiles
from marketlens.sources.tables import ROW_ORDER, data_columns


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def _missing(df: DataFrame, c: str) -> Column:
    """True where the value is NULL, or NaN for a floating column."""
    col = F.col(f"`{c}`")
    if isinstance(df.schema[c].dataType, (DoubleType, FloatType)):
        return col.isNull() | F.isnan(col)
    return col.isNull()


def table_shape(tables: dict[str, DataFrame]) -> DataFrame:
    """``table_name, row_count, column_count`` of each table; helper columns do not count."""
    return _union(
        [
            df.agg(F.count(F.lit(1)).alias("row_count")).select(
                F.lit(name).alias("table_name"),
                "row_count",
                F.lit(len(data_columns(df))).cast("long").alias("column_count"),
            )
            for name, df in tables.items()
        ]
    )


def _per_column(df: DataFrame, name: str, measure, label: str) -> DataFrame:
    """One aggregation over ``df`` computing ``measure(c)`` per column, unpivoted to rows."""
    cols = data_columns(df)
    row = df.agg(*[measure(df, c).alias(f"m{i}") for i, c in enumerate(cols)])
    cells = F.array(
        *[
            F.struct(
                F.lit(i + 1).cast("long").alias("position"),
                F.lit(c).alias("column_name"),
                F.lit(df.schema[c].dataType.simpleString()).alias("data_type"),
                F.col(f"m{i}").cast("long").alias(label),
            )
            for i, c in enumerate(cols)
        ]
    )
    return row.select(F.lit(name).alias("table_name"), F.explode(cells).alias("c")).select(
        "table_name", "c.*"
    )


def column_info(tables: dict[str, DataFrame]) -> DataFrame:
    """``table_name, position, column_name, data_type, non_null_count`` for every column."""
    return _union(
        [
            _per_column(df, n, lambda d, c: F.count_if(~_missing(d, c)), "non_null_count")
            for n, df in tables.items()
        ]
    )


def null_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """``table_name, column_name, null_count`` (NULL or NaN) for every column, zeros included."""
    return _union(
        [
            _per_column(df, n, lambda d, c: F.count_if(_missing(d, c)), "null_count").select(
                "table_name", "column_name", "null_count"
            )
            for n, df in tables.items()
        ]
    )


def preview_rows(df: DataFrame, n: int = 5, order_by: str = ROW_ORDER) -> DataFrame:
    """The first ``n`` rows in storage order, from the first files that hold as many.

    Spark skips files by their path. Any range of paths from the start gives the right rows if it
    has ``n`` of them, so the file list only saves reading.
    """
    files = sorted(df.inputFiles())
    taken = 1
    while taken < len(files):
        first = df.where(F.col(order_by)["file"] <= files[taken - 1])
        if first.limit(n).count() == n:
            df = first
            break
        taken *= 4
    return df.orderBy(order_by).limit(n).select(*data_columns(df))


def value_counts(df: DataFrame, col: str) -> DataFrame:
    """``value, n``: frequency of each non-NULL value, highest first."""
    return (
        df.where(F.col(col).isNotNull())
        .groupBy(F.col(col).alias("value"))
        .agg(F.count(F.lit(1)).alias("n"))
        .orderBy(F.desc("n"), "value")
    )


def value_counts_of(columns: list[tuple[str, DataFrame, str]]) -> DataFrame:
    """``table_name, column_name, value, n`` for several (table, frame, column) triples."""
    return _union(
        [
            value_counts(df, c).select(
                F.lit(t).alias("table_name"),
                F.lit(c).alias("column_name"),
                F.col("value").cast("string").alias("value"),
                "n",
            )
            for t, df, c in columns
        ]
    )


def value_histogram(df: DataFrame, col: str) -> DataFrame:
    """``value, n`` ordered by value, NULL left out."""
    return value_counts(df, col).orderBy("value")


def top_values(df: DataFrame, col: str, k: int = 15) -> DataFrame:
    """The k most frequent non-NULL values; ties by value ascending."""
    return value_counts(df, col).orderBy(F.desc("n"), F.asc("value")).limit(k)


def distinct_count(df: DataFrame, col: str) -> DataFrame:
    """``n_distinct``: exact number of distinct non-NULL values."""
    return df.agg(F.count_distinct(col).alias("n_distinct"))


def distinct_counts_of(columns: list[tuple[str, DataFrame, str]]) -> DataFrame:
    """``table_name, column_name, n_distinct`` for several (table, frame, column) triples."""
    return _union(
        [
            distinct_count(df, c).select(
                F.lit(t).alias("table_name"), F.lit(c).alias("column_name"), "n_distinct"
            )
            for t, df, c in columns
        ]
    )


def distinct_values(df: DataFrame, col: str, order_by: str = ROW_ORDER) -> DataFrame:
    """``value, first_position``: distinct values (NULL included) with the 1-based stored row
    number of their first occurrence.

    Positions are the row index within the file plus the rows of all earlier files; file row
    counts form a table with one row per file.
    """
    firsts = df.groupBy(F.col(col).alias("value")).agg(F.min(order_by).alias("_first"))
    files = df.groupBy(F.col(f"{order_by}.file").alias("file")).agg(
        F.count(F.lit(1)).alias("_rows")
    )
    earlier = Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)
    offsets = files.select("file", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_offset"))
    return (
        firsts.join(offsets, F.col("_first.file") == F.col("file"))
        .select(
            "value",
            (F.col("_offset") + F.col("_first.row") + 1).cast("long").alias("first_position"),
        )
        .orderBy("first_position")
    )


def describe_numeric(columns: list[tuple[str, DataFrame, str]]) -> DataFrame:
    """``column_name, n, mean, std, min, p25, p50, p75, max`` per (table, frame, column).

    Count, mean, deviation and extremes of all columns of one frame come from one aggregation;
    quartiles are exact, interpolated between neighbours, found without gathering a column.
    The mean of a decimal column is its exact sum over its count, then a double.
    """
    by_frame: dict[int, tuple[DataFrame, list[tuple[str, str]]]] = {}
    for t, df, c in columns:
        by_frame.setdefault(id(df), (df, []))[1].append((t, c))
    return _union([_describe(df, cols) for df, cols in by_frame.values()])


def _describe(df: DataFrame, named: list[tuple[str, str]]) -> DataFrame:
    """:func:`describe_numeric` of one frame's (table, column) pairs."""
    cols = [c for _, c in named]
    stats = []
    for t, c in named:
        x = F.col(c)
        is_decimal = df.schema[c].dataType.typeName() == "decimal"
        stats.append(
            F.struct(
                F.lit(c).alias("column"),
                F.lit(f"{t}.{c}").alias("column_name"),
                F.count(x).alias("n"),
                ((F.sum(x) / F.count(x)).cast("double") if is_decimal else F.avg(x)).alias("mean"),
                F.stddev_samp(x.cast("double")).alias("std"),
                F.min(x).cast("double").alias("min"),
                F.max(x).cast("double").alias("max"),
            )
        )
    basic = df.agg(F.array(*stats).alias("s")).select(F.inline("s"))
    quartile = {0.25: "p25", 0.5: "p50", 0.75: "p75"}
    wide = exact_quantiles(df, cols, list(quartile)).groupBy("column").agg(
        *[F.max(F.when(F.col("quantile") == q, F.col("value"))).alias(name) for q, name in quartile.items()]
    )
    return basic.join(wide, "column", "left").select(
        "column_name", "n", "mean", "std", "min", "p25", "p50", "p75", "max"
    )


def mean_group_size(df: DataFrame, keys: list[str]) -> DataFrame:
    """``mean_size``: mean rows per group over groups with no NULL key."""
    cond = reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in keys])
    return df.where(cond).groupBy(*keys).count().agg(F.avg("count").alias("mean_size"))


def missing_milestones(orders: DataFrame) -> DataFrame:
    """Orders without approval, carrier hand-over or delivery time; these NULLs carry meaning."""
    return orders.agg(
        F.count_if(F.col("order_approved_at").isNull()).alias("missing_approval"),
        F.count_if(F.col("order_delivered_carrier_date").isNull()).alias("missing_carrier"),
        F.count_if(F.col("order_delivered_customer_date").isNull()).alias("missing_delivery"),
    )


def duplicate_count(df: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """``duplicate_rows``: rows minus distinct keys (whole row when ``keys`` is None); NULLs
    compare equal. Copies are merged map-side before the shuffle."""
    cols = keys or data_columns(df)
    total = df.agg(F.count(F.lit(1)).alias("_rows"))
    distinct = df.select(*cols).distinct().agg(F.count(F.lit(1)).alias("_keys"))
    return (
        total.unionByName(distinct, allowMissingColumns=True)
        .agg((F.max("_rows") - F.coalesce(F.max("_keys"), F.lit(0))).alias("duplicate_rows"))
    )


def shape_and_nulls(df: DataFrame) -> DataFrame:
    """``row_count, column_count, null_cells`` (NULL or NaN cells over all columns)."""
    cols = data_columns(df)
    nulls = reduce(
        lambda a, b: a + b, [F.when(_missing(df, c), 1).otherwise(0) for c in cols]
    )
    return df.agg(
        F.count(F.lit(1)).alias("row_count"),
        F.coalesce(F.sum(nulls), F.lit(0)).cast("long").alias("null_cells"),
    ).select("row_count", F.lit(len(cols)).cast("long").alias("column_count"), "null_cells")


def cleaning_audit(pairs: list[tuple[str, DataFrame, DataFrame]]) -> DataFrame:
    """``table_name, stage, row_count, column_count, null_cells`` before and after cleaning."""
    frames = []
    for name, raw, clean in pairs:
        for stage, df in (("raw", raw), ("clean", clean)):
            frames.append(
                shape_and_nulls(df).select(
                    F.lit(name).alias("table_name"), F.lit(stage).alias("stage"), "*"
                )
            )
    return _union(frames)


# DuckDB statements of what each query returns, used by the tests.
_NINE = (
    "shop_customers", "shop_geolocation", "shop_orders", "shop_order_items",
    "shop_order_payments", "shop_order_reviews", "shop_products", "shop_sellers",
    "shop_category_names",
)

TABLE_SHAPE_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, CAST(count(*) AS BIGINT) AS row_count, "
    f"(SELECT CAST(count(*) AS BIGINT) FROM (DESCRIBE {t})) AS column_count FROM {t}"
    for t in _NINE
)

PREVIEW_ROWS_SQL = "SELECT * FROM shop_orders LIMIT 5"

VALUE_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, CAST({c} AS VARCHAR) AS value, "
    f"CAST(count(*) AS BIGINT) AS n FROM {t} WHERE {c} IS NOT NULL GROUP BY {c}"
    for t, c in (
        ("shop_customers", "customer_state"),
        ("shop_geolocation", "geolocation_state"),
        ("shop_sellers", "seller_state"),
        ("shop_orders", "order_status"),
        ("shop_order_payments", "payment_type"),
    )
)

VALUE_HISTOGRAM_SQL = """
SELECT review_score AS value, CAST(count(*) AS BIGINT) AS n FROM shop_order_reviews
WHERE review_score IS NOT NULL GROUP BY 1 ORDER BY 1
"""

TOP_VALUES_SQL = """
SELECT product_category_name AS value, CAST(count(*) AS BIGINT) AS n FROM shop_products
WHERE product_category_name IS NOT NULL GROUP BY 1 ORDER BY n DESC, value LIMIT 15
"""

DISTINCT_COUNT_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, "
    f"CAST(count(DISTINCT {c}) AS BIGINT) AS n_distinct FROM {t}"
    for t, c in (
        ("shop_geolocation", "geolocation_zip_code_prefix"),
        ("shop_geolocation", "geolocation_state"),
        ("shop_customers", "customer_state"),
        ("shop_customers", "customer_unique_id"),
    )
)

DISTINCT_VALUES_SQL = f"""
SELECT v AS value, CAST(min(rn) AS BIGINT) AS first_position FROM (
  SELECT {sql.expand_states('customer_state')} AS v, row_number() OVER () AS rn
  FROM shop_customers) GROUP BY v ORDER BY 2
"""

DESCRIBE_NUMERIC_SQL = " UNION ALL ".join(
    f"SELECT '{t}.{c}' AS column_name, CAST(count({c}) AS BIGINT) AS n, "
    f"CAST(avg({c}) AS DOUBLE) AS mean, stddev_samp({c}) AS std, CAST(min({c}) AS DOUBLE) AS min, "
    f"quantile_cont(CAST({c} AS DOUBLE), 0.25) AS p25, quantile_cont(CAST({c} AS DOUBLE), 0.5) AS p50, "
    f"quantile_cont(CAST({c} AS DOUBLE), 0.75) AS p75, CAST(max({c}) AS DOUBLE) AS max FROM {t}"
    for t, c in (
        ("shop_order_items", "price"),
        ("shop_order_items", "freight_value"),
        ("shop_order_payments", "payment_value"),
        ("shop_products", "product_weight_g"),
    )
)

MEAN_ITEMS_PER_ORDER_SQL = """
SELECT avg(n) AS mean_size FROM (
  SELECT order_id, count(*) AS n FROM shop_order_items WHERE order_id IS NOT NULL GROUP BY 1)
"""

MISSING_MILESTONES_SQL = """
SELECT CAST(count(*) FILTER (WHERE order_approved_at IS NULL) AS BIGINT) AS missing_approval,
       CAST(count(*) FILTER (WHERE order_delivered_carrier_date IS NULL) AS BIGINT) AS missing_carrier,
       CAST(count(*) FILTER (WHERE order_delivered_customer_date IS NULL) AS BIGINT) AS missing_delivery
FROM shop_orders
"""

DUPLICATE_COUNT_SQL = """
SELECT 'shop_geolocation' AS table_name, 'all columns' AS key_columns,
       CAST((SELECT count(*) FROM shop_geolocation)
            - (SELECT count(*) FROM (SELECT DISTINCT * FROM shop_geolocation)) AS BIGINT) AS duplicate_rows
UNION ALL
SELECT 'shop_order_reviews', 'review_id',
       CAST((SELECT count(*) FROM shop_order_reviews)
            - (SELECT count(*) FROM (SELECT DISTINCT review_id FROM shop_order_reviews)) AS BIGINT)
UNION ALL
SELECT 'shop_customers', 'customer_unique_id',
       CAST((SELECT count(*) FROM shop_customers)
            - (SELECT count(*) FROM (SELECT DISTINCT customer_unique_id FROM shop_customers)) AS BIGINT)
"""


def _column_sql(measure: str, label: str, with_type: bool) -> str:
    from marketlens.sources.tables import SCHEMAS

    parts = []
    for t in _NINE:
        for i, f in enumerate(SCHEMAS[t].fields):
            missing = f"{f.name} IS NULL" + (
                f" OR isnan({f.name})" if f.dataType.typeName() == "double" else ""
            )
            count = f"count(*) FILTER (WHERE {'NOT (' + missing + ')' if measure == 'present' else missing})"
            typed = (
                f"CAST({i + 1} AS BIGINT) AS position, '{f.name}' AS column_name, "
                f"'{f.dataType.simpleString()}' AS data_type"
                if with_type
                else f"'{f.name}' AS column_name"
            )
            parts.append(
                f"SELECT '{t}' AS table_name, {typed}, CAST({count} AS BIGINT) AS {label} FROM {t}"
            )
    return " UNION ALL ".join(parts)


COLUMN_INFO_SQL = _column_sql("present", "non_null_count", True)
NULL_COUNTS_SQL = _column_sql("missing", "null_count", False)

_KEPT_CLEAN = f"""(SELECT * REPLACE (coalesce(review_comment_title, '') AS review_comment_title,
  coalesce(review_comment_message, '') AS review_comment_message,
  coalesce(review_creation_date, 'unknown') AS review_creation_date,
  coalesce(review_answer_timestamp, 'unknown') AS review_answer_timestamp) FROM {sql.kept_reviews()})"""


def _audit_row(name: str, stage: str, source: str, cols: list[str], floats: tuple[str, ...]) -> str:
    cells = " + ".join(
        f"count(*) FILTER (WHERE {c} IS NULL{' OR isnan(' + c + ')' if c in floats else ''})"
        for c in cols
    )
    return (
        f"SELECT '{name}' AS table_name, '{stage}' AS stage, CAST(count(*) AS BIGINT) AS row_count, "
        f"CAST({len(cols)} AS BIGINT) AS column_count, CAST({cells} AS BIGINT) AS null_cells FROM {source}"
    )


def _cleaning_audit_sql() -> str:
    from marketlens.sources.tables import SCHEMAS

    def names(t: str) -> list[str]:
        return [f.name for f in SCHEMAS[t].fields]

    geo_floats = ("geolocation_lat", "geolocation_lng")
    prod_floats = ("product_weight_g", "product_length_cm", "product_height_cm", "product_width_cm")
    clean_geo = (
        f"(SELECT DISTINCT * REPLACE ({sql.expand_states('geolocation_state')} AS geolocation_state) "
        "FROM (SELECT DISTINCT * FROM shop_geolocation))"
    )
    clean_products = (
        "(SELECT product_id, coalesce(product_category_name, 'unknown') AS product_category_name "
        "FROM shop_products)"
    )
    rows = [
        _audit_row("shop_order_reviews", "raw", "shop_order_reviews", names("shop_order_reviews"), ()),
        _audit_row("shop_order_reviews", "clean", _KEPT_CLEAN, names("shop_order_reviews"), ()),
        _audit_row("shop_products", "raw", "shop_products", names("shop_products"), prod_floats),
        _audit_row("shop_products", "clean", clean_products, ["product_id", "product_category_name"], ()),
        _audit_row("shop_geolocation", "raw", "shop_geolocation", names("shop_geolocation"), geo_floats),
        _audit_row("shop_geolocation", "clean", clean_geo, names("shop_geolocation"), geo_floats),
    ]
    return " UNION ALL ".join(rows)


CLEANING_AUDIT_SQL = _cleaning_audit_sql()
