"""Relational databases over JDBC: replace a table, and read one back in parallel slices.

Connection settings are passed by the caller (URL, user, password, driver); none is built in.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.sources.tables import data_columns


def write_jdbc_table(df: DataFrame, url: str, name: str, properties: dict | None = None) -> None:
    """Drop, recreate and fill database table ``name`` with the rows of ``df`` (no index or
    helper column). Columns keep the driver's default types, which round-trip NULL and ''.

    The source must not be the same database table: an overwrite drops the table before a lazy
    read of it could happen.
    """
    df.select(*data_columns(df)).write.jdbc(url, name, mode="overwrite", properties=properties or {})


def read_jdbc_table(
    spark: SparkSession,
    url: str,
    name: str,
    properties: dict | None = None,
    slices: int = 8,
    slice_column: str | None = None,
) -> DataFrame:
    """Read table ``name`` as ``slices`` parallel range reads on the numeric ``slice_column``
    between its minimum and maximum; without one, a single read. For text keys use
    :func:`read_jdbc_by_predicates` with :func:`hex_key_predicates`.
    """
    props = dict(properties or {})
    if slice_column is None:
        return spark.read.jdbc(url, name, properties=props)
    bounds = (
        spark.read.jdbc(url, name, properties=props)
        .agg(F.min(slice_column).alias("lo"), F.max(slice_column).alias("hi"))
        .first()
    )
    if bounds["lo"] is None:
        return spark.read.jdbc(url, name, properties=props)
    return spark.read.jdbc(
        url,
        name,
        column=slice_column,
        lowerBound=int(bounds["lo"]),
        upperBound=int(bounds["hi"]) + 1,
        numPartitions=slices,
        properties=props,
    )


def read_jdbc_by_predicates(
    spark: SparkSession, url: str, name: str, predicates: list[str], properties: dict | None = None
) -> DataFrame:
    """Read table ``name`` with one parallel read per WHERE predicate; the predicates must
    cover every row exactly once, e.g. ranges of a key's first character."""
    return spark.read.jdbc(url, name, predicates=predicates, properties=properties or {})


def hex_key_predicates(column: str) -> list[str]:
    """Seventeen predicates that cover every row exactly once: one per leading hexadecimal
    digit of ``column`` (ids are lower-case hex), and one for NULL or any other start."""
    digits = "0123456789abcdef"
    first = f"LOWER(SUBSTR({column}, 1, 1))"
    listed = ", ".join(f"'{d}'" for d in digits)
    return [f"{first} = '{d}'" for d in digits] + [
        f"{column} IS NULL OR {first} NOT IN ({listed})"
    ]
