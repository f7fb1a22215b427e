"""Order scopes shared by the metrics.

- all: every order.
- dated: the purchase text is a valid ``yyyy-MM-dd HH:mm:ss`` time.
- active: dated, and the status is neither NULL, 'canceled' nor 'unavailable'.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.functions.times import parse_time

INACTIVE_STATUSES = ("canceled", "unavailable")


def active_status(status: str | Column = "order_status") -> Column:
    s = F.col(status) if isinstance(status, str) else status
    return F.coalesce(s.isNotNull() & ~s.isin(*INACTIVE_STATUSES), F.lit(False))


def with_purchase_time(orders: DataFrame) -> DataFrame:
    """Orders plus ``purchased_at`` (NULL when the purchase text is not a valid time)."""
    return orders.withColumn("purchased_at", parse_time("order_purchase_timestamp"))


def scoped_orders(orders: DataFrame, scope: str = "active") -> DataFrame:
    """The orders of one scope ('all', 'dated' or 'active') with ``purchased_at`` parsed."""
    df = with_purchase_time(orders)
    if scope == "all":
        return df
    if scope == "dated":
        return df.where(F.col("purchased_at").isNotNull())
    if scope == "active":
        return df.where(F.col("purchased_at").isNotNull() & active_status())
    raise ValueError(f"unknown order scope {scope!r}")


def order_scopes(orders: DataFrame) -> DataFrame:
    """Every order with its parsed purchase time and its ``dated`` and ``active`` flags."""
    df = with_purchase_time(orders)
    dated = F.col("purchased_at").isNotNull()
    return df.select(
        "order_id",
        "purchased_at",
        dated.alias("dated"),
        (dated & active_status()).alias("active"),
    )
