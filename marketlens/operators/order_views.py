"""Views of orders that the sales, customer and dashboard operators are written against.

Every such operator needs some of: all orders (status and parsed times), orders that have a
customer record (with person and state), orders that have lines (with line totals), or both.

- :class:`JoinedOrders` derives each view from the raw tables with the fewest joins it needs;
  single queries use it.
- :class:`StoredOrders` filters one stored wide table with a row per order, built by
  :func:`order_view_table` with two order-keyed joins. Jobs that compute many results from one
  snapshot store it once, so the big joins run once instead of once per result.

Results per state, status or month need no single orders, and many results need one fact or two
of each person. :func:`order_totals_table` and :func:`people_table` merge the rows of the stored
table for these, so that it is scanned, and its orders are grouped by person, once for all of them.

All views have the columns of :data:`VIEW_COLUMNS` that apply, with the same meaning.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.functions.merged import MERGED, merge_alike
from marketlens.functions.states import expand_states
from marketlens.functions.times import parse_time
from marketlens.operators.facts import order_line_totals
from marketlens.operators.scopes import active_status

VIEW_COLUMNS = (
    "order_id",
    "order_status",
    "purchased_at",
    "delivered_at",
    "estimated_at",
    "buyer_known",
    "customer_unique_id",
    "customer_state",
    "lines",
    "revenue",
    "freight",
)


def scope_filter(scope: str) -> Column:
    """The predicate of an order scope over a view's columns."""
    dated = F.col("purchased_at").isNotNull()
    if scope == "all":
        return F.lit(True)
    if scope == "dated":
        return dated
    if scope == "active":
        return dated & active_status("order_status")
    raise ValueError(f"unknown order scope {scope!r}")


def _person_facts(scope: str) -> dict[str, Column]:
    """What a person's orders of a scope tell; months are counted from year 0."""
    month = F.when(scope_filter(scope), F.year("purchased_at") * 12 + F.month("purchased_at") - 1)
    return {
        "order_count": F.count_if(scope_filter(scope)),
        "first_month": F.min(month),
        "last_month": F.max(month),
        "months": F.array_sort(F.collect_set(month)),
    }


def people_of(buyer_orders: DataFrame, scope: str) -> DataFrame:
    """One row per person with orders of the scope (a NULL id is one person): ``has_id``,
    ``order_count`` and the ``first_month``, ``last_month`` and different ``months`` of purchase."""
    facts = _person_facts(scope)
    return buyer_orders.groupBy("customer_unique_id").agg(*[c.alias(n) for n, c in facts.items()]).select(
        F.col("customer_unique_id").isNotNull().alias("has_id"), *facts
    )


def _parsed_orders(orders: DataFrame) -> DataFrame:
    return orders.select(
        "order_id",
        "customer_id",
        "order_status",
        parse_time("order_purchase_timestamp").alias("purchased_at"),
        parse_time("order_delivered_customer_date").alias("delivered_at"),
        parse_time("order_estimated_delivery_date").alias("estimated_at"),
    )


def _buyers(customers: DataFrame) -> DataFrame:
    return customers.select(
        "customer_id",
        "customer_unique_id",
        expand_states("customer_state").alias("customer_state"),
    )


class JoinedOrders:
    """Views derived from the raw customers, orders and order lines on demand."""

    def __init__(self, customers: DataFrame | None, orders: DataFrame, items: DataFrame | None = None):
        self._customers, self._orders, self._items = customers, orders, items

    def orders(self, scope: str = "all") -> DataFrame:
        return _parsed_orders(self._orders).where(scope_filter(scope))

    def buyer_orders(self, scope: str = "all") -> DataFrame:
        """Orders with a customer record (inner join on customer_id)."""
        return self.orders(scope).join(_buyers(self._customers), "customer_id")

    def order_lines(self, scope: str = "all") -> DataFrame:
        """Orders with lines, with their line totals."""
        return self.orders(scope).join(order_line_totals(self._items), "order_id")

    def buyer_lines(self, scope: str = "all") -> DataFrame:
        """Orders with both a customer record and lines."""
        return self.buyer_orders(scope).join(order_line_totals(self._items), "order_id")

    def people(self, scope: str = "all") -> DataFrame:
        """People with orders of the scope, see :func:`people_of`."""
        return people_of(self.buyer_orders(scope), scope)


def order_view_table(customers: DataFrame, orders: DataFrame, items: DataFrame) -> DataFrame:
    """One row per order with every column of :data:`VIEW_COLUMNS`: the order left-joined to
    its customer record and to its per-order line totals (lines 0 when it has none)."""
    buyers = _buyers(customers).withColumn("buyer_known", F.lit(True))
    zero = F.lit(0).cast("decimal(22,2)")
    return (
        _parsed_orders(orders)
        .join(buyers, "customer_id", "left")
        .join(order_line_totals(items), "order_id", "left")
        .select(
            "order_id",
            "order_status",
            "purchased_at",
            "delivered_at",
            "estimated_at",
            F.coalesce("buyer_known", F.lit(False)).alias("buyer_known"),
            "customer_unique_id",
            "customer_state",
            F.coalesce("lines", F.lit(0)).cast("long").alias("lines"),
            F.coalesce("revenue", zero).alias("revenue"),
            F.coalesce("freight", zero).alias("freight"),
        )
    )


def order_totals_table(view: DataFrame) -> DataFrame:
    """The rows of an order view table merged by month of purchase, status and buyer state.

    It has the columns that results per month, status or state use, with the same meaning, except
    that ``purchased_at`` is the first day of the month. Its size doesn't grow with the orders.
    """
    month = F.trunc("purchased_at", "month").alias("purchased_at")
    keys = [month, "order_status", "buyer_known", "customer_state", (F.col("lines") > 0).alias("_has_lines")]
    return merge_alike(view, keys, "lines", "revenue", "freight").drop("_has_lines")


# The facts of people that a people table keeps, by the scope of their orders.
_KEPT_FACTS = {"all": ("order_count",), "dated": ("first_month",), "active": ("last_month", "months")}


def people_table(view: DataFrame) -> DataFrame:
    """The people of an order view table, merged where all kept facts are alike."""
    kept = {f"{scope}_{name}": _person_facts(scope)[name] for scope, names in _KEPT_FACTS.items() for name in names}
    people = view.where("buyer_known").groupBy("customer_unique_id").agg(*[c.alias(n) for n, c in kept.items()])
    return merge_alike(people, [F.col("customer_unique_id").isNotNull().alias("has_id"), *kept])


class StoredOrders:
    """Views as filters of one table built by :func:`order_view_table`; jobs that compute many
    results store that table once and read it back. With ``people``, a table built by
    :func:`people_table`, people come from there, merged and with the kept facts only."""

    def __init__(self, table: DataFrame, people: DataFrame | None = None):
        self._t, self._people = table, people

    def orders(self, scope: str = "all") -> DataFrame:
        return self._t.where(scope_filter(scope))

    def buyer_orders(self, scope: str = "all") -> DataFrame:
        return self.orders(scope).where("buyer_known")

    def order_lines(self, scope: str = "all") -> DataFrame:
        return self.orders(scope).where(F.col("lines") > 0)

    def buyer_lines(self, scope: str = "all") -> DataFrame:
        return self.buyer_orders(scope).where(F.col("lines") > 0)

    def people(self, scope: str = "all") -> DataFrame:
        """People with orders of the scope, see :func:`people_of`."""
        if self._people is None:
            return people_of(self.buyer_orders(scope), scope)
        facts = [F.col(f"{scope}_{name}").alias(name) for name in _KEPT_FACTS[scope]]
        return self._people.select("has_id", MERGED, *facts).where(F.col(_KEPT_FACTS[scope][0]).isNotNull())
