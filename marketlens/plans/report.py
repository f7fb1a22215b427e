"""The analysis report and the dashboard refresh: clean once, store a one-row-per-order view
table built from that snapshot with two joins, merge its rows for the results that need no single
orders or people, compute every result from these tables, and store each under its name."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from marketlens.operators import customers as cm
from marketlens.operators import dashboards as db
from marketlens.operators import facts
from marketlens.operators import reviews as rv
from marketlens.operators import sales
from marketlens.plans.storage import clean_and_export
from marketlens.operators.order_views import StoredOrders, order_totals_table, order_view_table, people_table
from marketlens.sources.store import (
    read_stored,
    read_stored_tables,
    stored_counts,
    write_table,
    write_tables,
)
from marketlens.sources.tables import (
    CATEGORIES,
    CUSTOMERS,
    ITEMS,
    ORDERS,
    PAYMENTS,
    PRODUCTS,
    REVIEWS,
    TABLE_NAMES,
)

Tables = dict[str, DataFrame]


def order_views_of(spark: SparkSession, t: Tables, workdir: str) -> StoredOrders:
    """Build the one-row-per-order view table from the snapshot once, store it under
    ``workdir/order_view`` and serve every order view from it."""
    write_table(order_view_table(t[CUSTOMERS], t[ORDERS], t[ITEMS]), workdir, "order_view")
    return StoredOrders(read_stored(spark, workdir, "order_view"))


class Snapshot(NamedTuple):
    """What the results are computed from."""

    orders: StoredOrders  # a row per order; people merged
    totals: StoredOrders  # orders merged by month, status and state
    scores: DataFrame  # reviews merged by score


def merged_snapshot(spark: SparkSession, t: Tables, workdir: str) -> Snapshot:
    """Store the order view table and the merged tables, each built with one scan."""
    view = order_views_of(spark, t, workdir).orders()
    merged = {
        "people": people_table(view),
        "order_totals": order_totals_table(view),
        "review_scores": rv.review_scores(t[REVIEWS]),
    }
    write_tables(merged, workdir)
    stored = read_stored_tables(spark, workdir, merged)
    # The last two stay small however many orders there are: one task reads them, without a shuffle.
    return Snapshot(
        StoredOrders(view, stored["people"]),
        StoredOrders(stored["order_totals"].coalesce(1)),
        stored["review_scores"].coalesce(1),
    )


def analysis_results(t: Tables, snapshot: Snapshot) -> dict[str, DataFrame]:
    """The twelve analyses over cleaned tables (reviews already one row per review id) and
    the snapshot of their orders and scores."""
    v, totals, r = snapshot
    return {
        "top_states_by_orders": sales.top_states_by_orders_of(totals),
        "top_states_by_revenue": sales.top_states_by_revenue_of(totals),
        "top_state_categories": sales.top_state_categories_of(
            v, t[ITEMS], t[PRODUCTS], t[CATEGORIES]
        ),
        "monthly_new_customers": sales.monthly_new_customers_of(v),
        "best_month_per_year": sales.best_month_per_year_of(totals),
        "retention_rate": cm.retention_rate_of(v),
        "repeat_purchase_rate": cm.repeat_purchase_rate_of(v),
        "churn_by_last_year": cm.churn_by_last_year_of(v),
        "lifetime_value": cm.lifetime_value_of(v),
        "satisfaction_score": rv.satisfaction_score(r),
        "nps_ten_point": rv.nps_ten_point(r),
        "review_score_stats": rv.review_score_stats(r),
    }


def dashboard_panels(t: Tables, snapshot: Snapshot) -> dict[str, DataFrame]:
    """The seventeen dashboard panel tables over cleaned tables and the snapshot of their orders
    and scores."""
    v, totals, r = snapshot
    p = t[PAYMENTS]
    return {
        "executive_kpis": db.executive_kpis_of(v, rv.review_score_stats(r), v.people()),
        "revenue_trend": db.revenue_trend_of(totals),
        "orders_by_status": db.orders_by_status_of(totals),
        "review_score_mix": db.review_score_mix(r),
        "top_categories": db.top_categories_of(v, t[ITEMS], t[PRODUCTS], t[CATEGORIES]),
        "state_revenue": db.state_revenue_of(totals),
        "top_bottom_states": db.top_bottom_states_of(totals),
        "customer_density": db.customer_density(t[CUSTOMERS]),
        "freight_by_state": db.freight_by_state_of(totals),
        "acquisition_trend": db.acquisition_trend_of(v),
        "cohort_retention": db.cohort_retention_of(v),
        "repeat_purchase_distribution": db.repeat_purchase_distribution_of(v),
        "ltv_by_state": db.ltv_by_state_of(v),
        "delivery_time_distribution": db.delivery_time_distribution_of(v),
        "on_time_by_state": db.on_time_by_state_of(v),
        "payment_methods": db.payment_methods(p),
        "installment_distribution": db.installment_distribution(p),
    }


def _clean_snapshot(spark: SparkSession, raw: Tables, workdir: str) -> Tables:
    clean_dir = f"{workdir}/clean"
    clean_and_export(raw, clean_dir)  # the counts it returns would scan every stored table
    return read_stored_tables(spark, clean_dir, TABLE_NAMES)


def _store_all(
    spark: SparkSession,
    results: dict[str, DataFrame],
    target: str,
    label: str,
) -> DataFrame:
    write_tables(results, target)
    return stored_counts(spark, target, list(results), label=label)


def analysis_report(spark: SparkSession, raw: Tables, workdir: str) -> DataFrame:
    """Clean the raw tables into ``workdir/clean``, run the twelve analyses on that snapshot,
    store each under ``workdir/results/<name>``, publish the active years as the view
    ``all_years``, and return ``query_name, row_count``."""
    t = _clean_snapshot(spark, raw, workdir)
    snapshot = merged_snapshot(spark, t, workdir)
    cm.publish_active_years(spark, t[ORDERS], snapshot.totals)
    return _store_all(spark, analysis_results(t, snapshot), f"{workdir}/results", "query_name")


def dashboard_refresh(spark: SparkSession, raw: Tables, workdir: str) -> DataFrame:
    """Clean the raw tables into ``workdir/clean``, build the seventeen panels from that one
    snapshot, store each under ``workdir/panels/<name>`` and return ``panel_name, row_count``."""
    t = _clean_snapshot(spark, raw, workdir)
    snapshot = merged_snapshot(spark, t, workdir)
    return _store_all(spark, dashboard_panels(t, snapshot), f"{workdir}/panels", "panel_name")


def store_order_facts(spark: SparkSession, raw: Tables, target: str) -> DataFrame:
    """Build the order fact table, store it as ``target/order_facts`` and return it read back."""
    table = facts.order_facts(raw[ORDERS], raw[CUSTOMERS], raw[ITEMS], raw[PAYMENTS])
    write_table(table, target, "order_facts")
    return spark.read.parquet(f"{target.rstrip('/')}/order_facts")


# DuckDB statements of what each job returns, used by the tests: the row count of each stored
# result, from the statements of the single queries.
def _report_sql(label: str, statements: dict[str, str]) -> str:
    return " UNION ALL ".join(
        f"SELECT '{name}' AS {label}, CAST(count(*) AS BIGINT) AS row_count FROM ({stmt})"
        for name, stmt in statements.items()
    )


# Every panel but acquisition_trend, which is tested on hand-worked rows.
DASHBOARD_REFRESH_SQL = _report_sql(
    "panel_name",
    {
        "executive_kpis": db.EXECUTIVE_KPIS_SQL,
        "revenue_trend": sales.MONTHLY_REVENUE_SQL,
        "orders_by_status": db.ORDERS_BY_STATUS_SQL,
        "review_score_mix": db.REVIEW_SCORE_MIX_SQL,
        "top_categories": db.TOP_CATEGORIES_SQL,
        "state_revenue": db.STATE_REVENUE_SQL,
        "top_bottom_states": db.TOP_BOTTOM_STATES_SQL,
        "customer_density": db.CUSTOMER_DENSITY_SQL,
        "freight_by_state": db.FREIGHT_BY_STATE_SQL,
        "cohort_retention": db.COHORT_RETENTION_SQL,
        "repeat_purchase_distribution": db.REPEAT_PURCHASE_DISTRIBUTION_SQL,
        "ltv_by_state": db.LTV_BY_STATE_SQL,
        "delivery_time_distribution": db.DELIVERY_TIME_DISTRIBUTION_SQL,
        "on_time_by_state": db.ON_TIME_BY_STATE_SQL,
        "payment_methods": db.PAYMENT_METHODS_SQL,
        "installment_distribution": db.INSTALLMENT_DISTRIBUTION_SQL,
    },
)

ORDER_FACTS_SQL = facts.ORDER_FACTS_SQL
