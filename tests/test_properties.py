"""Plan shapes and properties that must hold between results."""

import contextlib
import io
import re

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from marketlens import jobs
from marketlens.operators import cleaning, reviews
from marketlens.sources.tables import load_tables
from tests.compare import normalize

PLANNED = [
    "top_states_by_orders", "top_states_by_revenue", "top_state_categories",
    "monthly_new_customers", "best_month_per_year", "retention_rate", "repeat_purchase_rate",
    "churn_by_last_year", "churn_of_active", "customer_value", "lifetime_value",
    "pooled_order_value", "satisfaction_score", "nps_ten_point", "review_score_stats",
    "executive_kpis", "revenue_trend", "orders_by_status", "top_categories", "state_revenue",
    "top_bottom_states", "customer_density", "freight_by_state", "acquisition_trend",
    "cohort_retention", "repeat_purchase_distribution", "ltv_by_state",
    "delivery_time_distribution", "on_time_by_state", "payment_methods",
    "installment_distribution", "keep_first_review", "drop_exact_duplicates", "column_info",
    "null_counts", "distinct_values", "seller_performance", "seller_customer_state_flow",
    "zip_centroids", "payment_reconciliation", "category_monthly_revenue",
    "approx_distinct_persons_by_month", "approx_quantiles", "review_sample",
    "monthly_active_customers", "review_response_time",
]
FORBIDDEN = re.compile(
    r"CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython|ArrowEvalPython|"
    r"FlatMapGroupsInPandas|MapInPandas|PythonUDF"
)


def _plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


@pytest.mark.parametrize("name", PLANNED)
def test_plans_use_no_cross_join_or_python(spark, sf01, name):
    plan = _plan(getattr(jobs, name)(spark, sf01))
    assert not FORBIDDEN.findall(plan), FORBIDDEN.findall(plan)


def test_scans_read_only_needed_columns(spark, sf01):
    plan = _plan(jobs.top_states_by_revenue(spark, sf01))
    schemas = re.findall(r"ReadSchema: (struct<[^>]*>)", plan)
    assert schemas and all(s.count(":") <= 2 for s in schemas), schemas


def test_retained_never_exceeds_active(spark, sf01):
    rows = jobs.retention_rate(spark, sf01).collect()
    assert rows and all(r.retained_next_year <= r.active_customers for r in rows)


def test_five_point_bands_add_up(spark, sf01):
    kept = jobs.keep_first_review(spark, sf01)
    r = reviews.nps_five_point(kept).first()
    assert r.promoters + r.passives + r.detractors == kept.count()


def test_dashboard_totals_reconcile(spark, sf01):
    trend = jobs.revenue_trend(spark, sf01)
    best = {(r.year, r.month, r.revenue) for r in jobs.best_month_per_year(spark, sf01).collect()}
    peaks = {
        (r.year, r.month, r.revenue)
        for r in trend.withColumn(
            "rn",
            F.row_number().over(Window.partitionBy("year").orderBy(F.desc("revenue"), "month")),
        ).where("rn = 1").collect()
    }
    assert best == peaks
    ltv_total = sum(r.total_revenue for r in jobs.ltv_by_state(spark, sf01).collect())
    assert ltv_total == pytest.approx(jobs.pooled_order_value(spark, sf01).first().total_revenue)
    dist = jobs.repeat_purchase_distribution(spark, sf01).collect()
    rate = jobs.repeat_purchase_rate(spark, sf01).first()
    assert sum(r.total_customers for r in dist if r.order_count > 1) == rate.repeat_customers
    assert sum(r.total_customers for r in dist) == rate.total_customers


def test_cleaning_is_idempotent(spark, odd):
    t = load_tables(spark, odd)
    once = cleaning.clean_geolocation(t["shop_geolocation"])
    twice = cleaning.clean_geolocation(once)
    assert normalize(once.collect()) == normalize(twice.collect())
    prod = cleaning.fill_category(t["shop_products"])
    assert normalize(prod.collect()) == normalize(cleaning.fill_category(prod).collect())
    kept = jobs.keep_first_review(spark, odd)
    again = cleaning.keep_first(kept.withColumn("_row_order", F.struct(F.lit("f").alias("file"), F.lit(0).alias("row"))), ["review_id"])
    assert normalize(kept.collect()) == normalize(again.collect())


def test_hot_key_holding_a_third_of_rows(spark):
    # Made-up reviews: one review id carries a third of all rows, spread over partitions.
    from marketlens.plans.validation import beyond_first
    from marketlens.operators.profiling import duplicate_count

    n = 3000
    rows = [
        ("hot" if i % 3 == 0 else f"r{i}", f"o{i}", 1 + i % 5, i) for i in range(n)
    ]
    df = spark.createDataFrame(rows, "review_id string, order_id string, review_score int, pos long")
    reviews = df.repartition(6).select(
        "review_id", "order_id", "review_score",
        F.struct(F.lit("f").alias("file"), F.col("pos").alias("row")).alias("_row_order"),
    )
    kept = cleaning.keep_first(reviews, ["review_id"])
    assert kept.count() == n - n // 3 + 1
    assert kept.where("review_id = 'hot'").first().order_id == "o0"
    assert beyond_first(reviews, ["review_id"]).count() == n // 3 - 1
    assert duplicate_count(reviews.drop("_row_order"), ["review_id"]).first().duplicate_rows == n // 3 - 1
    assert "Window" not in _plan(kept)
