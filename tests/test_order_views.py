"""Results computed from the one-row-per-order view table, and from the tables that merge its rows,
equal those from the raw tables."""

import tempfile

import pytest
from pyspark.sql import functions as F

from marketlens import jobs
from marketlens.operators import reviews as rv
from marketlens.operators.order_views import StoredOrders, order_view_table
from marketlens.plans import report
from marketlens.sources.store import read_stored_tables
from marketlens.sources.tables import TABLE_NAMES, load_tables
from marketlens.sources.workspace import current_version, job_place
from tests.compare import normalize


@pytest.fixture(scope="module")
def stored_views(spark, odd):
    t = load_tables(spark, odd)
    path = tempfile.mkdtemp(prefix="marketlens-views-") + "/order_view"
    order_view_table(t["shop_customers"], t["shop_orders"], t["shop_order_items"]).write.parquet(path)
    return StoredOrders(spark.read.parquet(path)), t


FROM_PEOPLE = [
    "monthly_new_customers", "retention_rate", "repeat_purchase_rate", "churn_by_last_year", "churn_of_active",
    "acquisition_trend", "cohort_retention", "repeat_purchase_distribution",
]
FROM_TOTALS = [
    "top_states_by_orders", "top_states_by_revenue", "best_month_per_year", "revenue_trend", "orders_by_status",
    "state_revenue", "top_bottom_states", "freight_by_state",
]
FROM_SCORES = ["satisfaction_score", "nps_ten_point", "nps_five_point", "review_score_stats"]
FROM_ORDERS = {
    "analysis_report": {"top_state_categories", "lifetime_value"},
    "dashboard_refresh": {"executive_kpis", "top_categories", "ltv_by_state", "delivery_time_distribution", "on_time_by_state"},
}


@pytest.mark.parametrize("scores", [[], [4], [1, 1, 5, 4, 5, 5], [3, 3]])
def test_merged_scores_give_the_same_results(spark, scores):
    reviews = spark.createDataFrame([(s,) for s in scores], "review_score int")
    merged = rv.review_scores(reviews)
    for name in FROM_SCORES:
        assert getattr(rv, name)(merged).collect() == getattr(rv, name)(reviews).collect()
    deviation = reviews.agg(F.round(F.stddev_samp("review_score"), 2)).first()[0]
    assert rv.review_score_stats(merged).first().stddev_review_score == deviation


@pytest.mark.parametrize("job,folder,build", [
    ("analysis_report", "results", report.analysis_results),
    ("dashboard_refresh", "panels", report.dashboard_panels),
])
def test_stored_results_are_right_and_few_read_the_orders(spark, odd, job, folder, build):
    getattr(jobs, job)(spark, odd).collect()
    place = current_version(spark, job_place(spark, job, odd))
    clean = read_stored_tables(spark, f"{place}/clean", TABLE_NAMES)
    results = build(clean, report.merged_snapshot(spark, clean, tempfile.mkdtemp(prefix="marketlens-views-")))
    for name in results:
        stored = spark.read.parquet(f"{place}/{folder}/{name}")
        assert normalize(stored.collect()) == normalize(getattr(jobs, name)(spark, odd).collect()), name
    assert {name for name, df in results.items() if any("/order_view/" in f for f in df.inputFiles())} == FROM_ORDERS[job]
