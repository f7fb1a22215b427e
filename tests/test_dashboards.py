"""Dashboard panels and cleaning steps against their DuckDB statements."""

import pytest

from marketlens import jobs
from marketlens.operators import cleaning, dashboards
from tests.compare import assert_same_rows

CASES = [
    (jobs.executive_kpis, dashboards.EXECUTIVE_KPIS_SQL),
    (jobs.orders_by_status, dashboards.ORDERS_BY_STATUS_SQL),
    (jobs.review_score_mix, dashboards.REVIEW_SCORE_MIX_SQL),
    (jobs.top_categories, dashboards.TOP_CATEGORIES_SQL),
    (jobs.state_revenue, dashboards.STATE_REVENUE_SQL),
    (jobs.top_bottom_states, dashboards.TOP_BOTTOM_STATES_SQL),
    (jobs.customer_density, dashboards.CUSTOMER_DENSITY_SQL),
    (jobs.freight_by_state, dashboards.FREIGHT_BY_STATE_SQL),
    (jobs.cohort_retention, dashboards.COHORT_RETENTION_SQL),
    (jobs.repeat_purchase_distribution, dashboards.REPEAT_PURCHASE_DISTRIBUTION_SQL),
    (jobs.ltv_by_state, dashboards.LTV_BY_STATE_SQL),
    (jobs.delivery_time_distribution, dashboards.DELIVERY_TIME_DISTRIBUTION_SQL),
    (jobs.on_time_by_state, dashboards.ON_TIME_BY_STATE_SQL),
    (jobs.payment_methods, dashboards.PAYMENT_METHODS_SQL),
    (jobs.installment_distribution, dashboards.INSTALLMENT_DISTRIBUTION_SQL),
    (jobs.fill_review_text, cleaning.FILL_REVIEW_TEXT_SQL),
    (jobs.drop_incomplete_reviews, cleaning.DROP_INCOMPLETE_REVIEWS_SQL),
    (jobs.fill_review_dates, cleaning.FILL_REVIEW_DATES_SQL),
    (jobs.drop_product_details, cleaning.DROP_PRODUCT_DETAILS_SQL),
    (jobs.fill_category, cleaning.FILL_CATEGORY_SQL),
    (jobs.impute_median, cleaning.IMPUTE_MEDIAN_SQL),
    (jobs.drop_exact_duplicates, cleaning.DROP_EXACT_DUPLICATES_SQL),
    (jobs.keep_first_review, cleaning.KEEP_FIRST_REVIEW_SQL),
    (jobs.expand_state_codes, cleaning.EXPAND_STATE_CODES_SQL),
]
IDS = [c[0].__name__ for c in CASES]


@pytest.mark.parametrize("job,statement", CASES, ids=IDS)
def test_sample_tables(spark, sf01, duck_sf01, job, statement):
    assert_same_rows(job(spark, sf01), duck_sf01.sql(statement))


@pytest.mark.parametrize("job,statement", CASES, ids=IDS)
def test_odd_tables(spark, odd, duck_odd, job, statement):
    assert_same_rows(job(spark, odd), duck_odd.sql(statement))
