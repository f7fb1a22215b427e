"""Runnable jobs: each takes a Spark session and the folder holding the raw tables
(``<data_dir>/shop_*.parquet``) and returns the result as a lazy DataFrame.

Jobs that store tables write under the cluster's shared checkpoint location, replacing what they
stored before (see ``marketlens.sources.workspace``), and return what they read back.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from marketlens.operators import (
    addresses,
    cleaning,
    customers,
    dashboards,
    facts,
    geo,
    models,
    planning,
    profiling,
    repurchase,
    reviews,
    sales,
    segments,
    sellers,
    sketches,
)
from marketlens.operators.scopes import order_scopes
from marketlens.plans import erasure, ingest, report, storage, validation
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
    load_tables,
    read_table,
)
from marketlens.sources.workspace import job_place, new_run_dir, replace_version
from marketlens.streaming import common as stream_common
from marketlens.streaming import jobs as streams


def _t(spark: SparkSession, data_dir: str, name: str, ordered: bool = False) -> DataFrame:
    return read_table(spark, data_dir, name, ordered=ordered)


def _kept_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.keep_first_review(_t(spark, data_dir, REVIEWS, ordered=True))


def _kept_scores(spark: SparkSession, data_dir: str, *more: str) -> DataFrame:
    """The kept reviews with only their ids, score and ``more`` columns. Keeping a key's first row
    carries whole rows, so columns that aren't needed are left out before it."""
    columns = ("review_id", "order_id", "review_score", *more, ROW_ORDER)
    return cleaning.keep_first_review(_t(spark, data_dir, REVIEWS, ordered=True).select(*columns))


# Sales rankings.


def top_states_by_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three buyer states with the most orders."""
    return sales.top_states_by_orders(_t(spark, data_dir, CUSTOMERS), _t(spark, data_dir, ORDERS))


def top_states_by_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three buyer states with the highest revenue."""
    return sales.top_states_by_revenue(
        _t(spark, data_dir, CUSTOMERS), _t(spark, data_dir, ORDERS), _t(spark, data_dir, ITEMS)
    )


def top_state_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top three categories of the three states whose best category earns most."""
    return sales.top_state_categories(
        _t(spark, data_dir, CUSTOMERS),
        _t(spark, data_dir, ORDERS),
        _t(spark, data_dir, ITEMS),
        _t(spark, data_dir, PRODUCTS),
        _t(spark, data_dir, CATEGORIES),
    )


def monthly_new_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """People per calendar month of their first purchase."""
    return sales.monthly_new_customers(_t(spark, data_dir, CUSTOMERS), _t(spark, data_dir, ORDERS))


def best_month_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """The highest-revenue month of each year."""
    return sales.best_month_per_year(_t(spark, data_dir, ORDERS), _t(spark, data_dir, ITEMS))


# Customer metrics.


def scoped_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each order's parsed purchase time and its dated and active flags."""
    return order_scopes(_t(spark, data_dir, ORDERS))


def active_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct years with an active order, published as the view all_years."""
    return customers.publish_active_years(spark, _t(spark, data_dir, ORDERS))


def retention_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly customer retention rate."""
    return customers.retention_rate(_t(spark, data_dir, CUSTOMERS), _t(spark, data_dir, ORDERS))


def repeat_purchase_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of people with more than one order."""
    return customers.repeat_purchase_rate(
        _t(spark, data_dir, CUSTOMERS), _t(spark, data_dir, ORDERS)
    )


def churn_by_last_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """People by last active year and the share that churned."""
    return customers.churn_by_last_year(_t(spark, data_dir, CUSTOMERS), _t(spark, data_dir, ORDERS))


def churn_of_active(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per year, the share of active people whose last active year it is."""
    return customers.churn_of_active(_t(spark, data_dir, CUSTOMERS), _t(spark, data_dir, ORDERS))


def customer_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per person: orders, revenue and lifespan."""
    return customers.customer_value(
        _t(spark, data_dir, CUSTOMERS), _t(spark, data_dir, ORDERS), _t(spark, data_dir, ITEMS)
    )


def lifetime_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average order value, purchases, lifespan and lifetime value per person."""
    return customers.lifetime_value(
        _t(spark, data_dir, CUSTOMERS), _t(spark, data_dir, ORDERS), _t(spark, data_dir, ITEMS)
    )


def pooled_order_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total revenue over total orders of the lifetime-value population."""
    return customers.pooled_order_value(
        _t(spark, data_dir, CUSTOMERS), _t(spark, data_dir, ORDERS), _t(spark, data_dir, ITEMS)
    )


# Review metrics.


def satisfaction_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of cleaned reviews scoring four or more."""
    return reviews.satisfaction_score(_kept_scores(spark, data_dir))


def nps_ten_point(spark: SparkSession, data_dir: str) -> DataFrame:
    """Net promoter score with ten-point bands."""
    return reviews.nps_ten_point(_kept_scores(spark, data_dir))


def nps_five_point(spark: SparkSession, data_dir: str) -> DataFrame:
    """Net promoter score with five-point bands."""
    return reviews.nps_five_point(_kept_scores(spark, data_dir))


def review_score_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean and sample deviation of cleaned review scores."""
    return reviews.review_score_stats(_kept_scores(spark, data_dir))


# Cleaning.


def fill_review_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reviews with missing title and message as empty text."""
    return cleaning.fill_review_text(_t(spark, data_dir, REVIEWS))


def drop_incomplete_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reviews that have both a score and an order."""
    return cleaning.drop_incomplete(_t(spark, data_dir, REVIEWS))


def fill_review_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reviews with missing times as the text 'unknown'."""
    return cleaning.fill_review_dates(_t(spark, data_dir, REVIEWS))


def drop_product_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products without the seven detail columns."""
    return cleaning.drop_product_details(_t(spark, data_dir, PRODUCTS))


def fill_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products with a missing category as 'unknown'."""
    return cleaning.fill_category(_t(spark, data_dir, PRODUCTS))


def impute_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products with missing weight and dimensions filled by exact medians."""
    return cleaning.impute_median(_t(spark, data_dir, PRODUCTS))


def drop_exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct geolocation rows."""
    return cleaning.drop_exact_duplicates(_t(spark, data_dir, GEOLOCATION))


def keep_first_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first complete stored row of each review id."""
    return _kept_reviews(spark, data_dir)


def expand_state_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer records with state codes replaced by names."""
    return cleaning.expand_state_codes(_t(spark, data_dir, CUSTOMERS))


# Dashboard panels.


def executive_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headline row of the executive page."""
    stats = reviews.review_score_stats(_kept_scores(spark, data_dir))
    return dashboards.executive_kpis(
        _t(spark, data_dir, CUSTOMERS), _t(spark, data_dir, ORDERS), _t(spark, data_dir, ITEMS), stats
    )


def revenue_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders and revenue per month of purchase."""
    return dashboards.revenue_trend(_t(spark, data_dir, ORDERS), _t(spark, data_dir, ITEMS))


def orders_by_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number and share of orders per status."""
    return dashboards.orders_by_status(_t(spark, data_dir, ORDERS))


def review_score_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number and share of cleaned reviews per score."""
    return dashboards.review_score_mix(_kept_scores(spark, data_dir))


def top_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten highest-revenue categories."""
    return dashboards.top_categories(
        _t(spark, data_dir, ORDERS),
        _t(spark, data_dir, ITEMS),
        _t(spark, data_dir, PRODUCTS),
        _t(spark, data_dir, CATEGORIES),
    )


def state_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders, revenue and share per buyer state."""
    return dashboards.state_revenue(
        _t(spark, data_dir, CUSTOMERS), _t(spark, data_dir, ORDERS), _t(spark, data_dir, ITEMS)
    )


def top_bottom_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five highest- and five lowest-revenue states."""
    return dashboards.top_bottom_states(
        _t(spark, data_dir, CUSTOMERS), _t(spark, data_dir, ORDERS), _t(spark, data_dir, ITEMS)
    )


def customer_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """People per buyer state."""
    return dashboards.customer_density(_t(spark, data_dir, CUSTOMERS))


def freight_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Freight per buyer state."""
    return dashboards.freight_by_state(
        _t(spark, data_dir, CUSTOMERS), _t(spark, data_dir, ORDERS), _t(spark, data_dir, ITEMS)
    )


def acquisition_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """New people per month with the running total."""
    return dashboards.acquisition_trend(_t(spark, data_dir, CUSTOMERS), _t(spark, data_dir, ORDERS))


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly cohorts and their active people in later months."""
    return dashboards.cohort_retention(_t(spark, data_dir, CUSTOMERS), _t(spark, data_dir, ORDERS))


def repeat_purchase_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """People by number of orders."""
    return dashboards.repeat_purchase_distribution(
        _t(spark, data_dir, CUSTOMERS), _t(spark, data_dir, ORDERS)
    )


def ltv_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lifetime value per buyer state."""
    return dashboards.ltv_by_state(
        _t(spark, data_dir, CUSTOMERS), _t(spark, data_dir, ORDERS), _t(spark, data_dir, ITEMS)
    )


def delivery_time_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivered orders by five-day buckets of delivery time."""
    return dashboards.delivery_time_distribution(_t(spark, data_dir, ORDERS))


def on_time_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """On-time and late deliveries per buyer state."""
    return dashboards.on_time_by_state(_t(spark, data_dir, CUSTOMERS), _t(spark, data_dir, ORDERS))


def payment_methods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payments per payment type."""
    return dashboards.payment_methods(_t(spark, data_dir, PAYMENTS))


def installment_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payments per number of installments."""
    return dashboards.installment_distribution(_t(spark, data_dir, PAYMENTS))


# Profiling of the raw tables.


def table_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and columns of each raw table."""
    return profiling.table_shape(load_tables(spark, data_dir))


def column_info(spark: SparkSession, data_dir: str) -> DataFrame:
    """Position, type and non-missing count of every column of every raw table."""
    return profiling.column_info(load_tables(spark, data_dir))


def null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing values in every column of every raw table."""
    return profiling.null_counts(load_tables(spark, data_dir))


def preview_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first five stored rows of the orders table."""
    return profiling.preview_rows(_t(spark, data_dir, ORDERS, ordered=True))


def value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frequencies of the state, status and payment-type columns."""
    return profiling.value_counts_of(
        [
            (CUSTOMERS, _t(spark, data_dir, CUSTOMERS), "customer_state"),
            (GEOLOCATION, _t(spark, data_dir, GEOLOCATION), "geolocation_state"),
            (SELLERS, _t(spark, data_dir, SELLERS), "seller_state"),
            (ORDERS, _t(spark, data_dir, ORDERS), "order_status"),
            (PAYMENTS, _t(spark, data_dir, PAYMENTS), "payment_type"),
        ]
    )


def value_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw review rows per score."""
    return profiling.value_histogram(_t(spark, data_dir, REVIEWS), "review_score")


def top_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fifteen most frequent product categories before filling."""
    return profiling.top_values(_t(spark, data_dir, PRODUCTS), "product_category_name", 15)


def distinct_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct zip prefixes, states and persons."""
    geo, cust = _t(spark, data_dir, GEOLOCATION), _t(spark, data_dir, CUSTOMERS)
    return profiling.distinct_counts_of(
        [
            (GEOLOCATION, geo, "geolocation_zip_code_prefix"),
            (GEOLOCATION, geo, "geolocation_state"),
            (CUSTOMERS, cust, "customer_state"),
            (CUSTOMERS, cust, "customer_unique_id"),
        ]
    )


def distinct_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct customer states after the name mapping, in order of first appearance."""
    customers_t = cleaning.expand_state_codes(_t(spark, data_dir, CUSTOMERS, ordered=True))
    return profiling.distinct_values(customers_t, "customer_state")


def describe_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summary statistics of prices, freight, payment values and product weight."""
    items = _t(spark, data_dir, ITEMS)
    return profiling.describe_numeric(
        [
            (ITEMS, items, "price"),
            (ITEMS, items, "freight_value"),
            (PAYMENTS, _t(spark, data_dir, PAYMENTS), "payment_value"),
            (PRODUCTS, _t(spark, data_dir, PRODUCTS), "product_weight_g"),
        ]
    )


def mean_items_per_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average lines per order over orders with lines."""
    return profiling.mean_group_size(_t(spark, data_dir, ITEMS), ["order_id"])


def missing_milestones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders not yet approved, handed to the carrier or delivered."""
    return profiling.missing_milestones(_t(spark, data_dir, ORDERS))


def duplicate_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeated geolocation rows, review ids and persons."""
    from pyspark.sql import functions as F

    parts = [
        (GEOLOCATION, "all columns", _t(spark, data_dir, GEOLOCATION), None),
        (REVIEWS, "review_id", _t(spark, data_dir, REVIEWS), ["review_id"]),
        (CUSTOMERS, "customer_unique_id", _t(spark, data_dir, CUSTOMERS), ["customer_unique_id"]),
    ]
    frames = [
        profiling.duplicate_count(df, keys).select(
            F.lit(t).alias("table_name"), F.lit(k).alias("key_columns"), "duplicate_rows"
        )
        for t, k, df, keys in parts
    ]
    return frames[0].unionByName(frames[1]).unionByName(frames[2])


def cleaning_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shape and missing cells of reviews, products and geolocation before and after cleaning."""
    reviews_raw = _t(spark, data_dir, REVIEWS, ordered=True)
    products_raw = _t(spark, data_dir, PRODUCTS)
    geo_raw = _t(spark, data_dir, GEOLOCATION)
    return profiling.cleaning_audit(
        [
            (REVIEWS, reviews_raw, cleaning.clean_reviews(reviews_raw)),
            (PRODUCTS, products_raw, cleaning.clean_products(products_raw)),
            (GEOLOCATION, geo_raw, cleaning.clean_geolocation(geo_raw)),
        ]
    )


# Sellers, geography, facts, segments and sketches.


def seller_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-seller orders, lines, revenue, freight, on-time share and review score."""
    return sellers.seller_performance(
        _t(spark, data_dir, ITEMS),
        _t(spark, data_dir, ORDERS),
        _t(spark, data_dir, SELLERS),
        _kept_scores(spark, data_dir),
    )


def seller_customer_state_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders and revenue from each seller state to each buyer state."""
    return sellers.seller_customer_state_flow(
        _t(spark, data_dir, ITEMS),
        _t(spark, data_dir, SELLERS),
        _t(spark, data_dir, ORDERS),
        _t(spark, data_dir, CUSTOMERS),
    )


def seller_delivery_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median days from carrier hand-over to delivery, per seller state and buyer state."""
    return sellers.seller_delivery_delay(
        _t(spark, data_dir, ITEMS),
        _t(spark, data_dir, SELLERS),
        _t(spark, data_dir, ORDERS),
        _t(spark, data_dir, CUSTOMERS),
    )


def zip_centroids(spark: SparkSession, data_dir: str) -> DataFrame:
    """One point, state and city per zip prefix."""
    return geo.zip_centroids(_t(spark, data_dir, GEOLOCATION))


def zip_centroid_trimmed(spark: SparkSession, data_dir: str) -> DataFrame:
    """A robust point per zip prefix after discarding far-off coordinates."""
    return geo.zip_centroid_trimmed(_t(spark, data_dir, GEOLOCATION))


def shipping_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Freight and shipping time by distance between seller and buyer."""
    return geo.shipping_distance(
        _t(spark, data_dir, ITEMS),
        _t(spark, data_dir, ORDERS),
        _t(spark, data_dir, CUSTOMERS),
        _t(spark, data_dir, SELLERS),
        zip_centroid_trimmed(spark, data_dir),
    )


def payment_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders whose payments differ from their prices plus freight."""
    return facts.payment_reconciliation(
        _t(spark, data_dir, ORDERS), _t(spark, data_dir, ITEMS), _t(spark, data_dir, PAYMENTS)
    )


def category_monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders, lines and revenue per category and month."""
    return facts.category_monthly_revenue(
        _t(spark, data_dir, ORDERS),
        _t(spark, data_dir, ITEMS),
        _t(spark, data_dir, PRODUCTS),
        _t(spark, data_dir, CATEGORIES),
    )


def rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recency, frequency, monetary value and their quintile scores per person."""
    return segments.rfm_scores(
        _t(spark, data_dir, CUSTOMERS), _t(spark, data_dir, ORDERS), _t(spark, data_dir, ITEMS)
    )


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """RFM segment of each person."""
    return segments.customer_segments(rfm_scores(spark, data_dir))


def approx_distinct_persons_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct buyers per month."""
    return sketches.approx_distinct_persons_by_month(
        _t(spark, data_dir, CUSTOMERS), _t(spark, data_dir, ORDERS)
    )


def approx_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate quantiles of price, freight and payment value."""
    items = _t(spark, data_dir, ITEMS)
    return sketches.approx_quantiles(
        [
            (ITEMS, items, "price"),
            (ITEMS, items, "freight_value"),
            (PAYMENTS, _t(spark, data_dir, PAYMENTS), "payment_value"),
        ]
    )


def approx_top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty products with the most order lines."""
    return sketches.approx_top_products(_t(spark, data_dir, ITEMS))


def review_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """About one percent of cleaned reviews at every score."""
    return sketches.review_sample(_kept_reviews(spark, data_dir))


# Jobs that store their results, each in place of what its last run over the same tables stored.


def _replace(spark: SparkSession, job: str, data_dir: str, write: Callable[[str], DataFrame]) -> DataFrame:
    return replace_version(spark, job_place(spark, job, data_dir), write)


def clean_and_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the nine raw tables and store them; stored row and column counts."""
    raw = load_tables(spark, data_dir, ordered=(REVIEWS,))
    return _replace(spark, "clean_and_export", data_dir, lambda target: storage.clean_and_export(raw, target))


def export_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the nine tables as given; stored row counts."""
    return _replace(spark, "export_tables", data_dir, lambda target: storage.store_tables(load_tables(spark, data_dir), target))


def state_names_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewrite customers and geolocation with state names into a separate target."""
    source = load_tables(spark, data_dir, names=(CUSTOMERS, GEOLOCATION))
    return _replace(spark, "state_names_update", data_dir, lambda target: storage.state_names_update(spark, source, target))


def analysis_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean, run the twelve analyses, store each; their row counts."""
    raw = load_tables(spark, data_dir, ordered=(REVIEWS,))
    return _replace(spark, "analysis_report", data_dir, lambda target: report.analysis_report(spark, raw, target))


def dashboard_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean, build the seventeen dashboard panels, store each; their row counts."""
    raw = load_tables(spark, data_dir, ordered=(REVIEWS,))
    return _replace(spark, "dashboard_refresh", data_dir, lambda target: report.dashboard_refresh(spark, raw, target))


def order_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and store the order fact table; the stored table."""
    raw = load_tables(spark, data_dir, names=(ORDERS, CUSTOMERS, ITEMS, PAYMENTS))
    return _replace(spark, "order_facts", data_dir, lambda target: report.store_order_facts(spark, raw, target))


def raw_table_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the raw tables, quarantine failing rows, store and return the report."""
    raw = load_tables(spark, data_dir, ordered=(REVIEWS, GEOLOCATION))
    return _replace(spark, "raw_table_validation", data_dir, lambda target: validation.raw_table_validation(spark, raw, target))


def csv_ingest(spark: SparkSession, csv_root: str) -> DataFrame:
    """Load CSV exports under ``csv_root/<table>/`` into typed tables; counts per table."""
    return _replace(spark, "raw_csv_ingest", csv_root, lambda target: ingest.ingest_csv_tables(spark, csv_root, target))


def customer_address_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and store the periods in which each person bought from one zip prefix."""
    history = addresses.address_history(_t(spark, data_dir, CUSTOMERS), _t(spark, data_dir, ORDERS))
    return _replace(spark, "customer_address_history", data_dir, lambda target: storage.store_and_read(history, target, "address_history"))


def address_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store buyer and seller records with valid states and one spelling per city."""
    raw = load_tables(spark, data_dir, names=(CUSTOMERS, SELLERS, GEOLOCATION))
    return _replace(spark, "address_repair", data_dir, lambda target: storage.address_repair(raw, target))


# Streaming jobs: the orders or reviews table of ``data_dir`` is read as a stream to its end.


def _stream_dirs(spark: SparkSession, job: str, target: str | None) -> tuple[str, str]:
    """Where a stream's tables and checkpoint go. Called again with the same ``target``, a job goes
    on where it stopped; without one it starts anew."""
    run = target or new_run_dir(spark, job)
    return f"{run}/out", f"{run}/checkpoint"


def stream_order_ingest(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Stream orders into a table keyed by order; the upserted table."""
    target, checkpoint = _stream_dirs(spark, "stream_order_ingest", target)
    streams.ingest_orders(stream_common.table_stream(spark, data_dir, ORDERS), target, checkpoint)
    return streams.current_orders(spark, target)


def stream_review_keep_first(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Stream reviews, keeping the first complete row per review id; the kept rows."""
    target, checkpoint = _stream_dirs(spark, "stream_review_keep_first", target)
    streams.keep_first_reviews(stream_common.table_stream(spark, data_dir, REVIEWS), target, checkpoint)
    return streams.kept_reviews(spark, target)


def stream_monthly_revenue(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Stream orders against static lines; orders and revenue per purchase month."""
    target, checkpoint = _stream_dirs(spark, "stream_monthly_revenue", target)
    lines = streams.stored_line_totals(_t(spark, data_dir, ITEMS), new_run_dir(spark, "line_totals"))
    streams.monthly_revenue_stream(
        stream_common.table_stream(spark, data_dir, ORDERS), lines, target, checkpoint
    )
    return streams.monthly_revenue_result(spark, target)


def stream_new_customers(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Stream orders against static customer records; new people per month."""
    target, checkpoint = _stream_dirs(spark, "stream_new_customers", target)
    streams.new_customers_stream(
        stream_common.table_stream(spark, data_dir, ORDERS),
        _t(spark, data_dir, CUSTOMERS),
        target,
        checkpoint,
    )
    return streams.new_customers_result(spark, target)


def stream_delivery_sla(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Stream orders against static customer records; on-time deliveries per state."""
    target, checkpoint = _stream_dirs(spark, "stream_delivery_sla", target)
    streams.delivery_sla_stream(
        stream_common.table_stream(spark, data_dir, ORDERS),
        _t(spark, data_dir, CUSTOMERS),
        target,
        checkpoint,
    )
    return streams.delivery_sla_result(spark, target)


# Learned scores.


def churn_propensity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probability that each person places no further active order after 2017."""
    feats = models.churn_features(
        _t(spark, data_dir, CUSTOMERS),
        _t(spark, data_dir, ORDERS),
        _t(spark, data_dir, ITEMS),
        _t(spark, data_dir, PAYMENTS),
        _kept_scores(spark, data_dir),
    )
    return models.churn_propensity(feats)


def review_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probability that each commented review is positive, learned from its text."""
    return models.review_sentiment(_kept_reviews(spark, data_dir))


def delivery_time_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted delivery days of every delivered order, from what is known at purchase."""
    examples = models.delivery_examples(
        _t(spark, data_dir, ORDERS),
        _t(spark, data_dir, CUSTOMERS),
        _t(spark, data_dir, ITEMS),
        _t(spark, data_dir, SELLERS),
        _t(spark, data_dir, PRODUCTS),
    )
    return models.delivery_time_estimate(examples)


# Further analyses of the same tables.


def monthly_active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact active people per month and the share also active the month before."""
    return customers.monthly_active_customers(_t(spark, data_dir, CUSTOMERS), _t(spark, data_dir, ORDERS))


def review_response_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean hours from review creation to answer, per score."""
    return reviews.review_response_time(
        _kept_scores(spark, data_dir, "review_creation_date", "review_answer_timestamp")
    )


def repurchase_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of people who ordered again by each day after an on-time or late first delivery."""
    return repurchase.repurchase_curve(_t(spark, data_dir, CUSTOMERS), _t(spark, data_dir, ORDERS))


def return_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of people who order again within a year, by circumstances of their first order."""
    return repurchase.return_factors(
        _t(spark, data_dir, CUSTOMERS),
        _t(spark, data_dir, ORDERS),
        _t(spark, data_dir, ITEMS),
        _t(spark, data_dir, PAYMENTS),
        _kept_scores(spark, data_dir),
        _t(spark, data_dir, PRODUCTS),
        _t(spark, data_dir, CATEGORIES),
    )


def category_affinity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product categories that the same people buy."""
    return repurchase.category_affinity(
        _t(spark, data_dir, CUSTOMERS),
        _t(spark, data_dir, ORDERS),
        _t(spark, data_dir, ITEMS),
        _t(spark, data_dir, PRODUCTS),
        _t(spark, data_dir, CATEGORIES),
    )


def complaint_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of unhappy and happy buyers' reviews."""
    return reviews.complaint_words(_kept_scores(spark, data_dir, "review_comment_title", "review_comment_message"))


def payment_allocation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every payment split over the lines of its order."""
    return facts.payment_allocation(_t(spark, data_dir, PAYMENTS), _t(spark, data_dir, ITEMS))


def product_revenue_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products by revenue, in classes A, B and C."""
    return planning.product_revenue_classes(_t(spark, data_dir, ITEMS), _t(spark, data_dir, ORDERS))


def open_orders_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders waiting at each stage of fulfilment on every day."""
    return planning.open_orders_by_day(_t(spark, data_dir, ORDERS))


def demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders expected from each state in each week of 2018, from the weeks before it."""
    return planning.demand_forecast(_t(spark, data_dir, CUSTOMERS), _t(spark, data_dir, ORDERS))


def inactive_people_erasure(spark: SparkSession, data_dir: str, cutoff: str = "2017-01-01 00:00:00") -> DataFrame:
    """Store the tables with personal data without people whose last order is before ``cutoff``."""
    tables = load_tables(spark, data_dir, names=erasure.PERSONAL_TABLES)
    return _replace(spark, "inactive_people_erasure", data_dir, lambda target: erasure.erase_inactive_people(tables, target, cutoff))
