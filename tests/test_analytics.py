"""Sellers, geography, facts, segments, sketches and samples."""

import math

import pandas as pd
import pytest
from pyspark.sql import functions as F

from marketlens import jobs
from marketlens.operators import facts, geo, segments, sellers, sketches
from marketlens.operators.segments import customer_segments
from tests.compare import assert_same_rows

CASES = [
    (jobs.seller_performance, sellers.SELLER_PERFORMANCE_SQL),
    (jobs.seller_customer_state_flow, sellers.SELLER_CUSTOMER_STATE_FLOW_SQL),
    (jobs.zip_centroids, geo.ZIP_CENTROIDS_SQL),
    (jobs.payment_reconciliation, facts.PAYMENT_RECONCILIATION_SQL),
    (jobs.category_monthly_revenue, facts.CATEGORY_MONTHLY_REVENUE_SQL),
    (jobs.rfm_scores, segments.RFM_SCORES_SQL),
]
IDS = [c[0].__name__ for c in CASES]


@pytest.mark.parametrize("job,statement", CASES, ids=IDS)
def test_sample_tables(spark, sf01, duck_sf01, job, statement):
    assert_same_rows(job(spark, sf01), duck_sf01.sql(statement))


@pytest.mark.parametrize("job,statement", CASES, ids=IDS)
def test_odd_tables(spark, odd, duck_odd, job, statement):
    assert_same_rows(job(spark, odd), duck_odd.sql(statement))


def _trimmed_brute_force(points: pd.DataFrame, tol: float = 0.5) -> dict:
    out = {}
    for z, g in points.groupby("geolocation_zip_code_prefix"):
        s = g
        while True:
            mlat, mlng = s.geolocation_lat.median(), s.geolocation_lng.median()
            s2 = s[((s.geolocation_lat - mlat).abs() <= tol) & ((s.geolocation_lng - mlng).abs() <= tol)]
            if len(s2) == 0 or len(s2) == len(s):
                break
            s = s2
        out[z] = (len(s), len(g) - len(s), s.geolocation_lat.mean(), s.geolocation_lng.mean())
    return out


@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_zip_centroid_trimmed_matches_brute_force(spark, which, request):
    data_dir = request.getfixturevalue(which)
    points = pd.read_parquet(f"{data_dir}/shop_geolocation.parquet").drop_duplicates()
    want = _trimmed_brute_force(points)
    got = {r.zip_code_prefix: r for r in jobs.zip_centroid_trimmed(spark, data_dir).collect()}
    assert set(got) == set(want)
    for z, (kept, dropped, lat, lng) in want.items():
        r = got[z]
        assert (r.points_kept, r.points_dropped) == (kept, dropped)
        assert r.lat == pytest.approx(lat) and r.lng == pytest.approx(lng)


def test_zip_centroid_trimmed_drops_far_points(spark):
    rows = [("01000", -23.5, -46.6), ("01000", -23.6, -46.7), ("01000", -23.55, -46.65),
            ("01000", 40.0, 10.0), ("02000", 1.0, 1.0)]
    df = spark.createDataFrame(rows, "geolocation_zip_code_prefix string, geolocation_lat double, geolocation_lng double")
    got = {r.zip_code_prefix: r for r in geo.zip_centroid_trimmed(df).collect()}
    assert (got["01000"].points_kept, got["01000"].points_dropped) == (3, 1)
    assert got["01000"].lat == pytest.approx(-23.55)
    assert (got["02000"].points_kept, got["02000"].points_dropped) == (1, 0)


def test_approx_distinct_within_error(spark, sf01, duck_sf01):
    exact = dict(
        ((y, m), n)
        for y, m, n in duck_sf01.sql(
            """SELECT year(t), month(t), count(DISTINCT customer_unique_id) FROM (
                 SELECT CASE WHEN regexp_full_match(o.order_purchase_timestamp,
                   '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                   THEN try_strptime(o.order_purchase_timestamp, '%Y-%m-%d %H:%M:%S') END AS t,
                   c.customer_unique_id
                 FROM shop_orders o JOIN shop_customers c ON o.customer_id = c.customer_id)
               WHERE t IS NOT NULL GROUP BY 1, 2"""
        ).fetchall()
    )
    got = {(r.year, r.month): r.buyers_estimate for r in jobs.approx_distinct_persons_by_month(spark, sf01).collect()}
    assert set(got) == set(exact)
    within5 = sum(abs(got[k] - v) <= 0.05 * v for k, v in exact.items())
    assert within5 >= 0.95 * len(exact)
    assert all(abs(got[k] - v) <= 0.15 * max(v, 1) for k, v in exact.items())


def test_approx_quantiles_within_rank_error(spark, sf01):
    got = jobs.approx_quantiles(spark, sf01).collect()
    assert len(got) == 15
    cols = {
        "shop_order_items.price": pd.read_parquet(f"{sf01}/shop_order_items.parquet").price,
        "shop_order_items.freight_value": pd.read_parquet(f"{sf01}/shop_order_items.parquet").freight_value,
        "shop_order_payments.payment_value": pd.read_parquet(f"{sf01}/shop_order_payments.parquet").payment_value,
    }
    for r in got:
        values = sorted(float(v) for v in cols[r.column_name].dropna())
        n = len(values)
        positions = [i for i, v in enumerate(values) if v == r.value]
        assert positions, "the value must occur in the column"
        target = r.quantile * (n - 1)
        assert min(abs(i - target) for i in positions) <= 0.01 * n


def test_approx_top_products_are_exact(spark, sf01):
    items = pd.read_parquet(f"{sf01}/shop_order_items.parquet")
    counts = items.groupby("product_id").size()
    c20 = sorted(counts, reverse=True)[19]
    got = jobs.approx_top_products(spark, sf01).collect()
    assert len(got) == 20
    n = len(items)
    for r in got:
        assert abs(r.lines_estimate - counts[r.product_id]) <= 0.001 * n
        assert counts[r.product_id] >= c20 - 0.001 * n
    listed = {r.product_id for r in got}
    assert all(p in listed for p, c in counts.items() if c > c20 + 0.001 * n)


def test_review_sample_bounds_and_seed(spark, sf01):
    kept = jobs.keep_first_review(spark, sf01)
    per_score = {r.review_score: r["count"] for r in kept.groupBy("review_score").count().collect()}
    sample = jobs.review_sample(spark, sf01)
    got = {r.review_score: r["count"] for r in sample.groupBy("review_score").count().collect()}
    f = 0.01
    for s, n in per_score.items():
        k = got.get(s, 0)
        assert abs(k - n * f) <= 4 * math.sqrt(n * f * (1 - f)) + 1
    ids = sorted(r.review_id for r in sample.collect())
    assert ids == sorted(r.review_id for r in jobs.review_sample(spark, sf01).collect())
    other = sorted(r.review_id for r in sketches.review_sample(kept, seed=99).collect())
    assert ids != other
    assert sample.select("review_id").distinct().count() == sample.count()


def test_segments_cover_everyone(spark, sf01):
    rfm = jobs.rfm_scores(spark, sf01)
    seg = customer_segments(rfm)
    assert seg.count() == rfm.count()
    assert seg.where(F.col("segment").isNull()).count() == 0
    assert rfm.where(~F.col("r_score").between(1, 5) | ~F.col("m_score").between(1, 5)).count() == 0
