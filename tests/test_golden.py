"""A small hand-checkable dataset that separates the variants of each metric, and edge cases.

All rows here are made up for the tests.
"""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from marketlens.functions.numbers import completed_years, pct
from marketlens.functions.times import parse_time
from marketlens.operators import cleaning, models, reviews, sellers
from marketlens.sources.tables import SCHEMAS

CUSTOMERS = [
    ("c1", "u1", "SP"), ("c2", "u1", "SP"), ("c3", "u1", "RJ"), ("c4", "u2", "RJ"),
    ("c5", "u2", "RJ"), ("c6", "u3", "MG"), ("c7", "u4", "BA"), ("c8", "u5", "SP"),
    ("c9", "u6", "XX"),
]
ORDERS = [
    ("o1", "c1", "delivered", "2016-02-29 10:00:00"),
    ("o2", "c2", "delivered", "2017-02-28 10:00:00"),
    ("o3", "c3", "canceled", "2018-01-05 09:00:00"),
    ("o4", "c4", "delivered", "2017-03-10 12:00:00"),
    ("o5", "c5", "delivered", "2018-03-10 12:00:00"),
    ("o6", "c6", "delivered", "2017-03-20 08:00:00"),
    ("o7", "c7", "delivered", ""),
    ("o8", "c8", "shipped", "2018-06-01 00:00:00"),
]
ITEMS = [
    ("o1", "p1", "40.00"), ("o1", "p2", "35.00"), ("o2", "p3", "30.00"), ("o3", "p1", "20.00"),
    ("o4", "p1", "50.00"), ("o5", "p2", "100.00"), ("o6", "p1", "60.00"), ("o7", "p2", "45.00"),
]
REVIEWS = [("r1", "o1", 5), ("r1", "o2", 1), ("r2", "o2", None), ("r2", "o4", 4),
           ("r3", None, 2), ("r4", "o5", 5), ("r5", "o6", 1)]


def _frame(spark, name, rows, cols):
    schema = SCHEMAS[name]
    df = spark.createDataFrame(rows, ", ".join(f"{c} string" for c in cols))
    return df.select(
        *[(F.col(f.name) if f.name in cols else F.lit(None)).cast(f.dataType).alias(f.name) for f in schema.fields]
    )


@pytest.fixture(scope="module")
def golden(spark):
    c = _frame(spark, "shop_customers", CUSTOMERS, ["customer_id", "customer_unique_id", "customer_state"])
    o = _frame(spark, "shop_orders", ORDERS, ["order_id", "customer_id", "order_status", "order_purchase_timestamp"])
    i = _frame(spark, "shop_order_items", ITEMS, ["order_id", "product_id", "price"])
    p = spark.createDataFrame([("p1", "livros"), ("p2", "jogos"), ("p3", None)], "product_id string, product_category_name string")
    t = spark.createDataFrame([("livros", "books")], "product_category_name string, product_category_name_english string")
    rv = spark.createDataFrame(
        [(r, o_, s, i_) for i_, (r, o_, s) in enumerate(REVIEWS)],
        "review_id string, order_id string, review_score int, pos long",
    ).select("review_id", "order_id", "review_score", F.struct(F.lit("f").alias("file"), F.col("pos").alias("row")).alias("_row_order"))
    return {"c": c, "o": o, "i": i, "p": p, "t": t, "r": cleaning.keep_first_review(rv)}


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_review_metrics(golden):
    r = golden["r"]
    assert sorted(x.review_score for x in r.collect()) == [1, 4, 5, 5]
    assert rows(reviews.satisfaction_score(r)) == [(4, 3, 75.0)]
    assert rows(reviews.nps_ten_point(r)) == [(0, 4, 0, 0.0, 100.0, -100.0)]
    assert rows(reviews.nps_five_point(r)) == [(2, 1, 1, 50.0, 25.0, 25.0)]
    assert rows(reviews.review_score_stats(r)) == [(3.75, 1.89)]


def test_ten_point_bands(spark):
    r = spark.createDataFrame([(s,) for s in (0, 6, 7, 9, 10)], "review_score int")
    assert rows(reviews.nps_ten_point(r)) == [(2, 1, 1, 40.0, 20.0, 20.0)]


def test_small_inputs(spark):
    none = spark.createDataFrame([], "review_score int")
    assert rows(reviews.satisfaction_score(none)) == [(0, 0, None)]
    assert rows(reviews.review_score_stats(none)) == [(None, None)]
    one = spark.createDataFrame([(4,)], "review_score int")
    assert rows(reviews.review_score_stats(one)) == [(4.0, None)]


def test_exact_rounding(spark):
    df = spark.createDataFrame([(23, 160), (-23, 160), (1, 0), (1, 3), (2, 3), (1, 8)], "n long, d long")
    got = [r[0] for r in df.select(pct("n", "d")).collect()]
    assert got == [14.38, -14.38, None, 33.33, 66.67, 12.5]
    money = spark.createDataFrame([(Decimal("0.05"), 3)], "n decimal(12,2), d long")
    assert money.select(pct("n", "d")).first()[0] == 1.67


def test_times_and_years(spark):
    texts = ["2016-02-29 10:00:00", "", None, "0000-00-00 00:00:00", "22/02/2018 12:57",
             "2017-02-30 10:00:00", "2017-1-5 10:00:00", "2017-01-05 10:00:00 "]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(parse_time("t")).collect()]
    assert got == [dt.datetime(2016, 2, 29, 10)] + [None] * 7
    pairs = spark.createDataFrame(
        [("2016-02-29 10:00:00", "2017-02-28 10:00:00"), ("2015-06-15 18:00:00", "2016-06-15 06:00:00"),
         ("2016-02-29 10:00:00", "2017-03-01 00:00:00"), ("2017-03-10 12:00:00", "2018-03-10 12:00:00")],
        "a string, b string",
    )
    years = [r[0] for r in pairs.select(completed_years(parse_time("b"), parse_time("a"))).collect()]
    assert years == [0, 0, 1, 1]


def test_state_codes_are_exact(spark):
    df = spark.createDataFrame([("SP",), ("sp",), ("XX",), ("São Paulo",), (None,), ("SP ",)], "customer_state string")
    got = [r[0] for r in cleaning.expand_state_codes(df).collect()]
    assert got == ["São Paulo", "sp", "XX", "São Paulo", None, "SP "]
    again = [r[0] for r in cleaning.expand_state_codes(cleaning.expand_state_codes(df)).collect()]
    assert again == got


def test_comments_of_white_space_are_none(spark):
    r = spark.createDataFrame(
        [("a", None, "\n\t", 5), ("b", None, " ", 5), ("c", "t", " bom\n", 5), ("d", "t", None, 1)],
        "review_id string, review_comment_title string, review_comment_message string, review_score int",
    )
    assert [x.review_id for x in models.commented_reviews(r).collect()] == ["c"]


def test_durations_ignore_clock_changes(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/Sao_Paulo")
    try:  # clocks went forward there in the night to 2017-10-15
        r = spark.createDataFrame([(5, "2017-10-14 00:00:00", "2017-10-16 00:00:00")], "review_score int, review_creation_date string, review_answer_timestamp string")
        assert rows(reviews.review_response_time(r)) == [(5, 1, 1, 48.0)]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_seller_delivery_delay(spark):
    orders = [("o1", "c1", "delivered", "2018-01-01 00:00:00", "2018-01-03 00:00:00"),
              ("o2", "c2", "delivered", "2018-01-01 00:00:00", "2018-01-02 12:00:00"),
              ("o3", "c1", "delivered", "2018-01-05 00:00:00", "2018-01-04 00:00:00"),
              ("o4", "c1", "shipped", "2018-01-01 00:00:00", "2018-01-09 00:00:00"),
              ("o5", "c1", "delivered", "", "2018-01-09 00:00:00")]
    o = _frame(spark, "shop_orders", orders, ["order_id", "customer_id", "order_status", "order_delivered_carrier_date", "order_delivered_customer_date"])
    c = _frame(spark, "shop_customers", [("c1", "u1", "SP"), ("c2", "u2", None)], ["customer_id", "customer_unique_id", "customer_state"])
    i = _frame(spark, "shop_order_items", [("o1", "s1"), ("o1", "s1"), ("o1", "s2"), ("o2", "s1"), ("o3", "s1"), ("o4", "s1"), ("o5", "s1")], ["order_id", "seller_id"])
    s = _frame(spark, "shop_sellers", [("s1", "SP"), ("s2", "RJ")], ["seller_id", "seller_state"])
    got = sorted(rows(sellers.seller_delivery_delay(i, s, o, c)), key=str)
    assert got == sorted([("RJ", "SP", 1, 2.0), ("SP", "SP", 2, 0.5), ("SP", None, 1, 1.5)], key=str)
