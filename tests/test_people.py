"""Address histories and repair, repeat purchases, category pairs, review words and distances.

All rows made here are made up for the tests.
"""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from marketlens import jobs
from marketlens.operators import addresses, geo, quantiles, repurchase, reviews
from marketlens.sources.tables import CUSTOMERS, SCHEMAS, SELLERS, read_table
from marketlens.sources.workspace import current_version, job_place, replace_version
from tests.compare import assert_same_rows

CASES = [
    (jobs.customer_address_history, addresses.ADDRESS_HISTORY_SQL),
    (jobs.address_repair, addresses.ADDRESS_REPAIR_SQL),
    (jobs.repurchase_curve, repurchase.REPURCHASE_CURVE_SQL),
    (jobs.return_factors, repurchase.RETURN_FACTORS_SQL),
    (jobs.category_affinity, repurchase.CATEGORY_AFFINITY_SQL),
    (jobs.complaint_words, reviews.COMPLAINT_WORDS_SQL),
]


@pytest.mark.parametrize("job,statement", CASES, ids=[c[0].__name__ for c in CASES])
def test_sample_tables(spark, sf01, duck_sf01, job, statement):
    assert_same_rows(job(spark, sf01), duck_sf01.sql(statement))


@pytest.mark.parametrize("job,statement", CASES, ids=[c[0].__name__ for c in CASES])
def test_odd_tables(spark, odd, duck_odd, job, statement):
    assert_same_rows(job(spark, odd), duck_odd.sql(statement))


def table(spark, name, columns, rows):
    """A raw table with the given columns; all others are null."""
    df = spark.createDataFrame(rows, ", ".join(f"{c} string" for c in columns))
    return df.select(*[(F.col(f.name) if f.name in columns else F.lit(None)).cast(f.dataType).alias(f.name) for f in SCHEMAS[name].fields])


def customers_of(spark, rows):
    return table(spark, CUSTOMERS, ["customer_id", "customer_unique_id", "customer_zip_code_prefix"], rows)


def orders_of(spark, rows):
    columns = ["order_id", "customer_id", "order_status", "order_purchase_timestamp", "order_delivered_customer_date", "order_estimated_delivery_date"]
    return table(spark, "shop_orders", columns, [(*r, *[None] * (6 - len(r))) for r in rows])


def test_returning_to_an_old_zip_starts_a_new_period(spark):
    day = "2018-01-01 {}:00:00"
    c = customers_of(spark, [("c1", "u", "01"), ("c2", "u", "01"), ("c3", "u", "02"), ("c4", "u", "01"), ("c5", "u", None), ("c6", None, "01"), ("c7", "v", "09")])
    o = orders_of(spark, [("o2", "c2", "canceled", day.format("08")), ("o1", "c1", None, day.format("08")), ("o3", "c3", "created", day.format("10")),
                          ("o4", "c4", "created", "2018-02-01 00:00:00"), ("o5", "c5", "created", "2018-02-01 00:00:01"), ("o6", "c6", "created", day.format("08")),
                          ("o7", "c7", "created", "never"), ("o8", "cx", "created", day.format("08"))])
    at = [dt.datetime(2018, 1, 1, 8), dt.datetime(2018, 1, 1, 10), dt.datetime(2018, 2, 1), dt.datetime(2018, 2, 1, 0, 0, 1)]
    got = sorted((tuple(r) for r in addresses.address_history(c, o).collect()), key=lambda r: r[1])
    assert got == [("u", 1, "01", at[0], at[1], 2), ("u", 2, "02", at[1], at[2], 1), ("u", 3, "01", at[2], at[3], 1), ("u", 4, None, at[3], None, 1)]


def test_repurchase_of_people_who_left_early(spark):
    """Five on-time buyers: two return after 2 and 10 days, one had 5 days to return, two had 10."""
    people = [("a", "01", "03"), ("b", "01", "11"), ("c", "06", None), ("d", "01", None), ("e", "01", None)]
    c, o = [("l", None, "z")], [("l", "l", "shipped", "2018-01-11 00:00:00")]  # the last order has no person
    for who, first, second in people:
        for n, day in ((1, first), (2, second)):
            if day:
                c.append((f"{who}{n}", who, "z"))
                o.append((f"{who}{n}", f"{who}{n}", "delivered", f"2018-01-{day} 12:00:00", "2018-01-20 09:00:00", "2018-01-20 00:00:00"))
    got = [tuple(r) for r in repurchase.repurchase_curve(customers_of(spark, c), orders_of(spark, o)).collect()]
    assert got == [("on_time", 2, 5, 1, pytest.approx(1 / 5)), ("on_time", 10, 3, 1, pytest.approx(1 - 4 / 5 * 2 / 3))]


def test_everyone_returns_on_the_same_day(spark):
    c = customers_of(spark, [("a", "u", "z"), ("b", "u", "z")])
    o = orders_of(spark, [("a", "a", "shipped", "2018-01-01 01:00:00"), ("b", "b", "shipped", "2018-01-01 02:00:00")])
    assert [tuple(r) for r in repurchase.repurchase_curve(c, o).collect()] == [("other", 0, 1, 1, 1.0)]


def test_repair_is_idempotent_and_keeps_other_columns(spark):
    columns = ["customer_id", "customer_unique_id", "customer_zip_code_prefix", "customer_city", "customer_state"]
    c = table(spark, CUSTOMERS, columns, [("1", "p", "01", "São  Paulo", "sp "), ("2", "p", "01", "SAO PAULO", "SP"), ("3", None, "01", "São Paulo ", "??"), ("4", "q", "77", "São Paulo", None), ("5", "q", "01", None, "SP")])
    s = table(spark, SELLERS, ["seller_id", "seller_zip_code_prefix", "seller_city", "seller_state"], [("s", "01", "SAO PAULO", "SP")])
    g = table(spark, "shop_geolocation", ["geolocation_zip_code_prefix", "geolocation_lat", "geolocation_state"], [("01", "1", "sp"), ("01", "1", "sp"), ("01", "2", "RJ"), ("01", "3", "SP"), ("01", "4", "x")])
    repair = lambda c, s: addresses.repaired_addresses({CUSTOMERS: (c, "customer"), SELLERS: (s, "seller")}, g)
    once = repair(c, s)
    got = sorted(tuple(r) for r in once[CUSTOMERS].collect())
    assert got == [("1", "p", "01", "SAO PAULO", "SP"), ("2", "p", "01", "SAO PAULO", "SP"), ("3", None, "01", "SAO PAULO", "SP"), ("4", "q", "77", "São Paulo", None), ("5", "q", "01", None, "SP")]
    assert once[CUSTOMERS].columns == c.columns and once[SELLERS].columns == s.columns
    twice = repair(once[CUSTOMERS], once[SELLERS])
    assert sorted(tuple(r) for r in twice[CUSTOMERS].collect()) == got


def test_words_count_once_per_review(spark):
    made = [(5, "Não", "não nao"), (1, None, "NÃO, não! 3x ça"), (2, "ab", "cd"), (4, None, "123 ?"), (3, None, None)]
    r = spark.createDataFrame(made, "review_score int, review_comment_title string, review_comment_message string")
    got = {x.word: tuple(x)[1:] for x in reviews.complaint_words(r).collect()}
    assert got == {"não": (1, 1, 50.0, 100.0), "nao": (0, 1, 0.0, 100.0), "x": (1, 0, 50.0, 0.0), "ça": (1, 0, 50.0, 0.0), "ab": (1, 0, 50.0, 0.0), "cd": (1, 0, 50.0, 0.0)}


def test_distance_bands_hold_every_line(spark):
    points = spark.createDataFrame([("00", 0.0, 0.0), ("90", 0.0, 90.0)], "zip_code_prefix string, lat double, lng double")
    c = customers_of(spark, [("c1", "u", "90"), ("c2", "u", "00"), ("c3", "u", "55")])
    s = table(spark, SELLERS, ["seller_id", "seller_zip_code_prefix"], [("s", "00")])
    o = table(spark, "shop_orders", ["order_id", "customer_id", "order_status", "order_delivered_carrier_date", "order_delivered_customer_date"],
              [("o1", "c1", "delivered", "2018-01-01 00:00:00", "2018-01-03 12:00:00"), ("o2", "c2", "shipped", "2018-01-01 00:00:00", "2018-01-02 00:00:00"), ("o3", "c3", "delivered", "2018-01-02 00:00:00", "2018-01-01 00:00:00")])
    i = table(spark, "shop_order_items", ["order_id", "seller_id", "freight_value"], [("o1", "s", "1.00"), ("o1", "s", "2.01"), ("o2", "s", "5.00"), ("o3", "s", "7.00"), ("none", "s", "8.00"), ("o1", "none", "9.00")])
    quarter = 250 * math.floor(6371 * math.pi / 2 / 250)
    got = [tuple(r) for r in geo.shipping_distance(i, o, c, s, points).collect()]
    assert got == [(None, 3, 8.0, 0.75), (0, 1, 5.0, None), (quarter, 2, 1.51, 2.5)]


def test_every_line_has_a_band(spark, sf01):
    assert jobs.shipping_distance(spark, sf01).agg(F.sum("lines")).first()[0] == read_table(spark, sf01, "shop_order_items").count()


def test_medians_of_a_hot_key_are_shared(spark):
    """One key has nearly all values; no task orders even half of them."""
    df = spark.range(4001).selectExpr("if(id % 100 = 0, 'rare', 'hot') as k", "pmod(xxhash64(id), 100000) / 1000000D as v")
    tasks = quantiles.placed_in_cells(df, "k", ["v"]).where("k = 'hot'").repartition(8, "k", "column", "cell").groupBy(F.spark_partition_id()).count()
    assert max(r["count"] for r in tasks.collect()) < 2000
    want = {r.k: r.v for r in df.groupBy("k").agg(F.median("v").alias("v")).collect()}
    assert {r.k: pytest.approx(r.v) for r in quantiles.group_medians(df, "k", ["v"]).collect()} == want


def test_versions_replace_each_other(spark):
    """Readers find the last complete version, also while the next is written or after it failed."""
    place, seen = job_place(spark, "versions", "/made/up/for/this/test"), []

    def write(n):
        def to(folder):
            seen.append((current_version(spark, place), folder))
            spark.range(n).write.mode("overwrite").parquet(f"{folder}/t")
            if n == 3:
                raise RuntimeError("stopped half-way")
            return spark.read.parquet(f"{folder}/t")

        return to

    assert current_version(spark, place) is None
    for n in (1, 2, 4, 5):
        assert replace_version(spark, place, write(n)).count() == n
        assert spark.read.parquet(f"{current_version(spark, place)}/t").count() == n
        with pytest.raises(RuntimeError):
            replace_version(spark, place, write(3))
        assert spark.read.parquet(f"{current_version(spark, place)}/t").count() == n
    assert len({folder for _, folder in seen}) == 2 and all(now != folder for now, folder in seen)


def test_two_exports_leave_one_current_set(spark, sf01):
    place = job_place(spark, "export_tables", sf01)
    jobs.export_tables(spark, sf01).collect()
    first = current_version(spark, place)
    counts = jobs.export_tables(spark, sf01).collect()
    second = current_version(spark, place)
    assert first != second and {r.table_name: r.row_count for r in counts}[CUSTOMERS] == spark.read.parquet(f"{second}/{CUSTOMERS}").count()
    jobs.export_tables(spark, sf01)
    assert current_version(spark, place) == first


def test_factors_of_the_first_order(spark):
    """Two people had a year to return; the one who took 366 days doesn't count as returned."""
    c = customers_of(spark, [("a1", "a", "z"), ("a2", "a", "z"), ("b1", "b", "z"), ("b2", "b", "z"), ("d1", "d", "z")])
    o = orders_of(spark, [("a1", "a1", "created", "2017-01-01 09:00:00"), ("a2", "a2", "created", "2018-01-01 10:00:00"),
                          ("b1", "b1", "created", "2017-01-01 09:00:00"), ("b2", "b2", "created", "2018-01-02 00:00:00"), ("d1", "d1", "created", "2017-01-03 00:00:00")])
    i = table(spark, "shop_order_items", ["order_id", "order_item_id", "product_id", "price"],
              [("a1", "1", "cheap", "1.00"), ("a1", "3", "toy", "9.00"), ("a1", "2", "book", "9.00"), ("b1", "1", "gone", "5.00")])
    p = table(spark, "shop_order_payments", ["order_id", "payment_sequential", "payment_type", "payment_value"],
              [("a1", "1", "card", "6.00"), ("a1", "2", "voucher", "5.00"), ("a1", "3", "voucher", "5.00"), ("b1", "1", "voucher", "1.00"), ("b1", "2", "boleto", "1.00")])
    r = table(spark, "shop_order_reviews", ["review_id", "order_id", "review_score"], [("r1", "a1", "5"), ("r2", "a1", "2")])
    products = table(spark, "shop_products", ["product_id", "product_category_name"], [("toy", "toys"), ("book", None), ("cheap", "toys")])
    names = table(spark, "shop_category_names", ["product_category_name", "product_category_name_english"], [])
    got = sorted(tuple(x) for x in repurchase.return_factors(c, o, i, p, r, products, names).collect())
    both = [("category", "none", 1, 0, 0.0), ("category", "unknown", 1, 1, 100.0), ("delivery", "other", 2, 1, 50.0), ("payment_type", "boleto", 1, 0, 0.0)]
    assert got == [*both, ("payment_type", "voucher", 1, 1, 100.0), ("review_score", "2", 1, 1, 100.0), ("review_score", "none", 1, 0, 0.0)]
