"""Payments per line, revenue classes, open orders per day and erasure. All rows made here are made up."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from marketlens import jobs
from marketlens.functions import keys
from marketlens.operators import facts, planning
from marketlens.plans import erasure
from marketlens.sources.store import read_stored_tables
from marketlens.sources.tables import load_tables, read_table
from tests.compare import assert_same_rows, normalize
from tests.test_people import customers_of, orders_of, table

CASES = [
    (jobs.payment_allocation, facts.PAYMENT_ALLOCATION_SQL),
    (jobs.product_revenue_classes, planning.PRODUCT_REVENUE_CLASSES_SQL),
    (jobs.open_orders_by_day, planning.OPEN_ORDERS_BY_DAY_SQL),
    (jobs.inactive_people_erasure, erasure.INACTIVE_PEOPLE_ERASURE_SQL),
]


@pytest.mark.parametrize("job,statement", CASES, ids=[c[0].__name__ for c in CASES])
def test_odd_tables(spark, odd, duck_odd, job, statement):
    assert_same_rows(job(spark, odd), duck_odd.sql(statement))


def test_cents_left_over_go_round(spark):
    p = table(spark, "shop_order_payments", ["order_id", "payment_sequential", "payment_type", "payment_value"],
              [("equal", "1", "card", "10.00"), ("free", "1", "card", "0.03"), ("none", "1", "card", "5.55"), ("uneven", "1", "card", "1.00"), ("uneven", "2", "boleto", "0.00")])
    i = table(spark, "shop_order_items", ["order_id", "order_item_id", "seller_id", "price", "freight_value"],
              [("equal", n, "s", "1.00", "0.00") for n in "123"] + [("free", n, "s", "0.00", "0.00") for n in "12"] + [("uneven", "1", "a", "1.00", "1.00"), ("uneven", "2", "b", "0.50", "0.50")])
    got = {(r.order_id, r.payment_sequential, r.order_item_id): r.amount for r in facts.payment_allocation(p, i).collect()}
    assert got == {
        ("equal", 1, 1): 3.34, ("equal", 1, 2): 3.33, ("equal", 1, 3): 3.33, ("free", 1, 1): 0.02, ("free", 1, 2): 0.01,
        ("none", 1, None): 5.55, ("uneven", 1, 1): 0.67, ("uneven", 1, 2): 0.33, ("uneven", 2, 1): 0.0, ("uneven", 2, 2): 0.0,
    }


def test_a_product_that_crosses_a_limit_keeps_the_better_class(spark):
    o = orders_of(spark, [("o", "c")])
    sold = [("a", "79.00"), ("b", "10.00"), ("c", "6.00"), ("d", "5.00"), ("e", "0.00")]
    i = table(spark, "shop_order_items", ["order_id", "product_id", "price"], [("o", *x) for x in sold] + [("unknown", "z", "900.00")])
    got = sorted(tuple(r)[2:] + (r.product_id,) for r in planning.product_revenue_classes(i, o).collect())
    assert got == [(1, 79.0, "A", "a"), (2, 89.0, "A", "b"), (3, 95.0, "B", "c"), (4, 100.0, "C", "d"), (5, 100.0, "C", "e")]


def test_an_order_moves_through_the_stages(spark):
    columns = ["order_id", "order_status", "order_purchase_timestamp", "order_approved_at", "order_delivered_carrier_date", "order_delivered_customer_date", "order_estimated_delivery_date"]
    at = lambda d: d and f"2018-01-{d} 10:00:00"
    made = [("1", "delivered", "01", "02", "03", "05", "03"), ("2", "created", "05", None, None, None, "20"), ("3", "delivered", "01", "01", "01", None, "02"), ("4", "shipped", "01", None, "04", None, None)]
    got = [tuple(r) for r in planning.open_orders_by_day(table(spark, "shop_orders", columns, [(a, b, *map(at, d)) for a, b, *d in made])).orderBy("day").collect()]
    assert got == [(dt.date(2018, 1, n + 1), *x) for n, x in enumerate([(2, 0, 0, 0), (1, 1, 0, 0), (1, 0, 1, 0), (0, 0, 2, 1), (1, 0, 1, 0)])]


def test_erasing_twice_erases_nothing_more(spark, sf01, tmp_path):
    first, second = f"{tmp_path}/first", f"{tmp_path}/second"
    tables = load_tables(spark, sf01, names=erasure.PERSONAL_TABLES)
    once = erasure.erase_inactive_people(tables, first, "2018-01-01 00:00:00").collect()
    again = erasure.erase_inactive_people(read_stored_tables(spark, first, erasure.PERSONAL_TABLES), second, "2018-01-01 00:00:00").collect()
    assert min(r.rows_erased for r in once) > 0
    assert normalize(again) == normalize([(r.table_name, r.rows_kept, 0) for r in once])


def test_tables_are_not_shuffled_to_erase_few_people(spark, sf01, tmp_path, monkeypatch):
    plans, write = {}, erasure.write_tables

    def planned(frames, target):
        plans.update({n: df._jdf.queryExecution().executedPlan().toString() for n, df in frames.items()})
        write(frames, target)

    monkeypatch.setattr(erasure, "write_tables", planned)
    tables = load_tables(spark, sf01, names=erasure.PERSONAL_TABLES)
    few = erasure.erase_inactive_people(tables, f"{tmp_path}/few", "2018-01-01 00:00:00").collect()
    # What stands before the kept ids is the way of the table's own rows.
    assert [n for n, plan in plans.items() if "hashpartitioning" in plan.split("InMemoryTableScan")[0]] == []
    monkeypatch.setattr(keys, "BROADCAST_KEYS", 0)
    many = erasure.erase_inactive_people(tables, f"{tmp_path}/many", "2018-01-01 00:00:00").collect()
    assert normalize(few) == normalize(many)


def test_one_unreadable_order_keeps_its_person(spark):
    c = customers_of(spark, [("c1", "u", "z"), ("c2", "u", "z"), ("c3", "v", "z"), ("c4", "w", "z"), ("c5", None, "z")])
    o = orders_of(spark, [("o1", "c1", "delivered", "2016-01-01 00:00:00"), ("o2", "c2", "delivered", "x"), ("o3", "c3", None, "2016-12-31 23:59:59"), ("o5", "c5", None, "2016-01-01 00:00:00")])
    assert [r.customer_id for r in erasure.inactive_records(c, o, "2017-01-01 00:00:00").collect()] == ["c3"]


@pytest.mark.parametrize("sample", ["sf0.001", "sf0.01", "sf0.1"])
def test_forecasts_beat_the_week_before(spark, sf01, sample):
    folder = sf01.replace("sf0.01", sample)
    c, o = (read_table(spark, folder, name) for name in ("shop_customers", "shop_orders"))
    known = {(r.customer_state, r.week_start): r.orders for r in planning.weekly_orders(c, o, dt.date(2017, 12, 25), 36).collect()}
    forecasts = jobs.demand_forecast(spark, folder).collect()
    assert len({(r.customer_state, r.week_start) for r in forecasts}) == len(forecasts) == 27 * 35
    assert min(r.predicted_orders for r in forecasts) >= 0
    missed = sum((r.predicted_orders - known[r.customer_state, r.week_start]) ** 2 for r in forecasts)
    repeated = sum((known[r.customer_state, r.week_start - dt.timedelta(7)] - known[r.customer_state, r.week_start]) ** 2 for r in forecasts)
    assert missed**0.5 <= 0.9 * repeated**0.5


def test_later_orders_do_not_change_a_forecast(spark, odd):
    c, o = (read_table(spark, odd, name) for name in ("shop_customers", "shop_orders"))
    week = dt.date(2018, 5, 7)
    until = lambda orders: {tuple(r) for r in planning.demand_forecast(c, orders).where(F.col("week_start") <= F.lit(week)).collect()}
    assert until(o) == until(o.where(F.col("order_purchase_timestamp") < str(week)))


def test_weeks_start_on_monday_at_midnight(spark):
    c = table(spark, "shop_customers", ["customer_id", "customer_state"], [("a", "SP"), ("b", "sp"), ("d", None)])
    at = ["2018-01-07 23:59:59", "2018-01-08 00:00:00", "2018-01-14 23:59:59", "2018-01-15 00:00:00", "2018-01-10"]
    o = orders_of(spark, [(f"{who}{n}", who, None, t) for who in "abdx" for n, t in enumerate(at)])
    got = {tuple(r) for r in planning.weekly_orders(c, o, dt.date(2018, 1, 1), 2).where("orders > 0").collect()}
    assert got == {("São Paulo", dt.date(2018, 1, 1), 1), ("São Paulo", dt.date(2018, 1, 8), 2)}
