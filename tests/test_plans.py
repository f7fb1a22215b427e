"""Storing jobs: exports and round trips, cleaning, state names, reports, validation, CSV."""

import os
import re
import tempfile

import pytest
from pyspark.sql import functions as F

from marketlens import jobs
from marketlens.functions import keys
from marketlens.plans import report, storage, validation
from marketlens.sources import csv
from marketlens.sources.csv import read_csv_table
from marketlens.sources.store import export_tables, read_stored
from marketlens.sources.tables import (
    CUSTOMERS,
    GEOLOCATION,
    ITEMS,
    ORDERS,
    PAYMENTS,
    REVIEWS,
    SCHEMAS,
    TABLE_NAMES,
    load_tables,
    read_table,
)
from tests.compare import assert_same_rows, normalize
from tests.test_people import table

CASES = [
    (jobs.clean_and_export, storage.CLEAN_AND_EXPORT_SQL),
    (jobs.export_tables, storage.EXPORT_TABLES_SQL),
    (jobs.state_names_update, storage.STATE_NAMES_UPDATE_SQL),
    (jobs.order_facts, report.ORDER_FACTS_SQL),
    (jobs.raw_table_validation, validation.RAW_TABLE_VALIDATION_SQL),
]
IDS = [c[0].__name__ for c in CASES]


@pytest.mark.parametrize("job,statement", CASES, ids=IDS)
def test_sample_tables(spark, sf01, duck_sf01, job, statement):
    assert_same_rows(job(spark, sf01), duck_sf01.sql(statement))


@pytest.mark.parametrize("job,statement", CASES, ids=IDS)
def test_odd_tables(spark, odd, duck_odd, job, statement):
    assert_same_rows(job(spark, odd), duck_odd.sql(statement))


def test_dashboard_panels_are_stored(spark, odd, duck_odd):
    stored = jobs.dashboard_refresh(spark, odd)
    assert stored.where("panel_name = 'acquisition_trend' and row_count > 0").count() == 1
    assert_same_rows(stored.where("panel_name <> 'acquisition_trend'"), duck_odd.sql(report.DASHBOARD_REFRESH_SQL))


def _scratch():
    return tempfile.mkdtemp(prefix="marketlens-plans-")


def test_export_round_trip_keeps_rows_and_text(spark, odd):
    tables = load_tables(spark, odd)
    target = _scratch()
    export_tables(tables, target).collect()
    for name in TABLE_NAMES:
        back = read_stored(spark, target, name)
        assert back.columns == tables[name].columns
        assert normalize(back.collect()) == normalize(tables[name].collect())


def test_export_rerun_replaces_in_full(spark, sf01):
    tables = load_tables(spark, sf01, names=(CUSTOMERS,))
    target = _scratch()
    export_tables({CUSTOMERS: tables[CUSTOMERS].limit(10)}, target).collect()
    counts = export_tables(tables, target).collect()
    assert counts[0].row_count == tables[CUSTOMERS].count()


def test_catalog_target(spark, sf01):
    spark.sql("CREATE DATABASE IF NOT EXISTS marketlens_test")
    tables = load_tables(spark, sf01, names=(GEOLOCATION,))
    got = export_tables(tables, "catalog:marketlens_test").collect()
    assert got[0].row_count == tables[GEOLOCATION].count()
    assert spark.table(f"marketlens_test.{GEOLOCATION}").count() == tables[GEOLOCATION].count()


def test_state_update_is_idempotent(spark, odd):
    first = _scratch()
    source = load_tables(spark, odd, names=(CUSTOMERS, GEOLOCATION))
    a = storage.state_names_update(spark, source, first).collect()
    again = {n: read_stored(spark, first, n) for n in (CUSTOMERS, GEOLOCATION)}
    b = storage.state_names_update(spark, again, _scratch()).collect()
    assert normalize(a) == normalize(b)
    names = {r.state for r in a}
    assert "São Paulo" in names and "SP" not in names and "sp" in names


def test_cleaning_drops_before_keeping_first(spark):
    # Made-up reviews: r2's first stored row has no score, so its second row must survive.
    rows = [
        ("r1", "o1", 5), ("r1", "o2", 1), ("r2", "o2", None), ("r2", "o4", 4),
        ("r3", None, 2), ("r4", "o5", 5), ("r5", "o6", 1),
    ]
    path = _scratch() + "/reviews"
    spark.createDataFrame(rows, "review_id string, order_id string, review_score int").select(
        "*",
        F.lit(None).cast("string").alias("review_comment_title"),
        F.lit(None).cast("string").alias("review_comment_message"),
        F.lit(None).cast("string").alias("review_creation_date"),
        F.lit(None).cast("string").alias("review_answer_timestamp"),
    ).coalesce(1).write.parquet(path)
    from marketlens.operators.cleaning import clean_reviews
    from marketlens.sources.tables import SCHEMAS, read_table, with_stored_order

    kept = clean_reviews(with_stored_order(spark.read.parquet(path)))
    got = sorted((r.review_id, r.order_id, r.review_score, r.review_comment_title, r.review_creation_date)
                 for r in kept.collect())
    assert got == [
        ("r1", "o1", 5, "", "unknown"),
        ("r2", "o4", 4, "", "unknown"),
        ("r4", "o5", 5, "", "unknown"),
        ("r5", "o6", 1, "", "unknown"),
    ]


def test_validation_quarantines_failing_rows(spark, sf01):
    raw = load_tables(spark, sf01, ordered=(REVIEWS, GEOLOCATION))
    target = _scratch()
    validation.raw_table_validation(spark, raw, target).collect()
    q = spark.read.parquet(f"{target}/quarantine")
    geo_dupes = q.where("check_name = 'repeated_row'").count()
    assert geo_dupes == raw[GEOLOCATION].count() - raw[GEOLOCATION].drop("_row_order").distinct().count()
    assert set(q.columns) == {"table_name", "check_name", "row"}


def test_tables_are_not_shuffled_for_few_failing_keys(spark, sf01, tmp_path, monkeypatch):
    plans, write = {}, validation.write_table

    def planned(df, target, name):
        plans[name] = df._jdf.queryExecution().optimizedPlan().toString()
        write(df, target, name)

    monkeypatch.setattr(validation, "write_table", planned)
    raw = load_tables(spark, sf01, ordered=(REVIEWS, GEOLOCATION))
    validation.raw_table_validation(spark, raw, str(tmp_path)).collect()
    chosen = re.findall(r"Join LeftSemi, \(?(\w+)#.*strategy=broadcast", plans["quarantine"])
    assert set(chosen) == {"customer_id", "order_id", "review_id"}


@pytest.mark.parametrize("broadcast", [0, 1_000_000])
def test_every_row_of_a_failing_key_is_quarantined(spark, tmp_path, monkeypatch, broadcast):
    # Made-up rows: keys that are missing, unknown or there several times.
    monkeypatch.setattr(keys, "BROADCAST_KEYS", broadcast)
    made = {
        CUSTOMERS: (["customer_id"], [("c1",), ("c1",)]),
        ORDERS: (["order_id", "customer_id"], [("o1", "c1"), ("o1", "c1"), ("o2", None), ("o3", "x"), ("o4", "x")]),
        ITEMS: (["order_id", "order_item_id"], [("o1", "1"), ("o9", "1"), ("o9", "2"), (None, "1")]),
        PAYMENTS: (["order_id"], [("o4",), ("o8",)]),
        REVIEWS: (["review_id", "order_id"], [(None, "o1"), ("r1", "o1"), ("r2", "o1"), (None, "o2"), ("r2", "o2"), ("r2", "o3")]),
        GEOLOCATION: (["geolocation_zip_code_prefix"], [("1",)]),
    }
    raw = {name: table(spark, name, *rows) for name, rows in made.items()}
    for name in (REVIEWS, GEOLOCATION):
        raw[name] = raw[name].coalesce(1).withColumn("_row_order", F.struct(F.lit("f").alias("file"), F.monotonically_increasing_id().alias("row")))
    found = {(r.table_name, r.check_name): r.failing_rows for r in validation.raw_table_validation(spark, raw, str(tmp_path)).collect()}
    assert found[ORDERS, "unknown_customer"] == 3
    assert found[ITEMS, "unknown_order"] == 3
    assert found[PAYMENTS, "unknown_order"] == 1
    repeated = spark.read.parquet(f"{tmp_path}/quarantine").where("check_name = 'repeated_id'").selectExpr("get_json_object(row, '$.review_id') AS id", "get_json_object(row, '$.order_id') AS o")
    assert {tuple(r) for r in repeated.collect()} == {(None, "o2"), ("r2", "o2"), ("r2", "o3")}


def _write(path, text, encoding="utf-8"):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding=encoding, newline="") as f:
        f.write(text)


def test_csv_reads_quoting_tokens_and_header_order(spark):
    root = _scratch()
    # Made-up review export: a BOM, a quoted field with a CRLF, a comma, a doubled quote and
    # accents, missing-value tokens, and a second file with other column order plus an extra.
    header = "review_id,order_id,review_score,review_comment_title,review_comment_message,review_creation_date,review_answer_timestamp"
    _write(
        f"{root}/reviews/a.csv",
        "﻿" + header + "\n"
        + 'r1,o1,5,"ótimo, ""mesmo""","linha 1\r\nlinha 2",2018-01-01 00:00:00,NA\n'
        + "r2,o2,,#N/A,null,,n/a\n",
    )
    _write(
        f"{root}/reviews/b.csv",
        "extra,review_answer_timestamp,review_id,order_id,review_score,review_comment_title,review_comment_message,review_creation_date\n"
        + "x,2018-01-02 10:00:00,r3,o3,4,<NA>,ok,2018-01-02 00:00:00\n",
    )
    df = read_csv_table(spark, f"{root}/reviews", SCHEMAS[REVIEWS])
    rows = {r.review_id: r for r in df.collect()}
    assert set(rows) == {"r1", "r2", "r3"}
    assert rows["r1"].review_comment_title == 'ótimo, "mesmo"'
    assert rows["r1"].review_comment_message == "linha 1\r\nlinha 2"
    assert rows["r1"].review_answer_timestamp is None
    assert rows["r2"].review_score is None and rows["r2"].review_comment_title is None
    assert rows["r2"].review_comment_message is None and rows["r2"].review_creation_date is None
    assert rows["r3"].review_score == 4 and rows["r3"].review_answer_timestamp == "2018-01-02 10:00:00"
    assert rows["r3"].extra == "x" and rows["r1"].extra is None
    assert df.columns[:7] == [f.name for f in SCHEMAS[REVIEWS].fields]


def test_csv_keeps_leading_zeros(spark):
    root = _scratch()
    _write(f"{root}/c/a.csv", "customer_zip_code_prefix,customer_id\n01037,c1\n")
    df = read_csv_table(spark, f"{root}/c", SCHEMAS[CUSTOMERS])
    r = df.first()
    assert r.customer_zip_code_prefix == "01037" and r.customer_id == "c1" and r.customer_state is None


@pytest.mark.parametrize("name", ["shop_order_reviews", "shop_customers"])
def test_csv_keeps_text_exactly(spark, odd, name):
    """Only the empty text and the missing-value tokens change on the way through CSV."""
    path = tempfile.mkdtemp(prefix="marketlens-csv-")
    table = read_table(spark, odd, name)
    csv.write_csv_table(table, path)
    missing = ["", *csv.NA_TOKENS]
    want = table.select(
        *[F.when(~F.col(c).isin(missing), F.col(c)).alias(c) if t == "string" else F.col(c) for c, t in table.dtypes]
    )
    got = csv.read_csv_table(spark, path, SCHEMAS[name])
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


@pytest.mark.parametrize(
    "job",
    [
        jobs.satisfaction_score, jobs.nps_ten_point, jobs.nps_five_point, jobs.review_score_stats, jobs.review_score_mix,
        jobs.executive_kpis, jobs.seller_performance, jobs.review_response_time,
    ],
    ids=lambda job: job.__name__,
)
def test_review_metrics_read_no_texts(spark, sf01, job):
    plan = job(spark, sf01)._jdf.queryExecution().executedPlan().toString()
    assert "review_score" in plan and "review_comment" not in plan
