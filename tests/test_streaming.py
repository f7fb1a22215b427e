"""Streaming jobs: multi-batch runs, restarts from the checkpoint and replayed batches give the
same results as the batch queries."""

import glob
import os
import shutil
import tempfile

import pytest
from pyspark.sql import functions as F

from marketlens import jobs
from marketlens.sources.tables import ORDERS, REVIEWS, SCHEMAS, read_table
from marketlens.streaming import common
from marketlens.streaming import jobs as streams
from tests.compare import normalize


def _split(spark, data_dir, name, parts, where=None):
    """Write a table as ``parts`` files in stored order under a fresh folder."""
    folder = tempfile.mkdtemp(prefix="marketlens-stream-")
    df = read_table(spark, data_dir, name, ordered=True)
    n = df.count()
    ordered = df.withColumn("_pos", F.col("_row_order.row")).drop("_row_order")
    step = n // parts + 1
    for i in range(parts):
        chunk = ordered.where((F.col("_pos") >= i * step) & (F.col("_pos") < (i + 1) * step))
        chunk.orderBy("_pos").drop("_pos").coalesce(1).write.parquet(f"{folder}/staging/{i}")
    return folder


def _publish(spark, folder, i, name):
    """Move staged part ``i`` into the stream folder as one file."""
    import glob
    import os
    import shutil

    src = glob.glob(f"{folder}/staging/{i}/part-*.parquet")[0]
    os.makedirs(f"{folder}/in", exist_ok=True)
    dst = f"{folder}/in/{name}-{i:03d}.parquet"
    shutil.copy(src, dst)
    # Files are streamed in arrival order; give each a distinct arrival time.
    _publish.clock = getattr(_publish, "clock", 1_700_000_000) + 10
    os.utime(dst, (_publish.clock, _publish.clock))


def _stream(spark, folder, name):
    return common.table_stream(spark, f"{folder}/in", name, pattern="*.parquet", max_files_per_trigger=1)


def test_order_ingest_restart_and_upsert(spark, sf01):
    folder = _split(spark, sf01, ORDERS, 4)
    target, ck = f"{folder}/out", f"{folder}/ck"
    for i in (0, 1):
        _publish(spark, folder, i, ORDERS)
    streams.ingest_orders(_stream(spark, folder, ORDERS), target, ck)
    for i in (2, 3):
        _publish(spark, folder, i, ORDERS)
    # A later export repeats one order with a new status: the upsert must keep the later row.
    first = read_table(spark, sf01, ORDERS).where(
        F.col("order_purchase_timestamp").rlike("^2017")
    ).limit(1)
    order_id = first.first().order_id
    first.withColumn("order_status", F.lit("canceled")).coalesce(1).write.parquet(f"{folder}/late")
    import glob
    import shutil

    late = f"{folder}/in/{ORDERS}-999.parquet"
    shutil.copy(glob.glob(f"{folder}/late/part-*.parquet")[0], late)
    import os

    _publish.clock += 10
    os.utime(late, (_publish.clock, _publish.clock))
    streams.ingest_orders(_stream(spark, folder, ORDERS), target, ck)
    got = streams.current_orders(spark, target)
    whole = jobs.stream_order_ingest(spark, sf01)
    assert got.count() == whole.count()
    assert got.where(F.col("order_id") == order_id).first().order_status == "canceled"
    quarantine = streams.quarantined_orders(spark, target)
    bad = read_table(spark, sf01, ORDERS).where(
        ~F.coalesce(F.col("order_purchase_timestamp").rlike(r"^\d{4}-\d\d-\d\d \d\d:\d\d:\d\d$"), F.lit(False))
    )
    assert quarantine.count() == bad.count()


def test_review_keep_first_across_batches_and_restart(spark, odd):
    folder = _split(spark, odd, REVIEWS, 5)
    target, ck = f"{folder}/out", f"{folder}/ck"
    for i in (0, 1, 2):
        _publish(spark, folder, i, REVIEWS)
    streams.keep_first_reviews(_stream(spark, folder, REVIEWS), target, ck)
    for i in (3, 4):
        _publish(spark, folder, i, REVIEWS)
    streams.keep_first_reviews(_stream(spark, folder, REVIEWS), target, ck)
    got = streams.kept_reviews(spark, target)
    want = jobs.keep_first_review(spark, odd)
    assert normalize(got.collect()) == normalize(want.collect())


def test_first_review_wins_when_files_arrive_in_another_order(spark, odd):
    folder = _split(spark, odd, REVIEWS, 3)
    for i in (2, 0, 1):
        _publish(spark, folder, i, REVIEWS)
    streams.keep_first_reviews(_stream(spark, folder, REVIEWS), f"{folder}/out", f"{folder}/ck")
    want = jobs.keep_first_review(spark, odd)
    assert normalize(streams.kept_reviews(spark, f"{folder}/out").collect()) == normalize(want.collect())


def test_replayed_batch_is_not_applied_twice(spark, sf01):
    folder = _split(spark, sf01, REVIEWS, 2)
    target = f"{folder}/out"
    batch = read_table(spark, sf01, REVIEWS, ordered=True)
    # Drive the handler directly with the same batch twice, as a retry after a failure would.
    for _ in range(2):
        streams.store_first_reviews(batch, 0, target)
    assert streams.kept_reviews(spark, target).count() == jobs.keep_first_review(spark, sf01).count()


def test_new_customers_late_first_purchase(spark, sf01):
    folder = _split(spark, sf01, ORDERS, 3)
    target, ck = f"{folder}/out", f"{folder}/ck"
    customers = read_table(spark, sf01, "shop_customers")
    # Publish the parts newest first, so many first purchases arrive after later ones.
    for i in (2, 1, 0):
        _publish(spark, folder, i, ORDERS)
        streams.new_customers_stream(_stream(spark, folder, ORDERS), customers, target, ck)
    got = streams.new_customers_result(spark, target)
    want = jobs.monthly_new_customers(spark, sf01)
    assert normalize(got.select("year", "month", "new_customers").collect()) == normalize(want.collect())


def test_new_customers_replayed_batch_and_odd_rows(spark):
    """Made-up orders: people without an id, repeated orders, bad times and buyers without a record."""
    folder = tempfile.mkdtemp(prefix="marketlens-stream-")
    customers = spark.createDataFrame([("c1", "p1"), ("c2", "p1"), ("c3", None), ("c4", None), ("c5", "p2")], "customer_id string, customer_unique_id string")
    batches = [
        [("c1", "2018-03-01 00:00:00"), ("c1", "2018-03-01 00:00:00"), ("c3", "2018-05-01 00:00:00"), ("c5", "soon"), ("c9", "2018-01-01 00:00:00")],
        [("c2", "2018-01-31 23:59:59"), ("c4", "2018-06-01 00:00:00"), ("c5", "2018-03-09 10:00:00")],
        [("c1", "2018-02-01 00:00:00"), ("c5", None)],
    ]
    wanted = [{(2018, 3): 1, (2018, 5): 1}, {(2018, 1): 1, (2018, 3): 1, (2018, 5): 1}, {(2018, 1): 1, (2018, 3): 1, (2018, 5): 1}]
    for i, (rows, counts) in enumerate(zip(batches, wanted, strict=True)):
        orders = spark.createDataFrame(rows, "customer_id string, order_purchase_timestamp string")
        orders.select(*[F.col(c) if c in orders.columns else F.lit(None).cast("string").alias(c) for c in SCHEMAS[ORDERS].names]).coalesce(1).write.parquet(f"{folder}/staging/{i}")
        _publish(spark, folder, i, ORDERS)
        for _ in range(2):  # the second time, the batch is replayed as after a stop before its commit
            streams.new_customers_stream(_stream(spark, folder, ORDERS), customers, f"{folder}/out", f"{folder}/ck")
            got = streams.new_customers_result(spark, f"{folder}/out").collect()
            assert {(r.year, r.month): r.new_customers for r in got} == counts
            for commit in (f"{folder}/ck/commits/{i}", f"{folder}/ck/commits/.{i}.crc"):
                if os.path.exists(commit):
                    os.remove(commit)
        streams.new_customers_stream(_stream(spark, folder, ORDERS), customers, f"{folder}/out", f"{folder}/ck")
    # People are kept once, in the stored log.
    assert not os.path.exists(f"{folder}/ck/state")


def test_monthly_revenue_restart(spark, sf01):
    folder = _split(spark, sf01, ORDERS, 3)
    target, ck = f"{folder}/out", f"{folder}/ck"
    lines = streams.stored_line_totals(read_table(spark, sf01, "shop_order_items"), f"{folder}/lines")
    for i in range(3):
        _publish(spark, folder, i, ORDERS)
        streams.monthly_revenue_stream(_stream(spark, folder, ORDERS), lines, target, ck)
    got = streams.monthly_revenue_result(spark, target)
    want = jobs.revenue_trend(spark, sf01)
    assert normalize(got.collect()) == normalize(want.collect())


def test_table_as_a_folder_of_part_files(spark, odd):
    """Part files that arrived out of name order give the batch results, and a job called again
    with the same target goes on instead of starting over."""
    folder = _split(spark, odd, REVIEWS, 3)
    for i in (2, 0, 1):
        _publish(spark, folder, i, REVIEWS)
    table = f"{folder}/tables/{REVIEWS}.parquet"
    shutil.copytree(f"{folder}/in", table)
    kept = jobs.stream_review_keep_first(spark, f"{folder}/tables", f"{folder}/run")
    want = normalize(jobs.keep_first_review(spark, odd).collect())
    assert normalize(kept.collect()) == want
    again = jobs.stream_review_keep_first(spark, f"{folder}/tables", f"{folder}/run")
    assert normalize(again.collect()) == want


def test_upsert_is_the_same_in_one_batch_and_in_several(spark):
    """Made-up rows: the file that arrives last has the name that sorts first."""
    folder = tempfile.mkdtemp(prefix="marketlens-stream-")
    columns = [f"CAST(NULL AS STRING) AS {c}" for c in SCHEMAS[ORDERS].names if c not in ("order_id", "order_status", "order_purchase_timestamp")]
    os.makedirs(f"{folder}/in")
    for n, (name, status) in enumerate([("b", "shipped"), ("a", "delivered")]):
        row = spark.range(1).selectExpr("'o1' AS order_id", f"'{status}' AS order_status", "'2018-01-01 00:00:00' AS order_purchase_timestamp", *columns)
        row.select(*SCHEMAS[ORDERS].names).coalesce(1).write.parquet(f"{folder}/{name}")
        shutil.copy(glob.glob(f"{folder}/{name}/part-*.parquet")[0], f"{folder}/in/{name}.parquet")
        os.utime(f"{folder}/in/{name}.parquet", (1_700_000_000 + n * 60, 1_700_000_000 + n * 60))
    for files in (1, 10):
        stream = common.table_stream(spark, f"{folder}/in", ORDERS, pattern="*.parquet", max_files_per_trigger=files)
        streams.ingest_orders(stream, f"{folder}/out{files}", f"{folder}/ck{files}")
        assert [r.order_status for r in streams.current_orders(spark, f"{folder}/out{files}").collect()] == ["delivered"]
