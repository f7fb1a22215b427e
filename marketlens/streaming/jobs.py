"""Streaming jobs: order upserts with quarantine, first-review-wins cleaning, and running
monthly revenue, new-customer and delivery aggregates.

No row is dropped for lateness. Months and states are counted by built-in streaming aggregations
without a watermark; what is known of single orders, reviews and people is in stored logs, one part
per batch, and not in streaming state. Nothing runs per key in Python.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Column
from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from marketlens.functions.numbers import pct
from marketlens.functions.states import expand_states
from marketlens.functions.times import parse_time
from marketlens.operators.cleaning import keep_first, keep_first_review
from marketlens.operators.dashboards import delivery_punctuality
from marketlens.operators.facts import order_line_totals
from marketlens.sources.tables import ROW_ORDER, SCHEMAS
from marketlens.streaming.common import (
    ARRIVAL,
    BATCH,
    latest_version,
    read_log,
    run_until_caught_up,
    write_batch,
)

ORDER_STATE = StructType(
    [
        StructField("order_id", StringType()),
        StructField("customer_id", StringType()),
        StructField("order_status", StringType()),
        StructField("purchased_at", TimestampNTZType()),
        StructField("delivered_at", TimestampNTZType()),
    ]
)


def ingest_orders(orders_stream: DataFrame, target: str, checkpoint: str) -> None:
    """Upsert valid order rows by ``order_id`` (a later row, by its file's arrival and then by stored
    order, replaces an earlier one, whether or not they share a batch) and append
    rows without an id or a valid purchase time to the quarantine with reason
    'bad_purchase_time'. Each batch's last row per order is stored in ``target/orders_log``;
    :func:`current_orders` merges the log on read.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        purchased = parse_time("order_purchase_timestamp")
        valid = F.col("order_id").isNotNull() & purchased.isNotNull()
        rows = batch.select(
            "order_id",
            "customer_id",
            "order_status",
            purchased.alias("purchased_at"),
            parse_time("order_delivered_customer_date").alias("delivered_at"),
            F.struct(ARRIVAL, ROW_ORDER).alias("_order"),
            F.coalesce(valid, F.lit(False)).alias("_valid"),
        )
        last = rows.where("_valid").groupBy("order_id").agg(
            F.max_by(F.struct(*ORDER_STATE.names), F.col("_order")).alias("r")
        )
        write_batch(last.select("r.*"), f"{target}/orders_log", batch_id)
        bad = batch.where(~F.coalesce(valid, F.lit(False))).select(
            *SCHEMAS["shop_orders"].names, F.lit("bad_purchase_time").alias("reason")
        )
        write_batch(bad, f"{target}/quarantine", batch_id)
        batch.unpersist()

    run_until_caught_up(orders_stream, handle, checkpoint)


def current_orders(spark: SparkSession, target: str) -> DataFrame:
    """The upserted order table: the row of each order from its latest batch."""
    log = read_log(spark, f"{target}/orders_log", ORDER_STATE)
    return log.groupBy("order_id").agg(
        F.max_by(F.struct(*ORDER_STATE.names), F.col(BATCH)).alias("r")
    ).select("r.*")


def quarantined_orders(spark: SparkSession, target: str) -> DataFrame:
    schema = StructType(SCHEMAS["shop_orders"].fields + [StructField("reason", StringType())])
    return read_log(spark, f"{target}/quarantine", schema)


REVIEW_COLUMNS = SCHEMAS["shop_order_reviews"].names
_STORED_AT = "stored_at"  # a review's place in the table, kept in the log


def store_first_reviews(batch: DataFrame, batch_id: int, target: str) -> None:
    """Append the first complete row of each review id in ``batch`` that isn't stored yet.

    "First" is the stored order of the table. Where files arrive in another order, a batch may bring
    a row that comes before the stored one: it is appended too, and readers see it instead. Only the
    ids and places of stored rows are read for that. A repeated batch writes the same rows again.
    """
    log = f"{target}/reviews_log"
    firsts = keep_first_review(batch.select(*REVIEW_COLUMNS, ROW_ORDER, F.col(ROW_ORDER).alias(_STORED_AT)))
    stored = read_log(batch.sparkSession, log, firsts.schema).where(F.col(BATCH) < batch_id)
    earlier = stored.select(F.col("review_id").alias("_id"), F.col(_STORED_AT).alias("_at"))
    known = F.col("review_id").eqNullSafe(F.col("_id")) & (F.col("_at") <= F.col(_STORED_AT))
    write_batch(firsts.join(earlier, known, "left_anti"), log, batch_id)


def keep_first_reviews(reviews_stream: DataFrame, target: str, checkpoint: str) -> None:
    """Keep the first complete row of each review id, in batches of any size and order."""
    run_until_caught_up(reviews_stream, lambda batch, n: store_first_reviews(batch, n, target), checkpoint)


def kept_reviews(spark: SparkSession, target: str) -> DataFrame:
    """One row per review id: its first complete row."""
    place = StructType([StructField("file", StringType()), StructField("row", LongType())])
    schema = StructType([*SCHEMAS["shop_order_reviews"].fields, StructField(_STORED_AT, place)])
    log = read_log(spark, f"{target}/reviews_log", schema)
    return keep_first(log.select(*REVIEW_COLUMNS, _STORED_AT), ["review_id"], _STORED_AT).select(*REVIEW_COLUMNS)


MONTHLY_REVENUE = StructType(
    [
        StructField("year", IntegerType()),
        StructField("month", IntegerType()),
        StructField("total_orders", LongType()),
        StructField("revenue", DoubleType()),
    ]
)
PUNCTUALITY = StructType(
    [
        StructField("customer_state", StringType()),
        StructField("on_time", LongType()),
        StructField("late", LongType()),
        StructField("on_time_pct", DoubleType()),
    ]
)


def _store_version(target: str):
    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, f"{target}/result_versions", batch_id)

    return handle


def monthly_revenue_stream(
    orders_stream: DataFrame, line_totals: DataFrame, target: str, checkpoint: str
) -> None:
    """Keep the latest version in ``target/result_versions`` (year, month, total_orders, revenue) up to date: dated orders of
    any status joined to their static per-order line totals, summed per purchase month.

    ``line_totals`` should be a stored table (one row per order), so each batch scans it
    instead of re-aggregating the lines.
    """
    dated = orders_stream.select(
        "order_id", parse_time("order_purchase_timestamp").alias("purchased_at")
    ).where(F.col("purchased_at").isNotNull())
    per_month = (
        dated.join(line_totals.select("order_id", "revenue"), "order_id")
        .groupBy(F.year("purchased_at").alias("year"), F.month("purchased_at").alias("month"))
        .agg(F.count(F.lit(1)).alias("total_orders"), F.sum("revenue").alias("revenue"))
        .select("year", "month", "total_orders", F.col("revenue").cast("double").alias("revenue"))
    )
    run_until_caught_up(per_month, _store_version(target), checkpoint, "complete")


NEW_CUSTOMERS = StructType(
    [
        StructField("year", IntegerType()),
        StructField("month", IntegerType()),
        StructField("new_customers", LongType()),
    ]
)
FIRSTS = StructType(
    [StructField("customer_unique_id", StringType()), StructField("first_purchase", TimestampNTZType())]
)


def _year_month(ts: str) -> Column:
    return (F.year(ts) * 100 + F.month(ts)).cast("long")


def _first_purchase_moves(batch: DataFrame, earlier: DataFrame | None) -> DataFrame:
    """How a batch changes the number of new people per month: ``ym, d``.

    Both tables have first purchases of people, those of the batch and, unless it is the first one,
    of all earlier batches. Someone new counts in the month of theirs; a purchase before all known
    ones moves its person to its month.
    """
    batch = batch.select("customer_unique_id", F.col("first_purchase").alias("new"))
    if earlier is None:
        return batch.select(_year_month("new").alias("ym"), F.lit(1).alias("d"))
    touched = batch.select(F.col("customer_unique_id").alias("_p"))
    previous = (
        earlier.join(touched, F.col("customer_unique_id").eqNullSafe(F.col("_p")), "left_semi")
        .groupBy(F.col("customer_unique_id").alias("_p"))
        .agg(F.min("first_purchase").alias("old"))
    )
    changed = batch.join(previous, F.col("customer_unique_id").eqNullSafe(F.col("_p")), "left").where(
        F.col("old").isNull() | (F.col("new") < F.col("old"))
    )
    moves = F.array(
        F.struct(_year_month("new").alias("ym"), F.lit(1).alias("d")),
        F.struct(_year_month("old").alias("ym"), F.lit(-1).alias("d")),
    )
    return changed.select(F.inline(moves)).where(F.col("ym").isNotNull())


def new_customers_stream(
    orders_stream: DataFrame, customers: DataFrame, target: str, checkpoint: str
) -> None:
    """Keep ``target/result_versions`` (year, month, new_customers) up to date.

    Each batch's earliest dated purchase per person is stored in ``target/firsts_log``, which is all
    that is kept of people: there is no streaming state. Those the batch brought are compared with the
    stored ones of earlier batches, and the month changes (+1 new month, -1 old month) are applied
    to the previous version of the small monthly table. Both are stored per batch id, so a
    replayed batch rewrites its own.
    """
    buyers = customers.select("customer_id", "customer_unique_id")
    purchases = (
        orders_stream.select(
            "customer_id", parse_time("order_purchase_timestamp").alias("purchased_at")
        )
        .where(F.col("purchased_at").isNotNull())
        .join(buyers, "customer_id")
    )
    history = f"{target}/firsts_log"
    versions = f"{target}/result_versions"

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        firsts = batch.groupBy("customer_unique_id").agg(F.min("purchased_at").alias("first_purchase"))
        write_batch(firsts, history, batch_id)
        # Read by its own path, a batch has a known size: a small one is broadcast, and the stored
        # history isn't shuffled for it.
        stored = spark.read.parquet(f"{history}/{BATCH}={batch_id}")
        earlier = read_log(spark, history, FIRSTS).where(F.col(BATCH) < batch_id) if batch_id > 0 else None
        counts = _first_purchase_moves(stored, earlier)
        if batch_id > 0:
            # Start from the last version committed before this batch (a replay ignores its own).
            older = read_log(spark, versions, NEW_CUSTOMERS).where(F.col(BATCH) < batch_id)
            last = older.agg(F.max(BATCH)).first()[0]
            base = older.where(F.col(BATCH) == F.lit(last)).select(
                (F.col("year") * 100 + F.col("month")).cast("long").alias("ym"),
                F.col("new_customers").alias("d"),
            )
            counts = base.unionByName(counts)
        current = (
            counts.groupBy("ym")
            .agg(F.sum("d").cast("long").alias("new_customers"))
            .where(F.col("new_customers") != 0)
            .select(
                F.floor(F.col("ym") / 100).cast("int").alias("year"),
                (F.col("ym") % 100).cast("int").alias("month"),
                "new_customers",
            )
        )
        write_batch(current, versions, batch_id)

    run_until_caught_up(purchases, handle, checkpoint)


def new_customers_result(spark: SparkSession, target: str) -> DataFrame:
    """The latest version of the monthly new-customer table."""
    return latest_version(spark, f"{target}/result_versions", NEW_CUSTOMERS)


def delivery_sla_stream(
    orders_stream: DataFrame, customers: DataFrame, target: str, checkpoint: str
) -> None:
    """Keep the latest version in ``target/result_versions`` (customer_state, on_time, late, on_time_pct) up to date for
    delivered orders, states as names."""
    buyers = customers.select(
        "customer_id", expand_states("customer_state").alias("customer_state")
    )
    rated = delivery_punctuality(orders_stream).join(buyers, "customer_id")
    counts = rated.groupBy("customer_state").agg(
        F.count_if("on_time").alias("on_time"), F.count_if(~F.col("on_time")).alias("late")
    )

    rated = counts.withColumn("on_time_pct", pct("on_time", F.col("on_time") + F.col("late")))
    run_until_caught_up(rated, _store_version(target), checkpoint, "complete")


def delivery_sla_result(spark: SparkSession, target: str) -> DataFrame:
    return latest_version(spark, f"{target}/result_versions", PUNCTUALITY)


def monthly_revenue_result(spark: SparkSession, target: str) -> DataFrame:
    return latest_version(spark, f"{target}/result_versions", MONTHLY_REVENUE)


def stored_line_totals(items: DataFrame, path: str) -> DataFrame:
    """Store the per-order line totals once and return the stored table."""
    order_line_totals(items).write.mode("overwrite").parquet(path)
    return items.sparkSession.read.parquet(path)


# DuckDB statement of the upserted order table, used by the tests.
def _order_ingest_sql() -> str:
    from marketlens.functions import check_sql as sql

    ts = sql.valid_time("order_purchase_timestamp")
    return f"""
SELECT order_id, customer_id, order_status, CAST({ts} AS TIMESTAMP) AS purchased_at,
       CAST({sql.valid_time('order_delivered_customer_date')} AS TIMESTAMP) AS delivered_at
FROM (SELECT *, row_number() OVER () AS rn FROM shop_orders)
WHERE order_id IS NOT NULL AND {ts} IS NOT NULL
QUALIFY rn = max(rn) OVER (PARTITION BY order_id)
"""


STREAM_ORDER_INGEST_SQL = _order_ingest_sql()
