"""Learned scores with Spark MLlib: churn propensity, review sentiment and delivery time.

Features are built with joins and aggregations; models train on a deterministic split of the
ids (ids ending in 'e' or 'f' are held out) and score every row. Training and scoring are
distributed MLlib jobs, so they grow with the cluster.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import (
    HashingTF,
    IDF,
    NGram,
    RegexTokenizer,
    SQLTransformer,
    StandardScaler,
    StringIndexer,
    VectorAssembler,
)
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import GBTRegressor
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.functions.times import parse_time, zoneless_seconds
from marketlens.operators.facts import buyer_orders, order_line_totals, order_payment_totals
from marketlens.sources.workspace import checkpoint_root

CHURN_CUTOFF = dt.datetime(2018, 1, 1)


def held_out(id_col: str) -> Column:
    """True for ids ending in 'e' or 'f', the evaluation rows never used in training."""
    return F.substring(F.col(id_col), -1, 1).isin("e", "f")


def _computed_once(rows: DataFrame) -> DataFrame:
    """``rows`` stored in the shared checkpoint folder, since a model reads them to learn and to score."""
    checkpoint_root(rows.sparkSession)
    return rows.checkpoint()


def _fit(pipeline: Pipeline, training: DataFrame):
    """Fit on training rows kept in executor memory (spilling to disk) for the iterations."""
    cached = training.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return pipeline.fit(cached)
    finally:
        cached.unpersist()


def _probability(col: str = "probability") -> Column:
    return vector_to_array(F.col(col))[1]


def churn_features(
    customers: DataFrame,
    orders: DataFrame,
    items: DataFrame,
    payments: DataFrame,
    reviews: DataFrame,
    cutoff: dt.datetime = CHURN_CUTOFF,
) -> DataFrame:
    """Per person with an active order before ``cutoff``: features from history before the
    cutoff and the label ``churned`` (no active order at or after it)."""
    active = buyer_orders(customers, orders, "active", expand=False).where(
        F.col("customer_unique_id").isNotNull()
    )
    cut = F.lit(str(cutoff)).cast("timestamp_ntz")  # as text, which no time zone shifts
    before = active.where(F.col("purchased_at") < cut)
    after = (
        active.where(F.col("purchased_at") >= cut)
        .select("customer_unique_id")
        .distinct()
        .withColumn("_returned", F.lit(1))
    )
    lines = order_line_totals(items)
    paid = order_payment_totals(payments)
    scores = reviews.groupBy("order_id").agg(F.avg("review_score").alias("_score"))
    per_order = (
        before.join(lines, "order_id", "left")
        .join(paid, "order_id", "left")
        .join(scores, "order_id", "left")
    )
    days_before = F.datediff(cut, F.col("purchased_at"))
    people = per_order.groupBy("customer_unique_id").agg(
        F.min(days_before).alias("recency_days"),
        F.max(days_before).alias("tenure_days"),
        F.count(F.lit(1)).alias("frequency"),
        F.coalesce(F.sum("revenue"), F.lit(0)).cast("double").alias("monetary"),
        F.coalesce(F.sum("freight"), F.lit(0)).cast("double").alias("freight"),
        F.coalesce(F.sum("lines"), F.lit(0)).cast("double").alias("lines"),
        F.coalesce(F.sum("paid"), F.lit(0)).cast("double").alias("paid"),
        F.coalesce(F.avg("_score"), F.lit(3.0)).alias("review_score"),
        F.count("_score").alias("reviews"),
        F.count_distinct("customer_state").alias("states"),
        F.count_if(F.col("order_status") != "delivered").alias("undelivered"),
    )
    return people.join(after, "customer_unique_id", "left").withColumn(
        "churned", F.when(F.col("_returned").isNull(), 1.0).otherwise(0.0)
    ).drop("_returned")


CHURN_FEATURES = (
    "recency_days",
    "tenure_days",
    "frequency",
    "monetary",
    "freight",
    "lines",
    "paid",
    "review_score",
    "reviews",
    "states",
    "undelivered",
)


def churn_propensity(features: DataFrame) -> DataFrame:
    """``customer_unique_id, churn_probability`` from a logistic regression trained on the
    people not held out."""
    data = _computed_once(features).select(
        "customer_unique_id",
        "churned",
        *[F.col(c).cast("double").alias(c) for c in CHURN_FEATURES],
        F.log1p(F.col("monetary").cast("double")).alias("log_monetary"),
        F.log1p(F.col("recency_days").cast("double")).alias("log_recency"),
    )
    inputs = list(CHURN_FEATURES) + ["log_monetary", "log_recency"]
    pipeline = Pipeline(
        stages=[
            VectorAssembler(inputCols=inputs, outputCol="_raw"),
            StandardScaler(inputCol="_raw", outputCol="features", withMean=True),
            LogisticRegression(labelCol="churned", regParam=0.01, maxIter=30),
        ]
    )
    model = _fit(pipeline, data.where(~held_out("customer_unique_id")))
    return model.transform(data).select(
        "customer_unique_id", _probability().alias("churn_probability")
    )


def commented_reviews(reviews: DataFrame) -> DataFrame:
    """Cleaned reviews whose message has more than white space, with the text to learn from
    (title and message) and the label ``positive`` (score 4 or more)."""
    return reviews.where(F.col("review_comment_message").rlike(r"(?U)\S")).select(
        "review_id",
        F.concat_ws(" ", F.coalesce("review_comment_title", F.lit("")), "review_comment_message")
        .alias("text"),
        (F.col("review_score") >= 4).cast("double").alias("positive"),
    )


def review_sentiment(reviews: DataFrame, features: int = 1 << 18) -> DataFrame:
    """``review_id, p_positive`` from hashed word and word-pair counts weighted by IDF and a
    logistic regression, trained on the reviews not held out; the score is never a feature."""
    data = _computed_once(commented_reviews(reviews))
    pipeline = Pipeline(
        stages=[
            RegexTokenizer(inputCol="text", outputCol="words", pattern=r"[^\p{L}\p{N}]+", toLowercase=True),
            NGram(n=2, inputCol="words", outputCol="pairs"),
            SQLTransformer(statement="SELECT *, concat(words, pairs) AS terms FROM __THIS__"),
            HashingTF(inputCol="terms", outputCol="tf", numFeatures=features),
            IDF(inputCol="tf", outputCol="features", minDocFreq=2),
            LogisticRegression(labelCol="positive", regParam=0.02, maxIter=30),
        ]
    )
    model = _fit(pipeline, data.where(~held_out("review_id")))
    return model.transform(data).select("review_id", _probability().alias("p_positive"))


def delivery_examples(
    orders: DataFrame,
    customers: DataFrame,
    items: DataFrame,
    sellers: DataFrame,
    products: DataFrame,
) -> DataFrame:
    """Delivered orders with valid purchase and delivery times: the target ``days`` (fractional)
    and features known at purchase: buyer zip region and state, main seller state, whether any
    seller shares the buyer's state, product weights and sizes, prices, freight, purchase time."""
    purchased = parse_time("order_purchase_timestamp")
    delivered = parse_time("order_delivered_customer_date")
    base = orders.where(F.col("order_status") == "delivered").select(
        "order_id",
        "customer_id",
        purchased.alias("purchased_at"),
        ((zoneless_seconds(delivered) - zoneless_seconds(purchased)) / F.lit(86_400.0)).alias("days"),
    ).where(F.col("days").isNotNull())
    buyers = customers.select(
        "customer_id",
        F.coalesce(F.upper(F.trim("customer_state")), F.lit("?")).alias("buyer_state"),
        F.coalesce(F.substring("customer_zip_code_prefix", 1, 2), F.lit("??")).alias("zip_region"),
    )
    lines = (
        items.join(sellers.select("seller_id", "seller_state"), "seller_id", "left")
        .join(
            products.select(
                "product_id",
                "product_weight_g",
                (F.col("product_length_cm") * F.col("product_height_cm") * F.col("product_width_cm"))
                .alias("volume"),
            ),
            "product_id",
            "left",
        )
        .groupBy("order_id")
        .agg(
            F.count(F.lit(1)).cast("double").alias("lines"),
            F.sum("price").cast("double").alias("price"),
            F.sum("freight_value").cast("double").alias("freight"),
            F.coalesce(F.sum("product_weight_g"), F.lit(0.0)).alias("weight"),
            F.coalesce(F.sum("volume"), F.lit(0.0)).alias("volume"),
            F.count_distinct("seller_id").cast("double").alias("sellers"),
            F.coalesce(F.min("seller_state"), F.lit("?")).alias("seller_state"),
            F.collect_set("seller_state").alias("_seller_states"),
        )
    )
    return (
        base.join(buyers, "customer_id", "left")
        .join(lines, "order_id", "left")
        .select(
            "order_id",
            "days",
            F.coalesce("buyer_state", F.lit("?")).alias("buyer_state"),
            F.coalesce("zip_region", F.lit("??")).alias("zip_region"),
            F.coalesce("seller_state", F.lit("?")).alias("seller_state"),
            F.coalesce(
                F.array_contains(F.col("_seller_states"), F.col("buyer_state")).cast("double"),
                F.lit(0.0),
            ).alias("same_state"),
            *[F.coalesce(c, F.lit(0.0)).alias(c) for c in ("lines", "price", "freight", "weight", "volume", "sellers")],
            F.month("purchased_at").cast("double").alias("month"),
            F.dayofweek("purchased_at").cast("double").alias("weekday"),
            F.hour("purchased_at").cast("double").alias("hour"),
            (F.year("purchased_at") * 12 + F.month("purchased_at")).cast("double").alias("period"),
        )
    )


def delivery_time_estimate(examples: DataFrame) -> DataFrame:
    """``order_id, predicted_days`` (never negative) from gradient-boosted trees trained on the
    orders not held out."""
    cats = ["buyer_state", "zip_region", "seller_state"]
    nums = ["same_state", "lines", "price", "freight", "weight", "volume", "sellers", "month", "weekday", "hour", "period"]
    examples = _computed_once(examples)
    pipeline = Pipeline(
        stages=[
            StringIndexer(inputCols=cats, outputCols=[f"{c}_ix" for c in cats], handleInvalid="keep"),
            VectorAssembler(inputCols=[f"{c}_ix" for c in cats] + nums, outputCol="features"),
            # Trees split categories as sets; there must be a bin for each of the 100 zip regions.
            GBTRegressor(labelCol="days", lossType="absolute", maxIter=20, maxDepth=5, maxBins=128, seed=11),
        ]
    )
    model = _fit(pipeline, examples.where(~held_out("order_id")))
    return model.transform(examples).select(
        "order_id", F.greatest(F.col("prediction"), F.lit(0.0)).alias("predicted_days")
    )
