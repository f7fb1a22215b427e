"""Held-out quality of the learned scores on the sample tables."""

import numpy as np

from marketlens import jobs
from marketlens.operators import models
from marketlens.sources.tables import read_table


def _auc(labels, scores) -> float:
    labels, scores = np.asarray(labels), np.asarray(scores)
    order = np.argsort(scores, kind="mergesort")
    s, lab = scores[order], labels[order]
    ranks = np.empty(len(s))
    i = 0
    while i < len(s):
        j = i
        while j + 1 < len(s) and s[j + 1] == s[i]:
            j += 1
        ranks[i : j + 1] = (i + j) / 2 + 1
        i = j + 1
    pos = lab.sum()
    neg = len(lab) - pos
    return (ranks[lab == 1].sum() - pos * (pos + 1) / 2) / (pos * neg)


def test_churn_propensity_ranks_held_out_people(spark, sf01):
    feats = models.churn_features(
        read_table(spark, sf01, "shop_customers"),
        read_table(spark, sf01, "shop_orders"),
        read_table(spark, sf01, "shop_order_items"),
        read_table(spark, sf01, "shop_order_payments"),
        jobs.keep_first_review(spark, sf01),
    )
    scored = jobs.churn_propensity(spark, sf01)
    assert scored.count() == feats.count()
    held = scored.join(feats.select("customer_unique_id", "churned"), "customer_unique_id").where(
        models.held_out("customer_unique_id")
    ).toPandas()
    assert held.churn_probability.between(0, 1).all()
    assert _auc(held.churned.values, held.churn_probability.values) >= 0.62


def test_review_sentiment_accuracy(spark, sf01):
    scored = jobs.review_sentiment(spark, sf01)
    labels = models.commented_reviews(jobs.keep_first_review(spark, sf01)).select("review_id", "positive")
    assert scored.count() == labels.count()
    held = scored.join(labels, "review_id").where(models.held_out("review_id")).toPandas()
    assert ((held.p_positive >= 0.5) == (held.positive == 1)).mean() >= 0.85


def test_delivery_time_beats_median(spark, sf01):
    examples = models.delivery_examples(
        read_table(spark, sf01, "shop_orders"),
        read_table(spark, sf01, "shop_customers"),
        read_table(spark, sf01, "shop_order_items"),
        read_table(spark, sf01, "shop_sellers"),
        read_table(spark, sf01, "shop_products"),
    )
    scored = jobs.delivery_time_estimate(spark, sf01).join(examples.select("order_id", "days"), "order_id")
    train = examples.where(~models.held_out("order_id")).toPandas()
    median = float(np.median(train.days))
    held = scored.where(models.held_out("order_id")).toPandas()
    assert (held.predicted_days >= 0).all()
    model_mae = np.abs(held.predicted_days - held.days).mean()
    base_mae = np.abs(median - held.days).mean()
    assert model_mae <= 0.9 * base_mae
