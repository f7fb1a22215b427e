"""Score document quality by co-training on two views of a page.

One classifier reads the text (which byte pairs it uses, how its words repeat and look), the other
only the page's metadata (source, language and web address). Each is a linear discriminant: how
features vary together comes from a bounded sample of labelled documents, and where good and bad
documents lie from these and from pseudo-labels. In each round both views score every unlabelled
document on Spark; whatever one view is sure of counts as a label for the other, which learns the
means of all such documents. At the end both views' scores are combined on labelled documents that
took no part in training, and every document is scored.

Features are small whole numbers, stored once, so sums over them don't depend on their order.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from operator import eq

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm.common import read_table, stored
from marketlens.llm.web_pages import page_addresses

MAX_LABELLED = 6000  # labelled documents that are learned from, about
MIN_A_CLASS = 500  # of them of each class, about, or all that it has
ROUNDS = 3
SURE_FROM = 0.98  # chance of a class, were both equally common, from which a view gives a label
KEEP_FROM = 0.5
VIEWS = ("text", "page")
_PAIR_SLOTS = 512
_PAGE_SLOTS = 128
_BLOCK_CHARS = 2_000_000


def _word_signs(text: str) -> tuple[float, ...]:
    """Shares of a text's words: distinct ones, ones like the word before, ones of letters only,
    ones without a letter or digit at either end; and the mean length, 1 from e**5 on."""
    words = text.split()
    n = max(len(words), 1)
    bare = sum(not (w[0].isalnum() or w[-1].isalnum()) for w in words)
    return len(set(words)) / n, sum(map(eq, words, words[1:])) / n, sum(map(str.isalpha, words)) / n, bare / n, min(np.log1p(len(text) / n) / 5, 1)


def text_features(texts: list[str]) -> np.ndarray:
    """Per text, from 0 to 255: the roots of the shares of its byte pairs, and the signs of its words."""
    encoded = [t.encode() for t in texts]
    sizes = np.array([len(t) for t in encoded])
    data = np.frombuffer(b"".join(encoded), np.uint8).astype(np.uint32)
    owner = np.repeat(np.arange(len(texts)), sizes)
    pair = (((data[:-1] << 8) | data[1:]) * np.uint32(2654435761)) >> np.uint32(23)
    within = owner[1:] == owner[:-1]
    counts = np.bincount((owner[:-1] * _PAIR_SLOTS + pair)[within], minlength=len(texts) * _PAIR_SLOTS).reshape(-1, _PAIR_SLOTS)
    signs = np.array([_word_signs(t) for t in texts]).reshape(-1, 5)
    return np.rint(255 * np.column_stack([np.sqrt(counts / np.maximum(sizes - 1, 1)[:, None]), signs])).astype(np.uint8)


def page_features(sources: list[str | None], langs: list[str | None], urls: list[str | None]) -> np.ndarray:
    """Per page, 0 or 1: slots for its source, its language and the words of its address."""
    out = np.zeros((len(sources), _PAGE_SLOTS), np.uint8)
    for row, source, lang, url in zip(out, sources, langs, urls):
        for name in (f"source {source}", f"lang {lang}", *re.findall("[a-z]+", url or "none")):
            row[xxhash.xxh32_intdigest(name) % _PAGE_SLOTS] = 1
    return out


def _probability(logit: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(logit, -30, 30)))


class Logistic:
    """Logistic regression on a few features. ``good`` is the share of the weight that the good class
    gets in all; with a half, a score tells what the features say and not which class is common."""

    def __init__(self, x: np.ndarray, y: np.ndarray, good: float, penalty: float = 1e-2, steps: int = 50) -> None:
        share = np.where(y > 0.5, y.mean(), 1 - y.mean())
        weight = np.where(y > 0.5, good, 1 - good) / share / len(y)
        self.mean, self.scale = x.mean(axis=0), x.std(axis=0) + 1e-6
        z = np.column_stack([(x - self.mean) / self.scale, np.ones(len(x))])
        self.weights, ridge = np.zeros(z.shape[1]), penalty * np.eye(z.shape[1])
        for _ in range(steps):
            p = _probability(z @ self.weights)
            slope = z.T @ (weight * (p - y)) + ridge @ self.weights
            self.weights = self.weights - np.linalg.solve((z.T * (weight * p * (1 - p))) @ z + ridge, slope)

    def chance(self, x: np.ndarray) -> np.ndarray:
        return _probability((x - self.mean) / self.scale @ self.weights[:-1] + self.weights[-1])


class Discriminant:
    """A linear discriminant whose class means may also come from pseudo-labelled documents.

    ``taught`` has the number and the mean features of the bad and of the good documents that the
    other view labelled; together they weigh as much as the labelled ones of the class at most.
    """

    def __init__(self, x: np.ndarray, y: np.ndarray, taught: dict[int, tuple[int, np.ndarray]], penalty: float = 0.1) -> None:
        self.scale = x.std(axis=0) + 1.0
        classes = [x[y == c] / self.scale for c in (0, 1)]
        own = [c.mean(axis=0) for c in classes]
        apart = np.concatenate([c - m for c, m in zip(classes, own)])
        means = []
        for c, mean in enumerate(own):
            n, other = taught.get(c, (0, 0.0))
            share = min(n, len(classes[c])) / (min(n, len(classes[c])) + len(classes[c]))
            means.append((1 - share) * mean + share * other / self.scale)
        self.weights = np.linalg.solve(apart.T @ apart / len(apart) + penalty * np.eye(x.shape[1]), means[1] - means[0])
        self.middle = (means[0] + means[1]) @ self.weights / 2

    def score(self, x: np.ndarray) -> np.ndarray:
        """Above 0 for good documents; bounded, so that a few extreme ones don't set the scale."""
        return np.clip(x / self.scale @ self.weights - self.middle, -20, 20)


class View:
    """A discriminant with the chances that its scores stand for, were both classes equally common."""

    def __init__(self, x: np.ndarray, y: np.ndarray, held: np.ndarray, taught: dict[int, tuple[int, np.ndarray]]) -> None:
        self.model = Discriminant(x[~held], y[~held], taught)
        self.calibrated = Logistic(self.model.score(x[held])[:, None], y[held], good=0.5, penalty=1e-3)

    def sure(self, x: np.ndarray) -> np.ndarray:
        """1 for documents it is sure are good, 0 for surely bad ones, else -1."""
        chance = self.calibrated.chance(self.model.score(x)[:, None])
        return np.where(chance >= SURE_FROM, 1, np.where(chance <= 1 - SURE_FROM, 0, -1))


def _matrix(column: pd.Series) -> np.ndarray:
    return np.frombuffer(b"".join(column), np.uint8).reshape(len(column), -1).astype(float)


def _viewed(docs: DataFrame, addresses: DataFrame, labels: DataFrame) -> DataFrame:
    """``doc_id``, the features of both views and whether it is ``labelled``, for every row of
    ``docs``; stored, so that features meet other tables only once."""

    @F.pandas_udf("binary")
    def text_view(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            out = []
            for _, part in texts.groupby(texts.str.len().cumsum() // _BLOCK_CHARS):
                out += [row.tobytes() for row in text_features(part.tolist())]
            yield pd.Series(out, dtype=object)

    @F.pandas_udf("binary")
    def page_view(source: pd.Series, lang: pd.Series, url: pd.Series) -> pd.Series:
        return pd.Series([row.tobytes() for row in page_features(source.tolist(), lang.tolist(), url.tolist())], dtype=object)

    read = docs.select("doc_id", F.col("source").cast("string"), F.col("lang").cast("string"), text_view(F.coalesce("text", F.lit(""))).alias("text"))
    known = labels.select(F.col("doc_id").alias("shown"), F.lit(True).alias("labelled"))
    placed = read.join(addresses.join(known, "shown", "full"), F.col("doc_id") == F.col("shown"), "left")
    labelled = F.coalesce("labelled", F.lit(False)).alias("labelled")
    return stored(placed.select("doc_id", "text", page_view("source", "lang", "url").alias("page"), labelled), "quality_views")


def _labelled_sample(labels: DataFrame) -> tuple[DataFrame, float]:
    """About ``MAX_LABELLED`` rows of ``labels`` with enough of the rarer class, and the share of good
    ones among all rows."""
    sizes = {r.good: r.n for r in labels.groupBy("good").agg(F.count(F.lit(1)).alias("n")).collect()}
    total = max(sum(sizes.values()), 1)
    share = F.lit(0.0)
    for good, n in sizes.items():
        share = F.when(F.col("good") == good, min(1.0, max(MAX_LABELLED / total, MIN_A_CLASS / n))).otherwise(share)
    place = F.pmod(F.xxhash64("doc_id", F.lit("labelled")), F.lit(1_000_000_000))
    return labels.where(place < share * 1_000_000_000), sizes.get(1.0, 0) / total


def label_sums(views: list[View], features: list[np.ndarray]) -> dict[tuple[int, int], np.ndarray]:
    """By learning view and class: the summed features, and at the end the number, of the documents
    that the other view is sure of."""
    out = {}
    for learner, x in enumerate(features):
        given = views[1 - learner].sure(features[1 - learner])
        for good in (0, 1):
            chosen = x[given == good]
            out[learner, good] = np.append(chosen.sum(axis=0), len(chosen))
    return out


def _taught(unlabelled: DataFrame, views: list[View]) -> list[dict[int, tuple[int, np.ndarray]]]:
    """For each view, the number and mean features of the documents that the other one is sure of."""
    shared = unlabelled.sparkSession.sparkContext.broadcast(views)

    def label(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums: dict[tuple[int, int], np.ndarray] = {}
        for batch in batches:
            if len(batch):
                for key, total in label_sums(shared.value, [_matrix(batch[name]) for name in VIEWS]).items():
                    sums[key] = sums.get(key, 0) + total
        for (learner, good), total in sums.items():
            yield pd.DataFrame({"learner": learner, "good": good, "slot": np.arange(len(total)), "total": total.astype(np.int64)})

    found = unlabelled.select(*VIEWS).mapInPandas(label, "learner int, good int, slot int, total long")
    totals = found.groupBy("learner", "good", "slot").agg(F.sum("total").alias("total")).toPandas().sort_values("slot")
    out: list[dict[int, tuple[int, np.ndarray]]] = [{}, {}]
    for (learner, good), part in totals.groupby(["learner", "good"]):
        *sums, n = part["total"].tolist()
        if n:
            out[learner][good] = (n, np.array(sums) / n)
    return out


def co_train(features: list[np.ndarray], y: np.ndarray, good: float, teach=None) -> tuple[View, View, Logistic]:
    """The two views and the model that combines their scores.

    ``features`` has those of both views for labelled documents, every fourth of which is kept for
    calibration; ``good`` is the share of good ones among all labels. ``teach`` takes the views of a
    round and returns what each learns from the other; without it they learn from labels alone.
    """
    held = np.arange(len(y)) % 4 == 3
    if len(set(y[held])) < 2 or len(set(y[~held])) < 2:
        # Too few labels to keep some apart.
        features, y = [np.concatenate([x, x]) for x in features], np.concatenate([y, y])
        held = np.arange(len(y)) >= len(y) // 2
    views = [View(x, y, held, {}) for x in features]
    for _ in range(ROUNDS if teach else 0):
        views = [View(x, y, held, taught) for x, taught in zip(features, teach(views))]
    scores = np.column_stack([view.model.score(x[held]) for view, x in zip(views, features)])
    return *views, Logistic(scores, y[held], good)


def score_quality(docs: DataFrame, labels: DataFrame, addresses: DataFrame | None = None) -> DataFrame:
    """``doc_id, score`` (0 to 1, the chance of good quality) and ``keep`` for every row of ``docs``.

    ``labels`` has ``doc_id`` and ``quality``, 1 for good; ``addresses`` has the ``url`` of the page that
    shows a document (``shown``), once for each. Null texts count as empty, null sources, languages
    and addresses as values of their own; labels that contradict each other for an id are left out.
    Without labels of both kinds every document scores 0.5 and is kept.
    """
    if addresses is None:
        addresses = docs.sparkSession.createDataFrame([], "shown long, url string")
    agreed = (
        labels.where("quality is not null and doc_id is not null")
        .groupBy("doc_id")
        .agg(F.min("quality").alias("least"), F.max("quality").alias("good"))
        .where("least = good")
        .select("doc_id", F.col("good").cast("double").alias("good"))
    )
    learned, good = _labelled_sample(agreed.join(docs.select("doc_id"), "doc_id", "left_semi"))
    viewed = _viewed(docs, addresses, agreed)
    known = viewed.drop("labelled").join(F.broadcast(learned), "doc_id").toPandas().sort_values(["doc_id", *VIEWS])
    y = known["good"].to_numpy(float)
    if len(set(y)) < 2:
        return docs.select("doc_id", F.lit(0.5).alias("score"), F.lit(True).alias("keep"))
    unlabelled = viewed.where("not labelled")
    models = docs.sparkSession.sparkContext.broadcast(co_train([_matrix(known[v]) for v in VIEWS], y, good, lambda views: _taught(unlabelled, views)))

    @F.pandas_udf("double")
    def score(text: pd.Series, page: pd.Series) -> pd.Series:
        *views, both = models.value
        return pd.Series(both.chance(np.column_stack([v.model.score(_matrix(x)) for v, x in zip(views, (text, page))])))

    return viewed.select("doc_id", score("text", "page").alias("score")).withColumn("keep", F.col("score") >= KEEP_FROM)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document, learned from the labelled ones."""
    addresses = page_addresses(read_table(spark, data_dir, "pages"))
    return score_quality(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"), addresses)
