"""Best-k lists that are kept inside tasks and merged by Spark."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_NONE = -(2**63 - 1)


class Leaders:
    """The ``k`` highest scores of each of ``lists`` lists, ties to the smaller id.

    Candidates come in any order and number; what is held is bounded by ``lists * k``.
    """

    def __init__(self, lists: int, k: int):
        self.k = k
        self.scores = np.full((lists, k), _NONE, np.int64)
        self.ids = np.full((lists, k), 2**63 - 1, np.int64)

    @property
    def lowest(self) -> np.ndarray:
        """What a candidate of each list must reach; very low while a list isn't full."""
        return self.scores[:, -1]

    def offer(self, lists: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
        """Take in one candidate per position: its list, id and whole-number score."""
        low, last = self.lowest[lists], self.ids[lists, -1]
        wins = (scores > low) | ((scores == low) & (ids < last))
        lists, ids, scores = lists[wins], ids[wins], scores[wins]
        if not len(lists):
            return
        changed = np.unique(lists)
        lists = np.concatenate((lists, np.repeat(changed, self.k)))
        ids = np.concatenate((ids, self.ids[changed].ravel()))
        scores = np.concatenate((scores, self.scores[changed].ravel()))
        order = np.lexsort((ids, -scores, lists))
        best = order[np.searchsorted(lists[order], changed)[:, None] + np.arange(self.k)]
        self.ids[changed], self.scores[changed] = ids[best], scores[best]

    def entries(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """List, id and score of all leaders."""
        kept = self.scores > _NONE
        return np.nonzero(kept)[0], self.ids[kept], self.scores[kept]


def best_of_each(found: DataFrame, key: str, id_column: str, k: int) -> DataFrame:
    """``key, rank, id_column, score`` of the ``k`` highest scores per key, ties to the smaller id.

    Spark applies the limit before it shuffles, so each task sends at most ``k`` rows per key.
    """
    order = Window.partitionBy(key).orderBy(F.desc("score"), id_column)
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(key, "rank", id_column, "score")
