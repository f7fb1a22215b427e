"""Exact nearest vectors by inner product, found by branch and bound over blocks of dimensions.

Components become whole numbers, so scores are exact and ties are real. Queries travel to the
candidates in blocks of bounded size, and every block meets all candidates. A task lays its
candidates out by dimension and adds up scores one block of dimensions after another. What the
remaining dimensions can still add is at most the product of both vectors' remaining lengths; a
pair that can't reach the query's k-th best score any more is dropped, and once few pairs are left
only those are carried on.

Queries are rows of the same table, so the scores of some of them give each query a first bound
before the scan. It also keeps a task from returning rows that can't be among the best.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm.common import read_table, stored
from marketlens.llm.ranking import Leaders, best_of_each

NEIGHBOURS = 5
_SCALE = 256
# Numbers in one broadcast block of queries, 32 MB.
_BLOCK_VALUES = 4_000_000
_QUERIES, _CANDIDATES, _FIRST = 512, 4096, 1024
# Beyond this share of pairs left, whole rows are cheaper than single pairs.
_FEW = 1 / 16
_EXACT = 2.0**53


def whole_numbers(vectors: pa.Array, length: int) -> np.ndarray:
    """Vectors of ``length`` components as rows of whole numbers, held as doubles."""
    parts = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return np.floor(parts * _SCALE).reshape(len(vectors), length)


def _rest(rows: np.ndarray, ends: list[int]) -> np.ndarray:
    """For each block of dimensions, the length of each row over the dimensions after it."""
    return np.stack([np.sqrt((rows[:, end:] ** 2).sum(axis=1)) for end in ends])


def scores_above(queries: np.ndarray, candidates: np.ndarray, least: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Query, candidate and score of every pair whose inner product is at least the query's ``least``."""
    length = queries.shape[1]
    blocks = [(a, min(a + width, length)) for a in range(0, length, width)]
    query_rest, candidate_rest = (_rest(x, [b for _, b in blocks] or [0]) for x in (queries, candidates))
    columns = np.ascontiguousarray(candidates.T)
    sums, pairs = np.zeros((len(queries), len(candidates))), None
    for i, (a, b) in enumerate(blocks):
        if pairs is None:
            sums += queries[:, a:b] @ columns[a:b]
            # One more than the bound covers its rounding, as scores are whole.
            alive = sums + query_rest[i][:, None] * candidate_rest[i] + 1 >= least[:, None]
            if np.count_nonzero(alive) <= _FEW * alive.size:
                pairs = np.nonzero(alive)
                sums = sums[pairs]
        else:
            q, c = pairs
            sums = sums + np.einsum("ij,ij->i", queries[q, a:b], candidates[c, a:b])
            alive = sums + query_rest[i][q] * candidate_rest[i][c] + 1 >= least[q]
            pairs, sums = (q[alive], c[alive]), sums[alive]
    if pairs is None:
        pairs = np.nonzero(sums >= least[:, None])
        sums = sums[pairs]
    enough = sums >= least[pairs[0]]
    return pairs[0][enough], pairs[1][enough], sums[enough].astype(np.int64)


def _exact_scores(queries: np.ndarray, candidates: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All pairs in 64-bit arithmetic, for numbers so large that doubles would round their sums."""
    scores = queries.astype(np.int64) @ candidates.astype(np.int64).T
    q, c = np.indices(scores.shape)
    return q.ravel(), c.ravel(), scores.ravel()


def _first_bounds(ids: np.ndarray, queries: np.ndarray, k: int) -> np.ndarray:
    """For each query, the k-th best score among some of the other queries, or a very low one."""
    least = np.full(len(ids), -_EXACT)
    for a in range(0, len(ids), _QUERIES):
        scores = queries[a : a + _QUERIES] @ queries[:_FIRST].T
        scores[ids[a : a + _QUERIES, None] == ids[:_FIRST]] = -_EXACT
        if scores.shape[1] >= k:
            least[a : a + _QUERIES] = np.partition(scores, -k, axis=1)[:, -k]
    return least


def _usable(vector: Column) -> Column:
    """Whether a vector has only finite components."""
    return vector.isNotNull() & F.forall(vector, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))


def nearest(vectors: DataFrame, queries: DataFrame, k: int = NEIGHBOURS) -> DataFrame:
    """The ``k`` vectors with the highest inner product for every query.

    Both tables have ``vec_id`` and ``embedding``; queries are rows of ``vectors``. Each component x
    counts as floor(256 * x). Returns ``query_id, rank, vec_id, score``: ties go to the smaller id,
    and there are fewer rows if there are fewer candidates. Rows with the query's own id are no
    candidates. Vectors without an id, null vectors and those with a null or non-finite component
    take no part. Vectors meet only those of their own length. Of queries that share an id the
    smallest vector counts; candidates that share one are ranked one by one. Scores must fit in a
    long.
    """
    spark = vectors.sparkSession
    candidates = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), "embedding").where(F.col("vec_id").isNotNull() & _usable(F.col("embedding")))
    asked = queries.select(F.col("vec_id").cast("long").alias("vec_id"), "embedding").where(F.col("vec_id").isNotNull() & _usable(F.col("embedding")))
    asked = stored(asked.groupBy("vec_id").agg(F.min("embedding").alias("embedding")).withColumn("length", F.size("embedding")), "vector_queries")
    found = None
    for length, n in asked.groupBy("length").count().orderBy("length").collect():
        blocks = -(-n * max(length, 1) // _BLOCK_VALUES)
        for block in range(blocks):
            part = asked.where((F.col("length") == length) & (F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == block))
            table = part.select("vec_id", "embedding").toArrow().combine_chunks()
            if not table.num_rows:
                continue
            step = _scan(spark, candidates.where(F.size("embedding") == length), table, length, k)
            # A single block stays part of the final plan; more are stored one by one.
            step = stored(step, "vector_neighbours") if blocks > 1 else step
            found = step if found is None else found.unionByName(step)
    if found is None:
        found = spark.createDataFrame([], "query_id long, vec_id long, score long")
    return best_of_each(found, "query_id", "vec_id", k)


def _scan(spark: SparkSession, candidates: DataFrame, asked: pa.Table, length: int, k: int) -> DataFrame:
    """``query_id, vec_id, score``: the best candidates of each task for one block of queries."""
    queries = whole_numbers(asked["embedding"].combine_chunks(), length)
    # Dimensions with the most weight come first, so that little remains early on.
    order = np.argsort(-(queries**2).sum(axis=0), kind="stable")
    shared = spark.sparkContext.broadcast((asked["vec_id"].to_numpy(), np.ascontiguousarray(queries[:, order]), order))
    width = max(16, -(-length // 8))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, queries, order = shared.value
        longest = np.sqrt((queries**2).sum(axis=1).max())
        leaders, first = Leaders(len(ids), k), None
        for batch in batches:
            for start in range(0, batch.num_rows, _CANDIDATES):
                part = batch.slice(start, _CANDIDATES)
                names, rows = part.column(0).to_numpy(), whole_numbers(part.column(1), length)[:, order]
                exact = longest * np.sqrt((rows**2).sum(axis=1).max()) < _EXACT
                if first is None:
                    first = _first_bounds(ids, queries, k) if longest**2 < _EXACT else np.full(len(ids), -_EXACT)
                for a in range(0, len(ids), _QUERIES):
                    some = queries[a : a + _QUERIES]
                    least = np.maximum(first[a : a + _QUERIES], leaders.lowest[a : a + _QUERIES])
                    q, c, scores = scores_above(some, rows, least, width) if exact else _exact_scores(some, rows)
                    other = ids[a + q] != names[c]
                    leaders.offer(a + q[other], names[c[other]], scores[other])
        at, names, scores = leaders.entries()
        yield pa.RecordBatch.from_arrays([pa.array(ids[at]), pa.array(names), pa.array(scores)], names=["query_id", "vec_id", "score"])

    return candidates.mapInArrow(search, "query_id long, vec_id long, score long")


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest vectors of every fiftieth embedding, among all embeddings."""
    vectors = read_table(spark, data_dir, "embeddings")
    return nearest(vectors, vectors.where(F.col("vec_id") % 50 == 0))
