"""Document fingerprints from content-defined chunks.

A text is cut where a gear hash of its last 32 bytes has certain bits clear, so an edit only moves
the cuts near it. Cuts are normalised: before the usual chunk length more bits must be clear,
after it fewer. The fingerprint is the set of chunk digests with their lengths, and two
fingerprints are compared by the length that they share, as part of the shorter one.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm.common import read_table, text_key

SHORTEST, USUAL, LONGEST = 8, 24, 64  # chunk lengths in bytes
_BEFORE_USUAL, _AFTER_USUAL = 6, 3  # bits of the hash that must be clear
_HASHED_BYTES = 32
_BLOCK_CHARS = 2_000_000
# Stretches of ids that are put in order on their own: at least so many, and more for larger tables.
_RANGES = 1000
_ROWS_A_RANGE = 500_000

# A number for each byte; the last one, for the gaps between texts, adds nothing to the hash.
_GEAR = np.append(np.random.default_rng(20).integers(1, 1 << 32, 256, dtype=np.uint32), np.uint32(0))


def _cuts(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text number, start and end of every chunk, in order."""
    sizes = np.array([len(t) for t in texts], np.int64)
    begins = np.cumsum(sizes + _HASHED_BYTES) - sizes  # a gap before each text
    symbols = np.full(int((sizes + _HASHED_BYTES).sum()), 256, np.int16)
    filled = np.repeat(begins - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
    symbols[filled] = np.frombuffer(b"".join(texts), np.uint8)
    hashes = _GEAR[symbols]
    span = 1
    while span < _HASHED_BYTES:  # each pass doubles the bytes that a hash covers
        hashes[span:] += hashes[:-span] << np.uint32(span)
        span *= 2
    strict = np.append(np.flatnonzero(hashes >> np.uint32(32 - _BEFORE_USUAL) == 0) + 1, len(hashes) + LONGEST)
    loose = np.append(np.flatnonzero(hashes >> np.uint32(32 - _AFTER_USUAL) == 0) + 1, len(hashes) + LONGEST)
    owner = np.flatnonzero(sizes)
    at, stop = begins[owner], (begins + sizes)[owner]
    found = []
    while len(owner):  # the next chunk of every text that has bytes left
        early = strict[np.searchsorted(strict, at + SHORTEST)]
        late = np.minimum(loose[np.searchsorted(loose, at + USUAL)], at + LONGEST)
        end = np.minimum(np.where(early < at + USUAL, early, late), stop)
        found.append((owner, at, end))
        left = end < stop
        owner, at, stop = owner[left], end[left], stop[left]
    if not found:
        return sizes[:0], sizes[:0], sizes[:0]
    owner, start, end = (np.concatenate(x) for x in zip(*found))
    order = np.argsort(start)
    owner, start, end = owner[order], start[order], end[order]
    return owner, start - begins[owner], end - begins[owner]


def chunk_sets(texts: list[bytes]) -> list[set[int]]:
    """For each text its distinct chunks, each as a number: a 32-bit digest, then length less 1."""
    sets: list[set[int]] = [set() for _ in texts]
    digest = xxhash.xxh32_intdigest
    for owner, start, end in zip(*(x.tolist() for x in _cuts(texts))):
        sets[owner].add(digest(texts[owner][start:end]) << 8 | (end - start - 1))
    return sets


def likeness(one: set[int], other: set[int]) -> float:
    """Length of the shared chunks as part of the shorter set's length; 1 for two empty sets."""
    if not one or not other:
        return float(one == other)
    length = lambda chunks: sum((c & 255) + 1 for c in chunks)
    return length(one & other) / min(length(one), length(other))


def as_text(chunks: set[int]) -> str:
    """Ten hexadecimal digits for each chunk, in order."""
    return "".join([f"{c:010x}" for c in sorted(chunks)])


def fingerprints(docs: DataFrame) -> DataFrame:
    """``doc_id, text_key, chunks`` of every row of ``docs``: the distinct chunks of its text, ascending,
    each a 32-bit digest followed by eight bits of length less 1. A null or empty text has no chunks."""

    @F.pandas_udf("array<long>")
    def chunks(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            blocks = texts.groupby(texts.str.len().cumsum() // _BLOCK_CHARS)
            yield pd.Series([sorted(c) for _, block in blocks for c in chunk_sets([t.encode() for t in block])])

    return docs.select("doc_id", text_key().alias("text_key"), chunks(F.coalesce("text", F.lit(""))).alias("chunks"))


def compare_pairs(pairs: DataFrame, prints: DataFrame) -> DataFrame:
    """``pairs`` (``doc_id, other_id``) with the likeness of the two documents' fingerprints.

    ``prints`` comes from :func:`fingerprints`. ``likeness`` is the length of shared chunks as part of
    the shorter set's length, so a text inside a longer one comes near 1; two empty texts have 1. An id
    that several rows of ``prints`` share gives a row for each; pairs with an unknown id are left out.
    """
    length = lambda chunks: F.aggregate(chunks, F.lit(0).cast("long"), lambda total, c: total + c.bitwiseAND(255) + 1)
    one = prints.select("doc_id", F.col("chunks").alias("_one"))
    other = prints.select(F.col("doc_id").alias("other_id"), F.col("chunks").alias("_other"))
    shared, shorter = length(F.array_intersect("_one", "_other")), F.least(length(F.col("_one")), length(F.col("_other")))
    both_empty = (F.size("_one") == 0) & (F.size("_other") == 0)
    alike = F.when(shorter > 0, shared / shorter).otherwise(both_empty.cast("double"))
    return pairs.join(one, "doc_id").join(other, "other_id").withColumn("likeness", alike).select(*pairs.columns, "likeness")


def _followed(docs: DataFrame) -> DataFrame:
    """``docs`` (``doc_id, text``) in partitions sorted by descending id, where each stretch of ids
    ends in a copy (``guest``) of the row that follows it; after the last row comes the first.

    Only the bounds and the first row's keys of each stretch reach the driver. Rows without an id
    come last; rows that repeat an id are in an order fixed by their text.
    """
    spark = docs.sparkSession
    ranges = max(_RANGES, docs.count() // _ROWS_A_RANGE)
    points = docs.agg(F.percentile_approx("doc_id", [i / ranges for i in range(1, ranges)], 10 * ranges)).first()[0]
    edges = [-float("inf"), *sorted({float(p) for p in points or [0]}), float("inf")]
    as_number = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumns(
        {"key": text_key(), "number": F.coalesce(F.col("doc_id").cast("double"), F.lit(-float("inf")))}
    )
    placed = Bucketizer(splits=edges, inputCol="number", outputCol="stretch").transform(as_number).drop("number")
    first = F.max(F.struct("doc_id", F.bitwise_not("key"))).alias("first")
    firsts = sorted((r.stretch, r.first[0], ~r.first[1]) for r in placed.groupBy("stretch").agg(first).collect())
    # Ids descend, so a stretch is followed by the first row of the stretch of smaller ids.
    # There is one row for each stretch at most, so the table is always small enough to broadcast.
    follows = [(firsts[(i + 1) % len(firsts)][0], *keys) for i, (_, *keys) in enumerate(firsts)]
    kinds = f"to double, guest_id {dict(docs.dtypes)['doc_id']}, guest_key long"
    guests = spark.createDataFrame(follows, kinds)
    marked = placed.join(F.broadcast(guests), F.col("doc_id").eqNullSafe(F.col("guest_id")) & (F.col("key") == F.col("guest_key")), "left")
    places = F.array_compact(F.array(F.struct(F.col("stretch").alias("stretch"), F.lit(False).alias("guest")), F.when(F.col("to").isNotNull(), F.struct(F.col("to").alias("stretch"), F.lit(True).alias("guest")))))
    return (
        marked.select("doc_id", "text", "key", F.explode(places).alias("place"))
        .select("doc_id", "text", "key", "place.stretch", "place.guest")
        .repartition("stretch")
        .sortWithinPartitions("stretch", "guest", F.desc_nulls_last("doc_id"), "key")
    )


def _blocks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Rows in order, in blocks of bounded text; each block begins with the last row of the one before."""
    last = None
    for batch in batches:
        ends = batch["text"].str.len().cumsum() // _BLOCK_CHARS
        for _, block in batch.groupby(ends):
            whole = block if last is None else pd.concat([last, block])
            yield whole.reset_index(drop=True)
            last = block.tail(1)


_RESULT = (
    "doc_id {id}, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
    "near_edited double, near_next double"
)


def fingerprint_edits(docs: DataFrame) -> DataFrame:
    """Fingerprints of every text and of an edited copy of it.

    The copy has its last third replaced by as much of the beginning of the next document, by
    descending id. Returns ``doc_id, n_chars, edited_sha256, fingerprint, edited_fingerprint,
    near_edited, near_next``, one row per row of ``docs``. A null text counts as empty; an empty
    text has an empty fingerprint, alike only to another empty one. A lone document follows itself.
    """

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in _blocks(batches):
            texts, guest = rows["text"].tolist(), rows["guest"].tolist()
            chunks = chunk_sets([t.encode() for t in texts])
            own = [i for i in range(len(texts) - 1) if not guest[i]]
            edited = [(texts[i][: len(texts[i]) - len(texts[i]) // 3] + texts[i + 1][: len(texts[i]) // 3]).encode() for i in own]
            edited_chunks = chunk_sets(edited)
            yield pd.DataFrame(
                {
                    "doc_id": rows["doc_id"].iloc[own].to_numpy(),
                    "n_chars": [len(texts[i]) for i in own],
                    "edited_sha256": [hashlib.sha256(t).hexdigest() for t in edited],
                    "fingerprint": [as_text(chunks[i]) for i in own],
                    "edited_fingerprint": [as_text(c) for c in edited_chunks],
                    "near_edited": [likeness(chunks[i], c) for i, c in zip(own, edited_chunks)],
                    "near_next": [likeness(chunks[i], chunks[i + 1]) for i in own],
                }
            )

    return _followed(docs.select("doc_id", "text")).mapInPandas(compare, _RESULT.format(id=dict(docs.dtypes)["doc_id"]))


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chunk fingerprints of every document, of an edited copy, and how alike they are."""
    return fingerprint_edits(read_table(spark, data_dir, "documents"))
