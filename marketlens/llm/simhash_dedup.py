"""Near-duplicate groups from SimHash fingerprints, found by the bytes that they share.

A fingerprint has eight positional bytes. Two fingerprints that differ in at most b bits share at
least 8 - b of them, the guaranteed number of matches. A pair reaches that number exactly if it
agrees on some choice of 8 - b positions, so the inverted index has one posting list for each
choice and its bytes: pairs of a list have passed the count filter, and no pair that shares fewer
bytes ever meets. Pairs are then verified bit by bit.

Equal fingerprints are one entry of the index. Within a posting list only the links that connect
it are kept: each fingerprint takes its neighbours out of those still unconnected, so a list of
many near copies gives one link each rather than all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm.common import attach, read_table, stored, text_key
from marketlens.llm.components import connected_components

SHINGLE_WORDS = 4
MAX_BITS = 4
_SEED = 42
_BLOCK_CHARS = 4_000_000
_FEW = 100  # fingerprints that are compared pair by pair


def shingle_hashes(text: str | None, words: int) -> list[int]:
    """Hashes of the text's word shingles, repeats included; A-Z count as a-z and words end at
    ASCII white space. A text of fewer words is one shingle; one without words has none."""
    found = (text or "").encode().lower().split()
    if not found:
        return []
    joined = b" ".join(found)
    ends = np.cumsum([len(x) + 1 for x in found])
    starts = np.concatenate(([0], ends[:-1]))
    first, last = starts[: max(len(found) - words + 1, 1)].tolist(), (ends[min(words, len(found)) - 1 :] - 1).tolist()
    digest = xxhash.xxh64_intdigest
    return [digest(joined[a:b], _SEED) for a, b in zip(first, last)]


def _majority_bits(hashes: list[list[int]]) -> np.ndarray:
    """One fingerprint for each list: the bits set in over half of its hashes; 0 if it is empty."""
    sizes = np.array([len(x) for x in hashes])
    out = np.zeros(len(hashes), dtype=">u8")
    full = np.flatnonzero(sizes)
    if len(full):
        flat = np.fromiter((h for x in hashes for h in x), dtype=np.uint64, count=sizes.sum()).astype(">u8")
        bits = np.unpackbits(flat.view(np.uint8).reshape(-1, 8), axis=1)
        starts = np.concatenate(([0], np.cumsum(sizes[full])[:-1]))
        ones = np.add.reduceat(bits, starts, axis=0, dtype=np.int32)
        out[full] = np.packbits(2 * ones > sizes[full, None], axis=1).view(">u8").ravel()
    return out.astype(np.uint64).view(np.int64)


def simhash(text: Column, words: int = SHINGLE_WORDS) -> Column:
    """The 64-bit fingerprint of a text column as a long."""

    @F.pandas_udf("long")
    def fingerprint(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            parts, block, size = [], [], 0
            for text in texts:
                block.append(shingle_hashes(text, words))
                size += len(text or "")
                if size >= _BLOCK_CHARS:
                    parts.append(_majority_bits(block))
                    block, size = [], 0
            parts.append(_majority_bits(block))
            yield pd.Series(np.concatenate(parts))

    return fingerprint(text)


def _links_by_pieces(fingerprints: np.ndarray, max_bits: int) -> set[tuple[int, int]]:
    """What :func:`connecting_links` returns, for a long list and with more links.

    The bits that vary in the list form twice ``max_bits`` pieces. A pair of at most ``max_bits``
    differing bits agrees on half of them, so it meets again among fingerprints that share these.
    """
    links = set()
    varying = int(np.bitwise_or.reduce(fingerprints ^ fingerprints[0])) & (2**64 - 1)
    bits = [1 << i for i in range(64) if varying >> i & 1]
    pieces = [sum(bits[i :: 2 * max_bits]) for i in range(2 * max_bits)]
    for chosen in combinations(pieces, max_bits):
        shared = fingerprints.view(np.uint64) & np.uint64(sum(chosen))
        order = np.argsort(shared, kind="stable")
        ends = np.flatnonzero(np.diff(shared[order])) + 1
        starts, sizes = np.append(0, ends), np.diff(np.concatenate(([0], ends, [len(order)])))
        sorted_, few = fingerprints[order], np.repeat(np.where(sizes <= _FEW, sizes, 0), sizes)
        place = np.arange(len(order)) - np.repeat(starts, sizes)
        for step in range(1, min(_FEW, sizes.max())):  # all short groups at once
            at = np.flatnonzero(place + step < few)
            at = at[np.bitwise_count((sorted_[at] ^ sorted_[at + step]).view(np.uint64)) <= max_bits]
            links.update(zip(sorted_[at].tolist(), sorted_[at + step].tolist()))
        for group in np.flatnonzero(sizes > _FEW):
            part = sorted_[starts[group] : starts[group] + sizes[group]]
            links.update(connecting_links(part, max_bits, len(part)))
    return links


def connecting_links(fingerprints: np.ndarray, max_bits: int, longest: int = 50_000) -> list[tuple[int, int]]:
    """Links of at most ``max_bits`` differing bits that connect whatever such links connect.

    Comparing all of a list takes quadratic time, so lists beyond ``longest`` are split first.
    """
    if len(fingerprints) > longest:
        return list(_links_by_pieces(fingerprints, max_bits))
    rest, links = np.sort(fingerprints), []
    while len(rest) > 1:
        reached, rest = [rest[0]], rest[1:]
        while reached and len(rest):
            one = reached.pop()
            near = np.bitwise_count((rest ^ one).view(np.uint64)) <= max_bits
            found, rest = rest[near].tolist(), rest[~near]
            links += [(int(one), x) for x in found]
            reached += found
    return links


def fingerprint_links(fingerprints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links ``a, b`` that connect all fingerprints (column ``fingerprint``, distinct) of at most
    ``max_bits`` differing bits, directly or over others."""
    if not 0 < max_bits < 8:
        raise ValueError("max_bits must be from 1 to 7")
    masks = [sum(0xFF << 8 * i for i in chosen) for chosen in combinations(range(8), 8 - max_bits)]
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    keys = F.array(*[F.struct(F.lit(i).alias("bytes_of"), F.col("fingerprint").bitwiseAND(F.lit(m)).alias("shared")) for i, m in enumerate(signed)])
    # Few fingerprints lie in few files, but each makes many entries.
    tasks = int(fingerprints.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    postings = fingerprints.repartition(tasks, "fingerprint").select("fingerprint", F.explode(keys).alias("key"))
    lists = postings.groupBy("key.bytes_of", "key.shared").agg(F.collect_list("fingerprint").alias("members"))

    @F.pandas_udf("array<struct<a:long,b:long>>")
    def links(members: pd.Series) -> pd.Series:
        return pd.Series([[{"a": a, "b": b} for a, b in connecting_links(np.asarray(x, np.int64), max_bits)] for x in members])

    return lists.where(F.size("members") > 1).select(F.explode(links("members")).alias("link")).select("link.a", "link.b").distinct()


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """Groups of documents whose fingerprints are linked by at most ``max_bits`` differing bits.

    Returns ``doc_id, text_key, fingerprint`` (long), ``group`` (a fingerprint that names the
    group) and ``component_id`` (the group's smallest doc_id), one row per row of ``docs``. A null
    text or one without words has fingerprint 0 and is linked like any other. A row without an id
    belongs to its group but never names it.
    """
    marked = stored(docs.select("doc_id", text_key().alias("text_key"), simhash(F.col("text"), shingle_words).alias("fingerprint")), "simhashes")
    distinct = stored(marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "distinct_simhashes")
    roots = connected_components(fingerprint_links(distinct.select("fingerprint"), max_bits))
    grouped = distinct.join(roots, F.col("fingerprint") == F.col("node"), "left").select(
        "fingerprint", "first_id", F.coalesce("root", "fingerprint").alias("group")
    )
    smallest = grouped.groupBy("group").agg(F.min("first_id").alias("component_id"))
    named = stored(grouped.join(smallest, "group").select("fingerprint", "group", "component_id"), "simhash_groups")
    return marked.join(named, "fingerprint").select("doc_id", "text_key", "fingerprint", "group", "component_id")


def one_of_each_group(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """``docs`` with one document of each near-duplicate group, the one with the smallest id."""
    groups = near_duplicates(docs, shingle_words, max_bits)
    order = F.struct(F.col("doc_id").isNull(), "doc_id", "text_key")
    first = groups.groupBy("group").agg(F.min(order).alias("first")).select("first.doc_id", "first.text_key", F.col("group").alias("_group"))
    # Rows alike in id and text are one document stored twice.
    return attach(docs, first, ["_group"]).where("_group is not null").dropDuplicates(["_group"]).drop("_group")


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    found = near_duplicates(read_table(spark, data_dir, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
