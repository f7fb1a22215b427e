"""Find every byte string of 50 bytes that an earlier document also has, by a depth-limited sort.

Suffixes are ordered only through their first 50 bytes, so equal groups are exactly the repeated
windows. The passes go from coarse to fine:

1. Suffixes are dealt out by a digit that depends on their 50 bytes alone: the smallest hash among
   the 8-byte strings inside. Neighbouring suffixes mostly share it, so they travel as one fragment
   of text, and equal suffixes meet wherever they come from.
2. Each task orders the suffixes of a part by their first eight bytes; those that are alone with
   them are done.
3. The rest are ordered by the next eight bytes within their group, and so on through all 50.

A fragment that occurs in many documents of one block of text is sent once, with the smallest id;
the block already knows the answer for the others. So a passage that most documents share does not
gather in one task, and where fragments of all blocks meet, equal ones are again ordered once.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm.common import read_table, stored

DEPTH = 50  # bytes
_CORE = 8  # bytes of the strings whose smallest hash deals out a suffix
_BLOCK_BYTES = 2 << 20
_BUCKET_BYTES = 14 << 20  # text whose suffixes one task orders
_PARTS = 16  # of a bucket, ordered one after another
_NO_ID = (1 << 63) - 1  # a row without an id counts as the last
_MIX = np.uint64(0x9E3779B97F4A7C15)
_WORDS = (*range(0, DEPTH - 7, 8), DEPTH - 8)  # places of the 8-byte words that cover 50 bytes


def _words(data: np.ndarray) -> np.ndarray:
    """The 8-byte word at every place of ``data``."""
    return np.ndarray((max(len(data) - 7, 0),), ">u8", data, 0, (1,))


def _mixed(x: np.ndarray) -> np.ndarray:
    x = x * _MIX
    return (x ^ (x >> np.uint64(32))) * _MIX


def _digit(words: np.ndarray, at: np.ndarray) -> np.ndarray:
    """A 64-bit digit of the 50 bytes from each place."""
    digit = np.zeros(len(at), np.uint64)
    for i in _WORDS:
        digit = _mixed(digit ^ words[at + i].astype(np.uint64))
    return digit


def _fragments(data: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of neighbouring suffixes with the same smallest core: first place, number of suffixes,
    and the core's hash. ``ends`` has, for every place, where its text ends."""
    cores = _mixed(_words(data).astype(np.uint64)) >> np.uint64(24) << np.uint64(24)
    least = cores | np.arange(len(cores), dtype=np.uint64)  # of equal cores the first counts
    width = DEPTH - _CORE + 1
    span = 1
    while 2 * span <= width:
        least = np.minimum(least[:-span], least[span:])
        span *= 2
    least = np.minimum(least[: len(least) - (width - span)], least[width - span :])
    place = np.flatnonzero(np.arange(len(least)) + DEPTH <= ends[: len(least)])
    least, end = least[place], ends[place]
    new = np.flatnonzero(np.r_[True, (least[1:] != least[:-1]) | (end[1:] != end[:-1])][: len(place)])
    return place[new], np.diff(new, append=len(place)), least[new] >> np.uint64(24)


def _pack(*arrays: np.ndarray) -> bytes:
    return zstandard.ZstdCompressor(level=3).compress(pickle.dumps(arrays, protocol=5))


def _unpack(body: bytes) -> tuple:
    return pickle.loads(zstandard.ZstdDecompressor().decompress(body))


def _taken(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The bytes of several stretches of ``data``, end to end."""
    before = np.cumsum(lengths) - lengths
    return data[np.repeat(starts - before, lengths) + np.arange(lengths.sum())]


def _settled(data: np.ndarray, start: np.ndarray, count: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """The fragments that equal one of a smaller id, which then stands for them."""
    # A fragment is shorter than two windows, so its first and its last one cover it.
    words, last = _words(data), start + count - 1
    order = np.lexsort((ids, _digit(words, last), _digit(words, start)))
    a, b = order[:-1], order[1:]
    same = count[a] == count[b]
    for i in _WORDS:
        same &= (words[start[a] + i] == words[start[b] + i]) & (words[last[a] + i] == words[last[b] + i])
    head = np.r_[True, ~same]
    smallest = ids[order][np.flatnonzero(head)[np.cumsum(head) - 1]]
    return order[ids[order] > smallest]


def _deal(texts: list[bytes], offsets: list[int], ids: np.ndarray, tags: np.ndarray, buckets: int) -> Iterator[tuple[int, bytes]]:
    """The fragments of a block of texts by bucket, and the spans that the block itself settles."""
    sizes = np.array([len(t) for t in texts], np.int64)
    data = np.frombuffer(b"".join(texts) + bytes(DEPTH), np.uint8)
    begins = np.cumsum(sizes) - sizes
    start, count, core = _fragments(data, np.append(np.repeat(begins + sizes, sizes), np.zeros(DEPTH, np.int64)))
    if not len(start):
        return
    owner = np.searchsorted(begins + sizes, start, side="right")
    place = start - begins[owner] + np.array(offsets, np.int64)[owner]

    settled = _settled(data, start, count, ids[owner])
    if len(settled):
        of = owner[settled]
        yield int(core[0] % np.uint64(buckets)), _pack(ids[of], tags[of], place[settled], place[settled] + count[settled] + DEPTH - 1)
    keep = np.ones(len(start), bool)
    keep[settled] = False
    start, count, owner, place = start[keep], count[keep], owner[keep], place[keep]
    digit = _mixed(core[keep])
    bucket = (digit >> np.uint64(8)) % np.uint64(buckets)
    part = (digit % np.uint64(_PARTS)).astype(np.uint8)
    order = np.lexsort((part, bucket))
    for rows in np.split(order, np.flatnonzero(np.diff(bucket[order])) + 1):
        docs, of = np.unique(owner[rows], return_inverse=True)
        counts = np.bincount(part[rows], minlength=_PARTS)
        body = _taken(data, start[rows], count[rows] + DEPTH - 1)
        yield int(bucket[rows[0]]), _pack(
            ids[docs], tags[docs], counts, of.astype(np.uint32), place[rows].astype(np.uint32), count[rows].astype(np.uint8), body
        )


def _pieces(batches: Iterator[pd.DataFrame]) -> Iterator[list[tuple[bytes, int, int, int]]]:
    """Texts with their offset, id and tag, in blocks of bounded size; a long text is cut into
    pieces that overlap by all but one byte of a window."""
    block, size = [], 0
    for batch in batches:
        for doc_id, tag, text in zip(batch["doc_id"].tolist(), batch["tag"].tolist(), batch["text"]):
            whole = text.encode()
            for offset in range(0, max(len(whole) - DEPTH + 1, 0), _BLOCK_BYTES):
                piece = whole[offset : offset + _BLOCK_BYTES + DEPTH - 1]
                block.append((piece, offset, doc_id, tag))
                size += len(piece)
                if size >= _BLOCK_BYTES:
                    yield block
                    block, size = [], 0
    if block:
        yield block


def _equal_groups(data: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The suffixes (places ``at`` of ``data``) that equal another one through 50 bytes, ordered,
    and whether each begins a group.

    Every pass orders by the next eight bytes within the groups of the passes before, and drops
    suffixes that are alone by then. Groups that still agree stay as they are.
    """
    words = _words(data)
    digit = words[at].astype(np.uint64)
    rows = np.argsort(digit)
    digit = digit[rows]
    head = np.r_[True, digit[1:] != digit[:-1]][: len(rows)]
    for i in _WORDS[1:]:
        alone = head & np.r_[head[1:], True][: len(rows)]
        rows, head = rows[~alone], head[~alone]
        digit = words[at[rows] + i].astype(np.uint64)
        splits = np.flatnonzero((digit[1:] != digit[:-1]) & ~head[1:])
        if len(splits):
            group = np.cumsum(head)
            split = np.zeros(group[-1] + 1, bool)
            split[group[splits]] = True
            some = np.flatnonzero(split[group])
            # Group and rank of the digit in one number sort faster than the two apart.
            by_digit = np.argsort(digit[some])
            rank = np.empty(len(some), np.int64)
            rank[by_digit] = np.arange(len(some))
            order = some[by_digit[np.sort(group[some] << 32 | rank) & 0xFFFFFFFF]]
            rows[some], digit[some] = rows[order], digit[order]
            head[1:] |= digit[1:] != digit[:-1]
    alone = head & np.r_[head[1:], True][: len(rows)]
    return rows[~alone], head[~alone]


def _repeats(parts: list[tuple[np.ndarray, ...]]) -> pd.DataFrame:
    """Spans of the fragments whose windows also start in a document with a smaller id."""
    ids, tags, place, count, body = (np.concatenate(x) for x in zip(*parts))
    lengths = count + DEPTH - 1
    begins = np.cumsum(lengths) - lengths
    if not len(count):
        return _spans(ids, tags, place, place)
    # Blocks of text each send a common passage once; here one of them stands for all.
    settled = _settled(body, begins, count, ids)
    whole = _spans(ids[settled], tags[settled], place[settled], place[settled] + lengths[settled])
    ids, tags, place, count, begins = (np.delete(x, settled) for x in (ids, tags, place, count, begins))
    window = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
    owner = np.repeat(np.arange(len(count)), count)
    rows, head = _equal_groups(body, begins[owner] + window)
    if not len(rows):
        return whole
    of = ids[owner[rows]]
    smallest = np.minimum.reduceat(of, np.flatnonzero(head))[np.cumsum(head) - 1]
    later = np.sort(rows[of > smallest])
    # Neighbouring windows of a fragment make one span.
    new = np.flatnonzero(np.r_[True, (np.diff(later) > 1) | (np.diff(owner[later]) > 0)][: len(later)])
    first, last = later[new], later[np.append(new[1:], len(later))[: len(new)] - 1]
    found = _spans(ids[owner[first]], tags[owner[first]], place[owner[first]] + window[first], place[owner[last]] + window[last] + DEPTH)
    return pd.concat([whole, found])


def _spans(ids: np.ndarray, tags: np.ndarray, start: np.ndarray, end: np.ndarray) -> pd.DataFrame:
    return pd.DataFrame({"doc_id": ids, "tag": tags, "span": (start.astype(np.int64) << 32) | end.astype(np.int64)})


def _order_bucket(rows: pd.DataFrame) -> pd.DataFrame:
    found, bodies = [], []
    for body in rows["body"]:
        arrays = _unpack(body)
        if len(arrays) == 4:  # settled where it was read
            found.append(_spans(*arrays))
        else:
            bodies.append(arrays)
    for part in range(_PARTS):
        chosen = []
        for ids, tags, counts, of, place, count, body in bodies:
            to = np.cumsum(counts)[part]
            own = slice(to - counts[part], to)
            ends = np.cumsum(count.astype(np.int64) + DEPTH - 1)
            left, right = (ends[own.start - 1] if own.start else 0), (ends[own.stop - 1] if own.stop else 0)
            chosen.append((ids[of[own]], tags[of[own]], place[own].astype(np.int64), count[own].astype(np.int64), body[left:right]))
        if chosen:
            found.append(_repeats(chosen))
    return pd.concat(found)


def repeated_spans(docs: DataFrame) -> DataFrame:
    """``doc_id, tag, span`` for stretches of text that a document with a smaller id also has.

    ``span`` is the first byte times 2**32 plus the byte after the last; spans of a document may
    overlap. ``tag`` is the text's CRC-32 and tells apart documents that share an id, which are
    compared as equals. A null ``doc_id`` is returned as the largest long and counts as the last.
    """
    texts = docs.where(F.octet_length("text") >= DEPTH).select(
        F.coalesce("doc_id", F.lit(_NO_ID)).cast("long").alias("doc_id"), F.crc32("text").alias("tag"), "text"
    )
    total = texts.agg(F.sum(F.octet_length("text").cast("long"))).first()[0] or 0
    buckets = total // _BUCKET_BYTES + 1

    def deal(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for block in _pieces(batches):
            pieces, offsets, ids, tags = zip(*block)
            dealt = _deal(list(pieces), list(offsets), np.array(ids, np.int64), np.array(tags, np.int64), buckets)
            yield pd.DataFrame(list(dealt), columns=["bucket", "body"])

    fragments = texts.mapInPandas(deal, "bucket int, body binary")
    return fragments.groupBy("bucket").applyInPandas(_order_bucket, "doc_id long, tag long, span long")


def _without(texts: pd.Series, spans: pd.Series) -> pd.DataFrame:
    """What is left of each text, as bytes, when its spans are cut out."""
    rows = []
    for text, cuts in zip(texts, spans):
        whole, kept, removed, runs, at = text.encode(), [], 0, 0, 0
        for cut in np.sort(cuts).tolist() if cuts is not None else ():
            start, end = cut >> 32, cut & 0xFFFFFFFF
            if start > at or not runs:
                kept.append(whole[at:start])
                runs += 1
                at = start
            removed += max(end - at, 0)
            at = max(at, end)
        kept.append(whole[at:])
        rows.append((removed, runs, b"".join(kept)))
    return pd.DataFrame(rows, columns=["n_removed", "n_spans", "kept"])


def remove_repeats(docs: DataFrame) -> DataFrame:
    """What stays of each document without the strings of 50 bytes that earlier ones have.

    Returns ``doc_id, n_bytes, n_removed, n_spans`` (removed runs) and ``kept``, the bytes that stay,
    one row per row of ``docs``. A cut can fall inside a character, so ``kept`` is binary. Texts are
    judged as given, not as others leave them. A null text is empty; rows that share an id don't
    remove each other's text; a row without an id comes after all others.
    """
    spans = stored(repeated_spans(docs), "repeated_spans")
    cuts = spans.groupBy(F.col("doc_id").alias("_id"), F.col("tag").alias("_tag")).agg(F.collect_list("span").alias("spans"))
    whole = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    without = F.pandas_udf(_without, "n_removed long, n_spans long, kept binary")
    on = (F.coalesce(whole["doc_id"], F.lit(_NO_ID)) == cuts["_id"]) & (F.crc32(whole["text"]) == cuts["_tag"])
    return (
        whole.join(cuts, on, "left")
        .select("doc_id", F.octet_length("text").cast("long").alias("n_bytes"), without("text", "spans").alias("left"))
        .select("doc_id", "n_bytes", "left.*")
    )


def document_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document repeats 50 bytes or more of an earlier one, and a digest of the rest."""
    left = remove_repeats(read_table(spark, data_dir, "documents"))
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
