"""Ranked lexical search without an index: one automaton of all query terms scans the documents.

The terms of all items form an Aho-Corasick automaton in which every term is guarded by a space on
either side, so only whole terms match. A first scan counts, for every term, the documents that
hold it; a second one counts its occurrences in each document straight from the text, maps the
terms to the items that have them and keeps each item's best documents. Both scans send on no more
than totals and short lists, whatever the number of documents.

Items are searched in blocks of bounded size, each with an automaton of its own.
"""

from __future__ import annotations

import math
import string
from collections import Counter
from collections.abc import Iterable, Iterator
from operator import itemgetter

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm.common import read_table, stored
from marketlens.llm.ranking import Leaders, best_of_each

BEST = 10
# Terms are runs of ASCII letters and digits and all characters beyond ASCII.
_NO_TERM = "".join(chr(c) for c in range(128) if not chr(c).isalnum())
_TO_TERMS = bytes.maketrans((_NO_TERM + string.ascii_uppercase).encode(), b" " * len(_NO_TERM) + string.ascii_lowercase.encode())
# Bytes of the terms of one block of items, and numbers that a task scores at once.
_BLOCK_BYTES = 4_000_000
_AT_ONCE = 4_000_000
_DOCUMENTS, _TERMS = -1, -2


def terms_of(text: bytes | None) -> list[bytes]:
    """The terms of a UTF-8 text, A-Z in lower case; a null text has none."""
    return (text or b"").translate(_TO_TERMS).split()


def _automaton(terms: dict[bytes, int]) -> ahocorasick.Automaton:
    """Finds the given terms, with their numbers, in what :func:`_guarded` returns."""
    built = ahocorasick.Automaton()
    for term, number in terms.items():
        built.add_word(f" {term.decode('latin-1')} ", number)
    built.make_automaton()
    return built


def _guarded(text: bytes | None) -> tuple[str, int]:
    """A text with spaces around each of its terms, one character a byte, and its number of terms."""
    plain = (text or b"").translate(_TO_TERMS)
    return f" {plain.decode('latin-1')} ", len(plain.split())


def term_weight(documents: int, holding: int) -> int:
    """How much a term held by ``holding`` of the ``documents`` counts, in thousandths."""
    return math.floor(1000 * math.log((2 * documents + 2) / (2 * holding + 1)))


def _item_terms(items: DataFrame) -> DataFrame:
    """``item`` (text) and ``terms``, its different terms; items that share an id are one."""

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [(item, term) for item, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()) for term in set(terms_of(text))]
            yield pa.RecordBatch.from_arrays(
                [pa.array([x[0] for x in found], pa.string()), pa.array([x[1] for x in found], pa.binary())], names=["item", "term"]
            )

    pairs = items.select(F.col("item_id").cast("string").alias("item"), F.col("text").cast("binary")).mapInArrow(split, "item string, term binary")
    return pairs.where("item is not null").groupBy("item").agg(F.collect_set("term").alias("terms"))


def _term_counts(docs: DataFrame, terms: list[bytes]) -> dict[int, int]:
    """For each term's number, the documents that hold it; also the number of documents with any
    term at all and of all their terms."""
    shared = docs.sparkSession.sparkContext.broadcast(_automaton({t: i for i, t in enumerate(terms)}))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton, totals = shared.value, Counter()
        for batch in batches:
            for text in batch.column(0):
                guarded, n = _guarded(text.as_py())
                if n:
                    totals.update(set(map(itemgetter(1), automaton.iter(guarded))))
                    totals[_DOCUMENTS] += 1
                    totals[_TERMS] += n
        yield pa.RecordBatch.from_arrays([pa.array(list(totals), pa.int64()), pa.array(list(totals.values()), pa.int64())], names=["term", "n"])

    found = docs.select(F.col("text").cast("binary")).mapInArrow(count, "term long, n long")
    return Counter({r.term: r.n for r in found.groupBy("term").agg(F.sum("n").alias("n")).collect()})


class _Scorer:
    """Turns term counts of documents into item scores, many documents at once."""

    def __init__(self, items: list[list[int]], weights: np.ndarray, documents: int, terms: int, k: int):
        """``items`` has the numbers of each item's terms."""
        self.weights, self.documents, self.terms = weights, documents, max(terms, 1)
        pairs = sorted((t, i) for i, its in enumerate(items) for t in its)
        self.items_of = np.array([i for _, i in pairs], np.int64)
        self.starts = np.searchsorted([t for t, _ in pairs], np.arange(len(weights) + 1))
        self.sizes = np.diff(self.starts)
        self.leaders, self.n_items = Leaders(len(items), k), len(items)
        self._clear()

    def _clear(self) -> None:
        self.ids, self.lengths, self.found, self.waiting = [], [], [], 0

    def add(self, doc: int, n_terms: int, counts: Counter) -> None:
        self.found += [(len(self.ids), t, tf) for t, tf in counts.items()]
        # 100 for a document of average length, towards 10 for shorter ones.
        self.lengths.append(10 + 90 * n_terms * self.documents // self.terms)
        self.ids.append(doc)
        self.waiting += self.n_items + int(self.sizes[list(counts)].sum())
        if self.waiting >= _AT_ONCE:
            self.score()

    def score(self) -> None:
        if self.found:
            doc, term, tf = np.array(self.found, np.int64).T
            parts = self.weights[term] * (1_000_000_000 * tf // (1000 * tf + 8 * np.array(self.lengths)[doc]))
            many = self.sizes[term]
            # Each term's part goes to all items that have the term.
            at = np.repeat(self.starts[term] - np.cumsum(many) + many, many) + np.arange(many.sum())
            cells = np.repeat(doc, many) * self.n_items + self.items_of[at]
            # Sums of whole numbers stay exact in doubles: even 300,000 terms keep them under 2**53.
            sums = np.bincount(cells, np.repeat(parts, many), minlength=1).astype(np.int64)
            hit = np.flatnonzero(sums)
            self.leaders.offer(hit % self.n_items, np.array(self.ids)[hit // self.n_items], sums[hit])
        self._clear()


def _scored(docs: DataFrame, names: list[str], items: list[list[bytes]], k: int) -> DataFrame:
    """``item, doc_id, score``: the best documents of each task for one block of items."""
    terms = sorted({t for its in items for t in its})
    totals = _term_counts(docs, terms)
    weights = np.array([term_weight(totals[_DOCUMENTS], totals[i]) for i in range(len(terms))], np.int64)
    # Terms that no document holds, or nearly all, add nothing to any score.
    telling = {t: i for i, t in enumerate(terms) if totals[i] and weights[i] > 0}
    numbered = [[telling[t] for t in its if t in telling] for its in items]
    shared = docs.sparkSession.sparkContext.broadcast((_automaton(telling), names, numbered, weights, totals[_DOCUMENTS], totals[_TERMS]))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton, names, numbered, weights, documents, terms = shared.value
        scorer = _Scorer(numbered, weights, documents, terms, k)
        for batch in batches:
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                guarded, n = _guarded(text.as_py())
                counts = Counter(map(itemgetter(1), automaton.iter(guarded)))
                if counts:
                    scorer.add(doc, n, counts)
        scorer.score()
        at, ids, scores = scorer.leaders.entries()
        yield pa.RecordBatch.from_arrays([pa.array([names[i] for i in at], pa.string()), pa.array(ids), pa.array(scores)], names=["item", "doc_id", "score"])

    if not telling:
        return docs.sparkSession.createDataFrame([], "item string, doc_id long, score long")
    named = docs.where("doc_id is not null").select(F.col("doc_id").cast("long"), F.col("text").cast("binary"))
    return named.mapInArrow(scan, "item string, doc_id long, score long")


def _blocks(items: DataFrame) -> Iterable[tuple[list[str], list[list[bytes]]]]:
    """Names and terms of the items, in blocks of bounded size."""
    sized = stored(items, "search_items")
    total = sized.agg(F.sum(F.aggregate("terms", F.lit(0).cast("long"), lambda n, t: n + F.length(t) + 1))).first()[0] or 0
    blocks = -(-total // _BLOCK_BYTES)
    for block in range(blocks):
        found = sized.where(F.pmod(F.xxhash64("item"), F.lit(blocks)) == block).orderBy("item").collect()
        if found:
            yield [r["item"] for r in found], [[bytes(t) for t in r["terms"]] for r in found]


def best_documents(docs: DataFrame, items: DataFrame, k: int = BEST) -> DataFrame:
    """The ``k`` documents that match each item best by its terms.

    ``docs`` has ``doc_id, text`` and ``items`` has ``item_id, text``. Returns ``item_id, rank,
    doc_id, score`` for scores above 0, ties to the smaller id. A document scores for each different
    term it shares with the item: more for terms that few documents hold and, with falling returns,
    for repeats; long documents need more of them. Null and empty texts have no terms and count
    nowhere. Items that share an id are one item with the terms of all; those without an id are
    left out, and so are documents without one, which only count in the statistics. Documents that
    share an id are ranked one by one.
    """
    found = [stored(_scored(docs, names, terms, k), "search_results") for names, terms in _blocks(_item_terms(items))]
    if not found:
        found = [docs.sparkSession.createDataFrame([], "item string, doc_id long, score long")]
    every = found[0]
    for more in found[1:]:
        every = every.unionByName(more)
    best = best_of_each(every, "item", "doc_id", k)
    return best.select(F.col("item").cast(items.schema["item_id"].dataType).alias("item_id"), "rank", "doc_id", "score")


def benchmark_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return best_documents(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
