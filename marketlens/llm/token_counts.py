"""Count byte-level BPE tokens by merging many pre-tokens at once.

Texts are split into pre-tokens, whose bytes are held end to end in one array. In each round every
pre-token merges its lowest-ranked pair, wherever it occurs, until none has a known pair; the
symbols that survive are its tokens. A pre-token always gives the same count, so counts are kept
for the batches that follow, up to a bound.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from dataclasses import astuple, dataclass

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm.common import read_table

TOKENIZER_FILE = "byte_bpe_50k.json"
MAX_TOKENS = 1024
KEPT_COUNTS = 500_000  # pre-tokens whose counts a worker remembers
# The split of byte-level BPE: contractions, words, numbers and other signs with one space before
# them, and white space.
_SPLIT = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
    r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+"
)
_NO_PAIR = np.iinfo(np.int64).max
_WHOLE = -(1 << 50)  # stands for a count where the text must be split as a whole


def _byte_letters() -> list[str]:
    """The letter that stands for each byte in the vocabulary: printable bytes for themselves,
    the others for the characters from 256 on, in order."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return [chr(b if b in printable else next(others)) for b in range(256)]


@dataclass
class Merges:
    """A vocabulary's merges: pairs of ids as sorted keys, with their ranks and merged ids."""

    byte_ids: np.ndarray
    keys: np.ndarray
    ranks: np.ndarray
    merged: np.ndarray
    special: list[str]

    @classmethod
    def from_file(cls, path: str) -> Merges:
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        vocab = spec["model"]["vocab"]
        pairs = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in spec["model"]["merges"]]
        keys = np.array([(vocab[a] << 32) | vocab[b] for a, b in pairs], dtype=np.int64)
        merged = np.array([vocab[a + b] for a, b in pairs], dtype=np.int64)
        order = np.argsort(keys)
        byte_ids = np.array([vocab[c] for c in _byte_letters()], dtype=np.int64)
        special = [t["content"] for t in spec.get("added_tokens", [])]
        return cls(byte_ids, keys[order], order, merged[order], special)

    def find(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rank of each pair (or ``_NO_PAIR``) and the place of its merge."""
        key = (left << 32) | right
        at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
        return np.where(self.keys[at] == key, self.ranks[at], _NO_PAIR), at

    def count(self, words: list[bytes]) -> np.ndarray:
        """The number of tokens of each of ``words`` (none empty)."""
        if not words:
            return np.zeros(0, np.int64)
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        symbols = self.byte_ids[np.frombuffer(b"".join(words), np.uint8)]
        row = np.repeat(np.arange(len(words)), lengths)
        counts = lengths.copy()
        # Rank and merge of the pair that each symbol forms with the next one of its word.
        last = np.r_[row[1:] != row[:-1], True]
        rank, at = self.find(symbols, np.roll(symbols, -1))
        rank[last] = _NO_PAIR
        while len(symbols):
            starts = np.flatnonzero(np.r_[True, last[:-1]])
            sizes = np.diff(starts, append=len(row))
            lowest = np.repeat(np.minimum.reduceat(rank, starts), sizes)
            live = lowest != _NO_PAIR
            places = np.flatnonzero((rank == lowest) & live)
            if not len(places):
                break
            # Of overlapping pairs, as in "aaa", every other one merges, from the left.
            first = np.r_[True, np.diff(places) > 1]
            run = np.flatnonzero(first)[np.cumsum(first) - 1]
            places = places[(np.arange(len(places)) - run) % 2 == 0]
            symbols[places] = self.merged[at[places]]
            last[places] = last[places + 1]
            counts -= np.bincount(row[places], minlength=len(counts))
            changed = np.zeros(len(row), bool)
            changed[places] = True
            changed[places[places > 0] - 1] = True
            # Words without a known pair are done and leave the arrays.
            live[places + 1] = False
            symbols, row, last, rank, at, changed = (x[live] for x in (symbols, row, last, rank, at, changed))
            anew = np.flatnonzero(changed)
            rank[anew], at[anew] = self.find(symbols[anew], symbols[np.minimum(anew + 1, len(symbols) - 1)])
            rank[last] = _NO_PAIR
        return counts


class TokenCounter:
    """Counts the tokens of texts, remembering the counts of words.

    A space before a character other than white space always begins a pre-token, so a text can be
    cut there and each piece counted on its own. Texts with white space after a space are split as
    a whole.
    """

    def __init__(self, merges: Merges) -> None:
        self.merges = merges
        self.special = regex.compile("|".join(map(regex.escape, merges.special))) if merges.special else None
        self.known: dict[str, int] = {}  # by what follows the space

    def _count_pieces(self, pieces: list[str]) -> list[int]:
        """Tokens of each piece, whose pre-tokens are merged together."""
        split = [_SPLIT.findall(piece) for piece in pieces]
        unique = list({x for found in split for x in found})
        counts = dict(zip(unique, self.merges.count([x.encode() for x in unique]).tolist()))
        return [sum(map(counts.__getitem__, found)) for found in split]

    def count_all(self, texts: list[str | None], block_chars: int = 4_000_000) -> Iterator[int]:
        """Counts in order; texts are taken together until they have ``block_chars`` characters."""
        block: list[str] = []
        size = 0
        for text in texts:
            block.append(text or "")
            size += len(text or "")
            if size >= block_chars:
                yield from self._block(block)
                block, size = [], 0
        yield from self._block(block)

    def _block(self, texts: list[str]) -> list[int]:
        if len(self.known) > KEPT_COUNTS:
            self.known.clear()
        parts = [self.special.split(text) if self.special else [text] for text in texts]
        words = [part.split(" ") for text in parts for part in text]
        new = list(set().union(*(x[1:] for x in words)) - self.known.keys())
        self.known.update(zip(new, self._count_pieces([f" {x}" for x in new])))
        # White space after a space belongs to the piece before it.
        joined = {x for x in new if not x or x[0].isspace()}
        self.known.update(dict.fromkeys(joined, _WHOLE))
        totals = [sum(map(self.known.__getitem__, x[1:])) for x in words]
        rest = [x[0] if total >= 0 else " ".join(x) for x, total in zip(words, totals)]
        counts = iter([max(total, 0) + n for total, n in zip(totals, self._count_pieces(rest))])
        return [len(text) - 1 + sum(next(counts) for _ in text) for text in parts]


def token_count(spark: SparkSession, text: str, tokenizer: str) -> Column:
    """The number of tokens of a text column; 0 for null. ``tokenizer`` is a local file, read once
    on the driver; its few megabytes of merges are sent to the executors."""
    merges = spark.sparkContext.broadcast(astuple(Merges.from_file(tokenizer)))

    @F.pandas_udf("long")
    def count(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        counter = TokenCounter(Merges(*merges.value))
        for texts in batches:
            yield pd.Series(list(counter.count_all(texts.tolist())), dtype="int64")

    return count(F.col(text))


def count_tokens(docs: DataFrame, tokenizer: str, max_tokens: int = MAX_TOKENS) -> DataFrame:
    """Per row of ``docs``: ``doc_id, n_bytes, n_tokens, over_limit``.

    No begin or end tokens are added, and a special token's string in a text is that one token. A
    null or empty text has no bytes and no tokens.
    """
    tokens = token_count(docs.sparkSession, "text", tokenizer)
    n_bytes = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    return docs.select("doc_id", n_bytes.alias("n_bytes"), tokens.alias("n_tokens")).withColumn(
        "over_limit", F.col("n_tokens") > max_tokens
    )


def document_tokens(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokens of every document under the byte-level BPE vocabulary of 50,257 tokens.

    ``tokenizer_dir`` holds the vocabulary file; the default is the environment's TOKENIZER_DIR.
    """
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return count_tokens(read_table(spark, data_dir, "documents"), os.path.join(folder, TOKENIZER_FILE))
