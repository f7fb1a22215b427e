"""Benchmark windows, mixing, chunk boundaries and language filters against plain Python versions.

All texts are made up.
"""

import hashlib
import itertools
import math
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from marketlens.llm import chunk_fingerprints, decontamination, language_id, source_mixing


def _words(text):
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)


def _overlap_by_hand(docs, items, window):
    result = []
    for doc_id, text in docs:
        words, hit, found = _words(text), set(), set()
        for item_id, item in items:
            wanted = _words(item)
            size = min(window, len(wanted))
            windows = {tuple(wanted[i : i + size]) for i in range(len(wanted) - size + 1)} if size else set()
            for i in range(len(words) - size + 1):
                if tuple(words[i : i + size]) in windows:
                    hit |= set(range(i, i + size))
                    found.add(item_id)
        digest = hashlib.sha256(",".join(sorted(found)).encode()).hexdigest()
        result.append((doc_id, len(words), len(hit), len(found), digest, bool(hit)))
    return sorted(result)


@pytest.mark.parametrize("seed", [1, 2])
def test_benchmark_windows(spark, seed):
    rng = random.Random(seed)
    vocabulary = ["a", "B", "b", "é", "É", "7", "long", "der"]
    text = lambda n: "".join(rng.choice(vocabulary) + rng.choice([" ", ", ", "\n", "_", "-"]) for _ in range(n))
    items = [(f"i{n}", text(rng.randint(1, 9))) for n in range(25)] + [("i3", text(6)), ("none", None), ("blank", " - "), ("Z,1", "a b b")]
    docs = [(n, text(rng.randint(0, 40))) for n in range(120)] + [(200, None), (201, ""), (202, "a " * 3000), (203, "!?")]
    got = decontamination.contamination(
        spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id string, text string"), window=4
    )
    assert sorted(tuple(r) for r in got.drop("text_key").collect()) == _overlap_by_hand(docs, items, 4)


def _targets_by_hand(sizes):
    """Shares by weight 1, 2, 3, ...; whatever is above three times a source's size goes to the others."""
    weights = {s: i % 3 + 1 for i, s in enumerate(sorted(sizes, key=lambda s: (s is None, s or "")))}
    full, left = {}, sum(sizes.values())
    while True:
        rest = [s for s in weights if s not in full]
        level = (left - sum(full.values())) / sum(weights[s] for s in rest)
        above = {s: 3 * sizes[s] for s in rest if level * weights[s] > 3 * sizes[s]}
        if not above:
            return {s: full.get(s, level * weights[s]) for s in weights}
        full |= above


def _mix_by_hand(docs, order):
    """Words taken from each document when the schedule is followed slot by slot."""
    sizes = {}
    for _, source, size in docs:
        sizes[source] = sizes.get(source, 0) + size
    targets, plan = _targets_by_hand(sizes), []
    for source, target in targets.items():
        size = sizes[source]
        if size:
            block = max(1, min(source_mixing.BLOCK_TOKENS, size // source_mixing.MIN_BLOCKS))
            blocks, passes = -(-size // block), math.floor(target / size)
            plan.append((source, block, blocks, passes * blocks + math.floor((target - passes * size) / block + 0.5)))
    total, until, times = sum(p[3] for p in plan), 0, {}
    for source, _, blocks, slots in plan:
        taken = 0
        for slot in range(2 * total + 16):
            point = slot * 0.6180339887498949 % 1
            if until / total <= point < (until + slots) / total and taken < slots:
                key = source, taken % blocks
                times[key] = times.get(key, 0) + 1
                taken += 1
        until += slots
    lengths, result = {source: block for source, block, *_ in plan}, {doc_id: 0 for doc_id, *_ in docs}
    for source, block in lengths.items():
        words = [doc_id for doc_id, s, size in sorted(docs, key=lambda d: order[d[0]]) if s == source for _ in range(size)]
        for i, doc_id in enumerate(words):
            result[doc_id] += times.get((source, i // block), 0)
    return targets, result


def test_mix_follows_the_schedule(spark, monkeypatch):
    monkeypatch.setattr(source_mixing, "_SLOTS_A_BUCKET", 50)
    rng = random.Random(3)
    sources = ["hot"] * 6 + ["b", "é", "tiny", None]
    rows = [(n, s, rng.randint(0, 3 if s == "tiny" else 60)) for n, s in enumerate(rng.choices(sources, k=400))] + [(900, "empty", 0), (901, "b", 4000)]
    docs = spark.createDataFrame([(n, s, "w " * size) for n, s, size in rows], "doc_id long, source string, text string")
    order = {r[0]: r[1] for r in docs.select("doc_id", F.xxhash64("doc_id", F.lit("mix"))).collect()}
    targets, taken = _mix_by_hand(rows, order)
    got = source_mixing.mix_sources(docs).collect()
    assert {r.doc_id: r.taken for r in got} == taken and len(got) == len(rows)
    assert all(math.isclose(r.target, targets[r.source], abs_tol=1e-6) for r in got)


def test_mixed_text_gives_the_words_that_documents_are_counted_with(spark):
    rng = random.Random(4)
    # Made-up numbered words with white space of several kinds.
    text = lambda n: "".join(rng.choice([" ", "\n", " \t"]) + f"{n}.{i}" for i in range(rng.randint(0, 900)))
    rows = [(n, rng.choice(["hot", "hot", "b", None]), text(n)) for n in range(60)] + [(70, "b", None), (71, "b", "  "), (1, "b", "one id, two texts")]
    docs = spark.createDataFrame(rows + rows[:1], "doc_id long, source string, text string")
    taken, words, slots = {}, {}, {}
    for r in source_mixing.mix_sources(docs).collect():
        taken[r.doc_id] = taken.get(r.doc_id, 0) + r.taken
    for r in source_mixing.mixed_text(docs).collect():
        found = r.text.split()
        words.setdefault(r.doc_id, []).extend(found)
        slots.setdefault(r.slot, []).append((r.place, len(found), r.source))
        assert any(r.text in (t or "") for n, _, t in rows if n == r.doc_id)
    assert {n: len(w) for n, w in words.items()} == {n: t for n, t in taken.items() if t}
    for stretches in slots.values():  # a slot is read without a gap, from one source
        ends = [0, *itertools.accumulate(length for _, length, _ in sorted(stretches, key=lambda s: s[0]))]
        assert [place for place, *_ in sorted(stretches, key=lambda s: s[0])] == ends[:-1]
        assert len({source for *_, source in stretches}) == 1


def _cuts_by_hand(text):
    """Ends of the chunks of one text, looking at one byte at a time."""
    c, ends, start = chunk_fingerprints, [], 0
    for end in range(1, len(text) + 1):
        length = end - start
        window = text[max(0, end - 32) : end]
        value = sum(int(c._GEAR[b]) << age for age, b in enumerate(reversed(window))) % (1 << 32)
        bits = c._BEFORE_USUAL if length < c.USUAL else c._AFTER_USUAL
        if end == len(text) or length == c.LONGEST or (length >= c.SHORTEST and value >> (32 - bits) == 0):
            ends.append(end)
            start = end
    return ends


def test_chunk_boundaries():
    rng = random.Random(4)
    texts = [bytes(rng.choices(b"etaoin shr\xc3\xa9", k=rng.choice([0, 1, 15, 16, 40, 129, 900]))) for _ in range(60)] + [b"\0" * 700, b"ab" * 400]
    owner, start, end = chunk_fingerprints._cuts(texts)
    for i, text in enumerate(texts):
        assert end[owner == i].tolist() == _cuts_by_hand(text)
        assert start[owner == i].tolist() == [0, *_cuts_by_hand(text)][:-1]


def test_language_filters_give_the_share_of_known_ngrams():
    """More languages than bits in a word, so that two masks are needed."""
    rng = random.Random(5)
    letters = "abcdefghijklmnopqrstuvwxyzéñß"
    texts = ["".join(rng.choices(letters, k=rng.randint(1, 300))) for _ in range(40)] + [None, "", "12 !"]
    grams, owner, _ = language_id.letter_grams(texts)
    pool = np.unique(grams)
    known = {f"l{i:02d}": np.array(rng.sample(pool.tolist(), len(pool) // 3), np.uint64) for i in range(70)}
    shares, has_letter = language_id.LanguageFilters.build(known).shares(texts)
    for i, text in enumerate(texts):
        own = grams[owner == i]
        exact = [np.isin(own, g).mean() if len(own) else 0 for g in known.values()]
        assert np.allclose(shares[i], exact, atol=0.05)
        assert has_letter[i] == bool(text and text.isalpha())
