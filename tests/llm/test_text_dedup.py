"""Deduplication operators against brute force on small made-up texts, odd rows included."""

import random
import re

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from marketlens.llm import line_dedup, simhash_dedup, suffix_dedup
from marketlens.llm.components import connected_components

DOCS = "doc_id long, text string, lang string, source string, n_chars long, hash string, pos string"


def documents(spark, rows):
    """Rows of (doc_id, text) with further columns, two of them named like internal ones."""
    return spark.createDataFrame([(i, t, "en", "s", len(t or ""), "h", "p") for i, t in rows], DOCS)


@pytest.fixture(scope="module")
def texts():
    """Made-up texts with shared passages, copies, nulls, an empty, a long and a repeated row."""
    rng = random.Random(3)
    word = lambda: "".join(rng.choices("abcdeé", k=rng.randint(1, 7)))
    prose = lambda n: " ".join(word() for _ in range(n))
    passage, line = prose(40), prose(12)
    rows = [(i, prose(rng.randint(1, 120)) + (f"\n{passage}" if i % 3 == 0 else "") + (f"\n{line}\n" if i % 4 == 0 else "")) for i in range(30)]
    rows += [(100 + i, rows[7][1]) for i in range(3)]  # exact copies
    rows += [(110 + i, rows[8][1].replace("a", "b", i + 1)) for i in range(3)]  # near copies
    rows += [(200, None), (201, ""), (202, "und " * 400), (203, prose(4000) + passage), (204, "x"), (None, passage), (7, rows[7][1])]
    return rows


def test_repeated_bytes_match_brute_force(spark, texts):
    order = lambda i: (i is None, i or 0)
    first = {}
    for i, text in texts:
        data = (text or "").encode()
        for at in range(len(data) - 49):
            window = data[at : at + 50]
            first[window] = min(first.get(window, order(i)), order(i))
    want = []
    for i, text in texts:
        data = (text or "").encode()
        gone = np.zeros(len(data), bool)
        for at in range(len(data) - 49):
            if first[data[at : at + 50]] < order(i):
                gone[at : at + 50] = True
        runs = int((np.diff(np.r_[False, gone].astype(int)) == 1).sum())
        kept = bytes(b for b, g in zip(data, gone) if not g)
        want.append((i, len(data), int(gone.sum()), runs, kept))
    got = [(*r[:4], bytes(r.kept)) for r in suffix_dedup.remove_repeats(documents(spark, texts)).collect()]
    assert sorted(got, key=str) == sorted(want, key=str)


def test_long_texts_are_cut_into_overlapping_pieces(spark, monkeypatch):
    monkeypatch.setattr(suffix_dedup, "_BLOCK_BYTES", 100)
    rng = random.Random(5)
    whole = "".join(rng.choices("abcdefgh", k=1000))
    got = suffix_dedup.remove_repeats(documents(spark, [(1, whole), (2, "start " + whole[130:930] + " end")]))
    assert [(r.n_removed, r.n_spans) for r in got.orderBy("doc_id").collect()] == [(0, 0), (800, 1)]


def _simhash(text):
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    shingles = [" ".join(words[i : i + 4]) for i in range(max(len(words) - 3, 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_copies_match_brute_force(spark, texts):
    got = simhash_dedup.near_duplicates(documents(spark, texts)).collect()
    prints = sorted((i if i is not None else -1, _simhash(t)) for i, t in texts)
    assert sorted((r.doc_id if r.doc_id is not None else -1, r.fingerprint % 2**64) for r in got) == prints
    group = {p: {p} for _, p in prints}
    for a in group:
        for b in list(group):
            if (a ^ b).bit_count() <= 4 and group[a] is not group[b]:
                joined = group[a] | group[b]
                for p in joined:
                    group[p] = joined
    smallest = {p: min((i for i, t in texts if i is not None and _simhash(t) in group[p]), default=None) for p in group}
    assert all(r.component_id == smallest[r.fingerprint % 2**64] for r in got)


def test_links_connect_what_all_pairs_connect():
    rng = np.random.default_rng(1)
    base = rng.integers(0, 2**63, 5)
    prints = np.unique(np.concatenate([base ^ (1 << int(i)) ^ (1 << int(j)) for i, j in rng.integers(0, 60, (40, 2))]))
    links = simhash_dedup.connecting_links(prints, 4)
    assert len(links) <= len(prints) - 1 and all((a ^ b).bit_count() <= 4 for a, b in links)


def test_long_lists_are_split_without_losing_a_link():
    rng = np.random.default_rng(4)
    near = rng.integers(0, 2**32, 300, dtype=np.int64)
    prints = np.unique(np.concatenate([near, *[near ^ (1 << int(i)) ^ (1 << int(j)) ^ (1 << int(k)) for i, j, k in rng.integers(0, 32, (4, 3))]]))
    group = lambda links: {frozenset(g) for g in _groups(links)}
    assert group(simhash_dedup.connecting_links(prints, 4, 100)) == group(simhash_dedup.connecting_links(prints, 4))


def _groups(links):
    found = {}
    for a, b in links:
        joined = found.get(a, {a}) | found.get(b, {b})
        for x in joined:
            found[x] = joined
    return found.values()


def test_one_document_of_each_group_stays(spark, texts):
    docs = documents(spark, texts)
    kept = simhash_dedup.one_of_each_group(docs)
    groups = simhash_dedup.near_duplicates(docs)
    assert kept.columns == docs.columns
    assert kept.count() == groups.select("group").distinct().count()


def test_components(spark):
    edges = [(i, i + 1) for i in range(50)] + [(100, 101), (103, 101), (7, 7), (60, 60), (101, 100)]
    found = connected_components(spark.createDataFrame(edges, "a long, b long")).collect()
    assert {(r.node, r.root) for r in found} == {(i, 0) for i in range(1, 51)} | {(101, 100), (103, 100)}


def test_repeated_runs_of_lines_go(spark):
    rows = [
        (1, "a b c d e f\nshort\nlast one here\nkeep"),
        (2, "own words first\n a b c d e f\t\nshort\nlast one here\nthe end"),  # a run of three lines
        (3, "short\nother"),  # too few words to count
        (4, "last one here\n\nkeep\nx"),  # the run ends at four words
        (5, "1 2 3 4 5\nmid\n1 2 3 4 5"),  # within one document
        (6, None), (7, ""), (8, "\n\n"), (None, "a b c d e f"), (1, "a b c d e f\nshort\nlast one here\nkeep"),
    ]
    got = line_dedup.without_repeated_lines(documents(spark, rows)).select("doc_id", "text", "n_lines", "n_removed")
    text = {r.doc_id: (r.text, r.n_lines, r.n_removed) for r in got.collect()}
    assert text == {
        1: (rows[0][1], 4, 0), 2: ("own words first\nthe end", 5, 3), 3: ("short\nother", 2, 0),
        4: ("last one here\n\nkeep\nx", 4, 0), 5: ("1 2 3 4 5\nmid", 3, 1), 6: (None, 0, 0), 7: ("", 1, 0),
        8: ("\n\n", 3, 0), None: ("", 1, 1),
    }
    assert got.count() == len(rows)


def test_repeated_lines_against_brute_force(spark):
    """Exactly the lines go that lie in a run of five words which an earlier place has."""
    rng = random.Random(11)
    vocabulary = ["a", "b", "c d", "e f", "g h i", "j k l m", "n o p q r", "s t u v w x"]
    rows = [(i, "\n".join(rng.choices(vocabulary, k=rng.randint(1, 9)))) for i in range(60)]
    lines = [text.split("\n") for _, text in rows]
    size = lambda run: sum(len(line.split()) for line in run)
    seen, repeated = set(), set()
    for d, own in enumerate(lines):
        for at in range(len(own)):
            for end in range(at + 1, len(own) + 1):
                run, places = tuple(own[at:end]), {(d, pos) for pos in range(at, end)}
                if size(run) < 5:
                    continue
                if run in seen:
                    repeated |= places
                seen.add(run)
    found = line_dedup.repeated_lines(documents(spark, rows)).collect()
    got = {(r.doc_id, pos) for r in found for pos in r.repeated}
    assert got == repeated and len(repeated) > 50


def test_short_lines_beside_a_long_one_repeat(spark):
    """The long line stands alone at its earliest place."""
    long = "a line of more than five words"
    rows = [(1, long), (2, f"before\n{long}\nafter"), (3, f"before\n{long}\nafter"), (4, f"other\n{long}\nafter")]
    got = line_dedup.without_repeated_lines(documents(spark, rows)).orderBy("doc_id").collect()
    assert [r.text for r in got] == [long, "before\nafter", "", "other"]


def test_short_lines_repeat_though_the_longest_stands_elsewhere(spark):
    rows = [(1, "x\nlongest of all\ny"), (2, "one two\nlongest of all\nend"), (3, "new\none two\nlongest of all\nend")]
    got = line_dedup.without_repeated_lines(documents(spark, rows)).orderBy("doc_id").collect()
    assert [r.text for r in got] == [rows[0][1], rows[1][1], "new"]


def test_empty_tables(spark):
    none = documents(spark, [(1, "a")]).where("false")
    assert suffix_dedup.remove_repeats(none).count() == 0
    assert simhash_dedup.one_of_each_group(none).count() == 0
    assert line_dedup.without_repeated_lines(none).count() == 0


def test_a_third_of_all_rows_share_a_text(spark):
    rows = [(i, "one very common line of words here " * 3 if i % 3 == 0 else f"text {i} " * 20) for i in range(600)]
    docs = documents(spark, rows)
    assert suffix_dedup.remove_repeats(docs).where("n_removed > 0").where(F.col("doc_id") % 3 == 0).count() == 199
    assert line_dedup.without_repeated_lines(docs).where("text = ''").count() == 199
