"""Vector search, lexical search and the conversation trie against brute-force versions.

All texts, vectors and chat turns here are made up for the tests.
"""

import hashlib
import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from marketlens.llm import lexical_search, prefix_trie, vector_search
from marketlens.llm.lexical_search import best_documents
from marketlens.llm.prefix_trie import conversation_trie, prefix_nodes, turn_sequences
from marketlens.llm.ranking import Leaders
from marketlens.llm.vector_search import nearest, scores_above

VECTORS = "vec_id long, embedding array<double>, label string"


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def _nearest_by_hand(vectors, queries, k):
    out = []
    for q, a in queries:
        scores = [(-int(np.floor(np.array(a) * 256) @ np.floor(np.array(b) * 256)), i) for i, b in vectors if i != q]
        out += [(q, n + 1, i, -s) for n, (s, i) in enumerate(sorted(scores)[:k])]
    return sorted(out)


@pytest.mark.parametrize("blocks", [1, 3])
def test_nearest_vectors(spark, monkeypatch, blocks):
    """Half of the vectors are one and the same, so most scores are ties."""
    draw = np.random.default_rng(7)
    vectors = [(i, [0.5] * 24 if i % 2 else draw.normal(size=24).tolist()) for i in range(300)]
    monkeypatch.setattr(vector_search, "_BLOCK_VALUES", 60 * 24 // blocks)
    table = spark.createDataFrame([(i, v, "x") for i, v in vectors], VECTORS)
    asked = [v for v in vectors if v[0] % 5 == 0]
    assert rows(nearest(table, table.where("vec_id % 5 = 0"), 4)) == _nearest_by_hand(vectors, asked, 4)


def test_odd_vectors_take_no_part(spark):
    odd = [(1, None), (2, [1.0, None]), (3, [float("nan"), 1.0]), (4, [float("inf"), 1.0]), (None, [9.0, 9.0])]
    good = [(10, [1.0, 0.0]), (11, [1.0, 1.0]), (12, [-1.0, 0.5]), (13, [1.0, 0.0, 2.0])]
    table = spark.createDataFrame([(i, v, None) for i, v in odd + good], VECTORS)
    assert rows(nearest(table, table)) == _nearest_by_hand(good[:3], good[:3], 5)
    assert rows(nearest(table.where("vec_id < 5"), table.where("vec_id < 5"))) == []


def test_huge_components_stay_exact(spark):
    vectors = [(1, [3e5, 1.0]), (2, [3e5, 2.0]), (3, [3e5, 3.0])]
    table = spark.createDataFrame([(i, v, None) for i, v in vectors], VECTORS)
    want = [(a, n + 1, b, int(3e5 * 256) ** 2 + x * y * 65536) for a, x in ((1, 1), (2, 2), (3, 3)) for n, (b, y) in enumerate((b, b) for b in (3, 2, 1) if b != a)]
    assert rows(nearest(table, table)) == sorted(want)


def test_bounds_lose_no_pair():
    draw = np.random.default_rng(3)
    queries, candidates = (np.floor(draw.normal(size=(n, 64)) * 256) for n in (40, 500))
    scores = queries @ candidates.T
    least = np.partition(scores, -3, axis=1)[:, -3]
    q, c, s = scores_above(queries, candidates, least, 16)
    assert sorted(zip(q, c, s)) == sorted((i, j, scores[i, j]) for i, j in zip(*np.nonzero(scores >= least[:, None])))


def test_leaders_in_any_order():
    draw = random.Random(5)
    offered = [(draw.randrange(3), i, draw.randrange(6)) for i in range(200)]
    leaders = Leaders(4, 5)
    for part in (offered[150:], offered[:150], []):
        leaders.offer(*(np.array([x[i] for x in part], np.int64) for i in range(3)))
    best = [sorted((-s, i) for at, i, s in offered if at == one)[:5] for one in range(4)]
    assert sorted(zip(*leaders.entries())) == sorted((at, i, -s) for at, found in enumerate(best) for s, i in found)


def _terms(text):
    small = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", small)


def _ranked_by_hand(docs, items, k):
    held = [(i, Counter(_terms(t))) for i, t in docs]
    n_docs, n_terms = sum(bool(c) for _, c in held), sum(sum(c.values()) for _, c in held)
    out = []
    for item in {i for i, _ in items}:
        scores = []
        for doc, counts in held:
            total = 0
            for term in {t for i, text in items if i == item for t in _terms(text)} & set(counts):
                holding = sum(term in c for _, c in held)
                weight = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holding + 1)))
                size = 10 + 90 * sum(counts.values()) * n_docs // n_terms
                total += weight * (1_000_000_000 * counts[term] // (1000 * counts[term] + 8 * size))
            scores += [(-total, doc)] if total else []
        out += [(item, n + 1, doc, -s) for n, (s, doc) in enumerate(sorted(scores)[:k])]
    return sorted(out)


@pytest.mark.parametrize("limits", [(4_000_000, 4_000_000), (60, 50)], ids=["one block", "many blocks"])
def test_ranked_documents(spark, monkeypatch, limits):
    draw = random.Random(11)
    words = ["Straße", "ÉCOLE", "école", "a", "ab", "b-a", "the", "the", "日本", "x y", "don't", "3d", "\x85"]
    docs = [(i, " ".join(draw.choices(words, k=draw.randrange(1, 30)))) for i in range(80)] + [(100, None), (101, ""), (102, "..."), (103, "the"), (104, "the")]
    items = [(1, "a ab The"), (2, "Straße 日本"), (2, "3D"), (3, None), (4, "unheard of"), (5, "the"), (6, "x y Don t")]
    monkeypatch.setattr(lexical_search, "_BLOCK_BYTES", limits[0])
    monkeypatch.setattr(lexical_search, "_AT_ONCE", limits[1])
    found = best_documents(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id int, text string"), 7)
    assert rows(found) == _ranked_by_hand(docs, items, 7)


def test_search_in_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b"), (None, "a")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "a"), (None, "b")], "item_id long, text string")
    assert rows(best_documents(docs.limit(0), items)) == rows(best_documents(docs, items.limit(0))) == []
    assert {r.item_id for r in best_documents(docs, items).collect()} <= {1}


def _trie_by_hand(conversations):
    """Nodes by their turns: conv_id, depth, parent's conv_id, members, children, leaves, savings, ends."""
    members = defaultdict(list)
    for conv, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[turns[:depth]].append(conv)
    out = []
    for node, convs in members.items():
        under = [x for x in members if x[: len(node)] == node]
        leaves = sum(not any(len(y) == len(x) + 1 and y[: len(x)] == x for y in under) for x in under)
        ends = ",".join(str(c) for c in sorted(convs) if conversations[c] == node)
        out.append((min(convs), len(node), min(members[node[:-1]]) if node else None, len(convs), sum(len(x) == len(node) + 1 for x in under),
                    leaves, sum((len(members[x]) - 1) * len(x[-1][1].split()) for x in under if x), hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(out, key=str)


@pytest.mark.parametrize("shard_turns", [1_000_000, 20])
def test_trie_of_shared_beginnings(spark, shard_turns):
    """A third of the conversations are copies, many share a start, and some end where others go on."""
    draw = random.Random(2)
    turns = [("user", "hello there"), ("assistant", "hi"), ("user", ""), ("", "what now then"), ("user", "hi")]
    made = {i: tuple(turns[:3]) if i % 3 == 0 else tuple(draw.choices(turns, k=draw.randrange(1, 6))) for i in range(90)}
    table = spark.createDataFrame([(c, n, r or None, t or None) for c, its in made.items() for n, (r, t) in enumerate(its)], "conv_id long, turn long, role string, text string")
    found = prefix_nodes(turn_sequences(table), shard_turns).collect()
    assert sorted((tuple(r) for r in found), key=str) == _trie_by_hand(made)


def test_trie_of_odd_conversations(spark):
    schema = "conv_id long, turn long, role string, text string, key int"
    table = spark.createDataFrame([(1, 2, "user", "b", 0), (1, None, "user", "a", 0), (1, 2, "user", "b", 0), (None, 1, "user", "c", 0)], schema)
    made = {1: (("user", "a"), ("user", "b"), ("user", "b"))}
    assert sorted((tuple(r) for r in conversation_trie(table).collect()), key=str) == _trie_by_hand(made)
    assert conversation_trie(table.limit(0)).collect() == []


def test_ids_of_many_copies_stream_through_the_digest(spark, monkeypatch):
    monkeypatch.setattr(prefix_trie, "_IDS_AT_ONCE", 7)
    table = spark.range(-20, 100).selectExpr("id as conv_id", "1L as turn", "'user' as role", "'same' as text")
    ends = {r.depth: r.ends_sha256 for r in conversation_trie(table).collect()}
    assert ends == {0: hashlib.sha256(b"").hexdigest(), 1: hashlib.sha256(",".join(map(str, range(-20, 100))).encode()).hexdigest()}
