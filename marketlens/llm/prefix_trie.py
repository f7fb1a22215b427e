"""The prefix trie of conversations: which beginnings they share, and what sharing them saves.

A turn is known by a digest of its role and text, so texts never leave the task that reads them.
Equal conversations become one sequence first, which takes care of beginnings and whole
conversations that very many rows share. The different sequences are dealt into ranges of their
order. Each range is a shard: its turns get small numbers from a dictionary, its sequences go into a
ternary search tree, medians first so that the tree is balanced, and one pass from the last node to
the first adds up members, leaves and savings.

A node can lie in several shards only if the last sequence before the shard or the first one after
it starts with the node's turns. Each shard is given these two. It counts a node as new, or as a
leaf, only where that holds for the whole table, so the nodes at a boundary merge by plain sums.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlens.llm.common import WORD, stored

# Turns of one shard, and conversation ids joined to text at once.
_SHARD_TURNS = 1_000_000
_IDS_AT_ONCE = 4096
_BEFORE, _INSIDE, _AFTER = -1, 0, 1
_NO_IDS = hashlib.sha256(b"").hexdigest()


def turn_sequences(conversations: DataFrame) -> DataFrame:
    """``conv_id, turns``: each conversation's turns in order, each as ``key`` (digest of role and
    text) and ``words``, the number of words of its text.

    Turns go by ``turn``, null first; those with the same number by role, then by digest. A null
    role or text is an empty one. Rows without a conversation id are left out.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    digest = F.sha2(F.concat(F.length(role).cast("string"), F.lit(":"), role, text), 256)
    turn = F.struct(
        F.col("turn"), role.alias("role"), F.unhex(F.substring(digest, 1, 32)).alias("key"), F.regexp_count(text, F.lit(WORD)).alias("words")
    )
    rows = conversations.where("conv_id is not null").select(F.col("conv_id").cast("long").alias("conv_id"), turn.alias("turn"))
    ordered = F.transform(F.array_sort(F.collect_list("turn")), lambda t: F.struct(t["key"].alias("key"), t["words"].alias("words")))
    return rows.groupBy("conv_id").agg(ordered.alias("turns"))


def _id_digests(sequences: DataFrame) -> DataFrame:
    """``sequence, ends_sha256``: the digest of the ids of each sequence's conversations, ascending
    and joined by commas. Ids are joined in pieces first, and the pieces stream through the hash."""
    piece = F.array_join(F.array_sort(F.collect_list("conv_id")), ",")
    pieces = sequences.groupBy("sequence", F.floor(F.col("conv_id") / _IDS_AT_ONCE).alias("piece")).agg(piece.alias("ids"))

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, running, done = None, None, []
        for batch in batches:
            for sequence, ids in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                if sequence == current:
                    running.update(f",{ids}".encode())
                    continue
                if running:
                    done.append((current, running.hexdigest()))
                current, running = sequence, hashlib.sha256(ids.encode())
            yield _pairs(done)
            done = []
        yield _pairs([(current, running.hexdigest())] if running else [])

    def _pairs(rows: list[tuple[bytes, str]]) -> pa.RecordBatch:
        columns = [pa.array([r[0] for r in rows], pa.binary()), pa.array([r[1] for r in rows], pa.string())]
        return pa.RecordBatch.from_arrays(columns, names=["sequence", "ends_sha256"])

    streamed = pieces.repartition("sequence").sortWithinPartitions("sequence", "piece").select("sequence", "ids")
    return streamed.mapInArrow(digest, "sequence binary, ends_sha256 string")


class _Trie:
    """A ternary search tree over sequences of whole numbers; node 0 is the root of the trie.

    ``below`` leads from a node to the tree of its children's turns, in which ``less`` and ``more``
    lead to smaller and larger turns.
    """

    def __init__(self):
        self.turn, self.less, self.more, self.below = [-1], [0], [0], [0]
        self.parent, self.depth, self.words = [-1], [0], [0]

    def _child(self, node: int, turn: int) -> tuple[int, list[int] | None, int]:
        """The child of ``node`` by ``turn``, or 0 with the link where it belongs."""
        links, at, here = self.below, node, self.below[node]
        while here:
            known = self.turn[here]
            if turn == known:
                return here, None, 0
            links, at = (self.less, here) if turn < known else (self.more, here)
            here = links[at]
        return 0, links, at

    def insert(self, turns: list[int], words: list[int]) -> int:
        """Add a sequence; the node of its last turn."""
        node = 0
        for turn, n in zip(turns, words):
            child, links, at = self._child(node, turn)
            if not child:
                child = links[at] = len(self.turn)
                self.turn.append(turn)
                self.words.append(n)
                self.parent.append(node)
                self.depth.append(self.depth[node] + 1)
                for more in (self.less, self.more, self.below):
                    more.append(0)
            node = child
        return node

    def path(self, turns: list[int]) -> list[int]:
        """The nodes, from the root on, that a sequence shares with the tree."""
        nodes = [0]
        for turn in turns:
            child, _, _ = self._child(nodes[-1], turn)
            if not child:
                break
            nodes.append(child)
        return nodes


def _medians_first(n: int) -> Iterator[int]:
    """All numbers below ``n``, each range's middle before its halves."""
    ranges = [(0, n)]
    for low, high in ranges:
        if low < high:
            middle = (low + high) // 2
            yield middle
            ranges += [(low, middle), (middle + 1, high)]


def _shard_nodes(shard: pa.Table) -> pa.Table:
    """The trie nodes of one shard, in the columns of ``_NODES``."""
    place, members, least, ends = (shard[c].to_pylist() for c in ("place", "members", "least", "ends_sha256"))
    turns = shard["turns"].combine_chunks()
    keys = turns.flatten().field("key")
    numbers = keys.dictionary_encode().indices.to_pylist()
    words, offsets = turns.flatten().field("words").to_pylist(), np.cumsum([0, *turns.value_lengths().to_pylist()]).tolist()
    sequences = [numbers[a:b] for a, b in zip(offsets, offsets[1:])]

    trie, terminal = _Trie(), {}
    inside = sorted((i for i, p in enumerate(place) if p == _INSIDE), key=sequences.__getitem__)
    for at in _medians_first(len(inside)):
        i = inside[at]
        terminal[trie.insert(sequences[i], words[offsets[i] : offsets[i + 1]])] = i

    # Digests of the turns up to each node that another shard may have too; the root always counts.
    shared, known, continued = {0: hashlib.sha256()}, set(), set()
    for i, p in enumerate(place):
        if p != _INSIDE:
            nodes = trie.path(sequences[i])
            (known if p == _BEFORE else continued).update(nodes)
            for depth, (node, above) in enumerate(zip(nodes[1:], nodes)):
                if node not in shared:
                    shared[node] = shared[above].copy()
                    shared[node].update(keys[offsets[i] + depth].as_py())

    n = len(trie.turn)
    count, first, children, leaves, saved = [0] * n, [2**63 - 1] * n, [0] * n, [0] * n, [0] * n
    # A node comes after its parent, so backwards every node is complete when it's reached.
    for node in range(n - 1, -1, -1):
        end = terminal.get(node)
        if end is not None:
            count[node] += members[end]
            first[node] = min(first[node], least[end])
        new = node not in known
        if not trie.below[node] and node not in continued:
            leaves[node] = 1
        saved[node] += (count[node] - new) * trie.words[node]
        above = trie.parent[node]
        if above >= 0:
            count[above] += count[node]
            first[above] = min(first[above], first[node])
            children[above] += new
            leaves[above] += leaves[node]
            saved[above] += saved[node]

    named = {node: digest.digest() for node, digest in shared.items()}
    columns = [
        [named.get(node) for node in range(n)],
        [named.get(above) for above in trie.parent],
        first,
        [None if above < 0 or above in named else first[above] for above in trie.parent],
        trie.depth,
        count,
        children,
        leaves,
        saved,
        [ends[terminal[node]] if node in terminal else None for node in range(n)],
    ]
    return pa.table([pa.array(c, t) for c, t in zip(columns, _TYPES)], names=_NAMES)


_NAMES = ["node", "parent", "conv_id", "parent_conv_id", "depth", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]
_TYPES = [pa.binary(), pa.binary(), *[pa.int64()] * 7, pa.string()]
_NODES = "node binary, parent binary, " + ", ".join(f"{c} long" for c in _NAMES[2:9]) + ", ends_sha256 string"


def _sharded(distinct: DataFrame, shard_turns: int) -> DataFrame:
    """``distinct`` in shards of neighbouring sequences, each with the nearest sequence on either
    side, which ``place`` tells apart."""
    turns = distinct.agg(F.sum(F.size("turns") + 1)).first()[0] or 0
    ranges = distinct.repartitionByRange(-(-turns // shard_turns) or 1, "turns").withColumn("shard", F.spark_partition_id())
    ranges = stored(ranges.withColumn("place", F.lit(_INSIDE)), "sequence_ranges")
    # One row per shard.
    order = Window.orderBy("shard")
    ends = ranges.groupBy("shard").agg(F.min("turns").alias("low"), F.max("turns").alias("high"))
    ends = ends.select("shard", F.lag("high").over(order).alias("before"), F.lead("low").over(order).alias("after"))
    beside = ends.select("shard", F.lit(_BEFORE).alias("place"), F.col("before").alias("turns")).unionByName(
        ends.select("shard", F.lit(_AFTER).alias("place"), F.col("after").alias("turns"))
    )
    return ranges.unionByName(beside.where("turns is not null"), allowMissingColumns=True)


def prefix_nodes(sequences: DataFrame, shard_turns: int = _SHARD_TURNS) -> DataFrame:
    """One row per different beginning of the sequences (``conv_id, turns`` as from
    :func:`turn_sequences`, one row per conversation).

    Returns ``conv_id`` (the smallest member), ``depth`` (turns so far; the root has 0),
    ``parent_conv_id`` (null for the root), ``n_convs`` (conversations that start so),
    ``n_children``, ``n_leaves`` (nodes without children from here on), ``saved_tokens`` (words that
    needn't be read again if each node below is read once) and ``ends_sha256`` (digest of the ids of
    the conversations that end here). Conversations without turns end at the root. A table without
    conversations has no nodes.
    """
    named = stored(sequences.withColumn("sequence", F.unhex(F.sha2(F.array_join(F.transform("turns", lambda t: F.hex(t["key"])), "").cast("binary"), 256))), "turn_sequences")
    merged = named.groupBy("sequence").agg(F.count(F.lit(1)).alias("members"), F.min("conv_id").alias("least"), F.any_value("turns").alias("turns"))
    distinct = stored(merged.join(_id_digests(named.select("sequence", "conv_id")), "sequence").drop("sequence"), "distinct_sequences")

    nodes = stored(_sharded(distinct, shard_turns).groupBy("shard").applyInArrow(_shard_nodes, _NODES), "trie_nodes")
    shared = nodes.where("node is not null").groupBy("node").agg(
        F.any_value("parent").alias("parent"),
        F.min("conv_id").alias("conv_id"),
        F.any_value("depth").alias("depth"),
        *[F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")],
        F.max("ends_sha256").alias("ends_sha256"),
    )
    shared = stored(shared, "shared_nodes")
    every = nodes.where("node is null").drop("node").unionByName(shared.drop("node"), allowMissingColumns=True)
    parents = shared.select(F.col("node").alias("parent"), F.col("conv_id").alias("shared_conv_id"))
    return every.join(parents, "parent", "left").select(
        "conv_id",
        "depth",
        F.coalesce("parent_conv_id", "shared_conv_id").alias("parent_conv_id"),
        "n_convs",
        "n_children",
        "n_leaves",
        "saved_tokens",
        F.coalesce("ends_sha256", F.lit(_NO_IDS)).alias("ends_sha256"),
    )


def conversation_trie(conversations: DataFrame) -> DataFrame:
    """The prefix trie of a table of turns (``conv_id, turn, role, text``); see :func:`prefix_nodes`."""
    return prefix_nodes(turn_sequences(conversations))
