"""Connected components of a large graph by alternating star contractions.

Each round points every node's larger neighbours, then its smaller ones, at the smallest node it
knows, until the edges are stars around the smallest node of each component. Minima are combined
before each shuffle and rounds are stored, so a node with very many neighbours is no bottleneck
and a lost executor costs one round at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.llm.common import stored


def _towards_smallest(edges: DataFrame) -> DataFrame:
    """``a, b`` with b < a: a's neighbours and a itself, each joined to the smallest of them."""
    least = edges.groupBy("a").agg(F.min("b").alias("least"))
    moved = edges.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return moved.unionByName(least.select("a", F.col("least").alias("b"))).where("a <> b").distinct()


def _larger_to_smallest(edges: DataFrame) -> DataFrame:
    """Each node's larger neighbours joined to the smallest of the node and its neighbours."""
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("least"))
    return both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """``node, root`` for every node of ``links`` (``a, b``) but the roots themselves.

    ``root`` is the smallest node of the component. Links may repeat and run either way; links of
    a node to itself are ignored.
    """
    ends = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    edges = stored(ends.distinct(), "component_edges")
    mark = edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first()
    while True:
        edges = stored(_towards_smallest(_larger_to_smallest(edges)), "component_edges")
        before, mark = mark, edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first()
        if mark == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
