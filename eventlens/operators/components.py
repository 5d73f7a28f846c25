"""Connected components of a large undirected graph by star contraction.

Each round rewires every vertex to the smallest vertex around it, first over its
larger neighbours and then over its smaller ones. The number of rounds grows
with the logarithm of the longest chain, not with its length, and no vertex's
neighbour list is ever gathered in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlens.runtime import cut_lineage


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every larger neighbour of a vertex to the smallest vertex around it."""
    both = edges.select("u", "v").unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    least = both.groupBy("u").agg(F.least(F.col("u"), F.min("v")).alias("m"))
    return both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Link a vertex and its smaller neighbours to the smallest of them."""
    down = edges.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))
    least = down.groupBy("u").agg(F.min("v").alias("m"))
    moved = down.join(least, "u").where("v > m").select(F.col("v").alias("u"), F.col("m").alias("v"))
    return moved.unionByName(least.select("u", F.col("m").alias("v"))).distinct()


def connected_components(edges: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """``(node, component)`` for every vertex with an edge; a component is named by its smallest vertex.

    ``edges`` may repeat and may point either way; loops and edges with a null
    end are ignored. The loop ends when a round changes nothing, however long
    the longest chain is. Each round is checkpointed in the shared folder.
    """
    graph = edges.select(F.col(a).alias("u"), F.col(b).alias("v")).where("u <> v")
    graph = cut_lineage(graph.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct())
    seen = None
    while True:
        mark = graph.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v")), F.sum(F.hash("u", "v").cast("long"))).first()
        if mark == seen or mark[0] == 0:
            break
        seen = mark
        graph = cut_lineage(_small_star(_large_star(graph)))
    roots = graph.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    return graph.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(roots)
