"""Graph algorithms as DataFrame joins and aggregates.

Graphs are ``edges(src, dst)`` DataFrames with optional vertex tables.
Iterative algorithms join a per-vertex state to the edges once per round,
aggregate with map-side combine, and cut lineage every round with a
reliable checkpoint so the plan (and a lost executor's recomputation) stays
one round deep. Loops end when a round finds nothing new; page rank also has a round
limit and reports whether it converged.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlens.operators.components import connected_components
from eventlens.runtime import RoundKeeper, cut_lineage

DAMPING = 0.85


def navigation_edges(events: DataFrame) -> DataFrame:
    """Distinct (referer, url) page-view edges, both set, non-empty and different."""
    ok = (
        (F.col("eventName") == "pageview")
        & F.col("referer").isNotNull() & F.col("url").isNotNull()
        & (F.col("referer") != "") & (F.col("url") != "")
        & (F.col("referer") != F.col("url"))
    )
    return events.where(ok).select(F.col("referer").alias("src"), F.col("url").alias("dst")).distinct()


def vertices_of(edges: DataFrame) -> DataFrame:
    return edges.select(F.col("src").alias("id")).union(edges.select(F.col("dst").alias("id"))).distinct()


def _out_degrees(edges: DataFrame) -> DataFrame:
    return edges.groupBy("src").agg(F.count(F.lit(1)).alias("outdeg"))


def pagerank_rounds(edges: DataFrame, rounds: int = 10) -> DataFrame:
    """Classic rounds: rank starts at 1 for vertices with out-edges; a vertex
    receiving nothing drops out. Returns (id, rank)."""
    links = cut_lineage(edges.join(_out_degrees(edges), "src").repartition("src"))
    ranks = links.select(F.col("src").alias("id")).distinct().withColumn("rank", F.lit(1.0))
    for i in range(1, rounds + 1):
        contrib = links.join(ranks, links["src"] == ranks["id"]).select(
            "dst", (F.col("rank") / F.col("outdeg")).alias("c")
        )
        ranks = contrib.groupBy(F.col("dst").alias("id")).agg(
            (F.lit(1 - DAMPING) + F.lit(DAMPING) * F.sum("c")).alias("rank")
        )
        if i % 5 == 0 and i < rounds:
            ranks = cut_lineage(ranks)
    return ranks


@dataclass
class Converged:
    ranks: DataFrame
    rounds: int
    converged: bool


def pagerank_until(edges: DataFrame, tol: float = 0.001, max_rounds: int = 100) -> Converged:
    """Ranks of all endpoints, iterated until no rank moves more than ``tol``."""
    links = cut_lineage(edges.join(_out_degrees(edges), "src").repartition("src"))
    keeper = RoundKeeper()
    ranks = keeper.keep(vertices_of(edges).withColumn("rank", F.lit(1.0)), eager=True)
    for i in range(1, max_rounds + 1):
        contrib = links.join(ranks, links["src"] == ranks["id"]).groupBy(F.col("dst").alias("id")).agg(
            F.sum(F.col("rank") / F.col("outdeg")).alias("s")
        )
        new = ranks.select("id", F.col("rank").alias("old")).join(contrib, "id", "left").select(
            "id", "old", (F.lit(1 - DAMPING) + F.lit(DAMPING) * F.coalesce("s", F.lit(0.0))).alias("rank")
        )
        new = keeper.keep(new)
        delta = new.agg(F.max(F.abs(F.col("rank") - F.col("old"))).alias("d")).first()["d"]
        keeper.settle()
        ranks = new.select("id", "rank")
        if delta is None or delta <= tol:
            return Converged(ranks, i, True)
    return Converged(ranks, max_rounds, False)


def undirected(edges: DataFrame) -> DataFrame:
    """Each unordered pair once as (a, b) with a < b; self-loops dropped."""
    return edges.where(F.col("src") != F.col("dst")).select(
        F.least("src", "dst").alias("a"), F.greatest("src", "dst").alias("b")
    ).distinct()


def vertex_components(edges: DataFrame, vertices: DataFrame) -> DataFrame:
    """Label each vertex with the smallest vertex id of its component: (id, component)."""
    found = connected_components(edges, "src", "dst")
    return vertices.select("id").join(found, F.col("id") == F.col("node"), "left").select(
        "id", F.coalesce("component", "id").alias("component")
    )


def degrees(edges: DataFrame, vertices: DataFrame) -> DataFrame:
    """(id, degree): distinct edges touching each vertex, in plus out."""
    ends = edges.select(F.col("src").alias("id")).union(edges.select(F.col("dst").alias("id")))
    deg = ends.groupBy("id").agg(F.count(F.lit(1)).alias("degree"))
    return vertices.join(deg, "id", "left").select("id", F.coalesce("degree", F.lit(0)).cast("long").alias("degree"))


def triangles(edges: DataFrame) -> DataFrame:
    """Triangles through each vertex of the undirected graph: (id, triangles).

    Edges are oriented from the lower to the higher (degree, id), which
    bounds every vertex's out-degree by O(sqrt(edges)); each triangle is then
    found once as a two-step path closed by a third edge.
    """
    und = undirected(edges)
    ends = und.select(F.col("a").alias("id")).union(und.select(F.col("b").alias("id")))
    deg = ends.groupBy("id").agg(F.count(F.lit(1)).alias("d"))
    e = und.join(deg.select(F.col("id").alias("a"), F.col("d").alias("da")), "a").join(
        deg.select(F.col("id").alias("b"), F.col("d").alias("db")), "b"
    )
    lower_first = F.struct("da", "a") < F.struct("db", "b")
    oriented = cut_lineage(
        e.select(
            F.when(lower_first, F.col("a")).otherwise(F.col("b")).alias("u"),
            F.when(lower_first, F.col("b")).otherwise(F.col("a")).alias("v"),
        )
    )
    o1 = oriented.select(F.col("u").alias("x"), F.col("v").alias("y"))
    o2 = oriented.select(F.col("u").alias("y"), F.col("v").alias("z"))
    o3 = oriented.select(F.col("u").alias("x"), F.col("v").alias("z"))
    tri = o1.join(o2, "y").join(o3, ["x", "z"])
    per_vertex = tri.select(F.explode(F.array("x", "y", "z")).alias("id")).groupBy("id").agg(
        F.count(F.lit(1)).alias("triangles")
    )
    return deg.select("id").join(per_vertex, "id", "left").select(
        "id", F.coalesce("triangles", F.lit(0)).cast("long").alias("triangles")
    )


def shortest_paths(edges: DataFrame, source: str, vertices: DataFrame) -> DataFrame:
    """Unit-weight distances from ``source`` (breadth-first); unreachable gets +inf."""
    spark = edges.sparkSession
    links = cut_lineage(edges.select("src", "dst").repartition("src"))
    seen, front = RoundKeeper(), RoundKeeper()
    visited = seen.keep(spark.createDataFrame([(source, 0)], "id string, dist long"), eager=True)
    frontier = visited
    while True:
        step = frontier.join(links, frontier["id"] == links["src"]).select(
            F.col("dst").alias("id"), (F.col("dist") + 1).alias("dist")
        ).distinct()
        fresh = front.keep(step.join(visited, "id", "left_anti"))
        found = fresh.count()
        front.settle()
        if found == 0:
            break
        visited = seen.keep(visited.unionByName(fresh), eager=True)
        seen.settle()
        frontier = fresh
    everyone = vertices.select("id").union(spark.createDataFrame([(source,)], "id string")).distinct()
    return everyone.join(visited, "id", "left").select(
        "id", F.coalesce(F.col("dist").cast("double"), F.lit(float("inf"))).alias("distance")
    )


def transitive_closure(edges: DataFrame) -> DataFrame:
    """All (src, dst) with a directed path of one or more edges (semi-naive)."""
    links = cut_lineage(edges.select(F.col("src").alias("mid"), F.col("dst").alias("to")).distinct())
    known, front = RoundKeeper(), RoundKeeper()
    paths = known.keep(edges.select("src", "dst").distinct(), eager=True)
    delta = paths
    while True:
        step = delta.join(links, delta["dst"] == links["mid"]).select("src", F.col("to").alias("dst")).distinct()
        fresh = front.keep(step.join(paths, ["src", "dst"], "left_anti"))
        found = fresh.count()
        front.settle()
        if found == 0:
            return paths
        paths = known.keep(paths.unionByName(fresh), eager=True)
        known.settle()
        delta = fresh


def richer_referrers(edges: DataFrame, weight: DataFrame) -> DataFrame:
    """Per vertex, in-neighbours with a larger weight: their number and mean weight.

    ``weight`` is (id, w); vertices without one weigh 0.
    """
    w_src = weight.select(F.col("id").alias("src"), F.col("w").alias("ws"))
    w_dst = weight.select(F.col("id").alias("dst"), F.col("w").alias("wd"))
    e = edges.join(w_src, "src", "left").join(w_dst, "dst", "left").select(
        "src", "dst", F.coalesce("ws", F.lit(0)).alias("ws"), F.coalesce("wd", F.lit(0)).alias("wd")
    )
    return e.where(F.col("ws") > F.col("wd")).groupBy(F.col("dst").alias("id")).agg(
        F.count(F.lit(1)).alias("referrers"), F.avg(F.col("ws").cast("double")).alias("mean_views")
    )


def subgraph(edges: DataFrame, vertices: DataFrame, keep: Column) -> DataFrame:
    """Edges whose both ends are vertices satisfying ``keep``, with vertex attributes.

    ``vertices`` holds (id, title, ...); attributes join by left join, then
    both ends are kept only when matching.
    """
    kept = vertices.where(keep).select("id").distinct()
    attrs = vertices.groupBy("id").agg(F.min("title").alias("title"))
    e = edges.join(kept.select(F.col("id").alias("src")), "src", "left_semi").join(
        kept.select(F.col("id").alias("dst")), "dst", "left_semi"
    )
    return e.join(attrs.select(F.col("id").alias("src"), F.col("title").alias("src_title")), "src", "left").join(
        attrs.select(F.col("id").alias("dst"), F.col("title").alias("dst_title")), "dst", "left"
    ).select("src", "dst", "src_title", "dst_title")
