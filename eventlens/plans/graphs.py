"""Jobs over the page-navigation graph and the device-user identity graph."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.operators import graph as G
from eventlens.runtime import cut_lineage
from eventlens.tables import read_table

LOG = logging.getLogger(__name__)

SHOP_HOME = "https://shop.example"


def _edges(spark: SparkSession, sf_dir: str) -> DataFrame:
    return G.navigation_edges(read_table(spark, sf_dir, "track_events"))


def graph_pagerank(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Ten classic PageRank rounds over the navigation graph."""
    return G.pagerank_rounds(_edges(spark, sf_dir), 10).select(F.col("id").alias("url"), "rank")


def graph_pagerank_converged(spark: SparkSession, sf_dir: str) -> DataFrame:
    """PageRank of every page, iterated until no rank moves more than 0.001, or 100 rounds; the log says which."""
    result = G.pagerank_until(_edges(spark, sf_dir), tol=0.001, max_rounds=100)
    LOG.log(logging.INFO if result.converged else logging.WARNING, "page rank: converged=%s after %d rounds", result.converged, result.rounds)
    return result.ranks.select(F.col("id").alias("url"), "rank")


def identity_components(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Devices and users stitched into components labelled by their smallest member."""
    ev = read_table(spark, sf_dir, "track_events")
    pairs = ev.where(F.col("userId").isNotNull()).select(
        F.concat(F.lit("d:"), "deviceId").alias("src"), F.concat(F.lit("u:"), "userId").alias("dst")
    ).distinct()
    vertices = ev.select(F.concat(F.lit("d:"), "deviceId").alias("id")).union(
        ev.where(F.col("userId").isNotNull()).select(F.concat(F.lit("u:"), "userId").alias("id"))
    ).distinct()
    comp = G.vertex_components(pairs, vertices)
    return comp.select(F.col("id").alias("vertex"), "component")


def graph_degree_histogram(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pages per degree, listed pages without edges counted at degree 0."""
    edges = _edges(spark, sf_dir)
    pages = read_table(spark, sf_dir, "site_pages").select(F.trim("url").alias("id"))
    vertices = pages.union(G.vertices_of(edges)).distinct()
    return G.degrees(edges, vertices).groupBy("degree").agg(F.count(F.lit(1)).alias("vertices"))


def graph_triangles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Triangles through each page of the undirected navigation graph."""
    return G.triangles(_edges(spark, sf_dir)).select(F.col("id").alias("url"), "triangles")


def graph_shortest_paths(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Click distance of every page from the shop home page."""
    edges = _edges(spark, sf_dir)
    return G.shortest_paths(edges, SHOP_HOME, G.vertices_of(edges)).select(
        F.col("id").alias("url"), "distance"
    )


def graph_transitive_closure(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every (src, dst) where dst is reachable from src."""
    return G.transitive_closure(_edges(spark, sf_dir))


def graph_neighbour_aggregate(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per page, the more popular pages leading to it and their mean page views."""
    ev = read_table(spark, sf_dir, "track_events")
    views = ev.where((F.col("eventName") == "pageview") & F.col("url").isNotNull()).groupBy(
        F.col("url").alias("id")
    ).agg(F.count(F.lit(1)).alias("w"))
    return G.richer_referrers(_edges(spark, sf_dir), views).select(
        F.col("id").alias("url"), "referrers", "mean_views"
    )


def graph_subgraph(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Navigation edges among the main shop's pages, with titles."""
    pages = read_table(spark, sf_dir, "site_pages").select(
        F.trim("url").alias("id"), F.trim("title").alias("title"), "site_id"
    )
    return G.subgraph(_edges(spark, sf_dir), pages, F.col("site_id") == "s-shop")


def power_iteration_clusters(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Three page clusters by power iteration on transition counts.

    Affinity of two pages is the number of page views moving between them in
    either direction. Pages get numeric ids from a materialised vertex table.
    """
    from pyspark.ml.clustering import PowerIterationClustering

    ev = read_table(spark, sf_dir, "track_events")
    ok = (
        (F.col("eventName") == "pageview") & F.col("referer").isNotNull() & F.col("url").isNotNull()
        & (F.col("referer") != "") & (F.col("url") != "") & (F.col("referer") != F.col("url"))
    )
    pairs = ev.where(ok).select(
        F.least("referer", "url").alias("a"), F.greatest("referer", "url").alias("b")
    ).groupBy("a", "b").agg(F.count(F.lit(1)).cast("double").alias("weight"))
    ids = cut_lineage(
        pairs.select(F.col("a").alias("url")).union(pairs.select(F.col("b").alias("url"))).distinct()
        .withColumn("vid", F.monotonically_increasing_id())
    )
    graph = pairs.join(ids.select(F.col("url").alias("a"), F.col("vid").alias("src")), "a").join(
        ids.select(F.col("url").alias("b"), F.col("vid").alias("dst")), "b"
    ).select("src", "dst", "weight")
    pic = PowerIterationClustering(k=3, maxIter=20, initMode="degree", weightCol="weight")
    clusters = pic.assignClusters(graph)
    return clusters.join(ids, clusters["id"] == ids["vid"]).select("url", F.col("cluster").cast("int"))


_EDGES_SQL = """
edges AS (SELECT DISTINCT referer AS src, url AS dst FROM track_events
          WHERE eventName = 'pageview' AND referer IS NOT NULL AND url IS NOT NULL
            AND referer <> '' AND url <> '' AND referer <> url)"""


def _pagerank_sql(rounds: int) -> str:
    parts = [_EDGES_SQL, "od AS (SELECT src, count(*) AS n FROM edges GROUP BY src)",
             "r0 AS (SELECT DISTINCT src AS id, 1.0::DOUBLE AS rank FROM edges)"]
    for i in range(1, rounds + 1):
        parts.append(
            f"r{i} AS (SELECT e.dst AS id, 0.15 + 0.85 * sum(r.rank / od.n) AS rank FROM r{i - 1} r "
            f"JOIN edges e ON e.src = r.id JOIN od ON od.src = e.src GROUP BY e.dst)"
        )
    return "WITH " + ",\n".join(parts) + f"\nSELECT id AS url, rank FROM r{rounds}"


GRAPH_PAGERANK_SQL = _pagerank_sql(10)

IDENTITY_COMPONENTS_SQL = """
WITH RECURSIVE
v AS (SELECT DISTINCT 'd:' || deviceId AS id FROM track_events
      UNION SELECT DISTINCT 'u:' || userId FROM track_events WHERE userId IS NOT NULL),
e AS (SELECT DISTINCT 'd:' || deviceId AS x, 'u:' || userId AS y FROM track_events WHERE userId IS NOT NULL),
u AS (SELECT x, y FROM e UNION SELECT y, x FROM e),
reach(s, t) AS (SELECT id, id FROM v UNION SELECT r.s, u.y FROM reach r JOIN u ON u.x = r.t)
SELECT s AS vertex, min(t) AS component FROM reach GROUP BY s
"""

GRAPH_DEGREE_HISTOGRAM_SQL = f"""
WITH {_EDGES_SQL},
v AS (SELECT trim(url) AS id FROM site_pages UNION SELECT src FROM edges UNION SELECT dst FROM edges),
ends AS (SELECT src AS id FROM edges UNION ALL SELECT dst FROM edges),
d AS (SELECT v.id, count(ends.id) AS degree FROM v LEFT JOIN ends USING (id) GROUP BY v.id)
SELECT CAST(degree AS BIGINT) AS degree, count(*) AS vertices FROM d GROUP BY degree
"""

GRAPH_TRIANGLES_SQL = f"""
WITH {_EDGES_SQL},
u AS (SELECT DISTINCT least(src, dst) AS a, greatest(src, dst) AS b FROM edges),
n AS (SELECT a AS x, b AS y FROM u UNION ALL SELECT b, a FROM u),
t AS (SELECT n1.x AS id, count(*) AS c FROM n n1 JOIN n n2 ON n1.x = n2.x AND n1.y < n2.y
      JOIN u ON u.a = n1.y AND u.b = n2.y GROUP BY n1.x)
SELECT v.x AS url, CAST(coalesce(t.c, 0) AS BIGINT) AS triangles FROM (SELECT DISTINCT x FROM n) v LEFT JOIN t ON t.id = v.x
"""

GRAPH_SHORTEST_PATHS_SQL = f"""
WITH RECURSIVE {_EDGES_SQL},
bfs(id, d) AS (SELECT '{SHOP_HOME}', 0 UNION SELECT e.dst, b.d + 1 FROM bfs b JOIN edges e ON e.src = b.id WHERE b.d < 200),
best AS (SELECT id, min(d) AS d FROM bfs GROUP BY id),
v AS (SELECT src AS id FROM edges UNION SELECT dst FROM edges UNION SELECT '{SHOP_HOME}')
SELECT v.id AS url, coalesce(CAST(best.d AS DOUBLE), 'inf'::DOUBLE) AS distance FROM v LEFT JOIN best USING (id)
"""

GRAPH_TRANSITIVE_CLOSURE_SQL = f"""
WITH RECURSIVE {_EDGES_SQL},
tc(src, dst) AS (SELECT src, dst FROM edges UNION SELECT tc.src, e.dst FROM tc JOIN edges e ON e.src = tc.dst)
SELECT src, dst FROM tc
"""

GRAPH_NEIGHBOUR_AGGREGATE_SQL = f"""
WITH {_EDGES_SQL},
views AS (SELECT url AS id, count(*) AS w FROM track_events WHERE eventName = 'pageview' AND url IS NOT NULL GROUP BY url),
j AS (SELECT e.dst, coalesce(a.w, 0) AS ws, coalesce(b.w, 0) AS wd FROM edges e
      LEFT JOIN views a ON a.id = e.src LEFT JOIN views b ON b.id = e.dst)
SELECT dst AS url, count(*) AS referrers, avg(ws) AS mean_views FROM j WHERE ws > wd GROUP BY dst
"""

GRAPH_SUBGRAPH_SQL = f"""
WITH {_EDGES_SQL},
p AS (SELECT trim(url) AS id, trim(title) AS title, site_id FROM site_pages),
k AS (SELECT DISTINCT id FROM p WHERE site_id = 's-shop'),
t AS (SELECT id, min(title) AS title FROM p GROUP BY id)
SELECT e.src, e.dst, ts.title AS src_title, td.title AS dst_title FROM edges e
JOIN k ks ON ks.id = e.src JOIN k kd ON kd.id = e.dst
LEFT JOIN t ts ON ts.id = e.src LEFT JOIN t td ON td.id = e.dst
"""
