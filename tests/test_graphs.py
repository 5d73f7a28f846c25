import numpy as np
import pytest

from eventlens.operators import graph as G
from eventlens.plans import graphs as plans
from tests.oracle import assert_same


@pytest.mark.parametrize(
    "query,sql",
    [
        (plans.graph_pagerank, plans.GRAPH_PAGERANK_SQL),
        (plans.identity_components, plans.IDENTITY_COMPONENTS_SQL),
        (plans.graph_degree_histogram, plans.GRAPH_DEGREE_HISTOGRAM_SQL),
        (plans.graph_triangles, plans.GRAPH_TRIANGLES_SQL),
        (plans.graph_shortest_paths, plans.GRAPH_SHORTEST_PATHS_SQL),
        (plans.graph_transitive_closure, plans.GRAPH_TRANSITIVE_CLOSURE_SQL),
        (plans.graph_neighbour_aggregate, plans.GRAPH_NEIGHBOUR_AGGREGATE_SQL),
        (plans.graph_subgraph, plans.GRAPH_SUBGRAPH_SQL),
    ],
)
def test_graph_queries_match_sql(spark, sf_small, query, sql):
    assert_same(query(spark, sf_small), sf_small, sql)


def test_pagerank_converged_near_fixed_point(spark, sf_small):
    got = {r.url: r.rank for r in plans.graph_pagerank_converged(spark, sf_small).collect()}
    edges = [(r.src, r.dst) for r in plans._edges(spark, sf_small).collect()]
    ids = sorted({v for e in edges for v in e})
    pos = {v: i for i, v in enumerate(ids)}
    out = {}
    for s, d in edges:
        out.setdefault(s, []).append(d)
    r = np.ones(len(ids))
    for _ in range(2000):
        nr = np.full(len(ids), 0.15)
        for s, ds in out.items():
            for d in ds:
                nr[pos[d]] += 0.85 * r[pos[s]] / len(ds)
        r = nr
    assert set(got) == set(ids)
    assert all(abs(got[v] - r[pos[v]]) <= 0.01 * r[pos[v]] for v in ids)


def test_components_small_graph(spark):
    edges = spark.createDataFrame([("b", "c"), ("c", "d"), ("x", "y")], "src string, dst string")
    verts = spark.createDataFrame([(v,) for v in "abcdxy"], "id string")
    got = {r.id: r.component for r in G.vertex_components(edges, verts).collect()}
    assert got == {"a": "a", "b": "b", "c": "b", "d": "b", "x": "x", "y": "x"}


def test_power_iteration_clusters_runs(spark, sf_small):
    out = plans.power_iteration_clusters(spark, sf_small).collect()
    assert out and {r.cluster for r in out} <= {0, 1, 2}
    assert len({r.url for r in out}) == len(out)
