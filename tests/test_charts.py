import datetime as dt

import pytest
from pyspark.sql import functions as F
from eventlens.operators import catalogue as C
from eventlens.operators import metrics as M


def test_empty_day_gives_zero_counts_and_null_max(spark):
    rows = [(1772323200000 + 10, "a"), (1772323200000 + 2 * 86400000, "b")]
    df = spark.createDataFrame(rows, "eventTime long, deviceId string")
    out = M.chart(
        df,
        [M.Metric("n", "COUNT"), M.Metric("last", "MAX", "eventTime")],
        dt.date(2026, 3, 1), dt.date(2026, 3, 3),
    ).orderBy("day").collect()
    assert [r["n"] for r in out] == [1, 0, 1]
    assert out[1]["last"] is None


def test_week_grain_starts_monday(spark):
    df = spark.createDataFrame([(1772323200000,)], "t long")  # a Sunday
    got = df.select(M.period_start(F.col("t"), "WEEK").alias("w")).first()["w"]
    assert got == dt.date(2026, 2, 23)


def test_catalogue_rejects_bad_references():
    with pytest.raises(ValueError):
        C.Catalogue({"metrics": [{"id": "m", "function": "count", "event": "nope"}]})
    with pytest.raises(ValueError):
        C.Catalogue({"events": [{"id": "e", "filter": "true"}, {"id": "e", "filter": "false"}]})
    with pytest.raises(ValueError):
        C.Catalogue({"metrics": [{"id": "m", "function": "median"}]})


def test_declared_query_validation(spark):
    df = spark.createDataFrame([(1, "a")], "x int, y string")
    bad = C.DeclaredQuery.from_spec({"from": "t", "group": {"columns": ["zz"], "aggs": [{"function": "count"}]}})
    with pytest.raises(ValueError):
        bad.run({"t": df})
    with pytest.raises(ValueError):
        C.DeclaredQuery.from_spec({"from": "u", "group": {"aggs": [{"function": "count"}]}}).run({"t": df})


def test_declared_query_adds_constants(spark):
    spec = {"from": "t", "group": {"columns": ["k"], "aggs": [{"function": "count", "as": "n"}]}, "constants": {"source": "web", "weight": 2}}
    rows = C.DeclaredQuery.from_spec(spec).run({"t": spark.createDataFrame([("a",), ("a",), ("b",)], "k string")}).collect()
    assert sorted((r.k, r.n, r.source, r.weight) for r in rows) == [("a", 2, "web", 2), ("b", 1, "web", 2)]
    with pytest.raises(ValueError):
        C.DeclaredQuery.from_spec(spec | {"constants": {"n": 1}}).run({"t": spark.createDataFrame([("a",)], "k string")})


def test_selected_rows_with_constants(spark):
    tables = {"t": spark.createDataFrame([("a", 1), ("a", 1), (None, 3)], "k string, n int")}
    spec = {"from": "t", "select": ["n", "k"], "constants": {"k": "x", "v": {"type": "int", "value": "7"}}, "sorts": [{"column": "n", "order": "desc"}], "limit": 2}
    got = C.DeclaredQuery.from_spec(spec).run(tables)
    assert got.columns == ["n", "k", "v"] and [tuple(r) for r in got.collect()] == [(3, "x", 7), (1, "x", 7)]
    for wrong in ({"constants": {}}, {"constants": []}, {"select": ["zz"]}, {"from": "unknown"}, {"group": {"columns": ["k"]}}):
        with pytest.raises(ValueError):
            C.DeclaredQuery.from_spec(spec | wrong).run(tables)
