import json

import pytest
from pyspark.sql import functions as F

from eventlens.functions import scalars as X
from eventlens.plans import records as plans
from eventlens.plans import toolkit
from eventlens.sources import text, topic
from tests.oracle import assert_same


@pytest.mark.parametrize(
    "query,sql",
    [
        (plans.ingest_rejects, plans.INGEST_REJECTS_SQL),
        (plans.event_store_dedupe, plans.EVENT_STORE_DEDUPE_SQL),
        (plans.device_catalogue_load, plans.DEVICE_CATALOGUE_LOAD_SQL),
        (plans.access_log_stats, plans.ACCESS_LOG_STATS_SQL),
        (plans.search_index_scan, plans.SEARCH_INDEX_SCAN_SQL),
        (plans.event_bucketed_store, plans.EVENT_BUCKETED_STORE_SQL),
        (plans.order_items, plans.ORDER_ITEMS_SQL),
        (plans.short_hash_id, plans.SHORT_HASH_ID_SQL),
        (plans.to_hex, plans.TO_HEX_SQL),
        (plans.long_average, plans.LONG_AVERAGE_SQL),
        (plans.mean_nulls_as_zero, plans.MEAN_NULLS_AS_ZERO_SQL),
        (plans.email_normalise, plans.EMAIL_NORMALISE_SQL),
        (plans.url_directory_tree, plans.URL_DIRECTORY_TREE_SQL),
        (plans.chart_jdbc_export, plans.CHART_JDBC_EXPORT_SQL),
    ],
)
def test_record_queries_match_sql(spark, sf_mid, query, sql):
    assert_same(query(spark, sf_mid), sf_mid, sql)


def test_event_json_export_round_trips(spark, sf_small):
    from eventlens.tables import EVENT_COLUMNS, read_table

    src = read_table(spark, sf_small, "track_events").select(*EVENT_COLUMNS)
    out = plans.event_json_export(spark, sf_small).collect()
    assert len(out) == src.count()
    parsed = sorted(tuple(json.loads(r.value)[c] for c in EVENT_COLUMNS) for r in out)
    assert all(len(json.loads(r.value)) == 26 for r in out)
    want = sorted(tuple(r) for r in src.collect())
    assert [tuple(map(str, p)) for p in parsed] == [tuple(map(str, w)) for w in want]


def test_reject_reasons(spark):
    # Made-up topic values, one per rejection kind.
    values = [None, "", "ping", "null", "[]", "{}", '{"eventTime":"1"}', '{"eventTime":1.0}',
              '{"eventTime":5,"lat":"x"}', '{"eventTime":5,"siteId":3}', '{"eventTime":5,"extra":1}']
    df = spark.createDataFrame([(i, 0, v) for i, v in enumerate(values)], "kafka_offset long, kafka_partition int, value string")
    got = {r.kafka_offset: r.reason for r in topic.classify(df).collect()}
    assert [got[i] for i in range(len(values))] == [
        "null_value", "not_json", "not_json", "not_object", "not_object", "bad_field",
        "bad_field", "bad_field", "bad_field", "bad_field", None,
    ]


def test_scalar_cases(spark):
    df = spark.createDataFrame([("a", 255), ("b", -1), (None, None), ("c", 0)], "s string, n long")
    rows = df.select(X.short_hash_id(F.col("s")).alias("h"), X.to_hex(F.col("n")).alias("x")).collect()
    assert rows[0].h == "cc175b9c0f1b6a83"
    assert [r.x for r in rows] == ["0xff", "0xffffffffffffffff", "", "0x0"]
    assert df.select(X.cast_to_int(F.lit("1.9")).alias("i")).first().i == 1
    assert df.select(X.cast_to_int(F.lit("x1")).alias("i")).first().i is None


def test_long_average_of_nothing_is_null_and_inputs_are_longs(spark):
    df = spark.createDataFrame([(3000.01,), (4500.0,), (3500.0,), (4000.0,)], "v double")
    assert df.agg(X.long_average(F.col("v")).alias("a")).first().a == 3750.0
    assert df.where("v < 0").agg(X.long_average(F.col("v")).alias("a")).first().a is None


def test_access_log_dash_bytes_count_as_zero(spark):
    # Made-up log lines for the test.
    lines = [
        'h.example:443 1.2.3.4 - bob [01/Mar/2026:00:00:00 +0000] "GET /a HTTP/1.1" 200 315 "-" "ua"',
        'h.example:443 1.2.3.4 - bob [01/Mar/2026:00:00:01 +0000] "GET /a HTTP/1.1" 200 306 "-" "ua"',
        'h.example:443 1.2.3.4 - bob [01/Mar/2026:00:00:02 +0000] "GET /a HTTP/1.1" 304 - "-" "ua"',
        'h.example:443 1.2.3.4 - bob [01/Mar/2026:00:00:02',
    ]
    df = spark.createDataFrame([(l,) for l in lines], "line string")
    got = {(r.ip, r.request): (r.requests, r.bytes) for r in text.access_log_stats(df).collect()}
    assert got[("1.2.3.4", "GET /a HTTP/1.1")] == (3, 621)
    assert got[(None, None)] == (1, 0)


def test_url_tree_single_url(spark):
    df = spark.createDataFrame([("http://h.example/a/b.html",), ("http://h.example",), ("http://h.example/a/a/x",)], "url string")
    got = {(r.host, tuple(r.path)): r.pages for r in X.url_tree(df).collect()}
    assert got == {("h.example", ()): 2, ("h.example", ("a",)): 2}


def test_odd_json_around_an_event(spark):
    """Made-up records: text after the object is not JSON; unknown fields of any name and depth are ignored."""
    deep = "1"
    for _ in range(9):
        deep = '{"p, q": ' + deep + ', "p, r": 2}'
    good = ['{"eventTime": 5}', '{"eventTime": 5, "x": ' + deep + "}", '{"eventTime": 5, "p, q": 1, "p, r": "<"}']
    bad = ['{"eventTime": 5} xyz', '{"eventTime": 5}],[2', '{"eventTime": 5}} , {', "", "1,2"]
    table = spark.createDataFrame([(0, i, v) for i, v in enumerate(good + bad)], "kafka_partition int, kafka_offset long, value string")
    got = {r.kafka_offset: r.reason for r in topic.classify(table).collect()}
    assert [got[i] for i in range(len(good + bad))] == [None] * len(good) + ["not_json"] * len(bad)


def test_exported_json_is_compressed(spark, sf_small):
    assert all(f.endswith(".gz") for f in plans.event_json_export(spark, sf_small).inputFiles())
    assert all(f.endswith(".gz") for f in toolkit.json_scan(spark, sf_small).inputFiles())
