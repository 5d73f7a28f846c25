"""Reports against SQL, and their operators on rows made up for these tests."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from eventlens.operators.asof import latest_before, url_host
from eventlens.operators.reach import VisitorReach
from eventlens.operators.refresh import SiteReport
from eventlens.plans import reports as plans
from eventlens.runtime import new_run_dir
from tests.oracle import assert_same, rows_of_spark, rows_of_sql


@pytest.mark.parametrize("query,sql", [(plans.site_report_refresh, plans.SITE_REPORT_REFRESH_SQL), (plans.source_revenue, plans.SOURCE_REVENUE_SQL), (plans.order_lifecycle, plans.ORDER_LIFECYCLE_SQL)])
def test_reports_match_sql(spark, sf_mid, query, sql):
    assert_same(query(spark, sf_mid), sf_mid, sql)


def test_refresh_rewrites_only_touched_days(spark, sf_small):
    events = spark.read.parquet(f"{sf_small}/track_events.parquet").where("date between 20260310 and 20260314")
    kept = SiteReport(spark, new_run_dir(spark, "site-report"))
    assert len(kept.refresh(events.where("date < 20260313 or siteId = 'shop'"))) >= 3
    commits = lambda: kept.report._commits().count()
    first = commits()
    assert kept.refresh(events.where("date < 20260312")) == [] and commits() == first
    one_day = events.where("date = 20260314 and eventTime % 2 = 0")
    assert kept.refresh(one_day.unionByName(one_day)) == ["2026-03-14"] and commits() == first + 1
    kept.refresh(events)
    scratch = SiteReport(spark, new_run_dir(spark, "site-report"))
    scratch.refresh(events)
    assert rows_of_spark(kept.report.read()) == rows_of_spark(scratch.report.read())


def test_reach_is_near_the_exact_count(spark, sf_mid):
    got = {r[:3]: r[3] for r in rows_of_spark(plans.visitor_reach(spark, sf_mid))}
    want = {r[:3]: r[3] for r in rows_of_sql(sf_mid, plans.VISITORS_SQL)}
    assert got.keys() == want.keys() and len(want) % 496 == 0
    assert all(abs(got[k] - n) <= max(1, 0.05 * n) for k, n in want.items())


def test_new_days_join_the_summaries(spark):
    day = 86_400_000
    kept = VisitorReach(spark, new_run_dir(spark, "reach"))
    make = lambda *rows: spark.createDataFrame(rows, "siteId string, deviceId string, eventTime long")
    kept.add(make(("s", "a", 0), ("s", "b", 1), (None, "a", 2)))
    kept.add(make(("s", "b", 2 * day), ("s", "c", 2 * day), ("s", None, 2 * day)))
    first = dt.date(1970, 1, 1)
    got = {(r.siteId, r.first_day.day, r.last_day.day): r.visitors for r in kept.ranges(first, first + dt.timedelta(2)).collect()}
    assert [got["s", *x] for x in ((1, 1), (1, 2), (1, 3), (2, 2), (2, 3), (3, 3))] == [2, 2, 3, 0, 2, 2]
    assert got[None, 1, 3] == 1 and len(got) == 12


def test_latest_before_with_one_dominant_key(spark):
    pick = random.Random(2)
    asks = [(pick.choice("aaaaab"), pick.randint(0, 4000), i) for i in range(500)] + [("c", 5, 900), (None, 5, 901)]
    marks = [(pick.choice("aaab"), pick.randint(0, 4000), pick.choice("xyz")) for _ in range(120)]
    got = latest_before(spark.createDataFrame(asks, "k string, t long, n int"), spark.createDataFrame(marks, "k string, t long, v string"), "k", "t", "v", bucket_ms=100)
    for r in got.collect():
        best = max((m[1] for m in marks if m[0] == r.k and m[1] <= r.t), default=None)
        assert r.v == min((m[2] for m in marks if m[0] == r.k and m[1] == best), default=None)
    assert got.count() == len(asks)


def test_url_host(spark):
    urls = ["https://A.example/x", "http://b.example?q", "app://c#f", "no host", None, "https:///x", "http://d.example"]
    got = spark.createDataFrame([(u,) for u in urls], "u string").select(url_host(F.col("u"))).collect()
    assert [r[0] for r in got] == ["a.example", "b.example", "c", "", None, "", "d.example"]
