import math
import random

import pytest
from pyspark.sql import functions as F
from eventlens.plans import analytics as plans
from eventlens.tables import read_table
from tests.oracle import assert_same, rows_of_spark


@pytest.mark.parametrize(
    "query,sql",
    [
        (plans.stat_summary, plans.STAT_SUMMARY_SQL),
        (plans.stat_correlation, plans.STAT_CORRELATION_SQL),
        (plans.stat_kernel_density, plans.STAT_KERNEL_DENSITY_SQL),
        (plans.amount_bands, plans.AMOUNT_BANDS_SQL),
        (plans.word_count, plans.WORD_COUNT_SQL),
        (plans.title_ngrams, plans.TITLE_NGRAMS_SQL),
        (plans.tf_idf, plans.TF_IDF_SQL),
        (plans.count_vectors, plans.COUNT_VECTORS_SQL),
        (plans.naive_bayes, plans.NAIVE_BAYES_SQL),
    ],
)
def test_analytics_queries_match_sql(spark, sf_small, query, sql):
    assert_same(query(spark, sf_small), sf_small, sql)


def test_chi_square_matches_direct_formula(spark, sf_small):
    rows = plans.stat_chi_square(spark, sf_small).collect()[0]
    ev = read_table(spark, sf_small, "track_events").select(
        F.coalesce("netType", F.lit("unknown")).alias("a"), F.col("eventName").alias("b")
    ).collect()
    from collections import Counter

    cells = Counter((r.a, r.b) for r in ev)
    ra, cb, n = Counter(r.a for r in ev), Counter(r.b for r in ev), len(ev)
    stat = sum((cells.get((a, b), 0) - ra[a] * cb[b] / n) ** 2 / (ra[a] * cb[b] / n) for a in ra for b in cb)
    assert math.isclose(rows.statistic, stat, rel_tol=1e-9)
    assert rows.dof == (len(ra) - 1) * (len(cb) - 1)


def test_ks_matches_brute_force(spark, sf_small):
    got = plans.stat_ks_test(spark, sf_small).collect()[0]
    ev = sorted((r.sessionId, r.eventTime) for r in read_table(spark, sf_small, "track_events").select("sessionId", "eventTime").collect())
    gaps = sorted((b[1] - a[1]) / 1000.0 for a, b in zip(ev, ev[1:]) if a[0] == b[0])
    n = len(gaps)
    cdf = [1 - math.exp(-g / 45.0) for g in gaps]
    d = max(max((i + 1) / n - f, f - i / n) for i, f in enumerate(cdf))
    assert got.n == n and math.isclose(got.statistic, d, rel_tol=1e-9)


def test_quantile_buckets_balanced(spark, sf_mid):
    rows = plans.quantile_buckets(spark, sf_mid).collect()
    n = len(rows)
    for b in range(4):
        share = sum(1 for r in rows if r.bucket == b) / n
        assert abs(share - 0.25) < 0.02


def test_stratified_sample_exact_sizes(spark, sf_mid):
    from collections import Counter

    got = plans.sample_stratified(spark, sf_mid)
    ev = read_table(spark, sf_mid, "track_events")
    sizes = Counter(r.siteId for r in ev.select("siteId").collect())
    want = {s: math.ceil((0.01 if s == "s-shop" else 0.05) * n) for s, n in sizes.items()}
    assert Counter(r.siteId for r in got.select("siteId").collect()) == want
    assert rows_of_spark(got) == rows_of_spark(plans.sample_stratified(spark, sf_mid))
    full = Counter(tuple(r) for r in ev.collect())
    assert all(full[k] >= v for k, v in Counter(tuple(r) for r in got.collect()).items())


def test_sample_rows_and_split(spark, sf_mid):
    s = plans.sample_rows(spark, sf_mid).collect()
    assert len(s) == 1000 and s == plans.sample_rows(spark, sf_mid).collect()
    split = plans.train_test_split(spark, sf_mid)
    a = {r.user_id: r.split for r in split.collect()}
    b = {r.user_id: r.split for r in plans.train_test_split(spark, sf_mid).repartition(7).collect()}
    assert a == b


def test_near_duplicates_recall_and_exactness(spark, sf_mid):
    docs = read_table(spark, sf_mid, "documents").select("doc_id", "text").collect()
    import re

    sets = {d.doc_id: set(w for w in re.split(r"\s+", (d.text or "").lower()) if w) for d in docs}
    ids = sorted(k for k, v in sets.items() if v)
    truth = {}
    for i, a in enumerate(ids):
        for b in ids[i + 1:]:
            sa, sb = sets[a], sets[b]
            dist = 1 - len(sa & sb) / len(sa | sb)
            if dist < 0.3:
                truth[(a, b)] = dist
    got = {(r.doc_a, r.doc_b): r.distance for r in plans.near_duplicate_docs(spark, sf_mid).collect()}
    assert all(k in truth and math.isclose(v, truth[k], abs_tol=1e-9) for k, v in got.items())
    assert len(got) >= 0.9 * len(truth)


def test_stratified_sample_takes_smallest_keys_and_counts_copies(spark):
    rows = [("a", i % 7) for i in range(700)] + [("b", i) for i in range(90)]
    df = spark.createDataFrame(rows, "s string, n int")
    keyed = sorted((r.s, r.u, r.n) for r in df.select("*", plans._row_key(["s", "n"], 1).alias("u")).collect())
    want = [(s, n) for s, k in (("a", 350), ("b", 9)) for _, _, n in [r for r in keyed if r[0] == s][:k]]
    got = plans.stratified_sample(df, "s", {"a": 0.5}, 0.1, 1, ["s", "n"])
    assert sorted(map(tuple, got.collect())) == sorted(want)
    # The sample is found by counting: no window orders the rows themselves.
    assert "row_number" not in got._jdf.queryExecution().optimizedPlan().toString()
