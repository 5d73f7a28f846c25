"""Statistics, sampling and text jobs over the clickstream and the document store."""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventlens.operators import features as FT
from eventlens.operators import stats as ST
from eventlens.operators import text as TX
from eventlens.tables import STORED_EVENT_COLUMNS, read_table

SEED = 42


def _events(spark: SparkSession, sf_dir: str) -> DataFrame:
    return read_table(spark, sf_dir, "track_events")


def _sessions(spark, sf_dir):
    return FT.session_features(_events(spark, sf_dir))


def _with_p(df: DataFrame, fn, *cols: str, name: str = "p_value") -> DataFrame:
    """Add a p-value computed from a few scalar columns of a small result."""

    def compute(*series: pd.Series) -> pd.Series:
        return pd.Series([fn(*vals) for vals in zip(*series)], dtype="float64")

    udf = F.pandas_udf(compute, "double")
    return df.withColumn(name, udf(*[F.col(c).cast("double") for c in cols]))


def stat_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Statistics of per-session event counts, page views and durations."""
    return ST.column_summary(_sessions(spark, sf_dir), ["n_events", "n_pageviews", "duration_ms"])


def stat_correlation(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pearson and Spearman correlation of session length and duration."""
    s = _sessions(spark, sf_dir)
    p = ST.pearson(s, "n_events", "duration_ms").select(F.lit("pearson").alias("method"), "corr")
    r = ST.spearman(s, "n_events", "duration_ms").select(F.lit("spearman").alias("method"), "corr")
    return p.unionByName(r)


def stat_chi_square(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Chi-square test of independence between network type and event name."""
    ev = _events(spark, sf_dir).select(F.coalesce("netType", F.lit("unknown")).alias("a"), F.col("eventName").alias("b"))
    res = ST.chi_square_independence(ev, "a", "b")
    return _with_p(res, ST.chi2_sf, "statistic", "dof").select("statistic", F.col("dof").cast("int"), "p_value")


EXPONENTIAL_MEAN_S = 45.0


def stat_ks_test(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Kolmogorov-Smirnov test of in-session gaps against an exponential (mean 45 s)."""
    ev = _events(spark, sf_dir).select("sessionId", "eventTime")
    w = Window.partitionBy("sessionId").orderBy("eventTime")
    gaps = ev.select(((F.col("eventTime") - F.lag("eventTime").over(w)) / 1000.0).alias("gap")).where(
        F.col("gap").isNotNull()
    )
    res = ST.ks_statistic(gaps, "gap", lambda x: F.lit(1.0) - F.exp(-x / F.lit(EXPONENTIAL_MEAN_S)))
    return _with_p(res, lambda n, d: ST.kolmogorov_sf(math.sqrt(n) * d), "n", "statistic")


KDE_POINTS = [1.0, 2.0, 5.0, 10.0, 20.0, 50.0]


def stat_kernel_density(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Gaussian kernel density of session length at fixed points, bandwidth 3."""
    return ST.kernel_density(_sessions(spark, sf_dir), "n_events", KDE_POINTS, 3.0)


def quantile_buckets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Order amounts in four buckets at approximate quartiles."""
    amounts = FT.order_amounts(_events(spark, sf_dir))
    q = amounts.agg(F.percentile_approx("amount", [0.25, 0.5, 0.75], 10000).alias("q")).withColumn("_k", F.lit(0))
    # One row of split points: broadcasting it is bounded.
    j = amounts.withColumn("_k", F.lit(0)).join(F.broadcast(q), "_k")
    a, qs = F.col("amount"), F.col("q")
    bucket = (
        F.when(a < qs[0], 0).when(a < qs[1], 1).when(a < qs[2], 2).otherwise(3)
    )
    return j.select("amount", bucket.cast("int").alias("bucket"))


AMOUNT_SPLITS = [0.0, 20.0, 50.0, 100.0, 200.0, float("inf")]


def amount_bands(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Order amounts banded by fixed split points, with a large-order flag."""
    from pyspark.ml.feature import Binarizer, Bucketizer

    amounts = FT.order_amounts(_events(spark, sf_dir))
    banded = Bucketizer(splits=AMOUNT_SPLITS, inputCol="amount", outputCol="band", handleInvalid="keep").transform(
        amounts
    )
    flagged = Binarizer(threshold=100.0, inputCol="amount", outputCol="large").transform(banded)
    invalid = F.col("amount") < 0
    return flagged.select(
        "amount", F.when(invalid, F.lit(None)).otherwise(F.col("band")).cast("int").alias("band"), "large"
    )


def _row_key(cols: list[str], seed: int):
    """A reproducible pseudo-random key of a row's content in [0, 1)."""
    h = F.xxhash64(F.lit(seed), *[F.col(c) for c in cols])
    return (F.pmod(h, F.lit(1 << 52)).cast("double") / float(1 << 52))


SITE_FRACTIONS = {"s-shop": 0.01}
DEFAULT_FRACTION = 0.05


#: Equal parts of the keys' range that a stratum's rows are counted in.
KEY_PARTS = 1 << 16


def stratified_sample(
    df: DataFrame, stratum: str, fractions: dict, default: float, seed: int, columns: list[str]
) -> DataFrame:
    """Exactly ceil(f * n) rows of each stratum, without replacement, reproducibly.

    Rows get a content key in [0, 1), and the rows with the smallest keys are taken.
    Counts by stratum and part of the keys' range tell in which part the sample ends:
    rows before it are taken where they are, and only those of this part are put in
    order. Identical rows share a key but are interchangeable, so they are counted, not ordered.
    """
    frac = F.lit(default)
    for k, v in fractions.items():
        frac = F.when(F.col(stratum) == k, F.lit(v)).otherwise(frac)
    keyed = df.select(*columns, _row_key(columns, seed).alias("_u")).withColumn("_part", F.floor(F.col("_u") * KEY_PARTS))
    every = Window.partitionBy(stratum)
    sizes = keyed.groupBy(stratum, "_part").agg(F.count("*").alias("_n")).select(
        stratum, "_part", "_n",
        F.sum("_n").over(every.orderBy("_part")).alias("_upto"),
        F.ceil(frac * F.sum("_n").over(every)).cast("long").alias("_k"),
    )
    left = F.col("_k") - F.col("_upto") + F.col("_n")
    last = sizes.where((F.col("_upto") >= F.col("_k")) & (left > 0)).select(stratum, F.col("_part").alias("_last"), left.alias("_left"))
    # One row per stratum.
    found = keyed.join(F.broadcast(last), stratum)
    edge = found.where("_part = _last").groupBy(*columns, "_u", "_left").agg(F.count("*").alias("_n"))
    order = [F.col("_u")] + [F.col(c).asc_nulls_first() for c in columns]
    upto = F.sum("_n").over(every.orderBy(*order).rowsBetween(Window.unboundedPreceding, 0))
    taken = F.least("_n", F.col("_left") - upto + F.col("_n"))
    some = edge.withColumn("_taken", taken).where("_taken > 0").withColumn("_i", F.explode(F.sequence(F.lit(1), F.col("_taken"))))
    return found.where("_part < _last").select(*columns).unionByName(some.select(*columns))


def sample_stratified(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per-site sample: 1% of the main shop, 5% of every other site, exact sizes."""
    return stratified_sample(
        _events(spark, sf_dir), "siteId", SITE_FRACTIONS, DEFAULT_FRACTION, SEED, STORED_EVENT_COLUMNS
    )


def train_test_split(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Users split 80/20 by a seeded hash of the user id."""
    users = read_table(spark, sf_dir, "site_users").select("user_id")
    bucket = F.pmod(F.xxhash64(F.lit(SEED), F.col("user_id")), F.lit(10000))
    return users.select("user_id", F.when(bucket < 2000, F.lit("test")).otherwise(F.lit("train")).alias("split"))


def sample_rows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Exactly min(1000, rows) stored events, reproducible for the seed.

    A distributed top-k on a content key: each task keeps 1000 rows.
    """
    ev = _events(spark, sf_dir)
    order = [_row_key(STORED_EVENT_COLUMNS, SEED)] + [F.col(c).asc_nulls_first() for c in STORED_EVENT_COLUMNS]
    return ev.orderBy(*order).limit(1000)


# --- text -------------------------------------------------------------------------


def word_count(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Token counts of all document texts, split on spaces and tabs."""
    return TX.word_counts(read_table(spark, sf_dir, "documents"))


TITLE_STOP_WORDS = ["-", "|", "a", "an", "the", "of", "and"]


def title_ngrams(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Title tokens and bigrams of viewed pages, stop words removed."""
    views = _events(spark, sf_dir).where(F.col("eventName") == "pageview").select("title")
    return TX.token_and_bigram_counts(views, "title", TITLE_STOP_WORDS)


def tf_idf(spark: SparkSession, sf_dir: str) -> DataFrame:
    """tf-idf of every word of every document."""
    return TX.tf_idf(read_table(spark, sf_dir, "documents"))


def count_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Term counts over the 1,000 most frequent terms found in two or more documents."""
    tf = TX.term_frequencies(read_table(spark, sf_dir, "documents"))
    vocab = TX.vocabulary(tf, "doc_id", 1000, 2)
    return tf.join(vocab, "term").select("doc_id", "term", "index", F.col("tf").alias("count"))


def near_duplicate_docs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Document pairs with word-set Jaccard distance below 0.3."""
    return TX.near_duplicates(read_table(spark, sf_dir, "documents"), "doc_id", "text", 0.3)


def naive_bayes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Naive Bayes prediction of the toxic flag for every document."""
    docs = read_table(spark, sf_dir, "documents")
    labels = read_table(spark, sf_dir, "labels").where(F.col("toxic").isin(0, 1))
    labelled = labels.join(docs.select("doc_id"), "doc_id", "left_semi")
    tf = TX.term_frequencies(docs)
    scores, _ = TX.naive_bayes(tf, labelled, "doc_id", "toxic", ids=docs)
    return scores.select("doc_id", F.col("prediction").cast("int"), "probability")


STAT_SUMMARY_SQL = """
WITH s AS (SELECT sessionId, count(*) AS n_events, count(*) FILTER (WHERE eventName = 'pageview') AS n_pageviews,
                  max(eventTime) - min(eventTime) AS duration_ms FROM track_events GROUP BY sessionId),
u AS (SELECT 'n_events' AS feature, CAST(n_events AS DOUBLE) AS v FROM s
      UNION ALL SELECT 'n_pageviews', n_pageviews FROM s UNION ALL SELECT 'duration_ms', duration_ms FROM s)
SELECT feature, count(v) AS count, avg(v) AS mean, var_samp(v) AS variance,
       count(*) FILTER (WHERE v <> 0) AS nonzeros, min(v) AS min, max(v) AS max FROM u GROUP BY feature
"""

STAT_CORRELATION_SQL = """
WITH s AS (SELECT sessionId, count(*) AS x, max(eventTime) - min(eventTime) AS y FROM track_events GROUP BY sessionId),
r AS (SELECT *, (rank() OVER (ORDER BY x) + count(*) OVER (PARTITION BY x) - 1 + rank() OVER (ORDER BY x)) / 2.0 AS rx,
             (rank() OVER (ORDER BY y) + count(*) OVER (PARTITION BY y) - 1 + rank() OVER (ORDER BY y)) / 2.0 AS ry FROM s)
SELECT 'pearson' AS method, corr(x, y) AS corr FROM r UNION ALL SELECT 'spearman', corr(rx, ry) FROM r
"""

STAT_KERNEL_DENSITY_SQL = """
WITH s AS (SELECT count(*) AS n FROM track_events GROUP BY sessionId),
p AS (SELECT * FROM (VALUES (1.0), (2.0), (5.0), (10.0), (20.0), (50.0)) v(point))
SELECT CAST(point AS DOUBLE) AS point, avg(exp(-pow((point - n) / 3.0, 2) / 2) / (3 * sqrt(2 * pi()))) AS density
FROM p, s GROUP BY point
"""

AMOUNT_BANDS_SQL = """
WITH a AS (SELECT CAST(json_extract(eventBody, '$.amount') AS DOUBLE) AS amount FROM track_events
           WHERE eventName = 'order' AND json_valid(eventBody) AND json_type(eventBody) = 'OBJECT'
             AND json_type(eventBody, '$.amount') IN ('BIGINT', 'UBIGINT', 'DOUBLE'))
SELECT amount, CASE WHEN amount < 0 THEN NULL WHEN amount < 20 THEN 0 WHEN amount < 50 THEN 1 WHEN amount < 100 THEN 2
                    WHEN amount < 200 THEN 3 ELSE 4 END AS band,
       CASE WHEN amount > 100 THEN 1.0 ELSE 0.0 END AS large
FROM a
"""

WORD_COUNT_SQL = """
SELECT word, count(*) AS count FROM (SELECT unnest(regexp_split_to_array(text, '[ \t]+')) AS word FROM documents)
WHERE word <> '' GROUP BY word
"""

TITLE_NGRAMS_SQL = r"""
WITH t AS (SELECT list_filter(regexp_split_to_array(lower(title), '\s+'),
                              lambda x: x <> '' AND x NOT IN ('-', '|', 'a', 'an', 'the', 'of', 'and')) AS w
           FROM track_events WHERE eventName = 'pageview' AND title IS NOT NULL),
terms AS (SELECT 'token' AS kind, unnest(w) AS term FROM t
          UNION ALL SELECT 'bigram', unnest(list_transform(range(1, len(w)), lambda i: w[i] || ' ' || w[i + 1])) FROM t)
SELECT kind, term, count(*) AS views FROM terms GROUP BY kind, term
"""

TF_IDF_SQL = r"""
WITH t AS (SELECT doc_id, unnest(regexp_split_to_array(lower(text), '\s+')) AS term FROM documents),
tf AS (SELECT doc_id, term, count(*) AS tf FROM t WHERE term <> '' GROUP BY doc_id, term),
n AS (SELECT count(*) AS n FROM documents),
df AS (SELECT term, count(*) AS df FROM tf GROUP BY term)
SELECT tf.doc_id, tf.term, tf.tf, tf.tf * ln((n.n + 1.0) / (df.df + 1.0)) AS tfidf FROM tf JOIN df USING (term), n
"""

COUNT_VECTORS_SQL = r"""
WITH t AS (SELECT doc_id, unnest(regexp_split_to_array(lower(text), '\s+')) AS term FROM documents),
tf AS (SELECT doc_id, term, count(*) AS tf FROM t WHERE term <> '' GROUP BY doc_id, term),
v AS (SELECT term, CAST(row_number() OVER (ORDER BY sum(tf) DESC, term) - 1 AS INTEGER) AS index
      FROM tf GROUP BY term HAVING count(*) >= 2 ORDER BY sum(tf) DESC, term LIMIT 1000)
SELECT tf.doc_id, tf.term, v.index, tf.tf AS count FROM tf JOIN v USING (term)
"""

NAIVE_BAYES_SQL = r"""
WITH t AS (SELECT doc_id, unnest(regexp_split_to_array(lower(text), '\s+')) AS term FROM documents),
tf AS (SELECT doc_id, term, count(*) AS tf FROM t WHERE term <> '' GROUP BY doc_id, term),
lab AS (SELECT l.doc_id, l.toxic AS c FROM labels l JOIN documents d USING (doc_id) WHERE l.toxic IN (0, 1)),
train AS (SELECT tf.*, lab.c FROM tf JOIN lab USING (doc_id)),
V AS (SELECT count(DISTINCT term) AS v FROM train),
cls AS (SELECT c, ln(count(*) / (SELECT count(*) FROM lab)) AS lp FROM lab GROUP BY c),
tot AS (SELECT c, sum(tf) AS tot FROM train GROUP BY c),
vocab AS (SELECT DISTINCT term FROM train),
cnt AS (SELECT term, c, sum(tf) AS cnt FROM train GROUP BY term, c),
m AS (SELECT vocab.term, cls.c, ln((coalesce(cnt.cnt, 0) + 1.0) / (coalesce(tot.tot, 0) + V.v)) AS lpt
      FROM vocab, cls LEFT JOIN tot USING (c), V LEFT JOIN cnt ON cnt.term = vocab.term AND cnt.c = cls.c),
sc AS (SELECT d.doc_id, cls.c, cls.lp + coalesce((SELECT sum(tf.tf * m.lpt) FROM tf JOIN m USING (term)
                                                 WHERE tf.doc_id = d.doc_id AND m.c = cls.c), 0) AS s
       FROM documents d, cls),
w AS (SELECT doc_id, max(s) FILTER (WHERE c = 0) AS s0, max(s) FILTER (WHERE c = 1) AS s1 FROM sc GROUP BY doc_id)
SELECT doc_id, CASE WHEN s1 > s0 THEN 1 ELSE 0 END AS prediction, 1.0 / (1.0 + exp(s0 - s1)) AS probability FROM w
"""
