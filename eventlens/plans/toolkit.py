"""Everyday data jobs over the clickstream: file formats, views, filters, column
functions, feature transformers and pipeline stages.

Each job reads the stored tables and exercises one building block the way a
data team uses it; most have DuckDB SQL of the same result beside them.
"""

from __future__ import annotations

import datetime as dt

import pandas as pd
from pyspark.ml import Pipeline, Transformer
from pyspark.ml.feature import (
    DCT,
    ElementwiseProduct,
    Interaction,
    PolynomialExpansion,
    RFormula,
    SQLTransformer,
    StopWordsRemover,
    Tokenizer,
    VectorAssembler,
    VectorIndexer,
    VectorSlicer,
)
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import Vectors
from pyspark.ml.param.shared import HasInputCol, HasOutputCol, Param, Params, TypeConverters
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens import runtime
from eventlens.functions import predicates as P
from eventlens.functions import scalars as X
from eventlens.operators import features as FT
from eventlens.sources import store
from eventlens.tables import DAY_MS, ms_to_date, ms_to_date_key, read_table


def _events(spark: SparkSession, sf_dir: str) -> DataFrame:
    return read_table(spark, sf_dir, "track_events")


# --- sources and sinks --------------------------------------------------------------


def scan_table(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Read a table with a projection and a declared order (no limit)."""
    return _events(spark, sf_dir).select("eventTime", "deviceId", "eventName").orderBy(
        F.col("eventTime").desc(), "deviceId", "eventName"
    )


def parquet_roundtrip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the user table as Parquet, then query the files directly with SQL."""
    path = runtime.new_run_dir(spark, "parquet_roundtrip")
    read_table(spark, sf_dir, "site_users").write.mode("overwrite").parquet(path)
    return spark.sql(
        f"SELECT status, count(*) AS users FROM parquet.`{path}` GROUP BY status"
    )


LEDGER_CSV_SCHEMA = (
    "flow_id long, node_id int, branch_index int, stat_time timestamp, device_id string, "
    "user_id string, flow_node_name string, timeout_minute int"
)


def csv_roundtrip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Append the campaign ledger to CSV with a header and read it back with a schema."""
    path = runtime.new_run_dir(spark, "csv_roundtrip")
    ledger = read_table(spark, sf_dir, "flow_ledger")
    ledger.write.mode("append").option("header", True).csv(path)
    return spark.read.option("header", True).schema(LEDGER_CSV_SCHEMA).csv(path)


def json_scan(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Events exported as JSON lines, read back with an inferred schema."""
    path = runtime.new_run_dir(spark, "json_scan")
    store.write_json_lines(_events(spark, sf_dir), path)
    back = spark.read.json(path)
    return back.groupBy("siteId").agg(F.count(F.lit(1)).alias("events"), F.max("eventTime").alias("last_time"))


def text_roundtrip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Access-log lines written as text and read back, with line lengths."""
    path = runtime.new_run_dir(spark, "text_roundtrip")
    read_table(spark, sf_dir, "access_lines").write.mode("overwrite").text(path)
    back = spark.read.text(path)
    return back.groupBy(F.length("value").alias("length")).agg(F.count(F.lit(1)).alias("lines"))


def sql_views(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Events as a temporary view and users as a global view, joined in SQL."""
    _events(spark, sf_dir).createOrReplaceTempView("eventlens_events")
    read_table(spark, sf_dir, "site_users").createOrReplaceGlobalTempView("eventlens_users")
    return spark.sql(
        """
        SELECT u.status, count(*) AS events, count(DISTINCT e.userId) AS users
        FROM eventlens_events e JOIN global_temp.eventlens_users u ON e.userId = u.user_id
        GROUP BY u.status
        """
    )


def catalog_table(spark: SparkSession, sf_dir: str) -> DataFrame:
    """A catalog table created with SQL, loaded with INSERT, then queried."""
    path = runtime.new_run_dir(spark, "catalog_table")
    _events(spark, sf_dir).createOrReplaceTempView("eventlens_events_src")
    spark.sql("DROP TABLE IF EXISTS eventlens_site_days")
    spark.sql(
        f"CREATE TABLE eventlens_site_days (siteId STRING, date BIGINT, events BIGINT) USING parquet LOCATION '{path}'"
    )
    spark.sql(
        "INSERT OVERWRITE eventlens_site_days SELECT siteId, date, count(*) FROM eventlens_events_src GROUP BY siteId, date"
    )
    return spark.table("eventlens_site_days")


def libsvm_scan(spark: SparkSession, sf_dir: str) -> DataFrame:
    """User features written in LIBSVM format and loaded back as labelled points."""
    feats = FT.user_features(_events(spark, sf_dir))
    vec = VectorAssembler(inputCols=FT.USER_FEATURES, outputCol="features").transform(feats)
    path = runtime.new_run_dir(spark, "libsvm_scan")
    vec.select(F.col("label").cast("double").alias("label"), "features").write.format("libsvm").save(path)
    back = spark.read.format("libsvm").option("numFeatures", len(FT.USER_FEATURES)).load(path)
    return back.select("label", vector_to_array("features").alias("features"))


# --- filters --------------------------------------------------------------------------

SHOP_ORDER_FILTER = P.Any_(
    (
        P.All(
            (
                P.Compare("eventName", "IN", ["order", "pay"]),
                P.Compare("siteId", "NE", "s-blog"),
                P.Compare("eventTime", "BETWEEN", [dt.date(2026, 3, 1), dt.date(2026, 3, 15)], "LONG"),
            )
        ),
        P.All((P.Compare("url", "LIKE", "%/cart/%"), P.Compare("userId", "IS_NOT_NULL"))),
        P.Sql(""),
    )
)


def filter_boolean_tree(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Orders and payments outside the blog in early March, or cart pages of known users."""
    rows = P.apply(_events(spark, sf_dir), SHOP_ORDER_FILTER)
    return rows.groupBy("siteId", "eventName").agg(F.count(F.lit(1)).alias("events"))


# --- column functions -----------------------------------------------------------------


def date_keys(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Date key, date, hour bucket, a day later and seconds since session start."""
    ev = _events(spark, sf_dir)
    t = F.col("eventTime")
    return ev.select(
        "eventTime",
        ms_to_date_key(t).alias("date_key"),
        ms_to_date(t).alias("day"),
        F.timestamp_millis(F.floor(t / 3_600_000) * 3_600_000).alias("hour"),
        (t + F.lit(DAY_MS)).alias("next_day_time"),
        ((t - F.col("seStartTime")) / 1000.0).alias("elapsed_s"),
    )


def math_arithmetic(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per site: page views per visitor, orders minus deletions, null on a zero divisor."""
    ev = _events(spark, sf_dir)
    agg = ev.groupBy("siteId").agg(
        F.count(F.when(F.col("eventName") == "pageview", F.lit(1))).alias("pv"),
        F.count_distinct("deviceId").alias("visitors"),
        F.count(F.when(F.col("eventName") == "order", F.lit(1))).alias("orders"),
        F.count(F.when(F.col("eventName") == "deleteOrder", F.lit(1))).alias("deletions"),
        F.count(F.when(F.col("eventName") == "search", F.lit(1))).alias("searches"),
    )
    return agg.select(
        "siteId",
        F.try_divide(F.col("pv").cast("double"), F.col("visitors")).alias("pv_per_visitor"),
        (F.col("orders") - F.col("deletions")).alias("net_orders"),
        (F.col("orders") * F.lit(100)).alias("orders_x100"),
        F.try_divide(F.col("orders").cast("double"), F.col("searches")).alias("orders_per_search"),
    )


def cast_to_int(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Browser major versions as integers; junk gives null, fractions are dropped."""
    ev = _events(spark, sf_dir).select("uaMajor").distinct()
    return ev.select("uaMajor", X.cast_to_int(F.col("uaMajor")).alias("major"))


def string_cleanup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Page titles cleaned and reshaped with the built-in string functions."""
    pages = read_table(spark, sf_dir, "site_pages")
    t = F.trim("title")
    return pages.select(
        F.trim("url").alias("url"),
        t.alias("title"),
        F.upper(t).alias("upper"),
        F.initcap(F.lower(t)).alias("initcap"),
        F.substring(t, 1, 20).alias("head"),
        F.reverse(t).alias("reversed"),
        F.lpad(F.col("site_id"), 10, "*").alias("padded_site"),
        F.concat_ws("/", "site_id", F.substring_index(F.trim("url"), "/", -1)).alias("site_file"),
        F.translate(t, " -", "__").alias("slug"),
        F.repeat(F.lit("#"), F.least(F.length(t), F.lit(5))).alias("bar"),
        F.split(t, " ").alias("words"),
    )


def string_match(spark: SparkSession, sf_dir: str) -> DataFrame:
    """URL and title matching: lengths, containment, position, edit distance, phonetic key."""
    ev = _events(spark, sf_dir).where(F.col("eventName") == "pageview").select("url", "referer", "title", "city").distinct()
    return ev.select(
        "url", "referer", "title", "city",
        F.length("url").alias("chars"),
        F.octet_length("title").alias("bytes"),
        F.col("url").contains("/cart/").alias("is_cart"),
        F.col("url").startswith("https://").alias("secure"),
        F.col("url").endswith(".html").alias("is_html"),
        F.locate("/", F.regexp_replace("url", "^[a-z]+://", "")).alias("first_slash"),
        F.levenshtein("url", "referer").alias("edit_distance"),
        F.soundex("city").alias("city_sound"),
    )


def scalar_udf(spark: SparkSession, sf_dir: str) -> DataFrame:
    """A vectorised user function (word count of titles) next to its built-in twin."""

    def words(s: pd.Series) -> pd.Series:
        return s.fillna("").str.split().str.len().astype("int64")

    udf = F.pandas_udf(words, "long")
    pages = read_table(spark, sf_dir, "site_pages").select(F.trim("title").alias("title")).distinct()
    return pages.select(
        "title", udf("title").alias("words"),
        F.size(F.filter(F.split(F.col("title"), r"\s+"), lambda x: x != "")).alias("words_builtin"),
    )


# --- feature transformers -------------------------------------------------------------


def _user_vectors(spark, sf_dir) -> DataFrame:
    feats = FT.user_features(_events(spark, sf_dir))
    return VectorAssembler(inputCols=FT.USER_FEATURES, outputCol="features").transform(feats)


def tokenize(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Search keywords and titles lower-cased and split into words."""
    ev = _events(spark, sf_dir).where(F.col("eventName") == "pageview").select("title").where(F.col("title").isNotNull())
    return Tokenizer(inputCol="title", outputCol="words").transform(ev)


def stop_words(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Title words without English stop words and a few extra ones."""
    words = tokenize(spark, sf_dir)
    extra = ["-", "|"]
    remover = StopWordsRemover(inputCol="words", outputCol="kept",
                               stopWords=StopWordsRemover.loadDefaultStopWords("english") + extra)
    return remover.transform(words).select("title", "words", "kept")


def vector_index(spark: SparkSession, sf_dir: str) -> DataFrame:
    """User features with low-cardinality columns indexed as categories."""
    vec = _user_vectors(spark, sf_dir)
    model = VectorIndexer(inputCol="features", outputCol="indexed", maxCategories=5).fit(vec)
    return model.transform(vec).select("userId", vector_to_array("indexed").alias("indexed"))


def vector_slice(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The cart and order features picked from the user vector by name and index."""
    vec = _user_vectors(spark, sf_dir)
    by_index = VectorSlicer(inputCol="features", outputCol="a", indices=[5]).transform(vec)
    by_name = VectorSlicer(inputCol="features", outputCol="b", names=["orders", "spend"]).transform(by_index)
    return by_name.select("userId", vector_to_array("a").alias("add_carts"), vector_to_array("b").alias("orders_spend"))


def interaction(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All products of (sessions, searches) with (orders, spend)."""
    feats = FT.user_features(_events(spark, sf_dir))
    a = VectorAssembler(inputCols=["sessions", "searches"], outputCol="a").transform(feats)
    b = VectorAssembler(inputCols=["orders", "spend"], outputCol="b").transform(a)
    out = Interaction(inputCols=["a", "b"], outputCol="ab").transform(b)
    return out.select("userId", vector_to_array("ab").alias("products"))


def polynomial(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Monomials of (orders, spend) up to degree 3."""
    feats = FT.user_features(_events(spark, sf_dir))
    v = VectorAssembler(inputCols=["orders", "spend"], outputCol="v").transform(feats)
    out = PolynomialExpansion(degree=3, inputCol="v", outputCol="poly").transform(v)
    return out.select("userId", vector_to_array("poly").alias("poly"))


def dct(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Discrete cosine transform of each user's feature vector."""
    out = DCT(inverse=False, inputCol="features", outputCol="dct").transform(_user_vectors(spark, sf_dir))
    return out.select("userId", vector_to_array("dct").alias("dct"))


FEATURE_WEIGHTS = [1.0, 1.0, 1.0, 0.5, 2.0, 3.0, 5.0, 0.1, -1.0]


def elementwise_product(spark: SparkSession, sf_dir: str) -> DataFrame:
    """User features multiplied by a fixed weight per feature."""
    prod = ElementwiseProduct(scalingVec=Vectors.dense(FEATURE_WEIGHTS), inputCol="features", outputCol="weighted")
    return prod.transform(_user_vectors(spark, sf_dir)).select("userId", vector_to_array("weighted").alias("weighted"))


def r_formula(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Features and label from the formula 'label ~ orders + spend + sessions'."""
    feats = FT.user_features(_events(spark, sf_dir))
    out = RFormula(formula="label ~ orders + spend + sessions").fit(feats).transform(feats)
    return out.select("userId", vector_to_array("features").alias("features"), F.col("label").cast("double"))


def sql_stage(spark: SparkSession, sf_dir: str) -> DataFrame:
    """A SQL statement as a pipeline stage: spend per order."""
    feats = FT.user_features(_events(spark, sf_dir))
    stage = SQLTransformer(statement="SELECT userId, orders, spend, try_divide(spend, orders) AS spend_per_order FROM __THIS__")
    return stage.transform(feats)


class HourOfDay(Transformer, HasInputCol, HasOutputCol):
    """A pipeline stage adding the UTC hour of an epoch-millisecond column."""

    offset_hours = Param(Params._dummy(), "offset_hours", "hours to add", typeConverter=TypeConverters.toInt)

    def __init__(self, inputCol: str = "eventTime", outputCol: str = "hour", offset_hours: int = 0):
        super().__init__()
        self._setDefault(offset_hours=0)
        self._set(inputCol=inputCol, outputCol=outputCol, offset_hours=offset_hours)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        ms = F.col(self.getInputCol()) + F.lit(self.getOrDefault(self.offset_hours) * 3_600_000)
        return dataset.withColumn(self.getOutputCol(), F.pmod(F.floor(ms / 3_600_000), F.lit(24)).cast("int"))


def custom_stage(spark: SparkSession, sf_dir: str) -> DataFrame:
    """A user-defined stage (hour of day) in a pipeline with a built-in one."""
    ev = _events(spark, sf_dir).select("eventTime", "eventName")
    pipe = Pipeline(stages=[HourOfDay(), SQLTransformer(statement="SELECT hour, eventName, count(*) AS events FROM __THIS__ GROUP BY hour, eventName")])
    return pipe.fit(ev).transform(ev)


def svd(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Top three singular values and right singular vectors of the user feature matrix."""
    from pyspark.mllib.linalg import Vectors as OldVectors
    from pyspark.mllib.linalg.distributed import RowMatrix

    feats = FT.user_features(_events(spark, sf_dir)).select(*[F.col(c).cast("double") for c in FT.USER_FEATURES])
    rows = feats.rdd.map(lambda r: OldVectors.dense(list(r)))
    res = RowMatrix(rows).computeSVD(3, computeU=False)
    v = res.V.toArray()
    out = []
    for j, s in enumerate(res.s.toArray()):
        for i, name in enumerate(FT.USER_FEATURES):
            out.append((j, float(s), name, float(v[i, j])))
    return spark.createDataFrame(out, "component int, singular_value double, feature string, v double")


def eval_multilabel(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Multilabel scores of 'next week a user buys the products they carted before'.

    Predicted set: products the user added to cart in the feature period;
    actual set: products the user ordered in the label period.
    """
    ev = _events(spark, sf_dir).where(F.col("eventName").isin("addCart", "order"))
    items = X.order_items(ev, keep=["eventTime", "eventName", "userId"]).where(
        F.col("userId").isNotNull() & F.col("sku").isNotNull()
    )
    feat = (F.col("eventTime") >= FT.FEATURE_START_MS) & (F.col("eventTime") < FT.LABEL_START_MS)
    lab = (F.col("eventTime") >= FT.LABEL_START_MS) & (F.col("eventTime") < FT.LABEL_END_MS)
    sets = items.groupBy("userId").agg(
        F.array_distinct(F.collect_list(F.when(feat & (F.col("eventName") == "addCart"), F.col("sku")))).alias("pred"),
        F.array_distinct(F.collect_list(F.when(lab & (F.col("eventName") == "order"), F.col("sku")))).alias("act"),
    ).where((F.size("pred") > 0) | (F.size("act") > 0))
    inter = F.size(F.array_intersect("pred", "act"))
    union = F.size(F.array_union("pred", "act"))
    per = sets.select(
        inter.alias("tp"), F.size("pred").alias("np"), F.size("act").alias("na"), union.alias("nu"),
        (F.col("pred") == F.col("act")).cast("int").alias("exact"),
    )
    return per.agg(
        F.count(F.lit(1)).alias("users"),
        F.avg(F.col("tp") / F.col("nu")).alias("accuracy"),
        F.avg(F.when(F.col("np") > 0, F.col("tp") / F.col("np")).otherwise(0.0)).alias("precision"),
        F.avg(F.when(F.col("na") > 0, F.col("tp") / F.col("na")).otherwise(0.0)).alias("recall"),
        (F.sum("tp") / F.sum("np")).alias("micro_precision"),
        (F.sum("tp") / F.sum("na")).alias("micro_recall"),
        F.avg("exact").alias("subset_accuracy"),
    )


def stream_batch_count(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Counts per event name within each micro-batch of the topic stream (SQL per batch)."""
    from eventlens.streaming import sinks
    from eventlens.streaming import sources as src

    ev = src.accepted(src.table_stream(spark, sf_dir, "event_messages", src.TOPIC_SCHEMA))
    out, ckpt = sinks.run_dirs(spark, "stream_batch_count")

    def per_batch(batch: DataFrame, batch_id: int) -> DataFrame:
        batch.createOrReplaceTempView("eventlens_batch")
        return batch.sparkSession.sql(
            "SELECT eventName, count(*) AS events FROM eventlens_batch GROUP BY eventName"
        )

    sinks.batch_log(ev, out, ckpt, mode="append", on_batch=per_batch)
    return sinks.read_log(spark, out)


# --- the same results in DuckDB SQL ----------------------------------------------------------------------

SCAN_TABLE_SQL = "SELECT eventTime, deviceId, eventName FROM track_events"

PARQUET_ROUNDTRIP_SQL = "SELECT status, count(*) AS users FROM site_users GROUP BY status"

CSV_ROUNDTRIP_SQL = "SELECT * FROM flow_ledger"

TEXT_ROUNDTRIP_SQL = "SELECT CAST(length(line) AS INTEGER) AS length, count(*) AS lines FROM access_lines GROUP BY 1"

SQL_VIEWS_SQL = """
SELECT u.status, count(*) AS events, count(DISTINCT e.userId) AS users
FROM track_events e JOIN site_users u ON e.userId = u.user_id GROUP BY u.status
"""

CATALOG_TABLE_SQL = "SELECT siteId, date, count(*) AS events FROM track_events GROUP BY siteId, date"

FILTER_BOOLEAN_TREE_SQL = """
SELECT siteId, eventName, count(*) AS events FROM track_events
WHERE (eventName IN ('order', 'pay') AND siteId <> 's-blog' AND eventTime BETWEEN 1772323200000 AND 1773532800000)
   OR (url LIKE '%/cart/%' AND userId IS NOT NULL)
GROUP BY siteId, eventName
"""

MATH_ARITHMETIC_SQL = """
WITH a AS (SELECT siteId, count(*) FILTER (WHERE eventName = 'pageview') AS pv, count(DISTINCT deviceId) AS visitors,
                  count(*) FILTER (WHERE eventName = 'order') AS orders,
                  count(*) FILTER (WHERE eventName = 'deleteOrder') AS deletions,
                  count(*) FILTER (WHERE eventName = 'search') AS searches FROM track_events GROUP BY siteId)
SELECT siteId, CASE WHEN visitors = 0 THEN NULL ELSE pv / visitors END AS pv_per_visitor,
       orders - deletions AS net_orders, orders * 100 AS orders_x100,
       CASE WHEN searches = 0 THEN NULL ELSE orders / searches END AS orders_per_search
FROM a
"""

CAST_TO_INT_SQL = r"""
SELECT uaMajor, CASE WHEN regexp_matches(trim(uaMajor), '^[+-]?\d+(\.\d*)?$')
                     THEN TRY_CAST(regexp_extract(trim(uaMajor), '^([+-]?\d+)', 1) AS INTEGER) END AS major
FROM (SELECT DISTINCT uaMajor FROM track_events)
"""

JSON_SCAN_SQL = "SELECT siteId, count(*) AS events, max(eventTime) AS last_time FROM track_events GROUP BY siteId"

DATE_KEYS_SQL = """
SELECT eventTime,
       CAST(strftime((DATE '1970-01-01' + CAST(floor(eventTime / 86400000) AS INTEGER)), '%Y%m%d') AS BIGINT) AS date_key,
       (DATE '1970-01-01' + CAST(floor(eventTime / 86400000) AS INTEGER)) AS day,
       to_timestamp(floor(eventTime / 3600000) * 3600) AS hour,
       eventTime + 86400000 AS next_day_time,
       (eventTime - seStartTime) / 1000.0 AS elapsed_s
FROM track_events
"""
