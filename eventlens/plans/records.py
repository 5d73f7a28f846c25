"""Jobs over raw records and the event store: decode, parse, dedupe, export."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens import runtime
from eventlens.functions import scalars as X
from eventlens.plans import charts
from eventlens.sources import connectors, store, text, topic
from eventlens.tables import read_table, utc_ms


def _events(spark: SparkSession, sf_dir: str) -> DataFrame:
    return read_table(spark, sf_dir, "track_events")


def ingest_rejects(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every rejected topic record once, with the first reason that applies, as written to the quarantine table."""
    records = topic.once_per_record(read_table(spark, sf_dir, "event_messages"))
    rejected = topic.rejected_records(records).select("kafka_partition", "kafka_offset", "kafka_ts", "value", "reason")
    path = runtime.new_run_dir(spark, "ingest_rejects")
    rejected.write.parquet(path)
    return spark.read.schema(rejected.schema).parquet(path)


def event_store_dedupe(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rewrite the store without exact repeated rows; return the rewritten store."""
    path = runtime.new_run_dir(spark, "event_store_dedupe")
    store.write_event_store(store.dedupe_events(_events(spark, sf_dir)), path)
    return store.read_event_store(spark, path)


def event_json_export(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each stored event as one JSON text record, as written to files of JSON lines."""
    path = runtime.new_run_dir(spark, "event_json_export")
    store.write_json_lines(_events(spark, sf_dir), path)
    return spark.read.text(path)


def device_catalogue_load(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Well-formed device catalogue lines as typed rows."""
    return text.device_catalogue(read_table(spark, sf_dir, "device_lines"))


def access_log_stats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Requests and bytes per client address, user and request line."""
    return text.access_log_stats(read_table(spark, sf_dir, "access_lines"))


def search_index_scan(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Events per device in the first week of March, as served by a search index.

    In production the documents come from :func:`connectors.read_search_index`;
    here the stored events play the index.
    """
    docs = _events(spark, sf_dir)
    return connectors.index_counts(
        docs, "eventTime", utc_ms(2026, 3, 1), utc_ms(2026, 3, 8), "deviceId"
    )


def rowkey_range_scan(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cells of event rows keyed by device and time, over a row-key range."""
    ev = _events(spark, sf_dir).withColumn(
        "rowkey", F.concat_ws("#", F.col("deviceId"), F.lpad(F.col("eventTime").cast("string"), 13, "0"))
    )
    families = {
        "e": ["eventName", "siteId", "sessionId", "userId", "url"],
        "g": ["country", "region", "city", "lat", "lgt"],
    }
    return connectors.rowkey_cells(ev, "rowkey", families, "d0", "d8")


def event_bucketed_store(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Events as a catalog table bucketed by device and sorted by time."""
    path = runtime.new_run_dir(spark, "event_bucketed_store")
    buckets = max(int(spark.conf.get("spark.sql.shuffle.partitions", "8")), 1)
    return store.write_bucketed_table(
        _events(spark, sf_dir), "eventlens_events_bucketed", path, buckets
    )


def chart_jdbc_export(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The daily metric chart written through JDBC and read back."""
    chart = charts.daily_metric_chart(spark, sf_dir)
    path = runtime.new_run_dir(spark, "chart_jdbc_export")
    url = f"jdbc:derby:{path}/db;create=true"
    back = store.jdbc_roundtrip(
        chart,
        url,
        "DAILY_METRIC_CHART",
        "day DATE, events BIGINT, visitors BIGINT, users BIGINT, pageviews BIGINT",
        {"driver": "org.apache.derby.jdbc.EmbeddedDriver"},
    )
    return back.select(
        F.col("day").cast("date").alias("day"),
        *[F.col(c).cast("long").alias(c) for c in ("events", "visitors", "users", "pageviews")],
    )


def order_items(spark: SparkSession, sf_dir: str) -> DataFrame:
    """One row per item of valid cart and order bodies."""
    ev = _events(spark, sf_dir).where(
        F.col("eventName").isin("addCart", "order", "pay", "payment", "deleteOrder")
    )
    return X.order_items(ev, keep=["eventTime", "eventName", "deviceId", "userId"])


def url_directory_tree(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Host and directory tree of the site page list with page counts."""
    return X.url_tree(read_table(spark, sf_dir, "site_pages")).select("host", "path", "depth", "pages")


def short_hash_id(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Short stable id of each device."""
    devices = _events(spark, sf_dir).select("deviceId").distinct()
    return devices.select("deviceId", X.short_hash_id(F.col("deviceId")).alias("hash_id"))


def to_hex(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Topic offsets as 0x-prefixed hexadecimal."""
    offsets = read_table(spark, sf_dir, "event_messages").select("kafka_offset").distinct()
    return offsets.select("kafka_offset", X.to_hex(F.col("kafka_offset")).alias("hex"))


def long_average(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per site, the mean time since session start of its events."""
    x = F.col("eventTime") - F.col("seStartTime")
    return _events(spark, sf_dir).groupBy("siteId").agg(X.long_average(x).alias("avg_offset_ms"))


def mean_nulls_as_zero(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per site, the decimal mean latitude where a missing latitude counts as 0."""
    return _events(spark, sf_dir).groupBy("siteId").agg(
        X.mean_nulls_as_zero(F.col("lat")).alias("mean_lat")
    )


def email_normalise(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cleaned user emails with a shape check and the domain."""
    users = read_table(spark, sf_dir, "site_users")
    norm = X.normalise_email(F.col("email"))
    return users.select("user_id", norm.alias("email_norm")).select(
        "user_id",
        "email_norm",
        X.email_is_valid(F.col("email_norm")).alias("valid"),
        X.email_domain(F.col("email_norm")).alias("domain"),
    )


INGEST_REJECTS_SQL = """
WITH r AS (SELECT DISTINCT ON (kafka_partition, kafka_offset) * FROM event_messages),
k AS (SELECT *, CASE WHEN value IS NULL THEN 'null_value'
                     WHEN NOT json_valid(value) OR trim(value) = '' THEN 'not_json'
                     WHEN json_type(value) <> 'OBJECT' THEN 'not_object' END AS r0 FROM r),
t AS (SELECT *, CASE WHEN r0 IS NULL THEN json_type(value, '$.eventTime') END AS et,
             CASE WHEN r0 IS NULL THEN (
               coalesce(json_type(value, '$.seStartTime'), 'NULL') IN ('NULL', 'BIGINT', 'UBIGINT')
               AND coalesce(json_type(value, '$.lat'), 'NULL') IN ('NULL', 'BIGINT', 'UBIGINT', 'DOUBLE')
               AND coalesce(json_type(value, '$.lgt'), 'NULL') IN ('NULL', 'BIGINT', 'UBIGINT', 'DOUBLE')
               AND list_bool_and(list_transform(
                     ['eventName','siteId','sessionId','deviceId','userId','ip','userAgent','uaName','uaMajor',
                      'resolution','language','netType','country','plugin','continentCode','region','city','url',
                      'title','referer','eventBody','mobileNo'],
                     lambda f: coalesce(json_type(value, '$.' || f), 'NULL') IN ('NULL', 'VARCHAR')))) END AS others_ok
      FROM k)
SELECT kafka_partition, kafka_offset, kafka_ts, value,
       coalesce(r0, 'bad_field') AS reason
FROM t WHERE r0 IS NOT NULL OR et IS NULL OR et NOT IN ('BIGINT', 'UBIGINT') OR NOT others_ok
"""

EVENT_STORE_DEDUPE_SQL = "SELECT DISTINCT * FROM track_events"

DEVICE_CATALOGUE_LOAD_SQL = """
WITH p AS (SELECT list_transform(string_split(line, '|'), lambda x: trim(x)) AS f FROM device_lines),
k AS (SELECT f FROM p WHERE len(f) = 15 AND f[1] <> '')
SELECT DISTINCT nullif(f[1], '') AS deviceId, nullif(f[2], '') AS ip, nullif(f[3], '') AS userAgent,
  nullif(f[4], '') AS uaName, nullif(f[5], '') AS uaMajor, nullif(f[6], '') AS resolution,
  nullif(f[7], '') AS language, nullif(f[8], '') AS netType, nullif(f[9], '') AS country,
  nullif(f[10], '') AS plugin, nullif(f[11], '') AS continentCode, nullif(f[12], '') AS region,
  nullif(f[13], '') AS city, TRY_CAST(f[14] AS DOUBLE) AS lat, TRY_CAST(f[15] AS DOUBLE) AS lgt
FROM k
"""

ACCESS_LOG_STATS_SQL = r"""
WITH p AS (SELECT regexp_matches(line, '^\S+:\d+ (\S+) \S+ (\S+) \[[^\]]+\] "([^"]*)" \d{3} (\d+|-) "[^"]*" "[^"]*"$') AS ok,
                  regexp_extract(line, '^\S+:\d+ (\S+) \S+ (\S+) \[[^\]]+\] "([^"]*)" \d{3} (\d+|-) "[^"]*" "[^"]*"$',
                                 ['ip', 'user', 'request', 'bytes']) AS g
           FROM access_lines),
k AS (SELECT CASE WHEN ok AND g.user <> '-' THEN g.ip END AS ip,
             CASE WHEN ok AND g.user <> '-' THEN g.user END AS "user",
             CASE WHEN ok AND g.user <> '-' THEN g.request END AS request,
             CASE WHEN ok AND g.bytes <> '-' THEN TRY_CAST(g.bytes AS BIGINT) ELSE 0 END AS b FROM p)
SELECT ip, "user", request, count(*) AS requests, CAST(sum(b) AS BIGINT) AS bytes FROM k GROUP BY ALL
"""

SEARCH_INDEX_SCAN_SQL = """
SELECT deviceId, count(*) AS matches FROM track_events
WHERE eventTime >= 1772323200000 AND eventTime < 1772928000000 GROUP BY deviceId
"""

EVENT_BUCKETED_STORE_SQL = "SELECT * FROM track_events"

ORDER_ITEMS_SQL = """
WITH e AS (SELECT eventTime, eventName, deviceId, userId, eventBody AS b FROM track_events
           WHERE eventName IN ('addCart', 'order', 'pay', 'payment', 'deleteOrder')
             AND json_valid(eventBody) AND json_type(eventBody) = 'OBJECT'
             AND json_type(eventBody, '$.orderId') = 'VARCHAR' AND json_type(eventBody, '$.items') = 'ARRAY'),
i AS (SELECT e.*, unnest(json_extract(b, '$.items[*]')) AS item FROM e),
v AS (SELECT *, json_type(item) = 'OBJECT'
                AND coalesce(json_type(item, '$.sku'), 'NULL') IN ('NULL', 'VARCHAR')
                AND coalesce(json_type(item, '$.qty'), 'NULL') IN ('NULL', 'BIGINT', 'UBIGINT')
                AND coalesce(json_type(item, '$.price'), 'NULL') IN ('NULL', 'BIGINT', 'UBIGINT', 'DOUBLE') AS ok FROM i),
good AS (SELECT b, eventTime, deviceId FROM v GROUP BY ALL HAVING bool_and(ok))
SELECT eventTime, eventName, deviceId, userId, json_extract_string(b, '$.orderId') AS order_id,
       json_extract_string(item, '$.sku') AS sku, CAST(json_extract(item, '$.qty') AS INTEGER) AS qty,
       CAST(json_extract(item, '$.price') AS DOUBLE) AS price
FROM v WHERE b IN (SELECT b FROM good)
"""

SHORT_HASH_ID_SQL = """
SELECT deviceId, substr(ltrim(md5(deviceId), '0'), 1, 16) AS hash_id FROM (SELECT DISTINCT deviceId FROM track_events)
"""

TO_HEX_SQL = """
SELECT kafka_offset, CASE WHEN kafka_offset IS NULL THEN '' ELSE '0x' || lower(hex(kafka_offset)) END AS hex
FROM (SELECT DISTINCT kafka_offset FROM event_messages)
"""

LONG_AVERAGE_SQL = """
SELECT siteId, avg(CAST(eventTime - seStartTime AS DOUBLE)) AS avg_offset_ms FROM track_events GROUP BY siteId
"""

MEAN_NULLS_AS_ZERO_SQL = """
SELECT siteId, CAST(sum(coalesce(CAST(lat AS DECIMAL(38,10)), 0)) / count(*) AS DECIMAL(38,10)) AS mean_lat
FROM track_events GROUP BY siteId
"""

EMAIL_NORMALISE_SQL = r"""
WITH n AS (SELECT user_id, nullif(lower(regexp_replace(email, '^\s+|\s+$', '', 'g')), '') AS email_norm FROM site_users)
SELECT user_id, email_norm, coalesce(regexp_matches(email_norm, '^[^@\s]+@[^@\s]+\.[^@\s]+$'), false) AS valid,
       CASE WHEN regexp_matches(email_norm, '^[^@\s]+@[^@\s]+\.[^@\s]+$') THEN split_part(email_norm, '@', 2) END AS domain
FROM n
"""

URL_DIRECTORY_TREE_SQL = r"""
WITH u AS (SELECT DISTINCT trim(url) AS url FROM site_pages),
r AS (SELECT url, regexp_replace(regexp_replace(url, '^[A-Za-z][A-Za-z0-9+.\-]*://', ''), '[?#].*$', '') AS rest FROM u),
h AS (SELECT url, CASE WHEN strpos(rest, '/') > 0 THEN substr(rest, 1, strpos(rest, '/') - 1) ELSE rest END AS host,
             CASE WHEN strpos(rest, '/') > 0 THEN substr(rest, strpos(rest, '/')) END AS path FROM r),
s AS (SELECT url, host, path, list_filter(string_split(path, '/'), lambda x: x <> '') AS segs FROM h
      WHERE path IS NOT NULL AND path <> '/'),
d AS (SELECT url, host, CASE WHEN ends_with(path, '/') THEN segs ELSE segs[1:len(segs) - 1] END AS dirs FROM s),
c AS (SELECT url, host, list_filter(dirs, lambda x, i: i = 1 OR x <> dirs[i - 1]) AS dirs FROM d),
n AS (SELECT url, host, dirs[1:k] AS path, k AS depth FROM c, range(0, 1000) t(k) WHERE k <= len(dirs))
SELECT host, path, CAST(depth AS INTEGER) AS depth, count(DISTINCT url) AS pages FROM n GROUP BY host, path, depth
"""

CHART_JDBC_EXPORT_SQL = charts.DAILY_METRIC_CHART_SQL
