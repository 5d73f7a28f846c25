"""Reports over events and their sources, each with DuckDB SQL of the same result."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens import runtime
from eventlens.functions.scalars import body_amount, body_string_field
from eventlens.operators.asof import latest_before, url_host
from eventlens.operators.reach import VisitorReach
from eventlens.operators.refresh import SiteReport
from eventlens.plans.streams import ACCEPTED_SQL
from eventlens.sources import topic
from eventlens.tables import EVENT_COLUMNS, read_table, utc_ms


def site_report_refresh(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The daily site report of the stored events, brought up to date with the topic's accepted records."""
    kept = SiteReport(spark, runtime.new_run_dir(spark, "site_report"))
    kept.refresh(read_table(spark, sf_dir, "track_events"))
    kept.refresh(topic.accepted_events(topic.once_per_record(read_table(spark, sf_dir, "event_messages"))))
    return kept.report.read()


def source_revenue(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Orders, buyers and revenue by site and by the traffic source that last brought the device in."""
    events = read_table(spark, sf_dir, "track_events")
    internal = read_table(spark, sf_dir, "site_pages").select(url_host(F.trim("url")).alias("source")).distinct()
    arrivals = events.select("deviceId", "eventTime", url_host(F.col("referer")).alias("source")).where("source <> ''").join(internal, "source", "left_anti")
    orders = events.where("eventName = 'order'").select("deviceId", "eventTime", "siteId", body_amount(F.col("eventBody")).alias("amount"))
    credited = latest_before(orders, arrivals, "deviceId", "eventTime", "source")
    return credited.groupBy("siteId", F.coalesce("source", F.lit("direct")).alias("source")).agg(
        F.count("*").alias("orders"), F.count_distinct("deviceId").alias("buyers"), F.coalesce(F.sum("amount"), F.lit(0.0)).alias("revenue")
    )


def visitor_reach(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Distinct visitors of every site over all ranges of days in March."""
    kept = VisitorReach(spark, runtime.new_run_dir(spark, "visitor_reach"))
    kept.add(_march(spark, sf_dir))
    return kept.ranges(dt.date(2026, 3, 1), dt.date(2026, 3, 31))


def _march(spark: SparkSession, sf_dir: str) -> DataFrame:
    return read_table(spark, sf_dir, "track_events").where((F.col("eventTime") >= utc_ms(2026, 3, 1)) & (F.col("eventTime") < utc_ms(2026, 4, 1)))


def order_lifecycle(spark: SparkSession, sf_dir: str) -> DataFrame:
    """When each order of March was put in the cart, ordered, paid and deleted, its amount and its state."""
    names = {"carted_at": "addCart", "ordered_at": "order", "paid_at": "pay", "deleted_at": "deleteOrder"}
    events = _march(spark, sf_dir).where(F.col("eventName").isin(list(names.values())))
    events = events.select("eventName", "eventTime", body_string_field(F.col("eventBody"), "orderId").alias("order_id"), body_amount(F.col("eventBody")).alias("amount"))
    times = [F.min(F.when(F.col("eventName") == name, F.col("eventTime"))).alias(c) for c, name in names.items()]
    latest = F.max(F.when(F.col("eventName") == "order", F.struct("eventTime", "amount")))["amount"].alias("amount")
    state = F.coalesce(*[F.when(F.col(f"{s}_at").isNotNull(), s) for s in ("paid", "deleted", "ordered")], F.lit("carted"))
    return events.where("order_id is not null").groupBy("order_id").agg(*times, latest).withColumn("state", state)


_AMOUNT_SQL = """CASE WHEN json_valid(eventBody) AND json_type(eventBody) = 'OBJECT'
            AND json_type(eventBody, '$.amount') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
           THEN CAST(json_extract(eventBody, '$.amount') AS DOUBLE) END"""

SITE_REPORT_REFRESH_SQL = f"""
WITH {ACCEPTED_SQL},
e AS (SELECT {', '.join(EVENT_COLUMNS)} FROM track_events UNION SELECT {', '.join(EVENT_COLUMNS)} FROM accepted)
SELECT DATE '1970-01-01' + CAST(floor(eventTime / 86400000) AS INTEGER) AS day, siteId, count(*) AS events,
       count(DISTINCT deviceId) AS visitors, count(DISTINCT sessionId) AS sessions,
       count(*) FILTER (WHERE eventName = 'order') AS orders,
       coalesce(sum({_AMOUNT_SQL}) FILTER (WHERE eventName = 'order'), 0.0) AS revenue
FROM e WHERE uaName IS DISTINCT FROM 'ExampleBot' GROUP BY ALL
"""

SOURCE_REVENUE_SQL = f"""
WITH i AS (SELECT DISTINCT lower(regexp_extract(trim(url), '://([^/?#]*)', 1)) AS host FROM site_pages),
a AS (SELECT deviceId, eventTime, min(lower(regexp_extract(referer, '://([^/?#]*)', 1))) AS host FROM track_events
      WHERE coalesce(regexp_extract(referer, '://([^/?#]*)', 1), '') <> ''
        AND lower(regexp_extract(referer, '://([^/?#]*)', 1)) NOT IN (SELECT host FROM i) GROUP BY ALL),
o AS (SELECT siteId, deviceId, eventTime, {_AMOUNT_SQL} AS amount FROM track_events WHERE eventName = 'order')
SELECT o.siteId, coalesce(a.host, 'direct') AS source, count(*) AS orders, count(DISTINCT o.deviceId) AS buyers,
       coalesce(sum(amount), 0.0) AS revenue
FROM o ASOF LEFT JOIN a ON o.deviceId = a.deviceId AND o.eventTime >= a.eventTime GROUP BY ALL
"""

ORDER_LIFECYCLE_SQL = f"""
WITH e AS (SELECT eventName, eventTime, json_extract_string(eventBody, '$.orderId') AS order_id, {_AMOUNT_SQL} AS amount
           FROM track_events WHERE eventTime >= 1772323200000 AND eventTime < 1775001600000
             AND eventName IN ('addCart', 'order', 'pay', 'deleteOrder') AND json_valid(eventBody)
             AND json_type(eventBody) = 'OBJECT' AND json_type(eventBody, '$.orderId') = 'VARCHAR'),
o AS (SELECT order_id, amount FROM e WHERE eventName = 'order'
      QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY eventTime DESC, amount DESC NULLS LAST) = 1),
t AS (SELECT order_id, min(eventTime) FILTER (WHERE eventName = 'addCart') AS carted_at,
             min(eventTime) FILTER (WHERE eventName = 'order') AS ordered_at, min(eventTime) FILTER (WHERE eventName = 'pay') AS paid_at,
             min(eventTime) FILTER (WHERE eventName = 'deleteOrder') AS deleted_at FROM e GROUP BY order_id)
SELECT t.*, amount, CASE WHEN paid_at IS NOT NULL THEN 'paid' WHEN deleted_at IS NOT NULL THEN 'deleted'
                         WHEN ordered_at IS NOT NULL THEN 'ordered' ELSE 'carted' END AS state
FROM t LEFT JOIN o USING (order_id)
"""

VISITORS_SQL = """
WITH d AS (SELECT unnest(generate_series(DATE '2026-03-01', DATE '2026-03-31', INTERVAL 1 DAY))::DATE AS day),
e AS (SELECT DISTINCT siteId, deviceId, DATE '1970-01-01' + CAST(floor(eventTime / 86400000) AS INTEGER) AS day FROM track_events
      WHERE eventTime >= 1772323200000 AND eventTime < 1775001600000)
SELECT s.siteId, a.day AS first_day, b.day AS last_day, count(DISTINCT deviceId) AS visitors
FROM (SELECT DISTINCT siteId FROM e) s CROSS JOIN d a JOIN d b ON a.day <= b.day
LEFT JOIN e ON e.siteId = s.siteId AND e.day BETWEEN a.day AND b.day GROUP BY ALL
"""
