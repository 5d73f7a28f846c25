"""Session, path and repair jobs over the clickstream and the visit export."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eventlens.operators import sessions as S
from eventlens.tables import read_table


def _events(spark: SparkSession, sf_dir: str) -> DataFrame:
    return read_table(spark, sf_dir, "track_events")


def sessionize(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Sessions per device, breaking after more than 30 idle minutes."""
    return S.sessionize(_events(spark, sf_dir), keep=["eventName"]).select(
        "deviceId", "eventTime", "eventName", "session_no", "session_start"
    )


def session_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Sessions, bounces, mean duration and devices per day of session start."""
    sessions = S.session_table(S.sessionize(_events(spark, sf_dir)))
    return S.daily_session_stats(sessions)


def session_chunk_boundaries(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Sessions cut at UTC midnight, with whether they come from or go on to another day."""
    return S.daily_pieces(S.sessionize(_events(spark, sf_dir)))


def previous_page(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Previous page of every page view, or the session's entry source."""
    return S.previous_page(_events(spark, sf_dir))


def identity_carry(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every event stamped with the latest user seen in its session so far."""
    return S.carry_identity(_events(spark, sf_dir), keep=["eventName"]).select(
        "sessionId", "eventTime", "eventName", "userId", "carried_user"
    )


def device_first_touch(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Landing page, traffic source and site of each device's first event."""
    return S.first_touch(_events(spark, sf_dir))


def session_paths(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Ordered page-view path of each tracker session."""
    return S.page_paths(_events(spark, sf_dir))


def fill_down(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The visit export with 'same as above' cells filled from earlier rows."""
    export = read_table(spark, sf_dir, "visit_export")
    cols = ["ip", "os", "agent", "java_enabled", "visit_time", "url"]
    return S.fill_down(export, "row_no", cols).select("row_no", *cols)


SESSIONIZE_SQL = """
WITH o AS (SELECT deviceId, eventTime, eventName,
                  lag(eventTime) OVER (PARTITION BY deviceId ORDER BY eventTime) AS prev FROM track_events),
b AS (SELECT *, CASE WHEN prev IS NULL OR eventTime - prev > 1800000 THEN 1 ELSE 0 END AS brk FROM o),
n AS (SELECT *, sum(brk) OVER (PARTITION BY deviceId ORDER BY eventTime
                               RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS session_no,
             max(CASE WHEN brk = 1 THEN eventTime END) OVER (PARTITION BY deviceId ORDER BY eventTime
                               RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS session_start FROM b)
SELECT deviceId, eventTime, eventName, CAST(session_no AS INTEGER) AS session_no, CAST(session_start AS BIGINT) AS session_start FROM n
"""

SESSION_SUMMARY_SQL = f"""
WITH s AS ({SESSIONIZE_SQL}),
t AS (SELECT deviceId, session_start, max(eventTime) AS last_event, count(*) AS events FROM s GROUP BY deviceId, session_start)
SELECT (DATE '1970-01-01' + CAST(floor(session_start / 86400000) AS INTEGER)) AS day, count(*) AS sessions,
       count(*) FILTER (WHERE events = 1) AS bounces, avg(last_event - session_start) AS avg_duration_ms,
       count(DISTINCT deviceId) AS devices
FROM t GROUP BY 1
"""

SESSION_CHUNK_BOUNDARIES_SQL = f"""
WITH s AS (SELECT deviceId, session_start, DATE '1970-01-01' + CAST(floor(eventTime / 86400000) AS INTEGER) AS day, eventTime FROM ({SESSIONIZE_SQL}))
SELECT deviceId, session_start, day, count(*) AS events, min(eventTime) AS first_time, max(eventTime) AS last_time,
       row_number() OVER (PARTITION BY deviceId, session_start ORDER BY day) > 1 AS carried_in,
       row_number() OVER (PARTITION BY deviceId, session_start ORDER BY day DESC) > 1 AS carried_out
FROM s GROUP BY deviceId, session_start, day
"""

PREVIOUS_PAGE_SQL = """
WITH entry AS (SELECT sessionId, first(referer ORDER BY eventTime, referer NULLS FIRST) AS src
               FROM track_events GROUP BY sessionId),
v AS (SELECT sessionId, eventTime, url,
             row_number() OVER (PARTITION BY sessionId ORDER BY eventTime, url NULLS FIRST) AS rn,
             lag(url) OVER (PARTITION BY sessionId ORDER BY eventTime, url NULLS FIRST) AS lag_url
      FROM track_events WHERE eventName = 'pageview')
SELECT v.sessionId, v.eventTime, v.url, CASE WHEN rn = 1 THEN e.src ELSE lag_url END AS prev_url
FROM v LEFT JOIN entry e USING (sessionId)
"""

IDENTITY_CARRY_SQL = """
WITH k AS (SELECT sessionId, eventTime, max(userId) AS u FROM track_events WHERE userId IS NOT NULL
           GROUP BY sessionId, eventTime)
SELECT t.sessionId, t.eventTime, t.eventName, t.userId,
       (SELECT arg_max(k.u, k.eventTime) FROM k WHERE k.sessionId = t.sessionId AND k.eventTime <= t.eventTime) AS carried_user
FROM track_events t
"""

DEVICE_FIRST_TOUCH_SQL = """
SELECT deviceId,
       first(eventTime ORDER BY eventTime, url NULLS FIRST, referer NULLS FIRST) AS first_time,
       first(url ORDER BY eventTime, url NULLS FIRST, referer NULLS FIRST) AS landing_url,
       first(referer ORDER BY eventTime, url NULLS FIRST, referer NULLS FIRST) AS source,
       first(siteId ORDER BY eventTime, url NULLS FIRST, referer NULLS FIRST, siteId) AS siteId
FROM track_events GROUP BY deviceId
"""

SESSION_PATHS_SQL = """
SELECT sessionId, list(url ORDER BY eventTime, url) AS path, CAST(count(*) AS BIGINT) AS views,
       arg_min(url, (eventTime, url)) AS entry, arg_max(url, (eventTime, url)) AS exit
FROM track_events WHERE eventName = 'pageview' AND url IS NOT NULL GROUP BY sessionId
"""

FILL_DOWN_SQL = """
SELECT row_no,
  coalesce(last_value(nullif(ip, '') IGNORE NULLS) OVER w, '') AS ip,
  coalesce(last_value(nullif(os, '') IGNORE NULLS) OVER w, '') AS os,
  coalesce(last_value(nullif(agent, '') IGNORE NULLS) OVER w, '') AS agent,
  coalesce(last_value(nullif(java_enabled, '') IGNORE NULLS) OVER w, '') AS java_enabled,
  coalesce(last_value(nullif(visit_time, '') IGNORE NULLS) OVER w, '') AS visit_time,
  coalesce(last_value(nullif(url, '') IGNORE NULLS) OVER w, '') AS url
FROM visit_export
WINDOW w AS (ORDER BY row_no ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""
