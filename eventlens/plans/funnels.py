"""Funnel jobs over the stored clickstream (``track_events``).

The shop funnel: a device views a page, adds to cart, orders and pays within
one day; step 0 must happen in March 1-29 2026, later steps up to a day after.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.operators import funnel as fn
from eventlens.tables import DAY_MS, read_table

FUNNEL_START_MS = 1772323200000  # 2026-03-01T00:00Z
FUNNEL_END_MS = 1774742400000  # 2026-03-29T00:00Z
FUNNEL_WINDOW_MS = DAY_MS
SHOP_STEPS = ("pageview", "addCart", "order", "pay")
# Partition column to bound by date, only for a store where it always equals
# the UTC date of eventTime (not assumed here).
DATE_PARTITION = None


def shop_funnel(**overrides) -> fn.Funnel:
    args = dict(
        start_ms=FUNNEL_START_MS,
        end_ms=FUNNEL_END_MS,
        window_ms=FUNNEL_WINDOW_MS,
        actor=("deviceId",),
        date_col=DATE_PARTITION,
    )
    args.update(overrides)
    return fn.Funnel.of_events(SHOP_STEPS, **args)


def _events(spark: SparkSession, sf_dir: str) -> DataFrame:
    return read_table(spark, sf_dir, "track_events")


def _as_actor(df: DataFrame) -> DataFrame:
    return df.withColumnRenamed("deviceId", "actor")


def funnel_step_events(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rows of the shop funnel tagged by step: (actor, step, time)."""
    return _as_actor(fn.tag_steps(_events(spark, sf_dir), shop_funnel()))


def funnel_depth(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Deepest shop-funnel step per device."""
    return _as_actor(fn.depth_per_actor(_events(spark, sf_dir), shop_funnel()))


def funnel_inclusive_window(spark: SparkSession, sf_dir: str) -> DataFrame:
    """As funnel_depth, but a chain spanning exactly one window counts."""
    return _as_actor(fn.depth_per_actor(_events(spark, sf_dir), shop_funnel(inclusive=True)))


def funnel_initial_step(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Funnel depth that also requires a login somewhere in range."""
    f = shop_funnel(initial="eventName = 'login'")
    return _as_actor(fn.depth_per_actor(_events(spark, sf_dir), f))


def funnel_conversion(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Actors per shop-funnel step and the rate against step 0."""
    f = shop_funnel()
    return fn.conversion(fn.depth_per_actor(_events(spark, sf_dir), f), f)


def funnel_by_site(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Shop-funnel conversion per site; each actor is a (site, device) pair."""
    f = shop_funnel(actor=("siteId", "deviceId"))
    depths = fn.depth_per_actor(_events(spark, sf_dir), f)
    return fn.conversion(depths, f, by=["siteId"])


def funnel_repeated_step(spark: SparkSession, sf_dir: str) -> DataFrame:
    """View, then two searches within ten minutes, then add to cart."""
    steps = (
        fn.Step("eventName = 'pageview'", name="pageview"),
        fn.Step("eventName = 'search'", name="search", count=2, period_ms=600_000),
        fn.Step("eventName = 'addCart'", name="addCart"),
    )
    f = fn.Funnel(
        steps=steps,
        start_ms=FUNNEL_START_MS,
        end_ms=FUNNEL_END_MS,
        window_ms=FUNNEL_WINDOW_MS,
        date_col=DATE_PARTITION,
    )
    return _as_actor(fn.depth_per_actor(_events(spark, sf_dir), f))


def funnel_negated_step(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cart then order, with no order deletion in between."""
    steps = (
        fn.Step("eventName = 'addCart'", name="addCart"),
        fn.Step("eventName = 'order'", name="order", absent="eventName = 'deleteOrder'"),
    )
    f = fn.Funnel(
        steps=steps,
        start_ms=FUNNEL_START_MS,
        end_ms=FUNNEL_END_MS,
        window_ms=FUNNEL_WINDOW_MS,
        date_col=DATE_PARTITION,
    )
    return _as_actor(fn.depth_per_actor(_events(spark, sf_dir), f))


def funnel_skewed_actor(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per device, how many of its shop-funnel starts led to a cart, an order and a payment."""
    starts = _as_actor(fn.depth_per_start(_events(spark, sf_dir), shop_funnel()))
    reached = [F.count_if(F.col("depth") >= k).alias(name) for k, name in enumerate(("starts", "carted", "ordered", "paid"))]
    return starts.groupBy("actor").agg(*reached)


# The same results in DuckDB SQL (tables as views). Chains are searched greedily: for a
# fixed start, taking the earliest later event of each step is optimal.
_S, _E, _W = FUNNEL_START_MS, FUNNEL_END_MS, FUNNEL_WINDOW_MS

_TAGGED = f"""
tagged AS (
  SELECT deviceId AS actor, 0 AS step, eventTime AS time FROM track_events
   WHERE eventName = 'pageview' AND eventTime BETWEEN {_S} AND {_E}
  UNION ALL
  SELECT deviceId, 1, eventTime FROM track_events
   WHERE eventName = 'addCart' AND eventTime BETWEEN {_S} AND {_E + _W}
  UNION ALL
  SELECT deviceId, 2, eventTime FROM track_events
   WHERE eventName = 'order' AND eventTime BETWEEN {_S} AND {_E + _W}
  UNION ALL
  SELECT deviceId, 3, eventTime FROM track_events
   WHERE eventName = 'pay' AND eventTime BETWEEN {_S} AND {_E + _W}
)"""


def _chain_sql(cmp: str) -> str:
    return f"""
starts AS (SELECT DISTINCT actor, time AS t0 FROM tagged WHERE step = 0),
c1 AS (SELECT s.actor, s.t0, min(t.time) AS t1 FROM starts s
       LEFT JOIN tagged t ON t.actor = s.actor AND t.step = 1 AND t.time > s.t0
        AND t.time - s.t0 {cmp} {_W}
       GROUP BY s.actor, s.t0),
c2 AS (SELECT c.actor, c.t0, c.t1, min(t.time) AS t2 FROM c1 c
       LEFT JOIN tagged t ON t.actor = c.actor AND t.step = 2 AND t.time > c.t1
        AND t.time - c.t0 {cmp} {_W}
       GROUP BY c.actor, c.t0, c.t1),
c3 AS (SELECT c.actor, c.t0, c.t1, c.t2, min(t.time) AS t3 FROM c2 c
       LEFT JOIN tagged t ON t.actor = c.actor AND t.step = 3 AND t.time > c.t2
        AND t.time - c.t0 {cmp} {_W}
       GROUP BY c.actor, c.t0, c.t1, c.t2),
best AS (SELECT actor, max(CASE WHEN t3 IS NOT NULL THEN 3 WHEN t2 IS NOT NULL THEN 2
                                WHEN t1 IS NOT NULL THEN 1 ELSE 0 END) AS depth
         FROM c3 GROUP BY actor),
depths AS (SELECT a.actor, CAST(coalesce(b.depth, -10000) AS INTEGER) AS depth
           FROM (SELECT DISTINCT actor FROM tagged) a LEFT JOIN best b USING (actor))"""


FUNNEL_STEP_EVENTS_SQL = f"""
WITH {_TAGGED}
SELECT actor, CAST(step AS INTEGER) AS step, CAST(time AS BIGINT) AS time FROM tagged
"""

FUNNEL_DEPTH_SQL = f"WITH {_TAGGED}, {_chain_sql('<')} SELECT actor, depth FROM depths"

FUNNEL_INCLUSIVE_WINDOW_SQL = f"WITH {_TAGGED}, {_chain_sql('<=')} SELECT actor, depth FROM depths"

FUNNEL_INITIAL_STEP_SQL = f"""
WITH {_TAGGED}, {_chain_sql('<')},
init AS (SELECT DISTINCT deviceId AS actor FROM track_events
         WHERE eventName = 'login' AND eventTime BETWEEN {_S} AND {_E + _W}),
everyone AS (SELECT actor FROM depths UNION SELECT actor FROM init)
SELECT e.actor,
       CAST(CASE WHEN i.actor IS NULL THEN -10000
                 WHEN coalesce(d.depth, -10000) = -10000 THEN -1
                 ELSE d.depth END AS INTEGER) AS depth
FROM everyone e LEFT JOIN init i USING (actor) LEFT JOIN depths d USING (actor)
"""

FUNNEL_CONVERSION_SQL = f"""
WITH {_TAGGED}, {_chain_sql('<')},
steps AS (SELECT * FROM (VALUES (0, 'pageview'), (1, 'addCart'), (2, 'order'), (3, 'pay')) v(step, step_name)),
counts AS (SELECT s.step, s.step_name,
                  (SELECT count(*) FROM depths d WHERE d.depth >= s.step) AS actors FROM steps s)
SELECT CAST(step AS INTEGER) AS step, step_name, CAST(actors AS BIGINT) AS actors,
       CASE WHEN max(CASE WHEN step = 0 THEN actors END) OVER () > 0
            THEN actors / max(CASE WHEN step = 0 THEN actors END) OVER () END AS rate
FROM counts
"""

FUNNEL_BY_SITE_SQL = f"""
WITH tagged AS (
  SELECT siteId || chr(1) || deviceId AS actor, 0 AS step, eventTime AS time FROM track_events
   WHERE eventName = 'pageview' AND eventTime BETWEEN {_S} AND {_E}
  UNION ALL
  SELECT siteId || chr(1) || deviceId, 1, eventTime FROM track_events
   WHERE eventName = 'addCart' AND eventTime BETWEEN {_S} AND {_E + _W}
  UNION ALL
  SELECT siteId || chr(1) || deviceId, 2, eventTime FROM track_events
   WHERE eventName = 'order' AND eventTime BETWEEN {_S} AND {_E + _W}
  UNION ALL
  SELECT siteId || chr(1) || deviceId, 3, eventTime FROM track_events
   WHERE eventName = 'pay' AND eventTime BETWEEN {_S} AND {_E + _W}
), {_chain_sql('<')},
by_site AS (SELECT split_part(actor, chr(1), 1) AS siteId, depth FROM depths),
sites AS (SELECT DISTINCT siteId FROM by_site WHERE depth >= 0),
grid AS (SELECT siteId, step FROM sites, range(0, 4) r(step)),
counts AS (SELECT g.siteId, g.step,
                  (SELECT count(*) FROM by_site b WHERE b.siteId = g.siteId AND b.depth >= g.step) AS actors
           FROM grid g)
SELECT siteId, CAST(step AS INTEGER) AS step, CAST(actors AS BIGINT) AS actors,
       actors / max(CASE WHEN step = 0 THEN actors END) OVER (PARTITION BY siteId) AS rate
FROM counts
"""

FUNNEL_REPEATED_STEP_SQL = f"""
WITH v AS (SELECT deviceId AS actor, eventTime AS time FROM track_events
           WHERE eventName = 'pageview' AND eventTime BETWEEN {_S} AND {_E}),
s AS (SELECT deviceId AS actor, eventTime AS time FROM track_events
      WHERE eventName = 'search' AND eventTime BETWEEN {_S} AND {_E + _W}),
c AS (SELECT deviceId AS actor, eventTime AS time FROM track_events
      WHERE eventName = 'addCart' AND eventTime BETWEEN {_S} AND {_E + _W}),
pairs AS (SELECT DISTINCT a.actor, a.time AS s1, b.time AS s2 FROM s a JOIN s b
          ON a.actor = b.actor AND a.time < b.time AND b.time - a.time <= 600000),
starts AS (SELECT DISTINCT actor, time AS t0 FROM v),
c1 AS (SELECT st.actor, st.t0, min(p.s2) AS t1 FROM starts st LEFT JOIN pairs p
       ON p.actor = st.actor AND p.s1 > st.t0 AND p.s2 - st.t0 < {_W}
       GROUP BY st.actor, st.t0),
c2 AS (SELECT x.actor, x.t0, x.t1, min(c.time) AS t2 FROM c1 x LEFT JOIN c
       ON c.actor = x.actor AND c.time > x.t1 AND c.time - x.t0 < {_W}
       GROUP BY x.actor, x.t0, x.t1),
best AS (SELECT actor, max(CASE WHEN t2 IS NOT NULL THEN 2 WHEN t1 IS NOT NULL THEN 1 ELSE 0 END) AS depth
         FROM c2 GROUP BY actor),
everyone AS (SELECT actor FROM v UNION SELECT actor FROM s UNION SELECT actor FROM c)
SELECT e.actor, CAST(coalesce(b.depth, -10000) AS INTEGER) AS depth
FROM everyone e LEFT JOIN best b USING (actor)
"""

FUNNEL_NEGATED_STEP_SQL = f"""
WITH a AS (SELECT deviceId AS actor, eventTime AS time FROM track_events
           WHERE eventName = 'addCart' AND eventTime BETWEEN {_S} AND {_E}),
o AS (SELECT deviceId AS actor, eventTime AS time FROM track_events
      WHERE eventName = 'order' AND eventTime BETWEEN {_S} AND {_E + _W}),
d AS (SELECT deviceId AS actor, eventTime AS time FROM track_events
      WHERE eventName = 'deleteOrder' AND eventTime BETWEEN {_S} AND {_E + _W}),
starts AS (SELECT DISTINCT actor, time AS t0 FROM a),
c1 AS (SELECT st.actor, st.t0, min(o.time) AS t1 FROM starts st LEFT JOIN o
       ON o.actor = st.actor AND o.time > st.t0 GROUP BY st.actor, st.t0),
ok AS (SELECT c1.actor, max(CASE WHEN c1.t1 IS NOT NULL AND c1.t1 - c1.t0 < {_W}
                 AND NOT EXISTS (SELECT 1 FROM d WHERE d.actor = c1.actor AND d.time > c1.t0 AND d.time < c1.t1)
                 THEN 1 ELSE 0 END) AS depth
       FROM c1 GROUP BY c1.actor),
everyone AS (SELECT actor FROM a UNION SELECT actor FROM o)
SELECT e.actor, CAST(coalesce(ok.depth, -10000) AS INTEGER) AS depth
FROM everyone e LEFT JOIN ok USING (actor)
"""
