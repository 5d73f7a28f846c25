"""Streaming jobs over the event topic and the web log, replayed to the end.

Each job reads its source as a stream, runs with an ``availableNow`` trigger
(production runs use a processing-time trigger instead), and returns the
job's final result read back from its fault-tolerant sink.
"""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventlens import runtime
from eventlens.functions import scalars as X
from eventlens.operators import campaign as C
from eventlens.operators.sessions import session_table, sessionize
from eventlens.streaming import jobs, online, sinks
from eventlens.streaming import sources as src
from eventlens.tables import DAY_MS, STORED_EVENT_SCHEMA, read_table


def _records(spark: SparkSession, sf_dir: str) -> DataFrame:
    return src.table_stream(spark, sf_dir, "event_messages", src.TOPIC_SCHEMA)


def _lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    return src.table_stream(spark, sf_dir, "access_lines", src.LINES_SCHEMA)


def _update_final(spark, job, stream_df, keys, mode="update"):
    out, ckpt = sinks.run_dirs(spark, job)
    sinks.batch_log(stream_df, out, ckpt, mode=mode)
    log = sinks.read_log(spark, out)
    return sinks.latest_per_key(log, keys) if mode == "update" else sinks.last_batch(log)


INGEST_SCHEMA = T.StructType(
    list(STORED_EVENT_SCHEMA.fields)
    + [T.StructField("kafka_partition", T.IntegerType()), T.StructField("kafka_offset", T.LongType())]
)


def event_stream_ingest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Decode the topic into a date/site-partitioned store; return the stored rows."""
    out, ckpt = sinks.run_dirs(spark, "event_stream_ingest")
    jobs.ingest(_records(spark, sf_dir), f"{out}/store", f"{out}/quarantine", ckpt)
    stored = spark.read.schema(INGEST_SCHEMA).parquet(f"{out}/store")
    return stored.select(*jobs.INGEST_COLUMNS)


def stream_tumbling_count(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Events per site in 30-second event-time windows (update mode)."""
    counts = jobs.windowed_counts(src.accepted(_records(spark, sf_dir)), "30 seconds", None, ["siteId"], "events")
    return _update_final(spark, "stream_tumbling_count", counts, ["window_start", "siteId"])


def stream_late_data(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 30-second site counts with a 5-minute watermark, each window emitted once."""
    ev = src.accepted_by_event_time(_records(spark, sf_dir), "5 minutes")
    counts = jobs.windowed_counts(ev, "30 seconds", None, ["siteId"], "events")
    out, ckpt = sinks.run_dirs(spark, "stream_late_data")
    sinks.batch_log(counts, out, ckpt, mode="append")
    return sinks.read_log(spark, out).drop("batch_id")


def stream_sliding_count(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Page views per page over 10-second windows sliding every 2 seconds."""
    ev = src.accepted(_records(spark, sf_dir)).where(F.col("eventName") == "pageview")
    counts = jobs.windowed_counts(ev, "10 seconds", "2 seconds", ["url"], "views")
    return _update_final(spark, "stream_sliding_count", counts, ["window_start", "url"])


def stream_error_rate(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Error share per virtual host over 30-second windows sliding every 2 seconds."""
    agg = jobs.access_lines_windows(_lines(spark, sf_dir), "30 seconds", "2 seconds")
    final = _update_final(spark, "stream_error_rate", agg, ["host", "window_start"])
    return final.withColumn("alert", F.col("error_rate") > 0.05)


def stream_active_users(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Exact distinct devices per 15-second window sliding every 2 seconds.

    The stream keeps one row per (window, device); distinct devices per
    window are counted from that state, so the count is exact.
    """
    ev = src.accepted(_records(spark, sf_dir)).where(F.col("deviceId").isNotNull())
    pairs = jobs.windowed_counts(ev, "15 seconds", "2 seconds", ["deviceId"], "events")
    final = _update_final(spark, "stream_active_users", pairs, ["window_start", "deviceId"])
    return final.groupBy("window_start", "window_end").agg(F.count(F.lit(1)).alias("devices"))


def stream_static_join(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each accepted event of a known user, enriched with the user's company."""
    ev = src.accepted(_records(spark, sf_dir))
    users = read_table(spark, sf_dir, "site_users").select("user_id", "company_id")
    joined = ev.join(users, ev["userId"] == users["user_id"]).select(
        "kafka_partition", "kafka_offset", "eventTime", "eventName", "userId", "company_id"
    )
    out, ckpt = sinks.run_dirs(spark, "stream_static_join")
    sinks.append_files(joined, out, ckpt)
    return spark.read.parquet(out)


def stream_sessions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per-device sessions (30 idle minutes of event time) from the stream."""
    updates = jobs.sessions(src.accepted(_records(spark, sf_dir)))
    out, ckpt = sinks.run_dirs(spark, "stream_sessions")
    sinks.batch_log(updates, out, ckpt, mode="update")
    return jobs.final_sessions(sinks.read_log(spark, out))


def topic_offset_ranges(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Unbroken ranges of topic offsets that have arrived, with redeliveries and gaps."""
    out, ckpt = sinks.run_dirs(spark, "topic_offset_ranges")
    return jobs.offset_account(_records(spark, sf_dir), out, ckpt)


def stream_order_payments(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Orders of the topic with the time of their first payment within a day."""
    out, ckpt = sinks.run_dirs(spark, "stream_order_payments")
    return jobs.match_payments(src.accepted(_records(spark, sf_dir), dedupe=False), DAY_MS, out, ckpt)


TOPIC_OFFSET_RANGES_SQL = """
WITH o AS (SELECT kafka_partition, kafka_offset, count(*) AS n FROM event_messages GROUP BY ALL),
g AS (SELECT *, kafka_offset - row_number() OVER (PARTITION BY kafka_partition ORDER BY kafka_offset) AS island FROM o),
r AS (SELECT kafka_partition, min(kafka_offset) AS first_offset, max(kafka_offset) AS last_offset,
             CAST(sum(n) AS BIGINT) AS deliveries, CAST(sum(n) - count(*) AS BIGINT) AS redelivered
      FROM g GROUP BY kafka_partition, island)
SELECT *, first_offset - lag(last_offset) OVER (PARTITION BY kafka_partition ORDER BY first_offset) - 1 AS missing_before FROM r
"""


def stream_seeded_state(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stored counts per event name plus the stream's counts."""
    ev = src.accepted(_records(spark, sf_dir))
    counts = ev.groupBy("eventName").agg(F.count(F.lit(1)).alias("stream"))
    live = _update_final(spark, "stream_seeded_state", counts, ["eventName"])
    seed = read_table(spark, sf_dir, "track_events").groupBy("eventName").agg(F.count(F.lit(1)).alias("seed"))
    both = seed.join(live, seed["eventName"].eqNullSafe(live["eventName"]), "full")
    return both.select(
        F.coalesce(seed["eventName"], live["eventName"]).alias("eventName"),
        (F.coalesce("seed", F.lit(0)) + F.coalesce("stream", F.lit(0))).cast("long").alias("total"),
    )


CRAWLER_BLOCKLIST = ["ExampleBot"]


def stream_recoverable_filter(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Event counts without blocklisted crawler traffic, appended per batch.

    The dropped-record count of each batch is written beside the output and
    reported as an observed metric of the query.
    """
    ev = src.accepted(_records(spark, sf_dir))
    flag = F.coalesce(F.col("uaName").isin(CRAWLER_BLOCKLIST), F.lit(False))
    observed = ev.observe("blocklist", F.sum(flag.cast("long")).alias("dropped"))
    out, ckpt = sinks.run_dirs(spark, "stream_recoverable_filter")

    def per_batch(batch: DataFrame, batch_id: int) -> DataFrame:
        blocked = batch.select(flag.alias("_b"))
        blocked.agg(F.sum(F.col("_b").cast("long")).alias("dropped")).write.mode("overwrite").parquet(
            f"{out}_metrics/batch_id={batch_id}"
        )
        return batch.where(~flag).groupBy("eventName").agg(F.count(F.lit(1)).alias("events"))

    sinks.batch_log(observed, out, ckpt, mode="append", on_batch=per_batch)
    log = sinks.read_log(spark, out)
    return log.groupBy("eventName").agg(F.sum("events").cast("long").alias("events"))


def stream_running_count(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Running counts of search keywords, all keywords in each update."""
    kw = jobs.search_keywords(src.accepted(_records(spark, sf_dir)))
    counts = kw.groupBy("keyword").agg(F.count(F.lit(1)).alias("searches"))
    return _update_final(spark, "stream_running_count", counts, ["keyword"], mode="complete")


def stream_union_grep(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Lines containing 'cart' per source, over the topic and the web log."""
    topic_lines = src.once(_records(spark, sf_dir)).where(F.col("value").isNotNull()).select(
        F.lit("topic").alias("source"), F.col("value").alias("line")
    )
    log_lines = _lines(spark, sf_dir).select(F.lit("log").alias("source"), "line")
    hits = topic_lines.unionByName(log_lines).where(F.col("line").contains("cart"))
    counts = hits.groupBy("source").agg(F.count(F.lit(1)).alias("matches"))
    final = _update_final(spark, "stream_union_grep", counts, ["source"], mode="complete")
    frame = spark.createDataFrame([("topic",), ("log",)], "source string")
    return frame.join(final, "source", "left").select(
        "source", F.coalesce("matches", F.lit(0)).cast("long").alias("matches")
    )


ARCHIVE_SCHEMA = "kafka_partition int, kafka_offset long, kafka_ts timestamp, value string"
_TS_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


def stream_custom_sink(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Archive every raw record once to JSON files keyed by batch id; read the archive."""
    recs = src.once(_records(spark, sf_dir)).select("kafka_partition", "kafka_offset", "kafka_ts", "value")
    out, ckpt = sinks.run_dirs(spark, "stream_custom_sink")

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").option("timestampFormat", _TS_FORMAT).json(f"{out}/batch_id={batch_id}")

    q = recs.writeStream.foreachBatch(write).option("checkpointLocation", ckpt).trigger(availableNow=True).start()
    q.awaitTermination()
    back = spark.read.schema(ARCHIVE_SCHEMA + ", batch_id long").option("timestampFormat", _TS_FORMAT).json(out)
    return back.select("kafka_partition", "kafka_offset", "kafka_ts", "value")


def _t_sf(t: float, dof: float) -> float:
    """Two-sided tail probability of Student's t via the regularized incomplete beta."""
    x = dof / (dof + t * t)
    return _betainc(dof / 2.0, 0.5, x)


def _betainc(a: float, b: float, x: float) -> float:
    if x <= 0.0:
        return 0.0
    if x >= 1.0:
        return 1.0
    ln_front = math.lgamma(a + b) - math.lgamma(a) - math.lgamma(b) + a * math.log(x) + b * math.log1p(-x)
    if x < (a + 1.0) / (a + b + 2.0):
        return math.exp(ln_front) * _beta_cf(a, b, x) / a
    return 1.0 - math.exp(ln_front) * _beta_cf(b, a, 1.0 - x) / b


def _beta_cf(a: float, b: float, x: float) -> float:
    """Continued fraction of the incomplete beta function (modified Lentz)."""
    tiny = 1e-300
    c, d = 1.0, 1.0 - (a + b) * x / (a + 1.0)
    d = 1.0 / (d if abs(d) > tiny else tiny)
    h = d
    for m in range(1, 500):
        m2 = 2 * m
        num = m * (b - m) * x / ((a + m2 - 1.0) * (a + m2))
        d = 1.0 + num * d
        d = 1.0 / (d if abs(d) > tiny else tiny)
        c = 1.0 + num / c
        c = c if abs(c) > tiny else tiny
        h *= d * c
        num = -(a + m) * (a + b + m) * x / ((a + m2) * (a + m2 + 1.0))
        d = 1.0 + num * d
        d = 1.0 / (d if abs(d) > tiny else tiny)
        c = 1.0 + num / c
        c = c if abs(c) > tiny else tiny
        step = d * c
        h *= step
        if abs(step - 1.0) < 1e-15:
            break
    return h


def _welch_p_values(t: pd.Series, dof: pd.Series) -> pd.Series:
    return pd.Series(
        [None if (pd.isna(a) or pd.isna(b) or b <= 0) else _t_sf(abs(float(a)), float(b)) for a, b in zip(t, dof)],
        dtype="float64",
    )


def welch_test(stats: DataFrame) -> DataFrame:
    """One row of Welch's t-test from per-group (group 0 = a, 1 = b) n, mean, var."""
    row = stats.agg(
        F.max(F.when(F.col("group") == 0, F.col("n"))).alias("n_a"),
        F.max(F.when(F.col("group") == 1, F.col("n"))).alias("n_b"),
        F.max(F.when(F.col("group") == 0, F.col("mean"))).alias("mean_a"),
        F.max(F.when(F.col("group") == 1, F.col("mean"))).alias("mean_b"),
        F.max(F.when(F.col("group") == 0, F.col("var"))).alias("var_a"),
        F.max(F.when(F.col("group") == 1, F.col("var"))).alias("var_b"),
    )
    ok = (F.col("n_a") >= 2) & (F.col("n_b") >= 2)
    se2 = F.col("var_a") / F.col("n_a") + F.col("var_b") / F.col("n_b")
    t = F.when(ok & (se2 > 0), (F.col("mean_a") - F.col("mean_b")) / F.sqrt(se2))
    dof = F.when(
        ok & (se2 > 0),
        se2 * se2
        / (
            F.pow(F.col("var_a") / F.col("n_a"), 2) / (F.col("n_a") - 1)
            + F.pow(F.col("var_b") / F.col("n_b"), 2) / (F.col("n_b") - 1)
        ),
    )
    out = row.select(
        F.coalesce("n_a", F.lit(0)).cast("long").alias("n_a"),
        F.coalesce("n_b", F.lit(0)).cast("long").alias("n_b"),
        F.when(ok, F.col("mean_a")).alias("mean_a"),
        F.when(ok, F.col("mean_b")).alias("mean_b"),
        F.when(ok, F.col("var_a")).alias("var_a"),
        F.when(ok, F.col("var_b")).alias("var_b"),
        t.alias("t"),
        dof.alias("dof"),
    )
    p_value = F.pandas_udf(_welch_p_values, "double")
    out = out.withColumn("p_value", p_value(F.col("t"), F.col("dof")))
    return out.withColumn("significant", F.col("p_value") < 0.05)


def stream_ab_test(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Welch t-test of order amounts between branches 0 and 1 of the A/B split."""
    flow = C.load_flows(read_table(spark, sf_dir, "flow_nodes"))[2]
    node = flow.nodes[2]
    entered = C.node_history(read_table(spark, sf_dir, "flow_ledger"), flow.nodes[1]).select("user_id").distinct()
    groups = entered.select("user_id", C.random_branch(node, F.col("user_id")).alias("group")).where(
        F.col("group") <= 1
    )
    ev = src.accepted(_records(spark, sf_dir)).where(F.col("eventName") == "order")
    amounts = ev.select("userId", X.body_amount(F.col("eventBody")).alias("amount")).where(
        F.col("amount").isNotNull()
    )
    values = amounts.join(groups, amounts["userId"] == groups["user_id"]).select("group", "amount")
    stats = jobs.welch_stats(values, "group", "amount")
    final = _update_final(spark, "stream_ab_test", stats, ["group"])
    return welch_test(final)


def _accepted_sql() -> str:
    """DuckDB SQL of the accepted, deduplicated topic records as event rows."""
    from eventlens.tables import EVENT_FIELDS

    checks, cols = [], []
    for name, dtype in EVENT_FIELDS:
        jt = f"coalesce(json_type(value, '$.{name}'), 'NULL')"
        if name == "eventTime":
            checks.append(f"json_type(value, '$.eventTime') IN ('BIGINT', 'UBIGINT')")
            cols.append(f"CAST(json_extract(value, '$.eventTime') AS BIGINT) AS eventTime")
        elif isinstance(dtype, T.LongType):
            checks.append(f"{jt} IN ('NULL', 'BIGINT', 'UBIGINT')")
            cols.append(f"CAST(json_extract(value, '$.{name}') AS BIGINT) AS {name}")
        elif isinstance(dtype, T.DoubleType):
            checks.append(f"{jt} IN ('NULL', 'BIGINT', 'UBIGINT', 'DOUBLE')")
            cols.append(f"CAST(json_extract(value, '$.{name}') AS DOUBLE) AS {name}")
        else:
            checks.append(f"{jt} IN ('NULL', 'VARCHAR')")
            cols.append(f"json_extract_string(value, '$.{name}') AS {name}")
    return f"""
accepted AS (
  SELECT {', '.join(cols)},
         CAST(strftime((DATE '1970-01-01' + CAST(floor(CAST(json_extract(value, '$.eventTime') AS BIGINT) / 86400000) AS INTEGER)), '%Y%m%d') AS BIGINT) AS date,
         kafka_partition, kafka_offset
  FROM (SELECT DISTINCT ON (kafka_partition, kafka_offset) * FROM event_messages) r
  WHERE value IS NOT NULL AND json_valid(value) AND trim(value) <> '' AND json_type(value) = 'OBJECT'
    AND {' AND '.join(checks)}
)"""


ACCEPTED_SQL = _accepted_sql()

EVENT_STREAM_INGEST_SQL = f"WITH {ACCEPTED_SQL} SELECT * FROM accepted"

STREAM_TUMBLING_COUNT_SQL = f"""
WITH {ACCEPTED_SQL}
SELECT to_timestamp(floor(eventTime / 30000) * 30) AS window_start,
       to_timestamp(floor(eventTime / 30000) * 30 + 30) AS window_end, siteId, count(*) AS events
FROM accepted GROUP BY ALL
"""

STREAM_SLIDING_COUNT_SQL = f"""
WITH {ACCEPTED_SQL},
w AS (SELECT url, floor(eventTime / 2000) * 2000 - k * 2000 AS s FROM accepted, range(0, 5) r(k)
      WHERE eventName = 'pageview')
SELECT to_timestamp(s / 1000) AS window_start, to_timestamp((s + 10000) / 1000) AS window_end, url, count(*) AS views
FROM w GROUP BY ALL
"""

STREAM_ACTIVE_USERS_SQL = f"""
WITH {ACCEPTED_SQL},
w AS (SELECT deviceId, eventTime, floor(eventTime / 2000) * 2000 - k * 2000 AS s FROM accepted, range(0, 8) r(k)
      WHERE deviceId IS NOT NULL)
SELECT to_timestamp(s / 1000) AS window_start, to_timestamp((s + 15000) / 1000) AS window_end,
       count(DISTINCT deviceId) AS devices
FROM w WHERE s > eventTime - 15000 GROUP BY ALL
"""

STREAM_ERROR_RATE_SQL = r"""
WITH p AS (SELECT regexp_extract(line, '^(\S+):\d+ \S+ \S+ \S+ \[([^\]]+)\] "[^"]*" (\d{3}) (\d+|-) "[^"]*" "[^"]*"$', ['host', 't', 'status']) AS g
           FROM access_lines
           WHERE regexp_matches(line, '^\S+:\d+ (\S+) \S+ (\S+) \[[^\]]+\] "([^"]*)" \d{3} (\d+|-) "[^"]*" "[^"]*"$')),
q AS (SELECT g.host AS host, epoch_ms(strptime(g.t, '%d/%b/%Y:%H:%M:%S %z')) AS ms, CAST(g.status AS INTEGER) AS status FROM p),
w AS (SELECT host, status, floor(ms / 2000) * 2000 - k * 2000 AS s FROM q, range(0, 15) r(k))
SELECT host, to_timestamp(s / 1000) AS window_start, to_timestamp((s + 30000) / 1000) AS window_end,
       count(*) AS requests, avg(CASE WHEN status <> 200 THEN 1.0 ELSE 0.0 END) AS error_rate,
       avg(CASE WHEN status <> 200 THEN 1.0 ELSE 0.0 END) > 0.05 AS alert
FROM w GROUP BY host, s
"""

STREAM_STATIC_JOIN_SQL = f"""
WITH {ACCEPTED_SQL}
SELECT a.kafka_partition, a.kafka_offset, a.eventTime, a.eventName, a.userId, u.company_id
FROM accepted a JOIN site_users u ON a.userId = u.user_id
"""

STREAM_SESSIONS_SQL = f"""
WITH {ACCEPTED_SQL},
o AS (SELECT deviceId, eventTime, lag(eventTime) OVER (PARTITION BY deviceId ORDER BY eventTime) AS prev
      FROM accepted WHERE deviceId IS NOT NULL),
b AS (SELECT *, sum(CASE WHEN prev IS NULL OR eventTime - prev > 1800000 THEN 1 ELSE 0 END)
               OVER (PARTITION BY deviceId ORDER BY eventTime ROWS UNBOUNDED PRECEDING) AS sno FROM o)
SELECT deviceId, min(eventTime) AS session_start, max(eventTime) AS last_event, count(*) AS events,
       max(eventTime) - min(eventTime) AS duration_ms
FROM b GROUP BY deviceId, sno
"""

STREAM_SEEDED_STATE_SQL = f"""
WITH {ACCEPTED_SQL},
s AS (SELECT eventName, count(*) AS n FROM track_events GROUP BY eventName),
l AS (SELECT eventName, count(*) AS n FROM accepted GROUP BY eventName)
SELECT coalesce(s.eventName, l.eventName) AS eventName, CAST(coalesce(s.n, 0) + coalesce(l.n, 0) AS BIGINT) AS total
FROM s FULL JOIN l ON s.eventName IS NOT DISTINCT FROM l.eventName
"""

STREAM_RECOVERABLE_FILTER_SQL = f"""
WITH {ACCEPTED_SQL}
SELECT eventName, count(*) AS events FROM accepted WHERE uaName IS NULL OR uaName <> 'ExampleBot' GROUP BY eventName
"""

STREAM_RUNNING_COUNT_SQL = f"""
WITH {ACCEPTED_SQL},
k AS (SELECT lower(trim(json_extract_string(eventBody, '$.keyword'))) AS keyword FROM accepted
      WHERE eventName = 'search' AND json_valid(eventBody) AND json_type(eventBody) = 'OBJECT'
        AND json_type(eventBody, '$.keyword') = 'VARCHAR')
SELECT keyword, count(*) AS searches FROM k WHERE keyword <> '' GROUP BY keyword
"""

STREAM_UNION_GREP_SQL = """
WITH t AS (SELECT DISTINCT ON (kafka_partition, kafka_offset) value FROM event_messages),
c AS (SELECT 'topic' AS source, count(*) FILTER (WHERE value IS NOT NULL AND contains(value, 'cart')) AS matches FROM t
      UNION ALL SELECT 'log', count(*) FILTER (WHERE contains(line, 'cart')) FROM access_lines)
SELECT source, CAST(matches AS BIGINT) AS matches FROM c
"""

STREAM_ORDER_PAYMENTS_SQL = f"""
WITH {ACCEPTED_SQL},
e AS (SELECT kafka_partition, kafka_offset, eventName, eventTime, json_extract_string(eventBody, '$.orderId') AS order_id FROM accepted
      WHERE json_valid(eventBody) AND json_type(eventBody) = 'OBJECT' AND json_type(eventBody, '$.orderId') = 'VARCHAR')
SELECT o.kafka_partition, o.kafka_offset, o.order_id, o.eventTime AS ordered_at, min(p.eventTime) AS paid_at
FROM e o LEFT JOIN e p ON p.eventName = 'pay' AND p.order_id = o.order_id AND p.eventTime >= o.eventTime AND p.eventTime < o.eventTime + 86400000
WHERE o.eventName = 'order' GROUP BY ALL
"""

STREAM_CUSTOM_SINK_SQL = """
SELECT DISTINCT ON (kafka_partition, kafka_offset) kafka_partition, kafka_offset, kafka_ts, value FROM event_messages
"""


# --- online models ------------------------------------------------------------------



def _final_state(spark, state_root):
    return online.load_state(spark, state_root, 1 << 62)


def stream_kmeans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Five streaming k-means centres over per-batch session length and duration (decay 0.9).

    Each micro-batch's sessions (events of one tracker session within the
    batch) give points (ln(1 + events), ln(1 + duration seconds)).
    """
    ev = src.accepted(_records(spark, sf_dir))
    out, ckpt = sinks.run_dirs(spark, "stream_kmeans")

    def update(batch, prev):
        pts = batch.groupBy("sessionId").agg(
            F.log1p(F.count(F.lit(1)).cast("double")).alias("x"),
            F.log1p((F.max("eventTime") - F.min("eventTime")) / 1000.0).alias("y"),
        )
        return online.kmeans_update(5, 0.9, 42, ["x", "y"])(pts, prev)

    online.run_online(ev, out, ckpt, update)
    state = _final_state(spark, out)
    rows = [(i, float(c[0]), float(c[1]), float(w)) for i, (c, w) in enumerate(zip(state["centres"], state["weights"]))]
    return spark.createDataFrame(rows, "centre int, x double, y double, weight double")


def _session_points(sessions: DataFrame) -> DataFrame:
    """Sessions as points: log of events and log of seconds."""
    duration = (F.col("last_event") - F.col("session_start")).alias("duration_ms")
    rows = sessions.select("deviceId", "session_start", "events", duration)
    return rows.withColumns({"x": F.log1p(F.col("events").cast("double")), "y": F.log1p(F.col("duration_ms") / 1000.0)})


def score_segments(spark: SparkSession, sessions: DataFrame, model: str, out: str, checkpoint: str) -> DataFrame:
    """Assign a stream of session points to the segments of a model learned by another stream.

    ``model`` is the folder where that stream keeps its state; each batch takes the
    centres as they stand, so scoring goes on across restarts of either stream.
    """

    def score(batch: DataFrame, batch_id: int) -> DataFrame:
        near = online.nearest_centre(online.load_state(spark, model, 1 << 62)["centres"], ["x", "y"])
        return batch.withColumn("near", near).select(
            "deviceId", "session_start", "events", "duration_ms", "near.segment",
            F.col("near.centre")[0].alias("centre_x"), F.col("near.centre")[1].alias("centre_y"), "near.distance",
        )

    sinks.batch_log(sessions, out, checkpoint, mode="append", on_batch=score)
    return sinks.read_log(spark, out).drop("batch_id")


def stream_segment_scoring(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Sessions of the stored events, streamed, in the five segments learned from the topic's sessions."""
    root = runtime.new_run_dir(spark, "stream_segment_scoring")
    events = read_table(spark, sf_dir, "track_events").where(F.col("deviceId").isNotNull())
    stored = {"topic": stream_sessions(spark, sf_dir), "store": session_table(sessionize(events))}
    streams = {}
    for name, sessions in stored.items():
        points = _session_points(sessions)
        points.write.parquet(f"{root}/{name}")
        streams[name] = src.replay_files(spark, f"{root}/{name}", points.schema, max_files=8)
    online.run_online(streams["topic"], f"{root}/model", f"{root}/learning", online.kmeans_update(5, 1.0, 42, ["x", "y"]))
    return score_segments(spark, streams["store"], f"{root}/model", f"{root}/scored", f"{root}/scoring")


def _order_rows(batch: DataFrame) -> DataFrame:
    items = X.order_items(batch.where(F.col("eventName") == "order"), keep=["kafka_partition", "kafka_offset", "eventBody"])
    return items.groupBy("kafka_partition", "kafka_offset").agg(
        F.count(F.lit(1)).cast("double").alias("n_items"),
        F.sum("qty").cast("double").alias("quantity"),
        F.first(X.body_amount(F.col("eventBody"))).alias("amount"),
    )


def stream_linear_regression(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Online least squares of order amount on item count and quantity, from zero weights."""
    ev = src.accepted(_records(spark, sf_dir))
    out, ckpt = sinks.run_dirs(spark, "stream_linear_regression")
    step = online.sgd_update(["n_items", "quantity"], "amount", 0.01, 20, "squared")
    online.run_online(ev, out, ckpt, lambda b, prev: step(_order_rows(b), prev))
    w = _final_state(spark, out)["weights"]
    return spark.createDataFrame([("n_items", w[0]), ("quantity", w[1]), ("intercept", w[2])], "term string, weight double")


def stream_logistic_regression(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Online logistic regression: is a streamed event a purchase (order or pay)?

    Features: logged in, event seconds since session start (log), and page depth
    of the URL.
    """
    ev = src.accepted(_records(spark, sf_dir))
    out, ckpt = sinks.run_dirs(spark, "stream_logistic_regression")
    feats = ["logged_in", "log_age", "depth"]
    step = online.sgd_update(feats, "purchase", 0.5, 20, "logistic")

    def prepare(b):
        return b.select(
            F.col("userId").isNotNull().cast("double").alias("logged_in"),
            F.log1p(F.greatest(F.col("eventTime") - F.col("seStartTime"), F.lit(0)) / 1000.0).alias("log_age"),
            F.size(F.split(F.regexp_replace(F.coalesce("url", F.lit("")), "^[a-z]+://[^/]*", ""), "/")).cast("double").alias("depth"),
            F.col("eventName").isin("order", "pay").cast("double").alias("purchase"),
        )

    online.run_online(ev, out, ckpt, lambda b, prev: step(prepare(b), prev))
    w = _final_state(spark, out)["weights"]
    return spark.createDataFrame(list(zip(feats + ["intercept"], map(float, w))), "term string, weight double")
