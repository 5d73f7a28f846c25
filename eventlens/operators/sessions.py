"""Order-dependent per-key logic: sessions, page paths, identity carry, fill-down.

All of these are scans over rows ordered by time within a key. A single
window per key would put a very active key (a crawler device, a looping
session) into one task, so each scan runs in two levels:

1. a window per (key, chunk), where a chunk is a fixed slice of the order
   column (a day of event time, a block of row numbers);
2. a small per-chunk summary, scanned per key in chunk order, that carries
   what earlier chunks contribute (last value, running counts), joined back
   on (key, chunk).

The result equals the single-window scan, but no task holds more than one
chunk of one key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventlens.tables import DAY_MS, ms_to_date

SESSION_GAP_MS = 1_800_000


def _earlier_chunks(keys: list[str], chunk: str) -> Window:
    return Window.partitionBy(*keys).orderBy(chunk).rowsBetween(Window.unboundedPreceding, -1)


def sessionize(
    events: DataFrame,
    key: str = "deviceId",
    time_col: str = "eventTime",
    gap_ms: int = SESSION_GAP_MS,
    chunk_ms: int = DAY_MS,
    keep: list[str] | None = None,
) -> DataFrame:
    """Number each key's sessions; a session breaks after more than ``gap_ms`` idle.

    Adds ``session_no`` (1, 2, ... per key in time order) and
    ``session_start`` (time of the session's first event). Same-time rows
    share a session; one output row per input row.
    """
    keep = list(keep or [])
    t = F.col(time_col)
    rows = events.where(F.col(key).isNotNull()).select(
        key, time_col, *keep, F.floor(t / F.lit(chunk_ms)).cast("long").alias("_chunk")
    )
    w = Window.partitionBy(key, "_chunk").orderBy(time_col)
    rows = rows.withColumn("_prev", F.lag(t).over(w)).withColumn(
        "_inner_break", F.col("_prev").isNotNull() & (t - F.col("_prev") > F.lit(gap_ms))
    )
    summary = rows.groupBy(key, "_chunk").agg(
        F.min(t).alias("_first"),
        F.max(t).alias("_last"),
        F.sum(F.col("_inner_break").cast("long")).alias("_n_inner"),
        F.max(F.when(F.col("_inner_break"), t)).alias("_last_inner"),
    )
    by_chunk = Window.partitionBy(key).orderBy("_chunk")
    prev_last = F.lag("_last").over(by_chunk)
    summary = summary.withColumn(
        "_first_break", prev_last.isNull() | (F.col("_first") - prev_last > F.lit(gap_ms))
    )
    earlier = _earlier_chunks([key], "_chunk")
    chunk_breaks = F.col("_n_inner") + F.col("_first_break").cast("long")
    chunk_last_break = F.greatest(
        F.col("_last_inner"), F.when(F.col("_first_break"), F.col("_first"))
    )
    summary = summary.select(
        key,
        "_chunk",
        "_first_break",
        F.coalesce(F.sum(chunk_breaks).over(earlier), F.lit(0)).alias("_breaks_before"),
        F.max(chunk_last_break).over(earlier).alias("_break_before"),
    )
    joined = rows.join(summary, [key, "_chunk"])
    is_break = F.col("_inner_break") | (F.col("_prev").isNull() & F.col("_first_break"))
    joined = joined.withColumn("_is_break", is_break)
    running = Window.partitionBy(key, "_chunk").orderBy(time_col)  # range frame: ties agree
    session_no = F.col("_breaks_before") + F.sum(F.col("_is_break").cast("long")).over(running)
    start = F.coalesce(F.max(F.when(F.col("_is_break"), t)).over(running), F.col("_break_before"))
    return joined.select(
        key,
        time_col,
        *keep,
        session_no.cast("int").alias("session_no"),
        start.cast("long").alias("session_start"),
    )


def session_table(sessionized: DataFrame, key: str = "deviceId", time_col: str = "eventTime") -> DataFrame:
    """One row per session: key, session_start, last_event, events."""
    return sessionized.groupBy(key, "session_start").agg(
        F.max(time_col).alias("last_event"), F.count(F.lit(1)).alias("events")
    )


def daily_pieces(sessionized: DataFrame, key: str = "deviceId", time_col: str = "eventTime") -> DataFrame:
    """Sessions cut at UTC midnight: one row per session and day on which it has events.

    ``carried_in`` and ``carried_out`` say whether the session has events on an earlier or a later day.
    """
    day = ms_to_date(F.col(time_col)).alias("day")
    pieces = sessionized.groupBy(key, "session_start", day).agg(
        F.count("*").alias("events"), F.min(time_col).alias("first_time"), F.max(time_col).alias("last_time")
    )
    last_day = F.max("day").over(Window.partitionBy(key, "session_start"))
    carried_in = F.col("day") > ms_to_date(F.col("session_start"))
    return pieces.select("*", carried_in.alias("carried_in"), (F.col("day") < last_day).alias("carried_out"))


def daily_session_stats(sessions: DataFrame, key: str = "deviceId") -> DataFrame:
    """Sessions, bounces, mean duration and devices per UTC day of session start."""
    duration = F.col("last_event") - F.col("session_start")
    return sessions.groupBy(ms_to_date(F.col("session_start")).alias("day")).agg(
        F.count(F.lit(1)).alias("sessions"),
        F.count(F.when(F.col("events") == 1, F.lit(1))).alias("bounces"),
        F.avg(duration.cast("double")).alias("avg_duration_ms"),
        F.count_distinct(key).alias("devices"),
    )


def _nulls_first(c: Column) -> list[Column]:
    """Struct fields that order ``c`` ascending with nulls first."""
    return [c.isNotNull(), c]


def previous_page(
    events: DataFrame,
    session: str = "sessionId",
    time_col: str = "eventTime",
    url: str = "url",
    referer: str = "referer",
    is_view: Column | None = None,
    chunk_ms: int = DAY_MS,
) -> DataFrame:
    """Previous page of each page view within its session.

    Views are ordered by (time, url nulls first); the first view of a session
    gets the session's entry source: the referer of its earliest event of any
    kind (ties: smallest referer, nulls first).
    """
    is_view = is_view if is_view is not None else (F.col("eventName") == "pageview")
    t = F.col(time_col)
    entry = events.groupBy(session).agg(
        F.min(F.struct(t.alias("t"), *_nulls_first(F.col(referer)))).alias("_entry")
    ).select(session, F.col("_entry").getField(referer).alias("_entry_source"))
    views = events.where(is_view).select(
        session, time_col, url, F.floor(t / F.lit(chunk_ms)).cast("long").alias("_chunk")
    )
    order = [t.asc(), F.col(url).asc_nulls_first()]
    w = Window.partitionBy(session, "_chunk").orderBy(*order)
    views = views.withColumn("_prev", F.lag(F.struct(F.col(url).alias("u"))).over(w))
    last_in_chunk = views.groupBy(session, "_chunk").agg(
        F.max(F.struct(t.alias("t"), *_nulls_first(F.col(url)))).alias("_last")
    )
    carry = last_in_chunk.select(
        session,
        "_chunk",
        F.lag(F.col("_last").getField(url)).over(Window.partitionBy(session).orderBy("_chunk")).alias("_carry_url"),
        F.lag(F.lit(True)).over(Window.partitionBy(session).orderBy("_chunk")).alias("_has_carry"),
    )
    joined = views.join(carry, [session, "_chunk"]).join(entry, session, "left")
    prev = (
        F.when(F.col("_prev").isNotNull(), F.col("_prev.u"))
        .when(F.col("_has_carry").isNotNull(), F.col("_carry_url"))
        .otherwise(F.col("_entry_source"))
    )
    return joined.select(session, time_col, url, prev.alias("prev_url"))


def carry_identity(
    events: DataFrame,
    session: str = "sessionId",
    time_col: str = "eventTime",
    user: str = "userId",
    keep: list[str] | None = None,
    chunk_ms: int = DAY_MS,
) -> DataFrame:
    """Stamp each row with the session's latest known user at or before it.

    Among several users at that latest time the greatest wins; a row with no
    earlier user gets null. Logouts do not clear the user.
    """
    keep = list(keep or [])
    t = F.col(time_col)
    known = F.when(F.col(user).isNotNull(), F.struct(t.alias("t"), F.col(user).alias("u")))
    rows = events.select(
        session, time_col, user, *[k for k in keep if k not in (session, time_col, user)],
        F.floor(t / F.lit(chunk_ms)).cast("long").alias("_chunk"),
    )
    upto = Window.partitionBy(session, "_chunk").orderBy(time_col).rangeBetween(
        Window.unboundedPreceding, 0
    )
    rows = rows.withColumn("_within", F.max(known).over(upto))
    summary = rows.groupBy(session, "_chunk").agg(F.max(known).alias("_chunk_last"))
    summary = summary.select(
        session, "_chunk", F.max("_chunk_last").over(_earlier_chunks([session], "_chunk")).alias("_carry")
    )
    joined = rows.join(summary, [session, "_chunk"])
    carried = F.coalesce(F.col("_within.u"), F.col("_carry.u"))
    return joined.withColumn("carried_user", carried).drop("_within", "_carry", "_chunk")


def first_touch(events: DataFrame, key: str = "deviceId", time_col: str = "eventTime") -> DataFrame:
    """Each key's first row by (time, url, referer), nulls before values."""
    first = F.min(
        F.struct(
            F.col(time_col).alias("t"),
            *_nulls_first(F.col("url")),
            F.col("referer").isNotNull().alias("_r"),
            F.col("referer").alias("referer"),
            F.col("siteId").alias("siteId"),
        )
    )
    return events.groupBy(key).agg(first.alias("_f")).select(
        key,
        F.col("_f.t").alias("first_time"),
        F.col("_f.url").alias("landing_url"),
        F.col("_f.referer").alias("source"),
        F.col("_f.siteId").alias("siteId"),
    )


def page_paths(events: DataFrame, session: str = "sessionId", time_col: str = "eventTime") -> DataFrame:
    """Ordered page-view urls per session with views, entry and exit."""
    views = events.where((F.col("eventName") == "pageview") & F.col("url").isNotNull())
    path = F.transform(
        F.sort_array(F.collect_list(F.struct(F.col(time_col).alias("t"), F.col("url").alias("u")))),
        lambda x: x["u"],
    )
    return views.groupBy(session).agg(path.alias("path")).select(
        session,
        "path",
        F.size("path").cast("long").alias("views"),
        F.element_at("path", 1).alias("entry"),
        F.element_at("path", -1).alias("exit"),
    )


def fill_down(
    df: DataFrame,
    order_col: str,
    columns: list[str],
    chunk_rows: int = 1 << 20,
    missing: str = "",
) -> DataFrame:
    """Replace null or empty cells by the nearest earlier non-empty value.

    Rows are ordered by ``order_col`` (unique). Without an earlier value a
    cell becomes ``missing``. The scan runs per block of ``chunk_rows`` order
    values; a small per-block table carries the last value of earlier blocks,
    so no global single-partition window is needed.
    """
    chunk = F.floor(F.col(order_col) / F.lit(chunk_rows)).cast("long")
    rows = df.withColumn("_chunk", chunk)
    upto = Window.partitionBy("_chunk").orderBy(order_col).rowsBetween(Window.unboundedPreceding, 0)
    value = {c: F.when(F.col(c).isNotNull() & (F.col(c) != ""), F.col(c)) for c in columns}
    for c in columns:
        rows = rows.withColumn(f"_in_{c}", F.last(value[c], ignorenulls=True).over(upto))
    summary = df.withColumn("_chunk", chunk).groupBy("_chunk").agg(
        *[F.max_by(value[c], F.when(value[c].isNotNull(), F.col(order_col))).alias(f"_last_{c}") for c in columns]
    )
    earlier = Window.orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    summary = summary.select(
        "_chunk", *[F.last(f"_last_{c}", ignorenulls=True).over(earlier).alias(f"_carry_{c}") for c in columns]
    )
    joined = rows.join(summary, "_chunk")
    out = [
        F.coalesce(F.col(f"_in_{c}"), F.col(f"_carry_{c}"), F.lit(missing)).alias(c) if c in columns else F.col(c)
        for c in df.columns
    ]
    return joined.select(*out)
