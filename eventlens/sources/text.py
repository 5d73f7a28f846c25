"""Parsing line-oriented text sources: the device catalogue and access logs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEVICE_FIELDS = [
    "deviceId", "ip", "userAgent", "uaName", "uaMajor", "resolution", "language",
    "netType", "country", "plugin", "continentCode", "region", "city", "lat", "lgt",
]

# Virtual-host combined log format: host:port ip ident user [time] "request"
# status bytes "referrer" "agent".
ACCESS_LOG_PATTERN = (
    r'^(\S+):\d+ (\S+) \S+ (\S+) \[([^\]]+)\] "([^"]*)" (\d{3}) (\d+|-) "[^"]*" "[^"]*"$'
)


def delimited_records(
    lines: DataFrame,
    fields: list[str],
    sep: str = "|",
    line_col: str = "line",
    numeric: tuple[str, ...] = (),
) -> DataFrame:
    """Split lines on ``sep``, trim fields and keep lines of exactly ``len(fields)``.

    The first field must be non-empty; empty strings become null; ``numeric``
    fields are parsed as doubles (null when empty or not a number).
    Identical resulting rows appear once.
    """
    import re

    parts = F.split(F.col(line_col), re.escape(sep), -1)
    trimmed = F.transform(parts, lambda x: F.trim(x))
    rows = lines.select(trimmed.alias("_p")).where(
        (F.size("_p") == len(fields)) & (F.element_at("_p", 1) != "")
    )
    cols = []
    for i, name in enumerate(fields):
        raw = F.element_at("_p", i + 1)
        val = F.when(raw != "", raw)
        if name in numeric:
            val = F.when(raw.rlike(r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"), raw.try_cast("double"))
        cols.append(val.alias(name))
    return rows.select(*cols).distinct()


def device_catalogue(lines: DataFrame) -> DataFrame:
    """Typed device rows from pipe-separated catalogue lines."""
    return delimited_records(lines, DEVICE_FIELDS, "|", numeric=("lat", "lgt"))


def parse_access_log(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Columns of each access-log line; ``parsed`` is false when the line does not match."""
    line = F.col(line_col)
    parsed = line.rlike(ACCESS_LOG_PATTERN)

    def group(i: int):
        return F.when(parsed, F.regexp_extract(line, ACCESS_LOG_PATTERN, i))

    return lines.select(
        parsed.alias("parsed"),
        group(1).alias("host"),
        group(2).alias("ip"),
        group(3).alias("user"),
        group(4).alias("time_text"),
        group(5).alias("request"),
        group(6).cast("int").alias("status"),
        group(7).alias("bytes_text"),
    )


def access_log_stats(lines: DataFrame) -> DataFrame:
    """Requests and bytes per (ip, user, request).

    Unparsed lines and anonymous users (``-``) share the all-null key; a
    ``-`` byte count counts as 0.
    """
    p = parse_access_log(lines)
    known = F.col("parsed") & (F.col("user") != "-")
    nbytes = F.when(F.col("parsed") & (F.col("bytes_text") != "-"), F.col("bytes_text").cast("long"))
    return p.select(
        F.when(known, F.col("ip")).alias("ip"),
        F.when(known, F.col("user")).alias("user"),
        F.when(known, F.col("request")).alias("request"),
        F.coalesce(nbytes, F.lit(0)).alias("_bytes"),
    ).groupBy("ip", "user", "request").agg(
        F.count(F.lit(1)).alias("requests"), F.sum("_bytes").alias("bytes")
    )


def access_time_ms(time_text):
    """Epoch ms of ``dd/MMM/yyyy:HH:mm:ss +0000`` log times."""
    return F.unix_millis(F.try_to_timestamp(time_text, F.lit("dd/MMM/yyyy:HH:mm:ss Z")))
