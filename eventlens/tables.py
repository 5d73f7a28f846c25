"""Table layout of the clickstream store and small time helpers.

Event times are epoch milliseconds in UTC. Dates are derived arithmetically
from those milliseconds, so results never depend on the session time zone.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

DAY_MS = 86_400_000
HOUR_MS = 3_600_000
MINUTE_MS = 60_000

# The 26 fields of a tracked event, in wire order, with their Spark types.
EVENT_FIELDS: list[tuple[str, T.DataType]] = [
    ("eventTime", T.LongType()),
    ("eventName", T.StringType()),
    ("siteId", T.StringType()),
    ("sessionId", T.StringType()),
    ("seStartTime", T.LongType()),
    ("deviceId", T.StringType()),
    ("userId", T.StringType()),
    ("ip", T.StringType()),
    ("userAgent", T.StringType()),
    ("uaName", T.StringType()),
    ("uaMajor", T.StringType()),
    ("resolution", T.StringType()),
    ("language", T.StringType()),
    ("netType", T.StringType()),
    ("country", T.StringType()),
    ("plugin", T.StringType()),
    ("continentCode", T.StringType()),
    ("region", T.StringType()),
    ("city", T.StringType()),
    ("lat", T.DoubleType()),
    ("lgt", T.DoubleType()),
    ("url", T.StringType()),
    ("title", T.StringType()),
    ("referer", T.StringType()),
    ("eventBody", T.StringType()),
    ("mobileNo", T.StringType()),
]
EVENT_COLUMNS = [name for name, _ in EVENT_FIELDS]
EVENT_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in EVENT_FIELDS])
STORED_EVENT_COLUMNS = EVENT_COLUMNS + ["date"]
STORED_EVENT_SCHEMA = T.StructType(
    list(EVENT_SCHEMA.fields) + [T.StructField("date", T.LongType(), True)]
)


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one Parquet table ``name`` stored under ``base_dir``."""
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


def utc_ms(year: int, month: int, day: int, hour: int = 0, minute: int = 0) -> int:
    """Epoch milliseconds of a UTC wall-clock time."""
    moment = _dt.datetime(year, month, day, hour, minute, tzinfo=_dt.timezone.utc)
    return int(moment.timestamp() * 1000)


def ms_to_date(ms: Column) -> Column:
    """UTC calendar date of epoch milliseconds (time-zone independent)."""
    return F.date_from_unix_date(F.floor(ms / F.lit(DAY_MS)).cast("int"))


def ms_to_date_key(ms: Column) -> Column:
    """``yyyyMMdd`` number of the UTC date of epoch milliseconds."""
    return F.date_format(ms_to_date(ms), "yyyyMMdd").cast("long")


def date_key_of(day: _dt.date) -> int:
    return day.year * 10000 + day.month * 100 + day.day


def ms_to_timestamp(ms: Column) -> Column:
    return F.timestamp_millis(ms)


def timestamp_lit(ms: int) -> Column:
    """A timestamp literal at epoch milliseconds ``ms``."""
    return F.timestamp_millis(F.lit(ms).cast("long"))


def timestamp_to_ms(ts: Column) -> Column:
    return F.unix_millis(ts)
