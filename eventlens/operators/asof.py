"""As-of join: the latest earlier row of another table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventlens.tables import DAY_MS


def url_host(url: Column) -> Column:
    """Lower-case host of a URL: the text after ``://`` up to the path, query or fragment; empty without one."""
    return F.lower(F.regexp_extract(url, "://([^/?#]*)", 1))


def latest_before(rows: DataFrame, earlier: DataFrame, key: str, time_col: str, value: str, bucket_ms: int = DAY_MS) -> DataFrame:
    """``rows`` with column ``value``: that of the latest row of ``earlier`` with the same key at the same time or before.

    Of several values at one time the smallest counts; null if there is no earlier
    row. Both tables need ``key`` and ``time_col`` (milliseconds). Rows are
    worked off per key and time bucket, and only each bucket's last value is carried
    on to later ones, so a key with very many rows is spread over many tasks.
    """
    t, held = F.col(time_col), [c for c in rows.columns if c != value]
    bucket = F.floor(t / F.lit(bucket_ms)).alias("_bucket")
    marks = earlier.groupBy(key, time_col).agg(F.min(value).alias("_value")).select(key, time_col, bucket, F.struct(t.alias("t"), F.col("_value").alias("v")).alias("_mark"))
    both = rows.select(*held, bucket, F.lit(True).alias("_asks")).unionByName(marks, allowMissingColumns=True)
    upto = Window.partitionBy(key, "_bucket").orderBy(time_col).rangeBetween(Window.unboundedPreceding, 0)
    inside = both.withColumn("_last", F.max("_mark").over(upto)).where("_asks")
    # A bucket without marks still needs a row here, or its questions would find nothing to carry on from.
    buckets = rows.select(key, bucket).distinct().unionByName(marks.select(key, "_bucket", "_mark"), allowMissingColumns=True)
    past = Window.partitionBy(key).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    carried = buckets.groupBy(key, "_bucket").agg(F.max("_mark").alias("_mark")).select(key, "_bucket", F.max("_mark").over(past).alias("_carried"))
    return inside.join(carried, [key, "_bucket"], "left").select(*held, F.coalesce("_last", "_carried")["v"].alias(value))
