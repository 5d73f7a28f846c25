"""Distinct visitors over any range of days, from one stored summary per site and day."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventlens.sources.versions import VersionedTable
from eventlens.tables import ms_to_date

#: Precision of a summary: 2**14 registers, about 1% error.
PRECISION = 14


class VisitorReach:
    """Mergeable distinct-count sketches of visitors, kept under ``path`` by UTC day."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.summaries = VersionedTable(spark, path, "siteId string, sketch binary, day date", "day")

    def add(self, events: DataFrame) -> None:
        """Summarise the days of ``events`` (all events of these days); other days are neither read nor changed."""
        days = events.groupBy("siteId", ms_to_date(F.col("eventTime")).alias("day"))
        self.summaries.replace(days.agg(F.hll_sketch_agg("deviceId", PRECISION).alias("sketch")))

    def ranges(self, first: dt.date, last: dt.date) -> DataFrame:
        """``(siteId, first_day, last_day, visitors)`` for every range of days from ``first`` to ``last``, empty ones included."""
        known = self.summaries.read().where(F.col("day").between(first, last))
        days = F.explode(F.sequence(F.lit(first), F.lit(last)))
        frame = known.select("siteId").distinct().select("siteId", days.alias("first_day")).select("siteId", "first_day", days.alias("day")).where("day >= first_day")
        site = known.select(F.col("siteId").alias("site"), F.col("day").alias("on"), "sketch")
        rows = frame.join(site, F.col("siteId").eqNullSafe(F.col("site")) & (F.col("day") == F.col("on")), "left")
        upto = Window.partitionBy("siteId", "first_day").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
        merged = F.hll_sketch_estimate(F.hll_union_agg("sketch").over(upto))
        return rows.select("siteId", "first_day", F.col("day").alias("last_day"), F.coalesce(merged, F.lit(0)).alias("visitors"))
