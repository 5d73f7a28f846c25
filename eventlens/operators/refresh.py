"""A daily report per site that is brought up to date from newly arrived events."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.functions.scalars import body_amount
from eventlens.runtime import stored
from eventlens.sources.store import distinct_rows
from eventlens.sources.versions import VersionedTable
from eventlens.tables import EVENT_COLUMNS, EVENT_SCHEMA, ms_to_date

REPORT_SCHEMA = "day date, siteId string, events long, visitors long, sessions long, orders long, revenue double"

NAMES = ["_name_a", "_name_b"]


def site_report(events: DataFrame, crawler: str = "ExampleBot") -> DataFrame:
    """Events, visitors, sessions, orders and revenue of every day and site, without the crawler's events.

    Revenue adds up the numeric amounts of orders, 0 if there is none. A null site is
    a group of its own; null devices and sessions are not counted.
    """
    order = F.col("eventName") == "order"
    people = events.where(F.coalesce(F.col("uaName") != crawler, F.lit(True)))
    people = people.withColumn("_amount", F.when(order, body_amount(F.col("eventBody"))))
    return people.groupBy("day", "siteId").agg(
        F.count("*").alias("events"), F.count_distinct("deviceId").alias("visitors"), F.count_distinct("sessionId").alias("sessions"),
        F.count_if(order).alias("orders"), F.coalesce(F.sum("_amount"), F.lit(0.0)).alias("revenue"),
    )


class SiteReport:
    """An event store partitioned by UTC day and the report of its days, both kept under ``path``."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.store = VersionedTable(spark, f"{path}/events", EVENT_SCHEMA.simpleString()[7:-1] + ",day:date", "day")
        self.report = VersionedTable(spark, f"{path}/report", REPORT_SCHEMA, "day")

    def refresh(self, events: DataFrame) -> list[str]:
        """Add the events that the store doesn't have yet and report their days anew; returns these days.

        Events equal in all fields are one event. Only stored days that the new events
        may touch are read, and nothing is written if all of them are known.
        """
        arrived = stored(events.select(*EVENT_COLUMNS, ms_to_date(F.col("eventTime")).alias("day")), "arrived-events")
        known = _named(self.store.read(_days(arrived))).select(*NAMES)
        new = stored(_named(distinct_rows(arrived)).join(known, NAMES, "left_anti").drop(*NAMES), "new-events")
        days = _days(new)
        if days:
            self.store.append(new, days, gather=False)
            self.report.replace(site_report(self.store.read(days)), days)
        return days


def _named(events: DataFrame) -> DataFrame:
    """``events`` with 128 bits of hashes that stand for all fields, so that stored events needn't be moved to be compared."""
    return events.withColumns({name: F.xxhash64(F.lit(name), *EVENT_COLUMNS) for name in NAMES})


def _days(events: DataFrame) -> list[str]:
    return [r[0] for r in events.select(F.col("day").cast("string")).distinct().collect()]
