"""Metrics, charts and breakdowns.

A metric is an aggregate with its own optional filter; all metrics of a chart
are computed in one scan and one ``groupBy`` by folding each filter into its
aggregate (``f(when(filter, column))``). Time grains truncate epoch
milliseconds arithmetically in UTC; weeks start on Monday.
"""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventlens.functions import predicates as P
from eventlens.tables import DAY_MS, date_key_of, ms_to_date

FUNCTIONS = ("COUNT", "SUM", "AVG", "MIN", "MAX", "UNIQUE_COUNT", "FIRST", "COLLECT_LIST")
GRAINS = ("SECOND", "MINUTE", "HOUR", "DAY", "WEEK", "MONTH")
_UNIT_MS = {"SECOND": 1000, "MINUTE": 60_000, "HOUR": 3_600_000}
_COUNTING = ("COUNT", "UNIQUE_COUNT")


@dataclass(frozen=True)
class Metric:
    """``function`` of ``column`` over the rows where ``filter`` holds.

    ``column`` None or ``*`` counts rows for COUNT; for UNIQUE_COUNT ``*``
    means the table's actor column. FIRST takes the value at the smallest
    ``order`` column.
    """

    label: str
    function: str = "COUNT"
    column: str | None = None
    filter: object = None
    order: str | None = None

    def __post_init__(self) -> None:
        if self.function.upper() not in FUNCTIONS:
            raise ValueError(f"unknown aggregate function {self.function!r}")

    def to_column(self, actor: str | None = None) -> Column:
        fn = self.function.upper()
        cond = P.to_column(self.filter)
        col = self.column
        if col in (None, "*"):
            if fn == "UNIQUE_COUNT":
                if actor is None:
                    raise ValueError(f"metric {self.label}: UNIQUE_COUNT of * needs an actor column")
                col = actor
            elif fn != "COUNT":
                raise ValueError(f"metric {self.label}: {fn} needs a column")

        def masked(c: Column) -> Column:
            return c if cond is None else F.when(cond, c)

        if fn == "COUNT":
            if col in (None, "*"):
                agg = F.count(masked(F.lit(1))) if cond is not None else F.count(F.lit(1))
            else:
                agg = F.count(masked(F.col(col)))
        elif fn == "UNIQUE_COUNT":
            agg = F.count_distinct(masked(F.col(col)))
        elif fn == "SUM":
            agg = F.sum(masked(F.col(col)))
        elif fn == "AVG":
            agg = F.avg(masked(F.col(col)))
        elif fn == "MIN":
            agg = F.min(masked(F.col(col)))
        elif fn == "MAX":
            agg = F.max(masked(F.col(col)))
        elif fn == "FIRST":
            if not self.order:
                raise ValueError(f"metric {self.label}: FIRST needs an order column")
            # Smallest order first, then non-null values, then the smallest value.
            key = F.struct(
                F.col(self.order).alias("o"), F.col(col).isNull().alias("n"), F.col(col).alias("v")
            )
            agg = F.min(masked(key))["v"]
        else:
            agg = F.sort_array(F.collect_list(masked(F.col(col))))
        return agg.alias(self.label)

    @property
    def counts(self) -> bool:
        return self.function.upper() in _COUNTING


def period_start(ms: Column, grain: str) -> Column:
    """Start of the UTC period holding epoch milliseconds ``ms``.

    DAY, WEEK and MONTH give a date; finer grains give a timestamp.
    """
    g = grain.upper()
    if g not in GRAINS:
        raise ValueError(f"unknown time grain {grain!r}")
    if g == "DAY":
        return ms_to_date(ms)
    if g == "WEEK":
        day = F.floor(ms / F.lit(DAY_MS)).cast("int")
        monday = day - F.pmod(day + F.lit(3), F.lit(7))  # 1970-01-01 was a Thursday
        return F.date_from_unix_date(monday)
    if g == "MONTH":
        return F.trunc(ms_to_date(ms), "month")
    unit = _UNIT_MS[g]
    return F.timestamp_millis(F.floor(ms / F.lit(unit)).cast("long") * F.lit(unit))


def _period_of_date(day: _dt.date, grain: str) -> _dt.date:
    g = grain.upper()
    if g == "WEEK":
        return day - _dt.timedelta(days=day.weekday())
    if g == "MONTH":
        return day.replace(day=1)
    return day


def day_range_filter(time_col: str, first: _dt.date, last: _dt.date, date_col: str | None) -> Column:
    """Rows whose UTC day is in [first, last], with partition bounds when known."""
    epoch = _dt.date(1970, 1, 1)
    lo = (first - epoch).days * DAY_MS
    hi = ((last - epoch).days + 1) * DAY_MS
    cond = (F.col(time_col) >= F.lit(lo)) & (F.col(time_col) < F.lit(hi))
    if date_col:
        cond = cond & F.col(date_col).between(date_key_of(first), date_key_of(last))
    return cond


def _frame(spark, first: _dt.date, last: _dt.date, grain: str, name: str) -> DataFrame:
    """One row per period from the period of ``first`` to that of ``last``."""
    if grain.upper() in _UNIT_MS:
        unit, epoch = _UNIT_MS[grain.upper()], _dt.date(1970, 1, 1)
        begin, end = (first - epoch).days * DAY_MS, ((last - epoch).days + 1) * DAY_MS
        return spark.range(begin, end, unit).select(F.timestamp_millis("id").alias(name))
    step = {"DAY": "1 day", "WEEK": "7 days", "MONTH": "1 month"}[grain.upper()]
    lo = _period_of_date(first, grain)
    hi = _period_of_date(last, grain)
    return spark.range(1).select(
        F.explode(
            F.sequence(F.lit(lo), F.lit(hi), F.expr(f"interval {step}"))
        ).alias(name)
    )


def chart(
    events: DataFrame,
    metrics: list[Metric],
    first: _dt.date,
    last: _dt.date,
    *,
    time_col: str = "eventTime",
    date_col: str | None = None,
    grain: str = "DAY",
    dimensions: list[str] | None = None,
    dimension_limit: int = 0,
    actor: str | None = None,
    period_name: str = "day",
    extra_filter=None,
) -> DataFrame:
    """Metric chart over a closed range of days.

    Without dimensions every period of the range gives a row, counts of empty
    periods are 0 and other metrics null. With dimensions only groups with
    rows appear, and ``dimension_limit`` keeps the top groups of each period
    by the first metric (ties by dimension values ascending, nulls last).
    """
    if first > last:
        raise ValueError("chart range must not be empty")
    if not metrics:
        raise ValueError("a chart needs at least one metric")
    dims = list(dimensions or [])
    rows = events.where(day_range_filter(time_col, first, last, date_col))
    extra = P.to_column(extra_filter)
    if extra is not None:
        rows = rows.where(extra)
    period = period_start(F.col(time_col), grain).alias(period_name)
    agg = rows.groupBy(period, *dims).agg(*[m.to_column(actor) for m in metrics])
    labels = [m.label for m in metrics]
    if not dims:
        frame = _frame(events.sparkSession, first, last, grain, period_name)
        out = frame.join(agg, period_name, "left")
        cols = [
            F.coalesce(F.col(m.label), F.lit(0)).cast("long").alias(m.label) if m.counts else F.col(m.label)
            for m in metrics
        ]
        return out.select(period_name, *cols)
    if dimension_limit > 0:
        order = [F.col(labels[0]).desc()] + [F.col(d).asc_nulls_last() for d in dims]
        w = Window.partitionBy(period_name).orderBy(*order)
        agg = agg.withColumn("_rank", F.row_number().over(w)).where(
            F.col("_rank") <= dimension_limit
        ).drop("_rank")
    return agg.select(period_name, *dims, *labels)


def weekly_retention(events: DataFrame, actor: str, first: _dt.date, last: _dt.date, *, time_col: str = "eventTime") -> DataFrame:
    """How many actors first seen in each week come back in every later week of a closed range of days.

    A row per week with new actors and each week from it to the last of the
    range: ``cohort_week, weeks_after, devices, active, rate``. Rows without an
    actor are ignored; repeated rows change nothing.
    """
    seen = events.where(day_range_filter(time_col, first, last, None) & F.col(actor).isNotNull())
    # an actor's set has at most one entry a week of the range
    actors = seen.groupBy(actor).agg(F.collect_set(period_start(F.col(time_col), "WEEK")).alias("weeks"))
    visits = actors.select(F.array_min("weeks").alias("cohort_week"), F.explode("weeks").alias("week"))
    active = visits.groupBy("cohort_week", "week").agg(F.count("*").alias("active"))
    cohorts = active.where("week = cohort_week").select("cohort_week", F.col("active").alias("devices"))
    weeks = F.sequence("cohort_week", F.lit(_period_of_date(last, "WEEK")), F.expr("interval 7 days"))
    grid = cohorts.select("cohort_week", "devices", F.posexplode(weeks).alias("weeks_after", "week"))
    back = F.coalesce("active", F.lit(0).cast("long"))
    return grid.join(active, ["cohort_week", "week"], "left").select(
        "cohort_week", "weeks_after", "devices", back.alias("active"), (back / F.col("devices")).alias("rate")
    )


def on_days(
    events: DataFrame,
    metrics: list[Metric],
    days: list[_dt.date],
    *,
    time_col: str = "eventTime",
    date_col: str | None = None,
    actor: str | None = None,
    extra_filter=None,
) -> DataFrame:
    """Metrics on a given list of days, one row per listed day."""
    epoch = _dt.date(1970, 1, 1)
    numbers = sorted({(d - epoch).days for d in days})
    day_no = F.floor(F.col(time_col) / F.lit(DAY_MS)).cast("int")
    rows = events.where(day_no.isin(numbers))
    if date_col:
        rows = rows.where(F.col(date_col).isin([date_key_of(d) for d in days]))
    extra = P.to_column(extra_filter)
    if extra is not None:
        rows = rows.where(extra)
    agg = rows.groupBy(ms_to_date(F.col(time_col)).alias("day")).agg(
        *[m.to_column(actor) for m in metrics]
    )
    spark = events.sparkSession
    frame = spark.createDataFrame([(d,) for d in sorted(set(days))], "day date")
    out = frame.join(agg, "day", "left")
    return out.select(
        "day",
        *[
            F.coalesce(F.col(m.label), F.lit(0)).cast("long").alias(m.label) if m.counts else F.col(m.label)
            for m in metrics
        ],
    )


def segment_counts(
    events: DataFrame, segments: list[tuple[str, str]], actor: str
) -> DataFrame:
    """Rows and distinct actors per named segment; a row counts in each it matches.

    Every segment appears, with zeros when it matches nothing.
    """
    labels = F.array(*[F.when(F.expr(pred), F.lit(name)) for name, pred in segments])
    tagged = events.select(F.col(actor), F.explode(F.array_compact(labels)).alias("segment"))
    agg = tagged.groupBy("segment").agg(
        F.count(F.lit(1)).alias("events"), F.count_distinct(actor).alias("visitors")
    )
    frame = events.sparkSession.createDataFrame([(n,) for n, _ in segments], "segment string")
    return frame.join(agg, "segment", "left").select(
        "segment",
        F.coalesce("events", F.lit(0)).cast("long").alias("events"),
        F.coalesce("visitors", F.lit(0)).cast("long").alias("visitors"),
    )


def rollup_counts(events: DataFrame, keys: list[str], measure: str = "events") -> DataFrame:
    """Row counts over ROLLUP(keys) with a ``level`` column marking subtotals.

    ``level`` is the number of rolled-up keys, so a real null key value at
    level 0 stays apart from a subtotal row.
    """
    level = sum((F.grouping(k) for k in keys[1:]), F.grouping(keys[0]))
    return events.rollup(*keys).agg(
        level.cast("int").alias("level"), F.count(F.lit(1)).alias(measure)
    ).select("level", *keys, measure)


def stacked_breakdowns(events: DataFrame, columns: list[str], measure: str = "events") -> DataFrame:
    """Counts per value of each column, stacked as (dimension, value, count).

    One scan: each row is exploded into one (dimension, value) pair per
    column, then a single aggregate runs over the pairs.
    """
    if not columns:
        raise ValueError("at least one branch is required")
    pairs = F.array(
        *[F.struct(F.lit(c).alias("dimension"), F.col(c).cast("string").alias("value")) for c in columns]
    )
    return (
        events.select(F.inline(pairs))
        .groupBy("dimension", "value")
        .agg(F.count(F.lit(1)).alias(measure))
    )


def top_per_group(
    df: DataFrame, group: list[str], order: list[Column], k: int, rank_name: str = "rank"
) -> DataFrame:
    """First ``k`` rows of each group in ``order``, with a 1-based rank.

    Spark plans this as a window-group limit, so each task keeps only k rows
    per group before the final ranking.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank_name, F.row_number().over(w)).where(F.col(rank_name) <= k)
