"""Feature tables derived from the clickstream: per user, per session, per order."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlens.functions import scalars as X
from eventlens.tables import DAY_MS, ms_to_date, utc_ms

FEATURE_START_MS = utc_ms(2026, 3, 1)
LABEL_START_MS = utc_ms(2026, 3, 25)
LABEL_END_MS = utc_ms(2026, 4, 1)
USER_FEATURES = [
    "events", "active_days", "sessions", "pageviews", "searches",
    "add_carts", "orders", "spend", "recency_days",
]


def user_features(
    events: DataFrame,
    feature_start_ms: int = FEATURE_START_MS,
    label_start_ms: int = LABEL_START_MS,
    label_end_ms: int = LABEL_END_MS,
) -> DataFrame:
    """One row per user with activity in the feature period, plus next-period labels.

    Features count feature-period rows (repeats included); ``label`` is 1 when
    the user paid in the label period. Also returns ``next_spend`` (order
    amounts in the label period) and ``next_orders`` for regression targets.
    """
    t = F.col("eventTime")
    name = F.col("eventName")
    feat = (t >= F.lit(feature_start_ms)) & (t < F.lit(label_start_ms))
    lab = (t >= F.lit(label_start_ms)) & (t < F.lit(label_end_ms))
    amount = X.body_amount(F.col("eventBody"))
    rows = events.where(F.col("userId").isNotNull() & (t >= F.lit(feature_start_ms)) & (t < F.lit(label_end_ms)))
    agg = rows.groupBy("userId").agg(
        F.count(F.when(feat, F.lit(1))).alias("events"),
        F.count_distinct(F.when(feat, ms_to_date(t))).alias("active_days"),
        F.count_distinct(F.when(feat, F.col("sessionId"))).alias("sessions"),
        F.count(F.when(feat & (name == "pageview"), F.lit(1))).alias("pageviews"),
        F.count(F.when(feat & (name == "search"), F.lit(1))).alias("searches"),
        F.count(F.when(feat & (name == "addCart"), F.lit(1))).alias("add_carts"),
        F.count(F.when(feat & (name == "order"), F.lit(1))).alias("orders"),
        F.coalesce(F.sum(F.when(feat & (name == "order"), amount)), F.lit(0.0)).alias("spend"),
        F.max(F.when(feat, t)).alias("_last"),
        F.max(F.when(lab & (name == "pay"), F.lit(1))).alias("_paid"),
        F.coalesce(F.sum(F.when(lab & (name == "order"), amount)), F.lit(0.0)).alias("next_spend"),
        F.count(F.when(lab & (name == "order"), F.lit(1))).alias("next_orders"),
    )
    return agg.where(F.col("events") > 0).select(
        "userId", "events", "active_days", "sessions", "pageviews", "searches", "add_carts", "orders",
        F.col("spend").cast("double").alias("spend"),
        ((F.lit(label_start_ms) - F.col("_last")) / F.lit(float(DAY_MS))).alias("recency_days"),
        F.coalesce(F.col("_paid"), F.lit(0)).cast("int").alias("label"),
        F.col("next_spend").cast("double").alias("next_spend"),
        "next_orders",
    )


def session_features(events: DataFrame) -> DataFrame:
    """Per tracker session: n_events, n_pageviews, duration_ms."""
    return events.groupBy("sessionId").agg(
        F.count(F.lit(1)).alias("n_events"),
        F.count(F.when(F.col("eventName") == "pageview", F.lit(1))).alias("n_pageviews"),
        (F.max("eventTime") - F.min("eventTime")).alias("duration_ms"),
    )


def order_amounts(events: DataFrame) -> DataFrame:
    """Numeric amounts of order events, one row per order row."""
    return events.where(F.col("eventName") == "order").select(
        X.body_amount(F.col("eventBody")).alias("amount")
    ).where(F.col("amount").isNotNull())


def activity_score(features: DataFrame) -> DataFrame:
    """A fixed, model-free purchase score: orders + add_carts / 10."""
    return features.withColumn("score", F.col("orders").cast("double") + F.col("add_carts") / F.lit(10.0))
