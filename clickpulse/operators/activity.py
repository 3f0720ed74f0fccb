"""Activity over time, users, sessions and products."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickpulse.functions.json import counts_json_agg
from clickpulse.functions.times import floor_to_seconds, parse_event_time, utc_date
from clickpulse.operators.ordering import top_n
from clickpulse.schema import CART, PURCHASE, VIEW

HOUR = 3600


def event_type_counts(events: DataFrame) -> DataFrame:
    """Rows per event type, every type seen (null included), compared exactly."""
    return events.groupBy("event_type").agg(F.count(F.lit(1)).alias("event_count"))


def _timed(events: DataFrame) -> DataFrame:
    return events.withColumn("event_ts", parse_event_time("event_time")).where(F.col("event_ts").isNotNull())


def hourly_event_type_counts(events: DataFrame) -> DataFrame:
    """``hour_start, event_type, event_count`` over events with a readable time."""
    rows = _timed(events).where(F.col("event_type").isNotNull())
    return rows.groupBy(floor_to_seconds("event_ts", HOUR).alias("hour_start"), "event_type").agg(
        F.count(F.lit(1)).alias("event_count")
    )


def hourly_counts_json(events: DataFrame) -> DataFrame:
    """``hour_start, value``: each hour's counts by type as one counts-topic JSON object.

    Counting happens per (hour, type) first, so the object is folded from one
    row per type present, never from the hour's events.
    """
    counts = hourly_event_type_counts(events)
    return counts.groupBy("hour_start").agg(counts_json_agg("event_type", "event_count").alias("value"))


def daily_active_users(events: DataFrame) -> DataFrame:
    """Per UTC day: distinct users, distinct sessions and events."""
    rows = _timed(events)
    return rows.groupBy(utc_date("event_ts").alias("day")).agg(
        F.count_distinct("user_id").alias("users"),
        F.count_distinct("user_session").alias("sessions"),
        F.count(F.lit(1)).alias("events"),
    )


def session_summary(events: DataFrame) -> DataFrame:
    """One row per session: user, first and last event time, events by type, purchased."""
    ts = parse_event_time("event_time")
    rows = events.where(F.col("user_session").isNotNull())
    out = rows.groupBy("user_session").agg(
        F.min("user_id").alias("user_id"),
        F.min(ts).alias("first_ts"),
        F.max(ts).alias("last_ts"),
        F.count(F.lit(1)).alias("events"),
        *[F.count(F.when(F.col("event_type") == t, 1)).alias(n) for t, n in ((VIEW, "views"), (CART, "carts"), (PURCHASE, "purchases"))],
    )
    return out.withColumn("purchased", F.col("purchases") > 0)


def most_active_users(events: DataFrame, n: int = 10) -> DataFrame:
    """``position, user_id, events, sessions`` for the ``n`` users with most events.

    Counting per (user, session) first keeps the distinct-session count a
    plain count afterwards, even for a crawler user seen throughout the log.
    """
    per_session = events.where(F.col("user_id").isNotNull()).groupBy("user_id", "user_session").agg(
        F.count(F.lit(1)).alias("n")
    )
    per_user = per_session.groupBy("user_id").agg(
        F.sum("n").alias("events"), F.count("user_session").alias("sessions")
    )
    return top_n(per_user, n, [F.col("events").desc(), F.col("user_id").asc()]).select(
        "position", "user_id", "events", "sessions"
    )


def product_view_topk(events: DataFrame, n: int = 20) -> DataFrame:
    """``position, product_id, views`` for the ``n`` most viewed products."""
    views = events.where((F.col("event_type") == VIEW) & F.col("product_id").isNotNull())
    counts = views.groupBy("product_id").agg(F.count(F.lit(1)).alias("views"))
    return top_n(counts, n, [F.col("views").desc(), F.col("product_id").asc()]).select(
        "position", "product_id", "views"
    )


def retention_cohorts(events: DataFrame) -> DataFrame:
    """Users by the month of their first event, and how many of them come back in later months.

    Returns ``cohort_month, months_later, active_users, cohort_users, retention`` for UTC
    months. Each user is reduced to the set of their active months, so one shuffle over
    the users is enough.
    """
    day = utc_date("event_ts")
    months = _timed(events.where(F.col("user_id").isNotNull())).select("user_id", (F.year(day) * 12 + F.month(day) - 1).alias("month"))
    users = months.groupBy("user_id").agg(F.collect_set("month").alias("months"))
    active = users.select(F.array_min("months").alias("first"), F.explode("months").alias("month"))
    counts = active.groupBy("first", (F.col("month") - F.col("first")).alias("months_later")).agg(F.count(F.lit(1)).alias("active_users"))
    # One row per pair of months from here on; everyone is active in their first month.
    everyone = F.max("active_users").over(Window.partitionBy("first"))
    return counts.select(
        F.make_date(F.floor(F.col("first") / 12).cast("int"), F.col("first") % 12 + 1, F.lit(1)).alias("cohort_month"),
        "months_later",
        "active_users",
        everyone.alias("cohort_users"),
        (F.col("active_users") / everyone).alias("retention"),
    )
