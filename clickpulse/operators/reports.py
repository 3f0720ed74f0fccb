"""The brand report and the per-brand analyses built on the same event log.

Each report is one scan and one keyed aggregation: the three event types are
counted side by side with conditional counts instead of three filtered
queries joined afterwards. Partial aggregation before the shuffle keeps a
brand holding a third of all rows from becoming one heavy task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickpulse.functions.times import parse_event_time, utc_date
from clickpulse.functions.values import cell_count
from clickpulse.operators.ordering import top_n_per_group, with_positions
from clickpulse.schema import CART, METRIC_OF_TYPE, PURCHASE, REPORT_FAMILY, REPORT_METRICS, REPORT_TYPES, VIEW
from clickpulse.sources.cells import latest_cells


def _count_type(event_type: str) -> Column:
    return F.count(F.when(F.col("event_type") == event_type, 1))


def ranking_order(count_name: str) -> list[Column]:
    """Largest count first, ties by brand in code-point order, the null brand first."""
    return [F.col(count_name).desc(), F.col("brand").asc_nulls_first()]


def count_per_brand(events: DataFrame, event_type: str, count_name: str) -> DataFrame:
    """Rows of one event type per brand; the null brand is a group of its own."""
    return events.where(F.col("event_type") == event_type).groupBy("brand").agg(F.count(F.lit(1)).alias(count_name))


def brand_ranking(events: DataFrame, event_type: str, count_name: str | None = None) -> DataFrame:
    """``position, brand, <count>`` for one event type, largest first."""
    count_name = count_name or METRIC_OF_TYPE[event_type]
    counts = count_per_brand(events, event_type, count_name)
    return with_positions(counts, ranking_order(count_name)).select("position", "brand", count_name)


def type_counts_per_brand(events: DataFrame) -> DataFrame:
    """``brand, metric, count`` for the three report types, one scan."""
    counted = events.where(F.col("event_type").isin(*REPORT_TYPES)).groupBy("event_type", "brand").agg(
        F.count(F.lit(1)).alias("count")
    )
    metric = F.create_map(*[x for t in REPORT_TYPES for x in (F.lit(t), F.lit(METRIC_OF_TYPE[t]))])
    return counted.select(metric[F.col("event_type")].alias("metric"), "brand", "count")


def ranking_previews(events: DataFrame, rows: int = 20) -> DataFrame:
    """``metric, position, brand, count``: the first ``rows`` of each of the three
    rankings, from one scan of the log."""
    best = top_n_per_group(type_counts_per_brand(events), rows, ["metric"], ranking_order("count"), "position")
    return best.select("metric", "position", "brand", "count")


def print_ranking_previews(events: DataFrame, previews: DataFrame, rows: int = 20) -> None:
    """Print the event schema and the first ``rows`` of each ranking to standard output."""
    events.printSchema()
    for metric in REPORT_METRICS:
        previews.where(F.col("metric") == metric).orderBy("position").select(
            "position", "brand", F.col("count").alias(metric)
        ).show(rows, truncate=False)


def merge_brand_report(events: DataFrame) -> DataFrame:
    """``brand, view_count, cart_count, purchase_count`` with null for a type a brand
    lacks: the three rankings joined on brand, computed in one scan. The null
    brand is left out, since a stored report row needs a key."""
    rows = events.where(F.col("event_type").isin(*REPORT_TYPES) & F.col("brand").isNotNull())
    return rows.groupBy("brand").agg(
        *[F.nullif(_count_type(t), F.lit(0)).alias(METRIC_OF_TYPE[t]) for t in REPORT_TYPES]
    )


def brand_funnel_rates(events: DataFrame) -> DataFrame:
    """Views, carts and purchases per brand with view-to-cart and cart-to-purchase rates."""
    rows = events.where(F.col("event_type").isin(*REPORT_TYPES) & F.col("brand").isNotNull())
    counts = rows.groupBy("brand").agg(
        _count_type(VIEW).alias("views"), _count_type(CART).alias("carts"), _count_type(PURCHASE).alias("purchases")
    )
    return counts.select(
        "brand",
        "views",
        "carts",
        "purchases",
        (F.col("carts") / F.nullif(F.col("views"), F.lit(0))).alias("cart_rate"),
        (F.col("purchases") / F.nullif(F.col("carts"), F.lit(0))).alias("purchase_rate"),
    )


def brand_daily_report(events: DataFrame) -> DataFrame:
    """The brand report per UTC day: ``day, brand, views, carts, purchases``."""
    ts = parse_event_time("event_time")
    rows = events.where(F.col("brand").isNotNull() & F.col("event_type").isin(*REPORT_TYPES) & ts.isNotNull())
    return rows.groupBy(utc_date(ts).alias("day"), "brand").agg(
        _count_type(VIEW).alias("views"), _count_type(CART).alias("carts"), _count_type(PURCHASE).alias("purchases")
    )


def revenue_per_brand(events: DataFrame) -> DataFrame:
    """Purchases per brand, how many carry a price, and the sum of those prices."""
    rows = events.where((F.col("event_type") == PURCHASE) & F.col("brand").isNotNull())
    return rows.groupBy("brand").agg(
        F.count(F.lit(1)).alias("purchases"), F.count("price").alias("priced"), F.sum("price").alias("revenue")
    )


def distinct_users_per_brand(events: DataFrame) -> DataFrame:
    """Exact distinct users per brand, overall and per report type.

    Deduplicating ``(brand, event_type, user)`` first (map-side, then one
    shuffle) leaves one row per pair, so the per-brand count afterwards is a
    plain sum and no task ever holds a brand's set of users.
    """
    rows = events.where(F.col("brand").isNotNull() & F.col("user_id").isNotNull())
    pairs = rows.groupBy("brand", "user_id").agg(
        *[F.max(F.col("event_type") == t).alias(f"is_{t}") for t in REPORT_TYPES]
    )
    return pairs.groupBy("brand").agg(
        F.count(F.lit(1)).alias("users"),
        F.count(F.when(F.col("is_view"), 1)).alias("viewers"),
        F.count(F.when(F.col("is_cart"), 1)).alias("carters"),
        F.count(F.when(F.col("is_purchase"), 1)).alias("buyers"),
    )


def approx_distinct_users_per_brand(events: DataFrame, log2_entries: int = 14) -> DataFrame:
    """Distinct users per brand from a theta sketch, in one scan.

    The sketch is exact for brands with fewer users than it has entries; beyond, its
    relative standard error is about one over the root of the entries (0.8%).
    """
    rows = events.where(F.col("brand").isNotNull() & F.col("user_id").isNotNull())
    sketch = F.theta_sketch_agg("user_id", log2_entries)
    return rows.groupBy("brand").agg(F.theta_sketch_estimate(sketch).cast("double").alias("users_estimate"))


def cart_abandonment_by_brand(events: DataFrame) -> DataFrame:
    """Per brand: sessions that carted it, those without a purchase of it, and the rate."""
    rows = events.where(
        F.col("brand").isNotNull() & F.col("user_session").isNotNull() & F.col("event_type").isin(CART, PURCHASE)
    )
    sessions = rows.groupBy("brand", "user_session").agg(
        F.max(F.col("event_type") == CART).alias("carted"), F.max(F.col("event_type") == PURCHASE).alias("bought")
    )
    out = sessions.where("carted").groupBy("brand").agg(
        F.count(F.lit(1)).alias("carted"), F.count(F.when(~F.col("bought"), 1)).alias("abandoned")
    )
    return out.withColumn("abandon_rate", F.col("abandoned") / F.col("carted"))


def audit_report(cells: DataFrame, events: DataFrame) -> DataFrame:
    """Compares the stored brand report with the event log.

    Returns ``brand, metric, stored, actual, status`` for every stored cell and every actual count:
    ``missing`` without a cell, ``unreadable`` if its value is no count, else ``equal`` or ``different``.
    """
    report = cells.where((F.col("family") == REPORT_FAMILY) & F.col("qualifier").isin(*REPORT_METRICS))
    stored = latest_cells(report).select(
        F.col("row_key").alias("brand"), F.col("qualifier").alias("metric"), cell_count("value").alias("stored"), F.lit(True).alias("has_cell")
    )
    metric = F.element_at(F.create_map(*(F.lit(x) for pair in METRIC_OF_TYPE.items() for x in pair)), F.col("event_type"))
    rows = events.where(F.col("event_type").isin(*REPORT_TYPES) & F.col("brand").isNotNull())
    actual = rows.groupBy("brand", metric.alias("metric")).agg(F.count(F.lit(1)).alias("actual"))
    both = stored.join(actual, ["brand", "metric"], "full").na.fill(0, ["actual"])
    status = (
        F.when(F.col("has_cell").isNull(), "missing")
        .when(F.col("stored").isNull(), "unreadable")
        .when(F.col("stored") == F.col("actual"), "equal")
        .otherwise("different")
    )
    return both.select("brand", "metric", "stored", "actual", status.alias("status"))
