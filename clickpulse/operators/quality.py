"""Data-quality checks, exact deduplication and the brand/category/type cube."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickpulse.functions.text import is_blank, top_level_category
from clickpulse.functions.times import parse_event_time
from clickpulse.schema import EVENT_FIELDS, REPORT_TYPES

# Rows that one task keeps in memory to find repeats among them.
ROWS_PER_TASK = 1 << 18


def quality_checks() -> list[tuple[str, F.Column]]:
    """(check name, condition a failing row meets), in report order."""
    t = F.col("event_time")
    return [
        ("rows", F.lit(True)),
        ("null_event_time", t.isNull()),
        ("bad_event_time", t.isNotNull() & parse_event_time(t).isNull()),
        ("unknown_event_type", F.col("event_type").isNull() | ~F.col("event_type").isin(*REPORT_TYPES)),
        ("null_product_id", F.col("product_id").isNull()),
        ("null_category_id", F.col("category_id").isNull()),
        ("null_brand", F.col("brand").isNull()),
        ("null_user_id", F.col("user_id").isNull()),
        ("null_user_session", F.col("user_session").isNull()),
        ("blank_category", is_blank("category_code")),
        ("bad_price", F.col("price").isNull() | F.isnan("price") | (F.col("price") < 0)),
    ]


def count_occurrences(events: DataFrame) -> DataFrame:
    """Distinct rows over all nine columns (nulls equal) with how often each occurs.

    Hardly any row repeats, so counting before the shuffle would only fill the memory of
    tasks that read large files. Rows are dealt out first; ``price`` takes no part in that,
    since equal prices can differ in their bits. The number of tasks follows the number of
    rows, so that the memory of a task stays the same however long the log is.
    """
    tasks = max(events.sparkSession.sparkContext.defaultParallelism, -(-events.count() // ROWS_PER_TASK))
    dealt = events.repartition(tasks, *(name for name in EVENT_FIELDS if name != "price"))
    return dealt.groupBy(*EVENT_FIELDS).agg(F.count(F.lit(1)).alias("occurrences"))


def event_quality_report(events: DataFrame) -> DataFrame:
    """``check, failing_rows``: rows failing each basic check, zero counts included.

    The row checks are one global aggregation (partial per partition, so no
    shuffle of rows); ``repeated_rows`` needs the distinct rows and is one
    keyed aggregation. The two are stacked, not joined.
    """
    checks = quality_checks()
    totals = events.agg(*[F.count(F.when(cond, 1)).alias(name) for name, cond in checks])
    stack = ", ".join(f"'{name}', `{name}`" for name, _ in checks)
    rows = totals.select(F.expr(f"stack({len(checks)}, {stack}) as (check, failing_rows)"))
    repeats = count_occurrences(events).agg(
        F.lit("repeated_rows").alias("check"),
        F.coalesce(F.sum(F.col("occurrences") - 1), F.lit(0)).cast("bigint").alias("failing_rows"),
    )
    return rows.unionByName(repeats)


def brand_category_cube(events: DataFrame) -> DataFrame:
    """Event counts for every subset of {brand, category, event_type}, subtotals included.

    Rows are first counted per full combination; the cube then expands only
    those combinations into their eight groupings and sums the counts.
    """
    base = events.groupBy(
        "brand", top_level_category("category_code").alias("category"), "event_type"
    ).agg(F.count(F.lit(1)).alias("n"))
    cube = base.cube("brand", "category", "event_type").agg(
        F.sum("n").alias("events"),
        F.grouping("brand").alias("gb"),
        F.grouping("category").alias("gc"),
        F.grouping("event_type").alias("gt"),
    )
    return cube.select(
        "brand",
        "category",
        "event_type",
        (F.col("gb") == 1).alias("all_brands"),
        (F.col("gc") == 1).alias("all_categories"),
        (F.col("gt") == 1).alias("all_types"),
        F.col("events").cast("bigint").alias("events"),
    )
