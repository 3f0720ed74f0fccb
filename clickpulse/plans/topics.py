"""Jobs over the two topics read in batch: event messages (``event_messages``)
and per-batch counts messages (``count_messages``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickpulse.functions.times import batch_row_key as row_key_of
from clickpulse.operators import filters
from clickpulse.plans.sql_text import decimal_number, event_ts, long_exact
from clickpulse.schema import COUNTS_KEY, EVENT_FIELDS, ID_FIELDS
from clickpulse.session import ensure_rdd_checkpoint_dir
from clickpulse.sources import messages
from clickpulse.sources.tables import read_table


def event_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "event_messages")


def count_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "count_messages")


def message_field_sql(name: str) -> str:
    return f"json_extract_string(CASE WHEN {ACCEPTED_MESSAGE_SQL} THEN value END, '$.{name}')"


IS_OBJECT_SQL = "coalesce(CASE WHEN json_valid(value) THEN json_type(value) = 'OBJECT' END, false)"
ACCEPTED_MESSAGE_SQL = (
    f"coalesce(CASE WHEN {IS_OBJECT_SQL} THEN coalesce(json_type(value, '$.event_type'), 'NULL') <> 'NULL' END, false)"
)


def _typed_message_sql() -> str:
    cols = []
    for name in EVENT_FIELDS:
        text = message_field_sql(name)
        if name in ID_FIELDS:
            cols.append(f"{long_exact(text)} AS {name}")
        elif name == "price":
            cols.append(f"{decimal_number(text)} AS {name}")
        else:
            cols.append(f"{text} AS {name}")
        if name == "event_time":
            cols.append(f"{event_ts(text)} AS event_ts")
    return ", ".join(cols)


PARSE_EVENT_JSON_SQL = f"""
SELECT partition, "offset", {_typed_message_sql()} FROM event_messages WHERE {ACCEPTED_MESSAGE_SQL}
"""


def parse_event_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted event messages as typed events, long ids exact, bad numbers null."""
    return messages.parse_event_messages(event_messages(spark, tables_dir))


REJECT_BAD_MESSAGES_SQL = f"""
SELECT partition, "offset", value,
       CASE WHEN NOT {IS_OBJECT_SQL} THEN 'malformed' ELSE 'no_event_type' END AS reason
FROM event_messages WHERE NOT {ACCEPTED_MESSAGE_SQL}
"""


def reject_bad_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages that cannot be counted, with the reason."""
    return messages.rejected_messages(event_messages(spark, tables_dir))


PROJECT_EVENT_FIELDS_SQL = f"""
SELECT partition, "offset", {message_field_sql('event_type')} AS event_type, {message_field_sql('category_code')} AS category_code
FROM event_messages WHERE {ACCEPTED_MESSAGE_SQL}
"""


def project_event_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Event type and category code of each accepted message, as text."""
    return messages.message_event_fields(
        event_messages(spark, tables_dir), ("event_type", "category_code"), keep=("partition", "offset")
    )


def _count_sql(key: str) -> str:
    return (
        f"CASE WHEN json_type(obj, '$.{key}') IN ('UBIGINT', 'BIGINT') "
        f"THEN TRY_CAST(json_extract(obj, '$.{key}') AS BIGINT) ELSE 0 END"
    )


DECODE_COUNTS_JSON_SQL = f"""
SELECT partition, "offset",
       CASE WHEN is_object THEN {_count_sql('view')} END AS views,
       CASE WHEN is_object THEN {_count_sql('cart')} END AS carts,
       CASE WHEN is_object THEN {_count_sql('purchase')} END AS purchases
FROM (SELECT partition, "offset", {IS_OBJECT_SQL} AS is_object,
             CASE WHEN {IS_OBJECT_SQL} THEN value END AS obj FROM count_messages)
"""


def decode_counts_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Views, carts and purchases of every counts message (nulls when not an object)."""
    decoded = messages.with_decoded_counts(count_messages(spark, tables_dir))
    return decoded.select("partition", "offset", "views", "carts", "purchases")


BATCH_ROW_KEY_SQL = """
SELECT partition, "offset", CAST((epoch_us("timestamp") // 2000000 + 1) * 2000 AS VARCHAR) || ' ms' AS row_key
FROM count_messages
"""


def batch_row_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """History row key of the two-second batch holding each counts message."""
    return count_messages(spark, tables_dir).select("partition", "offset", row_key_of("timestamp").alias("row_key"))


ROUTE_BY_MESSAGE_KEY_SQL = f"""
SELECT partition, "offset", "timestamp", value FROM count_messages WHERE key = '{COUNTS_KEY}'
"""


def route_by_message_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts messages keyed ``event_type_agg``."""
    routed = filters.route_by_message_key(count_messages(spark, tables_dir), COUNTS_KEY)
    return routed.select("partition", "offset", "timestamp", "value")


def late_arrivals(parsed: DataFrame, late_seconds: int = 600) -> DataFrame:
    """Per event type: messages, those arriving more than ``late_seconds`` after the
    event time, and the longest delay in whole seconds (rounded down)."""
    rows = parsed.where(F.col("event_ts").isNotNull())
    delay = F.unix_micros("timestamp") - F.unix_micros("event_ts")
    return rows.groupBy("event_type").agg(
        F.count(F.lit(1)).alias("messages"),
        F.count(F.when(delay > late_seconds * 1_000_000, 1)).alias("late_messages"),
        F.floor(F.max(delay) / F.lit(1_000_000)).cast("bigint").alias("max_delay_seconds"),
    )


LATE_ARRIVAL_REPORT_SQL = f"""
SELECT event_type, count(*) AS messages,
       count(*) FILTER (WHERE delay > 600000000) AS late_messages,
       CAST(floor(max(delay) / 1000000) AS BIGINT) AS max_delay_seconds
FROM (SELECT {message_field_sql('event_type')} AS event_type,
             epoch_us("timestamp") - epoch_us({event_ts(message_field_sql('event_time'))}) AS delay
      FROM event_messages WHERE {ACCEPTED_MESSAGE_SQL})
WHERE delay IS NOT NULL GROUP BY event_type
"""


def late_arrival_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How late events reach the topic, per event type."""
    parsed = messages.parse_event_messages(event_messages(spark, tables_dir), keep=("timestamp",))
    return late_arrivals(parsed)


def product_view_counts(parsed: DataFrame) -> DataFrame:
    """``product_id, views``: views per product with a readable id."""
    views = parsed.where((F.col("event_type") == "view") & F.col("product_id").isNotNull())
    return views.groupBy("product_id").agg(F.count(F.lit(1)).alias("views"))


def heavy_hitters_from_counts(counts: DataFrame, share: float = 0.01) -> DataFrame:
    """Products drawing at least ``share`` of all views, from per-product counts.

    The total is a single scalar. The counts are exact, so any stated error bound holds.
    They are kept for both uses.
    """
    ensure_rdd_checkpoint_dir(counts.sparkSession)
    counts = counts.checkpoint()
    total = counts.agg(F.sum("views")).first()[0] or 0
    return counts.where(F.col("views") >= F.lit(share * total)).select(
        "product_id", F.col("views").cast("double").alias("views_estimate")
    )


def heavy_hitters(parsed: DataFrame, share: float = 0.01) -> DataFrame:
    """Products drawing at least ``share`` of all views, with their view counts.

    Views are counted per product with partial aggregation before the shuffle,
    which also absorbs a product holding a tenth of all rows.
    """
    return heavy_hitters_from_counts(product_view_counts(parsed), share)


def heavy_hitter_products_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Products of the stored event topic with at least one percent of all views."""
    parsed = messages.parse_event_messages(event_messages(spark, tables_dir), keep=())
    return heavy_hitters(parsed)
