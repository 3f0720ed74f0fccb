"""The stream jobs run over stored topic tables.

Each function subscribes to a topic table in a tables folder (the parquet
file transport, read from its earliest message), runs the job until the
available messages are consumed, and returns what the job stored. Outputs and
checkpoints go to a fresh folder below the session's shared checkpoint root,
so a run never touches another run's state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickpulse.plans.topics import ACCEPTED_MESSAGE_SQL, heavy_hitters_from_counts, product_view_counts
from clickpulse.session import new_work_dir
from clickpulse.sources.tables import read_table, table_path
from clickpulse.streaming import dedup, ingest, live_series as series, report_stream, store_job, windows
from clickpulse.streaming.sources import table_stream

EVENTS = "event_messages"
COUNTS = "count_messages"
CONSUMED = "consumed_messages"


def store_stream_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs the stream job and returns the stored history summed per event type."""
    root = new_work_dir(spark, "store-stream")
    store_job.run_store_job(spark, table_path(tables_dir, EVENTS), root, show=True)
    return store_job.total_type_counts(store_job.read_history(spark, root))


def micro_batch_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts by type and views by category per two-second arrival batch."""
    return store_job.arrival_batch_counts(read_table(spark, tables_dir, EVENTS))


def message_ingest_to_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Streams the event topic into the typed event table and returns the table."""
    root = new_work_dir(spark, "message-ingest")
    ingest.run_message_ingest(spark, table_path(tables_dir, EVENTS), root)
    return ingest.read_event_table(spark, root)


def incremental_brand_report_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keeps the brand report current from the event stream; returns the final report."""
    root = new_work_dir(spark, "report-stream")
    report_stream.run_report_stream(spark, table_path(tables_dir, EVENTS), root)
    return report_stream.read_report(spark, root)


def _partials(spark: SparkSession, tables_dir: str, name: str, partial) -> DataFrame:
    root = new_work_dir(spark, name)
    windows.run_partial_counts(spark, table_path(tables_dir, EVENTS), root, partial)
    return windows.read_partials(spark, root, partial)


def tumbling_window_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Two-second event-time window counts by type, every message counted."""
    return windows.tumbling_totals(_partials(spark, tables_dir, "tumbling", windows.tumbling_partials))


def sliding_window_type_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten-minute windows sliding every minute, counts by type."""
    return windows.sliding_totals(_partials(spark, tables_dir, "sliding", windows.minute_partials))


def category_views_by_window(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Views per event-time hour and top-level category."""
    return windows.hourly_category_totals(_partials(spark, tables_dir, "category-hours", windows.hourly_category_partials))


def session_window_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Activity bursts per session, split at thirty idle minutes."""
    return windows.bursts(_partials(spark, tables_dir, "bursts", windows.burst_partials))


def dedup_event_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct accepted message once, with first arrival and deliveries."""
    root = new_work_dir(spark, "dedup")
    dedup.run_dedup(spark, table_path(tables_dir, EVENTS), root)
    return dedup.read_deduplicated(spark, root)


def live_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The latest fifteen points of the counts topic, kept in a queryable table."""
    root = new_work_dir(spark, "live-series")
    series.run_series_table(table_stream(spark, tables_dir, COUNTS), f"{root}/points", f"{root}/checkpoint")
    return series.read_live_series(spark, f"{root}/points")


def heavy_hitter_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Products drawing at least one percent of the stream's views: per-batch view
    counts per product, summed when read, then the share threshold."""
    partials = _partials(spark, tables_dir, "heavy-hitters", product_view_counts)
    counts = partials.groupBy("product_id").agg(F.sum("views").alias("views"))
    return heavy_hitters_from_counts(counts)


def _run_store(spark: SparkSession, tables_dir: str) -> str:
    root = new_work_dir(spark, "store-stream")
    store_job.run_store_job(spark, table_path(tables_dir, EVENTS), root, show=False)
    return root


def publish_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs the stream job and returns the messages of its counts topic, one per
    non-empty batch, as published: key and value."""
    return store_job.read_counts_topic(spark, _run_store(spark, tables_dir)).select("key", "value")


def write_count_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs the stream job and returns the history cells it stored."""
    cells = store_job.read_history(spark, _run_store(spark, tables_dir))
    return cells.select("row_key", "family", "qualifier", "value")


def rebuild_count_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Drops the stored count history and counts the consumed messages again, batch by recorded batch."""
    root = new_work_dir(spark, "rebuilt-history")
    store_job.import_history(spark, root, read_table(spark, tables_dir, "history_cells"))
    topic = table_stream(spark, tables_dir, CONSUMED, more_fields=(T.StructField("batch_ms", T.LongType()),))
    store_job.rebuild_history(spark, topic.withColumn("batch_ts", F.timestamp_millis("batch_ms")), root)
    return store_job.read_history(spark, root).select("row_key", "family", "qualifier", "value")


COMPACT_COUNT_HISTORY_SQL = """
SELECT DISTINCT row_key, family, qualifier, value, cell_ts FROM history_cells
QUALIFY rank() OVER (PARTITION BY row_key, family, qualifier ORDER BY cell_ts DESC) = 1
"""


def compact_count_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored count history after a compaction to its current cells."""
    root = new_work_dir(spark, "compacted-history")
    store_job.import_history(spark, root, read_table(spark, tables_dir, "history_cells"))
    store_job.compact_history(spark, root)
    return store_job.read_history(spark, root).drop("batch_id")


def outputs_per_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs the stream job and lines up, per batch, the published counts message with
    the stored history row and the number of rejected messages."""
    root = _run_store(spark, tables_dir)
    topic = store_job.read_counts_topic(spark, root).select("batch_id", F.col("value").alias("counts_message"))
    history = store_job.read_history(spark, root).groupBy("batch_id").agg(
        F.first("row_key").alias("row_key"), F.count(F.lit(1)).alias("history_cells")
    )
    rejects = store_job.read_rejects(spark, root).groupBy("batch_id").agg(F.count(F.lit(1)).alias("rejected"))
    return topic.join(history, "batch_id", "full").join(rejects, "batch_id", "left").select(
        "batch_id", "row_key", "counts_message", "history_cells", F.coalesce("rejected", F.lit(0)).alias("rejected")
    )


# Reference SQL (DuckDB) for what the stream jobs store, over the topic tables.
_EVENTS = f"""(SELECT *, json_extract_string(value, '$.event_type') AS event_type,
       json_extract_string(value, '$.brand') AS brand,
       json_extract_string(value, '$.category_code') AS category_code,
       json_extract_string(value, '$.user_session') AS user_session,
       CASE WHEN regexp_full_match(json_extract_string(value, '$.event_time'),
                                   '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}} UTC')
            THEN try_strptime(json_extract_string(value, '$.event_time'), '%Y-%m-%d %H:%M:%S UTC') END AS event_ts
FROM (SELECT * FROM event_messages WHERE {ACCEPTED_MESSAGE_SQL}))"""

EVENT_STREAM_SOURCE_SQL = 'SELECT partition, "offset", "timestamp", key, value FROM event_messages'
COUNTS_STREAM_SOURCE_SQL = 'SELECT partition, "offset", "timestamp", coalesce(key, \'\') AS key, value FROM count_messages'

STORE_STREAM_JOB_SQL = f"SELECT event_type, count(*) AS event_count FROM {_EVENTS} GROUP BY event_type"

INCREMENTAL_BRAND_REPORT_STREAM_SQL = f"""
SELECT brand,
       nullif(count(*) FILTER (WHERE event_type = 'view'), 0) AS view_count,
       nullif(count(*) FILTER (WHERE event_type = 'cart'), 0) AS cart_count,
       nullif(count(*) FILTER (WHERE event_type = 'purchase'), 0) AS purchase_count
FROM {_EVENTS} WHERE brand <> '' AND event_type IN ('view', 'cart', 'purchase') GROUP BY brand
"""

TUMBLING_WINDOW_COUNTS_SQL = f"""
SELECT make_timestamp(s) AS window_start, make_timestamp(s + 2000000) AS window_end, event_type, count(*) AS event_count
FROM (SELECT epoch_us(event_ts) - epoch_us(event_ts) % 2000000 AS s, event_type FROM {_EVENTS} WHERE event_ts IS NOT NULL)
GROUP BY ALL
"""

SLIDING_WINDOW_TYPE_COUNTS_SQL = f"""
SELECT make_timestamp(m - k * 60000000) AS window_start, make_timestamp(m - k * 60000000 + 600000000) AS window_end,
       event_type, count(*) AS event_count
FROM (SELECT epoch_us(event_ts) - epoch_us(event_ts) % 60000000 AS m, event_type FROM {_EVENTS} WHERE event_ts IS NOT NULL),
     range(10) AS r(k)
GROUP BY ALL
"""

CATEGORY_VIEWS_BY_WINDOW_SQL = f"""
SELECT date_trunc('hour', event_ts) AS window_start, split_part(category_code, '.', 1) AS category, count(*) AS views
FROM {_EVENTS}
WHERE event_type = 'view' AND event_ts IS NOT NULL AND category_code IS NOT NULL
  AND regexp_matches(category_code,
      '[^\\x{{09}}-\\x{{0D}}\\x{{1C}}-\\x{{20}}\\x{{1680}}\\x{{2000}}-\\x{{2006}}\\x{{2008}}-\\x{{200A}}\\x{{2028}}\\x{{2029}}\\x{{205F}}\\x{{3000}}]')
GROUP BY ALL
"""

SESSION_WINDOW_ACTIVITY_SQL = f"""
WITH e AS (SELECT user_session, event_ts, event_type FROM {_EVENTS}
           WHERE user_session IS NOT NULL AND user_session <> '' AND event_ts IS NOT NULL),
g AS (SELECT *, CASE WHEN lag(event_ts) OVER w IS NULL OR event_ts - lag(event_ts) OVER w >= INTERVAL 30 MINUTE
                     THEN 1 ELSE 0 END AS starts
      FROM e WINDOW w AS (PARTITION BY user_session ORDER BY event_ts)),
b AS (SELECT *, sum(starts) OVER (PARTITION BY user_session ORDER BY event_ts, starts DESC
                                  ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS burst FROM g)
SELECT user_session, min(event_ts) AS burst_start, max(event_ts) + INTERVAL 30 MINUTE AS burst_end,
       count(*) AS events, count(*) FILTER (WHERE event_type = 'purchase') AS purchases
FROM b GROUP BY user_session, burst
"""

DEDUP_EVENT_STREAM_SQL = f"""
SELECT value, min("timestamp") AS first_timestamp, count(*) AS deliveries FROM {_EVENTS} GROUP BY value
"""

MESSAGE_INGEST_TO_TABLE_SQL = f"""
SELECT partition, "offset", "timestamp" AS append_ts,
       json_extract_string(value, '$.event_time') AS event_time, event_ts, event_type,
       CASE WHEN regexp_full_match(json_extract_string(value, '$.product_id'), '-?[0-9]+')
            THEN TRY_CAST(json_extract_string(value, '$.product_id') AS BIGINT) END AS product_id,
       CASE WHEN regexp_full_match(json_extract_string(value, '$.category_id'), '-?[0-9]+')
            THEN TRY_CAST(json_extract_string(value, '$.category_id') AS BIGINT) END AS category_id,
       category_code, brand,
       CASE WHEN regexp_full_match(json_extract_string(value, '$.price'), '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?')
            THEN TRY_CAST(json_extract_string(value, '$.price') AS DOUBLE) END AS price,
       CASE WHEN regexp_full_match(json_extract_string(value, '$.user_id'), '-?[0-9]+')
            THEN TRY_CAST(json_extract_string(value, '$.user_id') AS BIGINT) END AS user_id,
       user_session
FROM {_EVENTS}
"""

LIVE_SERIES_SQL = """
SELECT "offset" AS seq, "timestamp" AS point_time,
       CASE WHEN json_type(value, '$.view') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(json_extract(value, '$.view') AS BIGINT) ELSE 0 END AS views,
       CASE WHEN json_type(value, '$.cart') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(json_extract(value, '$.cart') AS BIGINT) ELSE 0 END AS carts,
       CASE WHEN json_type(value, '$.purchase') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(json_extract(value, '$.purchase') AS BIGINT) ELSE 0 END AS purchases
FROM (SELECT * FROM count_messages
      WHERE key = 'event_type_agg' AND coalesce(CASE WHEN json_valid(value) THEN json_type(value) = 'OBJECT' END, false))
ORDER BY "offset" DESC LIMIT 15
"""


PUBLISH_COUNTS_SQL = f"""
SELECT 'event_type_agg' AS key,
       CAST(to_json(map_from_entries(list((event_type, n) ORDER BY event_type))) AS VARCHAR) AS value
FROM (SELECT event_type, count(*) AS n FROM {_EVENTS} GROUP BY event_type)
"""

MICRO_BATCH_COUNTS_SQL = f"""
WITH m AS (SELECT make_timestamp((epoch_us("timestamp") // 2000000 + 1) * 2000000) AS batch_end,
                  event_type, category_code FROM {_EVENTS})
SELECT batch_end, CAST(epoch_ms(batch_end) AS VARCHAR) || ' ms' AS row_key, 'event_type' AS kind, event_type AS key,
       count(*) AS event_count
FROM m GROUP BY ALL
UNION ALL
SELECT batch_end, CAST(epoch_ms(batch_end) AS VARCHAR) || ' ms', 'category', split_part(category_code, '.', 1), count(*)
FROM m
WHERE event_type = 'view' AND category_code IS NOT NULL
  AND regexp_matches(category_code,
      '[^\\x{{09}}-\\x{{0D}}\\x{{1C}}-\\x{{20}}\\x{{1680}}\\x{{2000}}-\\x{{2006}}\\x{{2008}}-\\x{{200A}}\\x{{2028}}\\x{{2029}}\\x{{205F}}\\x{{3000}}]')
GROUP BY ALL
"""

REBUILD_COUNT_HISTORY_SQL = f"""
SELECT CAST(batch_ms AS VARCHAR) || ' ms' AS row_key, 'events' AS family, event_type AS qualifier, CAST(count(*) AS VARCHAR) AS value
FROM {_EVENTS.replace(EVENTS, CONSUMED)} GROUP BY batch_ms, event_type
"""
