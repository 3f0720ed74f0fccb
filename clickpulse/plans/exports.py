"""Jobs over the CSV export files, held as a line table ``event_csv_lines``
(``file_name, line_no, line``): typed and text scans, a per-file audit and the
backfill of the event topic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickpulse.functions import json as codecs
from clickpulse.operators import merging
from clickpulse.plans import csv_ingest, topics
from clickpulse.plans.sql_text import csv_fields, data_lines, decimal_number, event_ts, long_exact
from clickpulse.schema import ENVELOPE_SCHEMA, EVENT_FIELDS, ID_FIELDS
from clickpulse.session import new_work_dir
from clickpulse.sources import csv_files
from clickpulse.sources.tables import read_table


def csv_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "event_csv_lines")


def _typed_sql_columns() -> str:
    cols = []
    for i, name in enumerate(EVENT_FIELDS, start=1):
        text = f"nullif(f[{i}], '')"
        if name in ID_FIELDS:
            cols.append(f"{long_exact(text)} AS {name}")
        elif name == "price":
            cols.append(f"{decimal_number(text)} AS {name}")
        else:
            cols.append(f"{text} AS {name}")
    return ", ".join(cols)


CSV_SCAN_TYPED_SQL = f"""
SELECT file_name, line_no, {_typed_sql_columns()}
FROM (SELECT file_name, line_no, {csv_fields()} AS f FROM event_csv_lines WHERE {data_lines()})
"""


def csv_scan_typed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export lines as typed events, fields bound by position, header skipped."""
    return csv_files.typed_events_from_lines(csv_lines(spark, tables_dir))


CSV_SCAN_TEXT_SQL = f"""
SELECT file_name, line_no, {", ".join(f"coalesce(f[{i}], '') AS {n}" for i, n in enumerate(EVENT_FIELDS, start=1))}
FROM (SELECT file_name, line_no, {csv_fields()} AS f FROM event_csv_lines WHERE {data_lines()})
"""


def csv_scan_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export lines as nine text columns, empty or missing fields as ``''``."""
    return csv_files.text_events_from_lines(csv_lines(spark, tables_dir))


def _bad_line_sql() -> str:
    checks = ["len(f) <> 9"]
    for i, name in enumerate(EVENT_FIELDS, start=1):
        text = f"coalesce(f[{i}], '')"
        if name in ID_FIELDS:
            checks.append(f"({text} <> '' AND {long_exact(text)} IS NULL)")
        elif name == "price":
            checks.append(f"({text} <> '' AND {decimal_number(text)} IS NULL)")
    return " OR ".join(checks)


CSV_FILE_AUDIT_SQL = f"""
WITH files AS (SELECT DISTINCT file_name FROM event_csv_lines),
     heads AS (SELECT file_name, bool_or(line = '{",".join(EVENT_FIELDS)}') AS header_ok
               FROM event_csv_lines WHERE line_no = 1 GROUP BY file_name),
     body AS (SELECT file_name, count(*) AS data_lines, count(*) FILTER (WHERE {_bad_line_sql()}) AS bad_lines
              FROM (SELECT file_name, {csv_fields()} AS f FROM event_csv_lines WHERE {data_lines()}) GROUP BY file_name)
SELECT file_name, coalesce(header_ok, false) AS header_ok, coalesce(data_lines, 0) AS data_lines,
       coalesce(bad_lines, 0) AS bad_lines
FROM files LEFT JOIN heads USING (file_name) LEFT JOIN body USING (file_name)
"""


def csv_file_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per export file: header check, data lines and malformed lines."""
    return csv_files.audit_files(csv_lines(spark, tables_dir))


def topic_messages_from_lines(lines: DataFrame) -> DataFrame:
    """``file_name, line_no, value``: each data line as an event-topic JSON message,
    every field a string, empty and missing fields as ``''``."""
    text = csv_files.text_events_from_lines(lines)
    return text.select("file_name", "line_no", codecs.encode_event_json().alias("value"))


REPLAY_EVENTS_TO_TOPIC_SQL = f"""
SELECT file_name, line_no,
       CAST(json_object({", ".join(f"'{n}', coalesce(f[{i}], '')" for i, n in enumerate(EVENT_FIELDS, start=1))}) AS VARCHAR)
         AS value
FROM (SELECT file_name, line_no, {csv_fields()} AS f FROM event_csv_lines WHERE {data_lines()})
"""

ENCODE_EVENT_JSON_SQL = f"""
SELECT CAST(json_object({", ".join(f"'{n}', coalesce(CAST({n} AS VARCHAR), '')" for n in EVENT_FIELDS)}) AS VARCHAR) AS value
FROM shop_events
"""


def encode_event_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every event row as the topic's JSON message, repeated rows kept."""
    return read_table(spark, tables_dir, "shop_events").select(codecs.encode_event_json().alias("value"))


def read_topic(spark: SparkSession, topic: str) -> DataFrame:
    """The envelopes published to the folder ``topic`` so far; none if it doesn't exist yet."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(topic)
    if not path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(path):
        return spark.createDataFrame([], ENVELOPE_SCHEMA)
    return spark.read.schema(ENVELOPE_SCHEMA).parquet(topic)


def publish_events(messages: DataFrame, topic: str, *, transport: str = "parquet", kafka_servers: str | None = None) -> None:
    """Send every row's ``value`` as one keyless message, in bulk, without pacing.

    ``transport='kafka'`` writes to the topic named ``topic``; the parquet
    transport appends envelope files to the folder ``topic``, carrying the
    source columns along for tracing.
    """
    if transport == "kafka":
        messages.select("value").write.format("kafka").option("kafka.bootstrap.servers", kafka_servers).option(
            "topic", topic
        ).save()
        return
    spark = messages.sparkSession
    # Offsets go on after those of earlier calls; one publisher at a time.
    last = read_topic(spark, topic).agg(F.max("offset")).first()[0]
    envelope = messages.select(
        F.spark_partition_id().alias("partition"),
        (F.monotonically_increasing_id() + F.lit(0 if last is None else last + 1)).alias("offset"),
        F.current_timestamp().alias("timestamp"),
        F.lit(None).cast("string").alias("key"),
        "value",
        *[c for c in messages.columns if c != "value"],
    )
    envelope.write.mode("append").parquet(topic)


def replay_events_to_topic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Backfills an event topic from the export lines and reads the published messages back."""
    topic = new_work_dir(spark, "event-topic")
    publish_events(topic_messages_from_lines(csv_lines(spark, tables_dir)), topic)
    return spark.read.parquet(topic).select("file_name", "line_no", "value")


EVENTS_CSV_INGEST_SQL = f"""
SELECT file_name, line_no, {_typed_sql_columns()}, {event_ts("nullif(f[1], '')")} AS event_ts
FROM (SELECT file_name, line_no, {csv_fields()} AS f FROM event_csv_lines WHERE {data_lines()})
WHERE len(f) = 9 AND {event_ts("f[1]")} IS NOT NULL AND f[2] <> '' AND NOT ({_bad_line_sql()})
"""


def events_csv_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Loads the export files into the typed event table (new files only) and reads it back.

    The load is run twice; the second run finds every file loaded and adds nothing.
    """
    root = new_work_dir(spark, "csv-ingest")
    lines = csv_lines(spark, tables_dir)
    csv_ingest.load_new_files(spark, lines, root)
    csv_ingest.load_new_files(spark, lines, root)
    return csv_ingest.read_loaded_events(spark, root).select(*csv_ingest.EVENT_TABLE_SCHEMA.fieldNames())


def publish_shop_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publishes every event row as one keyless topic message and reads the topic back."""
    topic = new_work_dir(spark, "event-topic")
    events = read_table(spark, tables_dir, "shop_events")
    publish_events(events.select(codecs.encode_event_json().alias("value")), topic)
    return spark.read.parquet(topic).select("key", "value")


PUBLISH_EVENTS_SQL = f"""
SELECT CAST(NULL AS VARCHAR) AS key,
       CAST(json_object({", ".join(f"'{n}', coalesce(CAST({n} AS VARCHAR), '')" for n in EVENT_FIELDS)}) AS VARCHAR) AS value
FROM shop_events
"""


def replay_files_to_topic(
    spark: SparkSession, csv_path: str | list[str], topic: str, *, transport: str = "parquet", kafka_servers: str | None = None
) -> None:
    """Backfill the event topic from CSV export files: each data line becomes one
    keyless JSON message with every field as a string, sent in bulk."""
    text = csv_files.read_event_csv_text(spark, csv_path)
    publish_events(text.select(codecs.encode_event_json().alias("value")), topic, transport=transport, kafka_servers=kafka_servers)


MERGE_EVENT_SOURCES_SQL = f"""
SELECT {", ".join(EVENT_FIELDS)}, CAST(sum(l) AS BIGINT) AS file_lines, CAST(sum(d) AS BIGINT) AS deliveries
FROM (SELECT {", ".join(EVENT_FIELDS)}, 1 AS l, 0 AS d FROM ({CSV_SCAN_TEXT_SQL})
      UNION ALL
      SELECT {", ".join(f"coalesce({topics.message_field_sql(n)}, '')" for n in EVENT_FIELDS)}, 0, 1
      FROM event_messages WHERE {topics.ACCEPTED_MESSAGE_SQL})
GROUP BY ALL
"""


def merge_event_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes the log of all distinct events in the export files and the topic, and reads it back."""
    merged = merging.merge_event_sources(csv_lines(spark, tables_dir), topics.event_messages(spark, tables_dir))
    log = f"{new_work_dir(spark, 'merged-events')}/events"
    merged.write.parquet(log)
    return spark.read.schema(merged.schema).parquet(log)
