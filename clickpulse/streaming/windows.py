"""Event-time window counts over the event stream.

Two strategies, for two promises:

* Counts that take every message however late: each micro-batch writes its
  own partial counts per window key, once per batch id, and a reader sums the
  partials. Nothing waits for a watermark and no state grows in the job.
* Counts that drop late messages: Spark's watermark with append output. A
  window is emitted once the watermark passes its end; a message arriving
  after that is dropped.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickpulse.functions.json import typed_event_columns
from clickpulse.functions.text import has_text, top_level_category
from clickpulse.functions.times import floor_to_seconds
from clickpulse.schema import ENVELOPE_SCHEMA, PURCHASE, VIEW
from clickpulse.sources.messages import read_envelope_stream, with_parsed_fields
from clickpulse.streaming.batches import read_batches, run_stream, run_to_files, write_batch

MINUTE = 60


def accepted_events(messages: DataFrame) -> DataFrame:
    """Accepted messages as typed events with their envelope columns."""
    parsed = with_parsed_fields(messages)
    return parsed.where(F.col("problem").isNull()).select(
        "partition", "offset", "timestamp", *typed_event_columns("fields")
    )


def tumbling_partials(events: DataFrame, seconds: int = 2) -> DataFrame:
    """Counts per epoch-aligned ``seconds`` window and event type."""
    timed = events.where(F.col("event_ts").isNotNull())
    return timed.groupBy(floor_to_seconds("event_ts", seconds).alias("window_start"), "event_type").agg(
        F.count(F.lit(1)).alias("n")
    )


def tumbling_totals(partials: DataFrame, seconds: int = 2) -> DataFrame:
    totals = partials.groupBy("window_start", "event_type").agg(F.sum("n").alias("event_count"))
    return totals.select(
        "window_start",
        (F.col("window_start") + F.make_interval(secs=F.lit(seconds))).alias("window_end"),
        "event_type",
        "event_count",
    )


def minute_partials(events: DataFrame) -> DataFrame:
    """Counts per whole UTC minute and event type, the unit of sliding windows."""
    timed = events.where(F.col("event_ts").isNotNull())
    return timed.groupBy(floor_to_seconds("event_ts", MINUTE).alias("minute"), "event_type").agg(
        F.count(F.lit(1)).alias("n")
    )


def sliding_totals(partials: DataFrame, length_minutes: int = 10, slide_minutes: int = 1) -> DataFrame:
    """Windows of ``length_minutes`` starting every ``slide_minutes``: each minute's
    count is added to every window that holds it. Expanding per-minute counts,
    not messages, keeps the expansion independent of the message rate."""
    per_minute = partials.groupBy("minute", "event_type").agg(F.sum("n").alias("n"))
    steps = length_minutes // slide_minutes
    shifted = per_minute.select(
        "event_type",
        "n",
        F.explode(F.sequence(F.lit(0), F.lit(steps - 1))).alias("k"),
        "minute",
    )
    start_micros = F.unix_micros("minute") - F.pmod(F.unix_micros("minute"), F.lit(slide_minutes * MINUTE * 1_000_000))
    window_start = F.timestamp_micros(start_micros - F.col("k") * F.lit(slide_minutes * MINUTE * 1_000_000))
    totals = shifted.groupBy(window_start.alias("window_start"), "event_type").agg(F.sum("n").alias("event_count"))
    return totals.select(
        "window_start",
        (F.col("window_start") + F.make_interval(mins=F.lit(length_minutes))).alias("window_end"),
        "event_type",
        "event_count",
    )


def hourly_category_partials(events: DataFrame) -> DataFrame:
    """Views per UTC hour and top-level category, blank categories skipped."""
    views = events.where(
        (F.col("event_type") == VIEW) & F.col("event_ts").isNotNull() & has_text("category_code")
    )
    return views.groupBy(
        floor_to_seconds("event_ts", 3600).alias("window_start"), top_level_category("category_code").alias("category")
    ).agg(F.count(F.lit(1)).alias("n"))


def hourly_category_totals(partials: DataFrame) -> DataFrame:
    return partials.groupBy("window_start", "category").agg(F.sum("n").alias("views"))


BURST_GAP_SECONDS = 30 * 60


def burst_partials(events: DataFrame, gap_seconds: int = BURST_GAP_SECONDS) -> DataFrame:
    """Per session and gap-long time bucket: first and last event time, events, purchases.

    Two events in one bucket are closer than the gap, so a bucket never holds a
    burst boundary; sessions split into bursts from these bucket rows alone,
    which bounds the work of a session by its time span, not its event count.
    """
    rows = events.where(
        F.col("user_session").isNotNull() & (F.col("user_session") != "") & F.col("event_ts").isNotNull()
    )
    return rows.groupBy("user_session", floor_to_seconds("event_ts", gap_seconds).alias("bucket")).agg(
        F.min("event_ts").alias("first_ts"),
        F.max("event_ts").alias("last_ts"),
        F.count(F.lit(1)).alias("events"),
        F.count(F.when(F.col("event_type") == PURCHASE, 1)).alias("purchases"),
    )


def bursts(partials: DataFrame, gap_seconds: int = BURST_GAP_SECONDS) -> DataFrame:
    """Activity bursts: a new burst starts where the gap to the previous event is at
    least ``gap_seconds``. ``burst_end`` is the last event time plus the gap."""
    buckets = partials.groupBy("user_session", "bucket").agg(
        F.min("first_ts").alias("first_ts"),
        F.max("last_ts").alias("last_ts"),
        F.sum("events").alias("events"),
        F.sum("purchases").alias("purchases"),
    )
    w = Window.partitionBy("user_session").orderBy("bucket")
    gap = F.unix_micros("first_ts") - F.unix_micros(F.lag("last_ts").over(w))
    starts = buckets.withColumn("starts", F.when(gap.isNull() | (gap >= gap_seconds * 1_000_000), 1).otherwise(0))
    numbered = starts.withColumn("burst", F.sum("starts").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    out = numbered.groupBy("user_session", "burst").agg(
        F.min("first_ts").alias("burst_start"),
        F.max("last_ts").alias("last_ts"),
        F.sum("events").cast("bigint").alias("events"),
        F.sum("purchases").cast("bigint").alias("purchases"),
    )
    return out.select(
        "user_session",
        "burst_start",
        (F.col("last_ts") + F.make_interval(secs=F.lit(gap_seconds))).alias("burst_end"),
        "events",
        "purchases",
    )


def run_partial_counts(
    spark: SparkSession,
    source: str,
    out_root: str,
    partial: Callable[[DataFrame], DataFrame],
    *,
    available_now: bool = True,
    **source_options,
):
    """Stream the event topic and write ``partial(batch events)`` once per micro-batch
    to ``<out_root>/partials``; readers combine the partials."""
    stream = read_envelope_stream(spark, source, **source_options)

    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch(partial(accepted_events(batch)), f"{out_root}/partials", batch_id)

    return run_stream(stream, handle, f"{out_root}/checkpoint", available_now=available_now, processing_time="2 seconds")


def read_partials(spark: SparkSession, out_root: str, partial: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """The partials that ``run_partial_counts`` wrote with ``partial``, each batch once."""
    schema = partial(accepted_events(spark.createDataFrame([], ENVELOPE_SCHEMA))).schema
    return read_batches(spark, f"{out_root}/partials", schema)


def watermarked_window_counts(events: DataFrame, seconds: int = 2, delay: str = "10 minutes") -> DataFrame:
    """Window counts by type that close once the watermark passes a window's end;
    messages arriving for a closed window are dropped."""
    timed = events.where(F.col("event_ts").isNotNull()).withWatermark("event_ts", delay)
    counts = timed.groupBy(F.window("event_ts", f"{seconds} seconds"), "event_type").agg(
        F.count(F.lit(1)).alias("event_count")
    )
    return counts.select(
        F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"), "event_type", "event_count"
    )


def run_late_drop_counts(
    spark: SparkSession, source: str, out_root: str, *, seconds: int = 2, delay: str = "10 minutes", **source_options
) -> None:
    """Stream watermarked window counts into ``<out_root>/windows`` (append mode)."""
    stream = read_envelope_stream(spark, source, **source_options)
    counts = watermarked_window_counts(accepted_events(stream), seconds, delay)
    run_to_files(counts, f"{out_root}/windows", f"{out_root}/checkpoint")
