"""The stream job: per micro-batch, count events by type, publish the counts,
store them as history and print the category view counts.

One ``foreachBatch`` parses the batch once and feeds every output from the
parsed fields, which it persists. Counts restart from zero in each batch (they are not
running totals), and an empty batch publishes and stores nothing.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickpulse.functions.json import counts_json_agg
from clickpulse.functions.text import has_text, top_level_category
from clickpulse.functions.times import batch_end_millis, batch_row_key, row_key_of_millis
from clickpulse.schema import COUNTS_KEY, HISTORY_FAMILY, VIEW
from clickpulse.sources.messages import read_envelope_stream, with_parsed_fields
from clickpulse.streaming.batches import checkpoint_run, clear_batches, compact_batches, read_batches, run_stream, write_batch


@dataclass(frozen=True)
class StoreSinks:
    """Locations of the stream job's outputs below one root folder."""

    root: str

    @property
    def history(self) -> str:
        return f"{self.root}/history"

    @property
    def counts_topic(self) -> str:
        return f"{self.root}/counts_topic"

    @property
    def rejects(self) -> str:
        return f"{self.root}/rejects"

    @property
    def checkpoint(self) -> str:
        return f"{self.root}/checkpoint"


HISTORY_SCHEMA = T.StructType(
    [
        T.StructField("row_key", T.StringType()),
        T.StructField("family", T.StringType()),
        T.StructField("qualifier", T.StringType()),
        T.StructField("value", T.StringType()),
        T.StructField("cell_ts", T.TimestampType()),
        T.StructField("batch_id", T.LongType()),
    ]
)
TYPE_COUNT_SCHEMA = T.StructType(
    [
        T.StructField("batch_ts", T.TimestampType()),
        T.StructField("event_type", T.StringType()),
        T.StructField("n", T.LongType()),
        T.StructField("batch_id", T.LongType()),
    ]
)
REJECT_SCHEMA = T.StructType(
    [
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("value", T.StringType()),
        T.StructField("reason", T.StringType()),
        T.StructField("batch_id", T.LongType()),
    ]
)
COUNTS_MESSAGE_SCHEMA = T.StructType(
    [
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("key", T.StringType()),
        T.StructField("value", T.StringType()),
        T.StructField("batch_id", T.LongType()),
    ]
)


def needed_fields(parsed: DataFrame) -> DataFrame:
    """What the job's outputs take from parsed messages: the text only of rejected ones, of the others two event fields.

    A batch is kept in this form while its outputs are written, so that it takes little memory.
    """
    return parsed.select(
        "partition",
        "offset",
        F.when(F.col("problem").isNotNull(), F.col("value")).alias("value"),
        "problem",
        "batch_ts",
        F.col("fields.event_type").alias("event_type"),
        F.col("fields.category_code").alias("category_code"),
    )


def batch_type_counts(accepted: DataFrame) -> DataFrame:
    """``batch_ts, event_type, n``: the batch's accepted messages by type text."""
    return accepted.groupBy("batch_ts", "event_type").agg(F.count(F.lit(1)).alias("n"))


def batch_category_views(accepted: DataFrame) -> DataFrame:
    """``category, n``: the batch's views by top-level category, blank codes skipped."""
    views = accepted.where((F.col("event_type") == VIEW) & has_text("category_code"))
    return views.groupBy(top_level_category("category_code").alias("category")).agg(F.count(F.lit(1)).alias("n"))


def counts_message(counts: DataFrame, batch_id: int) -> DataFrame:
    """The batch's one counts message: key ``event_type_agg``, value the JSON counts."""
    return counts.groupBy("batch_ts").agg(counts_json_agg("event_type", "n").alias("value")).select(
        F.lit(0).alias("partition"),
        F.lit(batch_id).cast("bigint").alias("offset"),
        F.col("batch_ts").alias("timestamp"),
        F.lit(COUNTS_KEY).alias("key"),
        "value",
    )


def history_cells(counts: DataFrame) -> DataFrame:
    """The batch's history row: key ``<batch time in millis> ms``, one cell per type present.

    The key is the batch's own time, so that two quick batches never share a row.
    """
    return counts.select(
        row_key_of_millis(F.unix_millis("batch_ts")).alias("row_key"),
        F.lit(HISTORY_FAMILY).alias("family"),
        F.col("event_type").alias("qualifier"),
        F.col("n").cast("string").alias("value"),
        F.col("batch_ts").alias("cell_ts"),
    )


def _publish(counts_msg: DataFrame, sinks: StoreSinks, batch_id: int, run: str, kafka_servers: str | None, topic: str | None):
    if kafka_servers:
        counts_msg.select("key", "value").write.format("kafka").option("kafka.bootstrap.servers", kafka_servers).option(
            "topic", topic
        ).save()
    else:
        write_batch(counts_msg, sinks.counts_topic, batch_id, run=run)


def make_handler(sinks: StoreSinks, *, show: bool = True, kafka_servers: str | None = None, counts_topic: str | None = None):
    """The ``foreachBatch`` function of the stream job."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        run = checkpoint_run(batch.sparkSession, sinks.checkpoint)
        batch = needed_fields(batch).persist()
        try:
            rejects = batch.where(F.col("problem").isNotNull()).select(
                "partition", "offset", "value", F.col("problem").alias("reason")
            )
            write_batch(rejects, sinks.rejects, batch_id, run=run)
            accepted = batch.where(F.col("problem").isNull()).select("batch_ts", "event_type", "category_code")
            counts = batch_type_counts(accepted).persist()
            try:
                if counts.isEmpty():
                    return
                if show:
                    print(f"batch {batch_id}: views by category")
                    batch_category_views(accepted).orderBy(F.col("n").desc(), "category").show(10, truncate=False)
                    print(f"batch {batch_id}: events by type")
                    counts.select("event_type", "n").orderBy(F.col("n").desc(), "event_type").show(10, truncate=False)
                _publish(counts_message(counts, batch_id), sinks, batch_id, run, kafka_servers, counts_topic)
                write_batch(history_cells(counts), sinks.history, batch_id, run=run)
            finally:
                counts.unpersist()
        finally:
            batch.unpersist()

    return handle


def run_store_job(
    spark: SparkSession,
    source: str,
    sink_root: str,
    *,
    file_glob: str | None = None,
    transport: str = "parquet",
    kafka_servers: str | None = None,
    counts_topic: str | None = None,
    available_now: bool = True,
    trigger: str = "2 seconds",
    max_files_per_trigger: int | None = None,
    max_offsets_per_trigger: int | None = None,
    show: bool = True,
):
    """Consume the event topic at ``source`` from the earliest message and keep the
    history, the counts topic and the rejects below ``sink_root``.

    With ``available_now`` the job drains what is there and stops; otherwise it
    runs on a ``trigger`` interval. A restart resumes from the checkpoint.
    """
    sinks = StoreSinks(sink_root)
    stream = read_envelope_stream(
        spark,
        source,
        transport=transport,
        file_glob=file_glob,
        kafka_servers=kafka_servers,
        max_files_per_trigger=max_files_per_trigger,
        max_offsets_per_trigger=max_offsets_per_trigger,
    )
    # The batch time must be part of the streaming plan: Spark fixes it per
    # batch and keeps it when a batch is retried.
    parsed = with_parsed_fields(stream).withColumn("batch_ts", F.current_timestamp())
    handler = make_handler(sinks, show=show, kafka_servers=kafka_servers, counts_topic=counts_topic)
    return run_stream(parsed, handler, sinks.checkpoint, available_now=available_now, processing_time=trigger)


def read_history(spark: SparkSession, sink_root: str) -> DataFrame:
    """The history cells stored since the last reset."""
    return read_batches(spark, StoreSinks(sink_root).history, HISTORY_SCHEMA)


def reset_history(spark: SparkSession, sink_root: str) -> None:
    """Empties the history: batches stored so far are no longer read, later ones are.

    Nothing is deleted, so a reader at work is not disturbed. The stream job resumes where it
    stopped; with a fresh checkpoint it counts the topic again from its earliest message.
    """
    clear_batches(spark, StoreSinks(sink_root).history)


def import_history(spark: SparkSession, sink_root: str, cells: DataFrame) -> None:
    """Takes over history cells stored elsewhere, as they are."""
    columns = [f.name for f in HISTORY_SCHEMA if f.name != "batch_id"]
    write_batch(cells.select(*columns), StoreSinks(sink_root).history, 0, run=f"import-{uuid.uuid4().hex}")


def current_cells(cells: DataFrame) -> DataFrame:
    """The latest version of each cell, exact repeats once; different values of the same time all stay."""
    once = cells.groupBy("row_key", "family", "qualifier", "value", "cell_ts").agg(F.max("batch_id").alias("batch_id"))
    latest = Window.partitionBy("row_key", "family", "qualifier").orderBy(F.col("cell_ts").desc())
    return once.withColumn("age", F.rank().over(latest)).where("age = 1").drop("age")


def compact_history(spark: SparkSession, sink_root: str) -> None:
    """Rewrites the stored history as its current cells, while the stream job may go on storing batches."""
    compact_batches(spark, StoreSinks(sink_root).history, HISTORY_SCHEMA, current_cells)


def add_type_counts(counts: DataFrame) -> DataFrame:
    """``batch_ts, event_type, n, batch_id``: counts of the same batch and type added up."""
    return counts.groupBy("batch_ts", "event_type").agg(F.sum("n").alias("n"), F.max("batch_id").alias("batch_id"))


def rebuild_history(spark: SparkSession, messages: DataFrame, sink_root: str) -> None:
    """Starts the history afresh: empties it, replays the topic and stores each recorded batch's counts again.

    ``messages`` is a stream from the topic's earliest offset, with the column ``batch_ts`` for the batch
    that once took the message. The replay's own micro-batches can cut a recorded batch in two, so their
    counts are added up before any cell is stored. A rebuild that failed is started again from the beginning.
    """
    reset_history(spark, sink_root)
    run = f"rebuild-{uuid.uuid4().hex}"
    replay = f"{sink_root}/replays/{run}"

    def handle(batch: DataFrame, batch_id: int) -> None:
        accepted = batch.where(F.col("problem").isNull()).select("batch_ts", F.col("fields.event_type").alias("event_type"))
        write_batch(batch_type_counts(accepted), f"{replay}/counts", batch_id, fold=add_type_counts)

    run_stream(with_parsed_fields(messages), handle, f"{replay}/checkpoint")
    counts = add_type_counts(read_batches(spark, f"{replay}/counts", TYPE_COUNT_SCHEMA))
    write_batch(history_cells(counts), StoreSinks(sink_root).history, 0, run=run)


def read_counts_topic(spark: SparkSession, sink_root: str) -> DataFrame:
    return read_batches(spark, StoreSinks(sink_root).counts_topic, COUNTS_MESSAGE_SCHEMA)


def read_rejects(spark: SparkSession, sink_root: str) -> DataFrame:
    return read_batches(spark, StoreSinks(sink_root).rejects, REJECT_SCHEMA)


def total_type_counts(history: DataFrame) -> DataFrame:
    """``event_type, event_count``: the stored per-batch counts summed over batches."""
    return history.groupBy(F.col("qualifier").alias("event_type")).agg(
        F.sum(F.col("value").cast("bigint")).alias("event_count")
    )


def arrival_batch_counts(messages: DataFrame, seconds: int = 2) -> DataFrame:
    """Per-batch counts of stored messages, batched by arrival as the stream job batches
    them live: each message belongs to the ``seconds`` interval holding its append time.

    ``batch_end, row_key, kind, key, event_count``: ``kind`` is ``event_type``
    (accepted messages by type text) or ``category`` (views by top-level
    category, blank categories skipped). Counts restart in every batch.
    """
    parsed = with_parsed_fields(messages).where(F.col("problem").isNull())
    rows = parsed.select(
        F.timestamp_millis(batch_end_millis("timestamp", seconds)).alias("batch_end"),
        F.col("fields.event_type").alias("event_type"),
        F.col("fields.category_code").alias("category_code"),
    )
    types = rows.groupBy("batch_end", F.lit("event_type").alias("kind"), F.col("event_type").alias("key")).agg(
        F.count(F.lit(1)).alias("event_count")
    )
    views = rows.where((F.col("event_type") == VIEW) & has_text("category_code"))
    cats = views.groupBy(
        "batch_end", F.lit("category").alias("kind"), top_level_category("category_code").alias("key")
    ).agg(F.count(F.lit(1)).alias("event_count"))
    both = types.unionByName(cats)
    return both.select(
        "batch_end", row_key_of_millis(F.unix_millis("batch_end")).alias("row_key"), "kind", "key", "event_count"
    )
