"""Subscribing to the topics: every message once, from the earliest, resumable."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickpulse.session import new_work_dir
from clickpulse.sources.messages import read_envelope_stream
from clickpulse.sources.tables import table_path
from clickpulse.streaming.batches import run_to_files


def table_stream(spark: SparkSession, tables_dir: str, name: str, **options) -> DataFrame:
    """A stored topic table, one file or a folder of files, read as a stream."""
    return read_envelope_stream(spark, table_path(tables_dir, name), **options)


def counts_with_text_key(stream: DataFrame) -> DataFrame:
    """Counts messages with a missing key as the empty string; the value kept as text."""
    return stream.select("partition", "offset", "timestamp", F.coalesce("key", F.lit("")).alias("key"), "value")


def copy_topic(stream: DataFrame, out_dir: str, checkpoint: str) -> None:
    """Deliver a topic into a parquet folder exactly once; a rerun with the same
    checkpoint resumes after the last delivered message."""
    run_to_files(stream, out_dir, checkpoint)


def _subscribe(spark: SparkSession, tables_dir: str, name: str, shape) -> DataFrame:
    work = new_work_dir(spark, f"{name}-subscription")
    copy_topic(shape(table_stream(spark, tables_dir, name)), f"{work}/messages", f"{work}/checkpoint")
    return spark.read.parquet(f"{work}/messages")


def event_stream_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every event message once, envelope unchanged, as delivered by a subscription."""
    return _subscribe(spark, tables_dir, "event_messages", lambda s: s)


def counts_stream_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every counts message once, key as text with a missing key as ``''``."""
    return _subscribe(spark, tables_dir, "count_messages", counts_with_text_key)
