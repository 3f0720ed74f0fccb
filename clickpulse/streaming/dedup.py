"""Removing repeated deliveries from the event stream.

Two streaming queries over the same topic:

* the distinct-message table: ``dropDuplicates`` on the value keeps each value
  the first time it arrives and writes it once to a file sink; the state holds
  a 256-bit hash of every value seen (RocksDB state store), so it grows by 32
  bytes per distinct message, and a batch costs lookups of its own values only;
* delivery counts: per micro-batch, each value's first arrival and number of
  deliveries, written once per batch id and combined when read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickpulse.sources.messages import read_envelope_stream, with_parsed_fields
from clickpulse.streaming.batches import read_batches, run_stream, run_to_files, write_batch

PROVIDER_SETTING = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"

PARTIAL_SCHEMA = T.StructType(
    [
        T.StructField("value", T.StringType()),
        T.StructField("first_timestamp", T.TimestampType()),
        T.StructField("deliveries", T.LongType()),
        T.StructField("batch_id", T.LongType()),
    ]
)


def delivery_partials(parsed: DataFrame) -> DataFrame:
    """Accepted messages of a batch grouped by value: first arrival and deliveries."""
    accepted = parsed.where(F.col("problem").isNull())
    return accepted.groupBy("value").agg(
        F.min("timestamp").alias("first_timestamp"), F.count(F.lit(1)).alias("deliveries")
    )


def combine_deliveries(partials: DataFrame) -> DataFrame:
    """One row per distinct value over all batches."""
    return partials.groupBy("value").agg(
        F.min("first_timestamp").alias("first_timestamp"), F.sum("deliveries").cast("bigint").alias("deliveries")
    )


def distinct_messages(parsed: DataFrame) -> DataFrame:
    """Each accepted value once, with the arrival time of the delivery kept."""
    accepted = parsed.where(F.col("problem").isNull()).select("value", F.col("timestamp").alias("arrival"))
    return accepted.withColumn("digest", F.unhex(F.sha2("value", 256))).dropDuplicates(["digest"]).drop("digest")


def run_dedup(spark: SparkSession, source: str, out_root: str, *, available_now: bool = True, **source_options):
    """Run both queries until the available messages are consumed (or continuously)."""
    parsed = with_parsed_fields(read_envelope_stream(spark, source, **source_options))
    before = spark.conf.get(PROVIDER_SETTING, None)
    spark.conf.set(PROVIDER_SETTING, ROCKSDB_PROVIDER)
    try:  # a query keeps the settings it started with
        run_to_files(
            distinct_messages(parsed), f"{out_root}/distinct", f"{out_root}/checkpoint-distinct", available_now=available_now
        )
    finally:
        if before is None:
            spark.conf.unset(PROVIDER_SETTING)
        else:
            spark.conf.set(PROVIDER_SETTING, before)

    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch(delivery_partials(batch), f"{out_root}/deliveries", batch_id)

    return run_stream(parsed, handle, f"{out_root}/checkpoint", available_now=available_now, processing_time="2 seconds")


def read_deduplicated(spark: SparkSession, out_root: str) -> DataFrame:
    """``value, first_timestamp, deliveries`` over everything consumed so far."""
    return combine_deliveries(read_batches(spark, f"{out_root}/deliveries", PARTIAL_SCHEMA))


def read_distinct_table(spark: SparkSession, out_root: str) -> DataFrame:
    """The distinct-message table: each accepted value once."""
    return spark.read.parquet(f"{out_root}/distinct")
