"""Topic messages: the envelope ``(partition, offset, timestamp, key, value)``.

The transport is a choice. A Kafka topic is read with Spark's Kafka source;
a folder of parquet files in the envelope schema serves where no broker is
at hand and for backfills.  Batch and streaming reads give the same columns.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickpulse.functions.json import counts_fields, message_problem, parse_message_fields, typed_event_columns
from clickpulse.schema import ENVELOPE_SCHEMA

ENVELOPE_COLUMNS = ["partition", "offset", "timestamp", "key", "value"]


def _from_kafka(df: DataFrame) -> DataFrame:
    return df.select(
        F.col("partition").cast("int"),
        F.col("offset").cast("bigint"),
        F.col("timestamp"),
        F.col("key").cast("string"),
        F.col("value").cast("string"),
    )


def _is_file(spark: SparkSession, location: str) -> bool:
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(location)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(path) and fs.getFileStatus(path).isFile()


def read_envelope_stream(
    spark: SparkSession,
    location: str,
    *,
    transport: str = "parquet",
    file_glob: str | None = None,
    max_files_per_trigger: int | None = None,
    max_offsets_per_trigger: int | None = None,
    kafka_servers: str | None = None,
    more_fields: tuple[T.StructField, ...] = (),
) -> DataFrame:
    """Stream a topic from its earliest message.

    ``transport='kafka'``: ``location`` is the topic, ``kafka_servers`` the
    brokers; the start is ``earliest`` and a checkpoint resumes from there on.
    ``transport='parquet'``: ``location`` is a folder of envelope files taken
    oldest first, or a single such file; ``file_glob`` selects file names inside the folder, and
    ``more_fields`` are further columns of the files.
    """
    if transport == "kafka":
        reader = (
            spark.readStream.format("kafka")
            .option("kafka.bootstrap.servers", kafka_servers)
            .option("subscribe", location)
            .option("startingOffsets", "earliest")
            .option("failOnDataLoss", "true")
        )
        if max_offsets_per_trigger:
            reader = reader.option("maxOffsetsPerTrigger", max_offsets_per_trigger)
        return _from_kafka(reader.load())
    if _is_file(spark, location):
        # Streams read folders only.
        location, name = location.rsplit("/", 1)
        file_glob = re.sub(r"([\\*?\[\]{}])", r"\\\1", name)
    reader = spark.readStream.schema(T.StructType([*ENVELOPE_SCHEMA, *more_fields])).option("latestFirst", False)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(location).select(*ENVELOPE_COLUMNS, *(f.name for f in more_fields))


def _computed_once(value: Column) -> Column:
    """The value from a generator, whose result Spark never computes anew for each later use."""
    return F.explode(F.array(value))


def with_parsed_fields(messages: DataFrame) -> DataFrame:
    """Adds ``fields`` (the event fields as text) and ``problem`` (null when accepted); each message is parsed once."""
    parsed = messages.select("*", _computed_once(parse_message_fields("value")).alias("fields"))
    return parsed.withColumn("problem", message_problem("value", "fields"))


def with_decoded_counts(messages: DataFrame) -> DataFrame:
    """Adds ``views``, ``carts`` and ``purchases`` of counts messages, nulls where the value is not a JSON object."""
    counts = messages.select("*", _computed_once(counts_fields("value")).alias("counts"))
    columns = {"views": F.col("counts.view"), "carts": F.col("counts.cart"), "purchases": F.col("counts.purchase")}
    return counts.withColumns(columns).drop("counts")


def accepted(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.col("problem").isNull())


def rejected_messages(messages: DataFrame) -> DataFrame:
    """Messages that cannot be counted, with the reason: ``malformed`` or ``no_event_type``."""
    return with_parsed_fields(messages).where(F.col("problem").isNotNull()).select(
        "partition", "offset", "value", F.col("problem").alias("reason")
    )


def parse_event_messages(messages: DataFrame, keep: tuple[str, ...] = ("partition", "offset")) -> DataFrame:
    """Accepted messages as typed events: the ``keep`` envelope columns, the nine
    fields (ids exact or null, bad numbers null) and ``event_ts``."""
    return accepted(with_parsed_fields(messages)).select(*keep, *typed_event_columns("fields"))


def message_event_fields(messages: DataFrame, names: tuple[str, ...], keep: tuple[str, ...] = ()) -> DataFrame:
    """Accepted messages with only the named fields, as sent (text, null when missing)."""
    return accepted(with_parsed_fields(messages)).select(
        *keep, *[F.col("fields").getField(n).alias(n) for n in names]
    )
