"""Loading CSV export files into a typed event table, new files only.

Table layout below ``table_root``:

* ``events/load=<id>/event_date=<day>/``: valid lines, typed, partitioned by
  the UTC date of the event;
* ``quarantine/load=<id>/``: invalid lines with file, line number and reason;
* ``ledger/load=<id>/``: the files of the load; written last, its
  ``_SUCCESS`` marker commits the load.

Readers take only committed loads, so a run that stops half way leaves no
visible rows, and the rerun loads the same files again under a new id.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickpulse.functions.times import parse_event_time, utc_date
from clickpulse.sources.csv_files import line_problem, split_lines, typed_field_columns

_DONE = "_SUCCESS"


def _committed_loads(spark: SparkSession, table_root: str) -> list[str]:
    jvm = spark.sparkContext._jvm
    Path = jvm.org.apache.hadoop.fs.Path
    ledger = Path(f"{table_root}/ledger")
    fs = ledger.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(ledger):
        return []
    loads = []
    for status in fs.listStatus(ledger):
        name = status.getPath().getName()
        if name.startswith("load=") and fs.exists(Path(status.getPath(), _DONE)):
            loads.append(name.split("=", 1)[1])
    return sorted(loads)


def loaded_files(spark: SparkSession, table_root: str) -> DataFrame:
    loads = _committed_loads(spark, table_root)
    if not loads:
        return spark.createDataFrame([], "file_name string")
    return spark.read.parquet(*[f"{table_root}/ledger/load={x}" for x in loads]).select("file_name")


def validated_lines(lines: DataFrame) -> DataFrame:
    """Data lines with their fields, the raw line and ``problem`` (null when valid)."""
    return split_lines(lines, keep_line=True).withColumn("problem", line_problem())


def valid_rows(checked: DataFrame) -> DataFrame:
    rows = checked.where(F.col("problem").isNull()).select("file_name", "line_no", *typed_field_columns())
    ts = parse_event_time("event_time")
    return rows.withColumn("event_ts", ts).withColumn("event_date", utc_date(ts))


def invalid_rows(checked: DataFrame) -> DataFrame:
    return checked.where(F.col("problem").isNotNull()).select(
        "file_name", "line_no", F.col("problem").alias("reason"), "line"
    )


def load_new_files(spark: SparkSession, lines: DataFrame, table_root: str) -> str | None:
    """Load the files of ``lines`` (a line table) not loaded before; returns the load id,
    or None when every file was loaded already."""
    new_lines = lines.join(loaded_files(spark, table_root), "file_name", "left_anti")
    files = new_lines.select("file_name").distinct()
    if files.isEmpty():
        return None
    load = uuid.uuid4().hex[:16]
    # The split lines feed two writes; keeping them spares a second parse.
    checked = validated_lines(new_lines).persist()
    try:
        valid_rows(checked).write.mode("errorifexists").partitionBy("event_date").parquet(
            f"{table_root}/events/load={load}"
        )
        invalid_rows(checked).write.mode("errorifexists").parquet(f"{table_root}/quarantine/load={load}")
    finally:
        checked.unpersist()
    files.write.mode("errorifexists").parquet(f"{table_root}/ledger/load={load}")
    return load


EVENT_TABLE_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("event_time", T.StringType()),
        T.StructField("event_type", T.StringType()),
        T.StructField("product_id", T.LongType()),
        T.StructField("category_id", T.LongType()),
        T.StructField("category_code", T.StringType()),
        T.StructField("brand", T.StringType()),
        T.StructField("price", T.DoubleType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("user_session", T.StringType()),
        T.StructField("event_ts", T.TimestampType()),
    ]
)


def read_loaded_events(spark: SparkSession, table_root: str) -> DataFrame:
    """Rows of every committed load; ``event_date`` and ``load`` are partition columns."""
    loads = _committed_loads(spark, table_root)
    if not loads:
        return spark.createDataFrame([], EVENT_TABLE_SCHEMA)
    paths = [f"{table_root}/events/load={x}" for x in loads]
    return spark.read.option("basePath", f"{table_root}/events").parquet(*paths)


def read_quarantine(spark: SparkSession, table_root: str) -> DataFrame:
    loads = _committed_loads(spark, table_root)
    if not loads:
        return spark.createDataFrame([], "file_name string, line_no bigint, reason string, line string")
    return spark.read.parquet(*[f"{table_root}/quarantine/load={x}" for x in loads])
