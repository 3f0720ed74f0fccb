"""The batch job: CSV export files in, the stored brand report out.

Steps: read the files with the fixed schema (header skipped, fields bound by
position), register the events under a view name for SQL, print the schema
and the three brand rankings, reset the report store, and write one report
cell per brand and non-null count.

The events are scanned once: the per-type, per-brand counts are computed in
one SQL aggregation, kept, and both the printed rankings and the stored
report are taken from them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickpulse.schema import METRIC_OF_TYPE, REPORT_METRICS, REPORT_TYPES
from clickpulse.sources import cell_store
from clickpulse.sources.cells import decode_report_cells, encode_report_cells
from clickpulse.sources.csv_files import read_event_csv

EVENTS_VIEW = "shop_events_csv"

TYPE_BRAND_COUNTS_SQL = f"""
SELECT event_type, brand, count(event_type) AS n
FROM {EVENTS_VIEW}
WHERE event_type IN (:view, :cart, :purchase)
GROUP BY event_type, brand
"""


def type_brand_counts(spark: SparkSession) -> DataFrame:
    """Counts per report type and brand over the registered events view."""
    view, cart, purchase = REPORT_TYPES
    return spark.sql(TYPE_BRAND_COUNTS_SQL, args={"view": view, "cart": cart, "purchase": purchase})


def ranking(counts: DataFrame, event_type: str) -> DataFrame:
    """One brand ranking from the shared counts, largest first, ties by brand."""
    name = METRIC_OF_TYPE[event_type]
    return (
        counts.where(F.col("event_type") == event_type)
        .select("brand", F.col("n").alias(name))
        .orderBy(F.col(name).desc(), F.col("brand").asc_nulls_first())
    )


def report_from_counts(counts: DataFrame) -> DataFrame:
    """``brand`` and the three counts (null for none); the null brand is left out."""
    rows = counts.where(F.col("brand").isNotNull())
    return rows.groupBy("brand").agg(
        *[F.max(F.when(F.col("event_type") == t, F.col("n"))).alias(METRIC_OF_TYPE[t]) for t in REPORT_TYPES]
    )


def run_brand_report_job(
    spark: SparkSession, csv_path: str | list[str], report_root: str, *, show: bool = True, recursive: bool = False
) -> DataFrame:
    """Run the batch job over the CSV files at ``csv_path``; returns the stored report."""
    events = read_event_csv(spark, csv_path, recursive=recursive)
    events.createOrReplaceTempView(EVENTS_VIEW)
    counts = type_brand_counts(spark).persist()
    try:
        if show:
            events.printSchema()
            for t in REPORT_TYPES:
                ranking(counts, t).show(20, truncate=False)
        cell_store.reset_table(spark, report_root)
        cell_store.write_cells(spark, report_root, encode_report_cells(report_from_counts(counts)))
    finally:
        counts.unpersist()
    return read_report(spark, report_root)


def read_report(spark: SparkSession, report_root: str) -> DataFrame:
    """The current report of a store: ``brand`` and the three counts."""
    return decode_report_cells(cell_store.read_cells(spark, report_root)).select("brand", *REPORT_METRICS)
