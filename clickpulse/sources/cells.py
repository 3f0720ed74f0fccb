"""Cell stores: the report store (row = brand) and the history store (row = batch time).

A cell is ``(row_key, family, qualifier, value, cell_ts)``; a cell written
again gets a newer ``cell_ts`` and the latest version is the current one.
Values are counts written as decimal text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickpulse.functions.times import row_key_millis
from clickpulse.functions.values import cell_count
from clickpulse.schema import HISTORY_FAMILY, REPORT_FAMILY, REPORT_METRICS, REPORT_TYPES


def _latest_per_qualifier(cells: DataFrame, key: str, qualifiers, names, count_col) -> DataFrame:
    """One aggregation per row key: for each qualifier the count of the cell with the
    latest ``cell_ts`` (the greatest count when several share it)."""
    aggs = []
    for qualifier, name in zip(qualifiers, names):
        version = F.when(F.col("qualifier") == qualifier, F.struct(F.col("cell_ts").alias("ts"), count_col.alias("n")))
        aggs.append(F.max(version).getField("n").alias(name))
    return cells.groupBy(key).agg(*aggs)


def decode_report_cells(cells: DataFrame) -> DataFrame:
    """The stored brand report: ``brand, view_count, cart_count, purchase_count``.

    Only family ``report`` and the three metric qualifiers count; a value that is
    not an integer, or a missing cell, gives null.
    """
    report = cells.where((F.col("family") == REPORT_FAMILY) & F.col("qualifier").isin(*REPORT_METRICS))
    return _latest_per_qualifier(report, "row_key", REPORT_METRICS, REPORT_METRICS, cell_count("value")).withColumnRenamed(
        "row_key", "brand"
    )


def decode_history_cells(cells: DataFrame) -> DataFrame:
    """The stored count history: ``batch_end, views, carts, purchases``.

    Only family ``events`` and well-formed ``<millis> ms`` row keys count; every
    such row key gives a row, and an invalid value or a missing cell counts 0.
    """
    history = cells.where(F.col("family") == HISTORY_FAMILY).withColumn("millis", row_key_millis("row_key"))
    history = history.where(F.col("millis").isNotNull())
    decoded = _latest_per_qualifier(
        history, "millis", REPORT_TYPES, ("views", "carts", "purchases"), F.coalesce(cell_count("value"), F.lit(0))
    )
    return decoded.select(
        F.timestamp_millis("millis").alias("batch_end"),
        *[F.coalesce(F.col(c), F.lit(0)).alias(c) for c in ("views", "carts", "purchases")],
    )


def encode_report_cells(report: DataFrame, metrics=REPORT_METRICS, family: str = REPORT_FAMILY) -> DataFrame:
    """Report rows to cells: one text cell per brand and metric with a count above zero.

    Null brands are left out (a store row needs a key).
    """
    stack = ", ".join(f"'{m}', `{m}`" for m in metrics)
    cells = report.where(F.col("brand").isNotNull()).select(
        F.col("brand").alias("row_key"), F.expr(f"stack({len(metrics)}, {stack}) as (qualifier, n)")
    )
    return cells.where(F.col("n") > 0).select(
        "row_key", F.lit(family).alias("family"), "qualifier", F.col("n").cast("string").alias("value")
    )


def latest_cells(cells: DataFrame) -> DataFrame:
    """The current version of every cell: the one with the latest ``cell_ts``."""
    newest = F.max(F.struct(F.col("cell_ts"), F.col("value"))).alias("v")
    return cells.groupBy("row_key", "family", "qualifier").agg(newest).select(
        "row_key", "family", "qualifier", F.col("v.value").alias("value"), F.col("v.cell_ts").alias("cell_ts")
    )


def put_column(cells: DataFrame, counts: DataFrame, metric: str, family: str = REPORT_FAMILY) -> DataFrame:
    """Cells after writing fresh counts of one metric: each brand with a count gets a
    new cell for ``metric``; every other current cell is kept as it was."""
    fresh = counts.where(F.col("brand").isNotNull()).select(
        F.col("brand").alias("row_key"),
        F.lit(family).alias("family"),
        F.lit(metric).alias("qualifier"),
        F.col(metric).cast("string").alias("value"),
    )
    current = latest_cells(cells).drop("cell_ts")
    kept = current.join(fresh.select("row_key", "family", "qualifier"), ["row_key", "family", "qualifier"], "left_anti")
    return kept.unionByName(fresh)
