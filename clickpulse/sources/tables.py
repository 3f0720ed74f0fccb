"""Parquet tables of the shop, one file or folder per table below a common folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Batch read of one table. Only the columns and rows a plan uses are read:
    Catalyst prunes the parquet schema and pushes filters into the scan."""
    return spark.read.parquet(table_path(tables_dir, name))
