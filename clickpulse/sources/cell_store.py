"""A cell table on shared storage, as the report and history stores use it.

Layout: ``<root>/generation=<n>-<token>/`` folders of parquet cells. Writes
append cells, each stamped with its write time, to the current generation;
readers take the latest version of each cell. ``reset`` starts a new, empty
generation, so a reset never deletes data a reader may be using. A
generation becomes current only once its ``_COMMITTED`` marker exists; a
generation folder left half-written by a failed run is never reused or
removed, only passed over.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickpulse.schema import CELL_SCHEMA

_MARKER = "_COMMITTED"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath, jvm


def _committed(spark: SparkSession, root: str) -> dict[int, str]:
    """Generation number -> folder, for committed generations."""
    fs, hpath, jvm = _fs(spark, f"{root}/generation=*/{_MARKER}")
    found: dict[int, str] = {}
    for status in fs.globStatus(hpath) or []:
        folder = status.getPath().getParent()
        gen = int(folder.getName().split("=", 1)[1].split("-", 1)[0])
        if gen not in found or folder.toString() < found[gen]:
            found[gen] = folder.toString()
    return found


def _generations(spark: SparkSession, root: str) -> list[int]:
    return sorted(_committed(spark, root))


def _new_folder(root: str, gen: int) -> str:
    return f"{root}/generation={gen:06d}-{uuid.uuid4().hex[:12]}"


def _folder(spark: SparkSession, root: str, gen: int) -> str:
    return _committed(spark, root)[gen]


def _mark(spark: SparkSession, folder: str) -> None:
    fs, hpath, jvm = _fs(spark, folder)
    fs.mkdirs(hpath)
    fs.create(jvm.org.apache.hadoop.fs.Path(hpath, _MARKER), True).close()


def current_generation(spark: SparkSession, root: str) -> int | None:
    gens = _generations(spark, root)
    return gens[-1] if gens else None


def reset_table(spark: SparkSession, root: str) -> str:
    """Start a new empty generation and make it current; returns its folder."""
    gen = (current_generation(spark, root) or 0) + 1
    folder = _new_folder(root, gen)
    spark.createDataFrame([], CELL_SCHEMA).write.mode("errorifexists").parquet(folder)
    _mark(spark, folder)
    return folder


def write_cells(spark: SparkSession, root: str, cells: DataFrame) -> None:
    """Append cells ``(row_key, family, qualifier, value)`` to the current generation,
    stamped with one write time for the whole write."""
    gen = current_generation(spark, root)
    if gen is None:
        reset_table(spark, root)
        gen = current_generation(spark, root)
    stamped = cells.select("row_key", "family", "qualifier", "value", F.current_timestamp().alias("cell_ts"))
    stamped.write.mode("append").parquet(_folder(spark, root, gen))


def replace_cells(spark: SparkSession, root: str, cells: DataFrame) -> None:
    """Write ``cells`` as a new generation and make it current in one step."""
    gen = (current_generation(spark, root) or 0) + 1
    folder = _new_folder(root, gen)
    stamped = cells.select("row_key", "family", "qualifier", "value", F.current_timestamp().alias("cell_ts"))
    stamped.write.mode("errorifexists").parquet(folder)
    _mark(spark, folder)


def read_cells(spark: SparkSession, root: str) -> DataFrame:
    """All cell versions of the current generation."""
    gen = current_generation(spark, root)
    if gen is None:
        return spark.createDataFrame([], CELL_SCHEMA)
    return spark.read.schema(CELL_SCHEMA).parquet(_folder(spark, root, gen))


def has_generation(spark: SparkSession, root: str, gen: int) -> bool:
    return gen in _generations(spark, root)


def read_generation_before(spark: SparkSession, root: str, gen: int) -> DataFrame:
    """Cells of the latest committed generation older than ``gen``."""
    older = [g for g in _generations(spark, root) if g < gen]
    if not older:
        return spark.createDataFrame([], CELL_SCHEMA)
    return spark.read.schema(CELL_SCHEMA).parquet(_folder(spark, root, older[-1]))


def write_generation(spark: SparkSession, root: str, gen: int, cells: DataFrame) -> None:
    """Write ``cells`` as generation ``gen`` and commit it; a committed generation is kept."""
    if has_generation(spark, root, gen):
        return
    folder = _new_folder(root, gen)
    stamped = cells.select("row_key", "family", "qualifier", "value", F.current_timestamp().alias("cell_ts"))
    stamped.write.mode("errorifexists").parquet(folder)
    _mark(spark, folder)
