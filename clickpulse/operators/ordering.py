"""Positions in a total order, without moving a whole table into one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickpulse.session import ensure_rdd_checkpoint_dir


def with_positions(df: DataFrame, order: list[Column], name: str = "position") -> DataFrame:
    """Adds a 1-based position in ``order``, which must be a total order.

    The rows are range-partitioned and sorted by ``order``; each row's position
    is its index within its partition plus the sizes of all earlier partitions.
    Only the partition sizes (one row per partition) meet in a single task.
    The tagged rows are checkpointed once, so the sizes and the rows come from
    the same partitioning even if a partition has to be recomputed.
    """
    ensure_rdd_checkpoint_dir(df.sparkSession)
    ordered = df.repartitionByRange(*order).sortWithinPartitions(*order)
    tagged = ordered.select(
        "*", F.spark_partition_id().alias("_pid"), F.monotonically_increasing_id().alias("_mid")
    ).checkpoint()
    sizes = tagged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.select(
        "_pid", (F.sum("_n").over(Window.orderBy("_pid")) - F.col("_n")).alias("_offset")
    )
    local_index = F.col("_mid") - F.shiftleft(F.col("_pid").cast("bigint"), 33)
    return (
        tagged.join(F.broadcast(offsets), "_pid")
        .withColumn(name, (F.col("_offset") + local_index + 1).cast("int"))
        .drop("_pid", "_mid", "_offset")
    )


def top_n(df: DataFrame, n: int, order: list[Column], name: str = "position") -> DataFrame:
    """The first ``n`` rows in ``order`` with their 1-based position.

    Plans as a take-ordered: each partition keeps its best ``n`` rows and only
    those are merged, so the final step handles at most ``n`` per partition.
    """
    best = df.orderBy(*order).limit(n)
    return best.withColumn(name, F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_n_per_group(df: DataFrame, n: int, group: list[str], order: list[Column], name: str = "rank") -> DataFrame:
    """The first ``n`` rows of each group in ``order``, ranked from 1.

    The rank filter lets Spark place a group limit before the shuffle, so each
    group's window sees at most ``n`` rows per input partition.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(name, F.row_number().over(w).cast("int")).where(F.col(name) <= n)
