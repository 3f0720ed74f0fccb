"""Connected components of a link table, kept distributed throughout."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickpulse.session import ensure_rdd_checkpoint_dir


def free_finished_steps(spark: SparkSession) -> None:
    """Lets Spark delete the shuffle files of finished steps: it does so only when the driver collects garbage."""
    spark.sparkContext._jvm.System.gc()


def _each(links: DataFrame, *ends: tuple[Column, Column]) -> DataFrame:
    """Rows ``(u, v)``, one for each of ``ends`` per link."""
    return links.select(F.inline(F.array(*(F.struct(a.alias("u"), b.alias("v")) for a, b in ends))))


def _all_stars(links: DataFrame) -> bool:
    """Whether every ``u`` has a single ``v``, and no ``v`` is a ``u`` itself."""
    ends = _each(links, (F.col("u"), F.lit(1)), (F.col("v"), F.lit(0)))
    return ends.groupBy("u").agg(F.sum("v").alias("n"), F.min("v").alias("least")).where("n > least").count() == 0


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of the links ``(a, b)``; the component is its smallest node.

    Alternates two steps until every node links to its component alone: every
    node hands its larger neighbours, then its smaller ones, over to its smallest
    neighbour. The minimum is pre-aggregated and joined back, so a node with very many links
    never meets in one task. Each step's links go to the shared checkpoint
    folder, which keeps plans short and survives lost executors. Links with a
    null end are ignored; nodes without links are not returned.
    """
    ensure_rdd_checkpoint_dir(links.sparkSession)
    now = (
        links.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct().checkpoint()
    )
    while True:
        both = _each(now, (F.col("u"), F.col("v")), (F.col("v"), F.col("u")))
        least = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        large = both.join(least, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = _each(large.join(least, "u"), (F.col("v"), F.col("m")), (F.col("u"), F.col("m")))
        now = small.where("u <> v").distinct().checkpoint()
        free_finished_steps(links.sparkSession)
        if _all_stars(now):
            break
    members = now.select(F.col("u").alias("node"), F.col("v").alias("component"))
    return members.unionByName(now.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct())
