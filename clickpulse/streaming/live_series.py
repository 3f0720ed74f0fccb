"""The live chart's series from the counts topic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickpulse.operators.ordering import top_n
from clickpulse.schema import COUNTS_KEY, LIVE_POINTS
from clickpulse.sources.messages import with_decoded_counts
from clickpulse.streaming.batches import read_batches, run_stream, write_batch

POINT_SCHEMA = "seq long, point_time timestamp, views long, carts long, purchases long"


def counts_points(messages: DataFrame, key: str = COUNTS_KEY) -> DataFrame:
    """``seq, point_time, views, carts, purchases`` for every counts message that is a
    point: keyed ``key`` exactly and holding a JSON object."""
    points = with_decoded_counts(messages.where(F.col("key") == key)).where(F.col("views").isNotNull())
    return points.select(F.col("offset").alias("seq"), F.col("timestamp").alias("point_time"), "views", "carts", "purchases")


def run_series_table(stream: DataFrame, table_dir: str, checkpoint: str, *, available_now: bool = True):
    """Keep the latest points of the counts stream in a table that readers can query at any time.

    Each batch writes the table anew, with at most ``LIVE_POINTS`` rows, however long the stream runs.
    Without ``available_now`` the returned query keeps the table current until stopped.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        kept = read_batches(batch.sparkSession, table_dir, POINT_SCHEMA)
        latest = latest_points(kept.unionByName(counts_points(batch)))
        write_batch(latest.coalesce(1), table_dir, batch_id, replace=True)

    return run_stream(stream, handle, checkpoint, available_now=available_now, processing_time="2 seconds")


def latest_points(points: DataFrame, n: int = LIVE_POINTS) -> DataFrame:
    """The ``n`` points with the greatest ``seq``, oldest first by ``seq``."""
    return top_n(points, n, [F.col("seq").desc()]).drop("position").orderBy("seq")


def read_live_series(spark: SparkSession, table_dir: str, n: int = LIVE_POINTS) -> DataFrame:
    """The latest ``n`` points, at most ``LIVE_POINTS``."""
    return latest_points(read_batches(spark, table_dir, POINT_SCHEMA), n)
