"""Buyers scored by their purchases, and the product table of the shop."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickpulse.functions.text import has_text
from clickpulse.functions.times import parse_event_time
from clickpulse.operators.ordering import with_positions
from clickpulse.schema import PURCHASE
from clickpulse.session import ensure_rdd_checkpoint_dir

SCORES = 5


def _score(buyers: DataFrame, n: int, measure: Column) -> Column:
    """1 to SCORES by the share of buyers with a smaller measure.

    The share passes k / SCORES exactly when the measure exceeds the value at one
    position of the ordered buyers, so a few such values are all that is needed.
    """
    places = [-(-k * n // SCORES) for k in range(1, SCORES)]
    # The user id spreads buyers with equal values over the sorted partitions.
    placed = with_positions(buyers.select(measure.alias("value"), "user_id"), [F.col("value"), F.col("user_id")])
    values = dict(placed.where(F.col("position").isin(places)).select("position", "value").collect())
    return sum(((measure > F.lit(values[place])).cast("int") for place in places if n), F.lit(1))


def customer_rfm_scores(events: DataFrame) -> DataFrame:
    """Per buyer the latest purchase, the number of purchases and the sum spent, each scored from 1 to 5.

    Prices are summed as decimals, so the order of rows changes nothing; missing prices,
    NaN and amounts beyond 20 digits add nothing.
    """
    ensure_rdd_checkpoint_dir(events.sparkSession)
    bought = events.where((F.col("event_type") == PURCHASE) & F.col("user_id").isNotNull())
    bought = bought.select("user_id", parse_event_time("event_time").alias("ts"), F.col("price").try_cast("decimal(28,8)").alias("price"))
    buyers = bought.where("ts IS NOT NULL").groupBy("user_id").agg(
        F.max("ts").alias("last_purchase"),
        F.count(F.lit(1)).alias("purchases"),
        F.coalesce(F.round(F.sum("price"), 2).cast("double"), F.lit(0.0)).alias("spent"),
    )
    buyers = buyers.checkpoint()
    n = buyers.count()
    measures = {"recency": F.unix_micros("last_purchase"), "frequency": F.col("purchases"), "monetary": F.col("spent")}
    return buyers.select("*", *(_score(buyers, n, measure).cast("int").alias(name) for name, measure in measures.items()))


def product_catalog(events: DataFrame) -> DataFrame:
    """Per product its current category, brand and price, and when it was first and last seen.

    Each of the four is the value at the latest time that has one, the greatest of several.
    Events are first reduced to the distinct descriptions of a product, so a product with very
    many events reaches the second step as a few rows.
    """
    described = ["category_id", "category_code", "brand", "price"]
    times = events.where(F.col("product_id").isNotNull()).select("product_id", *described, parse_event_time("event_time").alias("ts"))
    seen = times.where("ts IS NOT NULL").groupBy("product_id", *described).agg(F.min("ts").alias("first"), F.max("ts").alias("last"))
    given = {name: F.col(name).isNotNull() for name in described}
    given |= {"category_code": has_text("category_code"), "price": F.col("price").isNotNull() & ~F.isnan("price")}
    return seen.groupBy("product_id").agg(
        *(F.max(F.when(given[name], F.struct("last", name)))[name].alias(name) for name in described),
        F.min("first").alias("first_seen"),
        F.max("last").alias("last_seen"),
    )
