"""Products that are viewed together.

Sessions of ordinary length count every pair of their products. A crawler's session can
hold most of the catalogue, so its pairs are never formed: products that occur in the
same long sessions share that part of their counts with every other product, and only the
first few of such a group can reach a list on the strength of it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickpulse.operators.ordering import top_n_per_group
from clickpulse.schema import VIEW
from clickpulse.session import new_work_dir

RELATED = 5
# Sessions with more distinct products count as long.
LONG_SESSION = 500

# Pairs that one task forms, about; it holds the distinct ones in memory.
TASK_PAIRS = 2_000_000

_VIEWED = "user_session string, product_id long, long boolean"


def _viewed(events: DataFrame, long_session: int) -> DataFrame:
    """Each product once per session, and whether the session is long."""
    views = events.where((F.col("event_type") == VIEW) & F.col("product_id").isNotNull() & F.col("user_session").isNotNull())
    viewed = views.select("user_session", "product_id").distinct()
    sizes = viewed.groupBy("user_session").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > long_session)
    marks = sizes.select("user_session", F.lit(True).alias("long"))
    return viewed.join(marks, "user_session", "left").na.fill(False, ["long"])


def _pairs(viewed: DataFrame, key: str, item: str) -> DataFrame:
    """``item, other, shared``: in how many ``key`` values two different items meet."""
    sizes = viewed.groupBy(key).agg(F.count(F.lit(1)).alias("n"))
    pairs = sizes.agg(F.sum(F.col("n") * F.col("n"))).first()[0] or 0
    # Dealt out by the pairs to come: a small part of the views can hold very many.
    viewed = viewed.repartition(max(viewed.sparkSession.sparkContext.defaultParallelism, -(-pairs // TASK_PAIRS)), key)
    other = viewed.select(F.col(key), F.col(item).alias("other"))
    met = viewed.select(key, item).join(other, key).groupBy(item, "other")
    return met.agg(F.count(F.lit(1)).alias("shared"))


def related_products(events: DataFrame, n: int = RELATED, long_session: int = LONG_SESSION) -> DataFrame:
    """For each product the ``n`` others that share most sessions with it, ties to the smaller id.

    Returns ``product_id, related_product_id, position, shared_sessions``. Repeated views in a
    session count once.
    """
    spark, work = events.sparkSession, new_work_dir(events.sparkSession, "related")
    _viewed(events, long_session).write.parquet(f"{work}/viewed")
    viewed = spark.read.schema(_VIEWED).parquet(f"{work}/viewed")
    near = _pairs(viewed.where("not long"), "user_session", "product_id").where("product_id <> other")
    in_long = viewed.where("long")
    if in_long.isEmpty():
        scores = near
    else:
        # Two hashes stand for the set of long sessions of a product, in whatever order they come.
        digests = [F.bit_xor(F.xxhash64("user_session", F.lit(seed))) for seed in (1, 2)]
        groups = in_long.groupBy("product_id").agg(F.struct(*digests).alias("grp"))
        groups.write.parquet(f"{work}/groups")
        groups = spark.read.schema(groups.schema).parquet(f"{work}/groups")
        sessions = in_long.join(groups, "product_id").select("user_session", "grp").distinct()
        shared = _pairs(sessions, "user_session", "grp").withColumnRenamed("shared", "long_shared")
        # One more than asked for, as a product is in its own group.
        members = top_n_per_group(groups, n + 1, ["grp"], [F.col("product_id").asc()]).select(
            F.col("grp").alias("other"), F.col("product_id").alias("related")
        )
        best = [F.col("long_shared").desc(), F.col("related").asc()]
        listed = top_n_per_group(shared.join(members, "other"), n + 1, ["grp"], best)
        far = groups.join(listed, "grp").select("product_id", F.col("related").alias("other"), F.col("long_shared").alias("shared"))
        own = near.join(groups, "product_id", "left").join(
            groups.select(F.col("product_id").alias("other"), F.col("grp").alias("other_grp")), "other", "left"
        )
        long_shared = shared.withColumnRenamed("other", "other_grp")
        near = own.join(long_shared, ["grp", "other_grp"], "left").select(
            "product_id", "other", (F.col("shared") + F.coalesce("long_shared", F.lit(0))).alias("shared")
        )
        # A pair found both ways has its whole count in ``near``.
        scores = near.unionByName(far).where("product_id <> other").groupBy("product_id", "other").agg(F.max("shared").alias("shared"))
    ranked = top_n_per_group(scores, n, ["product_id"], [F.col("shared").desc(), F.col("other").asc()], "position")
    return ranked.select("product_id", F.col("other").alias("related_product_id"), "position", F.col("shared").alias("shared_sessions"))
