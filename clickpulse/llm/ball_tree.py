"""Exact top-k inner-product search with a ball tree per shard.

Vectors are dealt to shards of bounded size. In each shard a tree of balls bounds the
inner products below every node, and a query visits nodes by their upper bound until
none can beat its k-th score. Every query first searches one shard; the k-th score found
there goes along to the others, which then skip most of their trees.
"""

from __future__ import annotations

import heapq

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from clickpulse.session import ensure_rdd_checkpoint_dir
from clickpulse.sources.tables import read_table

TOP = 5
# Every so many-th vector, by its id, is a query.
QUERY_EVERY = 50
# Components become whole multiples of 1 / SCALE.
SCALE = 256

SHARD_ROWS = 16_384
QUERY_ROWS = 4_096
LEAF_ROWS = 64


class BallTree:
    """Rows of whole numbers (as double, exact below 2**53) with their ids."""

    def __init__(self, ids: np.ndarray, rows: np.ndarray):
        self.order, self.rows = np.arange(len(ids)), rows
        self.centres, self.radii, self.spans, self.children = [], [], [], []
        self._add(0, len(ids))
        self.ids, self.rows = ids[self.order], rows[self.order]
        self.centres, self.radii = np.array(self.centres), np.array(self.radii)

    def _add(self, lo: int, hi: int) -> int:
        own = self.rows[self.order[lo:hi]]
        centre = own.mean(0)
        away = np.sqrt(((own - centre) ** 2).sum(1))
        node = len(self.radii)
        self.centres.append(centre)
        self.radii.append(away.max())
        self.spans.append((lo, hi))
        self.children.append(())
        if hi - lo > LEAF_ROWS and away.max() > 0:
            # Halved along the line from the farthest row to the one farthest from that.
            far = own[away.argmax()]
            other = own[((own - far) ** 2).sum(1).argmax()]
            middle = (hi - lo) // 2
            self.order[lo:hi] = self.order[lo:hi][np.argpartition(own @ (other - far), middle)]
            self.children[node] = (self._add(lo, lo + middle), self._add(lo + middle, hi))
        return node

    def bounds(self, queries: np.ndarray) -> np.ndarray:
        """For each query and node, no inner product below the node is greater; a little slack covers rounding."""
        length = np.sqrt((queries**2).sum(1))[:, None]
        bounds = queries @ self.centres.T + length * self.radii
        return bounds + 1e-9 * (length * (self.radii + np.sqrt((self.centres**2).sum(1))) + 1)

    def search(self, query: np.ndarray, query_id: int, bounds: np.ndarray, kth: float, top: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of up to ``top`` best rows but the query's own; ties go to the smaller id.

        Rows that score below ``kth`` may be left out.
        """
        ids, scores = np.zeros(0, np.int64), np.zeros(0)
        waiting = [(-bounds[0], 0)]
        while waiting:
            bound, node = heapq.heappop(waiting)
            if -bound < kth:
                break
            if self.children[node]:
                for child in self.children[node]:
                    if bounds[child] >= kth:
                        heapq.heappush(waiting, (-bounds[child], child))
                continue
            lo, hi = self.spans[node]
            found = self.rows[lo:hi] @ query
            good = (found >= kth) & (self.ids[lo:hi] != query_id)
            if good.any():
                ids = np.concatenate([ids, self.ids[lo:hi][good]])
                scores = np.concatenate([scores, found[good]])
                best = np.lexsort((ids, -scores))[:top]
                ids, scores = ids[best], scores[best]
                if len(ids) == top:
                    kth = max(kth, scores[-1])
        return ids, scores


def _search_shard(top: int):
    def search(rows: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
        out = []
        if len(rows) and len(queries):
            tree = BallTree(rows["vec_id"].to_numpy(), np.array(rows["vector"].tolist(), float))
            vectors = np.array(queries["query"].tolist(), float)
            kth = queries["kth"].fillna(-np.inf).to_numpy(float)
            for lo in range(0, len(queries), 256):
                bounds = tree.bounds(vectors[lo : lo + 256])
                for i, bound in enumerate(bounds, lo):
                    ids, scores = tree.search(vectors[i], queries["query_id"].iat[i], bound, kth[i], top)
                    out.append(pd.DataFrame({"query_id": queries["query_id"].iat[i], "vec_id": ids, "score": scores}))
        found = pd.concat(out) if out else pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        return found.astype("int64")

    return search


def top_products(vectors: DataFrame, queries: DataFrame, top: int = TOP) -> DataFrame:
    """The ``top`` greatest inner products of every query with all vectors but its own.

    ``vectors`` has ``vec_id, vector`` and ``queries`` has ``query_id, vector``, with
    vectors as arrays of whole numbers and unique, non-null ids. Returns ``query_id,
    rank, vec_id, score``; ties go to the smaller ``vec_id``. A query gets fewer rows if
    there are no more vectors of its length, and none if there are none.
    """
    ensure_rdd_checkpoint_dir(vectors.sparkSession)
    vectors = vectors.select("vec_id", "vector", F.size("vector").alias("size")).checkpoint()
    queries = queries.select("query_id", F.col("vector").alias("query"), F.size("vector").alias("size")).checkpoint()
    shards, blocks = (max(1, -(-t.count() // rows)) for t, rows in ((vectors, SHARD_ROWS), (queries, QUERY_ROWS)))
    vectors = vectors.withColumn("shard", F.pmod(F.xxhash64("vec_id"), F.lit(shards)).cast("int"))
    queries = queries.withColumns(
        {
            "block": F.pmod(F.xxhash64("query_id", F.lit(1)), F.lit(blocks)).cast("int"),
            "home": F.pmod(F.xxhash64("query_id", F.lit(2)), F.lit(shards)).cast("int"),
        }
    )
    # Each block of queries meets each shard once, so no task holds more than one of both.
    keys = ["size", "shard", "block"]
    rows = vectors.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))).groupBy(*keys)

    def searched(asked: DataFrame) -> DataFrame:
        return rows.cogroup(asked.groupBy(*keys)).applyInPandas(_search_shard(top), "query_id long, vec_id long, score long")

    first = searched(queries.withColumn("shard", F.col("home")).withColumn("kth", F.lit(None).cast("long"))).checkpoint()
    reached = first.groupBy("query_id").agg(F.min("score").alias("kth"), F.count(F.lit(1)).alias("n")).where(F.col("n") == top)
    others = queries.join(reached.select("query_id", "kth"), "query_id", "left")
    others = others.withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(shards - 1)))).where("shard <> home")
    # At most ``top`` rows of each shard are left for a query.
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    found = first.unionByName(searched(others)).withColumn("rank", F.row_number().over(best))
    return found.where(F.col("rank") <= top).select("query_id", "rank", "vec_id", "score")


def top_embedding_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The best five other ``embeddings`` for every one whose ``vec_id`` is divisible by 50.

    Vectors that are null or hold null or non-finite components take no part, nor do
    rows without ``vec_id``; of repeated ones, one does.
    """
    table = read_table(spark, tables_dir, "embeddings")
    usable = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * SCALE))
    rows = table.where(F.col("vec_id").isNotNull() & usable).select("vec_id", whole.alias("vector")).dropDuplicates(["vec_id"])
    queries = rows.where(F.col("vec_id") % QUERY_EVERY == 0).withColumnRenamed("vec_id", "query_id")
    return top_products(rows, queries)
