"""Hard negatives of an embedding table: other labels that score almost as high as the same label.

Every vector stores its angles to a few reference directions. By the triangle inequality
on angles, those of an anchor and of a run of vectors bound the angle between them from
both sides, and their lengths turn this into an interval of inner products. Only where
the interval meets the window of scores that an anchor asks for are whole-number scores
computed. The intervals are widened beyond all rounding, so the result is exact.

Vectors lie in shards by their nearest reference. The same bounds tell which shards an
anchor has to visit at all, and runs of vectors with similar angles within a shard are
passed over together.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from clickpulse.session import ensure_rdd_checkpoint_dir
from clickpulse.sources.tables import read_table

# Components become whole multiples of 1 / SCALE.
SCALE = 256
# Every so many-th vector, by its id, is an anchor.
ANCHOR_EVERY = 100
POSITIVES = 5
NEGATIVES = 5
# Least score of a negative, in per cent of its positive's.
LEAST_PERCENT = 80

REFERENCES = 32
SHARD_ROWS = 32_768
BLOCK_ANCHORS = 4_096
RUN_ROWS = 256
# Stored angles are right to far less than this.
ANGLE_SLACK = 1e-6

_ASKS = ("anchor_id", "positive_id", "label", "low", "high", "vector", "place")


def _matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1) if len(column) else np.zeros((0, 1))


def places(vectors: np.ndarray, references: np.ndarray) -> np.ndarray:
    """Per vector its angles to the references, then its length; a zero vector is at right angles to all."""
    length = np.sqrt((vectors**2).sum(1))
    unit = references / np.sqrt((references**2).sum(1, keepdims=True))
    cosine = vectors @ unit.T / np.where(length > 0, length, 1)[:, None]
    return np.column_stack([np.arccos(np.clip(cosine, -1, 1)), length])


def score_bounds(asked: np.ndarray, least: np.ndarray, most: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Bounds of the inner products of each asked place with all vectors whose places lie between ``least`` and ``most``."""
    near, far = np.zeros((len(asked), len(least))), np.full((len(asked), len(least)), np.pi)
    for k in range(asked.shape[1] - 1):
        angle = asked[:, k, None]
        np.maximum(near, np.maximum(angle - most[:, k], least[:, k] - angle), out=near)
        np.minimum(far, np.minimum(angle + most[:, k], 2 * np.pi - angle - least[:, k]), out=far)
    high = np.cos(np.clip(near - ANGLE_SLACK, 0, np.pi))
    low = np.cos(np.clip(far + ANGLE_SLACK, 0, np.pi))
    high *= np.where(high >= 0, most[:, -1], least[:, -1])
    low *= np.where(low >= 0, least[:, -1], most[:, -1])
    slack = 1e-9 * most[:, -1]
    return asked[:, -1:] * (low - slack) - 1e-9, asked[:, -1:] * (high + slack) + 1e-9


def _scores(asked: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Exact inner products of whole numbers; large ones need 64-bit integers instead of doubles."""
    if np.abs(asked).max() * np.abs(vectors).max() * asked.shape[1] < 2**53:
        return asked @ vectors.T
    return asked.astype(np.int64) @ vectors.astype(np.int64).T


class Shard:
    """Vectors in runs of the same label and similar angles."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray, place: np.ndarray):
        order = np.lexsort((place[:, place[0, :-1].argmin()], labels))
        self.ids, self.labels, self.vectors, place = ids[order], labels[order], vectors[order], place[order]
        self.starts = np.arange(0, len(ids), RUN_ROWS)
        self.least, self.most = np.minimum.reduceat(place, self.starts), np.maximum.reduceat(place, self.starts)

    def best(self, ids, labels, vectors, place, low, high, top: int, same: bool) -> tuple[np.ndarray, np.ndarray]:
        """For every asked vector, ids and scores of the ``top`` best others in its window ``low..high``.

        Others are of the same label or of different ones. Free slots have the score minus infinity.
        """
        scores, found = np.full((len(ids), top), -np.inf), np.full((len(ids), top), np.iinfo(np.int64).max)
        least, most = score_bounds(place, self.least, self.most)
        for run in np.argsort(-most.max(0)):
            rows = slice(self.starts[run], self.starts[run] + RUN_ROWS)
            first, last = self.labels[rows][[0, -1]]
            fits = (labels >= first) & (labels <= last) if same else (labels != first) | (labels != last)
            open_ = np.flatnonzero(fits & (most[:, run] >= np.maximum(low, scores[:, -1])) & (least[:, run] <= high))
            if not len(open_):
                continue
            new = _scores(vectors[open_], self.vectors[rows])
            kth, kth_id = scores[open_, -1:], found[open_, -1:]
            good = (new >= low[open_, None]) & (new <= high[open_, None])
            good &= (new > kth) | ((new == kth) & (self.ids[rows] < kth_id))
            good &= ((self.labels[rows] == labels[open_, None]) == same) & (self.ids[rows] != ids[open_, None])
            better = good.any(1)
            if better.any():
                at = open_[better]
                all_scores = np.hstack([scores[at], np.where(good[better], new[better], -np.inf)])
                all_ids = np.hstack([found[at], np.broadcast_to(self.ids[rows], good[better].shape)])
                order = np.lexsort((all_ids, -all_scores))[:, :top]
                scores[at], found[at] = np.take_along_axis(all_scores, order, 1), np.take_along_axis(all_ids, order, 1)
        return found, scores


def _search(top: int, same: bool):
    def search(rows: pa.Table, asks: pa.Table) -> pa.Table:
        names, out = ("anchor_id", "positive_id", "vec_id", "score"), []
        if rows.num_rows and asks.num_rows:
            shard = Shard(rows["vec_id"].to_numpy(), rows["label"].to_numpy(), _matrix(rows["vector"]), _matrix(rows["place"]))
            for lo in range(0, asks.num_rows, 512):
                part = asks.slice(lo, 512)
                ids, positive, label, low, high = (part[name].to_numpy() for name in _ASKS[:5])
                found, scores = shard.best(ids, label, _matrix(part["vector"]), _matrix(part["place"]), low, high, top, same)
                at, slot = np.nonzero(scores > -np.inf)
                out.append((ids[at], positive[at], found[at, slot], scores[at, slot].astype(np.int64)))
        columns = [np.concatenate(c) for c in zip(*out)] if out else [np.zeros(0, np.int64)] * 4
        return pa.table(dict(zip(names, columns)))

    return search


class _Shards:
    """The placed vectors, and which shards can hold scores within a window.

    What the driver keeps is one row for each of at most ``REFERENCES`` cells.
    """

    def __init__(self, rows: DataFrame):
        drawn = rows.where(F.exists("vector", lambda x: x != 0)).orderBy(F.xxhash64("vec_id"), "vec_id").limit(REFERENCES)
        references = np.array([r.vector for r in drawn.select("vector").collect()], float)
        if not len(references):  # only zero vectors, if any
            references = np.ones((1, 1))

        def placed(vectors: pa.Array) -> pa.Array:
            x = _matrix(vectors)
            place = places(x, np.broadcast_to(references, (len(references), x.shape[1])))
            return pa.ListArray.from_arrays(np.arange(0, place.size + 1, place.shape[1], dtype=np.int32), place.ravel())

        angles = F.slice("place", 1, len(references))
        cell = F.array_position(angles, F.array_min(angles)).cast("int") - 1
        rows = rows.withColumn("place", F.arrow_udf(placed, "array<double>")("vector")).withColumn("cell", cell).checkpoint()
        parts = [f(F.col("place")[k]) for f in (F.min, F.max) for k in range(len(references) + 1)]
        cells = rows.groupBy("cell").agg(F.count(F.lit(1)), F.count_if("is_anchor"), *parts).orderBy("cell").collect()
        bounds = np.array([r[3:] for r in cells], float).reshape(len(cells), 2, len(references) + 1)
        self.least, self.most = bounds[:, 0], bounds[:, 1]
        shards = [-(-r[1] // SHARD_ROWS) for r in cells]
        self.ends = np.cumsum([0, *shards])
        # Anchors of one cell, or of neighbouring small ones, make up a block, as they visit the same shards.
        before = np.cumsum([0, *(r[2] for r in cells)])[:-1] // BLOCK_ANCHORS
        blocks = [-(-r[2] // BLOCK_ANCHORS) for r in cells]

        def spread(first, count) -> Column:
            start = F.create_map(*(F.lit(int(x)) for r, at in zip(cells, first) for x in (r.cell, at)))
            width = F.create_map(*(F.lit(int(x)) for r, n in zip(cells, count) for x in (r.cell, max(1, n))))
            return (start[F.col("cell")] + F.pmod(F.xxhash64("vec_id"), width[F.col("cell")])).cast("int")

        self.empty = not cells
        if cells:
            rows = rows.withColumns({"shard": spread(self.ends, shards), "block": spread(before, blocks)})
        self.rows = rows

    def visited(self, place: Column, low: Column, high: Column) -> Column:
        """The shards that can hold scores from ``low`` to ``high``."""
        cells_least, cells_most, ends = self.least, self.most, self.ends

        def visit(place: pa.Array, low: pa.Array, high: pa.Array) -> pa.Array:
            least, most = score_bounds(_matrix(place), cells_least, cells_most)
            meet = (most >= low.to_numpy()[:, None]) & (least <= high.to_numpy()[:, None])
            shards = np.repeat(meet, np.diff(ends), axis=1)
            return pa.array([np.flatnonzero(x) for x in shards], pa.list_(pa.int32()))

        return F.arrow_udf(visit, "array<int>")(place, low, high)

    def search(self, asks: DataFrame, top: int, same: bool) -> DataFrame:
        """``anchor_id, positive_id, vec_id, score``: up to ``top`` rows of every shard that an ask visits."""
        keys = ["shard", "block"]
        asks = asks.select(*keys, *_ASKS)
        rows = self.rows.select("vec_id", "label", "vector", "place", "shard").join(asks.select(*keys).distinct(), "shard")
        # Named anew, as rows and asks stem from the same table.
        rows = rows.select(*(F.col(name).alias(name) for name in rows.columns))
        schema = "anchor_id long, positive_id long, vec_id long, score long"
        return rows.groupBy(*keys).cogroup(asks.groupBy(*keys)).applyInArrow(_search(top, same), schema)


def _ranked(found: DataFrame, keys: list[str], top: int) -> DataFrame:
    order = Window.partitionBy(*keys).orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)


def hard_negatives(
    rows: DataFrame, positives: int = POSITIVES, negatives: int = NEGATIVES, least_percent: int = LEAST_PERCENT
) -> DataFrame:
    """For every anchor and each of its positives, the best-scoring rows of other labels in the positive's window.

    ``rows`` has ``vec_id`` (unique), ``label``, ``vector`` (whole numbers as doubles) and
    ``is_anchor``, none of them null. Scores are inner products; missing trailing components
    count as zero, and ties go to the smaller ``vec_id``. An anchor's positives are its
    ``positives`` best other rows of the same label. A negative scores at most as high as the
    positive and at least ``least_percent`` per cent of it; a positive that scores below zero has
    none. Returns ``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``;
    no rows for an anchor without positives or negatives.
    """
    ensure_rdd_checkpoint_dir(rows.sparkSession)
    rows = rows.select("vec_id", F.col("label").cast("long").alias("label"), "vector", "is_anchor").checkpoint()
    longest = rows.agg(F.max(F.size("vector"))).first()[0] or 1
    padding = F.array_repeat(F.lit(0.0), F.lit(max(1, longest)) - F.size("vector"))
    shards = _Shards(rows.withColumn("vector", F.concat("vector", padding)))
    if shards.empty:
        schema = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
        return rows.sparkSession.createDataFrame([], schema)
    anchors = shards.rows.where("is_anchor").withColumnRenamed("vec_id", "anchor_id").withColumn("positive_id", F.lit(0).cast("long"))

    # The positives found in an anchor's own shard tell which others can hold better ones.
    no_limit = {"low": F.lit(float("-inf")), "high": F.lit(float("inf"))}
    own = shards.search(anchors.withColumns(no_limit), positives, True).checkpoint()
    least = own.groupBy("anchor_id").agg(F.min("score").alias("kth"), F.count(F.lit(1)).alias("n")).where(F.col("n") == positives)
    others = anchors.withColumnRenamed("shard", "own").join(least, "anchor_id", "left")
    others = others.withColumns({"low": F.coalesce(F.col("kth").cast("double"), no_limit["low"]), "high": no_limit["high"]})
    others = others.withColumn("shard", F.explode(shards.visited(F.col("place"), F.col("low"), F.col("high")))).where("shard <> own")
    found = _ranked(own.unionByName(shards.search(others, positives, True)), ["anchor_id"], positives)
    found = found.select("anchor_id", F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score")).checkpoint()

    lowest = F.expr(f"({least_percent} * positive_score + 99) div 100").cast("double")
    asks = anchors.drop("positive_id", "shard").join(found.where("positive_score >= 0"), "anchor_id")
    asks = asks.withColumns({"low": lowest, "high": F.col("positive_score").cast("double")})
    asks = asks.withColumn("shard", F.explode(shards.visited(F.col("place"), F.col("low"), F.col("high"))))
    keys = ["anchor_id", "positive_id"]
    return _ranked(shards.search(asks, negatives, False), keys, negatives).join(found, keys).select(
        *keys, "rank", F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
    )


def embedding_hard_negatives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hard negatives of every ``embeddings`` row whose ``vec_id`` is divisible by 100.

    Rows without ``vec_id`` or label take no part, nor do vectors that are null or hold null
    or non-finite components; of repeated ids, one row does. So that near neighbours with
    another label exist, every seventh row by ``vec_id`` moves to the next of ten labels.
    """
    table = read_table(spark, tables_dir, "embeddings").where("vec_id is not null and label is not null")
    usable = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * SCALE).cast("double"))
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    rows = table.where(usable).dropDuplicates(["vec_id"])
    return hard_negatives(
        rows.select("vec_id", label.alias("label"), whole.alias("vector"), (F.col("vec_id") % ANCHOR_EVERY == 0).alias("is_anchor"))
    )
