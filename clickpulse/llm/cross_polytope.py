"""Near copies among embeddings by cross-polytope hashing.

Vectors are rotated at random with fast Hadamard transforms; the nearest signed axis
is the hash. A vector is filed under its own hashes and also looks into the buckets of
its next nearest axes. Most that meet in a bucket are strangers, the more so the more vectors
there are; short sketches rule them out on the spot. The other pairs are verified by their cosine.

Vectors that lie so close around a common centre that every two of them must be linked
form a ball, which is compared as one. So a large group of near copies costs about as
much as its rows, not as its pairs. Only where two balls may be partly linked are their
members compared, first with the other ball's centre, then one by one.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickpulse.llm.components import connected_components
from clickpulse.llm.text_bytes import mix
from clickpulse.session import ensure_rdd_checkpoint_dir
from clickpulse.sources.tables import read_table

LEAST_COSINE = 0.93
ANGLE = math.acos(LEAST_COSINE)
# Angles from cosines near 1 are exact to about 1e-8; closer calls are left to the members.
SLACK = 1e-6

# Each table's hash joins the nearest axes under two rotations.
TABLES = 12
ROTATIONS = 2

# A sketch tells on which side of so many random planes a vector lies. Vectors at a given angle
# differ in a binomial number of bits; one so many standard deviations above the mean rules a pair out.
SKETCH_BITS = 128
DEVIATIONS = 5


def _rotated(x: np.ndarray, seed: int) -> np.ndarray:
    """Rows after three rounds of random signs and a Hadamard transform; widths are powers of two."""
    width = x.shape[1]
    for turn in range(3):
        bits = mix(np.arange(width, dtype=np.uint64) + np.uint64((seed * 3 + turn + 1) << 32))
        x = x * np.where(bits & np.uint64(1), 1.0, -1.0)
        step = 1
        while step < width:
            pairs = x.reshape(len(x), -1, 2, step)
            x = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], 2).reshape(len(x), width)
            step *= 2
    return x


def _hashes(x: np.ndarray) -> np.ndarray:
    """``(rows, TABLES, 4)``: a row's own hash in each table, then its next nearest ones."""
    width = 1 << max(1, (x.shape[1] - 1).bit_length())
    x = np.pad(x, ((0, 0), (0, width - x.shape[1])))
    out = np.empty((len(x), TABLES, 4), np.uint64)
    for table in range(TABLES):
        first, second = [], []
        for part in range(ROTATIONS):
            turned = _rotated(x, table * ROTATIONS + part)
            near = np.argpartition(-np.abs(turned), 1, 1)[:, :2]
            size = np.take_along_axis(turned, near, 1)
            swap = np.abs(size[:, 0]) < np.abs(size[:, 1])
            near[swap], size[swap] = near[swap, ::-1], size[swap, ::-1]
            axis = (2 * near + (size > 0)).astype(np.uint64)
            first.append(axis[:, 0])
            second.append(axis[:, 1])
        for k, (a, b) in enumerate([(first, first), (second, first), (first, second), (second, second)]):
            out[:, table, k] = mix((a[0] << np.uint64(40)) | (b[1] << np.uint64(16)) | np.uint64(table))
    return out


def _matrix(vectors: pa.Array) -> np.ndarray:
    return np.array(vectors.to_pylist(), np.float64).reshape(len(vectors), -1)


def hashes(vector: Column) -> Column:
    """``array<array<long>>``: per table the own hash first, then those to look into as well."""

    def hashed(vectors: pa.Array) -> pa.Array:
        sizes = np.array(vectors.value_lengths().to_pylist(), int)
        out = [None] * len(vectors)
        for size in np.unique(sizes):
            at = np.flatnonzero(sizes == size)
            for i, row in zip(at, _hashes(_matrix(vectors.take(pa.array(at)))).view(np.int64), strict=True):
                out[i] = row.tolist()
        return pa.array(out, pa.list_(pa.list_(pa.int64())))

    return F.arrow_udf(hashed, "array<array<long>>").asNondeterministic()(vector)


def sketch(vector: Column) -> Column:
    """``struct<low: long, high: long>``, one bit for each random plane."""

    def sketched(vectors: pa.Array) -> pa.Array:
        out, sizes = np.zeros((len(vectors), 2), np.int64), np.array(vectors.value_lengths().to_pylist(), int)
        for size in np.unique(sizes):
            at = np.flatnonzero(sizes == size)
            planes = np.random.default_rng(size).standard_normal((size, SKETCH_BITS))
            x = _matrix(vectors.take(pa.array(at)))
            x = x / np.maximum(np.abs(x).max(1, keepdims=True), 1e-300)
            out[at] = np.packbits(x @ planes > 0, axis=1).view(np.int64)
        return pa.StructArray.from_arrays([pa.array(half) for half in out.T], ["low", "high"])

    return F.arrow_udf(sketched, "struct<low: long, high: long>").asNondeterministic()(vector)


def cosine(a: Column, b: Column) -> Column:
    """In double precision, of two columns of vectors with as many components."""

    def of(x: pa.Array, y: pa.Array) -> pa.Array:
        out, sizes = np.zeros(len(x)), np.array(x.value_lengths().to_pylist(), int)
        for size in np.unique(sizes):
            at = np.flatnonzero(sizes == size)
            p, q = (_matrix(v.take(pa.array(at))) for v in (x, y))
            # Scaled first, so that no square over- or underflows.
            p, q = (v / np.maximum(np.abs(v).max(1, keepdims=True), 1e-300) for v in (p, q))
            length = np.sqrt(np.einsum("ij,ij->i", p, p) * np.einsum("ij,ij->i", q, q))
            out[at] = np.einsum("ij,ij->i", p, q) / np.maximum(length, 1e-300)
        return pa.array(out)

    return F.arrow_udf(of, "double")(a, b)


def _angle(a: Column, b: Column) -> Column:
    return F.acos(F.greatest(F.lit(-1.0), F.least(F.lit(1.0), cosine(a, b))))


def _balls(vectors: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Members ``(vec_id, vector, hashes, grp, ball, alone, reach, sketch)`` and balls ``(ball, grp, centre, radius, n)``.

    ``reach`` is the ball's radius, ``sketch`` that of its centre.
    """
    near = vectors.withColumn("cell", F.xxhash64("grp", F.col("hashes")[0][0]))
    # Unit vectors, so that long ones don't pull the centre.
    length = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda s, x: s + x * x))
    unit = array_to_vector(F.transform("vector", lambda x: x / length))
    centres = near.groupBy("cell", "grp").agg(Summarizer.mean(unit).alias("m"), F.min("vec_id").alias("least"))
    centres = centres.select("cell", "grp", vector_to_array("m").alias("centre"), "least")
    placed = near.join(centres, ["cell", "grp"]).withColumn("off", _angle(F.col("vector"), F.col("centre"))).checkpoint()
    radii = placed.groupBy("cell", "grp").agg(F.max("off").alias("radius"), F.count(F.lit(1)).alias("n"))
    tight = radii.where(F.col("n") > 1).where(F.col("radius") <= ANGLE / 2 - SLACK)
    members = placed.join(tight, ["cell", "grp"], "left").withColumn("ball", F.when(F.col("n").isNotNull(), F.col("least")).otherwise(F.col("vec_id")))
    members = members.select(
        "vec_id",
        "vector",
        "hashes",
        "grp",
        "ball",
        F.col("n").isNull().alias("alone"),
        F.when(F.col("n").isNull(), F.col("vector")).otherwise(F.col("centre")).alias("centre"),
        F.when(F.col("n").isNull(), 0.0).otherwise(F.col("radius")).alias("reach"),
        F.coalesce("n", F.lit(1)).cast("long").alias("n"),
    )
    members = members.withColumn("sketch", sketch(F.col("centre"))).checkpoint()
    balls = members.where("vec_id = ball").select("ball", "grp", "centre", F.col("reach").alias("radius"), "n")
    return members.drop("centre", "n"), balls


def _judged(pairs: DataFrame) -> DataFrame:
    """Adds ``verdict``: all linked (1), none (0), or up to the members (null).

    ``pairs`` has ``centre, radius, n`` of either side, with suffixes ``_a`` and ``_b``.
    """
    cos = pairs.withColumn("cos", cosine(F.col("centre_a"), F.col("centre_b")))
    angle = F.acos(F.greatest(F.lit(-1.0), F.least(F.lit(1.0), F.col("cos"))))
    reach = F.col("radius_a") + F.col("radius_b")
    verdict = (
        F.when((F.col("n_a") == 1) & (F.col("n_b") == 1), (F.col("cos") >= LEAST_COSINE).cast("int"))
        .when(angle + reach <= ANGLE - SLACK, 1)
        .when(angle - reach > ANGLE + SLACK, 0)
    )
    return cos.withColumn("verdict", verdict)


def _in_buckets(members: DataFrame, found: Column) -> DataFrame:
    """``bucket, ball, low, high, reach`` of each ball, once for every bucket ``found`` of its members."""
    keys = F.transform(found, lambda h: F.xxhash64("grp", h))
    each = members.select(F.explode(keys).alias("bucket"), "ball", "sketch.low", "sketch.high", "reach", "alone")
    return each.where("alone").unionByName(each.where("NOT alone").distinct()).drop("alone")


def _candidates(members: DataFrame) -> DataFrame:
    """Pairs of balls ``a < b`` of which one has a member that looks into a bucket of the other's.

    Balls whose sketches show that no two of their members can be linked are left out.
    """
    filed = _in_buckets(members, F.transform("hashes", lambda h: h[0]))
    looks = _in_buckets(members, F.flatten("hashes")).toDF("bucket", "other", "other_low", "other_high", "other_reach")
    bits = sum(F.bit_count(F.col(half).bitwiseXOR(F.col(f"other_{half}"))) for half in ("low", "high"))
    share = (F.col("reach") + F.col("other_reach") + ANGLE) / math.pi
    most = SKETCH_BITS * share + DEVIATIONS * F.sqrt(SKETCH_BITS * share * (1 - share))
    near = (filed["bucket"] == looks["bucket"]) & (F.col("ball") != F.col("other")) & (bits <= most)
    return filed.join(looks, near).select(F.least("ball", "other").alias("a"), F.greatest("ball", "other").alias("b")).distinct()


def near_vectors(vectors: DataFrame) -> DataFrame:
    """Links vectors ``(vec_id, embedding, label)`` of equal label whose cosine is at least LEAST_COSINE.

    Returns ``vec_id, n_links, component_id, kept``: the number of other vectors linked
    directly, the smallest ``vec_id`` that links lead to, and whether that is the
    vector itself. Vectors that are null, zero or empty or have null or non-finite
    components, and those without label, link with nothing. So do rows without
    ``vec_id``; they are kept. Of several rows with one ``vec_id`` all get the links of
    one. Vectors of different lengths are never linked. Other columns are not read.
    """
    ensure_rdd_checkpoint_dir(vectors.sparkSession)
    vectors = vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("vector"), "label")
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = vectors.where("vec_id IS NOT NULL AND label IS NOT NULL").where(finite & F.exists("vector", lambda x: x != 0))
    usable = usable.dropDuplicates(["vec_id"]).withColumn("grp", F.struct("label", F.size("vector").alias("size")))
    # Spread first: a few input files would leave most cores idle.
    hashed = usable.repartition("vec_id").select("vec_id", "grp", "vector", hashes(F.col("vector")).alias("hashes")).checkpoint()
    members, balls = _balls(hashed)

    sides = [balls.select(F.col("ball").alias(s), *(F.col(c).alias(f"{c}_{s}") for c in ("grp", "centre", "radius", "n"))) for s in "ab"]
    met = _candidates(members).join(sides[0], "a").join(sides[1], "b").where("grp_a = grp_b")
    # Only undecided pairs need their vectors again.
    later = F.when(F.col("verdict").isNull(), F.col("centre_b")).alias("centre_b")
    first = _judged(met).where("verdict IS NULL OR verdict = 1").select("a", "b", "n_a", "n_b", "radius_b", later, "verdict").checkpoint()

    open_pairs = first.where("verdict IS NULL").select("a", "b", "centre_b", "radius_b", "n_b")
    one = members.select(F.col("ball").alias("a"), F.col("vec_id").alias("x"), F.col("vector").alias("centre_a"))
    second = open_pairs.join(one, "a").withColumns({"radius_a": F.lit(0.0), "n_a": F.lit(1).cast("long")})
    later = F.when(F.col("verdict").isNull(), F.col("centre_a")).alias("centre_a")
    second = _judged(second).where("verdict IS NULL OR verdict = 1").select("a", "b", "x", "n_b", later, "verdict").checkpoint()

    other = members.select(F.col("ball").alias("b"), F.col("vec_id").alias("y"), F.col("vector").alias("centre_b"))
    third = second.where("verdict IS NULL").select("a", "b", "x", "centre_a").join(other, "b")
    third = third.where(cosine(F.col("centre_a"), F.col("centre_b")) >= LEAST_COSINE).select("a", "b", "x", "y").checkpoint()

    whole, part = first.where("verdict = 1"), second.where("verdict = 1")
    of_balls = (
        whole.select(F.col("a").alias("ball"), F.col("n_b").alias("n"))
        .unionByName(whole.select(F.col("b").alias("ball"), F.col("n_a").alias("n")))
        .unionByName(part.select(F.col("b").alias("ball"), F.lit(1).cast("long").alias("n")))
        .unionByName(balls.select("ball", (F.col("n") - 1).alias("n")))
        .groupBy("ball")
        .agg(F.sum("n").alias("in_ball"))
    )
    of_members = (
        part.select(F.col("x").alias("vec_id"), F.col("n_b").alias("n"))
        .unionByName(third.select(F.col("x").alias("vec_id"), F.lit(1).cast("long").alias("n")))
        .unionByName(third.select(F.col("y").alias("vec_id"), F.lit(1).cast("long").alias("n")))
        .groupBy("vec_id")
        .agg(F.sum("n").alias("own"))
    )
    links = whole.select("a", "b").unionByName(part.select("a", "b")).unionByName(third.select("a", "b"))
    groups = connected_components(links).toDF("ball", "component_id")  # a ball is named by its smallest member
    counted = (
        members.select("vec_id", "ball")
        .join(of_balls, "ball")
        .join(groups, "ball", "left")
        .join(of_members, "vec_id", "left")
        .select(
            "vec_id",
            (F.col("in_ball") + F.coalesce("own", F.lit(0))).alias("n_links"),
            F.coalesce("component_id", "ball").alias("component_id"),
        )
    )
    return (
        vectors.select("vec_id")
        .join(counted, "vec_id", "left")
        .select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id"))
        .withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))
    )


def near_duplicate_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near copies among all ``embeddings``."""
    return near_vectors(read_table(spark, tables_dir, "embeddings"))
