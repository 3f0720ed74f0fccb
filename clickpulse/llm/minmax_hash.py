"""Near-duplicate documents by min-max hashing over word shingles.

Every permutation of the shingle hashes gives two signature values, its minimum
and its maximum, so a signature costs half the hash evaluations of plain
minhash. Bands of the signature propose pairs; the full shingle sets decide.

Copies with equal shingle sets are one class from the start. Within a bucket,
classes are compared with the bucket's hubs only, the classes that share most
buckets with others: edited copies resemble their common origin more than each
other. Groups that a round has linked count as one in the next, which compares
what is still apart with other hubs. At the end, whatever no hub has linked is
compared across groups, so no partner is left out. Near copies that share a shingle
few classes have meet there; others share common shingles only, and a copy too far
from its origin has too few of those, because its edits replaced them.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickpulse.llm.components import connected_components, free_finished_steps
from clickpulse.llm.text_bytes import LOWER, NOT_SPACE, mix, runs, word_hashes
from clickpulse.llm.worker_memory import tidy
from clickpulse.session import ensure_rdd_checkpoint_dir, new_work_dir
from clickpulse.sources.tables import read_table

SHINGLE_WORDS = 5
# Two sets are near copies when 100 * |intersection| >= PERCENT * |union|.
PERCENT = 75

# 64 permutations give 128 values in 32 bands of four: a pair at 75 % similarity
# misses every band with a probability of 5e-6.
PERMUTATIONS = 64
BAND_PERMUTATIONS = 2

# A sketch keeps one bit of each signature value. A pair at 75 % similarity differs in 16 of
# the 128 bits, with a standard deviation of 3.7; pairs that differ in more bits than this are
# not near copies.
MOST_DIFFERING_BITS = 36
# A member is compared with the most central hub that differs in no more bits than each of these.
HUB_BITS = (12, 16, 22, MOST_DIFFERING_BITS)

# The filter that keeps texts nobody asks for out of the shuffle has so many bits for each sought one,
# and 8 MB at most, however many are sought.
BITS_PER_HASH = 32
MOST_FILTER_BITS = 1 << 26

# Hubs per bucket, and rounds of comparing what is still apart with hubs.
HUBS = 2
ROUNDS = 2
# Members of a bucket that one task compares with those that no hub has linked.
BLOCK = 4096
# Classes that share a shingle with at most this many meet there, at a cost that grows only with their number.
FEW = 64

_SEEDS = mix(np.arange(1, 2 * PERMUTATIONS + 1, dtype=np.uint64))
_FACTORS, _SHIFTS = _SEEDS[:PERMUTATIONS] | np.uint64(1), _SEEDS[PERMUTATIONS:]
_PLACES = mix(np.arange(1001, 1001 + SHINGLE_WORDS, dtype=np.uint64)) | np.uint64(1)


def _shingle_sets(texts: pa.Array):
    """The sorted distinct shingle hashes of each text, in order."""
    for _, _, data, offsets in runs(texts):
        words, first = word_hashes(LOWER[data], offsets, NOT_SPACE)
        padded = np.concatenate([words, np.zeros(SHINGLE_WORDS, np.uint64)])
        joined = sum(padded[k : len(words) + k] * _PLACES[k] for k in range(SHINGLE_WORDS))
        for lo, hi in zip(first[:-1], first[1:], strict=True):
            n = hi - lo
            if n >= SHINGLE_WORDS:
                yield np.unique(mix(joined[lo : hi - SHINGLE_WORDS + 1]))
            else:  # fewer words are one shingle, no words none
                whole = sum((words[lo + k : lo + k + 1] * _PLACES[k] for k in range(n)), np.zeros(1, np.uint64))
                yield mix(whole + np.uint64(n))[: min(n, 1)]


def _signature(shingles: np.ndarray) -> np.ndarray:
    """The minimum and the maximum under each permutation, side by side."""
    out = np.empty((PERMUTATIONS, 2), np.uint64)
    out[:, 0], out[:, 1] = np.iinfo(np.uint64).max, 0
    for at in range(0, len(shingles), 4096):
        hashed = np.multiply.outer(_FACTORS, shingles[at : at + 4096]) + _SHIFTS[:, None]
        np.minimum(out[:, 0], hashed.min(1), out=out[:, 0])
        np.maximum(out[:, 1], hashed.max(1), out=out[:, 1])
    return mix(out)


def _set_key(shingles: np.ndarray) -> bytes | None:
    """128 bits that name a set; null for the empty one."""
    if not len(shingles):
        return None
    return np.array([mix(shingles + np.uint64(k)).sum() for k in (1, 2)], np.uint64).tobytes()


def signatures(text: Column) -> Column:
    """Per text: the number of distinct shingles, the set's key, band hashes and a sketch of one bit per signature value."""

    def signed(texts: pa.Array) -> pa.Array:
        sizes, keys, bands, sketches = [], [], [], []
        places = np.arange(PERMUTATIONS // BAND_PERMUTATIONS, dtype=np.uint64)
        for shingles in _shingle_sets(texts):
            values = _signature(shingles)
            weights = _SEEDS[: 2 * BAND_PERMUTATIONS] | np.uint64(1)
            banded = (values.reshape(len(places), -1) * weights).sum(1) + places
            sizes.append(len(shingles))
            keys.append(_set_key(shingles))
            bands.append(mix(banded).view(np.int64))
            sketches.append(np.packbits((values & np.uint64(1)).astype(bool)).view(np.int64))
        ends = np.arange(len(bands) + 1, dtype=np.int32) * len(places)
        lists = pa.ListArray.from_arrays(ends, np.concatenate([np.zeros(0, np.int64), *bands]))
        halves = np.array(sketches, np.int64).reshape(-1, 2 * PERMUTATIONS // 64).T
        sketch = pa.StructArray.from_arrays([pa.array(half) for half in halves], ["low", "high"])
        columns = [pa.array(sizes, pa.int64()), pa.array(keys, pa.binary()), lists, sketch]
        return pa.StructArray.from_arrays(columns, ["n_shingles", "set_key", "bands", "sketch"])

    kind = "struct<n_shingles: long, set_key: binary, bands: array<long>, sketch: struct<low: long, high: long>>"
    # Marked so that Spark reads each text once, however many fields are used.
    return F.arrow_udf(tidy(signed), kind).asNondeterministic()(text)


def shingle_sets(text: Column) -> Column:
    """Per text: the set's key and its distinct shingle hashes."""

    def sets(texts: pa.Array) -> pa.Array:
        found = list(_shingle_sets(texts))
        ends = np.cumsum([0, *map(len, found)]).astype(np.int32)
        lists = pa.ListArray.from_arrays(ends, np.concatenate([np.zeros(0, np.uint64), *found]).view(np.int64))
        return pa.StructArray.from_arrays([pa.array(map(_set_key, found), pa.binary()), lists], ["set_key", "shingles"])

    return F.arrow_udf(tidy(sets), "struct<set_key: binary, shingles: array<long>>").asNondeterministic()(text)


def _differing_bits(a: str, b: str) -> Column:
    low, high = (F.bit_count(F.col(f"{a}.{half}").bitwiseXOR(F.col(f"{b}.{half}"))) for half in ("low", "high"))
    return low + high


def _alike(a: str, b: str) -> Column:
    """Whether two sketches differ in so few bits that their sets may be near copies."""
    return _differing_bits(a, b) <= MOST_DIFFERING_BITS


def _pairs(found: DataFrame) -> DataFrame:
    """Distinct pairs ``(a, b)`` of ``set_key`` and ``other``, the smaller first."""
    return found.select(F.least("set_key", "other").alias("a"), F.greatest("set_key", "other").alias("b")).distinct()


def _near_hubs(entries: DataFrame, salt: int) -> DataFrame:
    """Alike pairs ``(a, b)`` of members with hubs of their buckets, a few for each member.

    ``entries`` has ``bucket, set_key, sketch, central``. A bucket has up to HUBS hubs:
    the most central member of each part that a hash deals its members to. Of all hubs
    that a member meets, it is compared with the closest one and the most central ones at some
    distances, which mostly are the same. Whatever stays apart is compared later.
    """
    part = F.pmod(F.xxhash64("set_key", "bucket", F.lit(salt)), F.lit(HUBS))
    hubs = entries.groupBy("bucket", part.alias("part")).agg(F.max(F.struct("central", "set_key", "sketch")).alias("hub"))
    hubs = hubs.select(
        "bucket", F.col("hub.set_key").alias("other"), F.col("hub.sketch").alias("other_sketch"), (-F.col("hub.central")).alias("rank")
    )
    bits = _differing_bits("sketch", "other_sketch")
    met = entries.join(hubs, (entries["bucket"] == hubs["bucket"]) & (entries["set_key"] != hubs["other"]) & (bits <= MOST_DIFFERING_BITS))
    closest = F.min(F.struct(bits, "rank", "other"))["other"]
    central = [F.min(F.when(bits <= most, F.struct("rank", "other")))["other"] for most in HUB_BITS]
    chosen = met.groupBy("set_key").agg(F.array_compact(F.array(closest, *central)).alias("hubs"))
    return _pairs(chosen.select("set_key", F.explode("hubs").alias("other")))


def _with_groups(entries: DataFrame, groups: DataFrame) -> DataFrame:
    """Adds ``of``, the linked group of each entry, and ``held``, its bucket's size; keeps the buckets that hold several groups."""
    of = entries.join(groups.toDF("set_key", "of"), "set_key", "left").withColumn("of", F.coalesce("of", "set_key"))
    mixed = of.groupBy("bucket").agg(F.min("of").alias("x"), F.max("of").alias("y"), F.count(F.lit(1)).alias("held")).where("x <> y")
    return of.join(mixed.select("bucket", "held"), "bucket")


def _not_settled(apart: DataFrame, tried: DataFrame) -> DataFrame:
    """The entries of members that may have a near copy in another group, not yet compared with them.

    Buckets with few members are looked through pair by pair; in others, every member counts.
    """
    few = apart.where(F.col("held") <= FEW).select("bucket", "set_key", "of", "sketch").repartition("bucket")
    other = few.select("bucket", *(F.col(c).alias(f"other_{c}") for c in ("set_key", "of", "sketch")))
    across = (F.col("set_key") < F.col("other_set_key")) & (F.col("of") != F.col("other_of"))
    met = few.join(other, (few["bucket"] == other["bucket"]) & across & _alike("sketch", "other_sketch"))
    pairs = met.select(F.col("set_key").alias("a"), F.col("other_set_key").alias("b")).distinct().join(tried, ["a", "b"], "left_anti")
    members = pairs.select(F.explode(F.array("a", "b")).alias("set_key"))
    members = members.unionByName(apart.where(F.col("held") > FEW).select("set_key")).distinct()
    return apart.join(members, "set_key")


def _as_table(rows: DataFrame) -> DataFrame:
    """The rows written and read again, so that Spark knows their size and broadcasts them only if they are few."""
    path = new_work_dir(rows.sparkSession, "near-copies")
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def _bitmap(named: DataFrame) -> np.ndarray:
    """A bit map of the ``row_hash`` of ``named``, of limited size: the more hashes there are, the more others pass."""
    wanted = max(64, min(BITS_PER_HASH * named.count(), MOST_FILTER_BITS))
    n_bits = 1 << (wanted - 1).bit_length()
    cell = F.pmod("row_hash", F.lit(n_bits))
    bit = F.expr(f"shiftleft(1L, cast(pmod(row_hash, {n_bits}) % 64 as int))")
    words = named.groupBy(F.floor(cell / 64).alias("word")).agg(F.bit_or(bit).alias("bits")).toArrow()
    bitmap = np.zeros(n_bits // 64, np.int64)
    bitmap[words["word"].to_numpy()] = words["bits"].to_numpy()
    return bitmap


def _perhaps_in(bitmap: Broadcast) -> Callable[[Column], Column]:
    """A test whether a hash may be among those of the bit map."""

    def test(hashes: pa.Array) -> pa.Array:
        cells = np.mod(hashes.to_numpy(zero_copy_only=False), 64 * len(bitmap.value))
        return pa.array((bitmap.value[cells // 64] >> (cells % 64)) & 1 == 1)

    return F.arrow_udf(test, "boolean")


def _class_sets(keys: DataFrame, classes: DataFrame, docs: DataFrame) -> DataFrame:
    """``set_key, shingles`` of the classes that ``keys`` names, read from their texts, once each."""
    # A hash is a short key of any type; should two ids share one, the set's own key below tells them apart.
    named = _as_table(classes.join(keys, "set_key").select(F.xxhash64("doc_id").alias("row_hash"), "set_key"))
    bitmap = docs.sparkSession.sparkContext.broadcast(_bitmap(named))
    texts = docs.select(F.xxhash64("doc_id").alias("row_hash"), "text").where(_perhaps_in(bitmap)(F.col("row_hash")))
    texts = texts.join(named, "row_hash")
    sets = texts.select("set_key", shingle_sets(F.col("text")).alias("s")).where("set_key = s.set_key")
    sets = sets.select("set_key", "s.shingles", F.monotonically_increasing_id().alias("row")).checkpoint()
    bitmap.unpersist()
    free_finished_steps(docs.sparkSession)
    # Repeated rows give a set several times. Only the keys are shuffled to find them, not the sets.
    counted = sets.groupBy("set_key").agg(F.min("row").alias("first"), F.count(F.lit(1)).alias("n"))
    repeated = _as_table(counted.where("n > 1").select("set_key", "first"))
    return sets.join(repeated, "set_key", "left").where("first IS NULL OR row = first").select("set_key", "shingles")


def _enough(common: Column, both: Column) -> Column:
    """Whether sets with ``common`` shared elements and ``both`` in total can be near copies."""
    # |a & b| / |a | b| >= p needs |a & b| >= p / (1 + p) * (|a| + |b|).
    return (100 + PERCENT) * common >= PERCENT * both


def _sharing_few(shingles: DataFrame, members: DataFrame) -> DataFrame:
    """Alike pairs ``(a, b)`` from different groups that share any of ``shingles``, each held by few classes.

    The shared ones and those that many classes have must suffice for a near copy.
    """
    # Dealt out once, for both sides of the join.
    own = shingles.join(members, "class").repartition("shingle")
    other = own.select("shingle", *(F.col(c).alias(f"other_{c}") for c in members.columns))
    apart = (F.col("set_key") < F.col("other_set_key")) & (F.col("of") != F.col("other_of"))
    met = own.join(other, (own["shingle"] == other["shingle"]) & apart & _alike("sketch", "other_sketch"))
    pairs = met.groupBy(F.col("set_key").alias("a"), F.col("other_set_key").alias("b")).agg(
        F.count(F.lit(1)).alias("n"),
        F.first(F.least("n_common", "other_n_common")).alias("n_common"),
        F.first(F.col("n_shingles") + F.col("other_n_shingles")).alias("n_both"),
    )
    return pairs.where(_enough(F.col("n") + F.col("n_common"), F.col("n_both"))).select("a", "b")


def _across_groups(apart: DataFrame) -> DataFrame:
    """All alike pairs ``(a, b)`` from different groups of a bucket that common shingles alone can make near copies.

    ``apart`` has ``bucket, set_key, sketch, of, n_shingles, n_common``. The members outside
    a bucket's largest group meet all others, which are dealt to tasks in blocks. Pairs that
    cannot be near copies never leave the join.
    """
    sizes = apart.groupBy("bucket", "of").agg(F.count(F.lit(1)).alias("n"))
    buckets = sizes.groupBy("bucket").agg(
        F.max(F.struct("n", "of"))["of"].alias("largest"), F.ceil(F.sum("n") / BLOCK).cast("int").alias("blocks")
    )
    members = apart.join(buckets, "bucket")
    block = F.pmod(F.xxhash64("set_key"), F.col("blocks")).cast("int")
    renamed = {"set_key": "other", **{name: f"other_{name}" for name in ("sketch", "of", "n_shingles", "n_common")}}
    others = members.withColumn("block", block).withColumnsRenamed(renamed).drop("central", "largest", "blocks")
    strays = members.where("of <> largest").withColumn("block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    enough = _enough(F.least("n_common", "other_n_common"), F.col("n_shingles") + F.col("other_n_shingles"))
    near = F.col("of") != F.col("other_of")
    same = (strays["bucket"] == others["bucket"]) & (strays["block"] == others["block"])
    return _pairs(strays.join(others, same & near & enough & _alike("sketch", "other_sketch")))


def _still_apart(apart: DataFrame, classes: DataFrame, docs: DataFrame) -> DataFrame:
    """All pairs ``(a, b)`` from different groups that may be near copies.

    Near copies either share a shingle that few classes have, and meet there, or all they
    share is common: then both need enough common shingles, which a copy with many edits
    of its own lacks.
    """
    keys = apart.select("set_key", "of", "sketch").distinct().withColumn("class", F.monotonically_increasing_id()).checkpoint()
    sets = _class_sets(keys.select("set_key"), classes, docs).join(keys.select("set_key", "class"), "set_key")
    # Dealt out by shingle once, for counting and for joining. Most shingles have a single holder and go no further.
    each = sets.select("class", F.explode("shingles").alias("shingle")).repartition("shingle")
    # Both sides read the same columns; else Spark would deal the rows out twice.
    holders = each.groupBy("shingle").agg(F.min("class").alias("x"), F.max("class").alias("y"), F.count(F.lit(1)).alias("holders"))
    shared = each.join(holders.where("x <> y").drop("x", "y").hint("merge"), "shingle").checkpoint()
    free_finished_steps(docs.sparkSession)
    n_common = shared.where(F.col("holders") > FEW).groupBy("class").agg(F.count(F.lit(1)).alias("n_common"))
    members = keys.join(classes.select("set_key", "n_shingles"), "set_key").join(n_common, "class", "left").na.fill(0, ["n_common"]).checkpoint()
    common = members.where(100 * F.col("n_common") >= PERCENT * F.col("n_shingles")).select("set_key", "n_shingles", "n_common")
    pairs = _across_groups(apart.join(common, "set_key"))
    few = shared.where(F.col("holders") <= FEW).select("class", "shingle")
    return pairs.unionByName(_sharing_few(few, members)).distinct()


def _confirmed(pairs: DataFrame, classes: DataFrame, docs: DataFrame) -> DataFrame:
    """The pairs whose full shingle sets are near copies."""
    sizes = classes.select("set_key", "n_shingles")
    # Sets of too different sizes need not be read.
    sized = pairs.join(sizes.toDF("a", "n_a"), "a").join(sizes.toDF("b", "n_b"), "b")
    pairs = sized.where(100 * F.least("n_a", "n_b") >= PERCENT * F.greatest("n_a", "n_b")).select("a", "b").checkpoint()
    wanted = pairs.select(F.explode(F.array("a", "b")).alias("set_key")).distinct()
    sets = _class_sets(wanted, classes, docs)
    common = F.size(F.array_intersect("shingles_a", "shingles_b"))
    either = F.size("shingles_a") + F.size("shingles_b") - common
    return (
        pairs.join(sets.toDF("a", "shingles_a"), "a")
        .join(sets.toDF("b", "shingles_b"), "b")
        .where(100 * common >= PERCENT * either)
        .select("a", "b")
    )


def near_duplicates(docs: DataFrame) -> DataFrame:
    """Groups of near copies among documents ``(doc_id, text)``.

    Returns ``doc_id, n_shingles, component_id, kept``: the size of the document's
    shingle set, the smallest ``doc_id`` that links lead to, and whether that is
    the document itself. Words are runs without white space, A-Z read as a-z.

    Texts that are null, empty or blank have no shingles and link with nothing.
    Rows without ``doc_id`` link with nothing either: their component is null and
    they are kept. Repeated rows get the same answer each. Other columns are not
    read.
    """
    ensure_rdd_checkpoint_dir(docs.sparkSession)
    signed = docs.select("doc_id", signatures(F.col("text")).alias("s")).select("doc_id", "s.*").checkpoint()
    linkable = signed.where("doc_id IS NOT NULL AND set_key IS NOT NULL")
    # All rows of a class have the same bands and sketch; the smallest id carries them on.
    classes = linkable.groupBy("set_key").agg(F.min("doc_id").alias("doc_id"))
    carried = linkable.select("set_key", "doc_id", "n_shingles", "bands", "sketch").join(classes, ["set_key", "doc_id"])
    classes = carried.dropDuplicates(["set_key"]).checkpoint()

    entries = classes.select("set_key", "sketch", F.explode("bands").alias("bucket"))
    shared = _as_table(entries.groupBy("bucket").agg(F.count(F.lit(1)).alias("n")).where("n > 1"))
    # Kept as one row per class with its few shared buckets, a fraction of the exploded size.
    central = F.round(F.sum(F.log2("n")), 6).alias("central")
    # Most buckets have a single member, which need not be shuffled.
    bitmap = docs.sparkSession.sparkContext.broadcast(_bitmap(shared.select(F.col("bucket").alias("row_hash"))))
    met = entries.where(_perhaps_in(bitmap)(F.col("bucket"))).join(shared, "bucket")
    placed = met.groupBy("set_key", "sketch").agg(F.collect_list("bucket").alias("buckets"), central).checkpoint()
    bitmap.unpersist()
    entries = placed.select("set_key", "sketch", "central", F.explode("buckets").alias("bucket"))
    free_finished_steps(docs.sparkSession)

    tried = groups = None
    for number in range(ROUNDS + 1):
        apart = entries if groups is None else _with_groups(entries, groups)
        if number < ROUNDS:
            pairs = _near_hubs(apart, number)
        else:
            apart = _not_settled(apart, tried).checkpoint()
            if apart.isEmpty():
                break
            pairs = _still_apart(apart, classes, docs)
        pairs = (pairs if tried is None else pairs.join(tried, ["a", "b"], "left_anti")).checkpoint()
        free_finished_steps(docs.sparkSession)
        found = _confirmed(pairs, classes, docs).checkpoint()
        tried = pairs if tried is None else tried.unionByName(pairs)
        if groups is not None and found.isEmpty():
            continue
        # What was linked before is a star around each group's smallest member by now.
        groups = connected_components(found if groups is None else groups.toDF("a", "b").unionByName(found))

    named = classes.select("set_key", "doc_id").join(groups.toDF("set_key", "of"), "set_key", "left")
    named = named.withColumn("of", F.coalesce("of", "set_key"))
    smallest = named.groupBy("of").agg(F.min("doc_id").alias("component_id"))
    members = named.join(smallest, "of").select("set_key", "component_id")
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id"))
    return (
        signed.select("doc_id", "n_shingles", "set_key")
        .join(members, "set_key", "left")
        .select("doc_id", "n_shingles", component.alias("component_id"))
        .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))
    )


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near copies among all whole texts of ``documents``."""
    return near_duplicates(read_table(spark, tables_dir, "documents"))
