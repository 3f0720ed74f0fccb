"""Mixing sources to target weights by Pareto order sampling.

Every source gets a target in words. Its documents are first taken as many whole
times as is certain. For the rest, documents are ranked by their random odds divided
by their inclusion odds, and taken in that order up to the fixed size that is left.

What a source takes is a handful of numbers, found from sums over a grid of ranks,
so no source's documents are sorted in one place and no text is shuffled: each
document decides for itself against its source's numbers.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickpulse.session import ensure_rdd_checkpoint_dir
from clickpulse.sources.tables import read_table

WEIGHTS = (5, 2, 1)
MOST_COPIES = 3

# Cells of the grid over ranks. Only the cell where a source's room ends is sorted.
CELLS = 4096
# A document too long for the room left is passed over; so often, shorter ones behind it are tried.
PASSES = 4
SEED = 17


def n_words(text: Column) -> Column:
    """Runs without white space; none in a null text."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, most_copies: int = MOST_COPIES) -> DataFrame:
    """Targets for ``(source, source_size)``, one row per source: adds ``target``.

    The sources, by code point with null last, weigh ``weights`` in turn and share the
    sum of all sizes. No target exceeds ``most_copies`` times its source's size; what
    is over goes to the others by weight.
    """
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*map(F.lit, weights)), (place % len(weights) + 1).cast("int"))
    most = F.col("source_size") * F.lit(float(most_copies))
    # If the sources that reach their limit first are taken out one by one, the words for each
    # unit of weight rise until the last of those that exceed it is out, and fall from there.
    order = Window.orderBy(F.col("most") / F.col("weight"), F.col("source").asc_nulls_last())
    before, after = order.rowsBetween(Window.unboundedPreceding, -1), order.rowsBetween(0, Window.unboundedFollowing)
    left = F.sum("source_size").over(Window.partitionBy()) - F.coalesce(F.sum("most").over(before), F.lit(0.0))
    level = F.max(left / F.sum("weight").over(after)).over(Window.partitionBy())
    weighed = sizes.withColumns({"weight": weight, "most": most})
    return weighed.withColumn("target", F.least("most", level * F.col("weight"))).drop("weight", "most")


def _rank(doc_id: Column, chance: Column) -> Column:
    """Random odds over inclusion odds, squeezed between 0 and 1; the same in every run."""
    random = (F.pmod(F.xxhash64(doc_id, F.lit(SEED)), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    odds = random / (1 - random) * (1 - chance) / chance
    return odds / (1 + odds)


def _last_taken(rows: DataFrame, room: DataFrame) -> DataFrame:
    """Per ``source_no``, the greatest ``at`` so that the sizes up to it fit into ``room``.

    Null if not even the first fits; a source whose rows all fit gets its greatest.
    """
    cell = F.floor(F.col("at.rank") * CELLS)
    cells = rows.groupBy("source_no", cell.alias("cell")).agg(F.sum("size").alias("words"), F.max("at").alias("last"))
    up_to = F.sum("words").over(Window.partitionBy("source_no").orderBy("cell"))
    cells = cells.withColumn("up_to", up_to).join(room, "source_no")
    whole = cells.where("up_to <= room").groupBy("source_no").agg(F.max("last").alias("last"))
    broken = cells.where("up_to > room AND up_to - words <= room")
    broken = broken.select("source_no", "cell", (F.col("room") - F.col("up_to") + F.col("words")).alias("left"))
    inside = rows.withColumn("cell", cell).join(broken, ["source_no", "cell"])
    summed = F.sum("size").over(Window.partitionBy("source_no").orderBy("at"))
    inside = inside.withColumn("up_to", summed).where("up_to <= left").groupBy("source_no").agg(F.max("at").alias("last"))
    return whole.unionByName(inside).groupBy("source_no").agg(F.max("last").alias("last"))


def _taken(rule: Column, at: Column, size: Column) -> Column:
    """Whether one of a source's passes takes a document: it fits the pass's room and ranks early enough."""
    return F.coalesce(F.exists(rule, lambda p: (size <= p["room"]) & (at <= p["last"])), F.lit(False))


def plan_mix(docs: DataFrame) -> DataFrame:
    """What each source takes: ``source, source_size, target, whole, chance, passes``."""
    ensure_rdd_checkpoint_dir(docs.sparkSession)
    sized = docs.select("doc_id", "source", n_words(F.col("text")).alias("size")).checkpoint()
    sources = source_targets(sized.groupBy("source").agg(F.sum("size").alias("source_size")))
    copies = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    whole = F.floor(copies + 1e-9)
    sources = sources.withColumns({"whole": whole, "chance": F.greatest(copies - whole, F.lit(0.0))})
    sources = sources.withColumn("source_no", F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))).checkpoint()

    named = sources.select(F.col("source").alias("of"), "source_no", "chance").where("chance > 0")
    rows = sized.where("size > 0").join(named, F.col("source").eqNullSafe(F.col("of")))
    at = F.struct(_rank(F.col("doc_id"), F.col("chance")).alias("rank"), "doc_id")
    rows = rows.select("source_no", "size", at.alias("at")).checkpoint()

    room = sources.select("source_no", (F.col("target") - F.col("whole") * F.col("source_size")).alias("room"))
    passes = None
    for _ in range(PASSES):
        fitting = rows.join(room, "source_no").where("size <= room").drop("room")
        last = _last_taken(fitting, room).checkpoint()
        took = fitting.join(last, "source_no").where("at <= last").groupBy("source_no").agg(F.sum("size").alias("took"))
        step = room.join(last, "source_no").select("source_no", F.struct("room", "last").alias("pass"))
        room = room.join(took, "source_no", "left").select("source_no", (F.col("room") - F.coalesce("took", F.lit(0))).alias("room"))
        room, step = room.checkpoint(), step.checkpoint()
        passes = step if passes is None else passes.unionByName(step)
        rows = rows.join(step, "source_no", "left").where(
            ~F.coalesce((F.col("size") <= F.col("pass.room")) & (F.col("at") <= F.col("pass.last")), F.lit(False))
        )
        rows = rows.select("source_no", "size", "at").checkpoint()
    passes = passes.groupBy("source_no").agg(F.collect_list("pass").alias("passes"))
    return sources.join(passes, "source_no", "left").drop("source_no").checkpoint()


def with_copies(docs: DataFrame) -> DataFrame:
    """Adds to documents ``(doc_id, text, source)`` how often the mix takes each.

    New columns, in place of any of the same name: ``size`` in words, ``source_size``,
    ``target`` and ``copies``. A source's copies come near its target and no document
    is taken more than MOST_COPIES times. Null is a source of its own. Documents
    without words have copies as their source's certain ones. Repeated rows, and rows
    without ``doc_id``, rank alike and may all be taken or all be left.
    """
    plan = plan_mix(docs)
    plan = plan.select(F.col("source").alias("_of"), F.struct("source_size", "target", "whole", "chance", "passes").alias("_mix"))
    at = F.struct(_rank(F.col("doc_id"), F.col("_mix.chance")).alias("rank"), "doc_id")
    # One row per source: Spark broadcasts it if it measures small.
    mixed = docs.withColumn("size", n_words(F.col("text"))).join(plan, F.col("source").eqNullSafe(F.col("_of")), "left")
    more = _taken(F.col("_mix.passes"), at, F.col("size")) & (F.col("size") > 0)
    return mixed.withColumns(
        {
            "source_size": F.col("_mix.source_size"),
            "target": F.col("_mix.target"),
            "copies": (F.col("_mix.whole") + more.cast("int")).cast("int"),
        }
    ).drop("_of", "_mix")


def mixed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The mix of all ``documents``: ``doc_id, size, source_size, target, taken`` with the words taken of each."""
    mixed = with_copies(read_table(spark, tables_dir, "documents").select("doc_id", "text", "source"))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))
