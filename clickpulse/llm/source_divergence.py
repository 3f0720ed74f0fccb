"""How the sources of each language differ in their words.

Terms are counted by packing: the bytes of a short term fill one or two 64-bit words,
which are radix-sorted and counted in runs; longer terms are sorted as bytes, one length
at a time. Each task thus counts millions of terms without making a string of any,
and Spark adds up one row per source and distinct term.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from clickpulse.llm.text_bytes import LETTERS, LOWER, runs, word_starts
from clickpulse.session import new_work_dir
from clickpulse.sources.tables import read_table

# A term counts if at least so many documents of its language have it.
LEAST_DOCUMENTS = 3
# Shares of terms are whole multiples of 1 / UNIT.
UNIT = 1_000_000_000
# How many terms are reported per source.
TOP_TERMS = 200

# Documents are counted together up to this many bytes; a longer one comes alone.
COUNTED_BYTES = 1 << 23

_COUNTS = "lang string, source string, term binary, n long, docs long"


def radix_order(words: list[np.ndarray]) -> np.ndarray:
    """The stable order of rows of 64-bit words, the first word the most significant."""
    order = np.arange(len(words[0]))
    for word in reversed(words):
        for shift in range(0, 64, 16):
            digit = (word >> np.uint64(shift)).astype(np.uint16)[order]
            if digit.min() != digit.max():
                order = order[np.argsort(digit, kind="stable")]  # a radix sort for 16-bit numbers
    return order


def _packed(data: np.ndarray, starts: np.ndarray, sizes: np.ndarray, first: int) -> np.ndarray:
    """Bytes ``first`` to ``first + 7`` of every term as one word, zeros after its end."""
    word = np.zeros(len(starts), np.uint64)
    for k in range(first, first + 8):
        byte = data[np.minimum(starts + k, len(data) - 1)].astype(np.uint64)
        word = (word << np.uint64(8)) | np.where(k < sizes, byte, np.uint64(0))
    return word


def _buckets(data: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Rows of terms in an order that puts equal ones together, and whether each differs from the one before.

    Equal terms keep the order of the text.
    """
    for least, most in ((1, 8), (9, 16)):
        rows = np.flatnonzero((sizes >= least) & (sizes <= most))
        if len(rows):
            words = [_packed(data, starts[rows], sizes[rows], first) for first in range(0, most, 8)]
            order = radix_order(words)
            yield rows[order], np.any([np.diff(w[order], prepend=~w[order[0]]) != 0 for w in words], axis=0)
    long = np.flatnonzero(sizes > 16)
    for rows in np.split(long[by_size := np.argsort(sizes[long], kind="stable")], np.flatnonzero(np.diff(sizes[long][by_size])) + 1):
        if len(rows):
            size = int(sizes[rows[0]])
            terms = np.array([data[s : s + size].tobytes() for s in starts[rows]], f"S{size}")
            order = np.argsort(terms, kind="stable")
            yield rows[order], np.append(True, terms[order][1:] != terms[order][:-1])


def _slices(data: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> pa.Array:
    """The given slices of ``data`` as Arrow binaries."""
    ends = np.cumsum(np.append(0, sizes))
    at = np.arange(ends[-1]) + np.repeat(starts - ends[:-1], sizes)
    return pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(starts), [None, pa.py_buffer(ends), pa.py_buffer(data[at])]).cast(pa.binary())


def term_counts(groups: np.ndarray, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, pa.Array, np.ndarray, np.ndarray]:
    """Group, term, occurrences and documents for documents whose ``groups`` ascend."""
    data = LOWER[data]
    inside, starts = word_starts(data, offsets, LETTERS)
    # A term ends at the next byte outside, at the next term or at the end of its document.
    outside = np.append(np.flatnonzero(~inside), len(data))
    documents = np.searchsorted(offsets, starts, "right") - 1
    sizes = np.minimum(outside[np.searchsorted(outside, starts)], offsets[documents + 1]) - starts
    out = []
    for rows, new_term in _buckets(data, starts, sizes):
        document = documents[rows]
        group = groups[document]
        new_document = new_term | np.append(True, document[1:] != document[:-1])
        at = np.flatnonzero(new_term | np.append(True, group[1:] != group[:-1]))
        first = rows[at]
        counts = np.diff(np.append(at, len(rows)))
        out.append((group[at], starts[first], sizes[first], counts, np.add.reduceat(new_document.astype(np.int64), at)))
    group, first, size, n, docs = (np.concatenate(c) for c in zip(*out)) if out else [np.zeros(0, np.int64)] * 5
    return group, _slices(data, first, size), n, docs


def _count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        # Documents of a source together, so that its runs of a term are, too.
        batch = batch.sort_by([("lang", "ascending"), ("source", "ascending")])
        keys = [batch[name].dictionary_encode() for name in ("lang", "source")]
        changed = [np.diff(k.indices.to_numpy(), prepend=0) != 0 for k in keys]
        groups = np.cumsum(changed[0] | changed[1]) if len(batch) else np.zeros(0, np.int64)
        for first, _, data, offsets in runs(batch["text"], COUNTED_BYTES):
            own = groups[first : first + len(offsets) - 1]
            group, term, n, docs = term_counts(own, data, offsets)
            at = pa.array(first + np.searchsorted(own, group))
            columns = [batch["lang"].take(at), batch["source"].take(at), term, pa.array(n), pa.array(docs)]
            yield pa.RecordBatch.from_arrays(columns, names=["lang", "source", "term", "n", "docs"])


def _share(n: Column) -> Column:
    """The share of a term with ``n`` occurrences, smoothed by one, in a group with ``total`` of all ``terms``; never 0.

    Decimals keep the product exact for any count.
    """
    part = (n + 1).cast("decimal(19,0)") * F.lit(UNIT).cast("decimal(10,0)")
    return F.call_function("div", part, (F.col("total") + F.col("terms")).cast("decimal(19,0)")) + 1


def _distance(p: str, q: str) -> str:
    return f"(({p} - {q}) * ({p} - {q}) div {q})"


def _pair_values(groups: DataFrame, present: DataFrame) -> DataFrame:
    """``lang, source, item, value``: the distance of every source from each other one of its language.

    Most terms are missing in most sources, where their share is the source's ``none``. So
    all terms count as missing in both first; those present in one source or in both are
    put right after. Terms of one source with equal shares go together.
    """
    other = groups.select("lang", F.col("source").alias("item"), F.col("none").alias("item_none"))
    pairs = groups.join(other, "lang").where("source <> item")
    missing = pairs.select("lang", "source", "item", F.expr(f"terms * {_distance('none', 'item_none')}").alias("value"))
    shares = present.groupBy("lang", "source", "none", "p").agg(F.count(F.lit(1)).alias("n")).join(other, "lang").where("source <> item")
    nothing = _distance("none", "item_none")
    in_source = shares.select("lang", "source", "item", F.expr(f"n * ({_distance('p', 'item_none')} - {nothing})").alias("value"))
    in_item = shares.select(
        "lang",
        F.col("item").alias("source"),
        F.col("source").alias("item"),
        F.expr(f"n * ({_distance('item_none', 'p')} - {_distance('item_none', 'none')})").alias("value"),
    )
    columns = [F.col("source").alias("item"), F.col("none").alias("item_none"), F.col("p").alias("q")]
    both = present.join(present.select("lang", "term", *columns), ["lang", "term"]).where("source <> item")
    put_right = f"{_distance('p', 'q')} - {_distance('p', 'item_none')} - {_distance('none', 'q')} + {nothing}"
    both = both.groupBy("lang", "source", "item").agg(F.expr(f"sum({put_right})").alias("value"))
    parts = missing.unionByName(in_source).unionByName(in_item).unionByName(both)
    return parts.groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))


def divergence(docs: DataFrame, least_documents: int = LEAST_DOCUMENTS, top: int = TOP_TERMS) -> DataFrame:
    """Per language and source, its distance from every other source and the terms it favours most.

    ``docs`` has ``text, lang, source``; nulls count as ``''`` and other columns are not
    read. Terms are runs of ASCII letters and non-ASCII characters, with A to Z lower-cased;
    a language keeps those in at least ``least_documents`` of its rows. The share ``p`` of a term in
    a group is smoothed by one occurrence, and the distance of two shares is ``(p - q)^2 / q``,
    all in whole numbers.

    Returns ``lang, source, part, item, value, rank``. Part ``pair``: every other source of the
    language, with the sum of distances over all kept terms, 0 if there are none. Part ``term``: the
    ``top`` terms of the source that are more frequent in it than in the whole language. Ranks
    start at 1 for the greatest value; ties go to the smaller item in byte order.
    """
    spark, work = docs.sparkSession, new_work_dir(docs.sparkSession, "divergence")
    docs = docs.select(*(F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source", "text")))
    counts = docs.mapInArrow(_count_batches, _COUNTS).groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
    counts.write.parquet(f"{work}/counts")
    counts = spark.read.schema(_COUNTS).parquet(f"{work}/counts")

    words = counts.groupBy("lang", "term").agg(F.sum("n").alias("lang_n"), F.sum("docs").alias("docs")).where(F.col("docs") >= least_documents)
    words = words.drop("docs")
    langs = words.groupBy("lang").agg(F.count(F.lit(1)).alias("terms"), F.sum("lang_n").alias("lang_total"))
    kept = counts.drop("docs").join(words, ["lang", "term"])
    totals = kept.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    groups = docs.select("lang", "source").distinct().join(totals, ["lang", "source"], "left").join(langs, "lang", "left")
    groups = groups.na.fill(0, ["total", "terms", "lang_total"])
    # Without any term there is nothing to share out.
    groups = groups.withColumn("none", F.when(F.col("terms") > 0, _share(F.lit(0))).otherwise(F.lit(1).cast("long")))
    groups.write.parquet(f"{work}/groups")
    groups = spark.read.schema(groups.schema).parquet(f"{work}/groups")

    present = kept.join(groups, ["lang", "source"]).withColumn("p", _share(F.col("n")))
    lang_share = _share(F.col("lang_n"))
    terms = present.withColumn("total", F.col("lang_total")).withColumn("q", lang_share).where("p > q")
    terms = terms.select("lang", "source", F.col("term").cast("string").alias("item"), F.expr(_distance("p", "q")).alias("value"))
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    rank = F.row_number().over(order)
    pairs = _pair_values(groups, present.select("lang", "source", "term", "none", "p")).withColumn("rank", rank)
    terms = terms.withColumn("rank", rank).where(F.col("rank") <= top)
    both = pairs.withColumn("part", F.lit("pair")).unionByName(terms.withColumn("part", F.lit("term")))
    return both.select("lang", "source", "part", "item", "value", "rank")


def document_source_divergence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the sources of ``documents`` differ in their words, over all whole texts."""
    return divergence(read_table(spark, tables_dir, "documents"))
