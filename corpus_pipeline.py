"""Prepares a text corpus for training: filters, deduplicates, mixes and tokenises ``documents``.

Each stage takes ``(spark, docs, tables_dir)`` and returns a DataFrame, which is written
as Parquet and read again as the next stage's documents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickpulse.llm import byte_bpe, language_id, minmax_hash, source_mix, toxicity
from clickpulse.session import new_work_dir
from clickpulse.sources.tables import read_table


# What the stages read. All other columns travel in one struct, so that their names never clash with a stage's own.
READ = ("doc_id", "text", "lang", "source")


def _guarded(docs: DataFrame, *more: Column) -> DataFrame:
    return docs.select(*READ, *more, F.struct(F.lit(0).alias(""), *(c for c in docs.columns if c not in READ)).alias("others"))


def _restored(guarded: DataFrame, columns: list[str]) -> DataFrame:
    return guarded.select(*(F.col(c) if c in READ else F.col("others").getField(c).alias(c) for c in columns))


def without_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drops toxic documents."""
    scored = toxicity.with_toxicity(_guarded(docs), read_table(spark, tables_dir, "labels"))
    return _restored(scored.where(F.col("toxicity") < toxicity.THRESHOLD), docs.columns)


def in_one_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drops documents without any letter and those that two languages fit equally well."""
    known = (F.col("language.lang") != language_id.UNDETERMINED) & ~F.col("language.ambiguous")
    return _restored(language_id.with_language(_guarded(docs)).where(known), docs.columns)


def one_of_each_group(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keeps one row of each group of near copies, the one with the smallest ``doc_id``.

    Ids can be missing or repeated, so a row is named by its place in the Parquet files.
    """
    place = F.struct(F.xxhash64("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("row"))
    placed = _guarded(docs, place.alias("place"))
    # Rows without an id sort last.
    name = F.struct(F.col("doc_id").isNull().alias("unnamed"), F.coalesce("doc_id", F.lit(0)).alias("id"), "place")
    kept = minmax_hash.near_duplicates(placed.select(name.alias("doc_id"), "text")).where("kept").select("doc_id.place")
    return _restored(placed.join(kept, "place", "left_semi"), docs.columns)


def mixed(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeats and drops documents so that every source comes near its target."""
    copies = source_mix.with_copies(_guarded(docs)).where("copies > 0")
    return _restored(copies.withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies")))), docs.columns)


def tokenised(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of every document, and whether they decode to its text."""
    return byte_bpe.with_token_ids(docs.select("doc_id", "source", "lang", "text")).drop("text")


STAGES = [
    ("toxicity", without_toxic),
    ("language", in_one_language),
    ("near duplicates", one_of_each_group),
    ("mix", mixed),
    ("tokens", tokenised),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Applies all stages to ``documents``; each one's result stays below the shared work folder."""
    docs, work = read_table(spark, tables_dir, "documents"), new_work_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, tables_dir).write.parquet(f"{work}/{number}")
        docs = spark.read.parquet(f"{work}/{number}")
    return docs
