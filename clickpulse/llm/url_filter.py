"""URL filter: rules for hosts and paths, and character language models for the rest.

URLs that a rule decides teach two variable-order Markov models, one of accepted and
one of rejected URLs. A URL without a rule is judged by the difference of its
log-likelihoods per byte, against a threshold calibrated on URLs held back. The models
are exact counts in a distributed table, which grows with the URLs.
"""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickpulse.llm.text_bytes import runs
from clickpulse.session import ensure_rdd_checkpoint_dir
from clickpulse.sources.tables import read_table

ALLOW, BLOCK = "allow", "block"

# Verdict, host and path; the longest fitting rule wins.
RULES = (
    (ALLOW, "com", "/"),
    (BLOCK, "example.com", "/en/"),
    (ALLOW, "www.example.com", "/en/"),
    (BLOCK, "net", "/es/"),
    (BLOCK, "net", "/fr/"),
)

# Bytes of context at most. A gram is a byte with its context: their number above, the bytes below.
LONGEST = 5
# Marks the total of a context among the counts of grams.
TOTAL = 1 << 60
# Contexts of up to so many bytes are few but in demand everywhere, so their counts are dealt out in copies.
SHORT, COPIES = 1, 64
# The most frequent grams, whose values every task gets.
FREQUENT = 1000
# Counts that the next shorter context's estimate weighs as much as.
SMOOTHING = 2.0
# One URL in so many is held back for calibration, which sorts scores into bins this wide.
CALIBRATION = 5
BIN = 0.01


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host, A-Z lower-cased, and path of a URL; both empty without ``://``."""
    pattern = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    host, path = (F.coalesce(F.regexp_extract(url, pattern, k), F.lit("")) for k in (1, 2))
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase), path


def matching_rule(host: Column, path: Column, rules=RULES) -> Column:
    """``struct<rule, verdict>`` of the longest rule that fits the host or a parent domain and starts the path, else null."""
    fitting = [
        F.when(
            ((host == h) | host.endswith("." + h)) & path.startswith(p),
            F.struct(F.lit(h + p).alias("rule"), F.lit(verdict).alias("verdict")),
        )
        for verdict, h, p in sorted(rules, key=lambda r: -len(r[1] + r[2]))
    ]
    return F.coalesce(*fitting, F.lit(None).cast("struct<rule: string, verdict: string>"))


def grams(url: Column) -> Column:
    """Each byte of a URL with the longest context it has there, as one number. Null counts as empty."""

    def found(urls: pa.Array) -> pa.Array:
        values, sizes = [np.zeros(0, np.int64)], [np.zeros(1, np.int64)]
        for _, _, data, offsets in runs(urls):
            place = np.arange(len(data)) - np.repeat(offsets[:-1], np.diff(offsets))
            gram = np.minimum(place, LONGEST) << 56
            for n in range(LONGEST + 1):
                at = np.flatnonzero(place >= n)
                gram[at] |= data[at - n].astype(np.int64) << (8 * n)
            values.append(gram)
            sizes.append(np.diff(offsets))
        return pa.ListArray.from_arrays(np.cumsum(np.concatenate(sizes)).astype(np.int32), np.concatenate(values))

    return F.arrow_udf(found, "array<long>")(url)


def _shorter(n: int) -> Column:
    """The gram with only ``n`` bytes of its context."""
    return F.col("gram").bitwiseAND(F.lit((1 << 8 * (n + 1)) - 1)).bitwiseOR(F.lit(n << 56))


def _context(gram: Column, n: int) -> Column:
    """The key of the total of a gram's context of ``n`` bytes."""
    return F.shiftright(gram.bitwiseAND(F.lit((1 << 56) - 1)), 8).bitwiseOR(F.lit(TOTAL | n << 56))


def _counts(taught: DataFrame) -> DataFrame:
    """``key, copy, accepted, rejected``: how often each gram and each context occurs in URLs ``(gram, verdict)``."""
    each = [F.sum(F.when(F.col("verdict") == v, 1).otherwise(0)).alias(name) for v, name in ((ALLOW, "accepted"), (BLOCK, "rejected"))]
    longest = taught.groupBy("gram").agg(*each)
    keys = [
        F.when(F.shiftright("gram", 56) >= n, F.array(*(F.struct(F.lit(n).alias("n"), k.alias("key")) for k in (_shorter(n), _context(_shorter(n), n)))))
        for n in range(LONGEST + 1)
    ]
    every = longest.select(F.explode(F.flatten(F.filter(F.array(*keys), lambda k: k.isNotNull()))).alias("k"), "accepted", "rejected")
    counts = every.groupBy("k.n", "k.key").agg(F.sum("accepted").alias("accepted"), F.sum("rejected").alias("rejected"))
    copies = F.sequence(F.lit(0), F.when(F.col("n") <= SHORT, COPIES - 1).otherwise(0))
    return counts.select("key", F.explode(copies).alias("copy"), "accepted", "rejected")


def _gains(wanted: DataFrame, counts: DataFrame) -> DataFrame:
    """``gram, n, gain`` of ``wanted (gram, n)``: the log-likelihood as part of an accepted URL less that of a rejected one."""
    spread = F.pmod(F.xxhash64("gram"), F.lit(COPIES)).cast("int")
    slots = [
        F.struct(F.lit(2 * n + total).alias("slot"), key.alias("key"), (spread if n <= SHORT else F.lit(0)).alias("copy"))
        for n in range(LONGEST + 1)
        for total, key in enumerate((_shorter(n), _context(_shorter(n), n)))
    ]
    # A gram at the start of a URL has no longer contexts.
    own = F.slice(F.array(*slots), F.lit(1), (2 * (F.shiftright("gram", 56) + 1)).cast("int"))
    sought = wanted.select("gram", "n", F.explode(own).alias("s")).select("gram", "n", "s.*")
    sides = ("accepted", "rejected")
    seen = [F.sum(F.when(F.col("slot") == k, F.col(side)).otherwise(0)).alias(f"{side}{k}") for side in sides for k in range(len(slots))]
    found = sought.join(counts, ["key", "copy"], "left").na.fill(0, list(sides)).groupBy("gram", "n").agg(*seen)
    chances = []
    for side in sides:
        chance = F.lit(1 / 256)
        for n in range(LONGEST + 1):
            chance = (F.col(f"{side}{2 * n}") + SMOOTHING * chance) / (F.col(f"{side}{2 * n + 1}") + SMOOTHING)
        chances.append(F.log(chance))
    return found.select("gram", "n", (chances[0] - chances[1]).alias("gain"))


def _held_back() -> Column:
    return F.pmod(F.xxhash64("url"), F.lit(CALIBRATION)) == 0


def scores(urls: DataFrame) -> DataFrame:
    """``row, score`` of ``urls (row, url, verdict)``, learned from those with a verdict that are not held back.

    The score is the log-likelihood as an accepted URL less that as a rejected one, per
    byte. Empty URLs have none.
    """
    taught = urls.where(F.col("verdict").isNotNull() & ~_held_back())
    counts = _counts(taught.select("verdict", F.explode(grams(F.col("url"))).alias("gram")))
    places = urls.select("row", F.explode(grams(F.col("url"))).alias("gram"))
    gains = _gains(places.groupBy("gram").agg(F.count(F.lit(1)).alias("n")), counts).checkpoint()
    frequent = gains.orderBy(F.desc("n"), "gram").limit(FREQUENT).select("gram", F.col("gain").alias("known"))
    placed = places.join(F.broadcast(frequent), "gram", "left")
    rest = placed.where("known IS NULL").select("row", "gram").join(gains, "gram").select("row", "gain")
    every = placed.where("known IS NOT NULL").select("row", F.col("known").alias("gain")).unionByName(rest)
    return every.groupBy("row").agg(F.avg("gain").alias("score"))


def least_score(scored: DataFrame) -> float:
    """The score from which on a URL is accepted, by the held-back ones of ``scored (url, verdict, score)``.

    With URLs of one verdict only, everything gets that verdict; with none at all,
    everything is accepted.
    """
    judged = scored.where(F.col("verdict").isNotNull() & F.col("url").isNotNull() & _held_back())
    # A score per byte lies between the logarithms of the smallest chances, so the bins are few.
    bins = judged.groupBy(F.floor(F.col("score") / BIN).alias("bin"), "verdict").count().collect()
    rows = {v: {r.bin: r["count"] for r in bins if r.verdict == v} for v in (ALLOW, BLOCK)}
    if not rows[ALLOW] or not rows[BLOCK]:
        return np.inf if rows[BLOCK] else -np.inf
    edges = np.arange(min(r.bin for r in bins), max(r.bin for r in bins) + 2)
    accepted, rejected = (np.array([rows[v].get(b, 0) for b in edges]) / sum(rows[v].values()) for v in (ALLOW, BLOCK))
    # Share of accepted URLs below an edge and of rejected ones from it on; the middle of the best edges.
    wrong = np.concatenate([[0], np.cumsum(accepted)[:-1]]) + rejected[::-1].cumsum()[::-1]
    return float(np.median(edges[wrong <= wrong.min() + 1e-12]) * BIN)


def judge_urls(pages: DataFrame, rules=RULES) -> DataFrame:
    """``page_id, host, path, rule, verdict, score`` of ``pages (page_id, url)``.

    The verdict is the rule's, else that of the language models. A null or empty URL
    has empty parts and score 0. Rows stay as they are; other columns are not read.
    """
    ensure_rdd_checkpoint_dir(pages.sparkSession)
    host, path = url_parts(F.col("url"))
    parts = pages.select("page_id", "url", host.alias("host"), path.alias("path"))
    parts = parts.withColumn("match", matching_rule(F.col("host"), F.col("path"), rules))
    parts = parts.select("page_id", "url", "host", "path", "match.*", F.monotonically_increasing_id().alias("row")).checkpoint()
    scored = parts.join(scores(parts.select("row", "url", "verdict")), "row", "left").na.fill(0.0, ["score"]).checkpoint()
    judged = F.when(F.col("score") >= least_score(scored), ALLOW).otherwise(BLOCK)
    return scored.select("page_id", "host", "path", "rule", F.coalesce("verdict", judged).alias("verdict"), "score")


def page_url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which of all ``pages`` to accept by their URL."""
    return judge_urls(read_table(spark, tables_dir, "pages"))
