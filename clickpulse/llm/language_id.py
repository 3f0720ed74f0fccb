"""Language identification with error-correcting output codes.

Every language gets a codeword of bits. One binary classifier per bit, linear in
the frequencies of a text's byte n-grams, tells the languages with a 1 from those
with a 0. A text gets the language whose codeword loses least against all the
classifiers' margins, so a few wrong bits don't change the answer. Where a second
codeword loses hardly more, the text is flagged as ambiguous.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickpulse.llm.fitting import fit_in_task
from clickpulse.llm.text_bytes import LETTERS, LOWER, gram_cells, runs
from clickpulse.llm.worker_memory import tidy
from clickpulse.sources.tables import read_table

UNDETERMINED = "und"

# Fitting reads at most this many documents, shared equally between the languages,
# and none longer than this; scoring reads everything.
TRAINING_DOCUMENTS = 6000
TRAINING_CHARS = 50_000

GRAM_BYTES = (3, 4)
CELL_BITS = 16
CELLS = 1 << CELL_BITS
# Seen this often more, every n-gram is equally likely for either side of a bit.
PRIOR = 2.0
# Least gap between the two best languages' probabilities.
LEAST_GAP = 0.05


def codewords(languages: int) -> np.ndarray:
    """A row of -1 and 1 for each language; every column splits the languages.

    Up to six languages get all distinct splits. More get the best of many random
    codes by the smallest distance between two rows.
    """
    if languages < 2:
        return np.ones((languages, 1))
    if languages <= 6:
        splits = np.arange(1, 1 << (languages - 1))
        return np.where((splits[None] >> np.arange(languages)[:, None]) & 1, 1.0, -1.0)
    draw, best, distance = np.random.default_rng(0), None, -1
    for _ in range(200):
        code = draw.choice([-1.0, 1.0], (languages, 5 * int(np.ceil(np.log2(languages)))))
        code = code[:, np.abs(code.sum(0)) < languages]
        least = min(int((a != b).sum()) for a, b in combinations(code, 2))
        if least > distance:
            best, distance = code, least
    return best


def _clean(data: np.ndarray) -> np.ndarray:
    """Lower-case letters, everything else as spaces."""
    return np.where(LETTERS[data], LOWER[data], np.uint8(32))


@dataclass
class LanguageModel:
    """Codewords and one weight per table cell and bit."""

    languages: list[str]
    code: np.ndarray
    weights: np.ndarray
    scale: np.ndarray

    def margins(self, texts: pa.Array) -> np.ndarray:
        """The mean weight over each text's n-grams, for every bit."""
        out = np.zeros((len(texts), self.code.shape[1]))
        for first, last, data, offsets in runs(texts):
            data = _clean(data)
            for n in GRAM_BYTES:
                # The last n-1 positions of a text would reach into the next one.
                ends = np.maximum(offsets[1:] - n + 1, offsets[:-1])
                cells = gram_cells(data, n, CELL_BITS)
                for at in range(last - first):
                    own = cells[offsets[at] : ends[at]]
                    for lo in range(0, len(own), 1 << 14):
                        out[first + at] += self.weights.take(own[lo : lo + (1 << 14)], 0).sum(0)
            out[first:last] /= np.maximum(sum(np.maximum(np.diff(offsets) - n + 1, 0) for n in GRAM_BYTES), 1)[:, None]
        return out

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """For every text and language, from the codeword's logistic loss over all bits."""
        margins = self.margins(texts) * self.scale
        loss = np.logaddexp(0, -margins[:, None, :] * self.code[None]).sum(2)
        odds = np.exp(loss.min(1, keepdims=True) - loss)
        return odds / odds.sum(1, keepdims=True)


def fit(languages: list[str], rows: list[tuple[str, str]]) -> LanguageModel:
    """Learns from ``(text, language)`` rows."""
    code, place = codewords(len(languages)), {x: i for i, x in enumerate(languages)}
    counts = np.full((len(languages), CELLS), PRIOR / CELLS)
    for text, language in rows:
        data = _clean(np.frombuffer(text.encode(), np.uint8))
        own = sum(np.bincount(gram_cells(data, n, CELL_BITS), minlength=CELLS) for n in GRAM_BYTES)
        counts[place[language]] += own / max(own.sum(), 1)  # a document counts once, however long
    shares = counts / counts.sum(1, keepdims=True)
    floor = 1e-2 / CELLS
    weights = np.empty((CELLS, code.shape[1]), np.float32)
    for bit, column in enumerate(code.T):
        one, other = (shares[column == side].mean(0) if (column == side).any() else np.full(CELLS, 1 / CELLS) for side in (1, -1))
        weights[:, bit] = np.log((one + floor) / (other + floor))
    model = LanguageModel(languages, code, weights, np.ones(code.shape[1]))
    if len(languages) > 1 and rows:
        wanted = code[[place[x] for _, x in rows]]
        found = model.margins(pa.array([x for x, _ in rows])) * wanted
        # A typical text of the training rows gets a margin of 4 on each bit.
        model.scale = 4 / np.maximum(np.median(found, 0), 1e-3)
    return model


def learn(docs: DataFrame, training_documents: int = TRAINING_DOCUMENTS) -> LanguageModel:
    """Fits a model on a bounded sample of documents ``(doc_id, text, lang)``.

    Rows without language or text don't count. The sample is chosen by a hash of
    ``doc_id``.
    """
    known = docs.where("lang IS NOT NULL AND text IS NOT NULL").where(F.length("text") <= TRAINING_CHARS)
    languages = sorted(r.lang for r in known.select("lang").distinct().collect())
    if not languages:
        return fit([], [])
    order = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    each = max(1, training_documents // len(languages))
    chosen = known.select("doc_id", "lang").withColumn("nth", F.row_number().over(order)).where(F.col("nth") <= each)
    # At most training_documents ids, so the broadcast is bounded.
    sample = known.join(F.broadcast(chosen.select("doc_id").distinct()), "doc_id").select("text", "lang")
    return fit_in_task(sample, lambda rows: fit(languages, sorted((r["text"], r["lang"]) for r in rows)))


def identify(text: Column, model) -> Column:
    """``struct<lang, score, ambiguous>`` of a text column.

    ``model`` is a Spark broadcast of a LanguageModel. A text that is null or has no
    letter is ``und`` with score 0, and so is every text if no language was learned.
    """

    def predict(texts: pa.Array) -> pa.Array:
        m = model.value
        lettered = np.array([any(map(str.isalpha, x.as_py() or "")) for x in texts], bool)
        if not m.languages or not len(texts):
            best, score, gap = np.zeros(len(texts), int), np.zeros(len(texts)), np.ones(len(texts))
            lettered[:] = False
        else:
            chances = m.probabilities(texts)
            best, ranked = chances.argmax(1), np.sort(chances, 1)
            score = ranked[:, -1]
            gap = score - ranked[:, -2] if len(m.languages) > 1 else score
        names = [m.languages[i] if ok else UNDETERMINED for i, ok in zip(best, lettered, strict=True)]
        columns = [pa.array(names, pa.string()), pa.array(np.where(lettered, score, 0.0)), pa.array(lettered & (gap < LEAST_GAP))]
        return pa.StructArray.from_arrays(columns, ["lang", "score", "ambiguous"])

    return F.arrow_udf(tidy(predict), "struct<lang: string, score: double, ambiguous: boolean>").asNondeterministic()(text)


def held_out(doc_id: Column) -> Column:
    """One document in five, by the CRC-32 of its id as text, is never learned from."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def with_language(docs: DataFrame) -> DataFrame:
    """Learns from the documents that are not held out and adds ``language`` (see ``identify``) to all."""
    model = docs.sparkSession.sparkContext.broadcast(learn(docs.where(~held_out(F.col("doc_id")))))
    return docs.withColumn("language", identify(F.col("text"), model))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The predicted language of every whole text of ``documents``.

    Columns ``doc_id, held_out, lang_pred, score, ambiguous``; rows as they are,
    repeated ones too, a null ``doc_id`` is not held out.
    """
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text", "lang")
    return with_language(docs).select(
        "doc_id",
        held_out(F.col("doc_id")).alias("held_out"),
        F.col("language.lang").alias("lang_pred"),
        F.col("language.score").alias("score"),
        F.col("language.ambiguous").alias("ambiguous"),
    )

