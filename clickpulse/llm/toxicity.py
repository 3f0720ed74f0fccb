"""Toxicity scores from a recurrent network over overlapping windows of words.

Each word enters as evidence of two kinds: how much more often the word itself, and
how much more often its byte n-grams, occur in toxic documents. A bidirectional
gated recurrent network reads windows of words, attention pools its states, and a
logistic unit scores the window. Windows overlap by half and cover the whole text;
the highest window decides. The network is trained in numpy.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickpulse.llm.fitting import fit_in_task
from clickpulse.llm.text_bytes import LETTERS, LOWER, gram_cells, runs, word_hashes, word_starts
from clickpulse.llm.worker_memory import tidy
from clickpulse.sources.tables import read_table

# Fitting reads at most this many labelled documents of each class, none longer than
# this; scoring reads everything.
TRAINING_TOXIC, TRAINING_CLEAN = 2000, 4000
TRAINING_CHARS = 50_000

# A window holds two blocks of words; the next window starts one block later.
BLOCK = 12
HIDDEN = 8
# Windows scored at once.
PORTION = 1 << 12

GRAM_BYTES = 4
CELL_BITS = 18
CELLS = 1 << CELL_BITS
INPUTS = 2  # the word's and its n-grams' evidence
# Evidence from fewer documents than this shrinks towards none.
PRIOR = 12.0

# Training steps of each turn, windows in a step, and the first step's rate.
STEPS, BATCH, RATE = 400, 256, 0.02

THRESHOLD = 0.3


def _word_cells(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    words, first = word_hashes(data, offsets, LETTERS)
    return (words >> np.uint64(64 - CELL_BITS)).astype(np.int64), first


def _gram_cells(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Table cells of the n-grams at each byte, whether they lie within one word, and the words' starts."""
    inside, starts = word_starts(data, offsets, LETTERS)
    word = np.zeros(len(data), np.int32)
    word[starts] = 1
    word = np.cumsum(word, dtype=np.int32)
    n, cells = GRAM_BYTES, gram_cells(data, GRAM_BYTES, CELL_BITS)
    whole = inside[: len(cells)] & inside[n - 1 :] & (word[: len(cells)] == word[n - 1 :]) if len(cells) else np.zeros(0, bool)
    return cells, whole, starts


@dataclass
class Evidence:
    """For each table cell, the log of how much likelier a toxic document holds it; the words' table comes first."""

    tables: list[np.ndarray]

    @staticmethod
    def count(texts: pa.Array, toxic: np.ndarray) -> np.ndarray:
        """How many clean and toxic documents hold each cell: ``(inputs, 2, cells)``."""
        counts = np.zeros((INPUTS, 2, CELLS))
        for start, last, data, offsets in runs(texts):
            data = LOWER[data]
            words, first = _word_cells(data, offsets)
            cells, whole, _ = _gram_cells(data, offsets)
            of_gram = np.repeat(np.arange(last - start), np.diff(offsets))[: len(cells)][whole]
            of_word = np.repeat(np.arange(last - start), np.diff(first))
            for k, (document, cell) in enumerate([(of_word, words), (of_gram, cells[whole])]):
                held = np.unique(document.astype(np.int64) * CELLS + cell)
                labels = toxic[start + held // CELLS]
                for label in (False, True):
                    counts[k, int(label)] += np.bincount(held[labels == label] % CELLS, minlength=CELLS)
        return counts

    @staticmethod
    def learn(counts: np.ndarray, share: float) -> Evidence:
        """From counts over documents of which a share is toxic."""
        clean, toxic = counts[:, 0] / (1 - share), counts[:, 1] / share
        return Evidence(list(np.log((toxic + PRIOR) / (clean + PRIOR)).astype(np.float32)))

    def of_words(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """``(inputs, words)`` evidence and the position of each document's first word."""
        cells, first = _word_cells(data, offsets)
        out = np.zeros((INPUTS, len(cells)), np.float32)
        out[0] = self.tables[0][cells]
        at, whole, starts = _gram_cells(data, offsets)
        if len(starts):
            found = np.zeros(len(data), np.float32)
            found[: len(at)] = self.tables[1][at] * whole
            out[1] = np.maximum.reduceat(found, starts)
        return out, first

    def blocks(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Evidence as ``(BLOCK, inputs, blocks)`` and each document's first block.

        A document's words fill its blocks in order; one block of blanks follows, so
        that every block of words starts a window within the document.
        """
        evidence, first = self.of_words(data, offsets)
        sizes = np.maximum(-(-np.diff(first) // BLOCK), 1) + 1
        begin = np.concatenate([[0], np.cumsum(sizes)])
        flat = np.zeros((INPUTS, begin[-1] * BLOCK), np.float32)
        shift = np.repeat(begin[:-1] * BLOCK - first[:-1], np.diff(first))
        flat[:, np.arange(len(shift)) + shift] = evidence
        return np.ascontiguousarray(flat.reshape(INPUTS, -1, BLOCK).transpose(2, 0, 1)), begin


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


class Network:
    """Bidirectional gated recurrent units, attention pooling and a logistic output.

    Arrays hold one column per window. Each direction has input weights ``w``, state
    weights ``u`` and biases ``b`` for its update, reset and candidate rows.
    """

    def __init__(self, seed: int = 0):
        draw, h = np.random.default_rng(seed), HIDDEN
        self.p = {}
        for side in "fb":
            self.p["w" + side] = draw.normal(0, 0.5, (3 * h, INPUTS))
            self.p["u" + side] = draw.normal(0, 0.3, (3 * h, h))
            self.p["b" + side] = np.zeros((3 * h, 1))
        self.p |= {"a": draw.normal(0, 0.1, (1, 2 * h)), "o": draw.normal(0, 0.3, (1, 2 * h)), "c": np.full((1, 1), -1.0)}
        self.p = {k: v.astype(np.float32) for k, v in self.p.items()}

    def _read(self, inputs: list[np.ndarray], side: str, kept: list | None) -> list[np.ndarray]:
        """States after each step; ``inputs`` are the gates' input sums in reading order."""
        h, u, states = HIDDEN, self.p["u" + side], []
        state = np.zeros((h, inputs[0].shape[1]), np.float32)
        for x in inputs:
            gates = _sigmoid(x[: 2 * h] + u[: 2 * h] @ state)
            update, reset = gates[:h], gates[h:]
            candidate = np.tanh(x[2 * h :] + u[2 * h :] @ (reset * state))
            if kept is not None:
                kept.append((state, update, reset, candidate))
            state = state + update * (candidate - state)
            states.append(state)
        return states

    def logits(self, blocks: np.ndarray) -> np.ndarray:
        """Scores of the windows of neighbouring blocks, one fewer than there are blocks."""
        sums = {s: [self.p["w" + s] @ x + self.p["b" + s] for x in blocks] for s in "fb"}
        steps = {s: [x[:, :-1] for x in v] + [x[:, 1:] for x in v] for s, v in sums.items()}
        return self._pool(self._read(steps["f"], "f", None), self._read(steps["b"][::-1], "b", None)[::-1])[0]

    def all_logits(self, blocks: np.ndarray) -> np.ndarray:
        """``logits`` in bounded portions, and minus infinity for the last block."""
        out = np.full(blocks.shape[2], -np.inf, np.float32)
        for lo in range(0, len(out) - 1, PORTION):
            hi = min(lo + PORTION, len(out) - 1)
            out[lo:hi] = self.logits(blocks[:, :, lo : hi + 1])
        return out

    def _pool(self, forward: list, backward: list) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        h = HIDDEN
        a, o = self.p["a"], self.p["o"]
        heed = np.concatenate([a[:, :h] @ f + a[:, h:] @ b for f, b in zip(forward, backward, strict=True)])
        value = np.concatenate([o[:, :h] @ f + o[:, h:] @ b for f, b in zip(forward, backward, strict=True)])
        heed = np.exp(heed - heed.max(0))
        heed /= heed.sum(0)
        return (heed * value).sum(0) + self.p["c"][0, 0], heed, value

    def gradients(self, windows: np.ndarray, labels: np.ndarray, weights: np.ndarray) -> dict[str, np.ndarray]:
        """Of the weighted logistic loss over ``windows`` ``(steps, inputs, windows)``."""
        h, g, states, kept = HIDDEN, {k: np.zeros_like(v) for k, v in self.p.items()}, {}, {"f": [], "b": []}
        order = {"f": list(range(len(windows))), "b": list(range(len(windows)))[::-1]}
        for s in "fb":
            inputs = [self.p["w" + s] @ windows[t] + self.p["b" + s] for t in order[s]]
            read = self._read(inputs, s, kept[s])
            states[s] = [read[order[s].index(t)] for t in range(len(windows))]
        logit, heed, value = self._pool(states["f"], states["b"])
        error = (_sigmoid(logit) - labels) * weights
        g["c"] += error.sum()
        to_value, to_heed = heed * error, heed * (value - (heed * value).sum(0)) * error
        back = {}
        for i, s in enumerate("fb"):
            part = slice(i * h, (i + 1) * h)
            for t, state in enumerate(states[s]):
                g["o"][:, part] += to_value[t] @ state.T
                g["a"][:, part] += to_heed[t] @ state.T
            back[s] = [self.p["o"][:, part].T * to_value[t] + self.p["a"][:, part].T * to_heed[t] for t in range(len(windows))]
        for s in "fb":
            u, later = self.p["u" + s], 0
            for k in range(len(windows))[::-1]:
                state, update, reset, candidate = kept[s][k]
                d = back[s][order[s][k]] + later
                d_candidate = d * update * (1 - candidate**2)
                d_reset_state = u[2 * h :].T @ d_candidate
                d_update = d * (candidate - state) * update * (1 - update)
                d_reset = d_reset_state * state * reset * (1 - reset)
                gates = np.concatenate([d_update, d_reset])
                later = d * (1 - update) + d_reset_state * reset + u[: 2 * h].T @ gates
                g["u" + s][: 2 * h] += gates @ state.T
                g["u" + s][2 * h :] += d_candidate @ (reset * state).T
                every = np.concatenate([gates, d_candidate])
                g["w" + s] += every @ windows[order[s][k]].T
                g["b" + s] += every.sum(1, keepdims=True)
        return g

    def train(self, windows: np.ndarray, labels: np.ndarray, weights: np.ndarray, seed: int) -> None:
        """Adam over random batches."""
        draw = np.random.default_rng(seed)
        mean, square = ({k: np.zeros_like(v) for k, v in self.p.items()} for _ in range(2))
        for step in range(1, STEPS + 1):
            rows = draw.integers(0, len(labels), BATCH)
            g = self.gradients(np.ascontiguousarray(windows[:, :, rows]), labels[rows], weights[rows] / BATCH)
            rate = RATE * (1 - step / (STEPS + 1))
            for k, v in self.p.items():
                mean[k] = 0.9 * mean[k] + 0.1 * g[k]
                square[k] = 0.99 * square[k] + 0.01 * g[k] ** 2
                v -= rate * (mean[k] / (1 - 0.9**step)) / (np.sqrt(square[k] / (1 - 0.99**step)) + 1e-6)


@dataclass
class ToxicityModel:
    """Evidence tables, the network, and slope and offset from a text's highest window to its score."""

    evidence: Evidence
    network: Network
    slope: float = 1.0
    offset: float = 0.0

    def highest(self, texts: pa.Array) -> np.ndarray:
        """The highest window's logit of each text; one window of blanks for a text without words."""
        out = np.zeros(len(texts))
        for first, last, data, offsets in runs(texts, 1 << 19):
            blocks, begin = self.evidence.blocks(LOWER[data], offsets)
            logits = self.network.all_logits(blocks)
            # The window that starts at a document's closing blanks would reach into the next one.
            logits[begin[1:] - 1] = -np.inf
            out[first:last] = np.maximum.reduceat(logits, begin[:-1])
        return out

    def scores(self, texts: pa.Array) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * self.highest(texts) + self.offset, -30, 30)))


def fit(texts: list[str], toxic: np.ndarray) -> ToxicityModel:
    """Learns from labelled texts; without any toxic or any clean one, every score is 0 or 1.

    The evidence that the network trains on comes from the other half of the texts, so
    that it learns how far to trust evidence about texts not yet seen. A toxic text
    teaches by its two most suspicious windows, a clean one by its most suspicious and
    by its first; after a first pass the network itself picks them anew.
    """
    toxic, column = np.asarray(toxic, bool), pa.array(texts, pa.string())
    share = float(np.clip(toxic.mean(), 0.01, 0.99)) if len(toxic) else 0.5
    half = np.arange(len(texts)) % 2 == 0
    counts = {side: Evidence.count(column.filter(pa.array(half == side)), toxic[half == side]) for side in (True, False)}
    model = ToxicityModel(Evidence.learn((counts[True] + counts[False]) / 2, share), Network())
    if not toxic.any() or toxic.all():
        return ToxicityModel(model.evidence, model.network, 0.0, 30.0 if toxic.any() else -30.0)

    blocks, documents = [], []  # the windows' blocks, and the document of each
    for side in (True, False):
        other, own = Evidence.learn(counts[not side], share), np.flatnonzero(half == side)
        for start, _, data, offsets in runs(column.take(pa.array(own))):
            found, begin = other.blocks(LOWER[data], offsets)
            blocks.append(found)
            documents.append(np.repeat(own[start : start + len(offsets) - 1], np.diff(begin)))
    blocks, documents = np.concatenate(blocks, 2), np.concatenate(documents)
    begin = np.flatnonzero(np.diff(documents, prepend=-1))
    closing = np.append(begin[1:], len(documents)) - 1
    labels = toxic[documents[begin]]
    weight = np.where(labels, 0.5 / labels.mean(), 0.5 / (1 - labels.mean())).astype(np.float32)

    each = np.maximum(blocks, 0).max(1).sum(0)
    rank = each + np.append(each[1:], 0)
    for turn in range(2):
        rank[closing] = -np.inf
        chosen, of = [], []
        for i, (lo, hi) in enumerate(zip(begin, closing, strict=True)):
            best = lo + np.argsort(-rank[lo:hi], kind="stable")[:2]
            best = np.unique([best[0], lo]) if not labels[i] else best[:1] if turn else best
            chosen.append(best)
            of += [i] * len(best)
        chosen = np.concatenate(chosen)
        windows = np.concatenate([blocks[:, :, chosen], blocks[:, :, chosen + 1]])
        model.network.train(windows, labels[of].astype(np.float32), weight[of], turn)
        rank = model.network.all_logits(blocks)

    # Logistic fit of the labels on each text's highest window.
    rank[closing] = -np.inf
    tops, slope, offset = np.maximum.reduceat(rank, begin), 1.0, 0.0
    for _ in range(500):
        error = (1 / (1 + np.exp(-np.clip(slope * tops + offset, -30, 30))) - labels) * weight
        slope -= 0.02 * ((error * tops).mean() + 0.01 * (slope - 1))
        offset -= 0.1 * error.mean()
    return ToxicityModel(model.evidence, model.network, float(slope), float(offset))


def learn(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Fits a model on a bounded sample of ``labels (doc_id, toxic)`` and their ``docs (doc_id, text)``.

    The sample is chosen by a hash of ``doc_id``. Null labels and texts don't count.
    """
    order = [F.xxhash64("doc_id"), F.col("doc_id")]
    usable = labels.where("doc_id IS NOT NULL").select("doc_id", "toxic")
    chosen = usable.where("toxic = 1").orderBy(*order).limit(TRAINING_TOXIC)
    chosen = chosen.unionByName(usable.where("toxic = 0").orderBy(*order).limit(TRAINING_CLEAN))
    texts = docs.select("doc_id", "text").where("text IS NOT NULL").where(F.length("text") <= TRAINING_CHARS)
    # The labels are at most as many as the two bounds, so the broadcast is bounded.
    return fit_in_task(texts.join(F.broadcast(chosen), "doc_id"), _fit_rows)


def _fit_rows(rows: list[dict]) -> ToxicityModel:
    unique = {r["text"]: r["toxic"] == 1 for r in sorted(rows, key=lambda r: (r["doc_id"], r["text"]))}  # a copied text counts once
    return fit(list(unique), np.array(list(unique.values()), bool))


def toxicity(text: Column, model) -> Column:
    """The score of each text from 0 to 1; ``model`` is a Spark broadcast of a ToxicityModel.

    Null and empty texts are scored as a window of blanks.
    """
    score = F.arrow_udf(tidy(lambda texts: pa.array(model.value.scores(texts), pa.float64())), "double")
    return score.asNondeterministic()(text)


def held_out(doc_id: Column) -> Column:
    """One document in four, by the CRC-32 of its id as text, is never learned from."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def with_toxicity(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Learns from the labels that are not held out and adds ``toxicity`` to all documents."""
    model = learn(docs, labels.where(~held_out(F.col("doc_id"))))
    return docs.withColumn("toxicity", toxicity(F.col("text"), docs.sparkSession.sparkContext.broadcast(model)))


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The toxicity of every whole text of ``documents``, learned from ``labels``.

    Columns ``doc_id, held_out, score, predicted``; rows as they are, repeated ones
    too, a null ``doc_id`` is not held out.
    """
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    scored = with_toxicity(docs, read_table(spark, tables_dir, "labels"))
    return scored.select(
        "doc_id",
        held_out(F.col("doc_id")).alias("held_out"),
        F.col("toxicity").alias("score"),
        (F.col("toxicity") >= THRESHOLD).cast("int").alias("predicted"),
    )
