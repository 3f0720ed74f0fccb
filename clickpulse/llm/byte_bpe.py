"""Byte-level BPE encoding and decoding of whole texts by tree reduction.

A text is halved until the pieces are short, the pieces are encoded, and
neighbours are joined up the tree. A join re-encodes only a window around the
boundary. The window grows on each side until it reaches a place where white
space follows another character. No match of the split pattern spans such a
place and the pattern never looks back, so the tokens beyond it cannot change.
The ids equal those of one pass over the whole text.
"""

from __future__ import annotations

import base64
import os
import re
from functools import cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickpulse.llm.worker_memory import tidy
from clickpulse.sources.tables import read_table

RANKS_FILE = "byte_bpe_multi_50k.tiktoken"
# The pattern that belongs to the rank files: contractions, words, numbers, other signs, white space.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# Longest piece, in characters, that is encoded in one go, and the first window tried at a join.
LEAF_CHARS = 8192
WINDOW_CHARS = 64

_EDGE = re.compile(r"\S(?=[ \t\n\r\f\v])")


class ByteBpe:
    """Encoder and decoder for one rank file (lines of base64 token and rank)."""

    def __init__(self, ranks: bytes, leaf_chars: int = LEAF_CHARS):
        pairs = (line.split() for line in ranks.splitlines() if line)
        self.tokens = {int(rank): base64.b64decode(token) for token, rank in pairs}
        self.sizes = np.zeros(max(self.tokens) + 1, np.int64)
        for rank, token in self.tokens.items():
            self.sizes[rank] = len(token)
        self.leaf_chars = leaf_chars
        self._library = tiktoken.Encoding(
            "byte_bpe", pat_str=SPLIT_PATTERN, mergeable_ranks={t: r for r, t in self.tokens.items()}, special_tokens={}
        )

    def _leaf(self, text: str) -> np.ndarray:
        return np.array(self._library.encode_ordinary(text), np.int32)

    def encode(self, text: str) -> np.ndarray:
        if len(text) <= self.leaf_chars:
            return self._leaf(text)
        middle = len(text) // 2
        left, right = text[:middle], text[middle:]
        return self.join(left, self.encode(left), right, self.encode(right))

    def join(self, left: str, left_ids: np.ndarray, right: str, right_ids: np.ndarray) -> np.ndarray:
        """The ids of ``left + right``, given those of both."""
        a, b = self._last_edge(left), self._first_edge(right)
        keep = len(left_ids) - self._covering(left_ids[::-1], len(left[a:].encode()))
        skip = self._covering(right_ids, len(right[:b].encode()))
        return np.concatenate([left_ids[:keep], self._leaf(left[a:] + right[:b]), right_ids[skip:]])

    def _covering(self, ids: np.ndarray, n_bytes: int) -> int:
        """How many of the first ids make up exactly ``n_bytes``."""
        return int(np.searchsorted(np.cumsum(self.sizes[ids[:n_bytes]]), n_bytes)) + 1 if n_bytes else 0

    @staticmethod
    def _last_edge(text: str) -> int:
        window = WINDOW_CHARS
        while window < len(text):
            start = len(text) - window
            if found := [m.end() for m in _EDGE.finditer(text, start)]:
                return found[-1]
            window *= 4
        return max((m.end() for m in _EDGE.finditer(text)), default=0)

    @staticmethod
    def _first_edge(text: str) -> int:
        found = _EDGE.search(text)
        return found.end() if found else len(text)

    def decode(self, ids: list[int]) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids))


@cache
def _codec(ranks: bytes) -> ByteBpe:
    return ByteBpe(ranks)


def read_ranks(path: str | None = None) -> bytes:
    """The rank file at ``path``; by default the multilingual one in the folder ``$TOKENIZER_DIR``."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE), "rb") as f:
        return f.read()


def encode(text: Column, ranks) -> Column:
    """Token ids (``array<int>``) of a text column; null and empty texts have none.

    ``ranks`` is a Spark broadcast of a rank file's bytes.
    """

    def ids(texts: pa.Array) -> pa.Array:
        codec = _codec(ranks.value)
        rows = [codec.encode(x.as_py() or "") for x in texts]
        ends = np.cumsum([0, *map(len, rows)])
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate([np.zeros(0, np.int32), *rows])))

    # Marked so that Spark computes the ids once, however many columns derive from them.
    return F.arrow_udf(tidy(ids), "array<int>").asNondeterministic()(text)


def decode(ids: Column, ranks) -> Column:
    """The bytes of a column of token ids; null for null."""

    def joined(rows: pa.Array) -> pa.Array:
        codec = _codec(ranks.value)
        # Row by row: a whole batch as Python numbers would take many times its size.
        return pa.array((codec.decode(x.as_py()) if x.is_valid else None for x in rows), pa.binary())

    return F.arrow_udf(tidy(joined), "binary")(ids)


def with_token_ids(docs: DataFrame, ranks_path: str | None = None) -> DataFrame:
    """Adds ``ids``, ``n_tokens`` and ``intact``, whether the ids decode to the text, to documents ``(text)``.

    A null text has no ids and is intact. Columns of the same names are replaced.
    """
    ranks = docs.sparkSession.sparkContext.broadcast(read_ranks(ranks_path))
    encoded = docs.withColumn("ids", encode(F.col("text"), ranks))
    same = decode(F.col("ids"), ranks) == F.coalesce("text", F.lit("")).cast("binary")
    return encoded.withColumns({"n_tokens": F.size("ids").cast("long"), "intact": same})


def token_digests(docs: DataFrame, ranks_path: str | None = None) -> DataFrame:
    """Per document, the number of tokens and digests of the ids and of the decoded bytes.

    Columns ``doc_id, n_tokens, ids_sha256, decoded_sha256``: lowercase hex of the
    decimal ids joined by commas, and of the bytes that the ids decode to. A null
    text counts as empty. Rows stay as they are, repeated ones and null ids too;
    other columns are not read.
    """
    ranks = docs.sparkSession.sparkContext.broadcast(read_ranks(ranks_path))
    encoded = docs.select("doc_id", encode(F.col("text"), ranks).alias("ids"))
    return encoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("ids", ",").cast("binary"), 256).alias("ids_sha256"),
        F.sha2(decode(F.col("ids"), ranks), 256).alias("decoded_sha256"),
    )


def document_token_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token counts and digests of every whole text of ``documents``."""
    return token_digests(read_table(spark, tables_dir, "documents"))
