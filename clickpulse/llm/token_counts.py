"""Token counts of whole texts, without keeping any token.

Texts are cut into pieces of bounded size, and pieces are encoded in batches of
about equal bytes, so that one very long text takes no more memory than many short
ones. A text is cut only where white space follows another character: the split
pattern of byte-level tokenizers matches nothing across such a place, so the counts
of the pieces add up to that of the text.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from clickpulse.sources.tables import read_table

TOKENIZER_FILE = "byte_bpe_50k.json"
# Texts with more tokens do not fit into a training sequence.
TOKEN_LIMIT = 1024

# Characters of a piece, and of all pieces that are encoded together.
PIECE_CHARS = 1 << 14
BATCH_CHARS = 1 << 18

_EDGE = re.compile(r"\S(?=[ \t\n\r\f\v])")


def pieces(text: str, piece_chars: int = PIECE_CHARS) -> Iterator[str]:
    """Consecutive pieces of a text, cut at the first safe place after ``piece_chars`` characters.

    A run without any such place stays whole, however long it is.
    """
    start = 0
    while len(text) - start > piece_chars:
        edge = _EDGE.search(text, start + piece_chars - 1)
        if not edge:
            break
        yield text[start : edge.end()]
        start = edge.end()
    yield text[start:]


@cache
def _tokenizer(model: str) -> Tokenizer:
    # Spark's tasks already share out the cores.
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    tokenizer = Tokenizer.from_str(model)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def count_tokens(texts: pa.Array, tokenizer: Tokenizer, batch_chars: int = BATCH_CHARS) -> np.ndarray:
    """Number of tokens of every text; null counts as empty."""
    counts = np.zeros(len(texts), np.int64)
    batch, owners, size = [], [], 0

    def flush() -> None:
        found = tokenizer.encode_batch_fast(batch, add_special_tokens=False)
        np.add.at(counts, owners, [len(x) for x in found])

    for row, text in enumerate(texts):
        for piece in pieces(text.as_py() or ""):
            batch.append(piece)
            owners.append(row)
            size += len(piece)
            if size >= batch_chars:
                flush()
                batch, owners, size = [], [], 0
    if batch:
        flush()
    return counts


def read_model(path: str | None = None) -> str:
    """The tokenizer file at ``path``; by default the English one in the folder ``$TOKENIZER_DIR``."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE), encoding="utf-8") as f:
        return f.read()


def n_tokens(text: Column, model) -> Column:
    """Token counts (``long``) of a text column.

    ``model`` is a Spark broadcast of a byte-level tokenizer's JSON file. No tokens are
    added at the ends; the strings of special tokens inside a text count as these tokens.
    """

    def counted(texts: pa.Array) -> pa.Array:
        return pa.array(count_tokens(texts, _tokenizer(model.value)))

    # Marked so that Spark counts once, however many columns derive from the result.
    return F.arrow_udf(counted, "long").asNondeterministic()(text)


def token_counts(docs: DataFrame, model_path: str | None = None, limit: int = TOKEN_LIMIT) -> DataFrame:
    """``doc_id, n_bytes, n_tokens, over_limit`` for documents ``(doc_id, text)``.

    A null or empty text has no bytes and no tokens. Rows stay as they are, repeated
    ones and null ids too; other columns are not read.
    """
    model = docs.sparkSession.sparkContext.broadcast(read_model(model_path))
    size = F.octet_length(F.coalesce("text", F.lit(""))).cast("long")
    counted = docs.select("doc_id", size.alias("n_bytes"), n_tokens(F.col("text"), model).alias("n_tokens"))
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes and tokens of every whole text of ``documents``."""
    return token_counts(read_table(spark, tables_dir, "documents"))
