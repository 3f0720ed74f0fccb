"""Vectorised words, hashes and n-grams over the UTF-8 bytes of Arrow text columns.

The functions work on a run of documents at once, so that numpy does the work
per byte. Hashes are 64-bit and the same in every process.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa

# Documents are taken together up to this many bytes; a longer one comes alone.
RUN_BYTES = 1 << 18

_BYTES = np.arange(256)
LOWER = np.where((_BYTES >= 65) & (_BYTES <= 90), _BYTES + 32, _BYTES).astype(np.uint8)
# Everything but space, tab, LF, VT, FF and CR.
NOT_SPACE = ~((_BYTES == 0x20) | ((_BYTES >= 0x09) & (_BYTES <= 0x0D)))
# ASCII letters and every byte of a non-ASCII character.
LETTERS = ((_BYTES >= 65) & (_BYTES <= 90)) | ((_BYTES >= 97) & (_BYTES <= 122)) | (_BYTES >= 128)

_ODD = 0xD6E8FEB86659FD93


def mix(x: np.ndarray) -> np.ndarray:
    """Spreads 64-bit values, so that any of their bits can serve as a hash."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_VALUE = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))


@cache
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """The powers of an odd number and of its inverse modulo 2**64."""
    inverse = pow(_ODD, -1, 1 << 64)
    out = []
    for base in (_ODD, inverse):
        x = np.full(size, base, np.uint64)
        x[0] = 1
        out.append(np.multiply.accumulate(x))
    return out[0], out[1]


def runs(texts: pa.Array, run_bytes: int = RUN_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """``(first, last, bytes, offsets)`` of consecutive documents, null read as empty.

    ``offsets`` has one entry more than there are documents in the run.
    """
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    if not len(texts):
        return
    ends = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(ends, ends[first] + run_bytes, "right")) - 1)
        last = min(last, len(texts))
        yield first, last, data[ends[first] : ends[last]], ends[first : last + 1] - ends[first]
        first = last


def word_starts(data: np.ndarray, offsets: np.ndarray, in_word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Whether each byte belongs to a word, and where the words begin."""
    inside = in_word[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    at = offsets[:-1][offsets[:-1] < len(data)]
    begins[at] = inside[at]
    return inside, np.flatnonzero(begins)


def word_hashes(data: np.ndarray, offsets: np.ndarray, in_word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A hash of every word, and the position of each document's first word (one entry more).

    Long input is hashed in blocks cut outside words, so memory beyond the
    result stays bounded unless a single word is longer than a block.
    """
    hashes, starts, lo = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)], 0
    while lo < len(data):
        hi = min(len(data), lo + 2 * RUN_BYTES)
        if hi < len(data):
            gaps = np.flatnonzero(~in_word[data[lo:hi]])
            if len(gaps):
                hi = lo + int(gaps[-1]) + 1
            else:
                more = np.flatnonzero(~in_word[data[hi:]])
                hi = hi + int(more[0]) + 1 if len(more) else len(data)
        block = data[lo:hi]
        inner = offsets[(offsets >= lo) & (offsets < hi)] - lo
        inside, at = word_starts(block, np.append(inner, hi - lo), in_word)
        if len(at):
            power, inverse = _powers(1 << max(RUN_BYTES.bit_length(), (len(block) - 1).bit_length()))
            values = _VALUE[block] * power[: len(block)]
            values *= inside
            hashes.append(mix(np.add.reduceat(values, at) * inverse[at]))
            starts.append(at + lo)
        lo = hi
    return np.concatenate(hashes), np.searchsorted(np.concatenate(starts), offsets)


def gram_cells(data: np.ndarray, n: int, bits: int) -> np.ndarray:
    """For the ``n`` (at most 4) bytes from each position on, a table cell below ``2**bits``.

    The last ``n - 1`` positions have none.
    """
    size = max(0, len(data) - n + 1)
    packed = data[:size].astype(np.uint32)
    for k in range(1, n):
        packed <<= np.uint32(8)
        packed |= data[k : size + k]
    packed *= np.uint32(0x9E3779B1)
    packed ^= packed >> np.uint32(15)
    packed *= np.uint32(0x85EBCA77)
    packed >>= np.uint32(32 - bits)
    return packed.view(np.int32)
