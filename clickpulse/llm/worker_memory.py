"""Keeps Python workers small between batches.

Spark reuses its Python workers, up to a few for each task slot, and idle ones keep what they
hold. The C library keeps most of the memory that a batch took, even after it is freed, so
every worker would stay as large as its largest batch made it.
"""

from __future__ import annotations

import ctypes
import sys
from collections.abc import Callable
from functools import cache

import pyarrow as pa

# Blocks from this size on, such as whole batches, are returned as soon as they are freed. Smaller ones
# serve again within a batch, up to KEPT_BYTES of them.
LARGE_BYTES = 8 << 20
KEPT_BYTES = 64 << 20

# Parameters of glibc's mallopt.
_TRIM_THRESHOLD, _MMAP_THRESHOLD = -1, -3


@cache
def _trim() -> Callable[[int], int] | None:
    """The call that returns freed memory to the system, where the C library has one."""
    library = ctypes.CDLL(None) if sys.platform == "linux" else None
    if not hasattr(library, "malloc_trim"):
        return None
    library.mallopt(_MMAP_THRESHOLD, LARGE_BYTES)
    library.mallopt(_TRIM_THRESHOLD, KEPT_BYTES)
    return library.malloc_trim


def return_freed_memory() -> None:
    """Hands memory that nothing uses any more back to the system."""
    pa.default_memory_pool().release_unused()
    if trim := _trim():
        trim(0)


def tidy(function: Callable[[pa.Array], pa.Array]) -> Callable[[pa.Array], pa.Array]:
    """The function of an Arrow column, which returns its working memory after each batch."""

    def call(column: pa.Array) -> pa.Array:
        result = function(column)
        return_freed_memory()
        return result

    return call
