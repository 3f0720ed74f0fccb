"""Category text rules shared by the batch reports and the stream counts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A character that is not white space in Java's sense (Character.isWhitespace):
# tab, LF, VT, FF, CR, U+001C..U+001F and the Unicode space, line and paragraph
# separators are white space; the no-break spaces U+00A0, U+2007 and U+202F are not.
_NON_WHITESPACE = r"\P{javaWhitespace}"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_blank(code: Column | str) -> Column:
    """True when the text is null, empty or only white space."""
    code = _col(code)
    return code.isNull() | ~code.rlike(_NON_WHITESPACE)


def has_text(code: Column | str) -> Column:
    """True when the text has at least one character that is not white space."""
    code = _col(code)
    return code.isNotNull() & code.rlike(_NON_WHITESPACE)


def top_level_category(code: Column | str) -> Column:
    """Text before the first dot, or the whole code; not trimmed, case kept.

    ``computers.components.cpu`` gives ``computers``, ``.audio`` gives the
    empty string and ``" a.b"`` gives ``" a"``.
    """
    return F.substring_index(_col(code), ".", 1)


def category_prefixes(code: Column | str) -> Column:
    """Array of (path_prefix, level) structs for every dotted prefix of a code.

    ``a.b.c`` gives ``a``, ``a.b`` and ``a.b.c``; empty segments are kept, so
    ``a.`` gives ``a`` and ``a.``.
    """
    parts = F.split(_col(code), r"\.", -1)
    return F.transform(
        F.sequence(F.lit(1), F.size(parts)),
        lambda n: F.struct(
            F.array_join(F.slice(parts, 1, n), ".").alias("path_prefix"),
            n.alias("level"),
        ),
    )
