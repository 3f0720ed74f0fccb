"""Splitting CSV export lines into fields, with standard double-quote rules."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A comma and the field behind it. A quote opens a field only at its start, so an inch mark is text.
_FIELD = r',("[^"]*+(?:""[^"]*+)*+"[^,]*+|[^,]*+)'


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_line_end(line: Column | str) -> Column:
    """The line without a trailing carriage return."""
    return F.regexp_replace(_col(line), r"\r$", "")


def is_blank_line(line: Column | str) -> Column:
    """A line that is empty once its trailing carriage return is removed."""
    return strip_line_end(line) == ""


def _unquote(field: Column) -> Column:
    quoted = field.startswith('"') & field.endswith('"') & (F.length(field) >= 2)
    body = F.substring(field, F.lit(2), F.length(field) - F.lit(2))
    return F.when(quoted, F.replace(body, F.lit('""'), F.lit('"'))).otherwise(field)


def split_csv_line(line: Column | str) -> Column:
    """Array of the line's fields after unquoting; the trailing CR is removed first.

    Lines without quotes, nearly all of them, take a plain split on commas.
    """
    text = strip_line_end(line)
    quoted = F.transform(F.regexp_extract_all(F.concat(F.lit(","), text), F.lit(_FIELD), 1), _unquote)
    return F.when(text.contains('"'), quoted).otherwise(F.split(text, ",", -1))
