"""Strict text-to-number conversions for dirty CSV fields, JSON text and cells."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_INTEGER = r"^-?[0-9]+\z"
# Digits with an optional fraction (".5" and "5." included) and exponent.
_DECIMAL = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def to_long_exact(text: Column | str) -> Column:
    """The 64-bit integer written as an optional minus sign and digits, else null.

    ``try_cast`` turns values beyond 64 bits into null instead of failing, and
    no id ever passes through a double.
    """
    text = _col(text)
    return F.when(text.rlike(_INTEGER), text.try_cast("bigint"))


def to_decimal_number(text: Column | str) -> Column:
    """The double written as a decimal number, else null (``1,299.00`` is null)."""
    text = _col(text)
    return F.when(text.rlike(_DECIMAL), text.try_cast("double"))


def cell_count(value: Column | str) -> Column:
    """A stored count: an optional minus sign and digits within 64 bits, surrounding
    spaces allowed; anything else (``''``, ``n/a``, ``12.0``) is null."""
    return to_long_exact(F.trim(_col(value)))
