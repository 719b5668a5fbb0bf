"""Strict numeric parsing: an optional sign and ASCII digits, nothing else."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SIGNED_DIGITS = r"^[+-]?[0-9]+\z"
DIGITS = r"^[0-9]+\z"

# End of year 9999 in epoch milliseconds; later times do not fit a timestamp.
LATEST_MS = 253_402_300_799_999


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strict_int(s: str | Column) -> Column:
    """32-bit integer from text such as ``7`` or ``+7``; NULL for ``' 7'``, ``1.5``,
    ``0x1f``, full-width digits or values outside the signed 32-bit range."""
    c = _col(s)
    return F.when(c.rlike(SIGNED_DIGITS), c.try_cast("int"))


def strict_long(s: str | Column) -> Column:
    """64-bit version of :func:`strict_int`."""
    c = _col(s)
    return F.when(c.rlike(SIGNED_DIGITS), c.try_cast("bigint"))


def digits_long(s: str | Column) -> Column:
    """Unsigned digit string as a 64-bit integer (epoch milliseconds and the like)."""
    c = _col(s)
    return F.when(c.rlike(DIGITS), c.try_cast("bigint"))


def epoch_ms(s: str | Column) -> Column:
    """Epoch milliseconds from a digit string; NULL when no timestamp can hold them."""
    c = digits_long(s)
    return F.when(c <= LATEST_MS, c)
