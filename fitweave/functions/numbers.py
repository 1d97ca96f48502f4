"""Numeric parsing of measurement text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from fitweave.functions.text import strip_ws

# An ASCII finite decimal: optional sign, digits, optional fraction and
# exponent.  Spark's cast alone would also accept '1d', '0x1p3', 'NaN' and
# 'Infinity', which a size feed must reject.
DECIMAL_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def is_decimal_text(col: Column | str) -> Column:
    """True when the text, stripped of white space, is a finite decimal.

    Null input gives False, never null, so the result can drive filters and
    ``when`` branches directly.
    """
    s = strip_ws(_c(col))
    value = s.try_cast("double")
    return F.coalesce(
        s.rlike(DECIMAL_PATTERN) & (F.abs(value) < F.lit(float("inf"))),
        F.lit(False))


def decimal_or_null(col: Column | str) -> Column:
    """The decimal value of a measurement text, or null if it is not one."""
    s = strip_ws(_c(col))
    return F.when(is_decimal_text(col), s.try_cast("double"))


def decimal_or_zero(col: Column | str) -> Column:
    """Like ``decimal_or_null`` but 0 for anything that is not a number."""
    return F.coalesce(decimal_or_null(col), F.lit(0.0))


def is_finite(col: Column | str) -> Column:
    """True for a non-null, non-NaN, non-infinite double."""
    c = _c(col)
    return F.coalesce(~F.isnan(c) & (F.abs(c) < F.lit(float("inf"))), F.lit(False))


def width_or_round(width: Column, round_: Column) -> Column:
    """Circumference from a flat width (doubled) when measured, else the round."""
    return F.when(width != 0, width * 2).otherwise(round_)
