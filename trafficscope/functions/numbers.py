"""Numeric expressions: safe parsing, NaN handling, sums and formatting."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType

from trafficscope.functions.text import strip_ws

# A plain decimal number: optional sign, digits, optional fraction, optional
# exponent.  Thousands separators, percent signs and clock times do not match.
PLAIN_NUMBER = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_plain_number(c: Column | str) -> Column:
    """True when the trimmed text is a plain decimal number; null stays false."""
    return F.coalesce(strip_ws(_col(c)).rlike(PLAIN_NUMBER), F.lit(False))


def nan_to_null(c: Column | str, dtype=None) -> Column:
    """Turn floating NaN into SQL NULL so sums and counts skip it."""
    col = _col(c)
    if dtype is not None and not isinstance(dtype, (DoubleType, FloatType)):
        return col
    return F.when(~F.isnan(col), col)


def sum0(c: Column | str) -> Column:
    """Sum that skips null and NaN and gives 0 for an empty or all-null group.

    Integral columns keep their type; floating columns sum as double.
    """
    col = _col(c)
    return F.coalesce(F.sum(F.when(~F.isnan(col), col)), F.lit(0))


def format_count(c: Column | str) -> Column:
    """Number with ',' thousands separators and no decimals, halves to even.

    Spark's format_number rounds half-even on the decimal value, as Python's
    f"{v:,.0f}" does.  Null gives null.
    """
    return F.format_number(_col(c), 0)


def format_percent(c: Column | str) -> Column:
    """Percentage with one decimal and a '%' sign; null gives null."""
    return F.concat(F.format_number(_col(c), 1), F.lit("%"))
