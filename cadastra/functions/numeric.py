"""Numeric Column helpers shared by the jobs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def col_(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def round_half_up(c, digits: int = 2) -> Column:
    """Round half away from zero on the decimal value of a double.

    The double is first read as a 9-decimal number, so 8709.975 (stored as 8709.97499…)
    rounds to 8709.98 as written, not to 8709.97 as its binary value would.
    """
    return F.round(col_(c).cast("decimal(38,9)"), digits).cast("double")


def plain_text(c) -> Column:
    """A number as text without an exponent, which Spark's cast gives below 0.001 and from ten million up."""
    value = col_(c)
    size = F.abs(value)
    return F.when((size == 0) | ((size >= 0.001) & (size < 1e7)), value.cast("string")).otherwise(
        F.regexp_replace(value.cast("decimal(38,12)").cast("string"), r"(\.\d+?)0+$", "$1"))


def safe_div(num, den) -> Column:
    """num / den, NULL when den is 0 or NULL (never raises under ANSI mode)."""
    return F.try_divide(col_(num), F.nullif(col_(den), F.lit(0)))


def comma_decimal(c) -> Column:
    """Parse text with a decimal comma (``'12,5'``) to double; empty/garbage -> NULL."""
    txt = F.trim(col_(c))
    return F.when(txt == "", None).otherwise(_try_double(F.regexp_replace(txt, ",", ".")))


def _try_double(c: Column) -> Column:
    return c.try_cast("double")


def try_double(c) -> Column:
    """Parse text with a decimal point to double; unparsable -> NULL."""
    return _try_double(F.trim(col_(c)))


def try_int(c) -> Column:
    """Parse text to int via double (``'5'`` and ``'5.0'`` both give 5); unparsable -> NULL."""
    return _try_double(F.trim(col_(c))).try_cast("int")


def month_index(year, month) -> Column:
    """Integer month axis: January 2000 is 1, December 2025 is 312."""
    return (col_(year) - 2000) * 12 + col_(month)
