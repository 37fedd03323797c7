"""Strict parsing of raw text fields into typed columns.

All helpers return ``Column`` expressions, so parsing stays inside whole-stage
code generation. A field that is not what it claims to be becomes null; the
callers turn nulls into a reject reason instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters treated as surrounding white space: space, tab, line feed,
# carriage return, form feed and vertical tab.
WHITESPACE = " \t\n\r\f\u000b"

WHOLE_NUMBER = r"^[+-]?[0-9]+$"
DECIMAL_NUMBER = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def col_of(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip(c: Column | str) -> Column:
    """Remove surrounding white space (not only spaces)."""
    return F.trim(col_of(c), F.lit(WHITESPACE))


def strict_long(c: Column | str) -> Column:
    """A whole decimal integer in 64-bit range, else null."""
    c = col_of(c)
    return F.when(c.rlike(WHOLE_NUMBER), c.try_cast("bigint"))


def strict_int(c: Column | str) -> Column:
    """A whole decimal integer in 32-bit range, else null."""
    c = col_of(c)
    return F.when(c.rlike(WHOLE_NUMBER), c.try_cast("int"))


def finite_double(c: Column | str) -> Column:
    """A finite decimal number as a double, else null."""
    c = col_of(c)
    d = c.try_cast("double")
    return F.when(c.rlike(DECIMAL_NUMBER) & ~F.isnan(d) & (F.abs(d) < F.lit(float("inf"))), d)


def drop_one_cr(c: Column | str) -> Column:
    """Drop a single trailing carriage return."""
    return F.regexp_replace(col_of(c), r"\r\z", "")


def is_blank(c: Column | str) -> Column:
    c = col_of(c)
    return c.isNull() | (strip(c) == F.lit(""))


def reading_ok(temperature: Column | str) -> Column:
    """A usable temperature: neither null nor NaN."""
    t = col_of(temperature)
    return t.isNotNull() & ~F.isnan(t)
