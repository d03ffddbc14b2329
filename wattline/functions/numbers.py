"""Strict number parsing of text cells, as column expressions.

Cells arrive as text.  A cell is a number only when, after trimming ASCII
white space, it has plain decimal syntax: an optional sign, digits with an
optional '.' fraction (at least one digit overall) and an optional exponent.
Everything else (units such as 'kW', decimal commas such as '1,5', Java
suffixes such as '1d', 'NaN', 'inf', a Unicode minus) is rejected, which is
stricter than Spark's own casts.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ASCII white space: space, tab, line feed, vertical tab, form feed, carriage return.
ASCII_SPACE = " \t\n\u000b\f\r"

# Plain decimal number syntax accepted in cells and form fields.
NUMBER_SYNTAX = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"

# Plain integer syntax of the form's position fields.
INTEGER_SYNTAX = r"^[+-]?[0-9]+\z"

INT32_MIN = -(2**31)
INT32_MAX = 2**31 - 1


def ascii_trim(c: Column) -> Column:
    """Remove leading and trailing ASCII white space."""
    return F.trim(c, F.lit(ASCII_SPACE))


def is_number_text(c: Column) -> Column:
    """True when the (already trimmed) text has plain decimal syntax."""
    return c.rlike(NUMBER_SYNTAX)


def parse_number(c: Column) -> Column:
    """Double value of text in plain decimal syntax, else null.

    The value may be infinite when the text overflows a double.
    """
    t = ascii_trim(c)
    return F.when(is_number_text(t), t.try_cast("double"))


def is_finite(c: Column) -> Column:
    """True for a non-null double that is neither NaN nor infinite."""
    return c.isNotNull() & ~F.isnan(c) & (F.abs(c) != F.lit(float("inf")))


def parse_finite(c: Column) -> Column:
    """Finite double value of text in plain decimal syntax, else null."""
    v = parse_number(c)
    return F.when(is_finite(v), v)


def parse_int32(c: Column) -> Column:
    """Integer value of text that is a plain 32-bit integer, else null.

    No white space is allowed; a sign and leading zeros are.
    """
    v = F.when(c.rlike(INTEGER_SYNTAX), c.try_cast("decimal(38,0)"))
    return F.when(v.between(INT32_MIN, INT32_MAX), v.cast("int"))


def finite_or_null(c: Column) -> Column:
    """The double itself when finite, else null."""
    return F.when(is_finite(c), c)
