"""Field-level parsing of comma-separated lines, as Spark Column expressions.

The delivered files use no quoting: a line is split at every comma, fields are
addressed by position, an empty field means NULL and anything unparsable becomes NULL
instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: An optional minus sign and ASCII digits, nothing else (no spaces, no plus sign).
INTEGER_PATTERN = r"^-?[0-9]+\z"


def strip_one_cr(line: Column) -> Column:
    """Remove a single trailing carriage return (files with CRLF breaks)."""
    return F.when(line.endswith(F.lit("\r")),
                  line.substr(F.lit(1), F.length(line) - F.lit(1))).otherwise(line)


def split_fields(line: Column) -> Column:
    """Split at every comma, keeping empty fields, including trailing ones."""
    return F.split(line, ",", -1)


def field(fields: Column, index: int) -> Column:
    """Field at a 0-based position; NULL when the line is shorter."""
    return F.get(fields, index)


def blank_to_null(text: Column) -> Column:
    return F.nullif(text, F.lit(""))


def parse_bigint(text: Column) -> Column:
    """Strict integer parse: optional minus and digits that fit a bigint, else NULL."""
    return F.when(text.rlike(INTEGER_PATTERN), text.try_cast("bigint"))


#: Anything that a decimal number has not: it has digits, signs, a point, an exponent and spaces.
NOT_DECIMAL = r"[^0-9+.eE \t\n\r\f\x0B-]"


def parse_finite_double(text: Column) -> Column:
    """Decimal number (spaces and exponent allowed); NaN, infinities and junk give NULL.

    A cast also takes names such as NaN or Infinity, type suffixes and hex, so text with any other
    character is rejected.  The cast itself drops outer spaces and fails on malformed arrangements.
    """
    value = text.try_cast("double")
    return F.when(~text.rlike(NOT_DECIMAL) & (F.abs(value) != F.lit(float("inf"))), value)
