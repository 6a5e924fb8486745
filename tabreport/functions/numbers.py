"""Number parsing for text cells written with points or decimal commas."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number: optional sign, digits with an optional point and
# fraction (or a point and digits), optional exponent. Words, currency signs,
# percent signs, thousands separators, NaN and infinity do not match.
NUMBER_PATTERN = r"[+-]?(?:[0-9]+(?:\.[0-9]+)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?"


def number_text(c: Column) -> Column:
    """The number that a text holds between white space of any kind, or an empty text."""
    return F.regexp_extract(c, rf"(?U)^\s*({NUMBER_PATTERN})\s*$", 1)


def parse_amount(c: Column, decimal_comma: bool = True) -> Column:
    """Text to double, null when the text is not a plain number.

    With ``decimal_comma`` every comma becomes a point first, so ``56,4`` is
    56.4 while ``1.510,99`` (thousands point) stays null. Numeric input keeps
    its value.
    """
    return number_text(F.translate(c, ",", ".") if decimal_comma else c).try_cast("double")


def parse_whole(c: Column) -> Column:
    """Text to bigint: a plain number with no fractional part (``123.0`` is 123)."""
    d = number_text(c).try_cast("decimal(38,18)")  # exact for all of bigint
    return F.when(d == F.floor(d), d.try_cast("long"))
