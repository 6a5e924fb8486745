"""Date parsing for text cells in ISO, compact, month-first or day-first forms.

Accepted forms, each optionally followed by a space and ``H:mm`` or ``H:mm:ss``:
``yyyy-M-d``, ``yyyy/M/d``, ``yyyyMMdd`` and, for the ambiguous numeric forms,
``M/d/yyyy``, ``M-d-yyyy``, ``M.d.yyyy`` read month-first or ``d/M/yyyy``,
``d-M-yyyy``, ``d.M.yyyy`` read day-first. A value must be a real calendar date
and time; anything else is null.

One regular expression takes a cell apart, white space at its ends included, and puts the date
together as ``y-M-d H:m:s`` (the replacement picks the reading); what it doesn't match becomes a
text that is no date. A strict cast does the rest. Every cell is named once in the expression, so
that the generated code stays small enough for the JVM to compile.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DATE_FORMS_NOTE = __doc__

# Groups: 1 year, 2 sep, 3 month, 4 day (ISO); 5-7 compact; 8 first, 9 sep,
# 10 second, 11 year (ambiguous forms); 12 time. No group takes part in the last alternative.
DATE_PATTERN = (
    r"(?U)^\s*(?:([0-9]{4})([-/])([0-9]{1,2})\2([0-9]{1,2})"
    r"|([0-9]{4})([0-9]{2})([0-9]{2})"
    r"|([0-9]{1,2})([-/.])([0-9]{1,2})\9([0-9]{4}))"
    r"( [0-9]{1,2}:[0-9]{2}(?::[0-9]{2})?)?\s*$"
    r"|^[\s\S]*$"
)
MONTH_FIRST = "$1$5$11-$3$6$8-$4$7$10$12"
DAY_FIRST = "$1$5$11-$3$6$10-$4$7$8$12"

MICROS_PER_DAY = 86_400_000_000


def parse_date(c: Column, day_first: Column | bool = False) -> Column:
    """Timestamp from a text cell, or null.

    ``day_first`` (a boolean or a boolean column) reads the ambiguous forms
    day-first; ISO and compact forms read the same either way.
    """
    if isinstance(day_first, bool):
        repl: Column = F.lit(DAY_FIRST if day_first else MONTH_FIRST)
    else:
        repl = F.when(day_first, F.lit(DAY_FIRST)).otherwise(F.lit(MONTH_FIRST))
    return F.regexp_replace(c, F.lit(DATE_PATTERN), repl).try_cast("timestamp")


def to_micros(c: Column) -> Column:
    """Microseconds since the epoch of a timestamp (either timestamp type)."""
    return F.unix_micros(c.cast("timestamp"))


def from_micros(c: Column) -> Column:
    """Timestamp from microseconds since the epoch."""
    return F.timestamp_micros(c.cast("long"))


def age_days(c: Column, as_of: Column) -> Column:
    """Whole days from ``c`` to ``as_of``, rounded toward negative infinity."""
    diff = to_micros(as_of) - to_micros(c)
    return F.floor(diff / F.lit(MICROS_PER_DAY)).cast("long")
