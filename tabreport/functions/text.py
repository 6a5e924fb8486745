"""Text cell helpers shared by every parser."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Cell texts read as missing values: the default missing-value markers of the
# common CSV readers, matched exactly (case and spaces significant).
NULL_TOKENS = (
    "", "NA", "N/A", "n/a", "<NA>", "#NA", "#N/A", "#N/A N/A", "NULL", "null", "None",
    "NaN", "nan", "-NaN", "-nan", "1.#IND", "-1.#IND", "1.#QNAN", "-1.#QNAN",
)

# Leading or trailing white space, Unicode-aware (tabs, no-break spaces, line breaks).
_EDGE_WS = r"(?U)^\s+|\s+$"


def null_if_token(c: Column) -> Column:
    """Null when the cell equals one of NULL_TOKENS, else the cell unchanged."""
    return F.when(~c.isin(*NULL_TOKENS), c)


def strip_ws(c: Column) -> Column:
    """Remove white space of any kind from both ends (SQL ``trim`` keeps tabs)."""
    return F.regexp_replace(c, _EDGE_WS, "")


def latin1_safe(c: Column) -> Column:
    """Replace every code point above U+00FF with ``?`` so the text fits Latin-1."""
    return F.regexp_replace(c, r"[^\x{0}-\x{FF}]", "?")


def non_latin1_count(c: Column) -> Column:
    """Number of code points above U+00FF in the cell (0 for null)."""
    return F.coalesce(F.regexp_count(c, F.lit(r"[^\x{0}-\x{FF}]")), F.lit(0))
